"""Recall-assistance (purchase-return note) fee lines, cube, checks and estimates.

Rates are never summed: they are kept per line, grouped, or recomputed as a
quantity-weighted ratio of sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feeledger.functions import entity_token, first_number, is_yes, month_start, month_text
from feeledger.functions.dates import month_text_to_date
from feeledger.operators.notes import note_rows
from feeledger.sources import read_table

# Own packaging (the retailer's carry bag) is not a vendor return; LIKE pattern
# on the lower-cased item name, underscore taken literally.
OWN_PACKAGING_LIKE = r"new\_hausmart%bag%"
# Contracted recall rates per unit.
RATE_SCHEDULE = (2.5, 5.0)

# Among parts that share (day, manufacturer, item) the greatest source file
# wins; remaining ties go to the larger quantities, then names, so the choice
# is deterministic.
_TIE_ORDER_SQL = ("src_file DESC, prn_qty DESC NULLS LAST, chargeable_prn_qty DESC NULLS LAST, "
                  "recall_assistance_fee DESC NULLS LAST, entity_name DESC NULLS LAST, "
                  "item_name DESC NULLS LAST, manufacturer DESC NULLS LAST")

_LATEST_PARTS_SQL = f"""
SELECT * FROM recall_parts WHERE duration IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY CAST(duration AS DATE), manufacturer_id, item_id
                           ORDER BY {_TIE_ORDER_SQL}) = 1
"""

RECALL_LINES_SQL = f"""
SELECT CAST(duration AS DATE) AS claim_date, manufacturer_id AS mfr_id, trim(manufacturer) AS mfr, item_id,
       trim(item_name) AS item, contract_id, recall_charge_rs AS rate_contract,
       CAST(coalesce(prn_qty, 0) AS DOUBLE) AS qty, CAST(coalesce(chargeable_prn_qty, 0) AS DOUBLE) AS qty_charged,
       CAST(coalesce(recall_assistance_fee, 0) AS DOUBLE) AS fee, CAST(coalesce(rtv_eligible, 0) AS INTEGER) AS rtv_eligible,
       src_file, coalesce(lower(trim(item_name)) LIKE 'new\\_hausmart%bag%' ESCAPE '\\', false) AS excluded
FROM ({_LATEST_PARTS_SQL}) p
"""

_KEPT = f"WITH recall_lines AS ({RECALL_LINES_SQL}), kept AS (SELECT * FROM recall_lines WHERE NOT excluded)"

RECALL_MONTH_SQL = f"""{_KEPT}
SELECT strftime(claim_date, '%Y-%m') AS month, date_trunc('month', claim_date)::DATE AS month_date, mfr_id,
       min(mfr) AS mfr, item_id, min(item) AS item, min(contract_id) AS contract_id,
       max(rate_contract) AS rate_contract, sum(qty) AS qty, round(sum(fee), 2) AS fee, count(*) AS lines,
       count(*) FILTER (WHERE qty_charged > 0) AS lines_charged, sum(qty_charged) AS qty_charged,
       coalesce(sum(qty) FILTER (WHERE rate_contract IS NULL), 0) AS qty_unrated,
       round(coalesce(sum(fee) FILTER (WHERE rtv_eligible = 0), 0), 2) AS fee_ineligible
FROM kept GROUP BY ALL
"""

RECALL_BY_MANUFACTURER_SQL = f"""WITH recall_month AS ({RECALL_MONTH_SQL})
SELECT mfr_id, min(mfr) AS mfr, round(sum(fee), 2) AS fee, sum(qty) AS qty, sum(qty_charged) AS qty_charged,
       count(DISTINCT item_id) AS items,
       CASE WHEN count(DISTINCT rate_contract) = 1 THEN max(rate_contract)
            WHEN count(DISTINCT rate_contract) = 0 OR sum(qty_charged) = 0 THEN NULL
            ELSE round(sum(fee) / sum(qty_charged), 3) END AS rate
FROM recall_month GROUP BY mfr_id
"""

RECALL_CHECKS_SQL = f"""{_KEPT},
g AS (SELECT *, abs(fee - qty_charged * rate_contract) AS gap FROM kept)
SELECT count(*) AS lines, count(rate_contract) AS rated_lines,
       count(*) FILTER (WHERE rate_contract IS NOT NULL AND gap >= 0.01) AS identity_breaks,
       round(max(gap) FILTER (WHERE rate_contract IS NOT NULL AND gap >= 0.01), 4) AS worst_gap,
       count(*) FILTER (WHERE rate_contract IS NULL) AS unrated_lines,
       coalesce(sum(qty) FILTER (WHERE rate_contract IS NULL), 0) AS unrated_qty,
       round(coalesce(sum(fee) FILTER (WHERE rtv_eligible = 0 AND fee > 0), 0), 2) AS ineligible_fee,
       count(*) FILTER (WHERE rate_contract IS NOT NULL AND rate_contract NOT IN (2.5, 5)) AS off_schedule_lines,
       coalesce(list_sort(list_distinct(list(rate_contract) FILTER (WHERE rate_contract IS NOT NULL
                                                              AND rate_contract NOT IN (2.5, 5)))),
                []::DOUBLE[]) AS off_schedule_rates,
       count(*) FILTER (WHERE qty = 0) AS zero_qty_lines
FROM g
"""

PRN_MONTHLY_SQL = f"""
SELECT date_trunc('month', duration)::DATE AS month_date, manufacturer_id, min(trim(manufacturer)) AS manufacturer,
       entity_name, CAST(sum(prn_qty) AS DOUBLE) AS total_prn_qty
FROM ({_LATEST_PARTS_SQL}) p WHERE manufacturer_id IS NOT NULL
GROUP BY ALL
"""

RECALL_FEE_ESTIMATE_MONTHLY_SQL = f"""{_KEPT},
r AS (SELECT date_trunc('month', claim_date)::DATE AS month_date, mfr_id, sum(qty) AS qty FROM kept GROUP BY ALL),
t AS (SELECT manufacturer_id AS mfr_id, contract_id,
             CAST(nullif(regexp_extract(replace(recall_charges, ',', ''), '[0-9]+(\\.[0-9]+)?', 0), '') AS DOUBLE) AS rate
      FROM contract_master WHERE upper(trim(coalesce(recall_assistance_fees, ''))) = 'YES'
      QUALIFY row_number() OVER (PARTITION BY manufacturer_id
                                 ORDER BY effective_date DESC NULLS LAST, TRY_CAST(contract_id AS BIGINT) DESC NULLS LAST,
                                          contract_id DESC) = 1)
SELECT r.month_date, coalesce(r.mfr_id, t.mfr_id) AS mfr_id, t.contract_id, coalesce(r.qty, 0) AS qty, t.rate,
       coalesce(r.qty, 0) * t.rate AS fee_estimate
FROM r FULL OUTER JOIN t ON r.mfr_id = t.mfr_id
"""


def latest_parts(parts: DataFrame) -> DataFrame:
    """Dated parts, one row per (day, manufacturer, item): the greatest source file wins."""
    w = Window.partitionBy(F.to_date("duration"), "manufacturer_id", "item_id").orderBy(
        F.col("src_file").desc(), F.col("prn_qty").desc_nulls_last(),
        F.col("chargeable_prn_qty").desc_nulls_last(), F.col("recall_assistance_fee").desc_nulls_last(),
        F.col("entity_name").desc_nulls_last(), F.col("item_name").desc_nulls_last(),
        F.col("manufacturer").desc_nulls_last())
    return (parts.where(F.col("duration").isNotNull())
            .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn"))


def _as_double(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("double")


def recall_lines(parts: DataFrame, packaging_like: str = OWN_PACKAGING_LIKE) -> DataFrame:
    """Typed claim lines with own-packaging lines flagged ``excluded``."""
    p = latest_parts(parts)
    excluded = F.coalesce(F.lower(F.trim("item_name")).like(packaging_like), F.lit(False))
    return p.select(
        F.to_date("duration").alias("claim_date"), F.col("manufacturer_id").alias("mfr_id"),
        F.trim("manufacturer").alias("mfr"), "item_id", F.trim("item_name").alias("item"), "contract_id",
        F.col("recall_charge_rs").alias("rate_contract"), _as_double("prn_qty").alias("qty"),
        _as_double("chargeable_prn_qty").alias("qty_charged"), _as_double("recall_assistance_fee").alias("fee"),
        F.coalesce(F.col("rtv_eligible"), F.lit(0)).cast("int").alias("rtv_eligible"), "src_file",
        excluded.alias("excluded"))


def recall_line_notes(lines: DataFrame) -> DataFrame:
    agg = lines.where("excluded").agg(F.count(F.lit(1)).alias("n"), F.sum("qty").alias("q"),
                                      F.sum("fee").alias("f"))
    return note_rows(agg, "recall", "info", "own packaging",
                     F.format_string("%d own-packaging lines (%.0f units, fee %.2f) kept apart",
                                     "n", F.coalesce("q", F.lit(0.0)), F.coalesce("f", F.lit(0.0))),
                     when=F.col("n") > 0)


def recall_month(lines: DataFrame) -> DataFrame:
    kept = lines.where(~F.col("excluded"))
    no_rate = F.col("rate_contract").isNull()
    return (kept.groupBy(month_text("claim_date").alias("month"), month_start("claim_date").alias("month_date"),
                         "mfr_id", "item_id")
            .agg(F.min("mfr").alias("mfr"), F.min("item").alias("item"), F.min("contract_id").alias("contract_id"),
                 F.max("rate_contract").alias("rate_contract"), F.sum("qty").alias("qty"),
                 F.round(F.sum("fee"), 2).alias("fee"), F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col("qty_charged") > 0, 1)).alias("lines_charged"),
                 F.sum("qty_charged").alias("qty_charged"),
                 F.coalesce(F.sum(F.when(no_rate, F.col("qty"))), F.lit(0.0)).alias("qty_unrated"),
                 F.round(F.coalesce(F.sum(F.when(F.col("rtv_eligible") == 0, F.col("fee"))), F.lit(0.0)), 2)
                 .alias("fee_ineligible"))
            .select("month", "month_date", "mfr_id", "mfr", "item_id", "item", "contract_id", "rate_contract",
                    "qty", "fee", "lines", "lines_charged", "qty_charged", "qty_unrated", "fee_ineligible"))


def recall_by_manufacturer(month: DataFrame, frm: str | None = None, to: str | None = None,
                           charged_only: bool = False) -> DataFrame:
    """Manufacturers ranked by fee; a single contract rate when they have one,
    else the quantity-weighted rate sum(fee) / sum(charged quantity)."""
    lo, hi = month_text_to_date(frm), month_text_to_date(to)
    m = month
    if lo is not None:
        m = m.where(F.col("month_date") >= F.lit(lo))
    if hi is not None:
        m = m.where(F.col("month_date") <= F.lit(hi))
    if charged_only:
        m = m.where(F.col("qty_charged") > 0)
    g = m.groupBy("mfr_id").agg(
        F.min("mfr").alias("mfr"), F.sum("fee").alias("_fee"), F.sum("qty").alias("qty"),
        F.sum("qty_charged").alias("qty_charged"), F.countDistinct("item_id").alias("items"),
        F.countDistinct("rate_contract").alias("_rates"), F.max("rate_contract").alias("_rate"))
    rate = (F.when(F.col("_rates") == 1, F.col("_rate"))
            .when((F.col("_rates") == 0) | (F.col("qty_charged") == 0), F.lit(None).cast("double"))
            .otherwise(F.round(F.col("_fee") / F.col("qty_charged"), 3)))
    return g.select("mfr_id", "mfr", F.round("_fee", 2).alias("fee"), "qty", "qty_charged", "items",
                    rate.alias("rate"))


def recall_checks(lines: DataFrame) -> DataFrame:
    kept = lines.where(~F.col("excluded"))
    rated = F.col("rate_contract").isNotNull()
    gap = F.abs(F.col("fee") - F.col("qty_charged") * F.col("rate_contract"))
    brk = rated & (gap >= 0.01)
    off = rated & ~F.col("rate_contract").isin(*RATE_SCHEDULE)
    return kept.agg(
        F.count(F.lit(1)).alias("lines"), F.count("rate_contract").alias("rated_lines"),
        F.count(F.when(brk, 1)).alias("identity_breaks"),
        F.round(F.max(F.when(brk, gap)), 4).alias("worst_gap"),
        F.count(F.when(~rated, 1)).alias("unrated_lines"),
        F.coalesce(F.sum(F.when(~rated, F.col("qty"))), F.lit(0.0)).alias("unrated_qty"),
        F.round(F.coalesce(F.sum(F.when((F.col("rtv_eligible") == 0) & (F.col("fee") > 0), F.col("fee"))),
                           F.lit(0.0)), 2).alias("ineligible_fee"),
        F.count(F.when(off, 1)).alias("off_schedule_lines"),
        F.sort_array(F.collect_set(F.when(off, F.col("rate_contract")))).alias("off_schedule_rates"),
        F.count(F.when(F.col("qty") == 0, 1)).alias("zero_qty_lines"))


def recall_check_notes(checks: DataFrame) -> DataFrame:
    err = note_rows(checks, "recall", "error", "fee identity",
                    F.format_string("%d rated lines break fee = charged quantity x rate (worst gap %.4f)",
                                    "identity_breaks", F.coalesce("worst_gap", F.lit(0.0))),
                    when=F.col("identity_breaks") > 0)
    ok = note_rows(checks, "recall", "info", "fee identity",
                   F.format_string("all %d rated lines satisfy fee = charged quantity x rate", "rated_lines"),
                   when=F.col("identity_breaks") == 0)
    unrated = note_rows(checks, "recall", "warning", "unrated lines",
                        F.format_string("%d of %d lines have no contract rate (%.0f units); their fee is unknown, "
                                        "not zero", "unrated_lines", "lines", "unrated_qty"),
                        when=F.col("unrated_lines") > 0)
    inel = note_rows(checks, "recall", "warning", "charged although ineligible",
                     F.format_string("fee %.2f is charged on lines not eligible for return to vendor",
                                     "ineligible_fee"),
                     when=F.col("ineligible_fee") > 0)
    off = note_rows(checks, "recall", "warning", "off-schedule rates",
                    F.format_string("%d rated lines use rates off the 2.5 / 5 schedule (%s)", "off_schedule_lines",
                                    F.array_join(F.transform("off_schedule_rates", lambda r: r.cast("string")), ", ")),
                    when=F.col("off_schedule_lines") > 0)
    zero = note_rows(checks, "recall", "info", "zero-quantity lines",
                     F.format_string("%d lines carry no returned quantity", "zero_qty_lines"),
                     when=F.col("zero_qty_lines") > 0)
    return err.unionByName(ok).unionByName(unrated).unionByName(inel).unionByName(off).unionByName(zero)


def prn_monthly(parts: DataFrame, entity_tokens: Sequence[str] | None = None) -> DataFrame:
    """Monthly returned quantity per manufacturer and selling entity."""
    p = latest_parts(parts).where(F.col("manufacturer_id").isNotNull())
    if entity_tokens:
        tok = entity_token("entity_name")
        cond = None
        for t in entity_tokens:
            c = F.coalesce(tok.contains(t.upper()), F.lit(False))
            cond = c if cond is None else cond | c
        p = p.where(cond)
    return (p.groupBy(month_start("duration").alias("month_date"), "manufacturer_id", "entity_name")
            .agg(F.min(F.trim("manufacturer")).alias("manufacturer"),
                 F.sum("prn_qty").cast("double").alias("total_prn_qty"))
            .select("month_date", "manufacturer_id", "manufacturer", "entity_name", "total_prn_qty"))


def recall_terms(contracts: DataFrame) -> DataFrame:
    """Per manufacturer the recall clause of its latest contract with the clause on."""
    w = Window.partitionBy("manufacturer_id").orderBy(
        F.col("effective_date").desc_nulls_last(), F.col("contract_id").try_cast("long").desc_nulls_last(),
        F.col("contract_id").desc())
    return (contracts.where(is_yes("recall_assistance_fees"))
            .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select(F.col("manufacturer_id").alias("mfr_id"), "contract_id",
                    first_number("recall_charges").alias("rate")))


def recall_fee_estimate_monthly(lines: DataFrame, contracts: DataFrame) -> DataFrame:
    """Returned quantity x contract recall charge per month and manufacturer,
    keeping manufacturers found on either side."""
    r = (lines.where(~F.col("excluded"))
         .groupBy(month_start("claim_date").alias("month_date"), "mfr_id").agg(F.sum("qty").alias("qty")))
    t = recall_terms(contracts).withColumnRenamed("mfr_id", "_t_mfr")
    j = r.join(t, r["mfr_id"] == t["_t_mfr"], "full")
    qty = F.coalesce(F.col("qty"), F.lit(0.0))
    return j.select("month_date", F.coalesce("mfr_id", "_t_mfr").alias("mfr_id"), "contract_id",
                    qty.alias("qty"), "rate", (qty * F.col("rate")).alias("fee_estimate"))


def load_recall_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return recall_lines(read_table(spark, data_dir, "recall_parts"))


def run_recall_lines(spark, data_dir):
    return load_recall_lines(spark, data_dir)


def run_recall_month(spark, data_dir):
    return recall_month(load_recall_lines(spark, data_dir))


def run_recall_by_manufacturer(spark, data_dir):
    return recall_by_manufacturer(run_recall_month(spark, data_dir))


def run_recall_checks(spark, data_dir):
    return recall_checks(load_recall_lines(spark, data_dir))


def run_prn_monthly(spark, data_dir):
    return prn_monthly(read_table(spark, data_dir, "recall_parts"))


def run_recall_fee_estimate_monthly(spark, data_dir):
    return recall_fee_estimate_monthly(load_recall_lines(spark, data_dir),
                                       read_table(spark, data_dir, "contract_master"))


def recall_month_total(month: DataFrame) -> DataFrame:
    """Per month: totals, charged manufacturers and items, and the effective rate."""
    charged = F.col("qty_charged") > 0
    return month.groupBy("month").agg(
        F.min("month_date").alias("month_date"), F.round(F.sum("fee"), 2).alias("fee"), F.sum("qty").alias("qty"),
        F.sum("qty_charged").alias("qty_charged"), F.sum("qty_unrated").alias("qty_unrated"),
        F.sum("lines").alias("lines"), F.sum("lines_charged").alias("lines_charged"),
        F.countDistinct(F.when(charged, F.col("mfr_id"))).alias("mfrs_charged"),
        F.countDistinct(F.when(charged, F.col("item_id"))).alias("items_charged"),
        F.round(F.try_divide(F.sum("fee"), F.sum("qty_charged")), 2).alias("rate_eff"))


def recall_rate(lines: DataFrame) -> DataFrame:
    """Rate histogram over kept lines: rates are grouping keys, never summed."""
    return (lines.where(~F.col("excluded")).groupBy(F.col("rate_contract").alias("rate"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("qty").alias("qty"),
                 F.round(F.sum("fee"), 2).alias("fee"), F.countDistinct("contract_id").alias("contracts")))


RECALL_MONTH_TOTAL_SQL = f"""WITH m AS ({RECALL_MONTH_SQL})
SELECT month, min(month_date) AS month_date, round(sum(fee), 2) AS fee, sum(qty) AS qty,
       sum(qty_charged) AS qty_charged, sum(qty_unrated) AS qty_unrated, sum(lines) AS lines,
       sum(lines_charged) AS lines_charged, count(DISTINCT mfr_id) FILTER (WHERE qty_charged > 0) AS mfrs_charged,
       count(DISTINCT item_id) FILTER (WHERE qty_charged > 0) AS items_charged,
       round(sum(fee) / nullif(sum(qty_charged), 0), 2) AS rate_eff
FROM m GROUP BY month
"""


def run_recall_month_total(spark, data_dir):
    return recall_month_total(run_recall_month(spark, data_dir))
