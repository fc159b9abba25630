"""Data-quality probes over the raw tables, each a small aggregate:
source row gates, fan-out probes, recall totals drift, clause value audit,
keyword dominance, category taxonomy alignment and campaign-type probe."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.operators.scalars import with_scalars
from feeledger.functions import plain_decimal
from feeledger.sources import read_table


def source_row_gate(sources: dict[str, DataFrame], min_rows: int = 1) -> DataFrame:
    """Rows per source and whether the source passes the gate before extraction."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("source"), "rows")
             for n, df in sources.items()]
    return reduce(lambda a, b: a.unionByName(b), parts).withColumn("ok", F.col("rows") >= min_rows)


def fan_out_probes(fee: DataFrame, links: DataFrame, invoices: DataFrame) -> DataFrame:
    """Keys that would multiply rows in a join: manufacturers per item, per
    contract, and payments per invoice. One row per probe with the number of
    keys over one and the largest fan-out."""
    def probe(name, df, key, val):
        g = df.groupBy(key).agg(F.countDistinct(val).alias("n"))
        return g.agg(F.count(F.when(F.col("n") > 1, 1)).alias("keys_over_one"), F.max("n").alias("max_fan_out"),
                     F.count(F.lit(1)).alias("keys")).select(F.lit(name).alias("probe"), "keys", "keys_over_one",
                                                             "max_fan_out")
    return (probe("manufacturers per item", fee, "variant_id", "manufacturer_id_x")
            .unionByName(probe("manufacturers per contract",
                               links.where(F.col("mapping_type") == "MANUFACTURER"), "contract_id", "mapped_id"))
            .unionByName(probe("payments per invoice", invoices, "invoice_id", "payment_id")))


def recall_drift(lines: DataFrame, min_share: float = 0.01, max_drift: float = 1.0) -> DataFrame:
    """Share of chargeable quantity and the drift between the fee total and
    charged quantity x rate; flags a share below 1 percent or a drift of 1 or more."""
    kept = lines.where(~F.col("excluded"))
    a = kept.agg(F.sum("qty").alias("qty"), F.sum("qty_charged").alias("qty_charged"),
                 F.sum("fee").alias("fee"),
                 F.sum(F.col("qty_charged") * F.coalesce("rate_contract", F.lit(0.0))).alias("expected"))
    share = F.try_divide(F.col("qty_charged"), F.col("qty"))
    drift = F.abs(F.col("fee") - F.col("expected"))
    return a.select("qty", "qty_charged", share.alias("chargeable_share"), F.round("fee", 2).alias("fee"),
                    F.round("expected", 2).alias("expected_fee"), F.round(drift, 4).alias("drift"),
                    (F.coalesce(share, F.lit(0.0)) < min_share).alias("low_share"),
                    (drift >= max_drift).alias("drifted"))


MONEY_QUESTIONS = ("kam_monthly_charge_rs", "recall_charge_per_unit", "ads_spend_pct", "sp_aligned_margin_pct",
                   "fill_rate_threshold_pct", "fill_rate_penalty_pct")


def clause_value_audit(values: DataFrame) -> DataFrame:
    """Per question and trimmed value: answers, and whether a money or percent
    question's value is not a plain number."""
    v = values.withColumn("v", F.trim("value"))
    return (v.groupBy("question_id", "v").agg(F.count(F.lit(1)).alias("answers"),
                                               F.countDistinct("contract_id").alias("contracts"))
            .withColumn("non_numeric", F.col("question_id").isin(*MONEY_QUESTIONS) & plain_decimal("v").isNull())
            .withColumnRenamed("v", "value"))


def keyword_dominance(kc: DataFrame) -> DataFrame:
    """How clearly one product type dominates each keyword."""
    return kc.agg(F.count(F.lit(1)).alias("keywords"), F.avg("share").alias("avg_share"),
                  F.count(F.when(F.col("share") >= 0.5, 1)).alias("majority_keywords"),
                  F.median("share").alias("median_share"))


def taxonomy_alignment(order_lines: DataFrame) -> DataFrame:
    """Per level-2 category name: distinct level-1 and level-0 parents (more than
    one means the name is ambiguous) and its products."""
    return (order_lines.groupBy(F.col("l2_category").alias("l2"))
            .agg(F.countDistinct("l1_category").alias("l1_parents"), F.countDistinct("l0_category").alias("l0_parents"),
                 F.countDistinct("product_id").alias("products"))
            .withColumn("ambiguous", (F.col("l1_parents") > 1) | (F.col("l0_parents") > 1)))


def mapping_coverage(order_lines: DataFrame) -> DataFrame:
    """Percent of products with a full category path."""
    p = order_lines.groupBy("product_id").agg(
        F.max(F.col("l0_category").isNotNull() & F.col("l1_category").isNotNull()
              & F.col("l2_category").isNotNull()).alias("mapped"))
    return p.agg(F.count(F.lit(1)).alias("products"), F.count(F.when(F.col("mapped"), 1)).alias("mapped"),
                 F.round(100.0 * F.count(F.when(F.col("mapped"), 1)) / F.count(F.lit(1)), 2).alias("pct_mapped"))


def campaign_type_probe(ads: DataFrame) -> DataFrame:
    """Rows, campaigns and spend per campaign-type literal of the ad fact."""
    return ads.groupBy("campaign_type").agg(F.count(F.lit(1)).alias("rows"),
                                            F.countDistinct("campaign_id").alias("campaigns"),
                                            F.sum("budget_consumed").alias("spend"))


CAMPAIGN_TYPE_PROBE_SQL = """
SELECT campaign_type, count(*) AS rows, count(DISTINCT campaign_id) AS campaigns, sum(budget_consumed) AS spend
FROM ads_daily GROUP BY 1
"""

TAXONOMY_ALIGNMENT_SQL = """
SELECT l2_category AS l2, count(DISTINCT l1_category) AS l1_parents, count(DISTINCT l0_category) AS l0_parents,
       count(DISTINCT product_id) AS products,
       count(DISTINCT l1_category) > 1 OR count(DISTINCT l0_category) > 1 AS ambiguous
FROM order_lines GROUP BY 1
"""


def run_campaign_type_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign_type_probe(read_table(spark, data_dir, "ads_daily"))


def run_taxonomy_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return taxonomy_alignment(read_table(spark, data_dir, "order_lines"))


def run_fan_out_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    return fan_out_probes(read_table(spark, data_dir, "fee_actuals"), read_table(spark, data_dir, "contract_links"),
                          read_table(spark, data_dir, "vendor_invoices"))


def run_recall_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    from feeledger.plans.recall import load_recall_lines
    return recall_drift(load_recall_lines(spark, data_dir))


def run_clause_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    from feeledger.plans.answers import load_values
    return clause_value_audit(load_values(spark, data_dir))


def null_profile(df: DataFrame) -> DataFrame:
    """Rows and NULL count per column, in one pass: (column, rows, nulls)."""
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count(F.when(F.col(f"`{c}`").isNull(), 1)).alias(f"n{i}") for i, c in enumerate(cols)])
    pairs = ", ".join(f"'{c}', n{i}" for i, c in enumerate(cols))
    return row.selectExpr("_rows AS rows", f"stack({len(cols)}, {pairs}) AS (column, nulls)") \
        .select("column", "rows", "nulls")


def numeric_profile(df: DataFrame) -> DataFrame:
    """count, mean, stddev, min and max of every numeric column, in one pass."""
    num = [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "long", "integer", "float",
                                                                         "short", "decimal")]
    aggs = []
    for i, c in enumerate(num):
        col = F.col(f"`{c}`").cast("double")
        aggs += [F.count(col).alias(f"c{i}"), F.avg(col).alias(f"a{i}"), F.stddev(col).alias(f"s{i}"),
                 F.min(col).alias(f"lo{i}"), F.max(col).alias(f"hi{i}")]
    row = df.agg(*aggs)
    parts = ", ".join(f"'{c}', c{i}, a{i}, s{i}, lo{i}, hi{i}" for i, c in enumerate(num))
    return row.selectExpr(f"stack({len(num)}, {parts}) AS (column, count, mean, stddev, min, max)")


def shares(df: DataFrame, value: str, digits: int = 1) -> DataFrame:
    """Each row's percent share of the column total (rounded), via a one-row total."""
    total = df.agg(F.sum(value).alias("_total"))
    return (with_scalars(df, total)
            .withColumn("pct", F.round(F.try_divide(100.0 * F.col(value), F.col("_total")), digits)).drop("_total"))


def _drift_sql() -> str:
    from feeledger.plans.recall import RECALL_LINES_SQL
    return f"""WITH l AS ({RECALL_LINES_SQL}),
a AS (SELECT sum(qty) AS qty, sum(qty_charged) AS qty_charged, sum(fee) AS fee,
             sum(qty_charged * coalesce(rate_contract, 0)) AS expected FROM l WHERE NOT excluded)
SELECT qty, qty_charged, CASE WHEN qty = 0 THEN NULL ELSE qty_charged / qty END AS chargeable_share,
       round(fee, 2) AS fee, round(expected, 2) AS expected_fee, round(abs(fee - expected), 4) AS drift,
       coalesce(CASE WHEN qty = 0 THEN NULL ELSE qty_charged / qty END, 0) < 0.01 AS low_share,
       abs(fee - expected) >= 1.0 AS drifted
FROM a
"""


RECALL_DRIFT_SQL = _drift_sql()

FAN_OUT_PROBES_SQL = """
WITH p1 AS (SELECT variant_id, count(DISTINCT manufacturer_id_x) AS n FROM fee_actuals GROUP BY 1),
p2 AS (SELECT contract_id, count(DISTINCT mapped_id) AS n FROM contract_links WHERE mapping_type = 'MANUFACTURER'
       GROUP BY 1),
p3 AS (SELECT invoice_id, count(DISTINCT payment_id) AS n FROM vendor_invoices GROUP BY 1)
SELECT 'manufacturers per item' AS probe, count(*) AS keys, count(*) FILTER (WHERE n > 1) AS keys_over_one,
       max(n) AS max_fan_out FROM p1
UNION ALL SELECT 'manufacturers per contract', count(*), count(*) FILTER (WHERE n > 1), max(n) FROM p2
UNION ALL SELECT 'payments per invoice', count(*), count(*) FILTER (WHERE n > 1), max(n) FROM p3
"""


def run_keyword_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    from feeledger.plans.marketing import run_keyword_category
    return keyword_dominance(run_keyword_category(spark, data_dir))


def run_mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return mapping_coverage(read_table(spark, data_dir, "order_lines"))


MAPPING_COVERAGE_SQL = """
WITH p AS (SELECT product_id, bool_or(l0_category IS NOT NULL AND l1_category IS NOT NULL
                                      AND l2_category IS NOT NULL) AS mapped FROM order_lines GROUP BY 1)
SELECT count(*) AS products, count(*) FILTER (WHERE mapped) AS mapped,
       round(100.0 * count(*) FILTER (WHERE mapped) / count(*), 2) AS pct_mapped
FROM p
"""
