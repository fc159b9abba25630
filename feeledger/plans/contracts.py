"""Contract export: load with a duplicate gate, the typed contract list and
the clause-adoption, dimension, term and timeline rollups.

The contract table is small (about a thousand rows), but every job is still
written as plain DataFrame aggregations; the long-format rollups unpivot
once and aggregate in one pass instead of one query per clause.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.operators.scalars import with_scalars
from feeledger.functions import is_yes, is_no, norm_key, plain_decimal
from feeledger.functions.keys import contains_literal
from feeledger.operators.notes import note_rows
from feeledger.sources import read_table

DATE_COLUMNS = ("execution_date", "effective_date", "updated_at")

SHORT_FORMS = ("kam", "po", "pod", "rm", "rtv", "sp")


def _words(column: str) -> str:
    """A column name as a label: 'kam_support_enable' gives 'KAM support'."""
    name = column.removesuffix("_enabled").removesuffix("_enable").removesuffix("_percent")
    words = " ".join(w.upper() if w in SHORT_FORMS else w for w in name.split("_"))
    return words[0].upper() + words[1:]


def _unit(column: str | None) -> str | None:
    if column is None:
        return None
    return "days" if "days" in column else "Rs" if column.endswith("charges") else "%"


# Switch columns of the clauses, each with the column of its value where it has one.
CLAUSE_VALUES = {
    "kam_support": "kam_charges",
    "recall_assistance_fees": "recall_charges",
    "early_pay_enable": None,
    "advance_payment": None,
    "defective_product_penalty": None,
    "fill_rate_penalty": "fill_rate_penalty_percent",
    "po_clubbing": "po_clubbing_penalty",
    "complaints_penalty_enable": None,
    "complaints_penalty_festive": None,
    "quality_check_penalty_festive_enable": "quality_check_penalty_festive_percent",
    "delivery_timeline_default_festive": None,
    "ullage_enable": "ullage_threshold_percent",
    "damages_lost_provision": "damage_tolerance_percent",
    "right_to_set_off": None,
    "pod_aligned": None,
    "sp_benchmarking": "sp_benchmark_aligned_rm_percent",
    "min_ads_spend_enabled": "min_ads_spend_value_percent",
    "target_based_incentives": None,
    "purchase_margin_off_invoice_enable": None,
}
# (clause key, label, group, switch column, value column, unit)
CLAUSES = [(c, _words(c), "With a value" if v else "Yes or no", c, v, _unit(v)) for c, v in CLAUSE_VALUES.items()]

# Descriptive columns broken down on their own: (column, label).
CONTRACT_DIMS = [(c, _words(c)) for c in (
    "company_buyer_name", "contract_state", "type_of_purchase", "valid_until_cancelled", "payout_frequency",
    "purchase_margin_computation", "damage_price_based_on", "min_ads_basis")]

# Negotiated numeric terms kept as value -> count distributions: (column, label, unit).
CONTRACT_TERMS = [(c, _words(c), _unit(c)) for c in (
    "fill_rate_threshold_percent", "fill_rate_penalty_percent", "damage_tolerance_percent",
    "damage_percent_landing_price", "sp_benchmark_aligned_rm_percent", "min_ads_spend_value_percent",
    "rtv_days", "rtv_days_max", "credit_days_purchaser", "credit_days_brand_fund", "credit_days_ads_business")]

# Columns of the contract export in their order; optional ones missing from an
# export are added as NULL text.
EXPORT_COLUMNS = [
    "contract_id", "manufacturer_id", "manufacturer", "company_buyer_name", "contract_state", "type_of_purchase",
    "execution_date", "effective_date", "updated_at", "valid_until_cancelled", "payout_frequency",
    "purchase_margin_computation", "damage_price_based_on", "min_ads_basis", "kam_support", "kam_charges",
    "recall_assistance_fees", "recall_charges", "early_pay_enable", "advance_payment",
    "defective_product_penalty", "fill_rate_penalty", "fill_rate_threshold_percent", "fill_rate_penalty_percent",
    "po_clubbing", "po_clubbing_penalty", "complaints_penalty_enable", "damages_lost_provision",
    "damage_tolerance_percent", "right_to_set_off", "sp_benchmarking", "sp_benchmark_aligned_rm_percent",
    "min_ads_spend_enabled", "min_ads_spend_value_percent", "rtv_days", "credit_days_purchaser", "clause_comments",
]
REQUIRED_COLUMNS = ("contract_id", "manufacturer_id", "manufacturer", "contract_state")


class DuplicateContracts(ValueError):
    """The export repeats contract ids; nothing is written."""

    def __init__(self, duplicate_rows: int):
        super().__init__(f"contract export rejected: {duplicate_rows} rows share a contract_id with another row")
        self.duplicate_rows = duplicate_rows


def conform_contracts(raw: DataFrame) -> DataFrame:
    """All columns as text except the three dates; missing optional columns as NULL."""
    missing = [c for c in REQUIRED_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"contract export lacks required columns {missing}")
    cols = []
    for c in EXPORT_COLUMNS:
        if c in raw.columns:
            cols.append(F.col(c).cast("timestamp_ntz" if c in DATE_COLUMNS else "string").alias(c))
        else:
            cols.append(F.lit(None).cast("timestamp_ntz" if c in DATE_COLUMNS else "string").alias(c))
    extra = [F.col(c).cast("string") for c in raw.columns if c not in EXPORT_COLUMNS]
    return raw.select(*cols, *extra)


def duplicate_id_rows(df: DataFrame) -> DataFrame:
    """One-row count of rows whose contract_id occurs more than once."""
    return (df.groupBy("contract_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("duplicate_rows")))


def contract_load(raw: DataFrame, check_duplicates: bool = True) -> DataFrame:
    """The contract table with a normalised manufacturer key.

    Raises :class:`DuplicateContracts` when any contract_id repeats; the
    check is a single aggregated number brought back to the driver.
    """
    df = conform_contracts(raw)
    if check_duplicates:
        dup = duplicate_id_rows(df).first()["duplicate_rows"]
        if dup:
            raise DuplicateContracts(int(dup))
    return df.withColumn("mfr_key", norm_key("manufacturer"))


def contract_list(contracts: DataFrame) -> DataFrame:
    """One row per contract with typed terms, clause flags and the count of clauses on."""
    present = [e for _k, _l, _g, e, _v, _u in CLAUSES if e in contracts.columns]
    enabled = reduce(lambda a, b: a + b, [F.when(is_yes(c), 1).otherwise(0) for c in present], F.lit(0))
    key = F.col("mfr_key") if "mfr_key" in contracts.columns else norm_key("manufacturer")
    return contracts.select(
        F.col("contract_id").cast("string").alias("contract_id"), F.col("manufacturer_id").alias("mfr_id"),
        F.col("manufacturer").alias("mfr"), key.alias("mfr_key"), "contract_state",
        F.to_date("execution_date").alias("execution_date"), F.to_date("effective_date").alias("effective_date"),
        "type_of_purchase", plain_decimal("rtv_days").alias("rtv_days"),
        plain_decimal("credit_days_purchaser").alias("credit_days"),
        plain_decimal("kam_charges").alias("kam_charges"),
        is_yes("kam_support").alias("has_kam"), is_yes("recall_assistance_fees").alias("has_recall"),
        is_yes("defective_product_penalty").alias("has_defect_penalty"),
        is_yes("fill_rate_penalty").alias("has_fill_rate_penalty"),
        is_yes("sp_benchmarking").alias("has_sp_benchmarking"),
        is_yes("min_ads_spend_enabled").alias("has_min_ads"),
        enabled.cast("int").alias("clauses_enabled"))


CLAUSE_FLAGS = ("has_kam", "has_recall", "has_defect_penalty", "has_fill_rate_penalty",
                "has_sp_benchmarking", "has_min_ads")


def contract_search(clist: DataFrame, contract_state: str | None = None, type_of_purchase: str | None = None,
                    clause: str | None = None, search: str | None = None) -> DataFrame:
    """Filtered contract list with the match count and KAM total on every row."""
    df = clist
    if contract_state:
        df = df.where(F.col("contract_state") == contract_state)
    if type_of_purchase:
        df = df.where(F.col("type_of_purchase") == type_of_purchase)
    if clause:
        if clause not in CLAUSE_FLAGS:
            raise ValueError(f"clause must be one of {CLAUSE_FLAGS}")
        df = df.where(F.col(clause))
    if search is not None and search.strip():
        df = df.where(contains_literal("mfr", search) | (F.col("contract_id") == search.strip()))
    totals = df.agg(F.count(F.lit(1)).alias("matches"), F.sum("kam_charges").alias("kam_total"))
    return with_scalars(df.select("contract_id", "mfr", "contract_state", "clauses_enabled"), totals)


def contract_clauses(contracts: DataFrame) -> DataFrame:
    """Adoption per clause: enabled, declined, not set, percent, approved and modal value.

    The catalogue is unpivoted into (clause, switch, value) rows so one
    aggregation serves every clause; clauses missing from the export are
    left out (see :func:`missing_clause_notes`).
    """
    present = [c for c in CLAUSES if c[3] in contracts.columns]
    approved = F.col("contract_state") == "APPROVED"
    stacked = reduce(lambda a, b: a.unionByName(b), [
        contracts.select(F.lit(k).alias("clause"), F.lit(lab).alias("label"), F.lit(g).alias("clause_group"),
                         F.lit(e).alias("enable_col"), F.lit(v or "").alias("value_col"),
                         F.lit(u or "").alias("unit"), F.col(e).cast("string").alias("_sw"),
                         (F.col(v).cast("string") if v and v in contracts.columns
                          else F.lit(None).cast("string")).alias("_val"), approved.alias("_appr"))
        for k, lab, g, e, v, u in present])
    yes, no = is_yes("_sw"), is_no("_sw")
    agg = stacked.groupBy("clause", "label", "clause_group", "enable_col", "value_col", "unit").agg(
        F.count(F.when(yes, 1)).alias("enabled"), F.count(F.when(no, 1)).alias("declined"),
        F.count(F.when(~yes & ~no, 1)).alias("not_set"), F.count(F.lit(1)).alias("contracts"),
        F.count(F.when(yes & F.col("_appr"), 1)).alias("enabled_approved"))
    modal = (stacked.where(yes & F.col("_val").isNotNull()).groupBy("clause", "_val").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("clause").agg(F.min(F.struct((-F.col("n")).alias("n"), F.col("_val").alias("v")))["v"]
                                    .alias("modal_value")))
    out = agg.join(modal, "clause", "left")
    return out.select("clause", "label", "clause_group", "enable_col", "value_col", "unit",
                      F.col("enabled").cast("int"), F.col("declined").cast("int"), F.col("not_set").cast("int"),
                      F.col("contracts").cast("int"),
                      F.round(F.try_divide(100.0 * F.col("enabled"), F.col("contracts")), 1).alias("pct_enabled"),
                      F.col("enabled_approved").cast("int"), "modal_value")


def missing_clause_notes(contracts: DataFrame) -> DataFrame:
    spark = contracts.sparkSession
    missing = [(e, lab) for _k, lab, _g, e, _v, _u in CLAUSES if e not in contracts.columns]
    rows = spark.createDataFrame(missing or [("", "")], "col string, label string").where(F.col("col") != "")
    return note_rows(rows, "contracts", "warning", "missing clause column",
                     F.format_string("clause column %s is missing from the export; '%s' is left out",
                                     "col", "label"))


def contract_dims(contracts: DataFrame) -> DataFrame:
    """Contracts, manufacturers and approved contracts per value of each descriptive column."""
    present = [(c, lab) for c, lab in CONTRACT_DIMS if c in contracts.columns]
    stacked = reduce(lambda a, b: a.unionByName(b), [
        contracts.select(F.lit(c).alias("dim"), F.lit(lab).alias("label"),
                         F.coalesce(F.nullif(F.nullif(F.trim(F.col(c).cast("string")), F.lit("")), F.lit("NaN")),
                                    F.lit("Not set")).alias("value"), "manufacturer_id", "contract_state")
        for c, lab in present])
    return stacked.groupBy("dim", "label", "value").agg(
        F.count(F.lit(1)).cast("int").alias("contracts"), F.countDistinct("manufacturer_id").cast("int").alias("mfrs"),
        F.count(F.when(F.col("contract_state") == "APPROVED", 1)).cast("int").alias("approved"))


def contract_terms(contracts: DataFrame) -> DataFrame:
    """Value -> count distribution of each numeric term ('NaN' and non-numbers dropped)."""
    present = [(c, lab, u) for c, lab, u in CONTRACT_TERMS if c in contracts.columns]
    stacked = reduce(lambda a, b: a.unionByName(b), [
        contracts.select(F.lit(c).alias("term"), F.lit(lab).alias("label"), F.lit(u).alias("unit"),
                         plain_decimal(c).alias("value"), "contract_state")
        for c, lab, u in present])
    return (stacked.where(F.col("value").isNotNull()).groupBy("term", "label", "unit", "value")
            .agg(F.count(F.lit(1)).cast("int").alias("contracts"),
                 F.count(F.when(F.col("contract_state") == "APPROVED", 1)).cast("int").alias("approved")))


def contract_timeline(contracts: DataFrame) -> DataFrame:
    d = F.to_date("execution_date")
    return (contracts.where(F.col("execution_date").isNotNull())
            .groupBy(F.date_format(d, "yyyy-MM").alias("month"), F.trunc(d, "month").alias("month_date"),
                     "contract_state")
            .agg(F.count(F.lit(1)).alias("contracts"), F.countDistinct("manufacturer_id").alias("mfrs")))


CONTRACT_LOAD_SQL = ("SELECT *, trim(regexp_replace(upper(manufacturer), '\\s+', ' ', 'g')) AS mfr_key "
                     "FROM contract_master")

_YES = "upper(trim(coalesce({c}, ''))) = 'YES'"
_NUM = ("CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        "THEN CAST(trim({c}) AS DOUBLE) END")
_TWELVE = ["kam_support", "recall_assistance_fees", "early_pay_enable", "advance_payment",
           "defective_product_penalty", "fill_rate_penalty", "po_clubbing", "complaints_penalty_enable",
           "damages_lost_provision", "right_to_set_off", "sp_benchmarking", "min_ads_spend_enabled"]

CONTRACT_LIST_SQL = f"""
SELECT contract_id, manufacturer_id AS mfr_id, manufacturer AS mfr,
       trim(regexp_replace(upper(manufacturer), '\\s+', ' ', 'g')) AS mfr_key, contract_state,
       CAST(execution_date AS DATE) AS execution_date, CAST(effective_date AS DATE) AS effective_date,
       type_of_purchase, {_NUM.format(c='rtv_days')} AS rtv_days,
       {_NUM.format(c='credit_days_purchaser')} AS credit_days, {_NUM.format(c='kam_charges')} AS kam_charges,
       {_YES.format(c='kam_support')} AS has_kam, {_YES.format(c='recall_assistance_fees')} AS has_recall,
       {_YES.format(c='defective_product_penalty')} AS has_defect_penalty,
       {_YES.format(c='fill_rate_penalty')} AS has_fill_rate_penalty,
       {_YES.format(c='sp_benchmarking')} AS has_sp_benchmarking,
       {_YES.format(c='min_ads_spend_enabled')} AS has_min_ads,
       CAST({' + '.join('CASE WHEN ' + _YES.format(c=c) + ' THEN 1 ELSE 0 END' for c in _TWELVE)} AS INTEGER)
         AS clauses_enabled
FROM contract_master
"""

CONTRACT_SEARCH_SQL = f"""WITH l AS ({CONTRACT_LIST_SQL})
SELECT contract_id, mfr, contract_state, clauses_enabled, count(*) OVER () AS matches,
       sum(kam_charges) OVER () AS kam_total
FROM l
"""


def load_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract_load(read_table(spark, data_dir, "contract_master"), check_duplicates=False)


def run_contract_load(spark, data_dir):
    return contract_load(read_table(spark, data_dir, "contract_master"))


def run_contract_list(spark, data_dir):
    return contract_list(load_contracts(spark, data_dir))


def run_contract_search(spark, data_dir):
    return contract_search(run_contract_list(spark, data_dir))


CONTRACT_TIMELINE_SQL = """
SELECT strftime(CAST(execution_date AS DATE), '%Y-%m') AS month,
       date_trunc('month', CAST(execution_date AS DATE))::DATE AS month_date, contract_state,
       count(*) AS contracts, count(DISTINCT manufacturer_id) AS mfrs
FROM contract_master WHERE execution_date IS NOT NULL GROUP BY ALL
"""


def run_contract_clauses(spark, data_dir):
    return contract_clauses(load_contracts(spark, data_dir))


def run_contract_dims(spark, data_dir):
    return contract_dims(load_contracts(spark, data_dir))


def run_contract_terms(spark, data_dir):
    return contract_terms(load_contracts(spark, data_dir))


def run_contract_timeline(spark, data_dir):
    return contract_timeline(load_contracts(spark, data_dir))
