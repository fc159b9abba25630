"""Data-quality jobs over the raw extracts: grain duplicates, period coverage
and per-file provenance. Each returns figures as rows plus optional notes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.functions import month_text
from feeledger.operators.notes import note_rows
from feeledger.sources import read_table

FEE_GRAIN = ["_day", "manufacturer_id_x", "outlet_id", "facility_id", "variant_id", "mrp_threshold",
             "contract_state", "product_type", "bucket", "fee_amt"]

FEE_GRAIN_DUPLICATES_SQL = """
WITH g AS (SELECT CAST(insert_ds_ist AS DATE) AS d, manufacturer_id_x, outlet_id, facility_id, variant_id,
                  mrp_threshold, contract_state, product_type, bucket, fee_amt,
                  count(*) AS n, sum(sat_fee_applicable) AS fee
           FROM fee_actuals GROUP BY ALL)
SELECT count(*) AS grains, sum(n) AS rows, count(*) FILTER (WHERE n > 1) AS dup_grains,
       sum(n) - count(*) AS extra_rows, round(coalesce(sum(fee * (n - 1) / n), 0), 2) AS dup_fee
FROM g
"""


def fee_grain_duplicates(fee_actuals: DataFrame) -> DataFrame:
    """How many grains of the fee extract repeat and the fee the repeats add.

    groupBy treats NULL keys as equal, as the grain requires.
    """
    g = (fee_actuals.withColumn("_day", F.to_date("insert_ds_ist")).groupBy(*FEE_GRAIN)
         .agg(F.count(F.lit(1)).alias("n"), F.sum("sat_fee_applicable").alias("fee")))
    return g.agg(F.count(F.lit(1)).alias("grains"), F.sum("n").alias("rows"),
                 F.count(F.when(F.col("n") > 1, 1)).alias("dup_grains"),
                 (F.sum("n") - F.count(F.lit(1))).alias("extra_rows"),
                 F.round(F.coalesce(F.sum(F.col("fee") * (F.col("n") - 1) / F.col("n")), F.lit(0.0)), 2)
                 .alias("dup_fee"))


def grain_notes(dups: DataFrame) -> DataFrame:
    return note_rows(dups, "sat", "error", "duplicate grain",
                     F.format_string("%d fee grains repeat (%d extra rows, %.2f fee counted twice)",
                                     "dup_grains", "extra_rows", "dup_fee"),
                     when=F.col("dup_grains") > 0)


def _days(df: DataFrame, dataset: str, ts: str) -> DataFrame:
    return (df.where(F.col(ts).isNotNull()).select(F.lit(dataset).alias("dataset"), F.to_date(ts).alias("day"))
            .distinct())


PERIOD_COVERAGE_SQL = """
WITH d AS (SELECT DISTINCT 'fee' AS dataset, CAST(insert_ds_ist AS DATE) AS day FROM fee_actuals
           WHERE insert_ds_ist IS NOT NULL
           UNION SELECT DISTINCT 'defects', CAST(duration AS DATE) FROM complaint_returns WHERE duration IS NOT NULL
           UNION SELECT DISTINCT 'recall', CAST(duration AS DATE) FROM recall_parts WHERE duration IS NOT NULL),
a AS (SELECT dataset, min(day) AS first_day, max(day) AS last_day, count(*) AS days,
             list(DISTINCT strftime(day, '%Y-%m')) AS present FROM d GROUP BY dataset)
SELECT dataset, strftime(first_day, '%Y-%m') AS first_month, strftime(last_day, '%Y-%m') AS last_month,
       len(present) AS months,
       list_sort(list_filter([strftime(m, '%Y-%m') FOR m IN
                  generate_series(date_trunc('month', first_day), date_trunc('month', last_day), INTERVAL 1 MONTH)],
                  lambda x: NOT list_contains(present, x))) AS missing_months,
       date_diff('day', first_day, last_day) + 1 - days AS missing_days
FROM a
"""


def period_coverage(datasets: dict[str, DataFrame]) -> DataFrame:
    """Per dataset: first and last month, months present, missing months and days.

    ``datasets`` maps a name to a DataFrame with a single ``day`` column of
    distinct days; the work is one aggregate over distinct days.
    """
    days = reduce(lambda a, b: a.unionByName(b),
                  [df.select(F.lit(name).alias("dataset"), "day") for name, df in datasets.items()])
    a = days.groupBy("dataset").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                                    F.countDistinct("day").alias("days"),
                                    F.collect_set(F.date_format("day", "yyyy-MM")).alias("_present"))
    spine = F.transform(F.sequence(F.trunc("first_day", "month"), F.trunc("last_day", "month"),
                                   F.expr("INTERVAL 1 MONTH")), lambda m: F.date_format(m, "yyyy-MM"))
    return a.select("dataset", F.date_format("first_day", "yyyy-MM").alias("first_month"),
                    F.date_format("last_day", "yyyy-MM").alias("last_month"),
                    F.size("_present").cast("long").alias("months"),
                    F.sort_array(F.array_except(spine, F.col("_present"))).alias("missing_months"),
                    (F.datediff("last_day", "first_day") + 1 - F.col("days")).cast("long").alias("missing_days"))


def run_period_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_coverage({
        "fee": _days(read_table(spark, data_dir, "fee_actuals"), "fee", "insert_ds_ist").select("day"),
        "defects": _days(read_table(spark, data_dir, "complaint_returns"), "defects", "duration").select("day"),
        "recall": _days(read_table(spark, data_dir, "recall_parts"), "recall", "duration").select("day"),
    })


SOURCE_FILE_AUDIT_SQL = """
WITH r AS (SELECT 'fee' AS dataset, src_file, CAST(insert_ds_ist AS DATE) AS day FROM fee_actuals
           UNION ALL SELECT 'recall', src_file, CAST(duration AS DATE) FROM recall_parts),
a AS (SELECT dataset, src_file, count(*) AS rows, min(day) AS first_day, max(day) AS last_day,
             count(DISTINCT strftime(day, '%Y-%m')) AS months, min(strftime(day, '%Y-%m')) AS one_month,
             nullif(regexp_extract(src_file, '[0-9]{4}-[0-9]{2}', 0), '') AS path_month
      FROM r GROUP BY ALL)
SELECT dataset, src_file, rows, first_day, last_day, months, path_month, months > 1 AS spans_months,
       (path_month IS NOT NULL AND months = 1 AND path_month <> one_month) OR months > 1 AS path_mismatch
FROM a
"""


def source_file_audit(files: dict[str, DataFrame]) -> DataFrame:
    """Per source file: rows, day span, months covered and the month named in its path.

    ``files`` maps a dataset name to a DataFrame of (src_file, day).
    """
    rows = reduce(lambda a, b: a.unionByName(b),
                  [df.select(F.lit(name).alias("dataset"), "src_file", "day") for name, df in files.items()])
    a = rows.groupBy("dataset", "src_file").agg(
        F.count(F.lit(1)).alias("rows"), F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.countDistinct(F.trunc("day", "month")).alias("months")).withColumn("_one", month_text("first_day"))
    pm = F.nullif(F.regexp_extract("src_file", r"[0-9]{4}-[0-9]{2}", 0), F.lit(""))
    a = a.withColumn("path_month", pm)
    mismatch = ((F.col("path_month").isNotNull() & (F.col("months") == 1) & (F.col("path_month") != F.col("_one")))
                | (F.col("months") > 1))
    return a.select("dataset", "src_file", "rows", "first_day", "last_day", "months", "path_month",
                    (F.col("months") > 1).alias("spans_months"), F.coalesce(mismatch, F.lit(False)).alias("path_mismatch"))


def source_file_notes(audit: DataFrame) -> DataFrame:
    return note_rows(audit, "provenance", "warning", F.col("src_file"),
                     F.format_string("%s file %s holds rows of %d months (%s to %s)", "dataset", "src_file",
                                     "months", F.col("first_day").cast("string"), F.col("last_day").cast("string")),
                     when=F.col("spans_months"))


def run_source_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    fee = read_table(spark, data_dir, "fee_actuals").select("src_file", F.to_date("insert_ds_ist").alias("day"))
    rec = read_table(spark, data_dir, "recall_parts").select("src_file", F.to_date("duration").alias("day"))
    return source_file_audit({"fee": fee, "recall": rec})


def run_fee_grain_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return fee_grain_duplicates(read_table(spark, data_dir, "fee_actuals"))
