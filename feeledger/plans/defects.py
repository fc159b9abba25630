"""Defective-return complaints: the typed line table and its rollups.

The fee is recomputed as rate x quantity (50 per unit by default) and kept
beside the extract's own penalty so the two can be reconciled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.operators.scalars import one_row
from feeledger.operators.grouping import label_dim, null_safe_join
from feeledger.operators.notes import note_rows
from feeledger.sources import read_table

DEFAULT_RATE = 50.0

DEFECT_LINES_SQL = """
SELECT CAST(duration AS DATE) AS day, entity_id, entity_name, item_id, item_name,
       manufacturer_id AS mfr_id, manufacturer AS mfr, complaint_type,
       coalesce(bad_returns_qty, 0) AS qty, 50 * coalesce(bad_returns_qty, 0) AS fee,
       coalesce(penalty, 0) AS penalty_extract, coalesce(gmv, 0) AS gmv,
       abs(50 * coalesce(bad_returns_qty, 0) - coalesce(penalty, 0)) <= 0.01 AS fee_matches
FROM complaint_returns
"""

_L = f"WITH defect_lines AS ({DEFECT_LINES_SQL})"

DEFECT_BY_ITEM_SQL = f"""{_L},
t AS (SELECT item_id, complaint_type, count(*) AS n FROM defect_lines GROUP BY ALL),
top AS (SELECT item_id, arg_min(complaint_type, (-n, complaint_type)) AS top_type FROM t GROUP BY item_id)
SELECT l.item_id, min(item_name) AS item_name, min(mfr_id) AS mfr_id, min(mfr) AS mfr, sum(qty) AS qty,
       round(sum(fee), 2) AS fee, round(sum(gmv), 2) AS gmv, count(*) AS complaints,
       count(DISTINCT complaint_type) AS types, count(DISTINCT day) AS days, min(top.top_type) AS top_type
FROM defect_lines l JOIN top ON l.item_id IS NOT DISTINCT FROM top.item_id GROUP BY l.item_id
"""

DEFECT_BY_ITEM_TYPE_SQL = f"""{_L}
SELECT item_id, complaint_type, sum(qty) AS qty, round(sum(fee), 2) AS fee, count(*) AS complaints
FROM defect_lines GROUP BY ALL
"""

DEFECT_BY_MANUFACTURER_SQL = f"""{_L},
t AS (SELECT mfr_id, complaint_type, count(*) AS n FROM defect_lines GROUP BY ALL),
top AS (SELECT mfr_id, arg_min(complaint_type, (-n, complaint_type)) AS top_type FROM t GROUP BY mfr_id)
SELECT l.mfr_id, min(mfr) AS mfr, sum(qty) AS qty, round(sum(fee), 2) AS fee, round(sum(gmv), 2) AS gmv,
       count(*) AS complaints, count(DISTINCT item_id) AS items, count(DISTINCT complaint_type) AS types,
       min(top.top_type) AS top_type
FROM defect_lines l JOIN top ON l.mfr_id IS NOT DISTINCT FROM top.mfr_id GROUP BY l.mfr_id
"""

DEFECT_BY_MANUFACTURER_TYPE_SQL = f"""{_L}
SELECT mfr_id, complaint_type, sum(qty) AS qty, round(sum(fee), 2) AS fee, count(*) AS complaints
FROM defect_lines GROUP BY ALL
"""

DEFECT_BY_TYPE_SQL = f"""{_L}
SELECT complaint_type, sum(qty) AS qty, round(sum(fee), 2) AS fee, count(*) AS complaints,
       count(DISTINCT item_id) AS items, count(DISTINCT mfr_id) AS mfrs
FROM defect_lines GROUP BY ALL
"""

DEFECT_DAILY_SQL = f"""{_L}
SELECT day, complaint_type, sum(qty) AS qty, round(sum(fee), 2) AS fee, count(*) AS complaints
FROM defect_lines GROUP BY ALL
"""

DEFECT_BY_ENTITY_SQL = f"""{_L}
SELECT entity_id, min(entity_name) AS entity_name, sum(qty) AS qty, round(sum(fee), 2) AS fee,
       count(*) AS complaints
FROM defect_lines GROUP BY entity_id
"""

DEFECT_CONCENTRATION_SQL = f"""WITH by_item AS ({DEFECT_BY_ITEM_SQL}),
r AS (SELECT fee, complaints, row_number() OVER (ORDER BY fee DESC) AS rn FROM by_item)
SELECT count(*) AS items, round(sum(fee), 2) AS fee_total,
       round(coalesce(sum(fee) FILTER (WHERE rn <= 10), 0), 2) AS top10,
       round(coalesce(sum(fee) FILTER (WHERE rn <= 50), 0), 2) AS top50,
       round(coalesce(sum(fee) FILTER (WHERE rn <= 500), 0), 2) AS top500,
       CASE WHEN sum(fee) = 0 THEN NULL ELSE coalesce(sum(fee) FILTER (WHERE rn <= 10), 0) / sum(fee) END AS share10,
       CASE WHEN sum(fee) = 0 THEN NULL ELSE coalesce(sum(fee) FILTER (WHERE rn <= 50), 0) / sum(fee) END AS share50,
       CASE WHEN sum(fee) = 0 THEN NULL ELSE coalesce(sum(fee) FILTER (WHERE rn <= 500), 0) / sum(fee) END AS share500,
       count(*) FILTER (WHERE complaints = 1) AS singletons
FROM r
"""


def defect_lines(complaints: DataFrame, rate: float = DEFAULT_RATE, keep_remarks: bool = False) -> DataFrame:
    """One typed row per complaint row (repeated rows stay); remarks only on request."""
    qty = F.coalesce(F.col("bad_returns_qty"), F.lit(0.0))
    fee = F.lit(float(rate)) * qty
    pen = F.coalesce(F.col("penalty"), F.lit(0.0))
    cols = [F.to_date("duration").alias("day"), "entity_id", "entity_name", "item_id", "item_name",
            F.col("manufacturer_id").alias("mfr_id"), F.col("manufacturer").alias("mfr"), "complaint_type",
            qty.alias("qty"), fee.alias("fee"), pen.alias("penalty_extract"),
            F.coalesce(F.col("gmv"), F.lit(0.0)).alias("gmv"),
            (F.abs(fee - pen) <= 0.01).alias("fee_matches")]
    if keep_remarks:
        cols.append("remarks")
    return complaints.select(*cols)


def defect_line_notes(lines: DataFrame) -> DataFrame:
    agg = lines.agg(F.count(F.when(~F.col("fee_matches"), 1)).alias("n"),
                    F.sum("fee").alias("fee"), F.sum("penalty_extract").alias("pen"))
    return note_rows(agg, "defects", "warning", "penalty reconciliation",
                     F.format_string("%d complaint lines differ from the extract penalty "
                                     "(recomputed fee %.2f vs extract %.2f)", "n", "fee", "pen"),
                     when=F.col("n") > 0)


def _sums(*extra):
    return [F.sum("qty").alias("qty"), F.round(F.sum("fee"), 2).alias("fee"), *extra]


def defect_by_item(lines: DataFrame) -> DataFrame:
    """Numbers, distinct counts and the top type (a deterministic mode, ties to
    the smallest type) in one hash aggregation; item labels from a small
    label dimension."""
    base = lines.groupBy("item_id").agg(
        *_sums(F.round(F.sum("gmv"), 2).alias("gmv")), F.count(F.lit(1)).alias("complaints"),
        F.countDistinct("complaint_type").alias("types"), F.countDistinct("day").alias("days"),
        F.mode("complaint_type", True).alias("top_type"))
    labels = label_dim(lines, "item_id", ["item_name", "mfr_id", "mfr"],
                       [F.min("item_name").alias("item_name"), F.min("mfr_id").alias("mfr_id"),
                        F.min("mfr").alias("mfr")])
    return null_safe_join(base, labels, ["item_id"]).select(
        "item_id", "item_name", "mfr_id", "mfr", "qty", "fee", "gmv", "complaints", "types", "days", "top_type")


def defect_by_item_type(lines: DataFrame) -> DataFrame:
    return lines.groupBy("item_id", "complaint_type").agg(*_sums(F.count(F.lit(1)).alias("complaints")))


def defect_by_manufacturer(lines: DataFrame) -> DataFrame:
    base = lines.groupBy("mfr_id").agg(
        *_sums(F.round(F.sum("gmv"), 2).alias("gmv")), F.count(F.lit(1)).alias("complaints"),
        F.countDistinct("item_id").alias("items"), F.countDistinct("complaint_type").alias("types"),
        F.mode("complaint_type", True).alias("top_type"))
    labels = label_dim(lines, "mfr_id", ["mfr"], [F.min("mfr").alias("mfr")])
    return null_safe_join(base, labels, ["mfr_id"]).select(
        "mfr_id", "mfr", "qty", "fee", "gmv", "complaints", "items", "types", "top_type")


def defect_by_manufacturer_type(lines: DataFrame) -> DataFrame:
    return lines.groupBy("mfr_id", "complaint_type").agg(*_sums(F.count(F.lit(1)).alias("complaints")))


def defect_by_type(lines: DataFrame) -> DataFrame:
    return lines.groupBy("complaint_type").agg(
        *_sums(F.count(F.lit(1)).alias("complaints"), F.countDistinct("item_id").alias("items"),
               F.countDistinct("mfr_id").alias("mfrs")))


def defect_daily(lines: DataFrame) -> DataFrame:
    return lines.groupBy("day", "complaint_type").agg(*_sums(F.count(F.lit(1)).alias("complaints")))


def defect_by_entity(lines: DataFrame) -> DataFrame:
    return lines.groupBy("entity_id").agg(F.min("entity_name").alias("entity_name"),
                                          *_sums(F.count(F.lit(1)).alias("complaints")))


def defect_concentration(lines: DataFrame, day_from=None, day_to=None, ks=(10, 50, 500)) -> DataFrame:
    """Share of defect fee in the top-k items and the number of single-complaint items.

    Per-item totals come from one aggregation; the top-k is a distributed
    take-ordered of at most max(ks) rows, so no task sees all items.
    """
    if day_from is not None:
        lines = lines.where(F.col("day") >= F.lit(day_from))
    if day_to is not None:
        lines = lines.where(F.col("day") <= F.lit(day_to))
    per_item = lines.groupBy("item_id").agg(F.round(F.sum("fee"), 2).alias("fee"),
                                            F.count(F.lit(1)).alias("complaints"))
    totals = per_item.agg(F.count(F.lit(1)).alias("items"), F.sum("fee").alias("_total"),
                          F.count(F.when(F.col("complaints") == 1, 1)).alias("singletons"))
    kmax = max(ks)
    from pyspark.sql import Window
    top = (per_item.select("fee").orderBy(F.col("fee").desc()).limit(kmax)
           .withColumn("_rn", F.row_number().over(Window.orderBy(F.col("fee").desc()))))
    tops = top.agg(*[F.coalesce(F.sum(F.when(F.col("_rn") <= k, F.col("fee"))), F.lit(0.0)).alias(f"_t{k}")
                     for k in ks])
    j = one_row(lines.sparkSession, totals, tops)
    share = [F.when(F.col("_total") != 0, F.col(f"_t{k}") / F.col("_total")).alias(f"share{k}") for k in ks]
    return j.select("items", F.round(F.coalesce("_total", F.lit(0.0)), 2).alias("fee_total"),
                    *[F.round(f"_t{k}", 2).alias(f"top{k}") for k in ks], *share, "singletons")


def load_defect_lines(spark: SparkSession, data_dir: str, keep_remarks: bool = False) -> DataFrame:
    return defect_lines(read_table(spark, data_dir, "complaint_returns"), keep_remarks=keep_remarks)


def run_defect_lines(spark, data_dir):
    return load_defect_lines(spark, data_dir)


def run_defect_by_item(spark, data_dir):
    return defect_by_item(load_defect_lines(spark, data_dir))


def run_defect_by_item_type(spark, data_dir):
    return defect_by_item_type(load_defect_lines(spark, data_dir))


def run_defect_by_manufacturer(spark, data_dir):
    return defect_by_manufacturer(load_defect_lines(spark, data_dir))


def run_defect_by_manufacturer_type(spark, data_dir):
    return defect_by_manufacturer_type(load_defect_lines(spark, data_dir))


def run_defect_by_type(spark, data_dir):
    return defect_by_type(load_defect_lines(spark, data_dir))


def run_defect_daily(spark, data_dir):
    return defect_daily(load_defect_lines(spark, data_dir))


def run_defect_by_entity(spark, data_dir):
    return defect_by_entity(load_defect_lines(spark, data_dir))


def run_defect_concentration(spark, data_dir):
    return defect_concentration(load_defect_lines(spark, data_dir))
