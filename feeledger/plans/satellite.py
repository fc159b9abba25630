"""Satellite fee rollups over the fee-line table.

All rollups aggregate the large fee-line fact with map-side partial
aggregation; labels are attached afterwards from per-key dimensions (small,
so AQE broadcasts them from runtime sizes). Money is rounded to 2 places only
after summing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.functions import month_start, month_text
from feeledger.functions.dates import month_text_to_date
from feeledger.functions.keys import contains_literal
from feeledger.operators.grouping import label_dim, null_safe_join
from feeledger.operators.notes import note_rows
from feeledger.plans.cities import (FEE_LINES_WIDE_SQL, CITY_MASTER_SQL, load_lines, load_master)
from feeledger.sources import read_table, source_dir_of

_LINES = f"WITH fee_lines AS ({FEE_LINES_WIDE_SQL})"
_MASTER_AND_LINES = f"WITH city_master AS ({CITY_MASTER_SQL}), fee_lines AS ({FEE_LINES_WIDE_SQL})"


def _month(df: DataFrame) -> DataFrame:
    return df.withColumn("month_date", month_start("day"))


def in_month_range(df: DataFrame, frm: str | None, to: str | None, day_col: str = "day") -> DataFrame:
    """Rows whose month lies in [frm, to] ('yyyy-MM', either end open).

    Written as a day range so it prunes partitions and pushes into the scan.
    """
    lo, hi = month_text_to_date(frm), month_text_to_date(to)
    if lo is not None:
        df = df.where(F.col(day_col) >= F.lit(lo))
    if hi is not None:
        df = df.where(F.col(day_col) <= F.last_day(F.lit(hi)))
    return df


# ---------------------------------------------------------------- cube

SATELLITE_CUBE_SQL = f"""{_LINES},
cube AS (
  SELECT date_trunc('month', day)::DATE AS month_date, city_key, mfr_id, variant_id,
         round(sum(fee), 2) AS fee, sum(net_qty_sold) AS net_qty, sum(qty_sold) AS qty_sold,
         sum(qty_returned) AS qty_returned, count(*) AS n_rows
  FROM fee_lines GROUP BY ALL),
dc AS (SELECT city_key, min(city_raw) AS city, max(is_satellite) AS is_satellite,
              max(distance_km) AS distance_km FROM fee_lines GROUP BY city_key),
dm AS (SELECT mfr_id, min(mfr) AS mfr, max(contract_state) AS contract_state
       FROM fee_lines GROUP BY mfr_id),
di AS (SELECT variant_id, min(item_name) AS item_name, max(variant_mrp) AS variant_mrp,
              max(mrp_threshold) AS mrp_threshold, max(bucket) AS bucket,
              max(product_type) AS product_type FROM fee_lines GROUP BY variant_id)
SELECT c.month_date, c.city_key, dc.city, dc.is_satellite, dc.distance_km, c.mfr_id, dm.mfr,
       c.variant_id, di.item_name, di.variant_mrp, di.mrp_threshold, di.bucket, di.product_type,
       dm.contract_state, c.fee, c.net_qty, c.qty_sold, c.qty_returned, c.n_rows
FROM cube c
LEFT JOIN dc ON c.city_key IS NOT DISTINCT FROM dc.city_key
LEFT JOIN dm ON c.mfr_id IS NOT DISTINCT FROM dm.mfr_id
LEFT JOIN di ON c.variant_id IS NOT DISTINCT FROM di.variant_id
"""


def satellite_cube(lines: DataFrame) -> DataFrame:
    """Monthly cube at month x city x manufacturer x item with per-key labels.

    Numbers are aggregated at the cube grain with hash aggregation only (no
    text in the aggregation buffer); the labels are per-key dimensions
    aggregated separately over the few label columns and joined back
    null-safely, so NULL keys keep their own labels. The dimensions are
    small (cities, manufacturers, items) and AQE broadcasts them.
    """
    cube = (_month(lines).groupBy("month_date", "city_key", "mfr_id", "variant_id")
            .agg(F.round(F.sum("fee"), 2).alias("fee"), F.sum("net_qty_sold").alias("net_qty"),
                 F.sum("qty_sold").alias("qty_sold"), F.sum("qty_returned").alias("qty_returned"),
                 F.count(F.lit(1)).alias("n_rows")))
    dc, dm, di = dim_city(lines), dim_mfr(lines), dim_item(lines)
    out = null_safe_join(cube, dc, ["city_key"])
    out = null_safe_join(out, dm, ["mfr_id"])
    out = null_safe_join(out, di, ["variant_id"])
    return out.select("month_date", "city_key", "city", "is_satellite", "distance_km", "mfr_id", "mfr",
                      "variant_id", "item_name", "variant_mrp", "mrp_threshold", "bucket", "product_type",
                      "contract_state", "fee", "net_qty", "qty_sold", "qty_returned", "n_rows")


def dim_city(lines: DataFrame) -> DataFrame:
    """City labels: any spelling, satellite flag and distance per city key."""
    return label_dim(lines, "city_key", ["city_raw", "is_satellite", "distance_km"],
                     [F.min("city_raw").alias("city"), F.max("is_satellite").alias("is_satellite"),
                      F.max("distance_km").alias("distance_km")])


def dim_mfr(lines: DataFrame) -> DataFrame:
    """Manufacturer labels: any name and the greatest contract state."""
    return label_dim(lines, "mfr_id", ["mfr", "contract_state"],
                     [F.min("mfr").alias("mfr"), F.max("contract_state").alias("contract_state")])


def dim_item(lines: DataFrame) -> DataFrame:
    """Item labels: any name, MRP, threshold, bucket and product type."""
    return label_dim(lines, "variant_id", ["item_name", "variant_mrp", "mrp_threshold", "bucket", "product_type"],
                     [F.min("item_name").alias("item_name"), F.max("variant_mrp").alias("variant_mrp"),
                      F.max("mrp_threshold").alias("mrp_threshold"), F.max("bucket").alias("bucket"),
                      F.max("product_type").alias("product_type")])


def satellite_day_city_mfr(lines: DataFrame) -> DataFrame:
    """Daily fee per city and manufacturer with the scope, the grain of the daily trend."""
    return (_sat_off(lines).groupBy("day", "city_key", "mfr_id", "scope")
            .agg(F.round(F.sum("fee"), 2).alias("fee"), F.sum("net_qty_sold").alias("net_qty")))


def run_satellite_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return satellite_cube(load_lines(spark, data_dir))


# ---------------------------------------------------------------- daily

SATELLITE_DAILY_SQL = f"""{_LINES},
scoped AS (SELECT *, 'all' AS scope FROM fee_lines
           UNION ALL SELECT *, CASE WHEN is_satellite THEN 'sat' ELSE 'off' END FROM fee_lines)
SELECT day, scope, round(sum(fee), 2) AS fee, sum(net_qty_sold) AS net_qty, count(*) AS n_rows,
       count(DISTINCT city_key) AS cities, count(DISTINCT mfr_id) AS mfrs
FROM scoped GROUP BY day, scope
"""


def with_scopes(lines: DataFrame) -> DataFrame:
    """Each line once under 'all' and once under 'sat' or 'off'."""
    return lines.withColumn("scope", F.explode(F.array(
        F.lit("all"), F.when(F.col("is_satellite"), F.lit("sat")).otherwise(F.lit("off")))))


def satellite_daily(lines: DataFrame) -> DataFrame:
    return (with_scopes(lines).groupBy("day", "scope")
            .agg(F.round(F.sum("fee"), 2).alias("fee"), F.sum("net_qty_sold").alias("net_qty"),
                 F.count(F.lit(1)).alias("n_rows"), F.countDistinct("city_key").alias("cities"),
                 F.countDistinct("mfr_id").alias("mfrs")))


def run_satellite_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return satellite_daily(load_lines(spark, data_dir))


# ---------------------------------------------------------------- coverage

SATELLITE_COVERAGE_SQL = """
WITH d AS (SELECT CAST(insert_ds_ist AS DATE) AS day, sum(sat_fee_applicable) AS fee
           FROM fee_actuals GROUP BY 1),
m AS (SELECT date_trunc('month', day)::DATE AS month_date, count(*) AS days,
             max(day) AS last_day, arg_max(fee, day) AS last_fee, median(fee) AS median_fee
      FROM d GROUP BY 1)
SELECT month_date, days, CAST(day(last_day(month_date)) AS INTEGER) AS cal_days, last_day, last_fee,
       median_fee, CASE WHEN median_fee = 0 THEN NULL ELSE last_fee / median_fee END AS last_ratio,
       coalesce(days = day(last_day(month_date))
                AND (CASE WHEN median_fee = 0 THEN NULL ELSE last_fee / median_fee END) >= 0.8, false)
         AS complete
FROM m
"""


def satellite_coverage(fee_actuals: DataFrame) -> DataFrame:
    """Per month: calendar coverage and whether the last day looks truncated."""
    daily = (fee_actuals.groupBy(F.to_date("insert_ds_ist").alias("day"))
             .agg(F.sum("sat_fee_applicable").alias("fee")))
    m = (daily.groupBy(month_start("day").alias("month_date"))
         .agg(F.count(F.lit(1)).alias("days"), F.max("day").alias("last_day"),
              F.max_by("fee", "day").alias("last_fee"), F.median("fee").alias("median_fee")))
    ratio = F.when(F.col("median_fee") != 0, F.col("last_fee") / F.col("median_fee"))
    cal = F.dayofmonth(F.last_day("month_date"))
    return m.select("month_date", "days", cal.cast("int").alias("cal_days"), "last_day", "last_fee",
                    "median_fee", ratio.alias("last_ratio"),
                    F.coalesce((F.col("days") == cal) & (ratio >= 0.8), F.lit(False)).alias("complete"))


def coverage_notes(coverage: DataFrame) -> DataFrame:
    return note_rows(coverage, "sat", "warning", F.date_format("month_date", "yyyy-MM"),
                     F.format_string("month %s is incomplete: %d of %d days, last day at %.2f of the median",
                                     F.date_format("month_date", "yyyy-MM"), F.col("days"),
                                     F.col("cal_days"), F.coalesce(F.col("last_ratio"), F.lit(0.0))),
                     when=~F.col("complete"))


def run_satellite_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return satellite_coverage(read_table(spark, data_dir, "fee_actuals"))


# ---------------------------------------------------------------- facility

SATELLITE_FACILITY_SQL = f"""{_LINES}
SELECT date_trunc('month', day)::DATE AS month_date, facility_id, min(facility_name) AS facility_name,
       city_key, max(is_satellite) AS is_satellite, round(sum(fee), 2) AS fee,
       sum(net_qty_sold) AS net_qty, count(DISTINCT outlet_id) AS outlets, count(DISTINCT mfr_id) AS mfrs
FROM fee_lines GROUP BY month_date, facility_id, city_key
"""


def satellite_facility(lines: DataFrame) -> DataFrame:
    """Numbers and distinct counts in one hash aggregation; the facility name
    (any name of the facility) comes from a small label dimension, keeping
    text out of the distinct-count aggregation."""
    g = (_month(lines).groupBy("month_date", "facility_id", "city_key")
         .agg(F.max("is_satellite").alias("is_satellite"), F.round(F.sum("fee"), 2).alias("fee"),
              F.sum("net_qty_sold").alias("net_qty"), F.countDistinct("outlet_id").alias("outlets"),
              F.countDistinct("mfr_id").alias("mfrs")))
    names = label_dim(lines, "facility_id", ["facility_name"], [F.min("facility_name").alias("facility_name")])
    return (null_safe_join(g, names, ["facility_id"])
            .select("month_date", "facility_id", "facility_name", "city_key", "is_satellite", "fee",
                    "net_qty", "outlets", "mfrs"))


def run_satellite_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    return satellite_facility(load_lines(spark, data_dir))


# ---------------------------------------------------------------- split and rates

SATELLITE_SPLIT_SQL = f"""{_LINES}
SELECT date_trunc('month', day)::DATE AS month_date, bucket, product_type, contract_state,
       CASE WHEN is_satellite THEN 'sat' ELSE 'off' END AS scope,
       round(sum(fee), 2) AS fee, sum(net_qty_sold) AS net_qty, count(*) AS n_rows
FROM fee_lines GROUP BY ALL
"""


def _sat_off(lines: DataFrame) -> DataFrame:
    return lines.withColumn("scope", F.when(F.col("is_satellite"), F.lit("sat")).otherwise(F.lit("off")))


def satellite_split(lines: DataFrame) -> DataFrame:
    return (_sat_off(_month(lines)).groupBy("month_date", "bucket", "product_type", "contract_state", "scope")
            .agg(F.round(F.sum("fee"), 2).alias("fee"), F.sum("net_qty_sold").alias("net_qty"),
                 F.count(F.lit(1)).alias("n_rows")))


def run_satellite_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return satellite_split(load_lines(spark, data_dir))


SATELLITE_RATE_HISTOGRAM_SQL = f"""{_LINES}
SELECT date_trunc('month', day)::DATE AS month_date, fee_amt AS rate,
       CASE WHEN is_satellite THEN 'sat' ELSE 'off' END AS scope, product_type, bucket,
       count(*) AS n_rows, sum(net_qty_sold) AS net_qty, round(sum(fee), 2) AS fee
FROM fee_lines GROUP BY ALL
"""


def satellite_rate_histogram(lines: DataFrame) -> DataFrame:
    """Rates are grouping keys, never summed."""
    return (_sat_off(_month(lines)).withColumnRenamed("fee_amt", "rate")
            .groupBy("month_date", "rate", "scope", "product_type", "bucket")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("net_qty_sold").alias("net_qty"),
                 F.round(F.sum("fee"), 2).alias("fee")))


def run_satellite_rate_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return satellite_rate_histogram(load_lines(spark, data_dir))


# ---------------------------------------------------------------- sources

SATELLITE_SOURCES_SQL = """
WITH s AS (
  SELECT strftime(insert_ds_ist, '%Y-%m') AS month, regexp_extract(src_file, '([^/]*)/[^/]*$', 1) AS src_dir,
         count(*) AS n_rows, round(sum(sat_fee_applicable), 2) AS fee
  FROM fee_actuals GROUP BY ALL)
SELECT month, src_dir, n_rows, fee, count(*) OVER (PARTITION BY month) AS dirs_in_month,
       count(*) OVER (PARTITION BY month) > 1 AS multi_source
FROM s
"""


def satellite_sources(fee_actuals: DataFrame) -> DataFrame:
    """Rows and fee per month and source folder; months fed by several folders are flagged.

    The window over month runs on the aggregated (month, folder) rows, which are few.
    """
    s = (fee_actuals.groupBy(month_text("insert_ds_ist").alias("month"),
                             source_dir_of("src_file").alias("src_dir"))
         .agg(F.count(F.lit(1)).alias("n_rows"), F.round(F.sum("sat_fee_applicable"), 2).alias("fee")))
    dirs = s.groupBy("month").agg(F.count(F.lit(1)).alias("dirs_in_month"))
    return (s.join(dirs, "month")
            .select("month", "src_dir", "n_rows", "fee", "dirs_in_month",
                    (F.col("dirs_in_month") > 1).alias("multi_source")))


def sources_notes(sources: DataFrame) -> DataFrame:
    per_month = (sources.where("multi_source").groupBy("month")
                 .agg(F.array_join(F.sort_array(F.collect_set("src_dir")), ", ").alias("dirs")))
    return note_rows(per_month, "sat", "error", F.col("month"),
                     F.format_string("month %s arrives from several folders (%s); rows may be counted twice",
                                     F.col("month"), F.col("dirs")))


def run_satellite_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return satellite_sources(read_table(spark, data_dir, "fee_actuals"))


# ---------------------------------------------------------------- city month

CITY_MONTH_SQL = f"""{_LINES}
SELECT date_trunc('month', day)::DATE AS month_date, city_key, max(is_satellite) AS is_satellite,
       round(sum(fee), 2) AS fee, sum(net_qty_sold) AS net_qty, sum(qty_sold) AS qty_sold,
       sum(qty_returned) AS qty_returned, count(*) AS n_rows, count(DISTINCT mfr_id) AS mfrs,
       count(DISTINCT variant_id) AS items, count(DISTINCT outlet_id) AS outlets,
       count(DISTINCT facility_id) AS facilities, min(day) AS first_day, max(day) AS last_day
FROM fee_lines GROUP BY month_date, city_key
"""


def city_month(lines: DataFrame) -> DataFrame:
    return (_month(lines).groupBy("month_date", "city_key")
            .agg(F.max("is_satellite").alias("is_satellite"), F.round(F.sum("fee"), 2).alias("fee"),
                 F.sum("net_qty_sold").alias("net_qty"), F.sum("qty_sold").alias("qty_sold"),
                 F.sum("qty_returned").alias("qty_returned"), F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("mfr_id").alias("mfrs"), F.countDistinct("variant_id").alias("items"),
                 F.countDistinct("outlet_id").alias("outlets"),
                 F.countDistinct("facility_id").alias("facilities"),
                 F.min("day").alias("first_day"), F.max("day").alias("last_day")))


def run_city_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_month(load_lines(spark, data_dir))


def city_month_approx(lines: DataFrame, lg_k: int = 12) -> DataFrame:
    """Sketch estimates of the distinct counts: one small, mergeable HLL sketch
    (Apache DataSketches) per group and column instead of the exact
    per-value shuffle; small groups stay exact (the sketch keeps a coupon list
    until it fills). Fee stays exact."""
    def est(c):
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")
    return (_month(lines).groupBy("month_date", "city_key")
            .agg(F.round(F.sum("fee"), 2).alias("fee"), est("outlet_id").alias("outlets_est"),
                 est("mfr_id").alias("mfrs_est"), est("variant_id").alias("items_est")))


def run_city_month_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_month_approx(load_lines(spark, data_dir))


# ---------------------------------------------------------------- city stats

CITY_STATS_SQL = f"""{_MASTER_AND_LINES},
f AS (SELECT city_key, round(sum(fee), 2) AS fee, sum(net_qty_sold) AS net_qty, count(*) AS n_rows,
             count(DISTINCT mfr_id) AS mfrs, count(DISTINCT variant_id) AS items
      FROM fee_lines WHERE city_key IS NOT NULL GROUP BY city_key)
SELECT coalesce(m.city_key, f.city_key) AS city_key, m.city_key IS NOT NULL AS on_list,
       f.city_key IS NOT NULL AS has_fees, m.distance_km, coalesce(m.band, 'Unknown') AS band,
       coalesce(m.band_ord, 9) AS band_ord, coalesce(f.fee, 0) AS fee, coalesce(f.net_qty, 0) AS net_qty,
       coalesce(f.n_rows, 0) AS n_rows, coalesce(f.mfrs, 0) AS mfrs, coalesce(f.items, 0) AS items
FROM city_master m FULL OUTER JOIN f ON m.city_key = f.city_key
"""


def _city_totals(lines: DataFrame) -> DataFrame:
    return (lines.where(F.col("city_key").isNotNull()).groupBy("city_key")
            .agg(F.round(F.sum("fee"), 2).alias("fee"), F.sum("net_qty_sold").alias("net_qty"),
                 F.count(F.lit(1)).alias("n_rows"), F.countDistinct("mfr_id").alias("mfrs"),
                 F.countDistinct("variant_id").alias("items")))


def _stats_from(master: DataFrame, totals: DataFrame) -> DataFrame:
    m = master.select("city_key", "distance_km", "band", "band_ord", F.lit(True).alias("_m"))
    t = totals.withColumn("_f", F.lit(True))
    j = m.join(t, "city_key", "full")
    return j.select(
        "city_key", F.coalesce("_m", F.lit(False)).alias("on_list"),
        F.coalesce("_f", F.lit(False)).alias("has_fees"), "distance_km",
        F.coalesce("band", F.lit("Unknown")).alias("band"),
        F.coalesce("band_ord", F.lit(9)).cast("int").alias("band_ord"),
        F.coalesce("fee", F.lit(0.0)).alias("fee"), F.coalesce("net_qty", F.lit(0.0)).alias("net_qty"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("mfrs", F.lit(0)).cast("long").alias("mfrs"),
        F.coalesce("items", F.lit(0)).cast("long").alias("items"))


def city_stats(master: DataFrame, lines: DataFrame) -> DataFrame:
    """Every city on the master or with fees: list membership, fee flags, zero-filled totals."""
    return _stats_from(master, _city_totals(lines))


def run_city_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_stats(load_master(spark, data_dir), load_lines(spark, data_dir))


CITY_VALIDATION_SQL = f"""WITH city_stats AS ({CITY_STATS_SQL})
SELECT count(*) FILTER (WHERE on_list) AS listed,
       count(*) FILTER (WHERE on_list AND has_fees) AS listed_with_fee,
       count(*) FILTER (WHERE on_list AND NOT has_fees) AS listed_idle,
       count(*) FILTER (WHERE NOT on_list AND has_fees) AS off_list_with_fee,
       round(coalesce(sum(fee) FILTER (WHERE on_list), 0), 2) AS fee_on_list,
       round(coalesce(sum(fee) FILTER (WHERE NOT on_list), 0), 2) AS fee_off_list,
       CASE WHEN coalesce(sum(fee), 0) = 0 THEN NULL
            ELSE coalesce(sum(fee) FILTER (WHERE NOT on_list), 0) / sum(fee) END AS off_list_share
FROM city_stats
"""


def city_validation(stats: DataFrame) -> DataFrame:
    on, has = F.col("on_list"), F.col("has_fees")
    agg = stats.agg(
        F.count(F.when(on, 1)).alias("listed"),
        F.count(F.when(on & has, 1)).alias("listed_with_fee"),
        F.count(F.when(on & ~has, 1)).alias("listed_idle"),
        F.count(F.when(~on & has, 1)).alias("off_list_with_fee"),
        F.coalesce(F.sum(F.when(on, F.col("fee"))), F.lit(0.0)).alias("_on"),
        F.coalesce(F.sum(F.when(~on, F.col("fee"))), F.lit(0.0)).alias("_off"))
    total = F.col("_on") + F.col("_off")
    return agg.select("listed", "listed_with_fee", "listed_idle", "off_list_with_fee",
                      F.round("_on", 2).alias("fee_on_list"), F.round("_off", 2).alias("fee_off_list"),
                      F.when(total != 0, F.col("_off") / total).alias("off_list_share"))


def city_validation_notes(validation: DataFrame) -> DataFrame:
    warn = note_rows(validation, "cities", "warning", "off-list fee",
                     F.format_string("%.4f of satellite fee (%.2f) sits in %d cities off the master list",
                                     F.col("off_list_share"), F.col("fee_off_list"), F.col("off_list_with_fee")),
                     when=F.col("off_list_share") > 0)
    info = note_rows(validation, "cities", "info", "idle listed cities",
                     F.format_string("%d listed cities carry no fee", F.col("listed_idle")))
    return warn.unionByName(info)


def run_city_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_validation(run_city_stats(spark, data_dir))


CITY_BANDS_SQL = f"""WITH city_stats AS ({CITY_STATS_SQL})
SELECT band, min(band_ord) AS band_ord, count(*) AS cities, count(*) FILTER (WHERE has_fees) AS cities_with_fee,
       round(sum(fee), 2) AS fee
FROM city_stats WHERE on_list GROUP BY band
"""


def scope_filter(df: DataFrame, scope: str, flag: str) -> DataFrame:
    """'sat' keeps flagged rows, 'off' the others, 'all' everything."""
    if scope == "sat":
        return df.where(F.col(flag))
    if scope == "off":
        return df.where(~F.col(flag))
    if scope == "all":
        return df
    raise ValueError(f"scope must be sat, off or all, not {scope!r}")


def city_bands(stats: DataFrame, scope: str = "sat") -> DataFrame:
    return (scope_filter(stats, scope, "on_list").groupBy("band")
            .agg(F.min("band_ord").alias("band_ord"), F.count(F.lit(1)).alias("cities"),
                 F.count(F.when(F.col("has_fees"), 1)).alias("cities_with_fee"),
                 F.round(F.sum("fee"), 2).alias("fee")))


def run_city_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_bands(run_city_stats(spark, data_dir), "sat")


CITY_STATS_PERIOD_SQL = f"""{_MASTER_AND_LINES},
f AS (SELECT city_key, round(sum(fee), 2) AS fee, sum(net_qty_sold) AS net_qty, count(*) AS n_rows,
             count(DISTINCT mfr_id) AS mfrs, count(DISTINCT variant_id) AS items
      FROM fee_lines WHERE city_key IS NOT NULL GROUP BY city_key)
SELECT coalesce(m.city_key, f.city_key) AS city_key, m.city_key IS NOT NULL AS on_list,
       coalesce(m.band, 'Unknown') AS band, coalesce(f.fee, 0) AS fee, coalesce(f.net_qty, 0) AS net_qty,
       coalesce(f.n_rows, 0) AS n_rows, coalesce(f.mfrs, 0) AS mfrs, coalesce(f.items, 0) AS items
FROM city_master m FULL OUTER JOIN f ON m.city_key = f.city_key
"""


def city_stats_period(master: DataFrame, lines: DataFrame, frm: str | None = None,
                      to: str | None = None) -> DataFrame:
    """City totals inside [frm, to]; distinct counts are exact over the whole range."""
    stats = _stats_from(master, _city_totals(in_month_range(lines, frm, to)))
    return stats.select("city_key", "on_list", "band", "fee", "net_qty", "n_rows", "mfrs", "items")


def run_city_stats_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_stats_period(load_master(spark, data_dir), load_lines(spark, data_dir))


# ---------------------------------------------------------------- ranking

SATELLITE_CITY_RANKING_SQL = f"""{_MASTER_AND_LINES},
r AS (SELECT l.city_key, round(sum(l.fee), 2) AS fee, sum(l.net_qty_sold) AS net_qty,
             count(DISTINCT l.mfr_id) AS mfrs, count(DISTINCT l.variant_id) AS items
      FROM fee_lines l WHERE l.is_satellite GROUP BY l.city_key)
SELECT CAST(row_number() OVER (ORDER BY r.fee DESC, r.city_key) AS INTEGER) AS rank, r.city_key,
       m.distance_km, r.fee, r.net_qty, r.mfrs, r.items
FROM r LEFT JOIN city_master m ON r.city_key = m.city_key
ORDER BY rank LIMIT 50
"""


def satellite_city_ranking(master: DataFrame, lines: DataFrame, frm: str | None = None,
                           to: str | None = None, n: int = 50, offset: int = 0) -> DataFrame:
    """Satellite cities ranked by fee in a month range; ranks offset+1 .. offset+n.

    The per-city aggregate is small; the top-k is a distributed
    take-ordered, and ranks are numbered over those few rows only.
    """
    per_city = (in_month_range(lines, frm, to).where(F.col("is_satellite")).groupBy("city_key")
                .agg(F.round(F.sum("fee"), 2).alias("fee"), F.sum("net_qty_sold").alias("net_qty"),
                     F.countDistinct("mfr_id").alias("mfrs"), F.countDistinct("variant_id").alias("items")))
    top = per_city.orderBy(F.col("fee").desc(), F.col("city_key").asc()).limit(offset + n)
    from pyspark.sql import Window
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("fee").desc(), F.col("city_key").asc())).cast("int"))
    m = master.select("city_key", "distance_km")
    return (ranked.where(F.col("rank") > offset).join(m, "city_key", "left")
            .select("rank", "city_key", "distance_km", "fee", "net_qty", "mfrs", "items"))


def run_satellite_city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return satellite_city_ranking(load_master(spark, data_dir), load_lines(spark, data_dir))


# ---------------------------------------------------------------- removals

def _in_list(col: str, values: Sequence[str] | None):
    vals = [str(v) for v in (values or [])]
    if not vals:
        return F.lit(False)
    return F.coalesce(F.col(col).isin(*vals), F.lit(False))


def satellite_kpis_with_removals(lines: DataFrame, frm: str | None = None, to: str | None = None,
                                 excluded_items: Sequence[str] | None = None,
                                 opted_out_mfrs: Sequence[str] | None = None) -> DataFrame:
    """Slice totals and the satellite fee removed by exclusions and opt-outs.

    A row excluded both ways counts once in ``removed_any``. The lists are
    parameters (hash-set membership, shipped with the task), never joined.
    """
    sat = F.col("is_satellite")
    item_hit, mfr_hit = _in_list("variant_id", excluded_items), _in_list("mfr_id", opted_out_mfrs)
    fee = F.col("fee")
    agg = in_month_range(lines, frm, to).agg(
        F.coalesce(F.sum(fee), F.lit(0.0)).alias("_all"),
        F.coalesce(F.sum(F.when(sat, fee)), F.lit(0.0)).alias("_sat"),
        F.coalesce(F.sum(F.when(~sat, fee)), F.lit(0.0)).alias("_off"),
        F.coalesce(F.sum(F.when(sat & item_hit, fee)), F.lit(0.0)).alias("_ri"),
        F.coalesce(F.sum(F.when(sat & mfr_hit, fee)), F.lit(0.0)).alias("_rm"),
        F.coalesce(F.sum(F.when(sat & (item_hit | mfr_hit), fee)), F.lit(0.0)).alias("_ra"),
        F.countDistinct(F.when(sat, F.col("mfr_id"))).alias("mfrs_sat"))
    return agg.select(F.round("_all", 2).alias("fee_all"), F.round("_sat", 2).alias("fee_sat"),
                      F.round("_off", 2).alias("fee_off"), F.round("_ri", 2).alias("removed_items"),
                      F.round("_rm", 2).alias("removed_mfrs"), F.round("_ra", 2).alias("removed_any"),
                      F.round(F.col("_sat") - F.col("_ra"), 2).alias("fee_kept"), "mfrs_sat")


def satellite_trend(lines: DataFrame, mfr_id: str | None = None, search: str | None = None,
                    opted_out_mfrs: Sequence[str] | None = None) -> DataFrame:
    """Daily fee on and off the list, and the satellite fee left after opt-outs."""
    df = lines
    if mfr_id not in (None, "", "all"):
        df = df.where(F.col("mfr_id") == mfr_id)
    if search is not None and search.strip():
        df = df.where(contains_literal("item_name", search) | contains_literal("mfr", search))
    sat, fee = F.col("is_satellite"), F.col("fee")
    out_hit = _in_list("mfr_id", opted_out_mfrs)
    return (df.groupBy("day")
            .agg(F.round(F.coalesce(F.sum(F.when(sat, fee)), F.lit(0.0)), 2).alias("fee_sat"),
                 F.round(F.coalesce(F.sum(F.when(~sat, fee)), F.lit(0.0)), 2).alias("fee_off"),
                 F.round(F.coalesce(F.sum(F.when(sat & ~out_hit, fee)), F.lit(0.0)), 2).alias("fee_potential")))


def exclusion_list(lines: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Current fee of each excluded item, zero when it has no fee lines.

    ``exclusions`` has (variant_id, reason); the big fact is semi-joined to the
    list before aggregating.
    """
    ex = exclusions.groupBy("variant_id").agg(F.min("reason").alias("reason"))
    hit = lines.join(ex.select("variant_id"), "variant_id", "left_semi")
    per_item = hit.groupBy("variant_id").agg(
        F.min("item_name").alias("item_name"), F.min("mfr").alias("mfr"),
        F.sum("fee").alias("_t"), F.sum(F.when(F.col("is_satellite"), F.col("fee"))).alias("_s"))
    return (ex.join(per_item, "variant_id", "left")
            .select("variant_id", "reason", "item_name", "mfr",
                    F.round(F.coalesce("_t", F.lit(0.0)), 2).alias("fee_total"),
                    F.round(F.coalesce("_s", F.lit(0.0)), 2).alias("fee_sat")))


def optin_summary(lines: DataFrame, statuses: DataFrame) -> DataFrame:
    """Manufacturers with satellite fee per opt-in status; unlisted ones count as pending."""
    st = statuses.select("mfr_id", F.col("status").alias("_st"))
    sat = lines.where(F.col("is_satellite")).join(st, "mfr_id", "left")
    return (sat.withColumn("status", F.coalesce("_st", F.lit("pending"))).groupBy("status")
            .agg(F.countDistinct("mfr_id").alias("mfrs"), F.round(F.sum("fee"), 2).alias("fee"),
                 F.countDistinct("variant_id").alias("items")))
