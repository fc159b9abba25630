"""City master list and the normalised satellite fee-line table.

The city master is a small fixed list (a few hundred names). Fee lines are
the large fact; they are flagged by a join with the master, which adaptive
execution broadcasts by its size in bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.functions import norm_key, distance_band, band_order, day_of
from feeledger.operators.notes import note_rows
from feeledger.sources import read_table

# DuckDB key and band expressions used by the SQL statements of this package.
SQL_NORM = "trim(regexp_replace(upper({c}), '\\s+', ' ', 'g'))"
SQL_BAND = ("CASE WHEN {d} IS NULL THEN 'Unknown' WHEN {d} < 150 THEN '100-150 km' "
            "WHEN {d} < 200 THEN '150-200 km' WHEN {d} < 250 THEN '200-250 km' "
            "WHEN {d} < 300 THEN '250-300 km' ELSE '300+ km' END")
SQL_BAND_ORD = ("CASE WHEN {d} IS NULL THEN 9 WHEN {d} < 150 THEN 1 WHEN {d} < 200 THEN 2 "
                "WHEN {d} < 250 THEN 3 WHEN {d} < 300 THEN 4 ELSE 5 END")

CITY_MASTER_SQL = f"""
SELECT city_key, min(city) AS city, min(be_min_distance_km) AS distance_km,
       {SQL_BAND.format(d='min(be_min_distance_km)')} AS band,
       CAST({SQL_BAND_ORD.format(d='min(be_min_distance_km)')} AS INTEGER) AS band_ord,
       count(*) - 1 AS duplicates
FROM (SELECT {SQL_NORM.format(c='city')} AS city_key, trim(city) AS city, be_min_distance_km
      FROM sat_cities) m
WHERE city_key IS NOT NULL AND city_key <> ''
GROUP BY city_key
"""

FEE_LINES_WIDE_SQL = f"""
WITH city_master AS ({CITY_MASTER_SQL}),
f AS (SELECT *, {SQL_NORM.format(c='outlet_city')} AS city_key FROM fee_actuals)
SELECT CAST(f.insert_ds_ist AS DATE) AS day, f.manufacturer_id_x AS mfr_id,
       f.manufacturer_name_x AS mfr, f.outlet_id, f.outlet_name, trim(f.outlet_city) AS city_raw,
       f.city_key, cm.city_key IS NOT NULL AS is_satellite, cm.distance_km, f.facility_id,
       f.facility_name, f.variant_id, f.item_name, f.variant_mrp, f.mrp_threshold,
       f.contract_state, f.product_type, f.bucket, f.fee_amt, f.qty_sold, f.qty_returned,
       f.net_qty_sold, f.sat_fee_applicable AS fee, f.src_file,
       abs(coalesce(f.sat_fee_applicable, 0) - coalesce(f.fee_amt, 0) * coalesce(f.net_qty_sold, 0))
         <= 0.01 AS identity_ok
FROM f LEFT JOIN city_master cm ON f.city_key = cm.city_key
"""

FEE_LINES_SQL = f"""
SELECT day, mfr_id, mfr, outlet_id, city_raw, city_key, is_satellite, distance_km, facility_id,
       variant_id, variant_mrp, mrp_threshold, contract_state, product_type, bucket, fee_amt,
       qty_sold, qty_returned, net_qty_sold, fee, src_file, identity_ok
FROM ({FEE_LINES_WIDE_SQL}) w
"""

FEE_LINE_COLUMNS = [
    "day", "mfr_id", "mfr", "outlet_id", "city_raw", "city_key", "is_satellite", "distance_km",
    "facility_id", "variant_id", "variant_mrp", "mrp_threshold", "contract_state", "product_type",
    "bucket", "fee_amt", "qty_sold", "qty_returned", "net_qty_sold", "fee", "src_file", "identity_ok",
]


def city_master(sat_cities: DataFrame) -> DataFrame:
    """One row per normalised city key with its smallest break-even distance and band.

    Blank names are dropped; ``duplicates`` counts the rows collapsed into a key
    beyond the first.
    """
    m = (sat_cities
         .select(norm_key("city").alias("city_key"), F.trim("city").alias("city"),
                 F.col("be_min_distance_km"))
         .where(F.col("city_key").isNotNull() & (F.col("city_key") != "")))
    return (m.groupBy("city_key")
            .agg(F.min("city").alias("city"), F.min("be_min_distance_km").alias("distance_km"),
                 (F.count(F.lit(1)) - 1).alias("duplicates"))
            .select("city_key", "city", "distance_km",
                    distance_band("distance_km").alias("band"),
                    band_order("distance_km").cast("int").alias("band_ord"),
                    "duplicates"))


def city_master_notes(master: DataFrame) -> DataFrame:
    agg = master.agg(F.count(F.when(F.col("duplicates") > 0, 1)).alias("keys"),
                     F.sum("duplicates").alias("rows"))
    return note_rows(agg, "cities", "info", "city master duplicates",
                     F.format_string("%d city keys had duplicate spellings (%d extra rows collapsed)",
                                     F.col("keys"), F.col("rows")),
                     when=F.col("keys") > 0)


def fee_lines_wide(fee_actuals: DataFrame, master: DataFrame) -> DataFrame:
    """Fee lines with the label columns kept (item, outlet and facility names)."""
    cm = master.select("city_key", F.col("distance_km").alias("_m_distance"), F.lit(True).alias("_on_list"))
    f = fee_actuals.select(
        day_of("insert_ds_ist").alias("day"),
        F.col("manufacturer_id_x").alias("mfr_id"),
        F.col("manufacturer_name_x").alias("mfr"),
        "outlet_id", "outlet_name",
        F.trim("outlet_city").alias("city_raw"),
        norm_key("outlet_city").alias("city_key"),
        "facility_id", "facility_name", "variant_id", "item_name", "variant_mrp", "mrp_threshold",
        "contract_state", "product_type", "bucket", "fee_amt", "qty_sold", "qty_returned",
        "net_qty_sold", F.col("sat_fee_applicable").alias("fee"), "src_file")
    j = f.join(cm, "city_key", "left")
    return j.select(
        "day", "mfr_id", "mfr", "outlet_id", "outlet_name", "city_raw", "city_key",
        F.coalesce(F.col("_on_list"), F.lit(False)).alias("is_satellite"),
        F.col("_m_distance").alias("distance_km"),
        "facility_id", "facility_name", "variant_id", "item_name", "variant_mrp", "mrp_threshold",
        "contract_state", "product_type", "bucket", "fee_amt", "qty_sold", "qty_returned",
        "net_qty_sold", "fee", "src_file",
        (F.abs(F.coalesce(F.col("fee"), F.lit(0.0))
               - F.coalesce(F.col("fee_amt"), F.lit(0.0)) * F.coalesce(F.col("net_qty_sold"), F.lit(0.0)))
         <= 0.01).alias("identity_ok"))


def fee_lines(fee_actuals: DataFrame, master: DataFrame) -> DataFrame:
    """One normalised row per fee actual row (repeated rows stay)."""
    return fee_lines_wide(fee_actuals, master).select(*FEE_LINE_COLUMNS)


def fee_line_notes(lines: DataFrame) -> DataFrame:
    agg = lines.agg(F.count(F.when(~F.col("identity_ok"), 1)).alias("breaks"),
                    F.count(F.lit(1)).alias("rows"))
    return note_rows(agg, "sat", "error", "fee identity",
                     F.format_string("%d of %d fee lines break fee = rate * net quantity by more than 0.01",
                                     F.col("breaks"), F.col("rows")),
                     when=F.col("breaks") > 0)


def load_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_master(read_table(spark, data_dir, "sat_cities"))


def fee_window(fee_actuals: DataFrame, frm: str | None = None, to: str | None = None) -> DataFrame:
    """Fee actuals whose day lies in the months [frm, to] ('yyyy-MM', open ends).

    Written on the raw timestamp so the bounds reach the Parquet scan
    (row-group and partition pruning), not only a filter after the read.
    """
    import datetime as dt
    from feeledger.functions.dates import month_text_to_date
    lo, hi = month_text_to_date(frm), month_text_to_date(to)
    if lo is not None:
        start = f"{lo.year:04d}-{lo.month:02d}-01 00:00:00"
        fee_actuals = fee_actuals.where(F.col("insert_ds_ist") >= F.lit(start).cast("timestamp_ntz"))
    if hi is not None:
        nxt = dt.date(hi.year + (hi.month == 12), hi.month % 12 + 1, 1)
        fee_actuals = fee_actuals.where(F.col("insert_ds_ist") < F.lit(f"{nxt.isoformat()} 00:00:00").cast("timestamp_ntz"))
    return fee_actuals


def load_lines(spark: SparkSession, data_dir: str, frm: str | None = None, to: str | None = None) -> DataFrame:
    """Fee lines of the data folder, optionally only the months [frm, to]."""
    fee = fee_window(read_table(spark, data_dir, "fee_actuals"), frm, to)
    return fee_lines_wide(fee, load_master(spark, data_dir))


def run_city_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_master(spark, data_dir)


def run_fee_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_lines(spark, data_dir).select(*FEE_LINE_COLUMNS)
