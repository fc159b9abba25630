"""Store-to-warehouse distances: satellite city list and nearest warehouse.

``store_links`` is a fixed-size link table (stores x serving warehouses), so
these jobs are small; they still avoid windows over whole cities by using
min-of-struct aggregates, which combine map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.functions import city_block_km, norm_key
from feeledger.plans.cities import SQL_NORM
from feeledger.sources import read_table

_DIST_SQL = "111 * (abs(store_lat - wh_lat) + abs(store_lon - wh_lon))"

_PAIRS_SQL = f"""
SELECT DISTINCT store_id, warehouse_id, {SQL_NORM.format(c='store_city')} AS city_key,
       {_DIST_SQL} AS km
FROM store_links WHERE is_active AND packaged_skus > 0
"""

SATELLITE_CITY_LIST_SQL = f"""
WITH p AS ({_PAIRS_SQL})
SELECT city_key, round(min(km), 4) AS min_distance_km, count(DISTINCT store_id) AS stores
FROM p GROUP BY city_key HAVING min(km) > 100
"""

CITY_DISTANCE_FLAGS_SQL = f"""
WITH p AS ({_PAIRS_SQL}),
c AS (SELECT city_key, round(min(km), 4) AS min_km, round(max(km), 4) AS max_km,
             count(DISTINCT (store_id, warehouse_id)) AS pairs FROM p GROUP BY city_key)
SELECT city_key, min_km, max_km, min_km > 100 AS all_beyond, max_km > 100 AS any_beyond, pairs FROM c
"""

OUTLET_NEAREST_WAREHOUSE_SQL = f"""
SELECT store_id, arg_min(warehouse_id, ({_DIST_SQL}, warehouse_id)) AS warehouse_id,
       round(min({_DIST_SQL}), 4) AS distance_km, count(DISTINCT warehouse_id) AS warehouses,
       round(min({_DIST_SQL}), 4) > 100 AS is_far
FROM store_links GROUP BY store_id
"""


def active_pairs(store_links: DataFrame) -> DataFrame:
    """Distinct (store, warehouse) pairs of active stores with packaged assortment."""
    return (store_links.where(F.col("is_active") & (F.col("packaged_skus") > 0))
            .select("store_id", "warehouse_id", norm_key("store_city").alias("city_key"),
                    city_block_km("store_lat", "store_lon", "wh_lat", "wh_lon").alias("km"))
            .distinct())


def satellite_city_list(store_links: DataFrame, threshold_km: float = 100.0) -> DataFrame:
    """Cities whose nearest serving warehouse, over their stores, is beyond the threshold."""
    return (active_pairs(store_links).groupBy("city_key")
            .agg(F.min("km").alias("_min"), F.countDistinct("store_id").alias("stores"))
            .where(F.col("_min") > threshold_km)
            .select("city_key", F.round("_min", 4).alias("min_distance_km"), "stores"))


def city_distance_flags(store_links: DataFrame, threshold_km: float = 100.0) -> DataFrame:
    """Nearest and farthest store distance per city: all beyond / any beyond the threshold."""
    c = (active_pairs(store_links).groupBy("city_key")
         .agg(F.round(F.min("km"), 4).alias("min_km"), F.round(F.max("km"), 4).alias("max_km"),
              F.countDistinct("store_id", "warehouse_id").alias("pairs")))
    return c.select("city_key", "min_km", "max_km", (F.col("min_km") > threshold_km).alias("all_beyond"),
                    (F.col("max_km") > threshold_km).alias("any_beyond"), "pairs")


def outlet_nearest_warehouse(store_links: DataFrame, threshold_km: float = 100.0) -> DataFrame:
    """Per store the nearest warehouse (ties: smallest id) and whether it is far."""
    km = city_block_km("store_lat", "store_lon", "wh_lat", "wh_lon")
    n = (store_links.groupBy("store_id")
         .agg(F.min(F.struct(km.alias("km"), F.col("warehouse_id").alias("wh"))).alias("_n"),
              F.countDistinct("warehouse_id").alias("warehouses")))
    d = F.round(F.col("_n.km"), 4)
    return n.select("store_id", F.col("_n.wh").alias("warehouse_id"), d.alias("distance_km"),
                    "warehouses", (d > threshold_km).alias("is_far"))


def run_satellite_city_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return satellite_city_list(read_table(spark, data_dir, "store_links"))


def run_city_distance_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_distance_flags(read_table(spark, data_dir, "store_links"))


def run_outlet_nearest_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlet_nearest_warehouse(read_table(spark, data_dir, "store_links"))
