"""Tables of the older dashboard: satellite fee by day, city, manufacturer,
facility, chain and tier, seven distance bands; defective-return series and
top items; recall by manufacturer; headline row.

The older view matches cities by lower(trim(name)) and labels chains
'Cold chain' / 'Ambient'. All tables are plain aggregations; the top-500
items is a distributed take-ordered.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.operators.scalars import one_row
from feeledger.functions import distance_band_seven, lower_trim
from feeledger.sources import read_table

TOP_ITEMS = 500


def older_fee_view(fee: DataFrame, sat_cities: DataFrame) -> DataFrame:
    """Fee lines as the older dashboard saw them."""
    c = (sat_cities.where(F.col("city").isNotNull())
         .groupBy(lower_trim("city").alias("_k")).agg(F.min("be_min_distance_km").alias("distance_km")))
    f = fee.withColumn("_k", lower_trim("outlet_city"))
    j = f.join(c, "_k", "left")
    return j.select(F.to_date("insert_ds_ist").alias("day"), F.col("outlet_city").alias("city"),
                    F.col("manufacturer_name_x").alias("manufacturer"), F.col("facility_name").alias("facility"),
                    "contract_state",
                    F.when(F.col("product_type") == "Cold", F.lit("Cold chain")).otherwise(F.lit("Ambient")).alias("chain"),
                    F.col("bucket").alias("mrp_tier"), "distance_km", F.col("sat_fee_applicable").alias("fee"),
                    F.col("fee_amt").alias("rate"), F.col("qty_sold").alias("qty"),
                    F.col("qty_returned").alias("returned"), F.col("net_qty_sold").alias("net_qty"))


BASE_KEYS = ["day", "city", "manufacturer", "facility", "contract_state", "chain", "mrp_tier", "distance_km"]


def older_base(v: DataFrame) -> DataFrame:
    """The older view pre-aggregated to the finest grain any older table needs.

    Every older satellite table is a roll-up of this one: sums and row counts
    add up, and the mean rate is carried as a sum and a count of rates.
    """
    return v.groupBy(*BASE_KEYS).agg(
        F.sum("fee").alias("fee"), F.sum("qty").alias("qty"), F.sum("net_qty").alias("net_qty"),
        F.sum("returned").alias("returned"), F.count(F.lit(1)).alias("rows"),
        F.sum("rate").alias("rate_sum"), F.count("rate").alias("rate_n"))


def _sums(*names):
    m = {"fee": F.sum("fee"), "qty": F.sum("qty"), "net_qty": F.sum("net_qty"), "returned": F.sum("returned"),
         "rows": F.sum("rows")}
    return [m[n].alias(n) for n in names]


def older_sat_tables(base: DataFrame, sat_cities: DataFrame) -> dict[str, DataFrame]:
    """The older satellite tables, rolled up from :func:`older_base`."""
    v = base
    per_unit = F.try_divide(F.sum("fee"), F.sum("net_qty"))
    city = v.groupBy("city").agg(*_sums("fee", "qty", "net_qty", "returned"), F.max("distance_km").alias("distance_km"),
                                 F.sum("rows").alias("rows"), per_unit.alias("fee_per_unit"))
    listed = (sat_cities.select(F.col("city"), F.col("be_min_distance_km").alias("distance_km"),
                                lower_trim("city").alias("_k")))
    city_k = city.select(lower_trim("city").alias("_k"), "fee", "qty", "net_qty", "rows")
    city_k = city_k.groupBy("_k").agg(F.sum("fee").alias("fee"), F.sum("qty").alias("qty"),
                                      F.sum("net_qty").alias("net_qty"), F.sum("rows").alias("rows"))
    cities_list = (listed.join(city_k, "_k", "left")
                   .select("city", "distance_km", *[F.coalesce(c, F.lit(0)).alias(c) for c in
                                                    ("fee", "qty", "net_qty", "rows")]))
    band = distance_band_seven("distance_km")
    return {
        "o_sat_daily": v.groupBy("day").agg(*_sums("fee", "qty", "net_qty", "returned", "rows")),
        "o_sat_city": city,
        "o_sat_mfr": v.groupBy("manufacturer").agg(*_sums("fee", "qty", "net_qty", "rows"),
                                                   per_unit.alias("fee_per_unit")),
        "o_sat_facility": v.groupBy("facility").agg(*_sums("fee", "qty", "net_qty", "rows")),
        "o_sat_split": v.groupBy("chain", "mrp_tier").agg(*_sums("fee", "qty", "rows")),
        "o_sat_state": v.groupBy("contract_state").agg(*_sums("fee", "qty", "rows")),
        "o_sat_cities_list": cities_list,
        "o_sat_dist": v.groupBy(band.alias("band")).agg(*_sums("fee", "qty", "net_qty", "rows"),
                                                        F.try_divide(F.sum("rate_sum"), F.sum("rate_n"))
                                                        .alias("avg_rate")),
        "o_sat_city_mfr": v.groupBy("city", "manufacturer").agg(*_sums("fee", "qty")),
        "o_sat_city_daily": v.groupBy("city", "day").agg(*_sums("fee", "qty")),
        "o_sat_mfr_daily": v.groupBy("manufacturer", "day").agg(*_sums("fee", "qty")),
        "o_sat_split_daily": v.groupBy("day", "chain", "mrp_tier").agg(*_sums("fee", "qty", "rows")),
        "o_sat_dist_daily": v.groupBy("day", band.alias("band")).agg(*_sums("fee", "qty", "rows")),
        "o_sat_state_daily": v.groupBy("day", "contract_state").agg(*_sums("fee", "qty", "rows")),
    }


def older_complaint_tables(complaints: DataFrame) -> dict[str, DataFrame]:
    b = complaints.select(F.to_date("duration").alias("day"), "manufacturer", "entity_name", "item_name",
                          "complaint_type", "bad_returns_qty", "penalty", "gmv")
    m = [F.sum("penalty").alias("penalty"), F.sum("bad_returns_qty").alias("returns_qty")]
    full = [*m, F.sum("gmv").alias("gmv"), F.count(F.lit(1)).alias("complaints")]
    short = [*m, F.count(F.lit(1)).alias("complaints")]
    items = (b.groupBy("item_name", "manufacturer").agg(*short)
             .orderBy(F.col("penalty").desc_nulls_last(), "item_name", "manufacturer").limit(TOP_ITEMS))
    return {
        "o_returns_daily": b.groupBy("day").agg(*full),
        "o_returns_type": b.groupBy("complaint_type").agg(*full),
        "o_returns_mfr": b.groupBy("manufacturer").agg(*full),
        "o_returns_item": items,
        "o_returns_mfr_type": b.groupBy("manufacturer", "complaint_type").agg(*short),
        "o_returns_type_daily": b.groupBy("day", "complaint_type").agg(*short),
        "o_returns_mfr_daily": b.groupBy("day", "manufacturer").agg(*short),
        "o_returns_item_daily": b.groupBy("day", "item_name", "manufacturer").agg(*short),
    }


def older_recall_by_mfr(parts: DataFrame) -> DataFrame:
    """Recall notices per manufacturer: returned quantity, fee, notices and items."""
    return parts.groupBy("manufacturer").agg(
        F.sum("prn_qty").alias("return_qty"), F.sum(F.coalesce("recall_assistance_fee", F.lit(0.0))).alias("fee"),
        F.count(F.lit(1)).alias("notices"), F.countDistinct("item_id").alias("items"))


def older_kpis(t: dict[str, DataFrame], contracts: DataFrame) -> DataFrame:
    """The older headline row: one row of scalar subqueries over one-row aggregates."""
    d = t["o_sat_daily"].agg(F.sum("fee").alias("total_satellite_fee"), F.sum("qty").alias("total_sale_qty"),
                             F.sum("net_qty").alias("total_net_qty"), F.sum("returned").alias("total_sat_returned"),
                             F.sum("rows").alias("sat_rows"),
                             F.try_divide(F.sum("fee"), F.sum("net_qty")).alias("avg_fee_per_unit"),
                             F.min("day").alias("sat_start"), F.max("day").alias("sat_end"))
    counts = [t["o_sat_city"].agg(F.count(F.lit(1)).alias("n_cities")),
              t["o_sat_cities_list"].agg(F.count(F.lit(1)).alias("n_satellite_cities")),
              t["o_sat_mfr"].agg(F.count(F.lit(1)).alias("n_fee_manufacturers")),
              t["o_sat_facility"].agg(F.count(F.lit(1)).alias("n_facilities")),
              t["o_returns_daily"].agg(F.sum("penalty").alias("total_penalty"),
                                    F.sum("returns_qty").alias("total_returns"),
                                    F.sum("complaints").alias("total_complaints"),
                                    F.sum("gmv").alias("total_return_gmv")),
              contracts.agg(F.count(F.lit(1)).alias("n_contracts"),
                            F.countDistinct("manufacturer").alias("n_contract_mfrs"))]
    return one_row(d.sparkSession, d, *counts)


def older_tables(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> dict[str, DataFrame]:
    """Every older table. With ``work_dir`` the pre-aggregated base is written
    there once and every satellite table reads it back, so the fee fact is
    scanned once instead of once per table."""
    fee, cities = read_table(spark, data_dir, "fee_actuals"), read_table(spark, data_dir, "sat_cities")
    base = older_base(older_fee_view(fee, cities))
    if work_dir is not None:
        path = f"{work_dir.rstrip('/')}/older_base"
        base.write.mode("overwrite").parquet(path)
        base = spark.read.parquet(path)
    t = older_sat_tables(base, cities)
    t.update(older_complaint_tables(read_table(spark, data_dir, "complaint_returns")))
    t["o_recall_by_mfr"] = older_recall_by_mfr(read_table(spark, data_dir, "recall_parts"))
    t["o_kpis"] = older_kpis(t, read_table(spark, data_dir, "contract_master"))
    return t


def long_form(tables: dict[str, DataFrame]) -> DataFrame:
    """Every table as rows of (table, key, measure, value): keys joined with ' | ', one row per measure."""
    parts = []
    for name, df in tables.items():
        num = [c for c, t in df.dtypes if t in ("double", "bigint", "int")]
        keys = [c for c in df.columns if c not in num]
        key = F.concat_ws(" | ", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]) if keys \
            else F.lit("")
        stacked = df.select(key.alias("key"), F.explode(F.array(*[
            F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in num])).alias("m"))
        parts.append(stacked.select(F.lit(name).alias("table"), "key", "m.measure", "m.value"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def run_older_dashboard_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    import uuid
    from feeledger.session import work_root
    return long_form(older_tables(spark, data_dir, f"{work_root(spark)}/older-{uuid.uuid4().hex[:10]}"))


_OLDER_VIEW_SQL = """
SELECT CAST(f.insert_ds_ist AS DATE) AS day, f.outlet_city AS city, f.manufacturer_name_x AS manufacturer,
       f.facility_name AS facility, f.contract_state,
       CASE WHEN f.product_type = 'Cold' THEN 'Cold chain' ELSE 'Ambient' END AS chain, f.bucket AS mrp_tier,
       c.distance_km, f.sat_fee_applicable AS fee, f.fee_amt AS rate, f.qty_sold AS qty,
       f.qty_returned AS returned, f.net_qty_sold AS net_qty
FROM fee_actuals f
LEFT JOIN (SELECT lower(trim(city)) AS k, min(be_min_distance_km) AS distance_km FROM sat_cities
           WHERE city IS NOT NULL GROUP BY 1) c ON lower(trim(f.outlet_city)) = c.k
"""

O_SAT_DIST_SQL = f"""WITH v AS ({_OLDER_VIEW_SQL})
SELECT CASE WHEN distance_km IS NULL THEN 'Distance not mapped' WHEN distance_km < 150 THEN '100-150 km'
            WHEN distance_km < 200 THEN '150-200 km' WHEN distance_km < 250 THEN '200-250 km'
            WHEN distance_km < 350 THEN '250-350 km' WHEN distance_km < 500 THEN '350-500 km'
            ELSE '500+ km' END AS band,
       sum(fee) AS fee, sum(qty) AS qty, sum(net_qty) AS net_qty, count(*) AS rows, avg(rate) AS avg_rate
FROM v GROUP BY 1
"""

O_SAT_CITY_SQL = f"""WITH v AS ({_OLDER_VIEW_SQL})
SELECT city, sum(fee) AS fee, sum(qty) AS qty, sum(net_qty) AS net_qty, sum(returned) AS returned,
       max(distance_km) AS distance_km, count(*) AS rows, sum(fee) / nullif(sum(net_qty), 0) AS fee_per_unit
FROM v GROUP BY city
"""

O_RETURNS_ITEM_SQL = """
SELECT item_name, manufacturer, sum(penalty) AS penalty, sum(bad_returns_qty) AS returns_qty, count(*) AS complaints
FROM complaint_returns GROUP BY 1, 2 ORDER BY penalty DESC NULLS LAST, item_name, manufacturer LIMIT 500
"""


def older_filter_options(t: dict[str, DataFrame], limit: int = 200) -> DataFrame:
    """Option lists of the older satellite screen: the top cities and
    manufacturers by fee, and complaint types by penalty, as (option, value, rank)."""
    from pyspark.sql import Window

    def top(df, col, by, name):
        order = [F.col(by).desc_nulls_last(), F.col(col).asc_nulls_last()]
        return (df.orderBy(*order).limit(limit)
                .select(F.lit(name).alias("option"), F.col(col).alias("value"),
                        F.row_number().over(Window.orderBy(*order)).alias("rank")))
    return (top(t["o_sat_city"], "city", "fee", "city")
            .unionByName(top(t["o_sat_mfr"], "manufacturer", "fee", "manufacturer"))
            .unionByName(top(t["o_returns_type"], "complaint_type", "penalty", "complaint_type")))
