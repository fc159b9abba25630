import glob

import pytest
from pyspark.sql import functions as F

from feeledger.plans import ads, marketing
from feeledger.operators.grouping import sums_and_distinct
from feeledger.sinks.tables import write_daily_partitions, write_days
from feeledger.sources import read_table
from oracle import assert_same, duck

CASES = [
    (ads, "ads_keyword_daily", ()),
    (ads, "ads_category_daily", ()),
    (ads, "ads_reco_asset_daily", ()),
    (ads, "ads_banner_daily", ()),
    (ads, "campaign_dim", ()),
    (ads, "ads_cube", ()),
    (ads, "ads_hot_cold_tiers", ()),
    (ads, "ads_missing_days", ()),
    (marketing, "sales_daily", ()),
    (marketing, "city_order_totals", ()),
    (marketing, "cart_penetration", ()),
    (marketing, "products_snapshot", ()),
]


@pytest.mark.parametrize("module,name,ignore", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf_dir, odd_dir, module, name, ignore, which):
    d = sf_dir if which == "sf" else odd_dir
    run = getattr(module, f"run_{name}")
    assert_same(run(spark, d), duck(d, getattr(module, f"{name.upper()}_SQL")), ignore=ignore)


def test_tiers_add_up(spark, sf_dir):
    k = ads.run_ads_keyword_daily(spark, sf_dir)
    t = ads.ads_hot_cold_tiers(k)
    a = k.agg(F.sum("impressions"), F.sum("budget_consumed")).first()
    b = t.agg(F.sum("impressions"), F.sum("budget_consumed")).first()
    assert a[0] == b[0] and abs(a[1] - b[1]) < 1e-6


def test_later_batch_moves_aged_days_into_their_weeks(spark, sf_dir, scratch):
    k = ads.run_ads_keyword_daily(spark, sf_dir)
    last = k.agg(F.max("day")).first()[0]
    early = F.col("day") <= F.date_sub(F.lit(last), 9)
    ads.write_tiers(k.where(early), scratch, "2024-09-21")
    weeks = set(spark.read.parquet(f"{scratch}/cold").toPandas().period_start)
    for _ in range(2):  # writing a batch again changes nothing
        ads.write_tiers(k.where(~early), scratch, "2024-09-30")
        got, want = ads.read_tiers(spark, scratch).toPandas(), ads.ads_hot_cold_tiers(k)
        assert_same(want, got)
    moved = spark.read.schema(ads.COLD_SCHEMA).parquet(f"{scratch}/cold").where("batch = '2024-09-30'").toPandas()
    assert 0 < moved.period_start.nunique() <= 3 and len(weeks) > 3


def test_days_are_written_once_and_again_on_request(spark, sf_dir, scratch):
    sales = marketing.run_sales_daily(spark, sf_dir)
    days = sales.select("day").distinct().count()
    assert len(write_daily_partitions(sales.where("day < '2024-06-01'"), scratch)) < days
    changed = sales.withColumn("gmv", F.lit(0.0))
    assert len(write_daily_partitions(changed, scratch)) == days - sales.where("day < '2024-06-01'").select("day").distinct().count()
    got = spark.read.parquet(scratch)
    assert got.count() == sales.count() and got.where("gmv = 0 AND day < '2024-06-01'").count() == 0
    assert len(write_daily_partitions(changed, scratch, rebuild=True)) == days
    assert spark.read.parquet(scratch).where("gmv <> 0").count() == 0


def test_a_large_day_is_written_by_several_tasks(spark, scratch):
    # One made-up day with most of the rows.
    rows = spark.range(400_000).selectExpr("CASE WHEN id % 50 = 0 THEN DATE'2024-05-01' ELSE DATE'2024-05-02' END AS day", "uuid() AS text")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        write_days(rows, scratch)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
    assert len(glob.glob(f"{scratch}/day=2024-05-02/*.parquet")) > 2 and spark.read.parquet(scratch).count() == 400_000


def test_sorted_rows_give_the_same_sums_and_distinct_counts(spark):
    rows = spark.createDataFrame(
        [("a", None, 1, 2.0), ("a", None, 1, 3.0), ("a", None, 2, None), ("a", "x", 2, 1.0), (None, None, None, 4.0),
         (None, None, 7, 1.0), ("b", "", None, None)], "city string, brand string, order_id long, qty double")
    got = [{tuple(r) for r in sums_and_distinct(rows, ["city", "brand"], {"qty": F.col("qty")}, "order_id", "orders", together).collect()}
           for together in (False, True)]
    assert got[0] == got[1] == {("a", None, 5.0, 2), ("a", "x", 1.0, 1), (None, None, 5.0, 1), ("b", "", None, 0)}


def test_daily_sales_move_once_and_lie_by_day(spark, sf_dir, scratch):
    lines = read_table(spark, sf_dir, "order_lines")
    sales = marketing.sales_in_day_order(lines)
    assert sales._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert_same(sales, marketing.sales_daily(lines).toPandas())
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        days = write_days(sales, scratch, by_day=True)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(glob.glob(f"{scratch}/day=*/*.parquet")) < len(days) + 8 and spark.read.parquet(scratch).count() == sales.count()


def test_penetration_is_counted_and_joined_where_lines_lie(spark, sf_dir):
    lines = read_table(spark, sf_dir, "order_lines").where("outlet_city IS NOT NULL AND l2_category IS NOT NULL")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert marketing.penetration_of_lines(lines)._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Made-up gaps in the keys, and one day, city and path with a third of the orders.
    odd = lines.withColumns({"outlet_city": F.expr("CASE WHEN order_id % 7 = 0 THEN NULL WHEN order_id % 7 = 1 THEN '' WHEN order_id % 3 = 0 THEN 'one' ELSE outlet_city END"),
                             "l2_category": F.expr("CASE WHEN order_id % 5 = 0 THEN NULL WHEN order_id % 3 = 0 THEN 'one' ELSE l2_category END"),
                             "created_at": F.expr("CASE WHEN order_id % 11 = 0 THEN NULL WHEN order_id % 3 = 0 THEN TIMESTAMP_NTZ'2024-07-01 10:00:00' ELSE created_at END"),
                             **{c: F.expr(f"CASE WHEN order_id % 3 = 0 THEN 'one' ELSE {c} END") for c in ("l0_category", "l1_category")}})
    want = marketing.cart_penetration(marketing.sales_daily(odd), marketing.city_order_totals(odd)).toPandas()
    assert want.city.isna().any() and want.day.isna().any()
    assert_same(marketing.penetration_of_lines(odd), want)


def test_penetration_bounds(spark, sf_dir):
    p = marketing.run_cart_penetration(spark, sf_dir).toPandas()
    assert ((p["penetration"] > 0) & (p["penetration"] <= 1)).all()


def test_keyword_category(spark, sf_dir):
    kc = marketing.run_keyword_category(spark, sf_dir).toPandas()
    assert len(kc) > 0 and kc["keyword"].is_unique
    assert ((kc["share"] > 0) & (kc["share"] <= 1)).all()
