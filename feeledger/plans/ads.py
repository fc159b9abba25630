"""Ads fact: daily results per targeting kind, campaign dimension, the
campaign-grain cube, hot/cold tiers and missing-day detection.

The ad server reloads days and loads some rows late. A row counts for its
day only when its load date lies in [day - 30, day + 1]; the window is a
row-level predicate, so batch and streaming runs agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.operators.scalars import with_scalars
from feeledger.functions import ist_day
from feeledger.session import scratch_path
from feeledger.sinks.tables import exists
from feeledger.sources import read_table

LATE_DAYS = 30
EARLY_DAYS = 1

_MEASURES_SQL = """sum(impression_served) AS impressions, sum(clicks) AS clicks,
       avg(most_viewed_position) AS avg_viewed_position, sum(budget_consumed) AS budget_consumed,
       sum(direct_atc) AS direct_atc, sum(indirect_atc) AS indirect_atc, sum(direct_sales) AS direct_sales,
       sum(indirect_sales) AS indirect_sales, sum(direct_quantities_sold) AS direct_qty,
       sum(indirect_quantities_sold) AS indirect_qty, sum(new_users_acquired) AS new_users,
       sum(campaign_dau) AS campaign_dau"""

_VALID_SQL = """
WITH a AS (SELECT *, CAST(to_timestamp(date_ist + 19800) AT TIME ZONE 'UTC' AS DATE) AS day,
                  trim(advertiser_name) AS advertiser FROM ads_daily),
valid AS (SELECT * FROM a WHERE sub_campaign_id <> -1
          AND CAST(insert_ds_ist AS DATE) BETWEEN day - INTERVAL 30 DAY AND day + INTERVAL 1 DAY)
"""

ADS_KEYWORD_DAILY_SQL = f"""{_VALID_SQL}
SELECT day, advertiser, keyword, match_type, campaign_id, {_MEASURES_SQL}
FROM valid WHERE campaign_type = 'PRODUCT_LISTING' AND l1_category_id = -1 GROUP BY ALL
"""
ADS_CATEGORY_DAILY_SQL = f"""{_VALID_SQL}
SELECT day, advertiser, l1_category_id, campaign_id, {_MEASURES_SQL}
FROM valid WHERE campaign_type = 'PRODUCT_LISTING' AND l1_category_id <> -1 GROUP BY ALL
"""
ADS_RECO_ASSET_DAILY_SQL = f"""{_VALID_SQL}
SELECT day, advertiser, targeting_asset AS asset, campaign_id, {_MEASURES_SQL}
FROM valid WHERE campaign_type = 'PRODUCT_RECOMMENDATION' GROUP BY ALL
"""
ADS_BANNER_DAILY_SQL = f"""{_VALID_SQL}
SELECT day, advertiser, campaign_id, {_MEASURES_SQL}
FROM valid WHERE campaign_type = 'BANNER_LISTING' GROUP BY ALL
"""


ADS_KEYWORD_STREAM_SQL = f"""WITH k AS ({ADS_KEYWORD_DAILY_SQL})
SELECT day, advertiser, keyword, match_type, campaign_id, impressions, clicks, budget_consumed, direct_sales FROM k
"""


def ad_day(c="date_ist") -> Column:
    return ist_day(c)


def in_load_window(day: Column, loaded: Column) -> Column:
    """Load date within [day - 30, day + 1]."""
    ld = F.to_date(loaded)
    return (ld >= F.date_sub(day, LATE_DAYS)) & (ld <= F.date_add(day, EARLY_DAYS))


def valid_rows(ads: DataFrame) -> DataFrame:
    """Rows that count: real sub-campaigns loaded inside the window, with day and advertiser."""
    a = ads.withColumn("day", ad_day()).withColumn("advertiser", F.trim("advertiser_name"))
    return a.where((F.col("sub_campaign_id") != -1) & in_load_window(F.col("day"), F.col("insert_ds_ist")))


def _measures():
    return [F.sum("impression_served").alias("impressions"), F.sum("clicks").alias("clicks"),
            F.avg("most_viewed_position").alias("avg_viewed_position"),
            F.sum("budget_consumed").alias("budget_consumed"), F.sum("direct_atc").alias("direct_atc"),
            F.sum("indirect_atc").alias("indirect_atc"), F.sum("direct_sales").alias("direct_sales"),
            F.sum("indirect_sales").alias("indirect_sales"),
            F.sum("direct_quantities_sold").alias("direct_qty"),
            F.sum("indirect_quantities_sold").alias("indirect_qty"),
            F.sum("new_users_acquired").alias("new_users"), F.sum("campaign_dau").alias("campaign_dau")]


def ads_keyword_daily(ads: DataFrame) -> DataFrame:
    v = valid_rows(ads).where((F.col("campaign_type") == "PRODUCT_LISTING") & (F.col("l1_category_id") == -1))
    return v.groupBy("day", "advertiser", "keyword", "match_type", "campaign_id").agg(*_measures())


def ads_category_daily(ads: DataFrame) -> DataFrame:
    v = valid_rows(ads).where((F.col("campaign_type") == "PRODUCT_LISTING") & (F.col("l1_category_id") != -1))
    return v.groupBy("day", "advertiser", "l1_category_id", "campaign_id").agg(*_measures())


def ads_reco_asset_daily(ads: DataFrame) -> DataFrame:
    v = valid_rows(ads).where(F.col("campaign_type") == "PRODUCT_RECOMMENDATION")
    return v.groupBy("day", "advertiser", F.col("targeting_asset").alias("asset"), "campaign_id").agg(*_measures())


def ads_banner_daily(ads: DataFrame, campaign_type: str = "BANNER_LISTING") -> DataFrame:
    v = valid_rows(ads).where(F.col("campaign_type") == campaign_type)
    return v.groupBy("day", "advertiser", "campaign_id").agg(*_measures())


CAMPAIGN_DIM_SQL = """
WITH a AS (SELECT *, CAST(to_timestamp(date_ist + 19800) AT TIME ZONE 'UTC' AS DATE) AS day FROM ads_daily
           WHERE sub_campaign_id <> -1)
SELECT campaign_id, min(trim(campaign_name)) AS campaign_name, min(advertiser_id) AS advertiser_id,
       min(trim(advertiser_name)) AS advertiser, min(campaign_type) AS campaign_type,
       CASE WHEN bool_or(campaign_type = 'PRODUCT_LISTING' AND l1_category_id <> -1) THEN 'Category'
            ELSE min(campaign_type) END AS targeting_type,
       sum(budget_consumed) AS budget_consumed, sum(impression_served) AS impressions,
       min(day) AS first_seen, max(day) AS last_seen
FROM a GROUP BY campaign_id
"""


def campaign_dim(ads: DataFrame) -> DataFrame:
    """One row per campaign over all load dates."""
    a = ads.where(F.col("sub_campaign_id") != -1).withColumn("day", ad_day())
    is_cat = (F.col("campaign_type") == "PRODUCT_LISTING") & (F.col("l1_category_id") != -1)
    g = a.groupBy("campaign_id").agg(
        F.min(F.trim("campaign_name")).alias("campaign_name"), F.min("advertiser_id").alias("advertiser_id"),
        F.min(F.trim("advertiser_name")).alias("advertiser"), F.min("campaign_type").alias("campaign_type"),
        F.max(is_cat).alias("_cat"), F.sum("budget_consumed").alias("budget_consumed"),
        F.sum("impression_served").alias("impressions"), F.min("day").alias("first_seen"),
        F.max("day").alias("last_seen"))
    return g.select("campaign_id", "campaign_name", "advertiser_id", "advertiser", "campaign_type",
                    F.when(F.col("_cat"), F.lit("Category")).otherwise(F.col("campaign_type")).alias("targeting_type"),
                    "budget_consumed", "impressions", "first_seen", "last_seen")


ADS_CUBE_SQL = f"""{_VALID_SQL},
t AS (SELECT *, CASE WHEN campaign_type = 'PRODUCT_LISTING' AND l1_category_id = -1 THEN 'keyword'
                     WHEN campaign_type = 'PRODUCT_LISTING' THEN 'category'
                     WHEN campaign_type = 'PRODUCT_RECOMMENDATION' THEN 'asset' END AS target_kind
      FROM valid),
c AS (SELECT day, advertiser, target_kind,
             CASE target_kind WHEN 'keyword' THEN keyword WHEN 'category' THEN CAST(l1_category_id AS VARCHAR)
                  ELSE targeting_asset END AS target, campaign_id,
             sum(impression_served) AS impressions, sum(clicks) AS clicks, sum(budget_consumed) AS budget_consumed,
             sum(direct_sales) AS direct_sales, sum(indirect_sales) AS indirect_sales, sum(direct_atc) AS direct_atc,
             sum(indirect_atc) AS indirect_atc,
             sum(most_viewed_position * impression_served) AS pw,
             sum(impression_served) FILTER (WHERE most_viewed_position IS NOT NULL) AS iw
      FROM t WHERE target_kind IS NOT NULL GROUP BY ALL),
d AS ({CAMPAIGN_DIM_SQL})
SELECT c.day, c.advertiser, c.target_kind, c.target, c.campaign_id, d.campaign_name, c.impressions, c.clicks,
       c.budget_consumed, c.direct_sales, c.indirect_sales, c.direct_atc, c.indirect_atc,
       CASE WHEN coalesce(c.iw, 0) = 0 THEN NULL ELSE c.pw / c.iw END AS avg_viewed_position
FROM c LEFT JOIN d ON c.campaign_id = d.campaign_id
"""


def ads_cube(ads: DataFrame, dim: DataFrame | None = None) -> DataFrame:
    """Campaign grain over keyword, category and asset targets, match type dropped.

    One pass over the fact; position is averaged weighted by impressions.
    """
    v = valid_rows(ads)
    ct, l1 = F.col("campaign_type"), F.col("l1_category_id")
    kind = (F.when((ct == "PRODUCT_LISTING") & (l1 == -1), F.lit("keyword"))
            .when(ct == "PRODUCT_LISTING", F.lit("category"))
            .when(ct == "PRODUCT_RECOMMENDATION", F.lit("asset")))
    target = (F.when(kind == "keyword", F.col("keyword")).when(kind == "category", l1.cast("string"))
              .otherwise(F.col("targeting_asset")))
    pos = F.col("most_viewed_position")
    c = (v.withColumn("target_kind", kind).where(F.col("target_kind").isNotNull())
         .withColumn("target", target)
         .groupBy("day", "advertiser", "target_kind", "target", "campaign_id")
         .agg(F.sum("impression_served").alias("impressions"), F.sum("clicks").alias("clicks"),
              F.sum("budget_consumed").alias("budget_consumed"), F.sum("direct_sales").alias("direct_sales"),
              F.sum("indirect_sales").alias("indirect_sales"), F.sum("direct_atc").alias("direct_atc"),
              F.sum("indirect_atc").alias("indirect_atc"),
              F.sum(pos * F.col("impression_served")).alias("_pw"),
              F.sum(F.when(pos.isNotNull(), F.col("impression_served"))).alias("_iw")))
    names = (dim if dim is not None else campaign_dim(ads)).select("campaign_id", "campaign_name")
    return (c.join(names, "campaign_id", "left")
            .select("day", "advertiser", "target_kind", "target", "campaign_id", "campaign_name", "impressions",
                    "clicks", "budget_consumed", "direct_sales", "indirect_sales", "direct_atc", "indirect_atc",
                    F.when(F.coalesce("_iw", F.lit(0)) != 0, F.col("_pw") / F.col("_iw"))
                    .alias("avg_viewed_position")))


ADS_HOT_COLD_TIERS_SQL = f"""WITH k AS ({ADS_KEYWORD_DAILY_SQL}),
c AS (SELECT max(day) - INTERVAL 13 DAY AS cutoff FROM k),
t AS (SELECT CASE WHEN day >= cutoff THEN 'hot' ELSE 'cold' END AS tier,
             CASE WHEN day >= cutoff THEN day ELSE date_trunc('week', day)::DATE END AS period_start, k.*
      FROM k, c)
SELECT tier, CAST(period_start AS DATE) AS period_start, advertiser, keyword, campaign_id,
       sum(impressions) AS impressions, sum(clicks) AS clicks, sum(budget_consumed) AS budget_consumed,
       sum(direct_sales) AS direct_sales
FROM t GROUP BY ALL
"""


def ads_hot_cold_tiers(keyword_daily: DataFrame, hot_days: int = 14) -> DataFrame:
    """Recent days at day grain, older days at ISO-week grain; the two add up to the input.

    The cutoff is a one-row aggregate joined to every row, not a driver value.
    """
    cut = keyword_daily.agg(F.date_sub(F.max("day"), hot_days - 1).alias("_cut"))
    k = with_scalars(keyword_daily, cut)
    hot = F.col("day") >= F.col("_cut")
    t = (k.withColumn("tier", F.when(hot, F.lit("hot")).otherwise(F.lit("cold")))
         .withColumn("period_start", F.when(hot, F.col("day")).otherwise(F.trunc("day", "week"))))
    return (t.groupBy("tier", "period_start", "advertiser", "keyword", "campaign_id")
            .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
                 F.sum("budget_consumed").alias("budget_consumed"), F.sum("direct_sales").alias("direct_sales")))


TIER_KEY = ["advertiser", "keyword", "campaign_id"]
TIER_SUMS = ["impressions", "clicks", "budget_consumed", "direct_sales"]
TIER_ROWS = ("advertiser string, keyword string, campaign_id long, impressions long, clicks long, budget_consumed double, "
             "direct_sales double, batch string")
HOT_SCHEMA, COLD_SCHEMA = f"day date, {TIER_ROWS}", f"period_start date, {TIER_ROWS}"


def write_tiers(daily: DataFrame, out_dir: str, batch: str, hot_days: int = 14) -> None:
    """Add a batch of daily rows to the tiers under ``out_dir``: recent days by day, older ones by week.

    Only the days of the batch and those that the last batch kept hot are read. Days that have aged since are
    added to their week as partial sums of this batch; weeks written before are not touched. Batches are
    ordered by name (a load day, say), and writing one again replaces what it wrote before.
    """
    spark, base = daily.sparkSession, out_dir.rstrip("/")
    rows = daily.select("day", *TIER_KEY, *TIER_SUMS)
    earlier = [b for b in written_batches(spark, base) if b < batch]
    if earlier:
        rows = rows.unionByName(spark.read.schema(HOT_SCHEMA).parquet(f"{base}/hot").where(F.col("batch") == earlier[-1]).select(rows.columns))
    staged = scratch_path(spark, "tiers")
    rows.write.parquet(staged)
    tiers = ads_hot_cold_tiers(spark.read.parquet(staged), hot_days).withColumn("batch", F.lit(batch))
    for tier, period in (("cold", "period_start"), ("hot", "day")):
        tiers.where(F.col("tier") == tier).drop("tier").withColumnRenamed("period_start", period).hint("rebalance", period) \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch", period).parquet(f"{base}/{tier}")


def written_batches(spark: SparkSession, out_dir: str) -> list[str]:
    """Names of the batches in the hot tier; it is written last, so these are complete."""
    if not exists(spark, f"{out_dir}/hot"):
        return []
    return sorted(r["batch"] for r in spark.read.schema("batch string").parquet(f"{out_dir}/hot").distinct().collect())


def read_tiers(spark: SparkSession, out_dir: str) -> DataFrame:
    """Both tiers as they are after the last batch."""
    base = out_dir.rstrip("/")
    hot = spark.read.schema(HOT_SCHEMA).parquet(f"{base}/hot").where(F.col("batch").isin(written_batches(spark, base)[-1:]))
    cold = spark.read.schema(COLD_SCHEMA).parquet(f"{base}/cold").groupBy("period_start", *TIER_KEY).agg(*[F.sum(c).alias(c) for c in TIER_SUMS])
    return hot.withColumnRenamed("day", "period_start").drop("batch").withColumn("tier", F.lit("hot")) \
        .unionByName(cold.withColumn("tier", F.lit("cold"))).select("tier", "period_start", *TIER_KEY, *TIER_SUMS)


ADS_MISSING_DAYS_SQL = """
WITH d AS (SELECT DISTINCT CAST(to_timestamp(date_ist + 19800) AT TIME ZONE 'UTC' AS DATE) AS day FROM ads_daily),
e AS (SELECT max(day) AS e FROM d),
s AS (SELECT CAST(unnest(generate_series(e - INTERVAL 89 DAY, e, INTERVAL 1 DAY)) AS DATE) AS day FROM e)
SELECT day FROM s WHERE day NOT IN (SELECT day FROM d)
"""


def ads_missing_days(ads: DataFrame, end=None, n: int = 90) -> DataFrame:
    """Calendar days in [end - n + 1, end] with no ads rows at all."""
    days = ads.select(ad_day().alias("day")).distinct()
    e = days.agg(F.max("day").alias("_e")) if end is None else \
        ads.sparkSession.range(1).select(F.to_date(F.lit(str(end))).alias("_e"))
    spine = e.select(F.explode(F.sequence(F.date_sub("_e", n - 1), F.col("_e"))).alias("day"))
    return spine.join(days, "day", "left_anti")


def _ads(spark, data_dir):
    return read_table(spark, data_dir, "ads_daily")


def run_ads_keyword_daily(spark, data_dir):
    return ads_keyword_daily(_ads(spark, data_dir))


def run_ads_category_daily(spark, data_dir):
    return ads_category_daily(_ads(spark, data_dir))


def run_ads_reco_asset_daily(spark, data_dir):
    return ads_reco_asset_daily(_ads(spark, data_dir))


def run_ads_banner_daily(spark, data_dir):
    return ads_banner_daily(_ads(spark, data_dir))


def run_campaign_dim(spark, data_dir):
    return campaign_dim(_ads(spark, data_dir))


def run_ads_cube(spark, data_dir):
    return ads_cube(_ads(spark, data_dir))


def run_ads_hot_cold_tiers(spark, data_dir):
    out = scratch_path(spark, "ads-tiers")
    write_tiers(run_ads_keyword_daily(spark, data_dir), out, "all")
    return read_tiers(spark, out)


def run_ads_missing_days(spark, data_dir):
    return ads_missing_days(_ads(spark, data_dir))
