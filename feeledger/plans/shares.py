"""Shares among competitors: brands within their category, advertisers within a keyword."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feeledger.functions import norm_key
from feeledger.plans.ads import ADS_KEYWORD_DAILY_SQL, ads_keyword_daily
from feeledger.plans.cities import SQL_NORM
from feeledger.plans.marketing import SALES_DAILY_SQL, sales_rows
from feeledger.sources import read_table

ALL_CITIES = "all"


def _percent(part: str, whole: Column) -> Column:
    """NULL where the whole is 0."""
    return F.try_divide(F.col(part) * 100, whole)


def brand_market_share(order_lines: DataFrame) -> DataFrame:
    """Share of each brand in its category per month and city, with its rank and the change since the month before.

    Sales are summed by brand first; each sum then also counts for the month after, as the figure to compare with, and for
    all cities together. So no month is joined with another, and a category is gathered only as one row per brand. A brand that sold
    in the month before but not in this one is listed with 0, as long as its category sold.
    """
    group, none = ["month_date", "city", "l2"], F.lit(None).cast("double")
    sold = sales_rows(order_lines).groupBy(F.trunc("day", "month").alias("month_date"), norm_key("city").alias("town"), "l2", "brand") \
        .agg(F.sum(F.col("selling_price") * F.col("qty")).alias("gmv"))
    sold = sold.withColumn("city", F.explode(F.array("town", F.lit(ALL_CITIES))))
    both = sold.select(*group, "brand", "gmv", none.alias("before")).unionByName(
        sold.select(F.add_months("month_date", 1).alias("month_date"), "city", "l2", "brand", none.alias("gmv"), F.col("gmv").alias("before")))
    brands = both.groupBy(*group, "brand").agg(F.sum("gmv").alias("sold"), F.coalesce(F.sum("before"), F.lit(0.0)).alias("before"))
    category = Window.partitionBy(*group)
    shares = brands.withColumns({"total": F.sum("sold").over(category), "total_before": F.sum("before").over(category), "gmv": F.round(F.coalesce("sold", F.lit(0.0)), 2)}) \
        .where("total IS NOT NULL").withColumn("sold", F.coalesce("sold", F.lit(0.0)))
    share = _percent("sold", F.col("total"))
    return shares.select(*group, "brand", "gmv", share.alias("share"), (share - _percent("before", F.col("total_before"))).alias("change"),
                         F.row_number().over(category.orderBy(F.col("gmv").desc(), "brand")).alias("rank"))


def keyword_share_of_voice(keyword_daily: DataFrame) -> DataFrame:
    """Each advertiser's part of a keyword's impressions and spend per week (from Monday), with its rank.

    Spellings of a keyword that differ in case or white space are one; ads without a keyword compete with each other.
    """
    group = ["week_start", "keyword"]
    keyword = F.trim(F.regexp_replace(F.lower("keyword"), r"\s+", " "))
    rows = keyword_daily.groupBy(F.trunc("day", "week").alias("week_start"), keyword.alias("keyword"), "advertiser").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"), F.sum("budget_consumed").alias("spent"))
    rivals = Window.partitionBy(*group)
    return rows.select(
        *group, "advertiser", "impressions", "clicks", F.round("spent", 2).alias("spend"),
        _percent("impressions", F.sum("impressions").over(rivals)).alias("share_impressions"), _percent("spent", F.sum("spent").over(rivals)).alias("share_spend"),
        F.count("*").over(rivals).alias("advertisers"),
        F.row_number().over(rivals.orderBy(F.col("impressions").desc(), F.col("advertiser").asc_nulls_last())).alias("rank"))


def run_brand_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return brand_market_share(read_table(spark, data_dir, "order_lines"))


def run_keyword_share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyword_share_of_voice(ads_keyword_daily(read_table(spark, data_dir, "ads_daily")))


BRAND_MARKET_SHARE_SQL = f"""WITH d AS ({SALES_DAILY_SQL}),
c AS (SELECT date_trunc('month', day)::DATE AS m, {SQL_NORM.format(c='city')} AS city, l2, brand, gmv FROM d),
s AS (SELECT m, city, l2, brand, sum(gmv) AS gmv FROM (SELECT * FROM c UNION ALL SELECT m, 'all', l2, brand, gmv FROM c) GROUP BY ALL),
t AS (SELECT m, city, l2, sum(gmv) AS total FROM s GROUP BY ALL),
k AS (SELECT m, city, l2, brand FROM s UNION SELECT (m + INTERVAL 1 MONTH)::DATE, city, l2, brand FROM s),
j AS (SELECT k.*, coalesce(s.gmv, 0) AS g, t.total, 100 * coalesce(b.gmv, 0) / nullif(tb.total, 0) AS was
      FROM k JOIN t ON t.m = k.m AND t.city IS NOT DISTINCT FROM k.city AND t.l2 IS NOT DISTINCT FROM k.l2
      LEFT JOIN s ON s.m = k.m AND s.city IS NOT DISTINCT FROM k.city AND s.l2 IS NOT DISTINCT FROM k.l2 AND s.brand = k.brand
      LEFT JOIN s b ON b.m = k.m - INTERVAL 1 MONTH AND b.city IS NOT DISTINCT FROM k.city AND b.l2 IS NOT DISTINCT FROM k.l2 AND b.brand = k.brand
      LEFT JOIN t tb ON tb.m = k.m - INTERVAL 1 MONTH AND tb.city IS NOT DISTINCT FROM k.city AND tb.l2 IS NOT DISTINCT FROM k.l2)
SELECT m AS month_date, city, l2, brand, round(g, 2) AS gmv, 100 * g / nullif(total, 0) AS share, 100 * g / nullif(total, 0) - was AS change,
       CAST(row_number() OVER (PARTITION BY m, city, l2 ORDER BY round(g, 2) DESC, brand) AS INTEGER) AS rank
FROM j
"""

KEYWORD_SHARE_OF_VOICE_SQL = f"""WITH d AS ({ADS_KEYWORD_DAILY_SQL}),
k AS (SELECT date_trunc('week', day)::DATE AS week_start, trim(regexp_replace(lower(keyword), '\\s+', ' ', 'g')) AS keyword, advertiser,
             sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks, sum(budget_consumed) AS spent FROM d GROUP BY ALL)
SELECT week_start, keyword, advertiser, impressions, clicks, round(spent, 2) AS spend, 100 * impressions / nullif(sum(impressions) OVER w, 0) AS share_impressions,
       100 * spent / nullif(sum(spent) OVER w, 0) AS share_spend, count(*) OVER w AS advertisers,
       CAST(row_number() OVER (PARTITION BY week_start, keyword ORDER BY impressions DESC, advertiser NULLS LAST) AS INTEGER) AS rank
FROM k WINDOW w AS (PARTITION BY week_start, keyword)
"""
