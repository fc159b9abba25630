"""ID-encoded star schema of the marketing facts.

Five dimensions (brand path, city, category path, keyword, advertiser) and
four facts (sales, city orders, keyword ads, ad impressions). Surrogate ids
are 64-bit hashes of the natural key, with NULL members kept as their own
value: a fact computes its ids in place, so encoding needs no join and no
global numbering, and ids are stable from one day's run to the next.
``decode`` joins the dimensions back; ``id_collisions`` checks that no two
natural keys share an id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.plans.ads import ads_keyword_daily, valid_rows
from feeledger.plans.marketing import city_order_totals, sales_daily
from feeledger.sources import read_table

NULL_MARK = "\u0000"

DIMENSIONS = {
    "dim_brand": ("brand_id", ["manufacturer", "brand", "l0", "l1", "l2"]),
    "dim_city": ("city_id", ["city"]),
    "dim_category": ("category_id", ["l0", "l1", "l2"]),
    "dim_keyword": ("keyword_id", ["keyword", "match_type"]),
    "dim_advertiser": ("advertiser_id", ["advertiser"]),
}

FACT_KEYS = {
    "fact_sales": ["dim_city", "dim_brand"],
    "fact_city_orders": ["dim_city", "dim_category"],
    "fact_keywords": ["dim_keyword", "dim_advertiser"],
    "fact_impressions": ["dim_advertiser"],
}


def surrogate(cols: list[str]) -> Column:
    """64-bit id of a natural key; NULL members hash as a marker, not skipped."""
    return F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit(NULL_MARK)) for c in cols])


def impressions_daily(ads: DataFrame) -> DataFrame:
    """Ad impressions, clicks and spend per day, advertiser and campaign type."""
    return (valid_rows(ads).groupBy("day", "advertiser", "campaign_type")
            .agg(F.sum("impression_served").alias("impressions"), F.sum("clicks").alias("clicks"),
                 F.sum("budget_consumed").alias("spend")))


def natural_facts(order_lines: DataFrame, ads: DataFrame) -> dict[str, DataFrame]:
    return {"fact_sales": sales_daily(order_lines), "fact_city_orders": city_order_totals(order_lines),
            "fact_keywords": ads_keyword_daily(ads).select(
                "day", "advertiser", "keyword", "match_type", "campaign_id", "impressions", "clicks",
                "budget_consumed", "direct_atc", "direct_sales"),
            "fact_impressions": impressions_daily(ads)}


def encode_star(facts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Dimensions (distinct natural keys with ids) and ID-encoded facts."""
    out: dict[str, DataFrame] = {}
    dim_sources: dict[str, list[DataFrame]] = {d: [] for d in DIMENSIONS}
    for fact, dims in FACT_KEYS.items():
        df = facts[fact]
        natural = set()
        for d in dims:
            id_col, cols = DIMENSIONS[d]
            df = df.withColumn(id_col, surrogate(cols))
            dim_sources[d].append(facts[fact].select(*cols))
            natural.update(cols)
        measures = [c for c in facts[fact].columns if c not in natural]
        out[fact] = df.select(*[DIMENSIONS[d][0] for d in dims], *measures)
    for d, sources in dim_sources.items():
        id_col, cols = DIMENSIONS[d]
        out[d] = reduce(lambda a, b: a.unionByName(b), sources).distinct().withColumn(id_col, surrogate(cols)) \
            .select(id_col, *cols)
    return out


def decode(tables: dict[str, DataFrame], fact: str) -> DataFrame:
    """A fact with its natural keys joined back from the dimensions."""
    df = tables[fact]
    for d in FACT_KEYS[fact]:
        id_col, cols = DIMENSIONS[d]
        dim = tables[d]
        have = [c for c in cols if c in df.columns]
        df = df.join(dim.drop(*have), id_col, "left")
    return df


def id_collisions(tables: dict[str, DataFrame]) -> DataFrame:
    """Dimension ids shared by more than one natural key (expected empty)."""
    parts = [tables[d].groupBy(id_col).agg(F.count(F.lit(1)).alias("keys")).where(F.col("keys") > 1)
             .select(F.lit(d).alias("dimension"), F.col(id_col).alias("id"), "keys")
             for d, (id_col, _) in DIMENSIONS.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def write_star(tables: dict[str, DataFrame], out_dir: str) -> None:
    """Dimensions whole, facts partitioned by day (Parquet, zstd)."""
    from concurrent.futures import ThreadPoolExecutor
    base = out_dir.rstrip("/")

    def write(name: str, df: DataFrame) -> None:
        if name.startswith("fact_"):
            # one file for each day, more for a day too large for one task
            df.hint("rebalance", "day").write.mode("overwrite").option("compression", "zstd") \
                .partitionBy("day").parquet(f"{base}/{name}")
        else:
            df.write.mode("overwrite").option("compression", "zstd").parquet(f"{base}/{name}")

    with ThreadPoolExecutor(max_workers=4) as pool:
        for f in [pool.submit(write, n, d) for n, d in tables.items()]:
            f.result()


def summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table and, for dimensions, distinct ids."""
    parts = []
    for name, df in tables.items():
        if name in DIMENSIONS:
            id_col = DIMENSIONS[name][0]
            parts.append(df.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(id_col).alias("ids"))
                         .select(F.lit(name).alias("table"), "rows", "ids"))
        else:
            parts.append(df.agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(name).alias("table"), "rows", F.lit(None).cast("long").alias("ids")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def run_star_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and write the star schema to a fresh folder; return the written tables' summary."""
    import uuid
    from feeledger.session import work_root
    out = f"{work_root(spark)}/star-{uuid.uuid4().hex[:10]}"
    facts = natural_facts(read_table(spark, data_dir, "order_lines"), read_table(spark, data_dir, "ads_daily"))
    write_star(encode_star(facts), out)
    return summary({n: spark.read.parquet(f"{out}/{n}") for n in (*DIMENSIONS, *FACT_KEYS)})
