"""Day-by-day extraction of the marketing and ads facts over a recent window,
resumable per (day, source).

Each source is a daily fact with a ``day`` column. A run writes, for every
source, the days of the window that are not yet finished, in one job per
source (dynamic partition overwrite by day), then marks each written day
finished. A stopped run is resumed by running again: finished (day, source)
pairs are skipped, unfinished ones are redone whole.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.plans.ads import ads_keyword_daily
from feeledger.plans.marketing import city_order_totals, sales_daily
from feeledger.plans.star import impressions_daily
from feeledger.sinks.tables import write_days
from feeledger.sources import read_table

WINDOW_DAYS = 90


def daily_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    ol, ads = read_table(spark, data_dir, "order_lines"), read_table(spark, data_dir, "ads_daily")
    return {"sales": sales_daily(ol), "city_totals": city_order_totals(ol),
            "keywords": ads_keyword_daily(ads), "impressions": impressions_daily(ads)}


def window(end: _dt.date, days: int = WINDOW_DAYS) -> list[_dt.date]:
    return [end - _dt.timedelta(days=i) for i in range(days - 1, -1, -1)]


def finished(spark: SparkSession, out_dir: str) -> dict[str, set[str]]:
    """Finished (source, day) pairs from the run log ``_done`` of ``out_dir``."""
    from pyspark.errors import AnalysisException
    try:
        rows = spark.read.parquet(f"{out_dir.rstrip('/')}/_done").select("source", "day").distinct().collect()
    except AnalysisException:
        return {}
    out: dict[str, set[str]] = {}
    for r in rows:
        out.setdefault(r["source"], set()).add(r["day"].isoformat())
    return out


def pending(spark: SparkSession, out_dir: str, sources: list[str], days: list[_dt.date]) -> DataFrame:
    """(source, day) pairs of the window not yet finished (a few hundred rows)."""
    done = finished(spark, out_dir)
    rows = [(s, d) for s in sources for d in days if d.isoformat() not in done.get(s, set())]
    return spark.createDataFrame(rows, "source string, day date")


def backfill(spark: SparkSession, sources: dict[str, DataFrame], out_dir: str, end: _dt.date,
             days: int = WINDOW_DAYS, rebuild: bool = False) -> DataFrame:
    """Write the unfinished days of ``[end - days + 1, end]`` of every source.

    One write job per source covers all its unfinished days; when it commits,
    these days, also those without rows, are appended to the run log, so a stop
    in a later source does not repeat them. Returns one row per (source, day) of the window
    with action 'written' or 'skipped'.
    """
    base = out_dir.rstrip("/")
    cal = window(end, days)
    lo, hi = cal[0], cal[-1]
    done = {} if rebuild else finished(spark, base)
    log = []
    for name, df in sources.items():
        skip = done.get(name, set())
        todo = df.where((F.col("day") >= F.lit(lo)) & (F.col("day") <= F.lit(hi)))
        if skip:
            todo = todo.where(~F.col("day").cast("string").isin(*sorted(skip)))
        write_days(todo, f"{base}/{name}")
        if new := [(name, d) for d in cal if d.isoformat() not in skip]:
            spark.createDataFrame(new, "source string, day date").write.mode("append").parquet(f"{base}/_done")
        log += [(name, d, "skipped" if d.isoformat() in skip else "written") for d in cal]
    return spark.createDataFrame(log, "source string, day date, action string")


def latest_day(spark: SparkSession, data_dir: str) -> _dt.date:
    """Latest day of the marketing inputs (order lines and the ad fact), from
    two one-column aggregates over the raw tables."""
    from feeledger.plans.ads import ad_day
    ol = read_table(spark, data_dir, "order_lines").agg(F.max(F.to_date("created_at")).alias("d"))
    ads = read_table(spark, data_dir, "ads_daily").agg(F.max(ad_day()).alias("d"))
    return ol.unionByName(ads).agg(F.max("d").alias("d")).first()["d"]


def run_marketing_backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the 90 days up to the latest day in two runs, the first stopped
    half way (it only reached the older 45 days); the second run's log shows
    the finished pairs skipped and the rest written."""
    import uuid
    from feeledger.session import work_root
    out = f"{work_root(spark)}/backfill-{uuid.uuid4().hex[:10]}"
    sources = daily_sources(spark, data_dir)
    end = latest_day(spark, data_dir)
    half = WINDOW_DAYS // 2
    backfill(spark, sources, out, end - _dt.timedelta(days=half), days=WINDOW_DAYS - half)
    return backfill(spark, sources, out, end, days=WINDOW_DAYS)

