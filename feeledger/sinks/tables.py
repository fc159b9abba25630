"""Parquet sinks.

Tables are written whole (overwrite). Notes and key-value figures are
partitioned by section and written with dynamic partition overwrite, so
rebuilding one section replaces only that section's rows. Daily facts are
partitioned by day; an incremental run writes only days not yet present.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.session import scratch_path


def write_table(df: DataFrame, out_dir: str, name: str, partition_by: list[str] | None = None,
                max_records_per_file: int | None = None, fmt: str = "parquet") -> str:
    path = f"{out_dir.rstrip('/')}/{name}"
    # Static: partitions that the rows no longer have must go as well.
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w.option("header", True).csv(path)
    else:
        w.parquet(path)
    return path


def write_tables(tables: dict[str, DataFrame], out_dir: str, parallel: int = 4) -> list[str]:
    """Write independent tables concurrently: each write is its own Spark job,
    submitted from a small thread pool so short jobs overlap on the cluster."""
    from concurrent.futures import ThreadPoolExecutor
    if parallel <= 1 or len(tables) <= 1:
        return [write_table(df, out_dir, name) for name, df in tables.items()]
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = [pool.submit(write_table, df, out_dir, name) for name, df in tables.items()]
        return [f.result() for f in futures]


def write_section_rows(df: DataFrame, out_dir: str, name: str, section: str) -> str:
    """Replace one section's rows of a section-partitioned table (notes, figures)."""
    path = f"{out_dir.rstrip('/')}/{name}"
    (df.withColumn("section", F.lit(section)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("section").parquet(path))
    return path


def _read_or_none(spark: SparkSession, path: str):
    from pyspark.errors import AnalysisException
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def written_days(spark: SparkSession, path: str) -> list[str]:
    """Days already finished under ``path``, from its small ``_done`` table
    (one row per finished day; Spark skips '_' folders when reading the data)."""
    done = _read_or_none(spark, f"{path.rstrip('/')}/_done")
    if done is None:
        return []
    return sorted({r["day"].isoformat() for r in done.select("day").distinct().collect()})


def write_days(df: DataFrame, path: str, by_day: bool = False) -> list[str]:
    """Write a daily fact partitioned by day, replacing only the days it holds;
    return those days.

    Rows are brought together by day, and a day too large for one task is split by size into
    several files. With ``by_day`` they lie together by day already and stay where they are.
    The rows are staged first, so listing their days does not compute the fact again.
    """
    spark = df.sparkSession
    staged = scratch_path(spark, "days")
    df.write.parquet(staged)
    todo = spark.read.schema(df.schema).parquet(staged)
    (todo if by_day else todo.hint("rebalance", "day")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path.rstrip("/"))
    return sorted(r["day"].isoformat() for r in todo.select("day").distinct().collect())


def write_daily_partitions(df: DataFrame, path: str, rebuild: bool = False, by_day: bool = False) -> list[str]:
    """Write a day-partitioned fact, skipping days already written unless ``rebuild``.
    ``by_day`` states that its rows lie together by day, see ``write_days``.

    Days are recorded as finished only after the write job commits, so an
    interrupted run is redone for exactly the unfinished days.
    """
    spark = df.sparkSession
    base = path.rstrip("/")
    done = [] if rebuild else written_days(spark, base)
    todo = df.where(~F.col("day").cast("string").isin(*done)) if done else df
    new_days = write_days(todo, base, by_day)
    if new_days:
        import datetime as _dt
        rows = [(_dt.date.fromisoformat(d),) for d in new_days]
        spark.createDataFrame(rows, "day date").write.mode("append").parquet(f"{base}/_done")
    return new_days


def exists(spark: SparkSession, path: str) -> bool:
    if "://" not in path:
        return os.path.exists(path)
    return _read_or_none(spark, path) is not None
