"""The stored satellite cube, brought up to date month by month as late fee files arrive.

A store is a folder with four tables, each written once for every refresh that finds changes and
partitioned by its ``version``: ``cube``, ``fees`` (fee and rows per month and manufacturer), ``notes`` and
``files`` (rows per month and source file). ``files`` is written last, so a version counts only when it is
complete, and a refresh that was interrupted leaves the earlier state readable. A month is read from the newest
version that holds it; nothing is overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.operators.notes import note_rows
from feeledger.plans.cities import fee_lines_wide, fee_window
from feeledger.plans.satellite import satellite_cube
from feeledger.session import scratch_path
from feeledger.sinks.tables import exists

FILES_SCHEMA = "month_date date, src_file string, n_rows long, version string"
FEES_SCHEMA = "month_date date, mfr_id string, fee double, n_rows long, version string"


def _stored(spark: SparkSession, store: str, name: str, schema: str | None = None) -> DataFrame:
    """Rows of a stored table, every month from its newest complete version."""
    if not exists(spark, f"{store}/files"):
        return spark.createDataFrame([], schema)
    newest = spark.read.schema(FILES_SCHEMA).parquet(f"{store}/files").groupBy("month_date").agg(F.max("version").alias("version"))
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{store}/{name}").join(newest, ["month_date", "version"], "left_semi")


def read_cube(spark: SparkSession, store: str) -> DataFrame:
    """The satellite cube as the last refresh left it."""
    return _stored(spark, store, "cube").drop("version")


def changed_files(fee: DataFrame, store: str) -> DataFrame:
    """Source files whose number of rows in a month differs from the stored one (0: not there)."""
    now = fee.groupBy(F.trunc(F.to_date("insert_ds_ist"), "month").alias("month_date"), "src_file").agg(F.count("*").alias("n_rows"))
    before = _stored(fee.sparkSession, store, "files", FILES_SCHEMA)
    both = now.withColumn("rows_before", F.lit(0)).unionByName(
        before.select("month_date", "src_file", F.lit(0).alias("n_rows"), F.col("n_rows").alias("rows_before")))
    return both.where("month_date IS NOT NULL").groupBy("month_date", "src_file") \
        .agg(F.sum("rows_before").alias("rows_before"), F.sum("n_rows").alias("n_rows")).where("rows_before != n_rows")


def refresh_cube(fee: DataFrame, master: DataFrame, store: str) -> DataFrame:
    """Rebuild the months of the stored cube whose files changed; return each manufacturer's fee before and after.

    ``fee`` are all fee lines delivered so far. A month is rebuilt if a source file came, went or has another
    number of rows in it; a file that was rewritten with as many rows is not noticed. Only the file names and
    days of the other months are read. The first refresh of an empty store builds every month. Lines without a day
    belong to no month and are left out. The result has one row per rebuilt month and manufacturer, also where
    the fee stayed the same, and none if no file changed.
    """
    spark, store, work = fee.sparkSession, store.rstrip("/"), scratch_path(fee.sparkSession, "cube-refresh")
    changed_files(fee, store).write.parquet(f"{work}/changed")
    changed = spark.read.parquet(f"{work}/changed")
    months = sorted(r["month_date"] for r in changed.select("month_date").distinct().collect())
    before = _stored(spark, store, "fees", FEES_SCHEMA).where(F.col("month_date").isin(months))
    month = F.trunc(F.to_date("insert_ds_ist"), "month")
    touched = fee.where(month.isin(months))
    if months:  # as bounds of the time stamp, which reach the scan
        touched = fee_window(touched, f"{months[0]:%Y-%m}", f"{months[-1]:%Y-%m}")
    after = touched.groupBy(month.alias("month_date"), F.col("manufacturer_id_x").alias("mfr_id")) \
        .agg(F.sum("sat_fee_applicable").alias("fee"), F.count("*").alias("n_rows"))
    if not months:
        return _fee_changes(before, after)

    earlier = spark.read.schema(FILES_SCHEMA).parquet(f"{store}/files").agg(F.max("version")).first()[0] if exists(spark, f"{store}/files") else None
    number = int(earlier[1:9]) + 1 if earlier else 1
    version = f"version=v{number:08d}-{uuid.uuid4().hex[:8]}"
    fee_lines_wide(touched, master).write.parquet(f"{work}/lines")
    satellite_cube(spark.read.parquet(f"{work}/lines")).hint("rebalance", "month_date").write.partitionBy("month_date").parquet(f"{store}/cube/{version}")
    after.write.parquet(f"{store}/fees/{version}")
    _fee_changes(before, spark.read.parquet(f"{store}/fees/{version}")).write.parquet(f"{work}/changes")
    _file_notes(changed).write.parquet(f"{store}/notes/{version}")
    # A month that lost all its files keeps a row without a file, so its older versions no longer count.
    files = touched.groupBy(month.alias("month_date"), "src_file").agg(F.count("*").alias("n_rows"))
    emptied = changed.select("month_date").distinct().join(files, "month_date", "left_anti") \
        .select("month_date", F.lit(None).cast("string").alias("src_file"), F.lit(0).cast("long").alias("n_rows"))
    files.unionByName(emptied).write.parquet(f"{store}/files/{version}")
    return spark.read.parquet(f"{work}/changes")


def _fee_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    none, no_rows = F.lit(0.0), F.lit(0).cast("long")
    rows = before.select("month_date", "mfr_id", F.col("fee").alias("fee_before"), none.alias("fee"), F.col("n_rows").alias("rows_before"), no_rows.alias("n_rows")) \
        .unionByName(after.select("month_date", "mfr_id", none.alias("fee_before"), "fee", no_rows.alias("rows_before"), "n_rows"))
    total = {c: F.round(F.coalesce(F.sum(c), none), 2) for c in ("fee_before", "fee")}
    return rows.groupBy("month_date", "mfr_id").agg(
        total["fee_before"].alias("fee_before"), total["fee"].alias("fee"), F.round(total["fee"] - total["fee_before"], 2).alias("change"),
        F.sum("rows_before").alias("rows_before"), F.sum("n_rows").alias("n_rows"))


def _file_notes(changed: DataFrame) -> DataFrame:
    """One note per rebuilt month that names its changed files with their rows before and now."""
    file = F.format_string("%s (%d rows, now %d)", F.coalesce("src_file", F.lit("no file name")), "rows_before", "n_rows")
    months = changed.groupBy("month_date").agg(F.array_join(F.sort_array(F.collect_list(file)), ", ").alias("files"))
    return note_rows(months, "satellite refresh", "info", F.date_format("month_date", "yyyy-MM"), F.concat(F.lit("rebuilt for "), "files"))
