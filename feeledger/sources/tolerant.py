"""Reading many part files when some may be unreadable.

Footers are read by Spark tasks, without data. Parts that give no row are left out and reported with a reason,
the rest are read together with a union by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.operators.notes import note_rows
from feeledger.sources.files import list_files

# Parquet files begin and end with these bytes.
MAGIC = b"PAR1"
# Files up to this size are opened to tell why they cannot be read.
OPENED_BYTES = 64 << 20


def unreadable_parts(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(path, reason) of the files at or below ``paths`` from which no row can be read."""
    # A column that no file has: rows are counted from the footers alone.
    scan = spark.read.schema("`no such column` string").option("ignoreCorruptFiles", "true").option("recursiveFileLookup", "true").parquet(*paths)
    readable = scan.select(F.col("_metadata.file_path").alias("uri")).distinct()
    silent = list_files(spark, *paths).join(readable, "uri", "left_anti")
    small = [r["path"] for r in silent.where(F.col("bytes").between(1, OPENED_BYTES)).select("path").collect()]
    reason = F.when(F.col("bytes") == 0, "the file is empty")
    if small:
        opened = spark.read.format("binaryFile").load(small)
        whole = (F.substring("content", 1, 4) == F.lit(MAGIC)) & (F.expr("right(content, 4)") == F.lit(MAGIC))
        silent = silent.join(opened.select(F.col("_metadata.file_path").alias("uri"), whole.alias("whole")), "uri", "left")
        reason = reason.when(~F.col("whole"), "it is no Parquet file, or was cut off")
    return silent.select("path", reason.otherwise("it has no rows, or its footer is damaged").alias("reason"))


def read_tolerant(spark: SparkSession, paths: list[str]) -> tuple[DataFrame | None, list[str]]:
    """Returns (DataFrame of the readable parts or None, unreadable paths)."""
    bad = sorted(r["path"] for r in unreadable_parts(spark, paths).collect())
    good = [r["path"] for r in list_files(spark, *paths).select("path").collect() if r["path"] not in set(bad)]
    if not good:
        return None, bad
    return spark.read.option("mergeSchema", "true").parquet(*good), bad


def unreadable_notes(section: str, bad: DataFrame) -> DataFrame:
    """A warning for each row of :func:`unreadable_parts`."""
    return note_rows(bad, section, "warning", "unreadable part", F.format_string("part %s was left out: %s", "path", "reason"))
