"""Finding data files on any file system that Spark can read: local, ``file://`` or remote."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, *paths: str, glob: str = "*") -> DataFrame:
    """Files below the given files or folders, sub-folders included: uri, path, name and bytes.

    Only the listing is read, not the files. ``uri`` is the path as scans report it in ``_metadata.file_path``.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", glob).load(list(paths))
    # Scans pass over empty files, so the names come from the file index, which writes local paths with more slashes.
    names = spark.createDataFrame([(f,) for f in found.inputFiles()], "uri string").select(F.regexp_replace("uri", "^file:/+", "file:/").alias("uri"))
    sizes = found.select(F.col("_metadata.file_path").alias("uri"), F.col("length").alias("bytes"))
    path = F.regexp_replace(F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B"))), "^file:/+", "/")
    return names.join(sizes, "uri", "left").select(
        "uri", path.alias("path"), F.substring_index(path, "/", -1).alias("name"), F.coalesce("bytes", F.lit(0)).alias("bytes"))


def path_exists(spark: SparkSession, path: str) -> bool:
    if "://" not in path:
        return os.path.exists(path)
    try:
        spark.read.format("binaryFile").load(path)
        return True
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def files_named(spark: SparkSession, folder: str, keywords: Sequence[str]) -> list[str]:
    """Parquet files below ``folder`` whose names contain every keyword, whatever the case, in order of path."""
    hit = F.lit(True)
    for word in keywords:
        hit = hit & F.contains(F.lower("name"), F.lit(word.lower()))
    return sorted(r["path"] for r in list_files(spark, folder, glob="*.parquet").where(hit).select("path").collect())
