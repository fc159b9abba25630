"""Parquet scans of the raw extracts.

A dataset is either one Parquet file ``<dir>/<name>.parquet`` or a folder of
part files, possibly one sub-folder per month. Scans keep the source path of
every row so provenance and data-quality checks can name the file.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.sources.files import list_files, path_exists

def find_table(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Location of a dataset on any file system: ``name.parquet``, else a folder ``name``, else None."""
    base = data_dir.rstrip("/")
    return next((p for p in (f"{base}/{name}.parquet", f"{base}/{name}") if path_exists(spark, p)), None)


def _hive_partitioned(spark: SparkSession, path: str) -> bool:
    """True when a folder holds files in ``key=value`` sub-folders (partition columns)."""
    below = F.substring_index("path", f"/{os.path.basename(path)}/", -1)
    return not list_files(spark, path, glob="*.parquet").where(F.contains(below, F.lit("="))).isEmpty()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one dataset by name.

    A folder of extract parts (plain sub-folders such as one per month) is
    read recursively; a folder partitioned as ``key=value`` keeps its
    partition columns.
    """
    path = find_table(spark, data_dir, name) or f"{data_dir.rstrip('/')}/{name}.parquet"
    reader = spark.read
    if not path.endswith(".parquet") and not _hive_partitioned(spark, path):
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(path)


def read_parts(spark: SparkSession, path: str, glob: str | None = "*.parquet",
               source_col: str = "src_file") -> DataFrame:
    """Multi-part scan over a folder and its sub-folders, one source path per row.

    When the parts already carry ``source_col`` (an extract that stamps its own
    file name) it is kept; otherwise the scanned file's path is used.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.parquet(path)
    if source_col not in df.columns:
        df = df.withColumn(source_col, F.col("_metadata.file_path"))
    return df


def read_union(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Union by name of parts whose columns differ; missing columns become NULL."""
    return spark.read.option("mergeSchema", "true").parquet(*list(paths))


def pick_single(paths: list[str]) -> str | None:
    """For a single-part dataset choose one file: a non-'recovered' file wins,
    then the lexically greatest name."""
    if not paths:
        return None
    regular = [p for p in paths if "recovered" not in os.path.basename(os.path.dirname(p)) + os.path.basename(p)]
    return sorted(regular or paths)[-1]


def source_dir_of(path_col: Column | str) -> Column:
    """The folder name just before the file name; '' when the path has no folder."""
    c = F.col(path_col) if isinstance(path_col, str) else path_col
    return F.regexp_extract(c, r"([^/]*)/[^/]*$", 1)
