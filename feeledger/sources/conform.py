"""Schema conforming and small reading helpers for extracts.

* ``conform`` pins a schema: listed numeric columns to double, listed date
  columns to timestamps (unparseable values become NULL), everything else to
  text, duplicate names dropped, optional stamp columns added;
* ``empty`` is an empty table with a declared schema, so a section with no
  input still writes its tables;
* ``read_by_keywords`` reads the files of a folder whose names contain any
  keyword, unioned by name;
* ``read_csv_union`` reads CSV parts as text with the file name per row;
* ``stamp_months`` repeats rows of a monthly extract per target month;
* ``needs_refresh`` says whether a dimension is stale or lacks columns.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feeledger.sources.files import files_named


def conform(df: DataFrame, columns: Sequence[str], numeric: Sequence[str] = (), dates: Sequence[str] = (),
            stamp: dict[str, object] | None = None) -> DataFrame:
    seen, cols = set(), []
    for c in columns:
        if c in seen:
            continue
        seen.add(c)
        src = F.col(c) if c in df.columns else F.lit(None)
        if c in numeric:
            cols.append(src.cast("string").try_cast("double").alias(c))
        elif c in dates:
            cols.append(F.try_to_timestamp(src.cast("string")).cast("timestamp_ntz").alias(c))
        else:
            cols.append(src.cast("string").alias(c))
    for k, v in (stamp or {}).items():
        cols.append(F.lit(v).alias(k))
    return df.select(*cols)


def empty(spark: SparkSession, schema: T.StructType | str) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_by_keywords(spark: SparkSession, folder: str, keywords: Sequence[str]) -> DataFrame | None:
    """Parquet files below ``folder`` whose names contain every keyword (case-insensitive), unioned by name."""
    dfs = [spark.read.parquet(p) for p in files_named(spark, folder, keywords)]
    if not dfs:
        return None
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def read_csv_union(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """CSV parts with a header, all text, union by name, with the file name per row."""
    dfs = [spark.read.option("header", True).option("inferSchema", False).csv(p)
           .withColumn("src_file", F.col("_metadata.file_name")) for p in paths]
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def stamp_months(df: DataFrame, date_col: str, months: Sequence[str]) -> DataFrame:
    """Rows whose date falls in each target month ('yyyy-MM'), stamped with ``target_month``."""
    spine = df.sparkSession.createDataFrame([(m,) for m in months], "target_month string")
    return df.join(F.broadcast(spine), F.date_format(F.col(date_col), "yyyy-MM") == F.col("target_month"))


def needs_refresh(df: DataFrame | None, last_written: _dt.date | None, required: Sequence[str],
                  max_age_days: int = 7, today: _dt.date | None = None) -> bool:
    """A dimension is refreshed when missing, older than ``max_age_days`` or lacking a column."""
    if df is None or last_written is None:
        return True
    if set(required) - set(df.columns):
        return True
    return ((today or _dt.date.today()) - last_written).days > max_age_days
