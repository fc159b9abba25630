"""Exports of rollup tables: Parquet (zstd) or CSV with a header, whole or
bounded to a date range, and the date bounds of each exportable table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def export(df: DataFrame, path: str, fmt: str = "parquet", order_by: list[str] | None = None) -> str:
    """Write one table; CSV gets a header. Ordering, when asked, is a global sort."""
    out = df.orderBy(*order_by) if order_by else df
    w = out.write.mode("overwrite")
    if fmt == "csv":
        w.option("header", True).csv(path)
    elif fmt == "parquet":
        w.option("compression", "zstd").parquet(path)
    else:
        raise ValueError("fmt must be csv or parquet")
    return path


def export_between(df: DataFrame, date_col: str, frm, to, path: str, fmt: str = "csv") -> str:
    """Rows with ``date_col`` in [frm, to] (both required), ordered by date."""
    if frm is None or to is None:
        raise ValueError("both ends of the date range are required")
    d = F.col(date_col).cast("date")
    return export(df.where(d.between(F.lit(frm), F.lit(to))), path, fmt, order_by=[date_col])


def export_bounds(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Earliest and latest date of each table: {name: (df, date column)}."""
    parts = [df.agg(F.min(F.col(c).cast("date")).alias("first_day"), F.max(F.col(c).cast("date")).alias("last_day"),
                    F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "first_day", "last_day", "rows")
             for name, (df, c) in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def export_page(tables: dict[str, tuple[DataFrame, str]], frm, to, out_dir: str, fmt: str = "csv") -> list[str]:
    """Export several tables of one screen for a date range, one folder each."""
    return [export_between(df, c, frm, to, f"{out_dir.rstrip('/')}/{name}", fmt) for name, (df, c) in tables.items()]
