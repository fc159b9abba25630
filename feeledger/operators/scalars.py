"""One-row aggregates as scalar subqueries.

A one-row aggregate (a total, a cutoff day, an end month) is attached to
other rows as a scalar subquery: Spark computes it once and uses it as a
value, with no join. Several columns of one aggregate travel as one struct,
so the aggregate runs once however many of its columns are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _packed(one_row: DataFrame) -> Column:
    """The whole row of a one-row DataFrame as one struct-valued scalar subquery."""
    return one_row.select(F.struct(*[F.col(f"`{c}`") for c in one_row.columns]).alias("s")).scalar()


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """``df`` with the columns of a one-row aggregate added to every row."""
    tmp = "__scalars"
    out = df.withColumn(tmp, _packed(one_row))
    return out.withColumns({c: F.col(tmp).getField(c) for c in one_row.columns}).drop(tmp)


def one_row(spark: SparkSession, *parts: DataFrame) -> DataFrame:
    """A single row holding the columns of several one-row aggregates."""
    base = spark.range(1)
    names: list[str] = []
    for i, p in enumerate(parts):
        base = base.withColumn(f"__s{i}", _packed(p))
        names += [F.col(f"__s{i}").getField(c).alias(c) for c in p.columns]
    return base.select(*names)
