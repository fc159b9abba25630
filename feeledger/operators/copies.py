"""Rows that an extract delivered more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feeledger.operators.grouping import split_frequent


def mark_copies(df: DataFrame, source: str, avoided: Column) -> DataFrame:
    """Group rows that agree in every column but ``source`` and choose one source for each group.

    Returns the columns of ``df``, once for each distinct row, with ``rows`` (how often it was delivered),
    ``copies`` (rows of its whole group) and ``kept`` (true for one row of each group). A source for which
    ``avoided`` is false is preferred, then the smallest. NULL equals NULL, and text is compared exactly.

    All rows of a group move once, to be sorted and counted together. Groups with very many rows are kept apart:
    their repeated rows are counted before they move, so a row that was delivered very often is no hot group.
    """
    numbers = [c for c, kind in df.dtypes if kind in ("double", "float")]
    # Rows are dealt out by the other columns: a window would deal them out again after such numbers.
    texts = [c for c in df.columns if c not in (source, *numbers)]
    group = Window.partitionBy(*[c for c in df.columns if c != source])
    by_source = group.orderBy(avoided.asc_nulls_first(), F.col(source).asc_nulls_last())

    def marked(rows: DataFrame) -> DataFrame:
        return (rows.withColumns({
            "copies": F.sum("rows").over(by_source.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
            "rows": F.sum("rows").over(by_source.rangeBetween(Window.currentRow, Window.currentRow)),
            "_place": F.rank().over(by_source), "_number": F.row_number().over(by_source)})
            .where("_number = _place")
            .select(*df.columns, "rows", "copies", (F.col("_place") == 1).alias("kept")))

    usual, frequent = split_frequent(df, texts)
    # Grouping turns -0.0 into 0.0; adding 0.0 does the same for the rows that are not grouped.
    plain = usual.withColumns({c: (F.col(c) + F.lit(0.0)).cast(df.schema[c].dataType) for c in numbers})
    return marked(plain.repartition(*texts).withColumn("rows", F.lit(1).cast("long"))).unionByName(
        marked(frequent.groupBy(*df.columns).agg(F.count("*").alias("rows"))))


def distinct_lines(lines: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """``columns`` of each line once. Copies of a line are equal in every column, so only the
    needed columns are compared, and nothing is sorted."""
    return lines.select(*dict.fromkeys([*key, *columns])).distinct()
