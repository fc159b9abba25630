"""Positions of rows in an order, for rankings of any length."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeledger.session import scratch_path


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "pos") -> DataFrame:
    """Add each row's position in ``order``, which must end with a unique key.

    The rows are sorted over many tasks and written once, numbered within their task; the
    numbers of rows in the tasks before are then added. No task sees all rows.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, "ranking")
    df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path).withColumns({"_task": F.shiftright("_id", 33), "_place": F.col("_id").bitwiseAND((1 << 33) - 1)})
    tasks = sorted(rows.groupBy("_task").count().collect())
    before = [0, *accumulate(n for _, n in tasks)]
    offsets = spark.createDataFrame([(t, b) for (t, _), b in zip(tasks, before)], "_task long, _before long")
    return rows.join(F.broadcast(offsets), "_task").withColumn(name, (F.col("_before") + F.col("_place") + 1).cast("int")) \
        .select(*df.columns, name)
