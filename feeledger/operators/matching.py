"""Pairs of rows in time, where each row is used once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_unused(wanted: DataFrame, events: DataFrame, key: str, at: str, within_days: int) -> DataFrame:
    """Give each wanted row the latest event of its ``key`` that is not later and not taken yet.

    Both inputs have ``key`` and the time ``at``. Rows are served in order of time (equal times: by their
    columns), and an event is given to one row only. Returns ``wanted`` and ``event`` as structs; ``event`` is
    NULL where none is free or the free one is more than ``within_days`` days older.

    Events and wanted rows pair up like opening and closing brackets: the running number of open events is a
    level, and a wanted row belongs to the event just before it on its level. The number is added up by day
    first, so a busy key is spread over its days and then over its levels.
    """
    rows = (events.select(F.col(key).alias("key"), F.col(at).alias("at"), F.lit(1).alias("step"),
                          F.struct(*events.columns).alias("event"), F.lit(None).cast(wanted.select(F.struct(*wanted.columns)).schema[0].dataType).alias("wanted"))
            .unionByName(wanted.select(F.col(key).alias("key"), F.col(at).alias("at"), F.lit(-1).alias("step"),
                                       F.struct(*wanted.columns).alias("wanted")), allowMissingColumns=True)
            .withColumn("day", F.to_date("at")))
    days = rows.groupBy("key", "day").agg(F.sum("step").alias("net"))
    before = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opened = days.select("key", "day", F.coalesce(F.sum("net").over(before), F.lit(0)).alias("opened"))
    in_time = [F.col("at"), F.col("step").desc(), F.col("event"), F.col("wanted")]
    after = F.col("opened") + F.sum("step").over(Window.partitionBy("key", "day").orderBy(*in_time).rowsBetween(Window.unboundedPreceding, 0))
    levels = rows.join(opened, ["key", "day"]).withColumn("level", after + F.when(F.col("step") < 0, 1).otherwise(0))
    last = F.lag(F.struct("at", "event")).over(Window.partitionBy("key", "level").orderBy(*in_time))
    paired = levels.withColumn("last", last).where("step < 0")
    alone = wanted.where(F.col(key).isNull() | F.col(at).isNull()).select(
        F.struct(*wanted.columns).alias("wanted"), F.lit(None).cast(rows.schema["event"].dataType).alias("event"))
    return paired.select("wanted", F.when(fits(F.col("at"), F.col("last.at"), within_days), F.col("last.event")).alias("event")) \
        .unionByName(alone)


def fits(at: Column, event_at: Column, within_days: int) -> Column:
    return F.datediff(F.to_date(at), F.to_date(event_at)) <= within_days
