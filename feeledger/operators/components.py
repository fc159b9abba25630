"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.session import scratch_path


def _hang_on_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node among them and itself.

    With ``larger_only`` each node moves its larger neighbours, otherwise its smaller ones and itself. The
    smallest neighbour is found by an aggregate and joined back, so a node with very many links is spread over tasks.
    """
    near = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if larger_only:
        near = near.unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("other")))
    smallest = near.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("root"))
    moved = near.join(smallest, "node")
    if larger_only:
        return moved.where("other > node").select(F.col("other").alias("a"), F.col("root").alias("b")).distinct()
    return moved.select(F.col("other").alias("a"), F.col("root").alias("b")) \
        .unionByName(smallest.select(F.col("node").alias("a"), F.col("root").alias("b"))).where("a != b").distinct()


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest node that each linked node can reach, as (node, root); a root itself has no row.

    Nodes are compared as they are sorted by Spark. Links from a node to itself and NULL ends say nothing. Two
    steps alternate until no link changes: every node hands its larger neighbours, then its smaller ones, to the
    smallest node that it knows. Long chains shrink by a constant factor or better each time, and there are never more links than
    at the start. Each state is written to the shared work folder, so a lost executor repeats one step at most.
    """
    spark, work = links.sparkSession, scratch_path(links.sparkSession, "components")
    state = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(f"`{a}` != `{b}`").distinct()
    mark, step = None, 0
    while True:
        state.write.parquet(f"{work}/{step}")
        state = spark.read.parquet(f"{work}/{step}")
        seen = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            return state.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark, step = seen, step + 1
        state = _hang_on_smallest(_hang_on_smallest(state, True), False)
