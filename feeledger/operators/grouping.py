"""Grouping helpers with deterministic tie-breaks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_category(df: DataFrame, keys: Sequence[str], category: str, out: str,
                 weight: Column | None = None) -> DataFrame:
    """Per key, the category with the most rows (or largest weight); ties go to
    the alphabetically smallest category. NULL categories take part as a value.

    Two aggregations, both with map-side combine: (keys, category) -> weight,
    then keys -> min of (-weight, category). A hot key never gathers its rows
    in one task.
    """
    w = F.count(F.lit(1)) if weight is None else F.sum(weight)
    per_cat = df.groupBy(*keys, category).agg(w.alias("_w"))
    return per_cat.groupBy(*keys).agg(
        F.min(F.struct((-F.col("_w")).alias("n"), F.col(category).alias("c")))["c"].alias(out))


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left", filled: bool = False) -> DataFrame:
    """Join on keys where NULL equals NULL; the key columns of the left side are kept.

    ``filled`` states that no key is NULL. Keys are then compared plainly, and rows that are dealt out by them stay
    where they are.
    """
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = left[k] == r[f"__r_{k}"] if filled else left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def split_frequent(df: DataFrame, keys: Sequence[str | Column], filled: bool = False) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` in two parts: those with usual ``keys``, and those whose keys have very many rows.

    Usual rows can be dealt out by their keys as they are. Frequent keys have more rows than an even share of a
    shuffle partition and would make a task slow, so their rows are best combined before they move. Rows are
    counted by a hash of the keys, so few counts are compared however many keys there are; a usual key that
    shares its hash with a frequent one goes with it. With ``filled``, so do rows that have a NULL in their keys.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod(F.xxhash64(*keys), F.lit(16 * tasks))
    if filled:
        part = F.when(reduce(or_, map(F.isnull, keys)), F.lit(-1)).otherwise(part)
    counts = df.groupBy(part.alias("part")).count()
    total = counts.agg(F.sum("count").alias("total"))
    apart = (F.col("count") * tasks > F.col("total")) | (F.col("part") < 0)
    frequent = [r["part"] for r in counts.join(total, apart).select("part").collect()]
    return df.where(~part.isin(frequent)), df.where(part.isin(frequent))


def sums_and_distinct(df: DataFrame, keys: Sequence[str], sums: dict[str, Column], counted: str, out: str,
                      together: bool = False) -> DataFrame:
    """Per key, the ``sums`` and as ``out`` the number of distinct ``counted`` values.

    ``together`` states that the rows of a key lie in one partition already. They are then sorted and read in
    order, which needs neither another shuffle nor tables of all keys and values in memory.
    """
    if not together:
        return df.groupBy(*keys).agg(*[F.sum(v).alias(k) for k, v in sums.items()], F.countDistinct(counted).alias(out))
    ordered = Window.partitionBy(*keys).orderBy(counted)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (df.select(*keys, counted, *[v.alias(k) for k, v in sums.items()])
            .withColumns({"_row": F.row_number().over(ordered), "_place": F.rank().over(ordered)})
            .withColumns({k: F.sum(k).over(whole) for k in sums}
                         | {out: F.count_if((F.col("_row") == F.col("_place")) & F.col(counted).isNotNull()).over(whole)})
            .where("_row = 1").select(*keys, *sums, out))


def round2(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col, 2)


def label_dim(df: DataFrame, key: str, columns: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Per-key labels (min/max of text columns) computed over the distinct
    (key, label columns) combinations first.

    The distinct step is a hash aggregation with no text in its buffer, so
    the large input is reduced without sorting; the text min/max then runs
    on the few distinct combinations.
    """
    return df.select(key, *columns).distinct().groupBy(key).agg(*aggs)
