"""Allow and block rules on hosts and paths, matched by a sorted sweep.

A host read from its last label on (``com, example, www``) sorts right behind
its parent domain, so a rule's host covers one interval of the sorted hosts,
and intervals nest or are apart. The sweep goes over urls and interval borders
in this order; each border carries the rules that are active from there on (a
stack: the rules of a host and of the domains above it), and a url takes the
longest active rule that its path starts with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feeledger.llm.texts import quoted
from feeledger.sources.tables import read_table

# The rules of the registered query: (host, path, verdict).
SITE_RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
              ("net", "/es/", "block"), ("net", "/fr/", "block"))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def interval_borders(rules: DataFrame) -> DataFrame:
    """Borders of the rules' host intervals: ``key``, ``kind`` (0 end, 1 start) and the
    ``active`` rules from there on."""
    own = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull()).select(
        _labels(F.translate("host", UPPER, LOWER)).alias("key"),
        F.struct((F.length("host") + F.length("path")).alias("length"), F.length("host").alias("host_length"),
                 F.concat("host", "path").alias("rule"), "path",
                 F.col("verdict").alias("verdict")).alias("rule"))
    hosts = own.groupBy("key").agg(F.collect_set("rule").alias("rules"))
    # A host's stack holds the rules of every domain above it and, at its start, its own.
    above = hosts.select("key", F.explode(F.sequence(F.lit(1), F.size("key"))).alias("n")) \
        .select(F.col("key").alias("host"), F.slice("key", 1, F.col("n")).alias("key"))
    stacks = above.join(hosts, "key").groupBy("host").agg(
        F.flatten(F.collect_list("rules")).alias("stack"),
        F.flatten(F.collect_list(F.when(F.size("key") < F.size("host"), F.col("rules")))).alias("below"))
    last = F.concat(F.element_at("host", -1), F.lit("\0"))
    end = F.concat(F.slice("host", 1, F.size("host") - 1), F.array(last))
    return stacks.select(F.inline(F.array(
        F.struct(F.col("host").alias("key"), F.lit(1).alias("kind"), F.col("stack").alias("active")),
        F.struct(end.alias("key"), F.lit(0).alias("kind"), F.col("below").alias("active")))))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow",
               parts: int | None = None) -> DataFrame:
    """Return ``row`` (all columns), ``host``, ``path``, ``rule`` and ``verdict`` for each page.

    ``rules`` has host, path and verdict. A rule fits its host and all
    subdomains when the path starts with the rule's; of several, the one with
    the longest host and path wins, then the longest host. Other urls, and
    those that are null or have no ``://``, get the ``default`` and no rule.

    The pages are dealt evenly over ``parts`` sweeps (the session's shuffle
    partitions by default) whatever their hosts, and each sweep gets the
    borders, which are few beside the pages.
    """
    spark = pages.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    row = F.struct(*[quoted(c) for c in pages.columns])
    borders = interval_borders(rules)
    host = host_of(quoted(url))
    asked = pages.select(
        F.pmod(F.xxhash64(row), F.lit(parts)).cast("int").alias("part"), _labels(host).alias("key"), F.lit(2).alias("kind"),
        F.lit(None).cast(borders.schema["active"].dataType).alias("active"),
        row.alias("row"), host.alias("host"), path_of(quoted(url)).alias("path"))
    dealt = borders.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "key", "kind", "active")
    sweep = Window.partitionBy("part").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    swept = asked.unionByName(dealt, allowMissingColumns=True) \
        .withColumn("active", F.last("active", ignorenulls=True).over(sweep)).where("kind = 2")
    best = F.array_max(F.filter("active", lambda r: F.col("path").startswith(r["path"])))
    return swept.withColumn("best", best).select(
        "row", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def run_judge_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule and verdict of every page."""
    fields = ("host", "path", "verdict")
    rules = spark.range(1).select(F.inline(F.array(*[
        F.struct(*[F.lit(v).alias(k) for k, v in zip(fields, rule)]) for rule in SITE_RULES])))
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("row.page_id", "host", "path", "rule", "verdict")
