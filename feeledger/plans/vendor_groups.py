"""Manufacturers that are bound together by shared agreements, with the satellite fee of each group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.operators.components import components
from feeledger.sources import read_table


def vendor_groups(links: DataFrame, fee: DataFrame) -> DataFrame:
    """The group, its size and its fee for every manufacturer that an agreement is mapped to.

    Two manufacturers belong together if they share an agreement, or if a chain of such pairs connects them. Every
    agreement ties its manufacturers to the smallest of them, so the links grow with the mappings, not with their pairs.
    """
    mapped = links.where("mapping_type = 'MANUFACTURER'").select("contract_id", F.col("mapped_id").alias("mfr_id")).distinct()
    smallest = mapped.groupBy("contract_id").agg(F.min("mfr_id").alias("first_id"))
    found = components(mapped.join(smallest, "contract_id").select("mfr_id", "first_id"), "mfr_id", "first_id")
    group = F.coalesce("root", "mfr_id").alias("group_id")
    charged = fee.groupBy(F.col("manufacturer_id_x").alias("mfr_id")).agg(F.sum("sat_fee_applicable").alias("fee"))
    member = mapped.select("mfr_id").distinct().join(found.withColumnRenamed("node", "mfr_id"), "mfr_id", "left") \
        .join(charged, "mfr_id", "left").select("mfr_id", group, F.coalesce("fee", F.lit(0.0)).alias("fee"))
    agreements = smallest.withColumnRenamed("first_id", "mfr_id").join(found.withColumnRenamed("node", "mfr_id"), "mfr_id", "left") \
        .groupBy(group).agg(F.count("*").alias("agreements"))
    totals = member.groupBy("group_id").agg(F.count("*").alias("members"), F.round(F.sum("fee"), 2).alias("group_fee"))
    return member.join(totals, "group_id").join(agreements, "group_id") \
        .select("mfr_id", "group_id", "members", "agreements", F.round("fee", 2).alias("fee"), "group_fee")


def run_vendor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor_groups(read_table(spark, data_dir, "contract_links"), read_table(spark, data_dir, "fee_actuals"))


VENDOR_GROUPS_SQL = """
WITH RECURSIVE l AS (SELECT DISTINCT contract_id, mapped_id AS m FROM contract_links WHERE mapping_type = 'MANUFACTURER'),
reach(m, r) AS (SELECT DISTINCT m, m FROM l
                UNION SELECT reach.m, b.m FROM reach JOIN l a ON a.m = reach.r JOIN l b ON b.contract_id = a.contract_id),
g AS (SELECT m AS mfr_id, min(r) AS group_id FROM reach GROUP BY m),
f AS (SELECT g.*, coalesce((SELECT sum(sat_fee_applicable) FROM fee_actuals WHERE manufacturer_id_x = g.mfr_id), 0) AS fee FROM g),
n AS (SELECT g.group_id, count(DISTINCT contract_id) AS agreements FROM g JOIN l ON l.m = g.mfr_id GROUP BY ALL)
SELECT mfr_id, group_id, count(*) OVER (PARTITION BY group_id) AS members, agreements, round(fee, 2) AS fee,
       round(sum(fee) OVER (PARTITION BY group_id), 2) AS group_fee
FROM f JOIN n USING (group_id)
"""
