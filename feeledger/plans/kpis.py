"""Headline figures per section.

Each section's figures are one-row aggregates over its rollups, unpivoted
into (key, value) text rows with ``stack``; the wide satellite row is a
single row of scalar subqueries over one-row aggregates. The same functions serve a full build and
a one-section rebuild, so the two cannot drift apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.operators.scalars import one_row, with_scalars


def key_values(row: DataFrame) -> DataFrame:
    """Unpivot a one-row DataFrame into (key, value) text rows."""
    cols = row.columns
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in cols)
    return row.selectExpr(f"stack({len(cols)}, {pairs}) AS (key, value)")


def satellite_headline(master: DataFrame, stats: DataFrame, cube: DataFrame, daily: DataFrame) -> DataFrame:
    """The wide one-row satellite figure table."""
    sat = F.col("is_satellite")
    m = master.agg(F.count(F.lit(1)).alias("master_cities"),
                   F.round(F.min("distance_km"), 1).alias("min_distance"),
                   F.round(F.max("distance_km"), 1).alias("max_distance"),
                   F.round(F.avg("distance_km"), 1).alias("avg_distance"))
    s = stats.agg(F.count(F.when(F.col("on_list") & F.col("has_fees"), 1)).alias("satellite_cities_billing"),
                  F.count(F.when(~F.col("on_list"), 1)).alias("offlist_cities"))
    c = cube.agg(F.round(F.sum("fee"), 2).alias("sat_fee_all"),
                 F.round(F.sum(F.when(sat, F.col("fee"))), 2).alias("sat_fee_onlist"),
                 F.round(F.sum(F.when(~sat, F.col("fee"))), 2).alias("sat_fee_offlist"),
                 F.sum(F.when(sat, F.col("net_qty"))).alias("sat_qty_onlist"),
                 F.countDistinct(F.when(sat, F.col("mfr_id"))).alias("sat_mfrs"),
                 F.countDistinct(F.when(sat, F.col("variant_id"))).alias("sat_items"))
    d = daily.agg(F.min("day").alias("sat_first_day"), F.max("day").alias("sat_last_day"))
    return (one_row(master.sparkSession, m, s, c, d)
            .select("master_cities", "satellite_cities_billing", "offlist_cities", "min_distance",
                    "max_distance", "avg_distance", "sat_fee_all", "sat_fee_onlist", "sat_fee_offlist",
                    "sat_qty_onlist", "sat_mfrs", "sat_items", "sat_first_day", "sat_last_day"))


def recall_kpis(month: DataFrame, month_total: DataFrame, rates: DataFrame) -> DataFrame:
    charged = F.col("qty_charged") > 0
    a = month.agg(
        F.coalesce(F.round(F.sum("fee"), 2), F.lit(0.0)).alias("rtv_fee"),
        F.coalesce(F.sum("qty"), F.lit(0.0)).alias("rtv_qty"),
        F.coalesce(F.sum("qty_charged"), F.lit(0.0)).alias("rtv_qty_charged"),
        F.coalesce(F.sum("qty_unrated"), F.lit(0.0)).alias("rtv_qty_unrated"),
        F.coalesce(F.sum("lines"), F.lit(0)).alias("rtv_lines"),
        F.coalesce(F.sum("lines_charged"), F.lit(0)).alias("rtv_lines_charged"),
        F.countDistinct("mfr_id").alias("rtv_mfrs"),
        F.countDistinct(F.when(charged, F.col("mfr_id"))).alias("rtv_mfrs_charged"),
        F.countDistinct("item_id").alias("rtv_items"),
        F.countDistinct(F.when(charged, F.col("item_id"))).alias("rtv_items_charged"),
        F.countDistinct("contract_id").alias("rtv_contracts"),
        F.coalesce(F.round(F.sum("fee_ineligible"), 2), F.lit(0.0)).alias("rtv_fee_ineligible"),
        F.coalesce(F.round(F.try_divide(F.sum("fee"), F.sum("qty_charged")), 2), F.lit(0.0)).alias("rtv_rate_eff"))
    t = month_total.agg(F.count(F.lit(1)).alias("rtv_months"),
                        F.coalesce(F.min("month"), F.lit("")).alias("rtv_first_month"),
                        F.coalesce(F.max("month"), F.lit("")).alias("rtv_last_month"))
    r = rates.agg(F.max_by("rate", "fee").alias("rtv_rate_top"))
    return key_values(one_row(month.sparkSession, a, t, r))


def kam_kpis(contracts: DataFrame, month: DataFrame, month_total: DataFrame) -> DataFrame:
    c = contracts.agg(F.count(F.lit(1)).alias("kam_contracts"),
                      F.count(F.when(F.col("contract_state") == "APPROVED", 1)).alias("kam_approved"))
    latest = month.agg(F.max("month").alias("_m"))
    m = with_scalars(month, latest).agg(
        F.coalesce(F.round(F.sum("fee"), 2), F.lit(0.0)).alias("kam_fee_to_date"),
        F.coalesce(F.round(F.sum(F.when(F.col("month") == F.col("_m"), F.col("fee"))), 2), F.lit(0.0))
        .alias("kam_fee_latest"),
        F.coalesce(F.min("month"), F.lit("")).alias("kam_first_month"),
        F.coalesce(F.max("month"), F.lit("")).alias("kam_last_month"))
    t = month_total.agg(F.coalesce(F.round(F.sum("fee_approved"), 2), F.lit(0.0)).alias("kam_fee_to_date_approved"),
                        F.count(F.lit(1)).alias("kam_months"))
    return key_values(one_row(month.sparkSession, c, m, t).select(
        "kam_contracts", "kam_approved", "kam_fee_to_date", "kam_fee_to_date_approved", "kam_fee_latest",
        "kam_months", "kam_first_month", "kam_last_month"))


def contract_kpis(clist: DataFrame, contracts: DataFrame) -> DataFrame:
    st = F.col("contract_state")
    a = clist.agg(F.count(F.lit(1)).alias("con_contracts"), F.countDistinct("mfr_id").alias("con_mfrs"),
                  F.count(F.when(st == "APPROVED", 1)).alias("con_approved"),
                  F.count(F.when(st == "PENDING APPROVAL", 1)).alias("con_pending"),
                  F.count(F.when(st == "EXPIRED", 1)).alias("con_expired"),
                  F.round(F.avg("clauses_enabled"), 1).alias("con_clauses_avg"),
                  F.coalesce(F.min("execution_date").cast("string"), F.lit("")).alias("con_first_exec"),
                  F.coalesce(F.max("execution_date").cast("string"), F.lit("")).alias("con_last_exec"))
    u = contracts.agg(F.coalesce(F.max(F.to_date("updated_at")).cast("string"), F.lit("")).alias("con_last_update"))
    return key_values(one_row(clist.sparkSession, a, u))


def defect_kpis(by_item: DataFrame, by_mfr: DataFrame, by_type: DataFrame, daily: DataFrame,
                term_table: DataFrame, rate: float) -> DataFrame:
    i = by_item.agg(F.coalesce(F.sum("qty"), F.lit(0.0)).alias("def_qty"),
                    F.coalesce(F.round(F.sum("fee"), 2), F.lit(0.0)).alias("def_fee"),
                    F.coalesce(F.sum("complaints"), F.lit(0)).alias("def_complaints"),
                    F.count(F.lit(1)).alias("def_items"))
    m = by_mfr.agg(F.count(F.lit(1)).alias("def_mfrs"))
    t = by_type.agg(F.count(F.lit(1)).alias("def_types"))
    d = daily.agg(F.coalesce(F.min("day").cast("string"), F.lit("")).alias("def_first_day"),
                  F.coalesce(F.max("day").cast("string"), F.lit("")).alias("def_last_day"))
    n = term_table.agg(F.count(F.lit(1)).alias("def_terms"))
    row = one_row(by_item.sparkSession, i, m, t, d, n).withColumn("def_rate", F.lit(float(rate)))
    return key_values(row.select("def_qty", "def_fee", "def_complaints", "def_items", "def_mfrs", "def_types",
                                 "def_rate", "def_first_day", "def_last_day", "def_terms"))
