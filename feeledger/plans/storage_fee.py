"""Storage fee for stock that was not sold within the agreed days, aged first in, first out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feeledger.operators.copies import distinct_lines
from feeledger.operators.scalars import with_scalars
from feeledger.plans.answers import STORAGE_TERMS_SQL, run_storage_terms
from feeledger.plans.marketing import SALE_INVOICE_TYPES
from feeledger.sources import read_table

ITEM = ["mfr_id", "item_id"]


def stock_days(received: DataFrame, sold: DataFrame) -> DataFrame:
    """Units received and sold so far, for every item and day on which either happened.

    Both tables have (mfr_id, item_id, day, qty). Receipts of a day come before its sales, and sales take what is in stock:
    ``taken`` counts the units that really left. With total demand D and receipts R it is D less the greatest
    excess of D over R up to that day, so running sums and a running maximum are enough. NULL and negative quantities are 0.
    """
    none = F.lit(0.0)
    units = F.greatest(F.coalesce("qty", none), none)
    days = received.select(*ITEM, "day", units.alias("received"), none.alias("asked")) \
        .unionByName(sold.select(*ITEM, "day", none.alias("received"), units.alias("asked"))) \
        .groupBy(*ITEM, "day").agg(F.sum("received").alias("received"), F.sum("asked").alias("asked"))
    so_far = Window.partitionBy(*ITEM).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    sums = days.withColumns({"arrived": F.sum("received").over(so_far), "demand": F.sum("asked").over(so_far)})
    missed = F.greatest(none, F.max(F.col("demand") - F.col("arrived")).over(so_far))
    return sums.select(*ITEM, "day", "received", "arrived", (F.col("demand") - missed).alias("taken"))


def storage_fee(po_lines: DataFrame, order_lines: DataFrame, terms: DataFrame) -> DataFrame:
    """Units of each item that outlasted the sale window of a storage term, and their fee.

    A purchase line is received on its expiry day. Units still in stock at the end of the day ``start_day`` days later
    are late; days after the last order are not judged yet. Of a manufacturer's agreements with a start day, that with the greatest
    id counts, with all its terms. Without item sizes the rate for small items is charged; it is NULL, and so is the fee, where none was agreed.
    """
    received = po_lines.select(F.col("manufacturer_id").alias("mfr_id"), "item_id", F.to_date("expiry_date").alias("day"), F.col("grn_qty").alias("qty"))
    lines = distinct_lines(order_lines, ["order_id", "line_no"], ["manufacturer_id", "product_id", "created_at", "qty", "invoice_type_id", "order_status"])
    sold = lines.where(F.col("invoice_type_id").isin(*SALE_INVOICE_TYPES) & (F.col("order_status") == "DELIVERED")) \
        .select(F.col("manufacturer_id").alias("mfr_id"), F.col("product_id").alias("item_id"), F.to_date("created_at").alias("day"), "qty")

    dated = terms.where("start_day IS NOT NULL")
    newest = dated.groupBy("mfr_id").agg(F.max("contract_id").alias("contract_id"))
    dated = dated.join(newest, ["mfr_id", "contract_id"]).select("mfr_id", "contract_id", "row_no", F.col("start_day").cast("int").alias("start_day"), "rate_lt_1_cuft")
    # Only items that a term covers are followed.
    covered = received.join(newest, "mfr_id", "left_semi")
    stock = stock_days(covered, sold.join(covered.select(*ITEM).distinct(), ITEM, "left_semi"))

    # Each receipt is looked up again on its last day of grace: what had been taken by then?
    term = ["contract_id", "row_no", "rate_lt_1_cuft"]
    unknown = {c: F.lit(None).cast(dated.schema[c].dataType) for c in term}
    receipts = stock.where("received > 0").join(dated, "mfr_id").select(
        *ITEM, F.expr("date_add(day, start_day)").alias("day"), F.lit(None).cast("double").alias("taken"), "received", "arrived", *term)
    events = stock.select(*ITEM, "day", "taken", F.lit(None).cast("double").alias("received"), "arrived", *[v.alias(k) for k, v in unknown.items()])
    by_day = Window.partitionBy(*ITEM).orderBy("day", F.col("row_no").isNotNull())
    gone = F.last("taken", ignorenulls=True).over(by_day)
    aged = with_scalars(events.unionByName(receipts).withColumn("gone", F.coalesce(gone, F.lit(0.0))).where("row_no IS NOT NULL"),
                        order_lines.agg(F.to_date(F.max("created_at")).alias("last_day")))
    left = F.greatest(F.lit(0.0), F.col("arrived") - F.greatest(F.col("arrived") - F.col("received"), "gone"))
    late = aged.where("day <= last_day").groupBy(*ITEM, "row_no").agg(F.sum(left).alias("late"))

    totals = stock.groupBy(*ITEM).agg(F.sum("received").alias("received")).join(dated, "mfr_id")
    late_units: Column = F.coalesce("late", F.lit(0.0))
    return totals.join(late, [*ITEM, "row_no"], "left").select(
        *ITEM, "contract_id", "row_no", "received", late_units.alias("late_units"), F.round(late_units * F.col("rate_lt_1_cuft"), 2).alias("fee"))


def run_storage_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    return storage_fee(read_table(spark, data_dir, "po_lines"), read_table(spark, data_dir, "order_lines"), run_storage_terms(spark, data_dir))


# The storage terms that count, for comparing fees with a plain simulation of the stock.
NEWEST_STORAGE_TERMS_SQL = f"""WITH t AS ({STORAGE_TERMS_SQL})
SELECT * FROM t WHERE start_day IS NOT NULL
QUALIFY contract_id = max(contract_id) OVER (PARTITION BY mfr_id)
"""
