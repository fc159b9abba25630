"""Marketing facts from order lines: daily delivered sales, city order totals,
cart penetration, the product snapshot, keyword categories and the ID-encoded
star schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.operators.grouping import null_safe_join, split_frequent, sums_and_distinct
from feeledger.session import scratch_path
from feeledger.sinks.tables import write_daily_partitions
from feeledger.sources import read_table

# Manufacturer names of the retailer's own label; their MRP value is taken at selling price.
OWN_LABEL_MANUFACTURERS = ("Hausmart Own Label",)
SALE_INVOICE_TYPES = (1, 19)
RETURN_INVOICE_TYPES = (2, 20)
PATH = ["l0", "l1", "l2"]


def _dash(c: str) -> Column:
    """NULL or '' becomes '-'."""
    return F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit("-")).otherwise(F.col(c))


def sales_rows(order_lines: DataFrame, city_deny: Sequence[str] = ()) -> DataFrame:
    """Delivered, external, positive-quantity sale lines (B2B customers excluded)."""
    cond = ((F.col("order_status") == "DELIVERED") & ~F.col("is_internal") & (F.col("qty") > 0)
            & F.col("invoice_type_id").isin(*SALE_INVOICE_TYPES)
            & F.coalesce(~F.col("customer_type").contains("B2B"), F.lit(True)))
    if city_deny:
        cond = cond & F.coalesce(~F.col("outlet_city").isin(*city_deny), F.lit(True))
    return (order_lines.where(cond)
            .select("order_id", F.to_date("created_at").alias("day"), F.col("outlet_city").alias("city"),
                    F.col("l0_category").alias("l0"), F.col("l1_category").alias("l1"),
                    F.col("l2_category").alias("l2"), _dash("manufacturer").alias("manufacturer"),
                    _dash("brand").alias("brand"), "qty", "mrp", "selling_price", "manufacturer_id"))


_SALES_ROWS_SQL = """
SELECT order_id, CAST(created_at AS DATE) AS day, outlet_city AS city, l0_category AS l0, l1_category AS l1,
       l2_category AS l2, CASE WHEN manufacturer IS NULL OR manufacturer = '' THEN '-' ELSE manufacturer END AS manufacturer,
       CASE WHEN brand IS NULL OR brand = '' THEN '-' ELSE brand END AS brand, qty, mrp, selling_price
FROM order_lines
WHERE order_status = 'DELIVERED' AND NOT is_internal AND qty > 0 AND invoice_type_id IN (1, 19)
  AND coalesce(NOT contains(customer_type, 'B2B'), true)
"""

SALES_DAILY_SQL = f"""WITH s AS ({_SALES_ROWS_SQL})
SELECT day, city, l0, l1, l2, manufacturer, brand, sum(qty) AS qty,
       sum(CASE WHEN manufacturer IN ('Hausmart Own Label') THEN selling_price ELSE mrp END * qty) AS mrp_value,
       sum(selling_price * qty) AS gmv, count(DISTINCT order_id) AS brand_orders
FROM s GROUP BY ALL
"""


def sales_daily(order_lines: DataFrame, own_label: Sequence[str] = OWN_LABEL_MANUFACTURERS,
                city_deny: Sequence[str] = (), together: bool = False) -> DataFrame:
    """``together`` states that the lines of a day, city and category path lie in one partition."""
    s = sales_rows(order_lines, city_deny)
    own = F.col("manufacturer").isin(*own_label) if own_label else F.lit(False)
    unit = F.when(own, F.col("selling_price")).otherwise(F.col("mrp"))
    sums = {"qty": F.col("qty"), "mrp_value": unit * F.col("qty"), "gmv": F.col("selling_price") * F.col("qty")}
    return sums_and_distinct(s, ["day", "city", *PATH, "manufacturer", "brand"], sums, "order_id", "brand_orders", together)


def _day_and_path() -> list[Column]:
    """What an order line shares with the others of its day, city and category path."""
    return [F.to_date("created_at"), *map(F.col, ("outlet_city", "l0_category", "l1_category", "l2_category"))]


def sales_in_day_order(order_lines: DataFrame) -> DataFrame:
    """``sales_daily`` with the rows of a day close together, to be written by day.

    Order lines move once: they are put in the order of their days, and added up and written where they lie.
    """
    usual, frequent = split_frequent(order_lines, _day_and_path())
    return sales_daily(usual.repartitionByRange(*_day_and_path()), together=True).unionByName(sales_daily(frequent))


CITY_ORDER_TOTALS_SQL = f"""WITH s AS ({_SALES_ROWS_SQL})
SELECT day, city, l0, l1, l2, count(DISTINCT order_id) AS city_orders FROM s GROUP BY ALL
"""


def city_order_totals(order_lines: DataFrame, city_deny: Sequence[str] = (), together: bool = False) -> DataFrame:
    """``together`` as in ``sales_daily``."""
    return sums_and_distinct(sales_rows(order_lines, city_deny), ["day", "city", *PATH], {}, "order_id", "city_orders", together)


CART_PENETRATION_SQL = f"""WITH sd AS ({SALES_DAILY_SQL}), ct AS ({CITY_ORDER_TOTALS_SQL})
SELECT sd.day, sd.city, sd.l0, sd.l1, sd.l2, sd.manufacturer, sd.brand, sd.brand_orders, ct.city_orders,
       sd.brand_orders / ct.city_orders AS penetration
FROM sd JOIN ct ON sd.day = ct.day AND sd.city IS NOT DISTINCT FROM ct.city AND sd.l0 IS NOT DISTINCT FROM ct.l0
 AND sd.l1 IS NOT DISTINCT FROM ct.l1 AND sd.l2 IS NOT DISTINCT FROM ct.l2
"""


def cart_penetration(daily: DataFrame, totals: DataFrame, filled: bool = False) -> DataFrame:
    """Share of a city's category-path orders that contain the manufacturer and brand.

    ``filled`` states that day, city and category path are never NULL.
    """
    j = null_safe_join(daily, totals, ["day", "city", *PATH], how="inner", filled=filled)
    return j.select("day", "city", *PATH, "manufacturer", "brand", "brand_orders", "city_orders",
                    (F.col("brand_orders") / F.col("city_orders")).alias("penetration"))


def penetration_of_lines(order_lines: DataFrame) -> DataFrame:
    """``cart_penetration`` of order lines.

    Lines are dealt out by day, city and category path, and both counts are made and joined where they lie.
    """
    usual, others = split_frequent(order_lines, _day_and_path(), filled=True)
    usual = usual.repartition(*_day_and_path())
    return cart_penetration(sales_daily(usual, together=True), city_order_totals(usual, together=True), filled=True).unionByName(
        cart_penetration(sales_daily(others), city_order_totals(others)))


PRODUCTS_SNAPSHOT_SQL = """
WITH l AS (SELECT * FROM order_lines
           QUALIFY row_number() OVER (PARTITION BY product_id
                                      ORDER BY created_at DESC, order_id DESC, line_no DESC) = 1)
SELECT product_id, product_name, l0_category AS l0, l1_category AS l1, l2_category AS l2, manufacturer_id,
       CASE WHEN manufacturer IS NULL OR manufacturer = '' THEN '-' ELSE manufacturer END AS manufacturer,
       CASE WHEN brand IS NULL OR brand = '' THEN '-' ELSE brand END AS brand,
       coalesce(CASE WHEN manufacturer IS NULL OR manufacturer = '' THEN '-' ELSE manufacturer END
                IN ('Hausmart Own Label'), false) AS is_pl
FROM l
"""


def products_snapshot(order_lines: DataFrame, own_label: Sequence[str] = OWN_LABEL_MANUFACTURERS) -> DataFrame:
    """Current attributes per product from its latest line.

    The latest line is a max over a struct led by (created_at, order_id,
    line_no): an aggregate that combines map-side, with no window sort.
    """
    latest = order_lines.groupBy("product_id").agg(F.max(F.struct(
        "created_at", "order_id", "line_no", "product_name", "l0_category", "l1_category", "l2_category",
        "manufacturer_id", "manufacturer", "brand")).alias("_l"))
    s = latest.select("product_id", "_l.*")
    own = F.col("manufacturer").isin(*own_label) if own_label else F.lit(False)
    return (s.select("product_id", "product_name", F.col("l0_category").alias("l0"),
                     F.col("l1_category").alias("l1"), F.col("l2_category").alias("l2"), "manufacturer_id",
                     _dash("manufacturer").alias("manufacturer"), _dash("brand").alias("brand"))
            .withColumn("is_pl", F.coalesce(own, F.lit(False))))


def keyword_category(ads: DataFrame, order_lines: DataFrame, min_share: float = 0.0) -> DataFrame:
    """For each ad keyword, the product type (level-2 category) with most add-to-carts.

    The ad fact carries add-to-carts per keyword and advertiser, not per
    product; each advertiser's add-to-carts are spread over its level-2
    categories in proportion to its delivered quantity, then summed per
    keyword. share = that category's add-to-carts / the keyword's total,
    rounded to 4; ties go to the smallest category. Keywords without any
    add-to-cart have no dominant type and are left out. The category path is the
    most sold (l0, l1) of that level-2 category.
    """
    from feeledger.plans.ads import valid_rows
    atc = (valid_rows(ads).where(F.col("keyword").isNotNull())
           .groupBy(F.lower(F.trim("keyword")).alias("keyword"), F.col("advertiser_id").cast("string").alias("mfr"))
           .agg(F.sum(F.col("direct_atc") + F.col("indirect_atc")).alias("atc")))
    sales = sales_rows_with_ids(order_lines)
    mix = sales.groupBy("manufacturer_id", "l2").agg(F.sum("qty").alias("q"))
    tot = mix.groupBy("manufacturer_id").agg(F.sum("q").alias("qt"))
    mix = mix.join(tot, "manufacturer_id").withColumn("w", F.col("q") / F.col("qt"))
    per = (atc.join(mix, atc["mfr"] == mix["manufacturer_id"])
           .groupBy("keyword", "l2").agg(F.sum(F.col("atc") * F.col("w")).alias("atc_l2")))
    best = (per.groupBy("keyword")
            .agg(F.sum("atc_l2").alias("atc_total"),
                 F.min(F.struct((-F.col("atc_l2")).alias("n"), F.col("l2").alias("c"))).alias("_b"))
            .where(F.col("atc_total") > 0))
    path = (sales.groupBy("l2", "l0", "l1").agg(F.sum("qty").alias("q"))
            .groupBy("l2").agg(F.min(F.struct((-F.col("q")).alias("n"), F.col("l0"), F.col("l1"))).alias("_p")))
    out = (best
           .select("keyword", F.col("_b.c").alias("l2"), (-F.col("_b.n")).alias("atc"), "atc_total")
           .withColumn("share", F.round(F.try_divide(F.col("atc"), F.col("atc_total")), 4))
           .join(path, "l2", "left")
           .select("keyword", F.col("_p.l0").alias("l0"), F.col("_p.l1").alias("l1"), "l2", "atc", "atc_total",
                   "share"))
    return out.where(F.coalesce(F.col("share"), F.lit(0.0)) >= min_share)


def sales_rows_with_ids(order_lines: DataFrame) -> DataFrame:
    """Sale lines with the manufacturer id, for category mixes per manufacturer."""
    cond = ((F.col("order_status") == "DELIVERED") & ~F.col("is_internal") & (F.col("qty") > 0)
            & F.col("invoice_type_id").isin(*SALE_INVOICE_TYPES)
            & F.coalesce(~F.col("customer_type").contains("B2B"), F.lit(True)))
    return order_lines.where(cond).select("manufacturer_id", F.col("l0_category").alias("l0"),
                                          F.col("l1_category").alias("l1"), F.col("l2_category").alias("l2"), "qty")


def run_sales_daily(spark, data_dir):
    """Write the daily sales, one partition for each day, and read them back."""
    sales, out = sales_in_day_order(read_table(spark, data_dir, "order_lines")), scratch_path(spark, "sales-daily")
    write_daily_partitions(sales, out, by_day=True)
    return spark.read.schema(sales.schema).parquet(out).select(sales.columns)


def run_city_order_totals(spark, data_dir):
    return city_order_totals(read_table(spark, data_dir, "order_lines"))


def run_cart_penetration(spark, data_dir):
    ol = read_table(spark, data_dir, "order_lines")
    return penetration_of_lines(ol)


def run_products_snapshot(spark, data_dir):
    return products_snapshot(read_table(spark, data_dir, "order_lines"))


def run_keyword_category(spark, data_dir):
    return keyword_category(read_table(spark, data_dir, "ads_daily"), read_table(spark, data_dir, "order_lines"))
