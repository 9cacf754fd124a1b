"""Market reports: bestsellers per country, buyer activity spans and provider sales per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesops.functions.dates import month_start
from salesops.functions.numeric import line_value, percent_of
from salesops.functions.text import country_key
from salesops.operators.ranking import with_next
from salesops.plans.common import inputs, lines


def product_revenue(buyers: DataFrame, orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Line revenue and units per (buyer country, product), ranked within the country by revenue.

    Lines are aggregated to one row per (country, product) before the ranking
    window, so the window sees at most one row per product of a country however
    many lines a popular product or a large country has.
    """
    sold = lines(order_lines, "order_id", "product_id", "unit_price", "quantity").filter(F.col("product_id").isNotNull())
    located = (sold.join(orders.select("order_id", "buyer_id"), "order_id")
               .join(buyers.select("buyer_id", country_key("country").alias("country")), "buyer_id", "left"))
    per_product = located.groupBy("country", "product_id").agg(
        F.coalesce(F.sum(line_value()), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"))
    rank = F.dense_rank().over(Window.partitionBy("country").orderBy(F.col("revenue").desc()))
    return per_product.withColumn("revenue_rank", rank.cast("int"))


def product_revenue_rank_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each buyer country's products with line revenue, units and a gap-free revenue rank."""
    buyers, orders, order_lines = inputs(spark, data_dir, "buyers", "purchase_orders", "order_lines")
    return product_revenue(buyers, orders, order_lines)


PRODUCT_REVENUE_RANK_BY_COUNTRY_SQL = """
WITH p AS (
  SELECT lower(trim(b.country)) AS country, l.product_id,
         CAST(COALESCE(SUM(l.unit_price * l.quantity), 0) AS DECIMAL(22,2)) AS revenue,
         CAST(COALESCE(SUM(l.quantity), 0) AS BIGINT) AS units
  FROM (SELECT DISTINCT * FROM order_lines) l JOIN purchase_orders o ON o.order_id = l.order_id
  LEFT JOIN buyers b ON b.buyer_id = o.buyer_id
  WHERE l.product_id IS NOT NULL GROUP BY lower(trim(b.country)), l.product_id)
SELECT country, product_id, revenue, units,
       CAST(DENSE_RANK() OVER (PARTITION BY country ORDER BY revenue DESC) AS INTEGER) AS revenue_rank
FROM p
"""


def buyer_first_and_last_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer id with dated orders: first and latest order date, order count and days between."""
    (orders,) = inputs(spark, data_dir, "purchase_orders")
    dated = orders.filter(F.col("order_date").isNotNull() & F.col("buyer_id").isNotNull())
    spans = dated.groupBy("buyer_id").agg(F.min("order_date").alias("first_order"),
                                          F.max("order_date").alias("last_order"),
                                          F.count(F.lit(1)).alias("order_count"))
    return spans.withColumn("span_days", F.datediff(F.to_date("last_order"), F.to_date("first_order")))


BUYER_FIRST_AND_LAST_ORDER_SQL = """
SELECT buyer_id, MIN(order_date) AS first_order, MAX(order_date) AS last_order, CAST(COUNT(*) AS BIGINT) AS order_count,
       CAST(date_diff('day', CAST(MIN(order_date) AS DATE), CAST(MAX(order_date) AS DATE)) AS INTEGER) AS span_days
FROM purchase_orders WHERE order_date IS NOT NULL AND buyer_id IS NOT NULL GROUP BY buyer_id
"""


def provider_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines sold and line revenue per provider and calendar month, from lines through goods and orders."""
    orders, order_lines, goods = inputs(spark, data_dir, "purchase_orders", "order_lines", "goods")
    sold = lines(order_lines, "order_id", "product_id", "unit_price", "quantity")
    joined = (sold.join(goods.filter(F.col("provider_id").isNotNull()).select("product_id", "provider_id"), "product_id")
              .join(orders.filter(F.col("order_date").isNotNull()).select("order_id", "order_date"), "order_id"))
    return joined.groupBy("provider_id", month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines_sold"),
        F.coalesce(F.sum(line_value()), F.lit(0)).cast("decimal(22,2)").alias("revenue"))


PROVIDER_SALES_BY_MONTH_SQL = """
SELECT g.provider_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS lines_sold,
       CAST(COALESCE(SUM(l.unit_price * l.quantity), 0) AS DECIMAL(22,2)) AS revenue
FROM (SELECT DISTINCT * FROM order_lines) l JOIN goods g ON g.product_id = l.product_id
JOIN purchase_orders o ON o.order_id = l.order_id
WHERE g.provider_id IS NOT NULL AND o.order_date IS NOT NULL
GROUP BY g.provider_id, CAST(date_trunc('month', o.order_date) AS DATE)
"""


def price_deviations(order_lines: DataFrame, goods: DataFrame) -> DataFrame:
    """Lines sold at a unit price other than the product's list price, with the absolute and relative gap."""
    sold = lines(order_lines, "order_id", "product_id", "unit_price").filter(F.col("unit_price").isNotNull())
    priced = sold.join(goods.filter(F.col("unit_price").isNotNull())
                       .select("product_id", F.col("unit_price").alias("list_price")), "product_id")
    off = priced.filter(F.col("unit_price") != F.col("list_price"))
    deviation = (F.col("unit_price") - F.col("list_price")).cast("decimal(13,2)")
    return off.select("line_id", "order_id", "product_id", "unit_price", "list_price", deviation.alias("deviation"),
                      percent_of(deviation, F.col("list_price"), 14, 14).alias("deviation_pct"))


def order_lines_price_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose unit price differs from the product's list price, for pricing audits."""
    order_lines, goods = inputs(spark, data_dir, "order_lines", "goods")
    return price_deviations(order_lines, goods)


ORDER_LINES_PRICE_DEVIATION_SQL = """
WITH l AS (SELECT DISTINCT line_id, order_id, product_id, unit_price FROM order_lines WHERE unit_price IS NOT NULL),
d AS (SELECT l.line_id, l.order_id, l.product_id, l.unit_price, g.unit_price AS list_price,
             CAST(l.unit_price - g.unit_price AS DECIMAL(13,2)) AS deviation
      FROM l JOIN goods g ON g.product_id = l.product_id WHERE g.unit_price IS NOT NULL AND l.unit_price <> g.unit_price)
SELECT line_id, order_id, product_id, unit_price, list_price, deviation,
       CASE WHEN list_price = 0 THEN NULL ELSE
       CAST(CAST(sign(CAST(deviation * 100 AS HUGEINT)) * sign(CAST(list_price * 100 AS HUGEINT))
                 * ((abs(CAST(deviation * 100 AS HUGEINT)) * 20000 + abs(CAST(list_price * 100 AS HUGEINT)))
                    // (2 * abs(CAST(list_price * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(14,2)) END
       AS deviation_pct
FROM d
"""


def repeat_purchases(buyers: DataFrame, orders: DataFrame, within_days: int = 90) -> DataFrame:
    """Per buyer country and month: buyers with an order, and those whose next order follows within the window.

    The next order of the same buyer comes from ``with_next`` (global numbering
    plus a join on the successor position), so the house buyer's many orders do
    not gather in one task.
    """
    dated = orders.filter(F.col("order_date").isNotNull() & F.col("buyer_id").isNotNull()) \
        .select("order_id", "buyer_id", "order_date")
    nexts = with_next(dated, ["buyer_id"], [F.col("order_date").asc(), F.col("order_id").asc()], ["order_date"])
    gap = F.datediff(F.to_date("next_order_date"), F.to_date("order_date"))
    flagged = nexts.select("buyer_id", month_start("order_date").alias("month"),
                           F.coalesce(gap <= within_days, F.lit(False)).alias("again"))
    per_buyer = flagged.groupBy("buyer_id", "month").agg(F.max(F.col("again").cast("int")).alias("again"))
    located = per_buyer.join(buyers.select("buyer_id", country_key("country").alias("country")), "buyer_id", "left")
    return located.groupBy("country", "month").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("again").cast("bigint").alias("repeat_buyers"),
        (F.sum("again") / F.count(F.lit(1))).cast("double").alias("repeat_rate"))


def buyer_repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of buyers per country and month whose next order follows within 90 days, for retention dashboards."""
    buyers, orders = inputs(spark, data_dir, "buyers", "purchase_orders")
    return repeat_purchases(buyers, orders)


BUYER_REPEAT_PURCHASE_RATE_SQL = """
WITH o AS (SELECT order_id, buyer_id, order_date,
                  LEAD(order_date) OVER (PARTITION BY buyer_id ORDER BY order_date, order_id) AS next_date
           FROM purchase_orders WHERE order_date IS NOT NULL AND buyer_id IS NOT NULL),
f AS (SELECT buyer_id, CAST(date_trunc('month', order_date) AS DATE) AS month,
             MAX(CASE WHEN date_diff('day', CAST(order_date AS DATE), CAST(next_date AS DATE)) <= 90 THEN 1 ELSE 0 END) AS again
      FROM o GROUP BY buyer_id, CAST(date_trunc('month', order_date) AS DATE))
SELECT lower(trim(b.country)) AS country, f.month, CAST(COUNT(*) AS BIGINT) AS buyers,
       CAST(SUM(f.again) AS BIGINT) AS repeat_buyers, CAST(SUM(f.again) AS DOUBLE) / COUNT(*) AS repeat_rate
FROM f LEFT JOIN buyers b ON b.buyer_id = f.buyer_id
GROUP BY lower(trim(b.country)), f.month
"""


def country_coverage(buyers: DataFrame, orders: DataFrame, order_lines: DataFrame, goods: DataFrame) -> DataFrame:
    """Per provider and buyer country: distinct products sold there, the provider's product count and the share.

    Distinct (provider, country, product) triples are formed first (copies of a
    line do not change them), so the count per group is an ordinary aggregate.
    """
    sold = order_lines.filter(F.col("product_id").isNotNull()).select("order_id", "product_id")
    catalogue = goods.filter(F.col("provider_id").isNotNull()).select("product_id", "provider_id")
    triples = (sold.join(catalogue, "product_id")
               .join(orders.select("order_id", "buyer_id"), "order_id")
               .join(buyers.select("buyer_id", country_key("country").alias("country")), "buyer_id", "left")
               .select("provider_id", "country", "product_id").distinct())
    per_country = triples.groupBy("provider_id", "country").agg(F.count(F.lit(1)).alias("products_sold"))
    range_size = catalogue.groupBy("provider_id").agg(F.count(F.lit(1)).alias("provider_products"))
    return per_country.join(range_size, "provider_id").withColumn(
        "coverage", (F.col("products_sold") / F.col("provider_products")).cast("double"))


def provider_country_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each provider's products sold to buyers of each country, for sourcing reviews."""
    buyers, orders, order_lines, goods = inputs(spark, data_dir, "buyers", "purchase_orders", "order_lines", "goods")
    return country_coverage(buyers, orders, order_lines, goods)


PROVIDER_COUNTRY_COVERAGE_SQL = """
WITH t AS (SELECT DISTINCT g.provider_id, lower(trim(b.country)) AS country, l.product_id
           FROM order_lines l JOIN goods g ON g.product_id = l.product_id
           JOIN purchase_orders o ON o.order_id = l.order_id LEFT JOIN buyers b ON b.buyer_id = o.buyer_id
           WHERE l.product_id IS NOT NULL AND g.provider_id IS NOT NULL),
c AS (SELECT provider_id, country, COUNT(*) AS products_sold FROM t GROUP BY provider_id, country),
r AS (SELECT provider_id, COUNT(*) AS provider_products FROM goods WHERE provider_id IS NOT NULL GROUP BY provider_id)
SELECT c.provider_id, c.country, CAST(c.products_sold AS BIGINT) AS products_sold,
       CAST(r.provider_products AS BIGINT) AS provider_products,
       CAST(c.products_sold AS DOUBLE) / r.provider_products AS coverage
FROM c JOIN r ON r.provider_id = c.provider_id
"""
