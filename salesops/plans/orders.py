"""Order and order-line reports: the detail and summary views, labels, shares, rankings and roll-ups."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesops.functions.dates import month_name, month_start, weekday_name
from salesops.functions.numeric import line_value, percent_of
from salesops.functions.text import concat_skip_nulls, country_key, label_if
from salesops.operators.ranking import numbered_with_total, top_k, top_k_with_ties, top_n_per_group
from salesops.plans.common import inputs, july, lines
from salesops.sources.tables import part_count, rows_once, spread

ORDER_COLUMNS = ["order_id", "order_date", "order_number", "buyer_id", "total_amount"]
DETAIL_COLUMNS = ["line_id", "order_id", "order_number", "order_date", "product_id", "product_desc",
                  "unit_price", "quantity"]

# Reference statements read order lines through this de-duplicated form.
_LINES = "(SELECT DISTINCT * FROM order_lines)"


# --- detail and summary views ----------------------------------------------------------------------

def line_detail(orders: DataFrame, order_lines: DataFrame, goods: DataFrame, sep: str = " x ",
                parts: int | None = None) -> DataFrame:
    """One row per line whose order and product exist, with order number, date and 'name x package'."""
    desc = F.concat(F.col("product_name"), F.lit(sep), F.coalesce(F.col("package"), F.lit("")))
    return (lines(order_lines, parts=parts)
            .join(orders.select("order_id", "order_number", "order_date"), "order_id")
            .join(goods.select("product_id", desc.alias("product_desc")), "product_id")
            .select(*DETAIL_COLUMNS))


def order_line_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail view of order lines, published as the view ``order_line_detail``."""
    orders, order_lines, goods = inputs(spark, data_dir, "purchase_orders", "order_lines", "goods")
    detail = line_detail(orders, order_lines, goods)
    detail.createOrReplaceTempView("order_line_detail")
    return spark.table("order_line_detail")


ORDER_LINE_DETAIL_SQL = f"""
SELECT l.line_id, l.order_id, o.order_number, o.order_date, l.product_id,
       g.product_name || ' x ' || COALESCE(g.package, '') AS product_desc, l.unit_price, l.quantity
FROM {_LINES} l JOIN purchase_orders o ON o.order_id = l.order_id JOIN goods g ON g.product_id = l.product_id
"""


def july_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the detail view whose order date is in July of any year."""
    orders, order_lines, goods = inputs(spark, data_dir, "purchase_orders", "order_lines", "goods")
    return line_detail(orders.filter(july()), order_lines, goods)


JULY_ORDER_LINES_SQL = f"SELECT * FROM ({ORDER_LINE_DETAIL_SQL}) WHERE month(order_date) = 7"


def summary(orders: DataFrame, order_lines: DataFrame, parts: int | None = None) -> DataFrame:
    """One row per existing order with lines: its product ids joined by ',' and the sum of price x quantity.

    The list and the sum come from one aggregation per order, done before the
    join so that only one row per order meets the order table.
    """
    once = lines(order_lines, "order_id", "product_id", "unit_price", "quantity", parts=parts)
    per_order = once.groupBy("order_id").agg(
        F.expr("listagg(CAST(product_id AS STRING), ',') WITHIN GROUP (ORDER BY product_id, line_id)")
         .alias("product_list"),
        F.sum(line_value()).alias("line_total"))
    return (orders.select("order_id", "order_number", "order_date").join(per_order, "order_id")
                  .select("order_id", "order_number", "order_date",
                          F.coalesce("product_list", F.lit("")).alias("product_list"),
                          F.col("line_total").cast("decimal(22,2)").alias("line_total")))


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary view of orders with lines, published as the view ``order_summary``."""
    orders, order_lines = inputs(spark, data_dir, "purchase_orders", "order_lines")
    summary(orders, order_lines).createOrReplaceTempView("order_summary")
    return spark.table("order_summary")


ORDER_SUMMARY_SQL = f"""
SELECT o.order_id, o.order_number, o.order_date,
       COALESCE(string_agg(CAST(l.product_id AS VARCHAR), ',' ORDER BY l.product_id, l.line_id), '') AS product_list,
       CAST(SUM(l.unit_price * l.quantity) AS DECIMAL(22,2)) AS line_total
FROM purchase_orders o JOIN {_LINES} l ON l.order_id = o.order_id
GROUP BY o.order_id, o.order_number, o.order_date
"""


def entries(list_col: str) -> Column:
    """Number of entries of a ','-joined list (0 for the empty string)."""
    c = F.col(list_col)
    return F.when(c == "", 0).otherwise(F.length(c) - F.length(F.replace(c, F.lit(","), F.lit(""))) + 1)


def orders_with_three_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary rows whose product list holds three or more entries (repeats counted)."""
    orders, order_lines = inputs(spark, data_dir, "purchase_orders", "order_lines")
    return summary(orders, order_lines).filter(entries("product_list") >= 3)


ORDERS_WITH_THREE_PRODUCTS_SQL = f"""
SELECT * FROM ({ORDER_SUMMARY_SQL}) WHERE length(product_list) - length(replace(product_list, ',', '')) >= 2
"""


# --- labels against the average and a threshold -----------------------------------------------

def against_average(orders: DataFrame) -> DataFrame:
    """'Above Average' when total >= mean of non-NULL totals, compared exactly as total x n >= sum."""
    stats = orders.agg(F.sum("total_amount").alias("s"), F.count("total_amount").alias("n"))
    above = (F.col("total_amount") * stats.select("n").scalar()) >= stats.select("s").scalar()
    return orders.select("order_id", "order_number", "total_amount",
                         label_if(above, "Above Average", "Below Average").alias("label"))


def order_total_vs_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order labelled above or below the average stored total (NULL totals are below)."""
    (orders,) = inputs(spark, data_dir, "purchase_orders")
    return against_average(orders)


ORDER_TOTAL_VS_AVERAGE_SQL = """
SELECT order_id, order_number, total_amount,
       CASE WHEN total_amount * (SELECT COUNT(total_amount) FROM purchase_orders)
                 >= (SELECT SUM(total_amount) FROM purchase_orders) THEN 'Above Average' ELSE 'Below Average' END AS label
FROM purchase_orders
"""


def value_label(value: Column, threshold) -> Column:
    return label_if(value >= F.lit(Decimal(str(threshold))), "VIP", "Normal").alias("label")


def valued_lines(orders: DataFrame, order_lines: DataFrame, threshold) -> DataFrame:
    value = line_value()
    return (lines(order_lines, "order_id", "unit_price", "quantity")
            .join(orders.select("order_id", "order_number", "order_date"), "order_id")
            .select("line_id", "order_id", "order_number", "order_date", value.alias("line_value"),
                    value_label(value, threshold)))


def line_value_labels(spark: SparkSession, data_dir: str, threshold=1500) -> DataFrame:
    """Every line of an existing order with its value and a VIP / Normal label."""
    orders, order_lines = inputs(spark, data_dir, "purchase_orders", "order_lines")
    return valued_lines(orders, order_lines, threshold)


LINE_VALUE_LABELS_SQL = f"""
SELECT l.line_id, l.order_id, o.order_number, o.order_date, CAST(l.unit_price * l.quantity AS DECIMAL(23,2)) AS line_value,
       CASE WHEN l.unit_price * l.quantity >= 1500 THEN 'VIP' ELSE 'Normal' END AS label
FROM {_LINES} l JOIN purchase_orders o ON o.order_id = l.order_id
"""


def line_value_labels_merged(spark: SparkSession, data_dir: str, threshold=1500) -> DataFrame:
    """Distinct (order, value, label) tuples of valued lines; equal lines of one order merge.

    Values merge within their order before its number and date are added, so no task compares these for every line.
    """
    orders, order_lines = inputs(spark, data_dir, "purchase_orders", "order_lines")
    parts = part_count(order_lines)
    values = (lines(order_lines, "order_id", "unit_price", "quantity", parts=parts)
              .select("order_id", line_value().alias("line_value")).filter(F.col("line_value").isNotNull()).distinct())
    known = rows_once(spread(orders.select("order_id", "order_number", "order_date"), "order_id", parts), "order_id")
    return values.join(known, "order_id").select("order_id", "order_number", "order_date", "line_value",
                                                 value_label(F.col("line_value"), threshold))


# --- lookups ------------------------------------------------------------------------------------

def orders_containing_product(spark: SparkSession, data_dir: str, product_id: int = 7) -> DataFrame:
    """Orders with at least one line of the product, each once (semi join)."""
    orders, order_lines = inputs(spark, data_dir, "purchase_orders", "order_lines")
    hits = order_lines.filter(F.col("product_id") == product_id).select("order_id")
    return orders.join(hits, "order_id", "left_semi").select(*ORDER_COLUMNS)


ORDERS_CONTAINING_PRODUCT_SQL = """
SELECT * FROM purchase_orders o WHERE o.order_id IN (SELECT order_id FROM order_lines WHERE product_id = 7)
"""

MONTH_LIST = "June;July;August;September"


def in_month_tokens(orders: DataFrame, months: str) -> DataFrame:
    """Orders whose English month name equals one of the ';'-separated tokens, taken as is."""
    tokens = F.split(F.lit(months), ";", -1)
    return orders.filter(F.array_contains(tokens, month_name("order_date")))


def orders_in_month_tokens(spark: SparkSession, data_dir: str, months: str = MONTH_LIST) -> DataFrame:
    """Orders whose month name is one of the tokens of a ';'-separated list."""
    (orders,) = inputs(spark, data_dir, "purchase_orders")
    return in_month_tokens(orders, months).select(*ORDER_COLUMNS)


ORDERS_IN_MONTH_TOKENS_SQL = """
SELECT * FROM purchase_orders
WHERE list_contains(string_split('June;July;August;September', ';'), strftime(order_date, '%B'))
"""


def matching_month_text(orders: DataFrame, text: str) -> DataFrame:
    """Orders whose lower-cased month name occurs in the lower-cased text; the date becomes a calendar date."""
    hit = F.contains(F.lower(F.lit(text)), F.lower(month_name("order_date")))
    return orders.filter(hit).select("order_id", F.to_date("order_date").alias("order_date"), "order_number",
                                     "buyer_id", "total_amount")


def orders_matching_month_text(spark: SparkSession, data_dir: str, text: str = MONTH_LIST) -> DataFrame:
    """Orders whose month name occurs anywhere in a free text, ignoring case."""
    (orders,) = inputs(spark, data_dir, "purchase_orders")
    return matching_month_text(orders, text)


ORDERS_MATCHING_MONTH_TEXT_SQL = """
SELECT order_id, CAST(order_date AS DATE) AS order_date, order_number, buyer_id, total_amount
FROM purchase_orders WHERE contains(lower('June;July;August;September'), lower(strftime(order_date, '%B')))
"""


def line_limit_check(orders: DataFrame, order_lines: DataFrame, limit: int = 5) -> DataFrame:
    counted = lines(order_lines, "order_id", "product_id").groupBy("order_id").agg(
        F.count("product_id").alias("product_lines"))
    return (orders.select("order_id").join(counted, "order_id", "left")
            .select("order_id", F.coalesce("product_lines", F.lit(0)).cast("bigint").alias("product_lines"))
            .withColumn("within_limit", F.col("product_lines") <= limit))


def order_line_limit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every order, its lines naming a product and whether that is at most five."""
    orders, order_lines = inputs(spark, data_dir, "purchase_orders", "order_lines")
    return line_limit_check(orders, order_lines)


ORDER_LINE_LIMIT_CHECK_SQL = f"""
SELECT o.order_id, CAST(COUNT(l.product_id) AS BIGINT) AS product_lines, COUNT(l.product_id) <= 5 AS within_limit
FROM purchase_orders o LEFT JOIN {_LINES} l ON l.order_id = o.order_id GROUP BY o.order_id
"""


def order_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of whole-table statistics of stored order totals."""
    (orders,) = inputs(spark, data_dir, "purchase_orders")
    t = F.col("total_amount")
    return orders.agg(F.count(F.lit(1)).alias("order_count"), F.count(t).alias("priced_count"),
                      F.sum(t).cast("decimal(22,2)").alias("sum_total"),
                      (F.sum(t).cast("double") / F.count(t)).alias("avg_total"),
                      F.min(t).alias("min_total"), F.max(t).alias("max_total"))


ORDER_AMOUNT_STATS_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS order_count, CAST(COUNT(total_amount) AS BIGINT) AS priced_count,
       CAST(SUM(total_amount) AS DECIMAL(22,2)) AS sum_total,
       CAST(SUM(total_amount) AS DOUBLE) / NULLIF(COUNT(total_amount), 0) AS avg_total,
       MIN(total_amount) AS min_total, MAX(total_amount) AS max_total
FROM purchase_orders
"""


# --- top-k -----------------------------------------------------------------------------------------

def top_orders_by_total(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five orders with the largest stored total (ties by order id)."""
    (orders,) = inputs(spark, data_dir, "purchase_orders")
    priced = orders.filter(F.col("total_amount").isNotNull())
    top = top_k(priced, [F.col("total_amount").desc(), F.col("order_id").asc()], k)
    return top.select("position", "order_id", "order_number", "order_date", "total_amount")


TOP_ORDERS_BY_TOTAL_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_amount DESC, order_id) AS INTEGER) AS position,
       order_id, order_number, order_date, total_amount
FROM purchase_orders WHERE total_amount IS NOT NULL ORDER BY total_amount DESC, order_id LIMIT 5
"""


def top_orders_with_ties(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """All orders whose total equals one of the five largest totals."""
    (orders,) = inputs(spark, data_dir, "purchase_orders")
    return top_k_with_ties(orders, "total_amount", k).select("order_id", "order_number", "order_date", "total_amount")


TOP_ORDERS_WITH_TIES_SQL = """
SELECT order_id, order_number, order_date, total_amount FROM purchase_orders
WHERE total_amount IN (SELECT total_amount FROM purchase_orders WHERE total_amount IS NOT NULL
                       ORDER BY total_amount DESC LIMIT 5)
"""


def top_lines_of_products(order_lines: DataFrame, goods: DataFrame, n: int = 3) -> DataFrame:
    order = [F.col("quantity").desc_nulls_last(), F.col("line_id").asc()]
    sold = lines(order_lines, "order_id", "product_id", "quantity").filter(F.col("product_id").isNotNull())
    top = top_n_per_group(sold, ["product_id"], order, n)
    return top.join(goods.select("product_id", "product_name"), "product_id").select(
        "product_id", "product_name", "line_id", "order_id", "quantity", "position")


def top_lines_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each sold product, its three lines with the largest quantity."""
    order_lines, goods = inputs(spark, data_dir, "order_lines", "goods")
    return top_lines_of_products(order_lines, goods)


TOP_LINES_PER_PRODUCT_SQL = f"""
SELECT product_id, product_name, line_id, order_id, quantity, CAST(position AS INTEGER) AS position FROM (
  SELECT l.product_id, g.product_name, l.line_id, l.order_id, l.quantity,
         ROW_NUMBER() OVER (PARTITION BY l.product_id ORDER BY l.quantity DESC NULLS LAST, l.line_id) AS position
  FROM {_LINES} l JOIN goods g ON g.product_id = l.product_id) WHERE position <= 3
"""


def highest_price_orders(order_lines: DataFrame) -> DataFrame:
    """Per product, its largest unit price and the smallest order id carrying it (copies do not matter)."""
    sold = order_lines.filter(F.col("product_id").isNotNull() & F.col("unit_price").isNotNull())
    best = sold.groupBy("product_id").agg(F.max(F.struct(F.col("unit_price"), (-F.col("order_id")).alias("neg"))).alias("b"))
    return best.select("product_id", (-F.col("b.neg")).alias("order_id"), F.col("b.unit_price").alias("max_unit_price"))


def product_highest_price_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every product sold, the order in which it sold at its highest unit price."""
    (order_lines,) = inputs(spark, data_dir, "order_lines")
    return highest_price_orders(order_lines)


PRODUCT_HIGHEST_PRICE_ORDER_SQL = """
SELECT product_id, arg_max(order_id, (unit_price, -order_id)) AS order_id, MAX(unit_price) AS max_unit_price
FROM order_lines WHERE product_id IS NOT NULL AND unit_price IS NOT NULL GROUP BY product_id
"""


# --- shares ------------------------------------------------------------------------------------------

def share_of_buyer_spend(orders: DataFrame) -> DataFrame:
    """Each order's share of its buyer's total; the group totals are aggregated, then joined back.

    A group total is computed by aggregation rather than a window so that a
    buyer holding a large share of all orders is combined map-side.
    """
    totals = orders.groupBy("buyer_id").agg(F.sum("total_amount").cast("decimal(22,2)").alias("buyer_total"))
    joined = orders.join(totals, orders["buyer_id"].eqNullSafe(totals["buyer_id"])).drop(totals["buyer_id"])
    return joined.select("order_id", "order_number", "order_date", "buyer_id", "total_amount", "buyer_total",
                         percent_of(F.col("total_amount"), F.col("buyer_total"), 8, 14).alias("share_pct"))


def order_share_of_buyer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's percentage of its buyer's total stored order amount."""
    (orders,) = inputs(spark, data_dir, "purchase_orders")
    return share_of_buyer_spend(orders)


def _exact_share_sql(part: str, whole: str, scale_part: str, scale_whole: str, precision: int) -> str:
    t = f"CAST({part} * {scale_part} AS HUGEINT)"
    b = f"CAST({whole} * {scale_whole} AS HUGEINT)"
    return (f"CASE WHEN {part} IS NULL OR {whole} IS NULL OR {whole} = 0 THEN NULL ELSE "
            f"CAST(CAST(sign({t}) * sign({b}) * ((abs({t}) * 20000 + abs({b})) // (2 * abs({b}))) AS DECIMAL(38,0))"
            f" * 0.01 AS DECIMAL({precision},2)) END")


ORDER_SHARE_OF_BUYER_SPEND_SQL = f"""
WITH t AS (SELECT buyer_id, CAST(SUM(total_amount) AS DECIMAL(22,2)) AS buyer_total FROM purchase_orders GROUP BY buyer_id)
SELECT o.order_id, o.order_number, o.order_date, o.buyer_id, o.total_amount, t.buyer_total,
       {_exact_share_sql('o.total_amount', 't.buyer_total', '100', '100', 8)} AS share_pct
FROM purchase_orders o JOIN t ON o.buyer_id IS NOT DISTINCT FROM t.buyer_id
"""


def share_of_order_quantity(order_lines: DataFrame) -> DataFrame:
    once = lines(order_lines, "order_id", "product_id", "quantity")
    totals = once.groupBy("order_id").agg(F.sum("quantity").alias("order_quantity"))
    joined = once.join(totals, "order_id")
    return joined.select("line_id", "order_id", "product_id", "quantity", "order_quantity",
                         percent_of(F.col("quantity"), F.col("order_quantity"), 14, 14).alias("share_pct"))


def line_share_of_order_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's quantity as a percentage of its order's total quantity, with that total on each line."""
    (order_lines,) = inputs(spark, data_dir, "order_lines")
    return share_of_order_quantity(order_lines)


LINE_SHARE_OF_ORDER_QUANTITY_SQL = f"""
WITH l AS {_LINES},
     t AS (SELECT order_id, CAST(SUM(quantity) AS BIGINT) AS order_quantity FROM l GROUP BY order_id)
SELECT l.line_id, l.order_id, l.product_id, l.quantity, t.order_quantity,
       {_exact_share_sql('l.quantity', 't.order_quantity', '1', '1', 14)} AS share_pct
FROM l JOIN t ON l.order_id = t.order_id
"""


# --- global numbering ----------------------------------------------------------------------------

def quantity_order() -> list[Column]:
    """Ascending quantity with NULLs first, then line id: a total order of lines."""
    return [F.col("quantity").asc_nulls_first(), F.col("line_id").asc()]


def global_line_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line numbered 1 .. N by quantity (NULLs first), then line id, without gaps or repeats."""
    (order_lines,) = inputs(spark, data_dir, "order_lines")
    numbered, _ = numbered_with_total(lines(order_lines, "quantity"), quantity_order(), "row_num")
    return numbered.select("line_id", "quantity", "row_num")


GLOBAL_LINE_NUMBERING_SQL = f"""
SELECT line_id, quantity, ROW_NUMBER() OVER (ORDER BY quantity NULLS FIRST, line_id) AS row_num FROM {_LINES}
"""


def top_fraction(order_lines: DataFrame, cut: Decimal) -> DataFrame:
    """Lines whose ascending position is at least ``cut`` x N, compared as exact decimals."""
    cols = ["line_id", "order_id", "product_id", "quantity"]
    numbered, total = numbered_with_total(lines(order_lines, *cols), quantity_order(), "row_num")
    kept = numbered.filter(F.col("row_num") >= F.lit(Decimal(str(cut))) * F.lit(total))
    return kept.select("row_num", *cols, F.lit(total).cast("bigint").alias("row_last"))


def line_quantity_top_fraction(spark: SparkSession, data_dir: str, cut: str = "0.1") -> DataFrame:
    """Lines numbered by ascending quantity, keeping positions at or above ``cut`` of the line count."""
    (order_lines,) = inputs(spark, data_dir, "order_lines")
    return top_fraction(order_lines, Decimal(cut))


LINE_QUANTITY_TOP_FRACTION_SQL = f"""
SELECT row_num, line_id, order_id, product_id, quantity, row_last FROM (
  SELECT ROW_NUMBER() OVER (ORDER BY quantity NULLS FIRST, line_id) AS row_num, line_id, order_id, product_id, quantity,
         COUNT(*) OVER () AS row_last FROM {_LINES}) WHERE row_num >= 0.1 * row_last
"""


# --- calendar ------------------------------------------------------------------------------------

def sunday_august_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders placed on a Sunday in August of any year, with the English day and month names."""
    (orders,) = inputs(spark, data_dir, "purchase_orders")
    hit = (F.dayofweek("order_date") == 1) & (F.month("order_date") == 8)
    return orders.filter(hit).select(weekday_name("order_date").alias("day_name"),
                                     month_name("order_date").alias("month_name"), *ORDER_COLUMNS)


SUNDAY_AUGUST_ORDERS_SQL = """
SELECT 'Sunday' AS day_name, 'August' AS month_name, * FROM purchase_orders
WHERE dayofweek(order_date) = 0 AND month(order_date) = 8
"""


def order_weekday_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with the full English name of its weekday."""
    (orders,) = inputs(spark, data_dir, "purchase_orders")
    return orders.select(*ORDER_COLUMNS, weekday_name("order_date").alias("day_name"))


ORDER_WEEKDAY_NAMES_SQL = "SELECT *, strftime(order_date, '%A') AS day_name FROM purchase_orders"


# --- reconciliation and roll-ups -------------------------------------------------------------------

def line_totals(order_lines: DataFrame) -> DataFrame:
    """Per order id: sum of price x quantity over its lines (each line once), NULL parts skipped."""
    return lines(order_lines, "order_id", "unit_price", "quantity").groupBy("order_id").agg(
        F.sum(line_value()).alias("line_total"))


def reconciliation(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    joined = orders.select("order_id", "total_amount").join(line_totals(order_lines), "order_id", "left")
    line_total = F.coalesce(F.col("line_total"), F.lit(0)).cast("decimal(22,2)")
    out = joined.select("order_id", F.col("total_amount").alias("stored_total"), line_total.alias("line_total"))
    return (out.filter(F.col("stored_total").isNull() | (F.col("stored_total") != F.col("line_total")))
               .withColumn("difference", (F.col("stored_total") - F.col("line_total")).cast("decimal(23,2)")))


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose stored total is NULL or differs from the sum of their lines."""
    orders, order_lines = inputs(spark, data_dir, "purchase_orders", "order_lines")
    return reconciliation(orders, order_lines)


ORDER_TOTAL_RECONCILIATION_SQL = f"""
WITH t AS (SELECT order_id, SUM(unit_price * quantity) AS s FROM {_LINES} GROUP BY order_id),
     j AS (SELECT o.order_id, o.total_amount AS stored_total, CAST(COALESCE(t.s, 0) AS DECIMAL(22,2)) AS line_total
           FROM purchase_orders o LEFT JOIN t ON t.order_id = o.order_id)
SELECT order_id, stored_total, line_total, CAST(stored_total - line_total AS DECIMAL(23,2)) AS difference
FROM j WHERE stored_total IS NULL OR stored_total <> line_total
"""


def monthly_sales(buyers: DataFrame, orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Orders and line revenue per buyer country and month; revenue is summed per order before the joins."""
    dated = orders.filter(F.col("order_date").isNotNull()).select("order_id", "buyer_id", "order_date")
    with_country = dated.join(buyers.select("buyer_id", country_key("country").alias("country")), "buyer_id", "left")
    with_revenue = with_country.join(line_totals(order_lines), "order_id", "left")
    return (with_revenue.groupBy("country", month_start("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.coalesce(F.sum("line_total"), F.lit(0)).cast("decimal(22,2)").alias("revenue")))


def monthly_sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and line revenue per buyer country and calendar month."""
    buyers, orders, order_lines = inputs(spark, data_dir, "buyers", "purchase_orders", "order_lines")
    return monthly_sales(buyers, orders, order_lines)


MONTHLY_SALES_BY_COUNTRY_SQL = f"""
WITH t AS (SELECT order_id, SUM(unit_price * quantity) AS s FROM {_LINES} GROUP BY order_id)
SELECT lower(trim(b.country)) AS country, CAST(date_trunc('month', o.order_date) AS DATE) AS month,
       CAST(COUNT(*) AS BIGINT) AS order_count, CAST(COALESCE(SUM(t.s), 0) AS DECIMAL(22,2)) AS revenue
FROM purchase_orders o LEFT JOIN buyers b ON b.buyer_id = o.buyer_id LEFT JOIN t ON t.order_id = o.order_id
WHERE o.order_date IS NOT NULL
GROUP BY lower(trim(b.country)), CAST(date_trunc('month', o.order_date) AS DATE)
"""


def large_orders(buyers: DataFrame, orders: DataFrame, order_lines: DataFrame, country: str, min_qty: int) -> DataFrame:
    qty = lines(order_lines, "order_id", "quantity").groupBy("order_id").agg(F.sum("quantity").alias("total_quantity")) \
        .filter(F.col("total_quantity") > min_qty)
    chosen = buyers.filter(F.contains(F.lower("country"), F.lit(country.lower())))
    # Tasks hold their chosen buyers in a hash table and pass orders by it, instead of sorting a share of all orders by buyer.
    placed = orders.join(chosen.select("buyer_id", "country", "first_name", "last_name").hint("shuffle_hash"), "buyer_id")
    return (qty.join(placed, "order_id")
            .select("order_id", F.col("total_quantity").cast("bigint").alias("total_quantity"), "order_date",
                    "order_number", "total_amount", "buyer_id", "country",
                    concat_skip_nulls("first_name", F.lit(" "), "last_name").alias("name")))


def large_orders_by_country(spark: SparkSession, data_dir: str, country: str = "france", min_qty: int = 50) -> DataFrame:
    """Orders of one country's buyers whose lines total more than fifty units."""
    buyers, orders, order_lines = inputs(spark, data_dir, "buyers", "purchase_orders", "order_lines")
    return large_orders(buyers, orders, order_lines, country, min_qty)


LARGE_ORDERS_BY_COUNTRY_SQL = f"""
WITH q AS (SELECT order_id, SUM(quantity) AS total_quantity FROM {_LINES} GROUP BY order_id HAVING SUM(quantity) > 50)
SELECT o.order_id, CAST(q.total_quantity AS BIGINT) AS total_quantity, o.order_date, o.order_number, o.total_amount,
       b.buyer_id, b.country, concat(b.first_name, ' ', b.last_name) AS name
FROM q JOIN purchase_orders o ON o.order_id = q.order_id JOIN buyers b ON b.buyer_id = o.buyer_id
WHERE contains(lower(b.country), 'france')
"""


def july_orders_except_country(spark: SparkSession, data_dir: str, country: str = "france") -> DataFrame:
    """Distinct July orders minus those of one country's buyers (set difference)."""
    buyers, orders = inputs(spark, data_dir, "buyers", "purchase_orders")
    cols = ["order_id", "order_number", "order_date"]
    in_july = orders.filter(july())
    a = in_july.select(*cols)
    b = in_july.join(buyers.filter(country_key("country") == country.lower()).select("buyer_id"), "buyer_id") \
        .select(*cols)
    return a.subtract(b)



# --- approximate sketches -----------------------------------------------------------------------------

def approx_products_by_country(buyers: DataFrame, orders: DataFrame, order_lines: DataFrame,
                               lg_k: int = 14) -> DataFrame:
    """Distinct products bought per buyer country, from mergeable HLL sketches.

    Copies of a line do not change a distinct count, so lines are not
    de-duplicated. With ``lg_k = 14`` the relative error is about 0.8%, and small
    counts are held exactly in the sketch's list mode.
    """
    sold = order_lines.filter(F.col("product_id").isNotNull()).select("order_id", "product_id")
    located = (sold.join(orders.select("order_id", "buyer_id"), "order_id")
               .join(buyers.select("buyer_id", country_key("country").alias("country")), "buyer_id", "left"))
    return located.groupBy("country").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("product_id", lg_k)).cast("double").alias("products_estimate"))


def approx_distinct_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct products bought by each buyer country."""
    buyers, orders, order_lines = inputs(spark, data_dir, "buyers", "purchase_orders", "order_lines")
    return approx_products_by_country(buyers, orders, order_lines)


PERCENTILES = [0.25, 0.5, 0.75, 0.9, 0.99]


def approx_percentiles(orders: DataFrame, ps=PERCENTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles (rank error about 1/accuracy of N) of non-NULL totals, one row per p."""
    arr = F.percentile_approx("total_amount", list(ps), accuracy)
    picked = orders.filter(F.col("total_amount").isNotNull()).agg(arr.alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in ps]).alias("p"), F.col("v").alias("value"))
    return picked.select(F.explode(pairs).alias("z")).select(F.col("z.p").alias("p"), F.col("z.value").alias("value"))


def approx_order_total_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of stored order totals for pricing reports and tier cut points."""
    (orders,) = inputs(spark, data_dir, "purchase_orders")
    return approx_percentiles(orders)
