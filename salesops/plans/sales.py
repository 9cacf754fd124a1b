"""Sales reports over order lines: product pairs, dearest lines, product words, a drill-down and invoices."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesops.functions.numeric import line_value, percent_of
from salesops.functions.text import concat_skip_nulls, country_key, format_fixed, full_name
from salesops.operators.hierarchy import outline_columns
from salesops.operators.ranking import global_row_number, numbered_with_total, top_n_per_group
from salesops.plans.common import inputs, lines

# Reference statements read order lines through this de-duplicated form.
_LINES = "(SELECT DISTINCT * FROM order_lines)"


def product_revenue(order_lines: DataFrame) -> DataFrame:
    """Revenue of every product on order lines; NULL when no line has both a price and a quantity."""
    once = lines(order_lines, "product_id", "unit_price", "quantity").filter(F.col("product_id").isNotNull())
    return once.groupBy("product_id").agg(F.sum(line_value()).alias("revenue"))


def revenue_sum():
    """Sum of ``revenue``, 0 when there is none."""
    return F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue")


# --- products bought together -------------------------------------------------------------------------

def basket_pairs(buyers: DataFrame, orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Orders per buyer country and pair of products on one order.

    An order holds each product once here, so it gives at most one pair per two
    goods on sale, however many lines it has.
    """
    baskets = order_lines.select("order_id", "product_id").filter(F.col("product_id").isNotNull()).distinct()
    places = orders.select("order_id", "buyer_id").join(
        buyers.select("buyer_id", country_key("country").alias("country")), "buyer_id", "left").drop("buyer_id")
    first = baskets.withColumnRenamed("product_id", "product_a").join(places, "order_id")
    second = baskets.withColumnRenamed("product_id", "product_b")
    return (first.join(second, "order_id").filter(F.col("product_a") < F.col("product_b"))
            .groupBy("country", "product_a", "product_b").agg(F.count(F.lit(1)).alias("order_count")))


def buyer_basket_pairs_top(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The product pairs most often bought in one order, per buyer country, for cross-selling."""
    buyers, orders, order_lines = inputs(spark, data_dir, "buyers", "purchase_orders", "order_lines")
    order = [F.col("order_count").desc(), F.col("product_a").asc(), F.col("product_b").asc()]
    return top_n_per_group(basket_pairs(buyers, orders, order_lines), ["country"], order, top, "pair_rank").select(
        "country", "pair_rank", "product_a", "product_b", "order_count")


BUYER_BASKET_PAIRS_TOP_SQL = """
WITH l AS (SELECT DISTINCT o.order_id, lower(trim(b.country)) AS country, l.product_id
           FROM purchase_orders o JOIN order_lines l ON l.order_id = o.order_id LEFT JOIN buyers b ON b.buyer_id = o.buyer_id),
n AS (SELECT x.country, x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS order_count
      FROM l x JOIN l y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT country, CAST(ROW_NUMBER() OVER (PARTITION BY country ORDER BY order_count DESC, product_a, product_b) AS INTEGER)
       AS pair_rank, product_a, product_b, order_count
FROM n QUALIFY pair_rank <= 10
"""


# --- dearest lines per provider -----------------------------------------------------------------------

def premium_lines(order_lines: DataFrame, cut: Decimal) -> DataFrame:
    """Order lines with ``premium``: their place by ascending unit price is at least ``cut`` x the line count."""
    numbered, total = numbered_with_total(lines(order_lines, "product_id", "unit_price", "quantity"),
                                          [F.col("unit_price").asc_nulls_first(), F.col("line_id").asc()], "place")
    return numbered.withColumn("premium", F.col("place") >= F.lit(cut * total))


def premium_sales_by_provider(spark: SparkSession, data_dir: str, cut: str = "0.8") -> DataFrame:
    """Each provider's lines, how many are among the dearest fifth of all lines, and the revenue of those.

    Lines are counted per product before they meet the goods, so a best-seller
    sends one row per task.
    """
    order_lines, goods, providers = inputs(spark, data_dir, "order_lines", "goods", "providers")
    premium = F.col("premium")
    per_product = premium_lines(order_lines, Decimal(cut)).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.count_if(premium).alias("premium_lines"),
        F.sum(F.when(premium, line_value())).alias("revenue"))
    owned = goods.select("product_id", "provider_id").join(providers.select("provider_id"), "provider_id")
    return (per_product.join(owned, "product_id").groupBy("provider_id")
            .agg(F.sum("line_count").alias("line_count"), F.sum("premium_lines").alias("premium_lines"), revenue_sum())
            .select("provider_id", "line_count", "premium_lines",
                    percent_of(F.col("premium_lines"), F.col("line_count"), 5, 20).alias("premium_pct"),
                    F.col("revenue").alias("premium_revenue")))


PREMIUM_SALES_BY_PROVIDER_SQL = f"""
WITH n AS (SELECT *, ROW_NUMBER() OVER (ORDER BY unit_price NULLS FIRST, line_id) >= 0.8 * COUNT(*) OVER () AS premium
           FROM {_LINES})
SELECT provider_id, COUNT(*) AS line_count, CAST(COUNT(*) FILTER (premium) AS BIGINT) AS premium_lines,
       CAST(round(COUNT(*) FILTER (premium) * 100.0 / COUNT(*), 2) AS DECIMAL(5,2)) AS premium_pct,
       CAST(COALESCE(SUM(n.unit_price * quantity) FILTER (premium), 0) AS DECIMAL(38,2)) AS premium_revenue
FROM n JOIN goods USING (product_id) JOIN providers USING (provider_id) GROUP BY provider_id
"""


# --- words of product names ---------------------------------------------------------------------------

def product_word_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products and revenue for every word in product names, to see which kinds and flavours sell."""
    goods, order_lines = inputs(spark, data_dir, "goods", "order_lines")
    words = F.array_distinct(F.split(F.lower("product_name"), "[ \\t\\r\\n]+"))
    named = goods.select("product_id", F.explode(words).alias("word")).filter(F.col("word") != "")
    return (named.join(product_revenue(order_lines), "product_id", "left").groupBy("word")
            .agg(F.count(F.lit(1)).alias("product_count"), revenue_sum()))


PRODUCT_WORD_SALES_SQL = f"""
WITH w AS (SELECT DISTINCT product_id, unnest(string_split_regex(lower(product_name), '[ \\t\\r\\n]+')) AS word FROM goods),
r AS (SELECT product_id, SUM(unit_price * quantity) AS revenue FROM {_LINES} GROUP BY product_id)
SELECT word, COUNT(*) AS product_count, CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(38,2)) AS revenue
FROM w LEFT JOIN r USING (product_id) WHERE word <> '' GROUP BY word
"""


# --- drill-down by provider ---------------------------------------------------------------------------

def provider_sales_nodes(providers: DataFrame, goods: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Revenue of every provider country, city and company, with the node's level."""
    sold = (product_revenue(order_lines).join(goods.select("product_id", "provider_id"), "product_id")
            .groupBy("provider_id").agg(F.sum("revenue").alias("revenue")))
    places = providers.select("provider_id", country_key("country").alias("country"), country_key("city").alias("city"),
                              "company_name")
    rolled = places.join(sold, "provider_id", "left").rollup("country", "city", "company_name").agg(
        revenue_sum(), (F.lit(2) - F.grouping("city") - F.grouping("company_name")).cast("int").alias("level"),
        F.grouping("country").alias("_all"))
    return rolled.filter(F.col("_all") == 0).drop("_all")


def provider_sales_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by provider country, city and company, listed depth first with the revenue of every level."""
    providers, goods, order_lines = inputs(spark, data_dir, "providers", "goods", "order_lines")
    level = F.col("level")
    order = [F.col("country").asc_nulls_first(), (level >= 1).asc(), F.col("city").asc_nulls_first(), (level >= 2).asc(),
             F.col("company_name").asc_nulls_first()]
    listed = global_row_number(provider_sales_nodes(providers, goods, order_lines), order, "position")
    masked = outline_columns("level", [("country", 0, "--", "country_col"), ("city", 1, "----", "city_col"),
                                       ("company_name", 2, "", "company_col")])
    return listed.select("position", *masked, "level", "revenue")


PROVIDER_SALES_OUTLINE_SQL = f"""
WITH p AS (SELECT provider_id, lower(trim(country)) AS country, lower(trim(city)) AS city, company_name FROM providers),
s AS (SELECT provider_id, SUM(l.unit_price * l.quantity) AS revenue FROM {_LINES} l JOIN goods USING (product_id)
      GROUP BY provider_id),
n AS (SELECT country, NULL AS city, NULL AS company_name, 0 AS level, SUM(revenue) AS revenue
      FROM p LEFT JOIN s USING (provider_id) GROUP BY country
      UNION ALL SELECT country, city, NULL, 1, SUM(revenue) FROM p LEFT JOIN s USING (provider_id) GROUP BY country, city
      UNION ALL SELECT country, city, company_name, 2, SUM(revenue) FROM p LEFT JOIN s USING (provider_id)
      GROUP BY country, city, company_name)
SELECT ROW_NUMBER() OVER (ORDER BY country NULLS FIRST, level > 0, city NULLS FIRST, level > 1, company_name NULLS FIRST)
       AS position,
       CASE WHEN level = 0 THEN country ELSE '--' END AS country_col,
       CASE WHEN level = 1 THEN city ELSE '----' END AS city_col,
       CASE WHEN level = 2 THEN company_name ELSE '' END AS company_col, CAST(level AS INTEGER) AS level,
       CAST(COALESCE(revenue, 0) AS DECIMAL(38,2)) AS revenue
FROM n
"""


# --- invoices -----------------------------------------------------------------------------------------

def invoice_lines(order_lines: DataFrame, goods: DataFrame) -> DataFrame:
    """Each order's lines of existing products by line id: name, quantity and share of the order's quantity."""
    listed = lines(order_lines, "order_id", "product_id", "quantity").join(
        goods.select("product_id", "product_name"), "product_id")
    gathered = listed.groupBy("order_id").agg(
        F.array_sort(F.collect_list(F.struct("line_id", "product_name", "quantity"))).alias("found"),
        F.sum("quantity").alias("total"))

    def printed(line):
        share = (line["quantity"].cast("decimal(10,0)") * 100).cast("decimal(38,18)") / F.nullif("total", F.lit(0))
        return F.struct(line["product_name"].alias("product_name"), line["quantity"].alias("quantity"),
                        F.concat(format_fixed(share, 5, 2), F.lit("%")).alias("percent"))

    return gathered.select("order_id", F.transform("found", printed).alias("lines"))


def order_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order's printable invoice: buyer, address, products with their share of the order, amount in euros."""
    buyers, orders, order_lines, goods = inputs(spark, data_dir, "buyers", "purchase_orders", "order_lines", "goods")
    address = concat_skip_nulls(F.lit("Phone: "), "phone", F.lit(", City: "), "city", F.lit(", Country: "), "country")
    amount = concat_skip_nulls(F.round("total_amount", 0).cast("decimal(13,0)").cast("string"), F.lit(" Euro"))
    named = buyers.select("buyer_id", full_name(strict=False).alias("name"), address.alias("address"))
    return (orders.join(named, "buyer_id").join(invoice_lines(order_lines, goods), "order_id", "left")
            .select("order_id", "order_number", "order_date", "name", "address", amount.alias("amount_text"),
                    F.coalesce("lines", F.array()).alias("lines")))
