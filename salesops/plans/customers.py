"""Buyer reports: spend and order-count tiers, totals, July activity, month counts, extremes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesops.functions.dates import day_month_year
from salesops.functions.text import blank, concat_strict, country_key, full_name
from salesops.operators.ranking import global_dense_rank, global_ntile
from salesops.plans.common import inputs, july
from salesops.session import output_root
from salesops.sources.sinks import publish_named

BUYER_COLUMNS = ["buyer_id", "first_name", "last_name", "city", "country", "phone"]


# --- spend tiers -------------------------------------------------------------------------

def spend_per_buyer(buyers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every buyer with the sum of its orders' totals (NULL totals count 0; 0 without orders)."""
    spent = (orders.filter(F.col("buyer_id").isNotNull())
                   .groupBy("buyer_id")
                   .agg(F.sum(F.coalesce("total_amount", F.lit(0).cast("decimal(12,2)"))).alias("spend")))
    return (buyers.select("buyer_id", "first_name", "last_name")
                  .join(spent, "buyer_id", "left")
                  .withColumn("spend", F.coalesce("spend", F.lit(0)).cast("decimal(22,2)")))


def spend_tiers(buyers: DataFrame, orders: DataFrame, tiers: int = 3) -> DataFrame:
    spend = spend_per_buyer(buyers, orders).select(
        "buyer_id", full_name().alias("buyer_name"), "spend")
    return global_ntile(spend, [F.col("spend").desc(), F.col("buyer_id").asc()], tiers, "tier")


def buyer_spend_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buyer's total order amount and a tier 1-3 splitting buyers into near-equal groups, highest first."""
    buyers, orders = inputs(spark, data_dir, "buyers", "purchase_orders")
    return spend_tiers(buyers, orders).select("buyer_id", "buyer_name", "spend", "tier")


BUYER_SPEND_TIERS_SQL = """
WITH s AS (SELECT buyer_id, SUM(COALESCE(total_amount, 0)) AS spend
           FROM purchase_orders WHERE buyer_id IS NOT NULL GROUP BY buyer_id)
SELECT b.buyer_id, b.first_name || ' ' || b.last_name AS buyer_name,
       CAST(COALESCE(s.spend, 0) AS DECIMAL(22,2)) AS spend,
       CAST(NTILE(3) OVER (ORDER BY COALESCE(s.spend, 0) DESC, b.buyer_id) AS INTEGER) AS tier
FROM buyers b LEFT JOIN s ON b.buyer_id = s.buyer_id
"""


# --- order counts ---------------------------------------------------------------------------

def order_counts(buyers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every buyer with its number of orders, 0 when none (count first, then a left join)."""
    counted = orders.filter(F.col("buyer_id").isNotNull()).groupBy("buyer_id").agg(F.count(F.lit(1)).alias("order_count"))
    return (buyers.select("buyer_id", "first_name", "last_name")
                  .join(counted, "buyer_id", "left")
                  .withColumn("order_count", F.coalesce("order_count", F.lit(0)).cast("bigint")))


def buyer_order_counts_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buyer's number of orders, zero included, with a gap-free rank, most orders first."""
    buyers, orders = inputs(spark, data_dir, "buyers", "purchase_orders")
    counts = order_counts(buyers, orders).select(
        "buyer_id", full_name(strict=False).alias("buyer_name"), "order_count")
    return global_dense_rank(counts, "order_count", True, "order_rank") \
        .select("buyer_id", "buyer_name", "order_count", "order_rank")


BUYER_ORDER_COUNTS_RANKED_SQL = """
WITH c AS (SELECT buyer_id, COUNT(*) AS n FROM purchase_orders WHERE buyer_id IS NOT NULL GROUP BY buyer_id),
     b AS (SELECT b.buyer_id, concat(b.first_name, ' ', b.last_name) AS buyer_name, COALESCE(c.n, 0) AS order_count
           FROM buyers b LEFT JOIN c ON b.buyer_id = c.buyer_id)
SELECT buyer_id, buyer_name, CAST(order_count AS BIGINT) AS order_count,
       CAST(DENSE_RANK() OVER (ORDER BY order_count DESC) AS INTEGER) AS order_rank
FROM b
"""


def buyer_order_count_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """All buyers in three near-equal tiers by number of orders, most first, with a gap-free rank."""
    buyers, orders = inputs(spark, data_dir, "buyers", "purchase_orders")
    counts = order_counts(buyers, orders).select(
        "buyer_id", full_name(strict=False).alias("name"), "order_count")
    ranked = global_dense_rank(counts, "order_count", True, "order_rank")
    tiered = global_ntile(ranked, [F.col("order_count").desc(), F.col("buyer_id").asc()], 3, "tier")
    return tiered.select("buyer_id", "name", "order_count", "order_rank", "tier")


BUYER_ORDER_COUNT_TIERS_SQL = """
WITH c AS (SELECT buyer_id, COUNT(*) AS n FROM purchase_orders WHERE buyer_id IS NOT NULL GROUP BY buyer_id),
     b AS (SELECT b.buyer_id, concat(b.first_name, ' ', b.last_name) AS name, COALESCE(c.n, 0) AS order_count
           FROM buyers b LEFT JOIN c ON b.buyer_id = c.buyer_id)
SELECT buyer_id, name, CAST(order_count AS BIGINT) AS order_count,
       CAST(DENSE_RANK() OVER (ORDER BY order_count DESC) AS INTEGER) AS order_rank,
       CAST(NTILE(3) OVER (ORDER BY order_count DESC, buyer_id) AS INTEGER) AS tier
FROM b
"""


# --- totals and lookups -----------------------------------------------------------------------

def total_per_buyer(buyers: DataFrame, orders: DataFrame) -> DataFrame:
    """Summed stored totals per buyer; NULL (not 0) for a buyer without priced orders."""
    totals = orders.groupBy("buyer_id").agg(F.sum("total_amount").alias("total"))
    return buyers.select("buyer_id").join(totals, "buyer_id", "left") \
        .select("buyer_id", F.col("total").cast("decimal(22,2)").alias("total"))


def buyer_total_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each buyer's summed stored order totals; null for a buyer without orders."""
    buyers, orders = inputs(spark, data_dir, "buyers", "purchase_orders")
    return total_per_buyer(buyers, orders)


BUYER_TOTAL_AMOUNT_SQL = """
SELECT b.buyer_id, CAST((SELECT SUM(o.total_amount) FROM purchase_orders o WHERE o.buyer_id = b.buyer_id)
                        AS DECIMAL(22,2)) AS total
FROM buyers b
"""


def buyers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of buyers per country, spelling variants (case, surrounding spaces) merged."""
    (buyers,) = inputs(spark, data_dir, "buyers")
    return buyers.groupBy(country_key("country").alias("country_key")).agg(F.count(F.lit(1)).alias("buyer_count"))


BUYERS_PER_COUNTRY_SQL = """
SELECT lower(trim(country)) AS country_key, CAST(COUNT(*) AS BIGINT) AS buyer_count
FROM buyers GROUP BY lower(trim(country))
"""


def buyers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers who never placed an order (anti join; NULL buyer ids match nobody)."""
    buyers, orders = inputs(spark, data_dir, "buyers", "purchase_orders")
    return buyers.join(orders.select("buyer_id"), "buyer_id", "left_anti").select(*BUYER_COLUMNS)


BUYERS_WITHOUT_ORDERS_SQL = """
SELECT * FROM buyers b WHERE NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.buyer_id = b.buyer_id)
"""


def buyers_with_july_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers with at least one July order of any year, each once (semi join)."""
    buyers, orders = inputs(spark, data_dir, "buyers", "purchase_orders")
    return buyers.join(orders.filter(july()).select("buyer_id"), "buyer_id", "left_semi").select(*BUYER_COLUMNS)


BUYERS_WITH_JULY_ORDERS_SQL = """
SELECT * FROM buyers b
WHERE EXISTS (SELECT 1 FROM purchase_orders o WHERE o.buyer_id = b.buyer_id AND month(o.order_date) = 7)
"""


def buyer_july_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers paired with each of their July orders."""
    buyers, orders = inputs(spark, data_dir, "buyers", "purchase_orders")
    return (buyers.join(orders.filter(july()), "buyer_id")
                  .select("buyer_id", "first_name", "last_name", "order_id", "order_number", "order_date",
                          "total_amount"))


BUYER_JULY_ORDERS_SQL = """
SELECT b.buyer_id, b.first_name, b.last_name, o.order_id, o.order_number, o.order_date, o.total_amount
FROM buyers b JOIN purchase_orders o ON o.buyer_id = b.buyer_id AND month(o.order_date) = 7
"""


def buyer_contact_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers whose phone is NULL or blank (empty once trailing spaces are removed)."""
    (buyers,) = inputs(spark, data_dir, "buyers")
    issue = F.when(F.col("phone").isNull(), F.lit("null phone")).otherwise(F.lit("blank phone"))
    return buyers.filter(blank("phone")).select("buyer_id", issue.alias("issue"))


BUYER_CONTACT_GAPS_SQL = """
SELECT buyer_id, CASE WHEN phone IS NULL THEN 'null phone' ELSE 'blank phone' END AS issue
FROM buyers WHERE phone IS NULL OR rtrim(phone, ' ') = ''
"""


def distinct_buyer_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (country, city) pairs of buyers exactly as stored; NULL is a value of its own."""
    (buyers,) = inputs(spark, data_dir, "buyers")
    return buyers.select("country", "city").distinct()


DISTINCT_BUYER_LOCATIONS_SQL = "SELECT DISTINCT country, city FROM buyers"


def natural_key(first="first_name", last="last_name", phone="phone"):
    """The identity of a person: names and phone with trailing spaces removed, case kept."""
    return [F.rtrim(F.col(first)).alias("_k_first"), F.rtrim(F.col(last)).alias("_k_last"),
            F.rtrim(F.col(phone)).alias("_k_phone")]


def duplicate_candidates(buyers: DataFrame) -> DataFrame:
    keyed = buyers.filter(~blank("phone")).select("buyer_id", *natural_key())
    keys = ["_k_first", "_k_last", "_k_phone"]
    groups = (keyed.groupBy(*keys)
                   .agg(F.min("buyer_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
                   .filter(F.col("group_size") > 1))
    return keyed.join(groups, keys).select("buyer_id", "group_id", "group_size")


def buyer_duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers sharing first name, last name and phone with another buyer, grouped under the smallest id."""
    (buyers,) = inputs(spark, data_dir, "buyers")
    return duplicate_candidates(buyers)


BUYER_DUPLICATE_CANDIDATES_SQL = """
WITH k AS (SELECT buyer_id, rtrim(first_name, ' ') f, rtrim(last_name, ' ') l, rtrim(phone, ' ') p
           FROM buyers WHERE phone IS NOT NULL AND rtrim(phone, ' ') <> ''),
     g AS (SELECT f, l, p, MIN(buyer_id) AS group_id, COUNT(*) AS group_size FROM k GROUP BY f, l, p HAVING COUNT(*) > 1)
SELECT k.buyer_id, g.group_id, CAST(g.group_size AS BIGINT) AS group_size
FROM k JOIN g ON k.f = g.f AND k.l = g.l AND k.p = g.p
"""


# --- month counts ------------------------------------------------------------------------------

def month_counts(orders: DataFrame) -> DataFrame:
    """Per (buyer_id, calendar month) order counts, years pooled; counts orders with an order number."""
    return (orders.filter(F.col("order_date").isNotNull())
                  .groupBy("buyer_id", F.month("order_date").alias("month"))
                  .agg(F.count("order_number").alias("order_count")))


def buyer_month_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the per-buyer, per-month order counts as the named table ``buyer_month_order_counts``."""
    (orders,) = inputs(spark, data_dir, "purchase_orders")
    return publish_named(month_counts(orders), output_root(spark), "buyer_month_order_counts")


BUYER_MONTH_ORDER_COUNTS_SQL = """
SELECT buyer_id, CAST(month(order_date) AS INTEGER) AS month, CAST(COUNT(order_number) AS BIGINT) AS order_count
FROM purchase_orders WHERE order_date IS NOT NULL GROUP BY buyer_id, month(order_date)
"""

MONTHS = list(range(1, 13))


def month_pivot(buyers: DataFrame, counts: DataFrame) -> DataFrame:
    """Buyers with their twelve month counts side by side, 0 where none (values given, so no discovery job)."""
    wide = counts.filter(F.col("buyer_id").isNotNull()).groupBy("buyer_id").pivot("month", MONTHS).agg(
        F.sum("order_count"))
    named = buyers.select("buyer_id", full_name().alias("buyer_name")).join(wide, "buyer_id")
    return named.select("buyer_id", "buyer_name",
                        *[F.coalesce(F.col(str(m)), F.lit(0)).cast("bigint").alias(f"m{m}") for m in MONTHS])


def buyer_month_order_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers with order counts for months 1-12 side by side; writes the month counts table first."""
    buyers, orders = inputs(spark, data_dir, "buyers", "purchase_orders")
    counts = publish_named(month_counts(orders), output_root(spark), "buyer_month_order_counts")
    return month_pivot(buyers, counts)


BUYER_MONTH_ORDER_PIVOT_SQL = """
WITH c AS (SELECT buyer_id, month(order_date) AS m, COUNT(order_number) AS n
           FROM purchase_orders WHERE order_date IS NOT NULL GROUP BY buyer_id, month(order_date))
SELECT b.buyer_id, b.first_name || ' ' || b.last_name AS buyer_name,
""" + ",\n".join(f"       CAST(COALESCE(SUM(CASE WHEN c.m = {m} THEN c.n END), 0) AS BIGINT) AS m{m}" for m in MONTHS) + """
FROM buyers b JOIN c ON c.buyer_id = b.buyer_id
GROUP BY b.buyer_id, b.first_name, b.last_name
"""


def buyer_month_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each buyer id with dated orders, 1 or 0 per calendar month (one conditional aggregate)."""
    (orders,) = inputs(spark, data_dir, "purchase_orders")
    m = F.month("order_date")
    return (orders.filter(F.col("order_date").isNotNull()).groupBy("buyer_id")
                  .agg(*[F.max(F.when(m == i, 1).otherwise(0)).cast("bigint").alias(f"m{i}") for i in MONTHS]))


BUYER_MONTH_PRESENCE_SQL = """
SELECT buyer_id,
""" + ",\n".join(f"       CAST(MAX(CASE WHEN month(order_date) = {m} THEN 1 ELSE 0 END) AS BIGINT) AS m{m}"
                 for m in MONTHS) + """
FROM purchase_orders WHERE order_date IS NOT NULL GROUP BY buyer_id
"""


# --- extremes ------------------------------------------------------------------------------------

def order_extremes(orders: DataFrame) -> DataFrame:
    """Per buyer: smallest and largest total and the order carrying each (smallest order id on ties).

    One aggregation over ``struct(total, id)``; both extremes come from the same
    map-side partial aggregate.
    """
    priced = orders.filter(F.col("total_amount").isNotNull() & F.col("buyer_id").isNotNull())
    agg = priced.groupBy("buyer_id").agg(
        F.min(F.struct("total_amount", "order_id")).alias("lo"),
        F.max(F.struct(F.col("total_amount"), (-F.col("order_id")).alias("neg_id"))).alias("hi"))
    return agg.select("buyer_id", F.col("lo.order_id").alias("min_order_id"), F.col("lo.total_amount").alias("min_total"),
                      (-F.col("hi.neg_id")).alias("max_order_id"), F.col("hi.total_amount").alias("max_total"))


def buyer_order_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every buyer with priced orders, smallest and largest order total and their orders, one wide row."""
    (orders,) = inputs(spark, data_dir, "purchase_orders")
    return order_extremes(orders)


BUYER_ORDER_EXTREMES_SQL = """
SELECT buyer_id,
       arg_min(order_id, (total_amount, order_id)) AS min_order_id, MIN(total_amount) AS min_total,
       arg_max(order_id, (total_amount, -order_id)) AS max_order_id, MAX(total_amount) AS max_total
FROM purchase_orders WHERE total_amount IS NOT NULL AND buyer_id IS NOT NULL GROUP BY buyer_id
"""


def buyer_order_extremes_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same extremes as a Min row and a Max row per buyer."""
    (orders,) = inputs(spark, data_dir, "purchase_orders")
    return order_extremes(orders).selectExpr(
        "buyer_id",
        "stack(2, 'Min', min_order_id, min_total, 'Max', max_order_id, max_total) AS (kind, order_id, total_amount)")


BUYER_ORDER_EXTREMES_LONG_SQL = """
WITH e AS (""" + BUYER_ORDER_EXTREMES_SQL + """)
SELECT buyer_id, 'Min' AS kind, min_order_id AS order_id, min_total AS total_amount FROM e
UNION ALL
SELECT buyer_id, 'Max', max_order_id, max_total FROM e
"""


# --- printable labels ------------------------------------------------------------------------------

def order_labels_of(buyers: DataFrame, orders: DataFrame) -> DataFrame:
    joined = orders.join(buyers.select("buyer_id", "first_name", "last_name", "phone", "city", "country"), "buyer_id")
    address = concat_strict(F.lit("Phone: "), "phone", F.lit(", City: "), "city", F.lit(", Country: "), "country")
    amount = concat_strict(F.round("total_amount", 0).cast("decimal(11,0)").cast("string"), F.lit(" Euro"))
    return joined.select("order_id", "order_number", "order_date", day_month_year("order_date").alias("date_text"),
                         full_name().alias("name"), address.alias("address"), amount.alias("amount_text"))


def order_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printable orders: buyer name, contact sentence, amount in whole euros and the date as day month year."""
    buyers, orders = inputs(spark, data_dir, "buyers", "purchase_orders")
    return order_labels_of(buyers, orders)


ORDER_LABELS_SQL = """
SELECT o.order_id, o.order_number, o.order_date, strftime(o.order_date, '%d %m %Y') AS date_text,
       b.first_name || ' ' || b.last_name AS name,
       'Phone: ' || b.phone || ', City: ' || b.city || ', Country: ' || b.country AS address,
       CAST(CAST(round(o.total_amount, 0) AS DECIMAL(11,0)) AS VARCHAR) || ' Euro' AS amount_text
FROM purchase_orders o JOIN buyers b ON b.buyer_id = o.buyer_id
"""
