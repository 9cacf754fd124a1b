"""Geography trees: buyers' country -> city -> order, providers' country -> city -> company, and an outline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesops.functions.text import country_key
from salesops.operators.hierarchy import expand_levels, inner_nodes, outline_columns
from salesops.operators.ranking import global_row_number
from salesops.plans.common import inputs


def order_nodes(buyers: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct nodes of the buyer country / city / order tree with their level.

    Countries and cities come from one rollup over buyers (cities without orders
    stay); orders are the leaves, joined to their existing buyer.
    """
    places = buyers.select("buyer_id", country_key("country").alias("country"), country_key("city").alias("city"))
    inner = inner_nodes(places, ["country", "city"])
    countries = inner.filter(F.col("level") == 0).select("country", F.lit("").alias("city"),
                                                         F.lit(-1).cast("bigint").alias("order_id"), "level")
    cities = inner.filter((F.col("level") == 1) & F.col("country").isNotNull()).select(
        "country", "city", F.lit(-1).cast("bigint").alias("order_id"), "level")
    leaves = orders.select("order_id", "buyer_id").join(
        places.filter(F.col("country").isNotNull() & F.col("city").isNotNull()), "buyer_id").select(
        "country", "city", "order_id", F.lit(2).alias("level"))
    return countries.unionByName(cities).unionByName(leaves).withColumn("level", F.col("level").cast("int"))


def geography_order_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct country, city and order nodes of buyers with their level; cities without orders stay."""
    buyers, orders = inputs(spark, data_dir, "buyers", "purchase_orders")
    return order_nodes(buyers, orders)


GEOGRAPHY_ORDER_NODES_SQL = """
WITH b AS (SELECT buyer_id, lower(trim(country)) AS country, lower(trim(city)) AS city FROM buyers)
SELECT DISTINCT country, '' AS city, CAST(-1 AS BIGINT) AS order_id, 0 AS level FROM b
UNION ALL
SELECT DISTINCT country, city, -1, 1 FROM b WHERE country IS NOT NULL
UNION ALL
SELECT b.country, b.city, o.order_id, 2 FROM purchase_orders o JOIN b ON b.buyer_id = o.buyer_id
WHERE b.country IS NOT NULL AND b.city IS NOT NULL
"""


def provider_tree(providers: DataFrame) -> DataFrame:
    places = providers.select(country_key("country").alias("country"), country_key("city").alias("city"),
                              "company_name")
    anchor = places.filter(F.col("country").isNotNull())
    walked = expand_levels(anchor, places, ["country", "city", "company_name"])
    return walked.select("country", F.coalesce("city", F.lit("")).alias("city"),
                         F.coalesce("company_name", F.lit("")).alias("company_name"),
                         F.col("level").cast("int").alias("level"))


def provider_geography_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider country -> city -> company tree, expanded level by level without repeated nodes."""
    (providers,) = inputs(spark, data_dir, "providers")
    return provider_tree(providers)


PROVIDER_GEOGRAPHY_TREE_SQL = """
WITH p AS (SELECT lower(trim(country)) AS country, lower(trim(city)) AS city, company_name FROM providers),
l0 AS (SELECT DISTINCT country FROM p WHERE country IS NOT NULL),
l1 AS (SELECT DISTINCT p.country, p.city FROM l0 JOIN p ON p.country = l0.country WHERE p.city IS NOT NULL),
l2 AS (SELECT DISTINCT p.country, p.city, p.company_name FROM l1 JOIN p ON p.country = l1.country AND p.city = l1.city
       WHERE p.company_name IS NOT NULL)
SELECT country, '' AS city, '' AS company_name, 0 AS level FROM l0
UNION ALL SELECT country, city, '', 1 FROM l1
UNION ALL SELECT country, city, company_name, 2 FROM l2
"""


def outline(nodes: DataFrame) -> DataFrame:
    """Depth-first listing: sorted on the unmasked path, numbered, other levels' columns dashed."""
    order = [F.col("country").asc_nulls_first(), F.col("city").asc_nulls_first(),
             F.col("order_id").asc_nulls_first(), F.col("level").asc_nulls_first()]
    numbered = global_row_number(nodes.withColumn("order_text", F.col("order_id").cast("string")), order, "position")
    masked = outline_columns("level", [("country", 0, "--", "country_col"), ("city", 1, "----", "city_col"),
                                       ("order_text", 2, "------", "order_col")])
    return numbered.select("position", *masked, "level")


def geography_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The buyer country / city / order tree listed depth-first with dashes for other levels' columns."""
    buyers, orders = inputs(spark, data_dir, "buyers", "purchase_orders")
    return outline(order_nodes(buyers, orders))


GEOGRAPHY_OUTLINE_SQL = f"""
WITH n AS ({GEOGRAPHY_ORDER_NODES_SQL})
SELECT ROW_NUMBER() OVER (ORDER BY country NULLS FIRST, city NULLS FIRST, order_id NULLS FIRST, level NULLS FIRST) AS position,
       CASE WHEN level = 0 THEN country ELSE '--' END AS country_col,
       CASE WHEN level = 1 THEN city ELSE '----' END AS city_col,
       CASE WHEN level = 2 THEN CAST(order_id AS VARCHAR) ELSE '------' END AS order_col,
       CAST(level AS INTEGER) AS level
FROM n
"""
