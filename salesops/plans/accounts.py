"""Accounts: buyers that belong together through shared phones or addresses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesops.functions.text import country_key
from salesops.operators.links import components
from salesops.plans.common import inputs

LEAST_DIGITS = 7  # a phone with fewer digits links nobody


def buyer_links(buyers: DataFrame) -> DataFrame:
    """(a, b): each buyer with the smallest buyer that has the same phone digits, or the same name and place.

    One link per buyer and shared value joins a group as well as all its pairs would.
    """
    digits = F.regexp_replace("phone", "[^0-9]", "")
    person = [country_key(c) for c in ("first_name", "last_name", "city", "country")]
    complete = reduce(lambda a, b: a & b, [c != "" for c in person])
    shared = F.array_compact(F.array(F.when(F.length(digits) >= LEAST_DIGITS, F.array(digits)),
                                     F.when(complete, F.array(*person))))
    held = buyers.select("buyer_id", F.explode(shared).alias("value"))
    first = held.groupBy("value").agg(F.min("buyer_id").alias("first"))
    return held.join(first, "value").where("buyer_id > first").select(F.col("buyer_id").alias("a"), F.col("first").alias("b"))


def accounts(buyers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every buyer with its account, the account's number of buyers and their joint order total."""
    roots = components(buyer_links(buyers)).withColumnsRenamed({"node": "buyer_id", "root": "account_id"})
    member = buyers.select("buyer_id").join(roots, "buyer_id", "left").withColumn("account_id", F.coalesce("account_id", "buyer_id"))
    spent = orders.groupBy("buyer_id").agg(F.sum("total_amount").alias("spent"))
    joint = member.join(spent, "buyer_id", "left").groupBy("account_id").agg(
        F.count(F.lit(1)).alias("account_size"), F.coalesce(F.sum("spent"), F.lit(0)).cast("decimal(38,2)").alias("account_total"))
    return member.join(joint, "account_id").select("buyer_id", "account_id", "account_size", "account_total")


def linked_buyer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buyers that belong together through any chain of shared phones or addresses, with their joint order total."""
    return accounts(*inputs(spark, data_dir, "buyers", "purchase_orders"))


LINKED_BUYER_ACCOUNTS_SQL = """
WITH RECURSIVE k AS (
  SELECT buyer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits, lower(trim(first_name)) AS f, lower(trim(last_name)) AS l,
         lower(trim(city)) AS c, lower(trim(country)) AS n FROM buyers),
g AS (SELECT buyer_id, MIN(buyer_id) OVER (PARTITION BY digits) AS first FROM k WHERE length(digits) >= 7
      UNION ALL
      SELECT buyer_id, MIN(buyer_id) OVER (PARTITION BY f, l, c, n) FROM k WHERE f <> '' AND l <> '' AND c <> '' AND n <> ''),
e AS (SELECT buyer_id AS a, first AS b FROM g UNION SELECT first, buyer_id FROM g),
r AS (SELECT buyer_id, buyer_id AS other FROM buyers UNION SELECT r.buyer_id, e.b FROM r JOIN e ON e.a = r.other),
m AS (SELECT buyer_id, MIN(other) AS account_id FROM r GROUP BY buyer_id),
t AS (SELECT account_id, COUNT(DISTINCT m.buyer_id) AS account_size, SUM(total_amount) AS total
      FROM m LEFT JOIN purchase_orders o ON o.buyer_id = m.buyer_id GROUP BY account_id)
SELECT buyer_id, account_id, account_size, CAST(COALESCE(total, 0) AS DECIMAL(38,2)) AS account_total FROM m JOIN t USING (account_id)
"""
