"""Upkeep of the order tables: a log of line changes, buyers registered twice, prices in force on a date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesops.functions.numeric import line_value
from salesops.functions.text import blank
from salesops.model import HOUSE_BUYER_ID
from salesops.operators.changes import latest_per_key
from salesops.plans.changes import BUYER_COLUMNS, LINE_COLUMNS, ORDER_COLUMNS, JobRun, orders_with_totals
from salesops.plans.common import inputs, lines
from salesops.session import output_root
from salesops.sources.sinks import publish_named
from salesops.sources.tables import rows_once


# --- log of line changes ------------------------------------------------------------------------------

def last_changes(line_changes: DataFrame) -> DataFrame:
    """Per line the change that decides: the latest, and of several at one time the largest change id."""
    return latest_per_key(line_changes, "line_id", ["changed_at", "change_id"], [*LINE_COLUMNS[1:], "is_deleted"])


def lines_after(order_lines: DataFrame, last: DataFrame) -> DataFrame:
    """Order lines, each once, with the deciding changes applied."""
    kept = lines(order_lines, *LINE_COLUMNS, by="line_id").join(last, "line_id", "left_anti")
    return kept.select(*LINE_COLUMNS).unionByName(last.filter(~F.col("is_deleted")).select(*LINE_COLUMNS))


def touched_orders(order_lines: DataFrame, last: DataFrame) -> DataFrame:
    """Ids of orders that gain, lose or see altered a line; a line that moves touches both orders."""
    columns = LINE_COLUMNS[1:]
    before = lines(order_lines.join(last, "line_id", "left_semi"), *LINE_COLUMNS, by="line_id").select(
        "line_id", F.struct(*columns).alias("before"))
    after = last.select("line_id", F.when(~F.col("is_deleted"), F.struct(*columns)).alias("after"))
    both = after.join(before, "line_id", "left").filter(~F.col("before").eqNullSafe(F.col("after")))
    return (both.select(F.explode(F.array("before.order_id", "after.order_id")).alias("order_id"))
            .filter(F.col("order_id").isNotNull()).distinct())


def apply_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring order lines up to date from the log of changes and repair the totals of the orders touched.

    Writes the new order lines and the orders with their new totals; returns the touched orders.
    """
    order_lines, orders, line_changes = inputs(spark, data_dir, "order_lines", "purchase_orders", "line_changes")
    run = JobRun(spark, "apply_line_changes")
    last = run.write("last_changes", last_changes(line_changes))
    touched = run.write("touched", touched_orders(order_lines, last))
    new_lines = run.write("order_lines", lines_after(order_lines, last))
    totals = new_lines.join(touched, "order_id", "left_semi").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum(line_value()).cast("decimal(38,2)").alias("new_total"))
    affected = run.write("affected_orders", orders.join(touched, "order_id", "left_semi").join(totals, "order_id", "left")
                         .select("order_id", F.coalesce("line_count", F.lit(0)).alias("line_count"),
                                 F.col("total_amount").alias("old_total"), "new_total"))
    run.write("purchase_orders", orders_with_totals(orders, affected))
    return affected


APPLY_LINE_CHANGES_SQL = """
WITH old AS (SELECT DISTINCT * FROM order_lines),
c AS (SELECT DISTINCT * FROM line_changes
      QUALIFY ROW_NUMBER() OVER (PARTITION BY line_id ORDER BY changed_at DESC, change_id DESC) = 1),
fresh AS (SELECT line_id, order_id, product_id, unit_price, quantity FROM c WHERE NOT is_deleted
          UNION ALL SELECT * FROM old WHERE line_id NOT IN (SELECT line_id FROM c)),
t AS (SELECT DISTINCT order_id FROM ((FROM old EXCEPT FROM fresh) UNION ALL (FROM fresh EXCEPT FROM old)))
SELECT o.order_id, COUNT(f.line_id) AS line_count, o.total_amount AS old_total,
       CAST(SUM(f.unit_price * f.quantity) AS DECIMAL(38,2)) AS new_total
FROM purchase_orders o JOIN t USING (order_id) LEFT JOIN fresh f USING (order_id) GROUP BY o.order_id, o.total_amount
"""


# --- history of order lines ---------------------------------------------------------------------------

def line_versions(order_lines: DataFrame, line_changes: DataFrame) -> DataFrame:
    """Every state each order line was in, with the time it held.

    A line's states are its stored row, from the beginning, and the deciding change of every moment. States equal
    to the one before add nothing, and a deletion only ends the state before it.
    """
    columns = LINE_COLUMNS[1:]
    stored = lines(order_lines, *LINE_COLUMNS, by="line_id").select(
        "line_id", F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.struct(*columns).alias("state"))
    changed = (line_changes.withColumn("state", F.when(~F.col("is_deleted"), F.struct(*columns)))
               .groupBy("line_id", F.col("changed_at").alias("valid_from")).agg(F.max_by("state", "change_id").alias("state")))
    by_time = Window.partitionBy("line_id").orderBy(F.asc_nulls_first("valid_from"))
    turns = (stored.unionByName(changed).withColumn("before", F.lag("state").over(by_time))
             .filter(~F.col("state").eqNullSafe(F.col("before"))).withColumn("valid_to", F.lead("valid_from").over(by_time)))
    return turns.filter(F.col("state").isNotNull()).select(
        "line_id", F.row_number().over(by_time).cast("bigint").alias("version"), "valid_from", "valid_to", "state.*")


def order_line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep every version of every order line with the time it was valid, as the table ``order_line_history``.

    The lines as of a moment are the versions with ``valid_from`` null or not after it and ``valid_to`` null or after it.
    """
    history = line_versions(*inputs(spark, data_dir, "order_lines", "line_changes"))
    return publish_named(history, output_root(spark), "order_line_history")


ORDER_LINE_HISTORY_SQL = """
WITH e AS (
  SELECT DISTINCT line_id, CAST(NULL AS TIMESTAMP) AS valid_from, false AS gone, order_id, product_id, unit_price, quantity
  FROM order_lines
  UNION ALL
  SELECT line_id, changed_at, is_deleted, order_id, product_id, unit_price, quantity FROM line_changes
  QUALIFY ROW_NUMBER() OVER (PARTITION BY line_id, changed_at ORDER BY change_id DESC) = 1),
s AS (SELECT line_id, valid_from, CASE WHEN NOT gone THEN {'o': order_id, 'p': product_id, 'u': unit_price, 'q': quantity} END AS state FROM e),
t AS (SELECT * FROM s
      QUALIFY state IS DISTINCT FROM LAG(state) OVER (PARTITION BY line_id ORDER BY valid_from NULLS FIRST)),
v AS (SELECT *, LEAD(valid_from) OVER (PARTITION BY line_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM t)
SELECT line_id, ROW_NUMBER() OVER (PARTITION BY line_id ORDER BY valid_from NULLS FIRST) AS version, valid_from, valid_to,
       state.o AS order_id, state.p AS product_id, state.u AS unit_price, state.q AS quantity
FROM v WHERE state IS NOT NULL
"""


# --- buyers registered more than once -----------------------------------------------------------------

def repeated_buyers(buyers: DataFrame) -> DataFrame:
    """``buyer_id, kept_buyer_id`` of every buyer that repeats another one's names and phone.

    Trailing spaces do not count. The house buyer is kept where it takes part, else the smallest id.
    """
    key = ["_first", "_last", "_phone"]
    keyed = buyers.filter(~blank("phone")).select("buyer_id", F.rtrim("first_name").alias("_first"),
                                                  F.rtrim("last_name").alias("_last"), F.rtrim("phone").alias("_phone"))
    house = F.max(F.when(F.col("buyer_id") == HOUSE_BUYER_ID, F.col("buyer_id")))
    people = keyed.groupBy(*key).agg(F.coalesce(house, F.min("buyer_id")).alias("kept_buyer_id"),
                                     F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return keyed.join(people, key).filter(F.col("buyer_id") != F.col("kept_buyer_id")).select("buyer_id", "kept_buyer_id")


def merge_duplicate_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge buyers registered more than once and move their orders to the buyer kept.

    Writes buyers without the removed ones and all orders; returns the removed buyers.
    """
    buyers, orders = inputs(spark, data_dir, "buyers", "purchase_orders")
    run = JobRun(spark, "merge_duplicate_buyers")
    removed = run.write("removed", repeated_buyers(buyers))
    run.write("buyers", buyers.join(removed, "buyer_id", "left_anti").select(*BUYER_COLUMNS))
    moved = orders.join(removed, "buyer_id", "left").withColumn("buyer_id", F.coalesce("kept_buyer_id", "buyer_id"))
    run.write("purchase_orders", moved.select(*ORDER_COLUMNS))
    counts = orders.join(removed, "buyer_id", "left_semi").groupBy("buyer_id").agg(F.count(F.lit(1)).alias("orders_moved"))
    return removed.join(counts, "buyer_id", "left").select(
        "buyer_id", "kept_buyer_id", F.coalesce("orders_moved", F.lit(0)).alias("orders_moved"))


MERGE_DUPLICATE_BUYERS_SQL = """
WITH k AS (SELECT buyer_id, MIN(buyer_id) OVER same AS kept_buyer_id FROM buyers WHERE rtrim(phone, ' ') <> ''
           WINDOW same AS (PARTITION BY rtrim(first_name, ' '), rtrim(last_name, ' '), rtrim(phone, ' ')))
SELECT k.buyer_id, kept_buyer_id, COUNT(order_id) AS orders_moved
FROM k LEFT JOIN purchase_orders o ON o.buyer_id = k.buyer_id WHERE k.buyer_id <> kept_buyer_id GROUP BY ALL
"""


# --- prices in force ----------------------------------------------------------------------------------

def hour_of(time: str) -> Column:
    """Whole hours since 1970, without a time zone."""
    return F.unix_date(F.to_date(time)) * 24 + F.hour(time)


def prices_in_force(asked: DataFrame, price_changes: DataFrame) -> DataFrame:
    """``request_id`` with the last price set for ``product_id`` up to ``at``; NULL when none was set by then or ``at`` is NULL.

    Both sides are laid out per product and hour. Inside an hour a running last
    value finds the price; the price an hour starts with comes from a second
    running value over one row per hour. No window therefore holds more than one
    product's hour or one product's list of hours, however popular the product.
    """
    changes = price_changes.filter((F.col("new_price") > 0) & F.col("changed_at").isNotNull()).select(
        "product_id", F.col("changed_at").alias("at"), F.lit(0).alias("kind"), F.col("change_id").alias("id"), "new_price")
    events = changes.unionByName(asked.select(
        "product_id", "at", F.lit(1).alias("kind"), F.col("request_id").alias("id"),
        F.lit(None).cast("decimal(12,2)").alias("new_price"))).withColumn("hour", hour_of("at"))
    last = F.last("new_price", ignorenulls=True)
    hours = events.groupBy("product_id", "hour").agg(
        F.max(F.when(F.col("kind") == 0, F.struct("at", "id", "new_price")))["new_price"].alias("new_price"))
    earlier = Window.partitionBy("product_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("product_id", "hour").orderBy("at", "kind", "id")
    starts = hours.select("product_id", "hour", last.over(earlier).alias("start_price"))
    priced = events.withColumn("price", last.over(within)).filter(F.col("kind") == 1)
    return priced.join(starts, ["product_id", "hour"], "left").select(
        F.col("id").alias("request_id"), F.coalesce("price", "start_price").alias("price"))


def line_request_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every requested line's price beside the list price in force when it was requested."""
    requests, price_changes, goods = inputs(spark, data_dir, "line_requests", "price_changes", "goods")
    once = rows_once(requests, "request_id", ["product_id", "unit_price", "requested_at"])
    known = once.select("request_id", "product_id", F.col("requested_at").alias("at")).join(
        goods.select("product_id", F.col("unit_price").alias("first_price")), "product_id")
    listed = known.join(prices_in_force(known, price_changes), "request_id").select(
        "request_id", F.coalesce("price", "first_price").alias("list_price"))
    return once.join(listed, "request_id", "left").select(
        "request_id", "product_id", F.col("unit_price").alias("requested_price"), "list_price",
        (F.col("unit_price") - F.col("list_price")).cast("decimal(13,2)").alias("difference"))


LINE_REQUEST_PRICE_CHECK_SQL = """
SELECT r.request_id, r.product_id, r.unit_price AS requested_price, COALESCE(p.price, g.unit_price) AS list_price,
       CAST(r.unit_price - COALESCE(p.price, g.unit_price) AS DECIMAL(13,2)) AS difference
FROM (SELECT DISTINCT * FROM line_requests) r LEFT JOIN goods g ON g.product_id = r.product_id
LEFT JOIN (SELECT r.request_id, arg_max(c.new_price, (c.changed_at, c.change_id)) AS price
           FROM line_requests r JOIN price_changes c ON c.product_id = r.product_id AND c.changed_at <= r.requested_at
           WHERE c.new_price > 0 GROUP BY r.request_id) p ON p.request_id = r.request_id AND g.product_id IS NOT NULL
"""
