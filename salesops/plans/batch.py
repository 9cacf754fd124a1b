"""The nightly change batch: every pending request applied in one run, then totals repaired.

A step reads the tables written by the steps before it that change them
(written tables cut the lineage between steps), in this order:

1. new buyers, 2. new products, 3. provider phone changes, 4. capped line
inserts, 5. list-price changes on goods and lines, 6. order deletions (orders
of buyer 1 refused) with their lines, 7. line deletions (whole orders' lines),
8. buyer deletions (orders moved to buyer 1), 9. totals of every order whose
lines changed recomputed over its remaining lines (NULL when none qualifies).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesops.functions.numeric import line_value
from salesops.plans import changes as ch
from salesops.plans.common import inputs, lines
from salesops.sources.tables import part_count, spread

REPORT_SCHEMA = "step int, name string, requests bigint, accepted bigint, rejected bigint"


def _counts(decided: DataFrame, accepted_value: str = "accepted") -> tuple[int, int, int]:
    row = decided.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == accepted_value).alias("a")).collect()[0]
    return row["n"], row["a"], row["n"] - row["a"]


def repaired_totals(orders: DataFrame, order_lines: DataFrame, touched: DataFrame) -> DataFrame:
    """Orders with totals of the ``touched`` order ids recomputed over their current lines."""
    parts = part_count(order_lines)
    current = spread(order_lines, "order_id", parts).join(touched, "order_id", "left_semi")
    totals = (lines(current, "order_id", "unit_price", "quantity", parts=parts)
              .groupBy("order_id")
              .agg(F.sum(line_value()).alias("_new")))
    fresh = touched.join(totals, "order_id", "left").withColumn("_hit", F.lit(True))
    return orders.join(fresh, "order_id", "left").withColumn(
        "total_amount", F.when(F.col("_hit"), F.col("_new").cast("decimal(12,2)")).otherwise(F.col("total_amount"))) \
        .select(*ch.ORDER_COLUMNS)


def add_buyers(run: ch.JobRun, buyers: DataFrame, requests: DataFrame) -> tuple[DataFrame, tuple]:
    d = run.write("1_buyer_decisions", ch.decide_buyer_requests(buyers, requests))
    buyers = run.write("1_buyers", buyers.select(*ch.BUYER_COLUMNS).unionByName(
        d.filter(F.col("status") == "accepted").select(*ch.BUYER_COLUMNS)))
    return buyers, (1, "new buyers", *_counts(d))


def add_products(run: ch.JobRun, goods: DataFrame, providers: DataFrame, requests: DataFrame) -> tuple[DataFrame, tuple]:
    d = run.write("2_product_decisions", ch.decide_product_requests(goods, providers, requests))
    return run.write("2_goods", ch.goods_with_products(goods, d)), (2, "new products", *_counts(d))


def change_phones(run: ch.JobRun, providers: DataFrame, phone_changes: DataFrame) -> tuple[DataFrame, tuple]:
    d = run.write("3_phone_decisions", ch.decide_phone_changes(providers, phone_changes))
    return run.write("3_providers", ch.providers_after_phone_changes(providers, d)), (3, "phone changes", *_counts(d))


def add_lines(run: ch.JobRun, orders: DataFrame, order_lines: DataFrame, requests: DataFrame):
    """``(lines, ids of the orders that gained a line, report row)``."""
    d = run.write("4_line_decisions", ch.decide_line_requests(orders, order_lines, requests))
    accepted = d.filter(F.col("status") == "accepted")
    order_lines = run.write("4_order_lines", order_lines.select(*ch.LINE_COLUMNS).unionByName(
        accepted.select(*ch.LINE_COLUMNS)))
    return order_lines, accepted.select("order_id"), (4, "line inserts", *_counts(d))


def delete_lines(run: ch.JobRun, order_lines: DataFrame, requests: DataFrame):
    """``(lines, removed lines, report row)``."""
    removed, new_lines = ch.delete_whole_orders_of_lines(order_lines, requests)
    removed, new_lines = run.write("7_removed_lines", removed), run.write("7_order_lines", new_lines)
    asked = ch.requests_of_kind(requests, "line")
    n = asked.count()
    n_found = asked.join(order_lines.select("line_id"), "line_id", "left_semi").count()
    return new_lines, removed, (7, "line deletions", n, n_found, n - n_found)


def delete_buyers(run: ch.JobRun, buyers: DataFrame, orders: DataFrame, requests: DataFrame):
    """``(buyers, orders, report row)``."""
    asked = ch.requests_of_kind(requests, "buyer")
    n = asked.count()
    n_deleted = (asked.filter(F.col("buyer_id") != ch.HOUSE_BUYER_ID)
                 .join(buyers.select("buyer_id"), "buyer_id", "left_semi").count())
    moved, new_buyers, new_orders, refused = ch.delete_buyers(buyers, orders, requests)
    run.write("8_moved_orders", moved)
    run.write("8_refused", refused)
    return (run.write("8_buyers", new_buyers), run.write("8_purchase_orders", new_orders),
            (8, "buyer deletions", n, n_deleted, n - n_deleted))


def run_nightly(spark: SparkSession, data_dir: str, run: ch.JobRun | None = None) -> DataFrame:
    """Run all steps; the final tables land in ``<run root>/final/<table>``. Returns the step report.

    Steps that don't read each other's tables run side by side, so that one's last tasks don't leave the cluster idle.
    """
    providers, goods, buyers, orders, order_lines, phone_changes, line_requests, product_requests, buyer_requests, \
        price_changes, delete_requests = inputs(
            spark, data_dir, "providers", "goods", "buyers", "purchase_orders", "order_lines", "phone_changes",
            "line_requests", "product_requests", "buyer_requests", "price_changes", "delete_requests")
    run = run or ch.JobRun(spark, "nightly_change_batch")
    with ThreadPoolExecutor(8) as pool:
        lines_step = pool.submit(add_lines, run, orders, order_lines, line_requests)
        buyers_step = pool.submit(add_buyers, run, buyers, buyer_requests)
        phones_step = pool.submit(change_phones, run, providers, phone_changes)
        goods, row_2 = add_products(run, goods, providers, product_requests)

        prices, invalid = ch.valid_prices(goods, price_changes)
        prices = run.write("5_prices", prices)
        n_invalid = run.write("5_rejected_prices", invalid).count()
        n_prices = price_changes.count()
        goods = run.write("5_goods", ch.with_prices(goods.select(*ch.GOODS_COLUMNS), prices))
        order_lines, inserted, row_4 = lines_step.result()
        order_lines = run.write("5_order_lines", ch.with_prices(order_lines.select(*ch.LINE_COLUMNS), prices))
        affected_step = pool.submit(run.write, "5_repriced_orders", ch.recomputed_totals(orders, order_lines, prices))

        d = run.write("6_order_delete_decisions", ch.guard_order_deletes(orders, delete_requests))
        gone_orders = d.filter(F.col("status") == "deleted").select("order_id").distinct()
        new_orders, new_lines = ch.remove_orders(orders, order_lines, gone_orders)
        orders_step = pool.submit(run.write, "6_purchase_orders", new_orders)
        order_lines = run.write("6_order_lines", new_lines)
        row_6 = (6, "order deletions", *_counts(d, "deleted"))

        (buyers, row_1), (providers, row_3) = buyers_step.result(), phones_step.result()
        buyers_step = pool.submit(delete_buyers, run, buyers, orders_step.result(), delete_requests)
        order_lines, removed, row_7 = delete_lines(run, order_lines, delete_requests)
        buyers, orders, row_8 = buyers_step.result()

        final = [pool.submit(run.write, f"final/{name}", df) for name, df in (
            ("order_lines", order_lines), ("buyers", buyers), ("goods", goods), ("providers", providers))]
        touched = (inserted.unionByName(affected_step.result().select("order_id")).unionByName(removed.select("order_id"))
                   .distinct().join(orders.select("order_id"), "order_id", "left_semi"))
        touched = run.write("9_touched_orders", touched)
        orders = run.write("9_purchase_orders", repaired_totals(orders, order_lines, touched))
        run.write("final/purchase_orders", orders)
        n_touched = touched.count()
        for step in final:
            step.result()
    report = [row_1, row_2, row_3, row_4, (5, "price changes", n_prices, n_prices - n_invalid, n_invalid), row_6, row_7,
              row_8, (9, "total repair", n_touched, n_touched, 0)]
    return run.write("report", spark.createDataFrame(report, REPORT_SCHEMA).coalesce(1))


def nightly_change_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all pending requests in one run and report, per step, requests, accepted and rejected."""
    return run_nightly(spark, data_dir)
