"""Change jobs: validated inserts, phone changes, repricing, deletes and integrity checks.

Each job has a DataFrame-level function returning its decisions and the new
state of the tables it changes, and a ``(spark, data_dir)`` function that reads
the raw tables, writes every output to a fresh folder of this run and returns
the decisions read back from storage. Decisions are written first and the new
tables are derived from the written decisions, so both agree even when a task
is retried.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesops.functions.numeric import integer_divide, line_value
from salesops.functions.text import blank, country_key, has_letter
from salesops.model import HOUSE_BUYER_ID, LINE_LIMIT
from salesops.operators.changes import (assign_keys, change_counts, change_set, exists_in, first_failure,
                                        keys_present, latest_per_key, max_key, orphans, settled,
                                        status_of, update_where)
from salesops.plans.common import inputs, lines
from salesops.session import new_run_id, output_root
from salesops.sources.tables import part_count, rows_once, spread

GOODS_COLUMNS = ["product_id", "product_name", "provider_id", "unit_price", "package", "is_discontinued"]
BUYER_COLUMNS = ["buyer_id", "first_name", "last_name", "city", "country", "phone"]
LINE_COLUMNS = ["line_id", "order_id", "product_id", "unit_price", "quantity"]
ORDER_COLUMNS = ["order_id", "order_date", "order_number", "buyer_id", "total_amount"]
PROVIDER_COLUMNS = ["provider_id", "company_name", "contact_name", "city", "country", "phone", "fax"]


@dataclass
class JobRun:
    """The output folder of one run of a job: ``<output root>/<job>/<run id>/<table>``."""

    spark: SparkSession
    job: str
    run_id: str = field(default_factory=new_run_id)

    @property
    def root(self) -> str:
        return f"{output_root(self.spark)}/{self.job}/{self.run_id}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)


class ChangeRejected(RuntimeError):
    """Raised in ``on_violation="abort"`` mode when any requested change breaks a rule; nothing is written."""


def guard(decided: DataFrame, on_violation: str, refused: str = "rejected") -> None:
    """In abort mode, refuse the whole change when any decision has status ``refused``.

    ``quarantine`` (the default of every job) applies the valid changes and
    writes the refused ones with their reason, as calling the rule once per
    request would; ``abort`` mirrors a rolled-back transaction.
    """
    if on_violation not in ("quarantine", "abort"):
        raise ValueError(f"on_violation must be 'quarantine' or 'abort', not {on_violation!r}")
    if on_violation == "abort":
        bad = decided.filter(F.col("status") == refused).select("reason").limit(1).collect()
        if bad:
            raise ChangeRejected(f"change refused: {bad[0]['reason']}")


# --- new products --------------------------------------------------------------------------------

def decide_product_requests(goods: DataFrame, providers: DataFrame, requests: DataFrame) -> DataFrame:
    """Each request once, with its first failing reason and, when accepted, its new product id."""
    once = exists_in(rows_once(requests, "request_id"), "provider_id", providers, "provider_id", "_known")
    reason = first_failure([
        (~F.col("_known"), "unknown provider"),
        (F.col("package").isNotNull() & (F.rtrim("package") == ""), "empty package"),
    ])
    decided = settled(once.withColumn("reason", reason).drop("_known"))
    accepted = assign_keys(decided.filter(F.col("reason").isNull()),
                           [F.col("requested_at").asc(), F.col("request_id").asc()], max_key(goods, "product_id"),
                           "product_id_new")
    rejected = decided.filter(F.col("reason").isNotNull()).withColumn("product_id_new", F.lit(None).cast("bigint"))
    return accepted.unionByName(rejected).withColumn("status", status_of())


def goods_with_products(goods: DataFrame, decided: DataFrame) -> DataFrame:
    added = decided.filter(F.col("status") == "accepted").select(
        F.col("product_id_new").alias("product_id"), "product_name", "provider_id", "unit_price", "package",
        F.coalesce("is_discontinued", F.lit(False)).alias("is_discontinued"))
    return goods.select(*GOODS_COLUMNS).unionByName(added)


def apply_product_requests(spark: SparkSession, data_dir: str, on_violation: str = "quarantine") -> DataFrame:
    """Add requested products whose provider exists and whose package is not blank; quarantine the rest."""
    goods, providers, requests = inputs(spark, data_dir, "goods", "providers", "product_requests")
    run = JobRun(spark, "apply_product_requests")
    decided = decide_product_requests(goods, providers, requests)
    guard(decided, on_violation, "rejected")
    decided = run.write("decisions", decided)
    run.write("goods", goods_with_products(goods, decided))
    run.write("rejected", decided.filter(F.col("status") == "rejected"))
    return decided.select("request_id", "status", "reason", F.col("product_id_new").alias("product_id"))


APPLY_PRODUCT_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM product_requests),
d AS (SELECT r.*, CASE WHEN r.provider_id IS NULL OR NOT EXISTS (SELECT 1 FROM providers p WHERE p.provider_id = r.provider_id)
                       THEN 'unknown provider'
                       WHEN r.package IS NOT NULL AND rtrim(r.package, ' ') = '' THEN 'empty package' END AS reason FROM r)
SELECT request_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason,
       CAST(CASE WHEN reason IS NULL THEN (SELECT COALESCE(MAX(product_id), 0) FROM goods)
            + ROW_NUMBER() OVER (PARTITION BY reason IS NULL ORDER BY requested_at, request_id) END AS BIGINT) AS product_id
FROM d
"""


# --- new buyers --------------------------------------------------------------------------------------

KEY = ["_k_first", "_k_last", "_k_phone"]


def _keyed(df: DataFrame) -> DataFrame:
    return df.withColumns({"_k_first": F.rtrim("first_name"), "_k_last": F.rtrim("last_name"),
                           "_k_phone": F.rtrim("phone")})


def decide_buyer_requests(buyers: DataFrame, requests: DataFrame) -> DataFrame:
    """Missing fields, then duplicates of existing buyers, then duplicates of earlier accepted requests.

    Within a batch the first complete request of a natural key (by time, then id)
    is accepted and later ones are duplicates; the first is found with one
    aggregation per key rather than a window, so a heavily repeated key combines
    map-side.
    """
    once = _keyed(rows_once(requests, "request_id"))
    existing = (_keyed(buyers).select(*KEY).join(once.select(*KEY), KEY, "left_semi").distinct()
                .withColumn("_existing", F.lit(True)))
    missing = blank("first_name") | blank("last_name") | blank("city") | blank("country") | blank("phone")
    checked = once.join(existing, KEY, "left").withColumn(
        "reason", first_failure([(missing, "missing field"), (F.col("_existing").isNotNull(), "duplicate")]))
    firsts = (checked.filter(F.col("reason").isNull()).groupBy(*KEY)
              .agg(F.min(F.struct("requested_at", "request_id")).getField("request_id").alias("_first")))
    decided = checked.join(firsts, KEY, "left").withColumn(
        "reason", F.when(F.col("reason").isNull() & (F.col("request_id") != F.col("_first")), F.lit("duplicate"))
        .otherwise(F.col("reason")))
    decided = settled(decided.drop("_existing", "_first", *KEY))
    accepted = assign_keys(decided.filter(F.col("reason").isNull()),
                           [F.col("requested_at").asc(), F.col("request_id").asc()], max_key(buyers, "buyer_id"),
                           "buyer_id")
    rejected = decided.filter(F.col("reason").isNotNull()).withColumn("buyer_id", F.lit(None).cast("bigint"))
    return accepted.unionByName(rejected).withColumn("status", status_of())


def apply_buyer_requests(spark: SparkSession, data_dir: str, on_violation: str = "quarantine") -> DataFrame:
    """Add requested buyers with all five fields filled and a new natural key; quarantine the rest."""
    buyers, requests = inputs(spark, data_dir, "buyers", "buyer_requests")
    run = JobRun(spark, "apply_buyer_requests")
    decided = decide_buyer_requests(buyers, requests)
    guard(decided, on_violation, "rejected")
    decided = run.write("decisions", decided)
    run.write("buyers", buyers.select(*BUYER_COLUMNS).unionByName(
        decided.filter(F.col("status") == "accepted").select(*BUYER_COLUMNS)))
    run.write("rejected", decided.filter(F.col("status") == "rejected"))
    return decided.select("request_id", "status", "reason", "buyer_id")


_BLANK = "({0} IS NULL OR rtrim({0}, ' ') = '')"

APPLY_BUYER_REQUESTS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM buyer_requests),
c AS (SELECT r.*, rtrim(first_name, ' ') AS kf, rtrim(last_name, ' ') AS kl, rtrim(phone, ' ') AS kp,
             CASE WHEN {_BLANK.format('first_name')} OR {_BLANK.format('last_name')} OR {_BLANK.format('city')}
                       OR {_BLANK.format('country')} OR {_BLANK.format('phone')} THEN 'missing field'
                  WHEN EXISTS (SELECT 1 FROM buyers b WHERE rtrim(b.first_name, ' ') = rtrim(r.first_name, ' ')
                               AND rtrim(b.last_name, ' ') = rtrim(r.last_name, ' ')
                               AND rtrim(b.phone, ' ') = rtrim(r.phone, ' ')) THEN 'duplicate' END AS r1
      FROM r),
d AS (SELECT c.*, CASE WHEN r1 IS NOT NULL THEN r1
                       WHEN ROW_NUMBER() OVER (PARTITION BY kf, kl, kp, r1 IS NULL ORDER BY requested_at, request_id) > 1
                       THEN 'duplicate' END AS reason FROM c)
SELECT request_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason,
       CAST(CASE WHEN reason IS NULL THEN (SELECT COALESCE(MAX(buyer_id), 0) FROM buyers)
            + ROW_NUMBER() OVER (PARTITION BY reason IS NULL ORDER BY requested_at, request_id) END AS BIGINT) AS buyer_id
FROM d
"""


# --- capped line inserts --------------------------------------------------------------------------------

def decide_line_requests(orders: DataFrame, order_lines: DataFrame, requests: DataFrame,
                         limit: int = LINE_LIMIT) -> DataFrame:
    """Unknown orders are refused; an order whose product lines would exceed ``limit`` refuses all its requests.

    Only requested orders are checked: their existing lines are selected by a
    semi join on the requested order ids before they are de-duplicated and counted.
    """
    once = exists_in(rows_once(requests, "request_id"), "order_id", orders, "order_id", "_known")
    known = once.filter(F.col("_known"))
    requested = known.groupBy("order_id").agg(F.count("product_id").alias("_req"))
    asked_lines = order_lines.join(requested.select("order_id"), "order_id", "left_semi")
    existing = (lines(asked_lines, "order_id", "product_id")
                .groupBy("order_id").agg(F.count("product_id").alias("_have")))
    counted = once.join(requested, "order_id", "left").join(existing, "order_id", "left")
    over = (F.col("_req") + F.coalesce(F.col("_have"), F.lit(0))) > limit
    reason = first_failure([(~F.col("_known"), "unknown order"), (over, "line limit")])
    decided = settled(counted.withColumn("reason", reason).drop("_known", "_req", "_have"))
    accepted = assign_keys(decided.filter(F.col("reason").isNull()),
                           [F.col("requested_at").asc(), F.col("request_id").asc()], max_key(order_lines, "line_id"),
                           "line_id")
    rejected = decided.filter(F.col("reason").isNotNull()).withColumn("line_id", F.lit(None).cast("bigint"))
    return accepted.unionByName(rejected).withColumn("status", status_of())


def apply_line_requests_capped(spark: SparkSession, data_dir: str, on_violation: str = "quarantine") -> DataFrame:
    """Insert requested lines as one batch, refusing every request of an order that would exceed five products."""
    orders, order_lines, requests = inputs(spark, data_dir, "purchase_orders", "order_lines", "line_requests")
    run = JobRun(spark, "apply_line_requests_capped")
    decided = decide_line_requests(orders, order_lines, requests)
    guard(decided, on_violation, "rejected")
    decided = run.write("decisions", decided)
    run.write("order_lines", order_lines.select(*LINE_COLUMNS).unionByName(
        decided.filter(F.col("status") == "accepted").select(*LINE_COLUMNS)))
    run.write("rejected", decided.filter(F.col("status") == "rejected"))
    return decided.select("request_id", "order_id", "status", "reason", "line_id")


APPLY_LINE_REQUESTS_CAPPED_SQL = """
WITH r AS (SELECT DISTINCT * FROM line_requests),
l AS (SELECT DISTINCT * FROM order_lines),
k AS (SELECT r.*, EXISTS (SELECT 1 FROM purchase_orders o WHERE o.order_id = r.order_id) AS known FROM r),
n AS (SELECT order_id, COUNT(product_id) AS req FROM k WHERE known GROUP BY order_id),
e AS (SELECT order_id, COUNT(product_id) AS have FROM l GROUP BY order_id),
d AS (SELECT k.*, CASE WHEN NOT k.known THEN 'unknown order' WHEN n.req + COALESCE(e.have, 0) > 5 THEN 'line limit' END AS reason
      FROM k LEFT JOIN n ON n.order_id = k.order_id LEFT JOIN e ON e.order_id = k.order_id)
SELECT request_id, order_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason,
       CAST(CASE WHEN reason IS NULL THEN (SELECT COALESCE(MAX(line_id), 0) FROM order_lines)
            + ROW_NUMBER() OVER (PARTITION BY reason IS NULL ORDER BY requested_at, request_id) END AS BIGINT) AS line_id
FROM d
"""


# --- phone changes -----------------------------------------------------------------------------------

def phone_rules():
    """Checks of a phone change, in order: unknown provider, NULL phone, letters in the phone."""
    return [(~F.col("_known"), "unknown provider"), (F.col("new_phone").isNull(), "null phone"),
            (has_letter("new_phone"), "letters in phone")]


def decide_phone_changes(providers: DataFrame, changes: DataFrame) -> DataFrame:
    once = exists_in(rows_once(changes, "change_id"), "provider_id", providers, "provider_id", "_known")
    return once.withColumn("reason", first_failure(phone_rules())).drop("_known").withColumn("status", status_of())


def providers_after_phone_changes(providers: DataFrame, decided: DataFrame) -> DataFrame:
    """Each provider takes the phone of its latest accepted change (time, then largest change id)."""
    winners = latest_per_key(decided.filter(F.col("status") == "accepted"), "provider_id",
                             ["changed_at", "change_id"], ["new_phone"]).select(
        "provider_id", F.col("new_phone").alias("_new_phone"), F.lit(True).alias("_changed"))
    joined = providers.join(winners, "provider_id", "left")
    return joined.withColumn("phone", F.when(F.col("_changed"), F.col("_new_phone")).otherwise(F.col("phone"))) \
        .select(*PROVIDER_COLUMNS)


def apply_phone_changes(spark: SparkSession, data_dir: str, on_violation: str = "quarantine") -> DataFrame:
    """Apply provider phone changes, refusing NULL phones or phones with letters; the latest accepted wins."""
    providers, changes = inputs(spark, data_dir, "providers", "phone_changes")
    run = JobRun(spark, "apply_phone_changes")
    decided = decide_phone_changes(providers, changes)
    guard(decided, on_violation, "rejected")
    decided = run.write("decisions", decided)
    run.write("providers", providers_after_phone_changes(providers, decided))
    run.write("rejected", decided.filter(F.col("status") == "rejected"))
    return decided.select("change_id", "provider_id", "status", "reason")


_PHONE_DECISIONS = """
WITH c AS (SELECT DISTINCT * FROM phone_changes),
d AS (SELECT c.*, CASE WHEN c.provider_id IS NULL OR NOT EXISTS (SELECT 1 FROM providers p WHERE p.provider_id = c.provider_id)
                       THEN 'unknown provider' WHEN c.new_phone IS NULL THEN 'null phone'
                       WHEN regexp_matches(c.new_phone, '[A-Za-z]') THEN 'letters in phone' END AS reason FROM c)
"""

APPLY_PHONE_CHANGES_SQL = _PHONE_DECISIONS + """
SELECT change_id, provider_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason FROM d
"""


def provider_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers whose phone changes once accepted phone changes are applied: from what to what."""
    providers, changes = inputs(spark, data_dir, "providers", "phone_changes")
    run = JobRun(spark, "provider_change_set")
    decided = run.write("decisions", decide_phone_changes(providers, changes))
    after = providers_after_phone_changes(providers, decided)
    diff = run.write("changes", change_set(providers, after, "provider_id", ["phone"]))
    run.write("counts", change_counts(diff))
    return diff.select("provider_id", "change", F.col("old_phone"), F.col("new_phone"))


PROVIDER_CHANGE_SET_SQL = _PHONE_DECISIONS + """,
w AS (SELECT provider_id, arg_max(new_phone, (changed_at, change_id)) AS new_phone FROM d WHERE reason IS NULL GROUP BY provider_id)
SELECT p.provider_id, 'updated' AS change, p.phone AS old_phone, w.new_phone
FROM providers p JOIN w ON w.provider_id = p.provider_id WHERE p.phone IS DISTINCT FROM w.new_phone
"""


# --- repricing ----------------------------------------------------------------------------------------

def valid_prices(goods: DataFrame, price_changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per product the latest valid new price, and the invalid changes with their reason.

    A change is valid when its product exists and its price is positive; the
    latest by time, then largest change id, wins (one max over a struct).
    """
    checked = exists_in(price_changes, "product_id", goods, "product_id", "_known")
    checked = checked.withColumn("reason", first_failure([
        (~F.col("_known"), "unknown product"), (F.col("new_price").isNull(), "missing price"),
        (F.col("new_price") <= 0, "non-positive price")])).drop("_known")
    prices = latest_per_key(checked.filter(F.col("reason").isNull()), "product_id", ["changed_at", "change_id"],
                            ["new_price"]).select("product_id", "new_price")
    return prices, checked.filter(F.col("reason").isNotNull())


def with_prices(df: DataFrame, prices: DataFrame) -> DataFrame:
    """``unit_price`` replaced by the new price for repriced products (the price table is one row per product)."""
    joined = df.join(prices.select("product_id", F.col("new_price").alias("_price")), "product_id", "left")
    return joined.withColumn("unit_price", F.coalesce("_price", "unit_price")).drop("_price").select(*df.columns)


def recomputed_totals(orders: DataFrame, new_lines: DataFrame, prices: DataFrame) -> DataFrame:
    """``order_id, old_total, new_total`` for existing orders having a line of a repriced product.

    New totals run over all the affected orders' lines (each line id once) after
    repricing. Lines are marked when their product was repriced and then grouped
    once, which gives both an order's total and whether it is affected.
    """
    marked = new_lines.join(prices.select("product_id", F.lit(True).alias("_repriced")), "product_id", "left")
    totals = (lines(marked, "order_id", "unit_price", "quantity", "_repriced")
              .groupBy("order_id").agg(F.sum(line_value()).alias("_total"), F.max("_repriced").alias("_affected"))
              .filter(F.col("_affected")).select("order_id", F.col("_total").cast("decimal(22,2)").alias("new_total")))
    return orders.select("order_id", F.col("total_amount").alias("old_total")).join(totals, "order_id")


def reprice(goods: DataFrame, order_lines: DataFrame, orders: DataFrame, price_changes: DataFrame):
    """New list prices on goods and every line of the product, and recomputed totals of affected orders only.

    Returns ``(affected, goods, lines, invalid)`` as lazy plans.
    """
    prices, invalid = valid_prices(goods, price_changes)
    new_lines = with_prices(order_lines.select(*LINE_COLUMNS), prices)
    return (recomputed_totals(orders, new_lines, prices), with_prices(goods.select(*GOODS_COLUMNS), prices),
            new_lines, invalid)


def orders_with_totals(orders: DataFrame, affected: DataFrame) -> DataFrame:
    """Orders with the recomputed totals of affected orders; others keep their stored total."""
    fresh = affected.select("order_id", F.col("new_total").alias("_new"), F.lit(True).alias("_hit"))
    return orders.join(fresh, "order_id", "left").withColumn(
        "total_amount", F.when(F.col("_hit"), F.col("_new").cast("decimal(12,2)")).otherwise(F.col("total_amount"))) \
        .select(*ORDER_COLUMNS)


def reprice_and_recompute(spark: SparkSession, data_dir: str, on_violation: str = "quarantine") -> DataFrame:
    """Set new list prices, put them on every line of those products, and recompute affected order totals.

    The small price table is written first; the repriced lines are written once
    and the totals are computed from the written lines, so the line join runs once.
    """
    goods, order_lines, orders, changes = inputs(spark, data_dir, "goods", "order_lines", "purchase_orders",
                                                  "price_changes")
    run = JobRun(spark, "reprice_and_recompute")
    prices, invalid = valid_prices(goods, changes)
    guard(invalid.withColumn("status", F.lit("rejected")), on_violation)
    prices = run.write("prices", prices)
    run.write("rejected", invalid)
    run.write("goods", with_prices(goods.select(*GOODS_COLUMNS), prices))
    new_lines = run.write("order_lines", with_prices(order_lines.select(*LINE_COLUMNS), prices))
    affected = run.write("affected_orders", recomputed_totals(orders, new_lines, prices))
    run.write("purchase_orders", orders_with_totals(orders, affected))
    return affected


REPRICE_AND_RECOMPUTE_SQL = """
WITH v AS (SELECT * FROM price_changes c WHERE EXISTS (SELECT 1 FROM goods g WHERE g.product_id = c.product_id)
           AND c.new_price > 0),
w AS (SELECT product_id, arg_max(new_price, (changed_at, change_id)) AS price FROM v GROUP BY product_id),
nl AS (SELECT l.line_id, l.order_id, COALESCE(w.price, l.unit_price) AS unit_price, l.quantity, w.product_id IS NOT NULL AS hit
       FROM order_lines l LEFT JOIN w ON w.product_id = l.product_id),
a AS (SELECT DISTINCT order_id FROM nl WHERE hit),
t AS (SELECT order_id, SUM(unit_price * quantity) AS s FROM (SELECT DISTINCT * FROM nl WHERE order_id IN (SELECT order_id FROM a))
      GROUP BY order_id)
SELECT o.order_id, o.total_amount AS old_total, CAST(t.s AS DECIMAL(22,2)) AS new_total
FROM purchase_orders o JOIN t ON t.order_id = o.order_id
"""


# --- deletions --------------------------------------------------------------------------------------

def requests_of_kind(requests: DataFrame, kind: str) -> DataFrame:
    """Well-formed deletion requests of one kind: exactly that one of buyer, order and line id set."""
    ids = {"buyer": "buyer_id", "order": "order_id", "line": "line_id"}
    cond = F.lit(True)
    for k, c in ids.items():
        cond = cond & (F.col(c).isNotNull() if k == kind else F.col(c).isNull())
    return rows_once(requests, "request_id").filter(cond)


def delete_buyers(buyers: DataFrame, orders: DataFrame, requests: DataFrame, fallback: int = HOUSE_BUYER_ID):
    """Remove requested buyers and move their orders to the fallback buyer; deleting the fallback is refused.

    Returns ``(moved, buyers, orders, refused)``.
    """
    asked = requests_of_kind(requests, "buyer")
    refused = asked.filter(F.col("buyer_id") == fallback).withColumn("reason", F.lit("fallback buyer"))
    targets = keys_present(buyers, "buyer_id", asked.filter(F.col("buyer_id") != fallback), "buyer_id")
    flagged = orders.join(targets.withColumn("_gone", F.lit(True)), "buyer_id", "left")
    moved = flagged.filter(F.col("_gone")).select("order_id", F.col("buyer_id").alias("old_buyer_id"),
                                                   F.lit(fallback).cast("bigint").alias("new_buyer_id"))
    new_orders = flagged.withColumn("buyer_id", F.when(F.col("_gone"), F.lit(fallback).cast("bigint"))
                                    .otherwise(F.col("buyer_id"))).select(*ORDER_COLUMNS)
    return moved, buyers.join(targets, "buyer_id", "left_anti"), new_orders, refused


def delete_buyers_reassign(spark: SparkSession, data_dir: str, on_violation: str = "quarantine") -> DataFrame:
    """Delete requested buyers and move their orders to buyer 1; refuse to delete buyer 1."""
    buyers, orders, requests = inputs(spark, data_dir, "buyers", "purchase_orders", "delete_requests")
    run = JobRun(spark, "delete_buyers_reassign")
    moved, new_buyers, new_orders, refused = delete_buyers(buyers, orders, requests)
    guard(refused.withColumn("status", F.lit("rejected")), on_violation)
    moved = run.write("moved_orders", moved)
    run.write("buyers", new_buyers)
    run.write("purchase_orders", new_orders)
    run.write("refused", refused)
    return moved


DELETE_BUYERS_REASSIGN_SQL = """
WITH t AS (SELECT DISTINCT buyer_id FROM delete_requests WHERE buyer_id IS NOT NULL AND order_id IS NULL AND line_id IS NULL
           AND buyer_id <> 1 AND buyer_id IN (SELECT buyer_id FROM buyers))
SELECT o.order_id, o.buyer_id AS old_buyer_id, CAST(1 AS BIGINT) AS new_buyer_id
FROM purchase_orders o JOIN t ON t.buyer_id = o.buyer_id
"""


def remove_orders(orders: DataFrame, order_lines: DataFrame, targets: DataFrame):
    """Orders minus the target ids, and lines minus every line (all copies) of those orders."""
    return orders.join(targets, "order_id", "left_anti"), order_lines.join(targets, "order_id", "left_anti")


def delete_orders(orders: DataFrame, order_lines: DataFrame, requests: DataFrame):
    """Cascade: ``(removed, orders, lines)`` with ``removed`` = order_id, lines_removed (distinct line ids)."""
    targets = keys_present(orders, "order_id", requests_of_kind(requests, "order"), "order_id")
    counts = (order_lines.join(targets, "order_id", "left_semi").groupBy("order_id")
              .agg(F.count_distinct("line_id").alias("lines_removed")))
    removed = targets.join(counts, "order_id", "left").select(
        "order_id", F.coalesce("lines_removed", F.lit(0)).cast("bigint").alias("lines_removed"))
    new_orders, new_lines = remove_orders(orders, order_lines, targets)
    return removed, new_orders, new_lines


def delete_orders_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete requested orders together with all their lines."""
    orders, order_lines, requests = inputs(spark, data_dir, "purchase_orders", "order_lines", "delete_requests")
    run = JobRun(spark, "delete_orders_cascade")
    removed, new_orders, new_lines = delete_orders(orders, order_lines, requests)
    removed = run.write("deleted_orders", removed)
    run.write("purchase_orders", new_orders)
    run.write("order_lines", new_lines)
    return removed


DELETE_ORDERS_CASCADE_SQL = """
WITH t AS (SELECT DISTINCT order_id FROM delete_requests WHERE order_id IS NOT NULL AND buyer_id IS NULL AND line_id IS NULL
           AND order_id IN (SELECT order_id FROM purchase_orders))
SELECT t.order_id, CAST(COUNT(DISTINCT l.line_id) AS BIGINT) AS lines_removed
FROM t LEFT JOIN order_lines l ON l.order_id = t.order_id GROUP BY t.order_id
"""


def guard_order_deletes(orders: DataFrame, requests: DataFrame, protected: int = HOUSE_BUYER_ID) -> DataFrame:
    """Per order-deletion request: 'ignored' (no such order), 'refused' (protected buyer) or 'deleted'."""
    asked = requests_of_kind(requests, "order").select("request_id", "order_id")
    owners = orders.join(asked.select("order_id"), "order_id", "left_semi").select(
        "order_id", F.col("buyer_id").alias("_owner"), F.lit(True).alias("_exists"))
    joined = asked.join(owners, "order_id", "left")
    is_protected = F.coalesce(F.col("_owner") == protected, F.lit(False))
    status = (F.when(F.col("_exists").isNull(), F.lit("ignored")).when(is_protected, F.lit("refused"))
               .otherwise(F.lit("deleted")))
    reason = F.when(F.col("_exists").isNotNull() & is_protected, F.lit("protected buyer"))
    return joined.select("request_id", "order_id", status.alias("status"), reason.alias("reason"))


def delete_orders_guarded(spark: SparkSession, data_dir: str, on_violation: str = "quarantine") -> DataFrame:
    """Delete requested orders and their lines, refusing orders of buyer 1."""
    orders, order_lines, requests = inputs(spark, data_dir, "purchase_orders", "order_lines", "delete_requests")
    run = JobRun(spark, "delete_orders_guarded")
    decided = guard_order_deletes(orders, requests)
    guard(decided, on_violation, "refused")
    decided = run.write("decisions", decided)
    targets = decided.filter(F.col("status") == "deleted").select("order_id").distinct()
    new_orders, new_lines = remove_orders(orders, order_lines, targets)
    run.write("purchase_orders", new_orders)
    run.write("order_lines", new_lines)
    run.write("refused", decided.filter(F.col("status") == "refused"))
    return decided


DELETE_ORDERS_GUARDED_SQL = """
WITH r AS (SELECT DISTINCT * FROM delete_requests WHERE order_id IS NOT NULL AND buyer_id IS NULL AND line_id IS NULL)
SELECT r.request_id, r.order_id,
       CASE WHEN o.order_id IS NULL THEN 'ignored' WHEN o.buyer_id = 1 THEN 'refused' ELSE 'deleted' END AS status,
       CASE WHEN o.order_id IS NOT NULL AND o.buyer_id = 1 THEN 'protected buyer' END AS reason
FROM r LEFT JOIN purchase_orders o ON o.order_id = r.order_id
"""


def delete_whole_orders_of_lines(order_lines: DataFrame, requests: DataFrame):
    """Deleting a line removes every line of its order: ``(removed, lines)``."""
    targets = requests_of_kind(requests, "line").select("line_id").distinct()
    doomed = order_lines.join(targets, "line_id", "left_semi").select("order_id").distinct()
    removed = order_lines.join(doomed, "order_id", "left_semi").select("line_id", "order_id").distinct()
    return removed, order_lines.join(doomed, "order_id", "left_anti")


def delete_lines_whole_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deleting a requested line removes every line of the same order; orders stay."""
    order_lines, requests = inputs(spark, data_dir, "order_lines", "delete_requests")
    run = JobRun(spark, "delete_lines_whole_order")
    removed, new_lines = delete_whole_orders_of_lines(order_lines, requests)
    removed = run.write("removed_lines", removed)
    run.write("order_lines", new_lines)
    return removed


DELETE_LINES_WHOLE_ORDER_SQL = """
WITH t AS (SELECT DISTINCT l.order_id FROM delete_requests r JOIN order_lines l ON l.line_id = r.line_id
           WHERE r.line_id IS NOT NULL AND r.buyer_id IS NULL AND r.order_id IS NULL)
SELECT DISTINCT l.line_id, l.order_id FROM order_lines l JOIN t ON t.order_id = l.order_id
"""


# --- scaling quantities ------------------------------------------------------------------------------

def scale_quantities(buyers: DataFrame, orders: DataFrame, order_lines: DataFrame, country: str, factor: int):
    """Divide the quantities of lines of one country's buyers by ``factor``, truncating toward zero.

    Returns ``(changed, lines)``. A zero factor is refused before any plan is
    built, so nothing can be written.
    """
    if factor == 0:
        raise ValueError("factor must not be 0: integer division by zero")
    matched_orders = orders.select("order_id", "buyer_id").join(
        buyers.filter(country_key("country") == country.strip().lower()).select("buyer_id"), "buyer_id",
        "left_semi").select("order_id")
    parts = part_count(order_lines)
    marked = spread(order_lines, "order_id", parts).join(matched_orders.withColumn("_hit", F.lit(True)), "order_id", "left")
    new_q = integer_divide("quantity", factor).cast("int")
    new_lines = update_where(marked, F.col("_hit"), {"quantity": new_q}).select(*LINE_COLUMNS)
    changed = lines(marked.filter(F.col("_hit")), "order_id", "quantity", parts=parts).select(
        "line_id", "order_id", F.col("quantity").alias("old_quantity"), new_q.alias("new_quantity"))
    return changed, new_lines


def scale_quantities_by_country(spark: SparkSession, data_dir: str, country: str = "USA", factor: int = 2) -> DataFrame:
    """Divide line quantities of one country's buyers by an integer factor, reporting lines and orders changed."""
    buyers, orders, order_lines = inputs(spark, data_dir, "buyers", "purchase_orders", "order_lines")
    changed, new_lines = scale_quantities(buyers, orders, order_lines, country, factor)
    run = JobRun(spark, "scale_quantities_by_country")
    changed = run.write("changed_lines", changed)
    run.write("order_lines", new_lines)
    run.write("counts", changed.agg(F.count(F.lit(1)).alias("lines_matched"),
                                    F.count_distinct("order_id").alias("orders_matched")))
    return changed


SCALE_QUANTITIES_BY_COUNTRY_SQL = """
WITH m AS (SELECT o.order_id FROM purchase_orders o JOIN buyers b ON b.buyer_id = o.buyer_id
           WHERE lower(trim(b.country)) = 'usa')
SELECT DISTINCT l.line_id, l.order_id, l.quantity AS old_quantity, CAST(trunc(l.quantity / 2) AS INTEGER) AS new_quantity
FROM order_lines l WHERE l.order_id IN (SELECT order_id FROM m)
"""


# --- integrity -----------------------------------------------------------------------------------------

def key_violations(providers: DataFrame, goods: DataFrame, buyers: DataFrame, orders: DataFrame,
                   order_lines: DataFrame) -> DataFrame:
    """Rows whose non-NULL reference names no parent, for the four foreign keys of the model."""
    once = lines(order_lines, "order_id", "product_id")
    parts = [
        ("purchase_orders.buyer_id", orphans(orders, "buyer_id", buyers, "buyer_id"), "order_id", "buyer_id"),
        ("order_lines.order_id", orphans(once, "order_id", orders, "order_id"), "line_id", "order_id"),
        ("order_lines.product_id", orphans(once, "product_id", goods, "product_id"), "line_id", "product_id"),
        ("goods.provider_id", orphans(goods, "provider_id", providers, "provider_id"), "product_id", "provider_id"),
    ]
    out = None
    for relation, rows, child, ref in parts:
        part = rows.select(F.lit(relation).alias("relation"), F.col(child).alias("child_id"),
                           F.col(ref).alias("missing_id"))
        out = part if out is None else out.unionByName(part)
    return out


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row whose reference to a parent table names no existing parent."""
    return key_violations(*inputs(spark, data_dir, "providers", "goods", "buyers", "purchase_orders", "order_lines"))


FOREIGN_KEY_VIOLATIONS_SQL = """
SELECT 'purchase_orders.buyer_id' AS relation, order_id AS child_id, buyer_id AS missing_id FROM purchase_orders o
WHERE buyer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM buyers b WHERE b.buyer_id = o.buyer_id)
UNION ALL
SELECT 'order_lines.order_id', line_id, order_id FROM (SELECT DISTINCT * FROM order_lines) l
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.order_id = l.order_id)
UNION ALL
SELECT 'order_lines.product_id', line_id, product_id FROM (SELECT DISTINCT * FROM order_lines) l
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM goods g WHERE g.product_id = l.product_id)
UNION ALL
SELECT 'goods.provider_id', product_id, provider_id FROM goods g
WHERE provider_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM providers p WHERE p.provider_id = g.provider_id)
"""


def triage(requests: DataFrame, buyers: DataFrame, orders: DataFrame, order_lines: DataFrame,
           protected: int = HOUSE_BUYER_ID) -> DataFrame:
    """Kind, target and readiness of each deletion request, from left joins to the distinct target keys."""
    once = rows_once(requests, "request_id")
    n_set = sum(F.col(c).isNotNull().cast("int") for c in ("buyer_id", "order_id", "line_id"))
    kind = (F.when(n_set != 1, F.lit("malformed")).when(F.col("buyer_id").isNotNull(), F.lit("buyer"))
             .when(F.col("order_id").isNotNull(), F.lit("order")).otherwise(F.lit("line")))
    typed = once.withColumn("kind", kind).withColumn(
        "target_id", F.when(n_set == 1, F.coalesce("buyer_id", "order_id", "line_id")))
    typed = exists_in(typed, "buyer_id", buyers, "buyer_id", "_buyer_exists")
    owners = orders.join(typed.select("order_id").filter(F.col("order_id").isNotNull()), "order_id", "left_semi") \
        .select("order_id", F.col("buyer_id").alias("_owner"), F.lit(True).alias("_order_exists"))
    typed = typed.join(owners, "order_id", "left")
    typed = exists_in(typed, "line_id", order_lines, "line_id", "_line_exists")
    k = F.col("kind")
    status = (F.when(k == "malformed", F.lit("malformed"))
               .when(((k == "buyer") & (F.col("buyer_id") == protected))
                     | ((k == "order") & F.coalesce(F.col("_owner") == protected, F.lit(False))), F.lit("protected"))
               .when(((k == "buyer") & ~F.col("_buyer_exists")) | ((k == "order") & F.col("_order_exists").isNull())
                     | ((k == "line") & ~F.col("_line_exists")), F.lit("unknown"))
               .otherwise(F.lit("ready")))
    return typed.select("request_id", "kind", "target_id", status.alias("status"))


def delete_requests_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each deletion request by target kind and whether the target exists."""
    requests, buyers, orders, order_lines = inputs(spark, data_dir, "delete_requests", "buyers", "purchase_orders",
                                                   "order_lines")
    return triage(requests, buyers, orders, order_lines)


DELETE_REQUESTS_TRIAGE_SQL = """
WITH k AS (SELECT r.*, CAST(buyer_id IS NOT NULL AS INTEGER) + CAST(order_id IS NOT NULL AS INTEGER)
                       + CAST(line_id IS NOT NULL AS INTEGER) AS n FROM (SELECT DISTINCT * FROM delete_requests) r)
SELECT request_id,
       CASE WHEN n <> 1 THEN 'malformed' WHEN buyer_id IS NOT NULL THEN 'buyer' WHEN order_id IS NOT NULL THEN 'order'
            ELSE 'line' END AS kind,
       CASE WHEN n = 1 THEN COALESCE(buyer_id, order_id, line_id) END AS target_id,
       CASE WHEN n <> 1 THEN 'malformed'
            WHEN buyer_id = 1 THEN 'protected'
            WHEN order_id IS NOT NULL AND (SELECT o.buyer_id FROM purchase_orders o WHERE o.order_id = k.order_id) = 1
              THEN 'protected'
            WHEN buyer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM buyers b WHERE b.buyer_id = k.buyer_id) THEN 'unknown'
            WHEN order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.order_id = k.order_id)
              THEN 'unknown'
            WHEN line_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.line_id = k.line_id) THEN 'unknown'
            ELSE 'ready' END AS status
FROM k
"""
