"""The nightly batch: every step reported, deletions leave no orphans, protected rows stay, totals repaired."""

from decimal import Decimal as D

from pyspark.sql import functions as F

from salesops.plans.batch import run_nightly
from salesops.plans.changes import JobRun, decide_line_requests
from salesops.plans.common import inputs
from tests.small_tables import ts, write_tables


def test_nightly_batch_invariants(spark):
    at = ts("2025-04-01 00:00:00")
    # Made-up pending requests touching every step.
    folder = write_tables(
        spark,
        buyer_requests=[(1, "Fi", "Oz", "Oslo", "Norway", "888", at)],
        product_requests=[(1, "Jam", 2, D("3.00"), "1 jar", None, at)],
        phone_changes=[(1, 1, "555-0", at)],
        line_requests=[(1, 4, 2, D("2.00"), 3, at), (2, 3, 1, D("1.00"), 1, at)],
        price_changes=[(1, 3, D("16.00"), at)],
        delete_requests=[(1, None, 1, None, at), (2, None, 2, None, at), (3, None, None, 4, at), (4, 2, None, None, at)],
    )
    run = JobRun(spark, "nightly_test")
    report = {r.name: (r.requests, r.accepted, r.rejected) for r in run_nightly(spark, folder, run).collect()}
    assert len(report) == 9
    assert report["new buyers"] == (1, 1, 0) and report["line inserts"] == (2, 1, 1)
    final = {t: spark.read.parquet(f"{run.root}/final/{t}") for t in
             ("providers", "goods", "buyers", "purchase_orders", "order_lines")}
    orders = {r.order_id: r for r in final["purchase_orders"].collect()}
    assert 1 not in orders and 2 in orders                            # order 2 belongs to buyer 1
    assert orders[3].total_amount is None                             # line 4 took all of order 3's lines
    assert final["order_lines"].join(final["purchase_orders"], "order_id", "left_anti").count() == 0
    assert orders[2].buyer_id == 1 and 2 not in {r.buyer_id for r in final["buyers"].collect()}
    assert orders[4].total_amount == D("100.00") + D("6.00")           # the accepted line 2.00 x 3 on order 4
    assert final["goods"].filter(F.col("product_id") == 3).first().unit_price == D("16.00")
    assert final["providers"].filter(F.col("provider_id") == 1).first().phone == "555-0"


def test_repricing_twice_writes_the_same_tables(spark, sf001):
    import glob

    from salesops.plans.changes import reprice_and_recompute
    out = spark.conf.get("spark.salesops.output.dir")
    before = set(glob.glob(f"{out}/reprice_and_recompute/*"))
    reprice_and_recompute(spark, sf001)
    reprice_and_recompute(spark, sf001)
    runs = sorted(set(glob.glob(f"{out}/reprice_and_recompute/*")) - before)
    assert len(runs) == 2
    for table in ("goods", "order_lines", "purchase_orders", "affected_orders", "rejected"):
        first, second = (sorted(spark.read.parquet(f"{r}/{table}").collect()) for r in runs)
        assert first == second, table


def test_numbering_line_requests_does_not_repeat_their_checks(spark):
    folder = write_tables(spark, line_requests=[(1, 4, 2, D("2.00"), 3, ts("2025-04-01 00:00:00"))])  # made up
    decided = decide_line_requests(*inputs(spark, folder, "purchase_orders", "order_lines", "line_requests"))
    assert "Join" not in decided._jdf.queryExecution().executedPlan().toString()
