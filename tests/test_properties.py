"""Properties on generated rows: tier sizes, decisions cover every request, idempotent repricing, partition counts."""

import datetime as dt
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesops import model
from salesops.operators.ranking import global_ntile
from salesops.plans.changes import decide_line_requests, recomputed_totals, valid_prices, with_prices
from tests.small_tables import GOODS, LINES, ORDERS

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=4), min_size=1, max_size=40), st.integers(min_value=1, max_value=9))
def test_tiers_are_near_equal_and_ordered(spark, values, ranges):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id bigint, spend int")
    rows = global_ntile(df, [F.col("spend").desc(), F.col("id").asc()], 3, "tier", ranges).collect()
    sizes = [sum(1 for r in rows if r.tier == t) for t in (1, 2, 3)]
    assert sum(sizes) == len(values) and max(sizes) - min(sizes) <= 1
    for t in (1, 2):
        upper = [r.spend for r in rows if r.tier == t]
        lower = [r.spend for r in rows if r.tier == t + 1]
        if upper and lower:
            assert min(upper) >= max(lower)


request_rows = st.lists(st.tuples(st.integers(1, 6), st.one_of(st.none(), st.integers(1, 5))), min_size=1, max_size=15)


@SETTINGS
@given(request_rows)
def test_every_request_gets_one_decision(spark, rows):
    at = dt.datetime(2025, 1, 1)
    # Made-up requests against the small tables; order 6 does not exist.
    reqs = spark.createDataFrame([(i + 1, o, p, D("1.00"), 1, at) for i, (o, p) in enumerate(rows)] +
                                 [(1, rows[0][0], rows[0][1], D("1.00"), 1, at)], model.schema("line_requests"))
    orders = spark.createDataFrame(ORDERS, model.schema("purchase_orders"))
    lines = spark.createDataFrame(LINES, model.schema("order_lines"))
    decided = decide_line_requests(orders, lines, reqs).collect()
    assert sorted(r.request_id for r in decided) == list(range(1, len(rows) + 1))
    accepted = [r for r in decided if r.status == "accepted"]
    assert sorted(r.line_id for r in accepted) == list(range(10, 10 + len(accepted)))
    assert all((r.reason is None) == (r.status == "accepted") for r in decided)


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 7), st.integers(-5, 90)), min_size=1, max_size=8))
def test_repricing_twice_changes_nothing_more(spark, changes):
    at = dt.datetime(2025, 1, 1)
    price_changes = spark.createDataFrame([(i + 1, p, D(v), at + dt.timedelta(hours=i)) for i, (p, v) in enumerate(changes)],
                                          model.schema("price_changes"))
    goods = spark.createDataFrame(GOODS, model.schema("goods"))
    lines = spark.createDataFrame(LINES, model.schema("order_lines"))
    orders = spark.createDataFrame(ORDERS, model.schema("purchase_orders"))
    prices, _ = valid_prices(goods, price_changes)
    once_lines, once_goods = with_prices(lines, prices), with_prices(goods, prices)
    twice_lines, twice_goods = with_prices(once_lines, prices), with_prices(once_goods, prices)
    assert sorted(once_lines.collect()) == sorted(twice_lines.collect())
    assert sorted(once_goods.collect()) == sorted(twice_goods.collect())
    first = recomputed_totals(orders, once_lines, prices).collect()
    assert sorted(first) == sorted(recomputed_totals(orders, twice_lines, prices).collect())


def test_results_do_not_depend_on_partition_count(spark, sf001):
    from salesops.plans import customers, orders
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    for n in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        results.append((sorted(customers.buyer_spend_tiers(spark, sf001).collect()),
                        sorted(orders.global_line_numbering(spark, sf001).collect())))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
