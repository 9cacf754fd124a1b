"""Jobs over tables stored as folders of parts, and their results worked out by hand (all rows are made up)."""

import datetime as dt
from decimal import Decimal as D

import pytest

from salesops import model
from salesops.plans import catalog, curation, customers, orders, upkeep
from salesops.session import output_root
from salesops.streaming import phones
from tests.small_tables import LINES, write_tables

AT = dt.datetime(2025, 1, 1)


def _add_part(spark, folder, name, rows):
    spark.createDataFrame(rows, model.schema(name)).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_phone_stream_continues_over_new_parts(spark):
    folder = write_tables(spark, phone_changes=[(1, 1, "555-7", AT), (2, 9, "1", AT)])
    assert phones.stream_phone_validation(spark, folder).count() == 2
    _add_part(spark, folder, "phone_changes", [(2, 9, "1", AT), (3, 2, "abc", AT)])
    found = {r["change_id"]: r["reason"] for r in phones.stream_phone_validation(spark, folder).collect()}
    assert found == {1: None, 2: "unknown provider", 3: "letters in phone"}


def test_white_space_of_any_kind_joins_a_country(spark):
    buyers = [(i, "A", "B", "C", country, None) for i, country in enumerate(["France", "france\t", "\n FRANCE", "Chad"])]
    found = customers.buyers_per_country(spark, write_tables(spark, buyers=buyers)).collect()
    assert sorted(r[1] for r in found) == [1, 3]


def test_provider_price_ranges(spark):
    folder = write_tables(spark)
    found = {r["provider_id"]: (r["min_price"], r["max_price"]) for r in catalog.provider_price_range(spark, folder).collect()}
    assert found == {1: (D("10.00"), D("40.00")), 2: (D("15.00"), D("15.00")), 3: (D("20.00"), D("60.00"))}
    assert {r["provider_id"] for r in catalog.providers_narrow_price_spread(spark, folder).collect()} == {1, 2}


def test_merged_value_labels_and_july_orders(spark):
    folder = write_tables(spark)
    found = [(r["order_id"], r["line_value"], r["label"]) for r in orders.line_value_labels_merged(spark, folder).collect()]
    assert (1, D("1500.00"), "VIP") in found and found.count((2, D("50.00"), "Normal")) == 1  # two equal lines merge
    assert len(found) == 6
    # July orders are 1, 3 and 5; buyers 2 and 1 of orders 1 and 5 live in France
    assert [r["order_id"] for r in orders.july_orders_except_country(spark, folder).collect()] == [3]


@pytest.fixture
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_summary_over_bucketed_tables_exchanges_nothing(spark, no_broadcast):
    again = [*LINES, LINES[0], LINES[5]]  # two lines were loaded twice
    folder = write_tables(spark, order_lines=again)
    expected = sorted(map(str, orders.order_summary(spark, folder).collect()))
    for _ in range(2):  # a second load replaces the tables
        found = curation.order_summary_from_buckets(spark, folder)
        assert sorted(map(str, found.collect())) == expected
        assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    curation.load_curated(spark, folder, f"{output_root(spark)}/curated-buckets")
    assert spark.table("curated_order_lines").count() == len(LINES)
    lasting = orders.summary(spark.table("curated_purchase_orders"), spark.table("curated_order_lines"))
    assert "Exchange" not in lasting._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, lasting.collect())) == expected


def test_one_share_too_large_for_its_column_is_null(spark):
    placed = [(1, AT, "A", 1, D("20000.00")), (2, AT, "B", 1, D("-19999.99")), (3, AT, "C", 2, D("5.00"))]
    found = {r["order_id"]: r["share_pct"] for r in orders.order_share_of_buyer_spend(spark, write_tables(spark, purchase_orders=placed)).collect()}
    assert found == {1: None, 2: None, 3: D("100.00")}


def test_missing_times_leave_the_list_price(spark):
    folder = write_tables(spark, line_requests=[(1, 3, 1, D("9.00"), 1, None), (2, 3, 1, D("9.00"), 1, AT), (3, 3, 2, D("9.00"), 1, AT)],
                          price_changes=[(1, 1, D("7.00"), None), (2, 2, D("8.00"), AT)])
    found = {r["request_id"]: r["list_price"] for r in upkeep.line_request_price_check(spark, folder).collect()}
    assert found == {1: D("10.00"), 2: D("10.00"), 3: D("8.00")}
