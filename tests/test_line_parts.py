"""Reports and changes over order lines keep as many tasks as the session shuffles into, however small the parts are.

Merged parts would let a task's memory grow with the table. So would a fixed number of parts: large tables get more.
"""

from decimal import Decimal as D

import pytest

from salesops.plans import changes, curation, orders
from salesops.plans.common import inputs
from salesops.sources import tables
from tests.small_tables import LINES, ts, write_tables


@pytest.fixture
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def doubled(no_broadcast, monkeypatch):
    """A part may hold one row, so the nine small lines need twice the session's eight parts."""
    monkeypatch.setattr(tables, "PART_ROWS", 1)
    return 2 * no_broadcast


def test_scaled_quantities_keep_their_parts(spark, no_broadcast):
    tables = inputs(spark, write_tables(spark), "buyers", "purchase_orders", "order_lines")
    for df in changes.scale_quantities(*tables, "france", 2):
        assert df.rdd.getNumPartitions() == no_broadcast


def test_large_orders_exchange_lines_into_fixed_parts(spark):
    plan = orders.large_orders_by_country(spark, write_tables(spark))._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan and "hashpartitioning(line_id" not in plan


@pytest.mark.parametrize("query", [orders.line_value_labels_merged, orders.order_line_limit_check])
def test_reports_keep_their_parts(spark, no_broadcast, query):
    assert query(spark, write_tables(spark)).rdd.getNumPartitions() == no_broadcast


def test_recomputed_totals_keep_their_parts(spark, no_broadcast):
    folder = write_tables(spark, price_changes=[(1, 3, D("16.00"), ts("2025-04-01 00:00:00"))])  # made up
    goods, lines, stored, asked = inputs(spark, folder, "goods", "order_lines", "purchase_orders", "price_changes")
    assert changes.reprice(goods, lines, stored, asked)[0].rdd.getNumPartitions() == no_broadcast


def test_merged_labels_get_more_parts_for_more_lines(spark, doubled):
    found = orders.line_value_labels_merged(spark, write_tables(spark, order_lines=[*LINES, LINES[0]]))  # one line loaded twice
    assert found.rdd.getNumPartitions() == doubled
    assert found.count() == 6


def test_changes_and_buckets_follow_the_size(spark, doubled):
    folder = write_tables(spark)
    for df in changes.scale_quantities(*inputs(spark, folder, "buyers", "purchase_orders", "order_lines"), "france", 2):
        assert df.rdd.getNumPartitions() == doubled
    summary = curation.order_summary_from_buckets(spark, folder)
    assert summary.rdd.getNumPartitions() == doubled
    assert "Exchange" not in summary._jdf.queryExecution().executedPlan().toString()


def test_parts_follow_the_rows_of_files_in_any_folder(spark, doubled, tmp_path):
    folder = f"{tmp_path}/sales 50% #1"
    spark.range(20).write.parquet(folder)
    stored = spark.read.parquet(folder)
    assert tables.part_count(stored) == tables.part_count(stored.join(stored.limit(1), "id")) == 2 * doubled
    assert tables.part_count(spark.createDataFrame([(1,)], "id long")) == doubled // 2


def test_large_orders_get_more_parts_for_more_lines(spark, doubled):
    found = orders.large_orders_by_country(spark, write_tables(spark, order_lines=[*LINES, (10, 1, 3, D("1.00"), 5)]))  # made up
    assert f", {doubled}), REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
    assert [(row["order_id"], row["total_quantity"]) for row in found.collect()] == [(1, 55)]


def test_large_orders_are_not_sorted_by_buyer(spark, no_broadcast):
    found = orders.large_orders_by_country(spark, write_tables(spark, order_lines=[*LINES, (10, 1, 3, D("1.00"), 5)]))  # made up
    assert "Sort [buyer_id" not in found._jdf.queryExecution().executedPlan().toString()
    assert [(row["order_id"], row["buyer_id"], row["name"]) for row in found.collect()] == [(1, 2, "Bo Kim")]


def test_line_limits_get_more_parts_for_more_lines(spark, doubled):
    found = orders.order_line_limit_check(spark, write_tables(spark, order_lines=[*LINES, (10, 3, 1, D("1.00"), 1)]))  # made up
    assert found.rdd.getNumPartitions() == doubled
    assert {row["order_id"]: row["product_lines"] for row in found.collect()} == {1: 1, 2: 2, 3: 6, 4: 1, 5: 0}
    assert [row["order_id"] for row in found.where("not within_limit").collect()] == [3]
