"""Refreshing the stored views remakes only what changed (all rows are made up)."""

from decimal import Decimal as D
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from salesops import model
from salesops.plans import orders, refresh
from salesops.session import new_run_id, output_root
from tests.small_tables import GOODS, LINES, write_tables


def replace(spark, folder, name, rows):
    spark.createDataFrame(rows, model.schema(name)).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def made(root, name):
    """Number of buckets that each refresh wrote, oldest first."""
    return [len(list(run.glob("bucket=*"))) for run in sorted(Path(root, name).glob("run=*"))]


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture
def stored(spark):
    return write_tables(spark), f"{output_root(spark)}/refresh-test/{new_run_id()}"


def test_one_changed_line_remakes_one_bucket(spark, stored):
    folder, root = stored
    refresh.refresh(spark, folder, root, buckets=64)
    assert made(root, "summary") == [4]  # four orders have lines
    refresh.refresh(spark, folder, root)
    assert made(root, "summary") == [4]
    replace(spark, folder, "order_lines", [*LINES[:8], (9, 4, 1, None, 5)])  # only a price is gone
    views = refresh.refresh(spark, folder, root)
    assert made(root, "summary") == made(root, "detail") == [4, 1]
    assert rows(views["summary"]) == rows(orders.order_summary(spark, folder))
    replace(spark, folder, "goods", [*GOODS[:4], (5, "Olive oil", *GOODS[4][2:])])  # on a line of order 3
    views = refresh.refresh(spark, folder, root)
    assert made(root, "detail") == [4, 1, 1]
    assert rows(views["detail"]) == rows(orders.order_line_detail(spark, folder))


def test_a_stopped_refresh_changes_nothing(spark, stored, monkeypatch):
    folder, root = stored
    refresh.refresh(spark, folder, root, buckets=8)
    replace(spark, folder, "order_lines", [*LINES, (10, 5, 1, D("1.00"), 1)])

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(refresh, "publish", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.refresh(spark, folder, root)
    state = refresh.read_latest(spark, root, "state")
    assert state.select("run").distinct().count() == 1
    assert rows(refresh.refresh(spark, folder, root)["summary"]) == rows(orders.order_summary(spark, folder))


def test_orders_that_are_gone_leave_the_views(spark, stored):
    folder, root = stored
    refresh.refresh(spark, folder, root, buckets=64)
    replace(spark, folder, "order_lines", [])
    replace(spark, folder, "purchase_orders", [])
    assert [view.count() for view in refresh.refresh(spark, folder, root).values()] == [0, 0]


def test_a_task_writes_one_bucket(spark):
    parts = spark.range(200).withColumnRenamed("id", "order_id").repartition(16, "order_id")
    assert parts.where(refresh.bucket_of(16) != F.spark_partition_id()).count() == 0
