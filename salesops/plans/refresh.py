"""Incremental upkeep of the order detail and summary views as order lines change.

Orders are dealt into buckets. A bucket's checksum covers everything that the views show of its orders: the
orders, their lines and the names of the products on them. A refresh compares checksums before any row, makes
the views anew for the buckets whose checksum changed, and leaves the stored rows of all others where they are.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesops.plans.changes import LINE_COLUMNS
from salesops.plans.common import inputs
from salesops.plans.orders import line_detail, summary
from salesops.session import new_run_id, output_root
from salesops.sources.sinks import publish, read_latest
from salesops.sources.tables import part_count

STATE = "bucket int, buckets int, row_count long, checksum decimal(38,0), run string"


def bucket_of(buckets: int) -> Column:
    """An order's bucket: the part that ``repartition(buckets, "order_id")`` puts it into, so a task writes one bucket."""
    return F.pmod(F.hash("order_id"), F.lit(buckets)).cast("int")


def row_hash(*columns: str) -> Column:
    """64-bit hash of a row. Spark's hash passes over nulls, so their places are hashed too."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def bucket_checksums(orders: DataFrame, order_lines: DataFrame, goods: DataFrame, buckets: int) -> DataFrame:
    """(bucket, row_count, checksum) of the rows that the views are made from.

    A checksum is the sum of its rows' hashes, so their order doesn't matter and tasks add up before anything is
    exchanged: one small row per task and bucket. Lines loaded twice count twice, which at worst remakes a bucket.
    """
    named = goods.select("product_id", row_hash("product_name", "package").alias("product"))
    parts = [orders.select("order_id", row_hash("order_id", "order_number", "order_date").alias("hash")),
             order_lines.join(named, "product_id", "left").select("order_id", row_hash(*LINE_COLUMNS, "product").alias("hash"))]
    return parts[0].union(parts[1]).groupBy(bucket_of(buckets).alias("bucket")).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(F.col("hash").cast("decimal(20,0)")).cast("decimal(38,0)").alias("checksum"))


def stored_view(spark: SparkSession, folder: str, schema: str, runs: dict[str, list[int]]) -> DataFrame:
    """A view's rows, each bucket from the run that made it last; other folders are not read."""
    if not runs:
        return spark.createDataFrame([], schema)
    kept = reduce(lambda a, b: a | b, [(F.col("run") == run) & F.col("bucket").isin(made) for run, made in runs.items()])
    return (spark.read.schema(f"{schema}, run string, bucket int").option("basePath", folder)
            .parquet(*[f"{folder}/run={run}" for run in runs]).where(kept).drop("run", "bucket"))


def refresh(spark: SparkSession, data_dir: str, root: str, buckets: int | None = None) -> dict[str, DataFrame]:
    """Bring the views ``detail`` and ``summary`` under ``root`` up to date with the tables, and return them.

    The list of buckets is written last and names the run that holds each, so readers see both views before a
    refresh or both after it; a stopped refresh is simply done again. The first refresh sets the number of buckets.
    """
    orders, order_lines, goods = inputs(spark, data_dir, "purchase_orders", "order_lines", "goods")
    stored = read_latest(spark, root, "state")
    before = {row["bucket"]: row for row in stored.collect()} if stored else {}
    buckets = next((row["buckets"] for row in before.values()), buckets or part_count(order_lines))
    now = {row["bucket"]: row for row in bucket_checksums(orders, order_lines, goods, buckets).collect()}
    changed = [b for b, row in now.items() if b not in before or any(row[c] != before[b][c] for c in ("row_count", "checksum"))]
    run = new_run_id()
    orders, order_lines = (table.where(bucket_of(buckets).isin(changed)) for table in (orders, order_lines))
    views = {"detail": line_detail(orders, order_lines, goods, parts=buckets), "summary": summary(orders, order_lines, buckets)}
    if changed:
        for name, view in views.items():
            (view.repartition(buckets, "order_id").withColumn("bucket", bucket_of(buckets))
             .write.partitionBy("bucket").parquet(f"{root}/{name}/run={run}"))
    state = [(b, buckets, row["row_count"], row["checksum"], run if b in changed else before[b]["run"]) for b, row in now.items()]
    if changed or len(now) < len(before):
        publish(spark.createDataFrame(state, STATE).coalesce(1), root, "state", run)
    runs: dict[str, list[int]] = {}
    for bucket, *_, made in state:
        runs.setdefault(made, []).append(bucket)
    return {name: stored_view(spark, f"{root}/{name}", ", ".join(f"{c} {t}" for c, t in view.dtypes), runs)
            for name, view in views.items()}


def order_detail_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the detail and summary views up to date with the order lines; returns the summary.

    The first run on a data set builds both views, later ones remake only buckets of orders that changed. The
    views are registered as ``order_line_detail_current`` and ``order_summary_current``.
    """
    source = hashlib.sha256(data_dir.encode()).hexdigest()[:16]
    views = refresh(spark, data_dir, f"{output_root(spark)}/order_detail_refresh/{source}")
    views["detail"].createOrReplaceTempView("order_line_detail_current")
    views["summary"].createOrReplaceTempView("order_summary_current")
    return views["summary"]
