"""Requested quantity per product and day, current while line requests stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesops.sources.sinks import publish, read_parts, versions
from salesops.streaming.sources import job_folder, request_stream

FIGURES = "product_id long, day date, request_count long, quantity long, batch long"


def daily_demand(requests: DataFrame) -> DataFrame:
    """Number and quantity of the requests for each product and day, each request once however late a copy arrives."""
    once = requests.dropDuplicates(["request_id"]).where("product_id is not null")
    return once.groupBy("product_id", F.to_date("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("request_count"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity"))


def current_demand(spark: SparkSession, sink: str) -> DataFrame:
    """The latest figures under ``sink``; may be read at any time while the stream runs."""
    latest = read_parts(spark, sink, FIGURES).groupBy("product_id", "day").agg(
        F.max(F.struct("batch", "request_count", "quantity")).alias("latest"))
    return latest.select("product_id", "day", "latest.request_count", "latest.quantity")


def run_daily_demand(spark: SparkSession, source_dir: str, sink: str, checkpoint: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """Take in the requests that arrived in ``source_dir``; each batch writes only the figures that it changed."""
    def keep(changed: DataFrame, number: int) -> None:
        if not versions(changed.sparkSession, sink, str(number)):
            publish(changed.withColumn("batch", F.lit(number).cast("bigint")), sink, str(number))

    (daily_demand(request_stream(spark, source_dir, "line_requests", files_per_batch)).writeStream.outputMode("update")
     .foreachBatch(keep).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    return current_demand(spark, sink)


def stream_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the quantity requested per product and day current while line requests stream in.

    A later run over the same folder continues from the last one's checkpoint.
    """
    root = job_folder(spark, "stream_daily_demand", data_dir)
    return run_daily_demand(spark, data_dir, root + "/figures", root + "/checkpoint")


STREAM_DAILY_DEMAND_SQL = """
SELECT product_id, CAST(requested_at AS DATE) AS day, COUNT(*) AS request_count, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS quantity
FROM (SELECT DISTINCT * FROM line_requests) WHERE product_id IS NOT NULL GROUP BY ALL
"""
