"""Monthly demand of products: what sold, what the next quarter will need, and how well that was foretold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesops.functions.dates import month_start
from salesops.plans.changes import JobRun
from salesops.plans.common import inputs, lines

TEST_QUARTER, NEXT_QUARTER = "2024-10-01", "2025-01-01"  # the quarter that tests the forecast, then the one to plan
MONTHS_BACK = 12


def monthly_units(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Units of every product sold in every calendar month (product_id, month, units)."""
    dated = orders.where("order_date is not null").select("order_id", month_start("order_date").alias("month"))
    sold = lines(order_lines, "order_id", "product_id", "quantity").where("product_id is not null and quantity is not null")
    return sold.join(dated, "order_id").groupBy("product_id", "month").agg(F.sum("quantity").alias("units"))


def forecast(goods: DataFrame, units: DataFrame, quarter: str) -> DataFrame:
    """Each product's monthly forecast for the quarter that begins on ``quarter``, beside the units a year before.

    The forecast is the product's average month over the year before the quarter. The year holds every season once, and an average of twelve
    months strays less than any single one of them. Nothing from the quarter on is read for it.
    """
    start = F.lit(quarter).cast("date")
    past = units.where((F.col("month") < start) & (F.col("month") >= F.add_months(start, -MONTHS_BACK)))
    average = past.groupBy("product_id").agg(F.greatest(F.sum("units") / MONTHS_BACK, F.lit(0)).cast("double").alias("forecast_units"))
    months = goods.select("product_id", F.explode(F.sequence(start, F.add_months(start, 2), F.expr("interval 1 month"))).alias("month"))
    year_before = units.select("product_id", F.add_months("month", 12).alias("month"), F.col("units").alias("year_before"))
    return (months.join(average, "product_id", "left").join(year_before, ["product_id", "month"], "left")
            .select("product_id", "month", F.coalesce("forecast_units", F.lit(0.0)).alias("forecast_units"),
                    F.coalesce("year_before", F.lit(0)).alias("year_before")))


def forecast_errors(tested: DataFrame) -> DataFrame:
    """One row: how far the forecast, and the units a year before, lay from the actual units in total."""
    return tested.agg(*[F.sum(F.abs(F.col(c) - F.col("actual_units"))).cast("double").alias(f"{c}_error")
                        for c in ("forecast_units", "year_before")])


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the units each product will sell per month of the next quarter, and test the forecast on the last one.

    The total errors of the test quarter are written beside the forecast, as ``errors``.
    """
    goods, orders, order_lines = inputs(spark, data_dir, "goods", "purchase_orders", "order_lines")
    run = JobRun(spark, "product_demand_forecast")
    units = run.write("monthly_units", monthly_units(orders, order_lines))
    actual = units.withColumnRenamed("units", "actual_units")
    tested = (forecast(goods, units, TEST_QUARTER).join(actual, ["product_id", "month"], "left")
              .withColumn("actual_units", F.coalesce("actual_units", F.lit(0))))
    planned = forecast(goods, units, NEXT_QUARTER).withColumn("actual_units", F.lit(None).cast("bigint"))
    result = run.write("forecast", tested.unionByName(planned))
    run.write("errors", forecast_errors(result.where("actual_units is not null")))
    return result
