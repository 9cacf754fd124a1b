"""Loading raw tables into curated copies with a load report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesops.model import RAW_TABLES
from salesops.plans.common import inputs
from salesops.plans.orders import summary
from salesops.session import new_run_id, output_root
from salesops.sources.sinks import publish, publish_bucketed
from salesops.sources.tables import check_parts, load_tables, part_count

# The log of line changes is applied to the order lines (see ``salesops.plans.upkeep``), not curated.
CURATED_TABLES = tuple(name for name in RAW_TABLES if name != "line_changes")

# Tables that most order reports group or join by order: stored in buckets of it, under these names in the catalog.
BY_ORDER = {"purchase_orders": "curated_purchase_orders", "order_lines": "curated_order_lines"}

REPORT_SCHEMA = "table_name string, rows_read bigint, rows_written bigint, rows_repeated bigint"


def load_curated(spark: SparkSession, data_dir: str, target: str, names=CURATED_TABLES) -> DataFrame:
    """Check every file's schema, drop exact repeated rows and write curated copies plus a load report.

    The schemas of all parts are checked before anything is written. Each table and the report
    are written as a new version under ``target`` (see ``salesops.sources.sinks``),
    so a rerun replaces what readers see and an interrupted run leaves the last
    complete version in place. Orders and order lines are stored in buckets of their order, so
    that later reports need not exchange them. Returns the report read back from storage.
    """
    check_parts(spark, data_dir, names)
    tables = load_tables(spark, data_dir, names, check=False)
    run_id = new_run_id()
    buckets = part_count(tables["order_lines"]) if "order_lines" in tables else None
    counts = []
    for name, df in tables.items():
        path = (publish_bucketed(df, target, name, "order_id", BY_ORDER[name], run_id, buckets) if name in BY_ORDER
                else publish(df.distinct(), target, name, run_id))
        counts.append((name.lower(), df.count(), spark.read.parquet(path).count()))
    report = spark.createDataFrame([(n, r, w, r - w) for n, r, w in counts], REPORT_SCHEMA)
    return spark.read.parquet(publish(report.coalesce(1), target, "_load_report", run_id))


def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the eleven raw tables with declared schemas, de-duplicate them and write curated copies."""
    return load_curated(spark, data_dir, output_root(spark) + "/curated")


def store_by_order(spark: SparkSession, data_dir: str, target: str) -> tuple[DataFrame, DataFrame, int]:
    """Orders and order lines, each row once, as tables in buckets of the order; and the number of buckets."""
    run_id = new_run_id()
    tables = dict(zip(BY_ORDER, inputs(spark, data_dir, *BY_ORDER)))
    buckets = part_count(tables["order_lines"])
    for name, df in tables.items():
        publish_bucketed(df, target, name, "order_id", BY_ORDER[name], run_id, buckets)
    return *(spark.table(table) for table in BY_ORDER.values()), buckets


def order_summary_from_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store orders and lines in buckets of the order, then summarise every order without another exchange."""
    return summary(*store_by_order(spark, data_dir, output_root(spark) + "/by-order"))


LOAD_RAW_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST((SELECT COUNT(*) FROM {t}) AS BIGINT) AS rows_read, "
    f"CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS rows_written, "
    f"CAST((SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS rows_repeated"
    for t in CURATED_TABLES)
