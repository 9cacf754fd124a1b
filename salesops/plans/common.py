"""Shared pieces of the plans: reading inputs and the repeated-row rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesops.sources.tables import lines_once, load_tables


def inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """The named raw tables, schema-checked, in the order asked."""
    tables = load_tables(spark, data_dir, names)
    return [tables[n] for n in names]


def lines(order_lines: DataFrame, *columns: str, by: str | None = None, parts: int | None = None) -> DataFrame:
    """Order lines once per line id, keeping ``line_id`` and the named columns (all when none are named)."""
    return lines_once(order_lines, list(columns) if columns else None, by, parts)


def july(col: str = "order_date"):
    """Calendar month 7 of any year; NULL dates never match."""
    return F.month(F.col(col)) == 7
