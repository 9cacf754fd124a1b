"""Exact decimal arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def line_value(price="unit_price", quantity="quantity") -> Column:
    """Price times quantity as an exact decimal; NULL when either is NULL."""
    return _c(price) * _c(quantity)


def percent_of(part: Column, whole: Column, precision: int, part_digits: int) -> Column:
    """``part * 100 / whole`` rounded to 2 decimals half away from zero; NULL when either is NULL or ``whole`` is 0.

    A percentage with more digits than ``precision`` allows is NULL too, so one odd row doesn't end a report.

    The quotient is an exact decimal with 16 or more fractional digits before the
    final rounding, so values just below a half are not rounded up.
    """
    quotient = (part.cast(f"decimal({part_digits},2)") * 100).cast("decimal(38,18)") / whole
    return F.when(part.isNull() | whole.isNull() | (whole == 0), F.lit(None)) \
        .otherwise(F.round(quotient, 2)).try_cast(f"decimal({precision},2)")


def integer_divide(column: str, divisor: int) -> Column:
    """Integer division truncating toward zero (``div``); a zero divisor fails the query under ANSI mode."""
    return F.expr(f"`{column}` div {int(divisor)}")
