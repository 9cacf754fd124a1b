"""Calendar expressions with English names, read from the stored local time (no time-zone shift)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def month_name(col) -> Column:
    """Full English month name, 'January' .. 'December'."""
    return F.date_format(_c(col), "MMMM")


def weekday_name(col) -> Column:
    """Full English weekday name, 'Monday' .. 'Sunday'."""
    return F.date_format(_c(col), "EEEE")


def day_month_year(col) -> Column:
    """Date as 'dd MM yyyy'."""
    return F.date_format(_c(col), "dd MM yyyy")


def month_start(col) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(_c(col)), "month")
