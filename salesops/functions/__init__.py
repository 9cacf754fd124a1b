"""Column expressions used by the reports. All are native Spark expressions (no Python UDFs)."""

from salesops.functions.dates import day_month_year, month_name, month_start, weekday_name
from salesops.functions.numeric import integer_divide, line_value, percent_of
from salesops.functions.text import (blank, concat_skip_nulls, concat_strict, country_key, first_available,
                                     format_fixed, full_name, has_letter, label_if, replace_all_ci, replace_first_ci,
                                     xml_attr)

__all__ = ["blank", "concat_skip_nulls", "concat_strict", "country_key", "first_available", "format_fixed",
           "full_name", "has_letter", "label_if", "replace_all_ci", "replace_first_ci", "xml_attr",
           "day_month_year", "month_name", "month_start", "weekday_name",
           "integer_divide", "line_value", "percent_of"]
