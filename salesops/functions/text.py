"""Text expressions: concatenation with either NULL rule, blank tests, normalised keys, escaping."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def concat_strict(*cols: ColumnOrName) -> Column:
    """String ``+``: NULL when any part is NULL."""
    return F.concat(*[_c(c) for c in cols])


def concat_skip_nulls(*cols: ColumnOrName) -> Column:
    """``CONCAT`` that treats a NULL part as the empty string."""
    return F.concat_ws("", *[_c(c) for c in cols])


def full_name(first: ColumnOrName = "first_name", last: ColumnOrName = "last_name", strict: bool = True) -> Column:
    """First and last name separated by one space, with either NULL rule."""
    join = concat_strict if strict else concat_skip_nulls
    return join(first, F.lit(" "), last)


def blank(col: ColumnOrName) -> Column:
    """NULL, or empty once trailing spaces are removed."""
    c = _c(col)
    return c.isNull() | (F.rtrim(c) == F.lit(""))


def has_letter(col: ColumnOrName) -> Column:
    """True when the text holds any ASCII letter A-Z or a-z."""
    return _c(col).rlike("[A-Za-z]")


WHITE_SPACE = " \t\n\r\x0b\x0c\x85\xa0\u2007\u202f\u3000"


def country_key(col: ColumnOrName) -> Column:
    """Surrounding white space removed and lower-cased, so spelling variants of a place fall together."""
    return F.lower(F.btrim(_c(col), F.lit(WHITE_SPACE)))


def label_if(cond: Column, yes: str, no: str) -> Column:
    """``IIF``: a NULL condition takes ``no``."""
    return F.when(cond, F.lit(yes)).otherwise(F.lit(no))


def first_available(primary: ColumnOrName, fallback: ColumnOrName,
                    primary_label: str, fallback_label: str) -> tuple[Column, Column]:
    """The first non-NULL of two columns, and which one was used (both NULL gives the fallback label)."""
    p = _c(primary)
    return F.coalesce(p, _c(fallback)), F.when(p.isNotNull(), F.lit(primary_label)).otherwise(F.lit(fallback_label))


def _literal(replacement: str) -> str:
    return replacement.replace("\\", "\\\\").replace("$", "\\$")


def replace_first_ci(col: ColumnOrName, word: str, replacement: str) -> Column:
    """Replace only the first case-insensitive occurrence of ``word`` (text unchanged when absent)."""
    return F.regexp_replace(_c(col), "(?is)^(.*?)" + re.escape(word), "$1" + _literal(replacement))


def replace_all_ci(col: ColumnOrName, word: str, replacement: str) -> Column:
    """Replace every case-insensitive occurrence of a literal word."""
    return F.regexp_replace(_c(col), "(?i)" + re.escape(word), _literal(replacement))


def xml_attr(col: ColumnOrName) -> Column:
    """Escape text for an XML attribute value: & < > and double quote."""
    c = _c(col)
    for raw, escaped in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        c = F.replace(c, F.lit(raw), F.lit(escaped))
    return c


def format_fixed(col: ColumnOrName, width: int = 10, scale: int = 0) -> Column:
    """Rounded number as right-aligned text of ``width``; fewer decimals when it does not fit, else stars."""
    c = _c(col)
    options = []
    for s in range(scale, -1, -1):
        text = c.cast(f"decimal(38,{s})").cast("string")
        options.append((F.length(text) <= width, F.lpad(text, width, " ")))
    expr = F.when(options[0][0], options[0][1])
    for cond, val in options[1:]:
        expr = expr.when(cond, val)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit("*" * width)))
