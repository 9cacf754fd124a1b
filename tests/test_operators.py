"""Generic expressions and change operators on small made-up rows."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from salesops.functions.numeric import integer_divide
from salesops.functions.text import (concat_skip_nulls, concat_strict, format_fixed, replace_all_ci,
                                     replace_first_ci)
from salesops.operators.changes import change_counts, change_set, update_where


def test_format_fixed_drops_decimals_then_stars(spark):
    df = spark.createDataFrame([(D("100.00"),), (D("7.25"),), (None,)], "x decimal(12,2)")
    got = [r[0] for r in df.select(format_fixed("x", 5, 1)).collect()]
    assert got == ["100.0", "  7.3", None]
    assert [r[0] for r in df.select(format_fixed("x", 3, 1)).collect()][:2] == ["100", "7.3"]
    assert [r[0] for r in df.select(format_fixed("x", 2, 0)).collect()][:2] == ["**", " 7"]


def test_concatenation_rules(spark):
    df = spark.createDataFrame([("a", None, "b  ")], "x string, y string, z string")
    row = df.select(concat_strict("x", "y"), concat_skip_nulls("x", "y", "z")).first()
    assert tuple(row) == (None, "ab  ")


def test_replacements(spark):
    df = spark.createDataFrame([("2 Bags x 3 BAGS",), ("none",)], "p string")
    got = df.select(replace_all_ci("p", "bags", "túi"), replace_first_ci("p", "bags", "túi")).collect()
    assert [tuple(r) for r in got] == [("2 túi x 3 túi", "2 túi x 3 BAGS"), ("none", "none")]


def test_integer_divide_truncates_and_refuses_zero(spark):
    df = spark.createDataFrame([(7,), (-7,), (None,)], "q int")
    assert [r[0] for r in df.select(integer_divide("q", 2)).collect()] == [3, -3, None]
    with pytest.raises(Exception):
        df.select(integer_divide("q", 0)).collect()


def test_update_where(spark):
    df = spark.createDataFrame([(1, 10), (2, 20), (3, None)], "id int, v int")
    updated = update_where(df, F.col("v") > 15, {"v": F.col("v") + F.col("id"), "id": F.lit(0)})
    assert sorted(tuple(r) for r in updated.collect()) == [(0, 22), (1, 10), (3, None)]


def test_change_set_kinds(spark):
    old = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "id int, v string")
    new = spark.createDataFrame([(1, "a"), (2, "b"), (4, "d")], "id int, v string")
    diff = change_set(old, new, "id", ["v"])
    assert {r.id: r.change for r in diff.collect()} == {2: "updated", 3: "deleted", 4: "inserted"}
    assert tuple(change_counts(diff).first()) == (1, 1, 1)
