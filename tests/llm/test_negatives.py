"""Hard negatives against comparing every row with every anchor in plain Python (made-up vectors)."""

import math
import random

import pytest
from pyspark.sql import functions as F

from salesops.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, row int"


def brute_force(rows):
    known = {}
    for vec_id, vector, label, *_ in rows:
        if None not in (vec_id, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(256 * x) for x in vector])
            known[vec_id] = min(known.get(vec_id, row), row)
    found = []
    for anchor, (label, vector) in known.items():
        if anchor % 50:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other == label) for i, (other, v) in known.items() if i != anchor)
        for score, positive, _ in [s for s in scored if s[2]][:5]:
            near = [(s, i) for s, i, same in scored if not same and 50 * -score <= 100 * -s <= 95 * -score][:3]
            found += [(anchor, positive, rank + 1, i, -score, -s) for rank, (s, i) in enumerate(near)]
    return sorted(found)


def made_rows(size, seed, scale=1.0):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(4)] for _ in range(3)]
    # eighths are exact as floats and make many ties
    return [(i, [scale * round(8 * (c + rng.gauss(0, 0.7))) / 8 for c in rng.choice(centres)], rng.randint(0, 3), "x", 1) for i in range(size)]


@pytest.mark.parametrize("anchors_at_once, cells", [(20_000, 1 << 21), (3, 100)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, anchors_at_once, cells):
    monkeypatch.setattr(negatives, "CELLS_AT_ONCE", cells)
    rows = made_rows(600, 1) + [(i, [1.0, 1.0, 1.0, 1.0], i % 4, "copy", 1) for i in range(600, 700)]
    rows += [rows[50], rows[51], (100, [9.0] * 4, 3, "same id", 1), (1000, None, 1, "", 1), (1050, [1.0, None, 1.0, 1.0], 1, "", 1),
             (1100, [1.0, float("nan"), 0.0, 1.0], 1, "", 1), (1150, [1.0, float("inf"), 0.0, 1.0], 1, "", 1), (1200, [1.0] * 4, None, "", 1),
             (None, [1.0] * 4, 1, "", 1), (1250, [0.0] * 4, 1, "", 1), (1300, [1.0, 2.0], 1, "short", 1), (1301, [], 2, "", 1),
             (1350, [], 2, "", 1), (1400, [-1.0] * 4, 9, "the only one of its label", 1)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = negatives.hard_negatives(negatives.comparable(table, F.col("label")), anchors_at_once)
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_large_components_stay_exact(spark):
    rows = made_rows(120, 5, 2.0**19)
    found = negatives.hard_negatives(negatives.comparable(spark.createDataFrame(rows, SCHEMA), F.col("label")))
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert negatives.hard_negatives(negatives.comparable(empty, F.col("label"))).count() == 0
