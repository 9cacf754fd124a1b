"""Small hand-made tables with the model's schemas, written as Parquet into a fresh folder.

All rows are made up for the tests; names, phones and amounts are invented.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

from salesops import model


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


BUYERS = [
    (1, "Ana", "Ruiz", "Lyon", "France", "111-1"),
    (2, "Bo", "Kim", "Paris", "France", None),
    (3, "Cy", "Lee", "Austin", "USA", "333-3"),
    (4, "Di", "Fox", "Austin", "USA", "444-4"),
]
PROVIDERS = [
    (1, "Acme", "Al", "Austin", "USA", "555-1", None),
    (2, "Bolt", "Bea", "Austin", "USA", "555-2", "556-2"),
    (3, "Core", "Cal", "Berlin", "Germany", None, None),
]
GOODS = [
    (1, "Tea", 1, D("10.00"), "10 bags", False),
    (2, "Ale", 1, D("40.00"), "24 bottles", False),
    (3, "Rice", 2, D("15.00"), "1 kg bag", False),
    (4, "Nuts", 3, D("20.00"), "2 bags x 3 bags", False),
    (5, "Oil", 3, D("60.00"), None, True),
]
ORDERS = [
    (1, ts("2013-07-04 00:00:00"), "A1", 2, D("1500.00")),
    (2, ts("2013-08-04 09:30:00"), "A2", 1, D("100.00")),
    (3, ts("2014-07-10 00:00:00"), "A3", 3, D("100.00")),
    (4, ts("2014-06-01 00:00:00"), "A4", 3, D("100.00")),
    (5, ts("2014-07-20 00:00:00"), "A5", 1, None),
]
LINES = [
    (1, 1, 2, D("30.00"), 50),
    (2, 2, 1, D("10.00"), 5),
    (3, 2, 3, D("10.00"), 5),
    (4, 3, 1, D("10.00"), 2),
    (5, 3, 2, D("20.00"), 1),
    (6, 3, 3, D("5.00"), 3),
    (7, 3, 4, D("15.00"), 1),
    (8, 3, 5, D("30.00"), 1),
    (9, 4, 1, D("20.00"), 5),
]

BASE = {"buyers": BUYERS, "providers": PROVIDERS, "goods": GOODS, "purchase_orders": ORDERS, "order_lines": LINES}


def write_tables(spark, skip: tuple[str, ...] = (), **overrides) -> str:
    """A fresh folder holding every raw table but ``skip``: the small base tables, the given rows, others empty."""
    folder = tempfile.mkdtemp(prefix="salesops-small-")
    for name in model.RAW_TABLES:
        if name in skip:
            continue
        rows = overrides.get(name, BASE.get(name, []))
        spark.createDataFrame(rows, model.schema(name)).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
