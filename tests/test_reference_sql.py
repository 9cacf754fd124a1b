"""Every job with a reference statement returns the same rows as DuckDB running it.

Checked on the regular tables and on the small copy with nulls, repeated rows and
repeated keys.
"""

import importlib
import pkgutil

import pytest

import salesops.plans
from tests.oracle import assert_same, duck


def _pairs():
    found = []
    for info in pkgutil.iter_modules(salesops.plans.__path__):
        mod = importlib.import_module(f"salesops.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and attr.isupper():
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    found.append(pytest.param(fn, getattr(mod, attr), id=attr[:-4].lower()))
    return found


PAIRS = _pairs()


@pytest.mark.parametrize("fn,sql", PAIRS)
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference(spark, request, which, fn, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(fn(spark, data_dir), duck(data_dir), sql)


DUCK_TYPES = {"BIGINT": "bigint", "INTEGER": "int", "VARCHAR": "string", "DOUBLE": "double", "BOOLEAN": "boolean",
              "DATE": "date", "TIMESTAMP": "timestamp_ntz"}


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_types_match_reference(spark, tiny_dir, fn, sql):
    ours = [f.dataType.simpleString() for f in fn(spark, tiny_dir).schema.fields]
    theirs = [DUCK_TYPES.get(str(t[1]), str(t[1]).lower()) for t in duck(tiny_dir).execute(f"DESCRIBE {sql}").fetchall()]
    assert ours == theirs
