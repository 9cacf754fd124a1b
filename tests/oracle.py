"""Compare a Spark result with DuckDB running a reference statement over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from salesops.model import RAW_TABLES


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, repr(round(v, 6)))
    if isinstance(v, decimal.Decimal):
        return (1, format(v.normalize(), "f") if v == v else "nan")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, int):
        return (1, str(v))
    if isinstance(v, dt.datetime):
        return (1, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (1, v.isoformat())
    return (1, str(v))


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same(df, con, sql, check_columns: bool = True):
    got = rows_of_spark(df)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    want = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    if check_columns:
        assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from the reference statement"
    got_sorted, want_sorted = sorted(got), sorted(want)
    if got_sorted != want_sorted:
        diff_g = [r for r in got_sorted if r not in set(want_sorted)][:5]
        diff_w = [r for r in want_sorted if r not in set(got_sorted)][:5]
        raise AssertionError(f"rows differ; Spark only: {diff_g}; statement only: {diff_w}")
