"""Streaming jobs: results independent of how input is split into files and batches, and restarts add nothing twice."""

import datetime as dt
import os
import shutil
import tempfile
from decimal import Decimal as D


from salesops import model
from salesops.plans.changes import decide_line_requests
from salesops.streaming.phones import run_phone_validation
from tests.small_tables import  write_tables


def _drop(spark, folder, name, rows, part):
    """Land one Parquet file named like the table, as an arriving file would be."""
    staging = tempfile.mkdtemp(prefix="stage-")
    spark.createDataFrame(rows, model.schema(name)).coalesce(1).write.parquet(staging + "/t")
    written = next(p for p in os.listdir(staging + "/t") if p.endswith(".parquet"))
    shutil.copy(f"{staging}/t/{written}", f"{folder}/{name}-{part:03d}.parquet")


def test_phone_stream_survives_restart(spark):
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    base = write_tables(spark)
    providers = spark.read.parquet(f"{base}/providers.parquet")
    at = dt.datetime(2025, 1, 1)
    first = [(1, 1, "555-7", at), (2, 9, "1", at), (3, 2, "abc", at)]
    second = [(3, 2, "abc", at), (4, 3, None, at), (5, 1, " 1 2 ", at)]  # change 3 arrives again as a copy
    _drop(spark, src, "phone_changes", first, 1)
    run_phone_validation(spark, src, providers, out + "/sink", out + "/ck", files_per_batch=1)
    _drop(spark, src, "phone_changes", second, 2)
    got = run_phone_validation(spark, src, providers, out + "/sink", out + "/ck", files_per_batch=1)
    rows = {r.change_id: (r.status, r.reason) for r in got.collect()}
    assert got.count() == 5
    assert rows == {1: ("accepted", None), 2: ("rejected", "unknown provider"), 3: ("rejected", "letters in phone"),
                    4: ("rejected", "null phone"), 5: ("accepted", None)}
    again = run_phone_validation(spark, src, providers, out + "/sink", out + "/ck")
    assert again.count() == 5


def _requests():
    at = dt.datetime(2025, 2, 1)
    # Made-up requests: order 3 already has five product lines, order 4 one, order 77 does not exist.
    return [(1, 4, 1, D("2.00"), 1, at), (2, 3, None, D("1.00"), 1, at), (3, 4, 2, D("1.00"), 2, at),
            (4, 77, 1, D("1.00"), 1, at), (5, 4, 3, D("1.00"), 1, at), (6, 4, 4, None, 1, at),
            (7, 4, 5, D("3.00"), 1, at), (8, 4, None, D("1.00"), 1, at), (9, 3, 1, D("1.00"), 1, at)]
