"""Table scans with declared schemas.

A table lives at ``<data_dir>/<name>.parquet`` (a file or a folder of parts). The
file's own schema is compared with the declared one before anything is read, so
a missing column or a changed type fails the job instead of turning into nulls.
Reads then use the declared schema, which lets Catalyst prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from salesops import model

# Rows that a task sorts or hashes at once stay below this, however large their table is.
PART_ROWS = 500_000


class SchemaMismatch(ValueError):
    """Raised when a file's columns or types differ from the declared schema."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(found, declared, name: str) -> None:
    found_fields = {f.name.lower(): f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        got = found_fields.get(field.name.lower())
        if got is None:
            problems.append(f"missing column {field.name}")
        elif got != field.dataType:
            problems.append(f"{field.name} is {got.simpleString()}, declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, data_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read one raw table with its declared schema (``check`` compares the file footer first)."""
    declared = model.schema(name)
    path = table_path(data_dir, name)
    if check:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


def check_parts(spark: SparkSession, data_dir: str, names: Iterable[str]) -> None:
    """Compare the footer of every part of every table with the declared schema; only footers are read."""
    parts = [(name, part) for name in names for part in spark.read.parquet(table_path(data_dir, name)).inputFiles()]
    with ThreadPoolExecutor(16) as pool:
        found = pool.map(lambda part: spark.read.parquet(part[1]).schema, parts)
        for (name, part), schema in zip(parts, found):
            check_schema(schema, model.schema(name), f"{name} ({part})")


def load_tables(spark: SparkSession, data_dir: str, names: Iterable[str], check: bool = True) -> dict[str, DataFrame]:
    """Read several raw tables; all schemas are checked before any DataFrame is returned."""
    return {name: read_table(spark, data_dir, name, check) for name in names}


def rows_once(df: DataFrame, key: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key`` for tables whose rows with equal keys are exact copies.

    Because copies are identical, a distinct over the needed columns is the same
    as keeping one row per key, and cheaper: a key-only hash aggregate that
    collapses copies map-side before the shuffle. Naming ``columns`` projects
    before the distinct, which Catalyst cannot do by itself, so the scan and the
    shuffle carry only what the caller uses.
    """
    if columns is not None:
        df = df.select(key, *[c for c in columns if c != key])
    return df.distinct()


def part_count(df: DataFrame) -> int:
    """Parts to exchange ``df`` into: as many as the session shuffles into, doubled until each holds few enough rows.

    Rows are counted in the Parquet files behind ``df``, which takes their footers only, also where ``df`` is a join.
    Doubling gives tables of about the same size the same number, so that a table and its copy without repeated
    rows can be joined part by part.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = [unquote(file) for file in df.inputFiles()]
    rows = spark.read.schema("line_id long").parquet(*files).count() if files else 0
    while rows > parts * PART_ROWS:
        parts *= 2
    return parts


def spread(df: DataFrame, key: str, parts: int | None = None) -> DataFrame:
    """``df`` exchanged by ``key`` into ``parts`` parts, by default as many as its size asks for.

    Adaptive execution merges the parts of its own exchanges up to a size in compressed bytes, which is millions of
    narrow rows for a task to sort or hash. It leaves these as they are, and a join or grouping by ``key`` that
    follows needs no further exchange.
    """
    return df.repartition(parts or part_count(df), key)


def lines_once(order_lines: DataFrame, columns: Sequence[str] | None = None, by: str | None = None,
               parts: int | None = None) -> DataFrame:
    """Order lines counted once per ``line_id`` (repeated loads are identical rows).

    Few lines have copies, so looking for them before the exchange would hold a task's whole share of the file in
    memory and drop next to nothing: lines are exchanged first. Those of an order stay together when its id is
    among the columns, unless ``by`` names another column. ``parts`` is for lines that already lie in so many parts.
    """
    columns = [c for c in columns or order_lines.columns if c != "line_id"]
    by = by or ("order_id" if "order_id" in columns else "line_id")
    return rows_once(spread(order_lines.select("line_id", *columns), by, parts), "line_id")
