"""Rankings over a whole table that never gather the table into one partition.

Spark evaluates ``row_number() OVER (ORDER BY ...)`` without ``PARTITION BY`` in a
single task. Here the table is range-partitioned on the full sort key (so a
heavily repeated leading value is split on the tie-break columns), sorted within
each range, and every row records ``(range, position in range)``. That tagged
table is materialised once with ``checkpoint()`` in the session's shared folder,
so the per-range counts and the final numbers are computed from identical rows.
The counts table has one row per range - bounded by the number of ranges, not
by the data - and is turned into literal offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesops.session import checkpoint_dir

_POS = "_salesops_pos"
_LOCAL_BITS = 33  # monotonically_increasing_id: partition index above bit 33, row index below


def _range_count(df: DataFrame, ranges: int | None) -> int:
    if ranges:
        return ranges
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_num",
                      ranges: int | None = None) -> DataFrame:
    """Add ``name`` = 1 .. N following ``order`` over the whole table.

    ``order`` must be a total order (end it with a unique column) for the numbers
    to be reproducible.
    """
    return numbered_with_total(df, order, name, ranges)[0]


def numbered_with_total(df: DataFrame, order: Sequence[Column], name: str = "row_num",
                        ranges: int | None = None) -> tuple[DataFrame, int]:
    """``global_row_number`` plus the row count N, known from the per-range counts."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    order = list(order)
    tagged = (df.repartitionByRange(_range_count(df, ranges), *order)
                .sortWithinPartitions(*order)
                .withColumn(_POS, F.monotonically_increasing_id())
                .checkpoint(eager=True))
    part = F.shiftright(F.col(_POS), _LOCAL_BITS)
    counts = {r["part"]: r["n"] for r in tagged.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = [], 0
    for p in range(max(counts) + 1 if counts else 0):
        offsets.append(running)
        running += counts.get(p, 0)
    local = F.col(_POS).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    if not offsets:
        return tagged.withColumn(name, F.lit(None).cast("bigint")).drop(_POS), 0
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), (part + 1).cast("int"))
    return tagged.withColumn(name, offset + local + 1).drop(_POS), running


def ntile_from_row_number(row_num: Column, total: Column | int, tiles: int) -> Column:
    """``NTILE(tiles)`` from a 1-based position and the row count.

    With ``q = N div k``, ``r = N mod k`` and ``b = r (q + 1)``, the first ``r``
    tiles hold ``q + 1`` rows and the rest ``q``.
    """
    n = F.lit(total) if isinstance(total, int) else total
    q = F.floor(n / tiles).cast("bigint")
    r = (n % tiles).cast("bigint")
    b = r * (q + 1)
    big = F.floor((row_num - 1) / (q + 1)) + 1
    small = r + F.floor((row_num - 1 - b) / F.greatest(q, F.lit(1))) + 1
    return F.when(row_num <= b, big).otherwise(small).cast("int")


def global_ntile(df: DataFrame, order: Sequence[Column], tiles: int, name: str = "tier",
                 ranges: int | None = None) -> DataFrame:
    """Split all rows into ``tiles`` near-equal groups in sort order (sizes differ by at most one)."""
    numbered, total = numbered_with_total(df, order, "_salesops_rn", ranges)
    return numbered.withColumn(name, ntile_from_row_number(F.col("_salesops_rn"), total, tiles)) \
                   .drop("_salesops_rn")


def global_dense_rank(df: DataFrame, value: str, descending: bool = True, name: str = "dense_rank",
                      ranges: int | None = None) -> DataFrame:
    """Gap-free rank of ``value``: 1 + number of distinct values before it in sort order.

    Only the distinct values are ranked; the rank is joined back on the value
    (null-safely). Adaptive execution broadcasts the distinct table when it is
    small and otherwise splits a heavily repeated value across tasks.
    """
    key = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_first()
    distinct = df.select(value).distinct()
    ranked = global_row_number(distinct, [key], name, ranges).withColumnRenamed(value, "_salesops_v")
    joined = df.join(ranked, df[value].eqNullSafe(ranked["_salesops_v"]), "left")
    return joined.drop("_salesops_v").withColumn(name, F.col(name).cast("int"))


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    name: str = "position") -> DataFrame:
    """The first ``n`` rows of each group in ``order``.

    Filtering directly on ``row_number`` lets Spark insert a per-task group limit
    before the shuffle, so a hot group sends at most ``n`` rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n).withColumn(name, F.col(name).cast("int"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str | None = "position") -> DataFrame:
    """``TOP k ... ORDER BY``: a per-task top-k merged once (no full sort).

    The kept rows are numbered 1 .. k; the result has at most ``k`` rows, so the
    numbering window is bounded by ``k``.
    """
    top = df.orderBy(*order).limit(k)
    if not name:
        return top
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_with_ties(df: DataFrame, value: str, k: int) -> DataFrame:
    """All rows whose ``value`` equals the value of one of the top ``k`` rows (descending, NULLs out)."""
    cut = df.filter(F.col(value).isNotNull()).orderBy(F.col(value).desc()).limit(k).select(value).distinct()
    return df.join(F.broadcast(cut), value, "left_semi")


def nth_group(df: DataFrame, key: str, n: int, count_name: str = "n") -> DataFrame:
    """The single key value ranked ``n``-th by row count (ties by key ascending), as a one-row DataFrame."""
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return counts.orderBy(F.col(count_name).desc(), F.col(key).asc()).offset(n - 1).limit(1)


def with_next(df: DataFrame, group: Sequence[str], order: Sequence[Column], columns: Sequence[str],
              prefix: str = "next_", ranges: int | None = None) -> DataFrame:
    """``LEAD`` of ``columns`` within ``group`` in ``order``, without a window per group.

    Rows are numbered over the whole table in (group, order) with the scalable
    global numbering; a row's successor is the row at the next position when it
    has the same group, found by an equi-join on the position. A group holding
    a third of all rows is spread over many ranges instead of one task.
    """
    keyed_order = [F.col(g).asc_nulls_first() for g in group] + list(order)
    numbered = global_row_number(df, keyed_order, "_salesops_seq", ranges)
    successor = numbered.select((F.col("_salesops_seq") - 1).alias("_salesops_seq"),
                                *[F.col(g).alias(f"_salesops_g_{g}") for g in group],
                                *[F.col(c).alias(f"{prefix}{c}") for c in columns])
    joined = numbered.join(successor, "_salesops_seq", "left")
    same = F.lit(True)
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"_salesops_g_{g}"))
    out = joined.select(*df.columns, *[F.when(same, F.col(f"{prefix}{c}")).alias(f"{prefix}{c}") for c in columns])
    return out
