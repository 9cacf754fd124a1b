"""Fixed-depth trees stored as rows with a level column.

A tree such as country -> city -> order is kept flat: one row per node with its
path columns and its depth. Nodes come from grouping sets (one aggregation for
all inner levels) or from a level-by-level walk of joins; the outline masks the
columns that belong to other levels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def inner_nodes(df: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Distinct nodes of every inner level in one aggregation over the path prefixes.

    Returns the path columns (NULL beyond the node's depth) and ``level`` 0 ..
    len(levels) - 1, from ``rollup`` and ``grouping_id``; the grand-total row is
    dropped.
    """
    n = len(levels)
    rolled = df.rollup(*levels).agg(F.grouping_id().alias("_gid"))
    # grouping_id has bit (n - 1 - i) set when levels[i] is rolled up; depth d keeps the first d + 1.
    depth = {((1 << (n - 1 - d)) - 1): d for d in range(n)}
    level = F.lit(None).cast("int")
    for gid, d in depth.items():
        level = F.when(F.col("_gid") == gid, F.lit(d)).otherwise(level)
    return rolled.withColumn("level", level).filter(F.col("level").isNotNull()).drop("_gid")


def expand_levels(anchor: DataFrame, source: DataFrame, path: Sequence[str]) -> DataFrame:
    """Walk a tree from its roots one level per join, as a recursive query with a fixed depth would.

    ``anchor`` holds the root values (column ``path[0]``, taken once each); each
    step joins the previous level to ``source`` on the path so far and adds the
    next column, each node once. Returns all levels stacked, with missing path
    columns as NULL.
    """
    levels = []
    current = anchor.select(path[0]).distinct()
    levels.append(current.select(*[F.col(c) if i == 0 else F.lit(None).cast("string").alias(c)
                                   for i, c in enumerate(path)], F.lit(0).alias("level")))
    for depth in range(1, len(path)):
        step = source.select(*path[:depth + 1]).filter(F.col(path[depth]).isNotNull()).distinct()
        current = current.join(step, list(path[:depth]))
        levels.append(current.select(*[F.col(c) if i <= depth else F.lit(None).cast("string").alias(c)
                                       for i, c in enumerate(path)], F.lit(depth).alias("level")))
    out = levels[0]
    for part in levels[1:]:
        out = out.unionByName(part)
    return out


def outline_columns(level: str, columns: Sequence[tuple[str, int, str, str]]):
    """Per ``(column, depth, mask, alias)``: the value on rows of that depth and the mask elsewhere."""
    return [F.when(F.col(level) == depth, F.col(col)).otherwise(F.lit(mask)).alias(alias)
            for col, depth, mask, alias in columns]
