"""Rule-checked bulk changes as DataFrame transformations.

A change never modifies its input: it returns the new state of each table, the
decision for every requested change (status and the first failing reason) and
counts. Writing is a separate step (see ``salesops.plans.changes``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesops.operators.ranking import global_row_number
from salesops.session import checkpoint_dir


def first_failure(rules: Sequence[tuple[Column, str]]) -> Column:
    """The reason of the first rule whose condition is true, else NULL (a NULL condition does not fail)."""
    expr = None
    for cond, reason in rules:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def status_of(reason: str = "reason") -> Column:
    return F.when(F.col(reason).isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))


def keys_present(parent: DataFrame, parent_key: str, wanted: DataFrame, key: str) -> DataFrame:
    """The distinct values of ``wanted[key]`` that occur as ``parent[parent_key]``.

    The parent is narrowed by a semi join against the wanted keys, the small
    side of a request check, which Spark can broadcast: a large parent table is
    scanned but not shuffled for a small batch of requests.
    """
    asked = wanted.select(key).filter(F.col(key).isNotNull())
    return parent.select(F.col(parent_key).alias(key)).join(asked, key, "left_semi").distinct()


def exists_in(df: DataFrame, key: str, parent: DataFrame, parent_key: str, flag: str) -> DataFrame:
    """Add a boolean ``flag``: the non-NULL ``key`` names a row of ``parent``."""
    keys = keys_present(parent, parent_key, df, key).withColumn(flag, F.lit(True))
    return df.join(keys, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def max_key(df: DataFrame, key: str) -> Column:
    """Largest existing key, 0 for an empty table, as a scalar subquery."""
    return F.coalesce(df.agg(F.max(key)).scalar(), F.lit(0)).cast("bigint")


def settled(decided: DataFrame) -> DataFrame:
    """``decided`` worked out once and kept in the session's shared folder.

    Numbering the accepted requests reads them several times and the refused ones once more; without this, each
    reading would join the requests with the tables again.
    """
    checkpoint_dir(decided.sparkSession)
    return decided.checkpoint()


def assign_keys(accepted: DataFrame, order: Sequence[Column], base: Column, name: str) -> DataFrame:
    """New ids ``base + 1, base + 2, ...`` in ``order`` (a total order), as identity columns would give."""
    numbered = global_row_number(accepted, order, "_salesops_new")
    return numbered.withColumn(name, base + F.col("_salesops_new")).drop("_salesops_new")


def latest_per_key(df: DataFrame, key: str, order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """Per ``key`` the row with the largest ``order`` tuple, through one max over a struct (map-side combined)."""
    best = df.groupBy(key).agg(F.max(F.struct(*[F.col(c) for c in (*order, *payload)])).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in (*order, *payload)])


def update_where(df: DataFrame, cond: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns on rows where ``cond`` is true; right-hand sides see the old values."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def change_set(old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Inserted, deleted and updated rows between two images of a table, compared null-safely.

    Returns ``key``, ``change`` and ``old_<c>`` / ``new_<c>`` for each compared column.
    """
    o = old.select(key, *[F.col(c).alias(f"old_{c}") for c in columns], F.lit(True).alias("_in_old"))
    n = new.select(key, *[F.col(c).alias(f"new_{c}") for c in columns], F.lit(True).alias("_in_new"))
    joined = o.join(n, key, "full_outer")
    differs = None
    for c in columns:
        d = ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
        differs = d if differs is None else differs | d
    change = (F.when(F.col("_in_old").isNull(), F.lit("inserted"))
               .when(F.col("_in_new").isNull(), F.lit("deleted"))
               .when(differs, F.lit("updated")))
    out = joined.withColumn("change", change).filter(F.col("change").isNotNull())
    return out.select(key, "change", *[x for c in columns for x in (f"old_{c}", f"new_{c}")])


def change_counts(changes: DataFrame) -> DataFrame:
    """Counts of inserted, deleted and updated rows (all three always present)."""
    return changes.agg(*[F.count_if(F.col("change") == k).alias(k) for k in ("inserted", "deleted", "updated")])


def orphans(child: DataFrame, fk: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL reference names no parent (anti join)."""
    keys = parent.select(F.col(parent_key).alias(fk))
    return child.filter(F.col(fk).isNotNull()).join(keys, fk, "left_anti")
