"""Hard negatives: for an anchor and each of its positives, the rows of other labels that score just below.

A positive's limits open a window of scores, and the windows of an anchor overlap. Their upper limits cut the
scores into slots that don't. While tasks compare their rows with the anchors, they keep the best ``PER_PAIR`` rows of
each slot; these are merged over all tasks. A window's best rows are then among those of its own slot and the slots below,
so going down from its upper limit answers every window from the same few rows.

Anchors are compared in blocks of bounded size, each sent to all tasks, and every block reads all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesops.operators.ranking import top_n_per_group
from salesops.session import new_run_id, output_root

SCALE = 256
ANCHOR_STEP = 50
POSITIVES = 5
PER_PAIR = 3
LOWEST_PERCENT = 50
HIGHEST_PERCENT = 95
ANCHORS_AT_ONCE = 20_000  # sent to all tasks together
CELLS_AT_ONCE = 1 << 21  # scores that a task holds at once
LEAST = np.iinfo(np.int64).min


def comparable(vectors: DataFrame, label: Column) -> DataFrame:
    """(vec_id, label, vector) of the rows that take part, with whole numbers as components.

    Rows without id, label or vector, or with a component that is null or not finite, are left out. Of rows with
    equal ids only the one with the smallest label and vector counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")).cast("double"))
    return (vectors.where(F.col("vec_id").isNotNull() & finite).select("vec_id", label.alias("label"), whole.alias("vector"))
            .where("label is not null").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
            .select("vec_id", "row.label", "row.vector"))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of equal width; missing components are zero, those too many are left out."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy()
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    row = np.repeat(np.arange(len(lengths)), lengths)
    column = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    found = np.zeros((len(lengths), width))
    found[row[column < width], column[column < width]] = values[column < width]
    return found


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; those beyond 64 bits stop at the largest or smallest number."""
    size = np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * anchors.shape[1]
    if size < 2**53:
        return (anchors @ rows.T).astype(np.int64)
    exact = np.array([[sum(int(x) * int(y) for x, y in zip(a, r)) for r in rows] for a in anchors], object)
    return np.clip(exact, LEAST + 1, -LEAST - 1).astype(np.int64)


def best_per_slot(found: np.ndarray, row_ids: np.ndarray, limits: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """(anchor, slot, score, id) of the ``count`` best rows in each slot of each anchor.

    ``found`` holds a row of scores for each anchor and ``LEAST`` where there is none, in columns by rising id.
    Slot j reaches from ``limits[:, j]`` down to above ``limits[:, j + 1]``; the limits fall.
    """
    order = np.argsort(~found, axis=1, kind="stable")  # falls; equal scores stay in order of ids
    ranked = np.take_along_axis(found, order, 1)
    floor = np.column_stack((limits[:, 1:], np.full(len(limits), LEAST)))
    parts = []
    for slot in range(limits.shape[1]):
        first = (ranked > limits[:, slot, None]).sum(axis=1)
        at = first[:, None] + np.arange(min(count, ranked.shape[1]))
        inside = at < ranked.shape[1]
        at = np.minimum(at, ranked.shape[1] - 1)
        value = np.take_along_axis(ranked, at, 1)
        anchor, column = np.nonzero(inside & (value > floor[:, slot, None]))
        parts.append((anchor, np.full(len(anchor), slot), value[anchor, column], row_ids[order[anchor, at[anchor, column]]]))
    return tuple(map(np.concatenate, zip(*parts)))


def compared(rows: DataFrame, anchors: DataFrame, same_label: bool, count: int) -> DataFrame:
    """(anchor_id, slot, score, vec_id): the best ``count`` rows in each slot of each anchor, over all rows.

    ``anchors`` has anchor_id, label, vector and limits. Rows have the anchor's label or another one, as asked for;
    an anchor is not compared with itself.
    """
    sent = anchors.select("anchor_id", "label", "vector", "limits").toArrow().combine_chunks()
    shared = rows.sparkSession.sparkContext.broadcast(sent)

    def compare(stream: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = {name: shared.value.column(name).combine_chunks() for name in shared.value.column_names}
        ids, labels = anchors["anchor_id"].to_numpy(), anchors["label"].to_numpy()
        limits = np.array(anchors["limits"].to_pylist(), np.int64)
        width = np.diff(anchors["vector"].offsets.to_numpy())
        held: list[tuple[np.ndarray, ...]] = []

        def kept(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
            anchor, slot, score, row = map(np.concatenate, zip(*parts))
            order = np.lexsort((row, -score, slot, anchor))
            group = (anchor * limits.shape[1] + slot)[order]
            place = np.arange(len(group)) - np.searchsorted(group, group)
            order = order[place < count]
            return anchor[order], slot[order], score[order], row[order]

        for batch in stream:
            row_ids = batch.column(0).to_numpy()
            order = np.argsort(row_ids)
            row_ids, row_labels = row_ids[order], batch.column(1).to_numpy()[order]
            for length in np.unique(width):
                vectors = matrix(batch.column(2), length)[order]
                of_length = np.flatnonzero(width == length)
                step = max(1, CELLS_AT_ONCE // len(row_ids))
                for at in range(0, len(of_length), step):
                    chosen = of_length[at:at + step]
                    found = scores(matrix(anchors["vector"].take(pa.array(chosen)), length), vectors)
                    fits = (labels[chosen, None] == row_labels) == same_label
                    found[~fits | (ids[chosen, None] == row_ids)] = LEAST
                    anchor, *best = best_per_slot(found, row_ids, limits[chosen], count)
                    held.append((chosen[anchor], *best))
            if held:
                held = [kept(held)]  # few rows per anchor and slot stay, whatever the task reads
        for anchor, slot, score, row in held:
            yield pa.RecordBatch.from_arrays([pa.array(ids[anchor]), pa.array(slot.astype(np.int32)), pa.array(score), pa.array(row)],
                                             names=["anchor_id", "slot", "score", "vec_id"])

    best = rows.select("vec_id", "label", "vector").mapInArrow(compare, "anchor_id bigint, slot int, score bigint, vec_id bigint")
    return top_n_per_group(best, ["anchor_id", "slot"], [F.desc("score"), F.asc("vec_id")], count)


def in_blocks(anchors: DataFrame, compare: Callable[[DataFrame], DataFrame], at_once: int) -> DataFrame:
    """``compare`` applied to at most about ``at_once`` anchors at a time."""
    blocks = anchors.count() // at_once + 1
    return reduce(DataFrame.union, [compare(anchors.where(F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)) == i)) for i in range(blocks)])


def hard_negatives(rows: DataFrame, anchors_at_once: int = ANCHORS_AT_ONCE) -> DataFrame:
    """Up to three hard negatives for every anchor and each of its up to five positives.

    ``rows`` comes from ``comparable`` and is read several times. Anchors are the rows with an id divisible by 50, their
    positives the best-scoring other rows of their label. A negative has another label and between 50 and 95 % of the
    positive's score; the best-scoring come first and smaller ids win ties. Of vectors of unequal length the
    components that both have are compared. An empty table gives none.
    """
    anchors = rows.where(F.col("vec_id") % ANCHOR_STEP == 0).select(F.col("vec_id").alias("anchor_id"), "label", "vector")
    folder = f"{output_root(rows.sparkSession)}/hard-negatives/{new_run_id()}"

    def stored(found: DataFrame, name: str) -> DataFrame:
        found.write.parquet(f"{folder}/{name}")
        return rows.sparkSession.read.parquet(f"{folder}/{name}")

    everything = anchors.withColumn("limits", F.array(F.lit(-LEAST - 1)))
    positives = stored(in_blocks(everything, lambda block: compared(rows, block, True, POSITIVES), anchors_at_once), "positives")
    limit = F.expr(f"cast(floor(cast({HIGHEST_PERCENT} as decimal(20,0)) * score / 100) as bigint)")
    # as many limits for every anchor: the lowest is repeated, which leaves empty slots
    limits = positives.groupBy("anchor_id").agg(F.sort_array(F.collect_list(limit), asc=False).alias("limits")).select(
        "anchor_id", F.transform(F.sequence(F.lit(0), F.lit(POSITIVES - 1)),
                                 lambda i: F.get("limits", F.least(i, F.size("limits") - 1))).alias("limits"))
    with_limits = anchors.join(limits, "anchor_id")
    negatives = stored(in_blocks(with_limits, lambda block: compared(rows, block, False, PER_PAIR), anchors_at_once), "negatives")
    near = negatives.groupBy("anchor_id").agg(F.sort_array(F.collect_list(
        F.struct((-F.col("score")).alias("below"), F.col("vec_id").alias("id")))).alias("near"))  # some 15 rows
    wide = F.lit(100).cast("decimal(20,0)")
    window = F.slice(F.filter("near", lambda n: -n["below"] * wide <= HIGHEST_PERCENT * F.col("score").cast("decimal(20,0)")), 1, PER_PAIR)
    return (positives.join(near, "anchor_id").select("anchor_id", F.col("vec_id").alias("positive_id"), "score", F.posexplode(window))
            .select("anchor_id", "positive_id", (F.col("pos") + 1).alias("rank"), F.col("col.id").alias("negative_id"),
                    F.col("score").alias("positive_score"), (-F.col("col.below")).alias("negative_score"))
            .where(LOWEST_PERCENT * F.col("positive_score").cast("decimal(20,0)") <= F.col("negative_score") * wide))


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives among all embeddings, a seventh of which get the label after their own."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    path = f"{output_root(spark)}/hard-negatives/{new_run_id()}"
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    comparable(vectors, label).write.parquet(path)
    return hard_negatives(spark.read.parquet(path))
