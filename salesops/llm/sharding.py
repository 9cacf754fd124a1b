"""Shards of nearly equal bytes by a histogram sort, in DataFrame operations only.

Rows are ordered by a key and cut into shards at splitters. To find the splitters without
sorting, exact bytes are counted below candidate boundaries, evenly spaced in the key's
range; the interval in which a splitter must lie is then divided further, until the bytes
left in it are within tolerance. Each round is one aggregation with a bounded result. Rows
are exchanged once, when the splitters are known.

A key that many rows share can hold several shards' bytes. Such rows are divided in the
wanted proportion by a draw that belongs to the row, so no key is too heavy for a shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesops.operators.ranking import global_row_number
from salesops.session import checkpoint_dir

SHARDS = 8
ROUND_BITS = 8  # 256 candidate boundaries in each interval and round
TOLERANCE = 0.001  # of a shard's bytes
_DRAWS = 1 << 40


def find_splitters(rows: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> list[tuple[int, float]]:
    """(key, share) for each border between shards, from rows of (key, size), both bigint and not null.

    A row lies before a splitter if its key is smaller, or equal with a draw below ``share``.
    """
    total, low, high = rows.agg(F.sum("size"), F.min("key"), F.max("key")).first()
    if not total:
        return [(0, 0.0)] * (shards - 1)
    shift = -(-(low ^ high).bit_length() // ROUND_BITS) * ROUND_BITS if (low < 0) == (high < 0) else 64
    # interval per splitter: the key's high bits, the bytes below it, the bytes in it
    found = [(low >> shift if shift < 64 else 0, 0, total)] * (shards - 1)
    wanted = [total * i / shards for i in range(1, shards)]
    while shift and any(inside > tolerance * total / shards for _, _, inside in found):
        shift -= ROUND_BITS
        cell = F.shiftright("key", shift)
        if shift + ROUND_BITS < 64:
            open_cells = sorted({prefix for prefix, _, _ in found})
            inside = rows.where(F.shiftright("key", shift + ROUND_BITS).isin(open_cells))
        else:
            inside = rows
        counted = sorted(map(tuple, inside.groupBy(cell.alias("cell")).agg(F.sum("size")).collect()))
        found = [_narrowed(counted, shift, prefix, below, target)
                 for (prefix, below, _), target in zip(found, wanted)]
    splitters = []
    for (prefix, below, inside), target in zip(found, wanted):
        if inside <= tolerance * total / shards:
            splitters.append((prefix << shift, 0.0))
        else:
            splitters.append((prefix, (target - below) / inside))
    return splitters


def _narrowed(counted: list[tuple[int, int]], shift: int, prefix: int, below: int, target: float) -> tuple[int, int, int]:
    """The cell of a counted interval in which ``target`` bytes are reached."""
    cells = [(cell, size) for cell, size in counted if shift + ROUND_BITS >= 64 or cell >> ROUND_BITS == prefix]
    for cell, size in cells:
        if below + size >= target:
            break
        below += size
    else:
        below -= size
    return cell, below, size


def shard_of(key: Column, draw: Column, splitters: list[tuple[int, float]]) -> Column:
    """Number of splitters at or before a row; ``draw`` is uniform in [0, 1)."""
    after = [((key > F.lit(k)) | ((key == F.lit(k)) & (draw >= F.lit(share)))).cast("int") for k, share in splitters]
    return sum(after, F.lit(0))


def sharded(rows: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """Rows of (key, size, ...) with ``shard`` from 0 and ``slot``, gapless from 0 in key order in each shard.

    Keys are bigint; a null key sorts first. Sizes are not null. Columns of the input that are called
    shard or slot are replaced. An empty table gives an empty result.
    """
    checkpoint_dir(rows.sparkSession)
    draw = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(_DRAWS)) / F.lit(float(_DRAWS))
    stored = rows.drop("shard", "slot").withColumn("_draw", draw).checkpoint()
    key = F.coalesce("key", F.lit(-(1 << 63)))
    splitters = find_splitters(stored.select(key.alias("key"), "size"), shards, tolerance)
    placed = stored.withColumn("shard", shard_of(key, F.col("_draw"), splitters))
    numbered = global_row_number(placed, [F.col("shard"), F.col("key").asc_nulls_first(), F.col("_draw")], "_place")
    before, offsets = 0, {}
    for shard, count in sorted(map(tuple, placed.groupBy("shard").count().collect())):
        offsets[shard] = before
        before += count
    offset = F.element_at(F.array(*(F.lit(offsets.get(s, 0)) for s in range(shards))), F.col("shard") + 1)
    return numbered.withColumn("slot", F.col("_place") - 1 - offset).drop("_place", "_draw")


def write_shards(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text", shards: int = SHARDS) -> None:
    """Write whole rows as Parquet in one folder per shard, in key order."""
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1
    number = F.coalesce(F.col(key).cast("bigint"), F.lit(-(1 << 63)))
    splitters = find_splitters(docs.select(number.alias("key"), size.alias("size")), shards)
    draw = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(_DRAWS)) / F.lit(float(_DRAWS))
    (docs.withColumn("shard", shard_of(number, draw, splitters)).repartitionByRange("shard", key)
     .sortWithinPartitions("shard", key).write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, ordered by doc_id over eight shards of nearly equal bytes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").alias("key"), (F.octet_length(text) + 1).cast("bigint").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharded(rows).select(F.col("key").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"),
                                "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
