"""Chat formatting: logged conversations without their own earlier snapshots, rendered as text.

Chat logs often hold a conversation once per turn, each log one turn longer. A rolling hash
over the turns identifies every prefix of every conversation: a conversation whose whole
hash is also the hash of a shorter prefix of another one is a snapshot of it. An anti-join
drops those, and of equal conversations the one with the smallest id stays. What is left is
rendered turn by turn.

The hash after turn k is the sum of hashes of (position, role, text) up to k, kept twice with
different seeds. Sums can be taken in parts, so a conversation with very many turns is cut
into chunks of turn numbers and never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesops.session import checkpoint_dir

TURNS_PER_CHUNK = 256
TURNS_PER_PART = 1000
_HALF = 1 << 32


def rolling_hashes(turns: DataFrame) -> DataFrame:
    """(conv_id, position, length, hash1, hash2, turn, role, text_hash) for every distinct turn.

    Positions run from 1 in order of ``turn`` (null first), role and text. Rows that repeat a turn
    word for word count once.
    """
    slim = turns.select("conv_id", "turn", "role", F.xxhash64("text", F.col("text").isNull()).alias("text_hash")).distinct()
    chunk = F.floor(F.col("turn") / TURNS_PER_CHUNK).alias("chunk")
    slim = slim.select("*", chunk)
    group = ["conv_id", "chunk"]
    order = [F.col("turn").asc_nulls_first(), F.col("role").asc_nulls_first(), F.col("text_hash")]
    placed = slim.withColumn("local", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    placed = _with_earlier(placed, group, {"earlier": F.count(F.lit(1))})
    placed = placed.withColumn("position", F.col("local") + F.col("earlier"))
    # halves of the hash, so that sums of bigint don't overflow
    for seed in (1, 2):
        value = F.xxhash64(F.lit(seed), "position", F.col("role").isNull(), "role", "text_hash")
        placed = placed.withColumn(f"part{seed}", F.pmod(value, F.lit(_HALF)))
    so_far = Window.partitionBy(*group).orderBy("position")
    sums = {f"sum{seed}": F.sum(f"part{seed}") for seed in (1, 2)}
    placed = _with_earlier(placed, group, sums)
    lengths = placed.groupBy("conv_id").agg(F.max("position").alias("length")).withColumnRenamed("conv_id", "of")
    hashes = [(F.sum(f"part{seed}").over(so_far) + F.col(f"sum{seed}")).alias(f"hash{seed}") for seed in (1, 2)]
    hashed = placed.select("conv_id", "position", *hashes, "turn", "role", "text_hash")
    return hashed.join(lengths, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")


def _with_earlier(rows: DataFrame, group: list[str], sums: dict[str, Column]) -> DataFrame:
    """Add what all earlier chunks of the same conversation sum up to."""
    chunks = rows.groupBy(*group).agg(*(value.alias(name) for name, value in sums.items()))
    earlier = (Window.partitionBy("conv_id").orderBy(F.col("chunk").asc_nulls_first())
               .rowsBetween(Window.unboundedPreceding, -1))
    chunks = chunks.select(F.col("conv_id").alias("of"), F.col("chunk").alias("at"),
                           *(F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(name) for name in sums))
    same = F.col("conv_id").eqNullSafe(F.col("of")) & F.col("chunk").eqNullSafe(F.col("at"))
    return rows.join(chunks, same).drop("of", "at")


def maximal(hashes: DataFrame) -> DataFrame:
    """(conv_id, copies) of the conversations that are no prefix of a longer one, one for each distinct content."""
    whole = hashes.where("position = length").groupBy("length", "hash1", "hash2").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies"))
    prefixes = hashes.where("position < length").select(F.col("position").alias("length"), "hash1", "hash2").distinct()
    return whole.join(prefixes, ["length", "hash1", "hash2"], "left_anti").select("conv_id", "copies")


def rendered(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """(conv_id, part, n_turns, copies, text) of every maximal conversation in ``turns`` (conv_id, turn, role, text).

    Each turn reads ``<|role|>``, a line end, its text and a line end; a null role reads unknown and a
    null text is empty. ``copies`` counts the conversations with exactly these turns. A conversation
    of more than ``turns_per_part`` turns continues in further parts, numbered from 0, so that no row
    grows without bound. Rows with a null conv_id are one conversation.
    """
    checkpoint_dir(turns.sparkSession)
    hashes = rolling_hashes(turns).checkpoint()
    kept = maximal(hashes).withColumnRenamed("conv_id", "of")
    chosen = hashes.join(kept, F.col("conv_id").eqNullSafe(F.col("of"))).select(
        F.struct("conv_id", "turn", "role", "text_hash").alias("key"), "position", "copies")
    texts = turns.select(F.struct("conv_id", "turn", "role", F.xxhash64("text", F.col("text").isNull()).alias("text_hash")).alias("turn_key"),
                         F.coalesce("text", F.lit("")).alias("text"))
    line = F.concat(F.lit("<|"), F.coalesce("key.role", F.lit("unknown")), F.lit("|>\n"), "text", F.lit("\n"))
    part = F.floor((F.col("position") - 1) / turns_per_part).cast("int")
    lines = (texts.join(chosen, F.col("turn_key").eqNullSafe(F.col("key")))
             .select("key.conv_id", part.alias("part"), "copies", "position", line.alias("line")))
    listed = F.array_sort(F.collect_set(F.struct("position", "line")))
    return (lines.groupBy("conv_id", "part").agg(F.first("copies").alias("copies"), listed.alias("lines"))
            .select("conv_id", "part", F.size("lines").alias("n_turns"), "copies",
                    F.array_join(F.col("lines.line"), "").alias("text")))


def conversation_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged conversation that is not a snapshot of a longer one, as training text."""
    return rendered(spark.read.parquet(f"{data_dir}/conversations.parquet"))
