"""Mixing sources to target weights by repeating or thinning their documents.

Words are summed per source and shared out by weight; a source's repetition rate is its
target over its size. Every document is taken floor(rate) times, plus once more when a
draw seeded by its id falls below the rate's fraction. Of a fixed number of seeds, each
source uses the one whose words come closest to its target, so that a few very long
documents do not pull the mix away from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesops.operators.ranking import global_row_number
from salesops.session import checkpoint_dir

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEEDS = 32
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target) from (source, size) rows.

    Sources in code point order, null last, take ``weights`` in turn. No target exceeds
    ``max_repeats`` times its source's size; what a source cannot take goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = global_row_number(totals, [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = ranked.select("source", "source_size", weight.alias("weight"),
                           (F.col("source_size") * max_repeats).alias("most")).checkpoint()
    level, before = 0.0, -1.0
    while level != before:  # words per unit of weight; rises until no further source is full
        full = F.col("most") <= F.col("weight") * F.lit(level)
        rest, free = ranked.agg(F.sum("source_size") - F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0)),
                                F.sum(F.when(~full, F.col("weight")))).first()
        level, before = (max(level, rest / free) if free else level), level
    return ranked.select("source", "source_size",
                         F.least(F.col("most").cast("double"), F.col("weight") * F.lit(level)).alias("target"))


def mixing_plan(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target, rate, seed) from (doc_id, source, size) rows."""
    targets = source_targets(sizes, weights, max_repeats).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)).checkpoint()
    rated = _with_source(sizes, targets)
    taken = [F.sum(F.col("size") * copies(F.lit(seed))).alias(f"taken{seed}") for seed in range(SEEDS)]
    tried = rated.groupBy("source", "source_size", "target", "rate").agg(*taken)
    misses = [F.struct(F.abs(F.col(f"taken{seed}") - F.col("target")), F.lit(seed).alias("seed")) for seed in range(SEEDS)]
    return tried.select("source", "source_size", "target", "rate", F.least(*misses)["seed"].alias("seed")).checkpoint()


def copies(seed: Column) -> Column:
    """Times that a document is taken, from its ``doc_id`` and its source's ``rate``."""
    draw = F.pmod(F.xxhash64(seed, F.col("doc_id")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    whole = F.floor("rate")
    return (whole + (draw < F.col("rate") - whole).cast("int")).cast("int")


def _with_source(rows: DataFrame, plan: DataFrame) -> DataFrame:
    named = plan.withColumnRenamed("source", "of_source")
    return rows.join(named, rows["source"].eqNullSafe(named["of_source"]), "left").drop("of_source")


def measured(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size) of every document, stored once since several passes read it."""
    checkpoint_dir(docs.sparkSession)
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, with the columns of ``docs``.

    Only words count towards targets, so documents without one follow their source's rate.
    Rows that share a doc_id and source are taken equally often; null ids and sources are values
    like any other.
    """
    plan = mixing_plan(measured(docs), weights, max_repeats).select("source", "rate", "seed")
    inner = docs.select(F.struct("*").alias("row"), "doc_id", "source")
    times = F.array_repeat(F.lit(0), copies(F.col("seed")))
    return _with_source(inner, plan).select("row", F.explode(times)).select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document, with the size and target of its source."""
    sizes = measured(spark.read.parquet(f"{data_dir}/documents.parquet"))
    times = copies(F.col("seed"))
    return _with_source(sizes, mixing_plan(sizes)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken"), "source", times.alias("copies"))
