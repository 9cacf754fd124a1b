"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint has 64 bits, one majority vote per bit over the hashes of all word
shingles. Documents link when their fingerprints differ in at most ``max_bits`` bits.

Pairs are found without comparing everything with everything. Equal fingerprints are
one class. A fingerprint is cut into ``segments`` parts; two that differ in at most
``max_bits`` bits agree on at least ``segments - max_bits`` parts, so each is filed once
per choice of that many parts. Inside such a block, distances to fixed reference
fingerprints (pivots) are tabled once per fingerprint. By the triangle inequality a pair
whose distances to any pivot differ by more than ``max_bits`` cannot link; only the
pairs that survive all pivots are compared bit by bit. A block reports the members of
each linked set with its smallest member, not its pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesops.llm.batches import map_texts, whole_groups
from salesops.llm.components import unite
from salesops.operators.links import components
from salesops.session import checkpoint_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
SEGMENTS = 6
PIVOTS = 16
BLOCK_ROWS = 4096  # larger blocks are cut in pieces, and every two pieces meet in a task
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text as an unsigned integer: A-Z lower-cased, words split at ASCII white space.

    Fewer words than a shingle count as one shingle; no word gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    starts, ends = starts[:len(words) - size + 1], ends[size - 1:]
    votes = np.zeros(64, np.int64)
    hashed = xxhash.xxh64_intdigest
    for i in range(0, len(starts), 65536):
        part = zip(starts[i:i + 65536].tolist(), ends[i:i + 65536].tolist())
        values = np.array([hashed(joined[s:e], 42) for s, e in part], "<u8")
        votes += np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * votes > len(starts), bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS, keep: tuple[str, ...] = ()) -> DataFrame:
    """(``id_col``, any ``keep`` columns, fp): the fingerprint of every row's whole text as a signed bigint."""
    def signed(texts: Iterator[bytes]) -> Iterator[tuple]:
        for text in texts:
            value = fingerprint(text, shingle_words)
            yield (value - (1 << 64) if value >> 63 else value,)

    return map_texts(docs, [id_col, *keep], text_col, "fp bigint", lambda: signed)


def linked_fingerprints(fps: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS,
                        block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Edges (a, b) that connect all distinct ``fp`` values differing in at most ``max_bits`` bits.

    The edges span the linked sets; they are not every linking pair. More ``segments`` make
    blocks smaller and file each fingerprint more often; 7 suits billions of fingerprints.
    """
    if segments <= max_bits:
        raise ValueError("segments must exceed max_bits")
    cuts = [64 * i // segments for i in range(segments + 1)]
    masks = [sum((1 << cuts[s + 1]) - (1 << cuts[s]) for s in chosen)
             for chosen in combinations(range(segments), segments - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)))
    filed = fps.select("fp", F.explode(keys).alias("block"))
    large = (filed.groupBy("block").count().where(F.col("count") > block_rows)
             .select("block", F.ceil(F.col("count") / block_rows).cast("int").alias("pieces")))
    piece = F.pmod(F.xxhash64("fp", F.lit("piece")), F.col("pieces")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("pieces") - 1), lambda x: x != piece)
    met = F.transform(others, lambda x: F.xxhash64("block", F.least(x, piece), F.greatest(x, piece)))
    dealt = (filed.join(large, "block", "left")
             .select(F.explode(F.when(F.col("pieces").isNull(), F.array("block")).otherwise(met)).alias("block"), "fp"))

    def links(stream: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_groups(stream):
            a, b = _spanning_links(part["block"], part["fp"].view(np.uint64), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return dealt.repartition("block").sortWithinPartitions("block").mapInArrow(links, "a bigint, b bigint")


def _spanning_links(block: np.ndarray, fp: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each linked fingerprint with the first one of its linked set, within every block of a sorted batch."""
    pivots = np.random.default_rng(7).integers(0, 1 << 64, PIVOTS, np.uint64)
    table = np.bitwise_count(fp[None, :] ^ pivots[:, None]).astype(np.int16)
    group = np.cumsum(np.concatenate(([0], block[1:] != block[:-1])))
    place = group * 256 + table[0]
    order = np.argsort(place, kind="stable")
    place, fp, table = place[order], fp[order], table[:, order]
    last = np.searchsorted(place, place + max_bits, "right")  # the first pivot bounds the range to look at
    width = last - np.arange(len(fp)) - 1
    parent = np.arange(len(fp))
    done = np.concatenate(([0], np.cumsum(width)))
    start = 0
    while start < len(fp):
        stop = max(start + 1, int(np.searchsorted(done, done[start] + PAIRS_AT_ONCE, "right")) - 1)
        left = np.repeat(np.arange(start, stop), width[start:stop])
        right = left + 1 + np.arange(len(left)) - np.repeat(done[start:stop] - done[start], width[start:stop])
        for distances in table[1:]:
            near = np.abs(distances[left] - distances[right]) <= max_bits
            left, right = left[near], right[near]
        near = np.bitwise_count(fp[left] ^ fp[right]) <= max_bits
        unite(parent, left[near], right[near])
        start = stop
    member = np.flatnonzero(parent != np.arange(len(fp)))
    return fp[member], fp[parent[member]]


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, segments: int = SEGMENTS,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """(fp, ``id_col``, ``keep`` columns, root, component_id) for every row of ``docs``.

    ``root`` is the group's smallest fingerprint, ``component_id`` the smallest id reachable over links, the row's own included. Null and
    empty texts have fingerprint zero and link like any other. Repeated rows stay, with the
    same component. Ids that are null are ignored when the smallest is taken. Other columns of
    ``docs`` play no part.
    """
    checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, id_col, text_col, shingle_words, keep).checkpoint()
    classes = marked.groupBy("fp").agg(F.min(id_col).alias("least_id"))
    roots = components(linked_fingerprints(classes.select("fp"), max_bits, segments))
    rooted = (classes.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
              .select("fp", "least_id", F.coalesce("root", "fp").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return marked.join(rooted.join(smallest, "root").select("fp", "root", "component_id"), "fp")


def one_per_group(docs: DataFrame) -> DataFrame:
    """The row with the smallest doc_id of each group of near-duplicates, with the columns of ``docs``.

    Rows that share that id count as copies too: the one with the smallest hash of all its columns
    stays. Rows without any id form groups by their linked fingerprints and keep one likewise.
    """
    marked = docs.select("doc_id", "text", F.xxhash64(*docs.columns).alias("row_hash"))
    groups = near_duplicates(marked, keep=("row_hash",))
    chosen = (groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
              .groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("root")).alias("root"))
              .agg(F.min("row_hash").alias("row_hash")))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64(*docs.columns).alias("row_hash"))
    kept = rows.join(chosen.select("row_hash"), "row_hash", "left_semi")
    return kept.dropDuplicates(["row_hash"]).select("row.*")


def document_fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint as 16 hexadecimal digits and its group of near duplicates."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
