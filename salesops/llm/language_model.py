"""Language-model scores of documents from a weighted backoff automaton.

The model is a word bigram model smoothed with a unigram model, which gives every word
(count + 0.5) / (N + 0.5 (V + 1)). As an automaton, a state is the last word and an arc each word seen after
it. Of a state seen c times, the arc of a pair seen n times has probability n / (c + f), and the failure arc leads to the
unigram state with f / (c + f). Here f = 3 c^0.8 follows the number of different words after a state, which grows
more slowly than its count. One walk over a text from left to right carries the state and sums up the log-probability
of the text and its end.

Every pair counts, however rare, so counts grow with the corpus and no task holds them all. Texts become blocks of
bounded size. A block sends the hashes of its words and pairs, in order and packed, to the tasks that add up a range
of hashes, and gets back the totals in the same order.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesops.llm.words import Numbers
from salesops.session import new_run_id, output_root

BLOCK_TOKENS = 3_000_000
END = b"\n"  # white space, so never a word
PACKED = "<qB"


def is_held_out(doc_id: Column) -> Column:
    """Whether crc32 of the id as text leaves remainder 1 when divided by 5; a null id is trained on."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 1


def failure(count: np.ndarray) -> np.ndarray:
    """What the failure arc of a state weighs against ``count`` occurrences."""
    return 3 * np.maximum(count, 1) ** 0.8


def packed(values: np.ndarray) -> bytes:
    """Numbers from 0 up in as few whole bytes as the largest needs, compressed."""
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return struct.pack(PACKED, len(values), width) + pa.compress(planes, "zstd", asbytes=True)


def unpacked(content: bytes) -> np.ndarray:
    count, width = struct.unpack_from(PACKED, content)
    planes = pa.decompress(content[struct.calcsize(PACKED):], count * width, "zstd", asbytes=True)
    values = np.zeros((count, 8), np.uint8)
    values[:, :width] = np.frombuffer(planes, np.uint8).reshape(width, count).T
    return values.view("<u8").ravel()


def in_blocks(docs: DataFrame, block_tokens: int) -> DataFrame:
    """One row for about ``block_tokens`` tokens: documents, the hashes of the distinct words, and all texts as numbers of these.

    Word 0 is the end, which closes each text.
    """
    def build(stream: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        words, texts, ids, held = Numbers({END: 0}), [], [], []

        def written() -> pa.RecordBatch:
            lengths = [len(t) for t in texts]
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
            row = {"block": number, "doc_ids": ids, "held_out": held, "lengths": lengths, "words": hashes.tobytes(),
                   "tokens": packed(np.concatenate(texts)), "trained": sum(n for n, h in zip(lengths, held) if not h)}
            return pa.RecordBatch.from_pylist([row], pa.schema(fields))

        count = 0
        for batch in stream:
            for doc_id, is_held, text in zip(*batch.columns):
                tokens = [*text.as_py().lower().split(), END]
                texts.append(np.fromiter(map(words.__getitem__, tokens), np.int32, len(tokens)))
                ids.append(doc_id.as_py())
                held.append(is_held.as_py())
                count += len(tokens)
                if count >= block_tokens:
                    yield written()
                    number, count = number + 1, 0
                    words, texts, ids, held = Numbers({END: 0}), [], [], []
        if texts:
            yield written()

    fields = [("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())),
              ("lengths", pa.list_(pa.int32())), ("words", pa.binary()), ("tokens", pa.binary()), ("trained", pa.int64())]
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    return docs.select(F.col("doc_id").cast("bigint"), is_held_out(F.col("doc_id")).alias("held_out"), text).mapInArrow(
        build, "block bigint, doc_ids array<bigint>, held_out array<boolean>, lengths array<int>, words binary, tokens binary, trained bigint")


class Arcs:
    """The words and word pairs of a block, by number and by hash."""

    def __init__(self, words: bytes, tokens: bytes):
        self.words = np.frombuffer(words, np.uint64)
        self.tokens = unpacked(tokens).astype(np.int64)
        # each text follows the end of the one before it
        self.used = np.concatenate(([0], self.tokens[:-1])) * len(self.words) + self.tokens
        self.pairs = np.unique(self.used)
        first, second = self.words[self.pairs // len(self.words)], self.words[self.pairs % len(self.words)]
        hashes = first * np.uint64(0x9E3779B97F4A7C15) + second
        self.by_hash = {"words": np.argsort(self.words), "pairs": np.argsort(hashes)}
        self.hashes = {"words": self.words[self.by_hash["words"]], "pairs": hashes[self.by_hash["pairs"]]}


def totals(blocks: DataFrame, ranges: int) -> DataFrame:
    """(block, range, words, pairs, distinct): how often the words and pairs of a block occur in training, over all blocks.

    Both are in order of their hashes, a range at a time. ``distinct`` counts the different words of a range, in one of its rows.
    """
    def send(stream: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for row in batch.to_pylist():
                arcs = Arcs(row["words"], row["tokens"])
                trained = ~np.repeat(row["held_out"], row["lengths"])
                counts = {"words": np.bincount(arcs.tokens[trained], minlength=len(arcs.words)),
                          "pairs": np.bincount(np.searchsorted(arcs.pairs, arcs.used[trained]), minlength=len(arcs.pairs))}
                columns = {"range": np.arange(ranges), "block": np.full(ranges, row["block"])}
                for kind, hashes in arcs.hashes.items():
                    count = counts[kind][arcs.by_hash[kind]]
                    cuts = np.searchsorted((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32), np.arange(ranges + 1))
                    parts = [slice(a, b) for a, b in zip(cuts, cuts[1:])]
                    columns[kind] = [packed(np.diff(hashes[p], prepend=np.uint64(0))) for p in parts]
                    columns[f"{kind}_counts"] = [packed(count[p]) for p in parts]
                yield pa.RecordBatch.from_pydict(columns)

    def add(rows: pa.Table) -> pa.Table:
        found = {}
        for kind in ("words", "pairs"):
            hashes = [np.cumsum(unpacked(h), dtype=np.uint64) for h in rows.column(kind).to_pylist()]
            counts = np.concatenate([unpacked(c) for c in rows.column(f"{kind}_counts").to_pylist()])
            inverse = np.unique(np.concatenate(hashes), return_inverse=True)[1]
            total = np.bincount(inverse, counts).astype(np.int64)
            found[kind] = [packed(t) for t in np.split(total[inverse], np.cumsum([len(h) for h in hashes])[:-1])]
            found.setdefault("distinct", [int((total > 0).sum())] + [0] * (len(rows) - 1))
        return pa.table({"block": rows.column("block"), "range": rows.column("range"), **found})

    sent = blocks.select("block", "held_out", "lengths", "words", "tokens").mapInArrow(
        send, "range bigint, block bigint, words binary, words_counts binary, pairs binary, pairs_counts binary")
    return sent.groupBy("range").applyInArrow(add, "block bigint, range bigint, words binary, pairs binary, distinct bigint")


def walk(arcs: Arcs, lengths: np.ndarray, arc_weight: np.ndarray, failure_weight: np.ndarray, word_weight: np.ndarray) -> np.ndarray:
    """The log10 probability of every text, one token of all texts at a time.

    A text's state is its last word. ``arc_weight`` belongs to ``arcs.pairs``; it is zero for a pair never seen in training.
    """
    order = np.argsort(-lengths, kind="stable")
    start, length = (np.cumsum(lengths) - lengths)[order], lengths[order]
    state, score = np.zeros(len(order), np.int64), np.zeros(len(order))
    going = len(length) - np.searchsorted(length[::-1], np.arange(length[0]), "right")
    for step, active in enumerate(going.tolist()):
        word, last = arcs.tokens[start[:active] + step], state[:active]
        arc = np.searchsorted(arcs.pairs, last * len(arcs.words) + word)
        score[:active] += np.log10(arc_weight[arc] + failure_weight[last] * word_weight[word])
        state[:active] = word
    return score[np.argsort(order)]


def scored(docs: DataFrame, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Scores for every row of ``docs`` (doc_id, text), learned from the rows that are not held out.

    A null or empty text is the end alone. Repeated rows count and are scored each time. With no
    training row every token is unknown, and an empty table gives none. Returns doc_id, held_out, n_tokens, n_known
    (tokens seen in training), train_tokens, base_score (unigram log10 probability) and score.
    """
    spark = docs.sparkSession
    folder = f"{output_root(spark)}/language-model/{new_run_id()}"
    in_blocks(docs, block_tokens).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    tokens, trained = blocks.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda n, x: n + x)), F.sum("trained")).first()
    totals(blocks, (tokens or 0) // block_tokens + 1).write.parquet(f"{folder}/totals")
    counted = spark.read.parquet(f"{folder}/totals")
    distinct = counted.agg(F.sum("distinct")).first()[0]

    def score(block: pa.Table, counts: pa.Table) -> pa.Table:
        row, = block.to_pylist()
        arcs, lengths = Arcs(row["words"], row["tokens"]), np.array(row["lengths"], np.int64)
        counts = counts.sort_by("range")
        seen = {}
        for kind, order in arcs.by_hash.items():
            seen[kind] = np.zeros(len(order), np.int64)
            seen[kind][order] = np.concatenate([unpacked(c) for c in counts.column(kind).to_pylist()])
        weight = (seen["words"] + 0.5) / (trained + 0.5 * (distinct + 1))
        whole = seen["words"] + failure(seen["words"])
        last = arcs.pairs // len(arcs.words)
        starts = np.cumsum(lengths) - lengths
        return pa.table({
            "doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": row["held_out"], "n_tokens": lengths,
            "n_known": np.add.reduceat((seen["words"] > 0)[arcs.tokens].astype(np.int64), starts),
            "train_tokens": np.full(len(lengths), trained), "base_score": np.add.reduceat(np.log10(weight)[arcs.tokens], starts),
            "score": walk(arcs, lengths, seen["pairs"] / whole[last], failure(seen["words"]) / whole, weight)})

    return blocks.drop("trained").groupBy("block").cogroup(counted.drop("distinct").groupBy("block")).applyInArrow(
        score, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram and language-model scores of every document."""
    return scored(spark.read.parquet(f"{data_dir}/documents.parquet"))
