"""Packing of encoded documents into training sequences of one length, by minimum bin slack.

Every task packs the documents it reads, so no text is shuffled. A document of a whole sequence or
more fills sequences of its own, and its rest waits in a pool of at most ``POOL`` rests. Each window
(sequence) gets the longest rest, then the multiset of the other lengths that comes closest to its
capacity: a bitset holds all sums that the lengths reach, and going back through its states tells how
many rests of each length to take. What is still free is filled by cutting one more rest. A task's last
tokens, too few for a window, are laid into sequences whose lengths are powers of two, which need no
padding either.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesops.llm.text_ids import TextIds, read_tokenizer

CAPACITY = 4096
END_ID = 2
POOL = 256
TEXTS_AT_ONCE = 500
ROWS_OUT = 2000


class Piece(NamedTuple):
    """Consecutive ids of a document, from its ``start``-th on."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:length]), self._replace(start=self.start + length, ids=self.ids[length:])


def closest_fill(lengths: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length to take so that they sum up to ``room`` or as little less as possible.

    ``lengths`` tells how many there are of each. Bit s of ``sums`` is set if some choice has sum s.
    """
    sums, within, states = 1, (1 << room + 1) - 1, []
    for length in sorted((n for n in lengths if n <= room), reverse=True):
        left, copies = min(lengths[length], room // length), 1
        while left and not sums >> room:  # 1, 2, 4, ... copies at a time reach every count
            copies = min(copies, left)
            states.append((length, copies, sums))
            sums |= sums << length * copies & within
            left, copies = left - copies, copies * 2
    total, taken = sums.bit_length() - 1, defaultdict(int)
    for length, copies, before in reversed(states):
        if not before >> total & 1:
            taken[length] += copies
            total -= length * copies
    return dict(taken)


class Pool:
    """Rests that wait for a sequence."""

    def __init__(self):
        self.rests: dict[int, list[Piece]] = defaultdict(list)
        self.count = self.tokens = 0

    def add(self, rest: Piece) -> None:
        self.rests[len(rest.ids)].append(rest)
        self.count += 1
        self.tokens += len(rest.ids)

    def take(self, length: int) -> Piece:
        rest = self.rests[length].pop()
        if not self.rests[length]:
            del self.rests[length]
        self.count -= 1
        self.tokens -= length
        return rest

    def window(self, capacity: int) -> list[Piece]:
        """Rests that fill a sequence; there must be enough tokens for one."""
        chosen = [self.take(max(self.rests))]
        room = capacity - len(chosen[0].ids)
        for length, count in closest_fill({n: len(r) for n, r in self.rests.items()}, room).items():
            chosen += [self.take(length) for _ in range(count)]
            room -= length * count
        if room:  # every rest left is longer than this
            first, second = self.take(max(self.rests)).cut(room)
            chosen.append(first)
            self.add(second)
        return chosen

    def last(self) -> Iterator[list[Piece]]:
        """All that is left, in sequences with lengths of a power of two."""
        rests = [self.take(n) for n in sorted(self.rests, reverse=True) for _ in range(len(self.rests[n]))]
        left = sum(len(r.ids) for r in rests)
        while left:
            room, chosen = 1 << left.bit_length() - 1, []
            left -= room
            while room:
                rest = rests.pop(0)
                if len(rest.ids) > room:
                    rest, second = rest.cut(room)
                    rests.insert(0, second)
                chosen.append(rest)
                room -= len(rest.ids)
            yield chosen


def sequences(documents: Iterable[tuple[int | None, np.ndarray]], capacity: int = CAPACITY, pool_size: int = POOL) -> Iterator[list[Piece]]:
    """The pieces of every sequence, for documents given as (doc_id, ids)."""
    pool = Pool()
    for doc_id, ids in documents:
        rest = Piece(doc_id, 0, ids, len(ids))
        while len(rest.ids) >= capacity:
            full, rest = rest.cut(capacity)
            yield [full]
        if len(rest.ids):
            pool.add(rest)
        while pool.count > pool_size and pool.tokens >= capacity:
            yield pool.window(capacity)
    while pool.tokens >= capacity:
        yield pool.window(capacity)
    yield from pool.last()


def packed(docs: DataFrame, tokenizer_json: str, end_id: int = END_ID, capacity: int = CAPACITY) -> DataFrame:
    """All documents (doc_id, text), each closed with ``end_id``, as pieces of sequences.

    Returns doc_id, start (ids of the document before the piece), length, ids (little-endian unsigned
    32-bit numbers), doc_tokens, sequence_id and offset (ids of the sequence before the piece). Ids of
    sequences are unique, not gapless. A null or empty text has the end id alone, repeated rows and null ids
    are packed like others, an empty table gives none, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encoded(stream: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, np.ndarray]]:
        encode, end = TextIds(shared.value), np.array([end_id], np.int32)
        for batch in stream:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = batch.slice(at, TEXTS_AT_ONCE)
                for doc_id, ids in zip(rows.column(0).to_pylist(), encode(t.as_py() for t in rows.column(1))):
                    yield doc_id, np.concatenate((ids, end))

    def pack(stream: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, first = [], TaskContext.get().partitionId() << 33

        def written() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        for number, pieces in enumerate(sequences(encoded(stream), capacity)):
            offset = 0
            for p in pieces:
                rows.append((p.doc_id, p.start, len(p.ids), p.ids.astype("<u4").tobytes(), p.doc_tokens, first + number, offset))
                offset += len(p.ids)
            if len(rows) >= ROWS_OUT:
                yield written()
                rows.clear()
        if rows:
            yield written()

    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    types = [pa.binary() if name == "ids" else pa.int64() for name in names]
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    return docs.select(F.col("doc_id").cast("bigint"), text).mapInArrow(
        pack, ", ".join(f"{n} {'binary' if n == 'ids' else 'bigint'}" for n in names))


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum in place of its ids."""
    pieces = packed(spark.read.parquet(f"{data_dir}/documents.parquet"), read_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
