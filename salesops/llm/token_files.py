"""Token ids of a corpus as binary files, with Elias-Fano encoded document boundaries.

Documents are put in ascending id order, encoded, closed with an end id, and written as
segments. A segment is one file:

    magic 4 bytes, then little-endian unsigned 32-bit numbers: part, place in part,
    documents, documents without id, tokens, bytes of the boundary and of the id section,
    then the first document id (signed 64-bit),
    the boundary section, the document id section, the token ids (unsigned 16 or 32-bit).

Segments in order of (part, place) hold the corpus in order. Where documents end is a rising
sequence, stored by Elias-Fano: the low bits of every value side by side, the high bits in
unary. That takes about 2 + log2(tokens / documents) bits a document instead of 64. Selecting
the i-th one bit gives back the i-th offset. Document ids rise too and are stored the same way.
Files are written and read by Spark, so they can lie in any store that Spark reaches.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesops.llm.text_ids import TextIds, read_tokenizer
from salesops.session import new_run_id, output_root

END_ID = 1
SEGMENT_TOKENS = 1 << 21
MAGIC = b"TOK1"
HEAD = "<4s7Iq"
HEAD_BYTES = struct.calcsize(HEAD)
SAMPLE = 256


class RisingNumbers:
    """A non-decreasing sequence of integers from 0 up, in Elias-Fano form."""

    HEAD = "<IBI"

    def __init__(self, content: bytes):
        self.count, self.low_bits, low_bytes = struct.unpack_from(self.HEAD, content)
        start = struct.calcsize(self.HEAD)
        self.low = np.frombuffer(content, np.uint8, low_bytes, start)
        samples = -(-self.count // SAMPLE)
        self.samples = np.frombuffer(content, "<u4", samples, start + low_bytes)
        self.high = np.frombuffer(content, np.uint8, -1, start + low_bytes + 4 * samples)

    @classmethod
    def pack(cls, values: np.ndarray) -> bytes:
        values = np.asarray(values, np.uint64)
        top = int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // max(1, len(values))).bit_length() - 1)
        low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        low = np.packbits(low.astype(np.uint8).ravel(), bitorder="little")
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(len(values))
        high = np.zeros(int(ones[-1]) + 1 if len(ones) else 0, np.uint8)
        high[ones] = 1
        return (struct.pack(cls.HEAD, len(values), low_bits, len(low)) + low.tobytes() + ones[::SAMPLE].astype("<u4").tobytes()
                + np.packbits(high, bitorder="little").tobytes())

    def _value(self, places: np.ndarray, ones: np.ndarray) -> np.ndarray:
        """Values at ``places`` whose one bits stand at ``ones``."""
        bits = places[:, None] * self.low_bits + np.arange(self.low_bits)
        low = (self.low[bits >> 3] >> (bits & 7) & 1).astype(np.int64) << np.arange(self.low_bits)
        return ((ones - places) << self.low_bits) + low.sum(axis=1, dtype=np.int64)

    def select(self, i: int) -> int:
        """The i-th number, read from the sampled one bit before it onwards."""
        start = int(self.samples[i // SAMPLE])
        byte, left, width = start >> 3, i % SAMPLE, 64
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[byte:byte + width], bitorder="little")) + 8 * byte
            ones = ones[ones >= start]
            if len(ones) > left:
                return int(self._value(np.array([i]), ones[left:left + 1])[0])
            width *= 4

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.count]
        return self._value(np.arange(self.count), ones)


class Segment:
    """One file read back: documents by place, without decoding the others."""

    def __init__(self, content: bytes):
        magic, self.part, self.place, self.count, self.nulls, self.tokens, ends, ids, self.first_id = struct.unpack_from(HEAD, content)
        if magic != MAGIC:
            raise ValueError("not a token file")
        self.ends = RisingNumbers(content[HEAD_BYTES:HEAD_BYTES + ends])
        self.doc_ids = RisingNumbers(content[HEAD_BYTES + ends:HEAD_BYTES + ends + ids])
        start = HEAD_BYTES + ends + ids
        wide = len(content) - start >= 4 * self.tokens > 0
        self.ids = np.frombuffer(content, "<u4" if wide else "<u2", self.tokens, start)

    def document(self, i: int) -> np.ndarray:
        """Token ids of the i-th document, its end id included."""
        return self.ids[self.ends.select(i - 1) if i else 0:self.ends.select(i)]

    @staticmethod
    def pack(part: int, place: int, doc_ids: list[int | None], documents: list[np.ndarray]) -> bytes:
        ids = np.concatenate(documents)
        nulls = doc_ids.count(None)
        first = doc_ids[nulls] if nulls < len(doc_ids) else 0
        ends = RisingNumbers.pack(np.cumsum([len(d) for d in documents]))
        names = RisingNumbers.pack(np.array([d - first for d in doc_ids[nulls:]], np.uint64))
        head = struct.pack(HEAD, MAGIC, part, place, len(documents), nulls, len(ids), len(ends), len(names), first)
        return head + ends + names + ids.astype("<u2" if ids.max() < 1 << 16 else "<u4").tobytes()


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = END_ID,
                      segment_tokens: int = SEGMENT_TOKENS) -> None:
    """Write all documents (doc_id, text) in ascending id order as segment files under ``path``.

    Null ids come first, equal ids lie side by side in any order. A null or empty text has
    the end id alone. A document is never cut; one longer than ``segment_tokens`` fills a segment.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def segments(stream: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TextIds(shared.value)
        part, place, names, documents, tokens = TaskContext.get().partitionId(), 0, [], [], 0
        end = np.array([end_id], np.int32)

        def packed():
            content = Segment.pack(part, place, names, documents)
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], names=["content"])

        for batch in stream:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                found = encode(t.as_py() for t in rows.column(1))
                for name, ids in zip(rows.column(0).to_pylist(), found):
                    if tokens and tokens + len(ids) >= segment_tokens:
                        yield packed()
                        place, names, documents, tokens = place + 1, [], [], 0
                    names.append(name)
                    documents.append(np.concatenate((ids, end)))
                    tokens += len(ids) + 1
        if names:
            yield packed()

    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    in_order = docs.select(F.col("doc_id").cast("bigint"), text).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # Spark's text writer puts a string's bytes in the file as they are; one record makes one file
    (in_order.mapInArrow(segments, "content binary").select(F.col("content").cast("string").alias("value"))
     .write.option("maxRecordsPerFile", 1).text(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files under ``path``.

    ``start`` counts the ids of all documents before it; the checksum is over the document's ids
    as little-endian unsigned 32-bit numbers.
    """
    def documents(stream: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for content in batch.column(0):
                segment = Segment(content.as_py())
                ends = segment.ends.all()
                starts = np.concatenate(([0], ends[:-1]))
                ids = segment.ids.astype("<u4")
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                names = [None] * segment.nulls + (segment.doc_ids.all() + segment.first_id).tolist()
                same = np.ones(segment.count, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.int64()), pa.array(starts), pa.array(ends - starts), pa.array(sums, pa.int64()),
                     pa.array(same * segment.part), pa.array(same * segment.place)],
                    names=["doc_id", "start", "n_tokens", "ids_crc32", "part", "place"])

    def heads(stream: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            values = [struct.unpack(HEAD, head.as_py()) for head in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array([v[i] for v in values], pa.int64()) for i in (1, 2, 5)],
                                             names=["part", "place", "tokens"])

    files = spark.read.format("binaryFile").load(path)
    sizes = (files.select(F.substring("content", 1, HEAD_BYTES).alias("head"))
             .mapInArrow(heads, "part bigint, place bigint, tokens bigint"))
    in_part = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per written partition
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before_part"))
    before = (sizes.withColumn("before", F.coalesce(F.sum("tokens").over(in_part), F.lit(0))).join(parts, "part")
              .select("part", "place", (F.col("before") + F.col("before_part")).alias("before")))
    rows = files.select("content").mapInArrow(
        documents, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, part bigint, place bigint")
    return rows.join(before, ["part", "place"]).select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token files in the session's shared folder and list them as read back."""
    path = f"{output_root(spark)}/token-files/{new_run_id()}"
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path, read_tokenizer())
    return read_token_files(spark, path)
