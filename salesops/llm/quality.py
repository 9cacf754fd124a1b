"""Quality rules: base text statistics and a hashed n-gram likelihood ratio.

Two multinomial distributions over hashed byte n-grams are counted: one over a sample of
trusted documents, one over the whole corpus. A document's score is the mean, over all its
n-grams, of ln(p_trusted / p_corpus); dividing by the number of n-grams makes long and short
documents comparable. Fine text scores near zero in any language that the trusted sample
holds; markup debris, shouting and symbol noise score far below. Every document is judged
by the same fixed threshold, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesops.llm.batches import map_texts

NGRAM_BYTES = 3
BUCKET_BITS = 16
TRUSTED_DOCS = 20_000  # largest sample of trusted documents
THRESHOLD = -0.25
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SLICE = 1 << 20
SYMBOLS = b"#*$%&|<>"


def buckets(text: bytes, n: int = NGRAM_BYTES, bits: int = BUCKET_BITS) -> Iterator[np.ndarray]:
    """Hash buckets of all byte n-grams of a text, a slice at a time."""
    data = np.frombuffer(text, np.uint8)
    for start in range(0, len(data) - n + 1, SLICE):
        part = data[start:start + SLICE + n - 1].astype(np.uint64)
        code = part[:len(part) - n + 1]
        for i in range(1, n):
            code = (code << np.uint64(8)) | part[i:len(part) - n + 1 + i]
        yield ((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int64)


def text_statistics(text: bytes) -> tuple[int, int, int, int, int]:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of a UTF-8 text.

    Words are runs without ASCII white space. ``n_repeat_words`` counts the words inside any
    three-word window that occurs at least twice, its first occurrence included.
    """
    words = text.split()
    if not words:
        return 0, 0, len(text) - len(text.translate(None, SYMBOLS)), 0, 0
    chars = np.frombuffer(b"".join(words), np.uint8)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), int(np.count_nonzero((chars & 0xC0) != 0x80)), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), _repeated_words(words))


def _repeated_words(words: list[bytes]) -> int:
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1]
    _, window, count = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    repeated = count[window] > 1
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[i:len(words) - 2 + i] |= repeated
    return int(covered.sum())


def trusted_ids(labels: DataFrame, limit: int = TRUSTED_DOCS) -> DataFrame:
    """At most ``limit`` ids of documents labelled good by every label, chosen by hash."""
    good = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1")
    return good.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def ngram_weights(docs: DataFrame, trusted: DataFrame, n: int = NGRAM_BYTES, bits: int = BUCKET_BITS) -> np.ndarray:
    """ln(p_trusted / p_corpus) per bucket, from one pass over all texts (add-one smoothing).

    ``trusted`` must be small (see ``trusted_ids``): it is broadcast, so that texts are not
    shuffled. All zero if no trusted document has text.
    """
    flagged = (docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
               .join(F.broadcast(trusted.select("doc_id", F.lit(True).alias("good"))), "doc_id", "left")
               .select("text", F.coalesce("good", F.lit(False)).alias("good")))

    def count(stream: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 << bits), np.int64)
        for batch in stream:
            for text, good in zip(batch.column(0), batch.column(1).to_pylist()):
                for part in buckets(text.as_py(), n, bits):
                    found = np.bincount(part, minlength=1 << bits) if len(part) > 4096 else None
                    for row in (0, 1)[:1 + good]:
                        if found is None:
                            np.add.at(total[row], part, 1)
                        else:
                            total[row] += found
        seen = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[0, seen]), pa.array(total[1, seen])],
                                         names=["bucket", "corpus", "trusted"])

    counted = (flagged.mapInArrow(count, "bucket bigint, corpus bigint, trusted bigint")
               .groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted"))).toPandas()
    total = np.zeros((2, 1 << bits))
    total[:, counted["bucket"].astype(int)] = counted["corpus"], counted["trusted"]
    if not total[1].any():
        return np.zeros(1 << bits)
    # corpus counts are scaled to the trusted sample's size before smoothing, so that rare n-grams weigh little
    expected = total[0] * total[1].sum() / total[0].sum()
    return np.log((total[1] + 1) / (expected + 1))


def judged(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, keep: tuple[str, ...] = ()) -> DataFrame:
    """Statistics, score and verdict for every row of ``docs`` (doc_id, text, any ``keep`` columns).

    A document fails the base rules with fewer than 50 words or when over half its words lie in
    repeated windows; those that pass are kept if their score reaches ``threshold``. A null text
    is empty and fails. Repeated rows are judged alike; a null doc_id is judged but never trusted.
    """
    weights = docs.sparkSession.sparkContext.broadcast(ngram_weights(docs, trusted_ids(labels)))

    def judge(texts: Iterator[bytes]) -> Iterator[tuple]:
        weight = weights.value
        for text in texts:
            n_words, *others, repeated = text_statistics(text)
            score = sum(float(weight[part].sum()) for part in buckets(text)) / max(1, len(text) - NGRAM_BYTES + 1)
            failed = n_words < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n_words
            yield n_words, *others, repeated, failed, score, not failed and score >= threshold

    return map_texts(docs, ["doc_id", *keep], "text",
                     "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
                     "base_failed boolean, score double, kept boolean", lambda: judge)


def passed(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, with their columns as they are."""
    row = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text")
    return judged(row, labels, keep=("row",)).where("kept").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics and verdict for every document."""
    return judged(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
