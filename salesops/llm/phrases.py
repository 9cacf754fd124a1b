"""Phrases whose words keep company, mined with stripes.

A stripe belongs to a prefix and counts the words that follow it. Tasks build the stripes of the text
they read, equal prefixes are merged word by word, and the merged stripes answer everything: how often a
phrase occurs, how often its parts do, and how often the most frequent phrase around it does.

Phrases grow by one word at a time. A phrase can only be frequent if it is without its first and without
its last word, so from the second length on tasks count just the phrases of which both parts are marked in
a bitmap of fixed size. The bitmap may let through too many, never too few, and exact counts decide in the end.
The stripe of a prefix that is very common is cut by the following word, so no task gets it whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesops.llm.words import Numbers
from salesops.operators.ranking import top_n_per_group
from salesops.session import new_run_id, output_root

LONGEST = 4
LEAST_COUNT = 30
SUBSUMED_PERCENT = 80
BEST = 2000
UNKNOWN_LANG = "und"
BREAK = b"\xff"  # no byte of UTF-8, so never a word
BREAKS = bytes.maketrans(b".,;:!?\x0b\x0c\r", b"\n" * 9)
TOKENS_AT_ONCE = 2_000_000
PLACE_BITS = 27  # a bitmap of 16 MB
BLOCK_BITS = 15  # Spark builds bitmaps in blocks of this many places
HOT_SHARE = 1000  # a prefix with a thousandth of all words or more is cut; there are at most a thousand
BUCKETS_OUT = 5
STRIPES = pa.list_(pa.struct({"lang": pa.string(), "prefix": pa.string(), "following": pa.string(), "counts": pa.list_(pa.int32())}))


def phrase_hash(lang: Column, phrase: Column) -> Column:
    """64-bit hash of a phrase, which tasks compute from its words' hashes alike."""
    def turned(h: Column) -> Column:
        return F.shiftleft(h, 5).bitwiseOR(F.shiftrightunsigned(h, 59))

    words = F.filter(F.split(phrase, " "), lambda w: w != "")
    return F.aggregate(words, F.xxhash64(lang), lambda h, w: turned(h).bitwiseXOR(F.xxhash64(w)))


def hash_of(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word, 42)


class Chunk:
    """Words of some texts as numbers; 0 parts pieces and texts."""

    def __init__(self):
        self.words, self.langs = Numbers({BREAK: 0}), Numbers()
        self.texts, self.text_langs, self.count = [], [], 0

    def add(self, lang: bytes, text: bytes) -> None:
        words = (text.lower().translate(BREAKS) + b"\n").replace(b"\n", b" \xff ").split()
        self.texts.append(np.fromiter(map(self.words.__getitem__, words), np.int32, len(words)))
        self.text_langs.append(self.langs[lang])
        self.count += len(words)

    def stripes(self, length: int, bitmap: np.ndarray, hot: np.ndarray, buckets: int) -> pa.Table:
        """The stripes of all prefixes of ``length - 1`` words, one row for each bucket.

        A stripe lies in the bucket of its prefix. That of a ``hot`` prefix is cut: each word lies in its own bucket.
        """
        tokens = np.concatenate(self.texts)
        langs = np.repeat(np.array(self.text_langs, np.int32), [len(t) for t in self.texts])
        hashes = np.array([hash_of(w) for w in self.words], np.uint64)
        prefix_hash = np.array([hash_of(w) for w in self.langs], np.uint64)[langs]
        # counted[i]: the phrase that starts at i is counted
        counted = tokens > 0
        for i in range(1, length):
            prefix_hash = prefix_hash[:len(tokens) - i + 1]
            prefix_hash = (prefix_hash << np.uint64(5) | prefix_hash >> np.uint64(59)) ^ hashes[tokens[i - 1:]]
            counted = counted[:-1] & (tokens[i:] > 0)
        if length > 1:
            place = (prefix_hash >> np.uint64(64 - PLACE_BITS)).astype(np.int64)
            frequent = bitmap[place >> 3] >> (place & 7) & 1 > 0
            counted &= frequent[:-1] & frequent[1:]
        at = np.flatnonzero(counted)
        key = langs[at].astype(np.int64)
        for i in range(length - 1):
            key = key * len(hashes) + tokens[at + i]
            if i:  # keeps the numbers small
                key = np.unique(key, return_inverse=True)[1]
        entries, example, counts = np.unique(key * len(hashes) + tokens[at + length - 1], return_index=True, return_counts=True)
        prefix, at = entries // len(hashes), at[example]
        following = tokens[at + length - 1]
        cut = np.isin(prefix_hash[at].view(np.int64), hot) if length > 1 else True
        bucket = (np.where(cut, hashes[following], prefix_hash[at]) % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((prefix, bucket))
        prefix, at, following, bucket, counts = prefix[order], at[order], following[order], bucket[order], counts[order]
        new_bucket = np.diff(bucket, prepend=-1) != 0
        first = np.flatnonzero(new_bucket | (np.diff(prefix, prepend=-1) != 0))
        outer = np.flatnonzero(new_bucket[first])
        words = pa.array([b"", *list(self.words)[1:]], pa.binary()).cast(pa.string())
        offsets = pa.array(np.append(first, len(at)), pa.int32())
        parts = [words.take(pa.array(tokens[at[first] + i])) for i in range(length - 1)]
        found = pa.StructArray.from_arrays([
            pa.array(list(self.langs), pa.binary()).cast(pa.string()).take(pa.array(langs[at[first]])),
            pc.binary_join_element_wise(*parts, " ") if parts else pa.array([""] * len(first), pa.string()),
            pc.binary_join(pa.ListArray.from_arrays(offsets, words.take(pa.array(following))), " "),
            pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32()))], names=["lang", "prefix", "following", "counts"])
        return pa.table({"bucket": bucket[first[outer]],
                         "stripes": pa.ListArray.from_arrays(pa.array(np.append(outer, len(first)), pa.int32()), found)})

    def totals(self) -> pa.RecordBatch:
        """Stripes in which the empty word counts all words of a language."""
        words = np.bincount(self.text_langs, [np.count_nonzero(t) for t in self.texts]).astype(int).tolist()
        found = [{"lang": lang.decode(), "prefix": "", "following": "", "counts": [n]} for lang, n in zip(self.langs, words)]
        return pa.RecordBatch.from_pydict({"bucket": [0], "stripes": [found]}, pa.schema({"bucket": pa.int64(), "stripes": STRIPES}))


def stripes(docs: DataFrame, length: int, frequent: DataFrame | None) -> DataFrame:
    """Merged stripes (lang, prefix, following, count) of phrases with ``length`` words.

    ``frequent`` holds those of the phrases one word shorter that count.
    """
    context = docs.sparkSession.sparkContext
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bitmap, hot = marked(frequent) if frequent else (b"", [])
    shared = context.broadcast((bitmap, hot))

    def build(stream: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, cut = np.frombuffer(shared.value[0], np.uint8), np.array(shared.value[1], np.int64)

        def written(chunk: Chunk) -> Iterator[pa.RecordBatch]:
            if length == 1:
                yield chunk.totals()
            yield from chunk.stripes(length, bits, cut, buckets).to_batches(max_chunksize=BUCKETS_OUT)

        chunk = Chunk()
        for batch in stream:
            for lang, text in zip(*batch.columns):
                chunk.add(lang.as_py(), text.as_py())
                if chunk.count >= TOKENS_AT_ONCE:
                    yield from written(chunk)
                    chunk = Chunk()
        if chunk.count:
            yield from written(chunk)

    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANG)).cast("binary").alias("lang"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    built = texts.mapInArrow(
        build, "bucket bigint, stripes array<struct<lang: string, prefix: string, following: string, counts: array<int>>>")
    # stripes are exchanged whole; the grouping below then needs no further exchange
    return (built.repartition("bucket").select("bucket", F.inline("stripes"))
            .select("bucket", "lang", "prefix", F.inline(F.arrays_zip(F.split("following", " ").alias("following"), "counts")))
            .groupBy("bucket", "lang", "prefix", "following").agg(F.sum("counts").alias("count")).drop("bucket"))


def marked(frequent: DataFrame) -> tuple[bytes, list[int]]:
    """A bitmap with the places of all phrases, and the hashes of the few that are very common."""
    hashed = frequent.where("following <> ''").select("count", "total", phrase_hash(F.col("lang"), phrase()).alias("hash"))
    place = F.shiftrightunsigned("hash", 64 - PLACE_BITS)
    blocks = (hashed.groupBy(F.shiftright(place, BLOCK_BITS).alias("block"))
              .agg(F.bitmap_construct_agg(place.bitwiseAND((1 << BLOCK_BITS) - 1)).alias("bits")).collect())
    size = 1 << BLOCK_BITS - 3
    bitmap = bytearray(1 << PLACE_BITS - 3)
    for block in blocks:
        bitmap[block["block"] * size:(block["block"] + 1) * size] = block["bits"]
    hot = hashed.where(F.col("count") * HOT_SHARE >= F.col("total")).select("hash").collect()
    return bytes(bitmap), [row["hash"] for row in hot]


def phrase() -> Column:
    return F.when(F.col("prefix") == "", F.col("following")).otherwise(F.concat_ws(" ", "prefix", "following"))


def counted_phrases(docs: DataFrame, least_count: int = LEAST_COUNT) -> DataFrame:
    """(lang, prefix, following, count, length) of all phrases found ``least_count`` times or more.

    The empty word after the empty prefix has the number of all words of a language.
    """
    spark = docs.sparkSession
    folder, frequent = f"{output_root(spark)}/phrases/{new_run_id()}", None
    for length in range(1, LONGEST + 1):
        kept = stripes(docs, length, frequent).where((F.col("count") >= least_count) | (F.col("following") == ""))
        kept.write.parquet(f"{folder}/length={length}")
        if length == 1:
            total = spark.read.parquet(f"{folder}/length=1").where("following = ''").agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
        frequent = spark.read.parquet(f"{folder}/length={length}").withColumn("total", F.lit(total))
    return spark.read.parquet(folder)


def collocations(docs: DataFrame, least_count: int = LEAST_COUNT, best: int = BEST) -> DataFrame:
    """The phrases of 2 to 4 words, by language, whose parts occur least without each other.

    A phrase of count a, cut into parts that occur l and r times, scores floor(2000000 a / (l + r)) at the cut
    where this is lowest. A phrase is left out if 80 % of its occurrences or more lie in one longer phrase.
    ``docs`` needs text and lang. A null text has no words and a null language is ``und``; repeated rows count
    each time, ties go by count and then by the phrase's bytes, and an empty table gives no rows.
    """
    found = counted_phrases(docs, least_count).withColumn("phrase", phrase())
    known = found.where("following <> ''").select("lang", "phrase", "count")
    candidates = found.where("length > 1").select("lang", "phrase", F.col("count").alias("a"))
    # the longer phrase with one more word at an end tells enough: still longer ones are no more frequent
    longer = found.where("length > 2")
    around = (longer.select("lang", F.col("prefix").alias("phrase"), "count")
              .union(longer.select("lang", F.expr("substr(phrase, instr(phrase, ' ') + 1)"), "count"))
              .groupBy("lang", "phrase").agg(F.max("count").alias("around")))
    kept = (candidates.join(around, ["lang", "phrase"], "left")
            .where(100 * F.coalesce("around", F.lit(0)) < SUBSUMED_PERCENT * F.col("a")).drop("around"))
    words = F.split("phrase", " ")
    cuts = kept.select("*", F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("cut")).select(
        "*", F.array_join(F.slice(words, F.lit(1), F.col("cut")), " ").alias("first"),
        F.array_join(F.slice(words, F.col("cut") + 1, F.size(words)), " ").alias("rest"))
    scored = (cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l")), ["lang", "first"])
              .join(known.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r")), ["lang", "rest"])
              .withColumn("score", F.expr("2000000 * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + r)")))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))
    totals = found.where("following = ''").select("lang", F.col("count").alias("n"))
    ranked = top_n_per_group(lowest.select("lang", "phrase", "a", "at.l", "at.r", "at.score"), ["lang"],
                             [F.desc("score"), F.desc("a"), F.asc("phrase")], best, "rank")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best collocations of every language in the documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
