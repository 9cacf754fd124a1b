"""Packing of documents into sequences (all texts and lengths are made up)."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesops.llm import packing, text_ids

ODD = [None, "", " \n", "one", "word " * 9000, "x" * 3000, "same text", "same text", "<|endoftext|> É, NAÏVE. x), 12.5 it's", "<|ENDOFTEXT|> Σίσυφος É́. \x01 a\xa0b"]


def test_closest_fill_equals_trying_all_choices():
    rng = random.Random(1)
    for _ in range(300):
        lengths = {rng.randint(1, 30): rng.randint(1, 4) for _ in range(rng.randint(0, 4))}
        room = rng.randint(0, 60)
        sums = [sum(n * c for n, c in zip(lengths, counts)) for counts in product(*(range(c + 1) for c in lengths.values()))]
        taken = packing.closest_fill(lengths, room)
        assert all(taken[n] <= lengths[n] for n in taken)
        assert sum(n * c for n, c in taken.items()) == max(s for s in sums if s <= room)


@pytest.mark.parametrize("pool_size", [0, 3, 256])
def test_sequences_hold_every_id_once_without_padding(pool_size):
    rng = random.Random(2)
    documents = [(i, np.arange(rng.choice([1, 5, 5, 63, 64, 65, 200, rng.randint(1, 90)]))) for i in range(500)]
    found = list(packing.sequences(documents, 64, pool_size))
    sizes = [sum(len(p.ids) for p in pieces) for pieces in found]
    last = sizes.index(next((s for s in sizes if s < 64), None)) if min(sizes) < 64 else len(sizes)
    assert set(sizes[:last]) <= {64} and all(s.bit_count() == 1 for s in sizes[last:])
    ids = sorted((p.doc_id, p.start + i) for pieces in found for p in pieces for i in p.ids - p.start)
    assert ids == [(doc, i) for doc, all_ids in documents for i in all_ids]
    assert list(packing.sequences([], 64)) == []


def test_packed_documents_read_back_as_the_library_encodes_them(spark):
    rng = random.Random(3)
    texts = ODD + [" ".join(rng.choices("Red green, blue. tree's ÄÖ straße 漢字 7up".split(), k=rng.randint(1, 900))) for _ in range(60)]
    rows = [(i, t, "mine", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (None, "no id", "", 2)], "doc_id long, text string, ids string, start int").repartition(3)
    content = text_ids.read_tokenizer()
    tokenizer = Tokenizer.from_str(content)
    pieces = packing.packed(docs, content).collect()
    for doc_id, text in [(r[0], r[1]) for r in rows] + [(None, "no id")]:
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        own = sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["start"])
        assert np.concatenate([np.frombuffer(p["ids"], "<u4") for p in own]).tolist() == expected
        assert [p["start"] for p in own] == np.cumsum([0, *(p["length"] for p in own)]).tolist()[:-1]
        assert {p["doc_tokens"] for p in own} == {len(expected)}
    ends = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == ends.get(p["sequence_id"], 0)
        ends[p["sequence_id"]] = p["offset"] + p["length"]
    assert all(n <= packing.CAPACITY and n.bit_count() == 1 for n in ends.values())
    assert packing.packed(docs.where(F.lit(False)), content).count() == 0


def test_few_kept_words_change_no_id():
    content = text_ids.read_tokenizer()
    rng = random.Random(4)
    texts = [" ".join(f"w{'abcdefgh'[rng.randint(0, 7)]}{rng.choice('xyz') * rng.randint(1, 9)}." for _ in range(50)).encode() for _ in range(40)]
    tokenizer, encode = Tokenizer.from_str(content), text_ids.TextIds(content, words_kept=60)
    for text in texts:
        ids, = encode([text])
        assert ids.tolist() == tokenizer.encode(text.decode(), add_special_tokens=False).ids
