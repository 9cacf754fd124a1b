"""Collocations against a count of every phrase in plain Python (all texts are made up)."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from salesops.llm import phrases


def brute_force(rows, least, best):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    found = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    covered = {(p[0], *p[i:j]) for p, a in found.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
               if j - i < len(p) - 1 and 100 * a >= 80 * counts[(p[0], *p[i:j])]}
    ranked = {}
    for p, a in found.items():
        if p not in covered:
            score, k = min((2000000 * a // (counts[p[:k + 1]] + counts[(p[0], *p[k + 1:])]), k) for k in range(1, len(p) - 1))
            ranked.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), counts[p[:k + 1]], counts[(p[0], *p[k + 1:])]))
    return sorted((lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for lang, scores in ranked.items()
                  for i, (s, a, p, l, r) in enumerate(sorted(scores)[:best]))


@pytest.fixture(params=[2_000_000, 300])
def rows(request, monkeypatch):
    monkeypatch.setattr(phrases, "TOKENS_AT_ONCE", request.param)
    rng = random.Random(request.param)
    words = "the The of New york city É\xa0x 漢字 a b. c, d! \t \x00 naïve x\x85y".split(" ")
    weights = [9, 3, 5, *[2] * (len(words) - 3)]
    texts = [" ".join(rng.choices(words, weights, k=rng.randint(0, 60))) for _ in range(150)]
    texts += ["New York City is far\x0bnew york"] * 12 + [None, "", " .", "one", "a b c d a b c d " * 30]
    return [(t, rng.choice(["en", "en", "en", "fr", None, "und"])) for t in texts]


def test_collocations_equal_brute_force(spark, rows):
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("phrase", F.lit("mine")).withColumn("count", F.lit(1)).repartition(3)
    for least, best in ((3, 2000), (7, 10)):
        found = phrases.collocations(docs, least, best)
        assert sorted(map(tuple, found.collect())) == brute_force(rows, least, best)


def test_no_documents_and_no_frequent_phrase(spark):
    docs = spark.createDataFrame([("only once", "en")], "text string, lang string")
    assert phrases.collocations(docs).count() == 0
    assert phrases.collocations(docs.where("false")).count() == 0
