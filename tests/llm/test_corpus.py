"""Corpus operators against brute force, exact round trips and hand-made rows (all texts are made up)."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesops.llm import (
    components,
    conversations,
    embeddings,
    language_model,
    mixing,
    pages,
    pieces,
    quality,
    sharding,
    simhash,
    text_ids,
    token_files,
)
from salesops.operators import links

WORDS = "red green blue fish tree house river, stone. cloud Éclair naïve 漢字 7 wind_mill the of and".split()
ODD = [None, "", " ", "\n\t ", "one", "x" * 5000, "same text here", "same text here", "a  b\x0bc▁d <|endoftext|> \x01 😀", "The End. the end, THE"]
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def made_texts(count, seed=1, words=WORDS, longest=120):
    rng = random.Random(seed)
    return [" ".join(rng.choices(words, k=rng.randint(1, longest))) for _ in range(count)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = ODD + made_texts(60)
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 4}", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", "en", "s1", 5)], DOCS).repartition(3).cache()


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The quick  brown\tfox jumps OVER the lazy dog é".encode()
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == expected
    assert simhash.fingerprint(b" \n") == 0
    assert simhash.fingerprint(b"Two words") == xxhash.xxh64_intdigest(b"two words", 42)


@pytest.mark.parametrize("block_rows", [4096, 5])
def test_linked_fingerprints_match_brute_force(spark, block_rows):
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(40)]
    values = set(base)
    for value in base[:12]:  # chains that drift away from their start
        for _ in range(12):
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                value ^= 1 << bit
            values.add(value)
    values = sorted(values)
    parent = np.arange(len(values))
    for i, a in enumerate(values):
        near = [j for j, b in enumerate(values) if (a ^ b).bit_count() <= 4]
        components.unite(parent, np.full(len(near), i), np.array(near))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    edges = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "fp long"), block_rows=block_rows)
    root = {r["node"]: r["root"] for r in links.components(edges).collect()}
    found, expected = {}, {}
    for i, value in enumerate(signed):
        found.setdefault(root.get(value, value), set()).add(value)
        expected.setdefault(int(parent[i]), set()).add(value)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, expected.values()))


def test_components_of_a_long_chain_a_hub_and_nulls(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = dict(map(tuple, links.components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 160)}
    assert links.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_one_document_of_each_group_stays_with_its_columns(spark, docs):
    clashing = docs.withColumn("component_id", F.lit("mine")).withColumn("row_hash", F.lit(0))
    kept = simhash.one_per_group(clashing)
    assert kept.columns == clashing.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert len(ids) == len(set(ids)) and {0, 4, 6} <= set(ids) and not {1, 2, 3, 7} & set(ids)
    assert simhash.one_per_group(docs.where("false")).count() == 0


def test_text_statistics_by_hand():
    text = "a b c d\na b c e #%\n\na b c d\nä".encode()
    # windows "a b c" (three times) and "b c d" (twice) repeat and cover all but "e", "#%" and "ä"; "d a b" occurs once
    assert quality.text_statistics(text) == (14, 15, 2, 1, 11)
    assert quality.text_statistics(b"  \n") == (0, 0, 0, 0, 0)


def test_quality_keeps_fine_text_and_drops_noise(spark):
    fine = made_texts(80, 5, longest=160)
    noise = [" ".join(w + "&&%$" for w in t.split()) for t in made_texts(30, 6, longest=160)]
    rows = [(i, t, "en", "s", 0) for i, t in enumerate(fine + noise)] + [(500, None, "en", "s", 0)]
    table = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 80, 2)], "doc_id long, quality int, toxic int")
    for r in quality.judged(table, labels).collect():
        assert r["kept"] == (r["doc_id"] < 80 and not r["base_failed"])
        assert r["base_failed"] or r["n_words"] >= 50
    assert quality.passed(table, labels).columns == table.columns
    unlabelled = quality.judged(table, labels.where("false"))
    assert unlabelled.where("score <> 0").count() == 0


def test_targets_fill_up_and_draws_come_near(spark):
    sizes = {"a": 100, "b": 4000, "c": 4000, None: 900}  # weights 5, 2, 1, 5: a and null are capped at three times
    rows = [(i, s, n // 20) for s, n in sizes.items() for i in range(20)]
    table = spark.createDataFrame(rows, "doc_id long, source string, size long")
    plan = {r["source"]: r for r in mixing.mixing_plan(table).collect()}
    assert plan["a"]["target"] == 300 and plan[None]["target"] == 2700
    assert plan["b"]["target"] == pytest.approx(4000) and plan["c"]["target"] == pytest.approx(2000)


def test_mixed_rows_keep_their_columns(spark, docs):
    first, again = mixing.mixed(docs), mixing.mixed(docs)
    assert first.columns == docs.columns
    assert sorted(map(str, first.collect())) == sorted(map(str, again.collect()))
    assert mixing.mixed(docs.where("false")).count() == 0


def test_piece_ids_equal_the_library_and_read_back(spark, docs):
    model = pieces.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(2)
    texts = [t or "" for t in ODD] + made_texts(50, 4) + ["".join(rng.choices("  ab cdeTHE.,\n▁é0", k=40)) for _ in range(400)]
    assert [list(map(int, ids)) for ids in pieces.Pieces.load(model).encode(texts)] == library.encode(texts)
    for r in pieces.encoded_documents(docs, model).join(docs.select("doc_id", F.col("text").alias("was")).distinct(), "doc_id").collect():
        assert r["text"] == (r["was"] or "").replace("▁", " ")


def test_unigram_search_finds_the_best_sum():
    vocabulary = {"▁": -2.0, "a": -3.0, "b": -3.5, "ab": -4.0, "▁a": -4.5, "ba": -5.0, "bab": -6.0, "▁ab": -7.5}
    model = pieces.Pieces(list(vocabulary), list(vocabulary.values()), list(range(len(vocabulary))), [100 + b for b in range(256)], merges=False)

    def best(text):
        if not text:
            return 0.0
        return max(s + best(text[len(p):]) for p, s in vocabulary.items() if text.startswith(p))

    for text in ("a", "ab", "abab", "babba", "ab bab"):
        ids, = model.encode([text])
        names = [list(vocabulary)[i] for i in ids]
        assert "".join(names) == "▁" + text.replace(" ", "▁")
        assert sum(vocabulary[n] for n in names) == pytest.approx(best("▁" + text.replace(" ", "▁")))


@pytest.mark.parametrize("segment_tokens", [50, 1 << 21])
def test_token_files_read_back_as_written(spark, docs, tmp_path, segment_tokens):
    content = text_ids.read_tokenizer()
    tokenizer = Tokenizer.from_str(content)
    token_files.write_token_files(docs, f"{tmp_path}/files", content, segment_tokens=segment_tokens)
    found = token_files.read_token_files(spark, f"{tmp_path}/files").orderBy("start").collect()
    ids = [r["doc_id"] for r in found]
    assert ids[0] is None and ids[1:] == sorted(ids[1:]) and len(ids) == docs.count()
    texts, start = {r["doc_id"]: r["text"] for r in docs.collect()}, 0
    for r in found:
        expected = np.array([*tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, 1], "<u4")
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(expected), zlib.crc32(expected.tobytes()))
        start += len(expected)


def test_rising_numbers_select():
    rng = np.random.default_rng(1)
    for values in ([], [0], [5], [0, 0, 0], np.sort(rng.integers(0, 10**9, 3000)), np.arange(2000), [3, 10**12]):
        packed = token_files.RisingNumbers(token_files.RisingNumbers.pack(np.array(values)))
        assert packed.all().tolist() == list(values)
        assert [packed.select(i) for i in range(0, len(values), 7)] == list(values)[::7]


@pytest.mark.parametrize("ids", [range(400), [5] * 400, [-(1 << 62), *range(398), 1 << 62], [None, *range(399)]])
def test_shards_have_near_equal_bytes_and_gapless_slots(spark, ids):
    rng = random.Random(9)
    rows = spark.createDataFrame([(i, rng.randint(1, 100), "x") for i in ids], "key long, size long, shard string")
    found = sharding.sharded(rows).collect()
    total = sum(r["size"] for r in found)
    for shard in range(8):
        inside = [r for r in found if r["shard"] == shard]
        assert sorted(r["slot"] for r in inside) == list(range(len(inside)))
        assert abs(sum(r["size"] for r in inside) - total / 8) < (200 if len(set(ids)) > 1 else 0.5 * total / 8)
    assert sharding.sharded(rows.where("false")).count() == 0


def test_language_model_counts_and_beats_the_unigram_base(spark):
    texts = [None, ""] + [" ".join(["the cat sat on a mat"] * random.Random(i).randint(2, 30)) + f" w{i}" for i in range(100)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    count, held = {}, {i for i in range(len(texts)) if zlib.crc32(str(i).encode()) % 5 == 1}
    for i, text in enumerate(texts):
        for token in [*(text or "").split(), "\n"] if i not in held else []:
            count[token] = count.get(token, 0) + 1
    total, distinct = sum(count.values()), len(count)
    found = language_model.scored(table, block_tokens=500).collect()
    assert len(found) == len(texts)
    for r in found:
        tokens = [*(texts[r["doc_id"]] or "").split(), "\n"]
        base = sum(math.log10((count.get(t, 0) + 0.5) / (total + 0.5 * (distinct + 1))) for t in tokens)
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (r["doc_id"] in held, len(tokens), total)
        assert r["n_known"] == sum(t in count for t in tokens) and r["base_score"] == pytest.approx(base)
        assert r["score"] > r["base_score"] or len(tokens) == 1
    assert language_model.scored(table.where("false")).count() == 0


def test_language_model_scores_by_every_pair(spark):
    texts = ["red green blue fish " * 300] * 300 + ["zig zag"] * 2 + ["zag zig red", "new word", None] + made_texts(40, 8)
    rows = [(5 * i, t, 1) for i, t in enumerate(texts)] + [(None, "red zig", 1)] * 3
    table = spark.createDataFrame(rows, "doc_id long, text string, block int").repartition(4)
    single, pairs = Counter(), Counter()
    for i, text, _ in rows:
        if i is None or zlib.crc32(str(i).encode()) % 5 != 1:
            words = ["\n", *(text or "").lower().split(), "\n"]
            single.update(words[1:])
            pairs.update(zip(words, words[1:]))
    assert pairs["zig", "zag"] == 2 and sum(single.values()) > 250_000
    floor = sum(single.values()) + 0.5 * (len(single) + 1)
    found = language_model.scored(table, block_tokens=50_000).collect()
    assert sorted(str(r["doc_id"]) for r in found) == sorted(str(r[0]) for r in rows)
    for r in found:
        words = ["\n", *((texts[r["doc_id"] // 5] if r["doc_id"] is not None else "red zig") or "").lower().split(), "\n"]
        expected = 0
        for a, b in zip(words, words[1:]):
            left = 3 * max(single[a], 1) ** 0.8
            expected += math.log10((pairs[a, b] + left * (single[b] + 0.5) / floor) / (single[a] + left))
        assert r["score"] == pytest.approx(expected)


SENTENCE = "The old harbour lies behind the hills and its boats come home late. "


@pytest.mark.parametrize("start, end", [
    ('<article class="post hentry category-social tag-search-engines"><div class="entry-header"><h1>HEAD</h1></div>', "</article>"),
    ('<div class="layout has-sidebar sidebar"><article><header class="page-header"><h1 class="banner">HEAD</h1></header>', "</article></div>"),
    ('<article><h1>HEAD</h1><section id="privacy-notice-explained">', "</section></article>"),
    ('<main><div class="post social-post"><h1>HEAD</h1>', "</div></main>"),
    ('<div class="text"><h1>HEAD</h1>', "</div>"),
    ('<article class="widget"><h1>HEAD</h1>', "</article>")])
def test_pages_keep_articles_whatever_they_are_called(start, end):
    head = "A quiet bay and its boats"
    paragraphs = [SENTENCE * n for n in (1, 1, 2, 1)]  # of 13 and 26 words
    body = "".join(f'<p title="a hidden bay">{p}</p>' for p in paragraphs)
    page = f"""<html><body class="search"><nav><ul><li><a href="/">Home</a><li><a href="/n">News</a></ul></nav>
<div class="site-header"><a href="/">The daily page</a></div>{start.replace("HEAD", head)}{body}
<div class="share-buttons"><p>Share this with all of your friends today</p></div><p hidden>{SENTENCE}</p><p style="display: none">{SENTENCE}</p>{end}
<div id="comments"><article class="comment-body"><p>{SENTENCE * 3}</p></article></div><div class="site-footer"><p>Copyright 2020</p></div></body></html>"""
    assert pages.main_text(page, pages.trained_tree()) == "\n".join([head, *(p.strip() for p in paragraphs)])


def test_pages_keep_the_article_only(spark):
    page = """<!doctype html><html><head><title>No</title><script>var a="<p>no</p>";</script></head><body>
      <header><a href=/>Home</a></header><nav><ul><li><a href=/a>One</a></li></ul></nav><!-- <p>no</p> -->
      <div class="cookie-notice">We use cookies on this site and tell you so at some length here.</div>
      <article><h1>Fish &amp; chips</h1><p>First <b>bold</b>
      line.<p>Second   line with <a href=x>one link</a> in it.</article>
      <aside>More to read about other things</aside><div id="comments"><p>I liked this very much, thank you all.</p></div>
      <form>Name <input></form><footer>&copy; us</footer></body></html>"""
    table = spark.createDataFrame([(1, "u", page), (2, "u", None), (3, None, ""), (4, "u", "<p")], "page_id long, url string, html string")
    found = {r["page_id"]: r for r in pages.extracted(table).collect()}
    assert found[1]["text"] == "Fish & chips\nFirst bold line.\nSecond line with one link in it."
    assert found[1]["n_chars"] == len(found[1]["text"])
    assert [found[i]["text"] for i in (2, 3, 4)] == ["", "", ""]


def test_snapshots_of_longer_conversations_go(spark):
    turns = [("user", "hi"), ("assistant", "hello"), ("user", None), (None, "bye")]
    rows = [(c, t, *turns[t]) for c, n in ((1, 1), (2, 3), (3, 4), (4, 4)) for t in range(n)]
    rows += [(5, 0, "user", "hi"), (5, 1, "assistant", "other"), (5, 1, "assistant", "other"), (None, 0, "user", "lone")]
    found = conversations.rendered(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r["conv_id"]: (r["n_turns"], r["copies"]) for r in found} == {3: (4, 2), 5: (2, 1), None: (1, 1)}
    text = next(r["text"] for r in found if r["conv_id"] == 3)
    assert text == "<|user|>\nhi\n<|assistant|>\nhello\n<|user|>\n\n<|unknown|>\nbye\n"


def test_a_long_conversation_comes_in_parts(spark):
    rows = [(1, t, "user", f"t{t}") for t in range(700)] + [(2, t, "user", f"t{t}") for t in range(600)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = sorted(conversations.rendered(table, turns_per_part=300).collect(), key=lambda r: r["part"])
    assert [(r["conv_id"], r["part"], r["n_turns"]) for r in found] == [(1, 0, 300), (1, 1, 300), (1, 2, 100)]
    assert "".join(r["text"] for r in found) == "".join(f"<|user|>\nt{t}\n" for t in range(700))


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 16))
    x[100:160] = x[5] + 0.15 * rng.normal(size=(60, 16))
    x[160:170] = x[6]
    rows = [(i, [float(f) for f in v]) for i, v in enumerate(np.float32(x))]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] + [1.0] * 15), (903, [None] + [1.0] * 15), (904, [1.0]), (905, [])]
    unit = np.float32(x).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    parent = np.arange(300)
    components.unite(parent, *np.nonzero(linked))
    found = {r["vec_id"]: r for r in embeddings.near_duplicates(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()}
    assert len(found) == 306
    for i in range(300):
        assert (found[i]["n_links"], found[i]["component_id"]) == (linked[i].sum() - 1, parent[i])
    assert all(found[i]["kept"] and found[i]["n_links"] == 0 for i, _ in odd)


def test_audit_sees_rare_links_and_is_not_swayed_by_copies(spark):
    x = np.eye(1200)[:, :600] + np.eye(1200, 600, -600) * -1  # no two are close
    x[1], x[3] = x[0] + 0.1 * x[9], x[2] + 0.1 * x[9]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    found = spark.createDataFrame([(i, v.tolist(), 1000 if i < 2 else 1) for i, v in enumerate(x)],
                                  "class long, vector array<double>, rows long").cache()
    counted = found.select("class", F.when(F.col("class") < 2, 1000).otherwise(0).alias("linked"),
                           F.when(F.col("class") < 2, 1).otherwise(0).alias("met"))
    assert embeddings.recall(found, counted, 0.9) == 0.5  # the link of 2 and 3 was missed
    assert embeddings.recall(found.where("class > 3"), counted, 0.9) == 1
    assert embeddings.recall(found.where("class > 3"), counted, 0.9, most=500) is None


def test_vectors_link_within_every_length(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (2, [0.0, 1.0, 0.0]), (3, [0.0, 1.0, 0.1]), (4, [1.0, 0.0]), (5, [1.0, 0.1]), (6, [1.0, 0.0]), (7, [2.0]), (8, [2.0])]
    found = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == {
        1: (0, 1), 2: (1, 2), 3: (1, 2), 4: (2, 4), 5: (2, 4), 6: (2, 4), 7: (1, 7), 8: (1, 7)}


STORY = "<h1>Fish and chips</h1><p>The harbour kitchen opens at noon and serves what the boats bring in.</p>"
STORY_TEXT = "Fish and chips\nThe harbour kitchen opens at noon and serves what the boats bring in."


@pytest.mark.parametrize("menu", [
    "<nav><ul>" + "<li><a href=/a>One</a>" * 300 + "</ul></nav>",
    "<nav><table>" + "<tr><td><a href=/a>One</a>" * 150 + "</table></nav>",
    "<nav>" + "<div>" * 300 + "<a href=/a>One</a></nav>",
])
def test_a_long_menu_without_end_tags_ends_before_the_article(menu):
    assert pages.main_text(f"<body>{menu}<article>{STORY}</article></body>", pages.trained_tree()) == STORY_TEXT


@pytest.mark.parametrize("name", ["has-sidebar", "content-with-sidebar", "page no-banner", "sidebar-page", "nav_wrapper"])
def test_a_layout_named_after_furniture_keeps_its_article(name):
    page = f"""<body><div class="{name}"><article>{STORY}<div class="share-buttons">Share this story with all of your friends</div></article>
      <div class="sidebar">More to read about other things</div></div></body>"""
    assert pages.main_text(page, pages.trained_tree()) == STORY_TEXT


def test_an_article_among_comments_stays_out():
    page = f"""<body><article>{STORY}</article><div class="comments-area"><article><p>I liked this very much, thank you all.</p></article></div></body>"""
    assert pages.main_text(page, pages.trained_tree()) == STORY_TEXT


@pytest.mark.parametrize("start", ['<svg class="icon"/>', "<math/>", "<object data=x>", "<canvas>", "<audio src=x>", "<video src=x>"])
def test_text_after_an_element_without_end_tag_is_read(start):
    name = start[1:].split()[0].strip("/>")
    for after in ("", f"<{name}>not shown</{name}>"):
        assert pages.main_text(f"<body>{start}<article>{start}{STORY}{after}</article></body>", pages.trained_tree()) == STORY_TEXT
    assert pages.main_text(f"<body><article>{STORY}<script>let a = 1", pages.trained_tree()) == STORY_TEXT
