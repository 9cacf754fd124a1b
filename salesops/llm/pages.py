"""Main text of web pages: flat text blocks classified by a small decision tree.

A page is read once from start to end and cut into text blocks at block-level tags and line
breaks. Each block is described by its words and link density, those of the blocks before and
after it, and where it stands: inside an element that names itself as page furniture (menus,
adverts, forms, comments), and inside or outside an article. A decision tree, grown from the
labelled blocks below, says which blocks are main text.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from salesops.llm.batches import map_texts

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "furniture", "article")

# Labelled blocks, described by FEATURES; the last number is 1 for main text. links: share of words inside
# links. furniture: 1 inside an element that names itself so. article: 2 inside one, 1 if the page has none,
# 0 outside it.
LABELLED = """
  1 1.0   0 0.0   1 1.0  1 1  0
  1 1.0   1 1.0   1 1.0  1 0  0
  1 1.0   1 1.0  12 0.0  1 0  0
 12 0.0   1 1.0   9 0.0  1 0  0
  9 0.0  12 0.0  60 0.0  0 2  1
 60 0.0   9 0.0  85 0.0  0 2  1
 85 0.0  60 0.0   2 0.0  0 2  1
  2 0.0  85 0.0  40 0.0  0 2  1
 40 0.1   2 0.0  14 0.0  0 2  1
  3 0.0  40 0.0   7 0.0  0 2  1
  1 0.0   9 0.0  30 0.0  0 2  1
 25 0.5  60 0.0  40 0.0  0 2  1
  6 1.0  60 0.0  40 0.0  0 2  1
 95 0.0  12 0.0  18 0.0  0 2  1
 30 0.3  20 0.0   8 0.0  0 2  1
 12 0.2  40 0.0  15 0.0  0 2  1
  9 0.6  12 0.0  20 0.0  0 2  1
 40 0.2   5 0.0   0 0.0  0 2  1
  7 0.4  16 0.2  11 0.1  0 2  1
 22 0.3   1 1.0  60 0.0  0 0  0
 35 0.2  22 0.3  45 0.0  0 0  0
 52 0.0  33 0.0  20 0.0  0 2  1
 33 0.0  70 0.0  52 0.1  0 2  1
 17 0.0  20 0.0  19 0.0  0 2  1
 19 0.0  17 0.0   3 1.0  0 2  1
120 0.0   6 0.0   1 1.0  0 2  1
 11 0.0   1 1.0 120 0.0  0 2  1
 28 0.0   4 1.0   0 0.0  0 2  1
  4 1.0   5 1.0   6 1.0  0 2  0
  5 1.0  60 0.0   4 1.0  0 2  0
  5 1.0   4 1.0  11 0.0  0 2  0
 30 0.0  40 0.0   8 0.0  1 2  0
 70 0.0  30 0.0  90 0.0  1 2  0
 90 0.0  70 0.0  55 0.0  1 0  0
 55 0.0  90 0.0   0 0.0  1 0  0
 14 0.0  40 0.0   0 0.0  1 0  0
 48 0.0   3 1.0  18 0.0  1 2  0
 18 0.0  48 0.0  35 0.0  1 2  0
 26 0.0   1 1.0  70 0.0  1 1  0
 65 0.1  26 0.0  44 0.0  1 1  0
 44 0.0  65 0.1  10 0.0  1 1  0
  8 0.0  60 0.0  62 0.0  1 2  0
 38 0.0   9 0.0  57 0.0  0 0  0
 57 0.0  38 0.0  80 0.0  0 0  0
 80 0.0  57 0.0   4 1.0  0 0  0
 12 0.0  22 0.0  36 0.0  0 0  0
 18 0.2  14 0.0   0 0.0  0 0  0
 45 0.0  85 0.0  18 0.2  0 0  0
  7 0.0   1 1.0   9 0.0  0 0  0
  3 1.0   2 1.0   4 1.0  0 0  0
  2 1.0   0 0.0   2 1.0  0 1  0
  2 1.0   2 1.0   3 1.0  0 1  0
  3 1.0   2 1.0   8 0.0  0 1  0
  8 0.0   3 1.0  50 0.0  0 1  1
 50 0.0   8 0.0  75 0.0  0 1  1
 75 0.1  50 0.0  22 0.0  0 1  1
 22 0.0  75 0.1  64 0.0  0 1  1
  5 0.0  64 0.0  48 0.0  0 1  1
 64 0.0   5 0.0  31 0.0  0 1  1
 31 0.0  64 0.0   6 0.5  0 1  1
 24 0.0   0 0.0   0 0.0  0 1  1
  6 0.5  31 0.0   4 1.0  0 1  0
  4 1.0   6 0.5   5 0.0  0 1  0
  5 0.0   4 1.0   0 0.0  0 1  0
  4 0.0   2 1.0   3 1.0  0 1  0
  3 0.0   1 1.0   3 0.0  0 2  1
  6 0.0   1 1.0   1 0.0  0 2  1
  6 0.0   6 0.0   1 0.0  0 2  1
  1 0.0   6 0.0   4 0.0  0 2  1
  4 0.0   2 1.0   0 0.0  0 2  1
  5 0.0   5 0.0   2 1.0  0 2  1
  2 0.0  30 0.0   1 1.0  0 2  1
  5 0.0   2 1.0  90 0.0  0 2  1
  8 0.0   3 1.0  14 0.0  0 2  1
  4 0.0   0 0.0   9 0.0  0 2  1
 11 0.0   0 0.0   0 0.0  0 2  1
  6 0.0   4 1.0  14 0.0  0 1  1
  4 0.0   2 1.0  13 0.0  0 1  1
  7 0.0   0 0.0  16 0.0  0 1  1
  7 0.0   3 1.0  16 0.0  0 1  1
 16 0.0   7 0.0  12 0.0  0 1  1
 12 0.0  16 0.0  10 0.0  0 1  1
 10 0.0  12 0.0  19 0.1  0 1  1
 19 0.1  10 0.0   9 0.0  0 1  1
  9 0.0  19 0.1   0 0.0  0 1  1
 14 0.0  11 0.0   3 1.0  0 1  1
 28 0.9   4 1.0  19 0.8  0 1  0
 19 0.8  28 0.9   5 0.0  0 1  0
 40 0.0   3 1.0  20 0.0  1 1  0
 20 0.0  40 0.0   0 0.0  1 1  0
"""

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr img".split())
RAW_TEXT = frozenset("script style title textarea iframe noembed noframes xmp".split())  # without an end tag, the rest of the page
UNREAD = frozenset("noscript template svg math object canvas select audio video".split())
# Elements that end when the next one starts: (ended by it, elements that keep those outside them open).
NEXT_ENDS = {"li": (("li",), ("ul", "ol", "menu", "dir", "table")), "tr": (("tr",), ("table",))}
NEXT_ENDS |= dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl", "table"))) | dict.fromkeys(("td", "th"), (("td", "th"), ("tr", "table")))
FURNITURE_TAGS = frozenset("nav footer aside form menu dialog button fieldset".split())
# A name is a furniture word, or one made up with it in a usual way (site-footer, share-buttons). Other names that hold such
# a word (category-social, has-sidebar) say what a text is about or how a page is laid out.
FURNITURE_NAMES = re.compile(
    r"(?:(?:site|main|page|top|bottom|left|right|primary|secondary|mobile|sticky|post|cookie|social|google)[-_]?)?"
    r"(?:ads?|advert|advertisement|adsense|banner|breadcrumbs?|consent|contentinfo|cookies?|copyright|footer|menu|modal|nav|navbar|navigation|"
    r"newsletter|notices?|paywall|popup|promo|promotion|related|search|share|sharing|sidebar|signup|social|sponsor|sponsored|subscribe|toolbar|widget)"
    r"(?:[-_]?(?:area|bar|block|box|buttons?|container|form|icons|items|links|list|posts|section|slot|unit|widget|wrap|wrapper))?", re.I)
HEADER_NAMES = re.compile(r"(?:site|main|page|top)?[-_]?(?:header|masthead)", re.I)  # in an article, this is its own
UNNAMED = frozenset("html body main h1 h2 h3 h4 h5 h6".split())  # never furniture, whatever their names
COMMENT_NAMES = re.compile(r"(?:post|user|reader)?[-_]?(?:comments?|disqus|replies|respond)[-_]?(?:area|body|form|list|section|thread|wrapper)?", re.I)
ARTICLE_NAMES = re.compile(r"(?<![a-z])(?:articlebody|main)(?![a-z])", re.I)
NAMING = re.compile(r"""\b(?:class|id|role|itemprop|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
ATTRIBUTE = re.compile(r"""([^\s"'=/>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z)|[^"'>])*+)(?:>|\Z)""", re.S)

UNREAD_TAG = re.compile(rf"""<!--.*?(?:-->|\Z)|<script\b.*?(?:</script|\Z)|<(/?)({"|".join(sorted(UNREAD))})(?=[\s/>])"""
                        r"""((?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z)|[^"'>])*+)>""", re.S | re.I)


def unread_parts(page: str) -> dict[int, int]:
    """Start -> end of every UNREAD element that has an end tag."""
    opened: dict[str, list[int]] = defaultdict(list)
    found = {}
    for tag in UNREAD_TAG.finditer(page):
        name = (tag[2] or "").lower()
        if name and not tag[1] and not is_empty(name, tag[3]):
            opened[name].append(tag.start())
        elif tag[1] and opened[name]:
            found[opened[name].pop()] = tag.end()
    return found


def is_empty(name: str, attributes: str) -> bool:
    """Whether a start tag closes itself, which only drawings and formulas can."""
    return name in ("svg", "math") and attributes.endswith("/")


def is_hidden(attributes: str) -> bool:
    """Whether an element has the attribute ``hidden`` or a style that keeps it from being shown."""
    return any(name.lower() == "hidden" or name.lower() == "style" and NOT_SHOWN.search(value) for name, value in ATTRIBUTE.findall(attributes))


def furniture_named(names: str, in_article: bool) -> int:
    """2 if names say that an element holds comments, 1 if they name other furniture, 0 otherwise."""
    found = names.replace('"', " ").replace("'", " ").split()
    if any(map(COMMENT_NAMES.fullmatch, found)):
        return 2
    return int(any(map(FURNITURE_NAMES.fullmatch, found)) or not in_article and any(map(HEADER_NAMES.fullmatch, found)))


def blocks(page: str) -> Iterator[tuple[str, int, int, int, int]]:
    """(text, words, words in links, furniture, inside an article) for every text block of a page in order.

    Furniture is 2 for certain, and 1 if only the name of an element around the article says so.
    """
    stack: list[tuple[str, int, bool]] = []  # tag, furniture, article
    places: dict[str, list[int]] = defaultdict(list)  # where each tag is in the stack
    words: list[str] = []
    pieces: list[str] = []
    linked, links, at = 0, 0, 0
    unread: dict[int, int] | None = None

    def ended():
        nonlocal linked
        words.extend("".join(pieces).split())
        found = (" ".join(words), len(words), min(linked, len(words)), stack[-1][1] if stack else 0,
                 int(bool(stack and stack[-1][2]))) if words else None
        words.clear(), pieces.clear()
        linked = 0
        return found

    def close(depth: int):
        for name, *_ in reversed(stack[depth:]):
            places[name].pop()
        del stack[depth:]

    def innermost(names: tuple[str, ...]) -> int:
        return max(places[name][-1] if places[name] else -1 for name in names)

    while True:
        tag = TAG.search(page, at)
        text = page[at:tag.start() if tag else len(page)]
        if text:
            text = html.unescape(text) if "&" in text else text
            pieces.append(text)
            linked += len(text.split()) if links else 0
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name not in INLINE and (block := ended()):
            yield block
        if tag[1]:
            if name == "a":
                links = 0
            if places[name]:
                close(places[name][-1])
            continue
        if name in UNREAD:
            unread = unread_parts(page) if unread is None else unread
            at = unread.get(tag.start(), at)
            continue
        if name in RAW_TEXT:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in VOID or name in INLINE and name != "span":
            links = 1 if name == "a" else links
            continue
        if name not in INLINE:
            links = 0
            for depth in range(len(stack) - 1, -1, -1):  # a new block ends an open paragraph
                if stack[depth][0] != "span":
                    if stack[depth][0] == "p":
                        close(depth)
                    break
            if name in NEXT_ENDS:
                ended_by_it, keepers = NEXT_ENDS[name]
                if (depth := innermost(ended_by_it)) > innermost(keepers):
                    close(depth)
        furniture, article = stack[-1][1:] if stack else (0, False)
        named = " ".join(NAMING.findall(tag[3])) if "=" in tag[3] else ""
        starts_article = name in ("article", "main") or bool(named and ARTICLE_NAMES.search(named))
        if name in FURNITURE_TAGS or name == "header" and not article or tag[3] and is_hidden(tag[3]):
            furniture = 2
        elif named and name not in UNNAMED:
            own = furniture_named(named, article)
            if article:
                furniture = max(furniture, 2 * bool(own))
            elif not starts_article or own == 2:
                furniture = max(furniture, own)
        article = article or starts_article
        places[name].append(len(stack))
        stack.append((name, furniture, article))
    if block := ended():
        yield block


def described(found: list[tuple[str, int, int, int, int]]) -> list[tuple[float, ...]]:
    """FEATURES of every block of a page."""
    has_article = any(b[4] and b[3] < 2 for b in found)
    # an element around the only article is its layout, whatever it is called
    least = 1 if any(b[4] and not b[3] for b in found) or not has_article else 2
    sizes = [(0, 0.0), *((b[1], b[2] / b[1]) for b in found), (0, 0.0)]
    return [(*sizes[i + 1], *sizes[i], *sizes[i + 2], int(b[3] >= (least if b[4] else 1)), 2 * b[4] if has_article else 1) for i, b in enumerate(found)]


def grow(rows: np.ndarray, labels: np.ndarray) -> tuple | bool:
    """Decision tree over ``rows``: (feature, threshold, tree up to it, tree above it), or a verdict."""
    if labels.min() == labels.max():
        return bool(labels[0])
    best = None
    for feature in reversed(range(rows.shape[1])):
        values = np.unique(rows[:, feature])
        for threshold in (values[:-1] + values[1:]) / 2:
            low = rows[:, feature] <= threshold
            impurity = sum(len(part) * part.mean() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, float(threshold), low
    if best is None:
        return bool(labels.mean() >= 0.5)
    _, feature, threshold, low = best
    return feature, threshold, grow(rows[low], labels[low]), grow(rows[~low], labels[~low])


def trained_tree() -> tuple:
    table = np.array([line.split() for line in LABELLED.strip().splitlines()], float)
    return grow(table[:, :-1], table[:, -1])


def is_main_text(tree: tuple | bool, block: tuple[float, ...]) -> bool:
    while not isinstance(tree, bool):
        feature, threshold, low, high = tree
        tree = low if block[feature] <= threshold else high
    return tree


def main_text(page: str, tree: tuple) -> str:
    """Main text blocks of a page, one per line; empty if there is none."""
    found = list(blocks(page))
    return "\n".join(b[0] for b, features in zip(found, described(found)) if is_main_text(tree, features))


def extracted(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url"), html_col: str = "html") -> DataFrame:
    """The ``keep`` columns, ``text`` and ``n_chars`` (code points) of every page. A null page has an empty text."""
    def rows(tree: tuple, contents: Iterator[bytes]) -> Iterator[tuple]:
        for content in contents:
            text = main_text(content.decode("utf-8", "replace"), tree)
            yield text, len(text)

    tree = trained_tree()
    return map_texts(pages, list(keep), html_col, "text string, n_chars bigint", lambda: partial(rows, tree))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extracted(spark.read.parquet(f"{data_dir}/pages.parquet"))
