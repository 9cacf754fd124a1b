"""SentencePiece encoding and decoding with a batched Viterbi search in numpy.

A text is cut into words at white space, and every distinct word is segmented once per task.
New words of equal length advance together, one character at a time: hashes of the substrings
that end there are looked up in the sorted hashes of all pieces, candidates are scored, and
the best one is stored as a backpointer. Long texts are read in slices cut between words.

Two kinds of model are covered. For a unigram model a segmentation's score is the sum of its
pieces' scores. A merge (BPE) model has no such sum. There a segmentation is what merging
would give exactly if every two neighbouring pieces stay apart when merged on their own, so a
candidate counts only if it may follow the best piece that ends where it starts; exactly one
does. Ids equal those of the sentencepiece library for a model with identity normalisation,
a leading space, byte fallback, and no piece that crosses a word boundary.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from salesops.llm.batches import map_texts
from salesops.llm.words import WordTable, joined

SPACE = "▁"
MODEL = "piece_bpe_32k.model"
CHARS_AT_ONCE = 1 << 22
WORDS_KEPT = 300_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_START = re.compile("(?<! ) ")


class Pieces:
    """A vocabulary with the search over it.

    ``pieces``, ``scores`` and ``ids`` run in parallel. ``halves`` (for a merge model) holds the
    numbers of the two parts that each piece was merged from; it is computed if not given.
    """

    def __init__(self, pieces: list[str], scores: list[float], ids: list[int], byte_ids: list[int], merges: bool,
                 halves: np.ndarray | None = None):
        self.names, self.ids, self.byte_ids, self.merges = pieces, np.array(ids, np.int64), byte_ids, merges
        self.score_of = dict(zip(pieces, scores))
        self.number = {p: i for i, p in enumerate(pieces)}
        # an unknown character is worse than any piece; merging leaves it alone
        self.weights = np.zeros(len(pieces) + 1) if merges else np.array([*scores, min(scores, default=0) - 10])
        self.longest = max(map(len, pieces), default=1)
        by_size = sorted(range(len(pieces)), key=lambda i: len(pieces[i]))
        hashes = np.zeros(len(pieces), np.uint64)
        for _, same in groupby(by_size, key=lambda i: len(pieces[i])):
            same = list(same)
            hashes[same] = self._prefixes(_codes([pieces[i] for i in same]))[-1]
        self.hashes = hashes
        self.order = np.argsort(hashes)
        self.keys = hashes[self.order]
        self.powers = np.cumprod(np.array([1] + [int(_BASE)] * self.longest, np.uint64))
        self.apart: dict[int, bool] = {}
        self.words = _word_pattern(pieces)
        self.sizes = np.array([*map(len, pieces), 1], np.int64)
        self.ranks = np.append(-np.array(scores), -np.inf)  # merged in this order; single characters before all
        self.ranks[self.sizes == 1] = -np.inf
        self.halves = self._merged_from() if merges and halves is None else halves
        self.table = WordTable(self._learn, WORDS_KEPT)

    def _merged_from(self) -> np.ndarray:
        last = np.full((len(self.names), 2), -1, np.int32)
        for i, name in enumerate(self.names):
            if len(name) > 1 and len(parts := self.merge(name, stop=2)) == 2:
                last[i] = self.number.get(parts[0], -1), self.number.get(parts[1], -1)
        return last

    @classmethod
    def load(cls, model: bytes, merges: bool = True, halves: np.ndarray | None = None) -> Pieces:
        """From the content of a .model file; ``merges`` tells a BPE model from a unigram one."""
        model = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(model.get_piece_size())
        plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        return cls([model.id_to_piece(i) for i in plain], [model.get_score(i) for i in plain], plain, byte_ids, merges, halves)

    @staticmethod
    def _prefixes(codes: np.ndarray) -> np.ndarray:
        """Rolling hashes of every prefix: (length + 1, words)."""
        out = np.zeros((codes.shape[1] + 1, codes.shape[0]), np.uint64)
        for i in range(codes.shape[1]):
            out[i + 1] = out[i] * _BASE + codes[:, i] + np.uint64(1)
        return out

    def merge(self, text: str, stop: int = 1) -> list[str]:
        """What merging gives: always the best-scored adjacent pair that forms a piece, the leftmost among equals.

        Ends early when only ``stop`` parts are left.
        """
        parts: list[str] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue: list[tuple[float, int, int, str]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(parts) and (pair := parts[left] + parts[right]) in self.score_of:
                heapq.heappush(queue, (-self.score_of[pair], left, right, pair))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        count = len(parts)
        while queue and count > stop:
            _, left, right, pair = heapq.heappop(queue)
            if not parts[left] or not parts[right] or parts[left] + parts[right] != pair or after[left] != right:
                continue
            parts[left], parts[right], after[left] = pair, "", after[right]
            count -= 1
            if after[left] < len(parts):
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [p for p in parts if p]

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece numbers of substring hashes; the number after the last piece where there is none."""
        place = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[place] == hashes, self.order[place], len(self.names))

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging would leave each pair of pieces as it is."""
        pairs, where = np.unique(left * (len(self.names) + 1) + right, return_inverse=True)
        known = [self.apart.get(p) for p in pairs.tolist()]
        if new := [i for i, answer in enumerate(known) if answer is None]:
            answers = self._stay_apart(*np.divmod(pairs[new], len(self.names) + 1)).tolist()
            self.apart.update(zip(pairs[new].tolist(), answers))
            for i, answer in zip(new, answers):
                known[i] = answer
        return np.array(known, bool)[where]

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Takes merges back, latest first, and looks for a merge across the border that would have come earlier."""
        unknown = len(self.names)
        apart = np.ones(len(left), bool)
        rows, undone = np.flatnonzero((left != unknown) & (right != unknown)), np.full(len(left), np.inf)
        left, right = left.copy(), right.copy()
        while len(rows):
            a, b = left[rows], right[rows]
            joined = self._find(self.hashes[a] * self.powers[self.sizes[b]] + self.hashes[b])
            crossed = (joined != unknown) & (self.ranks[joined] < undone[rows])
            apart[rows[crossed]] = False
            rest = ~crossed & ((self.sizes[a] > 1) | (self.sizes[b] > 1))
            rows, a, b = rows[rest], a[rest], b[rest]
            first = self.ranks[a] > self.ranks[b]
            # of equal merges the left one came first: one across the border beats one taken back from the right
            undone[rows] = np.where(first, self.ranks[a], np.nextafter(self.ranks[b], np.inf))
            left[rows] = np.where(first, self.halves[a, 1], a)
            right[rows] = np.where(first, b, self.halves[b, 0])
        return apart

    def _segment(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece numbers of words of equal length, one after the other, and how many each word has."""
        codes = _codes(words)
        hashes, n, length = self._prefixes(codes), len(words), codes.shape[1]
        best, last = np.zeros((length + 1, n)), np.zeros((length + 1, n), np.int64)
        size = np.zeros((length + 1, n), np.int64)
        best[1:] = -np.inf
        for end in range(1, length + 1):
            for width in range(1, min(end, self.longest) + 1):
                start = end - width
                piece = self._find(hashes[end] - hashes[start] * self.powers[width])
                rows = np.arange(n) if width == 1 else np.flatnonzero(piece != len(self.names))
                total = best[start, rows] + self.weights[piece[rows]]
                better = total > best[end, rows]
                rows, total = rows[better], total[better]
                if self.merges and start and len(rows):
                    fits = self._may_follow(last[start, rows], piece[rows])
                    rows, total = rows[fits], total[fits]
                best[end, rows], last[end, rows], size[end, rows] = total, piece[rows], width
        chosen = np.full((n, length), -1, np.int64)
        at, every = np.full(n, length), np.arange(n)
        while len(every):
            chosen[every, at[every] - 1] = last[at[every], every]
            at[every] -= size[at[every], every]
            every = every[at[every] > 0]
        return chosen[chosen >= 0], (chosen >= 0).sum(axis=1)

    def _learn(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of new words, with each word's start and length."""
        by_length: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            # leading runs of spaces have equal scores, so only merging itself settles their order
            run = self.merges and (word.startswith(SPACE * 2) or word == SPACE)
            by_length.setdefault(0 if run else len(word), []).append(i)
        starts, lengths, ids, done = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), [], 0
        for length, same in by_length.items():
            step = max(1, CHARS_AT_ONCE // 8 // max(1, length))
            for i in range(0, len(same), step):
                places = same[i:i + step]
                part = [words[k] for k in places]
                if length:
                    numbers, counts = self._segment(part)
                else:
                    merged = [[self.number.get(p, len(self.names)) for p in self.merge(w)] for w in part]
                    numbers, counts = np.array([x for m in merged for x in m]), np.array([len(m) for m in merged])
                found, ends = self._to_ids(part, numbers, counts)
                lengths[places] = np.diff(ends, prepend=0)
                starts[places] = done + ends - lengths[places]
                ids.append(found)
                done += len(found)
        return np.concatenate(ids), starts, lengths

    def _to_ids(self, words: list[str], numbers: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of segmented words, and where each word's ids end."""
        lengths = np.ones(len(numbers), np.int64)
        ids = np.append(self.ids, -1)[numbers]
        if len(strange := np.flatnonzero(numbers == len(self.names))):  # unknown characters become bytes
            text, begins = "".join(words), np.cumsum(self.sizes[numbers]) - self.sizes[numbers]
            encoded = [[self.byte_ids[b] for b in text[begins[i]].encode()] for i in strange]
            lengths[strange] = [len(e) for e in encoded]
            ids = np.repeat(ids, lengths)
            ids[ids == -1] = [x for e in encoded for x in e]
        return ids, np.cumsum(lengths)[np.cumsum(counts) - 1]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of every text."""
        return self.table.look_up(self.words.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts)


def _word_pattern(pieces: list[str]) -> re.Pattern:
    """Cuts a text as finely as no piece crosses a cut, so that fewer words are distinct.

    Words end at a space, and where a letter or digit is followed by another character,
    except after those (like a raised 2) that some piece joins to what follows.
    """
    blank = f"{SPACE}\n" if not any("\n" in p for p in pieces) else SPACE
    joined = {re.escape(c) for p in pieces for c in re.findall(rf"([^\W_])(?!{SPACE})[\W_]", p)}
    letter = rf"[^\W_{''.join(sorted(joined))}]"
    return re.compile(f"{SPACE}*{letter}+|{SPACE}*(?:(?!{letter})[^{blank}])+{letter}*|{SPACE}+|\n")


def _codes(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1).astype(np.uint64)


def slices(text: str, size: int = CHARS_AT_ONCE) -> Iterator[str]:
    """Parts of about ``size`` characters, cut before the space that starts a word."""
    text = text.replace(SPACE, " ")
    start = 0
    while len(text) - start > size and (cut := _WORD_START.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start() + 1  # every part gets its leading space back when encoded
    yield text[start:]


def read_model(path: str | None = None) -> bytes:
    """Content of a model file on the machine that starts the job; by default the one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def encoded(docs: DataFrame, model: bytes, keep: tuple[str, ...] = ("doc_id",), text_col: str = "text",
            merges: bool = True) -> DataFrame:
    """The ``keep`` columns and ``ids`` (array of int) of every row's whole text; no ids for a null or empty text.

    A column of ``docs`` that is itself called ids is replaced.
    """
    keep = tuple(k for k in keep if k.lower() != "ids")
    shared = docs.sparkSession.sparkContext.broadcast((model, Pieces.load(model, merges).halves))

    def make():
        content, halves = shared.value
        pieces = Pieces.load(content, merges, halves)

        def rows(texts: Iterator[bytes]) -> Iterator[tuple]:
            waiting: list[list[str]] = []
            chars = 0
            for text in texts:
                waiting.append(list(slices(text.decode("utf-8", "replace"))))
                chars += len(text)
                if chars >= CHARS_AT_ONCE:
                    yield from flush(waiting)
                    waiting, chars = [], 0
            yield from flush(waiting)

        def flush(waiting: list[list[str]]) -> Iterator[tuple]:
            short = iter(pieces.encode([parts[0] for parts in waiting if len(parts) == 1]))
            for parts in waiting:
                yield (next(short) if len(parts) == 1 else np.concatenate([pieces.encode([p])[0] for p in parts]),)

        return rows

    return map_texts(docs, list(keep), text_col, "ids array<int>", make)


def decoded(rows: DataFrame, model: bytes, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and the ``text`` of every row's ``ids``; control ids give nothing, null ids an empty text."""
    shared = rows.sparkSession.sparkContext.broadcast(model)
    kept = len(keep)

    def run(stream: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _piece_bytes(shared.value)
        starts = np.concatenate(([0], np.cumsum([len(b) for b in table])))
        flat = np.frombuffer(b"".join(table), np.uint8)
        for batch in stream:
            texts = []
            for ids in batch.column(kept):
                at = ids.values.to_numpy() if ids.is_valid else np.zeros(0, np.int32)
                texts.append(joined(flat, starts[at], starts[at + 1] - starts[at]).tobytes().decode("utf-8", "replace").removeprefix(" "))
            yield pa.RecordBatch.from_arrays([*batch.columns[:kept], pa.array(texts, pa.string())], names=[*keep, "text"])

    output = StructType([StructField(k, rows.schema[k].dataType) for k in keep] + [StructField("text", StringType())])
    return rows.select(*keep, F.col("ids").alias("_ids")).mapInArrow(run, output)


def _piece_bytes(model: bytes) -> list[bytes]:
    model = sentencepiece.SentencePieceProcessor(model_proto=model)
    out = []
    for i in range(model.get_piece_size()):
        name = model.id_to_piece(i)
        if model.is_byte(i):
            out.append(bytes([int(name[3:5], 16)]))
        elif model.is_unknown(i):
            out.append(" \u2047 ".encode())
        else:
            out.append(b"" if model.is_control(i) else name.replace(SPACE, " ").encode())
    return out


def encoded_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids, n_tokens, text): every document's ids and the text read back from them."""
    ids = encoded(docs, model)
    return decoded(ids, model, keep=("doc_id", "ids")).select("doc_id", "ids", F.size("ids").cast("bigint").alias("n_tokens"), "text")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, with the text decoded from them."""
    return encoded_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), read_model())
