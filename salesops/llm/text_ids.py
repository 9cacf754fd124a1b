"""Token ids of whole texts by a word tokenizer, with each distinct word encoded about once.

Meant for tokenizers of the ``tokenizers`` library that lower-case a text, cut it at white space
and between letters, digits and signs, and only then merge (``word_bpe_49k.json``).
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from itertools import compress

import numpy as np
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from salesops.llm.words import WordTable

TOKENIZER = "word_bpe_49k.json"
WORDS_KEPT = 400_000
WORDS_AT_ONCE = 200
PLAIN = re.compile("[a-zÀ-ÖØ-öø-ÿ]+[.,]?")


def read_tokenizer() -> str:
    """Content of the tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


class WordIds:
    """Ids of new words for a ``WordTable``."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.full = Tokenizer.from_str(tokenizer_json)
        # of plain words the normalizer only changes capitals and the splitting pattern only parts the stop, so a shorter way does
        self.plain = Tokenizer.from_str(tokenizer_json)
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Punctuation(),
                                                            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.closes = np.zeros(self.full.get_vocab_size(), bool)  # ids that end a word or the stop after it
        self.closes[[i for token, i in self.full.get_vocab().items() if token.endswith(self.full.model.end_of_word_suffix)]] = True

    def __call__(self, new: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all words, and where those of each word start and how many they are."""
        texts = b"\n".join(new).decode("utf-8", "replace").split("\n")
        is_plain = np.fromiter(map(bool, map(PLAIN.fullmatch, texts)), bool, len(texts))
        plain, other = list(compress(texts, is_plain)), list(compress(texts, ~is_plain))
        lines = [" ".join(plain[i:i + WORDS_AT_ONCE]).lower() for i in range(0, len(plain), WORDS_AT_ONCE)]
        found = [np.zeros(0, np.int32), *(np.array(e.ids, np.int32) for e in self.plain.encode_batch_fast(lines, add_special_tokens=False))]
        closing = np.flatnonzero(self.closes[np.concatenate(found)]) + 1
        without_stop = np.fromiter(map(str.isalpha, plain), np.int64, len(plain))
        ends = closing[np.cumsum(2 - without_stop) - 1]
        more = [np.array(e.ids, np.int32) for e in self.full.encode_batch_fast(other, add_special_tokens=False)]
        lengths = np.zeros(len(new), np.int64)
        lengths[is_plain] = np.diff(ends, prepend=0)
        lengths[~is_plain] = [len(ids) for ids in more]
        starts = np.zeros(len(new), np.int64)
        starts[is_plain] = ends - lengths[is_plain]
        starts[~is_plain] = (ends[-1] if len(ends) else 0) + np.cumsum(lengths[~is_plain]) - lengths[~is_plain]
        return np.concatenate(found + more), starts, lengths


class TextIds:
    """Ids of texts given as UTF-8 bytes."""

    def __init__(self, tokenizer_json: str, words_kept: int = WORDS_KEPT):
        self.table = WordTable(WordIds(tokenizer_json), words_kept)

    def __call__(self, texts: Iterable[bytes]) -> list[np.ndarray]:
        # only its exact spelling makes a special token, so a text that may hold one keeps its capitals
        return self.table.look_up((text if b"<|" in text else text.lower()).split() for text in texts)
