"""A table that turns each distinct word into token ids once and then looks it up."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import islice

import numpy as np


class WordTable:
    """Ids of texts given as lists of words.

    ``encode`` gets new words and returns (ids, starts, lengths): word i has the ids
    ``ids[starts[i]:starts[i] + lengths[i]]``. Once the table holds ``limit`` words it forgets those
    met in one text only, or all if most were met again. That bounds its memory and changes no result.
    """

    def __init__(self, encode: Callable[[list], tuple[np.ndarray, np.ndarray, np.ndarray]], limit: int):
        self.encode, self.limit = encode, limit
        self.known = Numbers()
        self.starts, self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.met = np.zeros(0, np.int32)  # texts that held a word

    def _forget(self) -> None:
        kept = np.flatnonzero(self.met > 1)
        if len(kept) > self.limit // 2:
            kept = kept[:0]
        words = list(self.known)
        self.known = Numbers((words[i], n) for n, i in enumerate(kept.tolist()))
        self.ids = joined(self.ids, self.starts[kept], self.lengths[kept])
        self.lengths = self.lengths[kept]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.met = np.ones(len(kept), np.int32)

    def look_up(self, texts: Iterable[list]) -> list[np.ndarray]:
        """The ids of every text."""
        return [joined(self.ids, self.starts[at], self.lengths[at]) for at in self.places(texts)]

    def places(self, texts: Iterable[list]) -> list[np.ndarray]:
        """Places in ``starts`` and ``lengths`` of every text's words, valid until the next call."""
        if len(self.known) > self.limit:
            self._forget()
        found = [np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)) for words in texts]
        if new := list(islice(self.known, len(self.starts), None)):
            ids, starts, lengths = self.encode(new)
            self.starts = np.concatenate((self.starts, len(self.ids) + starts))
            self.lengths = np.concatenate((self.lengths, lengths))
            self.ids = np.concatenate((self.ids, ids.astype(np.int32)))
            self.met = np.concatenate((self.met, np.zeros(len(new), np.int32)))
        for at in found:
            self.met[at] += 1
        return found


def joined(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``values[start:start + length]`` one after the other."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


class Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word) -> int:
        self[word] = number = len(self)
        return number
