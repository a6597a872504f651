"""Sums over the words of texts, with the value of each distinct word computed once per worker."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np

from tablewright.llm.tokens import slices

#: Distinct words kept per worker. Only speed depends on it.
KEPT_WORDS = 300_000
#: ASCII letters in lower case, bytes of other letters as they are, everything else a space.
LETTERS = bytes(ord(chr(b).lower()) if chr(b).isalpha() and b < 128 else b if b >= 128 else 32 for b in range(256))


class WordSums:
    """Adds up a vector per word. ``values`` gives the vectors of a list of words."""

    def __init__(self, values: Callable[[list[bytes]], np.ndarray], width: int):
        self.values, self.width = values, width
        self._forget(KEPT_WORDS)

    def _forget(self, room: int) -> None:
        self.places: dict[bytes, int] = {}
        self.table = np.zeros((max(room, KEPT_WORDS), self.width), np.float32)

    def of(self, texts: list[bytes], letters_only: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """For each text the number of its words and the sum of their vectors."""
        counts, sums = [], []
        for part in slices(texts):
            split = [(t.translate(LETTERS) if letters_only else t).split() for t in part]
            words = set().union(*split)
            new = list(words - self.places.keys())
            if len(self.places) + len(new) > len(self.table):
                self._forget(len(words))
                new = list(words)
            if new:
                first = len(self.places)
                self.table[first:first + len(new)] = self.values(new)
                self.places.update(zip(new, range(first, first + len(new))))
            sizes = np.array([len(words) for words in split])
            found = np.fromiter(map(self.places.__getitem__, chain.from_iterable(split)), np.int64, sizes.sum())
            total = np.zeros((len(split), self.width))
            full = np.flatnonzero(sizes)
            if len(full):
                total[full] = np.add.reduceat(self.table[found], np.cumsum(sizes)[full] - sizes[full], axis=0, dtype=np.float64)
            counts.append(sizes)
            sums.append(total)
        if not sums:
            return np.zeros(0, np.int64), np.zeros((0, self.width))
        return np.concatenate(counts), np.concatenate(sums)
