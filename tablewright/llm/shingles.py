"""Sets of word shingles of texts, as 64-bit hashes computed with whole-array operations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tablewright.llm.tokens import slices

WORDS = 5
#: Bytes of text handled at once; the arrays take about sixty times as much.
AT_ONCE = 1_000_000
_random = np.random.default_rng(20_011)
#: A random number per byte value, 0 for white space, and odd factors for the words of a shingle.
BYTES = _random.integers(1, 2 ** 63, 256, np.uint64)
BYTES[[9, 10, 11, 12, 13, 32]] = 0
FACTORS = _random.integers(1, 2 ** 63, WORDS, np.uint64) | np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of hashes (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[bytes], size: int = WORDS) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``size`` words (five at most), A-Z in lower case.

    A text of fewer words has one shingle, the whole sequence; one without words has none.
    Two different shingles have the same hash with a probability of about 2 to the power -64.
    """
    for part in slices(texts, AT_ONCE):
        data = np.frombuffer(b" " + b" ".join(part).lower() + b" ", np.uint8)
        values = BYTES[data]
        inside = values != 0
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        begins, ends = edges[::2], edges[1::2]
        text_ends = np.cumsum([len(t) + 1 for t in part])
        last = np.searchsorted(begins, text_ends, "right")  # each text's words end before this one
        first = np.concatenate([[0], last[:-1]])
        if len(begins):
            place = np.arange(len(data)) - np.repeat(np.concatenate([[0], begins]), np.diff(np.concatenate([[0], begins, [len(data)]])))
            powers = np.multiply.accumulate(np.full(int((ends - begins).max()) + 1, BASE))
            values *= powers[np.minimum(place, len(powers) - 1)]
            words = np.concatenate([mixed(np.add.reduceat(values, begins)), np.zeros(size, np.uint64)])
            runs = mixed(sum(words[k:len(begins) + k] * FACTORS[k] for k in range(size)))
        for a, b in zip(first.tolist(), last.tolist()):
            if b - a >= size:
                yield np.unique(runs[a:b - size + 1])
            elif b > a:
                yield mixed((words[a:b] * FACTORS[:b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)
