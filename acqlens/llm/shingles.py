"""Sets of word shingles as 64-bit numbers, and their MinHash signatures."""

from __future__ import annotations

from collections import defaultdict
from itertools import islice

import numpy as np
import xxhash

WIDTH = 4  # words in a shingle


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, so that small differences change every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes:
    """64-bit hashes of words, each computed once."""

    def __init__(self, most_words: int = 500_000):
        self._most_words = most_words
        self._clear()

    def _clear(self) -> None:
        self._number: defaultdict[bytes, int] = defaultdict()
        self._number.default_factory = self._number.__len__
        self._hash = np.empty(0, np.uint64)

    def __call__(self, words: list[bytes]) -> np.ndarray:
        if len(self._number) > self._most_words:
            self._clear()
        known = len(self._number)
        index = np.fromiter(map(self._number.__getitem__, words), np.int64, len(words))
        if new := len(self._number) - known:
            latest = list(islice(reversed(self._number), new))[::-1]
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, latest), np.uint64, new)
            self._hash = np.concatenate([self._hash, hashes])
        return self._hash[index]


def shingle_sets(texts: list[str], hashes: WordHashes, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of all texts one after another, and each text's count.

    Letters A to Z are lower-cased.  A text with fewer words than a shingle is
    one shingle as a whole; a text without words has none.
    """
    words: list[bytes] = []
    counts = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        found = text.encode().lower().split()
        counts[i] = len(found)
        words += found
    word = hashes(words)
    stop = np.repeat(np.cumsum(counts), counts)
    owner = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(words))
    shingle = np.zeros(len(words), np.uint64)
    for step in range(width):
        inside = place + step < stop
        following = np.where(inside, np.r_[word[step:], np.zeros(min(step, len(word)), np.uint64)], np.uint64(0))
        shingle = _mix(shingle * np.uint64(0x9E3779B97F4A7C15) + following + np.uint64(step + 1))
    first = np.r_[True, owner[1:] != owner[:-1]] if len(owner) else np.empty(0, bool)
    whole = (place + width <= stop) | first
    shingle, owner = shingle[whole], owner[whole]
    ends = np.searchsorted(owner, np.arange(len(texts)), side="right").tolist()
    for first_at, end in zip([0, *ends], ends, strict=False):
        shingle[first_at:end].sort()
    distinct = np.r_[True, (shingle[1:] != shingle[:-1]) | (owner[1:] != owner[:-1])] if len(owner) else first
    return shingle[distinct], np.bincount(owner[distinct], minlength=len(texts))


def min_hashes(shingles: np.ndarray, counts: np.ndarray, values: int, seed: int = 5) -> np.ndarray:
    """Smallest hash of each set under `values` hash functions, cut to 16 bits.

    Rows of empty sets are zero.
    """
    out = np.zeros((len(counts), values), np.uint16)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    starts = (np.cumsum(counts) - counts)[full]
    factors = np.random.default_rng(seed).integers(1, 2**63, (values, 2), dtype=np.uint64) | np.uint64(1)
    for k, (factor, shift) in enumerate(factors):
        smallest = np.minimum.reduceat((shingles ^ shift) * factor, starts)
        out[full, k] = _mix(smallest) & np.uint64(0xFFFF)
    return out
