"""Suffix arrays of many short sequences at once."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of all sequences, and measure what neighbours share.

    `symbols` holds the sequences one after another; `owner` is the number of
    each symbol's sequence, in order.  Returns the suffix array and, for each
    of its places, the length of the prefix shared with the suffix before it.
    Suffixes of different sequences share nothing.

    Each round sorts by twice as many symbols, and only where suffixes are
    still tied.
    """
    n = len(symbols)
    if not n:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    stop = np.searchsorted(owner, owner, side="right")
    key = owner.astype(np.int64) << 32 | symbols.astype(np.int64)
    order = np.argsort(key, kind="stable")
    opens = np.r_[True, np.diff(key[order]) != 0]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(opens, np.arange(n), 0))
    ranks, width = [rank], 1
    sizes = np.diff(np.r_[np.flatnonzero(opens), n])
    tied = order[np.repeat(sizes > 1, sizes)]
    while len(tied):
        after = tied + width
        inside = after < stop[tied]
        following = np.where(inside, rank[np.where(inside, after, 0)] + 1, 0)
        by = np.argsort(rank[tied] * (n + 1) + following, kind="stable")
        tied, following = tied[by], following[by]
        group = rank[tied]
        new_group = np.r_[True, np.diff(group) != 0]
        opens = new_group | np.r_[True, np.diff(following) != 0]
        place = np.arange(len(tied))
        first = np.maximum.accumulate(np.where(new_group, place, 0))
        rank = rank.copy()
        rank[tied] = group + np.maximum.accumulate(np.where(opens, place, 0)) - first
        sizes = np.diff(np.r_[np.flatnonzero(opens), len(tied)])
        tied = tied[np.repeat(sizes > 1, sizes)]
        width *= 2
        ranks.append(rank)
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    return suffixes, _shared_prefixes(suffixes, stop, ranks[:-1])


def _shared_prefixes(suffixes: np.ndarray, stop: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """Shared length of neighbours, from the largest step that keeps them equal down."""
    shared = np.zeros(len(suffixes), np.int64)
    if not ranks:
        return shared
    at = np.flatnonzero(ranks[0][suffixes[1:]] == ranks[0][suffixes[:-1]]) + 1
    left, right = suffixes[at - 1].copy(), suffixes[at].copy()
    last = stop[left]
    for step in range(len(ranks) - 1, -1, -1):
        open_ = np.flatnonzero((left < last) & (right < last))
        equal = open_[ranks[step][left[open_]] == ranks[step][right[open_]]]
        left[equal] += 1 << step
        right[equal] += 1 << step
    shared[at] = left - suffixes[at - 1]
    return shared


def longest_repeats(symbols: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each place, how long a stretch from there occurs elsewhere in its sequence."""
    suffixes, shared = suffix_order(symbols, owner)
    longest = np.zeros(len(symbols), np.int64)
    longest[suffixes] = np.maximum(shared, np.r_[shared[1:], 0]) if len(shared) else shared
    return longest


def covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of n places lie in the union of the spans."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + lengths, -1)
    return np.cumsum(edges[:-1]) > 0
