"""Anchors that cut text the same way wherever it occurs, and sorting around them.

In every stretch of LENGTH bytes, the position with the smallest hash of the
SEED bytes from there is the stretch's anchor.  Equal stretches have the same
anchor, so it is enough to compare text around equal anchors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LENGTH = 50  # bytes of a repeat that counts
SEED = 16  # bytes that an anchor looks at
REACH = LENGTH - SEED  # furthest place of the anchor in its stretch
_PLACE_BITS = np.uint64(26)


@dataclass
class Anchors:
    """Anchors of many texts: the text's number, the place in it, and the
    nearest and furthest distance from the start of a stretch to its anchor."""

    hash: np.ndarray
    text: np.ndarray
    place: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def find_anchors(raw: bytes, counts: np.ndarray) -> Anchors:
    """Anchors of texts that lie one after another, `counts` bytes each.

    `raw` may have up to 2^26 bytes at once; longer ones are cut where no
    stretch is lost.
    """
    most = (1 << int(_PLACE_BITS)) - LENGTH
    if len(raw) > most:
        parts, ends = [], np.cumsum(counts)
        for start in range(0, len(raw), most - LENGTH):
            stop = min(start + most, len(raw))
            own = np.clip(np.minimum(ends, stop) - np.maximum(ends - counts, start), 0, None)
            part = find_anchors(raw[start:stop], own)
            part.place += np.maximum(start - (ends - counts), 0)[part.text]
            parts.append(part)
        return Anchors(*(np.concatenate([getattr(p, f) for p in parts]) for f in Anchors.__dataclass_fields__))
    n = len(raw) - LENGTH + 1
    if n <= 0:
        empty = np.empty(0, np.int64)
        return Anchors(empty.astype(np.uint64), empty, empty, empty, empty)
    words = np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,))
    hashes = _mix(_mix(words[: len(raw) - SEED + 1]) + words[8 : len(raw) - SEED + 9])
    # The hash leads and the place settles ties, so the leftmost smallest wins.
    best = hashes >> _PLACE_BITS << _PLACE_BITS | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < REACH + 1:
        step = min(width, REACH + 1 - width)
        best = np.minimum(best[:-step], best[step:])
        width += step
    anchor = (best & np.uint64((1 << int(_PLACE_BITS)) - 1)).astype(np.int64)
    ends = np.cumsum(counts)
    start = np.arange(n)
    text = np.repeat(np.arange(len(counts)), counts)[:n]
    inside = np.flatnonzero(start + LENGTH <= ends[text])
    anchor, text = anchor[inside], text[inside]
    opens = np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])] if len(inside) else np.empty(0, bool)
    first = np.flatnonzero(opens)
    last = np.r_[first[1:], len(inside)] - 1
    at, owner = anchor[first], text[first]
    return Anchors(
        hashes[at], owner, at - (ends - counts)[owner], at - inside[last] if len(first) else at, at - inside[first]
    )


def stretch_keys(raw: bytes, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """128 bits, as two numbers, that stand for the LENGTH bytes from each start."""
    words = np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,))
    one, two = np.zeros(len(start), np.uint64), np.zeros(len(start), np.uint64)
    for at in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        word = words[start + at]
        one = _mix(one + word)
        two = _mix((two ^ word) * np.uint64(0x9E3779B97F4A7C15))
    return one, two


def _range_minimum(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Smallest value from first to last, both included, for many ranges."""
    levels = [values]
    longest = int((last - first).max()) + 1 if len(first) else 1
    while 2 ** len(levels) <= longest:
        step = 2 ** (len(levels) - 1)
        levels.append(np.minimum(levels[-1][:-step], levels[-1][step:]))
    out = np.empty(len(first), values.dtype)
    level = np.frexp((last - first + 1).astype(float))[1] - 1
    for k, table in enumerate(levels):
        at = np.flatnonzero(level == k)
        out[at] = np.minimum(table[first[at]], table[last[at] - 2**k + 1])
    return out


def repeated_stretches(
    raw: np.ndarray, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, doc: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Which stretches around anchors also occur in a document with a smaller id.

    `raw` holds pieces of text; piece i has `high[i]` bytes before its anchor at
    `anchor[i]` and enough after it for the stretch that starts `low[i]` before.
    Returns the smallest and largest distance from anchor to the start of a
    repeated stretch, -1 where none is repeated.  All stretches between the two
    overlap, so their union needs no more.

    The suffixes that start at anchors are sorted first.  Suffixes that start
    one byte earlier are then induced from them: they keep their order within
    each leading byte, and the prefix they share is one longer than the least
    shared on the way.  This repeats back to the furthest start.
    """
    n = len(anchor)
    nearest, furthest = np.full(n, -1), np.full(n, -1)
    if not n:
        return nearest, furthest
    right = LENGTH - low
    padded = np.r_[raw, np.zeros(LENGTH + 8, np.uint8)]
    tail = padded[anchor[:, None] + np.arange(56)]
    tail[np.arange(56) >= right[:, None]] = 0
    order = np.lexsort(tail.view(">u8").astype(np.uint64).T[::-1])
    tail = tail[order]
    differ = tail[1:] != tail[:-1]
    shared = np.where(differ.any(1), differ.argmax(1), 56)
    shared = np.r_[0, np.minimum(shared, np.minimum(right[order][1:], right[order][:-1]))].astype(np.uint8)
    for back in range(REACH + 1):
        opens = np.flatnonzero(shared < LENGTH)
        owner = doc[order]
        smallest = np.repeat(np.minimum.reduceat(owner, opens), np.diff(np.r_[opens, len(order)]))
        hit = order[owner > smallest]
        furthest[hit] = back
        nearest[hit[nearest[hit] < 0]] = back
        # Who shares too little with both neighbours can't reach LENGTH any more.
        near = shared >= SEED + back
        alive = np.flatnonzero((near | np.r_[near[1:], False]) & (high[order] > back))
        if len(alive) < 2:
            break
        byte = raw[anchor[order[alive]] - back - 1]
        by = np.argsort(byte, kind="stable")
        at, byte = alive[by], byte[by]
        same = np.flatnonzero(byte[1:] == byte[:-1]) + 1
        following = np.zeros(len(at), np.uint8)
        following[same] = _range_minimum(shared, at[same - 1] + 1, at[same]) + 1
        order, shared = order[at], following
    return nearest, furthest
