"""Binary codes of unit vectors that give unbiased estimates of inner products.

A vector is turned by random rotations and only the signs of its entries are
kept, with one correction factor.  Signs times factor, turned back, are the
vector plus an error at right angles to it, in a random direction.  Each vector
has two such codes from different rotations.  The errors of one vector's first
code and another's second are independent, so the inner product of what they
decode to has the true one as its mean, and its spread is known.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

LEAST_BITS = 256
CERTAINTY = 5.0  # standard deviations that an estimate may be off


@lru_cache(maxsize=2)
def _rotations(length: int, turns: int, seed: int) -> np.ndarray:
    """Two sets of `turns` random rotations, side by side."""
    draw = np.random.default_rng(seed)
    return np.stack(
        [
            np.hstack([np.linalg.qr(draw.standard_normal((length, length)))[0] for _ in range(turns)])
            for _ in range(2)
        ]
    ).astype(np.float32)


@dataclass(frozen=True)
class Codes:
    """How vectors of `length` entries are coded: `turns` rotations for each of the two codes."""

    length: int
    turns: int
    seed: int = 11

    @classmethod
    def with_bits(cls, length: int, bits: int) -> Codes:
        """Codes that have at least `bits` bits together."""
        return cls(length, math.ceil(max(bits, LEAST_BITS) / (2 * length)))

    def encode(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Signs of both codes (packed, one row each) and their two correction factors."""
        turned = [unit.astype(np.float32) @ rotation for rotation in _rotations(self.length, self.turns, self.seed)]
        factors = np.stack([1 / np.abs(t).sum(axis=1) for t in turned], axis=1)
        return np.packbits(np.hstack(turned) > 0, axis=1), factors

    def decode(self, signs: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the two codes say of each vector, side by side, and the larger squared error of both."""
        half = self.length * self.turns
        bits = np.unpackbits(signs, axis=1, count=2 * half).astype(np.float32) * 2 - 1
        said = [
            (bits[:, h * half : (h + 1) * half] @ rotation.T) * factors[:, h : h + 1].astype(np.float32)
            for h, rotation in enumerate(_rotations(self.length, self.turns, self.seed))
        ]
        errors = np.max([np.square(s).sum(axis=1) - 1 for s in said], axis=0)
        return np.hstack(said), np.maximum(errors, 0)

    def may_reach(
        self, cosine: float, left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
    ) -> np.ndarray:
        """Which pairs of decoded vectors can't be ruled out to have that cosine.

        The error bound is that of a single estimate; the mean of the two used
        here is closer still.
        """
        (a, error_a), (b, error_b) = left, right
        swapped = np.hstack([b[:, self.length :], b[:, : self.length]])
        estimate = a @ swapped.T / 2
        widest = error_b.max(initial=0)
        variance = ((1 - cosine**2) * (error_a + widest) + error_a * widest) / max(self.length - 1, 1)
        return estimate >= (cosine - CERTAINTY * np.sqrt(variance))[:, None]

    def keys(self, signs: np.ndarray, tables: int, bits: int) -> np.ndarray:
        """One number per table and vector, each from `bits` signs of its own."""
        chunks = np.unpackbits(signs, axis=1)[:, : tables * bits].reshape(len(signs), tables, bits)
        return chunks.astype(np.int64) @ (1 << np.arange(bits, dtype=np.int64))
