"""Leading eigenvectors of a symmetric matrix that is only known by its products (Jacobi-Davidson)."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Product = Callable[[np.ndarray], np.ndarray]

INNER_STEPS = 4  # products spent on one correction
MOST_TURNS = 200
ROUNDING = 16 * np.finfo(float).eps  # a residual this small, against the matrix, is rounding


def _orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Unit vectors that span what `new` adds to `basis`."""
    for _ in range(2):  # the second pass removes what rounding left in the first
        new = new - basis @ (basis.T @ new)
        size = np.linalg.norm(new, axis=0)
        new = new[:, size > 0] / size[size > 0]
    left, sizes, _ = np.linalg.svd(new, full_matrices=False)
    left = left[:, sizes > 1e-8]
    return np.linalg.qr(left - basis @ (basis.T @ left))[0]


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of `product(x) = right`, one per column, by `steps` products.

    Each column gets the combination of the Lanczos vectors so far that leaves
    the smallest residual.  All columns share their products, one pass a step.
    """
    size = np.linalg.norm(right, axis=0)
    live = size > 0
    v_before, v = np.zeros_like(right), np.divide(right, size, where=live, out=np.zeros_like(right))
    d_before, d = np.zeros_like(right), np.zeros_like(right)
    x, left = np.zeros_like(right), size.copy()
    beta = np.zeros_like(size)
    cos_before, sin_before, cos, sin = (np.full_like(size, value) for value in (1.0, 0.0, 1.0, 0.0))
    for _ in range(steps):
        u = product(v) - beta * v_before
        alpha = np.sum(u * v, axis=0)
        u = u - alpha * v
        beta_next = np.linalg.norm(u, axis=0)
        # Two earlier rotations turn the new column of the tridiagonal matrix, a third ends it.
        above, middle = sin_before * beta, cos_before * beta
        side, corner = cos * middle + sin * alpha, cos * alpha - sin * middle
        radius = np.hypot(corner, beta_next)
        live &= radius > 0
        safe = np.where(live, radius, 1.0)
        cos_before, sin_before = cos, sin
        cos, sin = corner / safe, beta_next / safe
        d_before, d = d, (v - side * d - above * d_before) / safe
        x = x + np.where(live, cos * left, 0.0) * d
        left = -sin * left
        v_before, v = v, np.divide(u, beta_next, where=beta_next > 0, out=np.zeros_like(u))
        beta = beta_next
    return x


def leading_eigenvectors(product: Product, size: int, wanted: int, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """The `wanted` largest eigenvalues, falling, and their unit eigenvectors as columns.

    The best vectors of a growing subspace (Rayleigh-Ritz) are corrected until
    their residuals are nothing but rounding.  A correction is sought at right
    angles to all current vectors, by a few steps of MINRES.  Vectors that are
    done are locked: they stay in the subspace and are corrected no more.

    `product` multiplies the matrix, which must have no negative eigenvalues,
    with a block of columns.  Only the subspace is held here: `size` rows and
    at most five columns for each vector wanted.
    """
    wanted = min(wanted, size)
    if not wanted:
        return np.empty(0), np.empty((size, 0))
    start = np.random.default_rng(seed).standard_normal((size, min(size, wanted + 8)))
    basis = np.linalg.qr(start)[0]
    image = product(basis)
    for _ in range(MOST_TURNS):
        inner = basis.T @ image
        values, turns = np.linalg.eigh((inner + inner.T) / 2)
        order = np.argsort(-values, kind="stable")
        values, turns = values[order], turns[:, order]
        best, shifts = basis @ turns[:, :wanted], values[:wanted]
        residual = image @ turns[:, :wanted] - best * shifts
        # Entries of a product of length `size` round independently of each other.
        allowed = ROUNDING * np.sqrt(size) * max(values[0], 0.0)
        open_ones = np.linalg.norm(residual, axis=0) > allowed
        if not open_ones.any():
            return np.maximum(shifts, 0.0), best
        if basis.shape[1] + open_ones.sum() > max(5 * wanted, wanted + 8):
            keep = turns[:, : 2 * wanted]
            basis, image = basis @ keep, image @ keep

        def across(block: np.ndarray, best: np.ndarray = best) -> np.ndarray:
            return block - best @ (best.T @ block)

        def projected(block: np.ndarray, shift: np.ndarray = shifts[open_ones]) -> np.ndarray:
            return across(product(across(block)) - shift * block)

        steps = INNER_STEPS if basis.shape[1] + open_ones.sum() < size else 0
        correction = minres(projected, -across(residual[:, open_ones]), steps) if steps else residual[:, open_ones]
        added = _orthonormal(correction, basis)
        if not added.shape[1]:
            basis = np.linalg.qr(basis)[0]
            image = product(basis)
            continue
        basis, image = np.hstack([basis, added]), np.hstack([image, product(added)])
    raise RuntimeError(f"eigenvectors did not settle within {MOST_TURNS} turns")
