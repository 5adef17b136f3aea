"""Whiten embeddings: turn them to their main directions, each with variance 1.

The covariance matrix is never built.  Its leading eigenvectors come from
products of the centred vectors with a few columns at a time, each of them one
distributed pass over the stored vectors (see `eigen`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acqlens.llm.eigen import leading_eigenvectors
from acqlens.llm.stored import store
from acqlens.llm.vectors import common_length, is_complete, matrix, read_embeddings

STEPS = 64  # vectors are compared and fitted on a grid of 1/64
COMPONENTS = 16
LARGEST = 2.0**32  # entries beyond this count as not finite
_LONG = 2**63

SCHEMA = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


@dataclass(frozen=True)
class Whitening:
    """Directions and variances of `count` different vectors, in steps of the grid."""

    count: int
    sums: np.ndarray  # of each dimension, exact
    axes: np.ndarray  # unit eigenvectors as columns
    variances: np.ndarray  # along them, falling
    total_variance: float
    identity_error: float

    @property
    def scaled_axes(self) -> np.ndarray:
        """Axes over the standard deviation; NaN where rounding is all the variance there is."""
        real = self.variances > 1e-12 * self.total_variance
        return self.axes / np.sqrt(np.where(real, self.variances, np.nan))


def on_grid(embeddings: DataFrame) -> DataFrame:
    """vec_id and the vector `x` in whole steps, for vectors without missing or infinite entries."""
    vector = F.col("embedding").cast("array<double>")
    usable = is_complete(vector) & F.forall(vector, lambda c: F.abs(c) < LARGEST)
    return embeddings.where(usable).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform(vector, lambda c: F.floor(c * STEPS).cast("long")).alias("x"),
    )


def _summed(fit: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of `part(vectors)` over all vectors.

    Tasks send one row per entry of the sum and Spark adds them up, so the
    driver gets as many numbers as the sum has, however many vectors there are.
    """

    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(matrix(batch.column("x"))).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(total)), "part": total})

    rows = fit.mapInArrow(parts, f"place long, part {kind}").groupBy("place").agg(F.sum("part").alias("total"))
    return np.array([row.total for row in sorted(rows.collect(), key=lambda row: row.place)])


def fit_whitening(fit: DataFrame, length: int, components: int = COMPONENTS) -> Whitening:
    """Find the main directions of the vectors `x`, all of the given length.

    `fit` should be a stored table: it is read about once per product, and a
    lost executor then costs no more than a read.
    """
    counted = _summed(fit, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    sums, count = counted[:-1], int(counted[-1])
    mean = sums / count

    def covariance_times(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)

        return _summed(fit, part, "double").reshape(block.shape) / count

    variances, axes = leading_eigenvectors(covariance_times, length, components)
    total = float(_summed(fit, lambda x: np.square(x - mean).sum(axis=0), "double").sum()) / count
    found = Whitening(count, sums, axes, variances, total, float("nan"))
    real = found.scaled_axes[:, np.isfinite(found.scaled_axes[0])]
    if not real.shape[1]:
        return found

    def spread(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ real
        return white.T @ white

    covariance = _summed(fit, spread, "double").reshape(real.shape[1], -1) / count
    error = float(np.abs(covariance - np.eye(len(covariance))).max())
    return Whitening(count, sums, axes, variances, total, error)


def _deviations(x: np.ndarray, model: Whitening) -> pa.Array:
    """Exact squared distances from the mean, times count squared; NULL if beyond 64 bits."""
    widest = model.count * int(np.abs(x).max(initial=0)) + int(np.abs(model.sums).max())
    if widest**2 * x.shape[1] < _LONG:
        return pa.array(np.square(model.count * x - model.sums).sum(axis=1))
    apart = model.count * x.astype(object) - model.sums.astype(object)
    return pa.array([d if d < _LONG else None for d in (apart * apart).sum(axis=1)], pa.int64())


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Coordinates of each vector along the main directions, scaled to variance 1.

    Entries are rounded down to steps of 1/64, and directions are fitted to
    each distinct vector once, so that copies carry no extra weight.

    Returns one row per usable vector and component: vec_id, component (from 1,
    by falling variance), n (distinct vectors), deviation (squared distance
    from the mean in grid steps, times n squared, exact; NULL beyond 64 bits),
    whitened, explained (the component's share of all variance) and
    identity_error (how far the covariance of the result is from the identity).

    Vectors that are NULL, empty or hold a missing, infinite or huge entry are
    left out, as are those of another length than most.  Repeated rows get the
    same answer.  Vectors shorter than `components` have one component per
    entry.  A component without variance, as with a single distinct vector, has
    whitened NULL.  Without usable vectors the result is empty.  Columns other
    than vec_id and embedding are not read.
    """
    rows = on_grid(embeddings)
    fit = store(rows.select("x").distinct().hint("rebalance"), "vectors")
    length = common_length(fit, "x")
    if not length:
        return embeddings.sparkSession.createDataFrame([], SCHEMA)
    model = fit_whitening(fit.where(F.size("x") == length), length, components)
    mean, axes = model.sums / model.count, model.scaled_axes
    shares = model.variances / model.total_variance if model.total_variance else np.full(axes.shape[1], np.nan)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = axes.shape[1]
        for batch in batches:
            x = matrix(batch.column("x"))
            each = np.repeat(np.arange(len(x)), width)
            columns = [
                batch.column("vec_id").take(pa.array(each)),
                pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), model.count)),
                _deviations(x, model).take(pa.array(each)),
                pa.array(((x - mean) @ axes).ravel(), from_pandas=True),
                pa.array(np.tile(shares, len(x)), from_pandas=True),
                pa.array(np.full(len(each), model.identity_error), from_pandas=True),
            ]
            yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in SCHEMA.split(", ")])

    return rows.where(F.size("x") == length).mapInArrow(project, SCHEMA)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The embedding table along its main directions."""
    return whiten(read_embeddings(spark, folder))
