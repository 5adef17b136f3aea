"""Draw documents so that their words follow a target set of texts.

Every single word and every pair of neighbouring words is hashed into one of
BUCKETS buckets.  A bucket gains a document weight if it is more common in the
target than in the corpus.  Documents are then drawn without replacement by
weight: each weight gets its own random noise, and the highest sums win.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acqlens.llm.batches import text_slices
from acqlens.llm.stored import store
from acqlens.llm.text import read_documents

BUCKETS = 10_000
SHARE = 25  # percent of the eligible documents that are drawn
LEAST_WORDS = 20  # shorter documents are weighed, but not drawn
SEED = 7

# Words are runs of digits, small letters and anything beyond ASCII.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MICRO = 1000  # weights are whole thousandths of a natural logarithm


def feature_buckets(texts: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, the text each belongs to, and words per text."""
    words = pc.split_pattern_regex(pc.ascii_lower(texts), pattern=_BETWEEN_WORDS)
    owner, word = pc.list_parent_indices(words), pc.list_flatten(words)
    full = pc.greater(pc.binary_length(word), 0)
    owner = owner.filter(full).to_numpy(zero_copy_only=False)
    coded = word.filter(full).dictionary_encode()
    index = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    spelled = [w.encode() for w in coded.dictionary.to_pylist()]
    start = np.fromiter(map(crc32, spelled), np.int64, len(spelled))

    # A checksum can be carried on, so a pair costs only its second word.
    follows = np.flatnonzero(owner[1:] == owner[:-1])
    pairs, which = np.unique(index[follows] * max(len(spelled), 1) + index[follows + 1], return_inverse=True)
    first, second = np.divmod(pairs, max(len(spelled), 1))
    after = [b" " + w for w in spelled]
    joined = np.fromiter(
        (crc32(after[b], a) for a, b in zip(start[first].tolist(), second.tolist(), strict=True)), np.int64, len(pairs)
    )
    hashes = np.concatenate([start.take(index), joined.take(which)])
    return hashes % buckets, np.concatenate([owner, owner[follows]]), np.bincount(owner, minlength=len(texts))


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Features of all texts per bucket.

    Each task sends one row per bucket, and Spark adds them up, so the driver
    gets `buckets` numbers whatever the size of the table.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in text_slices(batches):
            total += np.bincount(feature_buckets(batch.column("text"), buckets)[0], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": held, "features": total[held]})

    counted = texts.select("text").mapInArrow(count, "bucket long, features long")
    total = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("features").alias("features")).collect():
        total[row.bucket] = row.features
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What one feature of each bucket adds, with one feature more in each bucket so that none is empty."""
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array(
        [
            math.floor(_MICRO * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
            for s, t in zip(corpus.tolist(), target.tolist(), strict=True)
        ],
        np.int64,
    )


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight: the mean gain of a document's features, rounded down."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            bucket, owner, words = feature_buckets(batch.column("text"), len(gains))
            features = np.bincount(owner, minlength=batch.num_rows)
            order = np.argsort(owner, kind="stable")
            total = np.zeros(batch.num_rows, np.int64)
            full = np.flatnonzero(features)
            if len(full):
                starts = (np.cumsum(features) - features)[full]
                total[full] = np.add.reduceat(gains.take(bucket[order]), starts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (words, features, total // np.maximum(features, 1)))],
                ["doc_id", "n_words", "n_features", "weight"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(score, "doc_id long, n_words long, n_features long, weight long")


def _noise(seed: int) -> Column:
    """Gumbel noise from a document's id, so that reruns draw the same documents."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-_MICRO * F.log(-F.log((h + 0.5) / float(2**32))))


def draw_like(
    docs: DataFrame,
    target: DataFrame,
    share: int = SHARE,
    least_words: int = LEAST_WORDS,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """Weigh all documents by their likeness to `target` and draw `share` percent of them.

    Returns doc_id, n_features, weight, score, rank and n_words, one row per
    input row.  Documents with at least `least_words` words take part; the
    highest scores are drawn, of equal ones the smaller id (a missing id last),
    and `rank` numbers them from 1.  It is NULL for all others.

    Texts of any length are read whole.  A NULL or empty text has no features
    and weight 0.  Repeated rows take part once each and score alike.  An
    empty target makes common words count against a document; an empty corpus
    gives an empty result.  Only doc_id and the texts are read.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    eligible = F.col("n_words") >= least_words
    scored = store(weigh(docs, gains).withColumn("score", F.col("weight") + _noise(seed)), "weights")

    # Gains and noise are whole thousandths of logarithms of 64-bit numbers, so
    # there are at most some 100,000 different scores to put in order.
    higher = Window.orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    scores = (
        scored.where(eligible)
        .groupBy("score")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "score",
            F.coalesce(F.sum("rows").over(higher), F.lit(0)).alias("before"),
            F.floor(F.sum("rows").over(everywhere) * share / 100).alias("drawn"),
        )
    )
    alike = Window.partitionBy("score", eligible).orderBy(F.col("doc_id").asc_nulls_last())
    place = F.col("before") + F.row_number().over(alike)
    return scored.join(F.broadcast(scores), "score", "left").select(
        "doc_id",
        "n_features",
        "weight",
        "score",
        F.when(eligible & (place <= F.col("drawn")), place).cast("long").alias("rank"),
        "n_words",
    )


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn from the corpus so that their words follow the benchmark's."""
    return draw_like(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
