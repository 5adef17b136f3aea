"""Score documents for quality with an additive model over simple text features."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acqlens.llm.additive_model import AdditiveModel
from acqlens.llm.batches import text_slices
from acqlens.llm.language import held_out
from acqlens.llm.text import read_documents, whole_text

SAMPLE_ROWS = 20_000  # labelled documents that the model learns from, about
KEEP_FROM = 0.3  # a document scored at least this is predicted good
CLASSES = ("lower", "upper", "digit", "space", "line", "stop", "mark", "symbol", "other")
FEATURES = (
    "log_characters",
    *CLASSES,
    "mean_word",
    "distinct_words",
    "doubled_words",
    "lone_marks",
    "marks_in_a_row",
    "words_per_line",
)


def _character_classes() -> np.ndarray:
    table = np.full(0x110000, CLASSES.index("other"), np.uint8)
    for code in range(0x3000):
        char = chr(code)
        if char == "\n":
            name = "line"
        elif char.isspace():
            name = "space"
        elif char.isdigit():
            name = "digit"
        elif char.isalpha():
            name = "upper" if char.isupper() else "lower"
        elif char in ".,;:":
            name = "stop"
        elif char in "!?'\"()-":
            name = "mark"
        else:
            name = "symbol"
        table[code] = CLASSES.index(name)
    return table


_CLASS = _character_classes()


def text_features(texts: list[str]) -> np.ndarray:
    """One row of numbers per text, in the order of FEATURES; an empty text has zeros."""
    n = len(texts)
    code = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32)
    length = np.fromiter(map(len, texts), np.int64, n)
    owner = np.repeat(np.arange(n), length)
    kind = _CLASS[code]
    per_kind = np.bincount(owner * len(CLASSES) + kind, minlength=n * len(CLASSES)).reshape(n, -1)
    letters = CLASSES.index("digit")
    spaces = (kind == CLASSES.index("space")) | (kind == CLASSES.index("line"))
    marks = (kind > letters) & ~spaces
    same = np.r_[False, owner[1:] == owner[:-1]] if len(owner) else np.empty(0, bool)
    in_a_row = marks & same & np.r_[False, marks[:-1]] if len(owner) else same
    word_starts = ~spaces & ~(same & np.r_[False, ~spaces[:-1]]) if len(owner) else same

    words: list[str] = []
    counts = np.zeros(n, np.int64)
    for i, text in enumerate(texts):
        found = text.split()
        counts[i] = len(found)
        words += found
    number: defaultdict[str, int] = defaultdict()
    number.default_factory = number.__len__
    symbol = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    speaker = np.repeat(np.arange(n), counts)
    distinct = np.bincount(np.unique(speaker << 32 | symbol) >> 32, minlength=n)
    doubled = np.flatnonzero((symbol[1:] == symbol[:-1]) & (speaker[1:] == speaker[:-1])) if len(words) else symbol

    size, total = np.maximum(length, 1), np.maximum(counts, 1)
    lines = per_kind[:, CLASSES.index("line")] + 1
    return np.column_stack(
        [
            np.log1p(length),
            per_kind / size[:, None],
            (length - per_kind[:, CLASSES.index("space")]) / total,
            distinct / total,
            np.bincount(speaker[doubled], minlength=n) / total,
            np.bincount(owner[word_starts & marks], minlength=n) / total,
            np.bincount(owner[in_a_row], minlength=n) / size,
            counts / lines,
        ]
    ).astype(np.float64)


def _describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        rows = text_features(batch.column("text").to_pylist())
        yield pa.RecordBatch.from_arrays(
            [batch.column("quality"), pa.array(list(rows), pa.list_(pa.float64()))], names=["quality", "features"]
        )


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Learn from about `rows` labelled documents.

    If there are more, a hash of the ids picks them, so reruns agree.  Only
    their features and labels are brought to the driver.  Documents without a
    label or with an unclear one (NULL) are left out.
    """
    marks = labels.where(F.col("quality").isNotNull()).select("doc_id", F.col("quality").cast("int").alias("quality"))
    share = rows / max(marks.count(), 1)
    spot = F.pmod(F.xxhash64(F.lit(11), "doc_id"), F.lit(1_000_000)) / F.lit(1_000_000.0)
    chosen = marks.where(spot < F.lit(float(share))).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    labelled = docs.select("doc_id", whole_text().alias("text")).join(chosen, "doc_id").select("quality", "text")
    found = labelled.mapInArrow(_describe, "quality int, features array<double>").toArrow()
    features = np.array(found.column("features").to_pylist(), float).reshape(-1, len(FEATURES))
    order = np.lexsort(features.T)  # so that the order in which tasks end doesn't matter
    return AdditiveModel(features[order], found.column("quality").to_numpy()[order])


def _scorer(model: AdditiveModel) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            scores = model.score(text_features(batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return score


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Chance from 0 to 1 that a document is good, from its text alone.

    Returns doc_id and score, one row per input row.  NULL texts are scored as
    empty ones.  Repeated rows repeat in the result.  Other columns are not
    read; an empty table gives an empty result.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    return rows.mapInArrow(_scorer(model), "doc_id long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    docs = read_documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = learn_quality(docs.where(~held_out()), labels.where(~held_out()))
    return score_quality(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        F.when(F.col("score") >= KEEP_FROM, 1).otherwise(0).alias("predicted"),
    )
