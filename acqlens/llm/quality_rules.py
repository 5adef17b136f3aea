"""Reject documents that repeat themselves.

A suffix array over a document's words gives, for each word, the longest
stretch from there that occurs again in the document.  The spans of these
repeats are united; documents in which they cover too much, or in which a
single repeat is too long, are rejected.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from acqlens.llm.batches import text_slices
from acqlens.llm.suffixes import covered, longest_repeats
from acqlens.llm.text import read_documents

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 3  # words; a window that occurs twice counts as repeated
FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50
SHORTEST_REPEAT = 5  # words; shorter repeats are ordinary phrases
MOST_COVERED = 0.4  # share of words within repeats
LONGEST_REPEAT = 200  # words

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "covered_words",
    "longest_repeat",
)


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def _measure(shortest_repeat: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            words: list[bytes] = []
            counts = np.zeros(len(texts), np.int64)
            for i, text in enumerate(texts):
                found = text.encode().split()  # cuts at the same six characters
                counts[i] = len(found)
                words += found
            number: defaultdict[bytes, int] = defaultdict()
            number.default_factory = number.__len__
            symbols = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
            owner = np.repeat(np.arange(len(texts)), counts)
            repeat = longest_repeats(symbols, owner)

            def per_text(flags: np.ndarray, owner=owner, n=len(texts)) -> np.ndarray:
                return np.bincount(owner[flags], minlength=n)

            windows = np.flatnonzero(repeat >= WINDOW)
            long = np.flatnonzero(repeat >= shortest_repeat)
            longest = np.zeros(len(texts), np.int64)
            np.maximum.at(longest, owner[long], repeat[long])
            columns = [
                counts,
                [len(t) - sum(map(t.count, SPACES)) for t in texts],
                [sum(map(t.count, SYMBOLS)) for t in texts],
                list(map(_repeated_lines, texts)),
                per_text(covered(windows, np.full(len(windows), WINDOW), len(words))),
                per_text(covered(long, repeat[long], len(words))),
                longest,
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(c, pa.int64()) for c in columns)],
                names=[*batch.schema.names, *MEASURES],
            )

    return measure


def _judged(rows: DataFrame, shortest_repeat: int, most_covered: float, longest_repeat: int) -> DataFrame:
    """Add the measures and the verdict to rows of `row` and `text`."""
    schema = StructType([*rows.schema, *(StructField(name, LongType()) for name in MEASURES)])
    failed = (F.col("n_words") < FEWEST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    calm = (F.col("covered_words") <= most_covered * F.col("n_words")) & (F.col("longest_repeat") <= longest_repeat)
    measured = rows.mapInArrow(_measure(shortest_repeat), schema).withColumn("base_failed", failed)
    return measured.withColumn("kept", ~F.col("base_failed") & calm)


def judge_repetition(
    docs: DataFrame,
    shortest_repeat: int = SHORTEST_REPEAT,
    most_covered: float = MOST_COVERED,
    longest_repeat: int = LONGEST_REPEAT,
) -> DataFrame:
    """Measure each document's repetition and decide whether it stays.

    Returns doc_id, counts (words, their characters, symbols, repeated lines,
    words in repeated three-word windows), covered_words, longest_repeat,
    base_failed and kept, one row per input row.  Repeats shorter than
    `shortest_repeat` words are ignored.  A document fails outright if it has
    under 50 words or over half of them lie in repeated windows.

    NULL and empty texts have no words and fail.  Repeated rows repeat in the
    result.  Other columns are not read; an empty table gives an empty result.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return _judged(rows, shortest_repeat, most_covered, longest_repeat).drop("text")


def keep_calm_documents(
    docs: DataFrame,
    shortest_repeat: int = SHORTEST_REPEAT,
    most_covered: float = MOST_COVERED,
    longest_repeat: int = LONGEST_REPEAT,
) -> DataFrame:
    """The documents that `judge_repetition` keeps, with all their columns, whatever those are called."""
    others = [name for name in docs.columns if name != "text"]
    rows = docs.select(F.struct(*others).alias("row"), "text")
    kept = _judged(rows, shortest_repeat, most_covered, longest_repeat).where("kept")
    return kept.select(*[F.col(name) if name == "text" else F.col("row")[name].alias(name) for name in docs.columns])


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are too repetitive, or too short, to train on."""
    return judge_repetition(read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "covered_words",
        "longest_repeat",
    )
