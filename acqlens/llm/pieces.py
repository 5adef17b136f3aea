"""Encode documents with a SentencePiece model and decode them again."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acqlens.llm.batches import text_slices
from acqlens.llm.piece_model import load_piece_model
from acqlens.llm.text import read_documents, whole_text

MODEL_FILE = "piece_bpe_32k.model"


def _encoder(model_path: str, also: Sequence[str]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_piece_model(model_path)
        for batch in text_slices(batches):
            ids, counts = model.encode(batch.column("text").to_pylist())
            offsets = np.r_[0, np.cumsum(counts)].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)),
                    pa.array(model.decode(ids, counts), pa.string()),
                    *map(batch.column, also),
                ],
                names=["doc_id", "ids", "decoded", *also],
            )

    return encode


def encode_documents(docs: DataFrame, model_path: str, also: Sequence[str] = ()) -> DataFrame:
    """Token ids of every whole text, and the text that they decode to.

    Returns doc_id, ids, decoded and the columns named in `also`, one row per
    input row, without begin or end ids.  NULL and empty texts have no ids and decode to an empty text.
    Each row stands for itself, so repeated rows and ids repeat in the result.
    Other columns are not read; an empty table gives an empty result.  The
    model file must be readable at the same path on every machine.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"), *also)
    kept = "".join(f", `{name}` {docs.schema[name].dataType.simpleString()}" for name in also)
    return rows.mapInArrow(_encoder(model_path, also), f"doc_id long, ids array<int>, decoded string{kept}")


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of pieces per document, with digests of its ids and decoded text."""
    encoded = encode_documents(read_documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
