"""From crawled documents to encoded training data, one stored stage at a time."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from acqlens.llm.exact_dedup import keep_first_copies
from acqlens.llm.mixing import in_training_order
from acqlens.llm.near_dedup import keep_one_of_each
from acqlens.llm.pieces import MODEL_FILE, encode_documents
from acqlens.llm.quality_rules import keep_calm_documents
from acqlens.llm.stored import store
from acqlens.llm.text import read_documents


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are too short or repeat themselves."""
    return keep_calm_documents(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return keep_first_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies: five-word shingles, at least 80 % in common."""
    return keep_one_of_each(docs, width=5)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until sources have their shares, in training order."""
    return in_training_order(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, the text they decode to, and when training reads it."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), also=["position"])


STAGES = [
    ("quality rules", drop_repetitive),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_to_weights),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under `sf_dir`, storing what each leaves."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
