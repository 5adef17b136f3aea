"""Each stage of the corpus pipeline, and the way from documents to token ids in training order."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from acqlens.llm.exact_dedup import keep_first_copies
from acqlens.llm.mixing import in_training_order, mix_sources
from acqlens.llm.near_dedup import keep_one_of_each
from acqlens.llm.quality_rules import keep_calm_documents


def rows(docs):
    return Counter(map(repr, docs.collect()))


def test_first_copies_of_odd_rows(spark, odd_documents):
    spaced = [(20 + i, f"copy {i % 3} " + " " * (i % 4), None, None) for i in range(40)]
    docs = odd_documents.unionByName(spark.createDataFrame(spaced, odd_documents.schema[:4]), allowMissingColumns=True)
    best = {}
    for row in docs.collect():
        text = row.text or ""
        key = re.sub(r"[\x20\x09-\x0D]", "", text)
        rank = (-len(text), row.doc_id is None, row.doc_id or 0)
        if key not in best or rank < best[key][0]:
            best[key] = rank, row
    kept = keep_first_copies(docs)
    assert kept.columns == docs.columns
    assert rows(kept) == Counter(repr(row) for _, row in best.values())
    assert keep_first_copies(docs.where("false")).count() == 0


def test_stages_keep_columns_and_stand_empty_tables(spark, odd_documents):
    for stage in (keep_calm_documents, keep_first_copies, keep_one_of_each):
        kept = stage(odd_documents)
        assert kept.columns == odd_documents.columns
        assert not rows(kept) - rows(odd_documents)
        assert stage(odd_documents.where("false")).count() == 0


def test_near_copies_leave_one(spark, odd_documents):
    left = {row.doc_id for row in keep_one_of_each(odd_documents).collect()}
    assert 1 in left and 2 not in left  # the same words, spaced otherwise
    assert {4, 5, 7, 8, None} <= left


@pytest.fixture(scope="module")
def sources(spark):
    made_up = [(i, f"word{i} " * (5 + i % 9), "en", "abc"[i % 3]) for i in range(300)]
    return spark.createDataFrame(made_up, "doc_id long, text string, lang string, source string")


def test_training_order_survives_storage(spark, sources, tmp_path):
    stored = str(tmp_path / "mix")
    ordered = in_training_order(sources.withColumn("position", F.lit("clash")))
    in_order = [(r.position, r.doc_id) for r in ordered.collect()]
    assert in_order == sorted(in_order, key=lambda r: r[0])
    ordered.repartition(6).write.parquet(stored)
    again = [(r.position, r.doc_id) for r in spark.read.parquet(stored).collect()]
    assert sorted(again) == sorted(in_order)
    first = {r.doc_id: r.position for r in mix_sources(sources).collect() if r.position is not None}
    read_first = {}
    for position, doc_id in in_order:
        read_first.setdefault(doc_id, position)
    assert all(first[doc_id] == pytest.approx(position) for doc_id, position in read_first.items())
