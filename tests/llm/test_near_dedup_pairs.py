"""Near dedup moves a text once for many comparisons."""

import random
from itertools import combinations

import pytest

from acqlens.llm import near_dedup


def test_texts_of_a_large_neighbourhood_are_moved_a_few_times_at_most(spark, monkeypatch):
    # Made-up texts: 200 words that all share, then 60 words of their own.
    chance = random.Random(3)
    shared = [f"s{i}" for i in range(200)]
    texts = [" ".join(shared + [f"w{chance.randrange(10**9)}" for _ in range(60)]) for _ in range(300)]
    texts.append(texts[0] + " more")
    moved = []
    plain = near_dedup.store

    def counted(rows, label):
        stored = plain(rows, label)
        if label == "near-placed":
            ends = stored.select("group", "a").union(stored.select("group", "b"))
            moved.append(ends.distinct().count())
        return stored

    monkeypatch.setattr(near_dedup, "store", counted)
    got = near_dedup.label_near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.doc_id for r in got.where("NOT kept").collect()] == [300]
    assert moved and sum(moved) < 3 * len(texts)


def test_signatures_at_the_limit_are_not_ruled_out():
    assert 20 < near_dedup._most_differing(80) < 28
    assert near_dedup._most_differing(60) > near_dedup._most_differing(80)


def test_pairs_of_texts_that_look_alike_are_not_listed(spark, monkeypatch):
    # Made-up texts: 200 words that all share, then 60 words of their own.
    chance = random.Random(5)
    shared = [f"s{i}" for i in range(200)]
    texts = [" ".join(shared + [f"w{chance.randrange(10**9)}" for _ in range(60)]) for _ in range(300)]
    listed = []
    plain = near_dedup.store

    def counted(rows, label):
        stored = plain(rows, label)
        if label == "near-placed":
            listed.append(stored.count())
        return stored

    monkeypatch.setattr(near_dedup, "store", counted)
    got = near_dedup.label_near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert got.where("kept").count() == len(texts)
    assert sum(listed) < len(texts)


@pytest.mark.parametrize("block", [1, 7, 500])
def test_blocks_of_any_size_find_the_same_groups(spark, monkeypatch, block):
    # Made-up texts: a chain in which only neighbours are similar, and copies with a few to many words changed.
    chance = random.Random(8)
    words = [f"c{i}" for i in range(1000)]
    texts = [" ".join(words[at : at + 200]) for at in range(0, 800, 20)]
    for changes in range(40):
        copy = [f"b{i}" for i in range(200)]
        for _ in range(changes // 2):
            copy[chance.randrange(200)] = f"n{chance.randrange(10**9)}"
        texts.append(" ".join(copy))
    sets = [{tuple(t.split()[i : i + 4]) for i in range(197)} for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    got = near_dedup.label_near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in got.collect()} == dict(enumerate(group))
    assert 2 < len(set(group)) < len(texts)


def test_look_alikes_are_ruled_out_without_a_join(spark, monkeypatch):
    plans = []
    plain = near_dedup.store

    def noted(rows, label):
        if label == "near-pairs":
            plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return plain(rows, label)

    monkeypatch.setattr(near_dedup, "store", noted)
    # Made-up texts.
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join([*words, f"end{i}"]) for i in range(5)]
    got = near_dedup.label_near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.doc_id for r in got.where("kept").collect()] == [0]
    assert len(plans) == 1 and "Join" not in plans[0]
