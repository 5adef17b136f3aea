"""Whitening and near-copies of embeddings against plain numpy."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from acqlens.llm.eigen import leading_eigenvectors, minres
from acqlens.llm.near_vectors import link_vectors
from acqlens.llm.rotated_codes import Codes
from acqlens.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int"
NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors: a crowd of near-copies, loose ones, and every kind of unusable one."""
    draw = np.random.default_rng(1)
    crowd = draw.standard_normal(12) + 0.05 * draw.standard_normal((60, 12))
    chain = [[math.cos(i / 7), math.sin(i / 7), *[0.0] * 10] for i in range(11)]
    loose = draw.standard_normal((120, 12))
    rows = [(i, v, 1 + i % 2) for i, v in enumerate([*crowd.tolist(), *chain, *loose.tolist()])]
    rows += [(1000, crowd[0].tolist(), 1), (1000, crowd[0].tolist(), 1), (1001, (crowd[1] * 3).tolist(), None)]
    odd = [None, [], [0.0] * 12, [None, *[1.0] * 11], [NAN, *[1.0] * 11], [INF, *[1.0] * 11], [1.0, 2.0]]
    rows += [(2000 + i, v, 1) for i, v in enumerate(odd)] + [(None, crowd[2].tolist(), 2)]
    return rows


def table(spark, rows):
    clashing = {name: F.lit(1) for name in ("x", "point", "digest", "links", "component", "rows")}
    return spark.createDataFrame(rows, SCHEMA).repartition(5).withColumns(clashing)


def test_whitening_equals_numpy(spark, vectors):
    usable = [r for r in vectors if r[1] and len(r[1]) == 12 and None not in r[1] and np.isfinite(r[1]).all()]
    x = np.floor(64 * np.array([r[1] for r in usable], np.float32).astype(float)).astype(np.int64)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    white = (x - sums / n) @ axes[:, ::-1] / np.sqrt(values[::-1])
    deviation = ((n * x - sums) ** 2).sum(axis=1)

    found = whiten(table(spark, vectors)).collect()
    assert len(found) == 12 * len(usable)
    by_row = {}
    for row in found:
        by_row.setdefault(row.vec_id, {})[row.component] = row
        assert row.n == n and row.identity_error < 1e-9
        assert row.explained == pytest.approx(values[::-1][row.component - 1] / values.sum(), rel=1e-9)
    signs = {c: np.sign(by_row[0][c].whitened * white[0, c - 1]) for c in range(1, 13)}
    for i, (vec_id, _, _) in enumerate(usable):
        for c, row in by_row[vec_id].items():
            assert row.deviation == deviation[i]
            assert row.whitened * signs[c] == pytest.approx(white[i, c - 1], abs=1e-8)


def test_whitening_without_spread(spark):
    assert whiten(table(spark, [])).count() == 0
    assert whiten(table(spark, [(1, None, 1), (2, [NAN, 1.0], 1)])).count() == 0
    rows = whiten(table(spark, [(1, [1.0, 2.0], 1), (2, [1.0, 2.0], 1)])).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in rows] == [(1, 0, None, None)] * 4
    flat = whiten(table(spark, [(1, [1.0, 2.0], 1), (2, [3.0, 2.0], 1)])).orderBy("component", "vec_id").collect()
    assert sorted(abs(r.whitened) for r in flat[:2]) == pytest.approx([1, 1])
    assert [r.whitened for r in flat[2:]] == [None, None]


def test_exact_deviation_beyond_small_numbers(spark):
    rows = whiten(table(spark, [(1, [2.0**20, 0.0], 1), (2, [0.0, 1.0], 1), (3, [2.0**31, 0.0], 1)])).collect()
    x = np.floor(64 * np.array([[2.0**20, 0], [0, 1], [2.0**31, 0]])).astype(int).astype(object)
    exact = ((3 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert {r.vec_id: r.deviation for r in rows} == {i + 1: d if d < 2**63 else None for i, d in enumerate(exact)}


def test_eigenvectors_of_close_values():
    draw = np.random.default_rng(2)
    turn = np.linalg.qr(draw.standard_normal((90, 90)))[0]
    values = np.r_[7.0, 7.0, 6.999, 5 + draw.random(87) / 50]
    whole = turn @ np.diag(values) @ turn.T
    found, axes = leading_eigenvectors(lambda block: whole @ block, 90, 6)
    assert found == pytest.approx(np.sort(values)[::-1][:6], rel=1e-13)
    assert np.abs(whole @ axes - axes * found).max() < 1e-13 * 7 * 10
    right = draw.standard_normal((90, 2))
    assert np.abs(whole @ minres(lambda block: whole @ block, right, 60) - right).max() < 1e-9


def plain_links(rows, cosine=0.98):
    """Links of every row and what they join, by comparing all pairs."""
    usable = [
        i for i, (_, v, label) in enumerate(rows)
        if label is not None and v and len(v) == 12 and None not in v and np.isfinite(v).all() and np.any(v)
    ]
    links, root = [0] * len(rows), list(range(len(rows)))
    for i in usable:
        for j in usable:
            a, b = (np.array(rows[k][1], np.float32).astype(float) for k in (i, j))
            if i < j and rows[i][2] == rows[j][2] and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= cosine:
                links[i] += 1
                links[j] += 1
                old, new = root[j], root[i]
                root = [new if r == old else r for r in root]
    groups = {}
    for i, r in enumerate(root):
        groups.setdefault(r, []).append(rows[i][0])
    names = {r: min((v for v in ids if v is not None), default=None) for r, ids in groups.items()}
    return [(row[0], links[i], names[root[i]], row[0] == names[root[i]]) for i, row in enumerate(rows)]


@pytest.mark.parametrize("sizes", [{}, {"cell": 8, "block": 20}])
def test_links_equal_all_pairs(spark, vectors, sizes):
    found = [tuple(r) for r in link_vectors(table(spark, vectors), **sizes).collect()]
    assert sorted(found, key=repr) == sorted(plain_links(vectors), key=repr)


def test_links_without_vectors(spark):
    assert link_vectors(table(spark, [])).count() == 0
    found = link_vectors(table(spark, [(5, None, 1), (6, [0.0], 1), (7, [1.0], None)])).collect()
    assert sorted(map(tuple, found)) == [(5, 0, 5, True), (6, 0, 6, True), (7, 0, 7, True)]


def test_code_estimates_have_no_bias():
    draw = np.random.default_rng(3)
    a = draw.standard_normal(32)
    b = a + 0.7 * draw.standard_normal(32)
    pair = np.array([a, b]) / np.linalg.norm([a, b], axis=1, keepdims=True)
    estimates = []
    for seed in range(400):
        codes = Codes(32, 2, seed)
        said, _ = codes.decode(*codes.encode(pair))
        assert said[0, :32] @ pair[0] == pytest.approx(1, abs=1e-5)
        estimates.append(said[0, :32] @ said[1, 32:])
    assert np.mean(estimates) == pytest.approx(pair[0] @ pair[1], abs=float(4 * np.std(estimates) / 20))
