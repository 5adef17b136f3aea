"""Approximate and learned jobs against exact answers within their stated error."""

import math

import pytest

from acqlens.plans import jobs
from tests.helpers import duck_rows

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_approx_duplicate_revenue(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    (rows, distinct, surplus), = [tuple(r) for r in jobs.approx_duplicate_revenue(
        spark, folder).collect()]
    (exact_rows, exact_distinct), = duck_rows(
        "SELECT count(*), count(DISTINCT id) FROM revenue_raw", folder)[0]
    assert rows == exact_rows
    assert abs(distinct - exact_distinct) <= 0.02 * exact_distinct
    assert surplus == rows - distinct


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitters_cover_large_shares(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = {r[0]: r[1] for r in jobs.heavy_hitter_installs(spark, folder).collect()}
    sql = """SELECT user_install_id, count(*) / (SELECT count(*) FROM revenue_raw)
             FROM revenue_raw WHERE user_install_id IS NOT NULL GROUP BY 1"""
    exact = dict(duck_rows(sql, folder)[0])
    for k, share in exact.items():
        if share >= 0.01:
            assert k in got
        if share < 0.005:
            assert k not in got
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.002


def _auc(scores, labels):
    pairs = sorted(zip(scores, labels))
    pos = sum(labels)
    neg = len(labels) - pos
    rank_sum, i = 0.0, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        avg_rank = (i + j + 1) / 2
        rank_sum += avg_rank * sum(lab for _, lab in pairs[i:j])
        i = j
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)
