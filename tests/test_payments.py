"""Daily payment summaries and late revenue against plain Python over whole tables."""

import datetime as dt
from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal
from math import ceil

import pytest

from acqlens import catalog
from acqlens.operators.late_revenue import late_revenue_estimate
from acqlens.plans import jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ranges_are_answered_within_bounds(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    installs = {r.user_install_id: r for r in jobs.dedupe_installs(spark, folder).collect()}
    paid = [(installs[r.user_install_id], r.event_date, r.money_value_usd)
            for r in jobs.dedupe_revenue(spark, folder).collect()
            if r.user_install_id in installs and r.user_install_id is not None
            and r.event_date and r.money_value_usd and r.money_value_usd > 0]
    expected = defaultdict(list)
    for c in catalog.report_configs(spark, folder).collect():
        for install, day, amount in paid:
            if install.client == c.app_id and c.window_start <= day <= c.window_end:
                expected[c.config_id, install.network_id].append((amount, install.user_install_id))
    found = jobs.daily_payment_summaries(spark, folder).collect()
    assert {(r.config_id, r.network_id) for r in found} == set(expected)
    for row in found:
        rows = expected[row.config_id, row.network_id]
        amounts, payers = sorted(a for a, _ in rows), len({i for _, i in rows})
        assert row.payments == len(rows)
        assert abs(row.paying_installs - payers) <= 0.05 * payers
        for q, amount in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert amount in amounts
            first, last = bisect_left(amounts, amount) + 1, bisect_right(amounts, amount)
            rank = ceil(q * len(rows))
            assert first - 0.01 * len(rows) <= rank <= last + 0.01 * len(rows)


def plain_estimate(rows, start, end):
    first = {}
    for r in rows:
        day = dt.date.fromisoformat(r.source_file.split("/")[1])
        order = (day, r.source_file, r.line_no)
        if r.id not in first or order < first[r.id][0]:
            first[r.id] = order, r
    events = [(r.event_date, max((order[0] - r.event_date).days, 0), r.money_value_usd or 0, order[0] <= end)
              for order, r in first.values() if r.event_date]
    growth = {}
    for k in range(1, 31):
        old = [(age, usd) for day, age, usd, known in events if known and (end - day).days >= k]
        after, before = (sum(usd for age, usd in old if age <= most) for most in (k, k - 1))
        growth[k] = float(after) / float(before) if before else 1.0
    for n in range((end - start).days + 1):
        day = start + dt.timedelta(n)
        known = sum((usd for d, _, usd, k in events if d == day and k), Decimal(0))
        estimate = float(known)
        for k in range((end - day).days + 1, 31):
            estimate *= growth[k]
        yield day, known, pytest.approx(estimate), sum((usd for d, _, usd, _ in events if d == day), Decimal(0))
