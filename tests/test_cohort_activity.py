"""First-payment latency, activity retention and ROAS curves on small hand-built cohorts."""

import datetime as dt
from decimal import Decimal

from acqlens.catalog import CLEAN_INSTALL_SCHEMA, CLEAN_REVENUE_SCHEMA
from acqlens.config import DEFAULT_CONFIG
from acqlens.operators.cohorts import first_payment_latency
from tests.helpers import assert_same_rows, spark_rows

D = dt.date


def test_latency_counts_each_payer_once_on_its_first_paid_day(spark):
    installs = spark.createDataFrame([
        ("a", 174, "US", "1", 1, D(2024, 4, 1)),   # pays on day 2 and again on day 5
        ("b", 174, "US", "1", 1, D(2024, 4, 3)),   # paid before install: day 0
        ("c", 174, "DE", "1", 1, D(2024, 4, 10)),  # refunds and zeros only: never pays
        ("d", 174, None, "1", None, D(2024, 4, 20)),  # NULL network pays on day 0
        ("e", 174, "FR", "1", 2, D(2024, 4, 30)),  # pays after the window: day 40
        (None, 174, "US", "1", 2, D(2024, 4, 5)),  # NULL id: an install that never matches
        ("f", 175, "US", "1", 1, D(2024, 4, 5)),   # other app
        ("g", 174, "US", "1", 1, D(2024, 5, 1)),   # outside the window
    ], CLEAN_INSTALL_SCHEMA)
    hot = [(f"h{i}", "a", Decimal("0.10"), 1, D(2024, 4, 6)) for i in range(200)]
    revenue = spark.createDataFrame([
        ("r1", "a", Decimal("1.00"), 1, D(2024, 4, 3)),
        ("r2", "a", Decimal("2.00"), 1, D(2024, 4, 6)),
        ("r3", "b", Decimal("0.50"), 1, D(2024, 4, 1)),
        ("r4", "c", Decimal("-1.00"), 1, D(2024, 4, 11)),
        ("r5", "c", Decimal("0"), 0, D(2024, 4, 12)),
        ("r6", "c", None, 1, D(2024, 4, 13)),
        ("r7", "d", Decimal("3.00"), 1, D(2024, 4, 20)),
        ("r8", "e", Decimal("4.00"), 1, D(2024, 6, 9)),
        ("r9", None, Decimal("9.00"), 1, D(2024, 4, 5)),
        ("r10", "f", Decimal("5.00"), 1, D(2024, 4, 6)),
        ("r11", "a", Decimal("1.00"), 1, None),
    ] + hot, CLEAN_REVENUE_SCHEMA)
    got = first_payment_latency(installs, revenue, DEFAULT_CONFIG)
    assert got.columns == ["network_id", "days_to_first_payment", "payers",
                           "cumulative_payers", "installs", "cumulative_pay_rate"]
    assert_same_rows(spark_rows(got), [
        (1, 0, 1, 1, 3, Decimal("33.3")),
        (1, 2, 1, 2, 3, Decimal("66.7")),
        (None, 0, 1, 1, 1, Decimal("100.0")),
        (2, 40, 1, 1, 2, Decimal("50.0")),
    ])


def test_retention_flags_exact_days_after_install(spark):
    from acqlens.operators.cohorts import weekly_activity_retention
    installs = spark.createDataFrame([
        ("a", 174, "US", "1", 1, D(2024, 4, 1)),   # Monday; active on day 1 and day 7
        ("b", 174, "US", "1", 1, D(2024, 4, 3)),   # active on day 30 with a zero amount
        ("c", 174, "US", "1", 1, D(2024, 4, 7)),   # Sunday, same week; active day 2 only
        ("d", 174, "US", "1", None, D(2024, 4, 8)),  # next week, NULL network, day 1
        (None, 174, "US", "1", 1, D(2024, 4, 2)),  # NULL id counts as an install
    ], CLEAN_INSTALL_SCHEMA)
    revenue = spark.createDataFrame([
        ("r1", "a", Decimal("1.00"), 1, D(2024, 4, 2)),
        ("r2", "a", Decimal("1.00"), 1, D(2024, 4, 2)),
        ("r3", "a", None, 1, D(2024, 4, 8)),
        ("r4", "b", Decimal("0"), 0, D(2024, 5, 3)),
        ("r5", "c", Decimal("2.00"), 1, D(2024, 4, 9)),
        ("r6", "d", Decimal("-1.00"), 1, D(2024, 4, 9)),
        ("r7", None, Decimal("5.00"), 1, D(2024, 4, 3)),
    ], CLEAN_REVENUE_SCHEMA)
    got = weekly_activity_retention(installs, revenue, DEFAULT_CONFIG)
    assert_same_rows(spark_rows(got), [
        (D(2024, 4, 1), 1, 4, 1, 1, 1, Decimal("25.0"), Decimal("25.0"), Decimal("25.0")),
        (D(2024, 4, 8), None, 1, 1, 0, 0, Decimal("100.0"), Decimal("0.0"), Decimal("0.0")),
    ])


def test_roas_curve_counts_revenue_by_days_since_install(spark):
    from acqlens.operators.cohorts import network_roas_curve
    installs = spark.createDataFrame([
        ("a", 174, "US", "1", 1, D(2024, 4, 1)),
        ("b", 174, "US", "1", 1, D(2024, 4, 10)),
        (None, 174, "US", "1", 1, D(2024, 4, 2)),  # NULL id: costs a bid, earns nothing
        ("c", 174, "US", "1", 2, D(2024, 4, 30)),  # earns nothing at all
    ], CLEAN_INSTALL_SCHEMA)
    revenue = spark.createDataFrame([
        ("r1", "a", Decimal("1.00"), 1, D(2024, 3, 30)),   # before install: day 0
        ("r2", "a", Decimal("2.00"), 1, D(2024, 4, 8)),    # day 7
        ("r3", "a", Decimal("4.00"), 1, D(2024, 5, 1)),    # day 30
        ("r4", "a", Decimal("8.00"), 1, D(2024, 5, 2)),    # day 31: outside every horizon
        ("r5", "b", Decimal("-0.50"), 1, D(2024, 4, 10)),  # refund on day 0
        ("r6", "b", None, 1, D(2024, 4, 11)),
        ("r7", "b", Decimal("1.00"), 1, None),              # no day: left out
    ], CLEAN_REVENUE_SCHEMA)
    got = network_roas_curve(installs, revenue, DEFAULT_CONFIG)
    assert_same_rows(spark_rows(got), [
        (1, 3, Decimal("0.5"), Decimal("2.5"), Decimal("6.5"),
         Decimal("0.0833"), Decimal("0.4167"), Decimal("1.0833")),
        (2, 1, Decimal("0"), Decimal("0"), Decimal("0"),
         Decimal("0"), Decimal("0"), Decimal("0")),
    ])
