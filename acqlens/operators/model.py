"""The install-level analysis model.

Clean installs of one app whose install day lies in the window form the
cohort.  Clean revenue events that name an install and fall in the same window
are summed per install first, then attached with a left join, so each install
appears once, costs one bid, and has revenue 0 when it earned nothing.
Deduplication happens before any filter: copies may differ in app or day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acqlens.config import ReportConfig
from acqlens.functions.money import REVENUE_OUT

BASE_COLUMNS = ["user_install_id", "geo_country_code", "client_version",
                "network_id", "install_event_date", "revenue"]


def in_window(day: Column, start: Column, end: Column) -> Column:
    """Inclusive window test; a NULL day never qualifies."""
    return day.isNotNull() & (day >= start) & (day <= end)


def install_cohort(clean_installs: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Clean installs of ``cfg.app_id`` installed in the window, without the
    app column."""
    return (clean_installs
            .where((F.col("client") == F.lit(cfg.app_id)) &
                   in_window(F.col("install_event_date"), cfg.start_col(), cfg.end_col()))
            .select("user_install_id", "geo_country_code", "client_version",
                    "network_id", "install_event_date"))


def attributable_revenue(clean_revenue: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Clean events with an install id, dated inside the window.  Negative,
    zero and NULL amounts, orphans and pre-install events all stay."""
    return clean_revenue.where(
        F.col("user_install_id").isNotNull() &
        in_window(F.col("event_date"), cfg.start_col(), cfg.end_col()))


def revenue_per_install(events: DataFrame) -> DataFrame:
    """Sum of amounts per install id, unrounded; ``event_count`` is not a
    multiplier.  NULL when every amount of an id is NULL."""
    return (events.groupBy("user_install_id")
            .agg(F.sum("money_value_usd").cast(REVENUE_OUT).alias("revenue")))


def attach_revenue(cohort: DataFrame, per_install: DataFrame) -> DataFrame:
    """Left join of the cohort to per-install revenue; missing revenue is 0.
    A NULL install id never matches."""
    return (cohort.join(per_install, "user_install_id", "left")
            .select(*BASE_COLUMNS[:-1],
                    F.coalesce(F.col("revenue"), F.lit(0).cast(REVENUE_OUT))
                    .cast(REVENUE_OUT).alias("revenue")))


def analysis_base(clean_installs: DataFrame, clean_revenue: DataFrame,
                  cfg: ReportConfig) -> DataFrame:
    """One row per cohort install with its windowed revenue."""
    cohort = install_cohort(clean_installs, cfg)
    per_install = revenue_per_install(attributable_revenue(clean_revenue, cfg))
    return attach_revenue(cohort, per_install)
