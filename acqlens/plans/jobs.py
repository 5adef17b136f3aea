"""Jobs over the stored input tables, with the default report settings
(app 174, April 2024, bid 2.0, cashout rate 0.10).

Every job has the signature ``job(spark, folder) -> DataFrame``; ``folder``
holds ``installs_raw``, ``revenue_raw`` and the other tables as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acqlens import catalog
from acqlens.catalog import INSTALL_CSV_COLUMNS, REVENUE_CSV_COLUMNS
from acqlens.config import DEFAULT_CONFIG, ReportConfig
from acqlens.operators import (approx, cleaning, cohorts, delivery, economics, late_revenue,
                               learning, model, multi_config, payments, quality,
                               reconciliation, storage, traffic)
from acqlens.plans import base_upkeep, incremental, sql_reports
from acqlens.session import fresh_folder
from acqlens.sources import csv
from acqlens.sources.ingest import INSTALL_LAYOUT, REVENUE_LAYOUT, parse_lines


def _clean(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return (cleaning.dedupe_installs(catalog.installs_raw(spark, folder)),
            cleaning.dedupe_revenue(catalog.revenue_raw(spark, folder)))


def base_for(spark: SparkSession, folder: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    installs, revenue = _clean(spark, folder)
    return model.analysis_base(installs, revenue, cfg)


# -- cleaning and model ----------------------------------------------------

def dedupe_installs(spark: SparkSession, folder: str) -> DataFrame:
    """One preferred row per install id from the raw installs."""
    return cleaning.dedupe_installs(catalog.installs_raw(spark, folder))


def dedupe_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """One preferred row per revenue event id from the raw events."""
    return cleaning.dedupe_revenue(catalog.revenue_raw(spark, folder))


def install_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Clean installs of the app installed inside the window."""
    return model.install_cohort(dedupe_installs(spark, folder), DEFAULT_CONFIG)


def attributable_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Clean events that name an install and fall inside the window."""
    return model.attributable_revenue(dedupe_revenue(spark, folder), DEFAULT_CONFIG)


def revenue_per_install(spark: SparkSession, folder: str) -> DataFrame:
    """Windowed revenue per install id, unrounded."""
    return model.revenue_per_install(attributable_revenue(spark, folder))


def analysis_base(spark: SparkSession, folder: str) -> DataFrame:
    """The install-level analysis base, computed lazily."""
    return base_for(spark, folder)


# -- economics -------------------------------------------------------------

def headline_economics(spark: SparkSession, folder: str) -> DataFrame:
    """Overall economics of the analysed cohort."""
    return economics.headline(base_for(spark, folder), DEFAULT_CONFIG)


def network_economics(spark: SparkSession, folder: str) -> DataFrame:
    """Economics per acquisition network, best profit first."""
    return economics.segment_report(base_for(spark, folder), ["network_id"], DEFAULT_CONFIG)


def country_economics(spark: SparkSession, folder: str) -> DataFrame:
    """Economics per install country; NULL country is its own segment."""
    return economics.segment_report(base_for(spark, folder), ["geo_country_code"],
                                    DEFAULT_CONFIG)


def version_economics(spark: SparkSession, folder: str) -> DataFrame:
    """Economics per app version text."""
    return economics.segment_report(base_for(spark, folder), ["client_version"],
                                    DEFAULT_CONFIG)


def network_country_economics(spark: SparkSession, folder: str) -> DataFrame:
    """Economics per (network, country) pair."""
    return economics.segment_report(base_for(spark, folder),
                                    ["network_id", "geo_country_code"], DEFAULT_CONFIG)


def versions_with_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Versions with at least 100 installs; positions count kept rows."""
    report = version_economics(spark, folder).drop("position")
    kept = economics.min_volume(report, 100)
    return economics.with_position(
        kept, [F.col("net_profit").desc(), F.col("segment").asc_nulls_last()])


def daily_cohort_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Installs and net profit per install day."""
    return economics.daily_cohort_profit(base_for(spark, folder), DEFAULT_CONFIG)


def cumulative_daily_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Running installs and net profit by install day."""
    return economics.cumulative_daily_profit(base_for(spark, folder), DEFAULT_CONFIG)


def profit_opportunity(spark: SparkSession, folder: str) -> DataFrame:
    """Profit today against profit with loss-making networks cut."""
    return economics.profit_opportunity(base_for(spark, folder), DEFAULT_CONFIG)


def network_profit_split(spark: SparkSession, folder: str) -> DataFrame:
    """Profitable against loss-making networks."""
    return economics.profit_split(network_economics(spark, folder))


def segment_profit_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Networks, and versions with at least 100 installs, worst profit
    first within each dimension."""
    base = base_for(spark, folder)
    nets = economics.segment_report(base, ["network_id"], DEFAULT_CONFIG)
    vers = economics.min_volume(
        economics.segment_report(base, ["client_version"], DEFAULT_CONFIG), 100)
    both = (nets.select(F.lit("network").alias("dimension"),
                        F.col("segment").cast("string").alias("segment"), "net_profit")
            .unionByName(vers.select(F.lit("version").alias("dimension"), "segment",
                                     "net_profit")))
    ranked = economics.with_position(
        both, [F.col("net_profit").asc(), F.col("segment").asc_nulls_last()],
        partition=["dimension"])
    return ranked.select("dimension", "position", "segment", "net_profit",
                         (F.col("net_profit") > 0).alias("is_positive"))


def country_profit_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Countries, best profit first, flagged when profit is positive."""
    return economics.profit_ranking(country_economics(spark, folder), ascending=False)


def network_arpi_vs_breakeven(spark: SparkSession, folder: str) -> DataFrame:
    """Networks by ARPI against the break-even ARPI."""
    return economics.arpi_vs_breakeven(network_economics(spark, folder), DEFAULT_CONFIG)


def breakeven_bid_by_network(spark: SparkSession, folder: str) -> DataFrame:
    """Highest flat bid per network that still breaks even."""
    return economics.breakeven_bid(base_for(spark, folder), DEFAULT_CONFIG)


def breakeven_bid_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Highest flat bid per install country that still breaks even; a NULL
    country is its own row."""
    return economics.breakeven_bid(base_for(spark, folder), DEFAULT_CONFIG,
                                   "geo_country_code")


def weekly_network_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Net profit per network and install week over the first half of 2024."""
    from datetime import date
    cfg = DEFAULT_CONFIG.replace(window_start=date(2024, 1, 1), window_end=date(2024, 6, 30))
    return economics.weekly_segment_profit(base_for(spark, folder, cfg), cfg)


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw revenue row and dollar by the reason it is left out of the
    April gross revenue, or as reported."""
    return reconciliation.revenue_reconciliation(
        catalog.installs_raw(spark, folder), catalog.revenue_raw(spark, folder), DEFAULT_CONFIG)


def network_profit_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Networks that surely lose or earn money, against those where the April
    result may be chance."""
    return traffic.network_profit_confidence(base_for(spark, folder), DEFAULT_CONFIG)


def version_mix_adjusted_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per app version against what its networks and countries would
    normally earn, to tell tracking faults from poor traffic."""
    return traffic.version_mix_adjusted_revenue(base_for(spark, folder))


def install_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Installs, pay rate and ARPI per network and install hour, to spot
    bot-like traffic."""
    return traffic.install_hour_profile(base_for(spark, folder), catalog.installs_raw(spark, folder))


def loss_making_segments(spark: SparkSession, folder: str) -> DataFrame:
    """The broadest loss-making mixes of network, country and version."""
    return traffic.loss_making_segments(base_for(spark, folder), DEFAULT_CONFIG)


def contested_install_credit(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each network's profit rests on installs that others claim."""
    return traffic.contested_install_credit(
        base_for(spark, folder), catalog.installs_raw(spark, folder), DEFAULT_CONFIG)


# -- quality checks ----------------------------------------------------------

def dq_distinct_apps(spark: SparkSession, folder: str) -> DataFrame:
    """App ids present in the raw installs, ascending."""
    return quality.distinct_values(catalog.installs_raw(spark, folder), "client")


def dq_install_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """First and last raw install day."""
    return quality.value_range(catalog.installs_raw(spark, folder), "install_event_date")


def dq_revenue_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """First and last raw revenue day."""
    return quality.value_range(catalog.revenue_raw(spark, folder), "event_date")


def dq_duplicate_installs(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus raw install rows."""
    return quality.surplus_rows(catalog.installs_raw(spark, folder), "user_install_id")


def dq_duplicate_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus raw revenue rows."""
    return quality.surplus_rows(catalog.revenue_raw(spark, folder), "id")


def dq_missing_install_id(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue without an install id, overall and in the window."""
    return quality.missing_install_id(catalog.revenue_raw(spark, folder), DEFAULT_CONFIG)


def dq_orphan_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue pointing at install ids that exist nowhere."""
    return quality.orphan_revenue(catalog.revenue_raw(spark, folder),
                                  catalog.installs_raw(spark, folder))


def dq_negative_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Refunds and other negative amounts."""
    return quality.negative_revenue(catalog.revenue_raw(spark, folder))


def dq_zero_event_count(spark: SparkSession, folder: str) -> DataFrame:
    """Events reporting a count of zero."""
    return quality.zero_event_count(catalog.revenue_raw(spark, folder))


def install_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest install day and time per raw install id."""
    return quality.install_first_seen(catalog.installs_raw(spark, folder))


def dq_revenue_before_install(spark: SparkSession, folder: str) -> DataFrame:
    """Events earlier than their install, by time and by day."""
    return quality.revenue_before_install(catalog.revenue_raw(spark, folder),
                                          catalog.installs_raw(spark, folder))


def quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw-data check in one table."""
    return quality.quality_audit(catalog.installs_raw(spark, folder),
                                 catalog.revenue_raw(spark, folder), DEFAULT_CONFIG)


def install_conflict_report(spark: SparkSession, folder: str) -> DataFrame:
    """Install ids delivered more than once and the fields that disagree."""
    return quality.install_conflicts(catalog.installs_raw(spark, folder))


def install_feed_quality_by_network(spark: SparkSession, folder: str) -> DataFrame:
    """Raw install feed quality per ad network."""
    return quality.feed_quality_by_network(catalog.installs_raw(spark, folder))


# -- cohorts, calendars and many settings --------------------------------------

def monthly_app_economics(spark: SparkSession, folder: str) -> DataFrame:
    """Economics per app and install month, each month its own window."""
    installs, revenue = _clean(spark, folder)
    return cohorts.monthly_app_economics(installs, revenue, DEFAULT_CONFIG.bid_col(),
                                         DEFAULT_CONFIG.rate_col())


def cohort_revenue_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative revenue per install by days since install, per month cohort."""
    installs, revenue = _clean(spark, folder)
    return cohorts.cohort_revenue_curve(installs, revenue, DEFAULT_CONFIG.app_id)


def network_payback_day(spark: SparkSession, folder: str) -> DataFrame:
    """First day since install on which each network's cohort pays back."""
    installs, revenue = _clean(spark, folder)
    return cohorts.network_payback_day(installs, revenue, DEFAULT_CONFIG)


def window_revenue_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort revenue before, inside and after the window, per network."""
    installs, revenue = _clean(spark, folder)
    return cohorts.window_revenue_leakage(installs, revenue, DEFAULT_CONFIG)


def first_payment_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Installs first paying on each day since install, per network."""
    installs, revenue = _clean(spark, folder)
    return cohorts.first_payment_latency(installs, revenue, DEFAULT_CONFIG)


def weekly_activity_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each network's weekly install cohort (first half of 2024)
    active on days 1, 7 and 30 after install."""
    from datetime import date
    cfg = DEFAULT_CONFIG.replace(window_start=date(2024, 1, 1), window_end=date(2024, 6, 30))
    installs, revenue = _clean(spark, folder)
    return cohorts.weekly_activity_retention(installs, revenue, cfg)


def network_roas_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Day-0, day-7 and day-30 revenue and gross ROAS per network."""
    installs, revenue = _clean(spark, folder)
    return cohorts.network_roas_curve(installs, revenue, DEFAULT_CONFIG)


def daily_revenue_by_event_day(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per app and calendar event day."""
    installs, revenue = _clean(spark, folder)
    return cohorts.revenue_by_event_day(installs, revenue)


def top_revenue_installs(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty installs with the most lifetime revenue."""
    installs, revenue = _clean(spark, folder)
    return cohorts.top_revenue_installs(installs, revenue, 20)


def multi_config_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Headline economics for every stored report setting."""
    installs, revenue = _clean(spark, folder)
    return multi_config.headlines(installs, revenue, catalog.report_configs(spark, folder))


def multi_config_network_economics(spark: SparkSession, folder: str) -> DataFrame:
    """Network economics for every stored report setting."""
    installs, revenue = _clean(spark, folder)
    return multi_config.network_reports(installs, revenue,
                                        catalog.report_configs(spark, folder))


def configured_report_suite(spark: SparkSession, folder: str) -> DataFrame:
    """All economics reports for every stored report setting."""
    installs, revenue = _clean(spark, folder)
    return multi_config.report_suite(installs, revenue, catalog.report_configs(spark, folder))


def stored_config(spark: SparkSession, folder: str, config_id: int) -> ReportConfig:
    """One stored report setting as a ReportConfig (one small row)."""
    row = (catalog.report_configs(spark, folder)
           .where(F.col("config_id") == F.lit(config_id)).limit(1).collect())
    if not row:
        raise KeyError(f"no report setting {config_id}")
    r = row[0]
    return ReportConfig(app_id=r.app_id, window_start=r.window_start,
                        window_end=r.window_end, bid=r.bid, cashout_rate=r.cashout_rate)


def sql_network_report(spark: SparkSession, folder: str) -> DataFrame:
    """The network report as SQL text with setting 1 bound as parameters."""
    cfg = stored_config(spark, folder, 1)
    return sql_reports.network_report(spark, catalog.installs_raw(spark, folder),
                                      catalog.revenue_raw(spark, folder), cfg)


# -- delivered lines -------------------------------------------------------------

def late_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered lines per days between delivery and event day, per source."""
    installs = delivery.lateness(catalog.install_files(spark, folder), "installs",
                                 "install_event_date")
    revenue = delivery.lateness(catalog.revenue_files(spark, folder), "revenue", "event_date")
    return installs.unionByName(revenue)


def redelivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Keys delivered on more than one line and whether the copies agree."""
    installs = delivery.redeliveries(catalog.install_files(spark, folder), "installs",
                                     "user_install_id", INSTALL_CSV_COLUMNS)
    revenue = delivery.redeliveries(catalog.revenue_files(spark, folder), "revenue", "id",
                                    REVENUE_CSV_COLUMNS)
    return installs.unionByName(revenue)


def late_revenue_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """What each April day's revenue will come to once late files are in, as
    estimated at the month's end, beside what it did come to."""
    typed = parse_lines(catalog.revenue_files(spark, folder), REVENUE_LAYOUT)
    return late_revenue.late_revenue_estimate(typed, DEFAULT_CONFIG.window_start,
                                              DEFAULT_CONFIG.window_end)


def normalize_event_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Typed event day and time of every delivered revenue line."""
    return delivery.normalize_dates(catalog.revenue_files(spark, folder), "event_date",
                                    "event_timestamp", "event_day", "event_ts")


# -- stored tables ---------------------------------------------------------------

def build_analysis_base(spark: SparkSession, folder: str) -> DataFrame:
    """Store the tables ``clean_installs``, ``clean_revenue`` and
    ``analysis_base`` anew, log their row counts and return the base."""
    installs, revenue = _clean(spark, folder)
    clean_installs, _ = storage.publish(installs, "clean_installs")
    clean_revenue, _ = storage.publish(revenue, "clean_revenue")
    base, _ = storage.publish(model.analysis_base(clean_installs, clean_revenue, DEFAULT_CONFIG),
                              "analysis_base")
    return base


def partitioned_clean_installs(spark: SparkSession, folder: str) -> DataFrame:
    """Store clean installs by install day as ``installs_by_day``, in place of
    earlier ones, then read April back by its partitions alone."""
    path = fresh_folder(spark, "installs-by-day")
    installs = dedupe_installs(spark, folder)
    storage.store_by_day(installs, path, "install_event_date")
    storage.show_as(spark, "installs_by_day", f"parquet.`{path}`")
    return storage.read_days(spark, path, "install_event_date", installs.schema,
                             DEFAULT_CONFIG.window_start, DEFAULT_CONFIG.window_end)


ROWS_PER_BUCKET = 5_000_000


def join_key_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Store both raw tables for joins on the install id, as
    ``revenue_by_install`` and ``installs_by_install`` in place of earlier ones,
    in as many buckets as the revenue rows need; return the stored revenue."""
    revenue = catalog.revenue_raw(spark, folder)
    buckets = 8 + revenue.count() // ROWS_PER_BUCKET
    stored, _ = storage.publish_join_layout(
        revenue, catalog.installs_raw(spark, folder), "user_install_id",
        ("revenue_by_install", "installs_by_install"), buckets)
    return stored.select(*revenue.columns)


def dashboard_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Export the analysis base as CSV with a header; return it read back."""
    path = fresh_folder(spark, "dashboard")
    storage.export_csv(base_for(spark, folder), path)
    return csv.read_csv_text(spark, path, empty_as_null=False)


# -- per-day upserts -------------------------------------------------------------

def install_upsert_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge delivered install lines into clean installs one delivery day at
    a time; return the maintained table, shown as ``merged_installs``."""
    table = fresh_folder(spark, "installs-merged")
    incremental.upsert_by_day(catalog.install_files(spark, folder), INSTALL_LAYOUT,
                              table, incremental.merge_installs, f"{table}-by-day")
    return storage.publish(incremental.read_installs(spark, table), "merged_installs")[0]


def revenue_upsert_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge delivered revenue lines into clean revenue one delivery day at
    a time; return the maintained table, shown as ``merged_revenue``."""
    table = fresh_folder(spark, "revenue-merged")
    incremental.upsert_by_day(catalog.revenue_files(spark, folder), REVENUE_LAYOUT,
                              table, incremental.merge_revenue, f"{table}-by-day")
    return storage.publish(incremental.read_revenue(spark, table), "merged_revenue")[0]


def incremental_analysis_base(spark: SparkSession, folder: str) -> DataFrame:
    """The April base, kept current from what each delivery day changes."""
    root = fresh_folder(spark, "incremental")
    base_upkeep.take_in(spark, catalog.install_files(spark, folder),
                        catalog.revenue_files(spark, folder), root, DEFAULT_CONFIG)
    return base_upkeep.read_base(spark, root, DEFAULT_CONFIG)


def report_settling_history(spark: SparkSession, folder: str) -> DataFrame:
    """The April headline as it stood after each delivery day, to see how late
    and repeated files move it and when it is final."""
    return base_upkeep.settling_report(catalog.install_files(spark, folder),
                                       catalog.revenue_files(spark, folder), DEFAULT_CONFIG)


# -- approximate, sampled and learned ------------------------------------------------

def approx_duplicate_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus revenue rows estimated with a distinct-count sketch."""
    return approx.approx_surplus_rows(catalog.revenue_raw(spark, folder), "id")


def approx_paying_installs_by_network(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct paying installs per network over all time."""
    installs, revenue = _clean(spark, folder)
    return approx.approx_paying_installs(installs, revenue)


def approx_revenue_quantiles_by_network(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate revenue percentiles per network in the April cohort."""
    return approx.revenue_quantiles(base_for(spark, folder))


def heavy_hitter_installs(spark: SparkSession, folder: str) -> DataFrame:
    """Install ids owning at least 1% of all revenue rows."""
    return approx.heavy_hitters(catalog.revenue_raw(spark, folder), 0.01)


def daily_payment_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Store small payment summaries per app, network and day as
    ``payment_days``, and answer the date ranges of all report settings from
    them."""
    stored, _ = storage.publish(payments.daily_payment_summaries(*_clean(spark, folder)), "payment_days")
    return payments.payments_in_ranges(stored, catalog.report_configs(spark, folder))


def sampled_headline_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """April headline revenue and profit estimated from a 20% install sample."""
    return approx.sampled_headline(base_for(spark, folder), DEFAULT_CONFIG)


def payer_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that an April install pays, learned on January to March."""
    from datetime import date
    installs, revenue = _clean(spark, folder)
    # Training and scored rows both need the clean events, so these are picked once.
    revenue, _ = storage.materialize(revenue.select("user_install_id", "money_value_usd", "event_date"),
                                     fresh_folder(spark, "clean-events"))
    training = learning.payer_training_rows(installs, revenue, DEFAULT_CONFIG.app_id,
                                            date(2024, 1, 1), date(2024, 3, 31))
    path = fresh_folder(spark, "payer-model")
    learning.fit_payer_model(training, path)
    return learning.score_payers(path, model.analysis_base(installs, revenue, DEFAULT_CONFIG))


def ltv_forecast_by_network(spark: SparkSession, folder: str) -> DataFrame:
    """90-day revenue per install of the June cohort per network, forecast
    from its first 7 days by a model learned on January to March installs."""
    from datetime import date
    installs, revenue = _clean(spark, folder)
    rows = learning.ltv_training_rows(installs, revenue, DEFAULT_CONFIG.app_id)
    return learning.forecast_ltv(rows, date(2024, 1, 1), date(2024, 3, 31),
                                 date(2024, 6, 1), date(2024, 6, 30))


def kmeans_network_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Networks clustered by ARPI, pay rate and install volume."""
    return learning.network_clusters(base_for(spark, folder), DEFAULT_CONFIG)
