"""The end-to-end acquisition report.

Load the delivered CSV folders into typed tables, audit them, store the
clean tables and the analysis base once, and build every report from that
one stored base.  The summary puts the overall row and the country, network
and version breakdowns in one table; the three breakdowns share a single
scan and shuffle of the base through grouping sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acqlens.config import ReportConfig
from acqlens.operators import cleaning, economics, model, quality, storage
from acqlens.sources import ingest
from acqlens.sources.ingest import INSTALL_LAYOUT, REVENUE_LAYOUT

SUMMARY_COLUMNS = ["level", "segment", *economics.SEGMENT_COLUMNS]

# grouping_id() of each breakdown over (country, network, version)
_LEVELS = {3: ("country", "geo_country_code"), 5: ("network", "network_id"),
           6: ("version", "client_version")}


def summary(base: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Overall, country, network and version rows of segment economics.
    NULL countries, networks and versions are their own segments."""
    dims = ["geo_country_code", "network_id", "client_version"]
    per = base.groupingSets([[d] for d in dims], *dims).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("revenue").alias("_g"),
        F.count_if(F.col("revenue") > 0).alias("_p"), F.grouping_id().alias("_gid"))
    level = F.lit(None).cast("string")
    segment = F.lit(None).cast("string")
    for gid, (name, col) in _LEVELS.items():
        level = F.when(F.col("_gid") == gid, F.lit(name)).otherwise(level)
        segment = F.when(F.col("_gid") == gid, F.col(col).cast("string")).otherwise(segment)
    metrics = economics.segment_metrics(cfg.bid_col(), cfg.rate_col())
    breakdowns = per.select(level.alias("level"), segment.alias("segment"), *metrics)
    overall = economics.totals(base).select(
        F.lit("overall").alias("level"), F.lit(None).cast("string").alias("segment"), *metrics)
    return overall.unionByName(breakdowns)


def run(spark: SparkSession, install_folder: str, revenue_folder: str, out_root: str,
        cfg: ReportConfig) -> dict:
    """Load, check, clean, model and report.  Returns the stored tables and
    reports by name; ``summary`` is the one-table view of the printed
    summary."""
    installs, _ = storage.materialize(ingest.ingest(spark, install_folder, INSTALL_LAYOUT),
                                      f"{out_root}/installs_raw")
    revenue, _ = storage.materialize(ingest.ingest(spark, revenue_folder, REVENUE_LAYOUT),
                                     f"{out_root}/revenue_raw")
    audit, _ = storage.materialize(quality.quality_audit(installs, revenue, cfg),
                                   f"{out_root}/quality_audit")
    clean_installs, _ = storage.materialize(cleaning.dedupe_installs(installs),
                                            f"{out_root}/installs_clean")
    clean_revenue, _ = storage.materialize(cleaning.dedupe_revenue(revenue),
                                           f"{out_root}/revenue_clean")
    base, rows = storage.materialize(model.analysis_base(clean_installs, clean_revenue, cfg),
                                     f"{out_root}/analysis_base", "analysis_base")
    networks = economics.segment_report(base, ["network_id"], cfg)
    return {
        "quality_audit": audit,
        "analysis_base": base,
        "base_rows": rows,
        "headline": economics.headline(base, cfg),
        "network": networks,
        "country": economics.segment_report(base, ["geo_country_code"], cfg),
        "version": economics.segment_report(base, ["client_version"], cfg),
        "daily": economics.daily_cohort_profit(base, cfg),
        "profit_split": economics.profit_split(networks),
        "profit_opportunity": economics.profit_opportunity(base, cfg),
        "summary": summary(base, cfg),
    }
