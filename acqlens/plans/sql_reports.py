"""Reports written as Spark SQL text over named views, with the report
settings bound as named parameters rather than spliced into the text."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from acqlens.config import ReportConfig


def network_report_sql() -> str:
    return files("acqlens.plans").joinpath("sql/network_report.sql").read_text()


def network_report(spark: SparkSession, installs: DataFrame, revenue: DataFrame,
                   cfg: ReportConfig) -> DataFrame:
    """Register the raw tables as views and run the network report SQL."""
    installs.createOrReplaceTempView("installs_raw")
    revenue.createOrReplaceTempView("revenue_raw")
    params = {"app_id": cfg.app_id, "window_start": cfg.window_start,
              "window_end": cfg.window_end, "bid": cfg.bid,
              "cashout_rate": cfg.cashout_rate}
    return spark.sql(network_report_sql(), args=params)
