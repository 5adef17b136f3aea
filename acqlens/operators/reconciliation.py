"""Where delivered revenue goes on its way into the reported gross revenue.

Every raw row falls into the first reason that fits, so counts and dollars add
up to the raw table's.  Rows are never marked one by one: repeats are what
deduplication takes away, and the other reasons follow from the install, so
clean revenue is summed per install first and the busiest install is one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from acqlens.config import ReportConfig
from acqlens.functions.money import REVENUE_OUT
from acqlens.operators.cleaning import dedupe_installs, dedupe_revenue
from acqlens.operators.model import in_window

REASONS = ["repeat", "no_install_id", "unknown_install", "other_app", "install_outside_window",
           "event_outside_window", "reported"]


def _rows_and_usd(prefix: str = "", when=None) -> list:
    """Row count and exact sum of amounts, of all rows or of those in ``when``."""
    one, usd = F.lit(1), F.col("money_value_usd")
    if when is not None:
        one, usd = F.when(when, one), F.when(when, usd)
    return [F.count(one).alias(f"{prefix}events"),
            F.coalesce(F.sum(usd), F.lit(0)).cast(REVENUE_OUT).alias(f"{prefix}usd")]


def revenue_reconciliation(installs: DataFrame, revenue: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Raw revenue rows and dollars by the reason they are not reported, and
    what is; all reasons have a row, in the order in which they apply."""
    inside = in_window(F.col("event_date"), cfg.start_col(), cfg.end_col())
    per_install = dedupe_revenue(revenue).groupBy("user_install_id").agg(
        *_rows_and_usd(), *_rows_and_usd("inside_", inside))
    known = dedupe_installs(installs).where(F.col("user_install_id").isNotNull()).select(
        "user_install_id", F.lit(True).alias("known"),
        F.coalesce(F.col("client") == F.lit(cfg.app_id), F.lit(False)).alias("of_app"),
        in_window(F.col("install_event_date"), cfg.start_col(), cfg.end_col()).alias("in_cohort"))
    reason = (F.when(F.col("user_install_id").isNull(), "no_install_id")
              .when(F.col("known").isNull(), "unknown_install")
              .when(~F.col("of_app"), "other_app")
              .when(~F.col("in_cohort"), "install_outside_window")
              .otherwise("event_outside_window"))
    credited = reason == "event_outside_window"

    def part(bucket, events, usd):
        return F.struct(bucket.alias("bucket"), events.alias("events"), usd.cast(REVENUE_OUT).alias("usd"))

    def less_inside(name):
        return F.col(name) - F.when(credited, F.col(f"inside_{name}")).otherwise(F.lit(0))

    clean = per_install.join(known, "user_install_id", "left").select(F.inline(F.array(
        part(reason, less_inside("events"), less_inside("usd")),
        part(F.when(credited, F.lit("reported")), F.col("inside_events"), F.col("inside_usd")))))

    # What the raw table has beyond the clean rows is repeats: raw rows are
    # added to that reason, and all clean rows taken off it again.
    raw = revenue.agg(*_rows_and_usd()).select(F.lit("repeat").alias("bucket"), "events", "usd")
    taken = clean.where(F.col("bucket").isNotNull()).groupBy("bucket").agg(
        F.sum("events").alias("events"), F.sum("usd").alias("usd"))
    off = taken.select(F.inline(F.array(
        part(F.col("bucket"), F.col("events"), F.col("usd")),
        part(F.lit("repeat"), -F.col("events"), -F.col("usd")))))
    reasons = revenue.sparkSession.createDataFrame(
        list(enumerate(REASONS, 1)), "position int, bucket string")
    return (reasons.join(raw.unionByName(off), "bucket", "left")
            .groupBy("position", "bucket")
            .agg(F.coalesce(F.sum("events"), F.lit(0)).cast(LongType()).alias("events"),
                 F.coalesce(F.sum("usd"), F.lit(0)).cast(REVENUE_OUT).alias("usd")))
