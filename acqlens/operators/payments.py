"""Small summaries of payments per day that answer any range of days.

Each app, network and event day keeps a count, a sketch of the installs that
paid and a sketch of the amounts.  Sketches merge without loss of accuracy, so
a range of days is answered from its days' summaries, and no event is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from acqlens.catalog import MONEY
from acqlens.operators.skew import many_to_one_join

INSTALL_BITS = 14   # distinct installs within 1% in two of three cases
AMOUNT_SIZE = 2000  # ranks of amounts within a fifth of a percent
MICRO = 1_000_000   # amounts have six places and are kept as whole numbers


def daily_payment_summaries(clean_installs: DataFrame, clean_revenue: DataFrame) -> DataFrame:
    """One row per app, network and event day with payments: events above 0 of
    a known install.  An install with very many events is spread over tasks."""
    paid = clean_revenue.where((F.col("money_value_usd") > 0) & F.col("event_date").isNotNull()
                               & F.col("user_install_id").isNotNull())
    installs = clean_installs.where(F.col("user_install_id").isNotNull()) \
        .select("user_install_id", "client", "network_id")
    return (many_to_one_join(paid, installs, "user_install_id")
            .groupBy(F.col("client").alias("app_id"), "network_id", "event_date")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.hll_sketch_agg("user_install_id", INSTALL_BITS).alias("installs"),
                 F.kll_sketch_agg_bigint((F.col("money_value_usd") * MICRO).cast(LongType()),
                                         AMOUNT_SIZE).alias("amounts")))


def payments_in_ranges(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Payments, paying installs and amounts at the 50th, 90th and 99th percent
    per range (``config_id``, ``app_id``, ``window_start``, ``window_end``) and
    network, from stored summaries alone."""
    days = ranges.where("window_start <= window_end").select(
        "config_id", "app_id",
        F.explode(F.sequence("window_start", "window_end")).alias("event_date"))
    merged = summaries.join(days, ["app_id", "event_date"]).groupBy("config_id", "network_id").agg(
        F.sum("payments").alias("payments"), F.hll_union_agg("installs").alias("installs"),
        F.kll_merge_agg_bigint("amounts").alias("amounts"))

    def amount_at(rank):
        return (F.kll_sketch_get_quantile_bigint("amounts", F.lit(rank)) / F.lit(MICRO).cast("decimal(7,0)")) \
            .cast(MONEY)

    return merged.select("config_id", "network_id", "payments",
                         F.hll_sketch_estimate("installs").alias("paying_installs"),
                         amount_at(0.5).alias("p50"), amount_at(0.9).alias("p90"),
                         amount_at(0.99).alias("p99"))
