"""Approximate and sampled summaries for fast dashboards.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna sketch behind ``percentile_approx``: both are partial
aggregates, merged after the shuffle, so no group is ever collected whole.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from acqlens.config import ReportConfig
from acqlens.functions import money as M

# Relative standard deviation of the distinct-count sketches; about 1% keeps
# estimates within 2-5% with high probability.
DISTINCT_RSD = 0.005
# Rank accuracy of the quantile sketch: rank error at most 1/accuracy of N.
QUANTILE_ACCURACY = 10_000
# Ids that a summary of frequent items tells apart.
ITEMS_TRACKED = 10_000


def approx_surplus_rows(df: DataFrame, key: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Row count, estimated distinct non-NULL keys and the surplus."""
    return df.agg(F.count(F.lit(1)).cast(LongType()).alias("rows"),
                  F.approx_count_distinct(key, rsd).cast(LongType()).alias("distinct_ids")) \
        .withColumn("surplus_estimate", (F.col("rows") - F.col("distinct_ids")).cast(LongType()))


def approx_paying_installs(clean_installs: DataFrame, clean_revenue: DataFrame,
                           dim: str = "network_id", rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct installs with a paying event, per segment, over
    all time.  Events are reduced to one row per install before the join."""
    paying = (clean_revenue.where(F.col("user_install_id").isNotNull() &
                                  (F.col("money_value_usd") > 0))
              .groupBy("user_install_id").agg(F.count(F.lit(1)).alias("_events")))
    installs = clean_installs.where(F.col("user_install_id").isNotNull()) \
        .select("user_install_id", dim)
    joined = paying.join(installs, "user_install_id")
    return joined.groupBy(dim).agg(
        F.approx_count_distinct("user_install_id", rsd).cast(LongType()).alias("paying_installs"))


def revenue_quantiles(base: DataFrame, dim: str = "network_id",
                      accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-install revenue
    per segment; each value is a revenue of that segment."""
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    per = base.groupBy(dim).agg(F.count(F.lit(1)).cast(LongType()).alias("installs"),
                                q.alias("_q"))
    return per.select(dim, "installs",
                      *[F.col("_q")[i].cast(M.REVENUE_OUT).alias(name)
                        for i, name in enumerate(["p50", "p90", "p99"])])


def heavy_hitters(revenue: DataFrame, min_share: float = 0.01,
                  tracked: int = ITEMS_TRACKED) -> DataFrame:
    """Install ids owning about ``min_share`` of all revenue rows or more (test
    devices, whales), with their estimated share.

    One pass: each task keeps a summary of ``tracked`` ids, and only summaries
    are exchanged.  Counts are off by at most about 4 / ``tracked`` of all rows,
    so every id with the full share is returned and none with half of it."""
    most = math.ceil(2 / min_share)
    found = revenue.agg(
        F.expr(f"approx_top_k(user_install_id, {most}, {tracked})").alias("_top"),
        F.count(F.lit(1)).alias("_total")).select("_total", F.inline("_top"))
    share = (F.col("count") / F.col("_total")).cast(DoubleType())
    return (found.where(F.col("item").isNotNull())
            .select(F.col("item").alias("user_install_id"), share.alias("est_share"))
            .where(F.col("est_share") >= F.lit(0.75 * min_share)))


def sampled_headline(base: DataFrame, cfg: ReportConfig, fraction: float = 0.2,
                     seed: int = 7) -> DataFrame:
    """Estimate installs, gross revenue and net profit of the base from a
    Bernoulli sample of installs, with the standard error of the revenue
    estimate (a Horvitz-Thompson total)."""
    sample = base.sample(withReplacement=False, fraction=fraction, seed=seed)
    f = F.lit(fraction)
    agg = sample.agg(F.count(F.lit(1)).alias("n"),
                     F.sum(F.col("revenue").cast(DoubleType())).alias("g"),
                     F.sum(F.pow(F.col("revenue").cast(DoubleType()), 2)).alias("g2"))
    est_n = F.col("n") / f
    est_g = F.coalesce(F.col("g"), F.lit(0.0)) / f
    keep = float(1 - cfg.cashout_rate)
    bid = float(cfg.bid)
    se_g = F.sqrt(F.coalesce(F.col("g2"), F.lit(0.0)) * (F.lit(1.0) - f) / (f * f))
    return agg.select(
        F.lit(fraction).alias("sample_fraction"),
        F.col("n").cast(LongType()).alias("sampled_installs"),
        est_n.alias("est_installs"), est_g.alias("est_gross_revenue"),
        se_g.alias("gross_revenue_std_error"),
        (est_g * F.lit(keep) - est_n * F.lit(bid)).alias("est_net_profit"))
