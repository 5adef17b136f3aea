"""Why a network or version does well or badly: chance, mix, hidden segments,
odd hours and installs that several networks claim.

All reports start from the analysis base; money stays exact until a ratio.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from acqlens.config import ReportConfig
from acqlens.functions import money as M
from acqlens.operators import economics
from acqlens.operators.quality import install_first_seen

PROFIT = "decimal(38,7)"
NORMAL_95 = 1.96  # standard errors to each side that hold 95 of 100 cases


def network_profit_confidence(base: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Mean profit per install and network with its 95% range.

    ``verdict`` is profitable or loss only where the whole range is on one
    side of 0; a network with one install has no range and is unclear.  Counts,
    sums and squared deviations are merged from partial ones."""
    n, g = F.col("_n"), F.col("_g")
    per = base.groupBy("network_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("revenue").alias("_g"),
        F.stddev_samp(F.col("revenue").cast("double")).alias("_spread"))
    mean = M.net_profit(g, n, cfg.bid_col(), cfg.rate_col()).cast("double") / n
    error = F.when(n > 1, F.col("_spread") * M.keep_share(cfg.rate_col()).cast("double") / F.sqrt(n))
    ranged = per.select("network_id", n.cast(LongType()).alias("installs"),
                        mean.alias("mean_profit"), error.alias("std_error"))
    ranged = ranged.withColumn("low", F.col("mean_profit") - NORMAL_95 * F.col("std_error")) \
        .withColumn("high", F.col("mean_profit") + NORMAL_95 * F.col("std_error"))
    return ranged.withColumn("verdict", F.when(F.col("low") > 0, "profitable")
                             .when(F.col("high") < 0, "loss").otherwise("unclear"))


def version_mix_adjusted_revenue(base: DataFrame) -> DataFrame:
    """Revenue per app version against what its installs would earn at the
    mean of all installs of the same network and country.

    The base is first summed per version, network and country; means are then
    taken over those sums, so no install is joined to its mean."""
    cell = Window.partitionBy("network_id", "geo_country_code")
    sums = base.groupBy("client_version", "network_id", "geo_country_code").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("revenue").alias("_g"))
    mean = F.sum("_g").over(cell).cast("double") / F.sum("_n").over(cell)
    per = sums.withColumn("_expected", F.col("_n") * mean).groupBy("client_version").agg(
        F.sum("_n").cast(LongType()).alias("installs"),
        F.sum("_g").cast(M.REVENUE_OUT).alias("revenue"),
        F.sum("_expected").alias("expected_revenue"))
    return per.withColumn("performance", M.ratio(F.col("revenue"), F.col("expected_revenue")))


def install_hour_profile(base: DataFrame, installs: DataFrame) -> DataFrame:
    """Installs, pay rate and revenue per install by network and hour of the
    earliest time that any copy of the install carries."""
    seen = install_first_seen(installs).select(
        F.col("user_install_id").alias("_id"), F.hour("install_ts").alias("hour"))
    timed = base.join(seen, F.col("user_install_id").eqNullSafe(F.col("_id")), "left")
    n, g, p = F.col("_n"), F.col("_g"), F.col("_p")
    return economics.totals(timed, ["network_id", "hour"]).select(
        "network_id", "hour", n.cast(LongType()).alias("installs"),
        M.percent(p, n, 1).alias("pay_rate"), M.per_install(g, n, 4).alias("arpi"))


SEGMENT_DIMENSIONS = ["network_id", "geo_country_code", "client_version"]


def _total_of(mix) -> str:
    return "_".join(["_total", *mix])


def loss_making_segments(base: DataFrame, cfg: ReportConfig) -> DataFrame:
    """The broadest segments that lose money, over any mix of dimensions.

    A segment inside a broader loss-making one is left out, so each row is a
    place to stop buying that no other row already covers.  The base is summed
    once to its finest segments; windows over those give every broader sum."""
    cells = base.groupBy(*SEGMENT_DIMENSIONS).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("revenue").alias("_g"))
    mixes = [mix for size in (1, 2, 3) for mix in combinations(SEGMENT_DIMENSIONS, size)]
    for mix in mixes:
        whole = Window.partitionBy(*mix)
        cells = cells.withColumn(_total_of(mix), F.struct(
            F.sum("_n").over(whole).alias("installs"),
            F.sum("_g").over(whole).cast(M.REVENUE_OUT).alias("revenue")))

    def loses(mix) -> Column:
        total = F.col(_total_of(mix))
        return ~M.is_profitable(total["revenue"], total["installs"], cfg.bid_col(), cfg.rate_col())

    def segment(mix) -> Column:
        covered = [loses(m) for m in mixes if set(m) < set(mix)]
        new = reduce(lambda a, b: a & ~b, covered, loses(mix))
        fixed = [(F.col(d) if d in mix else F.lit(None)).cast(base.schema[d].dataType).alias(d)
                 for d in SEGMENT_DIMENSIONS]
        total = F.col(_total_of(mix))
        return F.when(new, F.struct(F.lit("+".join(mix)).alias("dimensions"), *fixed,
                                    total["installs"].cast(LongType()).alias("installs"),
                                    total["revenue"].alias("revenue")))

    found = F.filter(F.array(*map(segment, mixes)), lambda s: s.isNotNull())
    profit = M.net_profit(F.col("revenue"), F.col("installs"), cfg.bid_col(), cfg.rate_col())
    return (cells.select(F.inline(found)).distinct()
            .withColumn("net_profit", profit.cast(PROFIT)))


def contested_install_credit(base: DataFrame, installs: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Installs and profit per network of the base installs it claims, of those
    no other network claims, and of those credited to it.

    A network claims an install if any delivered copy names it.  Networks are
    gathered per install id before the join, so repeated copies cost nothing;
    the install without an id is claimed by the network of its base row."""
    claims = installs.where(F.col("user_install_id").isNotNull()).groupBy("user_install_id").agg(
        F.collect_set(F.struct("network_id")).alias("_claims"))
    own = F.array(F.struct("network_id"))
    claimed = base.join(claims, "user_install_id", "left").select(
        "revenue", F.col("network_id").alias("_credited"),
        F.coalesce("_claims", own).alias("_claims"))
    claimed = claimed.select("revenue", "_credited", F.size("_claims").alias("_rivals"),
                             F.inline("_claims"))
    sets = {"sole": F.col("_rivals") == 1,
            "credited": F.col("network_id").eqNullSafe(F.col("_credited")),
            "claimed": F.lit(True)}
    per = claimed.groupBy("network_id").agg(*[a for name, inside in sets.items() for a in (
        F.count_if(inside).alias(f"_{name}_n"),
        F.coalesce(F.sum(F.when(inside, F.col("revenue"))), F.lit(0)).alias(f"_{name}_g"))])
    return per.select(
        "network_id",
        *[F.col(f"_{name}_n").cast(LongType()).alias(f"{name}_installs") for name in sets],
        *[M.net_profit(F.col(f"_{name}_g"), F.col(f"_{name}_n"), cfg.bid_col(), cfg.rate_col())
          .cast(PROFIT).alias(f"{name}_profit") for name in sets])
