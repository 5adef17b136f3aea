"""Install economics over the analysis base.

Every report starts from three totals per group: installs N, summed revenue
G (exact decimal) and payers P (installs whose summed revenue is above 0).
Money stays exact until the output is rounded half away from zero; the
per-install ratios of the headline are doubles.

Three tests of "profitable" coexist on purpose: ``status`` compares unrounded
revenue per install with break-even, the ARPI chart compares the rounded
ARPI, and the rankings and the profit split test the rounded net profit.
"""

from __future__ import annotations

from decimal import Decimal
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from acqlens.config import ReportConfig
from acqlens.functions import money as M

TOTALS = ["_n", "_g", "_p"]


def totals(base: DataFrame, keys: Sequence = ()) -> DataFrame:
    """N, G and P per group of ``keys`` (one global row when empty)."""
    aggs = [F.count(F.lit(1)).alias("_n"),
            F.sum("revenue").alias("_g"),
            F.count_if(F.col("revenue") > 0).cast(LongType()).alias("_p")]
    if keys:
        return base.groupBy(*keys).agg(*aggs)
    return base.agg(*aggs)


def segment_metrics(bid: Column, rate: Column) -> list[Column]:
    """Report columns computed from the ``_n``, ``_g``, ``_p`` totals."""
    n, g, p = F.col("_n"), F.col("_g"), F.col("_p")
    return [
        n.cast(LongType()).alias("installs"),
        M.rounded(g, 2).alias("gross_revenue"),
        M.per_install(g, n, 4).alias("arpi"),
        M.percent(p, n, 1).alias("pay_rate"),
        M.rounded(M.net_profit(g, n, bid, rate), 2).alias("net_profit"),
        M.status(g, n, bid, rate).alias("status"),
    ]


SEGMENT_COLUMNS = ["installs", "gross_revenue", "arpi", "pay_rate", "net_profit", "status"]


def with_position(df: DataFrame, order: Sequence[Column], partition: Sequence = (),
                  name: str = "position") -> DataFrame:
    """1-based rank in ``order``.  Used on small aggregated reports, whose
    rows are bounded by the number of segments, not by the data."""
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def segment_report(base: DataFrame, dims: Sequence[str], cfg: ReportConfig,
                   segment_name: str | None = "segment") -> DataFrame:
    """Economics per value of ``dims`` (NULL is its own segment), best
    profit first: position by net profit descending, ties by the dimension
    values ascending with NULLs last."""
    report = totals(base, dims).select(
        *dims, *segment_metrics(cfg.bid_col(), cfg.rate_col()))
    if segment_name and len(dims) == 1:
        report = report.withColumnRenamed(dims[0], segment_name)
        keys = [segment_name]
    else:
        keys = list(dims)
    order = [F.col("net_profit").desc()] + [F.col(k).asc_nulls_last() for k in keys]
    return with_position(report, order)


def min_volume(report: DataFrame, min_installs: int = 0) -> DataFrame:
    """Segments with at least ``min_installs`` installs, as SQL's HAVING."""
    return report.where(F.col("installs") >= F.lit(min_installs))


def _rate_scale(rate: Decimal) -> int:
    exponent = rate.normalize().as_tuple().exponent
    return max(0, -int(exponent))


def headline_columns(bid: Column, rate: Column, cashout_scale: int) -> list[Column]:
    n, g, p = F.col("_n"), F.col("_g"), F.col("_p")
    acq = M.acquisition_cost(n, bid)
    cash = M.cashout(g, rate)
    kept = M.net_after_cashout(g, rate)
    net = kept - acq
    out = DecimalType(38, cashout_scale)
    return [
        n.cast(LongType()).alias("installs"),
        g.cast(M.REVENUE_OUT).alias("gross_revenue"),
        acq.cast(DecimalType(38, 6)).alias("acq_cost"),
        cash.cast(out).alias("cashout"),
        net.cast(out).alias("net_profit"),
        M.ratio(g, acq).alias("gross_roas"),
        M.ratio(kept, acq).alias("net_roas"),
        M.ratio(net, acq).alias("roi"),
        M.ratio(g, n).alias("arpi"),
        p.cast(LongType()).alias("paying_users"),
        M.ratio(p, n).alias("conversion"),
        M.ratio(g, p).alias("arppu"),
    ]


def headline(base: DataFrame, cfg: ReportConfig) -> DataFrame:
    """One unrounded row: installs, gross revenue, acquisition cost, cashout,
    net profit, gross and net ROAS, ROI, ARPI, payers, conversion and ARPPU.
    Ratios with a zero denominator are NULL; an empty cohort gives counts 0
    and NULL sums."""
    scale = 6 + _rate_scale(cfg.cashout_rate)
    return totals(base).select(*headline_columns(cfg.bid_col(), cfg.rate_col(), scale))


def daily_cohort_profit(base: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Installs and net profit per install day; revenue is credited to the
    day of install, whenever it was earned.  Days without installs have no
    row."""
    daily = totals(base, ["install_event_date"]).select(
        F.col("install_event_date").alias("day"),
        F.col("_n").cast(LongType()).alias("installs"),
        M.rounded(M.net_profit(F.col("_g"), F.col("_n"), cfg.bid_col(), cfg.rate_col()), 2)
        .alias("net_profit"))
    return with_position(daily, [F.col("day").asc()])


def cumulative_daily_profit(base: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Running installs and net profit by install day; the running sums are
    exact and only the output is rounded."""
    daily = totals(base, ["install_event_date"])
    w = Window.orderBy("install_event_date").rowsBetween(Window.unboundedPreceding, 0)
    running = daily.select(
        F.col("install_event_date").alias("day"),
        F.sum("_n").over(w).alias("_cn"),
        F.sum(F.coalesce(F.col("_g"), F.lit(0))).over(w).alias("_cg"))
    return running.select(
        "day", F.col("_cn").cast(LongType()).alias("cum_installs"),
        M.rounded(M.net_profit(F.col("_cg"), F.col("_cn"), cfg.bid_col(), cfg.rate_col()), 2)
        .alias("cum_net_profit"))


def profit_ranking(report: DataFrame, ascending: bool) -> DataFrame:
    """Segments ordered by rounded net profit (worst first when
    ``ascending``), ties by segment with NULLs last, flagged when profit is
    above 0."""
    order = [F.col("net_profit").asc() if ascending else F.col("net_profit").desc(),
             F.col("segment").asc_nulls_last()]
    ranked = with_position(report.select("segment", "net_profit"), order)
    return ranked.select("position", "segment", "net_profit",
                         (F.col("net_profit") > 0).alias("is_positive"))


def arpi_vs_breakeven(network_report: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Networks by descending rounded ARPI against break-even ARPI."""
    be = F.lit(cfg.breakeven_arpi).cast("double")
    ranked = with_position(network_report.select("segment", "arpi"),
                           [F.col("arpi").desc(), F.col("segment").asc_nulls_last()])
    return ranked.select("position", "segment", "arpi", be.alias("breakeven_arpi"),
                         (F.col("arpi").cast("double") >= be).alias("meets_breakeven"))


def profit_split(network_report: DataFrame) -> DataFrame:
    """Profitable (rounded net profit > 0) against loss-making networks.
    Both sides always have a row; an empty side holds zeros."""
    pos = F.col("net_profit") > 0
    agg = network_report.agg(
        F.count_if(pos).cast(LongType()).alias("pn"),
        F.coalesce(F.sum(F.when(pos, F.col("net_profit"))), F.lit(0)).alias("pp"),
        F.coalesce(F.sum(F.when(pos, F.col("installs"))), F.lit(0)).alias("pi"),
        F.count_if(~pos).cast(LongType()).alias("ln"),
        F.coalesce(F.sum(F.when(~pos, F.col("net_profit"))), F.lit(0)).alias("lp"),
        F.coalesce(F.sum(F.when(~pos, F.col("installs"))), F.lit(0)).alias("li"))
    sides = F.array(
        F.struct(F.lit("profitable").alias("side"), F.col("pn").alias("networks"),
                 F.col("pp").cast(DecimalType(38, 2)).alias("net_profit"),
                 F.col("pi").cast(LongType()).alias("installs")),
        F.struct(F.lit("loss_making").alias("side"), F.col("ln").alias("networks"),
                 F.col("lp").cast(DecimalType(38, 2)).alias("net_profit"),
                 F.col("li").cast(LongType()).alias("installs")))
    return agg.select(F.inline(sides))


def profit_opportunity(base: DataFrame, cfg: ReportConfig,
                       dim: str = "network_id") -> DataFrame:
    """Net profit today (unrounded headline) against the sum of the rounded
    profits of the segments that make money.  One pass over the per-network
    totals: the headline is the sum of the unrounded segment profits."""
    scale = 6 + _rate_scale(cfg.cashout_rate)
    per = totals(base, [dim]).select(
        M.net_profit(F.col("_g"), F.col("_n"), cfg.bid_col(), cfg.rate_col()).alias("_net"))
    per = per.withColumn("_rounded", M.rounded(F.col("_net"), 2))
    return per.agg(
        F.sum("_net").cast(DecimalType(38, scale)).alias("current_net"),
        F.coalesce(F.sum(F.when(F.col("_rounded") > 0, F.col("_rounded"))), F.lit(0))
        .cast(DecimalType(38, 2)).alias("profitable_only_net"))


def breakeven_bid(base: DataFrame, cfg: ReportConfig, dim: str = "network_id") -> DataFrame:
    """Highest flat bid per segment that still breaks even after cashout,
    G * (1 - rate) / N, and its margin against today's bid."""
    per = totals(base, [dim])
    max_bid = M.rounded(F.try_divide(M.net_after_cashout(F.col("_g"), cfg.rate_col()),
                                     F.col("_n").cast(M.COUNT_TYPE)), 4)
    return per.select(dim, F.col("_n").cast(LongType()).alias("installs"),
                      max_bid.alias("max_bid")) \
        .withColumn("headroom", M.rounded(F.col("max_bid") - cfg.bid_col(), 4))


def weekly_segment_profit(base: DataFrame, cfg: ReportConfig,
                          dim: str = "network_id") -> DataFrame:
    """Net profit per install week (the Monday on or before the install day)
    and segment; revenue is credited to the install week."""
    weekly = base.withColumn("week", F.date_trunc("week", F.col("install_event_date")).cast("date"))
    per = totals(weekly, ["week", dim])
    n, g = F.col("_n"), F.col("_g")
    return per.select(
        "week", dim, n.cast(LongType()).alias("installs"),
        M.rounded(g, 2).alias("gross_revenue"),
        M.rounded(M.net_profit(g, n, cfg.bid_col(), cfg.rate_col()), 2).alias("net_profit"),
        M.status(g, n, cfg.bid_col(), cfg.rate_col()).alias("status"))
