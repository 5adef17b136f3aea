"""Cohort and calendar analyses beyond the single-window model.

Revenue is first summed per install and event day (``daily_install_revenue``).
That partial aggregate is what every analysis here joins to installs: a test
device with millions of events reaches the join as one row per day, so no
join key is hot and the shuffle carries pre-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType

from acqlens.config import BID_TYPE, RATE_TYPE, ReportConfig
from acqlens.functions import money as M
from acqlens.operators import economics, model

MAX_OFFSET = 90


def daily_install_revenue(clean_revenue: DataFrame) -> DataFrame:
    """Per (install id, event day): event rows, summed amount (NULL when all
    amounts are NULL) and whether any event had an amount above 0.  Events
    without an install id or a day are left out."""
    return (clean_revenue
            .where(F.col("user_install_id").isNotNull() & F.col("event_date").isNotNull())
            .groupBy("user_install_id", "event_date")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.sum("money_value_usd").alias("amount"),
                 F.bool_or(F.col("money_value_usd") > 0).alias("paid")))


def days_since_install(event_day, install_day):
    """Whole days from install to event; events before install count as 0."""
    return F.greatest(F.datediff(event_day, install_day), F.lit(0))


def monthly_app_economics(clean_installs: DataFrame, clean_revenue: DataFrame,
                          bid, rate) -> DataFrame:
    """Economics per app and install month, each month its own window: an
    install's revenue is what it earned within its install month."""
    cohort = (clean_installs
              .where(F.col("client").isNotNull() & F.col("install_event_date").isNotNull())
              .select("user_install_id", "client",
                      F.trunc("install_event_date", "month").alias("month")))
    daily = daily_install_revenue(clean_revenue)
    per_install = (daily.join(cohort.where(F.col("user_install_id").isNotNull())
                              .select("user_install_id", "month"), "user_install_id")
                   .where(F.trunc("event_date", "month") == F.col("month"))
                   .groupBy("user_install_id", "month")
                   .agg(F.sum("amount").alias("revenue")))
    base = (cohort.join(per_install, ["user_install_id", "month"], "left")
            .withColumn("revenue", F.coalesce(F.col("revenue"), F.lit(0))))
    per = economics.totals(base, ["client", "month"])
    n, g = F.col("_n"), F.col("_g")
    return per.select(
        "client", "month", n.cast(LongType()).alias("installs"),
        M.rounded(g, 2).alias("gross_revenue"),
        F.col("_p").cast(LongType()).alias("paying_users"),
        M.rounded(M.net_profit(g, n, bid, rate), 2).alias("net_profit"))


def cohort_revenue_curve(clean_installs: DataFrame, clean_revenue: DataFrame,
                         app_id: int, max_offset: int = MAX_OFFSET) -> DataFrame:
    """Cumulative revenue per install by days since install (0..max_offset,
    every offset present) per install-month cohort of ``app_id``."""
    cohort = (clean_installs
              .where((F.col("client") == F.lit(app_id)) &
                     F.col("user_install_id").isNotNull() &
                     F.col("install_event_date").isNotNull())
              .select("user_install_id", "install_event_date",
                      F.trunc("install_event_date", "month").alias("cohort_month")))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("installs"))
    offsets = (daily_install_revenue(clean_revenue)
               .join(cohort, "user_install_id")
               .withColumn("day_offset",
                           days_since_install(F.col("event_date"), F.col("install_event_date")))
               .where(F.col("day_offset") <= max_offset)
               .groupBy("cohort_month", "day_offset")
               .agg(F.sum("amount").alias("_day_revenue")))
    grid = sizes.select("cohort_month", "installs",
                        F.explode(F.sequence(F.lit(0), F.lit(max_offset))).alias("day_offset"))
    w = (Window.partitionBy("cohort_month").orderBy("day_offset")
         .rowsBetween(Window.unboundedPreceding, 0))
    curve = (grid.join(offsets, ["cohort_month", "day_offset"], "left")
             .withColumn("_cum", F.sum(F.coalesce(F.col("_day_revenue"), F.lit(0))).over(w)))
    return curve.select(
        "cohort_month", F.col("day_offset").cast(IntegerType()).alias("day_offset"),
        F.col("installs").cast(LongType()).alias("installs"),
        F.col("_cum").cast(M.REVENUE_OUT).alias("cum_revenue"),
        M.per_install(F.col("_cum"), F.col("installs"), 4).alias("cum_arpi"))


def _cohort_with_ids(clean_installs: DataFrame, cfg: ReportConfig) -> DataFrame:
    return model.install_cohort(clean_installs, cfg).where(
        F.col("user_install_id").isNotNull())


def network_payback_day(clean_installs: DataFrame, clean_revenue: DataFrame,
                        cfg: ReportConfig, max_offset: int = MAX_OFFSET) -> DataFrame:
    """First day since install on which a network's cohort revenue, after
    cashout, covers the bids: (1 - rate) * cum_revenue(d) >= bid * N."""
    cohort = _cohort_with_ids(clean_installs, cfg)
    sizes = cohort.groupBy("network_id").agg(F.count(F.lit(1)).alias("installs"))
    offsets = (daily_install_revenue(clean_revenue)
               .join(cohort.select("user_install_id", "network_id", "install_event_date"),
                     "user_install_id")
               .withColumn("day_offset",
                           days_since_install(F.col("event_date"), F.col("install_event_date")))
               .where(F.col("day_offset") <= max_offset)
               .groupBy("network_id", "day_offset")
               .agg(F.sum("amount").alias("_day_revenue")))
    grid = sizes.select("network_id", "installs",
                        F.explode(F.sequence(F.lit(0), F.lit(max_offset))).alias("day_offset"))
    w = (Window.partitionBy("network_id").orderBy("day_offset")
         .rowsBetween(Window.unboundedPreceding, 0))
    # NULL network ids must still meet their own day sums: join null-safe.
    curve = (grid.join(offsets, (grid.network_id.eqNullSafe(offsets.network_id)) &
                       (grid.day_offset == offsets.day_offset), "left")
             .select(grid.network_id, grid.installs, grid.day_offset, offsets._day_revenue)
             .withColumn("_cum", F.sum(F.coalesce(F.col("_day_revenue"), F.lit(0))).over(w)))
    covered = M.net_after_cashout(F.col("_cum"), cfg.rate_col()) >= \
        M.acquisition_cost(F.col("installs"), cfg.bid_col())
    return curve.groupBy("network_id").agg(
        F.first("installs").cast(LongType()).alias("installs"),
        F.max(F.when(F.col("day_offset") == max_offset, F.col("_cum")))
        .cast(M.REVENUE_OUT).alias("revenue_90"),
        F.min(F.when(covered, F.col("day_offset"))).cast(IntegerType()).alias("payback_day"))


def window_revenue_leakage(clean_installs: DataFrame, clean_revenue: DataFrame,
                           cfg: ReportConfig) -> DataFrame:
    """Per network, the cohort's revenue dated before, inside and after the
    window: what a windowed model leaves out."""
    cohort = _cohort_with_ids(clean_installs, cfg).select("user_install_id", "network_id")
    sizes = cohort.groupBy("network_id").agg(F.count(F.lit(1)).alias("installs"))
    day = F.col("event_date")
    sums = (daily_install_revenue(clean_revenue).join(cohort, "user_install_id")
            .groupBy("network_id").agg(
                F.sum(F.when(day < cfg.start_col(), F.col("amount"))).alias("before_window"),
                F.sum(F.when((day >= cfg.start_col()) & (day <= cfg.end_col()), F.col("amount")))
                .alias("in_window"),
                F.sum(F.when(day > cfg.end_col(), F.col("amount"))).alias("after_window")))
    joined = sizes.join(sums, sizes.network_id.eqNullSafe(sums.network_id), "left")
    zero = F.lit(0).cast(M.REVENUE_OUT)
    return joined.select(
        sizes.network_id, F.col("installs").cast(LongType()).alias("installs"),
        *[F.coalesce(sums[c].cast(M.REVENUE_OUT), zero).alias(c)
          for c in ["before_window", "in_window", "after_window"]])


def revenue_by_event_day(clean_installs: DataFrame, clean_revenue: DataFrame) -> DataFrame:
    """Revenue per app and calendar event day, as booked.  Events of unknown
    installs drop out; payers are installs with a positive event that day."""
    installs = clean_installs.where(F.col("user_install_id").isNotNull()) \
        .select("user_install_id", "client")
    daily = daily_install_revenue(clean_revenue).join(installs, "user_install_id")
    return daily.groupBy("client", "event_date").agg(
        F.sum("events").cast(LongType()).alias("events"),
        F.sum("amount").cast(M.REVENUE_OUT).alias("revenue"),
        F.count_if(F.col("paid")).cast(LongType()).alias("payers"))


def top_revenue_installs(clean_installs: DataFrame, clean_revenue: DataFrame,
                         k: int = 20) -> DataFrame:
    """The ``k`` clean installs with the most lifetime revenue, ties by id.
    Spark plans the ordered limit as a per-partition top-k and a merge."""
    per_install = (clean_revenue.where(F.col("user_install_id").isNotNull())
                   .groupBy("user_install_id")
                   .agg(F.count(F.lit(1)).alias("events"),
                        F.sum("money_value_usd").alias("revenue"))
                   .where(F.col("revenue").isNotNull()))
    installs = clean_installs.where(F.col("user_install_id").isNotNull()) \
        .select("user_install_id", "client")
    top = (per_install.join(installs, "user_install_id")
           .orderBy(F.col("revenue").desc(), F.col("user_install_id").asc())
           .limit(k))
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("revenue").desc(), F.col("user_install_id").asc())))
    return ranked.select(F.col("rank").cast(IntegerType()).alias("rank"), "user_install_id",
                         "client", F.col("events").cast(LongType()).alias("events"),
                         F.col("revenue").cast(M.REVENUE_OUT).alias("revenue"))


def first_payment_latency(clean_installs: DataFrame, clean_revenue: DataFrame,
                          cfg: ReportConfig) -> DataFrame:
    """Per network, how many cohort installs first paid on each day since
    install, with the running count and running share of the network's
    installs (percent, 1 place).

    A payment is an event with an amount above 0, on any day; one before the
    install counts as day 0.  Only days on which some install first paid
    appear.  Revenue is reduced per (install, day) before the join, then to
    one first-paid day per install, so a hot install is one row."""
    cohort = model.install_cohort(clean_installs, cfg)
    sizes = cohort.groupBy("network_id").agg(F.count(F.lit(1)).alias("installs"))
    first_paid = (daily_install_revenue(clean_revenue).where(F.col("paid"))
                  .groupBy("user_install_id").agg(F.min("event_date").alias("_first")))
    latency = (cohort.where(F.col("user_install_id").isNotNull())
               .select("user_install_id", "network_id", "install_event_date")
               .join(first_paid, "user_install_id")
               .withColumn("day_offset",
                           days_since_install(F.col("_first"), F.col("install_event_date")))
               .groupBy("network_id", "day_offset").agg(F.count(F.lit(1)).alias("payers")))
    w = (Window.partitionBy("network_id").orderBy("day_offset")
         .rowsBetween(Window.unboundedPreceding, 0))
    joined = latency.join(sizes, latency.network_id.eqNullSafe(sizes.network_id))
    running = joined.select(latency.network_id, "day_offset", "payers", "installs") \
        .withColumn("_cum", F.sum("payers").over(w))
    return running.select(
        "network_id",
        F.col("day_offset").cast(IntegerType()).alias("days_to_first_payment"),
        F.col("payers").cast(LongType()).alias("payers"),
        F.col("_cum").cast(LongType()).alias("cumulative_payers"),
        F.col("installs").cast(LongType()).alias("installs"),
        M.percent(F.col("_cum"), F.col("installs"), 1).alias("cumulative_pay_rate"))


RETENTION_DAYS = (1, 7, 30)


def weekly_activity_retention(clean_installs: DataFrame, clean_revenue: DataFrame,
                              cfg: ReportConfig, days=RETENTION_DAYS) -> DataFrame:
    """Per install week (Monday on or before the install day) and network:
    installs, and how many of them had any revenue event (whatever its
    amount) exactly ``k`` days after install, count and percent, for each
    ``k`` in ``days``.

    Events are first reduced to distinct (install, day) pairs and then to one
    row of flags per install, so the join back to the cohort is one-to-one."""
    cohort = model.install_cohort(clean_installs, cfg).select(
        "user_install_id", "network_id", "install_event_date",
        F.date_trunc("week", F.col("install_event_date")).cast("date").alias("week"))
    offset = F.datediff(F.col("event_date"), F.col("install_event_date"))
    flags = (daily_install_revenue(clean_revenue).select("user_install_id", "event_date")
             .join(cohort.where(F.col("user_install_id").isNotNull())
                   .select("user_install_id", "install_event_date"), "user_install_id")
             .where(offset.isin(*days))
             .groupBy("user_install_id")
             .agg(*[F.bool_or(offset == k).alias(f"_d{k}") for k in days]))
    per = (cohort.join(flags, "user_install_id", "left")
           .groupBy("week", "network_id")
           .agg(F.count(F.lit(1)).alias("_n"),
                *[F.count_if(F.col(f"_d{k}")).alias(f"_a{k}") for k in days]))
    n = F.col("_n")
    return per.select(
        "week", "network_id", n.cast(LongType()).alias("installs"),
        *[F.col(f"_a{k}").cast(LongType()).alias(f"active_d{k}") for k in days],
        *[M.percent(F.col(f"_a{k}"), n, 1).alias(f"d{k}_rate") for k in days])


ROAS_DAYS = (0, 7, 30)


def network_roas_curve(clean_installs: DataFrame, clean_revenue: DataFrame,
                       cfg: ReportConfig, days=ROAS_DAYS) -> DataFrame:
    """Per network of the cohort: revenue earned within ``k`` days of install
    (events before the install count as day 0, any calendar day) and gross
    ROAS at day ``k`` against the cohort's acquisition cost, for each ``k``
    in ``days``.  Revenue reaches the join as one row per install and day."""
    cohort = model.install_cohort(clean_installs, cfg)
    sizes = cohort.groupBy("network_id").agg(F.count(F.lit(1)).alias("installs"))
    offset = days_since_install(F.col("event_date"), F.col("install_event_date"))
    sums = (daily_install_revenue(clean_revenue)
            .join(cohort.where(F.col("user_install_id").isNotNull())
                  .select("user_install_id", "network_id", "install_event_date"),
                  "user_install_id")
            .groupBy("network_id")
            .agg(*[F.sum(F.when(offset <= k, F.col("amount"))).alias(f"_r{k}") for k in days]))
    joined = sizes.join(sums, sizes.network_id.eqNullSafe(sums.network_id), "left")
    zero = F.lit(0).cast(M.REVENUE_OUT)
    revenue = {k: F.coalesce(sums[f"_r{k}"], zero) for k in days}
    cost = M.acquisition_cost(F.col("installs"), cfg.bid_col())
    return joined.select(
        sizes.network_id, F.col("installs").cast(LongType()).alias("installs"),
        *[revenue[k].cast(M.REVENUE_OUT).alias(f"revenue_d{k}") for k in days],
        *[M.rounded(F.try_divide(M.as_gross(revenue[k]), cost), 4).alias(f"roas_d{k}")
          for k in days])
