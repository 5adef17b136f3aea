"""What each delivery day changed in the clean tables and the analysis base.

A clean table keeps one copy per key, the smallest under a total order.  As
days pass, that copy can only be replaced by a better one, so a key's history
is the short list of days on which a better copy arrived.  Revenue follows: a
better copy of an event takes its old amount from the install it named and
gives the new one to the install it names now.

``install_changes`` puts both in one table, a row per install and day that
touched it.  The base after any day is the smallest copy and the sum of
amounts up to that day, so new days only add rows.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from acqlens.config import ReportConfig
from acqlens.functions import money as M
from acqlens.functions.money import REVENUE_OUT
from acqlens.operators.cleaning import INSTALL_TIE_BREAKERS, REVENUE_TIE_BREAKERS
from acqlens.operators.delivery import delivery_day
from acqlens.operators.model import BASE_COLUMNS, in_window


def ranked_copy(prefer_present: str, fields: Sequence[str]) -> Column:
    """The fields of a row as one value that is smallest for the copy to keep:
    copies with ``prefer_present`` first, then by field, NULLs last."""
    parts = [F.col(prefer_present).isNull().alias("lacks_preferred")]
    for name in fields:
        parts += [F.col(name).isNull().alias(f"no_{name}"), F.col(name)]
    return F.struct(*parts)


def best_copies(typed: DataFrame, key: str, prefer_present: str,
                fields: Sequence[str]) -> DataFrame:
    """The copy to keep per key and delivery day: ``key``, ``day``, ``copy``.

    Copies are combined map-side, and a key then has at most one row per day,
    so not even the group of NULL keys can fill a task."""
    return (typed.withColumn("day", delivery_day(F.col("source_file")))
            .where(F.col("day").isNotNull())
            .groupBy(key, "day").agg(F.min(ranked_copy(prefer_present, fields)).alias("copy")))


def better_copies(daily: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """Rows of ``daily`` that improve on every earlier day and on ``known``
    (``key``, ``copy``), with the copy they replace as ``before``."""
    earlier = known.groupBy(key).agg(F.min("copy").alias("copy"))
    rows = earlier.withColumn("day", F.lit(None).cast("date")).unionByName(daily)
    so_far = (Window.partitionBy(key).orderBy(F.col("day").asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("before", F.min("copy").over(so_far))
            .where(F.col("day").isNotNull()
                   & (F.col("before").isNull() | (F.col("copy") < F.col("before")))))


def best_installs(typed: DataFrame) -> DataFrame:
    return best_copies(typed, "user_install_id", "geo_country_code", INSTALL_TIE_BREAKERS)


def best_events(typed: DataFrame) -> DataFrame:
    return best_copies(typed, "id", "user_install_id", REVENUE_TIE_BREAKERS)


def revenue_changes(better_events: DataFrame, cfg: ReportConfig) -> DataFrame:
    """How much each install's windowed revenue rose or fell per day."""
    def moved(copy: str, sign: int) -> Column:
        counts = in_window(F.col(f"{copy}.event_date"), cfg.start_col(), cfg.end_col())
        amount = F.coalesce(F.col(f"{copy}.money_value_usd"), F.lit(0)) * F.lit(sign)
        return F.struct(F.col(f"{copy}.user_install_id").alias("user_install_id"),
                        F.when(counts, amount).cast(REVENUE_OUT).alias("amount"))

    moves = F.inline(F.array(moved("before", -1), moved("copy", 1)))
    return (better_events.select("day", moves)
            .where(F.col("user_install_id").isNotNull() & F.col("amount").isNotNull())
            .groupBy("user_install_id", "day").agg(F.sum("amount").cast(REVENUE_OUT).alias("amount")))


def install_changes(installs: DataFrame, better_events: DataFrame, cfg: ReportConfig) -> DataFrame:
    """``user_install_id``, ``day``, ``copy`` (of the install, if one came that
    day) and ``amount`` (by which its windowed revenue changed, if it did)."""
    return installs.select("user_install_id", "day", "copy").unionByName(
        revenue_changes(better_events, cfg), allowMissingColumns=True)


def _in_cohort(copy: str, cfg: ReportConfig) -> Column:
    return F.coalesce((F.col(f"{copy}.client") == F.lit(cfg.app_id))
                      & in_window(F.col(f"{copy}.install_event_date"), cfg.start_col(), cfg.end_col()),
                      F.lit(False))


def base_from_changes(changes: DataFrame, cfg: ReportConfig) -> DataFrame:
    """The analysis base after the last day in ``changes``."""
    now = changes.groupBy("user_install_id").agg(
        F.min("copy").alias("copy"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(REVENUE_OUT).alias("revenue"))
    return (now.where(_in_cohort("copy", cfg))
            .select("user_install_id", "copy.*", "revenue").select(*BASE_COLUMNS))


def network_changes(earlier: DataFrame, changes: DataFrame, cfg: ReportConfig) -> DataFrame:
    """What ``changes`` add to and take from each network's totals.

    ``earlier`` has all earlier changes of the same installs.  An install gives
    back what it counted for before and adds what it counts for now, which may
    be to another network or to none."""
    known = F.col("known")
    rows = earlier.withColumn("known", F.lit(True)).unionByName(changes.withColumn("known", F.lit(False)))
    state = rows.groupBy("user_install_id").agg(
        F.min(F.when(known, F.col("copy"))).alias("before"), F.min("copy").alias("now"),
        F.coalesce(F.sum(F.when(known, F.col("amount"))), F.lit(0)).cast(REVENUE_OUT).alias("before_revenue"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(REVENUE_OUT).alias("now_revenue"))

    def counted(state: str, sign: int) -> Column:
        revenue = F.col(f"{state}_revenue")
        return F.when(_in_cohort(state, cfg), F.struct(
            F.col(f"{state}.network_id").alias("network_id"), F.lit(sign).cast(LongType()).alias("installs"),
            F.when(revenue > 0, F.lit(sign)).otherwise(F.lit(0)).cast(LongType()).alias("paying_installs"),
            (revenue if sign > 0 else -revenue).alias("revenue")))

    moves = F.array_compact(F.array(counted("before", -1), counted("now", 1)))
    return state.select(F.inline(moves)).groupBy("network_id").agg(
        F.sum("installs").alias("installs"), F.sum("paying_installs").alias("paying_installs"),
        F.sum("revenue").cast(REVENUE_OUT).alias("revenue"))


def settling_history(changes: DataFrame, days: DataFrame, cfg: ReportConfig) -> DataFrame:
    """The headline after each of ``days`` (``delivery_day``), from one pass.

    Each change of an install says what it adds to the day's totals: what the
    install counts for after the change less what it did before.  The totals of
    a day are then a running sum over days."""
    daily = changes.groupBy("user_install_id", "day").agg(
        F.min("copy").alias("copy"), F.sum("amount").alias("amount"))
    until = Window.partitionBy("user_install_id").orderBy("day")
    running = until.rowsBetween(Window.unboundedPreceding, 0)
    state = daily.select(
        "user_install_id", "day", F.min("copy").over(running).alias("copy"),
        F.coalesce(F.sum("amount").over(running), F.lit(0)).cast(REVENUE_OUT).alias("revenue"))
    inside = _in_cohort("copy", cfg)
    counted = {"installs": F.when(inside, F.lit(1)),
               "gross_revenue": F.when(inside, F.col("revenue")),
               "paying_users": F.when(inside & (F.col("revenue") > 0), F.lit(1))}
    state = state.select("user_install_id", "day",
                         *[F.coalesce(c, F.lit(0)).alias(name) for name, c in counted.items()])
    per_day = state.select("day", *[
        (F.col(name) - F.lag(name, 1, 0).over(until)).alias(name) for name in counted
    ]).groupBy("day").agg(*[F.sum(name).alias(name) for name in counted])

    # From here on there is one row per delivery day.
    by_day = Window.orderBy("delivery_day")
    through = by_day.rowsBetween(Window.unboundedPreceding, 0)
    totals = (days.join(per_day, days["delivery_day"] == per_day["day"], "left")
              .select("delivery_day", *[F.coalesce(F.sum(name).over(through), F.lit(0)).alias(name)
                                        for name in counted]))
    profit = M.net_profit(F.col("gross_revenue"), F.col("installs"), cfg.bid_col(), cfg.rate_col())
    # Two digits fewer than the result has leave room for an exact difference.
    profit = totals.withColumn("net_profit", profit.cast("decimal(36,7)"))
    return profit.select(
        "delivery_day", F.col("installs").cast(LongType()).alias("installs"),
        F.col("gross_revenue").cast(REVENUE_OUT).alias("gross_revenue"),
        F.col("paying_users").cast(LongType()).alias("paying_users"),
        F.col("net_profit").cast("decimal(38,7)").alias("net_profit"),
        (F.col("net_profit") - F.coalesce(F.lag("net_profit").over(by_day), F.lit(0)))
        .cast("decimal(38,7)").alias("change"))
