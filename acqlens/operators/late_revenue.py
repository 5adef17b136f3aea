"""What recent days' revenue will come to once late files are in.

Delivered amounts are summed to a small triangle of event days by age (days
from event to delivery).  From older days, which are complete up to some age,
it shows by how much revenue grows with each further day of age; recent days
are then grown by the steps they still have ahead.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acqlens.functions.money import REVENUE_OUT
from acqlens.operators.delivery import delivery_day

LAST_AGE = 30  # days after which a day counts as complete


def revenue_by_age(typed: DataFrame, known_until: date) -> DataFrame:
    """``event_date``, ``age``, ``known`` (delivered by ``known_until``) and
    ``final`` amounts; of repeated events, the copy delivered first counts."""
    day = delivery_day(F.col("source_file"))
    first = F.min(F.struct(day.alias("day"), "source_file", "line_no", "event_date",
                           "money_value_usd")).alias("e")
    events = typed.where(day.isNotNull()).groupBy("id").agg(first).select("e.*")
    amount = F.coalesce("money_value_usd", F.lit(0))
    return (events.where(F.col("event_date").isNotNull())
            .groupBy("event_date", F.greatest(F.datediff("day", "event_date"), F.lit(0)).alias("age"))
            .agg(F.sum(F.when(F.col("day") <= F.lit(known_until), amount)).alias("known"),
                 F.sum(amount).alias("final")))


def late_revenue_estimate(typed: DataFrame, start: date, end: date,
                          last_age: int = LAST_AGE) -> DataFrame:
    """Known, estimated and final revenue of each event day from ``start`` to
    ``end``, as of ``end``; days without revenue have zeros."""
    triangle = revenue_by_age(typed, end)
    steps = triangle.select("event_date", "age", "known",
                            F.explode(F.sequence(F.lit(1), F.lit(last_age))).alias("step"))
    complete = steps.where((F.datediff(F.lit(end), "event_date") >= F.col("step"))
                           & (F.col("age") <= F.col("step")))
    grown = complete.groupBy("step").agg(
        F.sum("known").cast("double").alias("after"),
        F.sum(F.when(F.col("age") < F.col("step"), F.col("known"))).cast("double").alias("before"))
    growth = grown.select("step", F.when(F.col("before") != 0, F.col("after") / F.col("before"))
                          .otherwise(1.0).alias("growth"))

    days = triangle.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("event_date"))
    ahead = (days.join(growth, F.col("step") > F.datediff(F.lit(end), "event_date"), "left")
             .groupBy("event_date").agg(F.coalesce(F.product("growth"), F.lit(1.0)).alias("growth")))
    sums = triangle.groupBy("event_date").agg(F.sum("known").alias("known"), F.sum("final").alias("final"))
    known = F.coalesce("known", F.lit(0)).cast(REVENUE_OUT)
    return ahead.join(sums, "event_date", "left").select(
        "event_date", known.alias("known_revenue"),
        (known.cast("double") * F.col("growth")).alias("estimated_revenue"),
        F.coalesce("final", F.lit(0)).cast(REVENUE_OUT).alias("final_revenue"))
