"""Running totals over units of any size, without a task that holds a whole unit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acqlens.operators.skew import many_to_one_join

ROWS_PER_RUN = 2_000


def shuffle_order(seed: int, *columns: Column) -> Column:
    """A repeatable pseudo-random order of rows: a hash from 0 to 2^63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 1)


def add_running_total(
    rows: DataFrame,
    units: DataFrame,
    amount: str,
    ties: list[str],
    rows_per_run: int = ROWS_PER_RUN,
) -> DataFrame:
    """Add `before`: the sum of `amount` over earlier rows of the same unit.

    `rows` has `unit` (never NULL), `spot` (from `shuffle_order`) and the
    columns of `ties`, which settle equal spots.  `units` has one row per unit
    with `unit_rows`, its row count; its other columns are added to each row.

    A unit is cut into runs of about `rows_per_run` neighbouring spots.  Only
    the runs' sums are totalled in order; rows are then totalled inside their
    run, so a unit that holds a third of the table is still spread evenly.
    Rows of such a unit also meet its other columns in several tasks.
    """
    pieces = F.ceil(F.col("unit_rows") / F.lit(rows_per_run))
    placed = many_to_one_join(rows, units, "unit", salt_columns=["spot"]).withColumn(
        "run", F.floor(F.col("spot") / F.lit(float(2**63)) * pieces)
    )
    earlier = Window.partitionBy("unit").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = (
        placed.groupBy("unit", "run")
        .agg(F.sum(amount).alias("run_amount"))
        .select("unit", "run", F.coalesce(F.sum("run_amount").over(earlier), F.lit(0)).alias("run_before"))
    )
    within = (
        Window.partitionBy("unit", "run")
        .orderBy("spot", *ties)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        placed.join(runs, ["unit", "run"])
        .withColumn("before", F.col("run_before") + F.coalesce(F.sum(amount).over(within), F.lit(0)))
        .drop("run", "run_before")
    )
