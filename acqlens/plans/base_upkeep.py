"""The analysis base as delivery days arrive, and how its headline settles.

The upkeep folder holds three tables, to which each run adds a part:

* ``events``: per event and day, a copy better than all earlier ones;
* ``installs``: per install and day, its best copy and its change in revenue;
* ``files``: the delivered files that are in.

``files`` is written last, and readers only look at parts named there.  So a
run that fails leaves nothing behind that counts, and its files are taken up
by the next one.  A run writes and exchanges rows of new files and of events
that come again; what is stored is never rebuilt.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acqlens.config import ReportConfig
from acqlens.operators import history
from acqlens.operators.delivery import delivery_day
from acqlens.operators.storage import table_exists
from acqlens.sources.ingest import INSTALL_LAYOUT, REVENUE_LAYOUT, parse_lines

FILES = "source_file string, run string"


def _files(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/files"
    return (spark.read.schema(FILES).parquet(path) if table_exists(spark, path)
            else spark.createDataFrame([], FILES))


def _stored(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """All finished parts of a table; None before the first run."""
    runs = [row.run for row in _files(spark, root).select("run").distinct().collect()]
    if not runs:
        return None
    parts = [spark.read.parquet(f"{root}/{table}/{run}") for run in sorted(runs)]
    return reduce(DataFrame.unionByName, parts)


def _known_copies(events: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Stored copies of the events that come again."""
    if stored is None:
        return events.select("id", "copy").where(F.lit(False))
    again = events.select(F.col("id").alias("again")).distinct()
    return stored.select("id", "copy").join(again, F.col("id").eqNullSafe(F.col("again")), "left_semi")


def take_in(spark: SparkSession, install_lines: DataFrame, revenue_lines: DataFrame, root: str,
            cfg: ReportConfig) -> int:
    """Bring the tables under ``root`` up to date with all delivered lines,
    day by day; return the number of files that were new.

    All waiting days go through one plan, in which windows over days take the
    place of a job per day: what is stored for each day is the same as if the
    days had come one at a time.  Without new files nothing is written."""
    run = f"run-{uuid.uuid4().hex}"
    new = (install_lines.select("source_file").union(revenue_lines.select("source_file")).distinct()
           .join(_files(spark, root), "source_file", "left_anti"))
    count = new.count()
    if not count:
        return 0
    new.write.parquet(f"{root}/waiting/{run}")
    new = spark.read.parquet(f"{root}/waiting/{run}")

    def typed(lines, layout):
        return parse_lines(lines.join(new, "source_file", "left_semi"), layout)

    daily = history.best_events(typed(revenue_lines, REVENUE_LAYOUT))
    known = _known_copies(daily, _stored(spark, root, "events"))
    history.better_copies(daily, known, "id").write.parquet(f"{root}/events/{run}")
    better = spark.read.parquet(f"{root}/events/{run}")
    installs = history.best_installs(typed(install_lines, INSTALL_LAYOUT))
    history.install_changes(installs, better, cfg).write.parquet(f"{root}/installs/{run}")
    new.withColumn("run", F.lit(run)).write.mode("append").parquet(f"{root}/files")
    return count


def read_base(spark: SparkSession, root: str, cfg: ReportConfig, day=None) -> DataFrame:
    """The base after the last delivery day taken in, or as it was after ``day``."""
    changes = _stored(spark, root, "installs")
    if day is not None:
        changes = changes.where(F.col("day") <= F.lit(day))
    return history.base_from_changes(changes, cfg)


def settling_report(install_lines: DataFrame, revenue_lines: DataFrame,
                    cfg: ReportConfig) -> DataFrame:
    """The headline as it stood after each delivery day of either feed."""
    events = history.best_events(parse_lines(revenue_lines, REVENUE_LAYOUT))
    better = history.better_copies(events, _known_copies(events, None), "id")
    installs = history.best_installs(parse_lines(install_lines, INSTALL_LAYOUT))
    days = (install_lines.select("source_file").union(revenue_lines.select("source_file"))
            .select(delivery_day(F.col("source_file")).alias("delivery_day"))
            .where(F.col("delivery_day").isNotNull()).distinct())
    return history.settling_history(history.install_changes(installs, better, cfg), days, cfg)
