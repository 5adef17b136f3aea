"""Keeping clean tables current as delivery days arrive, without re-reading
earlier deliveries.

Each delivery day's lines are typed and merged into the clean tables with
:func:`acqlens.operators.storage.merge_preferred`, which stores only the rows
the day brings.  The preferred-row rule is a minimum under a
total order, so the final tables do not depend on the order or grouping of
days and re-applying a day changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acqlens.catalog import (CLEAN_INSTALL_COLUMNS, CLEAN_INSTALL_SCHEMA,
                             CLEAN_REVENUE_COLUMNS, CLEAN_REVENUE_SCHEMA)
from acqlens.operators import storage
from acqlens.operators.cleaning import INSTALL_TIE_BREAKERS, REVENUE_TIE_BREAKERS
from acqlens.operators.delivery import delivery_day
from acqlens.sources.ingest import parse_lines


def delivery_days(lines: DataFrame) -> list:
    """Delivery days present in ``lines`` ascending (one small row per day)."""
    days = lines.select(delivery_day(F.col("source_file")).alias("d")).distinct()
    return sorted(r.d for r in days.collect() if r.d is not None)


def lines_of_day(lines: DataFrame, day) -> DataFrame:
    return lines.where(delivery_day(F.col("source_file")) == F.lit(day))


def stage_by_day(lines: DataFrame, layout, path: str) -> DataFrame:
    """Type delivered lines once and store them by delivery day, so that
    each day is then read from its own partition."""
    typed = parse_lines(lines, layout).withColumn("_day", delivery_day(F.col("source_file")))
    typed.write.partitionBy("_day").parquet(path)
    return typed.sparkSession.read.parquet(path)


def typed_day(staged: DataFrame, day) -> DataFrame:
    return staged.where(F.col("_day") == F.lit(day)).drop("_day")


def merge_installs(table: str, typed: DataFrame) -> None:
    """Upsert typed install rows into the clean installs table."""
    storage.merge_preferred(typed, table, "user_install_id", "geo_country_code",
                            INSTALL_TIE_BREAKERS, CLEAN_INSTALL_COLUMNS)


def read_installs(spark: SparkSession, table: str) -> DataFrame:
    """The maintained clean installs, one row per install id."""
    return storage.read_preferred(spark, table, "user_install_id", "geo_country_code",
                                  INSTALL_TIE_BREAKERS, CLEAN_INSTALL_SCHEMA)


def merge_revenue(table: str, typed: DataFrame) -> None:
    """Upsert typed revenue rows into the clean revenue table."""
    storage.merge_preferred(typed, table, "id", "user_install_id",
                            REVENUE_TIE_BREAKERS, CLEAN_REVENUE_COLUMNS)


def read_revenue(spark: SparkSession, table: str) -> DataFrame:
    """The maintained clean revenue, one row per event id."""
    return storage.read_preferred(spark, table, "id", "user_install_id",
                                  REVENUE_TIE_BREAKERS, CLEAN_REVENUE_SCHEMA)


def upsert_by_day(lines: DataFrame, layout, table: str, merge, staging: str) -> None:
    """Apply ``lines`` one delivery day at a time, in day order, with
    ``merge``."""
    staged = stage_by_day(lines, layout, staging)
    for day in delivery_days(lines):
        merge(table, typed_day(staged, day))
