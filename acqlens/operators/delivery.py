"""Audits of delivered CSV lines: lateness, redeliveries and column typing.

These work on delivered lines held as text, one row per line with
``source_file`` and ``line_no``: the stored line tables or lines read from a
CSV folder by :mod:`acqlens.sources.csv`.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from acqlens.functions.parsing import (MISSING_TOKENS, clean_text, parse_date,
                                       parse_datetime)

# A raw value holds a time of day when it has one or two digits, a colon and
# two digits.
TIME_PATTERN = r"\d{1,2}:\d{2}"
# The delivery day is the second part of KIND/DAY/NAME.csv.
DELIVERY_DAY_PATTERN = r"^[^/]+/(\d{4}-\d{2}-\d{2})/"


def delivery_day(source_file):
    return F.to_date(F.regexp_extract(source_file, DELIVERY_DAY_PATTERN, 1), "yyyy-MM-dd")


def lateness(lines: DataFrame, table_name: str, event_day_column: str) -> DataFrame:
    """Lines per days between delivery and event day (NULL when the event
    day does not parse)."""
    late = F.datediff(delivery_day(F.col("source_file")), parse_date(F.col(event_day_column)))
    return (lines.groupBy(late.cast(IntegerType()).alias("lateness_days"))
            .agg(F.count(F.lit(1)).cast(LongType()).alias("lines"))
            .select(F.lit(table_name).alias("table_name"), "lateness_days", "lines"))


def redeliveries(lines: DataFrame, table_name: str, key: str,
                 fields: Sequence[str]) -> DataFrame:
    """Keys on two or more lines: where they came from and whether every
    copy has the same data fields (NULL equal to NULL)."""
    keyed = lines.where(F.col(key).isNotNull() & ~F.col(key).isin(MISSING_TOKENS))
    fingerprint = F.to_json(F.struct(*[F.col(c) for c in fields]))
    per_key = keyed.groupBy(F.col(key).alias("key")).agg(
        F.count(F.lit(1)).cast(LongType()).alias("deliveries"),
        F.count_distinct("source_file").cast(LongType()).alias("files"),
        F.min("source_file").alias("first_file"),
        F.max("source_file").alias("last_file"),
        (F.min(fingerprint) == F.max(fingerprint)).alias("identical"))
    return per_key.where(F.col("deliveries") >= 2).select(
        F.lit(table_name).alias("table_name"), "key", "deliveries", "files",
        "first_file", "last_file", "identical")


def normalize_dates(lines: DataFrame, date_column: str, timestamp_column: str,
                    day_name: str, ts_name: str) -> DataFrame:
    """Typed day and whole-second time beside the raw texts."""
    return lines.select("source_file", "line_no", date_column, timestamp_column,
                        parse_date(F.col(date_column)).alias(day_name),
                        parse_datetime(F.col(timestamp_column)).alias(ts_name))


def temporal_candidates(columns: Sequence[str]) -> list[str]:
    """Columns whose name contains 'date' or 'timestamp', in any case."""
    return [c for c in columns if "date" in c.lower() or "timestamp" in c.lower()]


def detect_temporal_columns(lines: DataFrame, table_name: str) -> DataFrame:
    """Per candidate column: how many values parse as a date or date-time,
    and whether any raw value carries a time.  One aggregate scans the whole
    table for all candidates; candidates where nothing parses get no row."""
    names = temporal_candidates(lines.columns)
    if not names:
        return lines.sparkSession.createDataFrame(
            [], "table_name string, column_name string, parsed_rows bigint, kind string")
    aggs = []
    for i, c in enumerate(names):
        aggs.append(F.struct(
            F.lit(c).alias("column_name"),
            F.count(parse_datetime(F.col(c))).cast(LongType()).alias("parsed_rows"),
            F.coalesce(F.bool_or(clean_text(F.col(c)).rlike(TIME_PATTERN)), F.lit(False))
            .alias("_has_time")))
    found = lines.agg(F.array(*aggs).alias("_c")).select(F.inline("_c"))
    return found.where(F.col("parsed_rows") > 0).select(
        F.lit(table_name).alias("table_name"), "column_name", "parsed_rows",
        F.when(F.col("_has_time"), F.lit("timestamp")).otherwise(F.lit("date")).alias("kind"))
