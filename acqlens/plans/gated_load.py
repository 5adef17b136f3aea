"""Load delivered files only from delivery days whose lines are sound.

An export that breaks half-way delivers a day of shifted columns or missing
keys, and one such day is enough to distort a month's economics.  Each day of
each feed is therefore judged as a whole: it is published when few of its
lines are bad, and otherwise held back until someone has looked at it or the
day is delivered again.

Under the load's folder, each feed has two tables, ``NAME`` with the typed
lines of published days and ``NAME_held`` with the lines of held ones, bad
lines with their failing columns.  ``days`` says which load of a day counts.  It
is written last: a load that fails changes nothing, and loading a day again
replaces it without removing a file that someone may be reading.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, LongType, StringType, StructField,
                               StructType)

from acqlens.catalog import text_schema
from acqlens.operators import storage
from acqlens.operators.delivery import delivery_day
from acqlens.sources import ingest
from acqlens.sources.ingest import INSTALL_LAYOUT, REVENUE_LAYOUT, LineLayout

MOST_BAD_PERCENT = 2
LINE_KEYS = {INSTALL_LAYOUT.name: "user_install_id", REVENUE_LAYOUT.name: "id"}

DAY_KEYS = ["table_name", "delivery_day"]
DAYS_SCHEMA = StructType([
    StructField("table_name", StringType()), StructField("delivery_day", DateType()),
    StructField("lines", LongType()), StructField("bad_lines", LongType()),
    StructField("published", BooleanType()), StructField("load_id", StringType())])


def judged_lines(lines: DataFrame, layout: LineLayout) -> DataFrame:
    """Typed lines with ``delivery_day``, ``raw_line`` and ``bad_columns``: the
    fields that can't be parsed, and the line's key if it is missing."""
    key = LINE_KEYS[layout.name]
    missing = F.when(F.col(key).isNull(), F.array(F.lit(key))).otherwise(
        F.array().cast("array<string>"))
    return ingest.checked_lines(lines, layout).select(
        "source_file", "line_no", *layout.columns,
        delivery_day(F.col("source_file")).alias("delivery_day"), "raw_line",
        F.array_sort(F.concat("bad_columns", missing)).alias("bad_columns"))


def judge_days(judged: DataFrame, table_name: str, most_bad_percent: int) -> DataFrame:
    """Lines and bad lines per delivery day, and whether the day is published."""
    bad = F.count_if(F.size("bad_columns") > 0)
    days = judged.groupBy("delivery_day").agg(F.count(F.lit(1)).alias("lines"), bad.alias("bad_lines"))
    return days.select(F.lit(table_name).alias("table_name"), "delivery_day", "lines", "bad_lines",
                       (F.col("bad_lines") * 100 <= F.col("lines") * most_bad_percent).alias("published"))


def load_feed(spark: SparkSession, folder: str, layout: LineLayout, root: str,
              most_bad_percent: int = MOST_BAD_PERCENT) -> None:
    """Load every delivery day found under ``folder``, whether new or delivered
    again.  One load of a feed may run at a time."""
    load_id = f"load-{uuid.uuid4().hex}"
    lines = judged_lines(ingest.read_lines(spark, folder, layout), layout)
    staged = f"{root}/{layout.name}_staged/{load_id}"
    lines.write.parquet(staged)
    lines = spark.read.schema(lines.schema).parquet(staged)
    days = judge_days(lines, layout.name, most_bad_percent)
    # One short row per delivery day.
    verdicts = F.broadcast(days.select(F.col("delivery_day").alias("_day"), "published"))
    lines = (lines.join(verdicts, F.col("delivery_day").eqNullSafe(F.col("_day"))).drop("_day")
             .withColumn("load_id", F.lit(load_id)))
    for name, part in ((layout.name, lines.where("published").drop("raw_line", "bad_columns")),
                       (f"{layout.name}_held", lines.where("NOT published"))):
        (part.drop("published").hint("rebalance", "delivery_day")
         .write.mode("append").partitionBy("load_id", "delivery_day").parquet(f"{root}/{name}"))
    storage.replace_by_key(days.withColumn("load_id", F.lit(load_id)), f"{root}/days")


def _lines_that_count(spark: SparkSession, root: str, layout: LineLayout, published: bool) -> DataFrame:
    judged = judged_lines(spark.createDataFrame(
        [], StructType([StructField("source_file", StringType()), StructField("line_no", LongType()),
                        *text_schema(layout.columns).fields])), layout)
    columns = judged.drop("raw_line", "bad_columns").columns if published else judged.columns
    schema = StructType([*[judged.schema[c] for c in columns], StructField("load_id", StringType())])
    stored = storage.stored_or_empty(spark, f"{root}/{layout.name}{'' if published else '_held'}", schema)
    days = storage.read_latest(spark, f"{root}/days", DAY_KEYS, DAYS_SCHEMA)
    current = F.broadcast(days.where((F.col("table_name") == layout.name) & (F.col("published") == published))
                          .select(F.col("load_id").alias("_load"), F.col("delivery_day").alias("_day")))
    return stored.join(current, (F.col("load_id") == F.col("_load"))
                       & F.col("delivery_day").eqNullSafe(F.col("_day")), "left_semi").select(*columns)


def published_lines(spark: SparkSession, root: str, layout: LineLayout) -> DataFrame:
    """Typed lines of the feed's published days, each day as last loaded."""
    return _lines_that_count(spark, root, layout, True)


def held_lines(spark: SparkSession, root: str, layout: LineLayout) -> DataFrame:
    """Lines of held days, typed and as delivered; ``bad_columns`` is empty for
    sound lines."""
    return _lines_that_count(spark, root, layout, False)


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and delivery day, the verdict and ``stored_lines``: the lines of
    all days published up to then."""
    so_far = (Window.partitionBy("table_name").orderBy(F.col("delivery_day").asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, 0))
    stored = F.sum(F.when(F.col("published"), F.col("lines")).otherwise(F.lit(0))).over(so_far)
    return (storage.read_latest(spark, f"{root}/days", DAY_KEYS, DAYS_SCHEMA)
            .select(*DAY_KEYS, "lines", "bad_lines", "published", stored.alias("stored_lines")))


def gated_load(spark: SparkSession, install_folder: str, revenue_folder: str, root: str,
               most_bad_percent: int = MOST_BAD_PERCENT) -> DataFrame:
    """Load both feeds through the gate and report every day loaded so far."""
    load_feed(spark, install_folder, INSTALL_LAYOUT, root, most_bad_percent)
    load_feed(spark, revenue_folder, REVENUE_LAYOUT, root, most_bad_percent)
    return load_report(spark, root)
