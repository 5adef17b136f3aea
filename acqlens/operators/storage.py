"""Stored tables: whole tables, join-ready layouts, day partitions, CSV
extracts and keyed upserts.

Tables are Parquet folders under a path the caller names, normally inside the
shared folder of :mod:`acqlens.session`.  Nothing stored is ever deleted: a
whole table goes to a new path, and writing to one that holds data fails; keyed
upserts only add files, and readers pick the row to use per key.

A table that reruns should replace has a name in the catalog (:func:`publish`).
The name moves on to the new rows once they are stored, in one step.
"""

from __future__ import annotations

import logging
import uuid

from datetime import date
from typing import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from acqlens.operators.cleaning import keep_preferred
from acqlens.operators.skew import SALT, salted_sides
from acqlens.session import fresh_folder

log = logging.getLogger(__name__)

VERSION = "_version"


def materialize(df: DataFrame, path: str, name: str = "rows") -> tuple[DataFrame, int]:
    """Store ``df`` at the new ``path``; return the stored table and the row
    count observed on the write itself."""
    obs = Observation(name)
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return df.sparkSession.read.parquet(path), int(obs.get["rows"])


def show_as(spark: SparkSession, name: str, source: str) -> DataFrame:
    """Let the catalog name ``name`` stand for ``source``, a table or stored
    files, whatever it stood for before; return it."""
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM {source}")
    return spark.table(f"`{name}`")


def publish(df: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Store ``df`` and show it as table ``name``, in place of earlier rows;
    return the table and its row count, which is also logged.

    If the write fails, the name keeps its earlier rows.  Who reads those
    meanwhile goes on reading them, as their files stay."""
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    _, rows = materialize(df, path, name)
    log.info("%s: %d rows", name, rows)
    return show_as(spark, name, f"parquet.`{path}`"), rows


def publish_join_layout(many: DataFrame, one: DataFrame, key: str, names: tuple[str, str],
                        buckets: int) -> tuple[DataFrame, DataFrame]:
    """Store both sides of a repeated join and show them as tables ``names``.

    They are bucketed and sorted by ``key`` and ``join_salt`` and join on both
    without an exchange.  Rows of ``many`` whose key holds more than its share
    are spread over several salts, so that no bucket gets them all; the few
    rows of ``one`` that they join are there once per salt.  ``many`` has just
    its own rows, and ``one`` has where ``join_salt`` is 0."""
    spark = many.sparkSession
    shown = []
    for name, side in zip(names, salted_sides(many, one, key), strict=True):
        table = f"{name}_{uuid.uuid4().hex[:12]}"
        store_bucketed(side.withColumnRenamed(SALT, "join_salt"), table, fresh_folder(spark, name),
                       [key, "join_salt"], buckets)
        shown.append(table)
    return tuple(show_as(spark, name, table) for name, table in zip(names, shown, strict=True))


def store_bucketed(df: DataFrame, table: str, path: str, key: str | list[str],
                   buckets: int) -> DataFrame:
    """Store ``df`` as a new table bucketed and sorted by ``key``.  Two tables
    bucketed alike on the join key join without an exchange."""
    (df.write.bucketBy(buckets, key).sortBy(key)
     .option("path", path).saveAsTable(table))
    return df.sparkSession.table(table)


def store_by_day(df: DataFrame, path: str, day: str) -> None:
    """Store ``df`` at the new ``path``, partitioned by ``day`` (NULL days in
    their own partition).

    Rows are brought together by day and then rebalanced by size: a busy day is
    written by as many tasks as it needs, and quiet days share one."""
    df.hint("rebalance", day).write.partitionBy(day).parquet(path)


def read_days(spark: SparkSession, path: str, day: str, schema, start: date,
              end: date) -> DataFrame:
    """Rows of days ``start``..``end`` from a table stored by day: the filter
    on the partition column prunes every other day's files."""
    columns = [f.name for f in schema.fields]
    return (spark.read.schema(schema).parquet(path)
            .where(F.col(day).between(F.lit(start), F.lit(end)))
            .select(*columns))


def read_all_days(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header to the new ``path``: dates as
    YYYY-MM-DD, numbers in plain decimal text, white space kept, NULL as an
    empty field and an empty text as a quoted empty field."""
    text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    (text.write.option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists at ``path``: a listing, no Spark job.

    Only a missing path counts as absent; any other failure is raised, so
    that an outage is never taken for an empty table."""
    try:
        spark.read.schema(StructType([StructField("_probe", IntegerType())])).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def merge_preferred(updates: DataFrame, path: str, key: str, prefer_present: str,
                    tie_breakers: Sequence[str], columns: Sequence[str]) -> None:
    """Add the preferred row per key of ``updates`` to the table at ``path``.

    Stored rows are neither read nor rewritten: an upsert costs what it
    brings, and a write that fails leaves earlier rows as they were.
    :func:`read_preferred` picks the row to use.  As that row is a minimum
    under a total order, the order, grouping and repetition of updates do
    not matter."""
    (keep_preferred(updates, key, prefer_present, tie_breakers, columns)
     .write.mode("append").parquet(path))


def read_preferred(spark: SparkSession, path: str, key: str, prefer_present: str,
                   tie_breakers: Sequence[str], schema: StructType) -> DataFrame:
    """The preferred row per key of all updates at ``path``; none when
    nothing was stored yet."""
    stored = stored_or_empty(spark, path, schema)
    return keep_preferred(stored, key, prefer_present, tie_breakers, schema.names)


def replace_by_key(updates: DataFrame, path: str) -> None:
    """Store rows that carry complete values for their key (running totals
    from a streaming state, for instance) as the next version of these keys.

    Earlier versions stay, so nothing is rewritten and a write that fails
    loses nothing; writing the same rows again changes nothing.  One writer
    at a time may update a table.  To shed old versions, store what
    :func:`read_latest` returns under a new path."""
    versions = stored_or_empty(updates.sparkSession, path,
                                StructType([StructField(VERSION, LongType())]))
    last = versions.agg(F.max(VERSION)).first()[0] or 0
    (updates.withColumn(VERSION, F.lit(last + 1))
     .write.mode("append").partitionBy(VERSION).parquet(path))


def read_latest(spark: SparkSession, path: str, keys: Sequence[str],
                schema: StructType) -> DataFrame:
    """The latest version of each key, NULL being a key like any other; no
    rows when nothing was stored yet."""
    versioned = StructType([*schema.fields, StructField(VERSION, LongType())])
    newest = Window.partitionBy(*keys).orderBy(F.col(VERSION).desc())
    return (stored_or_empty(spark, path, versioned)
            .withColumn("_rank", F.row_number().over(newest))
            .where(F.col("_rank") == 1).select(*schema.names))


def stored_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``, or no rows when nothing was stored yet.

    Spark sees from the plan that there are none, so it leaves out what would
    only be joined to them."""
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return (spark.range(0).where(F.lit(False))
            .select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]))
