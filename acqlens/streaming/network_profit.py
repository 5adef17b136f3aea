"""Each network's profit while installs and revenue both stream in.

Both feeds are read by one query, so a restart finds them at the same point.
A micro-batch works out which copies of events and installs are better than
those stored, what that changes for the installs concerned, and so what it
moves between networks; nothing else is computed again.

The totals' folder holds four tables, to which each batch adds its part:

* ``events``: better copies of events, with the copies they replace;
* ``installs``: per install, a copy that came and the change in its revenue;
* ``networks``: the totals of all networks after the batch;
* ``batches``: the parts that count.

``batches`` is written last, so a batch that fails half-way leaves nothing that
counts, and one that is replayed after it was stored is passed over.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from acqlens.config import ReportConfig
from acqlens.functions import money as M
from acqlens.operators import history
from acqlens.operators.cleaning import INSTALL_TIE_BREAKERS, REVENUE_TIE_BREAKERS
from acqlens.operators.storage import stored_or_empty
from acqlens.streaming.installs import read_install_stream
from acqlens.streaming.revenue import read_revenue_stream, stream_id

PART = StructField("part", StringType())
BATCHES_SCHEMA = StructType([StructField("stream", StringType()), StructField("batch", LongType()),
                             StructField("turn", LongType()), PART])
TOTALS_SCHEMA = StructType([StructField("network_id", LongType()), StructField("installs", LongType()),
                            StructField("paying_installs", LongType()), StructField("revenue", M.REVENUE_OUT)])


def _finished(spark: SparkSession, root: str, table: str, schema: StructType) -> DataFrame:
    """Rows of the batches that were stored completely."""
    parts = stored_or_empty(spark, f"{root}/batches", BATCHES_SCHEMA).select("part")
    stored = stored_or_empty(spark, f"{root}/{table}", StructType([*schema.fields, PART]))
    # One short row per batch.
    return stored.join(F.broadcast(parts), "part", "left_semi").select(*schema.names)


def _add(rows: DataFrame, root: str, table: str, part: str) -> DataFrame:
    """Store a batch's part of a table and return it as stored."""
    path = f"{root}/{table}"
    rows.withColumn("part", F.lit(part)).write.mode("append").partitionBy("part").parquet(path)
    stored = StructType([*rows.schema.fields, PART])
    return rows.sparkSession.read.schema(stored).parquet(path).where(F.col("part") == part).drop("part")


def _of_keys(stored: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Stored rows whose key is among those of ``rows``, NULL being a key."""
    wanted = rows.select(F.col(key).alias("_key")).distinct()
    return stored.join(wanted, F.col(key).eqNullSafe(F.col("_key")), "left_semi")


def take_batch(batch: DataFrame, root: str, cfg: ReportConfig, stream: str, number: int) -> None:
    """Bring the tables under ``root`` up to date with a micro-batch of rows of
    both feeds, told apart by ``feed``."""
    spark = batch.sparkSession
    batches = stored_or_empty(spark, f"{root}/batches", BATCHES_SCHEMA)
    known = F.max(F.when((F.col("stream") == stream) & (F.col("batch") == number), F.lit(True)))
    last = batches.agg(F.coalesce(F.max("turn"), F.lit(0)).alias("turn"), known.alias("known"),
                       F.max_by("part", "turn").alias("part")).first()
    if last.known:
        return
    part = f"part-{uuid.uuid4().hex}"

    def best(feed: str, key: str, prefer_present: str, fields: list[str]) -> DataFrame:
        copy = F.min(history.ranked_copy(prefer_present, fields)).alias("copy")
        return batch.where(F.col("feed") == feed).groupBy(key).agg(copy).withColumn("day", F.current_date())

    events = best("revenue", "id", "user_install_id", REVENUE_TIE_BREAKERS)
    stored = _finished(spark, root, "events", events.select("id", "copy").schema)
    better = _add(history.better_copies(events, _of_keys(stored, events, "id"), "id"), root, "events", part)

    installs = best("installs", "user_install_id", "geo_country_code", INSTALL_TIE_BREAKERS)
    changes = _add(history.install_changes(installs, better, cfg).drop("day"), root, "installs", part)
    earlier = _of_keys(_finished(spark, root, "installs", changes.schema), changes, "user_install_id")
    moves = history.network_changes(earlier, changes, cfg)

    totals = stored_or_empty(spark, f"{root}/networks", StructType([*TOTALS_SCHEMA.fields, PART]))
    totals = totals.where(F.col("part") == F.lit(last.part)).drop("part").unionByName(moves)
    _add(_summed(totals), root, "networks", part)
    (spark.createDataFrame([(stream, number, last.turn + 1, part)], BATCHES_SCHEMA)
     .coalesce(1).write.mode("append").parquet(f"{root}/batches"))


def _summed(totals: DataFrame) -> DataFrame:
    return totals.groupBy("network_id").agg(
        *[F.sum(f.name).cast(f.dataType).alias(f.name) for f in TOTALS_SCHEMA.fields[1:]])


def run_network_profit(spark: SparkSession, install_source: str, revenue_source: str, root: str,
                       checkpoint: str, cfg: ReportConfig, max_files: int = 8) -> None:
    """Take in the raw rows that have arrived in both folders, then stop.

    Rows may arrive in any order, revenue before its install included, and none
    is too late.  Calling this again with the same checkpoint resumes; with a
    new one, the feeds are read anew and only what is new changes the totals.
    One query at a time may update ``root``."""
    installs = read_install_stream(spark, install_source, max_files).withColumn("feed", F.lit("installs"))
    revenue = read_revenue_stream(spark, revenue_source).withColumn("feed", F.lit("revenue"))

    def take(batch: DataFrame, number: int) -> None:
        take_batch(batch, root, cfg, stream_id(batch.sparkSession, checkpoint), number)

    (installs.unionByName(revenue, allowMissingColumns=True).writeStream.foreachBatch(take)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def read_network_profit(spark: SparkSession, root: str, cfg: ReportConfig) -> DataFrame:
    """Installs, paying installs, revenue and net profit per network that has
    installs in the cohort, after the last batch."""
    last = stored_or_empty(spark, f"{root}/batches", BATCHES_SCHEMA).agg(F.max_by("part", "turn").alias("part"))
    totals = stored_or_empty(spark, f"{root}/networks", StructType([*TOTALS_SCHEMA.fields, PART]))
    profit = M.net_profit(F.col("revenue"), F.col("installs"), cfg.bid_col(), cfg.rate_col())
    return (totals.join(F.broadcast(last), "part", "left_semi").where(F.col("installs") > 0)
            .select(*TOTALS_SCHEMA.names, profit.cast("decimal(38,7)").alias("net_profit")))
