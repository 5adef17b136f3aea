"""Streaming jobs over installs: raw install rows arriving as Parquet files,
and delivered install or revenue CSV files arriving in a watched folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from acqlens.catalog import INSTALLS_SCHEMA, text_schema
from acqlens.operators import storage
from acqlens.plans import incremental
from acqlens.sources.csv import SOURCE_PATH_PARTS, number_lines
from acqlens.sources.ingest import parse_lines
from acqlens.streaming import BATCH_SIZE
from acqlens.streaming.revenue import stream_id


def read_install_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Raw installs, about ``BATCH_SIZE`` a batch or, if given, ``max_files`` files."""
    stream = spark.readStream.schema(INSTALLS_SCHEMA)
    if max_files is None:
        return stream.option("maxBytesPerTrigger", BATCH_SIZE).parquet(source)
    return stream.option("maxFilesPerTrigger", max_files).parquet(source)


def _run(df: DataFrame, checkpoint: str, handler, mode: str = "update") -> None:
    q = (df.writeStream.outputMode(mode).foreachBatch(handler)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


# -- installs per network and hour ---------------------------------------------------------

PART = StructField("part", StringType())
HOURLY_SCHEMA = StructType([
    StructField("network_id", LongType()), StructField("hour", TimestampNTZType()),
    StructField("user_install_id", StringType()), StructField("rows", LongType()), PART])
HOURLY_BATCHES_SCHEMA = StructType([StructField("stream", StringType()), StructField("batch", LongType()), PART])


def hourly_install_counts(installs: DataFrame) -> DataFrame:
    """Rows per (network, event hour, install id)."""
    timed = installs.where(F.col("install_event_timestamp").isNotNull())
    return (timed.groupBy("network_id",
                          F.window("install_event_timestamp", "1 hour").start.alias("hour"),
                          "user_install_id")
            .agg(F.count(F.lit(1)).cast(LongType()).alias("rows")))


def run_hourly_installs(spark: SparkSession, source: str, table: str, checkpoint: str) -> None:
    """Store each batch's counts under ``table``; readers add them up, so a late
    row amends its hour however late it is, and no state per install is kept.

    ``counts`` has the rows and ``batches`` says which part of them is a batch's.
    That is written last, so of a batch that fails or is replayed one part counts."""
    def add(batch: DataFrame, batch_id: int) -> None:
        session, part = batch.sparkSession, f"part-{uuid.uuid4().hex}"
        (hourly_install_counts(batch).withColumn("part", F.lit(part))
         .write.mode("append").partitionBy("part").parquet(f"{table}/counts"))
        stored = [(stream_id(session, checkpoint), batch_id, part)]
        storage.replace_by_key(session.createDataFrame(stored, HOURLY_BATCHES_SCHEMA).coalesce(1), f"{table}/batches")
    _run(read_install_stream(spark, source), checkpoint, add, "append")


def read_hourly_installs(spark: SparkSession, table: str) -> DataFrame:
    """Installs (rows, repeats included) and distinct install ids per
    network and hour from the stored counts.

    A new checkpoint reads the source anew, so what the latest stream counted for
    an install and hour stands in place of what earlier ones did."""
    batches = storage.read_latest(spark, f"{table}/batches", ["stream", "batch"], HOURLY_BATCHES_SCHEMA)
    versions = StructType([HOURLY_BATCHES_SCHEMA["stream"], StructField(storage.VERSION, LongType())])
    # One short row per checkpoint that the table was ever kept with.
    streams = [r.stream for r in storage.stored_or_empty(spark, f"{table}/batches", versions)
               .groupBy("stream").agg(F.max(storage.VERSION).alias("last")).orderBy(F.desc("last")).collect()]
    counted = [F.sum(F.when(F.col("stream") == stream, F.col("rows"))) for stream in streams]
    counts = (storage.stored_or_empty(spark, f"{table}/counts", HOURLY_SCHEMA)
              .join(F.broadcast(batches), "part")
              .groupBy("network_id", "hour", "user_install_id")
              .agg(F.coalesce(*counted, F.lit(0)).alias("rows")))
    return counts.groupBy("network_id", "hour").agg(
        F.sum("rows").cast(LongType()).alias("installs"),
        F.count(F.col("user_install_id")).cast(LongType()).alias("distinct_ids"))


def run_hourly_installs_watermarked(spark: SparkSession, source: str, sink: str,
                                    checkpoint: str, lateness: str = "2 hours") -> None:
    """Hourly installs per network, each hour final once the event-time
    watermark passes its end plus ``lateness``; rows arriving later are
    dropped.  Final hours are appended to a Parquet sink exactly once.

    A watermark needs an instant, so wall-clock times are read in the session's
    time zone and the hours are given back as wall-clock times.  It moves on
    between batches only, so each file is a batch of its own."""
    installs = (read_install_stream(spark, source, max_files=1)
                .where(F.col("install_event_timestamp").isNotNull())
                .withColumn("install_event_timestamp",
                            F.col("install_event_timestamp").cast("timestamp")))
    hourly = (installs.withWatermark("install_event_timestamp", lateness)
              .groupBy("network_id", F.window("install_event_timestamp", "1 hour"))
              .agg(F.count(F.lit(1)).cast(LongType()).alias("installs"),
                   F.approx_count_distinct("user_install_id").cast(LongType())
                   .alias("approx_distinct_ids"))
              .select("network_id", F.col("window.start").cast("timestamp_ntz").alias("hour"), "installs",
                      "approx_distinct_ids"))
    q = (hourly.writeStream.outputMode("append").format("parquet")
         .option("path", sink).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


# -- delivered CSV files -------------------------------------------------------------------

def read_delivered_stream(spark: SparkSession, folder: str, columns) -> DataFrame:
    """New delivered CSV files under ``folder`` (KIND/DAY/NAME.csv), every
    field as text, with the file split coordinates used to number lines."""
    pattern = f"{folder.rstrip('/')}/" + "/".join(["*"] * SOURCE_PATH_PARTS)
    return (spark.readStream.schema(text_schema(columns)).option("header", True)
            .option("escape", '"').option("maxBytesPerTrigger", BATCH_SIZE).csv(pattern)
            .select(*columns, F.col("_metadata.file_path").alias("_path"),
                    F.col("_metadata.file_block_start").alias("_block")))


def _numbered(batch: DataFrame, columns) -> DataFrame:
    rows = batch.withColumn("_seq", F.monotonically_increasing_id())
    rows = rows.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in columns],
                       "_path", "_block", "_seq")
    return number_lines(rows, columns, SOURCE_PATH_PARTS)


def run_line_ingest(spark: SparkSession, folder: str, layout, table: str,
                    checkpoint: str) -> None:
    """Add every delivered line, typed, to ``table``.  A micro-batch that is
    replayed after a restart adds its lines again as their next version;
    :func:`read_ingested_lines` returns each line once."""
    def store(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        storage.replace_by_key(parse_lines(_numbered(batch, layout.columns), layout), table)
        batch.unpersist()
    _run(read_delivered_stream(spark, folder, layout.columns), checkpoint, store, "append")


def read_ingested_lines(spark: SparkSession, table: str) -> DataFrame:
    """Every line that :func:`run_line_ingest` stored, once."""
    schema = spark.read.parquet(table).drop(storage.VERSION).schema
    return storage.read_latest(spark, table, ["source_file", "line_no"], schema)


def run_install_upsert(spark: SparkSession, folder: str, layout, table: str,
                       checkpoint: str) -> None:
    """Merge delivered install files into the clean installs table as they
    arrive; a file processed twice changes nothing."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        typed = parse_lines(_numbered(batch, layout.columns), layout)
        incremental.merge_installs(table, typed)
        batch.unpersist()
    _run(read_delivered_stream(spark, folder, layout.columns), checkpoint, merge, "append")


def read_clean_installs(spark: SparkSession, table: str) -> DataFrame:
    return incremental.read_installs(spark, table)
