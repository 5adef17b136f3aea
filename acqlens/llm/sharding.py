"""Cut a corpus into shards along a Hilbert curve through its metadata.

Language, source and length are each quantised to a few levels.  Documents are
sorted by where their levels lie on the curve and cut into runs of equal
length.  Neighbours on the curve are close in every dimension, so each shard
covers a small range of all three, and a reader who filters on any of them can
skip most files by their minimum and maximum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acqlens.llm.running import add_running_total, shuffle_order
from acqlens.llm.stored import store
from acqlens.llm.text import read_documents, whole_text

SHARDS = 40
BITS = 4  # levels per dimension, as a power of two
ROW_BYTES = 16  # a row's share of ids and offsets, added to its text
DIMENSIONS = ("lang", "source", "length_step")


def hilbert_index(levels: list[Column], bits: int) -> Column:
    """Place of a cell on the Hilbert curve through a cube of 2^bits a side.

    Starting from the highest bit, each step flips or swaps the lower bits of
    the first coordinate, which turns the sub-cube to the curve's direction
    there.  Gray decoding of the turned coordinates, read bit by bit across the
    dimensions, gives the place.
    """
    n = len(levels)
    steps = F.array(
        *[
            F.struct(F.lit(1 << bit).alias("bit"), F.lit(axis).alias("axis"))
            for bit in range(bits - 1, 0, -1)
            for axis in range(n)
        ]
    )

    def turn(cell: Column, step: Column) -> Column:
        low = step["bit"] - 1
        head, own = cell[0], F.get(cell, step["axis"])
        swap = head.bitwiseXOR(own).bitwiseAND(low)
        flipped = own.bitwiseAND(step["bit"]) != 0
        return F.transform(
            cell,
            lambda value, axis: F.when(flipped, F.when(axis == 0, value.bitwiseXOR(low)).otherwise(value))
            .when((step["axis"] != 0) & ((axis == 0) | (axis == step["axis"])), value.bitwiseXOR(swap))
            .otherwise(value),
        )

    turned = F.aggregate(steps, F.array(*[x.cast("int") for x in levels]), turn)
    # Bits of all coordinates in turn, from the highest; the running parity
    # undoes the Gray code.
    order = F.array(
        *[
            F.struct(F.lit(1 << bit).alias("bit"), F.lit(axis).alias("axis"))
            for bit in range(bits - 1, -1, -1)
            for axis in range(n)
        ]
    )
    start = F.struct(turned.alias("cell"), F.lit(0).alias("parity"), F.lit(0).cast("long").alias("place"))

    def read(state: Column, at: Column) -> Column:
        own = F.get(state["cell"], at["axis"])
        bit = F.when(own.bitwiseAND(at["bit"]) != 0, 1).otherwise(0)
        parity = state["parity"].bitwiseXOR(bit)
        return F.struct(
            state["cell"].alias("cell"),
            parity.alias("parity"),
            (state["place"] * 2 + parity).cast("long").alias("place"),
        )

    return F.aggregate(order, start, read, lambda state: state["place"])


def _level(column: str, bits: int) -> Column:
    """Quantise so that each level holds about as many rows; equal values share one."""
    upto = Window.orderBy(F.col(column).asc_nulls_first())
    same = Window.partitionBy(column)
    before = F.sum("unit_rows").over(upto) - F.sum("unit_rows").over(same)
    return F.floor(before * F.lit(1 << bits) / F.sum("unit_rows").over(Window.partitionBy())).cast("int")


def assign_shards(docs: DataFrame, shards: int = SHARDS, bits: int = BITS, seed: int = 29) -> DataFrame:
    """Give each document a shard and a slot in it; shard counts differ by one at most.

    Returns doc_id, size, text_crc32, shard, slot, lang, source and length_step
    (twice the base-two logarithm of the size), one row per input row.  NULL
    languages and sources are a value of their own, first in order; NULL texts
    have no bytes and the checksum of an empty text.  Equal rows are
    interchangeable.  Other columns are not read; an empty table gives an empty
    result.
    """
    text = whole_text()
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "lang",
        "source",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    ).withColumn("length_step", F.floor(F.log2("size") * 2).cast("int"))
    rows = store(
        rows.withColumn("unit", F.to_json(F.struct(*DIMENSIONS)))
        .withColumn("spot", shuffle_order(seed, F.col("doc_id"), F.col("text_crc32")))
        .withColumn("one", F.lit(1).cast("long")),
        "shard-sizes",
    )
    cells = rows.groupBy("unit", *DIMENSIONS).agg(F.count(F.lit(1)).alias("unit_rows"))
    for name in DIMENSIONS:
        cells = cells.withColumn(f"{name}_level", _level(name, bits))
    along = Window.orderBy("place", "unit").rowsBetween(Window.unboundedPreceding, -1)
    units = cells.withColumn("place", hilbert_index([F.col(f"{x}_level") for x in DIMENSIONS], bits)).select(
        "unit",
        "unit_rows",
        F.coalesce(F.sum("unit_rows").over(along), F.lit(0)).alias("unit_before"),
        F.sum("unit_rows").over(Window.partitionBy()).alias("all_rows"),
    )
    number = F.col("unit_before") + F.col("before")
    return (
        add_running_total(rows, units, "one", ["doc_id", "text_crc32"])
        .withColumn("shard", F.expr(f"int((unit_before + before) * {shards} div all_rows)"))
        .withColumn("slot", (number - F.expr(f"(shard * all_rows + {shards} - 1) div {shards}")).cast("long"))
        .select("doc_id", "size", "text_crc32", "shard", "slot", "lang", "source", "length_step")
    )


def curve_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document, cut by document count along the metadata curve."""
    return assign_shards(read_documents(spark, folder)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "lang",
        "source",
        "length_step",
    )
