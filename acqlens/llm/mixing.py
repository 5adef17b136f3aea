"""Mix sources to target weights that change over the course of training.

Each source has a weight that runs in a straight line from a start to an end
value.  Its integral over training sets the source's share of the mix.  The
words of a source, in a fixed random order, are then placed where the integral
of its weight has asked for that many words, and documents are sorted by place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acqlens.llm.running import add_running_total, shuffle_order
from acqlens.llm.stored import store
from acqlens.llm.text import read_documents, word_count

# (start, end) of the weight, for the first, second and third source, repeating.
# Their means, 3, 1 and 2, are the sources' shares.
SCHEDULES = ((4.0, 2.0), (0.5, 1.5), (2.0, 2.0))
MIX_SHARE = 1.5  # words in the mix, as a multiple of the words there are
MOST_REPEATS = 2.0  # how often the mix may take a source


def _per_source(values: Sequence[float], rank: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (rank % len(values) + 1).cast("int"))


def source_targets(
    sources: DataFrame,
    schedules: Sequence[tuple[float, float]] = SCHEDULES,
    mix_share: float = MIX_SHARE,
    most_repeats: float = MOST_REPEATS,
) -> DataFrame:
    """Add each source's weight schedule and its target number of words.

    `sources` has source and source_size.  The mix is shared by weight; no
    source gives more than `most_repeats` times its size, and what it can't
    give goes to the others by weight.  Sources are ranked by the size at which
    they reach that limit, so the level at which the water stops is found in
    one pass instead of by repeated sharing.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    first_full = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = first_full.rowsBetween(Window.unboundedPreceding, -1)
    since = first_full.rowsBetween(0, Window.unboundedFollowing)
    ranked = (
        sources.withColumn("rank", F.row_number().over(by_name) - 1)
        .withColumn("start_weight", _per_source([a for a, _ in schedules], F.col("rank")))
        .withColumn("end_weight", _per_source([b for _, b in schedules], F.col("rank")))
        .withColumn("weight", (F.col("start_weight") + F.col("end_weight")) / 2)
        .withColumn("most", F.col("source_size") * F.lit(float(most_repeats)))
        .withColumn("full_at", F.col("most") / F.col("weight"))
    )
    demand = F.sum("source_size").over(everything) * F.lit(float(mix_share))
    level = (demand - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(since)
    return (
        ranked.withColumn("level", level)
        .withColumn("turn", F.row_number().over(first_full))
        # The first source that isn't full at its level sets the level of all.
        .withColumn("is_open", F.col("level") <= F.col("full_at"))
        .withColumn("open_level", F.min_by("level", F.when(F.col("is_open"), F.col("turn"))).over(everything))
        .withColumn(
            "target",
            F.least("most", F.coalesce(F.col("open_level") * F.col("weight"), F.col("most"))),
        )
        .drop("rank", "weight", "most", "full_at", "level", "turn", "is_open", "open_level")
    )


def _place(share: Column) -> Column:
    """When, from 0 to 1, a source's weight has asked for `share` of its words.

    This solves the integral of a straight line from start to end weight.
    """
    a, b = F.col("start_weight"), F.col("end_weight")
    return share * (a + b) / (a + F.sqrt(F.greatest(a * a + (b * b - a * a) * share, F.lit(0.0))))


def mix_sources(
    docs: DataFrame,
    schedules: Sequence[tuple[float, float]] = SCHEDULES,
    mix_share: float = MIX_SHARE,
    most_repeats: float = MOST_REPEATS,
    seed: int = 17,
) -> DataFrame:
    """Decide how many words the mix takes of each document, and when.

    Returns doc_id, source, size, source_size, target, taken and position, one
    row per input row, sorted by position.  The mix reads a source in a fixed
    random order, again from the start if it needs more than there is, and
    stops inside the document where the target is reached, so the words taken
    of a source equal its target to within one word.  position, from 0 to 1, is
    where the document first appears; it is NULL for documents that aren't
    taken, which come last.

    NULL sources are one source.  Empty and NULL texts have size 0 and are
    never taken.  Rows that repeat an id count as documents of their own.  Only
    doc_id, source and text are read; an empty table gives an empty result.
    """
    mixed = _plan_mix(docs, schedules, mix_share, most_repeats, seed)
    return (
        mixed.withColumn("position", F.when(F.col("taken") > 0, _place(F.col("before") / F.col("target"))))
        .select("doc_id", "source", "size", "source_size", "target", "taken", "position")
        .orderBy(F.col("position").asc_nulls_last(), "doc_id")
    )


def _plan_mix(
    docs: DataFrame,
    schedules: Sequence[tuple[float, float]],
    mix_share: float,
    most_repeats: float,
    seed: int,
) -> DataFrame:
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "source",
        word_count().alias("size"),
        F.xxhash64("doc_id", "text").alias("row_key"),
    ).withColumn("unit", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")))
    rows = store(rows.withColumn("spot", shuffle_order(seed, F.col("doc_id"), F.col("size"))), "mix-sizes")
    units = rows.groupBy("unit", "source").agg(
        F.count(F.lit(1)).alias("unit_rows"), F.sum("size").alias("source_size")
    )
    targets = source_targets(units, schedules, mix_share, most_repeats).drop("source")
    placed = add_running_total(rows, targets, "size", ["doc_id", "size"])
    words = F.round("target").cast("long")
    passes = F.floor(words / F.greatest("source_size", F.lit(1)))
    rest = words - passes * F.col("source_size")
    last_pass = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before")))
    return placed.withColumn("taken", (passes * F.col("size") + last_pass).cast("long"))


def in_training_order(
    docs: DataFrame,
    schedules: Sequence[tuple[float, float]] = SCHEDULES,
    mix_share: float = MIX_SHARE,
    most_repeats: float = MOST_REPEATS,
    seed: int = 17,
) -> DataFrame:
    """The documents of the mix with all their columns, sorted by when training reads them.

    `position`, from 0 to 1, says when that is, as files don't keep the order
    of rows; it replaces a column of that name.
    A document that is read twice has two rows.  The one in which a source's
    target is reached is read whole if at least half of it is taken.  Rows that
    repeat an id and its text are each read as often as one of them.
    """
    mixed = _plan_mix(docs, schedules, mix_share, most_repeats, seed)
    reads = F.round(F.col("taken") / F.col("size")).cast("int")
    placed = (
        mixed.where((F.col("taken") > 0) & (reads > 0))
        .dropDuplicates(["row_key"])
        .select("row_key", "before", "source_size", "target", "start_weight", "end_weight", F.explode(F.sequence(F.lit(0), reads - 1)).alias("turn"))
    )
    share = F.least((F.col("before") + F.col("turn") * F.col("source_size")) / F.col("target"), F.lit(1.0))
    placed = placed.select("row_key", _place(share).alias("position"))
    held = docs.drop("position").select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))
    return held.join(placed, "row_key").orderBy("position", "row_key").select("row.*", "position")


def curriculum_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document the training mix takes, in training order."""
    return mix_sources(read_documents(spark, folder)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "position"
    )
