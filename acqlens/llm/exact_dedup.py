"""Exact deduplication that stays even when one text fills a third of the table.

Equal texts are first combined inside each map task, then merged in salted
digest groups, and last the winners of the salts are merged.  Every merge
groups by the text itself beside its digest, so texts are equal only if their
content is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acqlens.llm.stored import store
from acqlens.llm.text import WHITE_SPACE, read_documents, whole_text

SALTS = 16
_ID_SPAN = "100000000000000000000"  # 10^20, above any 64-bit id
_ID_TOP = "9223372036854775808"  # 2^63


def _preference(length: Column, doc_id: Column) -> Column:
    """One number per row, largest for the row to keep.

    The length leads; the id follows, turned round so that small ids win and a
    missing id loses.  A number, unlike a struct, lets Spark aggregate by hash.
    """
    turned = F.lit(_ID_TOP).cast("decimal(20,0)") - doc_id.cast("decimal(20,0)")
    return (
        length.cast("decimal(10,0)") * F.lit(_ID_SPAN).cast("decimal(21,0)")
        + F.coalesce(turned, F.lit(0).cast("decimal(21,0)"))
    ).cast("decimal(38,0)")


def _preferred_id(preference: Column) -> Column:
    turned = preference % F.lit(_ID_SPAN).cast("decimal(38,0)")
    return F.when(turned > 0, F.lit(_ID_TOP).cast("decimal(38,0)") - turned).cast("long")


def label_copies(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """Say for each document which of its exact copies stays.

    Texts are equal if they are identical without white space.  The copy with
    the most characters stays, then the one with the smallest id.

    Returns doc_id, keep_id, group_size, kept and text_sha256, one row per
    input row.  A NULL text counts as empty, and all empty texts are one group.
    A NULL id is kept only if no copy has an id.  Rows that repeat an id and its
    text all get the same answer.  Columns other than doc_id and text are not
    read; an empty table gives an empty result.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    return (
        rows.select("doc_id", *_identity())
        .join(_groups(rows, salts), ["digest", "check"])
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
    )


def _content() -> Column:
    return F.regexp_replace(F.col("text"), f"{WHITE_SPACE}+", "")


def _identity() -> list[Column]:
    return [F.sha2(_content(), 256).alias("digest"), F.xxhash64(_content()).alias("check")]


def _groups(rows: DataFrame, salts: int) -> DataFrame:
    """One row per distinct text, with the id that stays and the number of copies."""
    salted = (
        rows.select(
            F.sha2(_content(), 256).alias("digest"),
            F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"),
            _content().alias("content"),
            _preference(F.length("text"), F.col("doc_id")).alias("preference"),
        )
        .groupBy("digest", "salt", "content")
        .agg(F.count(F.lit(1)).alias("copies"), F.max("preference").alias("best"))
    )
    return (
        salted.groupBy("digest", "content")
        .agg(F.sum("copies").alias("group_size"), F.max("best").alias("best"))
        .select(
            "digest",
            F.xxhash64("content").alias("check"),
            "group_size",
            _preferred_id(F.col("best")).alias("keep_id"),
        )
    )


def keep_first_copies(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """The documents that `label_copies` keeps, with all their columns.

    Digests alone say which texts may have copies.  Only those are merged, by
    their content, first within salts and then across them, and each merge
    carries the best row along; all other documents pass as they are.  Of rows
    that repeat an id and its text, one stays.  Very long texts are compared
    whole, like any other.
    """
    content = F.regexp_replace(F.coalesce(F.col("row.text"), F.lit("")), f"{WHITE_SPACE}+", "")
    # Keys that can't be NULL and one kind of join for both sides let Spark
    # exchange the texts once, and at every size in the same way.
    digest = F.coalesce(F.sha2(content, 256), F.lit(""))
    salt = F.coalesce(F.pmod(F.xxhash64("row.doc_id"), F.lit(salts)).cast("int"), F.lit(0))
    held = docs.select(F.struct("*").alias("row")).select("row", digest.alias("digest"), salt.alias("salt"))
    several = held.groupBy("digest").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("digest")
    several = store(several, "repeated-digests").select(
        F.coalesce("digest", F.lit("")).alias("digest"), F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt")
    )
    several = several.hint("merge")
    best = F.max_by("row", "preference").alias("row"), F.max("preference").alias("preference")
    preference = _preference(F.length(F.coalesce("row.text", F.lit(""))), F.col("row.doc_id").cast("long"))
    winners = (
        held.join(several, ["digest", "salt"], "left_semi")
        .select("row", "digest", "salt", content.alias("content"), preference.alias("preference"))
        .groupBy("digest", "salt", "content")
        .agg(*best)
        .groupBy("digest", "content")
        .agg(*best)
    )
    return held.join(several, ["digest", "salt"], "left_anti").select("row.*").union(winners.select("row.*"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which exact copies in the corpus stay and which go."""
    return label_copies(read_documents(spark, folder))
