"""What the document operators share: the table, words and white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words are runs of anything but the six ASCII white-space characters.
WHITE_SPACE = r"[\x20\x09-\x0D]"
NOT_WHITE_SPACE = r"[^\x20\x09-\x0D]"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def whole_text(column: str = "text") -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def word_count(column: str = "text") -> Column:
    """Number of words.  Each word and the space after it shrinks to one mark."""
    marks = F.regexp_replace(
        F.regexp_replace(whole_text(column), rf"\A{WHITE_SPACE}+", ""),
        rf"{NOT_WHITE_SPACE}++{WHITE_SPACE}*+",
        "w",
    )
    return F.length(marks).cast("long")
