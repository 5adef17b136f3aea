"""What the operators on embedding vectors share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def is_complete(vector: Column) -> Column:
    """Whether a vector is there, has entries, and all of them are finite numbers."""
    def finite(c: Column) -> Column:
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))

    return vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, finite)


def common_length(vectors: DataFrame, column: str) -> int:
    """The length that most vectors have; of equally common ones the greater.  0 without vectors."""
    lengths = vectors.groupBy(F.size(column).cast("long").alias("length")).agg(F.count(F.lit(1)).alias("rows"))
    return lengths.agg(F.max(F.struct("rows", "length"))["length"]).first()[0] or 0


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
