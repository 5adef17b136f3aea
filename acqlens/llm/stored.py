"""Store a step's rows once in the shared folder, so lost executors cost no rework."""

from __future__ import annotations

from pyspark.sql import DataFrame

from acqlens.session import fresh_folder


def store(rows: DataFrame, label: str) -> DataFrame:
    """Write the rows as a Parquet table under the shared folder and read it back."""
    path = fresh_folder(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
