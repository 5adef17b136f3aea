"""CSV files of any layout, read record by record.

A quoted field may hold line breaks, so a record can span lines, and a line
alone doesn't tell whether it starts one.  Large files are still split: within
each split, quotes are counted once for both cases, that the split starts
outside or inside a quoted field.  Which case holds follows from the quotes in
the splits before it, one small row per split.
"""

from __future__ import annotations

import csv
import re
from functools import reduce
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acqlens.functions.parsing import clean_text, parse_date, parse_datetime
from acqlens.operators import storage
from acqlens.operators.delivery import detect_temporal_columns
from acqlens.session import fresh_folder

# Columns in which a text that elsewhere means "missing" is a value: NA is Namibia.
KEPT_TOKENS = {"geo_country_code": ("NA",)}

_FIELD_OPTIONS = {"escape": '"', "multiLine": "true", "maxCharsPerColumn": "-1",
                  "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _relative_path(path: Column, folder: str) -> Column:
    """The path of a file below ``folder``."""
    root = re.sub(r"^\w+:/+", "/", folder.rstrip("/")) + "/"
    decoded = F.url_decode(path)
    return F.substr(decoded, F.locate(root, decoded) + F.lit(len(root)))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all CSV files under ``folder`` as text: ``source_file``,
    ``line_no`` (the record's place in its file, the header being 1) and
    ``record``.  Empty lines between records don't count."""
    lines = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", True)
             .option("pathGlobFilter", "*.csv").text(folder)
             .select(F.col("_metadata.file_path").alias("path"),
                     F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("seq"), "value",
                     (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit(""))))
                     .alias("quotes")))
    split = Window.partitionBy("path", "block").orderBy("seq")
    earlier = split.rowsBetween(Window.unboundedPreceding, -1)
    until_here = split.rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.withColumn("odd", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
    filled = ~F.col("value").isin("", "\r")
    for name, odd in (("outside", 0), ("inside", 1)):  # how the split may start
        lines = lines.withColumn(f"starts_{name}", (filled & (F.col("odd") == odd)).cast("int"))

    splits = lines.groupBy("path", "block").agg(
        F.sum("quotes").alias("all_quotes"), F.sum("starts_outside").alias("all_outside"),
        F.sum("starts_inside").alias("all_inside"))
    before = (Window.partitionBy("path").orderBy("block")
              .rowsBetween(Window.unboundedPreceding, -1))
    splits = splits.withColumn(
        "begins_inside", F.coalesce(F.sum("all_quotes").over(before), F.lit(0)) % 2 == 1)
    records = F.when(F.col("begins_inside"), F.col("all_inside")).otherwise(F.col("all_outside"))
    splits = splits.select("path", "block", "begins_inside",
                           F.coalesce(F.sum(records).over(before), F.lit(0)).alias("records_before"))

    starts = F.when(F.col("begins_inside"), F.col("starts_inside")).otherwise(F.col("starts_outside"))
    inside = (F.col("odd") == 1) != F.col("begins_inside")
    placed = (lines.join(splits, ["path", "block"])
              .withColumn("line_no", F.col("records_before") + F.sum(starts).over(until_here))
              .withColumn("whole", ~inside & (F.col("quotes") % 2 == 0))
              .where(inside | filled))
    whole = placed.where("whole").select("path", "line_no", F.col("value").alias("record"))
    parts = F.sort_array(F.collect_list(F.struct("block", "seq", "value")))
    joined = placed.where("NOT whole").groupBy("path", "line_no").agg(
        F.array_join(F.transform(parts, lambda part: part["value"]), "\n").alias("record"))
    return whole.unionByName(joined).select(
        _relative_path(F.col("path"), folder).alias("source_file"), "line_no",
        F.regexp_replace("record", r"\r\z", "").alias("record"))


def _column_names(header: str) -> list[str]:
    """Names in a header, told apart by number where one comes again."""
    names: list[str] = []
    for name in next(csv.reader([header.removeprefix("\ufeff")])):
        same = sum(n == name or n.rsplit("_", 1)[0] == name for n in names)
        names.append(f"{name}_{same + 1}" if name in names else name)
    return names


def _fields(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """The named fields of records, missing tokens as NULL and other text exact."""
    schema = ", ".join(f"c{i} string" for i in range(len(names)))
    parsed = F.from_csv("record", schema, _FIELD_OPTIONS)
    return records.select("source_file", "line_no", parsed.alias("_fields")).select(
        "source_file", "line_no",
        *[clean_text(F.col(f"_fields.c{i}"), KEPT_TOKENS.get(name, ())).alias(name)
          for i, name in enumerate(names)])


def read_any_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of all CSV files under ``folder`` with the columns that their
    headers name, plus ``source_file`` and ``line_no``.

    Columns whose name speaks of a date or timestamp and whose values read as
    such are typed; what does not parse there is NULL.  All others stay text.
    Files may differ in their columns; what a file lacks is NULL."""
    # Stored once: layouts, kinds of columns and rows are all read from records.
    records, _ = storage.materialize(read_records(spark, folder), fresh_folder(spark, "records"))
    headers = records.where("line_no = 1").select("source_file", F.col("record").alias("header"))
    layouts = sorted(row.header for row in headers.select("header").distinct().collect())
    if not layouts:
        return spark.createDataFrame([], "source_file string, line_no long")
    data = records.where("line_no > 1").join(headers, "source_file")
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        _fields(data.where(F.col("header") == F.lit(header)), _column_names(header))
        for header in layouts])
    readers: Mapping = {"date": parse_date, "timestamp": parse_datetime}
    found = detect_temporal_columns(rows.drop("source_file", "line_no"), "").collect()
    return rows.withColumns({row.column_name: readers[row.kind](F.col(f"`{row.column_name}`"))
                             for row in found})
