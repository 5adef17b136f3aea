"""Input tables and their schemas.

The typed tables ``installs_raw`` and ``revenue_raw`` hold installs and
revenue events as delivered, repeats included.  ``install_files`` and
``revenue_files`` hold raw delivered CSV lines with every field as text.
``report_configs`` holds stored report settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DateType, DecimalType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

MONEY = DecimalType(18, 6)

INSTALLS_SCHEMA = StructType([
    StructField("user_install_id", StringType()),
    StructField("client", LongType()),
    StructField("geo_country_code", StringType()),
    StructField("client_version", StringType()),
    StructField("network_id", LongType()),
    StructField("install_event_date", DateType()),
    StructField("install_event_timestamp", TimestampNTZType()),
])

REVENUE_SCHEMA = StructType([
    StructField("id", StringType()),
    StructField("user_install_id", StringType()),
    StructField("money_value_usd", MONEY),
    StructField("event_count", LongType()),
    StructField("event_date", DateType()),
    StructField("event_timestamp", TimestampNTZType()),
])

# Columns of the clean tables, in order.
CLEAN_INSTALL_COLUMNS = ["user_install_id", "client", "geo_country_code",
                         "client_version", "network_id", "install_event_date"]
CLEAN_REVENUE_COLUMNS = ["id", "user_install_id", "money_value_usd",
                         "event_count", "event_date"]

CLEAN_INSTALL_SCHEMA = StructType([f for f in INSTALLS_SCHEMA.fields
                                   if f.name in CLEAN_INSTALL_COLUMNS])
CLEAN_REVENUE_SCHEMA = StructType([f for f in REVENUE_SCHEMA.fields
                                   if f.name in CLEAN_REVENUE_COLUMNS])

# Delivered CSV layouts: the data columns of each file kind, all text.
INSTALL_CSV_COLUMNS = ["user_install_id", "client", "geo_country_code",
                       "client_version", "network_id", "install_event_date",
                       "install_event_timestamp"]
REVENUE_CSV_COLUMNS = ["id", "user_install_id", "money_value_usd",
                       "event_count", "event_date", "event_timestamp"]


def text_schema(columns) -> StructType:
    return StructType([StructField(c, StringType()) for c in columns])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def installs_raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "installs_raw")


def revenue_raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "revenue_raw")


def report_configs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "report_configs")


def install_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "install_files")


def revenue_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "revenue_files")
