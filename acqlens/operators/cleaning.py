"""Deduplication of repeated deliveries.

Each key keeps one whole raw row.  The preferred copy is the one that carries
a chosen field (a country for installs, an install id for revenue); ties are
broken by the remaining output columns, ascending with NULLs last, so the
survivor does not depend on row order or partitioning.  All NULL keys form one
group, as SQL's PARTITION BY does.

The rank-1 filter over ``row_number`` lets Spark plan a partial
``WindowGroupLimit`` before the shuffle, so a hot key (a test device or the
NULL group) reaches the exchange as one row per map partition.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acqlens.catalog import CLEAN_INSTALL_COLUMNS, CLEAN_REVENUE_COLUMNS


def preference_order(prefer_present: str, tie_breakers: Sequence[str]) -> list[Column]:
    """Sort keys: rows carrying ``prefer_present`` first, then ascending
    tie breakers with NULLs last."""
    return [F.col(prefer_present).isNull().asc()] + \
        [F.col(c).asc_nulls_last() for c in tie_breakers]


def keep_preferred(df: DataFrame, key: str, prefer_present: str,
                   tie_breakers: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per ``key`` (NULL keys together), chosen by preference."""
    order = preference_order(prefer_present, tie_breakers)
    w = Window.partitionBy(key).orderBy(*order)
    return (df.select(*columns)
            .withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1)
            .drop("_rank"))


INSTALL_TIE_BREAKERS = ["client", "geo_country_code", "client_version",
                        "network_id", "install_event_date"]
REVENUE_TIE_BREAKERS = ["user_install_id", "money_value_usd", "event_count",
                        "event_date"]


def dedupe_installs(installs: DataFrame) -> DataFrame:
    """One row per install id, preferring a copy with a country."""
    return keep_preferred(installs, "user_install_id", "geo_country_code",
                          INSTALL_TIE_BREAKERS, CLEAN_INSTALL_COLUMNS)


def dedupe_revenue(revenue: DataFrame) -> DataFrame:
    """One row per event id, preferring a copy with an install id."""
    return keep_preferred(revenue, "id", "user_install_id",
                          REVENUE_TIE_BREAKERS, CLEAN_REVENUE_COLUMNS)
