"""Comparison helpers for tests: results as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb

TABLES = ["installs_raw", "revenue_raw", "install_files", "revenue_files", "report_configs"]


def norm_value(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, Decimal):
        return (1, "0" if v == 0 else f"{v.normalize():f}")
    if isinstance(v, float):
        if v == 0:
            return (1, "0")
        return (1, f"{v:.10g}")
    if isinstance(v, int):
        return (1, str(v))
    if isinstance(v, (list, tuple)):
        return (1, tuple(norm_value(x) for x in v))
    if isinstance(v, dt.datetime):
        return (1, v.replace(microsecond=v.microsecond).isoformat(sep=" "))
    return (1, str(v))


def norm_rows(rows):
    return sorted(tuple(norm_value(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(sql: str, folder: str, tables=TABLES):
    con = duckdb.connect()
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql(sql).fetchall(), con.sql(sql).columns


def assert_same_rows(actual, expected, limit=5):
    a, e = norm_rows(actual), norm_rows(expected)
    if a == e:
        return
    extra = [r for r in a if r not in e][:limit]
    missing = [r for r in e if r not in a][:limit]
    raise AssertionError(
        f"{len(a)} rows vs {len(e)} expected\nunexpected: {extra}\nmissing: {missing}")
