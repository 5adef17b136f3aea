"""Stored tables: day partitions, join layouts and extracts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType
from acqlens.catalog import CLEAN_INSTALL_COLUMNS
from acqlens.operators import storage
from acqlens.operators.cleaning import dedupe_installs, dedupe_revenue
from acqlens.operators.model import analysis_base
from acqlens.plans import incremental, jobs
from acqlens.session import fresh_folder
from tests.helpers import assert_same_rows, spark_rows

SCHEMA = StructType([StructField("k", StringType()), StructField("v", LongType()),
                     StructField("day", DateType())])


def _rows():
    busy = dt.date(2024, 4, 2)
    rows = [(f"k{i}", i, busy) for i in range(300)]
    rows += [("x", 1, dt.date(2024, 3, 31)), ("x", 1, dt.date(2024, 3, 31)),
             (None, None, None), ("y", 2, None), ("z", 3, dt.date(2024, 5, 1)),
             ("w", 4, dt.date(2024, 4, 30))]
    return rows


def test_store_by_day_round_trip_keeps_every_row(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    path = fresh_folder(spark, "by-day-test")
    storage.store_by_day(df, path, "day")
    back = storage.read_all_days(spark, path, SCHEMA)
    assert_same_rows(spark_rows(back), _rows())


def test_store_by_day_spreads_a_busy_day_over_several_tasks(spark):
    # With so small a target size, this day is as heavy as a large one is otherwise.
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    try:
        df = spark.createDataFrame(_rows(), SCHEMA)
        path = fresh_folder(spark, "by-day-files")
        storage.store_by_day(df.repartition(8), path, "day")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    busy = [f for f in os.listdir(f"{path}/day=2024-04-02") if f.endswith(".parquet")]
    assert len(busy) > 1


def test_read_days_returns_only_the_window(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    path = fresh_folder(spark, "by-day-window")
    storage.store_by_day(df, path, "day")
    got = storage.read_days(spark, path, "day", SCHEMA, dt.date(2024, 4, 1),
                            dt.date(2024, 4, 30))
    expected = [r for r in _rows()
                if r[2] is not None and dt.date(2024, 4, 1) <= r[2] <= dt.date(2024, 4, 30)]
    assert_same_rows(spark_rows(got), expected)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan


def test_bucketed_tables_join_without_exchange(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        root = fresh_folder(spark, "bucket-test")
        suffix = root.rsplit("-", 1)[-1]
        left = spark.createDataFrame(_rows(), SCHEMA)
        right = spark.createDataFrame([(f"k{i}", i * 10) for i in range(50)] + [(None, 0)],
                                      "k string, w bigint")
        a = storage.store_bucketed(left, f"left_{suffix}", f"{root}/left", "k", 8)
        b = storage.store_bucketed(right, f"right_{suffix}", f"{root}/right", "k", 8)
        joined = a.join(b, "k")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
        assert joined.count() == 50
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_rerun_replaces_a_table_and_a_failure_does_not(spark):
    first = spark.createDataFrame(_rows(), SCHEMA)
    table, rows = storage.publish(first, "publish_test")
    assert rows == len(_rows())
    other = spark.createDataFrame([("a", 1.5)], "k string, other double")
    storage.publish(other, "publish_test")
    assert_same_rows(spark_rows(spark.table("publish_test")), [("a", 1.5)])
    assert_same_rows(spark_rows(table), _rows())  # an open reader keeps its rows
    with pytest.raises(Exception, match="lost"):
        storage.publish(other.select(F.raise_error(F.lit("lost")).alias("k")), "publish_test")
    assert_same_rows(spark_rows(spark.table("publish_test")), [("a", 1.5)])


def test_base_reports_its_row_count(spark, data_root, caplog):
    with caplog.at_level("INFO", logger="acqlens"):
        base = jobs.build_analysis_base(spark, f"{data_root}/odd")
    assert f"analysis_base: {base.count()} rows" in caplog.messages
    jobs.build_analysis_base(spark, f"{data_root}/sf0.001")
    expected = jobs.analysis_base(spark, f"{data_root}/sf0.001")
    assert_same_rows(spark_rows(spark.table("analysis_base")), spark_rows(expected))


def test_join_layout_spreads_a_hot_key_and_joins_in_place(spark):
    many = spark.range(20_000).selectExpr(
        "if(id % 2 = 0, 'hot', if(id % 10 = 1, null, concat('k', id % 500))) k", "id v")
    one = spark.createDataFrame([("hot", 1), ("hot", 2), (None, 3), ("k1", 4), ("k3", 5), ("none", 6)],
                                "k string, w bigint")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left, right = storage.publish_join_layout(many, one, "k", ("layout_many", "layout_one"), 8)
        joined = left.join(right, ["k", "join_salt"])
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
        assert_same_rows(spark_rows(joined.select("k", "v", "w")), spark_rows(many.join(one, "k")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert_same_rows(spark_rows(left.select("k", "v")), spark_rows(many))
    assert_same_rows(spark_rows(right.where("join_salt = 0").select("k", "w")), spark_rows(one))
    buckets = left.groupBy(F.pmod(F.hash("k", "join_salt"), F.lit(8))).count().collect()
    assert max(b["count"] for b in buckets) < 2 * 20_000 / 8


KEYED = StructType([StructField("k", StringType()), StructField("v", LongType())])


def test_what_meets_only_a_table_not_yet_stored_is_not_read(spark, tmp_path):
    rows = str(tmp_path / "rows")
    spark.createDataFrame([("a", 1), (None, 2)], KEYED).write.parquet(rows)
    stored = storage.stored_or_empty(spark, str(tmp_path / "table"), KEYED)
    assert stored.schema == KEYED
    known = stored.join(spark.read.parquet(rows), "k", "left_semi")
    assert "Scan parquet" not in known._jdf.queryExecution().executedPlan().toString()
    assert known.collect() == []


def _files(path):
    return {os.path.join(folder, name) for folder, _, names in os.walk(path)
            for name in names if name.endswith(".parquet")}


def test_latest_version_of_each_key_wins(spark, tmp_path):
    path = str(tmp_path / "table")
    assert storage.read_latest(spark, path, ["k"], KEYED).count() == 0
    for rows in ([("a", 1), ("b", 2), (None, 3)], [("a", 9), (None, None)], [], [("c", 4)]):
        storage.replace_by_key(spark.createDataFrame(rows, KEYED), path)
    got = storage.read_latest(spark, path, ["k"], KEYED)
    assert_same_rows(spark_rows(got), [("a", 9), ("b", 2), (None, None), ("c", 4)])


def test_an_update_leaves_stored_files_alone(spark, tmp_path):
    path = str(tmp_path / "table")
    storage.replace_by_key(spark.range(1000).selectExpr("string(id) k", "id v"), path)
    before = {f: os.stat(f).st_mtime_ns for f in _files(path)}
    storage.replace_by_key(spark.createDataFrame([("5", 0)], KEYED), path)
    assert {f: os.stat(f).st_mtime_ns for f in before} == before
    assert len(_files(path) - set(before)) == 1


def test_a_failed_read_never_empties_a_table(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    rows = spark.createDataFrame([("a", 1), ("b", 2)], KEYED)
    storage.replace_by_key(rows, path)

    def unreachable(*args, **kwargs):
        raise OSError("the store does not answer")

    with monkeypatch.context() as broken:
        broken.setattr(type(spark.read), "parquet", unreachable)
        with pytest.raises(OSError):
            storage.replace_by_key(rows.limit(1), path)
    assert storage.read_latest(spark, path, ["k"], KEYED).count() == 2


def test_a_failed_write_loses_nothing(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.createDataFrame([("a", 1), ("b", 2)], KEYED)
    storage.replace_by_key(rows, path)
    broken = rows.selectExpr("k", "if(k = 'b', bigint(raise_error('lost')), v + 1) v")
    with pytest.raises(Exception, match="lost"):
        storage.replace_by_key(broken, path)
    got = storage.read_latest(spark, path, ["k"], KEYED)
    assert_same_rows(spark_rows(got), [("a", 1), ("b", 2)])


def test_days_merged_out_of_order_and_twice_end_alike(spark, tmp_path):
    seen = "k string, client bigint, country string, version string, network bigint, day string"
    first = [("a", 1, None, "1", 5, "2024-04-01"), (None, 1, "US", "1", 5, "2024-04-01")]
    second = [("a", 1, "DE", "1", 5, "2024-04-02"), ("b", 1, None, None, None, None)]
    days = [spark.createDataFrame(rows, seen).toDF(*CLEAN_INSTALL_COLUMNS)
            .withColumn("install_event_date", F.col("install_event_date").cast("date"))
            for rows in (first, second)]
    for name, order in [("forward", [0, 1]), ("backward", [1, 0, 0, 1])]:
        for day in order:
            incremental.merge_installs(str(tmp_path / name), days[day])
        got = incremental.read_installs(spark, str(tmp_path / name))
        assert_same_rows(spark_rows(got), [
            ("a", 1, "DE", "1", 5, dt.date(2024, 4, 2)), ("b", 1, None, None, None, None),
            (None, 1, "US", "1", 5, dt.date(2024, 4, 1))])
