"""Streams that keep no state per event or install id."""

import datetime as dt
from decimal import Decimal

from acqlens.catalog import INSTALLS_SCHEMA, REVENUE_SCHEMA
from acqlens.streaming import installs

AT = dt.datetime(2024, 4, 1, 12)


def deliver(spark, source, *rows):
    table = [(key, install, Decimal(usd), count, AT.date(), AT) for key, install, usd, count in rows]
    spark.createDataFrame(table, REVENUE_SCHEMA).coalesce(1).write.mode("append").parquet(source)


def deliver_installs(spark, source, *rows):
    table = [(key, 174, "US", "1", network, at and at.date(), at) for key, network, at in rows]
    spark.createDataFrame(table, INSTALLS_SCHEMA).coalesce(1).write.mode("append").parquet(source)


def test_hourly_installs_add_up_over_batches_and_a_new_checkpoint(spark, tmp_path):
    source, table = str(tmp_path / "source"), str(tmp_path / "table")
    hour, late = AT.replace(minute=0), AT - dt.timedelta(hours=5)
    assert installs.read_hourly_installs(spark, table).count() == 0
    for rows in ([("a", 1, AT), ("a", 1, AT), (None, 1, AT), ("b", None, AT)], [("c", 1, None), ("c", 1, late)]):
        deliver_installs(spark, source, *rows)
    installs.run_hourly_installs(spark, source, table, str(tmp_path / "first"))
    # Files that wait together are one batch.
    assert spark.read.parquet(f"{table}/batches").count() == 1
    deliver_installs(spark, source, ("a", 1, AT), ("d", 1, late), (None, None, late))
    for checkpoint in ("first", "second", "second"):
        installs.run_hourly_installs(spark, source, table, str(tmp_path / checkpoint))
        got = {(r.network_id, r.hour): (r.installs, r.distinct_ids)
               for r in installs.read_hourly_installs(spark, table).collect()}
        assert got == {(1, hour): (4, 1), (None, hour): (1, 1), (1, late): (2, 2), (None, late): (1, 0)}
        assert not (tmp_path / checkpoint / "state").exists()


def test_hourly_installs_count_a_replayed_batch_once(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / name) for name in ("source", "table", "checkpoint"))
    deliver_installs(spark, source, ("a", 1, AT), ("b", 1, AT))
    installs.run_hourly_installs(spark, source, table, checkpoint)
    # Without its note that the batch is done, the stream takes it again.
    for note in (tmp_path / "checkpoint" / "commits").iterdir():
        note.unlink()
    installs.run_hourly_installs(spark, source, table, checkpoint)
    assert spark.read.parquet(f"{table}/counts").count() == 4
    assert [(r.installs, r.distinct_ids) for r in installs.read_hourly_installs(spark, table).collect()] == [(2, 2)]


def test_hourly_installs_outlast_files_that_a_new_checkpoint_misses(spark, tmp_path):
    table = str(tmp_path / "table")
    for source, rows in (("old", [("a", 1, AT), ("a", 1, AT), ("b", 1, AT)]), ("new", [("a", 1, AT)])):
        deliver_installs(spark, str(tmp_path / source), *rows)
        installs.run_hourly_installs(spark, str(tmp_path / source), table, str(tmp_path / f"{source}-checkpoint"))
    assert [(r.installs, r.distinct_ids) for r in installs.read_hourly_installs(spark, table).collect()] == [(2, 2)]
