"""Salted many-to-one joins against the plain join."""

import pytest
from pyspark.sql import functions as F

from acqlens.operators.skew import hot_keys, many_to_one_join
from tests.helpers import assert_same_rows, spark_rows


def _tables(spark):
    many = ([(f"e{i}", "hot", i % 7) for i in range(600)] +       # one key owns most rows
            [(f"f{i}", f"k{i % 20}", i) for i in range(100)] +
            [("g1", None, 1), ("g2", None, 2), ("g3", "orphan", 3)] +
            [("dup", "hot", 1), ("dup", "hot", 1)])                 # exact repeated rows
    one = [("hot", 1000)] + [(f"k{i}", i) for i in range(20)] + [(None, -1)]
    return (spark.createDataFrame(many, "id string, k string, v bigint"),
            spark.createDataFrame(one, "k string, w bigint"))


def test_hot_keys_finds_keys_over_the_threshold(spark):
    many, _ = _tables(spark)
    assert [r.k for r in hot_keys(many, "k", share=0.1).collect()] == ["hot"]
    assert hot_keys(many, "k", share=0.9).count() == 0


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_equals_plain_join(spark, how):
    many, one = _tables(spark)
    plain = many.join(one, "k", how)
    salted = many_to_one_join(many, one, "k", how, share=0.1)
    assert salted.columns == plain.columns
    assert_same_rows(spark_rows(salted), spark_rows(plain))


def test_hot_key_rows_are_spread_over_several_tasks(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        many, one = _tables(spark)
        salted = many_to_one_join(many, one, "k", "inner", share=0.1)
        tasks = (salted.where(F.col("k") == "hot")
                 .select(F.spark_partition_id().alias("p")).distinct().count())
        plain_tasks = (many.join(one, "k").where(F.col("k") == "hot")
                       .select(F.spark_partition_id().alias("p")).distinct().count())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert plain_tasks == 1
    assert tasks > 1


def test_rejects_other_join_kinds(spark):
    many, one = _tables(spark)
    with pytest.raises(ValueError):
        many_to_one_join(many, one, "k", "full")


def test_salted_join_on_the_revenue_feed_with_its_test_device(spark, data_root):
    from acqlens import catalog
    from acqlens.operators.quality import install_first_seen
    folder = f"{data_root}/sf0.01"
    revenue = catalog.revenue_raw(spark, folder).where(F.col("user_install_id").isNotNull())
    seen = install_first_seen(catalog.installs_raw(spark, folder))
    assert hot_keys(revenue, "user_install_id", share=0.01).count() >= 1
    salted = many_to_one_join(revenue, seen, "user_install_id", "left", share=0.01)
    plain = revenue.join(seen, "user_install_id", "left")
    assert_same_rows(spark_rows(salted), spark_rows(plain))
