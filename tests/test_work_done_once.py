"""Rows that several steps need are worked out once, and what moves is small."""

import dataclasses
import datetime as dt
import re
from decimal import Decimal

from acqlens.catalog import INSTALLS_SCHEMA, REVENUE_SCHEMA
from acqlens.config import DEFAULT_CONFIG
from acqlens.operators import learning, quality

DAY = dt.date(2024, 4, 3)


def _counted(spark, df):
    """``df``, and how many of its rows were worked out so far."""
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    return df.mapInPandas(count, df.schema), seen


def test_payer_fit_works_out_its_rows_once(spark, tmp_path):
    rows = [(f"{i % 3}", f"v{i % 2}", i % 4, DAY, float(i % 2)) for i in range(40)]
    training, seen = _counted(spark, spark.createDataFrame(
        rows, "geo_country_code string, client_version string, network_id long, "
              "install_event_date date, label double"))
    learning.fit_payer_model(training, str(tmp_path / "model"))
    assert seen.value == len(rows)


def test_ltv_forecast_works_out_its_rows_once(spark):
    days = (dt.date(2024, 1, 5), dt.date(2024, 6, 5))
    rows = [(f"u{i}", i % 4, days[i % 2], float(i), 2.0 * i) for i in range(40)]
    installs, seen = _counted(spark, spark.createDataFrame(
        rows, "user_install_id string, network_id long, install_event_date date, "
              "early_revenue double, horizon_revenue double"))
    got = learning.forecast_ltv(installs, dt.date(2024, 1, 1), dt.date(2024, 3, 31),
                                dt.date(2024, 6, 1), dt.date(2024, 6, 30)).collect()
    assert sum(r.installs for r in got) == 20
    assert seen.value == len(rows)


def test_network_clusters_work_out_the_base_once(spark):
    rows = [(f"u{i}", "US", "1", i % 5, DAY, Decimal(i)) for i in range(40)]
    base, seen = _counted(spark, spark.createDataFrame(
        rows, "user_install_id string, geo_country_code string, client_version string, "
              "network_id long, install_event_date date, revenue decimal(38,6)"))
    assert len(learning.network_clusters(base, DEFAULT_CONFIG).collect()) == 5
    assert seen.value == len(rows)


def test_audit_keeps_no_figures_per_id(spark):
    audit = quality.quality_audit(spark.createDataFrame([], INSTALLS_SCHEMA), spark.createDataFrame(
        [("e", None, Decimal(1), 1, DAY, None)], REVENUE_SCHEMA))
    plan = audit._jdf.queryExecution().sparkPlan().toString()
    per_id = re.findall(r"Aggregate\(keys=\[id#\d+\].*", plan)
    assert per_id and not any("sum(" in line for line in per_id)
    assert audit.count() == 12
