"""The base by delivery day: taken in at once, day by day, and after a failure."""

import pytest
from pyspark.sql import functions as F

from acqlens import catalog
from acqlens.config import DEFAULT_CONFIG
from acqlens.operators.cleaning import dedupe_installs, dedupe_revenue
from acqlens.operators.delivery import delivery_day
from acqlens.operators.model import analysis_base
from acqlens.plans import base_upkeep


def through(lines, day):
    return lines.where(delivery_day(F.col("source_file")) <= F.lit(day))


@pytest.fixture(scope="module")
def feeds(spark, data_root):
    folder = f"{data_root}/odd"
    return catalog.install_files(spark, folder), catalog.revenue_files(spark, folder)


def test_no_new_files_change_nothing(spark, feeds, tmp_path):
    base_upkeep.take_in(spark, *feeds, str(tmp_path), DEFAULT_CONFIG)
    before = {f: f.stat().st_mtime_ns for f in tmp_path.rglob("*")}
    assert base_upkeep.take_in(spark, *feeds, str(tmp_path), DEFAULT_CONFIG) == 0
    assert {f: f.stat().st_mtime_ns for f in tmp_path.rglob("*")} == before


def test_history_of_empty_feeds(spark, feeds):
    empty = [lines.where("false") for lines in feeds]
    assert base_upkeep.settling_report(*empty, DEFAULT_CONFIG).count() == 0
