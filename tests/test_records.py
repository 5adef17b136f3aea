"""CSV files of any layout, also where fields hold line breaks and files are split."""

import csv
import datetime as dt
import random

import pytest
from acqlens.sources.records import read_any_csv, read_records


def write(path, rows, end="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    with open(path, "w", newline="") as file:
        csv.writer(file, lineterminator=end).writerows(rows)


@pytest.mark.parametrize("split_bytes", ["64", "1000", "134217728"])
def test_records_of_split_files_equal_the_csv_module(spark, tmp_path, split_bytes):
    draw = random.Random(4)
    texts = ["plain", "a,b", 'say "no"', "two\nlines", '"\n\n"', "", "x\r\ny", "\n", "é 中"]
    rows = [["id", "note", "more"]] + [[str(i), *draw.choices(texts, k=2)] for i in range(300)]
    write(tmp_path / "a b" / "one.csv", rows)
    write(tmp_path / "two.csv", rows[:50])
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        found = read_records(spark, str(tmp_path)).collect()
        table = read_any_csv(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    for name, expected in (("a b/one.csv", rows), ("two.csv", rows[:50])):
        mine = sorted((r.line_no, r.record) for r in found if r.source_file == name)
        assert [n for n, _ in mine] == list(range(1, len(expected) + 1))
        parsed = [next(csv.reader(record.splitlines(keepends=True))) for _, record in mine]
        assert parsed == expected
        typed = sorted((r.line_no, r.id, r.note, r.more) for r in table if r.source_file == name)
        assert typed == [(i, *[v or None for v in row]) for i, row in enumerate(expected[1:], 2)]


def test_columns_come_from_headers_and_dates_from_names(spark, tmp_path):
    write(tmp_path / "x" / "1.csv", [
        ["geo_country_code", "Start Date", "seen_timestamp", "window_start", "update_by"],
        ["NA", "13/4/2024", "4/3/2024 7:05 PM", "2024-04-01", "NA"],
        ["null", "junk", "2024-04-03", "", "ann"]], end="\r\n")
    write(tmp_path / "x" / "2.csv", [["Start Date", "extra"], ["2024-05-01", " kept "]])
    (tmp_path / "x" / "3.csv").write_text("")
    rows = read_any_csv(spark, str(tmp_path / "x")).orderBy("source_file", "line_no").collect()
    assert [(r.geo_country_code, r["Start Date"], r.seen_timestamp, r.window_start, r.update_by, r.extra)
            for r in rows] == [
        ("NA", dt.date(2024, 4, 13), dt.datetime(2024, 4, 3, 19, 5), "2024-04-01", None, None),
        (None, None, dt.datetime(2024, 4, 3), None, "ann", None),
        (None, dt.date(2024, 5, 1), None, None, None, " kept ")]
