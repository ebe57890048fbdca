"""Inputs beyond what one pass or one time zone covers; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from rostermill.operators.arrivals import late_reports
from rostermill.operators.households import household_groups
from rostermill.operators.loading import typed_progress_batch
from rostermill.sources.csv_files import header_records, scan_reports


def test_a_long_chain_is_one_household(spark):
    rows = [(f"s{k:03d}", f"m{k // 2}@x.org", f"555000{(k + 1) // 2:04d}") for k in range(300)]
    out = household_groups(spark.createDataFrame(rows, "student_id string, email string, tel string")).collect()
    assert {(r.household, r.size) for r in out} == {("s000", 300)}


def test_wide_headers_are_read_whole(spark, scratch_dir):
    names = [f"h{k}" for k in range(150)]
    spark.createDataFrame([(",".join(names),)], "v string").coalesce(1).write.text(f"{scratch_dir}/wide/batch_file=a")
    assert header_records(spark, f"{scratch_dir}/wide", ["batch_file"]).first()["header"] == names


def test_columns_without_any_value_are_read(spark, scratch_dir):
    folder = f"{scratch_dir}/csv/folder=A/file_name=r.csv"
    os.makedirs(folder)
    with open(f"{folder}/f.csv", "w", encoding="utf-8") as f:
        f.write('h1,"h, 2",\n"a ""b"", c\nd",,\n,,\n1,2,3,4\n')
    out = scan_reports(spark, f"{scratch_dir}/csv").orderBy("row_no", "position").collect()
    assert [(r.row_no, r.position, r.header, r.value) for r in out] == [
        (n, k, [*["h1", "h, 2"], None, None][k], value) for n, row in enumerate([['a "b", c\nd', None, None, None], [None] * 4, list("1234")], 1)
        for k, value in enumerate(row)]


def test_lateness_counts_from_midnight_utc(spark):
    landed = dt.datetime(2025, 9, 1, 2, tzinfo=dt.timezone.utc)
    rows = [("A", "R A JUNE 070125.xlsx", 0, ["x"], landed)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    found = []
    try:
        for name in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", name)
            lines = spark.createDataFrame(rows, "folder string, file_name string, line_no int, cells array<string>, landed_at timestamp")
            found.append([r.days_late for r in late_reports(lines).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == [[62]] * 3


def test_progress_batches_may_lack_notes_and_student_id(spark):
    columns = "batch_file first_name last_name full_name email subject level lvs worksheet_no date center".split()
    batch = spark.createDataFrame([("a", 1, *["1"] * 10)], "batch_file string, row_no long, " + ", ".join(f"{c} string" for c in columns[1:]))
    row = typed_progress_batch(batch).first()
    assert row.notes is None and row.student_id is None and row.lvs == 1
