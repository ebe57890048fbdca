"""Header lines are few, so what resolves them shares one read of the reports."""

from __future__ import annotations

import datetime as dt

from rostermill.sources.report_lines import header_lines


def test_header_lines_are_read_once(spark):
    rows = [("A", "Report JAN 021520.csv", k, [text], dt.datetime(2020, 2, day)) for day in (1, 2) for k, text in enumerate([f"Level {day}", "x"])]
    table = spark.createDataFrame(rows, "folder string, file_name string, line_no int, cells array<string>, landed_at timestamp")
    assert header_lines(table) is header_lines(table)
    assert [r["header"] for r in header_lines(table).collect()] == [["Level 2"]]
