"""Single steps of the report jobs against a plain restatement of their rules, and on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest
from rostermill.operators.ladder import ladder_validation
from rostermill.operators.loading import add_missing_columns
from rostermill.operators.reports import clean_reports
from rostermill.plans import queries as Q
from tests import brute_reports as brute
from tests.test_cases import HEADER, LINE_SCHEMA, report


@pytest.fixture
def data(root):
    return f"{root}/sf0.001"


def files(data):
    return {(r["folder"], r["file_name"]) for r in pq.read_table(f"{data}/report_lines.parquet", columns=["folder", "file_name"]).to_pylist()}


def test_months_are_read_once_a_file_not_once_a_line(spark, capsys):
    rows = report(spark, "LRN A", "LRN A JAN 021025.xlsx", HEADER, [["1"] * len(HEADER)])
    out = clean_reports(spark.createDataFrame(rows, LINE_SCHEMA))
    out.explain()
    assert "make_date" not in capsys.readouterr().out
    assert {r.report_month for r in out.collect()} == {dt.date(2025, 1, 1)}


def test_months_of_files(spark, data):
    stamp = {f: brute.report_month(f[1], False) for f in files(data)}
    out = {(r.folder, r.file_name): (r.month_no, r.year, r.report_month) for r in Q.report_month(spark, data).collect()}
    assert out == {f: (m and m.month, m and m.year, m) for f, m in stamp.items()}
    rolled = {(r.folder, r.file_name): (r.stamp_month, r.report_month) for r in Q.december_rollover(spark, data).collect()}
    assert rolled == {f: (m, brute.report_month(f[1], f[1].endswith(".xlsx"))) for f, m in stamp.items()}
    assert any(a != b for a, b in rolled.values())


def test_files_get_their_centre(spark, data):
    centers = brute.centers(data)
    out = sorted(map(tuple, Q.source_lineage(spark, data).collect()))
    assert out == sorted((*f, centers.get(f[0], "")) for f in files(data))


def test_one_month_of_progress(spark, data):
    month, rows = dt.date(2026, 1, 1), brute.build_progress(data)
    out = Q.target_month(spark, data)
    wanted = Counter(tuple(r[c] for c in out.columns) for r in rows if r["progress_date"] == month)
    assert wanted and Counter(map(tuple, out.collect())) == wanted


def test_known_names_are_fixed_once(spark, data):
    fixes = {r["wrong_name"]: r["right_name"] for r in pq.read_table(f"{data}/name_fixes.parquet").to_pylist()}
    rows, out = brute.build_progress(data), Q.known_name_fixes(spark, data)
    wanted = Counter(tuple(fixes.get(r[c], r[c]) if c == "full_name" else r[c] for c in out.columns) for r in rows)
    assert Counter(map(tuple, out.collect())) == wanted
    plain = Q.project_output(spark, data)
    assert Counter(map(tuple, plain.collect())) == Counter(tuple(r[c] for c in plain.columns) for r in rows)


def test_ladder_problems(spark):
    rows = [("EA1", "1"), (" ea1 ", "1"), ("EB1", "x"), ("EC1", "3"), ("ED1", "3.0"), ("MC1", "3"), ("MD1", None)]
    out = ladder_validation(spark.createDataFrame(rows, "level string, lvs_value string")).collect()
    assert {r.level: r.problem for r in out} == {"EA1": "duplicate_code", " ea1 ": "duplicate_code", "EB1": "bad_rank", "EC1": "shared_rank",
                                                 "ED1": "shared_rank", "MC1": None, "MD1": "bad_rank"}


def test_absent_columns_are_added_empty(spark):
    table = spark.createDataFrame([(1, "x"), (2, None)], "a int, notes string")
    out = add_missing_columns(table, ["notes", "student_id"])
    assert dict(out.dtypes) == {"a": "int", "notes": "string", "student_id": "string"}
    assert sorted(map(tuple, out.collect())) == [(1, "x", None), (2, None, None)]
