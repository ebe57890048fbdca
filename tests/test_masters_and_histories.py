"""Merged students, whole histories, load files, drafts and restated months; people in made-up reports are invented for the tests."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rostermill.operators import households, overviews
from rostermill.operators.loading import PROGRESS_KEY, STORE_PROGRESS_COLUMNS
from rostermill.operators.students import build_students, student_profile_history
from rostermill.plans import history
from rostermill.plans.monthly import MonthlyInputs, prepare_load_files
from rostermill.sources.tables import Tables
from tests import brute_reports as brute
from tests.test_cases import HEADER, LINE_SCHEMA, centers, ladder, report, row


def edits(a, b):
    last = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(last[j] + 1, new[-1] + 1, last[j - 1] + (x != y)))
        last = new
    return last[-1]


def test_children_equal_all_pairs(spark, root):
    t = Tables(spark, f"{root}/sf0.001")
    made_up = [("Zoe", "Ash", "2/2/12", 2), ("Zoe", "Ashe", "2/2/12", 2), ("Zoe", "Asheen", "2/2/12", 1), ("ZOE", "ASH", None, 1), ("Zoe", "Asher", "3/3/13", 1),
               ("Zed", "Ashe", "2/2/12", 5), (None, None, "2/2/12", 1), (None, None, "2/2/12", 1)]
    profiles = build_students(t.report_lines, t.centers, with_order=True).drop("ord")
    own = spark.createDataFrame([(f, l, f and f"{l}, {f}", born, None, f"tel {k}", "s", "z@x.test" if k < 7 else None, None, "c", n)
                                 for k, (f, l, born, n) in enumerate(made_up)], profiles.schema)
    profiles = profiles.unionByName(own)
    rows = [r.asDict() for r in profiles.collect()]
    group = list(range(len(rows)))
    for i, a in enumerate(rows):
        for j, b in enumerate(rows[:i]):
            if a["email"] is None or a["email"] != b["email"] or not a["full_name"] or not b["full_name"]:
                continue
            x, y = a["full_name"].lower(), b["full_name"].lower()
            if x == y or (a["dob_raw"] is not None and a["dob_raw"] == b["dob_raw"] and edits(x, y) <= 2):
                group = [group[i] if g == group[j] else g for g in group]
    wanted = Counter()
    for g in set(group):
        members = sorted((r for r, k in zip(rows, group, strict=True) if k == g), key=lambda r: (
            -r["lines"], r["last_name"] is not None, r["last_name"] or "", r["first_name"] is not None, r["first_name"] or ""))
        known = [next((m[c] for m in members if m[c] is not None), None) for c in ("dob_raw", "address", "tel", "source", "enrollment_date_raw", "center")]
        wanted[(*[members[0][c] for c in ("email", "first_name", "last_name", "full_name")], *known,
                tuple(sorted({m["full_name"] for m in members if m["full_name"]})), sum(m["lines"] for m in members))] += 1
    out = households.merge_students(profiles).collect()
    assert Counter((*r[:10], tuple(r[10]), r[11]) for r in out) == wanted
    assert any(len(r.spellings) > 2 for r in out) and len(out) < len(rows)


def test_history_moves_students_once_and_stores_no_progress(spark, centers, ladder, monkeypatch):
    lines = report(spark, "A Folder", "Report JAN 021525.xlsx", HEADER, [row(1, "E", "Doe", "Jan", "j@x.test", "EL1", "1")])
    inp = MonthlyInputs(spark.createDataFrame(lines, LINE_SCHEMA), centers, ladder, spark.createDataFrame([], "wrong_name string, right_name string"))
    monkeypatch.setattr(history, "materialize", lambda df: pytest.fail("stores whole rows"))
    history.load_history(inp)
    # Both choices, of a month's profile and of the first month, work on one deal of the profiles.
    profiles = history.monthly_profiles(inp)
    moved = lambda df: df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    assert moved(history.first_students(profiles)) == moved(profiles)


def test_profile_history_sorts_each_line_once(spark):
    """Address and phone part only after the lines are grouped by month, so a task doesn't sort two rows a line."""
    lines = report(spark, "A Folder", "Report JAN 021525.xlsx", HEADER, [row(1, "E", "Doe", "Jan", "j@x.test", "EL1", "1")])
    plan = student_profile_history(spark.createDataFrame(lines, LINE_SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    assert -1 < plan.rindex("Generate inline") < plan.rindex("min_by(")


def test_restated_months_equal_two_builds(spark, root, scratch_dir):
    d = f"{root}/sf0.001"
    lines = pq.read_table(f"{d}/report_lines.parquet")

    def published(r):
        month = brute.report_month(r["file_name"], r["file_name"].endswith(".xlsx"))
        after = month and dt.datetime(month.year + (month.month + 1) // 12, (month.month + 1) % 12 + 1, 1)
        return month is not None and r["landed_at"].replace(tzinfo=None) < after

    then = pa.Table.from_pylist([r for r in lines.to_pylist() if published(r)], lines.schema)
    pq.write_table(then, f"{scratch_dir}/report_lines.parquet")
    for name in ("centers", "level_ladder"):
        pq.write_table(pq.read_table(f"{d}/{name}.parquet"), f"{scratch_dir}/{name}.parquet")
    sides = []
    for folder in (scratch_dir, d):
        groups = {}
        for r in brute.build_progress(folder):
            groups.setdefault((r["center"], r["progress_date"]), []).append((r["full_name"], r["email"]))
        sides.append(groups)
    counts = {k: tuple(f(side.get(k, [])) for f in (len, lambda x: len(set(x))) for side in sides) for k in sides[0].keys() | sides[1].keys()}
    wanted = {k: c for k, c in counts.items() if c[0] != c[1] or c[2] != c[3]}
    t = Tables(spark, d)
    out = overviews.restated_months(t.report_lines, t.centers, t.level_ladder).collect()
    assert wanted and {(r[0], r[1]): tuple(r)[2:] for r in out} == wanted and len(out) == len(wanted)
