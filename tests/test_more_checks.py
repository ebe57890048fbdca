"""Independent checks of the remaining queries: brute force, exact counts and reference SQL."""

from __future__ import annotations

import itertools
from collections import defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest

from rostermill.plans import queries as Q
from tests import brute_reports as B
from tests.test_reports_brute import _same


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clean_reports(spark, root, folder):
    _same(Q.clean_reports(spark, f"{root}/{folder}"), B.clean_reports(f"{root}/{folder}"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_coalesce_columns(spark, root, folder):
    _same(Q.coalesce_columns(spark, f"{root}/{folder}"), B.coalesce_columns(f"{root}/{folder}"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rejects_report(spark, root, folder):
    _same(Q.rejects_report(spark, f"{root}/{folder}"), B.rejects_report(f"{root}/{folder}"))


def test_skip_preamble(spark, root):
    _same(Q.skip_preamble(spark, f"{root}/sf0.001"), B.skip_preamble(f"{root}/sf0.001"))


def test_households_match_union_find(spark, root):
    d = f"{root}/sf0.1"
    students = pq.read_table(f"{d}/student_store.parquet").to_pylist()
    parent = {s["student_id"]: s["student_id"] for s in students}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_key = defaultdict(list)
    for s in students:
        email = (s["email"] or "").strip().lower()
        tel = "".join(ch for ch in (s["tel"] or "") if ch.isdigit())
        if email:
            by_key["e:" + email].append(s["student_id"])
        if len(tel) >= 7:
            by_key["t:" + tel].append(s["student_id"])
    for ids in by_key.values():
        for a, b in zip(ids, ids[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for sid in parent:
        groups[find(sid)].append(sid)
    want = {sid: (min(g), len(g)) for g in groups.values() for sid in g}
    got = {r["student_id"]: (r["household"], r["size"]) for r in Q.household_groups(spark, d).collect()}
    assert got == want


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_name_fix_candidates_match_all_pairs(spark, root):
    d = f"{root}/sf0.1"
    rows = pq.read_table(f"{d}/progress_store.parquet", columns=["center", "email", "full_name"]).to_pylist()
    counts = defaultdict(int)
    for r in rows:
        if r["email"] is not None:
            counts[(r["center"], r["email"].lower(), r["full_name"])] += 1
    groups = defaultdict(list)
    for (c, e, n) in counts:
        groups[(c, e)].append(n)
    want = {}
    for (c, e), names in groups.items():
        for a, b in itertools.combinations(sorted(set(names)), 2):
            dist = _lev(a.lower(), b.lower())
            if 1 <= dist <= 2:
                want[(c, e, a, b)] = (dist, counts[(c, e, a)], counts[(c, e, b)])
    got = {(r["center"], r["email"], r["name_a"], r["name_b"]): (r["distance"], r["rows_a"], r["rows_b"])
           for r in Q.name_fix_candidates(spark, d).collect()}
    assert got == want


ARRIVALS_SQL = {
    "report_coverage": """
      WITH f AS (SELECT DISTINCT folder, file_name, {month} AS m FROM lines),
      s AS (SELECT folder, min(m) lo, max(m) hi FROM f WHERE m IS NOT NULL GROUP BY folder)
      SELECT s.folder, g.month::DATE AS month, (SELECT count(*) FROM f WHERE f.folder = s.folder AND f.m = g.month) AS files
      FROM s, LATERAL (SELECT unnest(generate_series(s.lo, s.hi, INTERVAL 1 MONTH)) AS month) g""",
    "late_reports": """
      WITH f AS (SELECT folder, file_name, {month} AS m, min(landed_at) AS first_landed FROM lines GROUP BY ALL)
      SELECT folder, file_name, m AS report_month, first_landed,
             floor((epoch(first_landed) - epoch((m + INTERVAL 1 MONTH)::TIMESTAMP)) / 86400) AS days_late
      FROM f WHERE floor((epoch(first_landed) - epoch((m + INTERVAL 1 MONTH)::TIMESTAMP)) / 86400) > 45""",
    "resent_reports": """
      WITH c AS (SELECT folder, file_name, landed_at, list(line_no ORDER BY line_no) AS nos,
                        list(cells ORDER BY line_no) AS body FROM lines GROUP BY ALL)
      SELECT folder, file_name, count(*) AS copies, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
             count(DISTINCT (nos, body)) = 1 AS same_content
      FROM c GROUP BY folder, file_name HAVING count(*) > 1""",
}
MONTH_SQL = """make_date(2000 + CAST(substr(regexp_replace(file_name, '\\.[^.]*$', ''), -2) AS INTEGER)
   - CASE WHEN file_name LIKE '%.xlsx' AND {mn} = 12 THEN 1 ELSE 0 END, {mn}, 1)"""


@pytest.mark.parametrize("name", sorted(ARRIVALS_SQL))
def test_arrivals_match_sql(spark, root, name):
    d = f"{root}/sf0.01"
    up = "upper(regexp_replace(file_name, '\\.[^.]*$', ''))"
    mn = "CASE " + " ".join(f"WHEN contains({up}, '{t}') THEN {i}" for i, t in enumerate(
        ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"], 1)) + " END"
    ok = "regexp_matches(regexp_replace(file_name, '\\.[^.]*$', ''), '[0-9]{4}$')"
    month = f"CASE WHEN {ok} AND ({mn}) IS NOT NULL THEN {MONTH_SQL.format(mn=f'({mn})')} END"
    con = duckdb.connect()
    con.sql(f"CREATE VIEW lines AS SELECT * FROM read_parquet('{d}/report_lines.parquet')")
    con.sql("SET TimeZone = 'UTC'")
    from tests.compare import assert_same
    assert_same(getattr(Q, name)(spark, d), con, ARRIVALS_SQL[name].format(month=month))
