"""The report pipeline against a file-at-a-time plain-Python restatement of its rules."""

from __future__ import annotations

import pytest

from rostermill.operators.ladder import LadderConflict
from rostermill.plans import queries as Q
from tests import brute_reports as B
from tests.compare import _key, _norm


def _rows(dicts, cols):
    return sorted((tuple(_norm(d[c]) for c in cols) for d in dicts), key=_key)


def _same(df, expected):
    cols = df.columns
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=_key)
    want = _rows(expected, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark {g}\n brute {w}"


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_build_progress(spark, root, folder):
    _same(Q.build_progress(spark, f"{root}/{folder}"), B.build_progress(f"{root}/{folder}"))


def test_build_progress_fails_on_conflicting_ladder(spark, root):
    # The odd tables carry a ladder code listed twice with different ranks.
    with pytest.raises(LadderConflict):
        Q.build_progress(spark, f"{root}/odd")


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_union_reports(spark, root, folder):
    _same(Q.union_reports(spark, f"{root}/{folder}"), B.union_reports(f"{root}/{folder}"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_build_students(spark, root, folder):
    _same(Q.build_students(spark, f"{root}/{folder}"), B.build_students(f"{root}/{folder}"))
