"""Header-level queries and profile history against the plain-Python restatement."""

from __future__ import annotations

import pytest

from rostermill.plans import queries as Q
from tests import brute_reports as B
from tests.test_reports_brute import _same

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_header_aliases(spark, root, folder):
    _same(Q.header_aliases(spark, f"{root}/{folder}"), B.header_aliases(f"{root}/{folder}"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_header_patterns(spark, root, folder):
    _same(Q.header_patterns(spark, f"{root}/{folder}"), B.header_patterns(f"{root}/{folder}"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_optional_columns(spark, root, folder):
    _same(Q.optional_columns(spark, f"{root}/{folder}"), B.optional_columns(f"{root}/{folder}"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_skip_incomplete_reports(spark, root, folder):
    _same(Q.skip_incomplete_reports(spark, f"{root}/{folder}"), B.skip_incomplete(f"{root}/{folder}"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_student_profile_history(spark, root, folder):
    _same(Q.student_profile_history(spark, f"{root}/{folder}"), B.profile_history(f"{root}/{folder}"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_unknown_level_codes(spark, root, folder):
    _same(Q.unknown_level_codes(spark, f"{root}/{folder}"), B.unknown_level_codes(f"{root}/{folder}"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_unparsed_dates(spark, root, folder):
    _same(Q.unparsed_dates(spark, f"{root}/{folder}"), B.unparsed_dates(f"{root}/{folder}"))
