"""Each query with reference SQL must return exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from rostermill.operators import  patches
from rostermill.plans import queries as Q
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_parse_dates_matches_reference_sql(spark, root, folder):
    data_dir = f"{root}/{folder}"
    df = Q.parse_dates(spark, data_dir)
    assert_same(df, duck(data_dir), patches.PARSE_DATES_SQL,
                ["batch_file", "row_no", "dob_raw", "dob", "enrollment_date_raw", "enrollment_date"])
