"""Comparing and updating the stored progress table; names and e-mail addresses are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rostermill.operators import trends
from rostermill.operators.loading import PROGRESS_KEY, STORE_PROGRESS_COLUMNS
from rostermill.sources.tables import Tables
from tests.test_cases import  centers, ladder, row


def best(rows):
    """The row a load would take: highest rank, then greatest worksheet number, then the first one."""
    return max(enumerate(rows), key=lambda r: (r[1]["lvs"], r[1]["worksheet_no"] is not None, (r[1]["worksheet_no"] or "").encode(), -r[0]))[1]


def test_forecasts_beat_the_last_level_and_never_look_ahead(spark, root):
    store = Tables(spark, f"{root}/sf0.01").progress_store
    key = ["full_name", "email", "subject", "center", "progress_date"]
    out = trends.next_level_forecast(store).toPandas()
    past, coming = out[out.lvs.notna()], out[out.lvs.isna()]
    error = lambda guess: ((guess - past.lvs) ** 2).mean() ** 0.5
    assert error(past.forecast) <= 0.95 * error(past.prev_lvs) and out.forecast.notna().all() and not out.duplicated(key).any()
    latest = store.agg(F.max("progress_date")).first()[0]
    assert len(coming) == store.where(F.col("progress_date") == F.lit(latest)).select("full_name", "subject", "center").distinct().count()
    assert set(coming.progress_date) == {(latest.replace(day=28) + dt.timedelta(days=5)).replace(day=1)}
    # Other ranks from a day on leave all forecasts up to that day as they were.
    day = dt.date(2025, 6, 1)
    moved = store.withColumn("lvs", F.when(F.col("progress_date") >= F.lit(day), F.col("lvs") + 5).otherwise(F.col("lvs")))
    again = trends.next_level_forecast(moved).toPandas()
    until = lambda df: df[df.progress_date <= day].set_index(key).forecast.sort_index()
    assert len(until(out)) and (until(out) - until(again)).abs().max() < 1e-9
    assert trends.next_level_forecast(store.where(F.col("progress_date") >= F.lit(day))).where("forecast is null").isEmpty()
