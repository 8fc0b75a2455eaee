"""The chart operator against a plain-Python count of the same rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlake.operators.charts import chart_dataset

ROWS = [
    (dt.datetime(2018, 12, 30, 23, 59), "a", 1.0),
    (dt.datetime(2018, 12, 31, 0, 0), "a", 2.0),
    (dt.datetime(2019, 1, 6, 12, 0), "b", 4.0),
    (dt.datetime(2019, 1, 7, 0, 0), "b", 8.0),
    (dt.datetime(2019, 1, 7, 0, 0), None, 16.0),
    (dt.datetime(2019, 3, 31, 0, 0), "a", 32.0),
    (dt.datetime(2019, 4, 1, 0, 0), "a", None),
]


def week_start(t: dt.datetime) -> dt.date:
    return (t - dt.timedelta(days=t.weekday())).date()


@pytest.fixture()
def df(spark):
    return spark.createDataFrame(ROWS, "at timestamp_ntz, kind string, value double")


def test_weeks_and_kinds_match_a_plain_count(df):
    got = [tuple(r) for r in chart_dataset(
        df, ["at", "kind"], {"n": F.count(F.lit(1)), "total": F.sum("value")},
        time_grain="week").collect()]
    counts = Counter((week_start(t), k) for t, k, _ in ROWS)
    totals = {}
    for t, k, v in ROWS:
        if v is not None:
            totals[(week_start(t), k)] = totals.get((week_start(t), k), 0.0) + v
    want = sorted(((w, k, n, totals.get((w, k))) for (w, k), n in counts.items()),
                  key=lambda r: (r[0], r[1] is not None, r[1] or ""))
    assert got == want


def test_quarter_filter_and_top_k(df):
    got = [tuple(r) for r in chart_dataset(
        df, ["at"], {"n": F.count(F.lit(1))}, time_grain="quarter",
        where=F.col("kind").isNotNull(), limit=1).collect()]
    assert got == [(dt.date(2019, 1, 1), 3)]
    got = [tuple(r) for r in chart_dataset(
        df, ["kind"], {"n": F.count(F.lit(1))}, where="value > 1", limit=5).collect()]
    assert got == [("a", 2), ("b", 2), (None, 1)]


def test_rejects_unknown_grain(df):
    with pytest.raises(ValueError):
        chart_dataset(df, ["at"], {"n": F.count(F.lit(1))}, time_grain="fortnight")
