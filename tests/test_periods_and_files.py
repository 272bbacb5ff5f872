"""Trends by day and month, heatmaps by date, histograms of user measures, and CSV files, on made-up rows."""

import datetime as dt
import os

import pytest

from shopflow.operators import funnels, traffic
from shopflow.schema import CANONICAL_SCHEMA


def at(month, day, hour=9):
    return dt.datetime(2025, month, day, hour)


@pytest.fixture()
def clean(spark):
    rows = [
        (1, "buy", at(3, 30)), (1, "buy", at(3, 31)), (1, "pv", at(4, 1)),
        (2, "buy", at(3, 31, 23)), (2, "buy", at(4, 1, 0)), (3, "pv", at(3, 30)),
    ]
    return spark.createDataFrame([(user, 10, 100, code, ts, None) for user, code, ts in rows], CANONICAL_SCHEMA)


def rows_of(df):
    return sorted(tuple(row) for row in df.collect())


def test_repurchase_by_month_and_day(clean):
    march, april = dt.date(2025, 3, 1), dt.date(2025, 4, 1)
    assert rows_of(funnels.repurchase_trend(clean, "month_start")) == [(march, 2, 1, 0.5), (april, 1, 0, 0.0)]
    assert rows_of(funnels.repurchase_trend_cumulative(clean, period="month_start")) == [(march, 2, 1, 0.5), (april, 2, 2, 1.0)]
    days = [dt.date(2025, 3, 30), dt.date(2025, 3, 31), april]
    assert rows_of(funnels.repurchase_trend_cumulative(clean, period="event_date")) == [
        (days[0], 1, 0, 0.0), (days[1], 2, 1, 0.5), (days[2], 2, 2, 1.0)
    ]


def test_heatmap_by_date_has_every_hour(clean):
    found = rows_of(traffic.date_hour_heatmap(clean))
    assert len(found) == 3 * 24
    assert [row for row in found if row[2]] == [
        (dt.date(2025, 3, 30), 9, 2, 1), (dt.date(2025, 3, 31), 9, 1, 1), (dt.date(2025, 3, 31), 23, 1, 1),
        (dt.date(2025, 4, 1), 0, 1, 1), (dt.date(2025, 4, 1), 9, 1, 0),
    ]


def test_histograms_of_other_measures(clean):
    assert rows_of(traffic.activity_histogram(clean, 1, traffic.purchases())) == [(0, 1, 1), (2, 3, 2)]
    assert rows_of(traffic.activity_histogram(clean, 2, traffic.active_days())) == [(0, 2, 1), (2, 4, 2)]
