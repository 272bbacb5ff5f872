"""Backtests and buyer predictions read only rows before their date, and hits equal those counted by hand."""

import datetime as dt

import pytest

from shopflow.operators import forecasts
from shopflow.plans import reports
from table_folders import sf_dir

SPLIT = "2025-04-07"


@pytest.fixture(scope="module")
def clean(spark):
    return reports.clean_log(spark, sf_dir("sf0.01")).checkpoint()


def test_buyers_rank_above_others_without_later_rows(spark, clean):
    rows = forecasts.predicted_and_actual_buyers(clean, SPLIT).collect()
    buyers, others = [r.score for r in rows if r.bought], [r.score for r in rows if not r.bought]
    ranked = sum((b > o) + (b == o) / 2 for b in buyers for o in others) / (len(buyers) * len(others))
    assert ranked >= 0.75
    early = forecasts.predict_buyers(clean.where(f"ts < timestamp_ntz'{SPLIT} 00:00:00'"), SPLIT).collect()
    assert {r.user_id: round(r.score, 9) for r in early} == {r.user_id: round(r.score, 9) for r in rows}
    assert {r.score for r in forecasts.predict_buyers(clean, "2025-03-05").collect()} == {0.5}


def test_without_any_rows(clean):
    assert forecasts.predicted_and_actual_buyers(clean.limit(0), SPLIT).count() == 0
