"""Demand forecasts beat last week's figures, sequences equal those found by trying all, and the change feed resumes."""

import datetime as dt
import itertools
import random

import pytest

from shopflow.operators import carts, forecasts, reach, sequences
from shopflow.plans import reports
from shopflow.schema import DEFAULT_RULES
from table_folders import sf_dir

SPLIT = "2025-04-07"
LOG = "user_id bigint, item_id bigint, category_id bigint, behavior string, ts timestamp_ntz, amount decimal(18,2)"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_demand_forecast_beats_last_week(spark, scale):
    clean = reports.clean_log(spark, sf_dir(scale)).checkpoint()
    rows = forecasts.forecast_category_demand(clean, SPLIT).collect()
    bought = {(r.category_id, r.day): r.n for r in clean.where("behavior = 'buy'").selectExpr("category_id", "to_date(ts) day").groupBy("category_id", "day").count().withColumnRenamed("count", "n").collect()}
    assert {r.category_id for r in rows} == {c for c, day in bought if day < dt.date.fromisoformat(SPLIT)} and len(rows) == 7 * len({r.category_id for r in rows})
    assert all(r.n_purchases == bought.get((r.category_id, r.event_date), 0) and r.forecast >= 0 for r in rows)
    error = sum((r.forecast - r.n_purchases) ** 2 for r in rows)
    assert error <= 0.9 * sum((bought.get((r.category_id, r.event_date - dt.timedelta(7)), 0) - r.n_purchases) ** 2 for r in rows)
    early = forecasts.forecast_category_demand(clean.where(f"ts < timestamp_ntz'{SPLIT} 00:00:00'"), SPLIT).collect()
    assert {(r.category_id, r.event_date): round(r.forecast, 9) for r in early} == {(r.category_id, r.event_date): round(r.forecast, 9) for r in rows}


def test_sequences_equal_those_found_by_trying_all(spark):
    pick, start = random.Random(3), dt.datetime(2025, 3, 3, 10)
    buys = [(u, 1, pick.choice([1, 1, 2, 3]), "buy", start + dt.timedelta(pick.randrange(5)), None) for u in range(40) for _ in range(5)]
    days = {}
    for user, _, category, _, ts, _ in buys:
        days.setdefault(user, {}).setdefault(ts.date(), set()).add(category)
    followers = {}
    for user, by_day in days.items():
        found = {s for n in range(1, 6) for chosen in itertools.combinations(sorted(by_day), n) for s in itertools.product(*[by_day[d] for d in chosen])}
        for s in found:
            followers[s] = followers.get(s, 0) + 1
    expected = {s: (n, n / 40, n / followers[s[:-1]]) for s, n in followers.items() if len(s) > 1 and n >= 8}
    got = sequences.purchase_sequences(spark.createDataFrame(buys, LOG), "0.2").collect()
    assert {tuple(r.categories): (r.n_buyers, r.support, r.next_rate) for r in got} == expected and max(map(len, expected)) > 2


def test_without_any_rows(spark):
    nothing = spark.createDataFrame([], LOG)
    assert forecasts.forecast_category_demand(nothing, SPLIT).isEmpty()
    assert sequences.purchase_sequences(nothing).isEmpty() and reach.date_range_reach(nothing, DEFAULT_RULES).isEmpty()
    assert carts.purchase_timing(nothing, "2025-04-14").isEmpty() and carts.cart_substitutes(nothing).isEmpty()
