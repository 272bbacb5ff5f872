"""Ordered funnels of keys whose first and last times alone do not tell how far they came."""

from __future__ import annotations

import datetime
import itertools

from pyspark.sql import functions as F

from shopflow.operators.funnels import steps_reached


def steps_by_hand(events: tuple[str, ...]) -> int:
    """Walk through events in order of time; each may be any step."""
    reached = 0
    for behavior in events:
        if behavior in (("pv",), ("fav", "cart"), ("buy",), ())[reached]:
            reached += 1
    return reached


def test_every_order_of_events(spark):
    start = datetime.datetime(2025, 3, 3)
    orders = [o for n in range(1, 6) for o in itertools.product(("pv", "cart", "buy"), repeat=n)]
    rows = [(user, b, start + datetime.timedelta(hours=i)) for user, order in enumerate(orders) for i, b in enumerate(order)]
    table = spark.createDataFrame(rows, "user_id long, behavior string, ts timestamp_ntz")
    found = {r["user_id"]: r["reached"] for r in steps_reached(table, ("user_id",)).collect()}
    assert found == {user: steps_by_hand(order) for user, order in enumerate(orders)}


def test_equal_times_count_as_in_order(spark):
    table = spark.sql("select 1L user_id, behavior, timestamp_ntz'2025-03-03' ts from values ('buy'), ('fav'), ('pv') t(behavior)")
    assert steps_reached(table, ("user_id",)).select(F.max("reached")).first()[0] == 3
