"""Merges into stored tables: what is gone loses its row, what did not change is not written, and replays change nothing."""

import datetime as dt
import decimal
import os
from shopflow.schema import BEHAVIOR_CODES_SCHEMA, PARTNER_EVENTS_SCHEMA
from shopflow.streaming import partner


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def files_below(folder):
    return {os.path.join(root, name) for root, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_deliveries_merge_by_event(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(partner, "MERGE_EVERY", 2)
    at = lambda minute: dt.datetime(2025, 3, 10, 12, minute, tzinfo=dt.timezone.utc)
    codes = spark.createDataFrame([("cart", "cart", ""), ("order", "buy", ""), ("refund", None, "")], BEHAVIOR_CODES_SCHEMA)
    batch = lambda *sent: spark.createDataFrame([(i, 1, 1, 1, action, at(0), at(minute), None) for i, action, minute in sent], PARTNER_EVENTS_SCHEMA)
    found = lambda: [(r["event_id"], r["behavior"]) for r in sorted(partner.partner_table(spark, scratch_dir, codes).collect())]
    partner.merge_deliveries(batch((1, "cart", 1), (2, "cart", 5), (25, "cart", 1)), 0, scratch_dir)
    assert found() == [(1, "cart"), (2, "cart"), (25, "cart")]
    news = batch((1, "order", 2), (2, "order", 3), (3, "order", 3))  # the second is older than what is stored
    partner.merge_deliveries(news, 1, scratch_dir)
    assert found() == [(1, "buy"), (2, "cart"), (3, "buy"), (25, "cart")]
    partner.merge_deliveries(news, 1, scratch_dir)  # a replay
    assert found() == [(1, "buy"), (2, "cart"), (3, "buy"), (25, "cart")]
    partner.merge_deliveries(batch((1, "refund", 9)), 2, scratch_dir)
    for number in range(3, 12):  # old deliveries cannot bring the row back, whatever was merged in between
        partner.merge_deliveries(batch((1, "order", 8), (30 + number, "cart", 1)), number, scratch_dir)
        assert found() == [(2, "cart"), (3, "buy"), (25, "cart"), *[(30 + n, "cart") for n in range(3, number + 1)]]
    places = {name.split("/")[-2] for name in files_below(f"{scratch_dir}/recent")}
    assert len(places) == 4 and {name.split("/")[-2] for name in files_below(f"{scratch_dir}/table")} == {"place=0", "place=1"}
