"""Joins with hot keys give the plain join's rows, and analyses built on them are unchanged.

The log below is made up for the test: user 7 and item 3 hold most rows, so
with lowered thresholds they are treated as hot keys.
"""

import pytest
from pyspark.sql import functions as F

from shopflow.operators import funnels, joins


def _skewed_rows(spark, n=6000):
    codes = F.array(*[F.lit(b) for b in ("pv", "fav", "cart", "buy")])
    return spark.range(n).select(
        F.when(F.col("id") % 3 != 0, F.lit(7)).otherwise(F.col("id") % 50).cast("bigint").alias("user_id"),
        F.when(F.col("id") % 2 == 0, F.lit(3)).otherwise(F.col("id") % 29).cast("bigint").alias("item_id"),
        (F.col("id") % 5).cast("bigint").alias("category_id"),
        F.element_at(codes, ((F.col("id") * 7 + F.col("id") / 11) % 4 + 1).cast("int")).alias("behavior"),
        F.timestamp_seconds((F.col("id") * 7919) % 86400).cast("timestamp_ntz").alias("ts"),
    )


@pytest.fixture
def low_thresholds(monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_MIN_ROWS", 100)
    monkeypatch.setattr(joins, "HOT_KEY_MIN_SHARE", 0.05)


def test_hot_keys_found_and_bounded(spark, low_thresholds):
    rows = _skewed_rows(spark)
    hot = joins.hot_keys(rows, ["user_id"])
    assert hot is not None
    assert {r.user_id for r in hot.collect()} == {7}
    assert joins.hot_keys(rows, ["user_id"], min_rows=10**9) is None


def test_lookup_join_equals_plain_join(spark, low_thresholds):
    rows = _skewed_rows(spark)
    lookup = rows.groupBy("item_id").agg(F.min("ts").alias("first_ts"), F.count(F.lit(1)).alias("n"))
    got = joins.lookup_join(rows, lookup, ["item_id"])
    plain = rows.join(lookup, ["item_id"])
    assert joins.hot_keys(rows, ["item_id"]) is not None
    assert got.count() == rows.count()
    assert sorted(map(tuple, got.select(*plain.columns).collect())) == sorted(map(tuple, plain.collect()))


def test_ordered_funnel_unchanged_by_hot_keys(spark, monkeypatch):
    rows = _skewed_rows(spark)
    plain = funnels.ordered_funnel(rows).collect()
    monkeypatch.setattr(joins, "HOT_KEY_MIN_ROWS", 100)
    monkeypatch.setattr(joins, "HOT_KEY_MIN_SHARE", 0.05)
    split = funnels.ordered_funnel(rows).collect()
    assert sorted(map(tuple, split)) == sorted(map(tuple, plain))
    assert any(r.n > 0 for r in plain if r.step == 3)
