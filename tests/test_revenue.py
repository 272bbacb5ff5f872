"""Partner revenue net of refunds: hand-checked rows and agreement with the bound partner table."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from shopflow.operators import revenue
from shopflow.schema import BEHAVIOR_CODES_SCHEMA, PARTNER_EVENTS_SCHEMA

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 3, 10, 2, 0, tzinfo=UTC)  # 10:00 on 2025-03-10 shop-local (UTC+8)
LATE_EVENING = dt.datetime(2025, 3, 10, 20, 0, tzinfo=UTC)  # 04:00 on 2025-03-11 shop-local
HOUR = dt.timedelta(hours=1)


def _codes(spark):
    rows = [
        ("view", "pv", "item shown"),
        ("add_to_cart", "cart", "added to cart"),
        ("order", "buy", "order placed"),
        ("refund", None, "refund"),
    ]
    return spark.createDataFrame(rows, BEHAVIOR_CODES_SCHEMA)


def _feed(spark):
    # Made-up deliveries, one case per event id.
    def d(event_id, action, sent, attrs, member=1, occurred=T0):
        return (event_id, member, 100 + event_id, 7, action, occurred, sent, attrs)

    rows = [
        d(1, "order", T0, '{"price":"10.00","qty":"2"}'),
        d(1, "refund", T0 + HOUR, '{"channel":"app"}'),  # order turned into a refund
        d(2, " ORDER ", T0, '{"price":"5.50"}'),  # code needs trimming and lower-casing
        d(3, "add_to_cart", T0, "{}"),
        d(3, "order", T0 + HOUR, '{"price":"7","qty":"3"}'),  # cart turned into an order
        d(4, "order", T0, '{"price":"100"}'),
        d(4, "add_to_cart", T0 + HOUR, "{}"),  # order turned into a cart: no longer an order
        d(5, "refund", T0, "{}"),  # refund with no order of the same event
        d(6, "order", T0, "not json"),  # an order without a readable price
        d(7, "order", T0, '{"price":"1"}', member=-1),  # invalid member
        d(8, "order", LATE_EVENING, '{"price":"3"}', occurred=LATE_EVENING),
        d(8, "refund", LATE_EVENING + HOUR, "{}", occurred=LATE_EVENING),
        d(8, "refund", LATE_EVENING + 2 * HOUR, "{}", occurred=LATE_EVENING),
        d(9, "order", T0, '{"price":"4"}'),
        d(9, "order", T0, '{"price":"4"}'),  # plain redelivery
        d(10, "order", T0, '{"price":"9"}', occurred=dt.datetime(2025, 1, 1, tzinfo=UTC)),  # outside window
    ]
    return spark.createDataFrame(rows, PARTNER_EVENTS_SCHEMA)


def test_refund_adjusted_revenue_by_hand(spark):
    got = {
        r["event_date"]: r.asDict()
        for r in revenue.refund_adjusted_revenue(_feed(spark), _codes(spark)).collect()
    }
    assert set(got) == {dt.date(2025, 3, 10), dt.date(2025, 3, 11)}
    day = got[dt.date(2025, 3, 10)]
    assert day["n_orders"] == 5  # events 1, 2, 3, 6, 9
    assert day["gross_revenue"] == Decimal("50.50")
    assert day["n_refunded"] == 1
    assert day["refunded_revenue"] == Decimal("20.00")
    assert day["net_revenue"] == Decimal("30.50")
    assert day["refund_rate"] == 0.2
    night = got[dt.date(2025, 3, 11)]
    assert (night["n_orders"], night["n_refunded"]) == (1, 1)
    assert (night["gross_revenue"], night["refunded_revenue"], night["net_revenue"]) == (
        Decimal("3.00"),
        Decimal("3.00"),
        Decimal("0.00"),
    )
    assert night["refund_rate"] == 1.0


def _bound_purchase_amounts(bound):
    return {
        r["event_date"]: r["amount"]
        for r in bound.where(F.col("behavior") == "buy")
        .groupBy(F.to_date("ts").alias("event_date"))
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"))
        .collect()
    }
