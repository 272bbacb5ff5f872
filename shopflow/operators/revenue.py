"""Partner revenue net of refunds.

The partner feed delivers an event at least once, and a later delivery of
the same event may change it: an order can come back as a refund. The bound
partner table keeps only each event's latest delivery, so a refunded order
simply disappears from purchase totals. This report keeps the order visible
and books its value as refunded on the order's shop-local date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions import ascii_lower, instant_to_local, strip_ascii_ws
from shopflow.schema import DEFAULT_RULES, ShopRules
from shopflow.sources.partner import order_amount

# Partner action codes that reverse an earlier order of the same event.
REFUND_CODES = ("refund",)

_DELIVERY = ("sent_at", "action", "attrs", "member_id", "sku_id", "category_id", "occurred_at")


def refund_adjusted_revenue(
    events: DataFrame, codes: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Daily partner order revenue, gross and net of orders later refunded.

    An event counts as an order when one of its deliveries carries an action
    whose behaviour is ``buy`` and its latest delivery is that order or a
    refund. The order's own latest delivery supplies its member, item,
    category, instant and value (``price`` times ``qty``), validated as in
    the partner binding. Returns ``event_date, n_orders, gross_revenue,
    n_refunded, refunded_revenue, net_revenue, refund_rate``; net revenue
    equals the purchase amounts of the bound partner table on that date.
    Orders without a valid price count as orders but add no value.

    Deliveries collapse per event with two struct maxima (partial aggregation
    before the shuffle on ``event_id``); the date totals are a second, small
    aggregation. The code table is a small dimension joined by Spark's
    size-checked broadcast.
    """
    lo, hi = rules.epoch_bounds()
    order_codes = codes.where(F.col("behavior") == "buy").select(
        F.col("code").alias("_code"), F.lit(True).alias("_is_order")
    )
    delivery = F.struct(*_DELIVERY)
    per_event = (
        events.withColumn("_code", ascii_lower(strip_ascii_ws("action")))
        .join(order_codes, "_code", "left")
        .groupBy("event_id")
        .agg(
            F.max(delivery).alias("last"),
            F.max(F.when(F.col("_is_order"), delivery)).alias("o"),
        )
    )
    refunded = ascii_lower(strip_ascii_ws(F.col("last.action"))).isin(*REFUND_CODES)
    occurred = F.unix_micros("o.occurred_at")
    orders = per_event.where(
        F.col("o").isNotNull()
        & ((F.col("last") == F.col("o")) | refunded)
        & F.col("o.member_id").isNotNull()
        & F.col("o.sku_id").isNotNull()
        & F.col("o.category_id").isNotNull()
        & F.col("o.occurred_at").isNotNull()
        & (F.col("o.member_id") >= 0)
        & (F.col("o.sku_id") >= 0)
        & (F.col("o.category_id") >= 0)
        & (occurred >= F.lit(lo * 1_000_000))
        & (occurred < F.lit(hi * 1_000_000))
    ).select(
        F.to_date(
            instant_to_local("o.occurred_at", rules.tz, rules.fixed_offset_seconds())
        ).alias("event_date"),
        order_amount(F.col("o.attrs")).alias("amount"),
        refunded.alias("refunded"),
    )
    zero = F.lit(0).cast("decimal(28,2)")
    daily = orders.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.coalesce(F.sum("amount"), zero).alias("gross_revenue"),
        F.count_if("refunded").alias("n_refunded"),
        F.coalesce(F.sum(F.when(F.col("refunded"), F.col("amount"))), zero).alias("refunded_revenue"),
        F.coalesce(F.sum(F.when(~F.col("refunded"), F.col("amount"))), zero).alias("net_revenue"),
    )
    return daily.withColumn("refund_rate", F.try_divide(F.col("n_refunded"), F.col("n_orders")))
