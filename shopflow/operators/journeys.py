"""Visits and the clicks behind purchases: what shoppers do in a row, kept balanced for very busy shoppers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions import ratio
from shopflow.schema import EVENT_KEY
from shopflow.session import materialize

NONE, LOG, PARTNER = "none", "log", "partner"


def build_sessions(clean: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``user_id, session_start, session_end, n_events, n_items, n_buy``: visits of each user.

    A pause of more than ``gap_minutes`` ends a visit. Time is cut into slots as long as the gap, so a user's
    rows of one slot always belong to one visit, and only the first and last time of each slot are put in
    order. A user has as many of those as the log has slots, however busy they are. Needs the clean log.
    """
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    origin = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    slot = F.floor(F.timestamp_diff("SECOND", origin, F.col("ts")) / (60 * gap_minutes))
    per_item = materialize(clean.groupBy("user_id", slot.alias("slot"), "item_id").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("n"), F.count_if(F.col("behavior") == "buy").alias("nb")
    ))
    slots = per_item.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    fresh = F.coalesce(F.col("first") > F.lag("last").over(in_order) + gap, F.lit(True))
    start = F.last(F.when(F.col("fresh"), F.col("first")), ignorenulls=True).over(in_order)
    starts = slots.withColumn("fresh", fresh).select("user_id", "slot", start.alias("session_start"))
    return per_item.join(starts, ["user_id", "slot"]).groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("n").alias("n_events"), F.count_distinct("item_id").alias("n_items"), F.sum("nb").alias("n_buy")
    )


def attribute_purchases(log_rows: DataFrame, partner_rows: DataFrame, within_days: int = 7) -> DataFrame:
    """``touch_source, channel, n_purchases, purchase_share, revenue``: purchases by the click that led to them.

    A purchase in the shop log, the partner app or both counts once. It is credited to the user's latest click
    on the item at or before it, at most ``within_days`` earlier; at equal times partner clicks count first,
    then the smaller channel, null last. Clicks and purchases of a user and item are read once in order of
    time, each purchase looking back at the last click, so no pairs are formed. Both inputs may carry copies.
    """
    log = log_rows.select(*EVENT_KEY, "amount", F.lit(LOG).alias("touch_source"), F.lit(None).cast("string").alias("channel"))
    rows = log.unionByName(partner_rows.select(*EVENT_KEY, "amount", F.lit(PARTNER).alias("touch_source"), "channel"))
    purchases = rows.where("behavior = 'buy'").groupBy(*EVENT_KEY).agg(F.max("amount").alias("amount"))
    clicks = rows.where("behavior = 'pv'").select("user_id", "item_id", "ts", F.struct("ts", "touch_source", "channel").alias("click"))
    steps = clicks.unionByName(purchases.select("user_id", "item_id", "ts", F.lit(True).alias("bought"), "amount"), allowMissingColumns=True)
    # Of clicks at one time the preferred one comes last, and purchases come after them.
    in_order = Window.partitionBy("user_id", "item_id").orderBy(
        "ts", F.col("bought").asc_nulls_first(), F.col("click.touch_source").asc(), F.col("click.channel").desc_nulls_first()
    )
    seen = F.last("click", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    credited = steps.withColumn("seen", seen).where("bought")
    recent = F.col("seen.ts") >= F.col("ts") - F.make_dt_interval(days=F.lit(within_days))
    found = credited.groupBy(
        F.when(recent, F.col("seen.touch_source")).otherwise(NONE).alias("touch_source"), F.when(recent, F.col("seen.channel")).alias("channel")
    ).agg(F.count(F.lit(1)).alias("n_purchases"), F.sum("amount").alias("revenue"))
    total = F.sum("n_purchases").over(Window.partitionBy(F.lit(1)))  # over the few rows of the result
    return found.select(
        "touch_source", "channel", "n_purchases", ratio("n_purchases", total).alias("purchase_share"), F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue")
    )
