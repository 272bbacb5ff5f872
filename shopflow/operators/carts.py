"""What becomes of items in the cart: how long until they are bought, and what is bought in their place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions import ratio
from shopflow.session import materialize

PAIR = ["user_id", "item_id"]


def cart_outcomes(rows: DataFrame) -> DataFrame:
    """``user_id, item_id, carted, bought`` of each carted pair: its first cart row and the first purchase from then on.

    ``bought`` is null for abandoned items. Accepts valid rows with copies.
    """
    carts = rows.where("behavior = 'cart'").groupBy(*PAIR).agg(F.min("ts").alias("carted"))
    purchases = rows.where("behavior = 'buy'").select(*PAIR, F.col("ts").alias("bought"))
    later = F.when(F.col("bought") >= F.col("carted"), F.col("bought"))
    return carts.join(purchases, PAIR, "left").groupBy(*PAIR).agg(F.min("carted").alias("carted"), F.min(later).alias("bought"))


def purchase_timing(rows: DataFrame, until: str) -> DataFrame:
    """``hours, n_waiting, n_bought, share_unbought``: how carted items are bought as hours pass.

    A Kaplan-Meier estimate: items still in the cart when the log ends, at midnight before ``until``
    (yyyy-MM-dd), count as waiting up to that time, so recent carts don't pass for abandoned ones.
    """
    end = F.coalesce("bought", F.lit(f"{until} 00:00:00").cast("timestamp_ntz"))
    hours = F.floor(F.timestamp_diff("SECOND", F.col("carted"), end) / 3600).cast("int")
    waits = cart_outcomes(rows).groupBy(hours.alias("hours")).agg(F.count(F.lit(1)).alias("n"), F.count("bought").alias("n_bought"))
    # One row per hour of the log's window, so these two run over a small table.
    at_least = Window.partitionBy(F.lit(1)).orderBy(F.desc("hours"))
    so_far = Window.partitionBy(F.lit(1)).orderBy("hours")
    steps = waits.withColumn("n_waiting", F.sum("n").over(at_least)).where("n_bought > 0")
    left = F.product(1 - F.col("n_bought") / F.col("n_waiting")).over(so_far)
    return steps.select("hours", "n_waiting", "n_bought", left.alias("share_unbought"))


def _per_slot(rows: DataFrame, behavior: str, seconds: int, item: str) -> DataFrame:
    """First and last time of each user's rows for an item and category in every slot of time."""
    origin = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    slot = F.floor(F.timestamp_diff("SECOND", origin, F.col("ts")) / seconds)
    keys = ["user_id", "category_id", F.col("item_id").alias(item), slot.alias("slot")]
    return rows.where(F.col("behavior") == behavior).groupBy(*keys).agg(F.min("ts").alias("first"), F.max("ts").alias("last"))


def cart_substitutes(rows: DataFrame, within_days: int = 7) -> DataFrame:
    """``item_id, substitute_id, n_users, n_abandoned, share``: what is bought instead of abandoned items.

    A substitute is another item of the cart row's category, bought by the same user at most ``within_days``
    after that row. Time is cut into slots of that length: a purchase then follows a cart row of its own slot
    if it follows the first one, and is near enough to one of the slot before if it is near the last one. So a
    user's repeated rows are reduced to two times per item and slot before items meet. Accepts copies.
    """
    abandoned = materialize(cart_outcomes(rows).where("bought is null").select(*PAIR))
    seconds = 86400 * within_days
    carts = _per_slot(rows, "cart", seconds, "item_id").join(abandoned, PAIR, "left_semi")
    carts = carts.select("user_id", "category_id", "item_id", "first", "last", "slot", F.explode(F.array(F.lit(0), F.lit(1))).alias("later"))
    carts = carts.select("user_id", "category_id", "item_id", F.col("first").alias("carted"), F.col("last").alias("carted_last"), "later", (F.col("slot") + F.col("later")).alias("slot"))
    bought = _per_slot(rows, "buy", seconds, "substitute_id")
    near: Column = F.when(F.col("later") == 0, F.col("carted") <= F.col("last")).otherwise(
        F.col("carted_last") >= F.col("first") - F.make_dt_interval(days=F.lit(within_days))
    )
    pairs = carts.join(bought, ["user_id", "category_id", "slot"]).where(near & (F.col("item_id") != F.col("substitute_id")))
    counts = pairs.select("user_id", "item_id", "substitute_id").distinct().groupBy("item_id", "substitute_id").agg(F.count(F.lit(1)).alias("n_users"))
    totals = abandoned.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_abandoned"))
    return counts.join(totals, "item_id").select("item_id", "substitute_id", "n_users", "n_abandoned", ratio("n_users", "n_abandoned").alias("share"))
