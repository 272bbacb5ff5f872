"""Funnels and repurchase: click -> favourite/cart -> purchase, and buying again.

Funnel steps are ``pv``, then ``fav`` or ``cart`` together, then ``buy``.
Keys are the unit counted: a user, a (user, category) pair or a
(user, item) pair.

Skew: a handful of accounts and one item carry a large share of all rows.
Nothing here partitions raw rows by a single user or item: keyed results
come from aggregations whose partial (map-side) step collapses a busy key
before the shuffle, and the time-ordered funnel is settled by the first and
last times of each step instead of a window over every row of a key.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions import ratio
from shopflow.operators.traffic import with_calendar
from shopflow.session import materialize

KEY_LEVELS = {
    "user": ("user_id",),
    "user_category": ("user_id", "category_id"),
    "user_item": ("user_id", "item_id"),
}

STEP_NAMES = ("pv", "fav_cart", "buy")

# Behaviour codes making up each funnel step.
STEPS = (("pv",), ("fav", "cart"), ("buy",))

# Tasks that share a key whose ordered funnel needs its rows again.
SPREAD = 32


def _step(i: int) -> Column:
    return F.col("behavior").isin(*STEPS[i])


def _funnel_table(per_level: DataFrame) -> DataFrame:
    """Wide ``key_level, n1, n2, n3`` -> one row per level and step with rates."""
    rows = []
    for i in range(3):
        n = F.col(f"n{i + 1}")
        prev = F.col(f"n{i}") if i else None
        rows.append(
            F.struct(
                F.lit(i + 1).alias("step"),
                F.lit(STEP_NAMES[i]).alias("step_name"),
                n.cast("bigint").alias("n"),
                (ratio(n, prev) if prev is not None else F.lit(None).cast("double")).alias(
                    "rate_from_previous"
                ),
                ratio(n, "n1").alias("rate_from_first"),
            )
        )
    return per_level.select("key_level", F.inline(F.array(*rows)))


def _levels_grid(df: DataFrame, levels: dict[str, tuple[str, ...]]) -> DataFrame:
    return df.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(name) for name in levels])).alias("key_level")
    )


def _fill_levels(counts: DataFrame, levels: dict[str, tuple[str, ...]]) -> DataFrame:
    """Left-join per-level counts onto the fixed level list, zeros for absent ones."""
    grid = _levels_grid(counts, levels)
    filled = grid.join(F.broadcast(counts), "key_level", "left")
    return filled.select(
        "key_level", *[F.coalesce(f"n{i}", F.lit(0)).alias(f"n{i}") for i in (1, 2, 3)]
    )


def _finest_flags(rows: DataFrame) -> DataFrame:
    """Per (user, item, category): did it click, favourite/cart, buy; and row counts."""
    return rows.groupBy("user_id", "item_id", "category_id").agg(
        F.max(_step(0).cast("int")).alias("f1"),
        F.max(_step(1).cast("int")).alias("f2"),
        F.max(_step(2).cast("int")).alias("f3"),
    )


def funnel(
    rows: DataFrame,
    mode: str = "nested",
    levels: dict[str, tuple[str, ...]] | None = None,
) -> DataFrame:
    """Unordered funnel: ``key_level, step, step_name, n, rate_from_previous, rate_from_first``.

    ``nested`` counts keys with this step and every earlier one, in any
    order; ``reach`` counts keys with this step whatever else they did.
    Always one row per level and step (n = 0 when nobody reached it).
    Accepts valid rows with copies: only existence matters.

    Flags are first aggregated on the finest key (user, item, category),
    then rolled up to each level, so every level reads the same reduced
    table instead of the raw rows.
    """
    if mode not in ("nested", "reach"):
        raise ValueError(f"unknown funnel mode {mode!r}")
    levels = levels or KEY_LEVELS
    finest = _finest_flags(rows)
    parts = []
    for name, keys in levels.items():
        per_key = finest.groupBy(*keys).agg(
            F.max("f1").alias("f1"), F.max("f2").alias("f2"), F.max("f3").alias("f3")
        )
        if mode == "nested":
            c1 = F.col("f1") == 1
            c2 = c1 & (F.col("f2") == 1)
            c3 = c2 & (F.col("f3") == 1)
        else:
            c1, c2, c3 = (F.col(f"f{i}") == 1 for i in (1, 2, 3))
        parts.append(
            per_key.agg(
                F.count_if(c1).alias("n1"), F.count_if(c2).alias("n2"), F.count_if(c3).alias("n3")
            ).select(F.lit(name).alias("key_level"), "n1", "n2", "n3")
        )
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return _funnel_table(_fill_levels(union, levels))


def funnel_event_counts(clean: DataFrame) -> DataFrame:
    """Funnel by rows: ``step, step_name, n, rate_from_previous, rate_from_first``.

    Needs the clean log (counts rows). Always three rows.
    """
    counts = clean.agg(
        F.count_if(_step(0)).alias("n1"),
        F.count_if(_step(1)).alias("n2"),
        F.count_if(_step(2)).alias("n3"),
    ).select(F.lit("events").alias("key_level"), "n1", "n2", "n3")
    return _funnel_table(counts).drop("key_level")


def steps_reached(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """``<keys>, reached``: how many ordered funnel steps (0 to 3) each key of ``rows`` reaches.

    Step 1 is the key's earliest click; step 2 its earliest favourite or
    cart at or after step 1; step 3 a purchase at or after step 2. Equal
    timestamps count as in order, and a cart before the first click does not
    block a later cart.

    Step 3 needs a favourite or cart between the first click and the last
    purchase. The first and last times of each step settle that, except where
    one favourite or cart precedes the click and another follows the purchase.
    Only the rows of those few keys are looked at again, spread over
    ``SPREAD`` tasks per key so that a busy key is not left to one.
    """
    keys = list(keys)
    base = rows.select(*keys, "behavior", "ts")
    click, first, last, bought = (F.col(c) for c in ("click", "first_between", "last_between", "last_buy"))
    per_key = base.groupBy(*keys).agg(
        F.min(F.when(_step(0), F.col("ts"))).alias("click"),
        F.min(F.when(_step(1), F.col("ts"))).alias("first_between"),
        F.max(F.when(_step(1), F.col("ts"))).alias("last_between"),
        F.max(F.when(_step(2), F.col("ts"))).alias("last_buy"),
    )
    unsettled = per_key.where((first < click) & (click <= bought) & (bought < last)).select(
        *keys, "click", "last_buy", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("slot")
    )
    settled_by_rows = (
        base.where(_step(1))
        .withColumn("slot", F.pmod(F.hash("ts"), F.lit(SPREAD)))
        .join(unsettled, [*keys, "slot"])
        .where(F.col("ts").between(click, bought))
        .groupBy(*keys)
        .agg(F.lit(True).alias("found"))
    )
    second = last >= click
    third = F.coalesce("found", F.lit(False)) | (last <= bought) | ((first >= click) & (first <= bought))
    reached = F.when(second & third, 3).when(second, 2).when(click.isNotNull(), 1).otherwise(0)
    return per_key.join(settled_by_rows, keys, "left").select(*keys, reached.alias("reached"))


def ordered_funnel(rows: DataFrame, levels: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Time-ordered funnel per key level; same columns as :func:`funnel`.

    At every step ``n`` is at most the nested funnel's. Accepts valid rows
    with copies; level keys are id columns.

    Each funnel row is tagged once per level with that level's key (the
    key's ids as one array), and one aggregation on ``(key_level, key)``
    serves all levels together.
    """
    levels = levels or KEY_LEVELS
    per_level = F.array(
        *[
            F.struct(
                F.lit(name).alias("key_level"),
                F.array(*[F.col(c).cast("bigint") for c in keys]).alias("key"),
            )
            for name, keys in levels.items()
        ]
    )
    tagged = rows.select(F.explode(per_level).alias("k"), "behavior", "ts").select(
        "k.key_level", "k.key", "behavior", "ts"
    )
    counts = steps_reached(tagged, ("key_level", "key")).groupBy("key_level").agg(
        *[F.count_if(F.col("reached") >= i).alias(f"n{i}") for i in (1, 2, 3)]
    )
    return _funnel_table(_fill_levels(counts, levels))


def category_funnel(rows: DataFrame) -> DataFrame:
    """Ordered funnel of users inside each category, one row per category with rows.

    ``category_id, n_step1, n_step2, n_step3, rate_1_2, rate_2_3, rate_1_3``.
    Only rows of the category count. Accepts valid rows with copies.
    """
    out = steps_reached(rows, ("category_id", "user_id")).groupBy("category_id").agg(
        *[F.count_if(F.col("reached") >= i).cast("bigint").alias(f"n_step{i}") for i in (1, 2, 3)]
    )
    return out.withColumns(
        {
            "rate_1_2": ratio("n_step2", "n_step1"),
            "rate_2_3": ratio("n_step3", "n_step2"),
            "rate_1_3": ratio("n_step3", "n_step1"),
        }
    )


def step_conversion(
    rows: DataFrame,
    source: str = "cart",
    target: str = "buy",
    keys: tuple[str, ...] = ("user_id", "item_id"),
    by: tuple[str, ...] = (),
) -> DataFrame:
    """``<by>, n_source, n_converted, n_abandoned, rate`` for one behaviour to another.

    A key with a ``source`` row converts when its latest ``target`` is at or
    after its earliest ``source``. One aggregation per key, then per group.
    With ``by`` only groups having a source row appear. Accepts valid rows
    with copies.
    """
    per_key = rows.groupBy(*by, *keys).agg(
        F.min(F.when(F.col("behavior") == source, F.col("ts"))).alias("first_source"),
        F.max(F.when(F.col("behavior") == target, F.col("ts"))).alias("last_target"),
    ).where(F.col("first_source").isNotNull())
    agg = [
        F.count(F.lit(1)).cast("bigint").alias("n_source"),
        F.count_if(F.col("last_target") >= F.col("first_source")).cast("bigint").alias("n_converted"),
    ]
    out = per_key.groupBy(*by).agg(*agg) if by else per_key.agg(*agg)
    return out.withColumns(
        {
            "n_abandoned": (F.col("n_source") - F.col("n_converted")).cast("bigint"),
            "rate": ratio("n_converted", "n_source"),
        }
    )


def repurchase_rate(
    clean: DataFrame,
    min_purchases: int = 2,
    levels: dict[str, tuple[str, ...]] | None = None,
) -> DataFrame:
    """``key_level, n_active, n_base, n_repeat, repurchase_rate, repurchase_rate_active``.

    One purchase is one clean ``buy`` row. ``n_base`` keys bought at least
    once, ``n_repeat`` at least ``min_purchases`` times; the first rate is
    over buyers, the second over all active keys. Needs the clean log.
    """
    levels = levels or KEY_LEVELS
    finest = clean.groupBy("user_id", "item_id", "category_id").agg(
        F.count_if(F.col("behavior") == "buy").alias("nb")
    )
    parts = []
    for name, keys in levels.items():
        per_key = finest.groupBy(*keys).agg(F.sum("nb").alias("nb"))
        parts.append(
            per_key.agg(
                F.count(F.lit(1)).alias("n_active"),
                F.count_if(F.col("nb") >= 1).alias("n_base"),
                F.count_if(F.col("nb") >= min_purchases).alias("n_repeat"),
            ).select(F.lit(name).alias("key_level"), "*")
        )
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.select(
        "key_level",
        *[F.col(c).cast("bigint").alias(c) for c in ("n_active", "n_base", "n_repeat")],
        ratio("n_repeat", "n_base").alias("repurchase_rate"),
        ratio("n_repeat", "n_active").alias("repurchase_rate_active"),
    )


def _period_start(date: str, period: str) -> Column:
    """First date of the ``event_date`` (day), ``week_start`` or ``month_start`` that holds ``date``."""
    return F.col(date) if period == "event_date" else F.trunc(date, period.removesuffix("_start"))


def repurchase_trend(clean: DataFrame, period: str = "week_start", min_purchases: int = 2) -> DataFrame:
    """``<period>, n_base, n_repeat, rate``: repurchase within each period.

    ``period`` is ``event_date``, ``week_start`` or ``month_start``. Every period with any row appears; counts are of users buying at least
    once / ``min_purchases`` times inside the period. Needs the clean log.
    """
    df = with_calendar(clean).withColumn(period, _period_start("event_date", period))
    per_user = df.groupBy(period, "user_id").agg(F.count_if(F.col("behavior") == "buy").alias("nb"))
    return per_user.groupBy(period).agg(
        F.count_if(F.col("nb") >= 1).cast("bigint").alias("n_base"),
        F.count_if(F.col("nb") >= min_purchases).cast("bigint").alias("n_repeat"),
    ).withColumn("rate", ratio("n_repeat", "n_base"))


def repurchase_trend_cumulative(clean: DataFrame, min_purchases: int = 2, period: str = "week_start") -> DataFrame:
    """``<period>, n_base, n_repeat, rate`` counting all purchases up to each period's end.

    Per user, the dates on which their purchase count first reaches 1 and
    ``min_purchases`` come from a running sum over that user's purchase
    days (bounded by the calendar, so a busy buyer is still a short
    window). Counts are then accumulated over the list of periods, which are
    those of :func:`repurchase_trend`.
    Needs the clean log.
    """
    from pyspark.sql import Window

    df = with_calendar(clean)
    periods = df.select(_period_start("event_date", period).alias(period)).distinct()
    per_day = (
        df.where(F.col("behavior") == "buy")
        .groupBy("user_id", "event_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    running = per_day.withColumn(
        "cum",
        F.sum("n").over(
            Window.partitionBy("user_id")
            .orderBy("event_date")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    per_user = running.groupBy("user_id").agg(
        F.min("event_date").alias("d1"),
        F.min(F.when(F.col("cum") >= min_purchases, F.col("event_date"))).alias("d2"),
    )
    firsts = (
        per_user.select(_period_start("d1", period).alias(period), F.lit(1).alias("b"), F.lit(0).alias("r"))
        .unionByName(
            per_user.where(F.col("d2").isNotNull()).select(
                _period_start("d2", period).alias(period), F.lit(0).alias("b"), F.lit(1).alias("r")
            )
        )
        .groupBy(period)
        .agg(F.sum("b").alias("b"), F.sum("r").alias("r"))
    )
    w = Window.orderBy(period).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = periods.join(firsts, period, "left").select(
        period,
        F.sum(F.coalesce("b", F.lit(0))).over(w).cast("bigint").alias("n_base"),
        F.sum(F.coalesce("r", F.lit(0))).over(w).cast("bigint").alias("n_repeat"),
    )
    return out.withColumn("rate", ratio("n_repeat", "n_base"))


def repurchase_trend_by_period(clean: DataFrame) -> DataFrame:
    """``period, period_start, cumulative, n_base, n_repeat, rate`` for every day, week and month with any row.

    Within the period (:func:`repurchase_trend`) and up to its end (:func:`repurchase_trend_cumulative`). The
    rows are cleaned once for all six trends. Needs the clean log.
    """
    rows = materialize(clean.select("user_id", "behavior", "ts"))
    parts = []
    for name, column in (("day", "event_date"), ("week", "week_start"), ("month", "month_start")):
        for cumulative, trend in ((False, repurchase_trend(rows, column)), (True, repurchase_trend_cumulative(rows, period=column))):
            parts.append(trend.select(
                F.lit(name).alias("period"), F.col(column).alias("period_start"), F.lit(cumulative).alias("cumulative"), "n_base", "n_repeat", "rate"
            ))
    return functools.reduce(DataFrame.unionByName, parts)


def category_repurchase_rate(clean: DataFrame, min_purchases: int = 2) -> DataFrame:
    """``category_id, n_base, n_repeat, rate`` for categories with a purchase.

    Counts only purchases inside the category. Needs the clean log.
    """
    per_user = (
        clean.where(F.col("behavior") == "buy")
        .groupBy("category_id", "user_id")
        .agg(F.count(F.lit(1)).alias("nb"))
    )
    return per_user.groupBy("category_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_base"),
        F.count_if(F.col("nb") >= min_purchases).cast("bigint").alias("n_repeat"),
    ).withColumn("rate", ratio("n_repeat", "n_base"))
