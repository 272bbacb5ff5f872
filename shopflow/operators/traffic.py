"""Traffic and activity: page views, active users, behaviour mix, time-of-day patterns.

Inputs are canonical behaviour rows (``user_id, item_id, category_id,
behavior, ts[, amount]``) with ``ts`` in shop-local time. Operators that
count rows need the clean log (copies collapsed); those that only count
distinct users say so and also accept valid rows with copies, which saves
the duplicate-collapsing shuffle.

Distinct counts are computed in two levels (first per (group, user), then
per group) instead of ``count(DISTINCT ...)`` with other aggregates, which
would expand every row once per distinct expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions import add_calendar_columns, ratio
from shopflow.schema import BEHAVIORS


def with_calendar(df: DataFrame) -> DataFrame:
    """``df`` with event_date, week_start, weekday and hour (added if absent)."""
    if {"event_date", "week_start", "weekday", "hour"} <= set(df.columns):
        return df
    return add_calendar_columns(df)


def _hour_grid(df: DataFrame, rows: list[str] | None = None) -> DataFrame:
    """All 24 hours, times ``rows`` codes when given: a fixed, tiny grid."""
    spark = df.sparkSession
    grid = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    if rows is not None:
        grid = grid.select(F.explode(F.array(*[F.lit(r) for r in rows])).alias("behavior"), "hour")
    return grid


def traffic(clean: DataFrame, by: tuple[str, ...] = ("event_date",)) -> DataFrame:
    """``<by>, pv, uv, pv_per_uv``: click rows, distinct clicking users, views per visitor.

    Every group with any row appears, with ``pv = 0`` when it has no click.
    Needs the clean log (counts rows).
    """
    df = with_calendar(clean)
    per_user = df.groupBy(*by, "user_id").agg(F.count_if(F.col("behavior") == "pv").alias("n_pv"))
    return per_user.groupBy(*by).agg(
        F.sum("n_pv").cast("bigint").alias("pv"),
        F.count_if(F.col("n_pv") > 0).cast("bigint").alias("uv"),
    ).withColumn("pv_per_uv", ratio("pv", "uv"))


def daily_active_users(rows: DataFrame) -> DataFrame:
    """``event_date, dau``: distinct users with any behaviour per shop-local date.

    Dates without rows are absent. Accepts valid rows with copies.
    """
    df = with_calendar(rows)
    return df.groupBy("event_date").agg(F.count_distinct("user_id").cast("bigint").alias("dau"))


def weekly_active_users(rows: DataFrame) -> DataFrame:
    """``week_start, wau, days_observed`` per Monday-starting week.

    ``wau`` is distinct users in the week, not a sum of daily counts.
    Accepts valid rows with copies.
    """
    df = with_calendar(rows)
    wau = df.groupBy("week_start").agg(F.count_distinct("user_id").cast("bigint").alias("wau"))
    days = df.groupBy("week_start").agg(
        F.count_distinct("event_date").cast("bigint").alias("days_observed")
    )
    return wau.join(days, "week_start")


def behavior_distribution(clean: DataFrame) -> DataFrame:
    """``behavior, n_events, n_users, share``: frequency and reach of each behaviour.

    ``share`` is the behaviour's fraction of all rows. Needs the clean log.
    """
    per_user = clean.groupBy("behavior", "user_id").agg(F.count(F.lit(1)).alias("n"))
    per_behavior = per_user.groupBy("behavior").agg(
        F.sum("n").cast("bigint").alias("n_events"),
        F.count(F.lit(1)).cast("bigint").alias("n_users"),
    )
    total = per_behavior.agg(F.sum("n_events").alias("total"))
    return per_behavior.crossJoin(F.broadcast(total)).select(
        "behavior", "n_events", "n_users", ratio("n_events", "total").alias("share")
    )


def first_active_dates(rows: DataFrame) -> DataFrame:
    """``user_id, first_date, first_buy_date`` per user (first_buy_date NULL for non-buyers)."""
    df = with_calendar(rows)
    return df.groupBy("user_id").agg(
        F.min("event_date").alias("first_date"),
        F.min(F.when(F.col("behavior") == "buy", F.col("event_date"))).alias("first_buy_date"),
    )


def new_vs_returning(rows: DataFrame) -> DataFrame:
    """``event_date, new_users, returning_users, new_share`` per date.

    A user is new on their first date in the input; new + returning equals
    that date's distinct users. Built from two aggregates joined on date:
    new users per first date, and active users per date. Accepts valid rows
    with copies.
    """
    new = (
        first_active_dates(rows)
        .groupBy(F.col("first_date").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("new_users"))
    )
    dau = daily_active_users(rows)
    return dau.join(new, "event_date", "left").select(
        "event_date",
        F.coalesce("new_users", F.lit(0)).cast("bigint").alias("new_users"),
        (F.col("dau") - F.coalesce("new_users", F.lit(0))).cast("bigint").alias("returning_users"),
        ratio(F.coalesce("new_users", F.lit(0)), "dau").alias("new_share"),
    )


def activity_histogram(clean: DataFrame, bin_width: int = 10, measure: Column | None = None) -> DataFrame:
    """``bin_start, bin_end, n_users``: users by a measure of their rows, half-open bins.

    ``measure`` is any whole-number aggregate over one user's rows, by default how many there are;
    :func:`purchases` and :func:`active_days` are others. Only bins holding a user appear. Needs the
    clean log.
    """
    per_user = clean.groupBy("user_id").agg((F.count(F.lit(1)) if measure is None else measure).alias("n"))
    start = (F.floor(F.col("n") / F.lit(bin_width)) * F.lit(bin_width)).cast("bigint")
    return (
        per_user.groupBy(start.alias("bin_start"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_users"))
        .select("bin_start", (F.col("bin_start") + F.lit(bin_width)).alias("bin_end"), "n_users")
    )


def purchases() -> Column:
    """A user's purchases, as a measure for :func:`activity_histogram`."""
    return F.count_if(F.col("behavior") == "buy")


def active_days() -> Column:
    """The dates on which a user did anything, as a measure for :func:`activity_histogram`."""
    return F.count_distinct(F.to_date("ts"))


def date_hour_heatmap(clean: DataFrame) -> DataFrame:
    """``event_date, hour, n_events, n_buy`` for all 24 hours of every date with a row, zero-filled."""
    counts = with_calendar(clean).groupBy("event_date", "hour").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_if(F.col("behavior") == "buy").alias("n_buy")
    )
    by_hour = counts.groupBy("event_date").agg(F.map_from_entries(F.collect_list(F.struct("hour", F.struct("n_events", "n_buy")))).alias("of"))
    hours = by_hour.select("event_date", "of", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    found = F.try_element_at("of", F.col("hour"))
    return hours.select("event_date", "hour", *[F.coalesce(found[n], F.lit(0)).cast("bigint").alias(n) for n in ("n_events", "n_buy")])


def hourly_heatmap(clean: DataFrame) -> DataFrame:
    """``behavior, hour, n_events`` for every behaviour and hour, zero-filled (96 rows)."""
    df = with_calendar(clean)
    counts = df.groupBy("behavior", "hour").agg(F.count(F.lit(1)).alias("n"))
    grid = _hour_grid(df, list(BEHAVIORS))
    return grid.join(F.broadcast(counts), ["behavior", "hour"], "left").select(
        "behavior", "hour", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_events")
    )


def weekday_hour_heatmap(clean: DataFrame) -> DataFrame:
    """``weekday, hour, n_events, n_buy`` for every weekday and hour, zero-filled (168 rows)."""
    df = with_calendar(clean)
    counts = df.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("behavior") == "buy").alias("nb")
    )
    grid = _hour_grid(df).select(
        F.explode(F.sequence(F.lit(1), F.lit(7))).alias("weekday"), "hour"
    )
    return grid.join(F.broadcast(counts), ["weekday", "hour"], "left").select(
        "weekday",
        "hour",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_events"),
        F.coalesce("nb", F.lit(0)).cast("bigint").alias("n_buy"),
    )


def peak_hours(clean: DataFrame, width: int = 2) -> DataFrame:
    """Per behaviour, the busiest run of ``width`` hours of the day, wrapping at midnight.

    ``behavior, start_hour, n_events, share``; ties go to the smaller start
    hour and ``share`` is of all rows of the behaviour. Works on at most
    96 hourly counts after the first aggregation.
    """
    df = with_calendar(clean)
    hourly = df.groupBy("behavior", "hour").agg(F.count(F.lit(1)).alias("n"))
    spread = hourly.select(
        "behavior",
        "n",
        F.explode(F.sequence(F.lit(0), F.lit(width - 1))).alias("offset"),
        "hour",
    ).select("behavior", "n", F.pmod(F.col("hour") - F.col("offset"), F.lit(24)).alias("start"))
    windows = spread.groupBy("behavior", "start").agg(F.sum("n").alias("n_window"))
    totals = hourly.groupBy("behavior").agg(F.sum("n").alias("total"))
    best = windows.groupBy("behavior").agg(
        F.max(F.struct(F.col("n_window"), F.negative("start").alias("neg_start"))).alias("best")
    )
    return best.join(totals, "behavior").select(
        "behavior",
        F.negative("best.neg_start").cast("int").alias("start_hour"),
        F.col("best.n_window").cast("bigint").alias("n_events"),
        ratio("best.n_window", "total").alias("share"),
    )


def conversion_rate(clean: DataFrame, by: tuple[str, ...] = ("event_date",)) -> DataFrame:
    """``<by>, active_users, buyers, conversion_rate``: share of active users who bought."""
    df = with_calendar(clean)
    per_user = df.groupBy(*by, "user_id").agg(F.count_if(F.col("behavior") == "buy").alias("nb"))
    return per_user.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("active_users"),
        F.count_if(F.col("nb") > 0).cast("bigint").alias("buyers"),
    ).withColumn("conversion_rate", ratio("buyers", "active_users"))


def conversion_by_hour(clean: DataFrame) -> DataFrame:
    """``hour, active_users, buyers, n_purchases, conversion_rate`` for all 24 hours.

    Pools all dates. Needs the clean log (counts purchase rows).
    """
    df = with_calendar(clean)
    per_user = df.groupBy("hour", "user_id").agg(F.count_if(F.col("behavior") == "buy").alias("nb"))
    per_hour = per_user.groupBy("hour").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if(F.col("nb") > 0).alias("buyers"),
        F.sum("nb").alias("n_purchases"),
    )
    return _hour_grid(df).join(F.broadcast(per_hour), "hour", "left").select(
        "hour",
        F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"),
        F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
        F.coalesce("n_purchases", F.lit(0)).cast("bigint").alias("n_purchases"),
        ratio("buyers", "active_users").alias("conversion_rate"),
    )
