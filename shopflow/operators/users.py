"""User analysis: retention, cohorts, activity profiles, RFM and concentration.

Retention is computed by shifting each (user, date) back by every offset
and aggregating on (user, anchor date): one shuffle, no self-join. Cohort
work needs each user's first date next to their active dates; that is a
window over a user's distinct active dates, which the calendar bounds, so
even the busiest account is a short partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions import ratio
from shopflow.operators.ranking import count_strictly_below
from shopflow.operators.traffic import first_active_dates, with_calendar
from shopflow.schema import BEHAVIORS
from shopflow.session import materialize


def last_event_date(rows: DataFrame):
    """The last event_date in ``rows`` as a scalar column."""
    return with_calendar(rows).agg(F.max("event_date")).scalar()


def retention(rows: DataFrame, offsets: tuple[int, ...] = (1, 3), last_date=None) -> DataFrame:
    """``event_date, offset_days, n_users, n_retained, rate``.

    Of the users active on date D, those active on exactly D + n. When
    D + n is after ``last_date`` (default: the last date in ``rows``)
    n_retained and rate are NULL: not observable, rather than 0.
    Accepts valid rows with copies.
    """
    df = with_calendar(rows)
    last = F.lit(last_date).cast("date") if last_date is not None else last_event_date(df)
    shifts = F.array(*[F.lit(n) for n in (0, *offsets)])
    shifted = df.select("user_id", "event_date", F.explode(shifts).alias("off")).select(
        "user_id", F.date_sub("event_date", F.col("off")).alias("anchor"), "off"
    )
    per_user = shifted.groupBy("user_id", "anchor").agg(
        *[F.max((F.col("off") == n).cast("int")).alias(f"r{n}") for n in (0, *offsets)]
    )
    per_day = (
        per_user.where(F.col("r0") == 1)
        .groupBy(F.col("anchor").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("n_users"),
            *[F.count_if(F.col(f"r{n}") == 1).alias(f"k{n}") for n in offsets],
        )
    )
    rows_out = [
        F.struct(F.lit(n).alias("offset_days"), F.col(f"k{n}").alias("k")) for n in offsets
    ]
    exploded = per_day.select("event_date", "n_users", F.inline(F.array(*rows_out)))
    observable = F.date_add("event_date", F.col("offset_days")) <= last
    return exploded.select(
        "event_date",
        F.col("offset_days").cast("int").alias("offset_days"),
        F.col("n_users").cast("bigint").alias("n_users"),
        F.when(observable, F.col("k")).cast("bigint").alias("n_retained"),
        F.when(observable, ratio("k", "n_users")).alias("rate"),
    )


def cohort_retention(rows: DataFrame, offsets: tuple[int, ...] = (1, 7, 30), last_date=None) -> DataFrame:
    """``cohort_date, offset_days, cohort_size, n_retained, rate``.

    Users are grouped by their first active date; n_retained counts those
    active on exactly cohort_date + n, NULL (with rate) when that date is
    after ``last_date`` (default: the last date in ``rows``). Accepts
    valid rows with copies.
    """
    df = with_calendar(rows)
    last = F.lit(last_date).cast("date") if last_date is not None else last_event_date(df)
    user_days = df.select("user_id", "event_date").distinct()
    with_first = user_days.withColumn(
        "cohort_date", F.min("event_date").over(Window.partitionBy("user_id"))
    ).withColumn("age", F.datediff("event_date", "cohort_date"))
    per_cohort = with_first.groupBy("cohort_date").agg(
        F.count_if(F.col("age") == 0).alias("cohort_size"),
        *[F.count_if(F.col("age") == n).alias(f"k{n}") for n in offsets],
    )
    rows_out = [F.struct(F.lit(n).alias("offset_days"), F.col(f"k{n}").alias("k")) for n in offsets]
    exploded = per_cohort.select("cohort_date", "cohort_size", F.inline(F.array(*rows_out)))
    observable = F.date_add("cohort_date", F.col("offset_days")) <= last
    return exploded.select(
        "cohort_date",
        F.col("offset_days").cast("int").alias("offset_days"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        F.when(observable, F.col("k")).cast("bigint").alias("n_retained"),
        F.when(observable, ratio("k", "cohort_size")).alias("rate"),
    )


def days_to_first_purchase(rows: DataFrame) -> DataFrame:
    """``days, n_users``: buyers by days from first activity to first purchase.

    Accepts valid rows with copies.
    """
    firsts = first_active_dates(rows).where(F.col("first_buy_date").isNotNull())
    return firsts.groupBy(
        F.datediff("first_buy_date", "first_date").cast("int").alias("days")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("n_users"))


def new_user_conversion(rows: DataFrame, window_days: int = 7, last_date=None) -> DataFrame:
    """``cohort_date, cohort_size, n_converted, rate`` for each first-active date.

    A new user converts when their first purchase falls within
    ``window_days`` dates starting at their cohort date. NULL when the
    window reaches past ``last_date``. Accepts valid rows with copies.
    """
    df = with_calendar(rows)
    last = F.lit(last_date).cast("date") if last_date is not None else last_event_date(df)
    firsts = first_active_dates(df)
    converted = F.col("first_buy_date").isNotNull() & (
        F.datediff("first_buy_date", "first_date") <= window_days - 1
    )
    per_cohort = firsts.groupBy(F.col("first_date").alias("cohort_date")).agg(
        F.count(F.lit(1)).alias("cohort_size"), F.count_if(converted).alias("k")
    )
    observable = F.date_add("cohort_date", F.lit(window_days - 1)) <= last
    return per_cohort.select(
        "cohort_date",
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        F.when(observable, F.col("k")).cast("bigint").alias("n_converted"),
        F.when(observable, ratio("k", "cohort_size")).alias("rate"),
    )


def user_summary(clean: DataFrame) -> DataFrame:
    """Per user: ``n_events``, counts per behaviour, ``active_days, first_ts, last_ts``.

    Needs the clean log (counts rows).
    """
    df = with_calendar(clean)
    return df.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_events"),
        *[F.count_if(F.col("behavior") == b).cast("bigint").alias(f"n_{b}") for b in BEHAVIORS],
        F.count_distinct("event_date").cast("bigint").alias("active_days"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def rfm_metrics(clean: DataFrame, as_of=None) -> DataFrame:
    """``user_id, recency_days, frequency, monetary`` per buyer.

    From purchase rows: days from the last purchase date to ``as_of``
    (default: the day after the last date in ``clean``), number of purchases,
    and total amount with NULL amounts as 0. Needs the clean log.
    """
    df = with_calendar(clean)
    as_of_col = (
        F.lit(as_of).cast("date") if as_of is not None else F.date_add(last_event_date(df), 1)
    )
    buys = df.where(F.col("behavior") == "buy")
    per_buyer = buys.groupBy("user_id").agg(
        F.max("event_date").alias("last_buy"),
        F.count(F.lit(1)).cast("bigint").alias("frequency"),
        F.sum(F.coalesce("amount", F.lit(0).cast("decimal(18,2)"))).alias("monetary"),
    )
    return per_buyer.select(
        "user_id",
        F.datediff(as_of_col, "last_buy").cast("int").alias("recency_days"),
        "frequency",
        F.col("monetary").cast("decimal(28,2)").alias("monetary"),
    )


def rfm_scores(rfm: DataFrame, bins: int = 5) -> DataFrame:
    """Adds ``r_score, f_score, m_score``: ``1 + floor(bins * W / B)`` per measure.

    W counts buyers strictly worse on the measure (larger recency, smaller
    frequency or monetary), B counts buyers; equal values score equally.
    Ranks come from :func:`count_strictly_below`, never from a window over
    all buyers in one task.
    """
    rfm = materialize(rfm)
    n_buyers = rfm.agg(F.count(F.lit(1))).scalar()
    out = rfm
    measures = {
        "r_score": F.negative("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    for score, key in measures.items():
        tmp = f"_{score}_key"
        below = count_strictly_below(rfm.select(key.alias(tmp)), tmp, out="_w")
        out = out.withColumn(tmp, key).join(below, tmp, "left").select(
            *out.columns,
            (F.lit(1) + F.floor(F.lit(bins) * F.col("_w") / n_buyers)).cast("int").alias(score),
        )
    return out


def rfm_segments(rfm: DataFrame) -> DataFrame:
    """Adds ``segment`` and ``high_value`` per buyer, comparing with exact means.

    Recency is high when recency_days <= its mean, frequency when >= its
    mean: champion (both high), developing (recency only), at_risk
    (frequency only), lapsed (neither). high_value: monetary >= its mean.
    Means are compared as ``value * n >= sum``, so no rounding is involved.
    """
    rfm = materialize(rfm)
    totals = rfm.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("recency_days").alias("sr"),
        F.sum("frequency").alias("sf"),
        F.sum("monetary").alias("sm"),
    )
    t = totals.select(F.struct("n", "sr", "sf", "sm")).scalar()
    n, sr, sf, sm = (t.getField(c) for c in ("n", "sr", "sf", "sm"))
    r_high = F.col("recency_days").cast("bigint") * n <= sr
    f_high = F.col("frequency") * n >= sf
    segment = (
        F.when(r_high & f_high, "champion")
        .when(r_high, "developing")
        .when(f_high, "at_risk")
        .otherwise("lapsed")
    )
    high_value = F.col("monetary").cast("decimal(38,2)") * n >= sm
    return rfm.withColumns({"segment": segment, "high_value": high_value})


def rfm_segment_summary(segments: DataFrame) -> DataFrame:
    """``segment, high_value, n_users, user_share, n_purchases, purchase_share, monetary``."""
    totals = segments.agg(F.count(F.lit(1)).alias("n"), F.sum("frequency").alias("f"))
    t = totals.select(F.struct("n", "f")).scalar()
    n, f = t.getField("n"), t.getField("f")
    per = segments.groupBy("segment", "high_value").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_users"),
        F.sum("frequency").cast("bigint").alias("n_purchases"),
        F.sum("monetary").cast("decimal(38,2)").alias("monetary"),
    )
    return per.select(
        "segment",
        "high_value",
        "n_users",
        ratio("n_users", n).alias("user_share"),
        "n_purchases",
        ratio("n_purchases", f).alias("purchase_share"),
        "monetary",
    )


def user_concentration(clean: DataFrame, top_pcts: tuple[int, ...] = (15, 40)) -> DataFrame:
    """``top_pct, n_users, n_top_users, user_share, event_share, purchase_share``.

    A user is in the top p% when fewer than p% of all users have strictly
    more rows, so tied users are all in or all out. Works on one row per
    distinct activity level, whose number is small (at most about the
    square root of twice the row count). Needs the clean log.
    """
    per_user = clean.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("behavior") == "buy").alias("nb")
    )
    per_level = materialize(
        per_user.groupBy("n").agg(F.count(F.lit(1)).alias("users"), F.sum("nb").alias("buys"))
    )
    more = count_strictly_below(
        per_level.select(F.negative("n").alias("neg_n"), "users"), "neg_n", weight="users", out="n_more"
    )
    levels = per_level.withColumn("neg_n", F.negative("n")).join(more, "neg_n")
    totals = per_level.agg(
        F.sum("users").alias("u"),
        F.sum(F.col("n") * F.col("users")).alias("e"),
        F.sum("buys").alias("b"),
    )
    t = totals.select(F.struct("u", "e", "b")).scalar()
    u, e, b = t.getField("u"), t.getField("e"), t.getField("b")
    parts = []
    for p in top_pcts:
        top = F.col("n_more") * 100 < F.lit(p) * u
        parts.append(
            levels.agg(
                F.sum(F.when(top, F.col("users")).otherwise(0)).alias("t_users"),
                F.sum(F.when(top, F.col("n") * F.col("users")).otherwise(0)).alias("t_events"),
                F.sum(F.when(top, F.col("buys")).otherwise(0)).alias("t_buys"),
            ).select(F.lit(p).alias("top_pct"), "*")
        )
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.select(
        F.col("top_pct").cast("int").alias("top_pct"),
        F.coalesce(u, F.lit(0)).cast("bigint").alias("n_users"),
        F.col("t_users").cast("bigint").alias("n_top_users"),
        ratio("t_users", u).alias("user_share"),
        ratio("t_events", e).alias("event_share"),
        ratio("t_buys", b).alias("purchase_share"),
    )


def measure_histograms(summary: DataFrame, widths: dict[str, int]) -> DataFrame:
    """``measure, bin_start, bin_end, n_users``: users by each measure of a :func:`user_summary`.

    ``widths`` gives the width of each measure's half-open bins. Only bins that hold a user appear; users with
    value 0 are counted too.
    """
    one = lambda name, width: F.struct(F.lit(name).alias("measure"), (F.floor(F.col(name) / width) * width).cast("bigint").alias("bin_start"), F.lit(width).alias("width"))
    bins = summary.select(F.inline(F.array(*[one(name, width) for name, width in widths.items()])))
    counts = bins.groupBy("measure", "bin_start", "width").agg(F.count(F.lit(1)).alias("n_users"))
    return counts.select("measure", "bin_start", (F.col("bin_start") + F.col("width")).alias("bin_end"), "n_users")
