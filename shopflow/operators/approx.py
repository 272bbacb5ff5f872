"""Approximate and sampled views for cheap dashboards over very large logs.

* Distinct counts use HyperLogLog sketches that are exact for small groups:
  each task keeps a bounded sketch, so the shuffle carries sketches, not users.
* Heavy hitters use mergeable Misra-Gries summaries (Misra and Gries,
  1982; Agarwal et al., 2012): every task keeps at most ``2 * counters``
  items, so the shuffle size does not grow with the number of items.
* Quantiles use ``percentile_approx`` (a Greenwald-Khanna style sketch).
* Samples pick whole users by a hash of their id.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators.traffic import with_calendar


def approx_distinct_users(rows: DataFrame, by: tuple[str, ...], lg_k: int = 14) -> DataFrame:
    """``<by>, estimate``: HyperLogLog estimate of distinct users per group.

    A sketch has ``2 ** lg_k`` registers; with 14 the relative standard
    deviation is under 1%. Accepts valid rows with copies.
    """
    df = with_calendar(rows) if any(c not in rows.columns for c in by) else rows
    return df.groupBy(*by).agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("estimate"))


def approx_daily_active_users(rows: DataFrame, lg_k: int = 14) -> DataFrame:
    """``event_date, dau_estimate``."""
    return approx_distinct_users(rows, ("event_date",), lg_k).withColumnRenamed("estimate", "dau_estimate")


def approx_category_reach(rows: DataFrame, lg_k: int = 14) -> DataFrame:
    """``category_id, users_estimate``."""
    return approx_distinct_users(rows, ("category_id",), lg_k).withColumnRenamed(
        "estimate", "users_estimate"
    )


def _misra_gries(counters: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["item_id"].value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > 2 * counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary - cut
                summary = summary[summary > 0]
        yield pd.DataFrame({"item_id": summary.index.astype("int64"), "n": summary.values.astype("int64")})

    return summarise


def approx_top_items(clean: DataFrame, min_share: float = 0.01, counters: int = 2000) -> DataFrame:
    """``item_id, est_events, share_estimate`` for items that may hold ``min_share`` of rows.

    Each task summarises its rows in at most ``2 * counters`` counters; the
    summaries are added per item. An estimate is never above the true count
    and at most N / (counters + 1) below it (N = all rows). Every item whose
    estimate could belong to an item with ``min_share`` of the rows is
    reported, so all true heavy hitters appear. Needs the clean log.
    """
    summaries = clean.select(F.col("item_id").cast("long")).mapInPandas(
        _misra_gries(counters), "item_id long, n long"
    )
    merged = summaries.groupBy("item_id").agg(F.sum("n").alias("est_events"))
    total = clean.agg(F.count(F.lit(1))).scalar()
    slack = total / F.lit(counters + 1)
    return merged.where(F.col("est_events") >= F.lit(min_share) * total - slack).select(
        "item_id",
        F.col("est_events").cast("bigint").alias("est_events"),
        (F.col("est_events") / total).cast("double").alias("share_estimate"),
    )


def approx_user_activity_quantiles(
    clean: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """``behavior, q, value``: approximate quantiles of rows per user, overall and per behaviour.

    ``behavior`` is ``all`` or a behaviour code; only users with at least
    one such row count. Each value is an observed count whose rank is
    within n / accuracy of q * n. Needs the clean log.
    """
    per_user = clean.groupBy("user_id", "behavior").agg(F.count(F.lit(1)).alias("n"))
    overall = per_user.groupBy("user_id").agg(F.sum("n").alias("n")).select(
        F.lit("all").alias("behavior"), "n"
    )
    counts = per_user.select("behavior", "n").unionByName(overall)
    per_behavior = counts.groupBy("behavior").agg(
        F.percentile_approx("n", list(quantiles), accuracy).alias("values")
    )
    qs = F.array(*[F.lit(q) for q in quantiles])
    return per_behavior.select(
        "behavior", F.inline(F.arrays_zip(qs.alias("q"), F.col("values").alias("value")))
    ).select("behavior", F.col("q").cast("double"), F.col("value").cast("bigint"))


def sample_users(rows: DataFrame, fraction: float = 0.1, salt: int = 0) -> DataFrame:
    """All rows of a hash-chosen set of about ``fraction`` of users.

    Whether a user is chosen depends only on ``user_id`` (and ``salt``), so
    reruns, row order and partitioning give the same sample.
    """
    scale = 1_000_000
    bucket = F.pmod(F.xxhash64(F.col("user_id"), F.lit(salt)), F.lit(scale))
    return rows.where(bucket < F.lit(int(round(fraction * scale))))
