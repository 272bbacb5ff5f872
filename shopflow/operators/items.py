"""Item and category analysis: rankings, feature tables, concentration.

Rankings count per (group, user) first, then per group: partial
aggregation collapses the one very popular item before any shuffle, and the
per-group top-k keeps only k candidates per task before ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions import ratio
from shopflow.operators.ranking import top_k
from shopflow.operators.traffic import with_calendar
from shopflow.schema import BEHAVIORS


def ranked_counts(
    clean: DataFrame,
    level: str = "item_id",
    behaviors: tuple[str, ...] = ("buy",),
    k: int = 10,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """``<by>, rank, <level>, n_events, n_users``: the k busiest values of ``level``.

    Counts rows of ``behaviors`` (descending), ties to the smaller id;
    ``n_users`` is distinct users among those rows. With ``by`` the
    ranking restarts in every group. Needs the clean log.
    """
    df = with_calendar(clean) if any(c not in clean.columns for c in by) else clean
    rows = df.where(F.col("behavior").isin(*behaviors))
    per_user = rows.groupBy(*by, level, "user_id").agg(F.count(F.lit(1)).alias("n"))
    per_level = per_user.groupBy(*by, level).agg(
        F.sum("n").cast("bigint").alias("n_events"),
        F.count(F.lit(1)).cast("bigint").alias("n_users"),
    )
    ranked = top_k(per_level, k, [F.desc("n_events"), F.asc(level)], by=by)
    return ranked.select(*by, "rank", level, "n_events", "n_users")


def top_items(clean: DataFrame, behaviors: tuple[str, ...] = ("buy",), k: int = 10, by: tuple[str, ...] = ()) -> DataFrame:
    """``rank, item_id, n_events, n_users``: the most purchased items."""
    return ranked_counts(clean, "item_id", behaviors, k, by)


def top_categories(clean: DataFrame, behaviors: tuple[str, ...] = ("buy",), k: int = 10, by: tuple[str, ...] = ()) -> DataFrame:
    """``rank, category_id, n_events, n_users``: the most purchased categories."""
    return ranked_counts(clean, "category_id", behaviors, k, by)


def top_items_per_category(clean: DataFrame, behaviors: tuple[str, ...] = ("pv",), k: int = 3) -> DataFrame:
    """``category_id, rank, item_id, n_events``: the k most clicked items inside each category."""
    rows = clean.where(F.col("behavior").isin(*behaviors))
    per_item = rows.groupBy("category_id", "item_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_events"))
    ranked = top_k(per_item, k, [F.desc("n_events"), F.asc("item_id")], by=("category_id",))
    return ranked.select("category_id", "rank", "item_id", "n_events")


def item_features(clean: DataFrame, level: str = "item_id") -> DataFrame:
    """Per item (or category): behaviour counts, ``n_users, n_buyers, conversion_rate``.

    Needs the clean log (counts rows).
    """
    per_user = clean.groupBy(level, "user_id").agg(
        *[F.count_if(F.col("behavior") == b).alias(f"n_{b}") for b in BEHAVIORS]
    )
    out = per_user.groupBy(level).agg(
        *[F.sum(f"n_{b}").cast("bigint").alias(f"n_{b}") for b in BEHAVIORS],
        F.count(F.lit(1)).cast("bigint").alias("n_users"),
        F.count_if(F.col("n_buy") > 0).cast("bigint").alias("n_buyers"),
    )
    return out.withColumn("conversion_rate", ratio("n_buyers", "n_users"))


def category_concentration(clean: DataFrame, behaviors: tuple[str, ...] = ("fav", "cart"), k: int = 3) -> DataFrame:
    """``rank, category_id, n_events, share, cumulative_share`` for the k leading categories.

    Shares are of all rows of ``behaviors``, taken before the cut.
    """
    rows = clean.where(F.col("behavior").isin(*behaviors))
    per_cat = rows.groupBy("category_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_events"))
    total = per_cat.agg(F.sum("n_events")).scalar()
    ranked = top_k(per_cat, k, [F.desc("n_events"), F.asc("category_id")])
    running = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranked.select(
        "rank",
        "category_id",
        "n_events",
        ratio("n_events", total).alias("share"),
        ratio(F.sum("n_events").over(running), total).alias("cumulative_share"),
    )
