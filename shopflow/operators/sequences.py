"""Frequent sequences of purchases: what buyers come back for next."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions import ratio
from shopflow.session import materialize

SEQUENCES_DDL = "categories array<bigint>, n_buyers bigint, support double, next_rate double"


def purchase_sequences(rows: DataFrame, min_support: str = "0.005", min_buyers: int = 5) -> DataFrame:
    """``categories, n_buyers, support, next_rate``: categories bought one after another, on later and later dates.

    Keeps sequences of two or more categories that at least ``min_buyers`` buyers and a share of
    ``min_support`` of all buyers follow. They grow by a category per pass. For each sequence and buyer only
    the earliest date on which it can be complete is kept, since whatever can follow a later one can follow
    that. A sequence is dropped as soon as it is too rare, for no longer one can be frequent then.
    Accepts valid rows with copies.
    """
    days = materialize(rows.where("behavior = 'buy'").select("user_id", "category_id", F.to_date("ts").alias("day")).distinct())
    n_all = days.select("user_id").distinct().count()
    share = Fraction(min_support)
    need = max(min_buyers, -(-share.numerator * n_all // share.denominator))

    def frequent(found: DataFrame) -> DataFrame:
        """Followers of the sequences that enough buyers follow, with their number."""
        found = materialize(found)
        counts = found.groupBy("categories").agg(F.count(F.lit(1)).alias("n_buyers")).where(F.col("n_buyers") >= need)
        return materialize(found.join(counts, "categories"))

    followers = frequent(days.groupBy("user_id", F.array("category_id").alias("categories")).agg(F.min("day").alias("done"), F.lit(n_all).alias("n_before")))
    steps = materialize(days.join(followers.select(F.col("categories")[0].alias("category_id")).distinct(), "category_id", "left_semi"))
    result = rows.sparkSession.createDataFrame([], SEQUENCES_DDL)
    while not followers.isEmpty():
        longer = followers.join(steps, "user_id").where("day > done").groupBy(
            "user_id", F.concat("categories", F.array("category_id")).alias("categories")
        ).agg(F.min("day").alias("done"), F.first("n_buyers").alias("n_before"))
        followers = frequent(longer)
        result = result.union(followers.groupBy("categories").agg(F.first("n_buyers").alias("n_buyers"), F.first("n_before").alias("n_before")).select(
            "categories", "n_buyers", ratio("n_buyers", F.lit(n_all)), ratio("n_buyers", "n_before")
        ))
    return result
