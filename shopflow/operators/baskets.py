"""Market-basket analysis: frequent item sets and association rules.

A basket is the set of distinct items one buyer purchased. Support
thresholds are applied with exact integer arithmetic (``count * den >=
num * baskets``), never by comparing rounded fractions.

Items below the support threshold cannot be in any frequent set, so they
are removed before baskets are assembled; each basket therefore holds at
most the frequent single items, a bound set by the threshold rather than
by how much a buyer bought. The remaining sets are mined with MLlib's
parallel FP-growth (Li et al., 2008).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.operators.recommend import user_items

ITEMSET_SCHEMA = T.StructType(
    [
        T.StructField("items", T.ArrayType(T.LongType(), False)),
        T.StructField("n_baskets", T.LongType()),
        T.StructField("support", T.DoubleType()),
    ]
)


def _fraction(x: float) -> Fraction:
    return Fraction(str(x)).limit_denominator(10**9)


def frequent_itemsets(
    rows: DataFrame, min_support: float = 0.03, behaviors: tuple[str, ...] = ("buy",)
) -> DataFrame:
    """``items, n_baskets, support`` for every item set in at least ``min_support`` of baskets.

    ``items`` is sorted ascending. Accepts valid rows with copies.
    """
    spark = rows.sparkSession
    pairs = user_items(rows, behaviors)
    n_baskets = pairs.select("user_id").distinct().count()
    if n_baskets == 0:
        return spark.createDataFrame([], ITEMSET_SCHEMA)
    frac = _fraction(min_support)
    need = -(-frac.numerator * n_baskets // frac.denominator)
    need = max(need, 1)
    single = pairs.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    frequent_items = single.where(F.col("n") >= need).select("item_id")
    kept = pairs.join(frequent_items, "item_id", "left_semi")
    baskets = kept.groupBy("user_id").agg(F.collect_set("item_id").alias("items"))
    n_kept = baskets.count()
    if n_kept == 0:
        return spark.createDataFrame([], ITEMSET_SCHEMA)
    from pyspark.ml.fpm import FPGrowth

    # FP-growth keeps sets with count >= ceil(minSupport * n_kept); this
    # value makes that ceiling exactly `need`.
    model = FPGrowth(itemsCol="items", minSupport=(need - 0.5) / n_kept, minConfidence=1.0).fit(baskets)
    sets = model.freqItemsets.where(F.col("freq") >= need)
    return sets.select(
        F.sort_array("items").cast(T.ArrayType(T.LongType(), False)).alias("items"),
        F.col("freq").cast("bigint").alias("n_baskets"),
        (F.col("freq") / F.lit(float(n_baskets))).alias("support"),
    )


def association_rules(
    itemsets: DataFrame, n_baskets: int, min_confidence: float = 0.2
) -> DataFrame:
    """``antecedent, consequent, support, confidence, lift`` from frequent item sets.

    For every set S of two or more items and each c in S: antecedent is
    S without c, consequent c, confidence = n(S) / n(antecedent), lift =
    confidence / support({c}). Keeps rules with confidence at least
    ``min_confidence`` (compared exactly).
    """
    frac = _fraction(min_confidence)
    big = itemsets.where(F.size("items") >= 2).select(
        "items", F.col("n_baskets").alias("n_s"), F.explode("items").alias("consequent")
    )
    rules = big.select(
        F.filter("items", lambda x: x != F.col("consequent")).alias("antecedent"),
        "consequent",
        "n_s",
    )
    antecedents = itemsets.select(F.col("items").alias("antecedent"), F.col("n_baskets").alias("n_a"))
    singles = itemsets.where(F.size("items") == 1).select(
        F.col("items").getItem(0).alias("consequent"), F.col("n_baskets").alias("n_c")
    )
    joined = rules.join(antecedents, "antecedent").join(singles, "consequent")
    kept = joined.where(F.col("n_s") * frac.denominator >= F.col("n_a") * frac.numerator)
    confidence = F.col("n_s").cast("double") / F.col("n_a").cast("double")
    return kept.select(
        "antecedent",
        "consequent",
        (F.col("n_s") / F.lit(float(n_baskets))).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("n_c").cast("double") / F.lit(float(n_baskets)))).alias("lift"),
    )


def basket_count(rows: DataFrame, behaviors: tuple[str, ...] = ("buy",)) -> int:
    """Number of baskets (distinct buyers)."""
    return user_items(rows, behaviors).select("user_id").distinct().count()
