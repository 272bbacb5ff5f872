"""Looking ahead: how well recommendations meet later purchases, and who is likely to buy next."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions import ratio
from shopflow.operators import recommend
from shopflow.operators.ranking import top_k
from shopflow.schema import BEHAVIORS
from shopflow.session import materialize


def _midnight(day: str) -> Column:
    return F.lit(f"{day} 00:00:00").cast("timestamp_ntz")


def popular_hits(bought: DataFrame, purchases: DataFrame, relevant: DataFrame, k: int) -> DataFrame:
    """The ``relevant`` pairs among each user's ``k`` most purchased items that they have not ``bought``.

    Nobody's list reaches further than ``k`` items plus those they bought, so only that many items are ranked.
    In order of rank, an item's place on a user's list is its rank less the user's own items before it.
    """
    most = bought.groupBy("user_id").count().agg(F.max("count")).first()[0] or 0
    counts = purchases.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_k(counts, k + most, [F.desc("n"), F.asc("item_id")]).select("item_id", F.col("rank").alias("popularity"))
    own = bought.join(relevant.select("user_id").distinct(), "user_id", "left_semi").select("user_id", "item_id", F.lit(1).alias("own"))
    both = own.unionByName(relevant.select("user_id", "item_id", F.lit(0).alias("own"))).join(ranked, "item_id")
    skipped = F.sum("own").over(Window.partitionBy("user_id").orderBy("popularity"))
    return both.withColumn("place", F.col("popularity") - skipped).where((F.col("own") == 0) & (F.col("place") <= k)).select("user_id", "item_id")


def backtest_recommendations(clean: DataFrame, split: str, k: int = 10) -> DataFrame:
    """``model, n_users, n_relevant, n_hits, n_hit_users, hit_rate, recall``: recommendations against later purchases.

    Purchases before ``split`` (yyyy-MM-dd) train two models: ``item_based`` (:func:`recommend.recommend_items`)
    and ``popular``, the most purchased items. Both are measured on the users who bought before ``split`` and
    then bought something new to them. Needs the clean log.
    """
    purchases = materialize(clean.where("behavior = 'buy'"))
    before, after = purchases.where(F.col("ts") < _midnight(split)), purchases.where(F.col("ts") >= _midnight(split))
    bought = materialize(recommend.user_items(before))
    relevant = recommend.user_items(after).join(bought, ["user_id", "item_id"], "left_anti")
    relevant = materialize(relevant.join(bought.select("user_id").distinct(), "user_id", "left_semi"))
    named = recommend.recommend_items(before, recommend.item_similarity(before), k=k)
    hits = {
        "item_based": relevant.join(named, ["user_id", "item_id"], "left_semi"),
        "popular": popular_hits(bought, before, relevant, k),
    }
    sizes = relevant.agg(F.count_distinct("user_id").alias("n_users"), F.count(F.lit(1)).alias("n_relevant"))
    count = lambda model, found: found.agg(F.count(F.lit(1)).alias("n_hits"), F.count_distinct("user_id").alias("n_hit_users")).withColumn("model", F.lit(model))
    found = count("item_based", hits["item_based"]).unionByName(count("popular", hits["popular"]))
    return found.crossJoin(F.broadcast(sizes)).select(  # two rows and one row
        "model", "n_users", "n_relevant", "n_hits", "n_hit_users", ratio("n_hit_users", "n_users").alias("hit_rate"), ratio("n_hits", "n_relevant").alias("recall")
    )


RECENT_DAYS = (1, 3, 7, 14, 28)


def activity_before(clean: DataFrame, day: str, shift: int = 0) -> DataFrame:
    """``user_id, features`` of every user with a row before ``day`` plus ``shift`` days, from those rows alone.

    Features are the logarithms of how often a user clicked, favourited, carted and bought in the last days and
    weeks, of their active days, and of the days since their last row and last purchase.
    """
    until = _midnight(day) + F.make_dt_interval(days=F.lit(shift))
    rows = clean.where(F.col("ts") < until).withColumn("age", F.timestamp_diff("SECOND", F.col("ts"), until) / 86400)
    counts = [
        F.count_if((F.col("behavior") == code) & (F.col("age") <= days)).alias(f"{code}_{days}") for code in BEHAVIORS for days in RECENT_DAYS
    ]
    never = 2.0 * max(RECENT_DAYS)
    others = [
        F.count_distinct(F.floor("age")).alias("active_days"), F.least(F.min("age"), F.lit(never)).alias("idle"),
        F.least(F.coalesce(F.min(F.when(F.col("behavior") == "buy", F.col("age"))), F.lit(never)), F.lit(never)).alias("since_purchase"),
    ]
    per_user = rows.groupBy("user_id").agg(*counts, *others)
    names = [name for name in per_user.columns if name != "user_id"]
    logs = per_user.select("user_id", *[F.log1p(name).alias(name) for name in names])
    return VectorAssembler(inputCols=names, outputCol="features").transform(logs).select("user_id", "features")


def buyers_between(clean: DataFrame, day: str, start: int, stop: int) -> DataFrame:
    """Users with a purchase from ``day`` plus ``start`` days until ``day`` plus ``stop`` days."""
    bound = lambda shift: _midnight(day) + F.make_dt_interval(days=F.lit(shift))
    return clean.where((F.col("behavior") == "buy") & (F.col("ts") >= bound(start)) & (F.col("ts") < bound(stop))).select("user_id").distinct()


def predict_buyers(clean: DataFrame, day: str, days: int = 7) -> DataFrame:
    """``user_id, score``: how likely each user known before ``day`` is to buy within ``days`` days from then.

    A logistic regression learns from the ``days`` days before ``day``: who bought in them, given what they did
    earlier. It is applied to what users did until ``day``. Later rows are never read. Where nobody was known
    that much earlier, there is nothing to learn from and every score is one half. Needs the clean log.
    """
    bought = buyers_between(clean, day, -days, 0).withColumn("label", F.lit(1.0))
    examples = activity_before(clean, day, -days).join(bought, "user_id", "left").fillna(0.0, ["label"])
    examples = materialize(examples)
    known = activity_before(clean, day)
    if examples.isEmpty():
        return known.select("user_id", F.lit(0.5).alias("score"))
    model = LogisticRegression(regParam=0.01, maxIter=50).fit(examples)
    return model.transform(known).select("user_id", vector_to_array("probability")[1].alias("score"))


def predicted_and_actual_buyers(clean: DataFrame, day: str, days: int = 7) -> DataFrame:
    """``user_id, score, bought``: :func:`predict_buyers` beside whether the user did buy in those days."""
    clean = materialize(clean.select("user_id", "behavior", "ts"))  # read four times
    bought = buyers_between(clean, day, 0, days).withColumn("bought", F.lit(True))
    return predict_buyers(clean, day, days).join(bought, "user_id", "left").fillna(False, ["bought"])


HALF_LIVES = (3, 7, 14, 28, 365)  # days after which a purchase counts half as much for a category's level


def demand_levels(daily: DataFrame, day: dt.date, days: int) -> DataFrame:
    """``category_id, event_date, by_half_life``: expected purchases on ``days`` dates from ``day``, from earlier rows alone.

    A category's level is its weighted mean of purchases a day, one for each of ``HALF_LIVES``. It is multiplied by how far
    the whole shop's purchases on that weekday lie from its average day, since single categories sell too little
    to show a week's shape. ``daily`` holds ``category_id, event_date, n``.
    """
    earlier = daily.where(F.col("event_date") < F.lit(day))
    totals = {row.event_date: row.n for row in earlier.groupBy("event_date").agg(F.sum("n").alias("n")).collect()}  # a row a date
    ages = range(1, (day - min(totals)).days + 1) if totals else ()
    weight = lambda age, life: 0.5 ** (age / life)
    weekly = lambda ahead: [totals.get(day - dt.timedelta(age), 0) for age in ages if (age + ahead) % 7 == 0]
    mean = sum(totals.values()) / max(len(ages), 1)
    shapes = [sum(same) / len(same) / mean if (same := weekly(ahead)) else 1.0 for ahead in range(days)]
    age = F.date_diff(F.lit(day), "event_date")
    levels = [F.sum(F.col("n") * F.pow(F.lit(0.5), age / life)) / sum(weight(a, life) for a in ages) if ages else F.lit(0.0) for life in HALF_LIVES]
    per_category = earlier.groupBy("category_id").agg(F.array(*levels).alias("levels"))
    dates = F.array(*[F.struct(F.lit(day + dt.timedelta(ahead)).alias("event_date"), F.lit(shape).alias("shape")) for ahead, shape in enumerate(shapes)])
    return per_category.select("category_id", "levels", F.explode(dates).alias("on")).select(
        "category_id", "on.event_date", F.transform("levels", lambda level: level * F.col("on.shape")).alias("by_half_life")
    )


def forecast_category_demand(clean: DataFrame, day: str, days: int = 7) -> DataFrame:
    """``category_id, event_date, forecast, n_purchases``: expected and actual purchases on ``days`` dates from ``day``.

    Covers every category bought before ``day``. How fast old purchases lose weight is learned: the half-life is
    taken that would have forecast the ``days`` dates before ``day`` best. Later rows only fill ``n_purchases``.
    Needs the clean log.
    """
    start = dt.date.fromisoformat(day)
    daily = materialize(clean.where("behavior = 'buy'").groupBy("category_id", F.to_date("ts").alias("event_date")).agg(F.count(F.lit(1)).alias("n")))
    actual = lambda expected: expected.join(daily, ["category_id", "event_date"], "left").fillna(0, ["n"])
    trial = actual(demand_levels(daily, start - dt.timedelta(days), days))
    errors = trial.agg(*[F.sum(F.pow(F.col("by_half_life")[i] - F.col("n"), F.lit(2))) for i in range(len(HALF_LIVES))]).first()
    best = min(range(len(HALF_LIVES)), key=lambda i: (errors[i] or 0, -i))
    return actual(demand_levels(daily, start, days)).select(
        "category_id", "event_date", F.col("by_half_life")[best].alias("forecast"), F.col("n").alias("n_purchases")
    )
