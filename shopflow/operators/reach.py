"""Distinct users of every date range, counted without reading events once per range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.schema import BEHAVIORS, ShopRules

REACH_DDL = "start_date date, end_date date, category_id bigint, n_users bigint, " + ", ".join(f"n_{b}_users bigint" for b in BEHAVIORS)


def date_range_reach(rows: DataFrame, rules: ShopRules) -> DataFrame:
    """``start_date, end_date, category_id, n_users, n_<behavior>_users`` of every range of dates in the rules' window.

    Rows without ``category_id`` cover all categories. A user counts for a range if their first active date from
    its start on is not after its end. That date is the same for all starts since their previous active date,
    so each active date adds one to a small table of counts, from which all ranges are summed. Accepts copies.
    """
    by = ["user_id", "category_id", "day"]
    flags = [F.max(F.col("behavior") == b).alias(b) for b in BEHAVIORS]
    daily = rows.withColumn("day", F.to_date("ts")).groupingSets([by, ["user_id", "day"]], *by).agg(*flags)
    earlier = Window.partitionBy("user_id", "category_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)

    def first_start(hit: Column) -> Column:
        """The earliest start from which this date is the user's first one with a hit."""
        return F.coalesce(F.date_add(F.max(F.when(hit, F.col("day"))).over(earlier), 1), F.lit(rules.start).cast("date"))

    hits = {"n_users": F.lit(True)} | {f"n_{b}_users": F.col(b) for b in BEHAVIORS}
    marks = [F.when(hit, F.struct(F.lit(name).alias("measure"), first_start(hit).alias("since"))) for name, hit in hits.items()]
    marked = daily.select("category_id", "day", F.array_compact(F.array(*marks)).alias("marks"))
    counts = marked.select("category_id", "day", F.explode("marks").alias("mark")).groupBy("category_id", "day", "mark").count()
    starts = counts.withColumn("start_date", F.explode(F.sequence("mark.since", "day")))
    firsts = starts.groupBy("category_id", "start_date", "day").agg(
        *[F.sum(F.when(F.col("mark.measure") == name, F.col("count")).otherwise(0)).alias(name) for name in hits]
    )
    in_order = Window.partitionBy("category_id", "start_date").orderBy("day")
    last = F.date_sub(F.coalesce(F.lead("day").over(in_order), F.lit(rules.end).cast("date")), 1)
    sums = firsts.select("category_id", "start_date", "day", last.alias("last"), *[F.sum(name).over(in_order).alias(name) for name in hits])
    return sums.select("start_date", F.explode(F.sequence("day", "last")).alias("end_date"), "category_id", *hits)
