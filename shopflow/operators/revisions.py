"""How daily figures grow as late rows arrive, run by run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions import instant_to_local
from shopflow.operators import cleaning
from shopflow.schema import DEFAULT_RULES, EVENT_KEY, ShopRules

FIGURES = ("n_events", "dau", "revenue")
MONEY = "decimal(28,2)"
REVISIONS_DDL = f"event_date date, run_on date, n_events bigint, dau bigint, revenue {MONEY}"


def report_revisions(log: DataFrame, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """``event_date, run_on, n_events, dau, revenue``: the figures of each date after every nightly run that changed them.

    The run at the midnight that begins ``run_on`` sees the rows of the raw ``log`` received before it. Rather
    than cleaning the log once per run, each event adds to its date when its first copy arrives, and its amount
    again when a copy with a larger one does; the sums up to a run are then that run's figures.
    """
    received = F.date_add(F.to_date(instant_to_local("received_at", rules.tz, rules.fixed_offset_seconds())), 1)
    copies = cleaning.valid_behavior_rows(log, rules, keep=("received_at",)).groupBy(*EVENT_KEY, received.alias("run_on"))
    copies = copies.agg(F.max("amount").alias("amount")).withColumn("event_date", F.to_date("ts"))
    earlier = Window.partitionBy(*EVENT_KEY).orderBy("run_on").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.max("amount").over(earlier), F.lit(0))
    added = F.when(F.col("behavior") == "buy", F.greatest(F.coalesce("amount", F.lit(0)) - before, F.lit(0))).otherwise(0)
    first = F.count(F.lit(1)).over(earlier) == 0
    events = copies.select("event_date", "run_on", "user_id", first.cast("bigint").alias("n_events"), added.cast(MONEY).alias("revenue"))
    per_user = events.groupBy("event_date", "user_id", "run_on").agg(F.sum("n_events").alias("n_events"), F.sum("revenue").alias("revenue"))
    arrival = Window.partitionBy("event_date", "user_id").orderBy("run_on")  # a row per run, however busy the user is
    per_run = per_user.withColumn("dau", (F.row_number().over(arrival) == 1).cast("bigint")).groupBy("event_date", "run_on").agg(
        *[F.sum(name).alias(name) for name in FIGURES]
    )
    changed = per_run.where(" or ".join(f"{name} > 0" for name in FIGURES))
    so_far = Window.partitionBy("event_date").orderBy("run_on")
    kinds = {"revenue": MONEY}
    return changed.select("event_date", "run_on", *[F.sum(name).over(so_far).cast(kinds.get(name, "bigint")).alias(name) for name in FIGURES])


def revision_summary(revisions: DataFrame) -> DataFrame:
    """Per ``event_date`` its first published and final figures, and the date from which on they no longer moved.

    First published are those of the run at the midnight that ends the date, 0 if nothing had arrived by then.
    """
    published = F.date_add("event_date", 1)
    figures = F.struct("run_on", *FIGURES)
    found = revisions.groupBy("event_date").agg(
        F.max(F.when(F.col("run_on") <= published, figures)).alias("first"), F.max(figures).alias("final")
    )
    zero = {"n_events": F.lit(0).cast("bigint"), "dau": F.lit(0).cast("bigint"), "revenue": F.lit(0).cast(MONEY)}
    return found.select(
        "event_date", *[F.coalesce(f"first.{name}", zero[name]).alias(f"first_{name}") for name in FIGURES],
        *[F.col(f"final.{name}").alias(f"final_{name}") for name in FIGURES], F.greatest("final.run_on", published).alias("settled_on"),
    )
