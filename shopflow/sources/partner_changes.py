"""An hourly feed of what changed in the bound partner events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions import instant_to_local
from shopflow.schema import ShopRules, local_date_to_epoch
from shopflow.session import materialize
from shopflow.sources.partner import PARTNER_COLUMNS, latest_deliveries, map_partner_events
from shopflow.sources.stored import read_rows, replace_partitions

VALUES = PARTNER_COLUMNS[1:]
CHANGES_DDL = (
    "run_at timestamp_ntz, event_id bigint, change string, user_id bigint, item_id bigint, category_id bigint,"
    " behavior string, ts timestamp_ntz, amount decimal(18,2), channel string"
)


def next_run(sent_at: str, rules: ShopRules) -> Column:
    """The first full hour after ``sent_at``, in shop-local time: the run that first sees the delivery."""
    return instant_to_local(F.timestamp_seconds((F.floor(F.unix_seconds(sent_at) / 3600) + 1) * 3600), rules.tz)


def changes(events: DataFrame, codes: DataFrame, known: DataFrame, rules: ShopRules) -> DataFrame:
    """What each hourly run over ``events`` changes, given ``known``: the changes published before them.

    A later delivery always wins, so an event can only change in runs that see a new delivery of it, and its
    latest one then decides alone.
    """
    seen = latest_deliveries(events.withColumn("run_at", next_run("sent_at", rules)), ("event_id", "run_at"))
    bound = map_partner_events(seen, codes, rules, ("run_at",)).select("event_id", "run_at", F.struct(*VALUES).alias("now"))
    versions = seen.select("event_id", "run_at").join(bound, ["event_id", "run_at"], "left").withColumn("fresh", F.lit(True))
    state = F.when(F.col("change") != "delete", F.struct(*VALUES))
    last = known.groupBy("event_id").agg(F.max(F.struct("run_at", state.alias("now"))).alias("last")).select("event_id", "last.*", F.lit(False).alias("fresh"))
    versions = versions.unionByName(last.join(events.select("event_id").distinct(), "event_id", "left_semi"))
    before = F.lag("now").over(Window.partitionBy("event_id").orderBy("run_at"))
    now, before_is_null = F.col("now"), F.col("before").isNull()
    change = F.when(before_is_null & now.isNotNull(), "insert").when(~before_is_null & now.isNull(), "delete").when(~now.eqNullSafe(F.col("before")), "update")
    found = versions.withColumn("before", before).where("fresh").withColumn("change", change).where("change is not null")
    return found.select("run_at", "event_id", "change", "now.*")


def publish_changes(events: DataFrame, codes: DataFrame, folder: str, rules: ShopRules) -> DataFrame:
    """Bring the stored feed in ``folder`` up to the run after the latest delivery, and return all of it.

    One call makes up for all hourly runs since the last one. The hour it reached is noted once its changes are
    stored. The next call begins with the date of that hour and replaces whole dates, so a call that stopped
    halfway, or is repeated, neither loses a change nor publishes one twice. A delivery must be stored by the
    time the run after its ``sent_at`` starts; those without ``sent_at`` are never seen.
    """
    spark, feed, runs = events.sparkSession, f"{folder}/changes", f"{folder}/runs"
    reached = read_rows(spark, runs, "run_at timestamp_ntz", "run_at").agg(F.max("run_at")).first()[0]
    latest = events.agg(F.max("sent_at").alias("sent_at")).select(next_run("sent_at", rules)).first()[0]
    stored = lambda: read_rows(spark, feed, f"{CHANGES_DDL}, run_date date", "event_id")
    if latest is not None and (reached is None or latest > reached):
        arrived, known = events.where("sent_at is not null"), stored()
        if reached is None:
            known = known.limit(0)
        else:
            day = reached.date().isoformat()
            arrived = arrived.where(F.col("sent_at") >= F.timestamp_seconds(F.lit(local_date_to_epoch(day, rules.tz) - 3600)))
            known = known.where(F.col("run_date") < F.lit(day).cast("date"))
        found = materialize(changes(arrived, codes, known, rules).withColumn("run_date", F.to_date("run_at")))
        dates = arrived.select(F.to_date(next_run("sent_at", rules)).alias("run_date"))
        replace_partitions(found, dates, feed)
        spark.createDataFrame([(latest,)], "run_at timestamp_ntz").write.mode("append").parquet(runs)
    return stored().drop("run_date")
