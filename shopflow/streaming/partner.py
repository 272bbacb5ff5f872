"""Streaming upsert of the partner feed: a stored table of the latest delivery of every event.

Each micro-batch is stored in one place of a ring, so writing costs only the batch. After every ``MERGE_EVERY``
batches they are merged into the table by ``event_id``; readers add the few batches since. The table has two
places too. A merge writes its new state to the one not in use, and readers take the one with the later
version. What is in use is never overwritten, and a batch replayed after a failure replaces itself.

A delivery that maps to no shop event stays as the event's latest: readers then find no row for it, and an older
delivery that arrives late cannot bring the row back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.schema import DEFAULT_RULES, ShopRules
from shopflow.sources import partner
from shopflow.sources.stored import read_rows
from shopflow.sources.writers import write_partitioned

MERGE_EVERY = 16
DELIVERY_DDL = (
    "event_id bigint, sent_at timestamp, action string, attrs string, member_id bigint, sku_id bigint, category_id bigint,"
    " occurred_at timestamp, version bigint, place int"
)


def merged_version(table: DataFrame) -> tuple[int, int]:
    """The last micro-batch in the merged ``table`` and the place that holds its state; -1 and 1 before any merge."""
    return tuple(table.agg(F.max(F.struct("version", "place")).alias("now")).first()["now"] or (-1, 1))


def latest_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """The latest delivery of every event that was merged into ``path`` so far."""
    table, recent = (read_rows(spark, f"{path}/{name}", DELIVERY_DDL, "event_id") for name in ("table", "recent"))
    version, place = merged_version(table)
    return partner.latest_deliveries(table.where(F.col("place") == place).union(recent.where(F.col("version") > version)))


def merge_deliveries(deliveries: DataFrame, batch_id: int, path: str) -> None:
    """Merge the ``deliveries`` of a micro-batch into ``path`` by ``event_id``; of each event, the one sent last stays."""
    spark, version = deliveries.sparkSession, F.lit(batch_id).cast("bigint").alias("version")
    # The ring is long enough to make up for a merge that was lost.
    ring = F.lit(batch_id % (2 * MERGE_EVERY)).alias("place")
    write_partitioned(partner.latest_deliveries(deliveries).select("*", version, ring), f"{path}/recent", "place")
    merged, place = merged_version(read_rows(spark, f"{path}/table", DELIVERY_DDL, "event_id"))
    if batch_id - merged >= MERGE_EVERY:
        write_partitioned(latest_deliveries(spark, path).select("*", version, F.lit(1 - place).alias("place")), f"{path}/table", "place")


def partner_table(spark: SparkSession, path: str, codes: DataFrame, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """The canonical partner events of the table at ``path``: the latest delivery of each, mapped."""
    return partner.map_partner_events(latest_deliveries(spark, path), codes, rules)


def start_partner_upsert(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Merge every micro-batch of the partner feed into the table at ``path``."""
    writer = stream.writeStream.foreachBatch(lambda batch, number: merge_deliveries(batch, number, path)).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()
