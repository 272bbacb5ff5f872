"""Conversations rebuilt from messages that quote each other.

Lines that begin with ``>`` are quoted, a level for each sign, and neighbouring lines of one level are a passage.
The lines and sentences of passages are normalised and hashed, and each is joined to the latest earlier message
of the conversation that wrote it. Sentences are found again when a mail program broke the lines anew. The
message that wrote most of the outermost level that can be found is the one replied to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.session import materialize

QUOTE = r"^[ \t]*(>[> \t]*)"
PASSAGE = "\x01"  # put before passages; taken out of texts
SENTENCE_END = r"(?<=[.!?])\s"
TURNS_PER_TASK = 1000


def normalised(line: Column) -> Column:
    return F.btrim(F.regexp_replace(F.lower(F.regexp_replace(line, QUOTE, "")), r"\s+", " "))


def quoted_parts(messages: DataFrame) -> DataFrame:
    """``conv_id, turn, level, hash`` of each line and sentence with words; level 0 is the message's own text."""
    level = lambda line: F.length(F.regexp_replace(F.regexp_extract(line, QUOTE, 1), "[^>]", ""))

    def mark_passages(lines: Column) -> Column:
        """Every line after a line feed, and a passage's first one after a mark and its level."""
        start = lambda line, i: F.coalesce(level(line) != level(F.get(lines, i - 1)), F.lit(True))
        head = lambda line: F.concat(F.lit(PASSAGE), level(line).cast("string"))
        return F.transform(lines, lambda line, i: F.concat(F.when(start(line, i), head(line)).otherwise(""), F.lit("\n"), normalised(line)))

    lines = F.split(F.translate("text", PASSAGE, " "), "\n", -1)
    marked = F.array_join(F.transform(F.array(lines), mark_passages)[0], "")
    passages = messages.select("conv_id", "turn", F.explode(F.split(marked, PASSAGE)).alias("passage")).where("passage <> ''")
    passages = passages.select("conv_id", "turn", F.substring_index("passage", "\n", 1).cast("int").alias("level"), F.regexp_replace("passage", "^[0-9]+\n", "").alias("passage"))
    parts = F.concat(F.split("passage", "\n"), F.split(F.btrim(F.regexp_replace("passage", r"\s+", " ")), SENTENCE_END))
    hashes = F.array_distinct(F.transform(F.filter(parts, lambda part: part != ""), lambda part: F.xxhash64(part)))
    return passages.select("conv_id", "turn", "level", F.explode(hashes).alias("hash"))


def reply_links(messages: DataFrame) -> DataFrame:
    """``conv_id, turn, parent_turn``: the message that each quoting message replies to."""
    lines = quoted_parts(messages).withColumn("block", F.expr("turn div %d" % TURNS_PER_TASK))
    key = ["conv_id", "hash", "block"]
    wrote = F.when(F.col("level") == 0, F.col("turn"))
    # Quotes sort before what the same message wrote, so a message doesn't answer itself.
    so_far = Window.partitionBy(*key).orderBy("turn", F.desc("level")).rowsBetween(Window.unboundedPreceding, 0)
    near = lines.withColumn("wrote", F.last(wrote, ignorenulls=True).over(so_far)).where("level > 0")
    # A line that very many messages share is settled by blocks of turns, and then from block to block.
    blocks = lines.where("level = 0").groupBy(*key).agg(F.max("turn").alias("last"))
    asked = near.where("wrote is null").select(*key, F.lit(None).cast(blocks.schema["last"].dataType).alias("last")).distinct()
    earlier = Window.partitionBy("conv_id", "hash").orderBy("block").rangeBetween(Window.unboundedPreceding, -1)
    far = blocks.union(asked).groupBy(*key).agg(F.max("last").alias("last")).withColumn("far", F.max("last").over(earlier)).drop("last")
    found = near.join(far, key, "left").withColumn("source", F.coalesce("wrote", "far")).where("source is not null")
    shared = found.groupBy("conv_id", "turn", "level", "source").count()
    return shared.groupBy("conv_id", "turn").agg(F.max_by("source", F.struct(-F.col("level"), "count", "source")).alias("parent_turn"))


def link_conversations(messages: DataFrame) -> DataFrame:
    """Every message without its quotes: ``conv_id, turn, role, parent_turn, thread_turn, depth, text``.

    ``thread_turn`` is the message that began the thread. Ordered by ``conv_id, thread_turn, turn`` each
    message follows the one it replies to. A message that quotes nothing, or nothing that an earlier message
    wrote, begins a thread. Null texts stay null. Repeated rows give repeated rows; rows without ``conv_id``
    or ``turn`` are threads of their own. Other columns are ignored.
    """
    messages = messages.select("conv_id", "turn", "role", "text")
    links = materialize(reply_links(messages.where("conv_id is not null and turn is not null")))
    roots = links.select("conv_id", "turn", F.col("parent_turn").alias("to"), F.lit(1).alias("depth"), F.lit(True).alias("open"))
    while True:  # each round doubles the distance that is covered; messages that have their thread's first rest
        onward = roots.select("conv_id", F.col("turn").alias("to"), F.col("to").alias("next"), F.col("depth").alias("more"), F.col("open").alias("on"))
        moved = roots.where("open").drop("open").join(onward, ["conv_id", "to"], "left").select(
            "conv_id", "turn", F.coalesce("next", "to").alias("to"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.coalesce("on", F.lit(False)).alias("open")
        )
        roots = materialize(roots.where("not open").union(moved))
        if roots.where("open").isEmpty():
            break
    own = F.filter(F.split("text", "\n", -1), lambda line: ~line.rlike(QUOTE))
    threads = links.join(roots.select("conv_id", "turn", "to", "depth"), ["conv_id", "turn"])
    return messages.join(threads, ["conv_id", "turn"], "left").select(
        "conv_id", "turn", "role", "parent_turn", F.coalesce("to", "turn").alias("thread_turn"),
        F.coalesce("depth", F.lit(0)).alias("depth"), F.btrim(F.array_join(own, "\n"), F.lit("\n")).alias("text"),
    )
