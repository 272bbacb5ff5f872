"""Lines that repeat across documents, marked in a bitmap per document.

Lines are compared by a key: without white space around them and with A to Z in lower case. A key that
stands in several documents keeps its lines in the smallest ``doc_id`` only. Hashed keys are dealt out by
range and read in order of document and position, so the first occurrence is known as rows stream past and
no group is held in memory. Document ids are split into ``HOT_PARTS`` ways first: a line that very many
documents share is settled within each part, and only the first document of each part goes on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HOT_PARTS = 16


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    key = F.btrim(line, F.lit(LINE_SPACE))
    ascii_only = F.octet_length(key) == F.length(key)
    return F.when(ascii_only, F.lower(key)).otherwise(F.translate(key, UPPER, LOWER))


def keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Which lines to keep: ``doc_id, text_hash, keep``, a row per document that loses a line.

    ``keep`` maps the number of a 64-line word to its bits, 1 for a line that stays. Words without a lost
    line are left out, and so are documents that keep everything. Keys under ``min_chars`` characters never
    count. Rows that share a ``doc_id`` count as one document; rows without one neither lose lines nor make
    others lose them.
    """
    lines = (
        docs.where(F.col("doc_id").isNotNull())
        .select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(lines_of(F.col("text"))).alias("pos", "line"))
        .select("doc_id", "text_hash", "pos", line_key(F.col("line")).alias("key"))
        .where(F.length("key") >= min_chars)
        # Two hashes with different seeds make 128 bits.
        .select("doc_id", "text_hash", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
        .withColumn("part", F.pmod(F.hash("doc_id"), F.lit(HOT_PARTS)))
    )
    in_part = Window.partitionBy("h1", "h2", "part").orderBy("doc_id", "pos")
    first = lines.repartitionByRange("h1", "part").withColumn("lost", F.first("doc_id").over(in_part) < F.col("doc_id"))
    # Lines lost within their part are settled: a hash of their own place spreads them out.
    settled = first.withColumn("h1", F.when(F.col("lost"), F.xxhash64("doc_id", "pos")).otherwise(F.col("h1")))
    over_all = Window.partitionBy("h1", "h2", "lost").orderBy("doc_id", "pos")
    lost = settled.withColumn("again", F.first("doc_id").over(over_all) < F.col("doc_id")).where("lost or again")
    bit = F.expr("shiftleft(1L, pos % 64)")
    words = lost.groupBy("doc_id", "text_hash", F.expr("int(pos div 64)").alias("word")).agg(F.bitwise_not(F.bit_or(bit)).alias("bits"))
    return words.groupBy("doc_id", "text_hash").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("keep"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``docs`` without repeated lines, plus ``n_lines`` before dropping and ``n_dropped``.

    Kept lines stay in order, joined by line feeds; a document that loses every line stays with an empty
    text, and a null text stays null. All other columns are returned as they are.
    """
    marks = keep_bitmaps(docs, min_chars).select(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"), "keep")
    marks = marks.withColumnRenamed("keep", "_keep")
    joined = docs.join(marks, (docs["doc_id"] == marks["_doc"]) & (F.xxhash64(docs["text"]) == marks["_hash"]), "left")
    stays = lambda _, i: F.coalesce(
        F.expr("1") == F.getbit(F.try_element_at("_keep", (i / 64).cast("int")), i % 64), F.lit(True)
    )
    kept = F.when(F.col("_keep").isNotNull(), F.filter(lines_of(F.col("text")), stays))
    out = joined.withColumn("_kept", kept)
    n_lines = F.size(lines_of(F.col("text"))).cast("bigint")
    return out.select(
        *[
            F.when(F.col("_kept").isNull(), F.col("text")).otherwise(F.array_join("_kept", "\n")).alias("text")
            if name == "text" else docs[name]
            for name in docs.columns
        ],
        n_lines.alias("n_lines"),
        F.coalesce(n_lines - F.size("_kept"), F.lit(0)).cast("bigint").alias("n_dropped"),
    )
