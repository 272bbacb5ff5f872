"""Order-sensitive fingerprints of texts, whose likeness follows the edit distance.

A text is read as pairs of neighbouring words. Repeated pairs are numbered, so that each occurrence counts
on its own. The pairs with the smallest hashes are selected, put back in the order of the text, and each is
hashed together with the one that follows it. Moving, adding or removing a part of the text changes the
entries made there and leaves the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SELECTED = 64
WORD = r"\S{1,8}"  # longer runs are read in parts, so that texts without spaces have words too
FIRST_KEY = -(1 << 63)  # place of rows without an id
# Distances by which a run of equal pairs is measured, largest first.
STRIDES = [1 << i for i in range(24, -1, -1)]


def with_fingerprint(df: DataFrame, text: str, into: str) -> DataFrame:
    """``df`` with column ``into``: the fingerprint of column ``text``, an array of up to ``SELECTED`` hashes.

    Equal texts have equal fingerprints. A text without words, or null, has one entry of its own kind.
    """
    pairs, numbered = f"_{into}_pairs", f"_{into}_numbered"
    words = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(WORD), F.lit(0))
    df = df.withColumn(numbered, F.when(F.size(words) > 0, words).otherwise(F.array(F.lit(""))))
    hashes = F.zip_with(numbered, F.slice(numbered, F.lit(2), F.size(numbered)), lambda a, b: F.xxhash64(a, b))
    df = df.withColumn(pairs, F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at")))))

    def earlier(pair: Column, i: Column) -> Column:
        """Equal pairs before this one; they stand right before it, so their number is searched by halves."""
        same = lambda back: (back <= i) & (F.get(F.col(pairs), i - back)["h"] == pair["h"])
        steps = F.array(*[F.lit(s) for s in STRIDES])
        count = F.aggregate(steps, F.lit(0), lambda n, step: F.when(same(n + step), n + step).otherwise(n))
        return F.when(same(F.lit(1)), count).otherwise(F.lit(0))

    selected = F.slice(
        F.sort_array(F.transform(pairs, lambda p, i: F.struct(F.xxhash64(p["h"], earlier(p, i)).alias("h"), p["at"].alias("at")))), 1, SELECTED
    )
    df = df.withColumn(numbered, F.sort_array(F.transform(selected, lambda p: F.struct(p["at"], p["h"]))))
    after = F.slice(numbered, F.lit(2), F.size(numbered))
    entries = F.zip_with(numbered, after, lambda a, b: F.xxhash64(a["h"], b["h"]))
    return df.withColumn(into, entries).drop(pairs, numbered)


def likeness(a: str, b: str) -> Column:
    """Share of entries that two fingerprints have in common, 0 to 1."""
    return 2 * F.size(F.array_intersect(a, b)) / (F.size(F.array_distinct(a)) + F.size(F.array_distinct(b)))


def as_text(fingerprint: str) -> Column:
    return F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.hex(h.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>`` of the next row by descending ``doc_id``; after the last comes the first.

    Rows that share an id follow each other in the order of their texts; rows without one come last. Ids are
    cut into ranges of about equal size, a task each, and every range also gets the row after its last.
    """
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.withColumn("_key", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(FIRST_KEY)))
    cuts = sorted({int(q) for q in docs.select(F.col("doc_id").cast("double")).approxQuantile("doc_id", [i / tasks for i in range(1, tasks)], 0.25 / tasks)}) if tasks > 1 else []
    bounds = F.array(*[F.lit(c) for c in cuts]).cast("array<bigint>")
    ranged = keyed.withColumn("_range", F.size(F.filter(bounds, lambda b: b <= F.col("_key"))))
    tops = ranged.groupBy("_range").agg(F.max("_key").alias("top")).orderBy("_range").collect()  # one row per range
    if not tops:
        return docs.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    follows = {top["top"]: tops[(i + 1) % len(tops)]["_range"] for i, top in enumerate(tops)}
    first_text = Window.partitionBy("_key").orderBy("text")
    heads = keyed.where(F.col("_key").isin(*follows)).withColumn("_nth", F.row_number().over(first_text)).where("_nth = 1").drop("_nth")
    to_range = F.create_map(*[F.lit(x) for pair in follows.items() for x in pair])
    rows = ranged.withColumn("_extra", F.lit(False)).unionByName(
        heads.withColumns({"_range": F.element_at(to_range, F.col("_key")), "_extra": F.lit(True)})
    )
    order = Window.partitionBy("_range").orderBy("_extra", F.desc("_key"), "text")
    rows = rows.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
    return rows.where("not _extra").drop("_key", "_range", "_extra")
