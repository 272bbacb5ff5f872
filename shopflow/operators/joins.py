"""Joins of many rows per key to a small lookup per key that stay balanced when a key is hot.

A shuffled join sends every row of a key to one task. When one user or item
holds a large share of the log, that task holds the same share of the work,
and adaptive execution cannot split it when the lookup side comes straight
out of an aggregate on the same key (no shuffle stage to split). Here hot
keys are found first, with a partially aggregated count, and joined on the
map side against a broadcast of their lookup rows, so their rows stay in the
tasks that read them; the remaining keys use an ordinary shuffled join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds more than this many rows ...
HOT_KEY_MIN_ROWS = 1_000_000
# ... and more than this share of all rows, so at most 1 / share keys are hot.
HOT_KEY_MIN_SHARE = 1e-4


def hot_keys(rows: DataFrame, keys: list[str], min_rows: int | None = None, min_share: float | None = None):
    """Keys of ``rows`` holding more than ``max(min_rows, min_share * all rows)`` rows, or None.

    None when no key is that large (checked with one small job returning two
    numbers). The result has at most ``1 / min_share`` rows.
    """
    min_rows = HOT_KEY_MIN_ROWS if min_rows is None else min_rows
    min_share = HOT_KEY_MIN_SHARE if min_share is None else min_share
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    total, largest = counts.agg(F.sum("_n"), F.max("_n")).first()
    if not total:
        return None
    threshold = max(min_rows, min_share * total)
    if largest <= threshold:
        return None
    return counts.where(F.col("_n") > F.lit(threshold)).select(*keys)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    min_rows: int | None = None,
    min_share: float | None = None,
) -> DataFrame:
    """Inner join of ``rows`` with ``lookup`` on ``keys``; ``lookup`` has few rows per key.

    Same rows as ``rows.join(lookup, keys)``. Rows of hot keys
    (:func:`hot_keys`) are joined against a broadcast of their lookup rows,
    whose size is bounded by the number of hot keys times the lookup's rows
    per key; other rows use a shuffled join. The output is not partitioned
    by the keys, so a following aggregate on them combines each task's rows
    before its shuffle.
    """
    hot = hot_keys(rows, keys, min_rows, min_share)
    if hot is None:
        return rows.join(lookup, keys)
    hot = F.broadcast(hot)
    hot_lookup = F.broadcast(lookup.join(hot, keys, "left_semi"))
    on_hot = rows.join(hot, keys, "left_semi").join(hot_lookup, keys)
    on_rest = rows.join(hot, keys, "left_anti").join(lookup, keys)
    return on_hot.unionByName(on_rest)
