"""Near-copies by SimHash fingerprints that differ in few bits, found with a ring of segments.

The 64 bits of a fingerprint form a ring of ``SEGMENTS`` segments. If two fingerprints differ in at most
``MAX_BITS`` bits, then from some segment on every chain of consecutive segments stays within its share of
them: the first ``k`` segments differ in at most ``k * MAX_BITS / SEGMENTS`` bits together. With four segments
and three bits, the first segment of that chain is equal and the second differs in one bit at most, so one of
its halves is equal too. Fingerprints therefore meet by the start of the chain, its first segment and half of
the second; those that meet must keep the budgets of longer chains before all their bits are compared.

Documents with equal fingerprints are one row in all of this. Where very many fingerprints meet, they are dealt
to blocks, and every two blocks meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shopflow.llm.components import components
from shopflow.operators.joins import lookup_join
from shopflow.session import fresh_dir

SHINGLE_WORDS = 3
SEED = 42
MAX_BITS = 3
SEGMENTS, WIDTH = 4, 16
HASHES_AT_ONCE = 1_000_000  # shingles of a long text whose bits are added together

# Fingerprints of a block; two blocks meet in one task.
BLOCK = 2048
# Fingerprints compared with all others at once.
ROWS_AT_ONCE = 256

PAIRS_DDL = "a bigint, b bigint"


def shingle_hashes(text: str | None) -> Iterator[np.ndarray]:
    """XXH64 of every run of three words of ``text`` joined by spaces, repeats included, in bounded pieces.

    Words are runs without ASCII white space, A to Z in lower case. A shorter text is one shingle; a text
    without words has none.
    """
    words = (text or "").encode().lower().split()  # on bytes both touch ASCII only
    if not words:
        return
    joined = b" ".join(words)
    after = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], after[:-1]])
    size = min(SHINGLE_WORDS, len(words))
    starts, ends = starts[: len(words) - size + 1].tolist(), (after[size - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), HASHES_AT_ONCE):
        some = slice(at, at + HASHES_AT_ONCE)
        yield np.fromiter((digest(joined[i:j], SEED) for i, j in zip(starts[some], ends[some])), np.uint64)


def fingerprint(text: str | None) -> int:
    """The bits set in over half of the shingles' hashes; 0 without words."""
    total, ones = 0, np.zeros(64, np.int64)
    for hashes in shingle_hashes(text):
        total += len(hashes)
        octets = hashes.astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


@F.pandas_udf(LongType())
def fingerprints(texts: pd.Series) -> pd.Series:
    """Fingerprints as signed 64-bit integers with the same bits."""
    return pd.Series(np.array([fingerprint(text) for text in texts], np.uint64).view(np.int64))


def rotated(bits: Column, by: int) -> Column:
    """The fingerprint turned so that its ring starts ``by`` bits later."""
    return F.shiftleft(bits, by).bitwiseOR(F.shiftrightunsigned(bits, 64 - by)) if by else bits


def meeting_places(prints: DataFrame) -> DataFrame:
    """Each fingerprint as ``turned`` (its ring from ``segment`` on), once per chain start and half: ``place``."""
    places = []
    for segment in range(SEGMENTS):
        turned = rotated(F.col("print"), segment * WIDTH)
        first = F.shiftrightunsigned(turned, 64 - WIDTH)
        for half in range(2):
            second = F.shiftrightunsigned(turned, 64 - WIDTH - (half + 1) * WIDTH // 2).bitwiseAND(F.lit((1 << WIDTH // 2) - 1))
            chain = F.shiftleft(first, WIDTH // 2).bitwiseOR(second)
            places.append(F.struct((chain * 2 * SEGMENTS + 2 * segment + half).cast("int").alias("place"), turned.alias("turned")))
    return prints.select(F.inline(F.array(*places)))


def in_blocks(places: DataFrame) -> DataFrame:
    """``places`` with the ``part`` of a place where each fingerprint goes, so that no part is large.

    Crowded places, at most one for every ``BLOCK`` rows, are dealt to blocks; a fingerprint goes to one part
    for each other block, where it meets that block.
    """
    crowded = places.groupBy("place").count().where(F.col("count") > 2 * BLOCK)
    crowded = crowded.select("place", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    dealt = places.join(F.broadcast(crowded), "place", "left")
    own = F.pmod(F.xxhash64("turned"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != own)
    part = F.transform(others, lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other))
    return dealt.select("place", F.explode(F.coalesce(part, F.array(F.lit(0)))).alias("part"), "turned")


def within_budgets(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which pairs of turned fingerprints keep the budget of every chain: a row for each of ``one``."""
    differing = one[:, None] ^ others
    near = np.bitwise_count(differing >> np.uint64(64 - 2 * WIDTH)) <= 2 * MAX_BITS // SEGMENTS
    for segments in range(3, SEGMENTS + 1):
        rows, columns = np.nonzero(near)
        chain = differing[rows, columns] >> np.uint64(64 - segments * WIDTH)
        near[rows, columns] = np.bitwise_count(chain) <= segments * MAX_BITS // SEGMENTS
    return near


def spanning_links(turned: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect all fingerprints of one place that near ones connect, and no more than needed.

    Each fingerprint, once reached, is compared only with those not reached yet.
    """
    unreached = np.unique(turned)
    while len(unreached):
        reached, unreached = unreached[:1], unreached[1:]
        while len(reached) and len(unreached):
            some, reached = reached[:ROWS_AT_ONCE], reached[ROWS_AT_ONCE:]
            near = within_budgets(some, unreached)
            found = near.any(axis=0)
            yield from zip(some[near[:, found].argmax(axis=0)].tolist(), unreached[found].tolist(), strict=True)
            reached, unreached = np.concatenate([reached, unreached[found]]), unreached[~found]


def find_links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links between fingerprints (``PAIRS_DDL``) from rows sorted by ``place`` and ``part``."""

    def links(frame: pd.DataFrame) -> pd.DataFrame:
        change = np.flatnonzero(np.any(np.diff(frame[["place", "part"]].to_numpy(), axis=0), axis=1)) + 1
        bounds = np.concatenate([[0], change, [len(frame)]])
        turned, place = frame["turned"].to_numpy().view(np.uint64), frame["place"].to_numpy()
        found = []
        for i in np.flatnonzero(np.diff(bounds) > 1).tolist():
            start, stop = bounds[i], bounds[i + 1]
            back = int(place[start]) // 2 % SEGMENTS * WIDTH
            for pair in spanning_links(turned[start:stop]):
                found.append([(bits >> back | bits << 64 - back) & (1 << 64) - 1 for bits in pair])
        pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
        return pd.DataFrame({"a": pairs.min(axis=1), "b": pairs.max(axis=1)} if len(pairs) else {"a": [], "b": []}).astype("int64")

    waiting = None
    for frame in frames:
        frame = frame if waiting is None else pd.concat([waiting, frame], ignore_index=True)
        last = frame[["place", "part"]].iloc[-1] if len(frame) else None
        if last is None:
            continue
        open_part = (frame["place"] == last["place"]) & (frame["part"] == last["part"])  # may go on in the next frame
        waiting = frame[open_part]
        yield links(frame[~open_part])
    if waiting is not None:
        yield links(waiting)


def near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, print, component_id`` of every row of ``docs``: its fingerprint and its group of near-copies.

    Documents are linked when their fingerprints differ in at most ``MAX_BITS`` bits; a group is everything
    that links reach, named by its least ``doc_id``. Texts that are null, empty or without words have
    fingerprint 0 and are linked like any others. Rows without ``doc_id`` link others but name no group;
    repeated rows each give a row. Other columns are not looked at.
    """
    path = fresh_dir(docs.sparkSession, "simhash-prints")
    docs.select(F.col("doc_id").cast("bigint"), fingerprints("text").alias("print")).write.parquet(path)
    stored = docs.sparkSession.read.schema("doc_id bigint, print bigint").parquet(path)
    prints = stored.groupBy("print").agg(F.min("doc_id").alias("first"))
    meetings = in_blocks(meeting_places(prints)).repartition("place", "part").sortWithinPartitions("place", "part")
    groups = components(meetings.mapInPandas(find_links, PAIRS_DDL)).withColumnRenamed("node", "print")
    # Fingerprints near no other are groups of their own and need no table.
    named = groups.join(prints, "print").groupBy("component").agg(F.min("first").alias("component_id"))
    named = groups.join(named, "component").select("print", "component_id")
    alone = prints.join(groups, "print", "left_anti").select("print", F.col("first").alias("component_id"))
    return lookup_join(stored, named.union(alone), ["print"]).select("doc_id", "print", "component_id")
