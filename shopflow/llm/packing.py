"""Documents packed into as few fixed-length sequences as a bin-completion search finds.

Only lengths matter for packing, and there are at most ``capacity`` of them. The corpus is reduced to a
count per length; the search plans on that small table, whatever the number of documents, and every piece
then takes a place of its length in the plan. Pieces are never gathered anywhere.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.segments import encoder
from shopflow.session import fresh_dir

PIECES_DDL = "doc_id bigint, piece int, start bigint, length bigint, ids binary, part int, nth bigint"
BRANCHES = 3  # fillings tried around a largest piece, least waste first
SEARCH_NODES = 20_000  # steps of the search; the best plan found by then counts


class Pattern(NamedTuple):
    """The lengths of one sequence and how many sequences are filled this way."""

    lengths: tuple[int, ...]
    times: int


def lower_bound(counts: np.ndarray, capacity: int) -> int:
    """Sequences that any packing needs: those of pieces too long to share one, and the rest by volume."""
    sizes = np.arange(capacity + 1)
    n, volume = np.concatenate([[0], np.cumsum(counts)]), np.concatenate([[0], np.cumsum(counts * sizes)])
    best, half = -(-int(volume[-1]) // capacity), capacity // 2
    for k in range(half + 1):
        alone = int(n[capacity + 1] - n[capacity - k + 1])
        large = int(n[capacity - k + 1] - n[half + 1])
        room = large * capacity - int(volume[capacity - k + 1] - volume[half + 1])
        best = max(best, alone + large + max(0, -(-(int(volume[half + 1] - volume[k]) - room) // capacity)))
    return best


def best_fit(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Best-fit decreasing over counted lengths: equal sequences are filled together."""
    open_by_room: dict[int, list[Pattern]] = {capacity: []}
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        for room in sorted(r for r in open_by_room if length <= r < capacity):
            # A sequence that took this length may have room for it again: its new room is smaller, so it
            # is looked at by the next loop over rooms.
            while left and room >= length and open_by_room.get(room):
                lengths, times = open_by_room[room].pop()
                fits = min(room // length, left)
                used = min(times, left // fits)
                if used < times:
                    open_by_room[room].append(Pattern(lengths, times - used))
                open_by_room.setdefault(room - fits * length, []).append(Pattern(lengths + (length,) * fits, used))
                left -= used * fits
        per = capacity // length
        for fits, times in ((per, left // per), (left % per, 1)):
            if fits and times:
                open_by_room.setdefault(capacity - fits * length, []).append(Pattern((length,) * fits, times))
    return [pattern for patterns in open_by_room.values() for pattern in patterns]


def fillings(counts: np.ndarray, room: int) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room`` with up to three lengths, least waste first.

    A filling is dominated when one with fewer, larger pieces uses the room as well: so the last piece is
    always the longest that fits, and more pieces count only if they leave less waste.
    """
    there = np.flatnonzero(counts[: room + 1])
    if not len(there):
        return [()]
    fit = np.zeros(room + 1, np.int64)  # the longest length there is up to each room
    fit[there] = there
    fit = np.maximum.accumulate(fit)
    found = [(int(fit[room]),)]
    if found[0][0] < room:
        second = np.minimum(fit[room - there], there)
        clash = (second == there) & (counts[there] < 2)
        second[clash] = fit[np.maximum(there[clash] - 1, 0)]
        total = np.where(second > 0, there + second, 0)
        order = np.argsort(-(total * (room + 1) + there), kind="stable")[:BRANCHES]
        found += [(int(there[i]), int(second[i])) for i in order if total[i] > found[0][0]]
        if max(map(sum, found)) < room:
            for first in there[::-1][:64].tolist():
                rest = counts[: room - first + 1].copy()
                if first < len(rest):
                    rest[first] -= 1
                pair = np.flatnonzero(rest)
                if len(pair):
                    other = fit[room - first - pair]
                    ok = (other > 0) & (other <= pair) & ((other != pair) | (rest[pair] > 1)) & ((other != first) | (rest[min(first, len(rest) - 1)] > 0))
                    if ok.any():
                        best = int(np.argmax(np.where(ok, pair + other, 0)))
                        found.append((first, int(pair[best]), int(other[best])))
                        if sum(found[-1]) == room:
                            break
    found.sort(key=lambda f: (-sum(f), len(f)))
    return found[:BRANCHES]


def plan_sequences(lengths: dict[int, int], capacity: int, nodes: int = SEARCH_NODES) -> list[Pattern]:
    """Fill sequences of ``capacity`` with the counted ``lengths``, as few as the search finds.

    Branch and bound: the largest piece left is completed by each undominated filling in turn, as often as
    the counts allow. A branch whose waste already rules out fewer sequences than the best plan is cut;
    best-fit decreasing gives the first best plan, and also finishes each branch. The search ends when a
    plan meets the lower bound, or after ``nodes`` steps.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in lengths.items():
        counts[length] = n
    volume, bound = int((counts * np.arange(capacity + 1)).sum()), lower_bound(counts, capacity)
    best = best_fit(counts, capacity)
    fewest = sum(p.times for p in best)
    stack: list[tuple[np.ndarray, tuple, int, int]] = [(counts, (), 0, 0)]
    while stack and fewest > bound and nodes > 0:
        nodes -= 1
        left, made, used, waste = stack.pop()
        if -(-(volume + waste) // capacity) >= fewest:
            continue
        there = np.flatnonzero(left)
        if not len(there):
            if used < fewest:
                fewest, best = used, []
                while made:
                    pattern, made = made
                    best.append(pattern)
            continue
        largest = int(there[-1])
        rest = left.copy()
        rest[largest] -= 1
        for filling in reversed(fillings(rest, capacity - largest)):
            pattern = (largest, *filling)
            times = min(int(left[length]) // n for length, n in Counter(pattern).items())
            after = left.copy()
            for length in pattern:
                after[length] -= times
            room = capacity - sum(pattern)
            if room and after[1 : room + 1].any():  # the filling was cut at three pieces: go on best-fit
                extra = best_fit_into(after, room, times)
                pattern += extra
                room -= sum(extra)
            stack.append((after, (Pattern(pattern, times), made), used + times, waste + room * times))
    return best


def best_fit_into(counts: np.ndarray, room: int, times: int) -> tuple[int, ...]:
    """Take from ``counts`` the longest lengths that fit ``room``, ``times`` of each."""
    taken = []
    while len(there := np.flatnonzero(counts[: room + 1] >= times)) and there[-1] > 0:
        taken.append(int(there[-1]))
        counts[taken[-1]] -= times
        room -= taken[-1]
    return tuple(taken)


def cut_into_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Token pieces of every whole ``text``: ``doc_id, piece, start, length, ids``.

    Each document gets ``end_id`` at its end; only one longer than ``capacity`` is cut. A null text counts
    as empty. ``part`` and ``nth`` number the pieces of one length within a task.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end = encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = []
                some = batch.slice(at, 500)
                for doc_id, ids in zip(some.column(0).to_pylist(), ids_of.encode(some.column(1).to_pylist()), strict=True):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        held = ids[start : start + 4 * capacity]
                        length = len(held) // 4
                        rows.append((doc_id, piece, start // 4, length, held, part, seen[length]))
                        seen[length] += 1
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids", "part", "nth"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, PIECES_DDL)


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, without gaps from 0 in each sequence.

    Needs ``length`` and the numbering by ``part`` and ``nth``; read a stored table, since it is read twice.
    The driver gets one count per length, at most ``capacity`` rows.
    """
    spark = pieces.sparkSession
    by_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    lengths = {row["length"]: row["n"] for row in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places, first, taken = [], 0, Counter()
    for pattern in plan_sequences(lengths, capacity):
        offset = 0
        for length in pattern.lengths:
            places.append((length, taken[length], taken[length] + pattern.times, first, offset))
            taken[length] += pattern.times
            offset += length
        first += pattern.times
    plan = spark.createDataFrame(places, "length bigint, from_rank bigint, to_rank bigint, first_sequence bigint, offset bigint")
    before = Window.partitionBy("length").orderBy("part")
    firsts = by_part.select("length", "part", (F.sum("n").over(before) - F.col("n")).alias("earlier"))
    ranked = pieces.join(firsts, ["length", "part"]).withColumn("rank", F.col("earlier") + F.col("nth"))
    # The plan has a row per pattern and piece, bounded by the lengths and not by the corpus.
    placed = ranked.alias("p").join(
        F.broadcast(plan.alias("q")),
        (F.col("p.length") == F.col("q.length")) & (F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank")),
    )
    return placed.select(
        "p.*", (F.col("first_sequence") + F.col("rank") - F.col("from_rank")).alias("sequence_id"), "offset"
    ).drop("part", "nth", "earlier", "rank")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Every piece of ``docs`` with its place: ``doc_id, piece, start, length, ids, sequence_id, offset``.

    The pieces are stored once in the shared checkpoint folder. Repeated rows are packed like any others;
    extra columns are ignored; an empty table gives an empty result.
    """
    path = fresh_dir(docs.sparkSession, "packing")
    cut_into_pieces(docs, tokenizer_file, capacity, end_id).write.parquet(path)
    placed = place_pieces(docs.sparkSession.read.schema(PIECES_DDL).parquet(path), capacity)
    return placed.select("doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")
