"""Token ids of a corpus in directly addressable codes, stored as Parquet.

An id is cut into 8-bit chunks. Level 0 holds the lowest chunk of every id; a bitmap marks the ids that
continue, and level 1 holds only their next chunks, and so on. A rank directory gives the number of marks
before any block of the bitmap, so the place of a continued id on the next level, and with it any single
token, is found without decoding the ids before it.

An archive is a Parquet dataset with a row per segment of whole documents, in ascending ``doc_id`` order:
``shard`` (the writing partition), ``first`` (ids of the shard before the segment), ``n_ids``, ``doc_ids``,
``doc_starts`` (places in the segment, with the end) and ``levels``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.segments import encoder

CHUNK_BITS = 8
RANK_BLOCK = 512  # bits of a bitmap per entry of its rank directory
SEGMENT_IDS = 1 << 20  # a segment is closed by the document that reaches this many ids

LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
ARCHIVE = pa.schema([
    ("shard", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_starts", pa.list_(pa.int64())), ("levels", pa.list_(LEVEL)),
])
ARCHIVE_DDL = (
    "shard int, first bigint, n_ids bigint, doc_ids array<bigint>, doc_starts array<bigint>, "
    "levels array<struct<chunks: binary, more: binary, ranks: binary>>"
)


def build_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of ``ids`` (unsigned 32-bit): chunks, continuation bitmap and rank directory of each."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest):
        more = rest >= 1 << CHUNK_BITS
        marks = np.add.reduceat(more, np.arange(0, len(more), RANK_BLOCK), dtype=np.uint32)
        levels.append({
            "chunks": rest.astype(np.uint8).tobytes(),
            "more": np.packbits(more, bitorder="little").tobytes(),
            "ranks": np.concatenate([[0], np.cumsum(marks)]).astype("<u4").tobytes(),
        })
        rest = rest[more] >> CHUNK_BITS
    return levels


def _marks(level: dict[str, bytes], start: int, stop: int) -> np.ndarray:
    """Continuation marks of the level's entries ``start`` to ``stop``."""
    first = start // 8
    packed = np.frombuffer(level["more"], np.uint8, count=-(-stop // 8) - first, offset=first)
    return np.unpackbits(packed, bitorder="little")[start - 8 * first : stop - 8 * first].astype(bool)


def _rank(level: dict[str, bytes], i: int) -> int:
    """Marks before entry ``i``: one directory entry and the bits of one block."""
    block = i // RANK_BLOCK
    before = int(np.frombuffer(level["ranks"], "<u4", count=1, offset=4 * block)[0])
    return before + int(_marks(level, block * RANK_BLOCK, i).sum()) if i % RANK_BLOCK else before


def read_range(levels: list[dict[str, bytes]], start: int, stop: int) -> np.ndarray:
    """The ids at ``start`` to ``stop``; touches only those entries of each level."""
    ids = np.zeros(max(0, stop - start), np.uint32)
    at = np.arange(len(ids))
    for depth, level in enumerate(levels):
        if not len(at):
            break
        ids[at] |= np.frombuffer(level["chunks"], np.uint8, count=stop - start, offset=start).astype(np.uint32) << (
            CHUNK_BITS * depth
        )
        at = at[_marks(level, start, stop)]
        start = _rank(level, start)
        stop = start + len(at)
    return ids


def write_archive(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Encode every whole ``text`` of ``docs``, append ``end_id`` to each, and store the ids at ``path``.

    A null text counts as empty. Rows without ``doc_id`` come first; rows that share one follow each other
    in the order of their texts. Other columns are ignored, and an empty table gives an empty archive.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end = encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        shard, first = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        held: list[bytes] = []
        starts = [0]

        def close() -> pa.RecordBatch:
            levels = build_levels(np.frombuffer(b"".join(held), "<u4"))
            row = {"shard": shard, "first": first, "n_ids": starts[-1], "doc_ids": doc_ids,
                   "doc_starts": starts, "levels": levels}
            return pa.RecordBatch.from_pylist([row], schema=ARCHIVE)

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                for doc_id, ids in zip(some.column(0).to_pylist(), ids_of.encode(some.column(1).to_pylist()), strict=True):
                    doc_ids.append(doc_id)
                    held.append(ids + end)
                    starts.append(starts[-1] + len(held[-1]) // 4)
                    if starts[-1] >= SEGMENT_IDS:
                        yield close()
                        first, doc_ids, held, starts = first + starts[-1], [], [], [0]
        if doc_ids:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id", "text").mapInArrow(encode, ARCHIVE_DDL).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of an archive: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned 32-bit integers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1).to_pylist()[0]
                places = one["doc_starts"]
                for at in range(0, len(one["doc_ids"]), 1000):
                    bounds = list(zip(places[at : at + 1000], places[at + 1 : at + 1001]))
                    yield pa.RecordBatch.from_arrays([
                        pa.array([one["shard"]] * len(bounds), pa.int32()),
                        pa.array(one["doc_ids"][at : at + 1000], pa.int64()),
                        pa.array([one["first"] + a for a, _ in bounds], pa.int64()),
                        pa.array([b - a for a, b in bounds], pa.int64()),
                        pa.array([read_range(one["levels"], a, b).astype("<u4").tobytes() for a, b in bounds], pa.binary()),
                    ], names=["shard", "doc_id", "place", "n_tokens", "ids"])

    stored = spark.read.schema(ARCHIVE_DDL).parquet(path)
    # One row per writing partition: a small table whatever the size of the corpus, so it is broadcast.
    shards = stored.groupBy("shard").agg(F.sum("n_ids").alias("total"))
    shards = shards.select("shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("before"))
    found = stored.mapInArrow(decode, "shard int, doc_id bigint, place bigint, n_tokens bigint, ids binary")
    return found.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids"
    )
