"""Groups of documents whose word shingles overlap, found by a rare-first prefix join.

Two sets that are similar enough share a shingle among the first few of each, in any order common to all.
With rare shingles first, few documents meet there. What meets is linked in three steps, so that a large
group of near copies costs a few comparisons per document and not one per pair:

1. In each group around a prefix shingle, every document is compared with one of them.
2. Twice again with several others, for documents that are still in different components.
3. All pairs that remain between different components are compared.

Two documents that meet at a shingle form a pair only if their sizes and the shingle's place in each set leave
room for a large enough overlap. How each set spreads over hash ranges then bounds the overlap again, and what
remains is compared shingle by shingle, once per pair. Only links within a component can stay unseen, and they
change no component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shopflow.llm.components import components
from shopflow.llm.shingles import shingle_set
from shopflow.llm.workers import release_memory
from shopflow.session import fresh_dir

SKETCH_BITS, SKETCH_SLICES = 23, 64  # 8 million counters of shingle frequency, whatever the corpus
PARTS_AT_ONCE = 64  # tasks whose counters are added together
STEPS = 12
HOT_ROWS = 20_000  # documents around one shingle per task
SPREAD = 4  # shingles per hash range, on average; the counts of ranges bound an overlap
PIVOTS = 8
BITMAP_BITS = 1 << 27  # 16 MB for the ids of the documents that are compared
TEXTS_AT_ONCE = 500  # bounds the memory of a task
PLACES_AT_ONCE = 1_000_000  # places of prefix shingles packed together
PLACES_PER_RANGE = 500_000  # about how many places meet in one group

MEMBER = "struct<doc_id: bigint, n: int, rest: int>"  # of those that meet at a shingle
# What the shuffle carries: a row per document, or packed places of the shingles in one hash range.
SENT_DDL = "range int, part int, doc_id bigint, same_as bigint, n int, spread binary, places binary"
# What is stored: a row per document (with ``same_as``), or a document that meets others at a shingle.
MET_DDL = f"same_as bigint, spread binary, shingle bigint, parts int, open boolean, doc {MEMBER}, pivot {MEMBER}"
MEMBER_TYPE = pa.struct([("doc_id", pa.int64()), ("n", pa.int32()), ("rest", pa.int32())])
PLACE = (("shingle", np.uint32), ("doc_id", np.int64), ("n", np.int32), ("rest", np.int32), ("parts", np.int32))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table. Its size is then known, so Spark moves the smaller side of a join where it can."""
    path = fresh_dir(df.sparkSession, f"similarity-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def prefix_length(n: int, percent: int) -> int:
    """Shingles of a set of ``n`` of which one must be shared with any set that is similar enough."""
    return n - -(-percent * n // 100) + 1 if n else 0


def may_reach(a: str, b: str, percent: int) -> Column:
    """Whether the sets of ``a`` and ``b`` can overlap enough if the shingle they meet at is the first they share.

    Both sets are in the same order, so they share at most the shingles from there on (``rest``) of either. A
    pair also meets at its first shared shingle, so failing at a later one loses nothing.
    """
    room = F.least(f"{a}.rest", f"{b}.rest").cast("bigint")
    return (100 + percent) * room >= percent * (F.col(f"{a}.n").cast("bigint") + F.col(f"{b}.n"))


def spread_of(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each hash range; a power of two of ranges, in step with the set's size."""
    ranges = 1 << max(4, (len(shingles) // SPREAD).bit_length())
    return np.minimum(np.bincount((shingles & np.uint64(ranges - 1)).astype(np.int64), minlength=ranges), 255).astype(np.uint8).tobytes()


def most_shared(a: bytes, b: bytes) -> int:
    """The largest overlap that two spreads allow."""
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    if len(x) > len(y):
        x, y = y, x
    if y.max() == 255:  # a full counter says nothing
        return 1 << 40
    return int(np.minimum(x, y.reshape(-1, len(x)).sum(axis=0)).sum())


def shingle_frequencies(docs: DataFrame) -> np.ndarray:
    """About how many documents have a shingle, by the first bits of its hash; counted over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        release_memory()
        total = np.zeros(1 << SKETCH_BITS, np.uint32)
        for frame in batches:
            for text in frame["text"]:
                total[(shingle_set(text) >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)] += 1
        part = TaskContext.get().partitionId()
        rows = total.reshape(SKETCH_SLICES, -1)
        yield pd.DataFrame({"slice": range(SKETCH_SLICES), "part": part, "counts": [packed(row) for row in rows]})

    def packed(row: np.ndarray) -> bytes:
        return row.astype(np.min_scalar_type(int(row.max()))).tobytes()

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        width = (1 << SKETCH_BITS) // SKETCH_SLICES
        total = sum(np.frombuffer(c, f"u{len(c) // width}").astype(np.int64) for c in frame["counts"])
        return pd.DataFrame({"slice": frame["slice"][:1], "part": frame["part"][:1] // PARTS_AT_ONCE, "counts": [packed(total)]})

    ddl = "slice int, part int, counts binary"
    sums = docs.select("text").mapInPandas(count, ddl)
    for _ in range(2):  # a tree of sums keeps each group small, however many tasks there were
        sums = sums.groupBy("slice", F.expr(f"part div {PARTS_AT_ONCE}")).applyInPandas(add, ddl)
    rows = sums.groupBy("slice").applyInPandas(add, ddl).orderBy("slice").collect()
    width = (1 << SKETCH_BITS) // SKETCH_SLICES
    return np.concatenate([np.frombuffer(r["counts"], f"u{len(r['counts']) // width}") for r in rows]).astype(np.uint32)


def pack_places(columns: dict[str, np.ndarray]) -> bytes:
    """Places of prefix shingles (``PLACE``) as bytes; equal bytes of neighbours lie together, to compress well."""
    steps = columns | {"doc_id": np.diff(columns["doc_id"], prepend=0)}
    planes = [steps[name].astype(kind).view(np.uint8).reshape(-1, np.dtype(kind).itemsize).T.tobytes() for name, kind in PLACE]
    return zstandard.compress(b"".join(planes), 1)


def unpack_places(packed: bytes) -> dict[str, np.ndarray]:
    """The columns that ``pack_places`` was given."""
    planes, out, at = zstandard.decompress(packed), {}, 0
    rows = len(planes) // sum(np.dtype(kind).itemsize for _, kind in PLACE)
    for name, kind in PLACE:
        size = np.dtype(kind).itemsize
        plane = np.frombuffer(planes, np.uint8, rows * size, at).reshape(size, rows)
        out[name] = np.ascontiguousarray(plane.T).view(kind).ravel()
        at += rows * size
    return out | {"doc_id": np.cumsum(out["doc_id"])}


def meet(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """The documents around each shingle of one hash range, with the first of them as their pivot.

    Shingles of one document only are left out. Two documents give one row; it compares them, so the shingle
    is not ``open`` to more comparisons.
    """
    schema = pa.schema([("same_as", pa.int64()), ("spread", pa.binary()), ("shingle", pa.int64()), ("parts", pa.int32()),
                        ("open", pa.bool_()), ("doc", MEMBER_TYPE), ("pivot", MEMBER_TYPE)])
    hash_range, part = (value.as_py() for value in key)
    if part < 0:  # rows per document pass through
        n = table["n"].combine_chunks()
        doc = pa.StructArray.from_arrays([table["doc_id"].combine_chunks(), n, n], fields=list(MEMBER_TYPE))
        given = {"same_as": table["same_as"], "spread": table["spread"], "doc": doc}
        return pa.table([given.get(f.name, pa.nulls(len(table), f.type)) for f in schema], schema=schema)
    some = [unpack_places(packed) for packed in table["places"].to_pylist()]
    places = {name: np.concatenate([columns[name] for columns in some]) for name, _ in PLACE}
    order = np.lexsort((places["doc_id"], places["shingle"]))
    _, first, group, size = np.unique(places["shingle"][order], return_index=True, return_inverse=True, return_counts=True)
    divided, size = places["parts"][order] > 1, size[group]
    open_ = (size > 2) | divided
    kept = np.flatnonzero(open_ | ((size == 2) & (np.arange(len(order)) != first[group])))

    def member(rows: np.ndarray) -> pa.StructArray:
        return pa.StructArray.from_arrays([pa.array(places[f.name][rows], f.type) for f in MEMBER_TYPE], fields=list(MEMBER_TYPE))

    rows = order[kept]
    shingle = places["shingle"][rows].astype(np.int64) | (hash_range << 32)
    return pa.table([
        pa.nulls(len(rows), pa.int64()), pa.nulls(len(rows), pa.binary()), pa.array(shingle),
        pa.array(places["parts"][rows]), pa.array(open_[kept]), member(rows), member(order[first[group[kept]]]),
    ], schema=schema)


def prefix_meetings(docs: DataFrame, frequencies: np.ndarray, percent: int) -> DataFrame:
    """A row per document with its set size and spread over hash ranges, and rows of documents that meet.

    Documents meet at the rarest shingles of each (``MET_DDL``). Texts equal to an earlier one of the same task
    have ``same_as`` and meet nobody. Places travel packed, by hash range, and the number of ranges grows with
    the corpus. Around a very common shingle, documents are dealt to several groups.
    """
    # Counts this far above the mean are more than chance; all others are equally rare. Steps of a twelfth
    # of a doubling fit a byte.
    mean = float(frequencies.mean())
    excess = np.maximum(0, frequencies.astype(np.float32) - np.float32(mean + 4 * mean**0.5))
    excess = np.minimum(np.log2(1 + excess) * STEPS, 255).astype(np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(excess)
    expected = int(frequencies.sum(dtype=np.int64)) * (100 - percent) // 100
    ranges = 1 << max(6, (expected // PLACES_PER_RANGE).bit_length())

    def packed(held: list[tuple]) -> pd.DataFrame:
        """Rows of packed places, one per hash range and part that occurs."""
        sizes = [len(shingles) for _, _, shingles, _ in held]
        shingles, parts = np.concatenate([h[2] for h in held]), np.concatenate([h[3] for h in held])
        doc_id, n = np.repeat([h[0] for h in held], sizes), np.repeat([h[1] for h in held], sizes)
        place = np.arange(len(shingles)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        hash_range = ((shingles >> np.uint64(32)) & np.uint64(ranges - 1)).astype(np.int64)
        part = (doc_id * 0x9E3779B1 >> 16) % parts
        columns = {"shingle": shingles & np.uint64(0xFFFFFFFF), "doc_id": doc_id, "n": n, "rest": n - place, "parts": parts}
        order = np.lexsort((part, hash_range))
        target = np.stack([hash_range[order], part[order]])
        cuts = np.flatnonzero(np.any(target[:, 1:] != target[:, :-1], axis=0)) + 1
        rows = [(*target[:, at], pack_places({name: c[some] for name, c in columns.items()}))
                for at, some in zip([0, *cuts], np.split(order, cuts), strict=True)]
        return pd.DataFrame(rows, columns=["range", "part", "places"]).assign(doc_id=None, same_as=None, n=None, spread=None)

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        release_memory()
        common, seen, held, waiting = shared.value, {}, [], 0
        for frame in frames:
            for at in range(0, len(frame), TEXTS_AT_ONCE):
                rows = []
                for doc_id, text in frame.iloc[at : at + TEXTS_AT_ONCE].itertuples(index=False):
                    found = shingle_set(text)
                    first = seen.setdefault((hash(found.tobytes()), len(found)), doc_id) if len(found) else doc_id
                    rows.append((doc_id % ranges, -1, doc_id, first, len(found), spread_of(found), None))
                    if first == doc_id and len(found):
                        times = common[(found >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]
                        order = np.lexsort((found, times))[: prefix_length(len(found), percent)]
                        held.append((doc_id, len(found), found[order], (1 + 2 ** (times[order] / STEPS) // HOT_ROWS).astype(np.int64)))
                        waiting += len(order)
                    if waiting >= PLACES_AT_ONCE:
                        yield packed(held)
                        held, waiting = [], 0
                yield pd.DataFrame(rows, columns=["range", "part", "doc_id", "same_as", "n", "spread", "places"])
        if held:
            yield packed(held)

    return docs.select("doc_id", "text").mapInPandas(send, SENT_DDL).groupBy("range", "part").applyInArrow(meet, MET_DDL)


def as_bytes(shingles: np.ndarray) -> bytes:
    """The upper 48 bits of each hash; that two of a pair agree by chance is one in hundreds of millions."""
    return np.ascontiguousarray((shingles >> np.uint64(16)).view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


@F.pandas_udf(LongType())
def shared_shingles(sets_a: pd.Series, sets_b: pd.Series) -> pd.Series:
    """How many shingles two packed sets have in common."""

    def hashes(packed: bytes) -> np.ndarray:
        out = np.zeros((len(packed) // 6, 8), np.uint8)
        out[:, :6] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
        return out.view(np.uint64).ravel()

    return pd.Series([len(np.intersect1d(hashes(a), hashes(b))) for a, b in zip(sets_a, sets_b, strict=True)], dtype="int64")


def mostly(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``, and a few others.

    A bitmap of hashed ids, of one size whatever the corpus, tells them apart where they are read, so that no
    text is shuffled.
    """
    spot = F.pmod(F.xxhash64("doc_id"), F.lit(BITMAP_BITS)) + 1
    bitmap = ids.groupBy(F.bitmap_bucket_number(spot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(spot)).alias("bits"))
    bit = F.bitmap_bit_position(spot).cast("int")
    octet = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    placed = docs.withColumn("bucket", F.bitmap_bucket_number(spot)).join(F.broadcast(bitmap), "bucket")
    return placed.where(F.getbit(octet, bit % 8) == 1).select(*docs.columns)


def members(pairs: DataFrame) -> DataFrame:
    """The distinct documents of ``pairs``."""
    return pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()


class PairCheck:
    """Finds which pairs of documents overlap enough, each pair once."""

    def __init__(self, docs: DataFrame, nodes: DataFrame, percent: int):
        self.docs, self.bounds, self.percent = docs, nodes.select("doc_id", "n", "spread"), percent
        self.compared: DataFrame | None = None

    def not_compared(self, pairs: DataFrame) -> DataFrame:
        """The pairs that no earlier call had, stored."""
        if self.compared is None:
            new = self.compared = stored(pairs, "pairs")
        else:
            new = stored(pairs.join(self.compared, ["a", "b"], "left_anti"), "pairs")
            self.compared = self.compared.union(new)
        return new

    def may_overlap(self, pairs: DataFrame) -> DataFrame:
        """The pairs whose sizes and spreads allow a large enough overlap, stored."""
        percent = self.percent

        @F.pandas_udf("boolean")
        def possible(n_a: pd.Series, n_b: pd.Series, spread_a: pd.Series, spread_b: pd.Series) -> pd.Series:
            most = np.array([most_shared(a, b) for a, b in zip(spread_a, spread_b, strict=True)], np.int64)
            most = np.minimum(most, np.minimum(n_a, n_b))
            return pd.Series(100 * most >= percent * (n_a.to_numpy(np.int64) + n_b.to_numpy(np.int64) - most))

        bounds = stored(self.bounds.join(members(pairs), "doc_id", "left_semi"), "bounds")
        sized = pairs.join(bounds.toDF("a", "n_a", "spread_a"), "a").join(bounds.toDF("b", "n_b", "spread_b"), "b")
        sized = sized.where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
        return stored(sized.where(possible("n_a", "n_b", "spread_a", "spread_b")).select("a", "b"), "likely-pairs")

    def sets_of(self, pairs: DataFrame) -> DataFrame:
        """The shingle sets of the documents of ``pairs``, and of a few others, stored."""

        def to_sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for at in range(0, len(frame), TEXTS_AT_ONCE):
                    some = frame.iloc[at : at + TEXTS_AT_ONCE]
                    yield pd.DataFrame({"doc_id": some["doc_id"], "shingles": [as_bytes(shingle_set(t)) for t in some["text"]]})

        texts = mostly(self.docs, members(pairs))
        return stored(texts.mapInPandas(to_sets, "doc_id bigint, shingles binary"), "sets")

    def linked(self, pairs: DataFrame) -> DataFrame:
        """Those of the ``pairs`` (``a`` < ``b``) not compared before whose sets overlap enough."""
        left = self.may_overlap(self.not_compared(pairs))
        sets = self.sets_of(left)
        both = left.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
        both = both.select("a", "b", shared_shingles("set_a", "set_b").alias("shared"), ((F.octet_length("set_a") + F.octet_length("set_b")) / 6).cast("bigint").alias("sizes"))
        return both.where(100 * F.col("shared") >= self.percent * (F.col("sizes") - F.col("shared"))).select("a", "b")


def similar_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the documents of ``docs`` by groups of similar ones.

    Two documents are linked when the intersection of their shingle sets is at least ``percent`` percent of
    the union; a group is everything that links reach, named by its least ``doc_id``. Texts without words
    are linked with nothing. Rows that share a ``doc_id`` are one document in linking, and each gives a row.
    Rows without ``doc_id`` are returned with no component.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    keyed = docs.where("doc_id is not null")
    path = fresh_dir(spark, "similarity-meetings")
    prefix_meetings(keyed, shingle_frequencies(keyed), percent).write.parquet(path)
    met = spark.read.schema(MET_DDL).parquet(path)
    nodes = met.where("same_as is not null").select("doc.doc_id", "same_as", "doc.n", "spread")
    shared = met.where("shingle is not null").select("shingle", "parts", "open", "doc", "pivot")

    # Around a very common shingle, the first documents of each of its groups meet again.
    heads = shared.where("parts > 1 and doc.doc_id = pivot.doc_id").select("doc", F.min("doc").over(Window.partitionBy("shingle")).alias("pivot"))
    stars = pairs_of(shared.select("doc", "pivot").union(heads), "pivot", "doc", percent)

    same = nodes.where("same_as <> doc_id").select(F.col("doc_id").alias("a"), F.col("same_as").alias("b"))
    path = fresh_dir(spark, "similarity-links")
    links = lambda: spark.read.schema("a bigint, b bigint").parquet(path)
    check = PairCheck(keyed, nodes, percent)
    open_shingles = shared.where("open").select("shingle", "doc")
    same.union(check.linked(stars)).write.parquet(path)
    for pairs in (several_pivots, other_pivots, all_between_components):
        groups = stored(components(links()), "groups")
        placed = open_shingles.join(groups, F.col("doc.doc_id") == F.col("node"), "left")
        placed = placed.select("shingle", "doc", F.coalesce("component", "doc.doc_id").alias("component"))
        # Components only grow, so a shingle whose documents are all in one needs no further look.
        mixed = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
        placed = stored(placed.join(mixed, "shingle", "left_semi"), "mixed")
        open_shingles = placed.select("shingle", "doc")
        check.linked(pairs(placed, percent)).write.mode("append").parquet(path)
    groups = stored(components(links()), "groups")
    out = nodes.join(groups, nodes["doc_id"] == groups["node"], "left").select(
        "doc_id", F.col("n").cast("bigint").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )
    size = F.pandas_udf(lambda texts: texts.map(lambda t: len(shingle_set(t))).astype("int64"), "bigint")
    return out.union(docs.where("doc_id is null").select("doc_id", size("text"), F.lit(None).cast("bigint")))


def pairs_of(met: DataFrame, one: str, other: str, percent: int) -> DataFrame:
    """The distinct pairs ``a`` < ``b`` of the documents in two columns that may overlap enough."""
    first, second = f"{one}.doc_id", f"{other}.doc_id"
    able = met.where((F.col(first) != F.col(second)) & may_reach(one, other, percent))
    return able.select(F.least(first, second).alias("a"), F.greatest(first, second).alias("b")).distinct()


def several_pivots(placed: DataFrame, percent: int, choice: int = 0) -> DataFrame:
    """Pairs of each document with one of another component, chosen anew for each of ``PIVOTS`` kinds of shingle."""
    kind = F.pmod("shingle", F.lit(PIVOTS))
    first = F.min_by(F.struct("doc", "component"), F.xxhash64("doc.doc_id", kind, F.lit(choice)))
    pivots = placed.groupBy("shingle").agg(first.alias("p"))
    return pairs_of(placed.join(pivots, "shingle").where("component <> p.component"), "doc", "p.doc", percent)


def other_pivots(placed: DataFrame, percent: int) -> DataFrame:
    return several_pivots(placed, percent, choice=1)


def all_between_components(placed: DataFrame, percent: int) -> DataFrame:
    """Every pair of documents in different components around a shingle.

    Documents outside the shingle's largest component meet all others; those inside it are linked already.
    """
    main = placed.groupBy("shingle").agg(F.mode("component").alias("main"))
    mixed = placed.join(main, "shingle")
    few = mixed.where("component <> main").select("shingle", F.col("doc").alias("one"), F.col("component").alias("of_one"))
    met = few.join(mixed.select("shingle", "doc", "component", "main"), "shingle")
    met = met.where("of_one <> component and (component = main or one.doc_id < doc.doc_id)")
    return pairs_of(met, "one", "doc", percent)
