"""Documents that hold benchmark passages, also reworded ones, found in a latent space.

Passages are weighted by TF-IDF over the benchmark's rarer words. The benchmark is dealt into blocks, each with
a latent space that holds all its items in full: the items' own vectors are sent once through the passages'
covariance, and an orthonormal basis of both is kept (a block Krylov range finder). Passages near a benchmark
item there are candidates, and so are those that hold much of it beside weightier words. A candidate counts if the longest common subsequence of words covers most of the
item, or a good part of it together with the item's answer.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSAGE_WORDS = 48
STEP_WORDS = 24
BLOCK_ITEMS = 256  # share a latent space, where each has a direction of its own
BLOCKS_AT_ONCE = 8  # are held by a task; more take further passes over the documents
COMMON_SHARE = 0.05  # words in a larger share of documents say nothing about an item
MIN_COSINE = 0.4
MIN_HELD = 0.35  # of an item's weight; some passage holds half of a copy, whatever stands beside it
MIN_COVERED = 0.7  # of an item's words, in order
MIN_COVERED_WITH_ANSWER = 0.55
SLICES = 64
TEXTS_AT_ONCE, PASSAGES_AT_ONCE = 500, 2000  # bound the memory of a task
MAX_ITEMS = 100_000  # are held by the driver

SCHEMA = "doc_id bigint, item_id bigint, covered double, position bigint"

# ASCII capitals to small letters, ASCII punctuation to spaces.
PLAIN = bytes(32 if chr(b) in string.punctuation else ord(chr(b).lower()) if b < 128 else b for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(PLAIN).split()


def common_words(a: list[bytes], b: list[bytes]) -> int:
    """Length of the longest common subsequence, a bit per word of ``a``."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for word in b:
        hit = row & places.get(word, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


Item = tuple[int, list[bytes], list[bytes]]


def read_items(benchmark: DataFrame) -> list[Item]:
    """``item_id``, words and answer words of each item; the last sentence stands for a missing ``answer``.

    Long items are cut into passages that overlap by half, the last up to the item's end. The benchmark is a bounded table; more than ``MAX_ITEMS`` rows raise.
    """
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    rows = benchmark.select("item_id", "text", answer.alias("answer")).limit(MAX_ITEMS + 1).collect()
    if len(rows) > MAX_ITEMS:
        raise ValueError(f"a benchmark of more than {MAX_ITEMS} items must be searched in parts")
    items = []
    for row in rows:
        words = words_of(row["text"])
        last = words_of((row["text"] or "").strip().rstrip(".!?").rsplit(".", 1)[-1]) if row["answer"] is None else words_of(row["answer"])
        if len(words) > 3 * PASSAGE_WORDS // 2:
            end = len(words) - PASSAGE_WORDS
            items += [(row["item_id"], words[at : at + PASSAGE_WORDS], last) for at in [*range(0, end, STEP_WORDS), end]]
        elif words:
            items.append((row["item_id"], words, last))
    return items


def document_shares(docs: DataFrame, vocabulary: set[bytes]) -> tuple[int, dict[bytes, int]]:
    """Number of documents, and in how many each word of ``vocabulary`` stands."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, rows = Counter(), 0
        for frame in frames:
            rows += len(frame)
            for text in frame["text"]:
                seen.update(vocabulary.intersection(words_of(text)))
        yield pd.DataFrame({"word": [b"", *seen], "n": [rows, *seen.values()]})

    counted = docs.select("text").mapInPandas(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    found = {bytes(r["word"]): r["n"] for r in counted.collect()}  # a row per benchmark word
    return found.pop(b"", 0), found


class Block(NamedTuple):
    """Items that share a latent space, and their words: ``own`` has each word's number in the block, or -1."""

    items: list[Item]
    own: np.ndarray
    weight: np.ndarray
    vectors: np.ndarray


def blocks_of(items: list[Item], number: dict[bytes, int], weight: np.ndarray) -> list[Block]:
    blocks = []
    for at in range(0, len(items), BLOCK_ITEMS):
        part = items[at : at + BLOCK_ITEMS]
        used = np.array(sorted({number[w] for _, words, _ in part for w in words if w in number}), np.int64)
        own = np.full(len(number), -1)
        own[used] = np.arange(len(used))
        vectors = np.zeros((len(part), len(used)), np.float32)
        for i, (_, words, _) in enumerate(part):
            places = own[[number[w] for w in set(words) if w in number]]
            vectors[i, places] = weight[used][places]
        blocks.append(Block(part, own, weight[used], vectors))
    return blocks


def groups_of(items: list[Item]) -> Iterator[list[Item]]:
    """Parts of ``items`` for one pass over the documents each; passages of the same item stay together."""
    first = 0
    for i in range(1, len(items) + 1):
        if i == len(items) or i - first >= BLOCK_ITEMS * BLOCKS_AT_ONCE and items[i][0] != items[i - 1][0]:
            yield items[first:i]
            first = i


def numbered_words(texts: Iterable[str | None], number: dict[bytes, int]) -> np.ndarray:
    """Text, place and number of each word of ``texts`` that has a number."""
    found = [(t, i, number[w]) for t, text in enumerate(texts) for i, w in enumerate(words_of(text)) if w in number]
    return np.array(found, np.int64).reshape(-1, 3).T


class Passages(NamedTuple):
    """Passages that hold at least ``least`` words of a block: their text, start and words (``words[ends[i - 1]:ends[i]]``)."""

    text: np.ndarray
    start: np.ndarray
    ends: np.ndarray
    words: np.ndarray


def passages(numbered: np.ndarray, own: np.ndarray, least: int) -> Passages:
    """All passages, ``PASSAGE_WORDS`` long and ``STEP_WORDS`` apart, with their distinct words of a block."""
    text, at, word = numbered
    word = own[word]
    text, at, word = text[word >= 0], at[word >= 0], word[word >= 0]
    step = at // STEP_WORDS
    # A word is in the passage that begins at its step and in the one before. Sorted keys put passages together.
    steps, size = int(step.max(initial=0)) + 1, len(own)
    passage = np.concatenate([text * steps + step, text * steps + np.maximum(step - 1, 0)])
    passage, words = np.divmod(np.unique(passage * size + np.tile(word, 2)), size)
    new = np.flatnonzero(np.diff(passage, prepend=-1))
    sizes = np.diff(new, append=len(passage))
    kept = sizes >= least
    text, step = np.divmod(passage[new[kept]], steps)
    return Passages(text, step * STEP_WORDS, np.cumsum(sizes[kept]), words[np.repeat(kept, sizes)])


def summed(found: Passages, low: int, high: int, vectors: np.ndarray) -> np.ndarray:
    """For each passage from ``low`` to ``high`` the sum of its words' ``vectors``."""
    first = found.ends[low - 1] if low else 0
    return np.add.reduceat(vectors[found.words[first : found.ends[high - 1]]], np.concatenate([[first], found.ends[low : high - 1]]) - first)


def latent_spaces(docs: DataFrame, number: dict[bytes, int], blocks: list[Block]) -> list[np.ndarray]:
    """For each block an orthonormal basis (words by at most twice its items) that spans the items and what occurs with them."""
    parts = [(b.own, b.weight, b.vectors.T * b.weight[:, None], -(-len(b.weight) // SLICES)) for b in blocks]

    def spread(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = [np.zeros((height * SLICES, weighted.shape[1]), np.float32) for _, _, weighted, height in parts]
        for frame in frames:
            for at in range(0, len(frame), TEXTS_AT_ONCE):
                numbered = numbered_words(frame["text"].iloc[at : at + TEXTS_AT_ONCE], number)
                for total, (own, weight, weighted, _) in zip(totals, parts, strict=True):
                    # A single word only scales its own direction.
                    add_covariance(total, passages(numbered, own, 2), weight, weighted)
        for block, (total, (*_, height)) in enumerate(zip(totals, parts, strict=True)):
            used = [i for i in range(SLICES) if total[i * height : (i + 1) * height].any()]
            values = [total[i * height : (i + 1) * height].tobytes() for i in used]
            yield pd.DataFrame({"slice": [block * SLICES + i for i in used], "part": TaskContext.get().partitionId() % 64, "sums": values})

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(s, np.float32) for s in frame["sums"])
        return pd.DataFrame({"slice": frame["slice"][:1], "part": 0, "sums": [total.tobytes()]})

    ddl = "slice int, part int, sums binary"
    sums = docs.select("text").mapInPandas(spread, ddl).groupBy("slice", "part").applyInPandas(add, ddl)
    after = [np.zeros((height * SLICES, weighted.shape[1]), np.float32) for _, _, weighted, height in parts]
    for row in sums.groupBy("slice").applyInPandas(add, ddl).collect():  # words of the benchmark by items of a block
        block, i = divmod(row["slice"], SLICES)
        height = parts[block][3]
        after[block][i * height : (i + 1) * height] = np.frombuffer(row["sums"], np.float32).reshape(height, -1)
    return [basis_of(np.hstack([b.vectors.T, a[: len(b.weight)]])) for b, a in zip(blocks, after, strict=True)]


def add_covariance(total: np.ndarray, found: Passages, weight: np.ndarray, weighted: np.ndarray) -> None:
    """Add to ``total`` what the covariance of the passages makes of the items."""
    for low in range(0, len(found.ends), PASSAGES_AT_ONCE):
        high = min(low + PASSAGES_AT_ONCE, len(found.ends))
        first = found.ends[low - 1] if low else 0
        words = found.words[first : found.ends[high - 1]]
        sizes = np.diff(np.concatenate([[first], found.ends[low:high]]))
        order = np.argsort(words, kind="stable")
        begins = np.flatnonzero(np.concatenate([[True], np.diff(words[order]) > 0]))
        points = summed(found, low, high, weighted)[np.repeat(np.arange(high - low), sizes)[order]]
        own = words[order][begins]
        total[own] += np.add.reduceat(points, begins) * weight[own][:, None]


def basis_of(columns: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(columns, axis=0)
    basis, size, _ = np.linalg.svd(columns[:, norms > 0] / norms[norms > 0], full_matrices=False)
    return basis[:, size > 1e-4 * size.max(initial=0)].astype(np.float32)


class Target(NamedTuple):
    """What a task needs to find a block's items: words and items in the latent space, and what a passage must hold at least."""

    items: list[Item]
    own: np.ndarray
    places: np.ndarray
    latent: np.ndarray
    squares: np.ndarray
    enough: np.ndarray
    least: int


def target(block: Block, basis: np.ndarray) -> Target:
    latent = block.vectors @ basis
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    lengths = np.linalg.norm(block.vectors, axis=1)
    # Words of an item that a passage needs at least: all may have the largest weight.
    least = max(1, int(np.ceil(min(MIN_COSINE**2, MIN_HELD) * float(lengths.min() / block.weight.max()) ** 2)))
    return Target(block.items, block.own, basis * block.weight[:, None], latent, block.weight**2, MIN_HELD * lengths, least)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, covered, position``: documents that hold a passage of the benchmark.

    ``covered`` is the share of the item's words found in order, ``position`` the word where the passage
    begins. Every whole text is searched; null and empty texts hold nothing, nor is an item without words
    found. Items made only of very common words are looked for by all their words.
    """
    items = read_items(benchmark)
    if not items:
        return docs.sparkSession.createDataFrame([], SCHEMA)
    n_docs, seen = document_shares(docs, {w for _, words, _ in items for w in words})
    return reduce(DataFrame.union, [leaks_of(docs, group, n_docs, seen) for group in groups_of(items)])


def leaks_of(docs: DataFrame, items: list[Item], n_docs: int, seen: dict[bytes, int]) -> DataFrame:
    """The leaks of ``items``; ``seen`` tells in how many of the ``n_docs`` documents a word stands."""
    rare = {w for _, words, _ in items for w in words if seen.get(w, 0) <= max(1, COMMON_SHARE * n_docs)}
    rare |= {w for _, words, _ in items if not rare.intersection(words) for w in words}
    number = {w: i for i, w in enumerate(sorted(rare))}
    weight = np.array([np.log((1 + n_docs) / (1 + seen.get(w, 0))) + 0.1 for w in number], np.float32)
    blocks = blocks_of(items, number, weight)
    targets = [target(block, basis) for block, basis in zip(blocks, latent_spaces(docs, number, blocks), strict=True)]
    shared = docs.sparkSession.sparkContext.broadcast((number, targets))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, targets = shared.value
        for frame in frames:
            best: dict[tuple[int, int], tuple[float, int]] = {}
            for at in range(0, len(frame), TEXTS_AT_ONCE):
                texts = frame["text"].iloc[at : at + TEXTS_AT_ONCE]
                numbered = numbered_words(texts, number)
                words: dict[int, list[bytes]] = {}
                for block in targets:
                    for text, begin, j in candidates(passages(numbered, block.own, block.least), block):
                        item_id, wanted, answer = block.items[j]
                        if text not in words:
                            words[text] = words_of(texts.iloc[text])
                        start = max(0, begin - len(wanted))
                        near = words[text][start : start + PASSAGE_WORDS + 2 * len(wanted)]
                        covered = common_words(wanted, near) / len(wanted)
                        answered = covered >= MIN_COVERED_WITH_ANSWER and answer and common_words(answer, near) == len(answer)
                        if (covered >= MIN_COVERED or answered) and covered > best.get((at + text, item_id), (0,))[0]:
                            best[at + text, item_id] = covered, start
            ids = frame["doc_id"]
            rows = [(ids.iloc[text], item_id, covered, start) for (text, item_id), (covered, start) in best.items()]
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "covered", "position"])

    return docs.select("doc_id", "text").mapInPandas(search, SCHEMA)


def candidates(found: Passages, block: Target) -> Iterator[tuple[int, int, int]]:
    """Text and start of each passage near an item or with much of it, and the item's place in the block."""
    for low in range(0, len(found.ends), PASSAGES_AT_ONCE):
        high = min(low + PASSAGES_AT_ONCE, len(found.ends))
        norms = np.sqrt(summed(found, low, high, block.squares))
        along = summed(found, low, high, block.places) @ block.latent.T
        for i, j in zip(*np.nonzero(along >= np.minimum(MIN_COSINE * norms[:, None], block.enough)), strict=True):
            yield int(found.text[low + i]), int(found.start[low + i]), int(j)
