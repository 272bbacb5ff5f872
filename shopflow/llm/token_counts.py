"""Token counts of a byte-level BPE vocabulary by a finite-state transducer.

The transducer reads a word byte by byte; each transition carries the change in the number of tokens. Its
state is what later bytes can still depend on: for every place from which a vocabulary entry may yet run
past the current byte, how far that entry has been read, the token that ends at the place, and the tokens
up to it relative to now. States and transitions are compiled when a text first needs them.

A long text is cut into chunks. A chunk's map says what it does to any state it may be entered in: it
completes the open word with its head, adds the tokens of its closed words and leaves its tail open. Such
maps compose associatively, so they are joined in pairs, level by level, in a prefix scan's reduction.
"""

from __future__ import annotations

import functools
import json
from typing import NamedTuple

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.segments import KNOWN_SEGMENTS, LONGEST_KNOWN, SEGMENT

CHUNK_CHARS = 1 << 16
TRANSITIONS = 1_000_000  # compiled transitions a worker keeps
# The split pattern of byte-level BPE vocabularies.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class ChunkMap(NamedTuple):
    """``closed`` is None for a chunk without a place to cut; all its text is then in ``head``."""

    head: str
    closed: int | None
    tail: str


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else one from U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TokenTransducer:
    """Counts the tokens of a ``tokenizers`` byte-level BPE file, special strings included."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        self.special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        special = set(self.special)
        self.rank = {(raw(a), raw(b)): i for i, (a, b) in enumerate(spec["model"]["merges"])}
        # A trie of the vocabulary: (node, byte) -> node, and the token that ends at a node.
        self.step: dict[tuple[int, int], int] = {}
        self.ends: dict[int, bytes] = {}
        for token in spec["model"]["vocab"]:
            if token not in special:
                node = 0
                for byte in (text := raw(token)):
                    node = self.step.setdefault((node, byte), len(self.step) + 1)
                self.ends[node] = text
        self.made_of = {a + b: (a, b, i) for (a, b), i in self.rank.items()}
        self.edges: dict[tuple[bytes, bool], list[tuple[bytes, int]]] = {}
        self.fits: dict[tuple[bytes, bytes], bool] = {}
        self.known: dict[str, int] = {}
        self.older: dict[str, int] = {}
        self.reset()

    def reset(self) -> None:
        start = ((0, b"", 0),)
        self.numbers = {start: 0}
        self.states = [start]
        self.moves: dict[int, tuple[int, int]] = {}

    def edge(self, token: bytes, right: bool) -> list[tuple[bytes, int]]:
        """The parts that stand at an edge of ``token`` while its merges run, each with the rank that ends it."""
        found = self.edges.get((token, right))
        if found is None:
            found, part, rank = [], token, len(self.made_of)
            while True:
                found.append((part, rank))
                if part not in self.made_of:
                    break
                left, other, rank = self.made_of[part]
                part = other if right else left
            self.edges[token, right] = found
        return found

    def follows(self, left: bytes, right: bytes) -> bool:
        """Whether the two tokens stay apart when their texts meet.

        They don't if a merge across the border comes before the merges that end both its parts. Of equal
        merges the leftmost comes first.
        """
        found = self.fits.get((left, right))
        if found is None:
            if len(self.fits) > TRANSITIONS:
                self.fits.clear()
            found = self.fits[left, right] = not left or not any(
                (rank := self.rank.get((a, b))) is not None and rank < a_ends and rank <= b_ends
                for a, a_ends in self.edge(left, True)
                for b, b_ends in self.edge(right, False)
            )
        return found

    def compile(self, state: int, byte: int) -> tuple[int, int]:
        """The transition of ``state`` on ``byte``: the next state and the change in tokens."""
        live = [(self.step[node, byte], last, before) for node, last, before in self.states[state] if (node, byte) in self.step]
        token, count = next(
            (self.ends[node], before + 1) for node, last, before in live if node in self.ends and self.follows(last, self.ends[node])
        )
        new = (*((node, last, before - count) for node, last, before in live), (0, token, 0))
        if new not in self.numbers:
            self.numbers[new] = len(self.states)
            self.states.append(new)
        move = self.moves[state << 8 | byte] = (self.numbers[new], count)
        return move

    def count_word(self, word: str) -> int:
        if len(self.moves) > TRANSITIONS:
            self.reset()
        state = total = 0
        for byte in word.encode():
            state, change = self.moves.get(state << 8 | byte) or self.compile(state, byte)
            total += change
        return total

    def count_segment(self, segment: str) -> int:
        parts = self.special_pattern.split(segment) if self.special_pattern else [segment]
        return len(parts) - 1 + sum(self.count_word(word) for part in parts for word in WORDS.findall(part))

    def count_closed(self, segments: list[str]) -> int:
        known, total = self.known, 0
        for s in segments:
            n = known.get(s)
            if n is None:
                n = self.older.get(s)
                if n is None:
                    n = self.count_segment(s)
                if len(s) <= LONGEST_KNOWN:
                    known[s] = n
            total += n
        if len(known) > KNOWN_SEGMENTS:
            self.known, self.older = {}, known
        return total

    def chunk_map(self, chunk: str) -> ChunkMap:
        segments = SEGMENT.findall(chunk)
        if len(segments) < 2:
            return ChunkMap(chunk, None, "")
        return ChunkMap(segments[0], self.count_closed(segments[1:-1]), segments[-1])

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        if a.closed is None:
            return ChunkMap(a.head + b.head, b.closed, b.tail)
        if b.closed is None:
            return ChunkMap(a.head, a.closed, a.tail + b.head)
        return ChunkMap(a.head, a.closed + self.count_closed(SEGMENT.findall(a.tail + b.head)) + b.closed, b.tail)

    def count(self, text: str) -> int:
        maps = [self.chunk_map(text[i : i + CHUNK_CHARS]) for i in range(0, len(text), CHUNK_CHARS)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        return sum(self.count_closed(SEGMENT.findall(m.head)) + (m.closed or 0) + self.count_closed(SEGMENT.findall(m.tail)) for m in maps)


@functools.lru_cache(maxsize=2)
def transducer(path: str) -> TokenTransducer:
    """The worker's transducer for a vocabulary file, loaded once."""
    return TokenTransducer(path)


def with_token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` with ``n_tokens``, the number of tokens of each whole ``text``; a null text has none.

    Equals what the ``tokenizers`` library gives for the file without added special tokens. Existing
    columns stay, but for one named ``n_tokens``, which is replaced.
    """

    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        tokens_of = transducer(tokenizer_file)
        return pd.Series([tokens_of.count(text) if text else 0 for text in texts], dtype="int64")

    return docs.withColumn("n_tokens", count("text"))
