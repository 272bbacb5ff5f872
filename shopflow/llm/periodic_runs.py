"""Stretches of text that repeat themselves: runs of words with a period, and texts without the repeats.

A run with period ``q`` shows as a maximal pair: two equal stretches ``q`` words apart that differ in the word
before them and in the word after them. All such pairs lie in the tree of LCP intervals, the groups of places
that share their next words. The tree is built from the longest shared stretches up. Each interval lists its
places by the word on their left, so where two intervals join, only places with different left words form
pairs. Two stretches of ``k`` words that are at most ``k / 3`` words apart overlap so far that the pair covers
four periods or more, and that pair is the whole run: nothing is left to extend.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

MIN_WORDS = 6
MIN_REPEATS = 4
SHARED = MIN_WORDS - 1  # words that the two stretches of any run share at least
TEXTS_AT_ONCE = 200

RUNS_DDL = "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of ``words`` in the order of the text from there on, and how many words neighbours share."""
    n, span = len(words), 1
    ranks = [words]
    while span < n and ranks[-1].max() < n - 1:
        after = np.zeros(n, np.int64)
        after[: n - span] = ranks[-1][span:] + 1
        _, rank = np.unique(ranks[-1] * np.int64(n + 1) + after, return_inverse=True)
        ranks.append(rank)
        span *= 2
    order = np.argsort(ranks[-1], kind="stable")
    one, other, shared = order[:-1].copy(), order[1:].copy(), np.zeros(n - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        inside = np.maximum(one, other) < n
        equal = np.zeros(n - 1, bool)
        equal[inside] = ranks[level][one[inside]] == ranks[level][other[inside]]
        for values in (one, other, shared):
            values[equal] += 1 << level
    return order, shared


def nearest(intervals: np.ndarray, small: int, large: int) -> int:
    """How far away the first place of two joining intervals is, or 0 if there is none or it is of the small one."""
    start, width = 0, 16
    while start < len(intervals):
        window = intervals[start : start + width]
        found = (window == large) | (window == small)
        if found.any():
            at = int(found.argmax())
            return start + at + 1 if window[at] == large else 0
        start, width = start + width, width * 4
    return 0


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of ``words``, in order.

    A run is a stretch with smallest period ``q`` of at least ``MIN_WORDS`` words and ``MIN_REPEATS`` periods
    that goes on in neither direction.
    """
    n = len(words)
    if len(set(zip(*(words[i:] for i in range(SHARED))))) >= n - SHARED + 1:
        return []  # no interval shares enough words
    codes, _ = pd.factorize(np.array(words, object))
    order, shared = suffix_order(codes.astype(np.int64))
    left = [-1, *codes[:-1].tolist()]
    interval = np.arange(n)  # of each place
    lists: dict[int, dict[int, list[int]]] = {}  # places of an interval by left word
    extent: dict[int, tuple[int, int, int]] = {}  # how many places an interval has, its first and its last
    runs = []
    joins = np.flatnonzero(shared >= SHARED)
    joins = joins[np.argsort(-shared[joins], kind="stable")]
    for one, other, length in zip(order[joins].tolist(), order[joins + 1].tolist(), shared[joins].tolist()):
        small, large = int(interval[one]), int(interval[other])
        few, many = extent.pop(small, None) or (1, small, small), extent.pop(large, None) or (1, large, large)
        if few > many:
            small, large, few, many = large, small, many, few
        moved, into = lists.pop(small, None) or {left[small]: [small]}, lists.setdefault(large, {left[large]: [large]})
        reach = length // (MIN_REPEATS - 1)
        for word, places in moved.items():
            if len(into) > 1 or word not in into:
                for place in places:
                    # Only the nearest place of the joined intervals can be one smallest period away.
                    before = nearest(interval[max(0, place - reach) : place][::-1], small, large) if place > many[1] else 0
                    after = nearest(interval[place + 1 : place + reach + 1], small, large) if place < many[2] else 0
                    pairs = [(place - before, before), (place, after)]
                    runs += [(start, length + period, period) for start, period in pairs if period and left[start] != left[start + period]]
        for word, places in moved.items():
            interval[places] = large
            into.setdefault(word, []).extend(places)
        extent[large] = few[0] + many[0], min(few[1], many[1]), max(few[2], many[2])
    runs = [run for run in runs if run[1] >= MIN_WORDS]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The text with only the first period of each run, its words joined by single spaces."""
    covered = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        covered[start + period] += 1
        covered[start + length] -= 1
    kept = np.flatnonzero(np.cumsum(covered[:-1]) == 0).tolist()
    return b" ".join([words[i] for i in kept] if runs else words).decode()


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` of every row of ``docs`` (``doc_id``, ``text``).

    Words are runs of characters other than ASCII white space, numbered from 0. ``runs`` lists every run by
    start, then period; ``collapsed`` is the text without the words that repeat a run's first period. Texts
    that are null, empty or without words have no runs and an empty ``collapsed``. Each row is treated by
    itself, so repeated rows and rows without ``doc_id`` give a row each; other columns are not looked at.
    """

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), TEXTS_AT_ONCE):
                rows = []
                for text in frame["text"].iloc[at : at + TEXTS_AT_ONCE]:
                    words = (text or "").encode().split()  # on bytes, white space is ASCII only
                    runs = find_runs(words)
                    rows.append(([dict(zip(("start", "length", "period"), run)) for run in runs], collapse(words, runs)))
                found = pd.DataFrame(rows, columns=["runs", "collapsed"])
                yield pd.concat([frame["doc_id"].iloc[at : at + TEXTS_AT_ONCE].reset_index(drop=True), found], axis=1)

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInPandas(search, RUNS_DDL)
