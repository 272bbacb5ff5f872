"""Toxicity of documents from a weighted lexicon, learned from labelled documents.

Texts are folded first: lower case, look-alike letters of other scripts to Latin ones, digits and signs
that stand for letters back to those letters. The lexicon holds word beginnings with the log of how much
likelier they make the label. An Aho-Corasick automaton finds all of them in one pass, together with
exception phrases, in which they don't count. The sum of weights is set against the length of the text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.workers import release_memory

# Letters of Cyrillic and Greek that look like Latin ones, then digits and signs used in place of letters.
LOOK_ALIKE = dict(zip("асеорхуіјѕһкмтвнαεικνορτυχ", "aceopxyijshkmtbhaeiknoptux", strict=True))
STANDS_FOR = dict(zip("013457@$!", "oleastasi", strict=True))
FOLD = str.maketrans(LOOK_ALIKE | STANDS_FOR | {chr(0xFF41 + i): chr(97 + i) for i in range(26)} | {"​": None, "­": None})
NOT_LETTERS = re.compile(r"[\W_]+")

STEM_LETTERS = range(4, 11)
TRAINING_ROWS = 20_000  # labelled documents used at most, chosen by a hash of their id
LEXICON_SIZE = 5_000
MIN_WEIGHT = 3.0  # a stem makes the label at least e^3 = 20 times likelier
MIN_DOCUMENTS = 5


def fold(text: str | None) -> str:
    """The text's words in folded letters, each with a space before it, and a space at the end."""
    return " " + NOT_LETTERS.sub(" ", (text or "").lower().translate(FOLD)).strip() + " "


@dataclass(frozen=True)
class ToxicityModel:
    """``stems`` and their weights, ``exceptions`` (phrases), and the logistic curve over the density."""

    stems: dict[str, float]
    exceptions: tuple[str, ...] = ()
    cut: float = 1.0
    slope: float = 1.0

    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for stem, weight in self.stems.items():
            found.add_word(" " + stem, (len(stem), weight))
        for phrase in self.exceptions:
            words = fold(phrase).rstrip()
            found.add_word(words + " ", (len(words), None))
        found.make_automaton()
        return found

    def density(self, automaton, text: str | None) -> float:
        """Summed weights of matched words over the logarithm of the number of words."""
        folded = fold(text)
        words: dict[int, float] = {}
        excused: list[tuple[int, int]] = []
        for end, (length, weight) in automaton.iter(folded) if len(automaton) else ():
            if weight is None:
                excused.append((end - length, end))
            else:
                start = end - length + 1
                words[start] = max(weight, words.get(start, 0.0))
        total = sum(w for at, w in words.items() if not any(a < at <= b for a, b in excused))
        return total / np.log2(2 + folded.count(" "))

    def score(self, density: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * (density - self.cut), -50, 50))))


def training_documents(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """``text, toxic`` of up to about ``rows`` labelled documents, the same ones on every run."""
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")  # bounded by rows


def count_features(examples: DataFrame, features) -> DataFrame:
    """``feature, toxic, clean``: labelled documents that have each of the ``features`` of their text."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        release_memory()
        for frame in frames:
            for at in range(0, len(frame), 2000):
                some, seen = frame.iloc[at : at + 2000], (Counter(), Counter())
                for text, toxic in zip(some["text"], some["toxic"], strict=True):
                    seen[bool(toxic)].update(features(text))
                names = list(seen[0] | seen[1])
                yield pd.DataFrame({"feature": names, "toxic": [seen[1][n] for n in names], "clean": [seen[0][n] for n in names]})

    counted = examples.mapInPandas(count, "feature string, toxic bigint, clean bigint")
    return counted.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def stems_of(text: str | None) -> set[str]:
    return {word[:n] for word in set(fold(text).split()) for n in STEM_LETTERS if len(word) >= n}


def shortest_stems(weights: dict[str, float]) -> dict[str, float]:
    """Leave out a stem if a beginning of it says nearly as much."""
    kept: dict[str, float] = {}
    for stem in sorted(weights, key=len):
        if not any(kept.get(stem[:n], -9.0) >= weights[stem] - 1 for n in range(STEM_LETTERS[0], len(stem))):
            kept[stem] = weights[stem]
    return kept


def fit(docs: DataFrame, labels: DataFrame, exceptions: Iterable[str] = (), rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn stems, exception phrases and the curve from ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most about ``rows`` labelled documents are read. Phrases of two words that hold a stem and stand in
    clean documents only are learned as exceptions, besides the given ones. Without toxic examples the
    model has no stems and scores every text alike, under one half.
    """
    examples = training_documents(docs, labels, rows)
    totals = examples.agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("all")).first()
    toxic, clean = totals["toxic"] or 0, totals["all"] - (totals["toxic"] or 0)
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    best = (
        count_features(examples, stems_of).withColumn("weight", weight)
        .where((F.col("weight") >= MIN_WEIGHT) & (F.col("toxic") >= MIN_DOCUMENTS))
        .orderBy(F.desc(F.col("weight") * F.col("toxic")), "feature").limit(LEXICON_SIZE).collect()
    )
    model = ToxicityModel(shortest_stems({r["feature"]: r["weight"] for r in best}), tuple(exceptions))
    if not model.stems:
        return model
    stems = model.stems

    def phrases(text: str | None) -> set[str]:
        words = fold(text).split()
        hit = [any(word[:n] in stems for n in STEM_LETTERS) for word in words]
        return {f"{a} {b}" for a, b, x, y in zip(words, words[1:], hit, hit[1:]) if x or y}

    excused = count_features(examples, phrases).where((F.col("toxic") == 0) & (F.col("clean") >= MIN_DOCUMENTS))
    learned = [r["feature"] for r in excused.orderBy(F.desc("clean"), "feature").limit(LEXICON_SIZE).collect()]
    model = ToxicityModel(stems, (*model.exceptions, *learned))
    seen = with_density(examples, model).select("toxic", "density").toPandas()  # two numbers a row, at most `rows`
    return fit_curve(model, seen["density"].to_numpy(), seen["toxic"].to_numpy() > 0)


def fit_curve(model: ToxicityModel, density: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """Put one half where the fewest examples fall on the wrong side, in the middle of the gap there."""
    order = np.argsort(density, kind="stable")
    x, y = density[order], toxic[order]
    wrong = np.concatenate([[0], np.cumsum(y)]) + np.concatenate([np.cumsum(~y[::-1])[::-1], [0]])
    between = np.concatenate([[True], x[1:] > x[:-1], [True]])
    at = int(np.flatnonzero(between)[np.argmin(wrong[between])])
    low, high = x[at - 1] if at else x[0] - 1, x[at] if at < len(x) else x[-1] + 1
    spread = float(x[y].mean() - x[~y].mean()) if y.any() and not y.all() else 1.0
    return ToxicityModel(model.stems, model.exceptions, float(low + high) / 2, 6 / max(spread, 1e-3))


def with_density(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    @F.pandas_udf("double")
    def density(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        release_memory()
        automaton = model.automaton()
        for texts in batches:
            yield pd.Series([model.density(automaton, text) for text in texts], dtype="float64")

    return docs.withColumn("density", density("text"))


def with_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``docs`` with the score of each whole ``text`` in ``column``, 0 to 1; null and empty texts get one too."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        release_memory()
        automaton = model.automaton()
        for texts in batches:
            yield pd.Series([model.score(model.density(automaton, text)) for text in texts], dtype="float64")

    return docs.withColumn(column, score("text"))
