"""Personal data in texts: fixed patterns, and further spans by weak supervision.

Four patterns give the base spans. Further candidates are keys and numbers, names of people, and addresses.
They get votes from labelers: their shape, gazetteers (given names, street words), the words before them that
announce personal data, and other signs there. For each kind, expectation maximisation estimates from all
candidates how reliable each labeler is, and the resulting probabilities train a logistic span classifier.
Candidates are told apart only by their votes and length, so both work on a small table of counts. All text is
processed in DataFrame expressions, in time that grows with its length.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import product
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Quantifiers are possessive and runs are entered at their start only, which finds the same matches
# without trying a long run again from each of its places.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Further kinds, and what their candidates look like.
CANDIDATES = {
    "other": r"(?<![A-Za-z0-9])(?:(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{12,}+|[0-9](?:[\x20().-]{0,2}[0-9]){6,}+)",
    "name": r"(?<![A-Za-z])[A-Z][a-z]++(?:\x20[A-Z]\.)?+(?:[\x20-][A-Z][a-z]++){1,2}+",
    "address": r"(?<![A-Za-z0-9])[0-9]{1,5}+[A-Za-z]?+(?:\x20[A-Z][a-z]++){2,4}+",
}
# Words that announce a value of each kind.
FIELDS = {
    "other": "token|secret|password|passwd|key|auth|tel|phone|mobile|fax|call|iban|account|passport|license|ssn|id|born|birth|dob",
    "name": "name|holder|contact|attn|dear|mr|mrs|ms|dr|prof|sincerely|regards|patient|customer|signed|am",
    "address": "address|lives at|living at|located at|resident at|moved to|ship to|deliver to|home",
}
# Common given names.
GIVEN_NAMES = (
    "Ahmed Alexander Ali Amanda Andrea Andrew Angela Anna Anthony Antonio Barbara Brian Carlos Carol Charles"
    " Christopher Claudia Daniel David Deborah Dmitri Donald Donna Dorothy Edward Elena Elizabeth Emily Emma Fatima"
    " Francesco Frank George Hannah Hans Helen Igor Ivan Jack Jacob James Jane Jason Jean Jennifer Jessica Joan John"
    " Jonathan Jose Joseph Joshua Juan Julia Karen Katherine Kevin Laura Lena Linda Lisa Luca Lucas Margaret Maria"
    " Mark Martin Mary Matthew Michael Michelle Mohammed Nancy Nicholas Nicole Olga Olivia Omar Patricia Patrick Paul"
    " Peter Rachel Rebecca Richard Robert Ruth Ryan Samuel Sandra Sarah Scott Sofia Sophie Stefan Stephen Steven"
    " Susan Thomas Timothy William Yusuf"
).split()
# Last words of street names.
STREETS = "Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Dr|Boulevard|Blvd|Court|Ct|Square|Sq|Place|Pl|Way|Terrace|Close|Parkway"
CONTEXT = 24  # characters before a candidate that labelers see, back to the candidate before it
LABELERS = 4
BLOCK = 64
STEPS = [1 << i for i in range(28, -1, -1)]  # steps of a search by halves, largest first
SPAN = "array<struct<start: int, kind: int, end: int, text: string, before: string>>"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def spans(text: Column, pattern: str, kind: int) -> Column:
    """All matches, leftmost first, with places in characters: what lies between them gives the places.

    Places are summed up in blocks of matches, since an array that grows by each match would be copied as often.
    """
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    piece = lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("text"), F.substring(gap, -CONTEXT, CONTEXT).alias("before"))
    pieces = F.filter(F.zip_with(between, found, piece), lambda p: p["text"].isNotNull())

    def in_blocks(pieces: Column) -> Column:
        block = lambda first: F.transform(F.sequence(first, F.least(first + BLOCK, F.size(pieces)) - 1), lambda i: F.get(pieces, i))
        return F.transform(F.sequence(F.lit(0), F.size(pieces) - 1, F.lit(BLOCK)), block)

    def place(block: Column, at: Column) -> Column:
        def add(state: Column, piece: Column) -> Column:
            start = state["at"] + piece["gap"]
            end = start + F.length(piece["text"])
            span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), piece["text"].alias("text"), piece["before"].alias("before"))
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

        return F.aggregate(block, F.struct(at.alias("at"), F.array().cast(SPAN).alias("spans")), add, lambda state: state["spans"])

    def place_all(blocks: Column) -> Column:
        length = lambda block: F.aggregate(block, F.lit(0), lambda n, piece: n + piece["gap"] + F.length(piece["text"]))
        starts = F.aggregate(blocks, F.array(F.lit(0)), lambda ends, block: F.concat(ends, F.array(F.element_at(ends, -1) + length(block))))
        return F.flatten(F.zip_with(blocks, F.slice(starts, F.lit(1), F.size(blocks)), place))

    return let(pieces, lambda p: F.when(F.size(p) > 0, let(in_blocks(p), place_all)).otherwise(F.array().cast(SPAN)))


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def is_valid(kind: str, text: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(text, r"\."), lambda part: F.coalesce(part.try_cast("decimal(38,0)") <= 255, F.lit(False)))
    if kind == "card":
        return F.length(digits(text)).between(14, 19) & F.call_function("luhn_check", digits(text))
    return F.length(digits(text)).between(10, 15) if kind == "phone" else F.lit(True)


def valid_spans(text: Column, kind: str, number: int) -> Column:
    return F.filter(spans(text, PATTERNS[kind], number), lambda s: is_valid(kind, s["text"]))


def of_kind(spans_column: str, number: int) -> Column:
    """The spans of one kind."""
    return F.filter(spans_column, lambda s: s["kind"] == number)


def overlaps(span: Column, others: str) -> Column:
    """Whether ``span`` shares characters with one of ``others``, which are in order and apart from each other."""
    begun = lambda n: (n <= F.size(others)) & (F.get(F.col(others), n - 1)["start"] < span["end"])
    count = F.aggregate(F.array(*[F.lit(s) for s in STEPS]), F.lit(0), lambda n, step: F.when(begun(n + step), n + step).otherwise(n))
    return F.when(F.size(others) > 0, F.coalesce(F.get(F.col(others), count - 1)["end"] > span["start"], F.lit(False))).otherwise(F.lit(False))


def votes(span: Column, kind: str) -> Column:
    """A vote of each labeler on a candidate: 1 for, -1 against, 0 for none; then its length class."""
    value, before = span["text"], F.lower(span["before"])
    field = F.when(before.rlike(rf"\b(?:{FIELDS[kind]})\b\W*$"), 1).otherwise(0)
    if kind == "other":
        shape = F.when(value.rlike("^[0-9a-fA-F]{32,}$") | value.rlike(r"^\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}$"), 1).otherwise(-1)
        sign = F.when(before.rlike(r"""[=:]\s*["']?$"""), 1).when(before.rlike(r"[a-z]\s+$"), -1).otherwise(0)
        listed = F.when(before.rlike(r"[$€£#]\s?$|\bversion\s*$|\bno\.?\s*$"), -1).otherwise(0)
        return F.array(shape, field, sign, listed, F.least(F.length(value) / 16, F.lit(3)).cast("int"))
    if kind == "name":
        listed = F.when(F.regexp_extract(value, "^[A-Za-z]+", 0).isin(GIVEN_NAMES), 1).otherwise(-1)
        sign = F.when(before.rlike(r"(?:^|[.!?\n])\s*$"), -1).otherwise(0)  # there any word has a capital
    else:
        listed = F.when(value.rlike(rf"\x20(?:{STREETS})$"), 1).otherwise(-1)
        sign = F.when(before.rlike(r"(?:\bin|\bthe|\bchapter|\bpage|[$€£#])\s*$"), -1).otherwise(0)
    return F.array(F.lit(0), field, sign, listed, F.size(F.split(value, " ")) - 2)


def with_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base`` (spans of the fixed patterns) and ``candidates`` (other spans with ``votes``)."""
    text, none = F.coalesce("text", F.lit("")), F.array().cast(SPAN)
    base, others = {}, {}
    for number, kind in enumerate(PATTERNS):
        # Each pattern needs a sign that most texts lack.
        sign = F.contains(text, F.lit("@")) if kind == "email" else text.rlike("[0-9]")
        base[f"_{kind}"] = F.when(sign, valid_spans(text, kind, number)).otherwise(none)
    for number, (kind, pattern) in enumerate(CANDIDATES.items(), len(PATTERNS)):
        others[f"_{kind}"] = F.when(text.rlike("[A-Z]" if kind == "name" else "[0-9]"), spans(text, pattern, number)).otherwise(none)
    docs = docs.withColumns(base | others)

    def judged(kind: str) -> Column:
        apart = F.filter(f"_{kind}", lambda c: ~reduce(or_, [overlaps(c, name) for name in base]))
        return F.transform(apart, lambda c: F.struct(c["start"], c["kind"], c["end"], votes(c, kind).alias("votes")))

    found = {"base": F.sort_array(F.concat(*base)), "candidates": F.concat(*[judged(kind) for kind in CANDIDATES])}
    return docs.withColumns(found).drop(*base, *others)


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that candidates with each pattern of votes are personal data, by expectation maximisation."""
    given = patterns[:, :LABELERS]
    truth = 1 / (1 + np.exp(-given.sum(axis=1, dtype=float)))
    for _ in range(rounds):
        scores = []
        for weight in (truth * counts, (1 - truth) * counts):
            score = np.log(weight.sum() + 1)
            for labeler, vote in product(range(LABELERS), (-1, 0, 1)):
                hit = given[:, labeler] == vote
                score = score + hit * np.log((weight[hit].sum() + 1) / (weight.sum() + 3))
            scores.append(score)
        truth = 1 / (1 + np.exp(np.clip(scores[1] - scores[0], -30, 30)))
    return truth


def features(patterns: np.ndarray) -> np.ndarray:
    return np.hstack([np.ones((len(patterns), 1)), patterns])


def train(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights of a logistic classifier over votes and length, fitted to the estimated probabilities."""
    x, truth = features(patterns), estimate(patterns, counts)
    weights, share = np.zeros(x.shape[1]), counts / counts.sum()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (share * (p - truth)) + 1e-3 * weights
        curve = (x.T * (share * p * (1 - p))) @ x + 1e-3 * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


def find_private_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base`` and ``added``: arrays of spans (``start``, ``kind``, ``end``), in characters.

    ``kind`` is the place in ``PATTERNS``, and for added spans goes on with the places in ``CANDIDATES``. Spans of
    different kinds are looked for apart and may overlap, but added ones never overlap base ones. Null and empty
    texts have none, an empty table gives an empty one, and rows, repeated ones too, stay as they are. Input
    columns named ``base``, ``added`` or ``candidates`` are replaced.
    """
    found = with_spans(docs)
    # An inner explode would add a filter on the array, for which all spans would be looked up again and again.
    one_each = found.select(F.explode_outer("candidates").alias("c")).where("c is not null")
    counts = one_each.groupBy("c.kind", "c.votes").count().orderBy("kind", "votes")
    patterns = {}
    for row in counts.collect():  # at most a few hundred patterns of votes
        patterns.setdefault(row["kind"], []).append((row["votes"], row["count"]))
    weights = {kind: train(*(np.array(part, float) for part in zip(*rows, strict=True))).tolist() for kind, rows in patterns.items()}

    def is_private(span: Column) -> Column:
        score = lambda first, *others: sum((F.get(span["votes"], F.lit(i)) * w for i, w in enumerate(others)), F.lit(first))
        return reduce(or_, [(span["kind"] == kind) & (score(*learned) >= 0) for kind, learned in weights.items()], F.lit(False))

    return found.withColumn("added", F.filter("candidates", is_private)).drop("candidates")
