"""Token ids of whole texts, encoded once per distinct segment or word.

No token of the supported tokenizers joins a character to white space that
follows it, so a text may be cut before every run of white space and the parts
encoded on their own: the ids of the text are those of its parts, in order.
Most parts repeat, so a worker encodes each one once and looks up the rest.

Some vocabularies drop white space and case. For them the parts are words, which
repeat more often than words with the white space before them.
"""

from __future__ import annotations

import functools
import json
import os
import re
from itertools import pairwise
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Unicode White_Space, as the tokenizers' own split patterns see it.
SPACE = "\t-\r \x85\xa0  -     　"
SEGMENT = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
WORD = re.compile(f"[^{SPACE}]+")
SEPARATORS = "\x1c\x1d\x1e\x1f"  # white space to Arrow, but not to the tokenizers

# Bounds of a worker's memory: remembered segments, and the longest one remembered.
KNOWN_SEGMENTS = 500_000
LONGEST_KNOWN = 200
GROUP = 20  # segments encoded as one string; short strings are faster

# Put between segments to encode many in one call. No segment holds a character followed by a space, so
# none can hold it.
CUT = "\x00| |\x00"

# What a vocabulary file says if its ids depend on neither white space nor case.
WORD_RULES = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"},
    ]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
         "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
    ]},
}
# The letters are those of common Latin and Cyrillic alphabets that have one small letter and no other composed form.
LETTERS = "a-zA-Z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u017f\u0410-\u044f"
EACH_LETTER = "".join(re.findall(f"[{LETTERS}]", "".join(map(chr, range(0x450)))))
ONLY_LETTERS = re.compile(f"[{LETTERS}]*")
LETTERS_AND_SIGNS = re.compile(f"[{LETTERS}]*[{re.escape(punctuation)}]*")
WORD_GROUP = 50  # words encoded as one string
KNOWN_WORDS = 100_000  # bound of a worker's memory; letters without case and signs repeat more than segments


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; ``folder`` defaults to the one named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class SegmentEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids without added special tokens."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one worker per core
        from tokenizers import AddedToken, Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.add_special_tokens([AddedToken(CUT, normalized=False, special=True)])
        self.cut = self.tokenizer.token_to_id(CUT)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}  # what was known before the last clearing; still used ones move back

    def encode(self, texts: list[str | None]) -> list[bytes]:
        known, older = self.known, self.older
        out, gaps, fresh = [], [], {}
        for text in texts:
            segments = SEGMENT.findall(text or "")
            ids = list(map(known.get, segments))
            gaps.append(missing := [(i, segments[i]) for i, found in enumerate(ids) if found is None])
            fresh.update((s, older.get(s)) for _, s in missing)
            out.append(ids)
        self.encode_new([s for s, found in fresh.items() if found is None], fresh)
        for ids, missing in zip(out, gaps, strict=True):
            for i, s in missing:
                ids[i] = fresh[s]
        known.update((s, ids) for s, ids in fresh.items() if len(s) <= LONGEST_KNOWN)
        if len(known) > KNOWN_SEGMENTS:
            self.known, self.older = {}, known
        return [b"".join(ids) for ids in out]

    def encode_new(self, segments: list[str], into: dict[str, bytes]) -> None:
        """Encode distinct ``segments``, many in one string, and put their ids ``into`` the mapping."""
        groups = [segments[at : at + GROUP] for at in range(0, len(segments), GROUP)]
        joined = [CUT.join(some) + CUT for some in groups]
        for some, found in zip(groups, self.tokenizer.encode_batch_fast(joined, add_special_tokens=False), strict=True):
            ids = np.array(found.ids, "<u4")
            raw, begin = ids.tobytes(), 0
            for s, stop in zip(some, (np.flatnonzero(ids == self.cut) * 4).tolist(), strict=True):
                into[s] = raw[begin:stop]
                begin = stop + 4


class WordEncoder:
    """Encodes like ``SegmentEncoder``, for vocabularies that ``drops_space_and_case`` accepts.

    The ids of letters with signs behind them are those of the small letters, then those of the signs. So only
    letters that are new in any case and with any signs are encoded, and all other words as they are. Arrow finds
    the words of many texts and puts their ids in place; Python only sees the distinct letters and signs.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one worker per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.letters = Tokenizer(self.tokenizer.model)  # small letters need no normalizer
        self.letters.pre_tokenizer = self.tokenizer.pre_tokenizer
        vocabulary, suffix = self.tokenizer.get_vocab(), self.tokenizer.model.end_of_word_suffix
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)  # whether a token ends a word
        self.ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}  # what was known before the last clearing; still used ones move back

    def encode(self, texts: list[str | None]) -> list[bytes]:
        words = split_words(texts)
        distinct = words.values.dictionary_encode()
        letters, signs = letters_and_signs(distinct.dictionary)
        between = pa.scalar(b"", pa.large_binary())
        ids = pc.binary_join_element_wise(self.ids_of(letters), self.ids_of(signs), between).take(distinct.indices)
        if len(self.known) > KNOWN_WORDS:
            self.known, self.older = {"": b""}, self.known
        _, ends, raw = ids.buffers()
        if not raw:
            return [b""] * len(texts)
        bounds = np.frombuffer(ends, np.int64)[words.offsets.to_numpy()].tolist()
        raw = memoryview(raw)
        return [bytes(raw[begin:end]) for begin, end in pairwise(bounds)]

    def ids_of(self, parts: pa.StringArray) -> pa.LargeBinaryArray:
        """The ids of each of ``parts``, which are small letters, signs or other words."""
        distinct = parts.dictionary_encode()
        wanted = distinct.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self.known.get, wanted))
        missing = [i for i, found in enumerate(ids) if found is None]
        self.learn({wanted[i] for i in missing})
        for i in missing:
            ids[i] = self.known[wanted[i]] if len(wanted[i]) <= LONGEST_KNOWN else self.known.pop(wanted[i])
        return pa.array(ids, pa.large_binary()).take(distinct.indices)

    def learn(self, parts: set[str]) -> None:
        """Make ``parts`` known, which are distinct and not known yet."""
        new = self.recall(parts)
        letters = set(filter(ONLY_LETTERS.fullmatch, new))
        self.encode_letters(list(letters))
        self.encode_whole(list(new - letters))

    def recall(self, words: set[str]) -> set[str]:
        """Move back what was known of ``words`` before the last clearing; returns the others."""
        new = words.difference(self.older)
        self.known.update((w, self.older[w]) for w in words.difference(new))
        return new

    def encode_whole(self, words: list[str]) -> None:
        for w, found in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False), strict=True):
            self.known[w] = np.array(found.ids, "<u4").tobytes()

    def encode_letters(self, words: list[str]) -> None:
        """Encode words of small letters, many in one string; the last token of each tells where it ends."""
        joined = [" ".join(words[at : at + WORD_GROUP]) for at in range(0, len(words), WORD_GROUP)]
        found = self.letters.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.array([i for some in found for i in some.ids], "<u4")
        raw, begin = ids.tobytes(), 0
        for w, last in zip(words, np.flatnonzero(self.ends[ids]).tolist(), strict=True):
            self.known[w] = raw[begin : 4 * last + 4]
            begin = 4 * last + 4


def split_words(texts: list[str | None]) -> pa.ListArray:
    """The words of each text, and empty ones where white space begins or ends it."""
    if any(c in t for t in texts if t for c in SEPARATORS):
        return pa.array([WORD.findall(t or "") for t in texts], pa.list_(pa.string()))
    return pc.utf8_split_whitespace(pa.array([t or "" for t in texts], pa.string()))


def letters_and_signs(words: pa.StringArray) -> tuple[pa.StringArray, pa.StringArray]:
    """Small letters and the signs behind them; a word with anything else stays whole, with no signs."""
    behind = pc.utf8_ltrim(words, characters=EACH_LETTER)
    split = pc.equal(pc.ascii_rtrim(behind, characters=punctuation), "")
    letters = pc.utf8_lower(pc.ascii_rtrim(words, characters=punctuation))
    return pc.if_else(split, letters, words), pc.if_else(split, behind, "")


def drops_space_and_case(path: str) -> bool:
    """Whether a vocabulary file has the rules that ``WordEncoder`` relies on."""
    from tokenizers.pre_tokenizers import ByteLevel

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, suffix = spec["model"], spec["model"].get("end_of_word_suffix")
    return (
        all(spec[part] == rule for part, rule in WORD_RULES.items())
        and bool(suffix)
        and not model["dropout"]
        and all(letter in model["vocab"] and letter + suffix in model["vocab"] for letter in ByteLevel.alphabet())
        # A special string must not be found across words, nor within letters with signs behind them.
        and not any(
            t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"]
            or not WORD.fullmatch(t["content"]) or LETTERS_AND_SIGNS.fullmatch(t["content"])
            for t in spec["added_tokens"]
        )
    )


@functools.lru_cache(maxsize=4)
def encoder(path: str) -> SegmentEncoder | WordEncoder:
    """The worker's encoder for a vocabulary file, loaded once."""
    return WordEncoder(path) if drops_space_and_case(path) else SegmentEncoder(path)
