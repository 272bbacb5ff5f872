"""Word shingles of whole texts as sets of 64-bit hashes."""

from __future__ import annotations

import functools

import numpy as np
import xxhash

SHINGLE_WORDS = 5
KNOWN_WORDS = 300_000  # hashed words a worker remembers

# Odd multipliers that tell a shingle's words apart by their place.
PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64)
SHIFT, MIX = np.uint64(29), np.uint64(0xC4CEB9FE1A85EC53)


@functools.lru_cache(maxsize=1)
def known_words() -> dict[bytes, int]:
    """The worker's word hashes."""
    return {}


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words of ``text``: runs without ASCII white space, A to Z in lower case."""
    known = known_words()
    words = (text or "").encode().lower().split()  # on bytes both touch ASCII only
    if len(known) > KNOWN_WORDS:
        known.clear()
    for word in words:
        if word not in known:
            known[word] = xxhash.xxh64_intdigest(word)
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def shingle_set(text: str | None) -> np.ndarray:
    """The distinct shingles of ``text``, ascending. A shorter text is one shingle; one without words has none."""
    words = word_hashes(text)
    if not len(words):
        return words
    size = max(1, len(words) - SHINGLE_WORDS + 1)
    out = np.full(size, len(words) if len(words) < SHINGLE_WORDS else SHINGLE_WORDS, np.uint64)
    for i in range(min(SHINGLE_WORDS, len(words))):
        out += words[i : i + size] * PLACES[i]
        out ^= out >> SHIFT
        out *= MIX
    return np.unique(out ^ (out >> SHIFT))
