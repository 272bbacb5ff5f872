"""The memory of Python workers, which Spark hands on from one stage to the next."""

from __future__ import annotations

import ctypes
import gc

import pyarrow as pa

from shopflow.llm import segments, shingles


def release_memory() -> None:
    """Let go of what earlier stages remembered in this worker and give free memory back to the system.

    Vocabularies with their known segments take hundreds of megabytes. A stage that needs none of it calls
    this when a task begins, so that a session with many stages needs no more memory than its largest.
    """
    segments.encoder.cache_clear()
    shingles.known_words.cache_clear()
    gc.collect()
    pa.default_memory_pool().release_unused()
    system = ctypes.CDLL(None)
    if hasattr(system, "malloc_trim"):
        system.malloc_trim(0)
