"""Python workers that give memory back between tasks, and between batches where they encode texts.

A worker lives on after its task and then often serves another kind of stage. What
it holds on to by then is lost to all others on its machine.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa

from marketlens.llm.encoding import text_encoder


def release_memory() -> None:
    """Return freed memory to the system, which the C library and Arrow would keep for later."""
    pa.default_memory_pool().release_unused()
    try:
        ctypes.CDLL("libc.so.6").malloc_trim(0)
    except (OSError, AttributeError):  # another C library
        pass


def lean(function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], encodes: bool = False) -> Callable:
    """``function`` for mapInArrow, in a worker that drops known pieces of text unless it ``encodes`` some.

    Encoding takes many times the memory of a batch, so that is given back after each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not encodes:
            text_encoder.cache_clear()
        try:
            for batch in function(batches):
                yield batch
                if encodes:
                    release_memory()
        finally:
            release_memory()

    return run
