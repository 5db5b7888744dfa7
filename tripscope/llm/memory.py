"""Giving memory back when a task ends, since Spark's worker processes live on for later tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps


def release_unused() -> None:
    """Return freed memory to the operating system, where its C library can."""
    import pyarrow as pa

    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def frees_memory(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """A task over batches that gives its memory back once it has ended."""

    @wraps(task)
    def run(batches):
        yield from task(batches)
        release_unused()

    return run
