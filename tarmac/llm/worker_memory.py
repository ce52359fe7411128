"""Memory of the Python workers that Spark keeps from one stage to the next."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def release_free_memory() -> None:
    """Return memory that is no longer used to the system.

    Arrow and the C library both keep freed memory for later; several workers share an
    executor's memory, and most of them are idle at any time."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def releasing_memory(run: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """Make a function for ``mapInArrow`` release free memory after each batch and at its end."""

    def each(batches: Batches) -> Batches:
        for batch in batches:
            yield batch
            release_free_memory()

    def released(batches: Batches) -> Batches:
        yield from run(each(batches))
        release_free_memory()

    return released
