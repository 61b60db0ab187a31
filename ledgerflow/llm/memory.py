"""Python workers outlive their tasks; what a task has freed should not stay with its worker."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa

#: Rows that are worked on together, so that long texts don't fill a worker.
SLICE_ROWS = 1000


def release_memory() -> None:
    """Give freed memory back to the system, where its allocator can do that."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def in_slices(
    work: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS
) -> Iterator[pa.RecordBatch]:
    """Do ``work`` on a few rows at a time, and release what it used when all are done."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield from work(batch.slice(start, rows))
    release_memory()
