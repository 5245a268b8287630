"""Reading Arrow batches a few rows at a time."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterator

import pyarrow as pa

#: Documents whose derived data a task holds at once.
SLICE_ROWS = 256


def give_back() -> None:
    """Return memory that this worker no longer uses to the system.

    Workers live on after a task, and both Arrow and the C library keep what was freed.
    """
    gc.collect()
    if not gc.get_freeze_count():
        # What is left now are mostly modules, which later calls need not look through.
        gc.freeze()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches' rows, a few hundred at a time.

    Unused memory goes back to the system before the first batch and after the last, and
    Arrow's after each one.
    """
    pool = pa.default_memory_pool()
    give_back()
    for batch in batches:
        for at in range(0, len(batch), SLICE_ROWS):
            yield batch.slice(at, SLICE_ROWS)
        del batch
        pool.release_unused()
    give_back()
