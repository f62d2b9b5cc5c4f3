"""Arrow batches cut into parts of bounded size, and gathered to whole groups."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text in a part; a longer text is a part of its own.
PART_BYTES = 4 << 20


Read = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def tidied(read: Read) -> Read:
    """``read`` for a task that gives its freed memory back to the system.

    Python workers live on for later tasks, and would keep the most that any task has needed.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from read(batches)
        gc.collect()
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
            trim(0)

    return run


def slices(batch: pa.RecordBatch, column: int, size: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of ``column`` hold about ``size`` bytes in each part."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, size: int) -> Iterator[pa.RecordBatch]:
    """Gather batches sorted by ``key``, whole numbers, to parts of about ``size`` bytes that split no key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if held and sum(x.nbytes for x in held) >= size:
            other = np.flatnonzero(batch[key].to_numpy() != held[-1][key][-1].as_py())
            more = int(other[0]) if len(other) else batch.num_rows
            held.append(batch.slice(0, more))
            batch = batch.slice(more)
            if batch.num_rows:
                yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held = []
        if batch.num_rows:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
