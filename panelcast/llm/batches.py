"""Small helpers for operators that work on Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes handled at once, so that a task's memory doesn't depend on the rows' length.
SLICE_BYTES = 6_000_000


def slices(batches: Iterator[pa.RecordBatch], text: int = 1, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each slice hold about `most` bytes, or are a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(text)
        size = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, column.offset * 4).astype(np.int64)
        begin = 0
        while begin < len(column):
            end = max(begin + 1, int(np.searchsorted(size, size[begin] + most, "right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end
    pa.default_memory_pool().release_unused()  # an idle worker would keep it from the next stage's


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that near ones end up far apart."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
