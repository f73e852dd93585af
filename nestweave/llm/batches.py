"""Utilities for splitting and regrouping a task's Arrow batches to limit Python memory usage."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def values(column: pa.Array) -> Iterator:
    """Lazily convert an Arrow column to Python values."""
    return (value.as_py() for value in column)


def find_run_boundaries(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    if not len(keys):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``max_bytes`` of ``column`` data, plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        for start, end in pairwise(
            find_run_boundaries(np.cumsum(sizes, dtype=np.int64) // max_bytes)
        ):
            yield batch.slice(start, end - start)


def runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of consecutive rows with the same ``key``, across batch boundaries."""
    pending_run = None
    for batch in batches:
        combined = (
            batch if pending_run is None else pa.concat_batches([pending_run, batch])
        )
        pending_run = None
        for start, end in pairwise(
            find_run_boundaries(combined[key].to_numpy(zero_copy_only=False))
        ):
            if pending_run is not None:
                yield pending_run
            pending_run = combined.slice(start, end - start)
    if pending_run is not None:
        yield pending_run
