"""Conversions between Arrow list columns and NumPy arrays, for the kernels that run on executors."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ENTRIES_PER_SLICE = 1 << 17


def flatten_values(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a one-dimensional array."""
    return pc.list_flatten(lists).to_numpy()


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a float64 matrix."""
    return (
        flatten_values(vectors).astype(np.float64, copy=False).reshape(len(vectors), -1)
    )


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries, limiting a list column to `ENTRIES_PER_SLICE` elements plus one extra list."""
    for batch in batches:
        lengths = batch[column].value_lengths().to_numpy()
        slice_starts = np.flatnonzero(
            np.diff((np.cumsum(lengths) - lengths) // ENTRIES_PER_SLICE, prepend=-1)
        )
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch[start:end]
