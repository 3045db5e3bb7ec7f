"""Tests for task memory usage on batches of long similarity lists."""

import tracemalloc
from functools import partial

import numpy as np
import pyarrow as pa

from reelrank.operators import tiles
from reelrank.operators.matrices import ENTRIES_PER_SLICE, to_lists
from reelrank.operators.tile_kernel import MatchCriteria, Tile

LISTS, LENGTH = 1500, 2000


def run_kernel_with_memory_check(kernel, *column_names: str) -> list[dict]:
    """Run a kernel on ascending lists, assert peak memory is under half the input size, and return the last row."""
    entries = np.tile(np.arange(LENGTH), (LISTS, 1))
    batch = pa.record_batch(
        [np.arange(LISTS), to_lists(entries), to_lists(entries / LENGTH)], column_names
    )
    row_ids, last_row = [], []
    tracemalloc.start()
    for output_batch in kernel(iter([batch[:0], batch])):
        row_ids += output_batch[0].to_pylist()
        last_row = output_batch[-1:].to_pylist()
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert row_ids == list(range(LISTS)) and peak_bytes < batch.nbytes / 2
    return last_row


def test_merged_lists_are_sorted_with_bounded_memory():
    [last_row] = run_kernel_with_memory_check(
        partial(tiles._sort_lists, top=None), "id", "items", "scores"
    )
    assert last_row["recs"] == [
        {"item": item, "r": item / LENGTH} for item in reversed(range(LENGTH))
    ]


def test_tile_of_duplicate_vectors_emits_complete_lists_in_bounded_batches():
    duplicate_vectors = pa.table(
        {"id": range(LENGTH), "item": range(LENGTH), "features": [[1.0, 2.0]] * LENGTH}
    )
    batches = list(
        Tile(
            duplicate_vectors,
            duplicate_vectors,
            duplicate_vectors[:0],
            MatchCriteria(cosine=True, above=0.6),
            diagonal=False,
            cell=0,
        ).whole_lists()
    )
    assert [row_id for batch in batches for row_id in batch["id"].to_pylist()] == list(
        range(LENGTH)
    )
    assert [entry["item"] for entry in batches[-1]["recs"][-1].as_py()] == list(
        range(LENGTH - 1)
    )
    assert (
        max(len(batch["recs"].flatten()) for batch in batches)
        <= ENTRIES_PER_SLICE + LENGTH
    )
