"""Texts as flat numpy buffers, for the kernels that run inside tasks."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES_PER_ROW = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Ragged(NamedTuple):
    """Rows of different lengths, end to end: row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """The rows in which some positions of `values` lie."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def where(self, mask: np.ndarray) -> "Ragged":
        """The same rows with only the marked values."""
        return Ragged(
            self.values[mask], lengths_to_offsets(row_sums(mask, self.offsets))
        )

    def to_binary(self) -> pa.Array:
        """Rows of bytes as a binary column."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def to_lists(self) -> pa.Array:
        """The rows as a list column."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def as_byte_view(strings: pa.Array) -> Ragged:
    """The bytes of a string or binary column without nulls. They are not copied."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def rebatch(
    batches: Iterable[pa.RecordBatch], size: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about `size` bytes in `column`, which bounds a kernel's memory by one more row."""
    held, room = [], size
    for batch in batches:
        ends = lengths_to_offsets(
            pc.binary_length(batch[column]).to_numpy() + _BYTES_PER_ROW
        )
        start = 0
        while start < len(batch):
            stop = min(np.searchsorted(ends, ends[start] + room), len(batch))
            held.append(batch.slice(start, stop - start))
            room = room - (ends[stop] - ends[start])
            start = stop
            if room <= 0:
                yield pa.concat_batches(held)
                held, room = [], size
    if held:
        yield pa.concat_batches(held)
    # A worker outlives its task, and what Arrow's allocator holds back is of no use to the next kernel's numpy arrays.
    pa.default_memory_pool().release_unused()


def rebatch_array(strings: pa.Array, size: int) -> Iterator[pa.Array]:
    """`rebatch` for a single column."""
    return (
        batch["text"] for batch in rebatch([pa.record_batch({"text": strings})], size)
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space: the space, and tab to carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def split_words(strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words between ASCII white space of all texts, and the offsets of the texts among them."""
    trimmed = pc.ascii_trim_whitespace(strings)
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return lists.flatten(), lists.offsets.to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where rows of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row's values; 0 for an empty row."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled], dtype=sums.dtype)
    return sums


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (i, j) with j below `counts[i]`, in order."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - lengths_to_offsets(counts)[owner]


def split_ranges(
    starts: np.ndarray, stops: np.ndarray, step: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut ranges into parts of at most `step`: each part's range number, start and stop. Empty ranges have none."""
    owner, part = expand_counts(-((starts - stops) // step))
    part_starts = starts[owner] + part * step
    return owner, part_starts, np.minimum(part_starts + step, stops[owner])


def merge_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The union of ranges, as sorted ranges that do not touch."""
    filled = starts < stops
    starts = np.sort(starts[filled])
    stops = np.sort(stops[filled])
    gap = np.ones(len(starts) + 1, bool)
    gap[1:-1] = starts[1:] > stops[:-1]
    return starts[gap[:-1]], stops[gap[1:]]


def ranges_to_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Which of `size` positions lie in any of the ranges."""
    bounds = np.concatenate(
        [[0], np.column_stack(merge_ranges(starts, stops)).ravel(), [size]]
    )
    return np.repeat(np.arange(len(bounds) - 1) % 2 == 1, np.diff(bounds))


def mask_to_ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of `range_mask`."""
    bounds = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return bounds[::2], bounds[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values, one to one. The constants are those of SplitMix64."""
    mixed = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def extend_hash(hashes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The hashes of sequences after one more symbol each."""
    return mix64(hashes * _HASH_MULTIPLIER + symbols)


def hash_ngrams(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of `width` values, built by doubling the width."""
    hashes, span = data.astype(np.uint64), 1
    while span < width:
        step = min(span, width - span)
        wider = hashes[:-step] * (mix64(np.array([span], np.uint64)) | np.uint64(1))
        wider += hashes[step:]
        hashes, span = wider, span + step
    return mix64(hashes)
