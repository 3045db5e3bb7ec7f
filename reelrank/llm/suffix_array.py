"""Two-stage suffix sorting of one bucket of short texts (Itoh and Tanaka, 1999; Ko and Aluru, 2003)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.llm.buffers import Ragged, lengths_to_offsets

_SUFFIXES_PER_STEP = 512


def build_suffix_array(text: Ragged) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. Suffixes end at their row boundary.

    Only S-type suffixes (those smaller than their successors) are sorted by comparison. They are placed at the
    tails of their first-byte buckets. A scan over the buckets then induces the order of the L-type suffixes: if a
    scanned suffix has an L-type predecessor, the predecessor takes the next free slot at the head of its own bucket.
    """
    data = text.values
    row_ends = np.repeat(text.offsets[1:], text.lengths)
    is_last = row_ends == np.arange(1, len(data) + 1)
    is_s_type = _is_s_type(data, is_last)
    bucket_offsets = lengths_to_offsets(np.bincount(data, minlength=256))
    alphabet = np.flatnonzero(np.diff(bucket_offsets))
    s_type_starts = bucket_offsets[1:] - np.bincount(data[is_s_type], minlength=256)
    order = np.empty(len(data), np.int64)

    sorted_s_type = _sort_suffixes(text, np.flatnonzero(is_s_type), row_ends)
    cumulative_l_counts = np.cumsum(s_type_starts - bucket_offsets[:-1])
    order[np.arange(len(sorted_s_type)) + cumulative_l_counts[data[sorted_s_type]]] = (
        sorted_s_type
    )

    next_free = bucket_offsets[:-1].copy()
    is_inducible = ~is_s_type & ~is_last

    def append_to_buckets(positions: np.ndarray) -> None:
        positions = positions[np.argsort(data[positions], kind="stable")]
        counts = np.bincount(data[positions], minlength=256)
        order[
            np.repeat(next_free - lengths_to_offsets(counts)[:-1], counts)
            + np.arange(len(positions))
        ] = positions
        next_free[:] += counts

    def induce_predecessors(start: int, stop: int) -> None:
        predecessors = order[start:stop] - 1
        append_to_buckets(predecessors[is_inducible[predecessors]])

    append_to_buckets(np.flatnonzero(is_last))
    for byte in alphabet:
        scan_start = bucket_offsets[byte]
        # Runs of the same byte keep appending to the bucket that is being scanned.
        while scan_start < (scan_stop := next_free[byte]):
            induce_predecessors(scan_start, scan_stop)
            scan_start = scan_stop
        induce_predecessors(s_type_starts[byte], bucket_offsets[byte + 1])
    return order


def build_lcp_array(text: Ragged, order: np.ndarray, limit: int) -> np.ndarray:
    """Return each suffix's common prefix length with the previous one in `order`, up to `limit`; 0 for the first."""
    prefixes = _uint64_prefixes(text.values)
    max_lcp = np.minimum(
        np.repeat(text.offsets[1:], text.lengths)[order] - order, limit
    )
    max_lcp[1:], max_lcp[:1] = np.minimum(max_lcp[1:], max_lcp[:-1]), 0
    lcp = np.zeros(len(order), np.int64)
    active = np.arange(1, len(order))
    depth = 0
    while len(active):
        diff_bits = (
            prefixes[order[active] + depth] ^ prefixes[order[active - 1] + depth]
        )
        trailing_zeros = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1)))
        lcp[active] += trailing_zeros // 8
        depth += 8
        active = active[(diff_bits == 0) & (depth < max_lcp[active])]
    return np.minimum(lcp, max_lcp)


def _uint64_prefixes(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64."""
    return np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )


def _sort_suffixes(
    text: Ragged, starts: np.ndarray, row_ends: np.ndarray
) -> np.ndarray:
    """Sort suffixes by their first eight bytes as integers, comparing full strings only to break ties."""
    excess_bits = (8 * np.maximum(starts + 8 - row_ends[starts], 0)).astype(np.uint64)
    prefixes = (
        _uint64_prefixes(text.values)[starts].byteswap() >> excess_bits << excess_bits
    )
    prefix_order = np.argsort(prefixes)
    starts, same_prefix = starts[prefix_order], np.zeros(len(starts) + 1, bool)
    same_prefix[1:-1] = np.diff(prefixes[prefix_order]) == 0
    ties = np.flatnonzero(same_prefix[:-1] | same_prefix[1:])
    raw_bytes = text.values.tobytes()
    # Sort a few complete tie groups at a time, because smaller sorts need fewer comparisons.
    group_starts = np.flatnonzero(~same_prefix[ties])
    for chunk in np.split(
        ties, group_starts[1:][np.diff(group_starts // _SUFFIXES_PER_STEP) > 0]
    ):
        tied_starts = starts[chunk]
        suffixes = [
            raw_bytes[start:stop]
            for start, stop in zip(tied_starts.tolist(), row_ends[tied_starts].tolist())
        ]
        starts[chunk] = tied_starts[
            pc.sort_indices(pa.array(suffixes, pa.binary())).to_numpy()
        ]
    return starts


def _is_s_type(data: np.ndarray, is_last: np.ndarray) -> np.ndarray:
    """Return a mask of the suffixes that are smaller than their successors.

    The first differing byte determines the type of a whole run. A row's last suffix is L-type, because it is
    larger than the empty suffix.
    """
    next_bytes = np.roll(data, -1)
    run_ends = np.flatnonzero((data != next_bytes) | is_last)
    return np.repeat(
        ((data < next_bytes) & ~is_last)[run_ends], np.diff(run_ends, prepend=-1)
    )
