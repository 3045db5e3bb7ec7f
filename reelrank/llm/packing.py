"""Sequence packing of tokenized documents into training windows by multiway differencing (Karmarkar and Karp, 1982).

Each document is split into as many full windows as possible, so only the remainder needs bin packing. A few hundred
such pieces are enough to fill their windows almost exactly, so each task packs its own partition and no tokens
are shuffled.
"""

import heapq
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    collect_list,
    concat,
    flatten,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
)

from reelrank.llm.buffers import Ragged, rebatch, split_ranges
from reelrank.llm.corpus import sort_deterministically, select_texts
from reelrank.llm.token_ids import WordEncoder, read_tokenizer

PIECES_PER_GROUP = 500

_BLOCK_BYTES = 1 << 23
_SEQUENCE_BITS = 36


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    Attributes:
        capacity: Number of tokens per window.
        end_id: End-of-document token id appended to every document.
        max_padding: Padding fraction above which pieces are split instead of allocating another window.
    """

    capacity: int = 2048
    end_id: int = 1
    max_padding: float = 0.02

    def __post_init__(self):
        if self.capacity < 1 or not 0 <= self.max_padding < 1:
            raise ValueError(
                "The capacity must be positive, and the share of padding below 1"
            )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, windows: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize documents and pack them into training sequences.

    Every token belongs to exactly one piece, which begins at token `start` of its document. The pieces of a sequence
    are contiguous from `offset` 0. Empty or null text yields only the end token, and duplicate rows are each packed.
    Sequence ids are unique but not consecutive. The checksum covers the token ids as little-endian 32-bit integers.

    Documents share windows only within their partition, independent of row order; repartition first to mix
    sources. Ties in length are broken by a hash of the document id.

    Returns:
        One row per piece: (doc_id, start, doc_tokens, sequence_id, offset, ids, ids_crc32).
    """
    pack_batches = partial(
        _pack_partition, definition=read_tokenizer(tokenizer_path), windows=windows
    )
    schema = "doc_id bigint, start bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids array<int>"
    sanitized = sort_deterministically(select_texts(docs)).withColumn(
        "text", make_valid_utf8("text")
    )
    with_partition_id = sanitized.withColumn("partition", spark_partition_id())
    return with_partition_id.mapInArrow(pack_batches, f"{schema}, ids_crc32 bigint")


def assemble_sequences(
    pieces: DataFrame, windows: PackingConfig = PackingConfig(), pad_id: int = 0
) -> DataFrame:
    """Return padded sequences as (sequence_id, ids, lengths), with the piece lengths for the attention mask."""
    ordered = sort_array(collect_list(struct("offset", "ids")))["ids"]
    grouped = pieces.groupBy("sequence_id").agg(ordered.alias("pieces"))
    padded = concat(flatten("pieces"), array_repeat(lit(pad_id), windows.capacity))
    lengths = transform("pieces", lambda piece: size(piece))
    return grouped.select(
        "sequence_id",
        F.slice(padded, 1, windows.capacity).alias("ids"),
        lengths.alias("lengths"),
    )


def partition_by_differencing(lengths: np.ndarray, n_windows: int) -> np.ndarray:
    """Assign each piece to a window using the largest differencing method.

    Every piece starts as its own partition. The two most imbalanced partitions are merged, pairing the fullest window
    of one with the emptiest of the other, until one remains. A partition stores only its non-empty windows, sorted
    by ascending load.
    """
    heap = [
        (-length, piece, [(length, [piece])])
        for piece, length in enumerate(lengths.tolist())
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        overlap = max(len(left) + len(right) - n_windows, 0)
        paired = [
            (a + b, pieces_a + pieces_b)
            for (a, pieces_a), (b, pieces_b) in zip(
                left[:overlap], reversed(right[:overlap])
            )
        ]
        merged = sorted(left[overlap:] + right[overlap:] + paired, key=itemgetter(0))
        min_load = merged[0][0] if len(merged) == n_windows else 0
        heapq.heappush(heap, (min_load - merged[-1][0], tiebreaker, merged))
    window_ids = np.empty(len(lengths), np.int64)
    for window_id, (_, pieces) in enumerate(heap[0][2]):
        window_ids[pieces] = window_id
    return window_ids


def assign_windows(
    starts: np.ndarray, lengths: np.ndarray, windows: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Pack one group of pieces, splitting them if needed, and return each piece's start offset and window id.

    Differencing starts with the fewest windows that hold all tokens and adds one whenever the capacity is
    exceeded. If that would require too much padding, the longest pieces are split and the search restarts.
    """
    min_windows = ceil(lengths.sum() / windows.capacity)
    max_windows = ceil(lengths.sum() / windows.capacity / (1 - windows.max_padding))
    while True:
        for n_windows in range(
            max(min_windows, np.count_nonzero(2 * lengths > windows.capacity)),
            max_windows + 1,
        ):
            window_ids = partition_by_differencing(lengths, n_windows)
            if _rebalance_windows(lengths, window_ids, windows.capacity):
                return starts, window_ids
        to_split = np.argsort(-lengths, kind="stable")[
            : ceil(np.count_nonzero(lengths > 1) / 8)
        ]
        # Differencing needs a mix of piece sizes, so spread the split points evenly over the first half of a piece.
        split_at = 1 + (lengths[to_split] - 1) * np.arange(1, len(to_split) + 1) // (
            2 * len(to_split) + 1
        )
        starts = np.append(starts, starts[to_split] + split_at)
        lengths = np.append(lengths, lengths[to_split] - split_at)
        lengths[to_split] = split_at


def _rebalance_windows(
    lengths: np.ndarray, window_ids: np.ndarray, capacity: int
) -> bool:
    """Swap pieces of the fullest window for shorter ones while it exceeds the capacity.

    Updates `window_ids` in place and returns whether all windows fit.
    """
    loads = np.bincount(window_ids, lengths).astype(np.int64)
    while loads.max() > capacity:
        fullest = loads.argmax()
        candidates = np.flatnonzero(window_ids == fullest)
        deltas = lengths[candidates, None] - lengths
        peak_loads = np.maximum(loads[fullest] - deltas, loads[window_ids] + deltas)
        swap_out, swap_in = np.unravel_index(peak_loads.argmin(), peak_loads.shape)
        if peak_loads[swap_out, swap_in] >= loads[fullest]:
            return False
        loads[fullest] -= deltas[swap_out, swap_in]
        loads[window_ids[swap_in]] += deltas[swap_out, swap_in]
        window_ids[candidates[swap_out]], window_ids[swap_in] = (
            window_ids[swap_in],
            fullest,
        )
    return True


def _pack_partition(
    batches: Iterator[pa.RecordBatch], definition: str, windows: PackingConfig
) -> Iterator[pa.RecordBatch]:
    encoder, n_sequences = None, 0
    for batch in rebatch(batches, _BLOCK_BYTES):
        encoder = encoder or WordEncoder(definition)
        tokens = encoder.encode(batch["text"])
        ids = Ragged(
            np.insert(tokens.values, tokens.offsets[1:], windows.end_id),
            tokens.offsets + np.arange(len(batch) + 1),
        )
        starts, sequence_ids = _plan_packing(ids.offsets, windows)
        pieces = Ragged(ids.values, np.append(starts, len(ids.values)))
        rows = ids.row_at(starts)
        columns = {
            "doc_id": batch["doc_id"].take(rows),
            "start": starts - ids.offsets[rows],
            "doc_tokens": ids.lengths[rows],
            "sequence_id": (batch["partition"][0].as_py() << _SEQUENCE_BITS)
            + n_sequences
            + sequence_ids,
            "offset": _offsets_in_sequence(sequence_ids, pieces.lengths),
            "ids": pieces.to_lists(),
            "ids_crc32": [
                zlib.crc32(piece.astype("<u4"))
                for piece in np.split(ids.values, starts[1:])
            ],
        }
        n_sequences += int(sequence_ids.max()) + 1
        yield from pa.table(columns).to_batches(PIECES_PER_GROUP)


def _plan_packing(
    offsets: np.ndarray, windows: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Split documents into pieces and return the pieces' sorted start offsets and zero-based window ids."""
    _, starts, stops = split_ranges(offsets[:-1], offsets[1:], windows.capacity)
    lengths = stops - starts
    remainders = np.flatnonzero(lengths < windows.capacity)
    n_windows = len(starts) - len(remainders)
    assignments = [(np.delete(starts, remainders), np.arange(n_windows))]
    n_groups = ceil(len(remainders) / PIECES_PER_GROUP)
    for group in (remainders[i::n_groups] for i in range(n_groups)):
        group_starts, window_ids = assign_windows(
            starts[group], lengths[group], windows
        )
        assignments.append((group_starts, n_windows + window_ids))
        n_windows += window_ids.max() + 1
    starts, sequence_ids = map(np.concatenate, zip(*assignments))
    order = np.argsort(starts)
    return starts[order], sequence_ids[order]


def _offsets_in_sequence(sequence_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    order = np.argsort(sequence_ids, kind="stable")
    prefix_sums = np.cumsum(lengths[order]) - lengths[order]
    offsets = np.empty_like(prefix_sums)
    offsets[order] = (
        prefix_sums
        - prefix_sums[np.searchsorted(sequence_ids[order], sequence_ids[order])]
    )
    return offsets
