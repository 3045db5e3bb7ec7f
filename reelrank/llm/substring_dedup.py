"""Exact substring deduplication with suffix arrays (Lee et al., 2022), bucketed to avoid a global suffix array.

A window is a byte string of the minimum length. Its anchor (minimizer) is the substring of a third of that length
with the lowest hash, so equal windows have equal anchors. Consecutive windows that share an anchor form a segment.

1. Shuffle the anchors without the text. A window whose anchor occurs once is unique; the others are candidates.
2. Extract the candidate segments and bucket them by anchor. Only the first of any identical segments is needed.
3. Use each bucket's suffix array and LCP array to find the first occurrence of every distinct window.
4. Remove the bytes of all remaining candidate windows, which are duplicates.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from reelrank.llm.buffers import (
    Ragged,
    as_byte_view,
    extend_hash,
    hash_ngrams,
    merge_ranges,
    ranges_to_mask,
    rebatch,
    split_ranges,
    mask_to_ranges,
    expand_counts,
)
from reelrank.llm.corpus import (
    DOCUMENT_KEY,
    sort_deterministically,
    text_version,
    select_texts,
)
from reelrank.llm.suffix_array import build_lcp_array, build_suffix_array
from reelrank.operators.joins import lookup_join
from reelrank.session import spooled

MIN_LENGTH = 100
MAX_SEGMENTS_PER_ANCHOR = 16_384

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BLOCK_BYTES = 1 << 22
_SLICE_BYTES = 1 << 16
_BUCKET_BYTES = 1 << 18
_LOCATION_SCHEMA = "doc_id bigint, version int, start int"


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return (doc_id, n_bytes, spans, kept): each UTF-8 text's removed byte ranges (start, stop) and remaining bytes.

    A byte is removed if it lies in a substring of `min_length` bytes that also occurs earlier, either in a document
    with a smaller id or at a lower offset in the same document. Matches may overlap but never cross documents, and
    are always found in the original input. A span may end inside a character, so `kept` is binary.

    Nothing is removed from null or empty texts, or from those shorter than `min_length`. Duplicate rows count as
    one document, and each copy gets the same result.
    """
    if min_length < 3:
        raise ValueError("The minimum length must be at least 3 bytes")
    corpus = select_texts(docs)
    with _eager_shuffle_cleanup(docs.sparkSession):
        candidates = spooled(_find_candidate_windows(corpus, min_length))
    hot_anchors = spooled(candidates.select("anchor").dropna().distinct())
    # All consumers reuse this join's exchanges, so the texts are shuffled only once.
    annotated = corpus.join(
        _collect_ranges(candidates.drop("anchor"), "suspects"), "doc_id", "left"
    )
    annotated = annotated.withColumn("version", text_version(col("text")))
    segments = annotated.mapInArrow(
        partial(_extract_segments, length=min_length),
        f"{_LOCATION_SCHEMA}, anchor bigint, text binary",
    )
    first_windows = _collect_ranges(
        _find_first_windows(segments, hot_anchors, min_length), "firsts"
    )
    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, stop: bigint>>, kept binary"
    return annotated.join(first_windows, "doc_id", "left").mapInArrow(
        partial(_remove_duplicate_spans, length=min_length), schema
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a query's shuffle files when it finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def _collect_ranges(windows: DataFrame, output_col: str) -> DataFrame:
    return windows.groupBy("doc_id").agg(
        collect_list(struct(windows.drop("doc_id").columns)).alias(output_col)
    )


def _get_first_occurrences(occurrences: DataFrame) -> DataFrame:
    first_location = F.min(struct(*DOCUMENT_KEY, "start")).alias("place")
    return occurrences.groupBy("text").agg(first_location).select("place.*", "text")


def _find_candidate_windows(corpus: DataFrame, length: int) -> DataFrame:
    """Return (doc_id, start, stop, anchor): window start ranges with a repeated anchor, which is null unless hot."""
    schema = "anchor bigint, doc_id bigint, start int, size int, n bigint"
    anchors = sort_deterministically(corpus).mapInArrow(
        partial(_find_anchors, length=length), schema
    )
    repeated = anchors.withColumn(
        "n", F.sum("n").over(Window.partitionBy("anchor"))
    ).where("n > 1")
    hot_anchor_expr = f"if(n > {MAX_SEGMENTS_PER_ANCHOR}, anchor, NULL) AS anchor"
    return repeated.selectExpr(
        "doc_id", "start", "start + size AS stop", hot_anchor_expr
    )


def _find_first_windows(
    segments: DataFrame, hot_anchors: DataFrame, length: int
) -> DataFrame:
    """Return (doc_id, version, start, stop): the start ranges of windows that have no earlier occurrence.

    Each of the `hot_anchors` has too many segments for one suffix array, so its windows are shuffled individually.
    """
    buckets = (
        lookup_join(segments, hot_anchors, "anchor", "left_anti")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    first_windows = buckets.mapInArrow(
        partial(_sort_buckets, length=length), f"{_LOCATION_SCHEMA}, stop int"
    )
    if hot_anchors.isEmpty():
        return first_windows
    hot_windows = (
        _get_first_occurrences(
            lookup_join(segments, hot_anchors, "anchor", "left_semi")
        )
        .selectExpr("*", f"explode(sequence(0, length(text) - {length})) AS shift")
        .selectExpr(
            *DOCUMENT_KEY,
            "start + shift AS start",
            f"substring(text, shift + 1, {length}) AS text",
        )
    )
    return first_windows.union(
        _get_first_occurrences(hot_windows).selectExpr(
            *DOCUMENT_KEY, "start", "start + 1 AS stop"
        )
    )


def _find_segments(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, length: int
) -> np.ndarray:
    """Split ascending ranges of window starts into segments, and return their starts, stops and anchors."""
    _, starts, stops = split_ranges(starts, np.maximum(starts, stops), _SLICE_BYTES)
    sizes = stops - starts + length - 1
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // _SLICE_BYTES)) + 1
    segments = [np.empty((3, 0), np.int64)]
    for chunk in np.split(np.arange(len(starts)), split_points) if len(starts) else ():
        chunk_data = np.concatenate(
            [
                data[start : start + size]
                for start, size in zip(starts[chunk], sizes[chunk])
            ]
        )
        local_starts = np.cumsum(sizes[chunk]) - sizes[chunk]
        local_stops = local_starts + sizes[chunk] - length + 1
        hashes = hash_ngrams(chunk_data, length // 3)
        anchor_positions = _sliding_argmin(hashes, length - length // 3 + 1)
        is_boundary = np.concatenate(
            [[True], anchor_positions[1:] != anchor_positions[:-1], [True]]
        )
        is_boundary[local_starts] = is_boundary[local_stops] = True
        bounds = np.flatnonzero(is_boundary)
        range_idx = np.searchsorted(local_starts, bounds[:-1], side="right") - 1
        valid_idx = np.flatnonzero(bounds[:-1] < local_stops[range_idx])
        shift = (starts[chunk] - local_starts)[range_idx[valid_idx]]
        anchors = hashes[anchor_positions[bounds[valid_idx]]].view(np.int64)
        segments.append(
            [bounds[valid_idx] + shift, bounds[valid_idx + 1] + shift, anchors]
        )
    return np.hstack(segments)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum in each sliding window of `width` hashes, taking the leftmost on ties."""
    minima = hashes >> np.uint64(32) << np.uint64(32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return minima.astype(np.uint32)


def _find_anchors(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each block to one row and count per distinct anchor to avoid shuffle skew.

    An anchor's remaining segments are already known to be candidates. They are merged and emitted under
    synthetic keys that spread them across partitions.
    """
    for block in rebatch(batches, _BLOCK_BYTES):
        text = as_byte_view(block["text"])
        doc_ids = block["doc_id"].to_numpy()
        starts, stops, anchors = _find_segments(
            text.values, text.offsets[:-1], text.offsets[1:] - length + 1, length
        )
        anchors, first_idx, counts = np.unique(
            anchors, return_index=True, return_counts=True
        )
        repeat_starts, repeat_stops = merge_ranges(
            np.delete(starts, first_idx), np.delete(stops, first_idx)
        )
        synthetic_keys = extend_hash(
            doc_ids[text.row_at(repeat_starts)].view(np.uint64),
            repeat_starts.view(np.uint64),
        )
        starts = np.append(starts[first_idx], repeat_starts)
        stops = np.append(stops[first_idx], repeat_stops)
        row = text.row_at(starts)
        yield pa.record_batch(
            {
                "anchor": np.append(anchors, synthetic_keys.view(np.int64)),
                "doc_id": doc_ids[row],
                "start": (starts - text.offsets[row]).astype(np.int32),
                "size": (stops - starts).astype(np.int32),
                "n": np.append(counts, np.full(len(synthetic_keys), 2)),
            }
        )


def _flatten_ranges(
    batch: pa.RecordBatch, column: str, text: Ragged, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a column of window start ranges into merged ranges of positions in `text`."""
    row, _ = expand_counts(batch[column].value_lengths().fill_null(0).to_numpy())
    ranges = pa.RecordBatch.from_struct_array(batch[column].flatten())
    # Rows with the same id share their range lists, so a range may belong to another version of the text.
    stops = np.minimum(ranges["stop"].to_numpy(), text.lengths[row] - length + 1)
    if "version" in ranges.schema.names:
        stops[ranges["version"].to_numpy() != batch["version"].to_numpy()[row]] = 0
    return merge_ranges(
        text.offsets[row] + ranges["start"].to_numpy(), text.offsets[row] + stops
    )


def _extract_segments(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for block in rebatch(batches, _BLOCK_BYTES):
        block = block.sort_by([(key, "ascending") for key in DOCUMENT_KEY])
        text = as_byte_view(block["text"])
        starts, stops, anchors = _find_segments(
            text.values, *_flatten_ranges(block, "suspects", text, length), length
        )
        raw_bytes = text.values.tobytes()
        first_idx_by_text = {}
        for i, (start, stop) in enumerate(zip(starts, stops + length - 1)):
            first_idx_by_text.setdefault(raw_bytes[start:stop], i)
        first_idx = np.fromiter(first_idx_by_text.values(), np.int64)
        columns = {
            "anchor": anchors[first_idx],
            "text": pa.array(list(first_idx_by_text), pa.binary()),
        }
        yield pa.record_batch(
            _resolve_locations(block, text, starts[first_idx]) | columns
        )


def _resolve_locations(
    batch: pa.RecordBatch, text: Ragged, positions: np.ndarray
) -> dict:
    row = text.row_at(positions)
    base_offset = batch["start"].to_numpy()[row] if "start" in batch.schema.names else 0
    starts = (base_offset + positions - text.offsets[row]).astype(np.int32)
    return {key: batch[key].take(row) for key in DOCUMENT_KEY} | {"start": starts}


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch segments sorted by anchor so that no anchor is split across buckets."""
    pending = []
    for batch in rebatch(batches, _BUCKET_BYTES):
        anchors = batch["anchor"].to_numpy()
        if last_anchor_start := np.searchsorted(anchors, anchors[-1]):
            yield pa.concat_batches([*pending, batch.slice(0, last_anchor_start)])
            pending = []
        pending.append(batch.slice(last_anchor_start))
    if pending:
        yield pa.concat_batches(pending)


def _sort_buckets(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for bucket in _rebatch_by_anchor(batches):
        # Segments do not share windows, so after this sort an earlier window always has a lower position.
        bucket = bucket.sort_by(
            [(key, "ascending") for key in (*DOCUMENT_KEY, "start")]
        )
        bucket = bucket.take(pc.index_in(bucket["text"].unique(), bucket["text"]))
        text = as_byte_view(bucket["text"])
        order = build_suffix_array(text)
        windows = order[
            ranges_to_mask(
                text.offsets[:-1], text.offsets[1:] - length + 1, len(order)
            )[order]
        ]
        group_starts = np.flatnonzero(build_lcp_array(text, windows, length) < length)
        first_windows = np.minimum.reduceat(windows, group_starts)
        starts, stops = merge_ranges(first_windows, first_windows + 1)
        locations = _resolve_locations(bucket, text, starts)
        yield pa.record_batch(
            locations | {"stop": locations["start"] + (stops - starts).astype(np.int32)}
        )


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, _BLOCK_BYTES):
        text = as_byte_view(batch["text"])
        size = len(text.values)
        is_candidate, is_first = (
            ranges_to_mask(*_flatten_ranges(batch, column, text, length), size)
            for column in ("suspects", "firsts")
        )
        starts, stops = mask_to_ranges(is_candidate & ~is_first)
        # Shift each document by its row number so that spans from adjacent documents are not merged.
        row = text.row_at(starts)
        shifted_offsets = text.offsets + np.arange(len(text.offsets))
        starts, stops = merge_ranges(starts + row, stops + length - 1 + row)
        row = np.searchsorted(shifted_offsets, starts, side="right") - 1
        spans = pa.StructArray.from_arrays(
            [starts - shifted_offsets[row], stops - shifted_offsets[row]],
            ["start", "stop"],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": text.lengths,
                "spans": pa.ListArray.from_arrays(
                    np.searchsorted(starts, shifted_offsets).astype(np.int32), spans
                ),
                "kept": text.where(
                    ~ranges_to_mask(starts - row, stops - row, size)
                ).to_binary(),
            }
        )
