"""Exact deduplication using content-defined chunking (Muthitacharoen, Chen and Mazières, 2001).

A rolling hash splits each text into chunks. The distinct chunks are shuffled once to compare the bytes of those that
share a fingerprint. Each text is then represented by its manifest (`recipe`), the ordered list of its verified chunk
ids, so full documents are never shuffled for comparison and hash collisions cannot cause false matches.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    shiftrightunsigned,
    sort_array,
    xxhash64,
)

from reelrank.llm.buffers import (
    Ragged,
    as_byte_view,
    hash_ngrams,
    is_space,
    rebatch,
    split_ranges,
    expand_counts,
)
from reelrank.llm.corpus import filter_documents_by_id, select_texts
from reelrank.operators.joins import lookup_join
from reelrank.session import spooled

_SLICE_BYTES = 1 << 17
_WINDOW_BYTES = 16


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk sizes in bytes and fingerprint width in bits. These settings do not affect deduplication results."""

    smallest: int = 256
    typical: int = 2048
    largest: int = 16384
    fingerprint_bits: int = 64

    def __post_init__(self):
        if not _WINDOW_BYTES <= self.smallest <= self.typical <= self.largest:
            raise ValueError(
                f"Chunk sizes must rise from at least {_WINDOW_BYTES} bytes"
            )


def chunk_documents(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Split each normalized text into chunks, returning (doc_id, text_sha256, position, content, fingerprint).

    Positions are zero-based. Normalization collapses each run of ASCII whitespace into one space. An empty text
    produces one empty chunk.
    """
    schema = "doc_id bigint, text_sha256 binary, position bigint, content binary"
    df = select_texts(docs).mapInArrow(partial(_cut, chunking=chunking), schema)
    return df.withColumn(
        "fingerprint",
        shiftrightunsigned(xxhash64("content"), 64 - chunking.fingerprint_bits),
    )


def build_chunk_manifests(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return (doc_id, text_sha256, n_rows, recipe), where `recipe` is the document's chunk manifest.

    Two manifests are equal if and only if the normalized texts are. A chunk's id is its fingerprint plus, on a
    collision, its index among the colliding contents. `n_rows` counts the rows with the same id and text.
    """
    # Chunking twice is cheaper than materializing a second copy of the corpus.
    chunks = chunk_documents(docs, chunking)
    chunk_index = chunks.groupBy("fingerprint").agg(
        sort_array(collect_set("content")).alias("contents")
    )
    collisions = spooled(chunk_index.where("size(contents) > 1"))
    chunk_id_expr = "struct(position, fingerprint, nvl(array_position(contents, content), 0) AS variant)"
    return (
        lookup_join(chunks, collisions, "fingerprint", "left")
        .groupBy("doc_id", "text_sha256")
        .agg(
            expr("count_if(position = 0) AS n_rows"),
            expr(f"sort_array(collect_set({chunk_id_expr})) AS recipe"),
        )
    )


def find_exact_duplicates(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Group documents by whitespace-normalized text and mark the smallest id in each group as `kept`.

    Returns (doc_id, keep_id, group_size, kept, text_sha256). Null and empty texts are equal, but differ from
    whitespace-only text. Every copy of a duplicate row counts toward `group_size`, and at most one is `kept`.
    """
    manifests = spooled(
        build_chunk_manifests(docs, chunking).withColumn("route", xxhash64("recipe"))
    )
    groups = manifests.groupBy("route", col("recipe").alias("group_recipe")).agg(
        F.min("doc_id").alias("keep_id"), F.sum("n_rows").alias("group_size")
    )
    group_members = lookup_join(manifests, groups, "route").where(
        "recipe = group_recipe"
    )
    return _explode_row_indices(group_members).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id = keep_id AND copy = 0 AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group of duplicate texts, preserving all columns."""
    return filter_documents_by_id(
        docs, find_exact_duplicates(docs, chunking).where("kept")
    )


def _explode_row_indices(df: DataFrame, step: int = 1 << 16) -> DataFrame:
    """Explode each row into `n_rows` indexed copies, in two stages to avoid large arrays."""
    blocks = df.selectExpr("*", f"explode(sequence(0, n_rows - 1, {step})) AS run")
    return blocks.selectExpr(
        "*", f"explode(sequence(run, least(run + {step}, n_rows) - 1)) AS copy"
    )


def _cut(
    batches: Iterator[pa.RecordBatch], chunking: ChunkingConfig
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, _SLICE_BYTES):
        text = _normalize(as_byte_view(batch["text"]))
        digests = [
            hashlib.sha256(doc_bytes).digest()
            for doc_bytes in np.split(text.values, text.offsets[1:-1])
        ]
        row_indices, starts = _find_chunk_starts(text, chunking)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "text_sha256": pa.array(digests, pa.binary()).take(row_indices),
                "position": expand_counts(np.bincount(row_indices))[1],
                "content": Ragged(
                    text.values, np.append(starts, len(text.values))
                ).to_binary(),
            }
        )


def _normalize(raw: Ragged) -> Ragged:
    space = is_space(raw.values)
    after_space = np.concatenate([[False], space])
    after_space[raw.offsets] = False
    # All ASCII whitespace bytes are <= 0x20, so taking the maximum converts them to spaces.
    return Ragged(
        np.maximum(raw.values, space * np.uint8(ord(" "))), raw.offsets
    ).where(~(space & after_space[:-1]))


def _find_chunk_starts(
    text: Ragged, chunking: ChunkingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's row index and start offset. Boundaries depend only on earlier bytes of the same text."""
    candidates = [np.empty(0, np.int64)]
    for offset in range(0, len(text.values), _SLICE_BYTES):
        hashes = hash_ngrams(
            text.values[:-1][offset : offset + _SLICE_BYTES + _WINDOW_BYTES - 1],
            _WINDOW_BYTES,
        )
        candidates.append(
            offset
            + _WINDOW_BYTES
            + np.flatnonzero(hashes < np.uint64(2**64 // chunking.typical))
        )
    candidates = np.concatenate(candidates)
    previous = np.maximum(
        np.append(0, candidates)[:-1], text.offsets[text.row_at(candidates)]
    )
    cut_points = candidates[candidates - previous >= chunking.smallest]

    row_indices = np.sort(
        np.concatenate([np.arange(len(text.lengths)), text.row_at(cut_points)])
    )
    bounds = np.sort(np.concatenate([text.offsets, cut_points]))
    range_indices, starts, _ = split_ranges(
        bounds[:-1], np.maximum(bounds[1:], bounds[:-1] + 1), chunking.largest
    )
    return row_indices[range_indices], starts
