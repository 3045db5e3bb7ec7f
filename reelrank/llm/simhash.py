"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002; Manku, Jain and Das Sarma, 2007)."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.buffers import as_byte_view, rebatch, split_words, expand_counts
from reelrank.llm.corpus import filter_documents_by_id, select_texts
from reelrank.llm.hamming import BITS, find_spanning_edges
from reelrank.operators.connectivity import find_component_roots
from reelrank.operators.joins import shuffled_join
from reelrank.session import spooled

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_SLICE_BYTES = 1 << 18
_SHINGLES_PER_STEP = 1 << 16


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Compute each document's SimHash fingerprint and return (doc_id, bits).

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles. ASCII letters are
    lowercased, and every occurrence of a shingle counts. A text with too few words forms a single shingle, and one
    with no words has fingerprint 0.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, _SLICE_BYTES):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "bits": _compute_simhash(batch["text"], shingle_words),
                }
            )

    return select_texts(docs).mapInArrow(
        fingerprint_batches, "doc_id bigint, bits bigint"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near duplicates into connected components and return (doc_id, bits, component_id).

    Fingerprints are connected if their Hamming distance is at most `max_distance`, and no such pair is missed.
    `component_id` is the smallest `doc_id` in the component. Texts are read once and never shuffled. Fingerprints are
    deduplicated before the search, which collapses identical texts, duplicate rows and empty texts.
    """
    fingerprints = spooled(compute_fingerprints(docs, shingle_words))
    distinct = spooled(
        fingerprints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    )
    roots = find_component_roots(
        spooled(find_spanning_edges(distinct, max_distance))
    ).toDF("bits", "root")
    component_ids = (
        distinct.join(roots.hint("merge"), "bits")
        .groupBy("root")
        .agg(F.min("first_id").alias("linked_id"))
    )
    labeled = distinct.join(
        shuffled_join(roots, component_ids, "root").hint("merge"), "bits", "left"
    )
    components = labeled.selectExpr("bits", "nvl(linked_id, first_id) AS component_id")
    return shuffled_join(fingerprints, components, "bits").select(
        "doc_id", "bits", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns."""
    return filter_documents_by_id(
        docs,
        find_near_duplicates(docs, shingle_words, max_distance).where(
            "doc_id = component_id"
        ),
    )


def _compute_simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, offsets = split_words(pc.ascii_lower(texts))
    delimited = as_byte_view(
        pc.binary_join_element_wise(words.cast(pa.binary()), b"", b" ")
    )
    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    rows, positions = expand_counts(n_shingles)
    word_idx = offsets[rows] + positions
    starts = delimited.offsets[word_idx]
    stops = (
        delimited.offsets[np.minimum(word_idx + shingle_words, offsets[rows + 1])] - 1
    )

    data = delimited.values.tobytes()
    bit_counts = np.zeros((len(texts), BITS), np.int64)
    for batch_start in range(0, len(rows), _SHINGLES_PER_STEP):
        batch = slice(batch_start, batch_start + _SHINGLES_PER_STEP)
        shingles = [
            data[start:stop]
            for start, stop in zip(starts[batch].tolist(), stops[batch].tolist())
        ]
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
            "<u8",
            len(shingles),
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
        row_starts = np.flatnonzero(np.diff(rows[batch], prepend=-1))
        bit_counts[rows[batch][row_starts]] += [
            part.sum(axis=0, dtype=np.int32) for part in np.split(bits, row_starts[1:])
        ]
    return (
        np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )
