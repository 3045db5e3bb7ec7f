"""Tests for exact deduplication with content-defined chunking."""

import random

import pytest

from reelrank.llm.exact_dedup import (
    ChunkingConfig,
    chunk_documents,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm import plain
from tests.llm.corpora import corpus_to_df, generate_prose
from tests.support import rows


def test_chunks_reconstruct_normalized_text_and_are_stable_after_insertion(spark):
    text = generate_prose(random.Random(0), 40_000) + "z" * 5000
    chunks = rows(
        chunk_documents(
            corpus_to_df(spark, {1: text, 2: f"A new\t start. {text}"}),
            ChunkingConfig(32, 256, 1024),
        )
    )
    original, edited = (
        [bytes(row[3]) for row in chunks if row[0] == doc_id] for doc_id in (1, 2)
    )
    assert (
        b"".join(original).decode() == " ".join(text.split())
        and max(map(len, original)) == 1024
    )
    assert len(original) > 500 and len(set(edited) - set(original)) <= 2


def test_fingerprint_collisions_and_reordered_chunks_are_not_duplicates(spark):
    a, b = "a" * 16, "b" * 16
    corpus = dict(
        enumerate(
            [a + b, b + a, a + b, a + a, a, *(f"{n % 40:016d}" for n in range(60))]
        )
    )
    result = find_exact_duplicates(
        corpus_to_df(spark, corpus), ChunkingConfig(16, 16, 16, fingerprint_bits=1)
    )
    assert rows(result.drop("text_sha256")) == sorted(
        row[:4] for row in plain.exact_groups(corpus)
    )


def test_keeps_one_row_per_duplicate_group(spark):
    docs = corpus_to_df(
        spark, [(1, "a b"), (1, "a b"), (2, "a\nb"), (3, None), (4, ""), (5, " ")]
    )
    assert rows(find_exact_duplicates(docs).drop("text_sha256")) == [
        *[(1, 1, 3, False), (1, 1, 3, True), (2, 1, 3, False)],
        *[(3, 3, 2, True), (4, 3, 2, False), (5, 5, 1, True)],
    ]
    assert rows(drop_exact_duplicates(docs)) == [(1, "a b"), (3, None), (5, " ")]


def test_rejects_invalid_chunk_sizes():
    with pytest.raises(ValueError, match="rise"):
        ChunkingConfig(smallest=4096, typical=64)
