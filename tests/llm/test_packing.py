"""Tests for token encoding, partitioning by differencing, and packing documents into context windows."""

import struct
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelrank.llm.buffers import lengths_to_offsets
from reelrank.llm.corpus import get_tokenizer_path
from reelrank.llm.packing import (
    PackingConfig,
    assemble_sequences,
    partition_by_differencing,
    pack_documents,
    assign_windows,
)
from reelrank.llm.queries import BYTE_TOKENIZER, packed_pieces
from reelrank.llm.token_ids import WordEncoder, read_tokenizer
from tests.llm.corpora import (
    corpus_to_df,
    build_edge_case_corpus,
    read_corpus,
    write_documents,
)
from tests.support import rows

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "　",
    "a",
    "é",
    "'s",
    "'",
    "7",
    ".",
    "—",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def encoder() -> WordEncoder:
    return WordEncoder(read_tokenizer(get_tokenizer_path(BYTE_TOKENIZER)))


def check_packing_and_get_padding(
    pieces: list, corpus: dict, tokenizer: Tokenizer
) -> float:
    """Assert that pieces cover their documents and sequences without gaps or overlaps, and return the padding ratio."""
    token_ids = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in corpus.items()
    }
    doc_offsets = defaultdict(int)
    sequence_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        piece_token_ids = token_ids[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids[piece.doc_id]),
        ) and piece.length > 0
        assert piece.ids_crc32 == zlib.crc32(
            struct.pack(f"<{piece.length}I", *piece_token_ids)
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_offsets[piece.sequence_id]
        sequence_offsets[piece.sequence_id] += piece.length
    assert (
        doc_offsets == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
        and max(sequence_offsets.values()) <= 2048
    )
    return 1 - sum(sequence_offsets.values()) / (2048 * len(sequence_offsets))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"])).map("".join)
        | st.text(),
        min_size=1,
    )
)
def test_word_encoder_matches_tokenizer_ids(tokenizer, encoder, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)).to_lists().to_pylist() == expected


def test_rejects_tokenizer_that_normalizes_input():
    with pytest.raises(ValueError, match="plain byte-level"):
        read_tokenizer(get_tokenizer_path("word_bpe_49k.json"))


@pytest.mark.parametrize(
    ("n_windows", "loads"), [(2, [14, 16]), (3, [8, 11, 11]), (5, [4, 5, 6, 7, 8])]
)
def test_differencing_matches_textbook_example(n_windows, loads):
    lengths = np.array([8, 7, 6, 5, 4])
    assert (
        sorted(np.bincount(partition_by_differencing(lengths, n_windows), lengths))
        == loads
    )


def test_adds_windows_before_splitting_pieces():
    lengths = np.full(6, 4)
    starts, window_ids = assign_windows(
        lengths_to_offsets(lengths)[:-1],
        lengths,
        PackingConfig(capacity=11, max_padding=0.5),
    )
    assert len(starts) == 6 and np.bincount(window_ids).tolist() == [2, 2, 2]
    lengths = np.full(8, 4)
    starts, window_ids = assign_windows(
        lengths_to_offsets(lengths)[:-1],
        lengths,
        PackingConfig(capacity=11, max_padding=0.5),
    )
    assert len(starts) == 8 and np.bincount(window_ids).tolist() == [2, 2, 2, 2]


@pytest.mark.parametrize("length", [1, 700, 1025, 2047])
def test_splits_equal_length_pieces_to_meet_padding_limit(length):
    starts, window_ids = assign_windows(
        np.arange(200) * length, np.full(200, length), PackingConfig()
    )
    order = np.argsort(starts)
    loads = np.bincount(window_ids[order], np.diff(starts[order], append=200 * length))
    assert loads.max() <= 2048 and len(loads) <= np.ceil(200 * length / 2048 / 0.98)


def test_packs_shared_corpus_with_low_padding(spark, tables, tokenizer):
    assert (
        check_packing_and_get_padding(
            packed_pieces(spark, tables).collect(), read_corpus(tables), tokenizer
        )
        < 0.02
    )


def test_packs_edge_case_texts_without_losing_tokens(spark, tmp_path, tokenizer):
    corpus = build_edge_case_corpus()
    pieces = packed_pieces(
        spark, write_documents(tmp_path, list(corpus.items()))
    ).collect()
    assert check_packing_and_get_padding(pieces, corpus, tokenizer) < 0.03


def test_assembled_sequences_preserve_duplicate_rows(spark, tokenizer):
    config, [token_id] = PackingConfig(capacity=6, end_id=9), tokenizer.encode("a").ids
    pieces = pack_documents(
        corpus_to_df(spark, [(1, "a"), (1, "a"), (2, None)]).coalesce(1),
        get_tokenizer_path(BYTE_TOKENIZER),
        config,
    )
    assert rows(assemble_sequences(pieces, config, pad_id=-1)) == [
        (0, [token_id, 9, token_id, 9, 9, -1], [2, 2, 1])
    ]


def test_sequence_ids_are_unique_when_one_task_packs_multiple_partitions(spark):
    docs = spark.range(4, numPartitions=4).selectExpr("id AS doc_id", "'a' AS text")
    assert (
        len(
            {
                row.sequence_id
                for row in pack_documents(docs, get_tokenizer_path(BYTE_TOKENIZER))
                .coalesce(1)
                .collect()
            }
        )
        == 4
    )


def test_packing_is_independent_of_row_order(spark):
    input_rows = list(build_edge_case_corpus().items())
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    assert rows(
        pack_documents(corpus_to_df(spark, input_rows).coalesce(1), tokenizer_path)
    ) == rows(
        pack_documents(
            corpus_to_df(spark, input_rows[::-1]).coalesce(1), tokenizer_path
        )
    )
