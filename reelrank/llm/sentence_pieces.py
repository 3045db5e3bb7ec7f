"""Sampled SentencePiece segmentations for subword regularization (Kudo, 2018), and lossless decoding.

All segmentations of a text under the vocabulary form a lattice. Forward filtering sums the weights of the paths
into each node, and backward sampling walks from the end, sampling each piece in proportion to the weight of the
paths through it. Neither encoding nor decoding requires a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, make_valid_utf8, xxhash64
from sentencepiece import SentencePieceProcessor

from reelrank.llm.buffers import (
    Ragged,
    as_byte_view,
    extend_hash,
    lengths_to_offsets,
    rebatch,
    expand_counts,
)
from reelrank.llm.corpus import select_texts

_SLICE_BYTES = 1 << 21
_ROWS_PER_DECODING = 256
_SPACE_MARK = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """A model's pieces, indexed by id, and a trie over their bytes.

    Attributes:
        surfaces: The bytes that each id decodes to.
        byte_ids: The byte-fallback id of each byte, used for characters without a piece.
        transitions: The sorted trie transitions, encoded as 256 * node + byte. The root is node 0.
        targets: The target node of each transition.
        piece_at: The id of the piece that ends at each node, or -1.
    """

    surfaces: pa.Array
    log_probabilities: np.ndarray
    is_character: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int
    transitions: np.ndarray
    targets: np.ndarray
    piece_at: np.ndarray


def load_vocabulary(model_path: str) -> Vocabulary:
    """Load the vocabulary of a model with byte fallback. Only the driver needs access to the file.

    A unigram model's scores are log probabilities. A BPE model has only merge ranks, which are converted to
    probabilities using Zipf's law.
    """
    model = SentencePieceProcessor(model_file=model_path)
    ids = range(model.get_piece_size())
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError("Lossless encoding needs a model with byte fallback")
    scores = np.array([model.get_score(piece) for piece in ids])
    if (scores == np.round(scores)).all():
        zipf_weights = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(zipf_weights / zipf_weights.sum())
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    normal_ids = [
        piece for piece in ids if not any(check(piece) for check in special_checks)
    ]
    piece_texts = {
        piece: model.id_to_piece(piece).replace(_SPACE_MARK, " ")
        for piece in normal_ids
    }
    children, piece_by_node = {}, {}
    for piece, text in piece_texts.items():
        node = 0
        for byte in text.encode():
            node = children.setdefault(256 * node + byte, len(children) + 1)
        piece_by_node[node] = piece
    surfaces = {
        piece: text.encode()
        for piece, text in (piece_texts | {model.unk_id(): "�"}).items()
    }
    surfaces |= {piece: bytes([byte]) for byte, piece in enumerate(byte_ids)}
    transitions, targets = np.array(sorted(children.items())).T.copy()
    return Vocabulary(
        surfaces=pa.array([surfaces.get(piece, b"") for piece in ids], pa.binary()),
        log_probabilities=scores,
        is_character=np.array([len(piece_texts.get(piece, "")) == 1 for piece in ids]),
        byte_ids=np.array(byte_ids, np.int32),
        unknown_id=model.unk_id(),
        transitions=transitions,
        targets=targets,
        piece_at=np.array(
            [piece_by_node.get(node, -1) for node in range(len(children) + 1)], np.int32
        ),
    )


def encode(
    docs: DataFrame, model_path: str, alpha: float = 0.5, seed: int = 42
) -> DataFrame:
    """Sample one segmentation per text and return (doc_id, ids, lossless), where `lossless` means it round-trips.

    A segmentation is sampled in proportion to its probability to the power `alpha`: 0 samples uniformly, and a large
    value gives the most likely one. The sample depends only on `seed`, `doc_id` and the text, so task retries,
    repartitioning and duplicate rows all give the same ids. Use a new seed for each epoch.

    The usual leading space is added, with no other normalization. Empty or null text yields no ids.
    """
    vocabulary = load_vocabulary(model_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, _SLICE_BYTES):
            prefixed = _add_leading_space(as_byte_view(batch["text"]))
            ids = _sample_segmentation(
                prefixed, batch["seed"].to_numpy().view(np.uint64), vocabulary, alpha
            )
            lossless = pc.equal(
                _decode_ids(ids, vocabulary), batch["text"].cast(pa.binary())
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids.to_lists(), "lossless": lossless}
            )

    seeded = select_texts(docs).withColumn("seed", xxhash64("doc_id", lit(seed)))
    return seeded.mapInArrow(
        encode_batches, "doc_id bigint, ids array<int>, lossless boolean"
    )


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode (doc_id, ids) rows into (doc_id, text).

    Control ids and null lists decode to empty text. Null or unknown ids and invalid UTF-8 decode to U+FFFD.
    """
    vocabulary = load_vocabulary(model_path)

    @arrow_udf("binary")
    def decode_to_bytes(id_lists: pa.Array) -> pa.Array:
        parts = []
        for start in range(0, len(id_lists), _ROWS_PER_DECODING):
            batch = id_lists.slice(start, _ROWS_PER_DECODING)
            ids = batch.flatten().fill_null(-1).to_numpy()
            ids = np.where(
                (ids >= 0) & (ids < len(vocabulary.surfaces)),
                ids,
                vocabulary.unknown_id,
            )
            parts.append(
                _decode_ids(
                    Ragged(
                        ids,
                        lengths_to_offsets(
                            batch.value_lengths().fill_null(0).to_numpy()
                        ),
                    ),
                    vocabulary,
                )
            )
        return pa.concat_arrays(parts)

    return encoded.select(
        "doc_id", make_valid_utf8(decode_to_bytes("ids").cast("string")).alias("text")
    )


def _add_leading_space(text: Ragged) -> Ragged:
    non_empty = text.lengths > 0
    return Ragged(
        np.insert(text.values, text.offsets[:-1][non_empty], ord(" ")),
        lengths_to_offsets(text.lengths + non_empty),
    )


def _decode_ids(ids: Ragged, vocabulary: Vocabulary) -> pa.Array:
    pieces = as_byte_view(vocabulary.surfaces.take(ids.values))
    decoded = Ragged(pieces.values, pieces.offsets[ids.offsets]).to_binary()
    return pc.if_else(
        pc.starts_with(decoded, " "),
        pc.binary_replace_slice(decoded, 0, 1, b""),
        decoded,
    )


def _sample_segmentation(
    text: Ragged, seeds: np.ndarray, vocabulary: Vocabulary, alpha: float
) -> Ragged:
    """Sample piece ids for each text by forward filtering and backward sampling.

    Every segmentation splits between two bytes that are not adjacent in any piece, so the units between such
    boundaries are independent. Forward filtering runs once per distinct unit, and backward sampling once per occurrence.
    """
    sampled_ids = np.full(len(text.values), -1, np.int32)
    if not len(sampled_ids):
        return Ragged(sampled_ids, text.offsets)
    boundaries = _find_unit_boundaries(text, vocabulary)
    encoded_units = Ragged(text.values, boundaries).to_binary().dictionary_encode()
    units = as_byte_view(encoded_units.dictionary)
    first_edge, piece, length, edge_prob = _filter_forward(units, vocabulary, alpha)

    pos = boundaries[1:] - 1
    remaining = np.diff(boundaries)
    node = units.offsets[1:][encoded_units.indices.to_numpy()] - 1
    row = text.row_at(pos)
    while len(pos):
        random_bits = extend_hash(seeds[row], (pos - text.offsets[row]).view(np.uint64))
        residual = (random_bits >> np.uint64(11)) * 2.0**-53
        edge = first_edge[node]
        pending = np.flatnonzero(residual >= edge_prob[edge])
        while len(pending):
            residual[pending] -= edge_prob[edge[pending]]
            edge[pending] += 1
            pending = pending[residual[pending] >= edge_prob[edge[pending]]]
        sampled_ids[pos], step = piece[edge], length[edge]
        active = np.flatnonzero(remaining > step)
        step = step[active]
        pos = pos[active] - step
        node = node[active] - step
        remaining = remaining[active] - step
        row = row[active]
    return Ragged(sampled_ids, text.offsets).where(sampled_ids >= 0)


def _find_unit_boundaries(text: Ragged, vocabulary: Vocabulary) -> np.ndarray:
    parent, byte = np.divmod(vocabulary.transitions, 256)
    incoming_byte = np.zeros(len(vocabulary.piece_at), np.int64)
    incoming_byte[vocabulary.targets] = byte
    is_boundary_pair = np.ones(1 << 16, bool)
    is_boundary_pair[(256 * incoming_byte[parent] + byte)[parent > 0]] = False
    is_boundary = np.ones(len(text.values) + 1, bool)
    is_boundary[1:-1] = is_boundary_pair.take(
        text.values[:-1].astype(np.uint16) << 8 | text.values[1:]
    )
    is_boundary[text.offsets] = True
    return np.flatnonzero(is_boundary)


def _build_lattice_edges(
    units: Ragged, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Traverse the trie from every byte and return the last byte position, length and id of each matching piece."""
    data = units.values
    unit_end = np.repeat(units.offsets[1:], units.lengths)
    has_char_piece = np.zeros(len(data), bool)
    edges = []
    pos = np.arange(len(data))
    node = np.zeros(len(data), np.int64)
    length = 1
    while len(pos):
        transition = (
            pc.index_in(256 * node + data[pos], pa.array(vocabulary.transitions))
            .fill_null(-1)
            .to_numpy()
        )
        pos = pos[transition >= 0]
        node = vocabulary.targets[transition[transition >= 0]]
        piece = vocabulary.piece_at[node]
        last_pos = pos[piece >= 0]
        piece = piece[piece >= 0]
        edges.append((last_pos, np.full(len(last_pos), length), piece))
        has_char_piece[
            last_pos[vocabulary.is_character[piece], None] - np.arange(length)
        ] = True
        has_next = pos + 1 < unit_end[pos]
        pos = pos[has_next] + 1
        node = node[has_next]
        length = length + 1
    fallback_pos = np.flatnonzero(~has_char_piece)
    edges.append(
        (
            fallback_pos,
            np.ones(len(fallback_pos), np.int64),
            vocabulary.byte_ids[data[fallback_pos]],
        )
    )
    return tuple(map(np.concatenate, zip(*edges)))


def _filter_forward(
    units: Ragged, vocabulary: Vocabulary, alpha: float
) -> tuple[np.ndarray, ...]:
    """Run the forward pass over the lattice.

    Returns:
        The index of the first edge ending at each byte, and each edge's piece id, length and probability among
        the edges ending at the same byte.
    """
    n_bytes = len(units.values)
    last_pos, length, piece = _build_lattice_edges(units, vocabulary)
    depth = expand_counts(units.lengths)[1][last_pos]
    order = np.argsort((depth * n_bytes + last_pos) * (length.max() + 1) - length)
    last_pos = last_pos[order]
    length = length[order]
    piece = piece[order]
    depth = depth[order]

    # The extra last element of `forward` represents the empty path at the start of a unit.
    forward = np.zeros(n_bytes + 1)
    prev_node = np.where(length > depth, n_bytes, last_pos - length)
    log_weight = alpha * vocabulary.log_probabilities[piece]
    edge_offsets = np.flatnonzero(np.diff(last_pos, prepend=-1, append=-1))
    level_offsets = np.flatnonzero(
        np.diff(depth[edge_offsets[:-1]], prepend=-1, append=-1)
    )
    for low, high in pairwise(level_offsets):
        level = slice(edge_offsets[low], edge_offsets[high])
        log_weight[level] += forward[prev_node[level]]
        forward[last_pos[edge_offsets[low:high]]] = np.logaddexp.reduceat(
            log_weight[level], edge_offsets[low:high] - level.start
        )
    edge_prob = np.exp(log_weight - forward[last_pos])
    # Each node's last edge absorbs any rounding error.
    edge_prob[edge_offsets[1:] - 1] = np.inf
    first_edge = np.zeros(n_bytes, np.int64)
    first_edge[last_pos[edge_offsets[:-1]]] = edge_offsets[:-1]
    return first_edge, piece, length, edge_prob
