"""Character models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1999), stored as sorted hash arrays."""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from reelrank.llm.buffers import (
    Ragged,
    extend_hash,
    hash_ngrams,
    lengths_to_offsets,
    ranges_to_mask,
    rebatch,
    row_sums,
    mask_to_ranges,
)

SLICE_BYTES = 1 << 20

_OTHER, _MARK, _LETTER = range(3)


class CharNgrams(NamedTuple):
    """Dictionary-encoded character n-grams for a batch of texts.

    Attributes:
        windows: The code points of each distinct n-gram.
        numbers: For each text, the index into `windows` of the n-gram ending at each symbol.
    """

    windows: np.ndarray
    numbers: Ragged
    has_letter: np.ndarray


class SortedHashLookup(NamedTuple):
    """A lookup table keyed by 64-bit hashes in ascending order."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        """Look up `keys` by binary search, returning `default` for missing keys."""
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities (`shares`) and context backoff `weights`, for each n-gram length from 1."""

    shares: list[SortedHashLookup]
    weights: list[SortedHashLookup]
    alphabet_size: int

    def probabilities(self, keys: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Return the probability of each window's last symbol, given the keys from `hash_windows`."""
        probs = 1 / self.alphabet_size
        for (contexts, grams), discounted_probs, backoff_weights in zip(
            keys, self.shares, self.weights
        ):
            probs = (
                discounted_probs.get(grams, 0.0)
                + backoff_weights.get(contexts, 1.0) * probs
            )
        return probs


def extract_ngrams(texts: pa.Array, order: int) -> CharNgrams:
    """Extract character n-grams over each text's lowercased letters and marks, with one space after each run."""
    padding = " " * (order - 1)
    lowercased = [
        f"{padding}{raw.decode(errors='replace').lower()} "
        for raw in texts.cast(pa.binary()).to_pylist()
    ]
    offsets = lengths_to_offsets(np.fromiter(map(len, lowercased), np.int64))
    code_points = np.frombuffer("".join(lowercased).encode("utf-32-le"), "<u4")
    char_classes = np.zeros(code_points.max() + 1, np.uint8)
    for code_point in pc.unique(code_points).to_pylist():
        char_classes[code_point] = {"L": _LETTER, "M": _MARK}.get(
            unicodedata.category(chr(code_point))[0], _OTHER
        )
    char_classes = char_classes.take(code_points)

    in_word = (char_classes != _OTHER) & ~_identifier_mask(code_points)
    is_target = in_word | np.roll(in_word, 1)
    keep_mask = is_target.copy()
    keep_mask[offsets[:-1, None] + np.arange(order - 1)] = True
    symbols = np.maximum(code_points * in_word, ord(" "))[keep_mask]
    starts = np.flatnonzero(is_target[keep_mask]) - (order - 1)
    encoded = pa.array(hash_ngrams(symbols, order)[starts]).dictionary_encode()
    window_ids = encoded.indices.to_numpy()
    window_starts = np.zeros(len(encoded.dictionary), np.int64)
    window_starts[window_ids] = starts
    return CharNgrams(
        symbols[window_starts[:, None] + np.arange(order)],
        Ragged(window_ids, lengths_to_offsets(row_sums(is_target, offsets))),
        np.maximum.reduceat(char_classes, offsets[:-1]) == _LETTER,
    )


def hash_windows(windows: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the (context, n-gram) hashes of each window's suffix, for each suffix length from 1."""
    keys = []
    for length in range(1, windows.shape[1] + 1):
        context = reduce(
            extend_hash, windows.T[-length:-1], np.zeros(len(windows), np.uint64)
        )
        keys.append(
            (
                context.view(np.int64),
                extend_hash(context, windows[:, -1]).view(np.int64),
            )
        )
    return keys


def fit_models(sample_df: DataFrame, order: int) -> dict[str, CharacterModel]:
    """Fit one model per `lang` in a bounded sample, skipping languages whose texts contain no letters.

    The highest order uses raw counts. Lower orders use continuation counts: the number of distinct preceding symbols.
    """
    schema = (
        "lang string, length int, context bigint, gram bigint, longer bigint, n bigint"
    )
    partial_counts_df = sample_df.select("lang", "text").mapInArrow(
        partial(_count_ngrams, order=order), schema
    )
    group_cols = ["lang", "length", "context", "gram"]
    extensions_df = partial_counts_df.groupBy(*group_cols, "longer").agg(
        F.sum("n").alias("n")
    )
    counts = (
        extensions_df.groupBy(group_cols)
        .agg(expr(f"sum(if(length = {order:d}, n, 1)) AS n"))
        .toArrow()
    )
    # All languages share one alphabet, plus an entry for unseen symbols, so that their entropies are comparable.
    alphabet_size = len(counts.filter(pc.field("length") == 1)["gram"].unique()) + 1
    models = {}
    for lang in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.field("lang") == lang).sort_by("gram")
        levels = [
            _apply_discount(lang_counts.filter(pc.equal(lang_counts["length"], length)))
            for length in range(1, order + 1)
        ]
        models[lang] = CharacterModel(*map(list, zip(*levels)), alphabet_size)
    return models


def _identifier_mask(code_points: np.ndarray) -> np.ndarray:
    """Flag ASCII letter runs adjacent to a digit. These come from IDs and addresses and carry no language signal."""
    is_digit = code_points - ord("0") < 10
    starts, stops = mask_to_ranges(code_points - ord("a") < 26)
    has_adjacent_digit = is_digit[starts - 1] | is_digit[stops]
    return ranges_to_mask(
        starts[has_adjacent_digit], stops[has_adjacent_digit], len(code_points)
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, SLICE_BYTES):
        for lang in batch["lang"].unique():
            grams = extract_ngrams(
                batch["text"].filter(pc.equal(batch["lang"], lang)), order
            )
            counts = np.bincount(grams.numbers.values)
            keys = hash_windows(grams.windows)
            for length, (context, gram) in enumerate(keys, 1):
                labels = {
                    "lang": pa.repeat(lang, len(gram)),
                    "length": np.full(len(gram), length, np.int32),
                }
                _, extended_gram = keys[min(length, order - 1)]
                yield pa.record_batch(
                    labels
                    | {
                        "context": context,
                        "gram": gram,
                        "longer": extended_gram,
                        "n": counts,
                    }
                )


def _apply_discount(level: pa.Table) -> tuple[SortedHashLookup, SortedHashLookup]:
    counts = level["n"].to_numpy()
    n_singletons = np.count_nonzero(counts == 1)
    n_doubletons = np.count_nonzero(counts == 2)
    discount = (n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)
    contexts, context_idx, n_successors = np.unique(
        level["context"].to_numpy(), return_inverse=True, return_counts=True
    )
    context_totals = np.bincount(context_idx, counts)
    discounted_probs = SortedHashLookup(
        level["gram"].to_numpy(), (counts - discount) / context_totals[context_idx]
    )
    return discounted_probs, SortedHashLookup(
        contexts, discount * n_successors / context_totals
    )
