"""Score texts with a word-level probabilistic suffix tree trained on the whole corpus.

The tree grows with the corpus, so it is kept as a distributed table. A text's log probability is a sum of weights, one
per occurrence of an n-gram in the tree. Weights of the most common n-grams are serialized with the tasks; the rest
are joined to the texts on the n-gram hash.

One row per n-gram would be many times the size of the corpus, so each block of text packs its n-grams into one row
per hash bucket (`parcels`). N-gram lengths are processed in separate passes to limit the shuffle files on disk.

Texts are split on ASCII whitespace, with A to Z lowercased and an end token appended. Words and n-grams are
identified by 64-bit hashes.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice
from math import log, log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, lit, monotonically_increasing_id

from reelrank.llm.buffers import (
    Ragged,
    as_byte_view,
    extend_hash,
    rebatch_array,
    lengths_to_offsets,
    rebatch,
    row_sums,
    mix64,
    split_words,
)
from reelrank.llm.corpus import select_texts
from reelrank.llm.suffix_tree import grow_level, compute_log_factors, prune_level
from reelrank.session import configured, new_temp_path, spooled
from reelrank.sources.folders import Folder

_BLOCK_BYTES = 1 << 24
_SLICE_BYTES = 1 << 20
_HASHES_PER_STEP = 1 << 14
_TOKENS_PER_BUCKET = 1 << 21
_MOST_SIEVE_SLOTS = 1 << 20
# Maximum number of n-grams of each length serialized with the tasks. Does not affect the scores.
_MOST_SHIPPED = 200_000
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Serves as both the start token and the end token of a text.
_BOUNDARY_TOKEN = np.uint64(1)
_SUMS_SCHEMA = "n_known bigint, base double, weight double"
_SUM_TYPES = {"n_known": np.int64, "base": np.float64, "weight": np.float64}


@dataclass(frozen=True)
class SuffixTreeConfig:
    """Settings that control which contexts the suffix tree includes.

    Attributes:
        max_depth: Maximum context length, in words.
        min_count: Minimum number of occurrences for an n-gram to be frequent, regardless of corpus size.
        gain_factor: Minimum divergence for a context, as a multiple of the Bayesian information criterion.
    """

    max_depth: int = 4
    min_count: int = 3
    gain_factor: float = 1.0


@dataclass(frozen=True)
class LanguageModel:
    """A suffix tree whose root assigns each word the smoothed unigram probability (count + 0.5) / `mass`.

    Attributes:
        weights: (length, gram, n, weight, is_node, base). Every token starts with the log10 probability of an unseen
            word. A known word adds `base` at the root, and an n-gram adds `weight` below it. An n-gram has one row
            per role: as a word or a context's listed successor, and as a node.
    """

    weights: DataFrame
    max_depth: int
    n_tokens: int
    mass: float


class _Corpus(NamedTuple):
    """(reader, doc_id, tokens), materialized so that `reader`, the row ID linking n-grams to their text, is stable."""

    rows: DataFrame
    n_buckets: int

    @classmethod
    def of(
        cls, docs_df: DataFrame, materialize: Callable[[DataFrame], DataFrame]
    ) -> "_Corpus":
        encoded_df = select_texts(docs_df).mapInArrow(
            _encode, "doc_id bigint, tokens binary"
        )
        observation = Observation()
        indexed_df = encoded_df.withColumn("reader", monotonically_increasing_id())
        corpus_df = materialize(
            indexed_df.observe(observation, F.sum(F.length("tokens")).alias("bytes"))
        )
        min_buckets = (observation.get.get("bytes") or 0) // 8 // _TOKENS_PER_BUCKET + 1
        return cls(
            corpus_df,
            max(
                min_buckets,
                int(docs_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            ),
        )

    def per_block(
        self, kernel: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
    ) -> DataFrame:
        block_bytes = _BLOCK_BYTES
        return self.rows.mapInArrow(
            lambda batches: map(kernel, rebatch(batches, block_bytes, "tokens")), schema
        )


class _Sieve(NamedTuple):
    """A bounded-size Bloom filter. It has no false negatives, so it reduces shuffle volume without changing results."""

    slots: np.ndarray

    @classmethod
    def of(cls, grams: DataFrame, n_tokens: int) -> "_Sieve":
        slots = np.zeros(
            min(1 << (n_tokens // 32).bit_length(), _MOST_SIEVE_SLOTS), np.int64
        )
        bits_expr = "shiftleft(1L, int(shiftright(gram, 32) & 63)) | shiftleft(1L, int(shiftright(gram, 38) & 63))"
        slot_bits_df = grams.selectExpr(
            f"gram & {len(slots) - 1} AS slot", f"{bits_expr} AS bits"
        )
        slot_masks = (
            slot_bits_df.groupBy("slot").agg(bit_or("bits").alias("bits")).toArrow()
        )
        slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
        return cls(slots)

    def passes(self, grams: np.ndarray) -> np.ndarray:
        def might_contain(hashes: np.ndarray) -> np.ndarray:
            slot = self.slots[hashes & (len(self.slots) - 1)]
            return (slot >> (hashes >> 32 & 63)) & (slot >> (hashes >> 38 & 63)) & 1

        return _apply_in_chunks(might_contain, bool, grams)


class _Ngrams(NamedTuple):
    """The n-grams of one length at each position in a block. `whole` flags those that do not span two texts."""

    hashes: np.ndarray
    contexts: np.ndarray
    shorter: np.ndarray
    whole: np.ndarray


class _Weights(NamedTuple):
    """Distinct n-grams with their weights summed across roles."""

    grams: np.ndarray
    base: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_Weights":
        grams = table["gram"].to_numpy()
        order, offsets = _group_indices(grams)
        sums = (
            row_sums(table[name].to_numpy()[order], offsets)
            for name in ("base", "weight")
        )
        return cls(grams[order[offsets[:-1]]], *sums)

    def sums(self, indices: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the `_SUMS_SCHEMA` columns for each row of indices into `grams`."""
        terms = {
            "n_known": (self.base > 0)[indices],
            "base": self.base[indices],
            "weight": self.weight[indices],
        }
        return {name: row_sums(values, offsets) for name, values in terms.items()}


def fit(
    docs_df: DataFrame, config: SuffixTreeConfig = SuffixTreeConfig()
) -> LanguageModel:
    """Train on every token in `docs_df`, without deduplicating rows. All counts are exact.

    Every n-gram with at least `min_count` occurrences is tested for divergence. An n-gram can be frequent only if
    its prefix and suffix both are, so the candidates of each length are pruned using the previous length.
    """
    with configured(docs_df.sparkSession, _SHUFFLE_CLEANUP_CONF), _temp_tables(
        docs_df.sparkSession
    ) as materialize:
        return _fit(_Corpus.of(docs_df, materialize), config)


def score(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each text's log10 probabilities as (doc_id, n_tokens, n_known, base_score, score).

    `score` predicts each token from the longest context in the tree, and `base_score` from the root alone.
    `n_known` counts the tokens seen in training. An empty or null text consists of just the end token.
    """
    with configured(docs_df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return _score(_Corpus.of(docs_df, spooled), model)


def fit_and_score(
    docs_df: DataFrame,
    is_training: Column,
    config: SuffixTreeConfig = SuffixTreeConfig(),
) -> tuple[LanguageModel, DataFrame]:
    """`fit` on the rows matching a predicate on `doc_id`, then `score` all rows. Texts are tokenized only once."""
    with configured(docs_df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        corpus = _Corpus.of(docs_df, spooled)
        model = _fit(corpus._replace(rows=corpus.rows.where(is_training)), config)
        return model, _score(corpus, model)


def _fit(corpus: _Corpus, config: SuffixTreeConfig) -> LanguageModel:
    with _temp_tables(corpus.rows.sparkSession) as materialize:
        unigrams_df = materialize(
            _count_ngrams(corpus, length=1, least=1).select("gram", "context", "n")
        )
        n_tokens, vocab_size = unigrams_df.selectExpr(
            "nvl(sum(n), 0)", "count(*)"
        ).first()
        mass = n_tokens + (vocab_size + 1) / 2
        min_gain = config.gain_factor * log(n_tokens + 1) / 2

        levels = [
            unigrams_df.where(col("n") >= config.min_count).withColumn(
                "chance", (col("n") + 0.5) / mass
            )
        ]
        for length in range(2, config.max_depth + 2):
            frequent_df = materialize(
                _count_ngrams(
                    corpus, length, config.min_count, _Sieve.of(levels[-1], n_tokens)
                )
            )
            levels.append(materialize(grow_level(levels[-1], frequent_df, min_gain)))

        root_exprs = (
            "1 AS length",
            "gram",
            "n",
            "0D AS weight",
            "false AS is_node",
            "log10(2 * n + 1) AS base",
        )
        weights_df, pruned_df = unigrams_df.selectExpr(*root_exprs), None
        for depth in range(config.max_depth, 0, -1):
            pruned_df = materialize(
                prune_level(levels[depth], pruned_df).drop("chance")
            )
            weights_df = weights_df.union(
                compute_log_factors(pruned_df, depth).withColumn("base", lit(0.0))
            )
        return LanguageModel(spooled(weights_df), config.max_depth, n_tokens, mass)


def _score(corpus: _Corpus, model: LanguageModel) -> DataFrame:
    is_common = col("n") >= model.n_tokens / _MOST_SHIPPED
    lengths = range(1, model.max_depth + 2)
    common_weights = model.weights.where(is_common).toArrow()
    heads = [
        _Weights.of(common_weights.filter(pc.field("length") == length))
        for length in lengths
    ]
    partial_scores = [
        corpus.per_block(
            partial(_score_common_ngrams, heads=heads),
            f"reader bigint, doc_id bigint, n_tokens bigint, {_SUMS_SCHEMA}",
        )
    ]
    # Unigrams and bigrams get their own passes: each occurs more often than all longer n-grams in the tree combined.
    for pass_lengths in filter(None, (lengths[:1], lengths[1:2], lengths[2:])):
        tail_df = model.weights.where(
            ~is_common & col("length").between(pass_lengths[0], pass_lengths[-1])
        )
        if (bloom_filter := _Sieve.of(tail_df, model.n_tokens)).slots.any():
            partial_scores.append(
                spooled(
                    _look_up(
                        corpus,
                        tail_df,
                        bloom_filter,
                        {length: heads[length - 1].grams for length in pass_lengths},
                    )
                )
            )
    grouped_scores = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), partial_scores
    ).groupBy("reader")
    sum_cols = (F.sum(name).alias(name) for name in _SUM_TYPES)
    totals_df = grouped_scores.agg(
        F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"), *sum_cols
    )
    base_score = col("n_tokens") * log10(0.5 / model.mass) + col("base")
    score_cols = base_score.alias("base_score"), (base_score + col("weight")).alias(
        "score"
    )
    return totals_df.select("doc_id", "n_tokens", "n_known", *score_cols)


@contextmanager
def _temp_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes DataFrames like `spooled`, and delete its tables when the context exits."""
    folder = Folder(spark, new_temp_path(spark))
    table_names = []
    folder.create()
    folder.remove_at_exit()

    def materialize(df: DataFrame) -> DataFrame:
        table_names.append(uuid.uuid4().hex)
        df.write.parquet(path := f"{folder.path}/{table_names[-1]}", compression="zstd")
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield materialize
    finally:
        for name in table_names:
            folder.remove(name)


def _count_ngrams(
    corpus: _Corpus, length: int, least: int, sieve: _Sieve | None = None
) -> DataFrame:
    """Return (gram, context, shorter, n) for n-grams with count >= `least`. `sieve` is a Bloom filter of (n-1)-grams.

    Counts are pre-aggregated within each block, which avoids hot buckets.
    """
    count_block = partial(
        _emit_partial_counts, length=length, sieve=sieve, n_buckets=corpus.n_buckets
    )
    partial_counts_df = corpus.per_block(
        count_block, "bucket bigint, contexts binary, shorter binary, counts binary"
    )
    schema = "gram bigint, context bigint, shorter bigint, n bigint"
    return partial_counts_df.groupBy("bucket").applyInArrow(
        lambda bucket: _merge_counts(bucket, least), schema
    )


def _look_up(
    corpus: _Corpus, tail_df: DataFrame, sieve: _Sieve, common: dict[int, np.ndarray]
) -> DataFrame:
    """Sum `tail_df` weights per `reader` into `_SUMS_SCHEMA`. Skips each length's `common` n-grams to avoid skew."""
    n_buckets = corpus.n_buckets
    build_requests = partial(
        _build_weight_requests, sieve=sieve, common=common, n_buckets=n_buckets
    )
    grouped_requests = corpus.per_block(
        build_requests, "bucket bigint, grams binary, readers binary"
    ).groupBy("bucket")
    bucket_expr = (
        f"shiftright(shiftrightunsigned(gram, 32) * {n_buckets}, 32) AS bucket"
    )
    cogrouped = grouped_requests.cogroup(
        tail_df.selectExpr(bucket_expr, "gram", "base", "weight").groupBy("bucket")
    )
    schema = "bucket bigint, readers binary, n_known binary, base binary, weight binary"
    partial_scores_df = cogrouped.applyInArrow(
        lambda requests, weights: _lookup_weights(
            requests, _Weights.of(weights), n_buckets
        ),
        schema,
    )
    return partial_scores_df.groupBy("bucket").applyInArrow(
        _merge_partial_scores, f"reader bigint, {_SUMS_SCHEMA}"
    )


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in rebatch(batches, _BLOCK_BYTES // 4):
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "tokens": _pack_binary(_tokenize(block["text"])),
            }
        )


def _tokenize(texts: pa.Array) -> Ragged:
    """Return each text's word hashes, with a boundary token at both ends."""
    hashes, lengths = [], []
    for chunk in rebatch_array(texts, _SLICE_BYTES):
        words, offsets = split_words(pc.ascii_lower(chunk))
        encoded = words.cast(pa.binary()).dictionary_encode()
        vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )
        hashes.append(
            np.insert(
                vocab_hashes[encoded.indices.to_numpy()],
                np.repeat(offsets, 2)[1:-1],
                _BOUNDARY_TOKEN,
            )
        )
        lengths.append(np.diff(offsets) + 2)
    return Ragged(
        np.concatenate(hashes).view(np.int64),
        lengths_to_offsets(np.concatenate(lengths)),
    )


def _pack_binary(ragged: Ragged) -> pa.Array:
    return Ragged(
        ragged.values.view(np.uint8), ragged.offsets * ragged.values.itemsize
    ).to_binary()


def _unpack_binary(column: pa.Array | pa.ChunkedArray, kind: type = np.int64) -> Ragged:
    data, offsets = as_byte_view(
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return Ragged(data.view(kind), offsets // np.dtype(kind).itemsize)


def _apply_in_chunks(
    func: Callable[..., np.ndarray], kind: type, *arrays: np.ndarray
) -> np.ndarray:
    """Apply an elementwise function in chunks so that its intermediate arrays fit in the CPU cache."""
    result = np.empty(len(arrays[0]), kind)
    for start in range(0, len(result), _HASHES_PER_STEP):
        chunk = slice(start, start + _HASHES_PER_STEP)
        result[chunk] = func(*(array[chunk] for array in arrays))
    return result


def _combine_hashes(contexts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Compute n-gram hashes from the hashes of their (n-1)-word prefixes (`contexts`) and suffixes (`shorter`)."""
    return _apply_in_chunks(
        extend_hash, np.uint64, contexts.view(np.uint64), shorter.view(np.uint64)
    ).view(np.int64)


def _lookup_indices(keys: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Return the index of each key in the distinct values `among`, or -1 if it is missing."""
    return pc.index_in(keys, pa.array(among)).fill_null(-1).to_numpy()


def _run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def _group_indices(values: np.ndarray) -> Ragged:
    """Return the indices of `values`, grouped by distinct value."""
    order = np.argsort(values)
    return Ragged(order, _run_offsets(values[order]))


def _iter_ngrams(tokens: Ragged) -> Iterator[_Ngrams]:
    """Yield n-grams of each length from 1. For unigrams, the start token counts in place of the identical end token."""
    has_next = np.ones(len(tokens.values), bool)
    has_next[tokens.offsets[1:] - 1] = False
    contexts = np.zeros(len(has_next), np.int64)
    suffixes = tokens.values
    is_valid = has_next
    while True:
        hashes = _combine_hashes(contexts, suffixes)
        yield _Ngrams(hashes, contexts, suffixes, is_valid)
        contexts = hashes[:-1]
        suffixes = hashes[1:]
        is_valid = (is_valid & has_next)[:-1]
        has_next = has_next[1:]


def _partition_by_hash(
    hashes: np.ndarray, n_buckets: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Partition `columns` by `hashes` into one packed row per non-empty bucket, preserving order within each bucket."""
    bucket_ids = ((hashes.view(np.uint64) >> 32) * n_buckets >> 32).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    offsets = _run_offsets(bucket_ids[order])
    packed = {
        name: _pack_binary(Ragged(values[order], offsets))
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[offsets[:-1]]].astype(np.int64), **packed}
    )


def _emit_partial_counts(
    block: pa.RecordBatch, length: int, sieve: _Sieve | None, n_buckets: int
) -> pa.RecordBatch:
    hashes, contexts, suffixes, is_valid = next(
        islice(_iter_ngrams(_unpack_binary(block["tokens"])), length - 1, None)
    )
    if sieve:
        # Each n-gram's suffix is the next n-gram's context, so the Bloom filter result can be reused.
        maybe_frequent = sieve.passes(contexts)
        is_valid = (
            is_valid
            & maybe_frequent
            & np.append(maybe_frequent[1:], sieve.passes(suffixes[-1:]))
        )
    positions = np.flatnonzero(is_valid)
    groups = _group_indices(hashes[positions])
    positions = positions[groups.values[groups.offsets[:-1]]]
    counts = groups.lengths.astype(np.int32)
    return _partition_by_hash(
        hashes[positions],
        n_buckets,
        contexts=contexts[positions],
        shorter=suffixes[positions],
        counts=counts,
    )


def _merge_counts(parcels: pa.Table, least: int) -> pa.Table:
    contexts = _unpack_binary(parcels["contexts"]).values
    suffixes = _unpack_binary(parcels["shorter"]).values
    grams = _combine_hashes(contexts, suffixes)
    order, offsets = _group_indices(grams)
    counts = row_sums(
        _unpack_binary(parcels["counts"], np.int32).values[order], offsets
    )
    indices = order[offsets[:-1][counts >= least]]
    return pa.table(
        {
            "gram": grams[indices],
            "context": contexts[indices],
            "shorter": suffixes[indices],
            "n": counts[counts >= least],
        }
    )


def _build_weight_requests(
    block: pa.RecordBatch, sieve: _Sieve, common: dict[int, np.ndarray], n_buckets: int
) -> pa.RecordBatch:
    tokens = _unpack_binary(block["tokens"])
    requests = []
    for length, grams in zip(range(1, max(common) + 1), _iter_ngrams(tokens)):
        if length in common:
            positions = np.flatnonzero(grams.whole & sieve.passes(grams.hashes))
            positions = positions[
                _lookup_indices(grams.hashes[positions], common[length]) < 0
            ]
            keys = grams.hashes[positions]
            keys_per_text = np.diff(positions.searchsorted(tokens.offsets))
            requests.append(
                _partition_by_hash(
                    keys,
                    n_buckets,
                    grams=keys,
                    readers=block["reader"].to_numpy().repeat(keys_per_text),
                )
            )
    return pa.concat_batches(requests)


def _lookup_weights(parcels: pa.Table, weights: _Weights, n_buckets: int) -> pa.Table:
    """Compute each text's partial score from one bucket of n-grams, partitioned by the `reader` row ID."""
    indices = _lookup_indices(_unpack_binary(parcels["grams"]).values, weights.grams)
    row_ids = _unpack_binary(parcels["readers"]).values[indices >= 0]
    offsets = _run_offsets(row_ids)
    row_ids = row_ids[offsets[:-1]]
    sums = weights.sums(indices[indices >= 0], offsets)
    return pa.table(
        _partition_by_hash(
            mix64(row_ids.view(np.uint64)), n_buckets, readers=row_ids, **sums
        )
    )


def _merge_partial_scores(parcels: pa.Table) -> pa.Table:
    row_ids = pa.array(_unpack_binary(parcels["readers"]).values).dictionary_encode()
    sums = {
        name: np.bincount(
            row_ids.indices.to_numpy(), _unpack_binary(parcels[name], dtype).values
        ).astype(dtype)
        for name, dtype in _SUM_TYPES.items()
    }
    return pa.table({"reader": row_ids.dictionary, **sums})


def _score_common_ngrams(
    block: pa.RecordBatch, heads: list[_Weights]
) -> pa.RecordBatch:
    """Compute each text's partial score from the common n-grams. An n-gram can be common only if its suffix is."""
    tokens = _unpack_binary(block["tokens"])
    partial_sums = []
    is_candidate = True
    for common_weights, grams in zip(heads, _iter_ngrams(tokens)):
        positions = np.flatnonzero(grams.whole & is_candidate)
        indices = _lookup_indices(grams.hashes[positions], common_weights.grams)
        partial_sums.append(
            common_weights.sums(
                indices[indices >= 0],
                positions[indices >= 0].searchsorted(tokens.offsets),
            )
        )
        is_missing = np.zeros(len(grams.whole), bool)
        is_missing[positions] = indices < 0
        is_candidate = ~is_missing[1:]
    columns = {
        "reader": block["reader"],
        "doc_id": block["doc_id"],
        "n_tokens": tokens.lengths - 1,
    }
    return pa.record_batch(
        columns
        | {name: sum(sums[name] for sums in partial_sums) for name in _SUM_TYPES}
    )
