"""Language identification: pick the character model with the lowest cross-entropy, or reject the text if too high."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    length,
    lit,
    log2,
    xxhash64,
)

from reelrank.llm.buffers import rebatch_array, row_sums
from reelrank.llm.corpus import select_texts
from reelrank.llm.kneser_ney import (
    SLICE_BYTES,
    CharacterModel,
    fit_models,
    extract_ngrams,
    hash_windows,
)
from reelrank.operators.ranking import top_per_group
from reelrank.session import create_literal_table, spooled

UNDETERMINED = "und"

_CALIBRATION_STRIDE = 5
_SAMPLE_MARGIN_DOCS = 30
# Text length, in symbols, at which sampling noise equals the topic-driven variation among long texts.
_SHRINKAGE_LENGTH = 200
_BINS_PER_BIT = 128
_BINS_PER_DOUBLING = 4
_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean, cross_entropy double, n_symbols bigint"


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training settings for the language identifier.

    Attributes:
        order: Maximum character n-gram length.
        sample_docs, sample_chars: Per-language limits. Labelled documents are sampled by a hash of their id until
            either limit is reached. This also bounds the size of the models, which are serialized with the tasks.
        max_languages: Maximum number of distinct labels, since each gets its own model. More raises an error.
        false_rejections: Fraction of labelled texts not seen in training that may be rejected.
        min_margin: Minimum rejection margin, in bits per symbol above the baseline, however uniform the corpus.
    """

    order: int = 4
    sample_docs: int = 1000
    sample_chars: int = 2_000_000
    max_languages: int = 500
    false_rejections: float = 0.002
    min_margin: float = 1.0
    seed: int = 42


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models, their baseline in-language cross-entropy (`usual`), and the accepted `margin` above it."""

    order: int
    models: dict[str, CharacterModel]
    usual: np.ndarray
    margin: float = np.inf

    def verdict(self, text: Column) -> Column:
        """Classify a text column into a (lang_pred, score, rejected, cross_entropy, n_symbols) struct.

        `lang_pred` is the best-matching language, with ties broken by name, even if the text is `rejected`. `score`
        is its softmax weight across languages, times a goodness of fit that decays from 1 to 0.5 at the margin. A
        text without letters is `UNDETERMINED` and rejected. If there are no models, all texts are `UNDETERMINED`,
        and only those without letters are rejected.
        """

        @arrow_udf(_PREDICTION_SCHEMA)
        def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield pa.concat_arrays(
                    [
                        self._classify(chunk)
                        for chunk in rebatch_array(texts, SLICE_BYTES)
                    ]
                )

        return classify(coalesce(text, lit("")))

    def _classify(self, texts: pa.Array) -> pa.Array:
        grams = extract_ngrams(texts, self.order)
        n_symbols = grams.numbers.lengths
        keys = hash_windows(grams.windows)
        neg_log_probs = np.zeros((max(len(self.models), 1), len(texts)))
        for row, model in zip(neg_log_probs, self.models.values()):
            row[:] = row_sums(
                -np.log2(model.probabilities(keys)).take(grams.numbers.values),
                grams.numbers.offsets,
            )
        entropies = neg_log_probs / np.maximum(n_symbols, 1)
        best_idx = entropies.argmin(axis=0)
        min_entropy = entropies.min(axis=0)
        # Adjacent symbols are not independent, so confidence scales only with the square root of the length.
        confidence = 1 / np.exp2((min_entropy - entropies) * np.sqrt(n_symbols)).sum(
            axis=0
        )
        excess_ratio = (
            np.maximum(_excess_entropy(min_entropy, self.usual[best_idx], n_symbols), 0)
            / self.margin
        )
        has_prediction = grams.has_letter & bool(self.models)
        columns = {
            "lang_pred": pa.array([*self.models, UNDETERMINED]).take(
                np.where(has_prediction, best_idx, len(self.models))
            ),
            "score": has_prediction * confidence * np.exp2(-np.square(excess_ratio)),
            "rejected": ~grams.has_letter | (excess_ratio > 1),
            "cross_entropy": pa.array(min_entropy, mask=~has_prediction),
            "n_symbols": n_symbols,
        }
        return pa.record_batch(columns).to_struct_array()


def fit(
    labelled_df: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageIdentifier:
    """Train on a bounded sample of the rows that have a `lang` and a text, and calibrate on the remaining texts.

    Every fifth sampled document is held out so that small tables also have calibration data. Without any, no text
    containing a letter is rejected. Duplicate rows are sampled once, and duplicate texts count once in calibration.
    """
    texts_df = select_texts(labelled_df, col("lang").cast("string")).where(
        "lang IS NOT NULL AND text != ''"
    )
    train_df = spooled(
        _sample_per_language(texts_df, config).where(
            col("rank") % _CALIBRATION_STRIDE != 0
        )
    )
    models = fit_models(train_df, config.order)
    uncalibrated = LanguageIdentifier(
        config.order, models, np.zeros(max(len(models), 1))
    )
    # Small enough to broadcast: at most `sample_docs` * `max_languages` hashes.
    train_hashes_df = broadcast(train_df.select(xxhash64("text").alias("learned")))
    holdout_df = texts_df.join(
        train_hashes_df, xxhash64("text") == col("learned"), "left_anti"
    )
    return _calibrate(
        uncalibrated, _build_calibration_histogram(holdout_df, uncalibrated), config
    )


def identify_languages(docs_df: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return `doc_id` and the `LanguageIdentifier.verdict` fields, computed from the text alone without a shuffle."""
    predictions_df = select_texts(docs_df).select(
        "doc_id", identifier.verdict(col("text")).alias("verdict")
    )
    return predictions_df.select("doc_id", "verdict.*")


def drop_unknown_languages(
    docs_df: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Keep the rows whose text is accepted as one of the trained languages, preserving all columns."""
    return docs_df.where(
        col("doc_id").isNotNull() & ~identifier.verdict(col("text"))["rejected"]
    )


def _sample_per_language(
    texts_df: DataFrame, config: LanguageTrainingConfig
) -> DataFrame:
    """Sample each language, pre-filtering by hash so that only slightly more rows than needed are shuffled."""
    rate = (1.25 * config.sample_docs + _SAMPLE_MARGIN_DOCS) / approx_count_distinct(
        "doc_id"
    )
    lang_rates = texts_df.groupBy("lang").agg(rate).take(config.max_languages + 1)
    if len(lang_rates) > config.max_languages:
        raise ValueError(
            f"The column lang has more than max_languages = {config.max_languages} values"
        )
    rates_df = create_literal_table(
        texts_df.sparkSession, lang_rates, "lang string, rate double"
    )
    sample_key = xxhash64("doc_id", lit(config.seed)) / 2.0**64 + 0.5
    sampled_df = (
        texts_df.join(broadcast(rates_df), "lang")
        .where(sample_key <= col("rate"))
        .distinct()
    )
    ranked_df = top_per_group(
        sampled_df,
        ["lang"],
        [sample_key, col("doc_id"), col("text")],
        config.sample_docs,
    )
    cumulative_chars = F.sum(length("text")).over(
        Window.partitionBy("lang").orderBy("rank")
    )
    capped_df = ranked_df.withColumn("before", cumulative_chars - length("text")).where(
        col("before") < config.sample_chars
    )
    return capped_df.select("lang", "rank", "text")


def _excess_entropy(
    entropy: np.ndarray, baseline: np.ndarray, n_symbols: np.ndarray
) -> np.ndarray:
    return (entropy - baseline) * np.sqrt(n_symbols / (n_symbols + _SHRINKAGE_LENGTH))


def _build_calibration_histogram(
    holdout_df: DataFrame, identifier: LanguageIdentifier
) -> pa.Table:
    """Bin distinct predictions into (lang_pred, cross_entropy, n_symbols, count), rounding up to the bin edges."""
    predictions_df = (
        identify_languages(holdout_df, identifier)
        .select("lang_pred", "cross_entropy", "n_symbols")
        .distinct()
    )
    entropy_bin = ceil(col("cross_entropy") * _BINS_PER_BIT) / _BINS_PER_BIT
    length_bin = 2 ** (
        ceil(log2("n_symbols") * _BINS_PER_DOUBLING) / _BINS_PER_DOUBLING
    )
    bins = predictions_df.groupBy(
        "lang_pred", entropy_bin.alias("cross_entropy"), length_bin.alias("n_symbols")
    )
    return bins.count().toArrow().drop_null()


def _calibrate(
    identifier: LanguageIdentifier, histogram: pa.Table, config: LanguageTrainingConfig
) -> LanguageIdentifier:
    if not len(histogram):
        return identifier
    predicted_langs, entropy, n_symbols, counts = (
        column.to_numpy() for column in histogram.columns
    )
    # A language without calibration data gets an infinite baseline, so its texts are never rejected for high entropy.
    baselines = dict.fromkeys(identifier.models, np.inf)
    for lang in set(predicted_langs):
        baselines[lang] = _weighted_quantile(
            entropy, counts * (predicted_langs == lang), 0.5
        )
    excess = _excess_entropy(
        entropy, np.array([baselines[lang] for lang in predicted_langs]), n_symbols
    )
    margin = max(
        _weighted_quantile(excess, counts, 1 - config.false_rejections),
        config.min_margin,
    )
    return replace(identifier, usual=np.array(list(baselines.values())), margin=margin)


def _weighted_quantile(
    values: np.ndarray, counts: np.ndarray, quantile: float
) -> float:
    return float(np.quantile(values, quantile, weights=counts, method="inverted_cdf"))
