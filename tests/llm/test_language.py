"""Tests for character n-gram models, held-out accuracy and unknown-language rejection, using synthetic languages."""

import random
from collections import Counter

import numpy as np
import pytest

from reelrank.llm import language
from reelrank.llm.corpus import read_documents
from reelrank.llm.kneser_ney import fit_models, hash_windows
from reelrank.llm.language import LanguageTrainingConfig
from reelrank.llm.queries import language_predictions
from reelrank.session import create_literal_table
from tests.llm import plain
from tests.llm.corpora import corpus_to_df, generate_prose
from tests.support import rows

SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def labelled() -> list[tuple]:
    rng = random.Random(0)
    return [
        (doc_id, generate_prose(rng, 80, lang), lang)
        for doc_id, lang in enumerate(["north", "south"] * 40)
    ]


def test_probabilities_match_kneser_ney_recursion_and_sum_to_one(spark):
    [model] = fit_models(
        create_literal_table(spark, [(1, "Abra, cadabra!  x86 barb", "magic")], SCHEMA),
        order=3,
    ).values()
    symbols = "  abra cadabra barb "
    counts = {3: Counter(symbols[i : i + 3] for i in range(len(symbols) - 2))}
    for length in (2, 1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def reference_probability(ngram: str) -> float:
        if not ngram:
            return 1 / 7
        ngram_counts = counts[len(ngram)]
        count_of_counts = Counter(counts[len(ngram)].values())
        successor_counts = [
            n for other, n in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 2
        )
        backoff_mass = (
            discount * len(successor_counts) * reference_probability(ngram[1:])
        )
        return (
            (max(ngram_counts[ngram] - discount, 0) + backoff_mass)
            / sum(successor_counts)
            if successor_counts
            else reference_probability(ngram[1:])
        )

    for context in ("ab", "ra", "  ", "db", "zz"):
        ngrams = [context + symbol for symbol in "abcdr z"]
        actual = model.probabilities(
            hash_windows(
                np.array([list(map(ord, ngram)) for ngram in ngrams], np.uint32)
            )
        )
        assert actual == pytest.approx(
            list(map(reference_probability, ngrams))
        ) and actual.sum() == pytest.approx(1)


def test_held_out_documents_have_high_accuracy_and_low_rejection_rate(spark, tables):
    held_out_df = (
        language_predictions(spark, tables)
        .where("held_out")
        .join(read_documents(spark, tables), "doc_id")
    )
    accuracy, rejection_rate, scores_in_range = held_out_df.selectExpr(
        "avg(int(lang = lang_pred))",
        "avg(int(rejected))",
        "every(score BETWEEN 0 AND 1)",
    ).first()
    assert accuracy > 0.98 and rejection_rate < 0.01 and scores_in_range


def test_rejects_unknown_languages_and_marks_texts_without_letters_undetermined(
    spark, labelled
):
    rng = random.Random(1)
    known_language_texts = [
        generate_prose(rng, 9),
        generate_prose(rng, 90_000, "south").upper(),
    ]
    texts = [
        *known_language_texts,
        generate_prose(rng, 50, "east"),
        "wxg fzj " * 30,
        "1 + 2",
        None,
    ]
    identifier = language.fit(create_literal_table(spark, labelled, SCHEMA))
    predictions = (
        language.identify_languages(
            corpus_to_df(spark, dict(enumerate(texts))), identifier
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.rejected for row in predictions] == [
        False,
        False,
        True,
        True,
        True,
        True,
    ]
    assert [row.score > 0.5 for row in predictions] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    predicted_langs = [row.lang_pred for row in predictions]
    assert (
        predicted_langs[:2] == ["north", "south"]
        and "und" not in predicted_langs[2:4]
        and predicted_langs[4:] == ["und", "und"]
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path, labelled):
    mislabelled = [
        (doc_id, text, "decoy" if plain.assign_fold(doc_id, 4) == 2 else lang)
        for doc_id, text, lang in labelled
    ]
    for name, input_rows in (("true", labelled), ("misled", mislabelled[::-1])):
        create_literal_table(spark, input_rows, SCHEMA).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
    expected, actual = (
        rows(language_predictions(spark, f"{tmp_path}/{name}"))
        for name in ("true", "misled")
    )
    assert expected == actual


@pytest.mark.parametrize(
    "training",
    [LanguageTrainingConfig(sample_docs=2), LanguageTrainingConfig(sample_chars=11)],
)
def test_caps_sample_per_language_and_breaks_ties_alphabetically(spark, training):
    input_rows = [
        (doc_id, letter * 10, lang)
        for doc_id, letter in enumerate("abcdefgh")
        for lang in ("y", "x", "x", None)
    ]
    docs = create_literal_table(spark, input_rows, SCHEMA)
    identifier = language.fit(docs, training)
    assert [model.alphabet_size for model in identifier.models.values()] == [4, 4]
    assert rows(
        language.identify_languages(docs, identifier)
        .select("lang_pred", "score")
        .distinct()
    ) == [("x", 0.5)]


def generate_mixed_language_text(rng: random.Random, n_foreign: int) -> str:
    return f"{generate_prose(rng, 80 - n_foreign)} {generate_prose(rng, n_foreign, 'east')}"


def test_calibrates_rejection_on_all_texts_regardless_of_sample_size(spark):
    rng = random.Random(2)
    docs = create_literal_table(
        spark,
        [
            (doc_id, generate_mixed_language_text(rng, doc_id % 40), "north")
            for doc_id in range(1000)
        ],
        SCHEMA,
    )
    identifier = language.fit(
        docs,
        LanguageTrainingConfig(sample_docs=4, false_rejections=0.1, min_margin=0.01),
    )
    assert (
        80
        <= language.identify_languages(docs, identifier).where("rejected").count()
        <= 100
    )


def test_duplicate_texts_do_not_widen_rejection_margin(spark, labelled):
    duplicate_rows = [
        (doc_id, "wxg fzj " * 30, "north") for doc_id in range(1000, 1040)
    ]
    docs = create_literal_table(spark, labelled, SCHEMA)
    config = LanguageTrainingConfig(false_rejections=0.05)
    identifier = language.fit(docs, config)
    histogram = language._build_calibration_histogram(
        create_literal_table(spark, labelled + duplicate_rows, SCHEMA), identifier
    )
    assert sum(histogram["count"].to_pylist()) == len(labelled) + 1
    assert (
        language._calibrate(identifier, histogram, config).margin == config.min_margin
    )


def test_fit_raises_when_label_count_exceeds_max_languages(spark, labelled):
    with pytest.raises(ValueError, match="max_languages"):
        language.fit(
            create_literal_table(spark, labelled, SCHEMA),
            LanguageTrainingConfig(max_languages=1),
        )


def test_drops_only_texts_without_letters_when_corpus_is_unlabelled(spark):
    docs = create_literal_table(spark, [(1, "words", None), (2, "123", None)], SCHEMA)
    assert rows(language.drop_unknown_languages(docs, language.fit(docs))) == [
        (1, "words", None)
    ]
