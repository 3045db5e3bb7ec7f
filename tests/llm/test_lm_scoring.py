"""Tests that the suffix tree model matches a dictionary-based reference and is a valid probability distribution."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from reelrank.llm import lm_scoring
from reelrank.llm.lm_scoring import SuffixTreeConfig, fit, fit_and_score, score
from reelrank.llm.queries import model_scores
from reelrank.session import spooled
from tests.llm import plain
from tests.llm.corpora import corpus_to_df, generate_prose
from tests.support import assert_rows_equal, rows

SETTINGS = SuffixTreeConfig(max_depth=3, min_count=2)


class ReferenceTree:
    """Reference suffix tree model that stores every n-gram in a dictionary. None marks a text boundary."""

    def __init__(self, texts: list[str], config: SuffixTreeConfig):
        self.counts = Counter(
            ngram for text in texts for ngram in self.grams(text, config.max_depth + 1)
        )
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        total = sum(self.counts[word,] for word in self.words)
        self.mass = total + (len(self.words) + 1) / 2
        self.listed = defaultdict(dict)
        for ngram, n in self.counts.items():
            if len(ngram) > 1 and n >= config.min_count:
                self.listed[ngram[:-1]][ngram[-1]] = n
        significant_contexts = [
            context
            for context, words in self.listed.items()
            if self.gain(context) > len(words) * math.log(total + 1) / 2
        ]
        self.nodes = {
            context[start:]
            for context in significant_contexts
            for start in range(len(context) + 1)
        }

    @staticmethod
    def grams(text: str, max_order: int) -> list[tuple]:
        tokens = (None, *plain.lower_words(text), None)
        return [
            tokens[start:end]
            for end in range(2, len(tokens) + 1)
            for start in range(max(end - max_order, 0), end)
        ]

    def outcomes(self, context: tuple) -> dict:
        """Map each frequent successor to its count and parent probability. The `...` key aggregates all other words."""
        successors = {
            word: (n, self.chance(context[1:], word))
            for word, n in self.listed[context].items()
        }
        counts, parent_probs = zip(*successors.values())
        return successors | {
            ...: (self.counts[context] - sum(counts), 1 - sum(parent_probs))
        }

    def gain(self, context: tuple) -> float:
        return sum(
            n * math.log(n / self.counts[context] / p)
            for n, p in self.outcomes(context).values()
            if n
        )

    def chance(self, context: tuple, word: str | None) -> float:
        if not context:
            return (self.counts[word,] + 0.5) / self.mass
        outcomes = self.outcomes(context)
        n, parent_prob = outcomes.get(word, outcomes[...])
        smoothed_prob = (n + len(outcomes) * parent_prob) / (
            self.counts[context] + len(outcomes)
        )
        return smoothed_prob * self.chance(context[1:], word) / parent_prob

    def score(self, text: str) -> float:
        tokens = (None, *plain.lower_words(text), None)
        return sum(
            math.log10(self.chance(self.state(tokens[:i]), tokens[i]))
            for i in range(1, len(tokens))
        )

    def state(self, history: tuple) -> tuple:
        return history if history in self.nodes else self.state(history[1:])


def generate_sentences(seed: int, count: int) -> list[str]:
    """Generate sentences mixing rare words with phrases whose last word depends on one to three preceding words."""
    rng = random.Random(seed)
    phrases = [
        "new york",
        "red of wine",
        "cup of tea",
        "in the big city",
        "on the big screen",
    ]
    return [
        " ".join(
            rng.choice([*phrases, f"w{rng.randrange(300)}"])
            for _ in range(rng.randrange(9))
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    ("shipped", "sieve_slots"), [(200_000, 1 << 20), (100, 1 << 20), (1, 1)]
)
def test_scores_match_reference_tree_regardless_of_block_layout(
    spark, monkeypatch, shipped, sieve_slots
):
    monkeypatch.setattr(lm_scoring, "_MOST_SHIPPED", shipped)
    monkeypatch.setattr(lm_scoring, "_MOST_SIEVE_SLOTS", sieve_slots)
    monkeypatch.setattr(lm_scoring, "_BLOCK_BYTES", 20_000)
    train_texts = generate_sentences(0, 1500)
    test_corpus = dict(enumerate([*generate_sentences(1, 60), "unseen", "THE big of"]))
    model = fit(corpus_to_df(spark, dict(enumerate(train_texts))), SETTINGS)
    reference = ReferenceTree(train_texts, SETTINGS)
    actual = rows(
        score(corpus_to_df(spark, test_corpus), model).select("doc_id", "score")
    )
    assert_rows_equal(
        actual,
        [(doc_id, reference.score(text)) for doc_id, text in test_corpus.items()],
    )
    assert model.weights.where("is_node").count() == len(reference.nodes) - 1

    assert {("new",), ("cup", "of"), ("on", "the", "big")} <= reference.nodes
    assert ("york", "cup", "of") in reference.listed.keys() - reference.nodes
    for context in reference.nodes:
        assert sum(
            reference.chance(context, word) for word in [*reference.words, "unseen"]
        ) == pytest.approx(1)


def test_learns_rare_but_predictable_word_in_large_corpus(spark):
    train_texts = ["a b " * 500] * 1000 + ["hong kong"] * 3
    test_corpus = {0: "hong kong", 1: "kong hong", 2: "a b hong kong", 3: ""}
    model = fit(corpus_to_df(spark, dict(enumerate(train_texts))))
    reference = ReferenceTree(train_texts, SuffixTreeConfig())
    actual = rows(
        score(corpus_to_df(spark, test_corpus), model).select("doc_id", "score")
    )
    assert dict(actual)[0] > dict(actual)[1] + 5
    assert_rows_equal(
        actual,
        [(doc_id, reference.score(text)) for doc_id, text in test_corpus.items()],
    )


def test_held_out_texts_are_scored_but_excluded_from_training(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "_MOST_SHIPPED", 100)
    corpus = generate_sentences(2, 400)
    reference = ReferenceTree(corpus[:300], SETTINGS)
    known_token_counts = [
        1 + sum(reference.counts[word,] > 0 for word in text.split()) for text in corpus
    ]
    _, scores = fit_and_score(
        corpus_to_df(spark, dict(enumerate(corpus))), col("doc_id") < 300, SETTINGS
    )
    actual = rows(scores.select("doc_id", "n_known", "score"))
    assert_rows_equal(
        actual,
        [
            (doc_id, known_token_counts[doc_id], reference.score(text))
            for doc_id, text in enumerate(corpus)
        ],
    )


def test_materialized_ngrams_are_independent_of_partition_count(spark, monkeypatch):
    captured_dfs = []

    def capture_spooled(ngrams_df):
        captured_dfs.append(spooled(ngrams_df))
        return captured_dfs[-1]

    monkeypatch.setattr(lm_scoring, "spooled", capture_spooled)
    docs = corpus_to_df(
        spark,
        {doc_id: generate_prose(random.Random(doc_id), 100) for doc_id in range(64)},
    )
    for n_partitions in (1, 16):
        fit(docs.repartition(n_partitions), SETTINGS)
    assert rows(captured_dfs[0]) == rows(captured_dfs[1])


def test_duplicate_rows_are_preserved_in_training_and_scoring(spark):
    docs = corpus_to_df(spark, [(1, "a"), (1, "a")])
    expected = 2 * math.log10(2.5 / 5.5)
    assert_rows_equal(rows(score(docs, fit(docs))), [(1, 2, 2, expected, expected)] * 2)


def test_suffix_tree_outperforms_baseline_on_held_out_documents(spark, tables):
    base_score, tree_score = (
        model_scores(spark, tables)
        .where("held_out")
        .selectExpr("sum(base_score)", "sum(score)")
        .first()
    )
    assert base_score < tree_score < 0
