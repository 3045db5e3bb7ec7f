"""Tests for bootstrapped PII detection and redaction. All addresses, numbers and secrets are synthetic."""

from reelrank.llm.bootstrapping import BootstrapConfig
from reelrank.llm.personal_data import find_pii_spans, learn_context_patterns, redact
from reelrank.session import create_literal_table
from tests.llm.corpora import corpus_to_df
from tests.support import rows

HANDLES = [f"fox_{n}00" for n in range(6)]
TEXTS = [
    *(f"Please ping user{n}@example.org" for n in range(20)),
    *(f"Please ping {handle}" for handle in HANDLES),
    *(f"My alias is {handle}" for handle in [*HANDLES, "owl_777"]),
    *(f"Write to the boss{n}@example.org" for n in range(5)),
    *["Go to the shop, to the park and to the sea."] * 10,
    "We moved to the model_3000",
    *["Only once lone@example.org"] * 20,
    "Only once part_42x",
    'He wrote password: "hunter_22" on 2020-01-01.',
]
CORPUS = dict(enumerate(TEXTS))


def find_identifiers(spark, config: BootstrapConfig) -> set[str]:
    spans = find_pii_spans(corpus_to_df(spark, CORPUS), config).selectExpr(
        "doc_id", "inline(spans)"
    )
    return {
        CORPUS[doc_id][start:end]
        for doc_id, _, start, end in rows(spans.where("kind = 'identifier'"))
    }


def test_confidence_propagates_to_new_patterns_via_discovered_instances(spark):
    assert find_identifiers(spark, BootstrapConfig(passes=1)) == {*HANDLES, "hunter_22"}
    assert find_identifiers(spark, BootstrapConfig(seed_patterns=())) == {
        *HANDLES,
        "owl_777",
    }


def test_does_not_learn_patterns_from_common_contexts_or_duplicate_instances(spark):
    confidence = dict(
        rows(
            learn_context_patterns(
                corpus_to_df(spark, CORPUS), BootstrapConfig(passes=1)
            )
        )
    )
    assert confidence == {
        "ping _": 20 / 27,
        "please ping _": 20 / 27,
        "password : _": 1.0,
    }


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    cases = {
        "é🎬 a@b.org, 10.0.0.1 ü": "é🎬 [EMAIL], [IP] ü",
        "+4111111111119": "[PHONE]",
        "1.2.3.4@5.6+1 017 555 7713": "[EMAIL][PHONE]",
        "token=abc123def 4111 1111 1111 1111.": "token=[IDENTIFIER] [CARD].",
        "é a@b.c " * 20_000: "é [EMAIL] " * 20_000,
        "Nothing at 300.1.1.1": "Nothing at 300.1.1.1",
        None: None,
    }
    input_rows = [
        (doc_id, text, text and len(text), "own") for doc_id, text in enumerate(cases)
    ]
    docs = create_literal_table(
        spark,
        [*input_rows, input_rows[0]],
        "doc_id bigint, text string, n_chars int, spans string",
    )
    expected = [
        (doc_id, text, text and len(text), "own")
        for doc_id, text in enumerate(cases.values())
    ]
    result = redact(docs)
    assert rows(result) == [expected[0], *expected] and result.dtypes == docs.dtypes
