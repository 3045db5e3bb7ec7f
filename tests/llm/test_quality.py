"""Tests for line-level cleaning rules and quality filtering of the cleaned documents."""

from pyspark.sql.functions import expr, length

from reelrank.llm.quality import QualityThresholds, clean_documents
from reelrank.llm.queries import quality_verdicts
from tests.llm.corpora import corpus_to_df
from tests.support import rows

PROSE = "The river rose for three days, and on the fourth the miller moved his sacks upstairs, one at a time, alone."
LINES = {
    "Home | News | Sports | Weather": "navigation",
    "Shop > Garden > Tools > Rakes.": "navigation",
    "« Next page »": "navigation",
    "We use cookies to improve this site.": "boilerplate",
    "© 2020 Example. ALL RIGHTS RESERVED.": "boilerplate",
    "best cheap rakes garden rakes buy": "punctuation",
    "WIN!! NOW!! $$$ FREE!!": "punctuation",
    "She asked, “Why?”": None,
    "这是一个句子。": None,
    "Either a > b or b > c holds, whatever else the proof of the second lemma led its readers to believe.": None,
    f"{PROSE} {PROSE} He had never read a privacy policy.": None,
    " ": None,
}


def test_each_line_is_removed_by_its_first_failing_rule(spark):
    cleaned_rows = (
        clean_documents(
            corpus_to_df(spark, dict(enumerate(f"{PROSE}\n{line}" for line in LINES)))
        )
        .orderBy("doc_id")
        .collect()
    )
    for row, (line, rule) in zip(cleaned_rows, LINES.items(), strict=True):
        assert [name for name, n in row.removed_lines.items() if n] == (
            [rule] if rule else []
        ), line
        assert row.clean_text == (PROSE if rule else f"{PROSE}\n{line}")


def test_quality_filter_at_threshold_boundaries(spark):
    def make_sentence(*words: object) -> str:
        return " ".join(map(str, words)) + "."

    corpus = {
        1: make_sentence(*range(19)),
        2: make_sentence(*range(20)),
        3: make_sentence(*"x" * 9, *range(21)),
        4: make_sentence(*"x" * 9, *range(20)),
        5: make_sentence(*range(20)) + "\n" + "y" * 50,
        6: make_sentence(*range(20)) + "\n" + "y" * 51,
        7: None,
    }
    results = rows(
        clean_documents(
            corpus_to_df(spark, corpus), QualityThresholds(max_loss=0.5)
        ).select("doc_id", "base_failed", "kept")
    )
    assert [doc_id for doc_id, failed, _ in results if failed] == [1, 4, 7]
    assert [doc_id for doc_id, _, kept in results if kept] == [2, 3, 5]


def test_custom_rules_override_defaults(spark):
    cleaned_df = clean_documents(
        corpus_to_df(spark, {1: "ok\nfar too long"}),
        rules={"long": lambda line: length(line) > 5},
    )
    assert rows(cleaned_df.select("clean_text", "removed_lines.long")) == [("ok", 1)]


def test_quality_filter_agrees_with_labels(spark, tables):
    labelled_df = quality_verdicts(spark, tables).join(
        spark.read.parquet(f"{tables}/labels.parquet"), "doc_id"
    )
    pass_rate_by_label = dict(
        rows(
            labelled_df.where("n_words >= 20")
            .groupBy("quality")
            .agg(expr("avg(int(kept))"))
        )
    )
    assert pass_rate_by_label[1] > 0.98 and pass_rate_by_label[0] < 0.05
