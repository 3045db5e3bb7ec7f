"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too much text."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrow_udf,
    col,
    greatest,
    length,
    lit,
    map_from_arrays,
    nvl,
    regexp_count,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from reelrank.llm.buffers import (
    extend_hash,
    hash_ngrams,
    rebatch_array,
    ranges_to_mask,
    row_sums,
    split_words,
    expand_counts,
)
from reelrank.llm.corpus import let, select_texts

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

_NOISE_PATTERN = r"[#*$%&|<>!?~^=]"
_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*+(?!\S)|[。！？]"""
_MENU_SEPARATOR = r"\s[|»›·•>/]\s"
# Link and button labels, matched only when they make up the whole line.
_MENU_ITEMS = (
    "home",
    "menu",
    "search",
    "log ?(in|out)",
    "sign ?(in|up)",
    "register",
    "about us",
    "contact us",
    "read more",
    "click here",
    "(next|previous)( page)?",
    "back to top",
    "skip to (main )?content",
    "share( this)?",
)
# Phrases from notices that sites repeat on every page.
_BOILERPLATE_PATTERNS = (
    "all rights reserved",
    "(use|uses|accept|accept all) cookies",
    "cookie (policy|settings)",
    "privacy policy",
    "terms of (use|service)",
    "enable javascript",
    "javascript is (disabled|required)",
    "subscribe to our",
    "follow us on",
    "lorem ipsum",
)
_SLICE_BYTES = 1 << 19


def is_navigation(line: Column) -> Column:
    """Check whether a line is a menu or breadcrumb trail of three or more short items, or a standalone link."""
    n_items = regexp_count(line, lit(_MENU_SEPARATOR)) + 1
    is_menu = n_items >= greatest(lit(3), length(line) / 30)
    return is_menu | line.rlike(rf"^\W*+(?i:{'|'.join(_MENU_ITEMS)})\W*+$")


def is_boilerplate(line: Column) -> Column:
    """Check whether a line is a legal or technical notice. Lines over 200 characters are treated as prose."""
    return (length(line) <= 200) & line.rlike(
        rf"\b(?i:{'|'.join(_BOILERPLATE_PATTERNS)})\b"
    )


def is_badly_punctuated(line: Column) -> Column:
    """Check whether a line has no sentence terminator, or too many noise symbols (over 3 and over 10% of its length)."""
    is_noisy = regexp_count(line, lit(_NOISE_PATTERN)) > greatest(
        lit(3), length(line) / 10
    )
    return ~line.rlike(_SENTENCE_END) | is_noisy


LINE_RULES = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "punctuation": is_badly_punctuated,
}


@dataclass(frozen=True)
class QualityThresholds:
    """Minimum word count, maximum percentage of repeated words, and maximum fraction of characters removed."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_loss: float = 0.3


def clean_documents(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    rules: Mapping[str, Callable[[Column], Column]] = LINE_RULES,
) -> DataFrame:
    """Compute each document's quality metrics, cleaned text and pass/fail flags without a shuffle.

    Blank lines are preserved. Empty or null text has no words, has a `lost_share` of 0, and fails the length check.

    Returns:
        doc_id and the following columns, with metrics computed on the original text:
        n_words, word_chars: Number of words split on ASCII whitespace, and their total length in code points.
        n_symbols: Number of characters matching `SYMBOL_PATTERN`.
        n_dup_lines: Number of non-blank lines that duplicate an earlier line.
        n_repeat_words: Number of words in any n-gram of `REPEAT_WINDOW` words that occurs at least twice.
        base_failed: True if there are too few words or too many repeated words.
        kept: True if not `base_failed` and `lost_share` is within the limit.
        lost_share: Fraction of characters that were in removed lines.
        removed_lines: Number of lines removed per rule, attributed to the first rule each line failed.
        clean_text: The remaining lines.
    """

    def tag_first_failure(line: Column) -> Column:
        failed_rule = when(~line.rlike(r"\S"), lit(None).cast("string"))
        for rule_name, predicate in rules.items():
            failed_rule = failed_rule.when(predicate(line), rule_name)
        return struct(line.alias("text"), failed_rule.alias("failure"))

    def count_failures(rule_name: str) -> Column:
        return size(F.filter("lines.failure", lambda failure: failure == rule_name))

    def count_chars(lines: Column | str) -> Column:
        return length(array_join(lines, ""))

    word_metrics_udf = arrow_udf(
        _compute_word_metrics,
        "n_words bigint, word_chars bigint, n_repeat_words bigint",
    )
    tagged = select_texts(docs).select(
        "doc_id",
        word_metrics_udf("text").alias("words"),
        regexp_count("text", lit(SYMBOL_PATTERN)).cast("bigint").alias("n_symbols"),
        transform(split("text", "\n"), tag_first_failure).alias("lines"),
    )
    tagged = tagged.withColumn(
        "passed", F.filter("lines", lambda line: line["failure"].isNull())["text"]
    )
    non_blank = F.filter("lines.text", lambda line: line.rlike(r"\S"))
    metrics = tagged.select(
        "doc_id",
        "words.n_words",
        "words.word_chars",
        "n_symbols",
        let(non_blank, lambda lines: size(lines) - size(array_distinct(lines)))
        .cast("bigint")
        .alias("n_dup_lines"),
        "words.n_repeat_words",
        nvl(
            1 - try_divide(count_chars("passed"), count_chars("lines.text")), lit(0.0)
        ).alias("lost_share"),
        map_from_arrays(
            lit(list(rules)), array([count_failures(name) for name in rules])
        ).alias("removed_lines"),
        array_join("passed", "\n").alias("clean_text"),
    )
    n_words = col("n_words")
    failed = (n_words < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    flags = failed.alias("base_failed"), (
        ~failed & (col("lost_share") <= limits.max_loss)
    ).alias("kept")
    cleaning_columns = ["lost_share", "removed_lines", "clean_text"]
    return metrics.select(
        *metrics.drop(*cleaning_columns).columns, *flags, *cleaning_columns
    )


def _compute_word_metrics(strings: pa.Array) -> pa.Array:
    results = []
    for batch in rebatch_array(strings, _SLICE_BYTES):
        words, offsets = split_words(batch)
        is_repeated = _in_repeated_window(
            words.dictionary_encode().indices.to_numpy(), offsets
        )
        columns = (
            np.diff(offsets),
            row_sums(pc.utf8_length(words).to_numpy(), offsets),
            row_sums(is_repeated, offsets),
        )
        results.append(
            pa.StructArray.from_arrays(
                columns, ["n_words", "word_chars", "n_repeat_words"]
            )
        )
    return pa.concat_arrays(results)


def _in_repeated_window(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag the words in any n-gram that repeats within its document.

    Hashing rules out most n-grams, and the remaining candidates are compared exactly.
    """
    rows, positions = expand_counts(np.maximum(np.diff(offsets) - REPEAT_WINDOW + 1, 0))
    starts = offsets[rows] + positions
    is_candidate = _is_duplicated(
        pa.array(
            extend_hash(
                hash_ngrams(word_ids, REPEAT_WINDOW)[starts], rows.view(np.uint64)
            )
        )
    )
    rows, starts = rows[is_candidate], starts[is_candidate]
    keys = np.column_stack(
        [
            rows.astype(word_ids.dtype),
            *(word_ids[starts + i] for i in range(REPEAT_WINDOW)),
        ]
    )
    key_type = pa.binary(keys.itemsize * (REPEAT_WINDOW + 1))
    starts = starts[
        _is_duplicated(
            pa.Array.from_buffers(
                key_type, len(keys), [None, pa.py_buffer(keys.ravel())]
            )
        )
    ]
    return ranges_to_mask(starts, starts + REPEAT_WINDOW, len(word_ids))


def _is_duplicated(values: pa.Array) -> np.ndarray:
    codes = values.dictionary_encode().indices.to_numpy()
    return np.bincount(codes)[codes] > 1
