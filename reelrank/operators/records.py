"""Parsing of delimited records. There is no quoting and no header; extra fields are ignored."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    contains,
    expr,
    inline,
    isnull,
    lit,
    struct,
)

from reelrank.functions.text import (
    RATING_MARKER,
    extract_payload,
    to_integer,
    to_score,
    trimmed,
)
from reelrank.layouts import MOVIE_TEXT_COLUMNS


@dataclass(frozen=True)
class RecordFormat:
    """The delimiter and field names of a delimited record."""

    delimiter: str
    fields: tuple[str, ...]


# Record formats of the input files, the rating stream and the web application's cache.
MOVIE_RECORD = RecordFormat("^", ("mid", *MOVIE_TEXT_COLUMNS))
RATING_RECORD = RecordFormat(",", ("uid", "mid", "score", "ts"))
TAG_RECORD = RecordFormat(",", ("uid", "mid", "tag", "ts"))
EVENT_RECORD = RecordFormat("|", ("uid", "mid", "score", "ts"))
CACHE_RECORD = RecordFormat(":", ("mid", "score"))

_NUMERIC_FIELDS = {
    "uid": to_integer,
    "mid": to_integer,
    "score": to_score,
    "ts": to_integer,
}
_PLAIN_FIELDS = {
    **dict.fromkeys(_NUMERIC_FIELDS, "[0-9]{1,18}"),
    "score": r"[0-9](?:\.[0-9]++)?",
}


def parse_records(lines: DataFrame, fmt: RecordFormat) -> DataFrame:
    """Parse each `value` into typed fields, and add a rejection `reason` that is null for a well-formed record.

    The reason is `too_few_fields`, or `bad_<field>` for the first numeric field that cannot be parsed.
    Malformed input never raises an error. Streaming DataFrames are supported.
    """
    n_fields = len(fmt.fields)
    split = lines.withColumn(
        "_parts", F.split("value", re.escape(fmt.delimiter), n_fields + 1)
    )
    fields = [
        _NUMERIC_FIELDS.get(name, trimmed)(expr(f"get(_parts, {index})")).alias(name)
        for index, name in enumerate(fmt.fields)
    ]
    # The generator blocks predicate pushdown, which would repeat the split and casts for each line.
    typed = split.select(
        *lines.columns, inline(array(struct(expr("size(_parts) AS _width"), *fields)))
    )
    bad_field_cases = " ".join(
        f"WHEN {f} IS NULL THEN 'bad_{f}'" for f in fmt.fields if f in _NUMERIC_FIELDS
    )
    reason = f"CASE WHEN nvl(_width, 0) < {n_fields} THEN 'too_few_fields' {bad_field_cases} END AS reason"
    return typed.selectExpr(*lines.columns, *fmt.fields, reason)


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the well-formed records, without their raw text."""
    return parsed.where("reason IS NULL").drop("reason", "value")


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the malformed records, with their raw text and rejection reason."""
    return parsed.where("reason IS NOT NULL")


def find_malformed_records(lines: DataFrame, fmt: RecordFormat) -> DataFrame:
    """Return the `rejected` records of `lines`, using a regex prefilter to skip parsing most valid lines."""
    delimiter = re.escape(fmt.delimiter)
    valid_pattern = delimiter.join(
        _PLAIN_FIELDS.get(name, f"[^{delimiter}]*+") for name in fmt.fields
    )
    matches_pattern = col("value").rlike(rf"\A{valid_pattern}\r?\z")
    return rejected(parse_records(lines.where(isnull("value") | ~matches_pattern), fmt))


def parse_rating_events(raw_events: DataFrame) -> DataFrame:
    """Parse the rating stream into (uid, mid, score, ts), dropping malformed records and keeping other columns."""
    return filter_valid_records(parse_records(raw_events, EVENT_RECORD))


def extract_log_payloads(log: DataFrame, marker: str = RATING_MARKER) -> DataFrame:
    """Return the log records that contain `marker`, with `value` replaced by the payload, which may be empty."""
    return log.where(contains("value", lit(marker))).withColumn(
        "value", extract_payload("value", marker)
    )
