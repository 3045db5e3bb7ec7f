"""Tests for parsing delimited records and log lines. The malformed lines are synthetic."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.functions.text import RATING_MARKER
from reelrank.layouts import LINE_SCHEMA
from reelrank.operators.records import (
    EVENT_RECORD,
    MOVIE_RECORD,
    TAG_RECORD,
    extract_log_payloads,
    find_malformed_records,
    parse_records,
    parse_rating_events,
    rejected,
)
from reelrank.session import create_literal_table
from tests.support import make_line_rows, get_physical_plan, rows

TRIMMABLE_CHARS = "".join(map(chr, range(33)))


def outcomes(spark, record_format, values) -> list:
    """Return the parsed fields or the rejection reason for each value."""
    raw_df = create_literal_table(spark, make_line_rows(*values), LINE_SCHEMA)
    parsed_df = parse_records(raw_df, record_format)
    assert rows(find_malformed_records(raw_df, record_format)) == rows(
        rejected(parsed_df)
    )
    return [reason or tuple(fields) for _, _, *fields, reason in rows(parsed_df)]


def test_parses_valid_events_and_rejects_malformed_events(spark):
    cases = {
        "1|10|5.0|400": (1, 10, 5.0, 400),
        "1|10|5.0|400|extra|more": (1, 10, 5.0, 400),
        " 007 |\t+7|\x00-4.5e0 |-1\r": (7, 7, -4.5, -1),
        f"{2**63 - 1}|{-(2**63)}|4|4102444800000": (
            2**63 - 1,
            -(2**63),
            4.0,
            4102444800000,
        ),
        None: "too_few_fields",
        "": "too_few_fields",
        "1|10|5.0": "too_few_fields",
        "|||": "bad_uid",
        "uid|mid|score|ts": "bad_uid",
        f"{2**63}|1|1|1": "bad_uid",
        "1|7.0|NaN|1": "bad_mid",
        "1|\u0667|1|1": "bad_mid",
        "1|\u00a07|1|1": "bad_mid",
        "1|1|NaN|1": "bad_score",
        "1|1|Infinity|1": "bad_score",
        "1|1|1e999|1": "bad_score",
        "1|1|4d|1": "bad_score",
        "1|1|0x1p2|1": "bad_score",
        '1|1|"4"|1': "bad_score",
        "1|1|4|": "bad_ts",
        "1|1|4|1\x7f": "bad_ts",
        "1|1|4|1\u0085": "bad_ts",
    }
    assert dict(zip(cases, outcomes(spark, EVENT_RECORD, cases))) == cases


def test_string_fields_are_trimmed_but_otherwise_unchanged(spark):
    assert outcomes(
        spark, MOVIE_RECORD, ['7^ n\t1 ^"d"^^^^^g^a|a^', "7^n^d^t^i^s^l^g^a"]
    ) == [
        (7, "n\t1", '"d"', "", "", "", "", "g", "a|a", ""),
        "too_few_fields",
    ]
    assert outcomes(
        spark,
        TAG_RECORD,
        ["1,2,\u00a0x y\u00a0 ,3", '1,2,"slow, long",3', "1,2,top,10,3", "1,2,,3"],
    ) == [
        (1, 2, "\u00a0x y\u00a0", 3),
        "bad_ts",
        (1, 2, "top", 10),
        (1, 2, "", 3),
    ]


def parse_in_python(value: str):
    fields = [field.strip(TRIMMABLE_CHARS) for field in value.split("|")]
    if len(fields) < 4:
        return "too_few_fields"
    parsed_fields = []
    for name, field in zip(EVENT_RECORD.fields, fields):
        try:
            number = float(field) if name == "score" else int(field)
        except ValueError:
            return f"bad_{name}"
        in_range = (
            math.isfinite(number) if name == "score" else -(2**63) <= number < 2**63
        )
        if not (in_range and re.fullmatch(r"[-+.eE0-9]+", field)):
            return f"bad_{name}"
        parsed_fields.append(number)
    return tuple(parsed_fields)


INTEGERS = st.integers(-(2**64), 2**64).map(str) | st.integers(0, 9).map(" {}\t".format)
FIELDS = INTEGERS | st.text("019+-.eE \x1f_", max_size=5)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(FIELDS, min_size=3, max_size=5).map("|".join), min_size=40, max_size=60
    )
)
def test_parsing_matches_python_reference(spark, values):
    assert outcomes(spark, EVENT_RECORD, values) == [
        parse_in_python(value) for value in values
    ]


def test_extracts_log_payloads(spark):
    log_rows = make_line_rows(
        f"INFO {RATING_MARKER} 1|10|5.0|400\r",
        "INFO server started",
        f"INFO {RATING_MARKER}",
        f"{RATING_MARKER}a {RATING_MARKER}b",
        f"{RATING_MARKER.lower()}1|10|5.0|400",
        None,
        f"{'x' * 100_000}{RATING_MARKER}far",
    )
    payloads = extract_log_payloads(create_literal_table(spark, log_rows, LINE_SCHEMA))
    assert rows(payloads) == [(1, "1|10|5.0|400"), (3, ""), (4, "a"), (7, "far")]


def test_splits_each_line_once_without_python_udfs(spark):
    plan = get_physical_plan(
        parse_rating_events(spark.range(3).selectExpr("string(id) AS value")).where(
            "score > 3"
        )
    )
    assert plan.count("split(") == 1 and "Python" not in plan
