"""Tests for column expressions."""

import pytest
from reelrank.functions.scores import finite_or_null, is_finite
from reelrank.functions.vectors import dot


def evaluate_expression(spark, expression, dtype: str, values: list) -> list:
    input_df = spark.createDataFrame([(value,) for value in values], f"x {dtype}")
    return [row[0] for row in input_df.select(expression).collect()]


def test_finite_scores(spark):
    values = [4.0, -1e308, None, float("nan"), float("inf"), float("-inf")]
    assert evaluate_expression(spark, is_finite("x"), "double", values) == [
        True,
        True,
        None,
        False,
        False,
        False,
    ]
    assert evaluate_expression(spark, finite_or_null("x"), "double", values) == [
        4.0,
        -1e308,
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("expected_length", [0, 2, 3, 128, 500])
def test_dot_product_is_independent_of_expected_length(spark, expected_length):
    values = [[1.0, 2.0, -3.0], [0.5] * 128, None]
    assert evaluate_expression(
        spark, dot("x", "x", expected_length), "array<double>", values
    ) == [14.0, 32.0, None]
