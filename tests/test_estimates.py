"""Tests for approximate jobs and clustering, checked against exact results."""

import numpy as np
import pyarrow as pa
import pytest

from reelrank.layouts import MOVIE_FACTORS
from reelrank.operators.clustering import cluster_movies
from reelrank.operators.matrices import to_lists
from reelrank.operators.statistics import (
    estimate_audience_sizes,
    build_audience_sketches,
)
from reelrank.plans import evaluation
from reelrank.plans.common_sql import PREDICTION_ERRORS, YEARMONTH, rank
from tests.support import connect_duckdb, rows


def make_factor_table(spark, key: str, vectors: np.ndarray):
    return spark.createDataFrame(
        pa.table({key: range(len(vectors)), "features": to_lists(vectors)})
    )


def assert_high_pair_recall(
    approx_pairs: list[tuple], exact_pairs: list[tuple]
) -> None:
    approx_sims, exact_sims = (
        {(a, b): sim for a, b, sim in pairs} for pairs in (approx_pairs, exact_pairs)
    )
    assert len(approx_sims) == len(approx_pairs) >= 0.9 * len(exact_pairs) > 0
    assert all(
        abs(sim - exact_sims[a, b]) < 1e-12 and approx_sims[b, a] == sim
        for (a, b), sim in approx_sims.items()
    )
    high_similarity_pairs = [pair for pair, sim in exact_sims.items() if sim > 0.9]
    assert sum(pair in approx_sims for pair in high_similarity_pairs) >= 0.98 * len(
        high_similarity_pairs
    )


def test_high_cardinality_audience_sketch_is_compact_and_ignores_duplicates(spark):
    ratings = spark.range(300_000).selectExpr(
        "id % 200000 AS uid", "1L AS mid", "id % 3 * 40000000 AS ts"
    )
    sketches = build_audience_sketches(ratings, 12)
    assert sketches.selectExpr("max(length(sketch))").first()[0] < 33_000
    estimates = rows(estimate_audience_sizes(sketches, 12).select("period", "raters"))
    assert dict(estimates) == pytest.approx(
        {"1970": 1e5, "1971": 1e5, "1972": 1e5, "all": 2e5}, rel=0.05
    )
    sketches_from_duplicates = build_audience_sketches(
        ratings.union(ratings).repartition(5), 12
    )
    assert (
        rows(
            estimate_audience_sizes(sketches_from_duplicates, 12).select(
                "period", "raters"
            )
        )
        == estimates
    )


def test_approx_quantiles_have_rank_error_within_half_a_percent(spark, tables):
    estimates = evaluation.approx_error_quantiles(spark, tables).collect()
    errors_by_month = dict(
        connect_duckdb(tables)
        .sql(
            f"SELECT {YEARMONTH}, list(abs(error)) FROM {PREDICTION_ERRORS} GROUP BY ALL"
        )
        .fetchall()
    )
    assert {row.yearmonth: row.n for row in estimates} == {
        month: len(errors) for month, errors in errors_by_month.items()
    }
    for row in estimates:
        errors = np.array(errors_by_month[row.yearmonth])
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert np.mean(errors <= value + 1e-12) >= quantile - 0.005
            assert np.mean(errors < value - 1e-12) <= quantile + 0.005


def test_clustering_with_fewer_distinct_directions_than_clusters(spark):
    input_rows = [(1, [1.0, 0.0]), (2, [3.0, 0.0]), (3, [0.0, 2.0]), (4, [0.0, 0.0])]
    assignments_df, _ = cluster_movies(
        spark.createDataFrame(input_rows, MOVIE_FACTORS.schema), 20, seed=42
    )
    assert rows(assignments_df) == [(1, 1, 0.0), (2, 1, 0.0), (3, 3, 0.0)]
