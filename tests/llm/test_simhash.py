"""Tests for the near-duplicate fingerprint search, checked against brute-force pairwise comparison."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm import hamming
from reelrank.llm.hamming import (
    allocate_thresholds,
    group_correlated_bits,
    find_spanning_edges,
)
from reelrank.operators.connectivity import label_components
from reelrank.session import spooled
from tests.llm import plain
from tests.support import get_physical_plan


def test_threshold_allocation_minimizes_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).exponential(size=(3, 200, 5)).cumsum(axis=2)
    thresholds = allocate_thresholds(costs)
    assert (thresholds.sum(axis=0) == 3 - 3 + 1).all() and len(
        np.unique(thresholds)
    ) == 5
    valid_allocations = [
        allocation for allocation in product(range(5), repeat=3) if sum(allocation) == 4
    ]
    for i in range(200):
        min_cost = min(
            costs[range(3), i, allocation].sum() for allocation in valid_allocations
        )
        assert costs[range(3), i, thresholds[:, i] + 1].sum() == pytest.approx(min_cost)


def test_correlated_bits_are_grouped_together():
    rng = np.random.default_rng(1)
    bits = (
        np.tile(rng.random((4000, 4)) < 0.5, 16) ^ (rng.random((4000, 64)) < 0.2)
    ).astype(float)
    bit_groups = group_correlated_bits(bits.T @ bits / len(bits), 4)
    assert sorted(map(sorted, bit_groups)) == [
        list(range(first_bit, 64, 4)) for first_bit in range(4)
    ]


@pytest.mark.parametrize("max_distance", [0, 1, 3, 5])
def test_spanning_edges_preserve_components_and_stay_sparse_with_skew_and_dense_cluster(
    spark, monkeypatch, max_distance
):
    monkeypatch.setattr(hamming, "VALUES_PER_BLOCK", 16)
    rng = np.random.default_rng(2)

    def flip_random_bits(
        values: np.ndarray, n_flips: int, n_high_bits: int = 64
    ) -> np.ndarray:
        return values ^ np.bitwise_xor.reduce(
            1 << 63 - rng.integers(n_high_bits, size=(n_flips, len(values)))
        )

    uniform_values = rng.integers(-(2**63), 2**63, 300)
    skewed_values = uniform_values >> 32 << 32
    base_values = np.concatenate([uniform_values, skewed_values, [0, -1]])
    dense_cluster = flip_random_bits(
        np.repeat(uniform_values[0], 1500), 4, n_high_bits=14
    )
    fingerprints = np.unique(
        np.concatenate(
            [
                base_values,
                dense_cluster,
                *(flip_random_bits(base_values, n_flips) for n_flips in range(1, 7)),
            ]
        )
    )

    edges = find_spanning_edges(
        spooled(spark.createDataFrame(pa.table({"bits": fingerprints}))), max_distance
    ).toArrow()
    endpoints = [np.searchsorted(fingerprints, edges[column]) for column in "ab"]
    expected = plain.hamming_components(
        dict(enumerate(fingerprints.view(np.uint64).tolist())), max_distance
    )
    assert dict(enumerate(label_components(*endpoints, len(fingerprints)))) == expected
    assert len(edges) < 3 * len(fingerprints)


def test_index_is_not_broadcast_despite_small_file_size(spark):
    fingerprints_df = spooled(spark.range(2000).selectExpr("xxhash64(id) AS bits"))
    assert "Broadcast" not in get_physical_plan(find_spanning_edges(fingerprints_df, 3))
