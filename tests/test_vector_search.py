"""Tests for exact vector search against hand-computed and brute-force results."""

from math import inf

import numpy as np
import pyarrow as pa
import pytest

from reelrank.layouts import MOVIE_FACTORS, USER_FACTORS
from reelrank.operators import taste_blocks, tile_kernel, tiles
from reelrank.operators.matrices import to_lists, to_matrix
from reelrank.operators.similarity import build_similarity_lists, find_similar_pairs
from reelrank.operators.taste_blocks import partition_queries
from reelrank.operators.tile_kernel import MATCHES_PER_PART, MatchCriteria, Tile
from reelrank.operators.tiles import count_matches, find_match_lists
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    rows,
    measure_peak_memory,
)

MOVIE_VECTORS = {
    1: [1, 0],
    2: [4, 3],
    3: [3, 4],
    4: [0, 1],
    5: [12, 5],
    7: [0, 0],
    99: [-2, 0],
}
USER_VECTORS = {1: [1, 0], 2: [0, 1], 3: [-1, 1], 4: [-1, -1]}
VECTOR_SCHEMA = "id long, features array<double>"


def table(spark, vectors: dict, schema: str = VECTOR_SCHEMA):
    return spark.createDataFrame(
        [(key, [float(x) for x in vector]) for key, vector in vectors.items()], schema
    )


def test_similar_pairs_exclude_cosine_equal_to_threshold(spark):
    expected = [
        (1, 2, 0.8),
        (1, 5, 12 / 13),
        (2, 3, 0.96),
        (2, 5, 63 / 65),
        (3, 4, 0.8),
        (3, 5, 56 / 65),
    ]
    pairs_df = find_similar_pairs(table(spark, MOVIE_VECTORS, MOVIE_FACTORS.schema))
    assert_rows_equal(
        rows(pairs_df), expected + [(b, a, sim) for a, b, sim in expected]
    )
    assert "NestedLoop" not in get_physical_plan(
        pairs_df
    ) and "Cartesian" not in get_physical_plan(pairs_df)


@pytest.fixture(scope="module")
def hard_case():
    """Return queries, items and exclusions. Integer vectors give exact scores, some indistinguishable in float32."""
    rng = np.random.default_rng(6)
    queries = rng.integers(-9, 10, (40, 6))
    items = rng.integers(-9, 10, (150, 6))
    queries[0], items[0] = 0, 0
    items[1::3] = items[1] * 10**9
    items[2::6] += 10**9
    excluded = {(1, item) for item in range(148)} | set(
        zip(range(40), range(1, 150, 3))
    )
    return queries, items, excluded


@pytest.mark.parametrize("decimals", [None, 2])
def test_long_similarity_lists_avoid_shuffling_entries_for_low_dimensional_vectors(
    spark, monkeypatch, decimals
):
    vectors = np.random.default_rng(11).normal(size=(2100, 10))
    vectors[0], vectors[1::100] = 0, vectors[1]
    vectors_df = table(spark, dict(enumerate(vectors)), MOVIE_FACTORS.schema)
    monkeypatch.setattr(tiles, "MAX_BLOCK", 600)
    lists_df = build_similarity_lists(vectors_df, decimals=decimals)
    assert "collect_list" not in get_physical_plan(lists_df)
    monkeypatch.setattr(tiles, "MAX_NUMBERS_PER_STRIP", vectors.size // 2)
    merged_df = build_similarity_lists(vectors_df, decimals=decimals)
    assert "collect_list" in get_physical_plan(merged_df) and rows(lists_df) == rows(
        merged_df
    )


def test_tile_of_duplicate_vectors_scores_each_pair_once_in_bounded_batches():
    duplicates = pa.table(
        {"id": range(5000), "item": range(5000), "features": [[1.0, 2.0]] * 5000}
    )
    tile = Tile(
        duplicates,
        duplicates,
        duplicates[:0],
        MatchCriteria(cosine=True, above=0.6),
        diagonal=True,
        cell=0,
    )
    batch_sizes = [len(batch) for batch in tile.pairs()]
    assert (
        sum(batch_sizes) == 5000 * 4999 // 2
        and max(batch_sizes) <= 2 * MATCHES_PER_PART
    )


def test_split_by_role_sorts_without_retaining_input_batches():
    ids = np.random.default_rng(5).permutation(30_000)
    baseline_bytes = pa.total_allocated_bytes()
    allocated_bytes = []

    def generate_batches():
        for batch_ids in np.split(ids, 30):
            allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)
            features = pa.array(np.outer(batch_ids, np.ones(50)).tolist())
            yield pa.record_batch(
                {
                    "role": batch_ids % 3,
                    "id": batch_ids,
                    "item": -batch_ids,
                    "features": features,
                }
            )

    *vector_tables, excluded = tiles._split_by_role(generate_batches())
    for role, vectors in enumerate(vector_tables):
        assert (
            vectors["id"].to_pylist()
            == to_matrix(vectors["features"])[:, -1].tolist()
            == list(range(role, 30_000, 3))
        )
    assert sorted(excluded["item"].to_pylist()) == list(range(-29_999, 0, 3))
    assert max(allocated_bytes) < 30_000 * 50 * 8 / 5


def test_tile_copies_vectors_in_single_precision_only():
    vectors = np.random.default_rng(13).normal(size=(30_000, 50))
    vector_table = pa.table(
        {"id": range(30_000), "item": range(30_000), "features": to_lists(vectors)}
    )
    _, peak_bytes = measure_peak_memory(
        lambda: Tile(
            vector_table,
            vector_table,
            vector_table[:0],
            MatchCriteria(cosine=True),
            diagonal=False,
            cell=0,
        )
    )
    assert peak_bytes < 1.5 * vectors.nbytes


def test_counts_duplicate_items_without_sorted_copy_of_block():
    vectors = np.tile(np.random.default_rng(14).normal(size=(10_000, 50)), (3, 1))
    prior_counts, peak_bytes = measure_peak_memory(
        lambda: tile_kernel._count_prior_duplicates(vectors)
    )
    assert (
        prior_counts.tolist() == [0] * 10_000 + [1] * 10_000 + [2] * 10_000
        and peak_bytes < vectors.nbytes / 2
    )


def test_pruning_low_norm_items_preserves_top_k():
    rng = np.random.default_rng(8)
    users = rng.normal(size=(50, 4))
    movies = rng.normal(size=(20_000, 4)) * rng.lognormal(0, 0.3, (20_000, 1))
    queries, items = (
        pa.table({"id": range(len(matrix)), "features": to_lists(matrix)})
        for matrix in (users, movies)
    )
    tile = Tile(
        queries,
        items,
        pa.table({"id": [-1], "item": [-1]}),
        MatchCriteria(above=0.0, top=10),
        diagonal=False,
        cell=0,
    )
    [(_, top_items, _)] = tile.scored()
    assert top_items.tolist() == np.argsort(-users @ movies.T)[:, :10].ravel().tolist()


@pytest.fixture
def learned() -> tuple[np.ndarray, np.ndarray]:
    """Return integer-valued factors for users (roughly rank 3) and movies (random), with zeros and duplicates."""
    rng = np.random.default_rng(10)
    users = (rng.integers(-3, 4, (9000, 3)) + [20, 0, 0]) @ rng.choice([-1, 1], (3, 24))
    users = users + rng.integers(-1, 2, users.shape)
    movies = rng.integers(-9, 10, (9000, 24))
    users[0], movies[0], movies[1::300] = 0, 0, 9 * np.sign(users[1])
    return users.astype(float), movies.astype(float)


def run_pruned_search(
    monkeypatch, queries, items, criteria: MatchCriteria, excluded=((-1, -1),)
) -> tuple[list, float]:
    """Search one tile and return its ranked (query, item) pairs and the fraction of all pairs that were scored."""
    scored_counts = []
    original_patches = Tile._patches

    def spy_patches(*args):
        for columns, approx_scores in original_patches(*args):
            scored_counts.append(approx_scores.size)
            yield columns, approx_scores

    monkeypatch.setattr(Tile, "_patches", spy_patches)
    vector_tables = (
        pa.table({"id": range(len(matrix)), "features": to_lists(matrix)})
        for matrix in (queries, items)
    )
    tile = Tile(
        *vector_tables,
        pa.table(list(np.array(excluded).T), ["id", "item"]),
        criteria,
        diagonal=False,
        cell=0,
    )
    matches = pa.Table.from_batches(tile.pairs()).sort_by("id").to_pydict()
    return list(zip(matches["id"], matches["item"])), sum(scored_counts) / (
        len(queries) * len(items)
    )


def get_top_ten_pairs(scores: np.ndarray, threshold: float) -> list[tuple]:
    top_items = np.argsort(-scores, kind="stable")[:, :10].tolist()
    return [
        (query, item)
        for query, items in enumerate(top_items)
        for item in items
        if scores[query, item] > threshold
    ]


def test_top_k_search_prunes_most_movies_before_scoring(monkeypatch, learned):
    users, movies = learned
    matches, scored_fraction = run_pruned_search(
        monkeypatch, users[:500], movies, MatchCriteria(above=0.0, top=10)
    )
    assert (
        matches == get_top_ten_pairs(users[:500] @ movies.T, 0)
        and scored_fraction < 0.3
    )


def test_excluded_users_do_not_cause_valid_matches_to_be_pruned(monkeypatch, learned):
    users, movies = learned
    scores = movies[:1000] @ users.T
    excluded = get_top_ten_pairs(scores, -inf)
    scores[tuple(np.array(excluded).T)] = -inf
    matches, scored_fraction = run_pruned_search(
        monkeypatch, movies[:1000], users, MatchCriteria(above=0.0, top=10), excluded
    )
    assert matches == get_top_ten_pairs(scores, 0) and scored_fraction < 0.7


def test_exclusion_lookup_for_query_subset_avoids_full_scan():
    vector_table = pa.table({"id": range(900), "features": [[1.0]] * 900})
    pairs = np.argwhere(
        np.random.default_rng(12).random((900, 900)) < np.linspace(0, 1, 900)[:, None]
    )
    tile = Tile(
        vector_table,
        vector_table,
        pa.table(list(pairs.T), ["id", "item"]),
        MatchCriteria(top=1),
        diagonal=False,
        cell=0,
    )
    query_ids = np.array([0, 300, 899])
    (positions, items), peak_bytes = measure_peak_memory(
        lambda: tile._excluded(query_ids)
    )
    assert np.array_equal(
        np.column_stack([query_ids[positions], items]),
        pairs[np.isin(pairs[:, 0], query_ids)],
    )
    assert peak_bytes < len(pairs)


def test_pruning_bounds_preserve_ties_after_rounding(monkeypatch, learned):
    vectors = learned[0][1:]
    norms = np.linalg.norm(vectors, axis=1)
    cosines = np.floor(
        vectors[:300] @ vectors.T / np.outer(norms[:300], norms) * 100 + 0.5
    )
    np.fill_diagonal(cosines, -inf)
    matches, _ = run_pruned_search(
        monkeypatch,
        vectors[:300],
        vectors,
        MatchCriteria(cosine=True, top=10, decimals=2),
    )
    assert matches == get_top_ten_pairs(cosines, -inf)


def test_top_k_from_earlier_blocks_improves_pruning_and_preserves_ties(
    monkeypatch, learned
):
    users = learned[0][:500]
    movies = np.vstack([np.roll(learned[1], shift, axis=1) for shift in (0, 1, 2, 0)])
    criteria = MatchCriteria(above=0.0, top=10)
    id_blocks = np.split(np.arange(len(movies)), 4)[::-1]
    scored_counts = []
    original_patches = Tile._patches

    def spy_patches(tile, query_indices, columns):
        scored_counts.append(len(query_indices) * len(columns))
        return original_patches(tile, query_indices, columns)

    monkeypatch.setattr(Tile, "_patches", spy_patches)
    queries = pa.table({"id": range(500), "features": to_lists(users)})
    no_exclusions = pa.table({"id": [-1], "item": [-1]})
    item_blocks = [
        (pa.table({"id": ids, "features": to_lists(movies[ids])}), no_exclusions)
        for ids in id_blocks
    ]
    top_k = tile_kernel.find_top_k_across_blocks(
        queries, item_blocks, criteria
    ).to_pylist()
    assert [
        (row["id"], entry["item"]) for row in top_k for entry in row["recs"]
    ] == get_top_ten_pairs(users @ movies.T, 0)
    sequential_count = sum(scored_counts)
    for block in item_blocks:
        tile_kernel.find_top_k_across_blocks(queries, [block], criteria)
    assert sequential_count < 0.7 * (sum(scored_counts) - sequential_count)


def test_seed_items_cover_most_top_k_results(spark, learned):
    users, movies = learned[0][:500], learned[1]
    vector_dfs = table(spark, dict(enumerate(users))), table(
        spark, dict(enumerate(movies))
    )
    seed_items = taste_blocks.select_seed_items(
        *vector_dfs, len(users), len(movies), 400
    )
    top_items = [movie for _, movie in get_top_ten_pairs(users @ movies.T, 0)]
    assert len(seed_items) == 400 and np.isin(top_items, seed_items).mean() > 0.95


def test_unlisted_items_raise_top_k_threshold_but_are_not_returned():
    queries = pa.table({"id": [1], "features": [[1.0]]})
    no_exclusions = pa.table({"id": [-1], "item": [-1]})
    item_blocks = [
        (
            pa.table({"id": ids, "features": [[float(item_id)] for item_id in ids]}),
            no_exclusions,
        )
        for ids in ([5, 7], [1, 4, 6])
    ]
    top_k = tile_kernel.find_top_k_across_blocks(
        queries, item_blocks, MatchCriteria(top=3), unlisted=[5, 7]
    )
    assert top_k.to_pylist() == [{"id": 1, "recs": [{"item": 6, "r": 6.0}]}]


def test_partition_queries_avoids_skew_from_duplicate_vectors(spark):
    users_df = spark.range(3000).selectExpr(
        "id", "array(1D, if(id % 10 = 0, sin(id), 2D)) AS features"
    )
    partitioned_df, num_blocks = partition_queries(
        users_df, table(spark, MOVIE_VECTORS), 3000, len(MOVIE_VECTORS), 6
    )
    block_sizes = rows(partitioned_df.groupBy("down").count())
    assert num_blocks == len(block_sizes) == 6 and all(
        450 < size < 550 for _, size in block_sizes
    )


def test_match_counts_equal_brute_force(spark, hard_case):
    queries, items, excluded = hard_case
    positive_mask = queries @ items.T > 0
    expected = [
        (q, row.sum(), sum(row[item] for query_id, item in excluded if query_id == q))
        for q, row in enumerate(positive_mask)
    ]
    vector_dfs = table(spark, dict(enumerate(queries))), table(
        spark, dict(enumerate(items))
    )
    counts_df = count_matches(
        *vector_dfs,
        MatchCriteria(above=0.0),
        spark.createDataFrame(list(excluded), "a long, b long"),
    )
    assert rows(counts_df) == expected


def test_empty_item_table_returns_no_matches(spark):
    assert find_match_lists(
        table(spark, USER_VECTORS), table(spark, {}), MatchCriteria(top=3)
    ).isEmpty()
