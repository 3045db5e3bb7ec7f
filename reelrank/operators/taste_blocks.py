"""Partition queries into blocks of similar vectors that share a small set of candidate items.

The block boundaries and the selection of seed items, which are searched first, are fitted on samples of bounded size.
They affect only partitioning and search order, never the results.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, rand

from reelrank.operators.matrices import to_matrix
from reelrank.operators.score_bounds import QueryProjector
from reelrank.session import spooled

_SAMPLED_QUERIES = 1 << 14
_SAMPLED_ITEMS = 1 << 12
_PROBE_SAMPLE_SIZE = 1 << 9
_MAX_REGIONS = 64
# Maximum per-id offset added to each point, so that identical vectors can be split across regions.
_JITTER = 1e-5

# Maps each range of regions to (dimension, threshold). Points at or above the threshold go to its upper half.
_Splits = dict[range, tuple[int, float]]


def partition_queries(
    queries: DataFrame, items: DataFrame, n_queries: int, n_items: int, min_blocks: int
) -> tuple[DataFrame, int]:
    """Partition the queries into at least `min_blocks` blocks of roughly equal size.

    Returns a materialized table (id, features, down), where `down` is the block index, and the number of blocks.
    """
    blocks_per_region = ceil(min_blocks / _MAX_REGIONS)
    regions = range(ceil(min_blocks / blocks_per_region))
    hashed_queries = queries.selectExpr(
        "bigint(id) AS id",
        "cast(features AS array<double>) AS features",
        "hash(id) AS code",
    )
    query_sample = _sample_vectors(hashed_queries, n_queries, _SAMPLED_QUERIES)
    item_sample = _sample_vectors(items, n_items, _SAMPLED_ITEMS)
    projector = QueryProjector(
        _scale_to_unit_range(query_sample, axis=1),
        _scale_to_unit_range(item_sample, axis=None),
    )
    splits = _fit_splits(_project_queries(query_sample, projector), regions)

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            block_ids = (
                _assign_regions(_project_queries(batch, projector), regions, splits)
                * blocks_per_region
                + batch["code"].to_numpy() % blocks_per_region
            )
            yield batch.select(["id", "features"]).append_column(
                "down", pa.array(block_ids)
            )

    return (
        spooled(
            hashed_queries.mapInArrow(
                assign_blocks, "id bigint, features array<double>, down bigint"
            )
        ),
        len(regions) * blocks_per_region,
    )


def select_seed_items(
    queries: DataFrame, items: DataFrame, n_queries: int, n_items: int, max_seeds: int
) -> np.ndarray:
    """Return the distinct ids of up to `max_seeds` items that score furthest above a sampled query's median score.

    These items appear in most result lists, so searching them first sets high pruning thresholds for the rest.
    """
    probes = _scale_to_unit_range(
        _sample_vectors(queries, n_queries, _PROBE_SAMPLE_SIZE), axis=1
    ).astype(np.float64)
    item_sample = _sample_vectors(items, n_items, _SAMPLED_ITEMS)
    p10, median, p90 = np.quantile(
        _to_finite_matrix(item_sample) @ probes.T, [0.1, 0.5, 0.9], axis=0
    )
    spread = np.where(p90 > p10, p90 - p10, 1)
    weights = probes.T / spread
    offsets = median / spread

    def compute_seed_scores(vectors: pa.Table | pa.RecordBatch) -> np.ndarray:
        chunks = np.array_split(
            _to_finite_matrix(vectors), ceil(len(vectors) / _PROBE_SAMPLE_SIZE)
        )
        return np.concatenate(
            [(chunk @ weights - offsets).max(axis=1) for chunk in chunks]
        )

    min_seed_score = np.quantile(
        compute_seed_scores(item_sample), max(0, 1 - 2 * max_seeds / n_items)
    )

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            seed_scores = compute_seed_scores(batch)
            yield pa.record_batch({"id": batch["id"], "lead": seed_scores}).filter(
                seed_scores >= min_seed_score
            )

    candidates = items.selectExpr("bigint(id) AS id", "features").mapInArrow(
        filter_candidates, "id bigint, lead double"
    )
    return np.unique(
        candidates.dropna()
        .orderBy(desc("lead"), "id")
        .limit(max_seeds)
        .toArrow()["id"]
        .to_numpy()
    )


def _sample_vectors(vectors: DataFrame, n_vectors: int, sample_size: int) -> pa.Table:
    return vectors.where(rand(0) < sample_size / n_vectors).toArrow()


def _to_finite_matrix(vectors: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.nan_to_num(to_matrix(vectors["features"]), posinf=0, neginf=0)


def _scale_to_unit_range(
    vectors: pa.Table | pa.RecordBatch, axis: int | None
) -> np.ndarray:
    """Scale vectors to finite values in [-1, 1], globally if `axis` is None or per vector if it is 1."""
    matrix = _to_finite_matrix(vectors)
    scale = np.abs(matrix).max(axis=axis, keepdims=True)
    return (matrix / np.where(scale > 0, scale, 1)).astype(np.float32)


def _project_queries(
    queries: pa.Table | pa.RecordBatch, projector: QueryProjector
) -> np.ndarray:
    return projector.of(_scale_to_unit_range(queries, axis=1)) + queries[
        "code"
    ].to_numpy()[:, None] * (_JITTER / 2**31)


def _fit_splits(points: np.ndarray, regions: range) -> _Splits:
    half = len(regions) // 2
    if not half or not len(points):
        return {}
    split_dim = int(points.var(axis=0).argmax())
    threshold = float(np.quantile(points[:, split_dim], half / len(regions)))
    is_upper = points[:, split_dim] >= threshold
    return (
        {regions: (split_dim, threshold)}
        | _fit_splits(points[~is_upper], regions[:half])
        | _fit_splits(points[is_upper], regions[half:])
    )


def _assign_regions(points: np.ndarray, regions: range, splits: _Splits) -> np.ndarray:
    region_ids = np.full(len(points), regions[0])
    half = len(regions) // 2
    if regions in splits:
        split_dim, threshold = splits[regions]
        is_upper = points[:, split_dim] >= threshold
        region_ids[~is_upper] = _assign_regions(
            points[~is_upper], regions[:half], splits
        )
        region_ids[is_upper] = _assign_regions(points[is_upper], regions[half:], splits)
    return region_ids
