"""Upper bounds on dot products that are much cheaper to compute than the exact products.

Most of a learned vector's norm lies along a few principal axes. A dot product is at most the dot product of the
projections onto these axes plus the product of the residual norms (Li, Chan, Yiu and Mamoulis, 2017). This holds for
any vectors and any axes; they only affect how tight the bounds are.
"""

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np

NUM_AXES = 10
_GROUPS_PER_STEP = 32
_ITEMS_PER_CHUNK = 768
_VECTORS_PER_CHUNK = 1 << 12
_MIN_GAP = 1e-3
_SPLIT_THRESHOLD_RATIO = 0.8


class QueryProjector:
    """Embeds queries so that nearby queries have high upper bounds for the same items."""

    def __init__(self, queries: np.ndarray, items: np.ndarray):
        self.axes = _select_principal_axes(queries, items)
        projected = _project_with_residual_norm(items, self.axes)
        self._typical = np.sqrt(np.square(projected).mean(axis=0))
        # A larger residual norm raises all of a query's bounds, while moving along an axis only reorders the items.
        self._effects = np.append(projected[:, :-1].std(axis=0), self._typical[-1] / 2)

    def of(self, queries: np.ndarray) -> np.ndarray:
        """Return the embeddings of the given queries."""
        projected = _project_with_residual_norm(queries, self.axes)
        norms = np.linalg.norm(projected * self._typical, axis=1, keepdims=True)
        return projected * self._effects / np.where(norms > 0, norms, 1)


class ScoreBounds:
    """Upper bounds on query-item dot products. All vectors must be finite, float32 and have a norm of at most 1."""

    def __init__(self, queries: np.ndarray, items: np.ndarray):
        self.tastes = QueryProjector(queries, items)
        self._queries, projected = _project_with_residual_norm(
            queries, self.tastes.axes
        ), _project_with_residual_norm(items, self.tastes.axes)
        # The trailing column of ones subtracts a query's threshold as part of the dot product.
        self._items = np.pad(projected, [(0, 0), (0, 1)], constant_values=1)
        self._mean = projected.mean(axis=0)
        self._spread = projected.std(axis=0)
        centered = np.ascontiguousarray((projected - self._mean).T)
        self._offsets = np.vstack([centered, np.abs(centered)])
        self._margin = 16 * (items.shape[1] + 4) * float(np.finfo(np.float32).eps)

    def appeal(self, rows: np.ndarray) -> np.ndarray:
        """Return each item's mean projected dot product with the queries at `rows`, relative to the mean item."""
        return self._queries[rows, :NUM_AXES].mean(axis=0) @ self._offsets[:NUM_AXES]

    def demands(self, thresholds: np.ndarray) -> np.ndarray:
        """Embed the queries so that the same items may reach the thresholds of nearby queries."""
        return self._scaled(self._queries, thresholds)[0] * self._spread

    def may_reach(
        self, groups: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query indices, candidate item indices) for each group of (query indices, thresholds).

        An item is pruned only if it is guaranteed to score below every query's threshold. A bounding box around the
        queries prunes most items for the whole group, and only the rest get pairwise bounds. A group is split in
        half if that leaves substantially fewer candidates per half.
        """
        for batch in batched(groups, _GROUPS_PER_STEP):
            scaled = [
                self._scaled(self._queries[rows], thresholds)
                for rows, thresholds in batch
            ]
            low, high = (
                np.array([agg(weights, axis=0) for weights, _, _ in scaled])
                for agg in (np.min, np.max)
            )
            batch_bounds = np.hstack([high + low, high - low]) / 2 @ self._offsets
            for (rows, thresholds), (weights, gaps, scales), box_bounds in zip(
                batch, scaled, batch_bounds
            ):
                candidates = np.flatnonzero(
                    box_bounds >= gaps.min() - 2 * self._margin * scales.max()
                )
                order = np.argsort(
                    weights[:, (weights.std(axis=0) * self._spread).argmax()]
                )
                yield from self._in_pairs(rows[order], thresholds[order], candidates)

    def _in_pairs(
        self, rows: np.ndarray, thresholds: np.ndarray, candidates: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        queries = np.column_stack([self._queries[rows], -thresholds]).astype(np.float32)
        half = len(rows) // 2
        items = self._items.take(candidates, 0)
        masks = np.empty((2, len(candidates)), bool)
        for start in range(0, len(candidates), _ITEMS_PER_CHUNK):
            chunk = slice(start, start + _ITEMS_PER_CHUNK)
            slack = queries @ items[chunk].T
            masks[:, chunk] = [
                part.max(axis=0, initial=-1) >= -self._margin
                for part in (slack[:half], slack[half:])
            ]
        unpruned = candidates[masks.any(axis=0)]
        if not half or masks.sum() >= 2 * _SPLIT_THRESHOLD_RATIO * len(unpruned):
            return [(np.sort(rows), unpruned)]
        return [
            (np.sort(part), candidates[mask])
            for part, mask in zip(np.split(rows, [half]), masks)
        ]

    def _scaled(
        self, projected: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the scaled queries, the scaled gaps and the scale factors.

        A gap is a query's threshold minus its bound for the mean item. Large positive gaps are normalized to 1.
        """
        gaps = thresholds.astype(np.float32) - projected @ self._mean
        scales = 1 / np.maximum(
            gaps, np.linalg.norm(projected * self._spread, axis=1) / 2 + _MIN_GAP
        )
        return projected * scales[:, None], gaps * scales, scales


def _select_principal_axes(queries: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Return the principal axes of the queries or the items, whichever minimize the product of residual energies."""
    moments = [(matrix.T @ matrix).astype(np.float64) for matrix in (queries, items)]
    bases = [np.linalg.eigh(moment).eigenvectors[:, -NUM_AXES:] for moment in moments]
    residuals = [
        np.prod(
            [moment.trace() - (axes.T @ moment @ axes).trace() for moment in moments]
        )
        for axes in bases
    ]
    return bases[np.argmin(residuals)].astype(np.float32)


def _project_with_residual_norm(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Project each vector onto the axes and append the norm of its residual."""
    projected = np.empty((len(vectors), axes.shape[1] + 1), np.float32)
    for start in range(0, len(vectors), _VECTORS_PER_CHUNK):
        chunk = slice(start, start + _VECTORS_PER_CHUNK)
        coords = vectors[chunk] @ axes
        projected[chunk] = np.column_stack(
            [coords, np.linalg.norm(vectors[chunk] - coords @ axes.T, axis=1)]
        )
    return projected
