"""Per-tile kernel for vector search: multiply the query and item matrices and keep the matches."""

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise, starmap
from math import ceil, inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.operators.matrices import ENTRIES_PER_SLICE, to_matrix
from reelrank.operators.score_bounds import NUM_AXES, ScoreBounds

# A patch (submatrix of scores) of this shape fits in the CPU cache.
_PATCH_HEIGHT, _PATCH_WIDTH = 512, 2048
_PAIRS_PER_CHUNK = 1 << 13
_VECTORS_PER_CHUNK = 1 << 11
_QUERY_GROUP_SIZE = 128
# Pruning is only worthwhile with at least this many items. The most promising ones seed the score thresholds.
MIN_ITEMS_FOR_PRUNING = 8192
_NUM_SEED_ITEMS = 512
MAX_TOP_K_FOR_PRUNING = _NUM_SEED_ITEMS // 4
# A task flushes its buffer at this many matches, which is about 50 MB including one extra patch.
MATCHES_PER_PART = 1 << 20

# Parallel arrays of the queries, items and scores of a set of matches.
MatchArrays = tuple[np.ndarray, np.ndarray, np.ndarray]
_EMPTY_MATCHES = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)


@dataclass(frozen=True)
class MatchCriteria:
    """Criteria that determine which items match a query.

    Attributes:
        cosine: Score by cosine similarity instead of dot product. Zero vectors must have been removed, and a query
            does not match the item with its own id.
        above: Only scores strictly above this threshold match.
        top: Keep the top k matches per query, breaking ties by smaller id, or all matches if None.
        decimals: Round scores half-up to this many decimal places before ranking them.
        patience: Early stopping factor, used with `top`. A query stops once increasing the number of scanned items
            by this factor leaves its results unchanged. The search is then approximate and can miss matches.
    """

    cosine: bool = False
    above: float = -inf
    top: int | None = None
    decimals: int | None = None
    patience: int | None = None


class Tile:
    """One block of queries scored against one block of items, both sorted by id.

    A fast single-precision product, scaled into [-1, 1], selects candidate pairs, with a margin that covers its
    error. Candidates are then rescored in double precision in a fixed order, so that results, including ties,
    do not depend on the tiling. If `diagonal` is set, both blocks are the same and each pair is considered once.
    """

    def __init__(
        self,
        queries: pa.Table,
        items: pa.Table,
        excluded: pa.Table,
        match: MatchCriteria,
        diagonal: bool,
        cell: int,
    ):
        self._match = match
        self._diagonal = diagonal
        self.cell = cell
        self._query_ids = queries["id"].to_numpy()
        self._item_ids = items["id"].to_numpy()
        self.queries = to_matrix(queries["features"])
        self.items = to_matrix(items["features"])
        self._query_norms, self._item_norms = _compute_norms(
            self.queries
        ), _compute_norms(self.items)

        query_scale = np.where(self._query_norms > 0, self._query_norms, 1.0)
        item_scale = (
            self._item_norms[:, None] if match.cosine else self._item_norms.max() or 1.0
        )
        self._rough_queries = _scale_to_float32(self.queries, query_scale[:, None])
        self._rough_items = _scale_to_float32(self.items, item_scale)
        self._rough_lengths = _compute_norms(self._rough_items)
        self._margin = (self.items.shape[1] + 4) * float(np.finfo(np.float32).eps)
        self._rough_unit = (
            np.ones(len(queries)) if match.cosine else query_scale * item_scale
        )
        # A zero vector scores exactly 0 against every item, so its threshold check needs no rescoring.
        thresholds = np.where(
            self._query_norms > 0,
            match.above / self._rough_unit,
            inf if match.above >= 0 else -inf,
        )
        self._rough_floor = thresholds.clip(-2, 2).astype(np.float32)
        self._has_bars = np.zeros(len(queries), bool)

        self_match_ids = self._query_ids if match.cosine else self._query_ids[:0]
        rows = _find_indices(
            np.concatenate([excluded["id"].to_numpy(), self_match_ids]), queries["id"]
        )
        columns = _find_indices(
            np.concatenate([excluded["item"].to_numpy(), self_match_ids]), items["id"]
        )
        flat_indices = np.sort(
            (rows * len(items) + columns)[(rows >= 0) & (columns >= 0)]
        )
        self._excluded_rows, self._excluded_columns = np.divmod(
            flat_indices, len(items)
        )
        self._excluded_starts = np.searchsorted(
            self._excluded_rows, np.arange(len(queries) + 1)
        )

    def raise_bars(self, scores: np.ndarray) -> None:
        """Raise the pruning thresholds to skip items that cannot tie each query's score (-inf for no threshold)."""
        thresholds = scores / self._rough_unit - self._slack(np.arange(len(scores)))
        self._rough_floor = np.fmax(self._rough_floor, thresholds.clip(-2, 2)).astype(
            np.float32
        )
        self._has_bars = scores > -inf

    def scored(self) -> Iterator[MatchArrays]:
        """Yield matches by index in bounded batches. With `top`, each query's matches are contiguous and ranked."""
        top = self._match.top
        all_columns = np.arange(len(self.items))
        if top is None:
            for rows in self._groups(None):
                yield from self._exact_matches(
                    rows, all_columns[rows[0] + 1 :] if self._diagonal else all_columns
                )
            return
        prior_duplicates = _count_prior_duplicates(self.items)
        if self._can_sift():
            bounds = ScoreBounds(self._rough_queries, self._rough_items)
            candidate_groups = bounds.may_reach(
                (rows, self._bars(rows, bounds)) for rows in self._groups(bounds)
            )
        else:
            candidate_groups = ((rows, all_columns) for rows in self._groups(None))
        for rows, columns in candidate_groups:
            # Among duplicate item vectors, only the first `top` that a query does not exclude can be in its results.
            max_excluded = np.bincount(self._excluded(rows)[0], minlength=1).max()
            columns = columns[prior_duplicates[columns] < top + max_excluded]
            yield (
                self._best_with_patience(rows, columns)
                if self._match.patience
                else self._best(rows, columns)
            )

    def pairs(self) -> Iterator[pa.RecordBatch]:
        """Return the matches as batches of (id, item, r)."""
        return starmap(self.as_pairs, self.scored())

    def as_pairs(
        self, rows: np.ndarray, columns: np.ndarray, scores: np.ndarray
    ) -> pa.RecordBatch:
        """Map row and column indices to ids and return a batch of (id, item, r)."""
        return pa.record_batch(
            {"id": self._query_ids[rows], "item": self._item_ids[columns], "r": scores}
        )

    def lists(self) -> Iterator[pa.RecordBatch]:
        """Yield the matches as (id, recs). Without `top`, a query's list may be split into partial lists."""
        for rows, columns, scores in self.scored():
            yield to_list_batch(self._query_ids[rows], self._item_ids[columns], scores)

    def whole_lists(self) -> Iterator[pa.RecordBatch]:
        """Yield complete lists, best first, for a search without `top`. Pending matches are stored in a bitmap."""
        for row_block in self._bands():
            thresholds, patches = self._rough_floor[
                row_block, None
            ] - self._margin, self._patches(row_block, np.arange(len(self.items)))
            candidate_bitmap = np.hstack(
                [
                    np.packbits(approx_scores > thresholds, axis=1)
                    for _, approx_scores in patches
                ]
            )
            sizes = np.bitwise_count(candidate_bitmap).sum(axis=1, dtype=np.int64)
            split_indices = (
                np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // ENTRIES_PER_SLICE))
                + 1
            )
            for slice_rows, bits in zip(
                np.split(row_block, split_indices),
                np.split(candidate_bitmap, split_indices),
            ):
                local_rows, columns = np.divmod(
                    _find_set_bits(bits.ravel()), 8 * bits.shape[1]
                )
                rows, columns, scores = self._verified(slice_rows[local_rows], columns)
                spans = pairwise([*np.searchsorted(rows, slice_rows), len(rows)])
                order = np.concatenate(
                    [
                        start + np.argsort(-scores[start:stop], kind="stable")
                        for start, stop in spans
                    ]
                )
                yield to_list_batch(
                    self._query_ids[rows], self._item_ids[columns[order]], scores[order]
                )

    def mirrored_lists(self) -> Iterator[pa.RecordBatch]:
        """Yield partial lists in both directions: query to items and item to queries."""
        for rows, columns, scores in self.scored():
            query_ids = self._query_ids[rows]
            item_ids = self._item_ids[columns]
            item_order = np.argsort(columns)
            yield to_list_batch(query_ids, item_ids, scores)
            yield to_list_batch(
                item_ids[item_order], query_ids[item_order], scores[item_order]
            )

    def counts(self) -> Iterator[pa.RecordBatch]:
        """Yield (id, n, n_excluded): how many items score above the threshold, and how many of those are excluded."""
        rows = self._excluded_rows
        columns = self._excluded_columns
        is_self_match = self._match.cosine & (
            self._query_ids[rows] == self._item_ids[columns]
        )
        n_excluded = self._count_exactly(rows[~is_self_match], columns[~is_self_match])
        n_matches = n_excluded.copy()
        for row_block in self._bands():
            thresholds = self._rough_floor[row_block, None]
            for columns, approx_scores in self._patches(
                row_block, np.arange(len(self.items))
            ):
                is_definite_match = approx_scores > thresholds + self._margin
                n_matches[row_block] += np.bitwise_count(
                    np.packbits(is_definite_match, axis=1)
                ).sum(axis=1, dtype=np.int64)
                rows, local_columns = _find_nonzero_cells(
                    (approx_scores > thresholds - self._margin) ^ is_definite_match
                )
                n_matches += self._count_exactly(
                    row_block[rows], columns[local_columns]
                )
        yield pa.record_batch(
            {"id": self._query_ids, "n": n_matches, "n_excluded": n_excluded}
        )

    def _bands(self) -> list[np.ndarray]:
        return np.array_split(
            np.arange(len(self.queries)), ceil(len(self.queries) / _PATCH_HEIGHT)
        )

    def _groups(self, bounds: ScoreBounds | None) -> Iterable[np.ndarray]:
        """Split the query rows into groups that are searched together."""
        if not bounds:
            return (
                _group_nearby_points(self._rough_queries)
                if self._match.patience
                else self._bands()
            )
        if self._has_bars.any():
            return _group_by_axis_splits(bounds.demands(self._rough_floor))
        return _group_nearby_points(bounds.tastes.of(self._rough_queries))

    def _can_sift(self) -> bool:
        """Check if pruning applies: an exact, small-k search over many items, with bounds much cheaper than scores."""
        top, (n_items, n_dims) = self._match.top, self.items.shape
        is_selective = (
            top is not None
            and top <= MAX_TOP_K_FOR_PRUNING
            and not self._match.patience
        )
        is_finite = (
            np.isfinite(self._query_norms).all() and np.isfinite(self._item_norms).all()
        )
        return (
            is_selective
            and n_items >= MIN_ITEMS_FOR_PRUNING
            and n_dims > 2 * NUM_AXES
            and is_finite
        )

    def _bars(self, rows: np.ndarray, bounds: ScoreBounds) -> np.ndarray:
        """Return, for each query in `rows`, an approximate score below which an item cannot be in its top k."""
        if not self._has_bars[rows].all():
            seed_columns = np.argpartition(bounds.appeal(rows), -_NUM_SEED_ITEMS)[
                -_NUM_SEED_ITEMS:
            ]
            approx_scores = np.hstack(
                [patch for _, patch in self._patches(rows, seed_columns)]
            )
            kth_scores = np.partition(approx_scores, -self._match.top, axis=1)[
                :, -self._match.top
            ]
            self._rough_floor[rows] = np.maximum(
                self._rough_floor[rows], kth_scores - self._slack(rows)
            )
        return self._rough_floor[rows] - self._margin

    def _slack(self, rows: np.ndarray) -> np.ndarray | float:
        """Return the tolerance within which an item with a lower approximate score can still outrank another."""
        decimals = self._match.decimals
        return 2 * self._margin + (
            0.0 if decimals is None else 10.0**-decimals / self._rough_unit[rows]
        )

    def _excluded(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the excluded pairs for the ascending `rows` as (indices into `rows`, item columns)."""
        starts = self._excluded_starts[rows]
        local_rows = np.repeat(
            np.arange(len(rows)), self._excluded_starts[rows + 1] - starts
        )
        return (
            local_rows,
            self._excluded_columns[starts[local_rows] + _rank_within_runs(local_rows)],
        )

    def _patches(
        self, rows: np.ndarray, columns: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each chunk of `columns` with its approximate scores for `rows`. Excluded pairs are set to -inf."""
        excluded_rows, excluded_columns = self._excluded(rows)
        column_positions = np.full(len(self.items), -1)
        column_positions[columns] = np.arange(len(columns))
        excluded_patches, excluded_offsets = np.divmod(
            column_positions[excluded_columns], _PATCH_WIDTH
        )
        queries = self._rough_queries[rows]
        for patch_index, start in enumerate(range(0, len(columns), _PATCH_WIDTH)):
            patch_columns = columns[start : start + _PATCH_WIDTH]
            approx_scores = queries @ self._rough_items.take(patch_columns, 0).T
            patch_exclusions = np.flatnonzero(excluded_patches == patch_index)
            approx_scores[
                excluded_rows[patch_exclusions], excluded_offsets[patch_exclusions]
            ] = -inf
            if self._diagonal and patch_columns[0] <= rows[-1]:
                approx_scores[patch_columns <= rows[:, None]] = -inf
            yield patch_columns, approx_scores

    def _exact_matches(
        self, rows: np.ndarray, columns: np.ndarray
    ) -> Iterator[MatchArrays]:
        """Yield rescored candidate pairs in bounded batches. With `top`, thresholds rise as better items are found.

        The search stops when no remaining item has a large enough norm to reach any query's threshold.
        """
        top = self._match.top
        tolerance = self._slack(rows)
        thresholds = self._rough_floor[rows] - self._margin
        top_scores = np.full((len(thresholds), top or 0), -inf, np.float32)
        max_remaining_norms = np.maximum.accumulate(
            np.append(self._rough_lengths[columns], -inf)[::-1]
        )[::-1]
        buffer, n_scanned = [], 0
        for patch_columns, approx_scores in self._patches(rows, columns):
            n_scanned += len(patch_columns)
            is_candidate = approx_scores > thresholds[:, None]
            if top is not None and np.count_nonzero(is_candidate) > top * len(rows):
                # Using only the maximum of each segment of items is safe: it can only underestimate the threshold.
                maxima = np.maximum.reduceat(
                    approx_scores,
                    np.arange(0, len(patch_columns), max(1, n_scanned // (4 * top))),
                    axis=1,
                )
                top_scores = np.sort(np.hstack([top_scores, maxima]), axis=1)[:, -top:]
                thresholds = np.maximum(
                    thresholds, top_scores[:, 0] - tolerance, dtype=np.float32
                )
                is_candidate = approx_scores > thresholds[:, None]
            local_rows, local_columns = _find_nonzero_cells(is_candidate)
            buffer.append(
                (
                    local_rows,
                    patch_columns[local_columns],
                    approx_scores[local_rows, local_columns],
                )
            )
            finished = (
                max_remaining_norms[n_scanned] + 2 * self._margin < thresholds.min()
            )
            if finished or sum(len(part[0]) for part in buffer) >= MATCHES_PER_PART:
                local_rows, candidate_columns, scores = map(
                    np.concatenate, zip(*buffer)
                )
                above_threshold, buffer = scores > thresholds[local_rows], []
                yield self._verified(
                    rows[local_rows[above_threshold]],
                    candidate_columns[above_threshold],
                )
            if finished:
                return

    def _best(
        self,
        rows: np.ndarray,
        columns: np.ndarray,
        top_matches: MatchArrays = _EMPTY_MATCHES,
    ) -> MatchArrays:
        for new_matches in self._exact_matches(
            rows, columns[np.argsort(-self._rough_lengths[columns])]
        ):
            top_matches = rank_matches(
                *map(np.concatenate, zip(top_matches, new_matches)), self._match.top
            )
        return top_matches

    def _best_with_patience(self, rows: np.ndarray, columns: np.ndarray) -> MatchArrays:
        top = self._match.top
        patience = self._match.patience
        centroid_scores = (self._rough_items @ self._rough_queries[rows].mean(axis=0))[
            columns
        ]
        columns = columns[np.argsort(-centroid_scores, kind="stable")]
        top_matches = _EMPTY_MATCHES
        start = 0
        stop = patience**2 * top
        while len(rows) and start < len(columns):
            top_matches = matched_rows, matched_columns, _ = self._best(
                rows, columns[start:stop], top_matches
            )
            n_retained = np.bincount(
                matched_rows[~np.isin(matched_columns, columns[start:stop])],
                minlength=rows[-1] + 1,
            )
            rows = rows[n_retained[rows] < top]
            start = stop
            stop = stop * patience
        return top_matches

    def _exact_scores(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        scores = np.empty(len(rows))
        for start in range(0, len(rows), _PAIRS_PER_CHUNK):
            chunk = slice(start, start + _PAIRS_PER_CHUNK)
            scores[chunk] = np.einsum(
                "ij,ij->i",
                self.queries.take(rows[chunk], 0),
                self.items.take(columns[chunk], 0),
            )
        return (
            scores / (self._query_norms[rows] * self._item_norms[columns])
            if self._match.cosine
            else scores
        )

    def _count_exactly(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        return np.bincount(
            rows[self._exact_scores(rows, columns) > self._match.above],
            minlength=len(self.queries),
        )

    def _verified(self, rows: np.ndarray, columns: np.ndarray) -> MatchArrays:
        scores = self._exact_scores(rows, columns)
        match_indices = np.flatnonzero(scores > self._match.above)
        if self._match.decimals is not None:
            scale = 10.0**self._match.decimals
            scores = np.trunc(scores * scale + np.copysign(0.5, scores)) / scale + 0.0
        return rows[match_indices], columns[match_indices], scores[match_indices]


def find_top_k_across_blocks(
    queries: pa.Table,
    blocks: Iterable[tuple[pa.Table, pa.Table]],
    match: MatchCriteria,
    unlisted: Collection[int] = (),
) -> pa.RecordBatch:
    """Return the top-k lists (id, recs) for one query block, scanning (items, excluded pairs) blocks sequentially.

    Each query's k-th best score is its pruning threshold for the next block, so progressively fewer items are scored.
    Items in `unlisted` take part in the ranking but are dropped from the output.
    """
    shape = len(queries), match.top
    top_items = np.zeros(shape, np.int64)
    top_scores = np.full(shape, -inf)
    for block, excluded in blocks:
        tile = Tile(queries, block, excluded, match, diagonal=False, cell=0)
        item_ids = block["id"].to_numpy()
        tile.raise_bars(top_scores[:, -1])
        for rows, columns, scores in tile.scored():
            matched_rows = np.unique(rows)
            current_matches = (
                np.repeat(matched_rows, match.top),
                top_items[matched_rows].ravel(),
                top_scores[matched_rows].ravel(),
            )
            _, *merged = rank_matches(
                *map(
                    np.concatenate,
                    zip(current_matches, (rows, item_ids[columns], scores)),
                ),
                match.top,
            )
            top_items[matched_rows], top_scores[matched_rows] = (
                values.reshape(-1, match.top) for values in merged
            )
        del tile, block
    output_mask = (top_scores > -inf) & ~np.isin(top_items, unlisted)
    return to_list_batch(
        np.repeat(queries["id"].to_numpy(), output_mask.sum(axis=1)),
        top_items[output_mask],
        top_scores[output_mask],
    )


def rank_matches(
    queries: np.ndarray, items: np.ndarray, scores: np.ndarray, top: int | None
) -> MatchArrays:
    """Sort matches by query, descending score and item, keeping at most `top` per query."""
    order = np.lexsort((items, -scores, queries))
    if top is not None:
        order = order[_rank_within_runs(queries[order]) < top]
    return queries[order], items[order], scores[order]


def to_list_batch(
    query_ids: np.ndarray, item_ids: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    """Build an (id, recs) batch with one row for each run of consecutive equal query ids."""
    starts = np.flatnonzero(
        np.append(len(query_ids) > 0, query_ids[1:] != query_ids[:-1])
    )
    entries = pa.StructArray.from_arrays([item_ids, scores], ["item", "r"])
    recs = pa.ListArray.from_arrays(
        np.append(starts, len(query_ids)).astype(np.int32), entries
    )
    return pa.record_batch({"id": query_ids[starts], "recs": recs})


def _group_nearby_points(points: np.ndarray) -> Iterator[np.ndarray]:
    """Yield small groups of nearby points by repeatedly bisecting along the principal axis."""
    groups = [np.arange(len(points))]
    while groups:
        rows = groups.pop()
        if len(rows) <= _QUERY_GROUP_SIZE:
            yield np.sort(rows)
        else:
            centered = points[rows] - points[rows].mean(axis=0)
            principal_axis = np.linalg.eigh(centered.T @ centered).eigenvectors[:, -1]
            groups += np.array_split(
                rows[np.argsort(centered @ principal_axis, kind="stable")], 2
            )


def _group_by_axis_splits(points: np.ndarray) -> Iterator[np.ndarray]:
    """Group points like `_group_nearby_points`, but with axis-aligned splits to keep bounding boxes small."""
    groups = [np.arange(len(points))]
    coordinates = np.ascontiguousarray(points.T)
    while groups:
        rows = groups.pop()
        if len(rows) <= _QUERY_GROUP_SIZE:
            yield np.sort(rows)
        else:
            values = coordinates.take(rows, 1)
            split_index = ceil(len(rows) / _QUERY_GROUP_SIZE) // 2 * _QUERY_GROUP_SIZE
            groups += np.split(
                rows[np.argpartition(values[values.var(axis=1).argmax()], split_index)],
                [split_index],
            )


def _split_into_chunks(values: np.ndarray) -> list[np.ndarray]:
    return np.split(values, range(_VECTORS_PER_CHUNK, len(values), _VECTORS_PER_CHUNK))


def _compute_norms(vectors: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [np.linalg.norm(chunk, axis=1) for chunk in _split_into_chunks(vectors)]
    )


def _scale_to_float32(vectors: np.ndarray, scale: np.ndarray | float) -> np.ndarray:
    """Divide in double precision and write to float32, without allocating a full float64 intermediate."""
    return np.divide(vectors, scale, out=np.empty(vectors.shape, np.float32))


def _find_indices(ids: np.ndarray, reference_ids: pa.ChunkedArray) -> np.ndarray:
    """Return the index of each id in `reference_ids`, or -1 if it is missing."""
    return pc.index_in(ids, reference_ids).fill_null(-1).to_numpy().astype(np.int64)


def _find_nonzero_cells(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of a sparse mask's true cells, bit-packing it to scan eight at a time."""
    return np.divmod(_find_set_bits(np.packbits(mask)), mask.shape[1])


def _find_set_bits(packed: np.ndarray) -> np.ndarray:
    byte_indices = np.flatnonzero(packed != 0)
    bit_indices = np.flatnonzero(np.unpackbits(packed[byte_indices]).view(bool))
    return byte_indices[bit_indices >> 3] * 8 + (bit_indices & 7)


def _rank_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def _count_prior_duplicates(vectors: np.ndarray) -> np.ndarray:
    """Count the identical vectors that precede each vector."""
    as_bytes = np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
    order = np.argsort(as_bytes, kind="stable")
    is_run_start = [
        as_bytes[current] != as_bytes[previous]
        for current, previous in zip(
            _split_into_chunks(order), _split_into_chunks(np.roll(order, 1))
        )
    ]
    return _rank_within_runs(np.cumsum(np.concatenate(is_run_start)))[np.argsort(order)]
