"""Tiled vector similarity search that avoids materializing a cross join.

Queries and items are hash-partitioned into blocks of bounded size, and each pair of a query block and an item block
forms one tile. A task multiplies a tile's two matrices and emits only the matches. Nothing that grows with the
data is broadcast, and duplicate vectors are distributed across tiles like any others, so they cause no skew.

A top-k search over several item blocks groups similar queries into the same block. One task then processes
multiple tiles of that block sequentially, starting with the seed items, which are most likely to rank. Each query's
running top k then prunes most of the remaining items.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, groupby, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, nvl

from reelrank.operators.joins import bucket_id, lookup_join
from reelrank.operators.matrices import slice_batches, to_lists, to_matrix
from reelrank.operators.taste_blocks import partition_queries, select_seed_items
from reelrank.operators.tile_kernel import (
    MAX_TOP_K_FOR_PRUNING,
    MatchCriteria,
    Tile,
    find_top_k_across_blocks,
)
from reelrank.session import materialize_and_count, create_literal_table, spooled

MAX_BLOCK = 65_536
# Roughly the number of values in both blocks of a full tile at rank 50.
MAX_NUMBERS_PER_STRIP = 6 << 20
MAX_SEQUENTIAL_TILES = 16
MIN_TILE_PAIRS = 1 << 18
MAX_EXCLUDED_PER_TILE = 1 << 21
LISTS_SCHEMA = "id bigint, recs array<struct<item: bigint, r: double>>"
PAIRS_SCHEMA = "id bigint, item bigint, r double"

# With early stopping (`patience`), results depend on the tiling, so the tiling must not depend on cluster size.
_FIXED_CORES = 8
_QUERY, _ITEM, _EXCLUDED = range(3)
_QUERIES_TURN, _FAVORITES_TURN = -2, -1


def find_match_lists(
    queries: DataFrame,
    items: DataFrame,
    match: MatchCriteria,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Return (id, recs) with each query's matches as a list of (item, r), best first. Unmatched queries are omitted.

    `queries` and `items` have columns (id, features), and `excluded` holds distinct (query, item) pairs to skip.
    """
    tiling = Tiling(queries, items, excluded, _FIXED_CORES if match.patience else None)
    if (
        match.top
        and match.top <= MAX_TOP_K_FOR_PRUNING
        and not match.patience
        and tiling.has_turns
    ):
        return tiling.best_in_turns(match)
    partial_lists = tiling.apply(Tile.lists, LISTS_SCHEMA, match)
    return (
        partial_lists
        if match.top is not None and tiling.keeps_queries_whole
        else merge_partial_lists(partial_lists, match.top)
    )


def find_match_pairs(
    queries: DataFrame, items: DataFrame, match: MatchCriteria
) -> DataFrame:
    """Return the matches of `find_match_lists` as (id, item, r) rows. Without `top`, no lists are built."""
    if match.top is None:
        return Tiling(queries, items).apply(Tile.pairs, PAIRS_SCHEMA, match)
    return find_match_lists(queries, items, match).selectExpr("id", "inline(recs)")


def self_join_pairs(vectors: DataFrame, match: MatchCriteria) -> DataFrame:
    """Match different vectors of one table, like `find_match_pairs` without `top`. Each pair is scored once."""
    return symmetrize_pairs(Tiling(vectors).apply(Tile.pairs, PAIRS_SCHEMA, match))


def self_join_lists(vectors: DataFrame, match: MatchCriteria) -> DataFrame:
    """Return the matches of `self_join_pairs` as lists.

    Low-dimensional vectors produce the longest lists, far larger than the vectors themselves. If all vectors fit in
    one tile's memory budget, each tile is a strip spanning all items, so lists are completed without being shuffled.
    """
    can_use_strips_expr = f"sum(size(features)) <= {MAX_NUMBERS_PER_STRIP} AND count(DISTINCT id) = count(*)"
    if match.cosine and vectors.selectExpr(can_use_strips_expr).first()[0]:
        return Tiling(vectors, vectors, in_strips=True).apply(
            Tile.whole_lists, LISTS_SCHEMA, match
        )
    return merge_partial_lists(build_symmetric_partial_lists(vectors, None, match))


def build_symmetric_partial_lists(
    vectors: DataFrame, other_vectors: DataFrame | None, match: MatchCriteria
) -> DataFrame:
    """Build partial lists for both sides of every match, between two tables with disjoint ids or within one table."""
    return Tiling(vectors, other_vectors).apply(
        Tile.mirrored_lists, LISTS_SCHEMA, match
    )


def count_matches(
    queries: DataFrame, items: DataFrame, match: MatchCriteria, excluded: DataFrame
) -> DataFrame:
    """Return (id, n, n_excluded): how many items score above the threshold, and how many of them are `excluded`."""
    partial_counts = Tiling(queries, items, excluded).apply(
        Tile.counts, "id bigint, n bigint, n_excluded bigint", match
    )
    return partial_counts.groupBy("id").agg(
        expr("sum(n) AS n"), expr("sum(n_excluded) AS n_excluded")
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each `PAIRS_SCHEMA` row along with a copy that has `id` and `item` swapped."""
    return pairs.selectExpr("stack(2, id, item, item, id) AS (id, item)", "r")


class Tiling:
    """The tile grid for a search, sized from the row counts.

    Without `items`, the queries are self-joined using the tiles on and above the diagonal. If they have a `cell`
    column, only vectors in the same cell are compared. `in_strips` uses a single item block and smaller query blocks.
    """

    def __init__(
        self,
        queries: DataFrame,
        items: DataFrame | None = None,
        excluded: DataFrame | None = None,
        cores: int | None = None,
        in_strips: bool = False,
    ):
        self._mutual = items is None
        has_cells = "cell" in queries.columns
        self._queries, self._items = _tag_with_role(queries, _QUERY), _tag_with_role(
            queries if self._mutual else items, _ITEM
        )
        self._excluded, n_excluded = (
            (None, 0) if excluded is None else materialize_and_count(excluded)
        )
        if self._mutual:
            cell_counts = self._queries.groupBy("cell").agg(
                count("*").alias("n"), count("*").alias("m")
            )
        else:
            cell_counts = self._queries.union(self._items).groupBy("cell")
            cell_counts = cell_counts.agg(
                expr(f"count_if(role = {_QUERY}) AS n"),
                expr(f"count_if(role = {_ITEM}) AS m"),
            )

        cores = cores or queries.sparkSession.sparkContext.defaultParallelism
        target_tiles = (
            "1" if has_cells else f"least({cores}, double(n) * m / {MIN_TILE_PAIRS})"
        )
        width = f"ceil(greatest(1, m / {MAX_BLOCK}))"
        min_tiles = f"greatest({target_tiles}, {n_excluded} / {MAX_EXCLUDED_PER_TILE})"
        height = f"ceil(greatest(1, n / {MAX_BLOCK}, {min_tiles} / {width}))"
        if self._mutual:
            height = width = (
                f"ceil(greatest(1, n / {MAX_BLOCK}, floor(sqrt(2 * {target_tiles}))))"
            )
        elif in_strips:
            height = f"ceil(greatest(1, {target_tiles})) * ceil(double(n) * m / {cores * MAX_BLOCK**2})"
            width = "1L"
        self._shape = [f"{height} AS height", f"{width} AS width"]
        self._grids = spooled(cell_counts) if has_cells else None
        n_tiles, n_shuffled_rows, height, width, n_queries, n_items = (
            (self._grids or cell_counts)
            .selectExpr("*", *self._shape)
            .selectExpr(
                "height * width AS tiles",
                "n * width + m * height AS shipped",
                "height",
                "width",
                "n",
                "m",
            )
            .select(
                F.sum("tiles"),
                F.sum("shipped"),
                F.max("height"),
                F.max("width"),
                F.sum("n"),
                F.sum("m"),
            )
            .fillna(1)
            .first()
        )
        self._only_shape = [f"{height}L AS height", f"{width}L AS width"]
        self._partitions = min(
            n_tiles,
            max(
                2 * cores if self._mutual else cores,
                ceil(n_shuffled_rows / (2 * MAX_BLOCK)),
            ),
        )
        self._cores = cores
        self._counts = (n_queries, n_items)
        self._blocks = (height, width)
        self.keeps_queries_whole = width == 1
        self.has_turns = width > 1 and n_queries > 0 and not (has_cells or self._mutual)

    def apply(
        self,
        kernel: Callable[[Tile], Iterator[pa.RecordBatch]],
        schema: str,
        match: MatchCriteria,
    ) -> DataFrame:
        """Apply `kernel` to every tile and return the combined output."""
        is_self_join = self._mutual

        def process_tile(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            _, cell, tile_row, tile_column = (part.as_py() for part in key)
            queries, items, excluded = _split_by_role(batches)
            if len(queries) and len(items):
                yield from kernel(
                    Tile(
                        queries,
                        items,
                        excluded,
                        match,
                        is_self_join and tile_row == tile_column,
                        cell,
                    )
                )

        row_expr = "pmod(xxhash64(id), height)"
        column_expr = "pmod(xxhash64(item), width)"
        first_column, last_row = (
            (row_expr, column_expr) if is_self_join else ("0L", "height - 1")
        )
        routed = self._route(
            self._queries, row_expr, f"explode(sequence({first_column}, width - 1))"
        )
        routed = routed.union(
            self._route(self._items, f"explode(sequence(0L, {last_row}))", column_expr)
        )
        if self._excluded:
            excluded_pairs = self._excluded.toDF("id", "item")
            tagged_pairs = excluded_pairs.selectExpr(
                "0 AS cell", f"{_EXCLUDED} AS role", "id", "item", "array() AS features"
            )
            routed = routed.union(self._route(tagged_pairs, row_expr, column_expr))
        # Tiles are cheap to shuffle but expensive to compute, so partition them evenly and never coalesce.
        partitioned = routed.repartitionById(self._partitions, "part")
        return partitioned.groupBy("part", "cell", "down", "across").applyInArrow(
            process_tile, schema
        )

    def best_in_turns(self, match: MatchCriteria) -> DataFrame:
        """Return complete top-k lists. Each task holds its queries in memory and scans one item block at a time."""
        height, width = self._blocks
        n_shards = ceil(width / MAX_SEQUENTIAL_TILES)
        wave_aligned_height = (
            ceil(height * n_shards / self._cores) * self._cores // n_shards
        )
        partitioned_queries, height = partition_queries(
            self._queries, self._items, *self._counts, wave_aligned_height
        )
        seed_ids = select_seed_items(
            partitioned_queries, self._items, *self._counts, MAX_BLOCK // 4
        )
        seed_rows = [(item, _FAVORITES_TURN) for item in seed_ids.tolist()]
        seed_lookup = broadcast(
            create_literal_table(
                partitioned_queries.sparkSession, seed_rows, "item bigint, turn bigint"
            )
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = _split_by_turn(batches)
            if (first_chunk := next(chunks, None)) is None:
                return
            # Every shard uses the seed items to set its pruning thresholds, but only the first emits them.
            unlisted = seed_ids if first_chunk["across"][0].as_py() else ()
            blocks = (
                _split_by_role(group)
                for _, group in groupby(
                    chain([first_chunk], chunks), lambda chunk: chunk["turn"][0]
                )
            )
            queries, *_ = next(blocks)
            if len(queries):
                yield find_top_k_across_blocks(
                    queries,
                    (block[1:] for block in blocks if len(block[1])),
                    match,
                    unlisted,
                )

        def assign_item_blocks(rows: DataFrame) -> DataFrame:
            assigned = rows.join(seed_lookup, "item", "left").withColumn(
                "turn", nvl("turn", bucket_id("item", width))
            )
            return assigned.withColumn(
                "across",
                expr(
                    f"explode(if(turn < 0, {all_shards_expr}, array(turn % {n_shards})))"
                ),
            )

        all_shards_expr = f"sequence(0L, {n_shards - 1})"
        queries = partitioned_queries.selectExpr(
            "*", f"{_QUERY} AS role", "id AS item", f"{_QUERIES_TURN}L AS turn"
        )
        items = assign_item_blocks(self._items.drop("cell"))
        routed = queries.withColumn("across", expr(f"explode({all_shards_expr})"))
        routed = routed.unionByName(
            items.withColumn("down", expr(f"explode(sequence(0L, {height - 1}))"))
        )
        if self._excluded:
            excluded_pairs = lookup_join(
                self._excluded.toDF("id", "item"),
                partitioned_queries.select("id", "down"),
                "id",
            )
            tagged_pairs = excluded_pairs.selectExpr(
                "*", f"{_EXCLUDED} AS role", "array() AS features"
            )
            routed = routed.unionByName(assign_item_blocks(tagged_pairs))
        partitioned = routed.repartitionById(
            height * n_shards, expr(f"int(down * {n_shards} + across)")
        )
        partial_lists = (
            partitioned.drop("down")
            .sortWithinPartitions("turn")
            .mapInArrow(search_partition, LISTS_SCHEMA)
        )
        return (
            partial_lists
            if n_shards == 1
            else merge_partial_lists(partial_lists, match.top)
        )

    def _route(self, rows: DataFrame, row_expr: str, column_expr: str) -> DataFrame:
        if self._grids:
            with_grid_shape = lookup_join(rows, self._grids, "cell").selectExpr(
                "*", *self._shape
            )
        else:
            with_grid_shape = rows.selectExpr("*", *self._only_shape)
        partition_expr = (
            f"int(pmod(cell + down * width + across, {self._partitions})) AS part"
        )
        with_tile_coords = with_grid_shape.selectExpr(
            "*", f"{row_expr} AS down", f"{column_expr} AS across"
        )
        return with_tile_coords.selectExpr(
            partition_expr, "down", "across", *rows.columns
        )


def _tag_with_role(vectors: DataFrame, role: int) -> DataFrame:
    cell_expr = "cell" if "cell" in vectors.columns else "0 AS cell"
    return vectors.selectExpr(
        cell_expr, f"{role} AS role", "id", "id AS item", "features"
    )


def _split_by_turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches wherever the value of the `turn` column changes."""
    for batch in filter(len, batches):
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(batch["turn"].to_numpy())) + 1, len(batch)]
        ):
            yield batch[start:stop]


def _split_by_role(
    batches: Iterator[pa.RecordBatch],
) -> tuple[pa.Table, pa.Table, pa.Table]:
    """Return a tile's queries and items, sorted by id, and its excluded pairs. Each batch is released once split."""
    queries, items, excluded = [], [], []
    for batch in batches:
        for role, chunks in ((_QUERY, queries), (_ITEM, items)):
            if len(
                vectors := batch.select(["id", "features"]).filter(
                    pc.equal(batch["role"], role)
                )
            ):
                chunks.append(
                    (
                        vectors["id"].to_numpy().copy(),
                        to_matrix(vectors["features"]).copy(),
                    )
                )
        excluded.append(
            batch.select(["id", "item"]).filter(pc.equal(batch["role"], _EXCLUDED))
        )
    pa.default_memory_pool().release_unused()
    return (
        _drain_to_sorted_table(queries),
        _drain_to_sorted_table(items),
        pa.Table.from_batches(excluded),
    )


def _drain_to_sorted_table(chunks: list[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
    """Drain a list of (ids, vectors) chunks into one table sorted by id, avoiding the copies Arrow's sort makes."""
    if not chunks:
        return pa.table({})
    ids = np.concatenate([chunk_ids for chunk_ids, _ in chunks])
    order = np.argsort(ids, kind="stable")
    target_rows = np.argsort(order)
    matrix = np.empty((len(ids), chunks[0][1].shape[1]))
    while chunks:
        _, vectors = chunks.pop()
        matrix[target_rows[-len(vectors) :]] = vectors
        target_rows = target_rows[: -len(vectors)]
    return pa.table({"id": ids[order], "features": to_lists(matrix)})


def merge_partial_lists(partial_lists: DataFrame, top: int | None = None) -> DataFrame:
    """Merge the partial lists for each id. This is the only step that collects a complete list in one task."""
    grouped = partial_lists.groupBy("id").agg(
        expr("collect_list(struct(recs.item AS items, recs.r AS scores)) AS parts")
    )
    flattened = grouped.selectExpr(
        "id", "flatten(parts.items) AS items", "flatten(parts.scores) AS scores"
    )
    return flattened.mapInArrow(partial(_sort_lists, top=top), LISTS_SCHEMA)


def _sort_lists(
    batches: Iterator[pa.RecordBatch], top: int | None
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "items"):
        items, scores = (
            batch[name].flatten().to_numpy() for name in ("items", "scores")
        )
        bounds = pairwise(
            np.append(0, np.cumsum(batch["items"].value_lengths().to_numpy()))
        )
        orders = [
            start + np.lexsort((items[start:stop], -scores[start:stop]))[:top]
            for start, stop in bounds
        ]
        order = np.concatenate(orders)
        entries = pa.StructArray.from_arrays(
            [items[order], scores[order]], ["item", "r"]
        )
        offsets = np.cumsum([0, *map(len, orders)], dtype=np.int32)
        yield pa.record_batch(
            {"id": batch["id"], "recs": pa.ListArray.from_arrays(offsets, entries)}
        )
