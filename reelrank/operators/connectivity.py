"""Connected components of a graph stored as an edge list."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelrank.operators.joins import shuffled_join
from reelrank.session import spooled

MAX_LOCAL_EDGES = 1_000_000


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return (node, root) for every endpoint in `edges` (a, b). Each component's root is one of its nodes.

    Each task merges its local edges, each node is assigned its representative with the lowest hash, and the
    process repeats on the contracted graph of representatives. Hashes are reseeded on every iteration, so
    even a long chain shrinks by a constant factor (Bögeholz, Brand and Todor, 2020).
    """
    root_mappings = []
    for iteration in count():
        root_mappings.append(spooled(_choose_representatives(edges, iteration)))
        edges = spooled(_contract_edges(edges, root_mappings[-1]))
        if edges.isEmpty():
            break
    roots = root_mappings.pop()
    for earlier_roots in reversed(root_mappings):
        roots = spooled(_compose_roots(earlier_roots, roots))
    return roots


def label_components(left: np.ndarray, right: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label nodes 0 to `n_nodes` - 1 with the smallest node in their component, given edges (`left`, `right`)."""
    root = np.arange(n_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root[root], root):
            root = root[root]
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    return root


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    hashed_edges = edges.selectExpr(
        "a", "b", f"xxhash64(a, {seed}) AS a_place", f"xxhash64(b, {seed}) AS b_place"
    )
    local_roots = hashed_edges.mapInArrow(
        _merge_locally, "node bigint, root bigint, place bigint"
    )
    return local_roots.groupBy("node").agg(expr("min_by(root, place) AS root"))


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    with_a_root = shuffled_join(edges, roots.toDF("a", "a_root"), "a")
    with_both_roots = shuffled_join(
        with_a_root, roots.toDF("b", "b_root"), "b", counted=edges
    ).where("a_root != b_root")
    return with_both_roots.selectExpr(
        "least(a_root, b_root) AS a", "greatest(a_root, b_root) AS b"
    ).distinct()


def _compose_roots(earlier_roots: DataFrame, later_roots: DataFrame) -> DataFrame:
    joined = shuffled_join(
        earlier_roots, later_roots.toDF("root", "next_root"), "root", "left"
    )
    return joined.selectExpr("node", "nvl(next_root, root) AS root")


def _merge_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= MAX_LOCAL_EDGES:
            yield _find_local_roots(pa.Table.from_batches(pending))
            pending = []
    if pending:
        yield _find_local_roots(pa.Table.from_batches(pending))


def _find_local_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in `edges` to the node with the lowest hash in its local component."""
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    hashes = np.concatenate([edges["a_place"].to_numpy(), edges["b_place"].to_numpy()])
    nodes, first_idx, inverse_idx = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    hash_order = np.argsort(hashes[first_idx], kind="stable")
    left, right = np.argsort(hash_order)[inverse_idx].reshape(2, -1)
    root_idx = hash_order[label_components(left, right, len(nodes))]
    return pa.record_batch(
        {
            "node": nodes[hash_order],
            "root": nodes[root_idx],
            "place": hashes[first_idx][root_idx],
        }
    )
