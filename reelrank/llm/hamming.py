"""Exact Hamming distance search over 64-bit values, using the general pigeonhole principle.

Split the bits into m parts and assign each a threshold of at least -1, so that the thresholds sum to d - m + 1. Two
values within Hamming distance d are then within the threshold in at least one part (Qin, Wang, Xiao, Wang, Lin and
Ishikawa, 2018). Thresholds are chosen per value to minimize its estimated candidate count, which avoids hot buckets.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations
from math import ceil, comb, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, explode, expr, lit

from reelrank.llm.buffers import Ragged, lengths_to_offsets, split_ranges, expand_counts
from reelrank.operators.connectivity import label_components
from reelrank.operators.joins import shuffled_join
from reelrank.session import spooled

BITS = 64
VALUES_PER_BLOCK = 256
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 20

_HISTOGRAM_BITS = 16
_VALUES_PER_SLICE = 4096
_PAIRS_PER_STEP = 1 << 20


def find_spanning_edges(values_df: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (a, b) with the same connected components as the graph of all pairs within `max_distance` bits.

    `values_df` must be a materialized table of distinct `bits`. Each task verifies its candidate pairs and emits
    only a spanning forest, so the output stays linear in the size of a dense cluster.
    """
    joint_counts = _sum_counters(values_df, _joint_counts, (BITS + 1) ** 2).reshape(
        BITS + 1, -1
    )
    n_values = int(joint_counts[-1, -1])
    if n_values < 2 or max_distance < 1:
        return values_df.selectExpr("bits AS a", "bits AS b").where(lit(False))
    # Parts wider than log2 of the row count produce few random collisions.
    n_parts = min(max(int(BITS / (log2(n_values) + 2)), 2), max_distance + 1)
    parts = group_correlated_bits(joint_counts[:-1, :-1] / n_values, n_parts)
    sections = [
        np.array_split(part, ceil(len(part) / _HISTOGRAM_BITS)) for part in parts
    ]
    all_sections = [section for part in sections for section in part]
    histograms = _sum_counters(
        values_df,
        partial(_build_histograms, sections=all_sections),
        len(all_sections) << _HISTOGRAM_BITS,
    )

    def emit_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freqs = iter(histograms.reshape(len(all_sections), -1) / n_values)
        distributions = [
            [
                (section, _distance_distribution(next(freqs), max_distance))
                for section in part
            ]
            for part in sections
        ]
        for bits in _iter_slices(batches):
            costs = np.stack(
                [_estimate_costs(bits, part, n_values) for part in distributions]
            )
            yield _generate_probes(bits, parts, allocate_thresholds(costs))

    buckets = array(
        [
            col("bits").bitwiseAND(lit(_build_bitmask(part)).cast("bigint"))
            for part in parts
        ]
    )
    entries_df = values_df.select(explode(buckets).alias("bucket"), "bits")
    probes_df = values_df.select("bits").mapInArrow(
        emit_probes, "bucket bigint, probes array<bigint>"
    )
    tiles_df = shuffled_join(
        probes_df, _blocks(entries_df), "bucket", counted=entries_df
    ).select("probes", "members")
    return tiles_df.mapInArrow(
        partial(_verify_candidates, max_distance=max_distance), "a bigint, b bigint"
    )


def group_correlated_bits(joint_probs: np.ndarray, n_parts: int) -> list[np.ndarray]:
    """Greedily group correlated bits into equal-width parts, given the probability that each pair of bits is set.

    Correlated bits make a part's buckets dense for some values and empty for others, which unequal thresholds exploit.
    """
    means = np.diag(joint_probs)
    stddevs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    correlation = np.abs(joint_probs - np.outer(means, means)) / np.outer(
        stddevs, stddevs
    )
    np.fill_diagonal(correlation, 0)
    unassigned, parts = list(range(BITS)), []
    for width in map(len, np.array_split(unassigned, n_parts)):
        part = [
            unassigned.pop(
                correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(part) < width:
            part.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, part)].sum(axis=1).argmax()
                )
            )
        parts.append(np.array(part))
    return parts


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return minimum-cost thresholds [part, value], given `costs[part, value, threshold + 1]` for thresholds -1 to d."""
    n_parts, n_values, n_options = costs.shape
    min_costs, allocations = costs[0], [
        np.broadcast_to(np.arange(n_options), costs[0].shape)
    ]
    for part in costs[1:]:
        totals = [
            min_costs[:, budget::-1] + part[:, : budget + 1]
            for budget in range(n_options)
        ]
        allocations.append(np.column_stack([total.argmin(axis=1) for total in totals]))
        min_costs = np.column_stack([total.min(axis=1) for total in totals])
    thresholds, budget = np.empty((n_parts, n_values), np.int64), np.full(
        n_values, n_options - 1
    )
    for part in reversed(range(n_parts)):
        allocation = allocations[part][np.arange(n_values), budget]
        thresholds[part], budget = allocation - 1, budget - allocation
    return thresholds


def _iter_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, len(batch), _VALUES_PER_SLICE):
            yield batch["bits"].slice(start, _VALUES_PER_SLICE).to_numpy()


def _sum_counters(
    values_df: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum the fixed-size counter arrays returned by `count_fn` over the whole table."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = sum(map(count_fn, _iter_slices(batches)), np.zeros(size, np.int64))
        cells = np.flatnonzero(counters)
        yield pa.record_batch({"cell": cells, "n": counters[cells]})

    partial_sums_df = values_df.select("bits").mapInArrow(
        count_partition, "cell bigint, n bigint"
    )
    sums = partial_sums_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(sums["cell"].to_numpy(), sums["n"].to_numpy(), size)


def _joint_counts(bits: np.ndarray) -> np.ndarray:
    """Count how often each pair of bits is set together. An extra always-set bit gives the row count."""
    bit_matrix = np.column_stack(
        [bits[:, None] >> np.arange(BITS) & 1, np.ones(len(bits))]
    )
    return (bit_matrix.T @ bit_matrix).astype(np.int64).ravel()


def _project(bits: np.ndarray, section: np.ndarray) -> np.ndarray:
    return (bits[:, None] >> section & 1) @ (1 << np.arange(len(section)))


def _build_histograms(bits: np.ndarray, sections: list[np.ndarray]) -> np.ndarray:
    n_bins = 1 << _HISTOGRAM_BITS
    return np.concatenate(
        [np.bincount(_project(bits, section), minlength=n_bins) for section in sections]
    )


def _distance_distribution(freqs: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the fraction of values at each exact distance from each histogram bin, indexed by [bin, distance]."""
    distribution = np.zeros((len(freqs), max_distance + 1))
    distribution[:, 0] = freqs
    for bit in range(_HISTOGRAM_BITS):
        distribution[:, 1:] += distribution[np.arange(len(freqs)) ^ (1 << bit), :-1]
    return distribution


def _estimate_costs(
    bits: np.ndarray, sections: list[tuple[np.ndarray, np.ndarray]], n_values: int
) -> np.ndarray:
    """Estimate a part's probe and verification cost per [value, threshold + 1], assuming independent sections."""
    probs, *remaining_probs = [
        distribution[_project(bits, section)] for section, distribution in sections
    ]
    distances = range(probs.shape[1])
    for section_probs in remaining_probs:
        probs = np.column_stack(
            [
                (probs[:, : dist + 1] * section_probs[:, dist::-1]).sum(axis=1)
                for dist in distances
            ]
        )
    width = sum(len(section) for section, _ in sections)
    probe_counts = np.array([comb(width, dist) for dist in distances])
    return np.pad(
        np.cumsum(n_values * probs + PROBE_COST * probe_counts, axis=1),
        [(0, 0), (1, 0)],
    )


def _build_bitmask(positions: np.ndarray | tuple[int, ...]) -> int:
    return int(np.bitwise_or.reduce(1 << np.array(positions, np.int64), initial=0))


def _generate_probes(
    bits: np.ndarray, parts: list[np.ndarray], thresholds: np.ndarray
) -> pa.RecordBatch:
    """Enumerate the buckets within each value's thresholds, and group each bucket's probing values into blocks."""
    buckets, probe_values = [], []
    for part, part_thresholds in zip(parts, thresholds):
        for dist in range(part_thresholds.max() + 1):
            flip_masks = np.array(
                [_build_bitmask(positions) for positions in combinations(part, dist)],
                np.int64,
            )
            active_values = bits[part_thresholds >= dist]
            buckets.append(
                (active_values[:, None] & _build_bitmask(part) ^ flip_masks).ravel()
            )
            probe_values.append(np.repeat(active_values, len(flip_masks)))
    buckets = np.concatenate(buckets)
    probe_values = np.concatenate(probe_values)
    unique_buckets, counts = np.unique(buckets, return_counts=True)
    offsets = lengths_to_offsets(counts)
    bucket_idx, starts, _ = split_ranges(offsets[:-1], offsets[1:], VALUES_PER_BLOCK)
    blocks = Ragged(
        probe_values[np.argsort(buckets)], np.append(starts, len(probe_values))
    )
    return pa.record_batch(
        {"bucket": unique_buckets[bucket_idx], "probes": blocks.to_lists()}
    )


def _blocks(entries_df: DataFrame) -> DataFrame:
    """Build the inverted index (bucket, members), salting hot buckets across multiple rows."""
    hot_buckets_df = spooled(
        entries_df.groupBy("bucket").count().where(f"count > {VALUES_PER_BLOCK}")
    )
    salt = expr(f"pmod(xxhash64(bits), ceil(count / {VALUES_PER_BLOCK}))")
    salted_df = shuffled_join(entries_df, hot_buckets_df, "bucket", "left").withColumn(
        "block", salt
    )
    return (
        salted_df.groupBy("bucket", "block")
        .agg(collect_list("bits").alias("members"))
        .drop("block")
    )


def _verify_candidates(
    tiles: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in tiles:
        probes, members = (
            batch[name].flatten().to_numpy() for name in ("probes", "members")
        )
        nodes, node_ids = np.unique(
            np.concatenate([probes, members]), return_inverse=True
        )
        member_offsets = lengths_to_offsets(batch["members"].value_lengths().to_numpy())
        tile_idx, _ = expand_counts(batch["probes"].value_lengths().to_numpy())
        candidate_counts = np.diff(member_offsets)[tile_idx]
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(candidate_counts) // _PAIRS_PER_STEP)) + 1
        )
        roots = np.arange(len(nodes))
        for chunk in np.split(np.arange(len(probes)), split_points):
            row_idx, member_pos = expand_counts(candidate_counts[chunk])
            probe_idx = chunk[row_idx]
            member_idx = member_offsets[tile_idx[chunk]][row_idx] + member_pos
            is_match = (
                np.bitwise_count(
                    (probes[probe_idx] ^ members[member_idx]).view(np.uint64)
                )
                <= max_distance
            )
            endpoints = (
                node_ids[probe_idx[is_match]],
                node_ids[len(probes) + member_idx[is_match]],
            )
            roots = label_components(
                roots[endpoints[0]], roots[endpoints[1]], len(nodes)
            )[roots]
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch({"a": nodes[roots[non_roots]], "b": nodes[non_roots]})
