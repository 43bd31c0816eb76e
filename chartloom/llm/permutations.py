"""Permutation-based indexing: represent vectors by their ranking of pivots and compare rankings by footrule."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_KMEANS_ITERATIONS = 4
_NEAR_DUPLICATE_COSINE = 0.99
_MAX_CELLS_PER_BLOCK = 2**20


def as_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert a list column to a matrix with one zero-padded row per list."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    matrix = np.zeros((len(lists), width), dtype)
    matrix[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = (
        lists.flatten().to_numpy()
    )
    return matrix


def row_blocks(
    num_rows: int, width: int, max_cells: int = _MAX_CELLS_PER_BLOCK
) -> list[slice]:
    """Return row slices that keep a matrix of `width` columns within `max_cells` (a few megabytes by default)."""
    block_size = max(1, max_cells // max(width, 1))
    return [
        slice(start, start + block_size) for start in range(0, num_rows, block_size)
    ]


def lengths(vectors: np.ndarray) -> np.ndarray:
    """Return the Euclidean norms of non-zero vectors, rescaling to avoid overflow and underflow when squaring."""
    scale = np.abs(vectors).max(axis=1, initial=0)
    return scale * np.linalg.norm(vectors / scale[:, None], axis=1)


def _select_distinct_directions(directions: np.ndarray, max_count: int) -> np.ndarray:
    """Select the first `max_count` unit vectors, skipping near-duplicates of those already selected."""
    selected = np.empty_like(directions[:max_count])
    num_selected = 0
    for direction in directions:
        if (
            num_selected < max_count
            and (selected[:num_selected] @ direction < _NEAR_DUPLICATE_COSINE).all()
        ):
            selected[num_selected] = direction
            num_selected += 1
    return selected[:num_selected]


def choose_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Fit at most `max_pivots` unit-length pivots to the sample with spherical k-means.

    Near-duplicates share one pivot. Separate pivots would move together in every ranking and dominate the
    footrule distance.
    """
    directions = np.random.default_rng(0).permutation(
        np.unique(sample / lengths(sample)[:, None], axis=0)
    )
    pivots = _select_distinct_directions(directions, max_pivots)
    for _ in range(_KMEANS_ITERATIONS):
        cluster_sums = np.zeros_like(pivots)
        for block in row_blocks(len(directions), len(pivots)):
            np.add.at(
                cluster_sums,
                (directions[block] @ pivots.T).argmax(axis=1),
                directions[block],
            )
        is_nonzero = cluster_sums.any(axis=1)
        pivots[is_nonzero] = (
            cluster_sums[is_nonzero] / lengths(cluster_sums[is_nonzero])[:, None]
        )
    return _select_distinct_directions(pivots, max_pivots)


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each vector's `k` nearest pivots by cosine similarity, nearest first."""
    nearest = np.empty((len(vectors), k), np.int16)
    for block in row_blocks(len(vectors), len(pivots)):
        nearest[block] = np.argsort(-(vectors[block] @ pivots.T), axis=1)[:, :k]
    return nearest


def partition_pivots(
    pivots: np.ndarray, sizes: np.ndarray, capacity: int
) -> np.ndarray:
    """Assign each pivot a partition id, grouping similar pivots while their `sizes` fit within `capacity`.

    A pivot that exceeds `capacity` gets its own partition.
    """
    partition_ids = np.full(len(pivots), -1, np.int32)
    for seed in np.argsort(-sizes, kind="stable"):
        if partition_ids[seed] >= 0:
            continue
        partition_id = partition_ids.max() + 1
        remaining = capacity
        similarity = np.zeros(len(pivots))
        pivot = seed
        while True:
            partition_ids[pivot], remaining = partition_id, remaining - sizes[pivot]
            candidates = np.flatnonzero((partition_ids < 0) & (sizes <= remaining))
            if not len(candidates):
                break
            similarity += pivots @ pivots[pivot]
            pivot = candidates[similarity[candidates].argmax()]
    return partition_ids


def build_inverted_index(pivot_lists: pa.ChunkedArray) -> dict[int, np.ndarray]:
    """Map each pivot to the indices of the rows whose list contains it."""
    pivot_lists = pivot_lists.combine_chunks()
    pivots = pivot_lists.flatten().to_numpy()
    row_indices = np.repeat(
        np.arange(len(pivot_lists)), pivot_lists.value_lengths().to_numpy()
    )
    order = np.argsort(pivots, kind="stable")
    unique_pivots, starts = np.unique(pivots[order], return_index=True)
    return dict(
        zip(
            unique_pivots.tolist(),
            np.split(row_indices[order], starts)[1:],
            strict=True,
        )
    )


def footrule_distance(
    left: np.ndarray, right: np.ndarray, num_pivots: int
) -> np.ndarray:
    """Compute Spearman's footrule (total rank displacement) between every left and every right ranking.

    Rankings are prefixes of equal length, at most 255; a pivot outside a prefix is ranked just after it.
    Each pivot is weighted by its distance from that rank. Since |a - b| = a + b - 2 min(a, b), only pivots
    shared by both rankings need to be compared.
    """
    prefix_length = left.shape[1]
    weights = np.zeros((num_pivots, len(left)), np.uint8)
    weights[left, np.arange(len(left))[:, None]] = np.arange(prefix_length, 0, -1)
    overlap = np.zeros((len(right), len(left)), np.uint16)
    for rank in range(prefix_length):
        weights -= weights > prefix_length - rank
        overlap += weights.take(right[:, rank], axis=0)
    return prefix_length * (prefix_length + 1) - 2 * np.ascontiguousarray(overlap.T)


def expected_random_footrule(prefix_length: int, num_pivots: int) -> float:
    """Return the expected footrule distance between two independent random rankings."""
    return (
        prefix_length
        * (prefix_length + 1)
        * (1 - (2 * prefix_length + 1) / (3 * num_pivots))
    )
