"""Multiway number partitioning with the largest differencing method (Karmarkar and Karp, 1982)."""

from __future__ import annotations

import heapq
import math
from bisect import insort
from collections.abc import Sequence

# (total length, item indices)
PackedWindow = tuple[int, list[int]]

# (item index, offset within the item, part length)
ItemPart = tuple[int, int, int]

_MIN_WINDOW_FILL = 0.97
_MIN_OVERALL_FILL = 0.98
_GOLDEN_RATIO = (1 + math.sqrt(5)) / 2


def _merge_partitions(
    left: list[PackedWindow], right: list[PackedWindow], num_windows: int
) -> list[PackedWindow]:
    """Merge two partial partitions, pairing the fullest windows of each with the emptiest of the other.

    Partitions store only non-empty windows, in ascending order of load, so most windows pair with an empty one.
    """
    if len(left) < len(right):
        left, right = right, left
    overlap = max(0, len(left) + len(right) - num_windows)
    pairs = zip(left[:overlap], reversed(right[:overlap]), strict=True)
    merged = [
        (load + other_load, items + other_items)
        for (load, items), (other_load, other_items) in pairs
    ]
    del left[:overlap]
    for window in merged + right[overlap:]:
        insort(left, window)
    return left


def balance(lengths: Sequence[int], num_windows: int) -> list[PackedWindow]:
    """Distribute items across at most `num_windows` windows of near-equal load, sorted by ascending load.

    Each item starts as its own partition. The two partitions with the largest imbalance (maximum minus minimum
    load) are repeatedly merged so that their imbalances offset each other, until one partition remains.
    """
    heap = [(-length, idx, [(length, [idx])]) for idx, length in enumerate(lengths)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, idx, most_imbalanced = heapq.heappop(heap)
        merged = _merge_partitions(most_imbalanced, heap[0][2], num_windows)
        imbalance = merged[-1][0] - (merged[0][0] if len(merged) == num_windows else 0)
        heapq.heapreplace(heap, (-imbalance, idx, merged))
    return heap[0][2] if heap else []


def pack_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into windows of size `capacity` and return the item indices in each window.

    The window count starts at a lower bound and increases whenever balancing overflows a window. Nearly full
    windows are finalized before each retry, so the extra capacity goes only to the items that need it.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(f"an item is longer than the capacity of {capacity}")
    packed: list[list[int]] = []
    pending, extra_windows = list(range(len(lengths))), 0
    while pending:
        sizes = [lengths[idx] for idx in pending]
        min_windows = max(
            1,
            math.ceil(sum(sizes) / capacity),
            sum(2 * length > capacity for length in sizes),
        )
        windows = [
            (load, [pending[idx] for idx in items])
            for load, items in balance(sizes, min_windows + extra_windows)
        ]
        min_load = _MIN_WINDOW_FILL * capacity if windows[-1][0] > capacity else 0
        packed += [items for load, items in windows if min_load <= load <= capacity]
        pending = [
            idx
            for load, items in windows
            if not min_load <= load <= capacity
            for idx in items
        ]
        extra_windows += 1 + extra_windows // 8
    return packed


def pack_with_splitting(lengths: Sequence[int], capacity: int) -> list[list[ItemPart]]:
    """Return the item parts in each window, splitting items only when whole items leave the windows underfilled.

    The longest part in each underfilled window is split in two, and those windows are rebalanced. Split points
    vary from window to window because differencing needs a wide range of lengths to balance well.
    """
    packed: list[list[ItemPart]] = []
    pending, total_length = [
        (idx, 0, length) for idx, length in enumerate(lengths)
    ], sum(lengths)
    while True:
        sizes = [length for *_, length in pending]
        windows = [
            [pending[idx] for idx in sorted(items)]
            for items in pack_windows(sizes, capacity)
        ]
        meets_fill_target = total_length >= _MIN_OVERALL_FILL * capacity * (
            len(packed) + len(windows)
        )
        if meets_fill_target or len(windows) <= math.ceil(sum(sizes) / capacity):
            return packed + windows
        pending = []
        for window_num, window in enumerate(windows, start=1):
            if sum(length for *_, length in window) >= _MIN_OVERALL_FILL * capacity:
                packed.append(window)
                continue
            *other_parts, (idx, offset, length) = sorted(
                window, key=lambda part: part[2]
            )
            split_at = 1 + int(window_num * _GOLDEN_RATIO % 1 * (length - 1))
            split_parts = [
                (idx, offset, split_at),
                (idx, offset + split_at, length - split_at),
            ]
            pending += other_parts + [part for part in split_parts if part[2]]
