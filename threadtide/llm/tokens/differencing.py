"""Multiway number partitioning by largest differencing (Karmarkar and Karp, 1982)."""

import heapq
import math
from collections.abc import Sequence
from typing import NamedTuple

# If less than this fraction of the windows fits, many more are needed, so extra windows are added exponentially.
MIN_PROGRESS_RATIO = 1 / 16

Window = tuple[int, list[int]]


class _PartialPartition(NamedTuple):
    """A partition of a subset of the items. `windows` is a min-heap of (load, items) that omits empty windows."""

    negated_spread: int
    first_item: int
    heaviest: int
    windows: list[Window]


def _merge_partitions(
    left: _PartialPartition, right: _PartialPartition, count: int
) -> _PartialPartition:
    """Merge two partitions, pairing the largest loads of each with the smallest of the other to balance them."""
    to_add, windows = sorted((left.windows, right.windows), key=len)
    overlap = range(len(to_add) + len(windows) - count)
    ascending = [heapq.heappop(windows) for _ in overlap]
    descending = [heapq.heappop(to_add) for _ in overlap][::-1]
    to_add += [
        (load_a + load_b, items_a + items_b)
        for (load_a, items_a), (load_b, items_b) in zip(ascending, descending)
    ]
    for window in to_add:
        heapq.heappush(windows, window)
    max_load = max(left.heaviest, right.heaviest, max(to_add)[0])
    min_load = windows[0][0] if len(windows) == count else 0
    return _PartialPartition(min_load - max_load, left.first_item, max_load, windows)


def partition(sizes: Sequence[int], count: int) -> list[Window]:
    """Partition the indices of `sizes` into at most `count` windows of nearly equal load.

    Each item starts in its own partition. The two partitions with the largest spread are merged until one remains.
    """
    partials = [
        _PartialPartition(-size, item, size, [(size, [item])])
        for item, size in enumerate(sizes)
    ]
    heapq.heapify(partials)
    while len(partials) > 1:
        heapq.heappush(
            partials,
            _merge_partitions(heapq.heappop(partials), heapq.heappop(partials), count),
        )
    return partials[0].windows if partials else []


def pack_windows(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Bin-pack the indices of `sizes` into windows whose load does not exceed `capacity`.

    Items are first partitioned into the minimum number of windows that could hold them. Windows within
    capacity are kept, and the items of the others are repeatedly repartitioned into more windows.
    """
    if max(sizes, default=0) > capacity:
        raise ValueError("an item is larger than a window")
    packed_windows, pending, extra_windows = [], range(len(sizes)), 0
    while pending:
        pending_sizes = [sizes[item] for item in pending]
        windows = partition(
            pending_sizes, math.ceil(sum(pending_sizes) / capacity) + extra_windows
        )
        valid_windows = [
            sorted(pending[i] for i in items)
            for load, items in windows
            if load <= capacity
        ]
        pending = [
            pending[i] for load, items in windows if load > capacity for i in items
        ]
        extra_windows = (
            2 * extra_windows + 1
            if len(valid_windows) < MIN_PROGRESS_RATIO * len(windows)
            else 0
        )
        packed_windows += valid_windows
    return sorted(packed_windows)
