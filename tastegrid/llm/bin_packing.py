"""Best-fit-decreasing bin packing, planned from a histogram of item sizes.

Items of equal size are interchangeable, so assigning them in ranges gives the same result as assigning them one
by one. Items with a total size of n have fewer than sqrt(2 n) distinct sizes, regardless of the item count.
"""

import math
import random
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

# Relative tolerance at which the capacity search stops.
_CAPACITY_PRECISION = 1e-5


class BinAssignment(NamedTuple):
    """The assignment of equally sized items, numbered ``first`` to ``last`` inclusive, to a bin."""

    size: int
    first: int
    last: int
    bin: int


@dataclass(slots=True)
class _Node:
    key: tuple[int, int]
    priority: float
    left: "_Node | None" = None
    right: "_Node | None" = None


class OpenBins:
    """Bins ordered by free space in a treap (a binary search tree balanced by random priorities)."""

    def __init__(self) -> None:
        self._root: _Node | None = None
        self._priorities = random.Random(0)

    def add(self, free_space: int, bin_id: int) -> None:
        left, right = _split(self._root, (free_space, bin_id))
        self._root = _merge(
            _merge(left, _Node((free_space, bin_id), self._priorities.random())), right
        )

    def pop_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size`` as (free space, bin id), or None if none fits. Ties go to the oldest."""
        node, best_fit = self._root, None
        while node:
            best_fit, node = (
                (node.key, node.left) if node.key[0] >= size else (best_fit, node.right)
            )
        if best_fit:
            left, right = _split(self._root, best_fit)
            self._root = _merge(left, _split(right, (best_fit[0], best_fit[1] + 1))[1])
        return best_fit


def _split(
    node: _Node | None, key: tuple[int, int]
) -> tuple[_Node | None, _Node | None]:
    """Split a treap into one with keys < ``key`` and one with keys >= ``key``."""
    if node is None:
        return None, None
    if node.key < key:
        node.right, right = _split(node.right, key)
        return node, right
    left, node.left = _split(node.left, key)
    return left, node


def _merge(left: _Node | None, right: _Node | None) -> _Node | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.right = _merge(left.right, right)
        return left
    right.left = _merge(left, right.left)
    return right


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[BinAssignment]:
    """Pack ``counts[size]`` items of each positive size. An item larger than the capacity gets its own bin."""
    bins, n_bins, assignments = OpenBins(), 0, []
    for size in sorted(counts, reverse=True):
        n_assigned = 0
        while n_assigned < counts[size]:
            free_space, bin_id = bins.pop_tightest(size) or (
                max(capacity, size),
                n_bins,
            )
            n_bins = max(n_bins, bin_id + 1)
            # This bin remains the best fit for as long as another item of the same size fits.
            n_items = min(counts[size] - n_assigned, free_space // size)
            assignments.append(
                BinAssignment(size, n_assigned, n_assigned + n_items - 1, bin_id)
            )
            bins.add(free_space - n_items * size, bin_id)
            n_assigned += n_items
    return assignments


def find_min_capacity(counts: Mapping[int, int], n_bins: int) -> int:
    """Search for the minimum capacity that packs the items into at most ``n_bins``, which balances the bins.

    Items larger than the average bin load get their own bin; the remaining items determine the capacity.
    """

    def fits(capacity: int) -> bool:
        return all(
            assignment.bin < n_bins
            for assignment in best_fit_decreasing(counts, capacity)
        )

    total = sum(size * count for size, count in counts.items())
    free_bins = n_bins
    for size in sorted(counts, reverse=True):
        if size * free_bins > total:
            total = total - size * counts[size]
            free_bins = free_bins - counts[size]
    lower_bound = max(total - 1, 0) // free_bins
    step = tolerance = max(1, math.floor(lower_bound * _CAPACITY_PRECISION))
    while not fits(lower_bound + step):
        lower_bound, step = lower_bound + step, 2 * step
    while step > tolerance:
        step //= 2
        if not fits(lower_bound + step):
            lower_bound += step
    return lower_bound + step
