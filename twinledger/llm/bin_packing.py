"""Best-fit-decreasing bin packing on a histogram of item sizes.

The best-fit bin for an item remains the best fit for the next item of that size while it has room.
Equal-sized items are therefore assigned in batches, so the cost scales with the number of distinct
sizes and bins rather than the number of items. The result is the same as assigning them one by one.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

# (size, item count) pairs, sorted by size in descending order.
Histogram = Sequence[tuple[int, int]]


class Bin(NamedTuple):
    """A bin's remaining capacity (negative if over capacity) and its id."""

    room: int
    number: int


class BinAssignment(NamedTuple):
    """The bin assigned to items of one size with ranks ``first`` to ``last``, inclusive."""

    size: int
    first: int
    last: int
    bin: int


def best_fit_decreasing(
    histogram: Histogram, capacity: int, max_bins: int | None
) -> Iterator[BinAssignment]:
    """Assign each item to the fullest bin that can hold it, opening a new bin if none can.

    An item larger than ``capacity`` gets its own bin. Once ``max_bins`` are open, an item that
    does not fit in any bin goes to the least loaded one, exceeding its capacity.
    """
    bins, num_bins = BinTree(), 0
    for size, count in histogram:
        num_assigned = 0
        while num_assigned < count:
            best_bin = bins.take_tightest(size)
            if best_bin is None and num_bins != max_bins:
                best_bin = Bin(capacity, num_bins)
                num_bins = num_bins + 1
            free_space, bin_id = best_bin or bins.take_emptiest()
            num_items = (
                min(count - num_assigned, max(free_space // size, 1)) if size else count
            )
            yield BinAssignment(
                size, num_assigned, num_assigned + num_items - 1, bin_id
            )
            bins.add(Bin(free_space - num_items * size, bin_id))
            num_assigned += num_items


def compute_balanced_capacity(histogram: Histogram, num_bins: int) -> int:
    """Return the mean bin load, rounded up, after giving items that exceed it their own bins."""
    total_size = sum(size * count for size, count in histogram)
    for size, count in histogram:
        if size * num_bins <= total_size:
            break
        total_size = total_size - size * count
        num_bins = num_bins - count
    return -(-total_size // num_bins)


class _Node(NamedTuple):
    left: "_Node | None"
    bin: Bin
    right: "_Node | None"
    height: int


class BinTree:
    """An AVL tree of bins, ordered by remaining capacity and then id. Operations are O(log n)."""

    def __init__(self) -> None:
        self._root: _Node | None = None

    def add(self, entry: Bin) -> None:
        """Insert a bin."""
        self._root = _insert(self._root, entry)

    def take_tightest(self, size: int) -> Bin | None:
        """Remove and return the best-fit bin for ``size``, or return None if no bin has room."""
        node, best = self._root, None
        while node:
            node, best = (
                (node.left, node.bin) if node.bin.room >= size else (node.right, best)
            )
        if best:
            self._root = _remove(self._root, best)
        return best

    def take_emptiest(self) -> Bin:
        """Remove and return the bin with the most remaining capacity."""
        emptiest = _find_max(self._root)
        self._root = _remove(self._root, emptiest)
        return emptiest


def _insert(node: _Node | None, entry: Bin) -> _Node:
    if node is None:
        return _make_node(None, entry, None)
    if entry < node.bin:
        return _rebalance(_insert(node.left, entry), node.bin, node.right)
    return _rebalance(node.left, node.bin, _insert(node.right, entry))


def _remove(node: _Node, entry: Bin) -> _Node | None:
    if entry < node.bin:
        return _rebalance(_remove(node.left, entry), node.bin, node.right)
    if entry > node.bin:
        return _rebalance(node.left, node.bin, _remove(node.right, entry))
    if node.left is None:
        return node.right
    predecessor = _find_max(node.left)
    return _rebalance(_remove(node.left, predecessor), predecessor, node.right)


def _find_max(node: _Node) -> Bin:
    return _find_max(node.right) if node.right else node.bin


def _rebalance(left: _Node | None, entry: Bin, right: _Node | None) -> _Node:
    """Join subtrees whose heights differ by at most two, rotating once or twice if unbalanced."""
    if _height(left) > _height(right) + 1:
        outer, pivot, inner, _ = left
        if _height(outer) >= _height(inner):
            return _make_node(outer, pivot, _make_node(inner, entry, right))
        return _make_node(
            _make_node(outer, pivot, inner.left),
            inner.bin,
            _make_node(inner.right, entry, right),
        )
    if _height(right) > _height(left) + 1:
        inner, pivot, outer, _ = right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, entry, inner), pivot, outer)
        return _make_node(
            _make_node(left, entry, inner.left),
            inner.bin,
            _make_node(inner.right, pivot, outer),
        )
    return _make_node(left, entry, right)


def _make_node(left: _Node | None, entry: Bin, right: _Node | None) -> _Node:
    return _Node(left, entry, right, max(_height(left), _height(right)) + 1)


def _height(node: _Node | None) -> int:
    return node.height if node else 0
