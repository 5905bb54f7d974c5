"""Bin packing by bin completion (Korf, AAAI 2002 and IJCAI 2003).

The search fills one bin at a time, starting with the largest remaining item and trying only
undominated completions, fullest first. A branch is pruned when it has wasted too much capacity to
beat the incumbent. Best-fit decreasing provides the initial incumbent, and a new candidate whenever
the search backtracks from a new maximum depth. Sets of sizes are stored as integer bitmasks.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

Bin = tuple[int, ...]

# Completions with free space are deferred and tried, fullest first, after this many candidates.
_LOOKAHEAD = 300


def pack_bins(sizes: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack items of size 1 to ``capacity``, using no more bins than best-fit decreasing.

    The bin count is optimal unless the search stops early after evaluating ``max_steps``
    completions.
    """
    return _BinCompletionSearch(sizes, capacity, max_steps).run()


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the fullest bin it fits in."""
    bins: list[list[int]] = []
    bins_by_free_space: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        if (best_fit := bisect_left(bins_by_free_space, (size, 0))) < len(
            bins_by_free_space
        ):
            free_space, bin_idx = bins_by_free_space.pop(best_fit)
        else:
            free_space, bin_idx = capacity, len(bins)
            bins.append([])
        bins[bin_idx].append(size)
        insort(bins_by_free_space, (free_space - size, bin_idx))
    return list(map(tuple, bins))


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Compute a lower bound from the total size plus unavoidable waste in bins with large items."""
    items = np.asarray(sizes, np.int64)
    residuals = capacity - items[2 * items > capacity]
    small = items[2 * items <= capacity]
    unfilled = np.bincount(residuals, residuals, capacity) - np.bincount(
        small, small, capacity
    )
    return -(-int(items.sum() + np.cumsum(unfilled).max()) // capacity)


class _BinCompletionSearch:
    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int) -> None:
        self.capacity = capacity
        self.total = sum(sizes)
        self.steps_left = max_steps
        self.incumbent = best_fit_decreasing(sizes, capacity)
        self.lower_bound = bin_count_lower_bound(sizes, capacity)
        self.stock = Counter(sizes)
        self.in_stock = sum(1 << size for size in self.stock)
        self.closed: list[Bin] = []
        self.waste = 0

    def run(self) -> list[Bin]:
        branches, max_depth = [self._fillings()], 0
        while branches and len(self.incumbent) > self.lower_bound:
            if completion := next(branches[-1], None):
                self._close(completion)
                branches.append(self._fillings())
                continue
            if len(self.closed) > max_depth or not self.in_stock:
                max_depth = len(self.closed)
                remaining_bins = best_fit_decreasing(
                    self.stock.elements(), self.capacity
                )
                self.incumbent = min(
                    self.incumbent, self.closed + remaining_bins, key=len
                )
            branches.pop()
            if self.closed:
                self._reopen()
        return self.incumbent

    def _close(self, completion: Bin) -> None:
        self.closed.append(completion)
        self.waste += self.capacity - sum(completion)
        for size in completion:
            self.stock[size] -= 1
            if not self.stock[size]:
                self.in_stock ^= 1 << size

    def _reopen(self) -> None:
        completion = self.closed.pop()
        self.waste -= self.capacity - sum(completion)
        for size in completion:
            self.stock[size] += 1
            self.in_stock |= 1 << size

    def _spare_room(self) -> int:
        """Return the remaining waste budget for a packing with one bin fewer than the incumbent."""
        return (len(self.incumbent) - 1) * self.capacity - self.total - self.waste

    def _fillings(self) -> Iterator[Bin]:
        """Yield undominated completions for the largest item that stay within the waste budget."""
        deferred: list[tuple[int, Bin]] = []
        for num_seen, (items, free_space, unused) in enumerate(self._full_bins(), 1):
            if free_space <= self._spare_room() and not _is_dominated(
                items[1:], free_space, unused
            ):
                if free_space:
                    deferred.append((free_space, items))
                else:
                    yield items
            if num_seen % _LOOKAHEAD == 0:
                yield from self._fullest_first(deferred)
                deferred = []
        yield from self._fullest_first(deferred)

    def _fullest_first(self, deferred: list[tuple[int, Bin]]) -> Iterator[Bin]:
        for free_space, items in sorted(
            deferred, key=lambda entry: (entry[0], len(entry[1]))
        ):
            if self.steps_left > 0 and free_space <= self._spare_room():
                yield items

    def _full_bins(self) -> Iterator[tuple[Bin, int, int]]:
        """Yield the items, free space and bitmask of unused sizes for each candidate bin.

        Each bin contains the largest remaining item and cannot be extended with a smaller one.
        """
        if not self.in_stock:
            return
        largest = self.in_stock.bit_length() - 1
        smallest = (self.in_stock & -self.in_stock).bit_length() - 1
        stack = [((), self.capacity, self.in_stock, 1 << largest)]
        while stack and self.steps_left > 0:
            items, free_space, unused, candidates = stack.pop()
            size = candidates.bit_length() - 1
            # A smaller candidate is dominated by this one unless another item fits after it.
            if smaller := candidates & _mask_up_to(
                min(size - 1, free_space - smallest)
            ):
                stack.append((items, free_space, unused, smaller))
            items = (*items, size)
            free_space = free_space - size
            if items.count(size) == self.stock[size]:
                unused ^= 1 << size
            if next_candidates := unused & _mask_up_to(min(size, free_space)):
                stack.append((items, free_space, unused, next_candidates))
            else:
                self.steps_left -= 1
                yield items, free_space, unused


def _is_dominated(items: Bin, free_space: int, unused: int) -> bool:
    """Check whether an unused item can be added or swapped in to form a dominating bin.

    It may replace one smaller item, or several items whose total size does not exceed its own.
    """
    size_mask = subset_sums = 0
    for size in items:
        subset_sums |= (subset_sums | size_mask) << size
        size_mask |= 1 << size
    return bool(
        (
            _dilate_bits(subset_sums, free_space + 1)
            | _dilate_bits((size_mask | 1) << 1, free_space)
        )
        & unused
    )


def _mask_up_to(size: int) -> int:
    return (1 << max(size + 1, 0)) - 1


def _dilate_bits(bits: int, width: int) -> int:
    """Expand each set bit into a run of ``width`` bits toward the most significant bit."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        bits |= bits << step
        covered += step
    return bits if width else 0
