"""Bin packing by bin completion (Korf, 2002 and 2003), for one bounded group of item sizes within a task.

The branch-and-bound search fills one bin at a time. It places the largest remaining item and branches over
the undominated completions of that bin, in order of increasing waste. A branch is pruned when its waste so
far, plus a lower bound on future waste, rules out using fewer bins than the incumbent. The incumbent starts
as the best-fit-decreasing packing, and is updated whenever the search, or a best-fit completion of its
partial solution, uses fewer bins.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np

STEPS_PER_ITEM = 50
_MIN_STEPS = 50_000
_STEPS_PER_BIN = 10
_BEST_FIT_RETRY_THRESHOLD = 0.6

Bin = tuple[int, ...]


def pack_bins(
    sizes: Iterable[int], capacity: int, steps_per_item: int = STEPS_PER_ITEM
) -> tuple[list[Bin], bool]:
    """Pack the items and return the bins and whether the packing is proven optimal.

    The search has a fixed step budget, so results are deterministic. Every item is always packed, and
    the result never uses more bins than best-fit decreasing.
    """
    size_counts = Counter(sizes)
    if size_counts and not 0 < min(size_counts) <= max(size_counts) <= capacity:
        raise ValueError(f"Sizes must lie between 1 and {capacity}")
    search = _BinCompletionSearch(
        size_counts, capacity, max(_MIN_STEPS, steps_per_item * size_counts.total())
    )
    return search.run(), search.steps > 0


def best_fit_decreasing(size_counts: Counter[int], capacity: int) -> list[Bin]:
    """Pack items in decreasing size order, placing each in the fullest bin that fits it."""
    bins_by_residual = defaultdict(list)
    residual_mask = 0
    for size in sorted(size_counts.elements(), reverse=True):
        residual, items = capacity, []
        if feasible_mask := residual_mask >> size:
            residual = size + (feasible_mask & -feasible_mask).bit_length() - 1
            items = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
        items.append(size)
        bins_by_residual[residual - size].append(items)
        residual_mask |= 1 << (residual - size)
    return [tuple(items) for bins in bins_by_residual.values() for items in bins]


class _BinCompletionSearch:
    """Search state. ``left[s]`` counts unpacked items of size ``s``; bit ``s`` of ``available`` is set if any remain."""

    def __init__(
        self, size_counts: Counter[int], capacity: int, max_steps: int
    ) -> None:
        self.stock = size_counts
        self.capacity = capacity
        self.steps = max_steps
        self.volume = sum(size_counts.elements())
        self.left = np.bincount(
            np.fromiter(size_counts.elements(), np.int64), minlength=capacity + 1
        )
        self.available = sum(1 << size for size in size_counts)
        self.incumbent = best_fit_decreasing(size_counts, capacity)

    def run(self) -> list[Bin]:
        lower_bound = -(-(self.volume + self._unavoidable_waste()) // self.capacity)
        path, branches = [], [self._completions(0)]
        best_fit_threshold = _BEST_FIT_RETRY_THRESHOLD * lower_bound
        while branches and self.steps > 0 and len(self.incumbent) > lower_bound:
            del path[len(branches) - 1 :]
            items, total_waste = next(branches[-1], (None, 0))
            if items is None:
                branches.pop()
                continue
            path.append(items)
            branches.append(self._completions(total_waste))
            if not self.available or 0 < lower_bound - len(path) <= best_fit_threshold:
                best_fit_threshold *= _BEST_FIT_RETRY_THRESHOLD
                remaining_bins = best_fit_decreasing(
                    self.stock - Counter(chain.from_iterable(path)), self.capacity
                )
                self.incumbent = min(self.incumbent, path + remaining_bins, key=len)
        return self.incumbent

    def _spare_room(self) -> int:
        """Return the total waste allowed in a packing with one bin fewer than the incumbent."""
        return (len(self.incumbent) - 1) * self.capacity - self.volume

    def _unavoidable_waste(self) -> int:
        """Return a lower bound on waste: space beside items over half a bin that smaller items cannot fill."""
        residuals = np.arange((self.capacity + 1) // 2)
        return int(
            np.cumsum(
                residuals
                * (self.left[::-1][: len(residuals)] - self.left[: len(residuals)])
            ).max()
        )

    def _completions(self, total_waste: int) -> Iterator[tuple[Bin, int]]:
        """Yield bins containing the largest item, with cumulative waste. A bin's items stay reserved while yielded."""
        self.steps -= _STEPS_PER_BIN
        if (
            not self.available
            or total_waste + self._unavoidable_waste() > self._spare_room()
        ):
            return
        largest = self.available.bit_length() - 1
        residual = self.capacity - largest
        self._change(largest, -1)
        # An item that exactly fills the residual capacity dominates every other completion.
        has_exact_fit = self.left[residual] > 0
        for waste in range(1 if has_exact_fit else residual + 1):
            if total_waste + waste > self._spare_room():
                break
            for completion in self._subsets(
                residual - waste, residual, residual if has_exact_fit else 1
            ):
                if not self._is_dominated(completion, waste):
                    yield (largest, *completion), total_waste + waste
        self._change(largest, +1)

    def _subsets(self, total: int, max_size: int, min_size: int) -> Iterator[Bin]:
        """Yield subsets of the remaining items within the size bounds that sum to ``total``, larger items first."""
        self.steps -= 1
        if total == 0:
            yield ()
        size = min(total, max_size) + 1
        while (
            self.steps > 0
            and (size := (self.available & ((1 << size) - 1)).bit_length() - 1)
            >= min_size
        ):
            for copies in range(min(self.left[size], total // size), 0, -1):
                self._change(size, -copies)
                for subset in self._subsets(total - copies * size, size - 1, min_size):
                    yield (size,) * copies + subset
                self._change(size, copies)

    def _is_dominated(self, completion: Bin, waste: int) -> bool:
        """Check if a remaining item can be added, replace a smaller one, or replace several of no greater total size."""
        self.steps -= len(completion) + waste // 8
        single_item_sums = multi_item_sums = 0
        for size in completion:
            multi_item_sums |= (multi_item_sums | single_item_sums) << size
            single_item_sums |= 1 << size
        subset_sums = multi_item_sums | single_item_sums | 1
        larger_replacements = (
            subset_sums << extra & self.available for extra in range(1, waste + 1)
        )
        return bool(multi_item_sums & self.available) or any(larger_replacements)

    def _change(self, size: int, delta: int) -> None:
        self.left[size] += delta
        self.available = (
            self.available | 1 << size
            if self.left[size]
            else self.available & ~(1 << size)
        )
