"""Improve a bin packing using branch and bound.

Implements bin completion from Korf, "A New Algorithm for Optimal Bin Packing" (2002). The search
fills one bin at a time, starting with the largest remaining item, and branches on its undominated
completions, fullest first. A branch is pruned once it wastes too much space to beat the incumbent.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

Bin = list[int]


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each length, in descending order, to the fullest bin that can hold it."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        position = bisect_left(open_bins, (length, 0))
        if position == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_index = open_bins.pop(position)
        bins[bin_index].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_index))
    return bins


def lower_bound(lengths: Iterable[int], capacity: int) -> int:
    """Return a lower bound on the bin count, including unavoidable waste next to large items."""
    sorted_lengths = sorted(lengths)
    residuals = [
        capacity - length
        for length in reversed(sorted_lengths)
        if 2 * length > capacity
    ]
    waste = carry = index = 0
    for residual in residuals:
        while sorted_lengths[index] <= residual:
            carry = carry + sorted_lengths[index]
            index = index + 1
        waste = waste + max(residual - carry, 0)
        carry = max(carry - residual, 0)
    return -(-(sum(sorted_lengths) + waste) // capacity)


def repack(bins: Sequence[Bin], capacity: int, max_steps: int) -> list[Bin]:
    """Repack positive lengths into the fewest bins found within `max_steps` search steps.

    The initial incumbent is the better of the given packing and best fit. If the search finishes
    within its budget, the result is optimal. Otherwise its partial packing is completed with best
    fit, and replaces the incumbent if it uses fewer bins.
    """
    lengths = [length for bin_items in bins for length in bin_items]
    incumbent = min(best_fit_decreasing(lengths, capacity), list(bins), key=len)
    min_bins = lower_bound(lengths, capacity)
    while len(incumbent) > min_bins:
        search = _BinCompletionSearch(lengths, capacity, max_steps)
        candidate = search.fill(len(incumbent) - 1) + best_fit_decreasing(
            search.left.elements(), capacity
        )
        if len(candidate) >= len(incumbent):
            break
        incumbent, max_steps = candidate, search.steps
    return incumbent


class _BinCompletionSearch:
    """Search state: the unpacked lengths (`left`, mirrored in a bitset) and remaining `steps`."""

    def __init__(self, lengths: Sequence[int], capacity: int, max_steps: int) -> None:
        self.left = Counter(lengths)
        self.steps = max_steps
        self._capacity = capacity
        self._present = sum(1 << length for length in self.left)

    def fill(self, bin_count: int) -> list[Bin]:
        """Pack all lengths into `bin_count` bins.

        Returns an empty list if that is infeasible, or a partial packing if the steps run out.
        """
        slack = bin_count * self._capacity - sum(self.left.elements())
        path: list[Bin] = []
        branches = [self._fillings(slack)]
        while branches and self.steps > 0:
            if len(path) == len(branches):
                slack += self._capacity - sum(path.pop())
            if (bin_items := next(branches[-1], None)) is None:
                branches.pop()
                continue
            path.append(bin_items)
            slack -= self._capacity - sum(bin_items)
            if not self._present:
                break
            branches.append(self._fillings(slack))
        return path

    def _fillings(self, slack: int) -> Iterator[Bin]:
        """Yield the undominated bins containing the largest length, in increasing ranges of waste.

        A yielded bin's lengths are removed from `left` until the generator resumes.
        """
        largest = self._present.bit_length() - 1
        min_waste = 0
        self._move(largest, -1)
        while min_waste <= min(slack, self._capacity - largest):
            max_waste = min(4 * min_waste, slack)
            for completion, waste in self._subsets(self._capacity - largest):
                if min_waste <= waste <= max_waste and not self._is_dominated(
                    completion, waste
                ):
                    yield [largest, *completion]
            min_waste = max_waste + 1
        self._move(largest, 1)

    def _subsets(self, free_space: int) -> Iterator[tuple[Bin, int]]:
        """Yield each multiset that fits and that no smaller length can extend, with its waste."""
        subset: Bin = []
        max_length, is_new = free_space, True
        while True:
            self.steps -= 1
            length = (
                self._present & ((2 << min(max_length, free_space)) - 1)
            ).bit_length() - 1
            if length > 0 and self.steps > 0:
                self._move(length, -1)
                subset.append(length)
                free_space = free_space - length
                max_length = length
                is_new = True
                continue
            if is_new and self.steps > 0:
                yield subset, free_space
            if not subset:
                return
            self._move(length := subset.pop(), 1)
            free_space = free_space + length
            max_length = length - 1
            is_new = False

    def _is_dominated(self, completion: Bin, waste: int) -> bool:
        """Return whether swapping a subset (possibly empty) for one unpacked length is better."""
        subset_sums = multi_item_sums = 0
        for length in completion:
            multi_item_sums |= subset_sums << length
            subset_sums |= (subset_sums | 1) << length
        larger_lengths = (subset_sums | 1) << 1 if waste else 0
        width = 1
        while width < waste:
            larger_lengths |= larger_lengths << (shift := min(width, waste - width))
            width += shift
        return bool((multi_item_sums | larger_lengths) & self._present)

    def _move(self, length: int, delta: int) -> None:
        count = self.left[length] = self.left[length] + delta
        if count == max(delta, 0):
            self._present ^= 1 << length
