"""Bin completion (Korf, 2002 and 2003): a branch-and-bound algorithm for bin packing.

Each search node fills one bin that contains the largest remaining item. Only undominated
completions are tried, and a branch is pruned once it wastes too much space to use fewer bins than
the incumbent. Best-fit decreasing supplies the incumbents.

Bins are lists of lengths. Sets of lengths are stored as integer bitsets.
"""

import sys
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

Bin = list[int]

# Ranges of item counts per bin, in search order.
_ITEM_COUNTS = (
    range(1, 3),
    range(3, 4),
    range(4, 5),
    range(5, 6),
    range(6, sys.maxsize),
)


def pack_lengths(lengths: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack lengths between 1 and ``capacity`` into bins.

    The result is optimal if the search finishes within ``max_steps``. Otherwise it is the best
    packing found, which is never worse than best-fit decreasing.
    """
    best, min_bins = best_fit_decreasing(lengths, capacity), lower_bound(
        lengths, capacity
    )
    state = _SearchState(lengths, capacity, max_steps)
    total_length = sum(lengths)
    branch: list[Bin] = []
    deepest_branch: list[Bin] = []
    waste = 0

    def get_waste_budget() -> int:
        return (len(best) - 1) * capacity - total_length - waste

    # One iterator of untried completions per bin on the current branch, plus one for the next bin.
    stack = [state.fillings(get_waste_budget(), len(best) - 1)]
    while stack and len(best) > min_bins:
        completion = next(
            (
                items
                for items in stack[-1]
                if capacity - sum(items) <= get_waste_budget()
            ),
            None,
        )
        if completion:
            branch.append(completion)
            state.move(completion, -1)
            waste += capacity - sum(completion)
            if not state.available:
                best = list(branch)
            stack.append(
                state.fillings(get_waste_budget(), len(best) - 1 - len(branch))
            )
            continue
        if len(branch) > len(deepest_branch):
            deepest_branch = list(branch)
        stack.pop()
        if branch:
            waste -= capacity - sum(branch[-1])
            state.move(branch.pop(), 1)
    if len(best) == min_bins:
        return best
    remaining = Counter(lengths) - Counter(
        length for completion in deepest_branch for length in completion
    )
    return min(
        best,
        deepest_branch + best_fit_decreasing(remaining.elements(), capacity),
        key=len,
    )


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each length, in descending order, to the fullest bin that has room for it."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        position = bisect_left(open_bins, (length, 0))
        if position < len(open_bins):
            free_space, bin_index = open_bins.pop(position)
        else:
            free_space, bin_index = capacity, len(bins)
            bins.append([])
        bins[bin_index].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_index))
    return bins


def lower_bound(lengths: Iterable[int], capacity: int) -> int:
    """Return a lower bound on the number of bins required.

    Each item larger than half the capacity needs its own bin and leaves a gap. The bound assumes
    that a smaller item can be split across any gaps large enough to hold it whole.
    """
    sorted_lengths = sorted(lengths, reverse=True)
    gaps = [capacity - length for length in sorted_lengths if 2 * length > capacity]
    small_items = sorted_lengths[len(gaps) :]
    carryover = 0
    for gap in gaps:
        while small_items and small_items[-1] <= gap:
            carryover += small_items.pop()
        carryover = max(carryover - gap, 0)
    return len(gaps) + (carryover + sum(small_items) + capacity - 1) // capacity


class _SearchState:
    """Tracks the unpacked items and the remaining step budget."""

    def __init__(self, lengths: Iterable[int], capacity: int, steps: int):
        self._capacity, self._steps = capacity, steps
        self._counts = Counter(lengths)
        self.available = sum(1 << length for length in self._counts)

    def move(self, items: Bin, delta: int) -> None:
        """Remove items from the unpacked pool (``delta=-1``) or restore them (``delta=1``)."""
        for length in items:
            previous_count = self._counts[length]
            self._counts[length] = previous_count + delta
            if 0 in (previous_count, previous_count + delta):
                self.available ^= 1 << length

    def fillings(self, max_waste: int, num_bins: int) -> Iterator[Bin]:
        """Yield the undominated completions that contain the largest unpacked item.

        ``max_waste`` is the total waste budget for ``num_bins`` bins. Completions within the
        per-bin share come first. Among those, ones with fewer items are preferred, which saves
        small items for gaps that nothing else fits.
        """
        if not self.available:
            return
        largest = self.available.bit_length() - 1
        free_space = self._capacity - largest
        least = 0
        most = max_waste // max(num_bins, 1)
        max_waste = min(max_waste, free_space)
        while least <= max_waste:
            for item_counts in _ITEM_COUNTS:
                for completion in self._completions(
                    largest, least, min(most, max_waste), item_counts
                ):
                    if not self._dominated(
                        completion, self._capacity - sum(completion)
                    ):
                        yield completion
            least, most = most + 1, 2 * most + 1

    def _completions(
        self, largest: int, least: int, most: int, item_counts: range
    ) -> Iterator[Bin]:
        """Yield bins that contain ``largest`` and have waste between ``least`` and ``most``.

        The number of items in each bin is within ``item_counts``.
        """
        stack = [([largest], self._capacity - largest, largest)]
        while stack and self._steps > 0:
            self._steps -= 1
            items, free_space, max_length = stack.pop()
            if (
                max_length == items[-1]
                and free_space <= most
                and len(items) in item_counts
            ):
                yield items
            length = (
                self.available & ((2 << min(max_length, free_space - least)) - 1)
            ).bit_length() - 1
            free_slots = item_counts[-1] - len(items)
            if length > 0 and free_slots and free_space - free_slots * length <= most:
                stack.append((items, free_space, length - 1))
                if items.count(length) < self._counts[length]:
                    stack.append(([*items, length], free_space - length, length))

    def _dominated(self, items: Bin, waste: int) -> bool:
        """Return whether an excluded item could be added or replace one or more smaller items."""
        self._steps -= len(items)
        excluded = self.available
        for length, count in Counter(items).items():
            if count == self._counts[length]:
                excluded ^= 1 << length
        item_bits = subset_sums = 0
        for length in items[1:]:
            subset_sums |= (subset_sums | item_bits) << length
            item_bits |= 1 << length
        dominating = (
            _dilate_bits(subset_sums, waste + 1)
            | _dilate_bits(item_bits | 1, waste) << 1
        )
        return bool(dominating & excluded)


def _dilate_bits(bits: int, width: int) -> int:
    """Extend each set bit toward the high end into a run of ``width`` set bits."""
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        bits |= bits << shift
        covered += shift
    return bits if width else 0
