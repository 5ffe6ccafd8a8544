"""Bin packing by bin completion (Korf, 2002): branch and bound over whole bins.

Item sizes are integers, so sets of sizes and of subset sums are stored as integer bitsets.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

Bins = list[list[int]]


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> Bins:
    """Assign each item, in descending size order, to the fullest bin it fits in."""
    bins = []
    bins_by_residual = defaultdict(list)
    residual_mask = 0
    for size in sorted(sizes, reverse=True):
        if feasible_mask := residual_mask >> size:
            residual = size + (feasible_mask & -feasible_mask).bit_length() - 1
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
        else:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_residual[residual - size].append(target_bin)
        residual_mask |= 1 << (residual - size)
    return bins


def lower_bound(sizes: Iterable[int], capacity: int) -> int:
    """Return a lower bound on the bin count from total item size plus unavoidable wasted space."""
    counts = Counter(sizes)
    waste = carry = 0
    for residual in range(1, (capacity + 1) // 2):
        carry += residual * (counts[residual] - counts[capacity - residual])
        waste = waste + max(-carry, 0)
        carry = max(carry, 0)
    return -(-(sum(size * count for size, count in counts.items()) + waste) // capacity)


class _SearchState:
    """Track the unpacked items and the remaining search step budget."""

    def __init__(self, sizes: Iterable[int], capacity: int, steps: int):
        self.counts = Counter(sizes)
        self.capacity = capacity
        self.steps = steps
        self.present = sum(1 << size for size in self.counts)
        self._tabulated, self._sums = 0, ({}, 1)

    def _change(self, size: int, delta: int) -> None:
        was_present = self.counts[size] > 0
        self.counts[size] += delta
        self.present ^= (was_present != (self.counts[size] > 0)) << size

    def largest(self, max_size: int) -> int:
        """Return the largest unpacked size up to ``max_size``, or -1 if there is none."""
        return (self.present & ((2 << max_size) - 1)).bit_length() - 1

    def possible_sums(self) -> tuple[dict[int, int], int]:
        """Return subset-sum bitsets: one per size using only smaller sizes, and one using all.

        They are only used for pruning, so may be supersets. Cached until enough sizes are used up.
        """
        n_removed = (self._tabulated & ~self.present).bit_count()
        if self.present & ~self._tabulated or 16 * n_removed > self.present.bit_count():
            sums_below, sums = {}, 1
            for size in sorted(+self.counts):
                sums_below[size] = sums
                for exponent in range((self.capacity // size).bit_length()):
                    sums = (sums | sums << (size << exponent)) & (
                        (2 << self.capacity) - 1
                    )
            self._tabulated, self._sums = self.present, (sums_below, sums)
            self.steps -= len(self.counts)
        return self._sums

    def is_dominated(self, selected: dict[int, int], slack: int) -> bool:
        """Return whether an excluded item could be added, or replace a subset no larger than it."""
        excluded_mask = self.present
        multi_item_sums = 0
        subset_sums = 0
        for size, count in selected.items():
            excluded_mask ^= (count == self.counts[size]) << size
            for _ in range(count):
                multi_item_sums |= subset_sums << size
                subset_sums |= multi_item_sums | 1 << size
        dominating_mask = multi_item_sums
        self.steps -= 1 + slack // 8
        for extra in range(1, slack + 1):
            dominating_mask |= (subset_sums | 1) << extra
        return bool(dominating_mask & excluded_mask)

    def fillings(self, residual: int, max_waste: int) -> Iterator[list[int]]:
        """Yield undominated completions for ``residual``, by least waste, then largest items."""
        if not residual or self.counts[residual]:
            # A single item that fits exactly dominates every other completion.
            yield [residual] if residual else []
            return
        sums_below, reachable = self.possible_sums()
        for waste in range(min(max_waste, residual) + 1):
            self.steps -= 1
            stack = (
                [(residual - waste, residual, {})]
                if (reachable >> (residual - waste)) & 1
                else []
            )
            while stack and self.steps > 0:
                self.steps -= 1
                remaining, max_size, selected = stack.pop()
                if not remaining:
                    if not self.is_dominated(selected, waste):
                        yield list(Counter(selected).elements())
                elif (size := self.largest(min(remaining, max_size))) > 0:
                    for count in range(min(self.counts[size], remaining // size) + 1):
                        if (sums_below[size] >> (remaining - count * size)) & 1:
                            next_selected = (
                                selected | {size: count} if count else selected
                            )
                            stack.append(
                                (remaining - count * size, size - 1, next_selected)
                            )

    def branches(self, max_waste: int) -> Iterator[list[int]]:
        """Yield bins containing the largest item, reserving each bin's items while it is tried."""
        largest = self.largest(self.capacity)
        with self._taken_out([largest]):
            for completion in self.fillings(self.capacity - largest, max_waste):
                with self._taken_out(completion):
                    yield [largest, *completion]

    @contextmanager
    def _taken_out(self, sizes: list[int]) -> Iterator[None]:
        self.steps -= 1 + len(sizes)
        for size in sizes:
            self._change(size, -1)
        try:
            yield
        finally:
            for size in sizes:
                self._change(size, 1)


def complete_bins(sizes: list[int], capacity: int, max_steps: int) -> Bins:
    """Return the packing with the fewest bins found in ``max_steps``, never worse than best fit.

    The incumbent starts as the best-fit decreasing solution and is improved by complete packings,
    or by finishing the deepest partial packing with best fit. A branch is pruned once its waste
    rules out beating the incumbent. The result is optimal unless the step budget is exhausted.
    """
    if sizes and not 0 < min(sizes) <= max(sizes) <= capacity:
        raise ValueError(f"Every size must be from 1 to {capacity}.")
    incumbent, min_bins, total_size = (
        best_fit_decreasing(sizes, capacity),
        lower_bound(sizes, capacity),
        sum(sizes),
    )
    state = _SearchState(sizes, capacity, max_steps)
    path = []
    max_depth = 0

    def get_waste_budget(waste: int) -> int:
        return (len(incumbent) - 1) * capacity - total_size - waste

    stack = [(state.branches(get_waste_budget(0)), 0)]
    while stack and len(incumbent) > min_bins:
        branches, waste = stack[-1]
        del path[len(stack) - 1 :]
        if (candidate_bin := next(branches, None) if state.steps > 0 else None) is None:
            branches.close()
            if len(path) > max_depth:
                max_depth = len(path)
                remaining_bins = best_fit_decreasing(state.counts.elements(), capacity)
                incumbent = min(incumbent, path + remaining_bins, key=len)
                state.steps -= len(remaining_bins)
            stack.pop()
            continue
        path.append(candidate_bin)
        waste += capacity - sum(candidate_bin)
        if get_waste_budget(waste) < 0:
            continue
        if state.present:
            stack.append((state.branches(get_waste_budget(waste)), waste))
        else:
            incumbent = list(path)
    return incumbent
