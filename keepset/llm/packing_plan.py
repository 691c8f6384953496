"""Plan the bin packing of pieces into sequences, using only the histogram of piece lengths.

The plan's size and cost depend on the sequence capacity, not on the size of the corpus.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_MAX_PARTS = 3


class Pattern(NamedTuple):
    """An ordered combination of piece lengths, used for ``repeats`` sequences."""

    lengths: tuple[int, ...]
    repeats: int


class _SubsetSumIndex:
    """The unassigned pieces, indexed by every sum of one, two or three of their lengths."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.stock = Counter(
            {length: count for length, count in counts.items() if count}
        )
        self.ways = np.zeros((_MAX_PARTS + 1, capacity + 1), np.int64)
        self.ways[0, 0] = 1
        for length in self.stock:
            for n_parts in range(1, _MAX_PARTS + 1):
                self.ways[n_parts, length:] += self.ways[n_parts - 1, :-length]

    def complements(
        self, gap: int, n_parts: int, min_length: int = 1
    ) -> Iterator[tuple[int, ...]]:
        """Yield length tuples that sum to ``gap``, most balanced first to conserve short pieces."""
        if not self.ways[n_parts, gap]:
            return
        if n_parts <= 1:
            yield (gap,) * n_parts
            return
        shortest_lengths = np.arange(gap // n_parts, min_length - 1, -1)
        is_feasible = (self.ways[1, shortest_lengths] > 0) & (
            self.ways[n_parts - 1, gap - shortest_lengths] > 0
        )
        for length in shortest_lengths[is_feasible].tolist():
            for complement in self.complements(gap - length, n_parts - 1, length):
                yield (*complement, length)

    def take(self, lengths: tuple[int, ...]) -> int:
        """Consume a combination as many times as the remaining pieces allow, and return the count."""
        required = Counter(lengths)
        repeats = min(self.stock[length] // count for length, count in required.items())
        for length, count in required.items() if repeats else ():
            self.stock[length] -= repeats * count
            if not self.stock[length]:
                del self.stock[length]
                for n_parts in range(_MAX_PARTS, 0, -1):
                    self.ways[n_parts, length:] -= self.ways[n_parts - 1, :-length]
        return repeats


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Fill gaps exactly where possible, and place the remaining pieces by best fit.

    When short pieces are scarce, triples or pairs can exhaust those that best fit needs. Plans are
    therefore built with complements of up to three, two and one piece, and the plan with the
    fewest sequences is returned.
    """
    plans = (
        _build_plan(counts, capacity, max_parts)
        for max_parts in range(_MAX_PARTS, 0, -1)
    )
    return min(plans, key=lambda plan: sum(pattern.repeats for pattern in plan))


def _build_plan(
    counts: Mapping[int, int], capacity: int, max_parts: int
) -> list[Pattern]:
    index = _SubsetSumIndex(counts, capacity)
    patterns = []
    for length in sorted(index.stock, reverse=True):
        for n_parts in range(max_parts + 1):
            for complement in index.complements(capacity - length, n_parts):
                if length not in index.stock:
                    break
                if repeats := index.take((length, *complement)):
                    patterns.append(Pattern((length, *complement), repeats))
    return patterns + best_fit_decreasing(index.stock, capacity)


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Pack pieces by best-fit decreasing, processing sequences with identical contents in bulk."""
    patterns_by_gap = [(capacity, Pattern((), sum(counts.values())))]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            gap, (lengths, repeats) = patterns_by_gap.pop(
                bisect_left(patterns_by_gap, (length,))
            )
            per_sequence = min(gap // length, remaining)
            n_filled = min(repeats, remaining // per_sequence)
            remaining -= n_filled * per_sequence
            insort(
                patterns_by_gap,
                (
                    gap - per_sequence * length,
                    Pattern(lengths + (length,) * per_sequence, n_filled),
                ),
            )
            if repeats > n_filled:
                insort(patterns_by_gap, (gap, Pattern(lengths, repeats - n_filled)))
    return [pattern for _, pattern in patterns_by_gap if pattern.lengths]
