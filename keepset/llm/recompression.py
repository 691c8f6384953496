"""Recompression (Jeż, 2015): rounds that compress runs, then pairs, into new symbols.

A symbol's name is a hash of the symbols it replaces, and a hash of the name determines whether it
can be the left or the right side of a pair. All tasks therefore name and pair symbols consistently
without a shared dictionary.

Each step depends only on a symbol's neighbours, so identical passages get identical symbols except
near their boundaries. Each symbol tracks its *context*: the range of words that determined it.
"""

from dataclasses import dataclass

import numpy as np

from keepset.llm.words import combine_hashes, mark_run_starts


@dataclass(frozen=True)
class Symbols:
    """One level of symbols. Each key hashes a name with the neighbours that determined it."""

    names: np.ndarray
    keys: np.ndarray
    context_starts: np.ndarray
    context_ends: np.ndarray

    @classmethod
    def of_words(cls, hashes: np.ndarray) -> "Symbols":
        positions = np.arange(len(hashes))
        return cls(hashes, hashes, positions, positions + 1)

    def name_runs(self) -> "Symbols":
        """Compress each maximal run into one symbol. Maximality depends on both neighbours."""
        starts = np.flatnonzero(mark_run_starts(self.names))
        lengths = np.diff(starts, append=len(self.names))
        names, is_run = self.names[starts], lengths > 1
        names[is_run] = combine_hashes(names[is_run], lengths[is_run].astype(np.uint64))
        return self._next_level(names, starts - 1, starts + lengths)

    def name_pairs(self, seed: int) -> "Symbols":
        """Compress each left-right pair into one symbol. Each decision depends on one neighbour."""
        is_left = combine_hashes(self.names, seed) >> 63 == 1
        is_pair_end = np.zeros(len(is_left) + 1, bool)
        is_pair_end[1:-1] = is_left[:-1] & ~is_left[1:]
        starts = np.flatnonzero(~is_pair_end[:-1])
        names = self.names[starts]
        is_pair = is_pair_end[starts + 1]
        names[is_pair] = combine_hashes(names[is_pair], self.names[starts[is_pair] + 1])
        first_indices = np.where(is_left[starts], starts, starts - 1)
        return self._next_level(names, first_indices, first_indices + 1)

    def _next_level(
        self, names: np.ndarray, first_indices: np.ndarray, last_indices: np.ndarray
    ) -> "Symbols":
        """Build the next level, with each symbol determined by an inclusive range of this level.

        Boundary symbols whose range is out of bounds are undetermined, so they are dropped.
        """
        in_bounds = (first_indices >= 0) & (last_indices < len(self.names))
        names = names[in_bounds]
        first_indices = first_indices[in_bounds]
        last_indices = last_indices[in_bounds]
        keys = combine_hashes(names, self.keys[first_indices], self.keys[last_indices])
        return Symbols(
            names,
            keys,
            self.context_starts[first_indices],
            self.context_ends[last_indices],
        )


def max_levels_for_width(width: int) -> int:
    """Return the maximum number of rounds for which a typical context fits in 2/3 of a window.

    Each round widens the context by three symbols and increases the symbol length by a third.
    """
    n_levels = 0
    context_width = 1.0
    symbol_length = 1.0
    while (context_width := context_width + 3 * symbol_length) <= 2 * width / 3:
        n_levels = n_levels + 1
        symbol_length = symbol_length * 4 / 3
    return n_levels


def compute_window_anchors(
    hashes: np.ndarray, window_starts: np.ndarray, width: int
) -> np.ndarray:
    """Return each window's minimum key at the highest level with a context inside the window.

    This anchor depends only on the window's words, so identical windows have the same anchor
    regardless of position. Adjacent windows usually share an anchor.
    """
    levels = [Symbols.of_words(hashes)]
    for seed in range(max_levels_for_width(width)):
        levels.append(levels[-1].name_runs().name_pairs(seed))

    anchors = np.zeros(len(window_starts), np.uint64)
    pending = np.arange(len(window_starts))
    for level in reversed(levels):
        starts = level.context_starts.searchsorted(window_starts[pending])
        stops = level.context_ends.searchsorted(
            window_starts[pending] + width, side="right"
        )
        has_anchor = starts < stops
        ranges = np.column_stack([starts[has_anchor], stops[has_anchor]]).ravel()
        anchors[pending[has_anchor]] = np.minimum.reduceat(
            np.pad(level.keys, (0, 1)), ranges
        )[::2]
        pending = pending[~has_anchor]
    return anchors
