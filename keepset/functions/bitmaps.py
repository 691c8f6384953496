"""Match an Arrow batch against a small workload using bitmaps with one bit per row."""

from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np

Clause = tuple[str, float]

# Small enough that sums fit in uint8 and the unpacked bitmaps stay in the CPU cache.
_BITMAPS_PER_SUM = 64


class BitmapMatcher:
    """Evaluates each distinct clause once, then ANDs the bitmaps by line and ORs them by query."""

    def __init__(
        self, lines: Iterable[tuple[int, Sequence[Clause]]], columns: Sequence[str]
    ):
        names = [name.lower() for name in columns]
        lines = sorted(
            (q_id, [tuple(clause) for clause in clauses]) for q_id, clauses in lines
        )
        distinct_clauses = {clause for _, clauses in lines for clause in clauses}
        self._values = [
            sorted(value for attr, value in distinct_clauses if attr == name)
            for name in names
        ]

        # Bitmap 0 is all ones, because a line with no clauses matches every row.
        ordered_clauses = [
            (name, v) for name, values in zip(names, self._values) for v in values
        ]
        clause_to_idx = {
            clause: idx for idx, clause in enumerate(ordered_clauses, start=1)
        }
        pairs_by_position = defaultdict(list)
        for line_idx, (_, clauses) in enumerate(lines):
            for position, clause in enumerate(clauses):
                pairs_by_position[position].append((line_idx, clause_to_idx[clause]))
        self._places = [np.array(pairs).T for pairs in pairs_by_position.values()]

        _, self._first_lines, self._line_queries = np.unique(
            [q_id for q_id, _ in lines], return_index=True, return_inverse=True
        )
        self._further_lines = np.setdiff1d(np.arange(len(lines)), self._first_lines)

    def answered(self, matrix: np.ndarray) -> np.ndarray:
        """Return one packed bitmap per query, with a bit set for each matching ``matrix`` row."""
        bitmaps = [np.packbits(np.ones((1, len(matrix)), dtype=bool), axis=1)]
        for column, values in zip(matrix.T, self._values, strict=True):
            bitmaps.append(np.packbits(np.equal.outer(values, column), axis=1))
        clause_bitmaps = np.vstack(bitmaps)

        line_bitmaps = clause_bitmaps[np.zeros(len(self._line_queries), dtype=np.intp)]
        for line_indices, clause_indices in self._places:
            line_bitmaps[line_indices] &= clause_bitmaps[clause_indices]

        query_bitmaps = line_bitmaps[self._first_lines]
        for line_idx in self._further_lines:
            query_bitmaps[self._line_queries[line_idx]] |= line_bitmaps[line_idx]
        return query_bitmaps

    def popularity(self, matrix: np.ndarray) -> np.ndarray:
        return count_set_bits_per_row(self.answered(matrix), len(matrix))


def count_set_bits_per_row(bitmaps: np.ndarray, n_rows: int) -> np.ndarray:
    """Count, for each row, the packed bitmaps in which its bit is set."""
    counts = np.zeros(n_rows, dtype=np.int64)
    for start in range(0, len(bitmaps), _BITMAPS_PER_SUM):
        bits = np.unpackbits(
            bitmaps[start : start + _BITMAPS_PER_SUM], axis=1, count=n_rows
        )
        counts += bits.sum(axis=0, dtype=np.uint8)
    return counts
