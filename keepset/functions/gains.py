"""Gain functions that score the rows of a batch as candidates for greedy selection."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa

from keepset.functions.bitmaps import BitmapMatcher, count_set_bits_per_row
from keepset.functions.kernels import as_matrix
from keepset.schema import COSINE_SMOOTHING


class Rows(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray
    pops: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table) -> "Rows":
        """Build from a batch whose columns are ``row_id``, the features and ``pop``, in order."""
        ids, *features, pops = batch.columns
        return cls(
            ids.to_numpy(zero_copy_only=False),
            as_matrix(features),
            as_matrix([pops])[:, 0],
        )

    def take(self, indices: Sequence[int]) -> "Rows":
        return self._make(column[indices] for column in self)

    def distances(self, point: np.ndarray) -> np.ndarray:
        return np.sqrt(
            sum(np.square(column - x) for column, x in zip(self.vectors.T, point))
        )

    def cosine_distances(self, point: np.ndarray) -> np.ndarray:
        dot_products = sum(column * x for column, x in zip(self.vectors.T, point))
        norm_products = self.distances(np.zeros_like(point)) * np.linalg.norm(point)
        return 1 - dot_products / (norm_products + COSINE_SMOOTHING)


class GainFunction(Protocol):
    def values(self) -> np.ndarray:
        """Return the gain of selecting each row next."""

    def add(self, selected_row: Rows) -> None:
        """Update the state with a single newly selected row."""


class CentroidGain:
    """Popularity times distance to the selection's centroid, or just popularity if it is empty."""

    def __init__(self, metric: str, rows: Rows):
        self._rows = rows
        self._distances = (
            rows.cosine_distances if metric == "cosine" else rows.distances
        )
        self._n_picks = 0
        self._summed_picks = 0.0

    def values(self) -> np.ndarray:
        if self._n_picks == 0:
            return self._rows.pops
        return self._rows.pops * self._distances(self._summed_picks / self._n_picks)

    def add(self, selected_row: Rows) -> None:
        self._n_picks += 1
        self._summed_picks += selected_row.vectors[0]


class SetScoreGain:
    """Mean popularity times diversity of the selection with the candidate row added.

    While the selection is empty, the gain is just the row's popularity.
    """

    def __init__(self, rows: Rows):
        self._rows = rows
        self._picked = rows.vectors[:0]
        self._summed_pop = 0.0
        self._among_picks = 0.0
        self._to_picks = np.zeros(len(rows.ids))

    def values(self) -> np.ndarray:
        if len(self._picked) == 0:
            return self._rows.pops
        pop_sums = self._summed_pop + self._rows.pops
        distance_sums = self._among_picks + self._to_picks
        return _compute_set_score(pop_sums, distance_sums, len(self._picked) + 1)

    def add(self, selected_row: Rows) -> None:
        self._summed_pop += selected_row.pops[0]
        self._among_picks += np.linalg.norm(
            self._picked - selected_row.vectors, axis=1
        ).sum()
        self._to_picks += self._rows.distances(selected_row.vectors[0])
        self._picked = np.vstack([self._picked, selected_row.vectors])


class CoverageGain:
    """Number of queries that match the row and are not yet covered by the selection.

    ``match_cache`` is shared across batches so that each selected row is matched only once.
    """

    def __init__(
        self, matcher: BitmapMatcher, match_cache: dict[int, np.ndarray], rows: Rows
    ):
        self._matcher = matcher
        self._pick_answers = match_cache
        self._answers = self._answered(rows)
        self._open = np.ones(len(self._answers), dtype=bool)
        self._gains = rows.pops

    def values(self) -> np.ndarray:
        return self._gains

    def add(self, selected_row: Rows) -> None:
        (row_id,) = selected_row.ids
        if row_id not in self._pick_answers:
            self._pick_answers[row_id] = self._answered(selected_row)[:, 0] > 0
        newly_covered = self._open & self._pick_answers[row_id]
        self._gains = self._gains - count_set_bits_per_row(
            self._answers[newly_covered], len(self._gains)
        )
        self._open &= ~newly_covered

    def _answered(self, rows: Rows) -> np.ndarray:
        return self._matcher.answered(np.vstack([rows.ids, rows.vectors.T]).T)


class TopGainTracker:
    """Tracks the top-k gains within a task, breaking ties by lowest id."""

    def __init__(self, count: int):
        self._count = count
        self._gains = np.empty(0)
        self._ids = np.empty(0, dtype=np.int64)

    def admit(self, gains: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Update the top k and return the indices of the input rows that entered it."""
        all_gains = np.append(gains, self._gains)
        all_ids = np.append(ids, self._ids)
        top_indices = np.lexsort((all_ids, -all_gains))[: self._count]
        self._gains, self._ids = all_gains[top_indices], all_ids[top_indices]
        return top_indices[top_indices < len(ids)]


def compute_swap_scores(members: Rows, rows: Rows) -> Iterator[np.ndarray]:
    """For each member, yield the set scores from replacing it with each of ``rows``."""
    member_distance_sums = [
        members.distances(vector).sum() for vector in members.vectors
    ]
    row_distance_sums = sum(rows.distances(vector) for vector in members.vectors)
    for vector, pop, removed_sum in zip(
        members.vectors, members.pops, member_distance_sums
    ):
        distance_sums = (
            sum(member_distance_sums) / 2
            - removed_sum
            + row_distance_sums
            - rows.distances(vector)
        )
        yield _compute_set_score(
            members.pops.sum() - pop + rows.pops, distance_sums, len(members.ids)
        )


def _compute_set_score(
    pop_sums: np.ndarray, distance_sums: np.ndarray, size: int
) -> np.ndarray:
    return pop_sums / size * distance_sums / max(1, size * (size - 1) // 2)
