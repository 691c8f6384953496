"""NumPy distance kernels that operate on a single Arrow batch or tile."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Distances are computed in tiles of roughly this size so that they fit in the CPU cache.
_TILE_CELLS = 1 << 16
_TILE_WIDTH = 2560

# Below this fraction of a vector's squared norm, the matrix product suffers from cancellation.
_CANCELLATION_THRESHOLD = 1e-4


class DistanceTile(NamedTuple):
    """The ``distances`` for a slice of left-side ``rows``, with the indices of zero distances."""

    rows: slice
    distances: np.ndarray
    zeros: tuple[np.ndarray, np.ndarray] | None


def as_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Stack Arrow columns into a float64 matrix, converting nulls to NaN."""
    arrays = [column.to_numpy(zero_copy_only=False) for column in columns]
    return np.array(arrays, dtype=np.float64).T


def iter_distance_tiles(left: np.ndarray, right: np.ndarray) -> Iterator[DistanceTile]:
    """Yield Euclidean distances from successive slices of ``left`` to all rows of ``right``.

    Most distances come from a matrix product. Close pairs are recomputed from coordinate
    differences, so equal vectors have a distance of exactly 0 and nearly equal ones do not. All
    tiles reuse the same buffer.
    """
    # Any central origin works. The mean would be skewed by outliers and make all pairs look close.
    origin = np.median(right[:: len(right) // 32 + 1], axis=0)
    a, b = left - origin, right - origin
    a_squared = np.einsum("ij,ij->i", a, a)
    b_squared = np.einsum("ij,ij->i", b, b)
    a = np.column_stack([-2 * a, a_squared, np.ones(len(a))])
    b = np.ascontiguousarray(np.vstack([b.T, np.ones(len(b)), b_squared]))
    thresholds = _CANCELLATION_THRESHOLD * a_squared

    tile_height = max(1, _TILE_CELLS // len(right))
    buffer = np.empty((min(tile_height, len(left)), len(right)))
    for start in range(0, len(left), tile_height):
        rows = slice(start, start + tile_height)
        squared = np.matmul(a[rows], b, out=buffer[: len(a[rows])])
        zero_indices = None
        recompute_rows = np.flatnonzero(squared.min(axis=1) <= thresholds[rows])
        if len(recompute_rows):
            is_close = (
                squared[recompute_rows] <= thresholds[start + recompute_rows, None]
            )
            recompute_idx, j = np.divmod(np.flatnonzero(is_close), len(right))
            i = recompute_rows[recompute_idx]
            squared[i, j] = exact = np.square(left[start + i] - right[j]).sum(axis=1)
            zero_indices = start + i[exact == 0], j[exact == 0]
        yield DistanceTile(rows, np.sqrt(squared, out=squared), zero_indices)


def compute_distance_sums(
    left: np.ndarray, right: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each ``left`` row's weighted distance sum and the total weight at nonzero distance."""
    distance_sums = np.zeros(len(left))
    weight_sums = np.full(len(left), weights.sum())
    n_chunks = -(-len(right) // _TILE_WIDTH)
    for chunk, chunk_weights in zip(
        np.array_split(right, n_chunks), np.array_split(weights, n_chunks)
    ):
        for tile in iter_distance_tiles(left, chunk):
            distance_sums[tile.rows] += tile.distances @ chunk_weights
            if tile.zeros:
                np.subtract.at(weight_sums, tile.zeros[0], chunk_weights[tile.zeros[1]])
    return distance_sums, weight_sums


def find_nearest_neighbors(
    left: np.ndarray, right: np.ndarray, decimals: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and distance of the nearest ``right`` row for each ``left`` row.

    Distances are compared after rounding to ``decimals`` places, with ties broken by lowest index.
    """
    indices = np.empty(len(left), dtype=np.int64)
    for rows, distances, _ in iter_distance_tiles(left, right):
        distances *= 10**decimals
        indices[rows] = np.rint(distances, out=distances).argmin(axis=1)
    return indices, np.linalg.norm(left - right[indices], axis=1)
