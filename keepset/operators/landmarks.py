"""Approximate sums of distances over a table with a fixed-size weighted sample.

Distinct vectors are drawn by priority sampling (Duffield, Lund and Thorup, 2007). A vector's
inclusion probability grows with its frequency and its distance from the centroid, so dominant
vectors and extreme outliers are not missed. The weights are then calibrated to the table's exact
moments.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from keepset.functions.kernels import as_matrix, iter_distance_tiles
from keepset.functions.text import double_literal, quoted
from keepset.functions.vectors import is_complete, squared_distance_to
from keepset.plans.ranking import top_rows
from keepset.plans.storage import checkpoint

# Round estimates to this many significant bits to mask floating-point differences from batching.
_ESTIMATE_BITS = 20


@dataclass(frozen=True)
class Landmarks:
    """Sampled vectors with their weights (rows represented) and copies (exact row counts)."""

    vectors: np.ndarray
    weights: np.ndarray
    copies: np.ndarray
    n_rows: int

    def distance_totals(self, matrix: np.ndarray) -> np.ndarray:
        """Estimate each row's total distance to all table rows. Input rows must be complete."""
        return self._sums(matrix)[0]

    def dissimilarity(self, matrix: np.ndarray) -> np.ndarray:
        """Estimate the mean non-zero distance for rows of the table, or NaN where undefined."""
        means = np.full(len(matrix), np.nan)
        if len(self.vectors) > 1:
            complete_mask = ~np.isnan(matrix).any(axis=1)
            totals, counts = self._sums(matrix[complete_mask])
            means[complete_mask] = totals / (self.n_rows - counts)
        return means

    def _sums(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Unsampled vectors have a negligible number of duplicates, so their count defaults to 1.
        totals = np.empty(len(matrix))
        counts = np.ones(len(matrix))
        for tile in iter_distance_tiles(matrix, self.vectors):
            totals[tile.rows] = tile.distances @ self.weights
            if tile.zeros:
                counts[tile.zeros[0]] = self.copies[tile.zeros[1]]
        mantissas, exponents = np.frexp(totals)
        return (
            np.ldexp(
                np.rint(mantissas * 2**_ESTIMATE_BITS), exponents - _ESTIMATE_BITS
            ),
            counts,
        )


def count_distinct_vectors(table: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each distinct complete vector with its row count in ``_copies``."""
    complete_rows = table.filter(is_complete(features))
    return checkpoint(
        complete_rows.groupBy(*map(quoted, features)).agg(expr("count(*) AS _copies"))
    )


def sample_landmarks(
    points: DataFrame, features: Sequence[str], size: int = 2048, seed: int = 42
) -> Landmarks:
    """Sample up to ``size`` landmarks from :func:`count_distinct_vectors`. Exact if all points fit."""
    feature_cols = [quoted(name) for name in features]
    mean_exprs = (f"sum(_copies * {col}) / sum(_copies)" for col in feature_cols)
    n_rows, *centroid = points.selectExpr("sum(_copies)", *mean_exprs).collect()[0]
    if n_rows is None:
        return Landmarks(np.empty((0, len(feature_cols))), np.empty(0), np.empty(0), 0)

    radius = f"sqrt({squared_distance_to(features, centroid)})"
    mean_radius = points.selectExpr(f"sum(_copies * {radius}) / {n_rows}").collect()[0][
        0
    ]
    uniform_hash = f"(shiftrightunsigned(xxhash64({seed}L, {', '.join(feature_cols)}), 11) + 1) / {2**53}"
    prioritized = points.selectExpr(
        *feature_cols,
        "_copies",
        f"_copies * (1 + {radius} / {double_literal(mean_radius or 1)}) AS _size",
    ).selectExpr("*", f"_size / ({uniform_hash}) AS _priority")
    sample = top_rows(prioritized, [desc("_priority")], size + 1).toArrow()
    sample = as_matrix(sample.sort_by([("_priority", "descending")]).columns)
    vectors, (counts, sizes, _) = sample[:size, :-3], sample[:size, -3:].T
    if len(sample) <= size:
        return Landmarks(vectors, counts, counts, n_rows)

    threshold = sample[size, -1]
    inclusion_probs = np.minimum(1, sizes / threshold)
    weights = counts / inclusion_probs
    below_threshold = sizes < threshold
    if below_threshold.any():
        population = prioritized.filter(f"_size < {double_literal(threshold)}")
        weights[below_threshold] = _calibrate_weights(
            vectors[below_threshold], weights[below_threshold], population, features
        )
    return Landmarks(vectors, weights, counts, n_rows)


def _calibrate_weights(
    vectors: np.ndarray, weights: np.ndarray, points: DataFrame, features: Sequence[str]
) -> np.ndarray:
    """Minimally adjust the weights to reproduce the count, centroid and variance of ``points``.

    Sums of squared distances from any point are then exact, which removes most of the sampling
    error in sums of distances (Deville and Sarndal, 1992).
    """
    origin = np.average(vectors, axis=0, weights=weights)
    centered_exprs = (
        f"{quoted(name)} - {double_literal(x)}" for name, x in zip(features, origin)
    )
    moment_exprs = ["1D", *centered_exprs, squared_distance_to(features, origin)]
    target_totals = np.array(
        points.selectExpr(*(f"sum(_copies * ({m}))" for m in moment_exprs)).collect()[0]
    )

    centered = vectors - origin
    design_matrix = np.column_stack(
        [np.ones(len(vectors)), centered, np.square(centered).sum(axis=1)]
    )
    scales = (
        np.abs(design_matrix).max(axis=0).clip(min=1e-6 * np.abs(centered).max() or 1)
    )
    design_matrix = design_matrix / scales
    target_totals = target_totals / scales
    gram_matrix = design_matrix.T @ (weights[:, None] * design_matrix)
    correction = np.linalg.lstsq(
        gram_matrix, target_totals - weights @ design_matrix, rcond=1e-6
    )[0]
    return weights * (1 + design_matrix @ correction)
