"""Upper bounds on a row's Euclidean dissimilarity, which let Method 2 prune most rows.

A mean is at most the root mean square, and the mean squared distance from x to any set of rows is
``|x - centroid|^2 + variance``. Excluding the m duplicates of x from n rows scales the mean by
``n / (n - m)``, and m is at most the number of rows in the hash bucket of x.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from keepset.functions.kernels import (
    as_matrix,
    compute_distance_sums,
    find_nearest_neighbors,
)
from keepset.functions.text import double_literal, quoted
from keepset.functions.vectors import as_vector, is_complete, squared_distance_to
from keepset.operators.landmarks import count_distinct_vectors, sample_landmarks
from keepset.plans.storage import ensure_min_partitions
from keepset.schema import SCORE_DECIMALS

# Bounds are scaled by this factor so that floating-point error cannot make them too low.
BOUND_SLACK = 1 + 1e-6

_DUPLICATE_BUCKETS = 2048
_TOP_BUCKETS = 64


@dataclass(frozen=True)
class DissimilarityBounds:
    """Upper bounds for the rows of one table. Both are null wherever the dissimilarity is null."""

    table: DataFrame
    features: Sequence[str]
    mean_square: str
    copy_factor: str

    @classmethod
    def of(cls, table: DataFrame, features: Sequence[str]) -> "DissimilarityBounds":
        """Build the bounds from a single aggregation with a fixed-size result."""
        bucket_expr = f"pmod(xxhash64({as_vector(features)}), {_DUPLICATE_BUCKETS})"
        value_exprs = ", ".join([*map(quoted, features), bucket_expr])
        # One group per feature and one per hash bucket. Buckets use negative group keys.
        stats = (
            table.where(is_complete(features))
            .selectExpr(f"posexplode(array({value_exprs})) AS (position, cell)")
            .groupBy(
                expr(
                    f"if(position < {len(features)}, position, -1 - int(cell)) AS number"
                )
            )
            .agg(
                expr("count(*) AS n"),
                expr("avg(cell) AS mean"),
                expr("var_pop(cell) AS variance"),
                expr("min(cell) < max(cell) AS varies"),
            )
            .collect()
        )
        feature_stats = sorted(row for row in stats if row.number >= 0)
        if not any(row.varies for row in feature_stats):
            return cls(table, features, "double(NULL)", "double(NULL)")

        squared_distance = squared_distance_to(
            features, [row.mean for row in feature_stats]
        )
        variance = double_literal(sum(row.variance for row in feature_stats))
        bucket_sizes = {-1 - row.number: row.n for row in stats if row.number < 0}
        return cls(
            table,
            features,
            f"({squared_distance} + {variance})",
            _duplicate_correction_factor(bucket_expr, bucket_sizes),
        )

    def rough(self) -> Column:
        """Return a bound from the global centroid: no extra scan, usually a few percent high."""
        return expr(f"sqrt({self.mean_square} * {self.copy_factor})") * BOUND_SLACK

    def tight(self) -> Column:
        """Return a tighter bound by clustering the rows around their nearest landmark.

        This costs a few extra scans, but stays accurate even with outliers or many duplicates.
        """
        sizes, centroids, variances = self._neighbourhoods()
        # Append each cluster's standard deviation as an extra coordinate, so that the distance to
        # its centroid equals the root mean square distance to its rows.
        augmented_centroids = np.column_stack([centroids, np.sqrt(variances)])

        @arrow_udf("double")
        def mean_distance(*feature_arrays: pa.Array) -> pa.Array:
            padded_vectors = np.pad(as_matrix(feature_arrays), [(0, 0), (0, 1)])
            return pa.array(
                compute_distance_sums(padded_vectors, augmented_centroids, sizes)[0]
                / sizes.sum(),
                from_pandas=True,
            )

        return (
            mean_distance(*map(quoted, self.features))
            * expr(self.copy_factor)
            * BOUND_SLACK
        )

    def _neighbourhoods(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the count, centroid and variance of the rows nearest to each landmark."""
        feature_cols = [quoted(name) for name in self.features]
        points = count_distinct_vectors(self.table, self.features)
        landmarks = sample_landmarks(points, self.features).vectors

        @arrow_udf("struct<number: bigint, distance: double>")
        def nearest_landmark(*feature_arrays: pa.Array) -> pa.Array:
            nearest = find_nearest_neighbors(
                as_matrix(feature_arrays), landmarks, SCORE_DECIMALS
            )
            return pa.StructArray.from_arrays(nearest, ["number", "distance"])

        mean_exprs = (
            f"sum(_copies * {x}) / sum(_copies)"
            for x in ["pow(_near.distance, 2)", *feature_cols]
        )
        stats = as_matrix(
            ensure_min_partitions(points)
            .withColumn("_near", nearest_landmark(*feature_cols))
            .groupBy("_near.number")
            .agg(*map(expr, ["sum(_copies)", *mean_exprs]))
            .toArrow()
            .columns
        )
        (landmark_ids, sizes, mean_squares), centroids = stats.T[:3], stats[:, 3:]
        squared_offsets = np.square(
            centroids - landmarks[landmark_ids.astype(int)]
        ).sum(axis=1)
        return sizes, centroids, (mean_squares - squared_offsets).clip(min=0)


def _duplicate_correction_factor(bucket_expr: str, bucket_sizes: dict[int, int]) -> str:
    """Return a SQL expression for ``n / (n - m)``.

    Only the largest buckets are listed; all others use the factor of the smallest one listed.
    """
    n_rows = sum(bucket_sizes.values())
    top_buckets = sorted(bucket_sizes, key=bucket_sizes.get, reverse=True)[
        :_TOP_BUCKETS
    ]
    factors = [
        double_literal(n_rows / max(n_rows - bucket_sizes[bucket], 1))
        for bucket in top_buckets
    ]
    map_entries = ", ".join(
        f"{bucket}L, {factor}" for bucket, factor in zip(top_buckets, factors)
    )
    return f"coalesce(try_element_at(map({map_entries}), {bucket_expr}), {factors[-1]})"
