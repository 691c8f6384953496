"""Select popular yet diverse rows by clustering and keeping the most popular row per cluster."""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    broadcast,
    col,
    expr,
    try_divide,
)

from keepset.functions.kernels import as_matrix, find_nearest_neighbors
from keepset.functions.text import quoted
from keepset.functions.vectors import is_complete
from keepset.operators.features import Scaler
from keepset.operators.landmarks import count_distinct_vectors
from keepset.plans.ranking import top_rows
from keepset.plans.storage import materialize
from keepset.schema import SCORE_DECIMALS, feature_columns

# k-means has converged once another iteration would reassign at most this fraction of the rows.
_CONVERGENCE_TOLERANCE = 0.015


@dataclass(frozen=True)
class Clustering:
    """Cluster centroids in z-score space, and the scaler that defines that space."""

    scaler: Scaler
    centres: np.ndarray

    def assign(self, rows: DataFrame, output_col: str = "cluster") -> DataFrame:
        """Add the index of the nearest centroid. Expects complete rows with unscaled features."""
        means = self.scaler.means
        stddevs = self.scaler.deviations
        centroids = self.centres

        @arrow_udf("int")
        def nearest_centroid(*feature_arrays: pa.Array) -> pa.Array:
            z_scores = (as_matrix(feature_arrays) - means) / stddevs
            return pa.array(
                find_nearest_neighbors(z_scores, centroids, SCORE_DECIMALS)[0],
                pa.int32(),
            )

        return rows.withColumn(
            output_col, nearest_centroid(*map(quoted, self.scaler.features))
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Export ``cluster, feature, centre, mean, deviation``, enough to assign new rows."""
        cluster_ids, feature_indices = np.indices(
            self.centres.shape, dtype=np.int32
        ).reshape(2, -1)
        model = {
            "cluster": cluster_ids,
            "feature": np.take(self.scaler.features, feature_indices),
            "centre": self.centres.ravel(),
            "mean": np.take(self.scaler.means, feature_indices),
            "deviation": np.take(self.scaler.deviations, feature_indices),
        }
        return spark.createDataFrame(pa.table(model)).coalesce(1)


def fit_kmeans(table: DataFrame, n_clusters: int, seed: int = 42) -> Clustering:
    """Fit k-means on the z-scores of the complete rows.

    Each iteration scans all distinct vectors, weighted by their row counts. The initial centroids
    are sampled by hashing the vectors, so the result does not depend on partitioning.
    """
    features = feature_columns(table)
    scaler = Scaler.fit(table)
    points = count_distinct_vectors(table, features)
    current = Clustering(scaler, _init_centroids(points, scaler, n_clusters, seed))
    if len(current.centres) < n_clusters:
        return current

    mean_exprs = ", ".join(
        f"sum(_copies * {quoted(name)}) / sum(_copies)" for name in features
    )
    previous = None
    for iteration in itertools.count():
        assigned = (previous or current).assign(
            current.assign(points, "_now"), "_before"
        )
        cluster_stats = (
            assigned.groupBy("_now")
            .agg(
                expr(f"array({mean_exprs}) AS mean"),
                expr("sum(if(_now = _before, 0, _copies)) AS moved"),
                expr("sum(_copies) AS n_rows"),
            )
            .collect()
        )
        if (
            previous
            and sum(
                row.moved - _CONVERGENCE_TOLERANCE * row.n_rows for row in cluster_stats
            )
            <= 0
        ):
            return previous
        centroids = current.centres.copy()
        for cluster_id, mean, *_ in cluster_stats:
            centroids[cluster_id] = (np.array(mean) - scaler.means) / scaler.deviations
        # The initial centroids are individual rows, so never accept them as the converged result.
        previous = current if iteration else None
        current = Clustering(scaler, centroids)


def _init_centroids(
    points: DataFrame, scaler: Scaler, count: int, seed: int
) -> np.ndarray:
    """Choose the initial centroids with k-means++.

    A vector's sampling weight is its row count times its squared distance to the nearest centroid.
    Each round gives every vector an exponential variate with that rate and picks the smallest.
    """
    feature_cols = [quoted(name) for name in scaler.features]
    z_scores, centroids = scaler.transform(points), []
    while len(centroids) < count:
        weight = col("_copies") * (
            _min_squared_distance(feature_cols, np.array(centroids))
            if centroids
            else 1.0
        )
        rounded_exprs = ", ".join(
            f"rint({column} * 1e{SCORE_DECIMALS}) + 0D" for column in feature_cols
        )
        hash_expr = f"shiftrightunsigned(xxhash64({seed}L, {len(centroids)}, {rounded_exprs}), 11) + 1"
        priority = try_divide(expr(f"-ln(({hash_expr}) / {2**53})"), weight)
        candidates = z_scores.select(*feature_cols, priority.alias("_priority"))
        sampled = top_rows(candidates, [asc_nulls_last("_priority")], 1).collect()
        if not sampled or sampled[0][-1] is None:
            break
        centroids.append(sampled[0][:-1])
    return np.array(centroids).reshape(len(centroids), len(feature_cols))


def _min_squared_distance(feature_cols: Sequence[str], centroids: np.ndarray) -> Column:
    """Return the squared distance to the nearest centroid.

    Uses a UDF because, with a dozen centroids, the equivalent SQL expression generates a method
    too large for the JVM to compile.
    """

    @arrow_udf("double")
    def min_squared_distance(*feature_arrays: pa.Array) -> pa.Array:
        z_scores = as_matrix(feature_arrays)
        squared_distances = (
            np.square(z_scores - centroid).sum(axis=1) for centroid in centroids
        )
        return pa.array(reduce(np.minimum, squared_distances))

    return min_squared_distance(*feature_cols)


def mark_representatives(scored: DataFrame, clustering: Clustering) -> DataFrame:
    """Assign complete rows a ``cluster`` and flag the most popular in each ``representative``."""
    complete = scored.filter(is_complete(clustering.scaler.features))
    assigned = materialize(clustering.assign(complete), "clusters")
    representatives = assigned.groupBy("cluster").agg(
        expr("min(struct(-pop, row_id)).row_id AS _chosen")
    )
    joined = assigned.join(broadcast(representatives), "cluster")
    return joined.withColumn("representative", expr("row_id = _chosen")).drop("_chosen")
