"""Exact sums of Euclidean distances.

A row's *dissimilarity* is its mean distance to the complete rows at a non-zero distance. The row
and its duplicates are excluded from both sum and count; other vectors count once per occurrence.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from keepset.functions.kernels import as_matrix, compute_distance_sums
from keepset.functions.text import quoted
from keepset.functions.vectors import as_vector, is_complete
from keepset.plans.joins import adaptive_join
from keepset.plans.storage import checkpoint, ensure_min_partitions
from keepset.plans.tiles import build_tiles, unpack_tiles
from keepset.settings import BROADCAST_BYTES, MAX_COLLECT_ROWS


def to_weighted_points(df: DataFrame, group_expr: str) -> DataFrame:
    """Deduplicate non-null vectors per SQL ``group_expr`` into ``group, vector, weight``."""
    return checkpoint(
        df.filter("vector IS NOT NULL")
        .groupBy(expr(f"{group_expr} AS group"), "vector")
        .agg(expr("count(*) AS weight"))
    )


def compute_point_dissimilarity(
    points: DataFrame, target_filter: str = "true"
) -> DataFrame:
    """Return ``group, vector, n_others, dissimilarity`` for each target point within its group."""

    def reduce_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pre-aggregate consecutive tiles that share a left block before emitting its vectors."""
        tiles = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
        for _, block_tiles in groupby(
            tiles, lambda tile: tile.select(["group", "left_no"]).to_pylist()
        ):
            sums = 0
            for tile in block_tiles:
                ((left, right),) = unpack_tiles(tile)
                sums += np.array(compute_distance_sums(left.vectors, *right))
            yield pa.record_batch(
                {
                    "group": pa.repeat(tile["group"][0], len(left.vectors)),
                    "vector": tile["left"].flatten().field("vector"),
                    "total": sums[0],
                    "others": sums[1],
                }
            )

    schema = f"group {_get_group_data_type(points)}, vector array<double>, total double, others double"
    return (
        build_tiles(points, target_filter)
        .mapInArrow(reduce_tiles, schema)
        .groupBy("group", "vector")
        .agg(
            expr("bigint(sum(others)) AS n_others"),
            expr("try_divide(sum(total), sum(others)) AS dissimilarity"),
        )
    )


def sum_pairwise_distances(points: DataFrame) -> DataFrame:
    """Return ``group, pair_total``: the sum of distances over all ordered row pairs per group.

    Distance is symmetric, so only the tiles on and above the diagonal are computed.
    """

    def reduce_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = [
                compute_distance_sums(left.vectors, *right)[0] @ left.weights
                for left, right in unpack_tiles(batch)
            ]
            keys = batch.select(["group", "left_no", "right_no"])
            yield keys.append_column("total", pa.array(totals, pa.float64()))

    schema = f"group {_get_group_data_type(points)}, left_no bigint, right_no bigint, total double"
    return (
        build_tiles(points)
        .filter("left_no <= right_no")
        .mapInArrow(reduce_tiles, schema)
        .groupBy("group")
        .agg(expr("sum(if(left_no = right_no, total, 2 * total)) AS pair_total"))
    )


def with_vector_dissimilarity(df: DataFrame) -> DataFrame:
    """Add ``n_others`` and ``dissimilarity``, computed from the ``vector`` column.

    The cost is quadratic in the number of distinct vectors. A null vector affects no other row.
    """
    scores = compute_point_dissimilarity(to_weighted_points(df, "0")).drop("group")
    return adaptive_join(df, scores, ["vector"], "left").fillna({"n_others": 0})


def with_table_dissimilarity(
    targets: DataFrame, table: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add each target row's ``_dissimilarity`` to the table, or null if the row is incomplete.

    A small set of distinct targets is broadcast, which takes one scan and no shuffle of the
    table. Larger sets are compared with the table tile by tile.
    """
    spark = table.sparkSession
    vector_expr = f"{as_vector(features)} AS vector"
    complete = table.filter(is_complete(features))
    distinct_targets = (
        targets.filter(is_complete(features)).selectExpr(vector_expr).distinct()
    )

    broadcast_limit = min(
        MAX_COLLECT_ROWS.get(spark), BROADCAST_BYTES.get(spark) // (8 * len(features))
    )
    vectors = [row.vector for row in distinct_targets.take(broadcast_limit + 1)]
    if not vectors:
        return targets.selectExpr("*", "double(NULL) AS _dissimilarity")

    keyed = targets.selectExpr("*", f"{as_vector(features)} AS _vector")
    if len(vectors) <= broadcast_limit:
        dissimilarities = _compute_dissimilarity_by_scan(
            np.array(vectors), complete.select(*map(quoted, features))
        )
        scores = spark.createDataFrame(
            pa.table({"_vector": vectors, "_dissimilarity": dissimilarities})
        )
        return keyed.join(broadcast(scores), "_vector", "left").drop("_vector")

    points = checkpoint(
        complete.selectExpr(vector_expr, "1 AS weight")
        .unionByName(distinct_targets.selectExpr("vector", "0 AS weight"))
        .groupBy(expr("0 AS group"), "vector")
        .agg(expr("sum(weight) AS weight"), expr("min(weight) = 0 AS wanted"))
    )
    scores = compute_point_dissimilarity(points, "wanted")
    scores = scores.selectExpr("vector AS _vector", "dissimilarity AS _dissimilarity")
    return adaptive_join(keyed, scores, ["_vector"], "left").drop("_vector")


def _compute_dissimilarity_by_scan(
    vectors: np.ndarray, feature_rows: DataFrame
) -> pa.Array:
    """Broadcast a bounded set of vectors and return their dissimilarities to ``feature_rows``."""
    broadcast_vectors = feature_rows.sparkSession.sparkContext.broadcast(vectors)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, len(broadcast_vectors.value)))
        for batch in batches:
            sums += compute_distance_sums(
                broadcast_vectors.value, as_matrix(batch.columns), np.ones(len(batch))
            )
        indices = np.arange(len(broadcast_vectors.value))
        yield pa.record_batch({"number": indices, "total": sums[0], "others": sums[1]})

    means = (
        ensure_min_partitions(feature_rows)
        .mapInArrow(compute_partial_sums, "number bigint, total double, others double")
        .groupBy("number")
        .agg(expr("try_divide(sum(total), sum(others)) AS mean"))
        .toArrow()
    )
    broadcast_vectors.destroy()
    return means.sort_by("number")["mean"].combine_chunks()


def _get_group_data_type(points: DataFrame) -> str:
    return points.schema["group"].dataType.simpleString()
