"""Measure how well a selection represents its table, using nearest-neighbor assignment."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, least

from keepset.functions.kernels import as_matrix, find_nearest_neighbors
from keepset.functions.text import quoted
from keepset.functions.vectors import is_complete
from keepset.plans.ranking import ranked_top_rows
from keepset.plans.storage import checkpoint, checkpoint_with, ensure_min_partitions
from keepset.schema import SCORE_DECIMALS, feature_columns
from keepset.settings import MAX_COLLECT_ROWS


def summarize_nearest_picks(table: DataFrame, selection: DataFrame) -> DataFrame:
    """Return ``row_id, n_rows, mean_distance, max_distance`` for each complete pick (selected row).

    Every complete row is assigned to its nearest pick. Ties go to the lower id, so a duplicate
    pick with a higher id gets no rows. Picks are broadcast in batches of bounded size, with one
    table scan per batch; only very large selections need more than one.
    """
    spark = table.sparkSession
    features = feature_columns(table)
    feature_cols = [quoted(name) for name in features]
    complete_picks = selection.filter(is_complete(features)).select(
        "row_id", *feature_cols
    )
    complete_picks, (n_picks,) = checkpoint_with(complete_picks, "count(*)")
    picks = ranked_top_rows(complete_picks, ["row_id"], n_picks)

    rows = ensure_min_partitions(
        table.filter(is_complete(features)).select(*feature_cols)
    )
    rows = rows.selectExpr("*", f"CAST(NULL AS {_NEAREST_PICK_SCHEMA}) AS _nearest")
    batch_size = MAX_COLLECT_ROWS.get(spark)
    for first_rank in range(1, n_picks + 1, batch_size):
        batch = picks.filter(
            f"rank >= {first_rank} AND rank < {first_rank + batch_size}"
        )
        vectors = as_matrix(batch.toArrow().sort_by("rank").select(features).columns)
        previous = rows if first_rank == 1 else checkpoint(rows)
        nearest = least(
            "_nearest", _nearest_pick_column(spark, vectors, first_rank, feature_cols)
        )
        rows = previous.withColumn("_nearest", nearest)

    pick_stats = rows.groupBy("_nearest.rank").agg(
        expr("count(*) AS n_rows"),
        expr("avg(_nearest.distance) AS mean_distance"),
        expr("max(_nearest.distance) AS max_distance"),
    )
    return picks.join(pick_stats, "rank", "left").selectExpr(
        "row_id", "coalesce(n_rows, 0) AS n_rows", "mean_distance", "max_distance"
    )


# Field order matters: candidates for the nearest pick are compared field by field.
_NEAREST_PICK_SCHEMA = "struct<compared: double, rank: bigint, distance: double>"


def _nearest_pick_column(
    spark: SparkSession, vectors: np.ndarray, first_rank: int, feature_cols: list[str]
) -> Column:
    broadcast_vectors = spark.sparkContext.broadcast(vectors)

    @arrow_udf(_NEAREST_PICK_SCHEMA)
    def nearest_pick(*columns: pa.Array) -> pa.Array:
        positions, distances = find_nearest_neighbors(
            as_matrix(columns), broadcast_vectors.value, SCORE_DECIMALS
        )
        fields = [distances.round(SCORE_DECIMALS), first_rank + positions, distances]
        return pa.StructArray.from_arrays(fields, ["compared", "rank", "distance"])

    return nearest_pick(*feature_cols)
