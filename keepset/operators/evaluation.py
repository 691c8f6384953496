"""Evaluate many selections at once, in one DataFrame with a key column that identifies each.

A selection's score ``imp_rprime`` is its mean popularity ``imp_mean`` times its ``diversity``: the
mean distance over all pairs of its complete rows, including duplicates and zero distances.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from keepset.functions.vectors import as_vector, is_complete, l2_norm
from keepset.operators import cosine
from keepset.operators.euclidean import sum_pairwise_distances, to_weighted_points
from keepset.plans.joins import adaptive_join
from keepset.plans.storage import checkpoint_with
from keepset.schema import validate_metric

_EUCLIDEAN_DIVERSITY = (
    "if(n_complete < 2, 0D, pair_total / n_complete / (n_complete - 1))"
)


def grade(
    selections: DataFrame, key: str, features: Sequence[str], metric: str = "euclidean"
) -> DataFrame:
    """Return ``key, rows, n_incomplete, imp_mean, diversity, imp_rprime`` for each selection.

    ``imp_mean`` is 1 if ``pop`` is missing or all null. Diversity is 0 with fewer than two complete
    rows. The cosine metric is a single aggregation, so it also works on a streaming DataFrame.
    """
    validate_metric(metric)
    agg_exprs = [
        "count(*) AS rows",
        f"count_if({is_complete(features)}) AS n_complete",
        f"{'coalesce(avg(pop), 1D)' if 'pop' in selections.columns else '1D'} AS imp_mean",
    ]
    if metric == "cosine":
        with_norm = selections.selectExpr("*", f"{l2_norm(features)} AS _length")
        aggregates = with_norm.groupBy(key).agg(
            *map(expr, agg_exprs + cosine.direction_sum_exprs(features))
        )
        diversity_expr = cosine.DIVERSITY_SQL
    else:
        complete = selections.filter(is_complete(features))
        vectors = complete.selectExpr(key, f"{as_vector(features)} AS vector")
        aggregates = _with_pairwise_distance_sum(
            selections.groupBy(key).agg(*map(expr, agg_exprs)), vectors, key
        )
        diversity_expr = _EUCLIDEAN_DIVERSITY
    return aggregates.selectExpr(
        key,
        "rows",
        "rows - n_complete AS n_incomplete",
        "imp_mean",
        f"{diversity_expr} AS diversity",
    ).selectExpr("*", "imp_mean * diversity AS imp_rprime")


def vector_set_diversity(df: DataFrame, key: str, n_dimensions: int) -> DataFrame:
    """Return ``key, n_vectors, euclidean, cosine``: both diversities of the vectors per key.

    Rows with a null ``vector`` are ignored.
    """
    features = [f"x{position}" for position in range(n_dimensions)]
    flattened = df.selectExpr(
        key, *(f"vector[{i}] AS {name}" for i, name in enumerate(features))
    )
    aggregates = (
        flattened.selectExpr("*", f"{l2_norm(features)} AS _length")
        .groupBy(key)
        .agg(
            *map(
                expr,
                ["count(_length) AS n_complete", *cosine.direction_sum_exprs(features)],
            )
        )
    )
    return _with_pairwise_distance_sum(aggregates, df, key).selectExpr(
        key,
        "n_complete AS n_vectors",
        f"{_EUCLIDEAN_DIVERSITY} AS euclidean",
        f"{cosine.DIVERSITY_SQL} AS cosine",
    )


def _with_pairwise_distance_sum(
    aggregates: DataFrame, vectors: DataFrame, key: str
) -> DataFrame:
    distance_sums = sum_pairwise_distances(to_weighted_points(vectors, key))
    return aggregates.join(distance_sums.withColumnRenamed("group", key), key, "left")


def with_jaccard(
    metrics: DataFrame, selections: DataFrame, key: str, baseline: DataFrame | None
) -> DataFrame:
    """Add ``jaccard``: the Jaccard similarity of each selection's row ids to the baseline's.

    It is null without a baseline, and 0 if both id sets are empty.
    """
    if baseline is None:
        return metrics.selectExpr("*", "double(NULL) AS jaccard")
    baseline_ids = baseline.select("row_id").dropna().distinct()
    baseline_ids, (n_baseline,) = checkpoint_with(baseline_ids, "count(*)")
    selected_ids = (
        selections.select(key, "row_id").filter("row_id IS NOT NULL").distinct()
    )
    intersection_size = "count(shared)"
    overlaps = (
        adaptive_join(
            selected_ids,
            baseline_ids.selectExpr("row_id", "true AS shared"),
            ["row_id"],
            "left",
        )
        .groupBy(key)
        .agg(
            expr(
                f"{intersection_size} / (count(*) + {n_baseline} - {intersection_size}) AS jaccard"
            )
        )
    )
    return metrics.join(overlaps, key, "left").fillna({"jaccard": 0.0})
