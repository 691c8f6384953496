"""The two selection methods, applied to a table that already has a ``pop`` column.

Method 1 keeps the most popular rows. Method 2 keeps the most important ones, where importance is
popularity times dissimilarity to the table. Ties always go to the lower ``row_id``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    explode,
    expr,
    lit,
    try_divide,
    when,
)

from keepset.functions.text import quoted
from keepset.operators import cosine, euclidean
from keepset.operators.bounds import DissimilarityBounds
from keepset.plans.ranking import (
    ranked_top_rows,
    top_rows,
    with_rank,
    with_running_totals,
)
from keepset.plans.storage import checkpoint, checkpoint_with
from keepset.schema import (
    SCORE_DECIMALS,
    validate_budget,
    validate_metric,
    feature_columns,
)

# Method 2 first computes exact scores for this multiple of its budget, which is usually enough.
_INITIAL_CANDIDATE_FACTOR = 2

# Scoring up to this many extra rows exactly is cheaper than computing tighter bounds.
_CHEAPER_THAN_TIGHTENING = 4000


def popularity_order() -> list[Column]:
    return [desc("pop"), asc_nulls_last("row_id")]


def importance_order(tie_break: str = "row_id") -> list[Column]:
    rounded_importance = expr(f"rint(importance * 1e{SCORE_DECIMALS})")
    return [rounded_importance.desc_nulls_last(), asc_nulls_last(tie_break)]


def select_popular(scored: DataFrame, budget: int) -> DataFrame:
    """Select up to ``budget`` rows with the highest ``pop`` (Method 1)."""
    validate_budget(budget)
    return top_rows(scored, popularity_order(), budget)


def select_important(
    scored: DataFrame, budget: int, metric: str = "euclidean"
) -> DataFrame:
    """Select the ``budget`` most important rows and add their exact ``importance`` (Method 2).

    An incomplete row, or one with no other vector to compare against, has null importance and
    sorts last. Scores do not depend on other selected rows, so duplicates can be selected together.
    """
    validate_budget(budget)
    validate_metric(metric)
    features = feature_columns(scored)
    if budget == 0 or not features:
        unranked = scored.selectExpr("*", "double(NULL) AS _dissimilarity")
        return checkpoint(_top_rows_by_importance(unranked, budget))
    if metric == "cosine":
        return checkpoint(
            _top_rows_by_importance(cosine.with_dissimilarity(scored, features), budget)
        )
    return _select_with_bound_pruning(scored, features, budget)


def _top_rows_by_importance(rows: DataFrame, budget: int) -> DataFrame:
    with_importance = rows.withColumn("importance", expr("pop * _dissimilarity")).drop(
        "_dissimilarity"
    )
    return top_rows(with_importance, importance_order(), budget)


def _select_with_bound_pruning(
    scored: DataFrame, features: Sequence[str], budget: int
) -> DataFrame:
    """Apply Euclidean Method 2, pruning by upper bounds to avoid comparing all pairs.

    Every row gets an upper bound on its importance. The rows with the highest bounds are scored
    exactly, and the lowest importance selected from them becomes the threshold. If other bounds
    reach that threshold, the step is repeated on those rows with tighter bounds. All remaining
    candidates are then scored, however many there are, so the result is exact.
    """

    def select_exact(rows: DataFrame) -> DataFrame:
        exact_scores = euclidean.with_table_dissimilarity(
            rows.drop("_bound"), scored, features
        )
        return _top_rows_by_importance(exact_scores, budget)

    bounds = DissimilarityBounds.of(scored, features)
    n_initial = _INITIAL_CANDIDATE_FACTOR * max(budget, 50)
    candidates = scored
    for bound_fn in (bounds.rough, bounds.tight):
        candidates = candidates.withColumn("_bound", col("pop") * bound_fn())
        initial = top_rows(candidates, [desc_nulls_last("_bound"), "row_id"], n_initial)
        initial, (n_bounded, min_bound) = checkpoint_with(
            initial, "count(_bound)", "min(_bound)"
        )
        picks, (min_importance, max_id) = checkpoint_with(
            select_exact(initial), "min(importance)", "max(row_id)"
        )

        # Importances that differ by less than the rounding precision may still tie.
        threshold = (min_importance or 0) - 10**-SCORE_DECIMALS
        if n_bounded < n_initial or min_bound == 0 or min_bound < threshold:
            return picks

        # A row with an upper bound of 0 can only be selected on a tie-break, by having a lower id.
        is_eligible = (col("_bound") > 0) | (col("row_id") <= max_id)
        # Filter with explode, since a generator is not pushed down. Predicate pushdown would inline
        # a column's expression at each use, scoring every row twice in a generated method too
        # large for the JVM to compile.
        retained_bound = when(
            (col("_bound") >= threshold) & is_eligible, array("_bound")
        )
        candidates = candidates.withColumn("_bound", explode(retained_bound))
        candidates, (n_candidates,) = checkpoint_with(candidates, "count(*)")
        if n_candidates <= n_initial + _CHEAPER_THAN_TIGHTENING:
            break
    return checkpoint(select_exact(candidates))


def select_distinct_vectors(scored: DataFrame, budget: int) -> DataFrame:
    """Apply Method 1 to deduplicated vectors, returning ``rank, row_id, pop, n_copies``.

    Each group of duplicates is represented by its most popular row. Null values compare as equal.
    """
    validate_budget(budget)
    representatives = (
        scored.groupBy(*map(quoted, feature_columns(scored)))
        .agg(
            expr("min(struct(-pop AS key, row_id)) AS _best"),
            expr("count(*) AS _copies"),
        )
        .selectExpr("_best.row_id", "-_best.key AS pop", "_copies AS n_copies")
    )
    ranked = ranked_top_rows(representatives, popularity_order(), budget)
    return ranked.select("rank", "row_id", "pop", "n_copies")


def with_kept_flag(scored: DataFrame, budget: int) -> DataFrame:
    """Add each row's Method 1 ``rank`` and a ``kept`` flag for the top ``budget`` rows."""
    validate_budget(budget)
    return with_rank(scored, popularity_order()).selectExpr(
        "*", f"rank <= {budget} AS kept"
    )


def popularity_histogram(scored: DataFrame) -> DataFrame:
    """Return ``pop, n_rows, budget, hit_share`` for each distinct popularity.

    ``budget`` counts the rows at least that popular, and ``hit_share`` is their share of all hits.
    """
    hits_sql = "double(pop) * n_rows"
    histogram = scored.groupBy("pop").agg(expr("count(*) AS n_rows"))
    histogram, (total_hits,) = checkpoint_with(
        histogram, f"coalesce(sum({hits_sql}), 0D)"
    )
    cumulative = with_running_totals(
        histogram, [desc("pop")], {"budget": "n_rows", "hits": hits_sql}
    )
    hit_share = try_divide("hits", lit(total_hits))
    return cumulative.select("pop", "n_rows", "budget", hit_share.alias("hit_share"))
