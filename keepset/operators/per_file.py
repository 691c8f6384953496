"""Run both selection methods on many uploaded tables at once, each with its own schema.

The input is what :func:`keepset.sources.uploads.parse_uploads` accepts: ``file_name, line_no,
row_id, names, cells``. Ids may be duplicated or missing, so ties go to the lower ``line_no``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from keepset.functions.vectors import extract_named_values
from keepset.operators.bounds import BOUND_SLACK
from keepset.operators.euclidean import compute_point_dissimilarity
from keepset.operators.features import standardize_by_group
from keepset.operators.pooling import with_pooled_popularity
from keepset.operators.selection import importance_order
from keepset.operators.workload import filter_valid_lines
from keepset.plans.joins import adaptive_join
from keepset.plans.ranking import top_per_group
from keepset.plans.storage import checkpoint
from keepset.schema import SCORE_DECIMALS, validate_budget
from keepset.settings import BLOCK_ROWS

# Above this many blocks per file, the extra pruning passes are cheaper than comparing all pairs.
_BLOCKS_BEFORE_PRUNING = 4


def score_files(
    rows: DataFrame, workload: DataFrame, query_features: Sequence[str]
) -> DataFrame:
    """Add ``pop`` for a workload that filters on ``row_id`` and ``query_features``.

    A clause on a column that is missing from a file matches no rows in that file. Rows with the
    same ``file_name`` and ``row_id`` pool their hits.
    """
    columns = ["row_id", *query_features]
    lines = filter_valid_lines(workload, columns)
    flattened = rows.selectExpr(
        "*", *extract_named_values("names", "cells", query_features)
    )
    return with_pooled_popularity(
        flattened, lines, columns, ["file_name", "row_id"]
    ).drop(*query_features)


def select_popular_per_file(scored: DataFrame, budget: int) -> DataFrame:
    """Apply Method 1 to each file and add the ``rank`` of each selected row."""
    validate_budget(budget)
    return top_per_group(scored, ["file_name"], [desc("pop"), "line_no"], budget)


def select_important_per_file(scored: DataFrame, budget: int) -> DataFrame:
    """Apply Euclidean Method 2 to per-file z-scores, adding ``importance`` and ``rank``."""
    validate_budget(budget)
    standardized = standardize_by_group(
        scored.selectExpr("*", "file_name AS group", "cells AS vector"),
        "group",
        "vector",
    )
    is_complete_sql = "forall(vector, cell -> cell IS NOT NULL)"
    rows = checkpoint(
        standardized.withColumn("vector", expr(f"if({is_complete_sql}, vector, NULL)"))
    )
    points = checkpoint(
        rows.filter("vector IS NOT NULL")
        .groupBy("group", "vector")
        .agg(
            expr("count(*) AS weight"),
            expr("max(pop) AS pop"),
            expr("min(line_no) AS line_no"),
        )
    )

    pruning_threshold = _BLOCKS_BEFORE_PRUNING * BLOCK_ROWS.get(scored.sparkSession)
    if points.groupBy("group").count().filter(f"count > {pruning_threshold}").isEmpty():
        scores = compute_point_dissimilarity(points)
    else:
        scores = _score_top_candidates(points, budget)

    with_importance = adaptive_join(
        rows, scores.drop("n_others"), ["group", "vector"], "left"
    ).selectExpr(*scored.columns, "pop * dissimilarity AS importance")
    return top_per_group(
        with_importance, ["file_name"], importance_order("line_no"), budget
    )


def _score_top_candidates(points: DataFrame, budget: int) -> DataFrame:
    """Compute dissimilarity only for the points that could be selected from their file.

    The ``budget`` points with the highest upper bounds are scored first. Their minimum importance
    becomes the threshold, and every other point whose bound reaches it is scored next. A point
    that no query matches always has importance 0, so only the earliest of those can be selected.
    """
    bounded = checkpoint(_with_importance_upper_bound(points))
    flagged = bounded.selectExpr("*", "pop > 0 AS touched")
    initial = top_per_group(
        flagged, ["group", "touched"], [desc("bound"), "line_no"], budget
    )
    point_key = ["group", "line_no"]
    marked = checkpoint(
        adaptive_join(bounded, initial.select(*point_key, "touched"), point_key, "left")
    )
    initial_scores = checkpoint(
        compute_point_dissimilarity(marked, "touched IS NOT NULL")
    )

    thresholds = (
        initial_scores.join(marked.filter("touched"), ["group", "vector"])
        .groupBy("group")
        .agg(expr(f"min(pop * dissimilarity) - 1e-{SCORE_DECIMALS} AS bar"))
    )
    with_threshold = adaptive_join(marked, thresholds, ["group"])
    remaining_scores = compute_point_dissimilarity(
        with_threshold, "touched IS NULL AND pop > 0 AND bound >= bar"
    )
    return initial_scores.unionByName(remaining_scores)


def _with_importance_upper_bound(points: DataFrame) -> DataFrame:
    """Add ``bound``: popularity times the root mean square distance to the file's other rows."""
    moments = (
        points.selectExpr("group", "weight", "posexplode(vector) AS (position, cell)")
        .groupBy("group", "position")
        .agg(
            expr("sum(weight) AS n"),
            expr("sum(weight * cell) AS sum"),
            expr("sum(weight * cell * cell) AS squares"),
        )
        .groupBy("group", "n")
        .agg(
            expr("sort_array(collect_list(struct(position, sum, squares))) AS moments")
        )
    )
    squared_distances = """aggregate(
        zip_with(vector, moments, (x, m) -> n * x * x - 2 * x * m.sum + m.squares),
        0D, (sum, term) -> sum + term)"""
    bound = f"pop * {BOUND_SLACK}D * sqrt(try_divide({squared_distances}, n - weight))"
    return adaptive_join(points, moments, ["group"]).selectExpr(
        *points.columns, f"{bound} AS bound"
    )
