"""Validate stored selections against the current table and workload.

``selections`` holds the rows of many selections: ``file_name``, ``row_id`` and recorded features.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, try_divide

from keepset.functions.vectors import as_vector
from keepset.operators.answers import count_covered_queries
from keepset.operators.popularity import with_popularity
from keepset.plans.joins import adaptive_join, salted_join
from keepset.plans.storage import checkpoint
from keepset.schema import feature_columns, query_columns


def audit(selections: DataFrame, table: DataFrame) -> DataFrame:
    """Count each file's rows, and those with a null, duplicate or unknown id or stale features."""
    vector_expr = as_vector(feature_columns(table))
    recorded = checkpoint(
        selections.groupBy(
            "file_name", "row_id", expr(f"{vector_expr} AS recorded")
        ).count()
    )
    matched = adaptive_join(
        table, recorded.select("row_id").distinct(), ["row_id"], "left_semi"
    )
    current = matched.selectExpr("row_id", f"{vector_expr} AS current")
    return (
        salted_join(recorded, current, ["row_id"], "left")
        .groupBy("file_name")
        .agg(
            expr("sum(count) AS n_rows"),
            expr("sum(if(row_id IS NULL, count, 0)) AS n_null_ids"),
            expr(
                "sum(if(row_id IS NULL, 0, count)) - count(DISTINCT row_id) AS n_repeats"
            ),
            expr(
                "sum(if(row_id IS NOT NULL AND current IS NULL, count, 0)) AS n_unknown"
            ),
            expr("sum(if(recorded != current, count, 0)) AS n_different"),
        )
    )


def coverage(selections: DataFrame, table: DataFrame, lines: DataFrame) -> DataFrame:
    """Return ``n_found, mean_pop, n_covered, coverage`` per file, based on the current table.

    The last two are the number and fraction of queries matched by at least one of the file's rows
    that are still in the table.
    """
    columns = query_columns(table)
    selected_ids = checkpoint(selections.select("file_name", "row_id").distinct())
    # Colocate each file's rows so that most duplicate matches are dropped before the shuffle.
    matched = checkpoint(
        salted_join(selected_ids, table, ["row_id"]).orderBy("file_name", "row_id")
    )

    popularity = (
        with_popularity(matched, lines, columns)
        .groupBy("file_name")
        .agg(expr("count(*) AS n_found"), expr("avg(pop) AS mean_pop"))
    )
    covered_counts = count_covered_queries(matched, "file_name", lines, columns)
    n_queries = lines.selectExpr("count(DISTINCT q_id)").scalar()
    return (
        selected_ids.select("file_name")
        .distinct()
        .join(popularity, "file_name", "left")
        .join(covered_counts, "file_name", "left")
        .fillna({"n_found": 0, "n_covered": 0})
        .withColumn("coverage", try_divide("n_covered", n_queries))
    )
