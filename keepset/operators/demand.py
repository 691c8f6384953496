"""Profile the conditions, columns and values queried by the valid lines of a workload."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from keepset.functions.clauses import (
    canonicalize_clauses,
    is_contradictory,
    parse_typed_clauses,
)
from keepset.functions.text import quoted, string_literal
from keepset.plans.storage import checkpoint, ensure_min_partitions
from keepset.schema import feature_columns


def compact(lines: DataFrame) -> DataFrame:
    """Deduplicate logically equivalent conditions and count the lines and queries of each.

    Each condition is represented by its lexicographically smallest text.
    """
    distinct_conditions = (
        lines.groupBy("conds")
        .count()
        .groupBy(expr(f"{canonicalize_clauses('conds')} AS clauses"))
        .agg(expr("min(conds) AS conds"), expr("sum(count) AS n_lines"))
        .selectExpr("*", "string(clauses) AS meaning")
    )
    query_counts = (
        ensure_min_partitions(lines)
        .groupBy(expr(f"string({canonicalize_clauses('conds')}) AS meaning"))
        .agg(expr("count(DISTINCT q_id) AS n_queries"))
    )
    return distinct_conditions.join(query_counts, "meaning").selectExpr(
        "conds",
        "size(clauses) AS n_clauses",
        f"{is_contradictory('clauses')} AS contradictory",
        "n_lines",
        "n_queries",
    )


def compute_column_set_demand(lines: DataFrame) -> DataFrame:
    """Return the number and fraction of queries that filter on each combination of columns."""
    column_set = f"array_join(sort_array(array_distinct(({parse_typed_clauses('conds')}).attr)), ',')"
    counts = checkpoint(
        ensure_min_partitions(lines)
        .selectExpr("q_id", f"{column_set} AS column_set")
        .rollup("column_set")
        .agg(expr("count(DISTINCT q_id) AS n_queries"))
    )
    total_queries = counts.filter("column_set IS NULL").select("n_queries").scalar()
    column_set_counts = counts.filter("column_set IS NOT NULL")
    return column_set_counts.withColumn("share", col("n_queries") / total_queries)


def compute_value_demand_and_supply(table: DataFrame, lines: DataFrame) -> DataFrame:
    """For each feature value, count the rows that contain it and the queries that filter on it."""
    features = feature_columns(table)
    stack_args = ", ".join(
        f"{string_literal(name.lower())}, {quoted(name)}" for name in features
    )
    supply = (
        table.selectExpr(f"stack({len(features)}, {stack_args}) AS (attr, value)")
        .filter("value IS NOT NULL")
        .selectExpr("attr", "value", "true AS held")
    )
    demand = (
        ensure_min_partitions(lines)
        .selectExpr("q_id", f"inline({parse_typed_clauses('conds')})")
        .filter("attr != 'row_id'")
        .distinct()
        .selectExpr("attr", "value", "false AS held")
    )
    return (
        supply.unionByName(demand)
        .groupBy("attr", "value")
        .agg(expr("count_if(held) AS n_rows"), expr("count_if(NOT held) AS n_queries"))
    )
