"""Seeded synthetic tables and workloads.

Every random value is a hash of the seed, the row id and a salt, so the output is deterministic
regardless of partitioning or task retries.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from keepset.functions.text import quoted, string_literal
from keepset.functions.vectors import is_complete
from keepset.operators.sampling import DEFAULT_SEED, sample_with_replacement
from keepset.schema import feature_columns, generate_feature_names

# Feature and query values are the integers 0 to 20, and a query has one to three clauses.
N_VALUES = 21
MAX_CLAUSES = 3

# Scale the partition count with the table size, as a file scan would, to bound the rows per task.
_ROWS_PER_PARTITION = 1_000_000


def uniform_table(
    spark: SparkSession, n_rows: int, n_columns: int = 6, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a table with a 0-based ``row_id`` and i.i.d. uniform integers in ``col_1..n``."""
    _validate_shape(n_rows, n_columns)
    feature_exprs = (
        f"int(pmod(xxhash64({seed}L, 'cell', '{name}', id), {N_VALUES})) AS {name}"
        for name in generate_feature_names(n_columns)
    )
    n_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / _ROWS_PER_PARTITION)
    )
    return spark.range(0, n_rows, 1, n_partitions).selectExpr(
        "id AS row_id", *feature_exprs
    )


def uniform_workload(
    spark: SparkSession, n_queries: int, n_columns: int = 6, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a workload with a 0-based ``q_id`` and random ``conds``.

    Each query's columns are sampled uniformly without replacement, and its values are uniform.
    """
    _validate_shape(n_queries, n_columns)
    features = generate_feature_names(n_columns)
    value_exprs = [
        f"pmod(xxhash64({seed}L, 'value', '{name}', q_id), {N_VALUES})"
        for name in features
    ]
    length_expr = f"1 + int(pmod(xxhash64({seed}L, 'length', q_id), {min(MAX_CLAUSES, n_columns)}))"
    ids_df = spark.range(n_queries).toDF("q_id")
    return ids_df.selectExpr(
        "q_id",
        f"{_random_conditions_sql(features, value_exprs, length_expr, seed)} AS conds",
    )


def workload_from_table(
    table: DataFrame, n_queries: int, tightness: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate queries that each match at least one row, as ``q_id, conds, source_row_id``.

    Each query samples one complete row, with replacement, and filters on ``tightness`` of its
    feature values.
    """
    features = feature_columns(table)
    _validate_shape(n_queries, len(features))
    if not 1 <= tightness <= len(features):
        raise ValueError(
            f"tightness must be from 1 to {len(features)}, not {tightness}"
        )
    sampled_df = sample_with_replacement(
        table.filter(is_complete(features)), n_queries, seed
    )
    conds_expr = _random_conditions_sql(
        features, [quoted(name) for name in features], str(tightness), seed
    )
    return sampled_df.withColumnRenamed("draw", "q_id").selectExpr(
        "q_id", f"{conds_expr} AS conds", "row_id AS source_row_id"
    )


def _random_conditions_sql(
    features: Sequence[str], value_exprs: Sequence[str], length_expr: str, seed: int
) -> str:
    """Build SQL that randomly orders one clause per feature and joins the first ``length_expr``."""
    clauses = ", ".join(
        f"""struct(
            xxhash64({seed}L, 'column', {position}, q_id) AS lot,
            concat({string_literal(name + "=")}, string({value})) AS text)"""
        for position, (name, value) in enumerate(zip(features, value_exprs))
    )
    return (
        f"array_join(slice(sort_array(array({clauses})).text, 1, {length_expr}), ';')"
    )


def _validate_shape(n_rows: int, n_columns: int) -> None:
    if n_rows < 0 or n_columns < 1:
        raise ValueError(f"cannot generate {n_rows} rows over {n_columns} columns")
