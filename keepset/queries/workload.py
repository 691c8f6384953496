"""Validate, compact and profile the query log."""

from pyspark.sql import DataFrame, SparkSession

from keepset.operators import demand
from keepset.operators.workload import (
    explode_clauses,
    find_invalid_lines,
    require_valid,
)
from keepset.plans.storage import new_scratch_path
from keepset.sources.catalog import QUERY_COLUMNS, Catalog
from keepset.sources.sinks import write_table


def validate_workload(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Quarantine invalid query log lines, each with its rejection reason.

    With ``strict``, raise an error instead, and also treat a token without ``=`` as invalid.
    """
    output = output or new_scratch_path(spark, "validation")
    log_df = Catalog(spark, data_dir).read("query_log").select("q_id", "conds")
    if strict:
        require_valid(log_df, QUERY_COLUMNS)
    return write_table(
        find_invalid_lines(log_df, QUERY_COLUMNS), f"{output}/quarantine"
    )


def workload_clauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the query log into one row per clause."""
    return explode_clauses(Catalog(spark, data_dir).read("query_log"))


def compact_workload(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate logically equivalent conditions and write them with line and query counts."""
    output = output or new_scratch_path(spark, "compaction")
    compacted_df = demand.compact(Catalog(spark, data_dir).log_lines())
    return write_table(compacted_df, f"{output}/compact_workload.parquet")


def column_set_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logged queries that filter on each combination of columns."""
    return demand.compute_column_set_demand(Catalog(spark, data_dir).log_lines())


def value_demand_and_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each feature value, count the queries that filter on it and the rows that contain it."""
    catalog = Catalog(spark, data_dir)
    return demand.compute_value_demand_and_supply(catalog.table(), catalog.log_lines())
