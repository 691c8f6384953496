"""Generate synthetic tables and workloads as CSV input for the selection jobs."""

from pyspark.sql import DataFrame, SparkSession

from keepset.plans.storage import checkpoint, new_scratch_path
from keepset.sources import synthetic
from keepset.sources.catalog import Catalog
from keepset.sources.sinks import write_csv


def generate_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a uniformly distributed table with the same row count as ``feature_rows``."""
    output = output or new_scratch_path(spark, "synthetic")
    n_rows = Catalog(spark, data_dir).read("feature_rows").count()
    table_df = synthetic.uniform_table(spark, n_rows, n_columns=6, seed=42)
    write_csv(table_df, f"{output}/table.csv")
    return table_df


def generate_workload(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a uniformly distributed workload with the same line count as the query log."""
    output = output or new_scratch_path(spark, "synthetic")
    n_queries = Catalog(spark, data_dir).read("query_log").count()
    workload_df = synthetic.uniform_workload(spark, n_queries, n_columns=6, seed=42)
    write_csv(workload_df, f"{output}/workload.csv")
    return workload_df


def generate_workload_from_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write 500 two-clause queries sampled from the table, so each matches at least one row."""
    output = output or new_scratch_path(spark, "synthetic")
    table_df = Catalog(spark, data_dir).table()
    workload_df = checkpoint(
        synthetic.workload_from_table(table_df, 500, tightness=2, seed=42)
    )
    write_csv(workload_df.select("q_id", "conds"), f"{output}/workload.csv")
    return workload_df
