"""Approximate queries with stated error bounds, for when exact results are too expensive."""

from pyspark.sql import DataFrame, SparkSession

from keepset.operators import approximate
from keepset.plans.storage import new_scratch_path
from keepset.sources.catalog import Catalog
from keepset.sources.sinks import write_table


def approx_dissimilarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each row's mean non-zero Euclidean distance to the other rows of the table."""
    estimates = approximate.with_estimated_dissimilarity(
        Catalog(spark, data_dir).table()
    )
    return estimates.select("row_id", "dissimilarity")


def approx_select_by_importance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select and write the top 10% of rows by estimated importance."""
    output = output or new_scratch_path(spark, "important-tenth")
    selection = approximate.select_top_percent_by_importance(
        Catalog(spark, data_dir).scored_table(), percent=10
    )
    return write_table(selection, f"{output}/selection.parquet").select(
        "row_id", "pop", "importance"
    )


def approx_table_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the table's Euclidean diversity, which is the baseline for a random selection."""
    return approximate.estimate_diversity(Catalog(spark, data_dir).table())


def approx_log_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each row's popularity from the query log."""
    catalog = Catalog(spark, data_dir)
    query_log = catalog.read("query_log").select("q_id", "conds")
    return approximate.estimate_popularity(catalog.table(), query_log)


def approx_heavy_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the query strings that account for at least 0.2% of the query log."""
    return approximate.find_heavy_hitter_queries(
        Catalog(spark, data_dir).read("query_log"), share=0.002
    )


def approx_popularity_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the query log popularity cutoffs for the top 1, 5, 10, 25 and 50% of rows."""
    scored = Catalog(spark, data_dir).log_scored_table()
    return approximate.estimate_popularity_cutoffs(
        scored, keep_percents=(1, 5, 10, 25, 50)
    )
