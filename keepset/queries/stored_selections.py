"""Audit the stored selections against the table, the workload and each other."""

from pyspark.sql import DataFrame, SparkSession

from keepset.operators import audit, similarity
from keepset.sources.catalog import FEATURES, Catalog


def audit_selection_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, duplicate and unknown ids, and rows with stale features, in each file."""
    catalog = Catalog(spark, data_dir)
    return audit.audit(catalog.selections(), catalog.table())


def selection_file_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current mean popularity and workload coverage of each file's rows."""
    catalog = Catalog(spark, data_dir)
    return audit.coverage(
        catalog.selections(), catalog.table(), catalog.workload_lines()
    )


def similar_selection_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of files whose id sets have a Jaccard similarity of at least 0.5."""
    return similarity.find_similar_file_pairs(
        Catalog(spark, data_dir).selections(), threshold=0.5
    )


def redundant_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate row pairs (distance at most 1) in each file, which waste budget."""
    return similarity.find_close_pairs(
        Catalog(spark, data_dir).selections(), FEATURES, radius=1.0
    )
