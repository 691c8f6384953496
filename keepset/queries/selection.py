"""Method 1 (popularity) and Method 2 (importance) selections, and their variants."""

from pyspark.sql import DataFrame, SparkSession

from keepset.functions.text import finite_or_null
from keepset.jobs import archive
from keepset.jobs.request_queue import run_requests
from keepset.jobs.selection import SelectionRequest, select_from_stacked_files
from keepset.operators import segments, selection
from keepset.operators.popularity import score
from keepset.plans.ranking import ranked_top_rows
from keepset.plans.storage import new_scratch_path
from keepset.queries import BUDGET
from keepset.sources.catalog import FEATURES, Catalog
from keepset.sources.sinks import write_by_key


def run_selection_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the queued requests, run the valid ones, and write their selections."""
    output = output or new_scratch_path(spark, "requests")
    catalog = Catalog(spark, data_dir)
    table_path = catalog.path("feature_rows")
    workload_path = catalog.path("workload")
    return run_requests(catalog.read("run_requests"), table_path, workload_path, output)


def select_with_repeated_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run Method 1 on the union of all stored selections, aggregating hits across duplicate ids."""
    output = f"{output or new_scratch_path(spark, 'pooled')}/method1_T{BUDGET}.csv"
    catalog = Catalog(spark, data_dir)
    feature_exprs = (f"{finite_or_null(name)} AS {name}" for name in FEATURES)
    selections_df = catalog.read("selection_rows").selectExpr(
        "file_name", "row_id", *feature_exprs
    )
    input_paths = catalog.path("selection_rows"), catalog.path("query_log")
    request = SelectionRequest(1, *input_paths, BUDGET, output)
    return select_from_stacked_files(selections_df, catalog.read("query_log"), request)


def wide_select_by_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run exact Method 2 on the 32-column table, where many rows tie in popularity."""
    return _rank_by_importance(Catalog(spark, data_dir).scored_wide_table())


def log_select_by_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run exact Method 2 using the full query log instead of the default workload."""
    catalog = Catalog(spark, data_dir)
    return _rank_by_importance(score(catalog.table(), catalog.read("query_log")))


def _rank_by_importance(scored_df: DataFrame) -> DataFrame:
    selected_df = selection.select_important(scored_df, BUDGET)
    ranked_df = ranked_top_rows(selected_df, selection.importance_order(), BUDGET)
    return ranked_df.select("rank", "row_id", "pop", "importance")


def select_distinct_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Method 1 on rows deduplicated by feature vector, so duplicates use no budget."""
    return selection.select_distinct_vectors(
        Catalog(spark, data_dir).scored_table(), BUDGET
    )


def split_keep_and_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank every row by popularity, keep the top 10% and archive the rest."""
    output = output or new_scratch_path(spark, "archive")
    split_df = archive.split_keep_and_archive(
        Catalog(spark, data_dir).scored_table(), 10, output
    )
    return split_df.select("row_id", "pop", "rank", "kept")


def select_per_app(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the top 100 rows for each client application, ranked by hits from its own queries."""
    output = output or new_scratch_path(spark, "per-app")
    catalog = Catalog(spark, data_dir)
    selected_df = segments.select_per_segment(
        catalog.table(), catalog.log_lines(), "app", 100
    )
    return write_by_key(selected_df, f"{output}/selections.parquet", "app", ["rank"])


def weekly_selection_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the selection each week and evaluate the previous one on that week's queries."""
    catalog = Catalog(spark, data_dir)
    return segments.compute_weekly_drift(catalog.table(), catalog.log_lines(), BUDGET)
