"""Load uploaded CSV tables, each with its own header, and run per-file selection in one job."""

from pyspark.sql import DataFrame, SparkSession

from keepset.operators import per_file
from keepset.plans.storage import new_scratch_path
from keepset.sources.catalog import FEATURES, Catalog
from keepset.sources.sinks import write_by_key, write_table
from keepset.sources.uploads import assign_missing_row_ids, parse_uploads

BUDGET_PER_FILE = 25


def load_table_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the uploaded lines as typed rows and quarantine those without a valid ID."""
    output = output or new_scratch_path(spark, "uploads")
    return write_table(
        _load_accepted_rows(Catalog(spark, data_dir), output), f"{output}/rows.parquet"
    )


def assign_row_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign a unique ID to each line of the files uploaded without IDs and write the result."""
    output = output or new_scratch_path(spark, "row-ids")
    with_ids_df = assign_missing_row_ids(Catalog(spark, data_dir).read("table_lines"))
    return write_table(with_ids_df, f"{output}/numbered_lines.parquet")


def select_per_file_by_popularity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the top 25 rows of each uploaded file by popularity."""
    output = output or new_scratch_path(spark, "per-file")
    selected_df = per_file.select_popular_per_file(
        _load_scored_rows(spark, data_dir, output), BUDGET_PER_FILE
    )
    return _write_picks(selected_df, output).select(
        "file_name", "rank", "line_no", "row_id", "pop"
    )


def select_per_file_by_importance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the top 25 rows of each uploaded file by importance, using per-file z-scores."""
    output = output or new_scratch_path(spark, "per-file")
    scored_df = _load_scored_rows(spark, data_dir, output)
    selected_df = _write_picks(
        per_file.select_important_per_file(scored_df, BUDGET_PER_FILE), output
    )
    return selected_df.select(
        "file_name", "rank", "line_no", "row_id", "pop", "importance"
    )


def _load_accepted_rows(catalog: Catalog, output: str) -> DataFrame:
    uploads = parse_uploads(catalog.read("table_lines"))
    write_table(uploads.rejected, f"{output}/quarantine")
    return uploads.rows


def _load_scored_rows(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    catalog = Catalog(spark, data_dir)
    return per_file.score_files(
        _load_accepted_rows(catalog, output), catalog.read("workload"), FEATURES
    )


def _write_picks(selected_df: DataFrame, output: str) -> DataFrame:
    path = f"{output}/selections.parquet"
    return write_by_key(selected_df, path, "file_name", ["rank"], many_keys=True)
