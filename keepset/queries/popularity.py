"""Match workloads against the table, and count the hits by row or by query."""

from pyspark.sql import DataFrame, SparkSession

from keepset.jobs.scored_table import ScoredTable
from keepset.operators import answers, forecast, matching, selection
from keepset.operators.history import popularity_over_time
from keepset.plans.storage import new_scratch_path, ensure_min_partitions, materialize
from keepset.sources.catalog import Catalog
from keepset.sources.sinks import write_table


def answer_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that match a single equality query, tagged with the query id."""
    # Read the raw columns to allow predicate pushdown; missing values never match anyway.
    raw_df = Catalog(spark, data_dir).read("feature_rows")
    return matching.filter_by_query(raw_df, 0, " COL_1 = 10; col_3=11.0;")


def workload_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every matching (row, workload query) pair."""
    catalog = Catalog(spark, data_dir)
    return answers.hits(
        ensure_min_partitions(catalog.table()), catalog.workload_lines()
    )


def row_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the workload queries that each row matches."""
    return Catalog(spark, data_dir).scored_table().select("row_id", "pop")


def wide_row_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the queries that each row of the 32-column table matches."""
    return Catalog(spark, data_dir).scored_wide_table().select("row_id", "pop")


def log_popularity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the table with each row's exact popularity over the full query log."""
    output = output or new_scratch_path(spark, "log-popularity")
    scored_df = Catalog(spark, data_dir).log_scored_table()
    return write_table(scored_df, f"{output}/scored_rows.parquet").select(
        "row_id", "pop"
    )


def point_in_time_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logged queries that each row matched, using its version as of each query's time."""
    catalog = Catalog(spark, data_dir)
    return popularity_over_time(
        catalog.table(), catalog.read("row_changes"), catalog.log_lines()
    )


def query_answer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows matching each logged query, to identify empty and low-selectivity queries."""
    catalog = Catalog(spark, data_dir)
    return answers.count_query_matches(
        ensure_min_partitions(catalog.table()), catalog.log_lines()
    )


def popularity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the popularity distribution and the budget required for each popularity cutoff."""
    return selection.popularity_histogram(Catalog(spark, data_dir).scored_table())


def merge_row_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the scored table, merge the row changes into it, and return the updated rows."""
    output = output or new_scratch_path(spark, "merge")
    catalog = Catalog(spark, data_dir)
    scored_table = ScoredTable(spark, f"{output}/table", catalog.read("workload"))
    scored_table.initialize(catalog.table())
    scored_table.merge(catalog.read("row_changes"))
    return scored_table.rows()


def forecast_row_popularity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast row popularity for the log's latest week from earlier weeks, and save the model."""
    output = output or new_scratch_path(spark, "forecast")
    catalog = Catalog(spark, data_dir)
    history_df = materialize(
        forecast.build_weekly_history(catalog.table(), catalog.log_lines()), "history"
    )
    model, forecasts_df = forecast.backtest(ensure_min_partitions(history_df))
    write_table(model.to_frame(spark), f"{output}/model.parquet")
    return forecasts_df
