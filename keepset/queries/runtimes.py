"""Reports on the timing log that selection runs append to."""

from pyspark.sql import DataFrame, SparkSession

from keepset.jobs.runtimes import write_runtime_series
from keepset.operators import runtimes
from keepset.operators.evaluation import grade
from keepset.plans.storage import checkpoint, new_scratch_path
from keepset.sources.catalog import FEATURES, Catalog
from keepset.sources.run_log import parse_runs
from keepset.sources.sinks import write_ordered_csv


def runtime_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the data for the runtime chart: total time by dataset size for each method."""
    output = output or new_scratch_path(spark, "runtimes")
    log_path = Catalog(spark, data_dir).path("run_log")
    return write_runtime_series(spark, log_path, f"{output}/runtime_series.csv")


def run_time_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize total runtime and its per-phase breakdown by method and dataset size."""
    return runtimes.summarize_runtimes(
        parse_runs(Catalog(spark, data_dir).read("run_log"))
    )


def runtime_scaling_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each method's runtime against table size and predict the time for 100 million rows."""
    runs_df = parse_runs(Catalog(spark, data_dir).read("run_log"))
    return runtimes.fit_scaling_model(runs_df, predict_rows=100_000_000)


def runtime_quality_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a report of runtime, diversity and score by method, dataset size and budget."""
    output = output or new_scratch_path(spark, "runtimes")
    catalog = Catalog(spark, data_dir)
    metrics_df = grade(
        catalog.selections().filter(runtimes.has_run_params_sql()),
        "file_name",
        FEATURES,
    )
    report_df = checkpoint(
        runtimes.build_quality_report(metrics_df, parse_runs(catalog.read("run_log")))
    )
    write_ordered_csv(
        report_df, f"{output}/runtime_quality.csv", ["method", "budget", "rows"]
    )
    return report_df
