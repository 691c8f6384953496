"""Build the data series for the runtime chart from the raw run log."""

from pyspark.sql import DataFrame, SparkSession

from keepset.operators.runtimes import runtime_series
from keepset.plans.storage import checkpoint
from keepset.sources.folders import validate_no_path_overlap
from keepset.sources.run_log import find_invalid_runs, parse_runs, read_run_log
from keepset.sources.sinks import write_csv


def write_runtime_series(
    spark: SparkSession, run_log_path: str, output_path: str
) -> DataFrame:
    """Write ``method, rows, t_total`` in chart order, and quarantine invalid lines alongside it."""
    validate_no_path_overlap(output_path, run_log_path)
    log_df = read_run_log(spark, run_log_path)
    write_csv(find_invalid_runs(log_df), f"{output_path.rstrip('/')}.quarantine")
    series_df = runtime_series(checkpoint(parse_runs(log_df)))
    write_csv(series_df, output_path)
    return series_df
