"""Read and write the timing log, a headerless CSV with one line per selection run.

Each line contains the method, the dataset path, the budget, and five timings in seconds.
"""

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit

from keepset.functions.text import split_csv_fields, to_integer, to_number
from keepset.plans.storage import ensure_min_partitions
from keepset.sources.tables import is_parquet

PHASES = ("t_read", "t_popularity", "t_compute", "t_write")
TIMINGS = (*PHASES, "t_total")

# Dataset names encode the row count in thousands, e.g. R_20k_d6.csv.
SIZE_PATTERN = "R_([0-9]+)k"


class Stopwatch:
    """Accumulates elapsed time per phase. Each lap records the time since the previous one."""

    def __init__(self) -> None:
        self.seconds = dict.fromkeys(TIMINGS, 0.0)
        self._last = time.perf_counter()

    def lap(self, phase: str) -> None:
        now = time.perf_counter()
        self.seconds[phase] += now - self._last
        self.seconds["t_total"] += now - self._last
        self._last = now


def append_run(
    spark: SparkSession,
    path: str,
    method: str,
    dataset: str,
    budget: int,
    stopwatch: Stopwatch,
) -> None:
    """Append one run to the log directory."""
    line_col = format_run_line(method, dataset, lit(budget), stopwatch)
    append_lines(spark.sql("SELECT 1").select(line_col), path)


def format_run_line(
    method: str, dataset: str, budget: Column, *stopwatches: Stopwatch
) -> Column:
    """Format a log line with timings summed across stopwatches. Commas in paths are escaped."""
    timings = (
        f"{sum(stopwatch.seconds[name] for stopwatch in stopwatches):.2f}"
        for name in TIMINGS
    )
    prefix = f"{method},{dataset.replace(',', '%2C')}"
    return concat_ws(",", lit(prefix), budget.cast("string"), lit(",".join(timings)))


def append_lines(lines_df: DataFrame, path: str) -> None:
    """Write lines to a unique subdirectory, since concurrent writes to one path can lose data."""
    lines_df.write.mode("append").text(f"{path}/run-{uuid.uuid4().hex}")


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the log's raw ``line_text`` from text files or a Parquet table of lines."""
    if is_parquet(path):
        return spark.read.schema("line_text string").parquet(path)
    return spark.read.text(path, recursiveFileLookup=True).toDF("line_text")


def parse_runs(log_df: DataFrame) -> DataFrame:
    """Parse valid lines by field position and add the dataset size as ``rows``, null if unknown."""
    row_count_expr = (
        f"try_cast(regexp_extract(dataset, '{SIZE_PATTERN}', 1) AS DOUBLE) * 1000"
    )
    valid_df = _parse_log_lines(log_df).filter("is_valid")
    return valid_df.selectExpr(
        "method", "dataset", "threshold", *TIMINGS, f"{row_count_expr} AS rows"
    )


def find_invalid_runs(log_df: DataFrame) -> DataFrame:
    """Return lines that do not have eight fields, an integer budget and five numeric timings."""
    return _parse_log_lines(log_df).filter("NOT is_valid").select("line_text")


def _parse_log_lines(log_df: DataFrame) -> DataFrame:
    timing_exprs = (
        f"{to_number(f'get(fields, {i})')} AS {name}"
        for i, name in enumerate(TIMINGS, 3)
    )
    run_struct = f"""struct(
        size(fields) AS n_fields,
        get(fields, 0) AS method,
        get(fields, 1) AS dataset,
        {to_integer("get(fields, 2)")} AS threshold,
        {", ".join(timing_exprs)})"""
    all_non_null = " AND ".join(
        f"{name} IS NOT NULL" for name in ("threshold", *TIMINGS)
    )
    # Use a generator to split each line once; a projection would be inlined into later filters.
    parse_expr = f"inline(transform(array({split_csv_fields('line_text')}), fields -> {run_struct}))"
    parsed_df = ensure_min_partitions(log_df).selectExpr("line_text", parse_expr)
    return parsed_df.selectExpr(
        "*", f"n_fields = {3 + len(TIMINGS)} AND {all_non_null} AS is_valid"
    )
