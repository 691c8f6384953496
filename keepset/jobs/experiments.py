"""Experiments that run both selection methods and evaluate their results."""

import time
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from keepset.jobs.evaluation import evaluate_results
from keepset.operators.comparison import METRIC_COLUMNS, union_selections
from keepset.operators.evaluation import grade
from keepset.operators.features import normalize_table
from keepset.operators.popularity import score
from keepset.operators.sampling import DEFAULT_SEED
from keepset.operators.selection import (
    importance_order,
    popularity_order,
    select_important,
    select_popular,
)
from keepset.plans.storage import checkpoint
from keepset.schema import feature_columns, generate_feature_names
from keepset.sources.sinks import write_ordered_csv
from keepset.sources.synthetic import uniform_table, uniform_workload


def select_and_evaluate(
    scored_df: DataFrame, budget: int, results_path: str
) -> DataFrame:
    """Write both methods' selections to ``results_path``, then evaluate the written files.

    Method 1 is the baseline. The summary is written to the same directory; it has no feature
    columns, so a rerun does not mistake it for a selection.
    """
    baseline = f"method1_T{budget}.csv"
    popular_df = select_popular(scored_df, budget)
    important_df = select_important(scored_df, budget)
    write_ordered_csv(popular_df, f"{results_path}/{baseline}", popularity_order())
    write_ordered_csv(
        important_df, f"{results_path}/method2_T{budget}.csv", importance_order()
    )
    summary_path = f"{results_path}/evaluation_summary.csv"
    features = feature_columns(scored_df)
    return evaluate_results(
        scored_df.sparkSession, results_path, summary_path, features, baseline=baseline
    )


def scale_sweep(
    spark: SparkSession,
    base_rows: int,
    scales: Sequence[int] = (1, 2, 4),
    n_columns: int = 6,
    n_queries: int = 500,
    budget: int = 500,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Benchmark both methods on synthetic tables of increasing size with one synthetic workload.

    Returns ``method, scale, table_rows, seconds`` and the evaluation metrics for each selection.
    """
    workload_df = uniform_workload(spark, n_queries, n_columns, seed)
    methods = {
        "method1": lambda scored_df: checkpoint(select_popular(scored_df, budget)),
        "method2": lambda scored_df: select_important(scored_df, budget),
    }
    runs, selections = [], {}
    for scale in sorted(set(scales)):
        n_rows = scale * base_rows
        table_df = normalize_table(uniform_table(spark, n_rows, n_columns, seed))
        for method, select_fn in methods.items():
            run_name = f"{method} x{scale}"
            start_time = time.perf_counter()
            selections[run_name] = select_fn(score(table_df, workload_df))
            runs.append(
                (run_name, method, scale, n_rows, time.perf_counter() - start_time)
            )

    features = generate_feature_names(n_columns)
    metrics_df = grade(union_selections(selections, features, "run"), "run", features)
    column_names = ["run", "method", "scale", "table_rows", "seconds"]
    timings_df = spark.createDataFrame(pa.table(list(zip(*runs)), column_names))
    return timings_df.join(
        metrics_df.select("run", "rows", *METRIC_COLUMNS), "run", "left"
    ).drop("run")
