"""Evaluate a results directory and write a summary with one row per selection file."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from keepset.operators.evaluation import grade, with_jaccard
from keepset.plans.storage import checkpoint, checkpoint_with, ensure_min_partitions
from keepset.schema import validate_metric
from keepset.sources.folders import validate_no_path_overlap
from keepset.sources.results import SelectionResults, read_results, parse_results
from keepset.sources.sinks import write_csv, write_ordered_csv
from keepset.sources.tables import read_table

logger = logging.getLogger(__name__)

_EMPTY_METRICS = {
    "rows": 0,
    "n_incomplete": 0,
    "imp_mean": 1.0,
    "diversity": 0.0,
    "imp_rprime": 0.0,
}


def evaluate_results(
    spark: SparkSession,
    results_path: str,
    output_path: str,
    features: Sequence[str],
    metric: str = "euclidean",
    baseline: str | None = None,
    encoding: str = "UTF-8",
    text_ids: bool = False,
) -> DataFrame:
    """Evaluate every selection in ``results_path`` and write a CSV summary to ``output_path``.

    The summary has ``method, file, rows, imp_mean, diversity, imp_rprime, jaccard``. ``baseline``
    is either the name of one of the files or the path to an external selection. Ids in CSV files
    are compared as integers unless ``text_ids`` is set.

    Two reports are written alongside the summary. ``.incomplete`` lists files with incomplete rows;
    these rows count toward every metric except diversity. For directory input, ``.skipped`` lists
    files with missing feature columns.
    """
    validate_metric(metric)
    validate_no_path_overlap(output_path, results_path, baseline or results_path)
    results = read_results(spark, results_path, features, encoding, text_ids)
    metrics_df = grade(results.rows, "file_name", features, metric)
    if results.files is not None:
        results = results._replace(
            files=_report_and_filter_skipped(results.files, output_path)
        )
        metrics_df = results.files.join(metrics_df, "file_name", "left").fillna(
            _EMPTY_METRICS
        )
    baseline_df = (
        _get_baseline_rows(results, baseline, encoding, text_ids) if baseline else None
    )
    metrics_df, (n_files, n_incomplete_files) = checkpoint_with(
        with_jaccard(metrics_df, results.rows, "file_name", baseline_df),
        "count(*)",
        "count(nullif(n_incomplete, 0))",
    )

    report_path = f"{output_path.rstrip('/')}.incomplete"
    write_csv(
        metrics_df.filter("n_incomplete > 0").select(
            "file_name", "rows", "n_incomplete"
        ),
        report_path,
    )
    if n_incomplete_files:
        logger.warning(
            "%d of %d files hold incomplete rows; see %s",
            n_incomplete_files,
            n_files,
            report_path,
        )

    summary_df = metrics_df.selectExpr(
        "substring_index(file_name, '_', 1) AS method",
        "file_name AS file",
        "rows",
        "imp_mean",
        "diversity",
        "imp_rprime",
        "jaccard",
    )
    write_ordered_csv(summary_df, output_path, ["file"])
    return summary_df


def evaluate_uploads(
    lines_df: DataFrame, output_path: str, features: Sequence[str]
) -> DataFrame:
    """Evaluate CSV files supplied as raw lines and write a CSV summary to ``output_path``.

    Every ``file`` is listed with its ``status``. ``rows, imp_mean, diversity, imp_rprime`` are
    null unless the status is ``graded``.
    """
    results = parse_results(ensure_min_partitions(lines_df), features)
    metrics_df = results.files.join(
        grade(results.rows, "file_name", features), "file_name", "left"
    )
    metric_cols = (
        when(col("status") == "graded", col(name)).alias(name)
        for name in ("rows", "imp_mean", "diversity", "imp_rprime")
    )
    filled_df = metrics_df.fillna(_EMPTY_METRICS).withColumnRenamed("file_name", "file")
    summary_df = checkpoint(filled_df.select("file", "status", *metric_cols))
    write_ordered_csv(summary_df, output_path, ["file"])
    return summary_df


def _report_and_filter_skipped(files_df: DataFrame, output_path: str) -> DataFrame:
    """Write a report of skipped files and return the names of the remaining files."""
    files_df, (n_skipped,) = checkpoint_with(files_df, "count_if(status != 'graded')")
    report_path = f"{output_path.rstrip('/')}.skipped"
    write_csv(files_df.filter("status != 'graded'"), report_path)
    if n_skipped:
        logger.warning(
            "%d files lack features and are not graded; see %s", n_skipped, report_path
        )
    return files_df.filter("status = 'graded'").drop("status")


def _get_baseline_rows(
    results: SelectionResults, baseline: str, encoding: str, text_ids: bool
) -> DataFrame | None:
    if "/" in baseline:
        return read_table(results.rows.sparkSession, baseline, encoding, text_ids)
    is_baseline = col("file_name") == baseline
    if (
        (results.rows if results.files is None else results.files)
        .filter(is_baseline)
        .isEmpty()
    ):
        logger.warning("the baseline %s is not among the selections", baseline)
        return None
    return results.rows.filter(is_baseline)
