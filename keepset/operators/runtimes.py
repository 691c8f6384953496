"""Reports on the timing log, built from the output of :func:`keepset.sources.run_log.parse_runs`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from keepset.plans.ranking import compute_exact_medians
from keepset.plans.storage import checkpoint

_PHASES = ("read", "popularity", "compute", "write")


def runtime_series(runs: DataFrame) -> DataFrame:
    """Return ``method, rows, t_total`` for every run, sorted by method and size for plotting."""
    return runs.select("method", "rows", "t_total").orderBy(
        "method", asc_nulls_last("rows")
    )


def summarize_runtimes(runs: DataFrame) -> DataFrame:
    """Compute the exact median and max total time, and mean phase times, per method and size."""
    group_keys = ["method", "rows"]
    sized_runs = checkpoint(runs.filter("rows IS NOT NULL").drop("dataset"))
    phase_stats = sized_runs.groupBy(*group_keys).agg(
        expr("max(t_total) AS max_total"),
        *(expr(f"avg(t_{name}) AS mean_{name}") for name in _PHASES),
    )
    medians = compute_exact_medians(sized_runs, group_keys, "t_total").toDF(
        *group_keys, "n_runs", "median_total"
    )
    return medians.join(phase_stats, group_keys)


def build_quality_report(grades: DataFrame, runs: DataFrame) -> DataFrame:
    """Report median diversity, score and total time per ``method``, ``rows`` and ``budget``.

    ``grades`` covers selection files whose ``file_name`` satisfies :func:`has_run_params_sql`. A
    group present in only one input is kept, with a count of 0 and null medians for the other.
    """
    group_keys = ["method", "rows", "budget"]
    metrics = grades.selectExpr(
        "substring_index(file_name, '_', 1) AS method",
        f"try_cast({_extract_run_param_sql(1)} AS DOUBLE) * 1000 AS rows",
        f"try_cast({_extract_run_param_sql(2)} AS BIGINT) AS budget",
        "stack(2, false, diversity, true, imp_rprime) AS (is_score, figure)",
    )
    grouped_medians = compute_exact_medians(
        metrics, [*group_keys, "is_score"], "figure"
    ).groupBy(*group_keys)
    quality = grouped_medians.agg(
        expr("max(n) AS n_files"),
        expr("min_by(median, is_score) AS median_diversity"),
        expr("max_by(median, is_score) AS median_imp_rprime"),
    )
    sized_runs = runs.filter("rows IS NOT NULL").withColumnRenamed(
        "threshold", "budget"
    )
    timings = compute_exact_medians(sized_runs, group_keys, "t_total").toDF(
        *group_keys, "n_runs", "median_total"
    )
    return quality.join(timings, group_keys, "full").fillna({"n_files": 0, "n_runs": 0})


def has_run_params_sql() -> str:
    """Return a SQL predicate: ``file_name`` has a size and a budget, like ``m_R20k_T500.csv``."""
    return f"try_cast({_extract_run_param_sql(2)} AS BIGINT) IS NOT NULL"


def _extract_run_param_sql(group_index: int) -> str:
    return f"regexp_extract(file_name, '_R([0-9]+)k_T([0-9]+)', {group_index})"


def fit_scaling_model(runs: DataFrame, predict_rows: int) -> DataFrame:
    """Fit ``t_total = factor * rows ** exponent`` per method and predict at ``predict_rows``.

    Uses log-log least squares. The fit is null for a method that was run at only one size.
    """
    regression_template = "if(min(rows) < max(rows), {}(ln(t_total), ln(rows)), NULL)"
    return (
        runs.filter("rows > 0 AND t_total > 0")
        .groupBy("method")
        .agg(
            expr("count(*) AS n_runs"),
            expr(f"{regression_template.format('regr_intercept')} AS intercept"),
            expr(f"{regression_template.format('regr_slope')} AS exponent"),
        )
        .selectExpr(
            "method",
            "n_runs",
            "exp(intercept) AS factor",
            "exponent",
            f"exp(intercept + exponent * ln({predict_rows})) AS predicted_seconds",
        )
    )
