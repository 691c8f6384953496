"""Compare selections made from one scored table, to choose a method, a budget or a sample rate."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from keepset.functions.text import quoted
from keepset.operators import greedy
from keepset.operators.answers import count_covered_queries
from keepset.operators.evaluation import grade, with_jaccard
from keepset.operators.sampling import DEFAULT_SEED, exact_sample
from keepset.operators.selection import (
    importance_order,
    popularity_order,
    select_important,
    select_popular,
)
from keepset.plans.concurrency import run_concurrently
from keepset.plans.joins import adaptive_join
from keepset.plans.ranking import ranked_top_rows
from keepset.plans.storage import checkpoint
from keepset.schema import feature_columns, query_columns

METRIC_COLUMNS = ("imp_mean", "diversity", "imp_rprime")


def union_selections(
    selections: Mapping[str | float, DataFrame], features: Sequence[str], key: str
) -> DataFrame:
    """Union the selections into one checkpointed DataFrame, labelled by the ``key`` column."""
    labelled = (
        selection.select(lit(label).alias(key), "row_id", *map(quoted, features), "pop")
        for label, selection in selections.items()
    )
    return checkpoint(reduce(DataFrame.unionByName, labelled))


def compare_methods(scored: DataFrame, lines: DataFrame, budget: int) -> DataFrame:
    """Return each selection method's metrics and number of covered queries at one budget."""

    def select_by_coverage(df: DataFrame, count: int) -> DataFrame:
        selected_ids = greedy.select_by_coverage(df.drop("pop"), lines, count).select(
            "row_id"
        )
        return adaptive_join(df, selected_ids, ["row_id"], "left_semi")

    methods = {
        "popularity": select_popular,
        "importance": select_important,
        "greedy_centroid": greedy.select_by_centroid,
        "greedy_set_score": greedy.select_by_set_score,
        "greedy_coverage": select_by_coverage,
    }
    jobs = {name: partial(select, scored, budget) for name, select in methods.items()}
    features = feature_columns(scored)
    selections = union_selections(
        run_concurrently(scored.sparkSession, jobs), features, "method"
    )
    metrics = grade(selections, "method", features).select(
        "method", "rows", *METRIC_COLUMNS
    )
    covered_counts = count_covered_queries(
        selections, "method", lines, query_columns(scored)
    )
    return metrics.join(covered_counts, "method", "left").fillna({"n_covered": 0})


def compute_budget_curve(scored: DataFrame, budgets: Sequence[int]) -> DataFrame:
    """Return both methods' metrics and the ``jaccard`` overlap of their selections per budget.

    The selection for a smaller budget is a prefix of that for a larger one, so each method runs
    only once. An empty table still yields a row per method and budget, with null mean popularity.
    """
    max_budget = max(budgets)
    explode_budgets = f"explode(array({', '.join(map(str, set(budgets)))})) AS budget"
    top_by_popularity = ranked_top_rows(scored, popularity_order(), max_budget)
    top_by_importance = ranked_top_rows(
        select_important(scored, max_budget), importance_order(), max_budget
    )
    selections = checkpoint(
        top_by_popularity.selectExpr("*", "'method1' AS method")
        .unionByName(
            top_by_importance.drop("importance").selectExpr("*", "'method2' AS method")
        )
        .selectExpr("*", explode_budgets)
        .filter("rank <= budget")
    )
    overlaps = selections.groupBy("budget").agg(
        expr("(count(*) - count(DISTINCT row_id)) / count(DISTINCT row_id) AS jaccard")
    )
    keyed = selections.selectExpr("*", "struct(method, budget) AS run")
    metrics = grade(keyed, "run", feature_columns(scored)).select(
        "run.*", *METRIC_COLUMNS
    )
    grid = scored.sparkSession.range(0, 1, 1, 1).selectExpr(explode_budgets)
    grid = grid.selectExpr("explode(array('method1', 'method2')) AS method", "budget")
    curve = grid.join(metrics, ["method", "budget"], "left").join(
        overlaps, "budget", "left"
    )
    curve = curve.fillna({"diversity": 0.0, "jaccard": 0.0})
    return curve.select("method", "budget", *METRIC_COLUMNS, "jaccard")


def sweep_sample_rates(
    scored: DataFrame, budget: int, rates: Sequence[float], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return Method 2's metrics per ``sample_rate`` and its ``jaccard`` overlap with rate 1."""

    def select_at_rate(rate: float) -> DataFrame:
        return select_important(exact_sample(scored, rate, seed), budget)

    jobs = {
        float(rate): partial(select_at_rate, rate) for rate in sorted({*rates, 1.0})
    }
    selections_by_rate = run_concurrently(scored.sparkSession, jobs)
    features = feature_columns(scored)
    selections = union_selections(selections_by_rate, features, "sample_rate")
    metrics = grade(selections, "sample_rate", features).select(
        "sample_rate", "rows", *METRIC_COLUMNS
    )
    return with_jaccard(metrics, selections, "sample_rate", selections_by_rate[1.0])
