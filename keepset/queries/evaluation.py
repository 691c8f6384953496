"""Evaluate selections, and compare methods, budgets, sample rates and table sizes."""

from pyspark.sql import DataFrame, SparkSession

from keepset.jobs import experiments
from keepset.jobs.evaluation import evaluate_results, evaluate_uploads
from keepset.operators import answers, comparison, evaluation
from keepset.operators.features import with_vector
from keepset.operators.representation import summarize_nearest_picks
from keepset.operators.selection import select_popular
from keepset.plans.storage import new_scratch_path, ensure_min_partitions
from keepset.queries import BUDGET
from keepset.sources.catalog import EMBEDDING_DIM, FEATURES, Catalog

BASELINE_FILE = "method1_baseline_T500.csv"
BUDGETS = (10, 50, 100, 500, 1000)
SAMPLE_RATES = (0.1, 0.25, 0.5)


def evaluate_selections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate every stored selection by Euclidean diversity and compare it with the baseline."""
    return _evaluate_stored_selections(
        spark, data_dir, output, "euclidean", BASELINE_FILE
    )


def evaluate_selections_cosine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate every stored selection by cosine diversity."""
    return _evaluate_stored_selections(spark, data_dir, output, "cosine", None)


def _evaluate_stored_selections(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    metric: str,
    baseline: str | None,
) -> DataFrame:
    summary_path = (
        f"{output or new_scratch_path(spark, 'evaluation')}/evaluation_summary.csv"
    )
    results_path = Catalog(spark, data_dir).path("selection_rows")
    return evaluate_results(
        spark, results_path, summary_path, FEATURES, metric, baseline
    )


def evaluate_uploaded_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate uploaded CSV files that have the table's feature columns, and report the rest."""
    summary_path = (
        f"{output or new_scratch_path(spark, 'evaluation')}/upload_summary.csv"
    )
    return evaluate_uploads(
        Catalog(spark, data_dir).read("table_lines"), summary_path, FEATURES
    )


def select_and_evaluate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run both methods end to end: select rows, write the selections and evaluate those files."""
    output = output or new_scratch_path(spark, "experiment")
    scored_df = Catalog(spark, data_dir).scored_table()
    return experiments.select_and_evaluate(scored_df, BUDGET, f"{output}/results").drop(
        "file"
    )


def table_diversity_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the full table by cosine diversity, as a reference point for actual selections."""
    table_df = (
        Catalog(spark, data_dir).scored_table().selectExpr("*", "'table' AS name")
    )
    # A global aggregate returns one row even when an empty table produces no metrics.
    return evaluation.grade(table_df, "name", FEATURES, "cosine").selectExpr(
        "coalesce(max(rows), 0) AS rows",
        "max(imp_mean) AS imp_mean",
        "coalesce(max(diversity), 0D) AS diversity",
        "max(imp_rprime) AS imp_rprime",
    )


def vector_set_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Euclidean and cosine diversity of the embeddings for each label."""
    labelled_df = (
        Catalog(spark, data_dir).read("embeddings").filter("label IS NOT NULL")
    )
    vectors_df = with_vector(labelled_df, "embedding", EMBEDDING_DIM)
    return evaluation.vector_set_diversity(vectors_df, "label", EMBEDDING_DIM)


def budget_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both methods over a range of budgets."""
    return comparison.compute_budget_curve(
        Catalog(spark, data_dir).scored_table(), BUDGETS
    )


def compare_selection_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five selection methods on score and workload coverage, with a budget of 50 rows."""
    catalog = Catalog(spark, data_dir)
    return comparison.compare_methods(
        catalog.scored_table(), catalog.workload_lines(), budget=50
    )


def sample_rate_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how sampling affects Method 2's score and overlap with the unsampled selection."""
    scored_df = Catalog(spark, data_dir).scored_table()
    return comparison.sweep_sample_rates(scored_df, BUDGET, SAMPLE_RATES)


def scale_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time and evaluate both methods on synthetic tables of 1, 2 and 4 times the table's size."""
    return experiments.scale_sweep(
        spark, Catalog(spark, data_dir).read("feature_rows").count()
    )


def selection_query_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each workload query's recall when only the Method 1 selection is retained."""
    catalog = Catalog(spark, data_dir)
    selected_df = select_popular(catalog.scored_table(), BUDGET)
    return answers.compute_query_recall(
        ensure_min_partitions(catalog.table()), catalog.workload_lines(), selected_df
    )


def selection_representation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to their nearest Method 1 selected row and summarize counts and distances."""
    catalog = Catalog(spark, data_dir)
    return summarize_nearest_picks(
        catalog.table(), select_popular(catalog.scored_table(), BUDGET)
    )
