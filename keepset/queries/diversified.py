"""Diversity-aware selections, where each row is chosen relative to the other selected rows."""

from pyspark.sql import DataFrame, SparkSession

from keepset.operators import clustering, greedy
from keepset.operators.features import standardize
from keepset.operators.selection import popularity_order
from keepset.plans.storage import new_scratch_path
from keepset.sources.catalog import Catalog
from keepset.sources.sinks import write_ordered_csv, write_table

GREEDY_BUDGET = 50
SWAP_BUDGET = 25
N_CLUSTERS = 16


def greedy_centroid_selection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Greedily select and write 50 rows by popularity times distance to the running centroid."""
    output = output or new_scratch_path(spark, "greedy")
    selected_df = greedy.select_by_centroid(
        Catalog(spark, data_dir).scored_table(), GREEDY_BUDGET
    )
    write_ordered_csv(selected_df, f"{output}/greedy_T{GREEDY_BUDGET}.csv", ["rank"])
    return selected_df.select("rank", "row_id", "pop", "gain")


def greedy_centroid_selection_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select 50 rows by popularity times cosine distance to the running z-score centroid.

    This favors popular rows that deviate from the table mean in a different direction than the
    rows already selected.
    """
    scored_df = standardize(Catalog(spark, data_dir).scored_table())
    selected_df = greedy.select_by_centroid(scored_df, GREEDY_BUDGET, "cosine")
    return selected_df.select("rank", "row_id", "pop", "gain")


def greedy_set_score_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select 50 rows, maximizing the evaluation score ``imp_rprime`` at each step."""
    selected_df = greedy.select_by_set_score(
        Catalog(spark, data_dir).scored_table(), GREEDY_BUDGET
    )
    return selected_df.select("rank", "row_id", "pop", "imp_rprime")


def greedy_coverage_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to 50 rows to cover as many distinct workload queries as possible."""
    catalog = Catalog(spark, data_dir)
    return greedy.select_by_coverage(
        catalog.table(), catalog.workload_lines(), GREEDY_BUDGET
    )


def swap_improve_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine a 25-row Method 1 selection until no swap noticeably improves its score."""
    selected_df = greedy.improve_by_swaps(
        Catalog(spark, data_dir).scored_table(), SWAP_BUDGET
    )
    return selected_df.select("row_id", "pop", "imp_rprime")


def cluster_representatives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit k-means (k=16) on complete rows; write the model and each cluster's most popular row."""
    output = output or new_scratch_path(spark, "clusters")
    scored_df = Catalog(spark, data_dir).scored_table()
    model = clustering.fit_kmeans(scored_df, N_CLUSTERS)
    write_table(model.to_frame(spark), f"{output}/model.parquet")

    clustered_df = clustering.mark_representatives(scored_df, model)
    selected_df = clustered_df.filter("representative").select(*scored_df.columns)
    write_ordered_csv(
        selected_df, f"{output}/clusters_T{N_CLUSTERS}.csv", popularity_order()
    )
    return clustered_df.select("row_id", "pop", "cluster", "representative")
