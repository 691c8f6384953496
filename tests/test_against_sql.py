"""Compare every built-in query that can be expressed in SQL with its DuckDB reference query."""

import pytest

from keepset.queries import (
    diversified,
    diversified_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    popularity,
    popularity_sql,
    runtimes,
    runtimes_sql,
    selection,
    selection_sql,
    stored_selections,
    stored_selections_sql,
    streams,
    streams_sql,
    uploads,
    uploads_sql,
    workload,
    workload_sql,
)
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    diversified.greedy_centroid_selection: diversified_sql.CENTROID_PICKS,
    diversified.greedy_centroid_selection_cosine: diversified_sql.CENTROID_PICKS_BY_COSINE,
    diversified.greedy_set_score_selection: diversified_sql.SET_SCORE_PICKS,
    diversified.greedy_coverage_selection: diversified_sql.COVERAGE_PICKS,
    evaluation.evaluate_selections: evaluation_sql.EUCLIDEAN_EVALUATION,
    evaluation.evaluate_selections_cosine: evaluation_sql.COSINE_EVALUATION,
    evaluation.evaluate_uploaded_files: evaluation_sql.UPLOAD_EVALUATION,
    evaluation.select_and_evaluate: evaluation_sql.METHOD_EVALUATION,
    evaluation.table_diversity_cosine: evaluation_sql.TABLE_COSINE_EVALUATION,
    evaluation.vector_set_diversity: evaluation_sql.LABEL_DIVERSITY,
    evaluation.budget_curve: evaluation_sql.BUDGET_CURVE,
    evaluation.selection_query_recall: evaluation_sql.QUERY_RECALL,
    evaluation.selection_representation: evaluation_sql.NEAREST_PICK_SUMMARY,
    features.feature_stats: features_sql.FEATURE_STATS,
    features.standardize_features: features_sql.Z_SCORES,
    features.dissimilarity_euclidean: features_sql.EUCLIDEAN_DISSIMILARITY,
    features.dissimilarity_cosine: features_sql.COSINE_DISSIMILARITY,
    popularity.answer_query: popularity_sql.SINGLE_QUERY_MATCHES,
    popularity.workload_hits: popularity_sql.WORKLOAD_HITS,
    popularity.row_popularity: popularity_sql.ROW_POPULARITY,
    popularity.log_popularity: popularity_sql.LOG_POPULARITY,
    popularity.wide_row_popularity: popularity_sql.WIDE_ROW_POPULARITY,
    popularity.point_in_time_popularity: popularity_sql.POPULARITY_OVER_TIME,
    popularity.query_answer_counts: popularity_sql.QUERY_MATCH_COUNTS,
    popularity.popularity_histogram: popularity_sql.POPULARITY_HISTOGRAM,
    popularity.merge_row_changes: popularity_sql.MERGED_TABLE,
    runtimes.runtime_series: runtimes_sql.RUNTIME_SERIES,
    runtimes.run_time_summary: runtimes_sql.RUNTIME_SUMMARY,
    runtimes.runtime_scaling_fit: runtimes_sql.SCALING_FIT,
    runtimes.runtime_quality_report: runtimes_sql.RUNTIME_AND_QUALITY,
    selection.select_with_repeated_ids: selection_sql.POOLED_PICKS,
    selection.run_selection_requests: selection_sql.REQUEST_OUTCOMES,
    selection.log_select_by_importance: selection_sql.MOST_IMPORTANT_IN_LOG,
    selection.wide_select_by_importance: selection_sql.WIDE_MOST_IMPORTANT,
    selection.split_keep_and_archive: selection_sql.KEPT_AND_ARCHIVED,
    selection.select_per_app: selection_sql.MOST_POPULAR_PER_APP,
    selection.weekly_selection_drift: selection_sql.WEEKLY_DRIFT,
    selection.select_distinct_vectors: selection_sql.MOST_POPULAR_VECTORS,
    stored_selections.selection_file_coverage: stored_selections_sql.FILE_COVERAGE,
    stored_selections.audit_selection_files: stored_selections_sql.FILE_AUDIT,
    stored_selections.similar_selection_pairs: stored_selections_sql.SIMILAR_FILES,
    stored_selections.redundant_picks: stored_selections_sql.CLOSE_PICKS,
    streams.stream_query_ingest: streams_sql.STORED_WORKLOAD,
    streams.stream_top_popular: streams_sql.MOST_POPULAR_IN_LOG,
    streams.stream_hit_rate: streams_sql.HOURLY_HIT_RATE,
    streams.stream_clause_demand: streams_sql.SLIDING_CLAUSE_DEMAND,
    streams.stream_selection_under_changes: streams_sql.MOST_POPULAR_AFTER_CHANGES,
    streams.stream_evaluate_selections: streams_sql.STREAMING_EVALUATION,
    uploads.select_per_file_by_popularity: uploads_sql.MOST_POPULAR_PER_FILE,
    uploads.select_per_file_by_importance: uploads_sql.MOST_IMPORTANT_PER_FILE,
    uploads.load_table_files: uploads_sql.TYPED_ROWS,
    workload.validate_workload: workload_sql.INVALID_LINES,
    workload.workload_clauses: workload_sql.CLAUSE_TABLE,
    workload.compact_workload: workload_sql.COMPACT_WORKLOAD,
    workload.column_set_demand: workload_sql.COLUMN_SET_DEMAND,
    workload.value_demand_and_supply: workload_sql.VALUE_DEMAND_AND_SUPPLY,
}


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    return write_tables(make_edge_case_tables(), tmp_path_factory.mktemp("odd"))


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


def test_log_popularity_is_exact_above_bitmap_limit(spark, larger_data_dir):
    scored_df = popularity.log_popularity(spark, larger_data_dir)
    assert_matches_sql(scored_df, popularity_sql.LOG_POPULARITY, larger_data_dir)
