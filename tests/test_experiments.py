"""Compare built-in experiments that have no SQL reference with brute force on edge-case data."""

import math

import numpy as np
import pytest

from keepset.operators.sampling import exact_sample
from keepset.queries import BUDGET, approximate, diversified, evaluation
from keepset.sources.catalog import FEATURES, Catalog
from keepset.sources.synthetic import uniform_table, uniform_workload
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import (
    brute_force_dissimilarity,
    brute_force_diversity,
    brute_force_matches,
    brute_force_popularity,
    brute_force_top_k,
    collect_sorted_tuples,
)

TABLES = make_edge_case_tables()
ROWS = [
    tuple(
        value if value is not None and math.isfinite(value) else None for value in row
    )
    for row in TABLES["feature_rows"]
]
POPS = brute_force_popularity(ROWS, TABLES["workload"], FEATURES)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    return write_tables(TABLES, tmp_path_factory.mktemp("odd"))


def to_feature_vectors(rows):
    return np.array(rows, dtype=float)[:, 1:]


def filter_by_ids(rows, ids):
    return [row for row in rows if row[0] in ids]


def collect_selected_rows(selection_df):
    return filter_by_ids(ROWS, {row.row_id for row in selection_df.collect()})


def select_most_popular(rows, pops, budget):
    return filter_by_ids(rows, brute_force_top_k(pops, budget))


def select_most_important(rows, pops, budget):
    distances = brute_force_dissimilarity(to_feature_vectors(rows))
    scores = {row[0]: pops[row[0]] * distance for row, distance in zip(rows, distances)}
    return filter_by_ids(rows, brute_force_top_k(scores, budget))


def assert_report_metrics(report, selection, pops):
    mean_pop = np.mean([pops[row[0]] for row in selection])
    diversity = brute_force_diversity(to_feature_vectors(selection))
    metrics = report.rows, report.imp_mean, report.diversity, report.imp_rprime
    assert metrics == pytest.approx(
        (len(selection), mean_pop, diversity, mean_pop * diversity), rel=1e-9
    )


def test_scale_sweep_evaluates_both_methods_at_each_table_size(spark, odd_dir):
    runs = evaluation.scale_sweep(spark, odd_dir).collect()
    reports = {(run.method, run.table_rows): run for run in runs}
    assert len(runs) == 6
    lines = collect_sorted_tuples(uniform_workload(spark, 500))
    for size in (len(ROWS), 2 * len(ROWS), 4 * len(ROWS)):
        rows = collect_sorted_tuples(uniform_table(spark, size))
        pops = brute_force_popularity(rows, lines, FEATURES)
        assert_report_metrics(
            reports["method1", size], select_most_popular(rows, pops, BUDGET), pops
        )
        assert_report_metrics(
            reports["method2", size], select_most_important(rows, pops, BUDGET), pops
        )


def test_sample_rate_sweep_matches_brute_force_on_each_sample(spark, odd_dir):
    reports = sorted(evaluation.sample_rate_sweep(spark, odd_dir).collect())
    assert [report.sample_rate for report in reports] == [*evaluation.SAMPLE_RATES, 1]
    baseline = set(select_most_important(ROWS, POPS, BUDGET))
    for report in reports:
        sample = collect_selected_rows(
            exact_sample(Catalog(spark, odd_dir).table(), report.sample_rate)
        )
        selection = select_most_important(sample, POPS, BUDGET)
        assert_report_metrics(report, selection, POPS)
        assert report.jaccard == len(baseline & set(selection)) / len(
            baseline | set(selection)
        )


def test_method_comparison_reports_metrics_for_each_selection(spark, odd_dir):
    selections = {
        "popularity": select_most_popular(ROWS, POPS, 50),
        "importance": select_most_important(ROWS, POPS, 50),
        "greedy_centroid": collect_selected_rows(
            diversified.greedy_centroid_selection(spark, odd_dir)
        ),
        "greedy_set_score": collect_selected_rows(
            diversified.greedy_set_score_selection(spark, odd_dir)
        ),
        "greedy_coverage": collect_selected_rows(
            diversified.greedy_coverage_selection(spark, odd_dir)
        ),
    }
    reports = evaluation.compare_selection_methods(spark, odd_dir).collect()
    assert sorted(report.method for report in reports) == sorted(selections)
    for report in reports:
        assert_report_metrics(report, selections[report.method], POPS)
        matches = brute_force_matches(
            selections[report.method], TABLES["workload"], FEATURES
        )
        assert report.n_covered == len({q_id for _, q_id in matches})


def test_approx_table_diversity_is_within_tolerance(spark, odd_dir):
    estimate = approximate.approx_table_diversity(spark, odd_dir).first()
    assert estimate.n_complete == sum(None not in row for row in ROWS)
    assert estimate.diversity == pytest.approx(
        brute_force_diversity(to_feature_vectors(ROWS)), rel=0.01
    )
