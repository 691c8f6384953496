import numpy as np
import pytest

from keepset.operators.comparison import compare_methods, sweep_sample_rates
from keepset.operators.evaluation import grade, with_jaccard
from keepset.operators.popularity import score
from keepset.operators.sampling import exact_sample
from keepset.operators.workload import filter_valid_lines
from keepset.schema import feature_columns
from tests.support import (
    TINY_POPS,
    TINY_ROWS,
    TINY_WORKLOAD,
    brute_force_dissimilarity,
    brute_force_diversity,
    brute_force_top_k,
    collect_by_id,
    make_df,
    make_scored_df,
    make_feature_df,
    make_workload_df,
)


def make_tiny_selections_df(spark, **ids_by_name):
    rows = [
        (name, *TINY_ROWS[i], TINY_POPS[i])
        for name, ids in ids_by_name.items()
        for i in ids
    ]
    return make_df(
        spark, rows, "name string, row_id bigint, a double, b double, pop bigint"
    )


def test_selection_metrics_on_worked_example(spark):
    selections_df = make_tiny_selections_df(
        spark, three=[1, 2, 4], zero=[0, 1, 2, 4], whole=range(6), one=[3]
    )
    euclidean_df = grade(selections_df, "name", "ab")
    cosine_df = grade(selections_df, "name", "ab", "cosine")
    assert collect_by_id(euclidean_df, "imp_rprime", "name") == pytest.approx(
        {"three": 9.777778, "zero": 10.5, "whole": 16.016064, "one": 0}
    )
    assert collect_by_id(cosine_df, "diversity", "name") == pytest.approx(
        {"three": 4 / 15, "zero": 19 / 30, "whole": 0.44, "one": 0}
    )


def test_mean_popularity_defaults_to_one_without_pop_column(spark):
    metrics_df = grade(
        make_tiny_selections_df(spark, x=[1, 3]).drop("pop"), "name", "ab"
    )
    assert tuple(metrics_df.first()) == ("x", 2, 0, 1.0, 5.0, 5.0)


@pytest.mark.parametrize("metric", ["euclidean", "cosine"])
def test_diversity_matches_brute_force_with_skewed_selection_sizes(
    spark, metric, both_plans
):
    vectors = np.random.default_rng(0).integers(-3, 4, size=(150, 3)).astype(float)
    vectors[:30], vectors[30], vectors[31, 0] = vectors[40], 0, np.nan
    df = make_scored_df(spark, vectors, np.ones(150))
    selections_df = df.selectExpr("*", "row_id < 140 AS huge")
    assert collect_by_id(
        grade(selections_df, "huge", feature_columns(df), metric), "diversity", "huge"
    ) == {
        True: pytest.approx(brute_force_diversity(vectors[:140], metric)),
        False: pytest.approx(brute_force_diversity(vectors[140:], metric)),
    }


def test_jaccard_compares_distinct_ids(spark):
    selections_df = make_tiny_selections_df(
        spark, base=[1, 2, 4, 3], other=[4, 0, 1, 2, 2], apart=[5]
    )
    names_df = make_df(
        spark, [("base",), ("other",), ("apart",), ("empty",)], "name string"
    )

    def collect_jaccard(baseline_df):
        return collect_by_id(
            with_jaccard(names_df, selections_df, "name", baseline_df),
            "jaccard",
            "name",
        )

    baseline_df = selections_df.filter("name = 'base'")
    assert collect_jaccard(baseline_df) == {
        "base": 1,
        "other": 0.6,
        "apart": 0,
        "empty": 0,
    }
    assert set(collect_jaccard(selections_df.limit(0)).values()) == {0}
    assert set(collect_jaccard(None).values()) == {None}


def test_sample_rate_sweep_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(120, 2))
    pops = rng.poisson(4, size=120)
    scored_df = make_scored_df(spark, vectors, pops)

    def select_top_ids(rate):
        ids = sorted(collect_by_id(exact_sample(scored_df, rate), "pop"))
        return set(
            brute_force_top_k(
                dict(zip(ids, pops[ids] * brute_force_dissimilarity(vectors[ids]))), 10
            )
        )

    half_report, full_report = sorted(
        sweep_sample_rates(scored_df, 10, [0.5]).collect()
    )
    sampled_ids = select_top_ids(0.5)
    unsampled_ids = select_top_ids(1)
    assert (half_report.sample_rate, full_report.sample_rate, full_report.jaccard) == (
        0.5,
        1,
        1,
    )
    assert half_report.jaccard == len(sampled_ids & unsampled_ids) / len(
        sampled_ids | unsampled_ids
    )
    assert half_report.diversity == pytest.approx(
        brute_force_diversity(vectors[list(sampled_ids)])
    )


def test_method_comparison_on_worked_example(spark):
    df = make_feature_df(spark, TINY_ROWS)
    workload_df = make_workload_df(spark, TINY_WORKLOAD)
    report_df = compare_methods(
        score(df, workload_df), filter_valid_lines(workload_df, df.columns), 2
    )
    assert {row.method: tuple(row)[1:] for row in report_df.collect()} == {
        "popularity": (2, 4, 0, 0, 4),
        "importance": (2, 4, 0, 0, 4),
        "greedy_centroid": pytest.approx((2, 3.5, 4, 14, 5)),
        "greedy_set_score": pytest.approx((2, 2, 10, 20, 4)),
        "greedy_coverage": pytest.approx((2, 3, 5, 15, 6)),
    }
