import math
from collections import Counter

import numpy as np
import pytest

from keepset.operators import approximate
from keepset.operators.popularity import score
from keepset.queries import approximate as queries
from keepset.sources.catalog import FEATURES, Catalog
from tests.support import (
    brute_force_dissimilarity,
    collect_by_id,
    collect_column,
    random_rows,
    make_scored_df,
    make_feature_df,
    make_workload_df,
)

RNG = np.random.default_rng(0)
BLOBS = RNG.normal(size=(7000, 4)) + 6 * RNG.integers(0, 2, size=(7000, 4))

# Each dataset has more distinct vectors than landmarks, with distributions that uniform
# sampling approximates poorly.
DATASETS = {
    "blobs": np.vstack([BLOBS, [[np.nan, 0, 0, 0]]]),
    "one_dominant_vector": np.vstack([BLOBS[:5000], np.zeros((4000, 4))]),
    "far_outliers": np.vstack([BLOBS, [[1e9, 0, 0, 0], [0, 1e4, 0, 0]]]),
    "heavy_tail": RNG.pareto(1.2, size=(7000, 2)),
    "constant_feature": np.column_stack([RNG.normal(size=7000), np.full(7000, 0.1)]),
}


@pytest.mark.parametrize("name", DATASETS)
def test_dissimilarity_and_diversity_estimates_are_within_tolerance(spark, name):
    vectors = DATASETS[name]
    df = make_scored_df(spark, vectors, np.ones(len(vectors)))
    exact = brute_force_dissimilarity(vectors)
    estimates = collect_column(
        approximate.with_estimated_dissimilarity(df), "dissimilarity"
    )
    assert estimates == pytest.approx(exact, rel=0.02, nan_ok=True)

    is_complete = ~np.isnan(exact)
    n = is_complete.sum()
    _, inverse, counts = np.unique(
        vectors[is_complete], axis=0, return_inverse=True, return_counts=True
    )
    diversity = exact[is_complete] @ (n - counts[inverse]) / n / (n - 1)
    estimate = approximate.estimate_diversity(df).first()
    assert tuple(estimate) == (n, pytest.approx(diversity, rel=0.01))


def test_estimates_do_not_depend_on_partitioning(spark):
    vectors = DATASETS["one_dominant_vector"]
    df = make_scored_df(spark, vectors, np.ones(len(vectors)))
    original, repartitioned = (
        collect_column(
            approximate.with_estimated_dissimilarity(input_df), "dissimilarity"
        )
        for input_df in (df, df.repartition(5))
    )
    assert original.tolist() == repartitioned.tolist()
    assert len(set(original[5000:])) == 1


@pytest.mark.parametrize("count", [0, 1, 5])
def test_estimates_with_fewer_than_two_distinct_vectors(spark, count):
    df = make_scored_df(
        spark, np.array([[0.1, 2]] * count + [[np.nan, 1]]), np.ones(count + 1)
    )
    estimated_df = approximate.with_estimated_dissimilarity(df)
    assert np.isnan(collect_column(estimated_df, "dissimilarity")).all()
    assert tuple(approximate.estimate_diversity(df).first()) == (count, 0)


def test_approx_dissimilarity_and_selection_on_standard_table(
    spark, larger_data_dir, tmp_path
):
    scored_pdf = (
        Catalog(spark, larger_data_dir).scored_table().toPandas().set_index("row_id")
    )
    scored_pdf = scored_pdf.sort_index()
    exact = brute_force_dissimilarity(scored_pdf[FEATURES].to_numpy())
    estimates = collect_column(
        queries.approx_dissimilarity(spark, larger_data_dir), "dissimilarity"
    )
    assert estimates == pytest.approx(exact, rel=0.02, nan_ok=True)

    importance = (scored_pdf["pop"] * exact).dropna()
    budget = math.ceil(len(importance) / 10)
    cutoff = importance.nlargest(budget).min()
    selection_df = queries.approx_select_by_importance(
        spark, larger_data_dir, str(tmp_path)
    )
    selected = collect_by_id(selection_df, "importance")
    assert len(selected) == budget
    assert selected == pytest.approx(importance[list(selected)].to_dict(), rel=0.02)
    assert importance[list(selected)].min() >= 0.95 * cutoff
    assert set(importance.index[importance > 1.05 * cutoff]) <= set(selected)
    assert set(FEATURES) < set(
        spark.read.parquet(f"{tmp_path}/selection.parquet").columns
    )


def test_sampled_popularity_is_accurate_for_mostly_invalid_log(spark):
    df = make_feature_df(spark, random_rows(0, 60, 2))
    log_df = spark.range(900_000).selectExpr(
        "id DIV 3 AS q_id",
        "if(q_id % 3 = 0, concat(if(id % 2 = 0, 'a=', 'b='), pmod(hash(id), 3)), 'c=1') AS conds",
    )
    exact = collect_by_id(score(df, log_df), "pop")
    estimated_df = approximate.estimate_popularity(df, log_df, absolute_error=0.016)
    estimates = collect_by_id(estimated_df, "pop_estimate")
    assert estimates != exact
    assert estimates == pytest.approx(exact, rel=0.05)


def test_popularity_estimate_never_exceeds_query_count(spark):
    log_df = spark.range(100_000).selectExpr("id AS q_id", "'' AS conds")
    estimated_df = approximate.estimate_popularity(
        make_feature_df(spark, [(1, 0, 0)]), log_df, 0.05, 0.0075
    )
    assert 95_000 <= estimated_df.first().pop_estimate <= 100_000


def test_sample_covers_small_log_and_is_bounded_for_large_log():
    assert approximate.compute_sampling_rate(2000, 0.05, 0.001) == 1
    assert 1e12 * approximate.compute_sampling_rate(1e12, 0.05, 0.001) == pytest.approx(
        320_000, rel=1e-3
    )


@pytest.mark.parametrize("errors", [(0.05, 0.001), (0.2, 0.01)])
def test_popularity_estimates_on_standard_log_meet_error_bounds(
    spark, larger_data_dir, errors
):
    catalog = Catalog(spark, larger_data_dir)
    n_queries = catalog.log_lines().select("q_id").distinct().count()
    exact = collect_column(catalog.log_scored_table(), "pop")
    estimated_df = approximate.estimate_popularity(
        catalog.table(), catalog.read("query_log"), *errors
    )
    tolerance = np.maximum(errors[0] * exact, errors[1] * n_queries)
    error_ratio = (
        np.abs(collect_column(estimated_df, "pop_estimate") - exact) / tolerance
    )
    assert approximate.compute_sampling_rate(n_queries, *errors) < 0.95
    assert (error_ratio <= 1).mean() >= 0.99 and 0 < error_ratio.max() <= 3


def test_approx_log_popularity_covers_every_row(spark, data_dir):
    exact = collect_by_id(Catalog(spark, data_dir).log_scored_table(), "pop")
    estimates = collect_by_id(
        queries.approx_log_popularity(spark, data_dir), "pop_estimate"
    )
    assert estimates == pytest.approx(exact, rel=0.05, abs=2)


@pytest.mark.parametrize("heavy_first", [True, False])
def test_heavy_hitters_do_not_depend_on_input_order(spark, heavy_first):
    query_texts = (
        ["a=1"] * 100 + [""] * 150 + ["A=1"] * 99 + [f"b={i}" for i in range(4651)]
    )
    lines = [(1, text) for text in [*query_texts, *[None] * 900]][
        :: 1 if heavy_first else -1
    ]
    heavy_hitters_df = approximate.find_heavy_hitter_queries(
        make_workload_df(spark, lines), share=0.02
    )
    assert collect_by_id(heavy_hitters_df, "n_lines", "conds") == {"a=1": 100, "": 150}


def test_heavy_hitters_in_standard_log_match_exact_counts(spark, data_dir):
    query_texts = [
        row.conds for row in Catalog(spark, data_dir).read("query_log").collect()
    ]
    counts = Counter(text for text in query_texts if text is not None)
    expected = {text: n for text, n in counts.items() if 500 * n >= counts.total()}
    assert (
        collect_by_id(queries.approx_heavy_queries(spark, data_dir), "n_lines", "conds")
        == expected
    )


def test_popularity_cutoffs_are_within_rank_error_bound(spark, data_dir):
    pops = collect_column(Catalog(spark, data_dir).log_scored_table(), "pop")
    cutoffs = sorted(queries.approx_popularity_cutoffs(spark, data_dir).collect())
    assert [row.keep_percent for row in cutoffs] == [1, 5, 10, 25, 50]
    tolerance = math.ceil(len(pops) / 1000)
    for percent, n_rows, cutoff in cutoffs:
        target_rank = math.ceil(len(pops) * percent / 100)
        assert n_rows == len(pops) and cutoff in pops
        assert (pops >= cutoff).sum() >= target_rank - tolerance and (
            pops > cutoff
        ).sum() < target_rank + tolerance
