import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from keepset.functions.kernels import compute_distance_sums, find_nearest_neighbors
from keepset.operators import cosine, euclidean
from keepset.operators.bounds import DissimilarityBounds
from keepset.schema import feature_columns
from tests.support import (
    TINY_ROWS,
    brute_force_dissimilarity,
    collect_column,
    make_scored_df,
    make_feature_df,
)

CELL_STRATEGY = st.sampled_from([0, 1e-7, 1, 1 + 1e-7, -3.25, 20, 1e9, 1e9 + 1])


def add_edge_case_rows(vectors):
    """Append duplicates, a near-duplicate, a zero vector and a row with a missing value."""
    edge_cases = [
        *[vectors[0]] * 40,
        vectors[0] + 1e-7,
        0 * vectors[0],
        vectors[1] * [np.nan, 1, 1],
    ]
    return np.vstack([vectors, edge_cases])


@settings(deadline=None, derandomize=True, database=None)
@given(
    arrays(float, (7, 3), elements=CELL_STRATEGY),
    arrays(float, (9, 3), elements=CELL_STRATEGY),
)
def test_distance_sums_distinguish_duplicates_from_near_duplicates_at_any_scale(
    left, right
):
    weights = np.arange(1.0, 10.0)
    distances = np.linalg.norm(left[:, None] - right, axis=2)
    sums, nonzero_counts = compute_distance_sums(left, right, weights)
    assert sums == pytest.approx(distances @ weights, rel=1e-10)
    assert nonzero_counts.tolist() == ((distances > 0) @ weights).tolist()


def test_distance_sums_across_multiple_chunks():
    right = np.random.default_rng(0).integers(0, 5, (6000, 3)).astype(float)
    sums, nonzero_counts = compute_distance_sums(right[:100], right, np.ones(6000))
    assert sums / nonzero_counts == pytest.approx(
        brute_force_dissimilarity(right)[:100], rel=1e-12
    )


def test_nearest_neighbor_breaks_near_ties_by_lowest_index():
    indices, distances = find_nearest_neighbors(
        np.zeros((1, 1)), np.array([[2], [1 + 1e-7], [-1]]), decimals=6
    )
    assert (indices[0], distances[0]) == (1, 1 + 1e-7)


def test_dissimilarity_on_worked_example(spark):
    df = make_feature_df(spark, TINY_ROWS)
    euclidean_scores = collect_column(
        euclidean.with_table_dissimilarity(df, df, "ab"), "_dissimilarity"
    )
    cosine_scores = collect_column(
        cosine.with_dissimilarity(df, "ab"), "_dissimilarity"
    )
    assert euclidean_scores == pytest.approx([7.6, 6, 6, 6.708801, 6.592082, 10.683282])
    assert cosine_scores == pytest.approx([1, 7 / 30, 7 / 30, 7 / 30, 13 / 30, 7 / 30])


def test_euclidean_dissimilarity_matches_brute_force(spark, both_plans):
    vectors = add_edge_case_rows(np.random.default_rng(1).normal(size=(80, 3)))
    df = make_scored_df(spark, vectors, np.ones(len(vectors)))
    scored_df = euclidean.with_table_dissimilarity(df, df, feature_columns(df))
    expected = pytest.approx(brute_force_dissimilarity(vectors), rel=1e-10, nan_ok=True)
    assert collect_column(scored_df, "_dissimilarity") == expected


@pytest.mark.parametrize("exponents", [(0, 2), (-4, -3), (-9, 3)])
def test_smoothed_cosine_is_exact_even_for_small_norms(spark, exponents):
    rng = np.random.default_rng(2)
    vectors = rng.normal(1, 1, size=(80, 3)) * 10 ** rng.uniform(
        *exponents, size=(80, 1)
    )
    vectors = add_edge_case_rows(vectors)
    df = make_scored_df(spark, vectors, np.ones(len(vectors)))
    scored_df = cosine.with_dissimilarity(df, feature_columns(df))
    expected = pytest.approx(
        brute_force_dissimilarity(vectors, "cosine"), abs=1e-12, nan_ok=True
    )
    assert collect_column(scored_df, "_dissimilarity") == expected


@pytest.mark.parametrize("n_copies", [0, 3000])
def test_upper_bounds_hold_and_tight_bound_is_robust_to_outlier(spark, n_copies):
    inliers = np.random.default_rng(3).exponential(size=(5000, 3))
    vectors = add_edge_case_rows(
        np.vstack([inliers, np.tile(inliers[0], (n_copies, 1)), [[1e5, 0, 0]]])
    )
    df = make_scored_df(spark, vectors, np.ones(len(vectors)))
    bounds = DissimilarityBounds.of(df, feature_columns(df))
    bounds_df = df.withColumns({"rough": bounds.rough(), "tight": bounds.tight()})
    rough = collect_column(bounds_df, "rough")
    tight = collect_column(bounds_df, "tight")
    exact = brute_force_dissimilarity(vectors)
    assert not (rough < exact).any() and not (tight < exact).any()
    assert (np.isnan(rough) == np.isnan(exact)).all() and (
        np.isnan(tight) == np.isnan(exact)
    ).all()
    assert (
        np.nanquantile(tight / exact, 0.99) < 1.01 < np.nanquantile(rough / exact, 0.01)
    )
