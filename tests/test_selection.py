import numpy as np
import pytest

from keepset.operators import selection
from keepset.operators.selection import (
    importance_order,
    with_kept_flag,
    popularity_histogram,
    popularity_order,
    select_distinct_vectors,
    select_important,
    select_popular,
)
from tests.support import (
    TINY_POPS,
    TINY_ROWS,
    brute_force_dissimilarity,
    brute_force_top_k,
    collect_by_id,
    make_scored_df,
    collect_sorted_tuples,
)

RNG = np.random.default_rng(0)
VECTORS = RNG.integers(0, 9, size=(500, 3)).astype(float)
POPS = RNG.poisson(5, size=500)
ANGLES = RNG.uniform(0, 2 * np.pi, size=500)
IS_DUPLICATE = RNG.random(500) < 0.4

# Datasets where bound-based pruning eliminates many rows, few rows, or none.
DATASETS = {
    "ordinary": (VECTORS, POPS),
    "no_popularity": (VECTORS, np.zeros(500)),
    "few_popular_rows": (VECTORS, np.arange(500) > 495),
    "ring_of_equals": (np.column_stack([np.cos(ANGLES), np.sin(ANGLES)]), np.ones(500)),
    "popular_copies": (
        np.where(IS_DUPLICATE[:, None], 8, VECTORS),
        np.where(IS_DUPLICATE, 9, POPS),
    ),
    "far_outlier": (np.vstack([VECTORS[1:], [[1e6, 0, 0]]]), POPS),
    "mostly_incomplete": (
        np.where(np.arange(500)[:, None] < 494, np.nan, VECTORS),
        POPS,
    ),
    "one_vector": (np.full((500, 3), 0.1), POPS),
    "below_the_compared_decimals": (VECTORS * 1e-8, POPS * (np.arange(500) > 3)),
}


@pytest.fixture
def tiny(spark):
    return make_scored_df(
        spark, np.array(TINY_ROWS, dtype=float)[:, 1:], list(TINY_POPS.values())
    )


def ids(df, sort_cols):
    return [row.row_id for row in df.orderBy(*sort_cols).collect()]


def test_selections_match_worked_example(tiny):
    assert ids(select_popular(tiny, 4), popularity_order()) == [1, 2, 4, 3]
    assert ids(select_important(tiny, 4), importance_order()) == [1, 2, 4, 3]
    assert ids(select_important(tiny, 4, "cosine"), importance_order()) == [4, 0, 1, 2]


@pytest.mark.parametrize("select", [select_popular, select_important])
def test_budget_boundary_values(tiny, select):
    assert select(tiny, 0).count() == 0
    assert select(tiny, 99).count() == 6
    assert select(tiny, 2**31 - 1).count() == 6
    with pytest.raises(ValueError, match="0 or more"):
        select(tiny, -1)


def test_rejects_unknown_distance_metric(tiny):
    with pytest.raises(ValueError, match="manhattan"):
        select_important(tiny, 1, "manhattan")


def assert_matches_exhaustive_scoring(spark, vectors, pops):
    importance = pops * brute_force_dissimilarity(vectors)
    selected_df = select_important(make_scored_df(spark, vectors, pops), 10).orderBy(
        *importance_order()
    )
    selected_ids, scores = zip(*selected_df.select("row_id", "importance").collect())
    assert list(selected_ids) == brute_force_top_k(dict(enumerate(importance)), 10)
    assert np.array(scores, dtype=float) == pytest.approx(
        importance[list(selected_ids)], nan_ok=True
    )


@pytest.mark.parametrize("name", DATASETS)
def test_pruned_selection_matches_exhaustive_scoring(spark, name, both_plans):
    assert_matches_exhaustive_scoring(spark, *DATASETS[name])


@pytest.mark.parametrize("name", DATASETS)
def test_selection_with_tightened_bounds_matches_exhaustive_scoring(
    spark, name, monkeypatch
):
    monkeypatch.setattr(selection, "_CHEAPER_THAN_TIGHTENING", 0)
    assert_matches_exhaustive_scoring(spark, *DATASETS[name])


def test_budget_above_single_task_limit_matches_brute_force(spark, both_plans):
    selected_df = select_popular(make_scored_df(spark, VECTORS, POPS), 150)
    assert ids(selected_df, popularity_order()) == brute_force_top_k(
        dict(enumerate(POPS)), 150
    )


def test_deduplicates_vectors_keeping_most_popular_row(spark):
    vectors = np.array([[0.0, np.nan], [-0.0, np.nan], [0.0, np.nan], [1, 1], [2, 2]])
    selected_df = select_distinct_vectors(
        make_scored_df(spark, vectors, [1, 5, 5, 5, 0]), 2
    )
    assert collect_sorted_tuples(selected_df) == [(1, 1, 5, 3), (2, 3, 5, 1)]


def test_kept_flag_breaks_ties_at_budget_cutoff(spark):
    ranked = with_kept_flag(make_scored_df(spark, VECTORS, POPS), 50)
    expected_ids = brute_force_top_k(dict(enumerate(POPS)), 500)
    assert collect_by_id(ranked, "rank") == {
        row_id: rank for rank, row_id in enumerate(expected_ids, 1)
    }
    assert ids(ranked.filter("kept"), ["rank"]) == expected_ids[:50]


def test_histogram_matches_worked_example(tiny):
    assert collect_sorted_tuples(popularity_histogram(tiny)) == [
        (0, 1, 6, 1.0),
        (1, 1, 5, 1.0),
        (2, 1, 4, 13 / 14),
        (3, 1, 3, 11 / 14),
        (4, 2, 2, 8 / 14),
    ]
