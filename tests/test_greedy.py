import math

import numpy as np
import pytest

from keepset import settings
from keepset.operators import greedy
from keepset.operators.workload import filter_valid_lines
from keepset.queries.diversified import swap_improve_selection
from tests.support import (
    TINY_POPS,
    TINY_ROWS,
    brute_force_diversity,
    brute_force_matches,
    brute_force_top_k,
    random_rows,
    random_workload,
    make_scored_df,
    make_feature_df,
    make_workload_df,
)

RNG = np.random.default_rng(0)
VECTORS = np.vstack([RNG.integers(0, 6, size=(200, 3)), [[np.nan, 0, 0]]])
POPS = np.append(RNG.poisson(3, size=200), 99)
COMPLETE_ROW_IDS = range(200)


@pytest.fixture(autouse=True)
def short_list_that_misses_most_picks(monkeypatch, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    configure("spark.sql.execution.arrow.maxBytesPerBatch", 400)
    monkeypatch.setattr(greedy, "FIRST_LIST_ROWS", 2)
    monkeypatch.setattr(greedy, "ADDED_LIST_ROWS", 2)


def compute_set_score(row_ids):
    return POPS[row_ids].mean() * brute_force_diversity(VECTORS[row_ids])


def brute_force_greedy(gain_fn, budget):
    selected_ids, gains = (
        brute_force_top_k({i: POPS[i] for i in COMPLETE_ROW_IDS}, 1),
        [],
    )
    while len(selected_ids) < budget:
        candidate_gains = {
            i: gain_fn(selected_ids, i)
            for i in COMPLETE_ROW_IDS
            if i not in selected_ids
        }
        selected_ids += brute_force_top_k(candidate_gains, 1)
        gains.append(candidate_gains[selected_ids[-1]])
    return selected_ids, gains


def collect_by_rank(df, column):
    return [row[column] for row in df.orderBy("rank").collect()]


def test_centroid_selection_matches_worked_example(spark):
    scored_df = make_scored_df(
        spark, np.array(TINY_ROWS, dtype=float)[:, 1:], list(TINY_POPS.values())
    )
    assert collect_by_rank(greedy.select_by_centroid(scored_df, 99), "row_id") == [
        1,
        4,
        3,
        0,
        2,
        5,
    ]
    assert greedy.select_by_centroid(scored_df, 0).count() == 0


def smoothed_cosine(x, y):
    return 1 - x @ y / (np.linalg.norm(x) * np.linalg.norm(y) + 1e-8)


@pytest.mark.parametrize(
    ("metric", "distance"), [("euclidean", math.dist), ("cosine", smoothed_cosine)]
)
def test_centroid_selection_matches_brute_force(spark, metric, distance):
    expected, gains = brute_force_greedy(
        lambda selected_ids, i: POPS[i]
        * distance(VECTORS[i], VECTORS[selected_ids].mean(axis=0)),
        10,
    )
    selected_df = greedy.select_by_centroid(
        make_scored_df(spark, VECTORS, POPS), 10, metric
    )
    assert collect_by_rank(selected_df, "row_id") == expected
    assert collect_by_rank(selected_df, "gain") == pytest.approx([None, *gains])


def test_set_score_selection_matches_brute_force(spark):
    expected, scores = brute_force_greedy(
        lambda selected_ids, i: compute_set_score([*selected_ids, i]), 8
    )
    selected_df = greedy.select_by_set_score(make_scored_df(spark, VECTORS, POPS), 8)
    assert collect_by_rank(selected_df, "row_id") == expected
    assert collect_by_rank(selected_df, "imp_rprime") == pytest.approx([0, *scores])


def test_budget_above_collect_limit_is_selected_in_batches(spark, configure):
    configure(settings.MAX_COLLECT_ROWS.key, 3)
    expected, _ = brute_force_greedy(
        lambda selected_ids, i: compute_set_score([*selected_ids, i]), 7
    )
    selected_df = greedy.select_by_set_score(make_scored_df(spark, VECTORS, POPS), 7)
    assert collect_by_rank(selected_df, "row_id") == expected
    tiny_df = make_scored_df(
        spark, np.array(TINY_ROWS, dtype=float)[:, 1:], list(TINY_POPS.values())
    )
    assert collect_by_rank(greedy.select_by_centroid(tiny_df, 10**9), "row_id") == [
        1,
        4,
        3,
        0,
        2,
        5,
    ]


def test_coverage_selection_stops_at_zero_marginal_gain(spark, both_plans):
    rows = random_rows(5, 80, 3)
    workload = random_workload(6, 16, 14, "abc")
    queries_by_row = {row[0]: set() for row in rows}
    for row_id, q_id in brute_force_matches(rows, workload, "abc"):
        queries_by_row[row_id].add(q_id)
    expected, covered = [], set()
    while any(queries - covered for queries in queries_by_row.values()):
        gains = {
            row_id: len(queries - covered) for row_id, queries in queries_by_row.items()
        }
        (best_id,) = brute_force_top_k(gains, 1)
        covered |= queries_by_row[best_id]
        expected.append((len(expected) + 1, best_id, gains[best_id], len(covered)))

    lines = filter_valid_lines(make_workload_df(spark, workload), ["row_id", *"abc"])
    selected_df = greedy.select_by_coverage(
        make_feature_df(spark, rows, "abc"), lines, 15
    )
    assert 1 < len(expected) < 15
    assert sorted(map(tuple, selected_df.collect())) == expected


def test_swap_selection_reaches_local_optimum(spark, configure):
    configure(settings.MAX_COLLECT_ROWS.key, 5)
    selected_df = greedy.improve_by_swaps(make_scored_df(spark, VECTORS, POPS), 5)
    selected_ids = collect_by_rank(selected_df, "row_id")
    score = compute_set_score(selected_ids)
    assert len(set(selected_ids)) == 5
    assert collect_by_rank(selected_df, "imp_rprime") == pytest.approx([score] * 5)
    assert score > compute_set_score(
        brute_force_top_k({i: POPS[i] for i in COMPLETE_ROW_IDS}, 5)
    )
    for removed_id in selected_ids:
        other_ids = [i for i in selected_ids if i != removed_id]
        assert (
            max(
                compute_set_score([*other_ids, i])
                for i in COMPLETE_ROW_IDS
                if i not in selected_ids
            )
            <= score * 1.001
        )


def test_swap_selection_respects_budget_and_is_deterministic(spark, data_dir):
    first_run, second_run = (
        sorted(swap_improve_selection(spark, data_dir).collect()) for _ in range(2)
    )
    assert len({row.row_id for row in first_run}) == 25
    assert first_run == second_run
