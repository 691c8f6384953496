import pytest

from keepset import settings
from keepset.operators import pooling
from keepset.operators.workload import filter_valid_lines
from keepset.plans.ranking import with_rank
from tests.support import (
    brute_force_popularity,
    with_read_counter,
    get_physical_plan,
    random_rows,
    random_workload,
    record_calls,
    count_shuffled_rows,
    make_feature_df,
    collect_sorted_tuples,
    make_workload_df,
)


def test_pools_are_not_shuffled_once_per_matching_query(spark):
    columns = ["row_id", "a", "b"]
    variants = make_feature_df(spark, [(i, a, 0) for i in range(100) for a in (1, 2)])
    workload = [
        (q_id, conds) for q_id in range(1, 201) for conds in ("a=1", f"b={q_id}")
    ]
    lines = filter_valid_lines(
        make_workload_df(spark, [*workload, (0, "a=1"), (0, "a=2")]), columns
    )
    popularity_df = pooling._count_mixed_pools(variants, lines, columns, ["row_id"])
    assert count_shuffled_rows(popularity_df) < 2000
    assert dict(popularity_df.collect()) == dict.fromkeys(range(100), 201)


@pytest.mark.parametrize("per_pool, per_query", [(256, 32), (14, 4)])
def test_queries_matching_multiple_rows_in_a_pool_count_once(
    spark, monkeypatch, per_pool, per_query
):
    monkeypatch.setattr(pooling, "bitmap_matcher", lambda *_: None)
    monkeypatch.setattr(pooling, "_PAIRED_PER_POOL", per_pool)
    monkeypatch.setattr(pooling, "_PAIRED_PER_QUERY", per_query)
    rows = [
        (row_id % 70, *values)
        for row_id, *values in random_rows(seed=5, count=240, width=4)
    ]
    workload = random_workload(seed=6, count=600, n_ids=150, features="abcd")
    pooled_df = pooling.score_pooled(
        make_feature_df(spark, rows, "abcd"), make_workload_df(spark, workload)
    )
    assert set(pooled_df.select("row_id", "pop").collect()) == set(
        brute_force_popularity(rows, workload, "abcd").items()
    )


def test_large_log_is_reduced_once_and_only_mixed_pools_are_joined(
    spark, monkeypatch, configure
):
    configure(settings.MAX_BITMAP_LINES.key, 0)
    calls = record_calls(monkeypatch, pooling, "_torn_queries")
    lines = [(0, "a=1"), (0, "a=2"), *((q_id, "b=0") for q_id in range(1, 99))]
    workload, rows_read = with_read_counter(make_workload_df(spark, lines))
    table = make_feature_df(spark, [(1, 1, 0), (1, 2, 0), (2, 1, 0), (2, 1, 5)])
    pooled_df = pooling.score_pooled(table, workload)
    assert collect_sorted_tuples(pooled_df.select("row_id", "pop").distinct()) == [
        (1, 99),
        (2, 99),
    ]
    assert rows_read.value <= 4 * len(lines)
    ((_, matches_df, *_),) = calls
    assert collect_sorted_tuples(matches_df.select("row_id").distinct()) == [(1,)]


def test_with_rank_plan_has_a_single_file_scan(spark):
    assert get_physical_plan(with_rank(spark.range(100), ["id"])).count("FileScan") == 1


@pytest.mark.parametrize("n_rows", [0, 90])
def test_pooling_handles_nulls_and_duplicates_with_large_log(
    spark, configure, both_plans, n_rows
):
    configure(settings.MAX_BITMAP_LINES.key, 0)
    rows = [
        (i % 25 or None, *values)
        for i, *values in random_rows(seed=7, count=n_rows, width=3)
    ]
    rows += rows[:10]
    lines = random_workload(seed=8, count=200, n_ids=90, features="abc")
    lines += [*lines[:20], (None, "a=1"), (500, None), (501, "a=1;a=2")]
    pooled_df = pooling.score_pooled(
        make_feature_df(spark, rows, "abc"), make_workload_df(spark, lines)
    )
    popularity_by_id = brute_force_popularity(rows, lines, "abc") | {None: 0}
    expected = sorted(
        ((row_id, popularity_by_id[row_id]) for row_id, *_ in rows), key=repr
    )
    assert collect_sorted_tuples(pooled_df.select("row_id", "pop")) == expected
