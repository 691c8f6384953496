import pytest

from keepset.operators import segments
from keepset.operators.workload import filter_valid_lines
from tests.support import (
    with_read_counter,
    make_df,
    record_calls,
    make_feature_df,
    collect_sorted_tuples,
)


def test_ties_at_the_cutoff_are_pruned_before_ranking(spark, monkeypatch):
    ranking_calls = record_calls(monkeypatch, segments, "top_per_group")
    table = make_feature_df(spark, [(i, 1, i) for i in range(5000)])
    log = make_df(
        spark, [(1, "a=1", 7), (2, "b=4999", 7)], "q_id bigint, conds string, week int"
    )
    selected_df = segments.select_per_segment(
        table, filter_valid_lines(log, ["a", "b"]), "week", 3
    )
    assert collect_sorted_tuples(selected_df) == [
        (7, 1, 4999, 2),
        (7, 2, 0, 1),
        (7, 3, 1, 1),
    ]
    assert max(df.count() for df, *_ in ranking_calls) < 50


def make_valid_query_log(spark, lines):
    return filter_valid_lines(
        make_df(spark, lines, "q_id bigint, conds string, app string"), ["a", "b"]
    )


def test_listing_segments_needs_no_extra_log_scan(spark):
    lines, rows_read = with_read_counter(
        make_valid_query_log(spark, [(1, "a=1", "x"), (1, "b=2", "x"), (2, "", "y")])
    )
    selected_df = segments.select_per_segment(
        make_feature_df(spark, [(0, 0, 0), (1, 1, 2)]), lines, "app", 1
    )
    assert collect_sorted_tuples(selected_df) == [("x", 1, 1, 1), ("y", 1, 0, 1)]
    assert rows_read.value <= 3 * 3


def test_small_number_of_ties_needs_no_extra_scan(spark):
    df = spark.range(1000).selectExpr(
        "id AS row_id", "0L first_slot", "array(id DIV 2) AS pops"
    )
    popularity_df, rows_read = with_read_counter(df)
    selected_df = segments._most_popular_by_slot(popularity_df, 3).select(
        "rank", "row_id"
    )
    assert collect_sorted_tuples(selected_df) == [(1, 998), (2, 999), (3, 996)]
    assert rows_read.value == 2 * 1000


def test_selection_handles_nulls_duplicates_and_unsatisfiable_queries(
    spark, both_plans
):
    table = make_feature_df(
        spark, [(1, 1, None), (1, 1, None), (2, 2, 0), (None, 2, 0)]
    )
    lines = [
        *[(1, "a=2", "x")] * 2,
        (1, None, "X"),
        (2, "a=1;a=2", "never"),
        *[(3, "b=1;b=2", "never twice")] * 2,
        (4, "a=1", None),
        (None, "a=1", "invalid"),
    ]
    selected_df = segments.select_per_segment(
        table, make_valid_query_log(spark, lines), "app", 2
    )
    expected_unmatched = [
        (app, rank, 1, 0) for app in ("never", "never twice") for rank in (1, 2)
    ]
    expected_matched = [
        ("x", 1, 2, 1),
        ("x", 2, None, 1),
        ("X", 1, 1, 1),
        ("X", 2, 1, 1),
    ]
    assert collect_sorted_tuples(selected_df) == sorted(
        expected_matched + expected_unmatched, key=repr
    )


@pytest.mark.parametrize("n_rows, n_lines, budget", [(0, 1, 1), (1, 0, 1), (1, 1, 0)])
def test_selection_is_empty_for_empty_input_or_zero_budget(
    spark, n_rows, n_lines, budget
):
    table = make_feature_df(spark, [(1, 1, 1)] * n_rows)
    lines = make_valid_query_log(spark, [(1, "a=1", "x")] * n_lines)
    assert (
        collect_sorted_tuples(segments.select_per_segment(table, lines, "app", budget))
        == []
    )
