import pytest

from keepset.operators.forecast import build_weekly_history
from keepset.operators.workload import filter_valid_lines
from tests.odd_tables import MONDAY
from tests.support import collect_by_id, make_df, get_physical_plan, make_feature_df


@pytest.fixture
def lines(spark):
    log = make_df(
        spark, [(1, "a=1", MONDAY)], "q_id bigint, conds string, issued_at timestamp"
    )
    return filter_valid_lines(log, ["a"])


def test_weeks_scored_in_one_pass_are_not_reaggregated(spark, lines):
    history = build_weekly_history(make_feature_df(spark, [(1, 1), (2, 2)], "a"), lines)
    assert "collect_list" not in get_physical_plan(history)
    assert collect_by_id(history, "pops") == {1: [1, 0], 2: [0, 0]}


def test_duplicate_rows_produce_one_history(spark, lines):
    history = build_weekly_history(make_feature_df(spark, [(1, 1), (1, 1)], "a"), lines)
    assert collect_by_id(history, "pops") == {1: [1, 0]}
