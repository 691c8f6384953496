import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keepset.functions.clauses import parse_typed_clauses
from keepset.operators.demand import compact
from keepset.operators.workload import (
    InvalidWorkloadError,
    explode_clauses,
    find_invalid_lines,
    require_valid,
    filter_valid_lines,
)
from tests.support import (
    brute_force_clauses,
    collect_by_id,
    collect_sorted_tuples,
    make_workload_df,
)

COLUMNS = ["row_id", "a", "b"]

CONDITION_FRAGMENTS = ["a=1", "b=-2.5", *"aBc==;;10.-+e \n\N{NO-BREAK SPACE}"]
CONDITIONS_STRATEGY = st.lists(st.sampled_from(CONDITION_FRAGMENTS), max_size=6).map(
    "".join
)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(CONDITIONS_STRATEGY, min_size=100, max_size=100))
def test_clause_parsing_matches_python_reference(spark, texts):
    workload = make_workload_df(spark, list(enumerate(texts)))
    expected = {i: brute_force_clauses(text, COLUMNS) for i, text in enumerate(texts)}

    valid_df = filter_valid_lines(workload, COLUMNS).selectExpr(
        "q_id", f"{parse_typed_clauses('conds')} AS c"
    )
    parsed = {
        i: list(map(tuple, clauses))
        for i, clauses in collect_by_id(valid_df, "c", "q_id").items()
    }
    invalid = collect_by_id(find_invalid_lines(workload, COLUMNS), "reason", "q_id")

    assert parsed | dict.fromkeys(invalid) == expected
    assert not parsed.keys() & invalid.keys()


def test_invalid_line_reports_first_error(spark):
    lines = [
        (None, "a=x"),
        (1, "a>=5"),
        (2, "note;a=1;b==5;c=1"),
        (3, "c="),
        (4, "a=1e999"),
    ]
    assert collect_sorted_tuples(
        find_invalid_lines(make_workload_df(spark, [*lines, (5, None)]), COLUMNS)
    ) == [
        (1, "a>=5", "unknown_attribute", 1),
        (2, "note;a=1;b==5;c=1", "bad_value", 2),
        (3, "c=", "bad_value", 1),
        (4, "a=1e999", "bad_value", 1),
        (None, "a=x", "missing_id", None),
    ]


@pytest.mark.parametrize("conds", ["c=1", "a>=5", "a=x", "a>5"])
def test_strict_validation_raises_with_query_id(spark, conds):
    with pytest.raises(InvalidWorkloadError, match="query 17"):
        require_valid(make_workload_df(spark, [(1, "a=1"), (17, conds)]), COLUMNS)


def test_strict_validation_accepts_blank_tokens_and_contradictions(spark):
    require_valid(
        make_workload_df(spark, [(1, None), (2, " ;a=1;; "), (3, "a=1;a=2")]), COLUMNS
    )


def test_explode_clauses_preserves_order_case_and_repeated_clauses(spark):
    lines = [
        (1, "B = 2;x;a==;B=2"),
        (1, "B = 2;x;a==;B=2"),
        (2, None),
        (2, ""),
        (None, "a=1"),
    ]
    assert collect_sorted_tuples(
        explode_clauses(make_workload_df(spark, lines)).drop("conds")
    ) == [
        (1, 1, "B", "2", 2.0),
        (1, 2, "a", "=", None),
        (1, 3, "B", "2", 2.0),
        (2, 0, None, None, None),
    ]


def test_compaction_merges_equivalent_conditions(spark):
    lines = [
        (1, "b=0;a=1"),
        (1, "A=1.0;b=-0;a=+1"),
        (2, "b=0;a=1"),
        (3, "a=1;a=2"),
        (4, None),
    ]
    assert collect_sorted_tuples(
        compact(filter_valid_lines(make_workload_df(spark, lines), COLUMNS))
    ) == [
        ("", 0, False, 1, 1),
        ("A=1.0;b=-0;a=+1", 2, False, 3, 2),
        ("a=1;a=2", 2, True, 1, 1),
    ]
