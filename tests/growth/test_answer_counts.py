from keepset.operators import answers
from keepset.operators.workload import filter_valid_lines
from tests.support import (
    TINY_ROWS,
    collect_by_id,
    record_calls,
    make_feature_df,
    make_workload_df,
)


def test_equivalent_conditions_are_deduplicated_before_matching(spark, monkeypatch):
    match_calls = record_calls(monkeypatch, answers, "match")
    equivalent_queries = [(i, f"a=3.{'0' * (i % 9)};note {i}") for i in range(200)] + [
        (0, "A=+3")
    ]
    lines = filter_valid_lines(make_workload_df(spark, equivalent_queries), ["a", "b"])
    counts = answers.count_query_matches(make_feature_df(spark, TINY_ROWS), lines)
    assert collect_by_id(counts, "n_answers", "q_id") == dict.fromkeys(range(200), 3)
    assert [conditions.count() for _, conditions in match_calls] == [1]
