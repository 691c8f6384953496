import itertools
from collections import Counter

import pytest

from keepset import settings
from keepset.operators import matching
from keepset.operators.alternatives import build_signed_terms
from keepset.operators.answers import count_query_matches, hits
from keepset.operators.features import normalize_table
from keepset.operators.matching import filter_by_query, with_condition
from keepset.operators.pooling import score_pooled, with_pooled_popularity
from keepset.operators.popularity import score
from keepset.operators.segments import select_per_segment
from keepset.operators.workload import InvalidWorkloadError, filter_valid_lines
from keepset.sources.catalog import Catalog
from keepset.sources.tables import normalize_workload
from tests.support import (
    TINY_POPS,
    TINY_ROWS,
    TINY_WORKLOAD,
    brute_force_clauses,
    brute_force_matches,
    brute_force_popularity,
    brute_force_top_k,
    collect_by_id,
    make_df,
    random_rows,
    random_workload,
    make_feature_df,
    collect_sorted_tuples,
    make_workload_df,
)

FEATURES = "abcd"
COLUMNS = ["row_id", *FEATURES]
ROWS = random_rows(seed=1, count=200, width=4) + [
    (1000 + i, 1, 1, 1, 1) for i in range(100)
]

# Random queries plus edge cases: too many terms to expand (-1), too many lines to collect (-2),
# a long value list (-3), many duplicate deliveries (-4), and unsatisfiable conditions (-5).
WORKLOAD = (
    random_workload(seed=2, count=600, n_ids=400, features=FEATURES)
    + [
        (-1, f"{x}={v};{y}=1")
        for x, y in itertools.permutations(FEATURES, 2)
        for v in (0, 1, 2)
    ]
    + [(-2, f"row_id={i};a=1") for i in range(900)]
    + [(-2, "b=1")]
    + [(-3, f"c={i / 2}") for i in range(40)]
    + [(-4, "d=2")] * 500
    + [(-5, "a=1;a=2"), (-5, "b=1;b=2")]
)


@pytest.fixture
def table(spark):
    return make_feature_df(spark, ROWS, FEATURES)


@pytest.fixture
def lines(spark):
    return filter_valid_lines(make_workload_df(spark, WORKLOAD), COLUMNS)


def test_popularity_matches_worked_example(spark, both_plans):
    scored = score(
        make_feature_df(spark, TINY_ROWS), make_workload_df(spark, TINY_WORKLOAD)
    )
    assert scored.columns == ["row_id", "a", "b", "pop"]
    assert collect_by_id(scored, "pop") == TINY_POPS


@pytest.mark.parametrize("conds", [None, "", "a>5"])
def test_line_without_clauses_matches_all_rows(spark, conds):
    scored = score(
        make_feature_df(spark, TINY_ROWS),
        make_workload_df(spark, [*TINY_WORKLOAD, (9, conds)]),
    )
    assert collect_by_id(scored, "pop") == {
        row_id: pop + 1 for row_id, pop in TINY_POPS.items()
    }


def test_popularity_is_zero_without_valid_lines(spark):
    scored = score(
        make_feature_df(spark, TINY_ROWS),
        make_workload_df(spark, [(1, "c=1"), (None, "")]),
    )
    assert set(collect_by_id(scored, "pop").values()) == {0}


def test_handles_special_characters_in_column_names(spark, both_plans):
    table = make_feature_df(spark, TINY_ROWS).toDF(
        "row_id", "Net.weight (kg)", "it's `b`"
    )
    workload = make_workload_df(spark, [(1, "net.WEIGHT (kg)=3;it's `b`=4")])
    assert collect_by_id(score(table, workload), "pop") == {
        0: 0,
        1: 1,
        2: 1,
        3: 0,
        4: 0,
        5: 0,
    }


def test_popularity_matches_brute_force(spark, table, both_plans):
    scored = score(table, make_workload_df(spark, WORKLOAD))
    assert collect_by_id(scored, "pop") == brute_force_popularity(
        ROWS, WORKLOAD, FEATURES
    )


def test_popularity_with_partially_broadcast_conditions(spark, table, configure):
    configure(settings.MAX_BITMAP_LINES.key, 0)
    configure(settings.BROADCAST_BYTES.key, 60_000)
    workload = WORKLOAD + [(10_000 + i, f"row_id={i};b=2") for i in range(900)]
    scored = score(table, make_workload_df(spark, workload))
    assert collect_by_id(scored, "pop") == brute_force_popularity(
        ROWS, workload, FEATURES
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_duplicate_rows_are_scored_independently(spark, configure, broadcast_bytes):
    rows = [(1, 5, None), (1, 5, None), (1, None, 5), (2, 6, 6), (None, 5, 5)]
    table = make_feature_df(spark, rows)
    workload = make_workload_df(spark, [(1, "a=5"), (2, "a=5;b=5")])
    expected = sorted(
        ((*row, pop) for row, pop in zip(table.collect(), [1, 1, 0, 0, 2])), key=repr
    )
    assert collect_sorted_tuples(score(table, workload)) == expected
    configure(settings.MAX_BITMAP_LINES.key, 0)
    configure(settings.BROADCAST_BYTES.key, broadcast_bytes)
    assert collect_sorted_tuples(score(table, workload)) == expected


def test_indexing_by_most_selective_values_reduces_candidates(
    spark, data_dir, monkeypatch
):
    catalog = Catalog(spark, data_dir)
    table = normalize_table(catalog.read("wide_rows"))
    lines = filter_valid_lines(
        normalize_workload(catalog.read("wide_workload")), table.columns
    )
    conditions = with_condition(lines, table.columns)
    ranked_index = matching.ConditionIndex.build(conditions, table)
    monkeypatch.setattr(matching, "_CONDITIONS_WORTH_RANKING", 10**9)
    unranked_index = matching.ConditionIndex.build(conditions, table)
    assert (
        2 * ranked_index.candidates(table).count()
        < unranked_index.candidates(table).count()
    )
    actual, expected = (
        index.match_small_sets(table).select("row_id", "q_id")
        for index in (ranked_index, unranked_index)
    )
    assert collect_sorted_tuples(actual) == collect_sorted_tuples(expected)


def test_only_queries_over_term_limit_are_not_expanded(lines):
    unexpanded_queries = build_signed_terms(lines, COLUMNS).several.filter(
        "sign IS NULL"
    )
    assert {row.q_id for row in unexpanded_queries.collect()} == {-1, -2}


def test_hits_match_brute_force(table, lines, both_plans):
    actual = {(row_id, q_id): n for row_id, q_id, n in hits(table, lines).collect()}
    assert actual == Counter(brute_force_matches(ROWS, WORKLOAD, FEATURES))


def test_query_match_counts_match_brute_force(table, lines, both_plans):
    expected_counts = Counter(
        q_id for _, q_id in set(brute_force_matches(ROWS, WORKLOAD, FEATURES))
    )
    valid_ids = {
        q_id
        for q_id, conds in WORKLOAD
        if brute_force_clauses(conds, COLUMNS) is not None
    }
    actual_counts = collect_by_id(
        count_query_matches(table, lines), "n_answers", "q_id"
    )
    assert actual_counts == {q_id: expected_counts[q_id] for q_id in valid_ids}


def test_pooling_aggregates_hits_by_id_without_merging_values(spark, both_plans):
    df = make_df(
        spark,
        [(1, 7, 3, 0), (2, 7, 0, 4), (3, None, 3, 4), (4, None, 9, 9)],
        "line bigint, row_id bigint, a double, b double",
    )
    columns = ["row_id", "a", "b"]
    lines = filter_valid_lines(make_workload_df(spark, TINY_WORKLOAD), columns)
    pooled = with_pooled_popularity(df, lines, columns, ["row_id"])
    assert collect_by_id(pooled, "pop", "line") == {1: 4, 2: 4, 3: 4, 4: 0}


def test_pooled_popularity_matches_brute_force(spark, both_plans):
    rows = [(row_id % 170, *values) for row_id, *values in ROWS] + [
        (3, None, None, None, None)
    ]
    pops = brute_force_popularity(rows, WORKLOAD, FEATURES) | {None: 0}
    table = make_feature_df(spark, [*rows, (None, 1, 1, 1, 1)], FEATURES)
    pooled = (
        score_pooled(table, make_workload_df(spark, WORKLOAD))
        .select("row_id", "pop")
        .collect()
    )
    assert len(pooled) == len(rows) + 1 and set(pooled) == set(pops.items())


def test_select_per_segment_when_segments_exceed_one_lookup(spark, table):
    segmented_workload = [
        (q_id, conds, i % 40) for i, (q_id, conds) in enumerate(WORKLOAD)
    ]
    lines = filter_valid_lines(
        make_df(spark, segmented_workload, "q_id bigint, conds string, team int"),
        COLUMNS,
    )
    expected = []
    for team in range(40):
        pops = brute_force_popularity(ROWS, WORKLOAD[team::40], FEATURES)
        expected += [
            (team, rank, i, pops[i])
            for rank, i in enumerate(brute_force_top_k(pops, 5), 1)
        ]
    assert collect_sorted_tuples(select_per_segment(table, lines, "team", 5)) == sorted(
        expected, key=repr
    )


def test_filter_by_query_returns_matching_rows(spark):
    table = make_feature_df(spark, [*TINY_ROWS, (6, None, 4)])
    assert collect_sorted_tuples(filter_by_query(table, 9, " A=3.0;note;b=4")) == [
        (1, 9),
        (2, 9),
    ]
    assert filter_by_query(table, 9, "a=3;a=6").count() == 0
    assert filter_by_query(table, 9, "").count() == 7
    with pytest.raises(InvalidWorkloadError, match="query 9"):
        filter_by_query(table, 9, "c=1")
