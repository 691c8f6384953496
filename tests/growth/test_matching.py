import itertools
from collections import Counter

import pytest

from keepset import settings
from keepset.operators import popularity
from keepset.operators.answers import count_query_matches
from keepset.operators.workload import filter_valid_lines
from tests.support import (
    brute_force_matches,
    brute_force_popularity,
    collect_by_id,
    make_df,
    random_rows,
    count_shuffled_rows,
    make_feature_df,
)

FEATURES = "abcde"
ROWS = random_rows(seed=3, count=600, width=5, values=(0, -0.0, 1, 2, 3, None))
ROWS += [(5000 + i, 1, 1, 1, 1, 1) for i in range(200)]
TEXTS = [
    ";".join(f"{name}={value}" for name, value in zip(names, values))
    for names in itertools.combinations(FEATURES, 3)
    for values in itertools.product(range(4), repeat=3)
]
# All value triples, many row_id lookups, and one query per slot with too many terms to expand.
WORKLOAD = (
    [(i, text, i % 3) for i, text in enumerate(TEXTS)]
    + [(1000 + i, f"row_id={i}", i % 3) for i in range(90)]
    + [(2000 + i, f"row_id={5000 + i};a=1;b={i % 2};c=1", i % 3) for i in range(40)]
    + [(-1, text, i % 3) for i, text in enumerate(TEXTS[::5])]
    + [(-1, "row_id=3", 1)]
)


@pytest.fixture
def lines(spark, configure):
    configure(settings.BROADCAST_BYTES.key, 30_000)
    log = make_df(spark, WORKLOAD, "q_id bigint, conds string, slot int")
    return filter_valid_lines(log, ["row_id", *FEATURES])


def expected_pops():
    slot_workloads = (
        [line[:2] for line in WORKLOAD if line[2] == slot] for slot in range(3)
    )
    pops_by_slot = [
        brute_force_popularity(ROWS, workload, FEATURES) for workload in slot_workloads
    ]
    return {row[0]: [pops[row[0]] for pops in pops_by_slot] for row in ROWS}


def test_rows_are_not_shuffled_once_per_column_set_or_slot(spark, lines):
    popularity_df = popularity.popularity_by_slot(
        make_feature_df(spark, ROWS * 10, FEATURES), lines, 3
    )
    assert count_shuffled_rows(popularity_df) < 4 * 10 * len(ROWS)
    actual = Counter((row.row_id, *row.pops) for row in popularity_df.collect())
    assert actual == {(row_id, *pops): 10 for row_id, pops in expected_pops().items()}


def test_popularity_is_exact_when_long_query_count_exceeds_limit(
    spark, lines, monkeypatch
):
    monkeypatch.setattr(popularity, "_CARRIED_QUERIES", 2)
    popularity_df = popularity.popularity_by_slot(
        make_feature_df(spark, ROWS * 4, FEATURES), lines, 3
    )
    assert collect_by_id(popularity_df.distinct(), "pops") == expected_pops()


def test_match_counts_are_exact_on_a_grid(spark, lines):
    expected = Counter(
        q_id
        for _, q_id in set(
            brute_force_matches(ROWS, [x[:2] for x in WORKLOAD], FEATURES)
        )
    )
    counts = count_query_matches(make_feature_df(spark, ROWS, FEATURES), lines)
    assert collect_by_id(counts, "n_answers", "q_id") == {
        q_id: expected[q_id] for q_id, *_ in WORKLOAD
    }
