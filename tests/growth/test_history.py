import itertools
from datetime import timedelta

import pytest

from keepset.operators.history import popularity_over_time
from keepset.operators.workload import filter_valid_lines
from tests.odd_tables import MONDAY
from tests.support import (
    make_df,
    count_scanned_rows,
    count_shuffled_rows,
    make_feature_df,
    collect_sorted_tuples,
)

FEATURES = "abcde"


def test_changes_are_not_shuffled_once_per_matching_condition(spark):
    subsets = (
        s for size in range(1, 6) for s in itertools.combinations(FEATURES, size)
    )
    conditions = [";".join(f"{name}=1" for name in names) for names in subsets]
    log = [
        (i, conds, MONDAY + timedelta(seconds=5 * i))
        for i, conds in enumerate(conditions * 2)
    ]
    changes = [
        (i, i, "upsert", *[1] * 5, MONDAY + timedelta(seconds=i)) for i in range(300)
    ]
    feature_schema = ", ".join(f"{name} double" for name in FEATURES)
    schema = f"change_id bigint, row_id bigint, op string, {feature_schema}, changed_at timestamp"
    popularity_df = popularity_over_time(
        make_feature_df(spark, [(i, *[0] * 5) for i in range(300)], FEATURES),
        make_df(spark, changes, schema),
        filter_valid_lines(
            make_df(spark, log, "q_id bigint, conds string, issued_at timestamp"),
            FEATURES,
        ),
    )
    assert count_shuffled_rows(popularity_df) < 20 * len(changes)
    expected = {i: sum(5 * q_id >= i for q_id in range(len(log))) for i in range(300)}
    assert {row.row_id: row["pop"] for row in popularity_df.collect()} == expected


def build_popularity_history(spark, rows, changes, log):
    """Compute popularity over time for a table with the single feature ``a``.

    The last field of each change and log line is an offset in seconds from ``MONDAY``.
    """

    def make_timestamped_df(records, schema):
        timestamps = (
            None if r[-1] is None else MONDAY + timedelta(seconds=r[-1])
            for r in records
        )
        return make_df(
            spark, [(*r[:-1], ts) for r, ts in zip(records, timestamps)], schema
        )

    change_schema = (
        "change_id bigint, row_id bigint, op string, a double, changed_at timestamp"
    )
    lines = filter_valid_lines(
        make_timestamped_df(log, "q_id bigint, conds string, issued_at timestamp"),
        ["a"],
    )
    return popularity_over_time(
        make_feature_df(spark, rows, "a"),
        make_timestamped_df(changes, change_schema),
        lines,
    )


def test_unchanged_rows_are_scanned_once(spark):
    rows = [(i, 1) for i in range(1000)]
    popularity_df = build_popularity_history(
        spark, rows, [(1, 0, "delete", None, 5)], [(1, "a=1", 0), (2, "a=1", 9)]
    )
    assert len(rows) <= count_scanned_rows(popularity_df) < 1.1 * len(rows)
    assert set(collect_sorted_tuples(popularity_df)) == {
        (0, 1, False),
        *((i, 2, True) for i in range(1, 1000)),
    }


def test_popularity_and_presence_with_nulls_and_duplicates(spark, both_plans):
    rows = [(1, 1), (2, None), (3, 7), (4, 1), (4, 1), (5, 1), (None, 1)]
    changes = [
        *[(1, 1, "update", 7, 5)] * 2,
        (2, 5, None, 1, 5),
        (3, 6, "delete", None, 5),
        (4, 7, "insert", 7, 5),
        (5, 8, "insert", 1, None),
        (6, 9, None, 1, 5),
    ]
    log = [
        (1, "a=1", 0),
        (1, "a=1", 0),
        (2, "a=1", 9),
        (3, None, None),
        (None, "a=7", 9),
    ]
    assert collect_sorted_tuples(
        build_popularity_history(spark, rows, changes, log)
    ) == [
        (1, 1, True),
        (2, 0, True),
        (3, 0, True),
        (4, 4, True),
        (5, 1, False),
        (6, 0, False),
        (7, 0, True),
        (8, 0, True),
        (9, 0, None),
        (None, 2, True),
    ]


@pytest.mark.parametrize("rows", [[], [(1, 1)]])
def test_no_changes_and_no_queries(spark, rows):
    assert collect_sorted_tuples(build_popularity_history(spark, rows, [], [])) == [
        (row_id, 0, True) for row_id, _ in rows
    ]
