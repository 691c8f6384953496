"""Test the built-in queries on small inputs against hand-computed results."""

from datetime import date, timedelta

import pytest

from keepset.queries import (
    evaluation,
    popularity,
    runtimes,
    selection,
    stored_selections,
    streams,
    workload,
)
from tests.odd_tables import MONDAY, write_tables

HOUR = timedelta(hours=1)
WEEK = timedelta(weeks=1)


def row(row_id, col_1, col_2):
    return row_id, col_1, col_2, 0, 0, 0, 0


# Rows 1, 2 and 3 are collinear and spaced 5 apart. Their workload popularities are 1, 2 and 1.
TABLES = {
    "feature_rows": [row(1, 0, 0), row(2, 3, 4), row(3, 6, 8)],
    "workload": [
        (1, "col_1=3"),
        (1, "col_1=6"),
        (2, "col_2=4"),
        (3, "col_1=0"),
        (4, "col_1=9"),
    ],
    # The second week has no queries, query 1 is delivered twice, and query 2 arrives weeks late.
    "query_log": [
        (1, "col_1=3", "a", MONDAY, MONDAY),
        (1, "col_1=3", "a", MONDAY, MONDAY + HOUR),
        (3, "col_1=6;col_2=8", "a", MONDAY + 2 * WEEK, MONDAY + 2 * WEEK),
        (4, "col_1=3", "a", MONDAY + 2 * WEEK, MONDAY + 2 * WEEK),
        (2, "col_1=9", "a", MONDAY, MONDAY + 3 * WEEK),
        (5, "col_9=1", "a", MONDAY, MONDAY),
    ],
    # Row 2 is deleted at query 4's timestamp, then an older upsert for it arrives out of order.
    "row_changes": [
        (1, 2, "delete", *[None] * 6, MONDAY + 2 * WEEK),
        (2, 2, "upsert", *row(2, 3, 5)[1:], MONDAY + WEEK),
        (3, 4, "upsert", *row(4, 3, 4)[1:], MONDAY + HOUR),
    ],
    "selection_rows": [
        ("m_R1k_T2.csv", *row(1, 0, 0), 2, None),
        ("m_R1k_T2.csv", *row(2, 3, 4), 4, None),
        *[("m_R1k_T2_old.csv", *row(3, 3, 4), 1, None)] * 2,
        *(("m_R1k_T2_old.csv", *row(row_id, 3, 4), 1, None) for row_id in (None, 7)),
    ],
    "run_log": [(f"m,R_1k.csv,2,1,2,3,4,{total}",) for total in (1, 2, 8, 16)]
    + [("m,R_4k.csv,2,0,0,0,0,16",), ("m,cut off",)],
    "embeddings": [
        (i, [x, y] + [0] * 62, 7) for i, (x, y) in enumerate([(3, 0), (0, 4), (3, 0)])
    ],
}

# Queried clauses, keyed by day offset from the first Monday.
QUERIED_CLAUSES = {
    0: [("col_1", 3), ("col_1", 9)],
    14: [("col_1", 3), ("col_1", 6), ("col_2", 8)],
}

# Expected results with a selection budget of two rows.
EXPECTED = {
    stored_selections.audit_selection_files: [
        ("m_R1k_T2.csv", 2, 0, 0, 0, 0),
        ("m_R1k_T2_old.csv", 4, 1, 1, 1, 2),
    ],
    stored_selections.selection_file_coverage: [
        ("m_R1k_T2.csv", 2, 1.5, 3, 0.75),
        ("m_R1k_T2_old.csv", 1, 1, 1, 0.25),
    ],
    selection.weekly_selection_drift: [
        (date(2025, 3, 3), 2, 1, None, None),
        (date(2025, 3, 17), 2, 2, 1, 1 / 3),
    ],
    runtimes.run_time_summary: [
        ("m", 1000, 4, 5, 16, 1, 2, 3, 4),
        ("m", 4000, 1, 16, 16, 0, 0, 0, 0),
    ],
    runtimes.runtime_scaling_fit: [("m", 5, 0.004, 1, 400_000)],
    runtimes.runtime_quality_report: [
        ("m", 1000, 2, 2, 2.5, 7.5, 4, 5),
        ("m", 4000, 2, 0, None, None, 1, 16),
    ],
    workload.column_set_demand: [("col_1", 3, 0.75), ("col_1,col_2", 1, 0.25)],
    workload.value_demand_and_supply: [
        *(
            ("col_1", *counts)
            for counts in [(0, 1, 0), (3, 1, 2), (6, 1, 1), (9, 0, 1)]
        ),
        *(("col_2", *counts) for counts in [(0, 1, 0), (4, 1, 0), (8, 1, 1)]),
        *((f"col_{number}", 0, 3, 0) for number in range(3, 7)),
    ],
    evaluation.budget_curve: [
        ("method1", 1, 2, 0, 0, 1),
        ("method1", 2, 1.5, 5, 7.5, 1),
        ("method2", 1, 2, 0, 0, 1),
        ("method2", 2, 1.5, 5, 7.5, 1),
    ],
    evaluation.selection_query_recall: [
        (1, 2, 1, 0.5),
        (2, 1, 1, 1),
        (3, 1, 1, 1),
        (4, 0, 0, None),
    ],
    evaluation.vector_set_diversity: [(7, 3, 10 / 3, 2 / 3)],
    evaluation.table_diversity_cosine: [(3, 4 / 3, 2 / 3, 8 / 9)],
    popularity.point_in_time_popularity: [
        (1, 0, True),
        (2, 1, False),
        (3, 1, True),
        (4, 1, True),
    ],
    streams.stream_query_ingest: [
        (1, "col_1=3", MONDAY, 2),
        (2, "col_1=9", MONDAY + 3 * WEEK, 1),
        (3, "col_1=6;col_2=8", MONDAY + 2 * WEEK, 1),
        (4, "col_1=3", MONDAY + 2 * WEEK, 1),
    ],
    streams.stream_top_popular: [(1, 2, 2), (2, 3, 1)],
    streams.stream_hit_rate: [(MONDAY, 2, 1, 0.5), (MONDAY + 2 * WEEK, 2, 1, 0.5)],
    streams.stream_clause_demand: [
        (MONDAY.date() + timedelta(days=window_start), rank, *clause, 1)
        for day, clauses in QUERIED_CLAUSES.items()
        for window_start in range(day - 6, day + 1)
        for rank, clause in enumerate(clauses, 1)
    ],
    streams.stream_selection_under_changes: [(1, 4, 2), (2, 1, 1)],
    streams.stream_evaluate_selections: [
        ("m_R1k_T2.csv", 2, 3, 1, 3),
        ("m_R1k_T2_old.csv", 4, 1, 0, 0),
    ],
}


def assert_rows_equal(result_df, expected):
    def round_floats(values):
        return tuple(
            round(value, 6) if isinstance(value, float) else value for value in values
        )

    actual = sorted(
        round_floats(record.values()) for record in result_df.toArrow().to_pylist()
    )
    assert actual == [round_floats(values) for values in expected]


@pytest.mark.parametrize("run", EXPECTED, ids=lambda run: run.__name__)
def test_query_matches_hand_computed_result(spark, tmp_path, monkeypatch, run):
    for module in (evaluation, selection, streams):
        monkeypatch.setattr(module, "BUDGET", 2)
    monkeypatch.setattr(evaluation, "BUDGETS", (1, 2))
    assert_rows_equal(run(spark, write_tables(TABLES, tmp_path)), EXPECTED[run])


def test_empty_table_still_returns_summary_rows(spark, tmp_path):
    data_dir = write_tables(TABLES | {"feature_rows": []}, tmp_path)
    assert_rows_equal(
        evaluation.table_diversity_cosine(spark, data_dir), [(0, None, 0, None)]
    )
    curve_points = [
        (f"method{n}", budget) for n in (1, 2) for budget in evaluation.BUDGETS
    ]
    assert_rows_equal(
        evaluation.budget_curve(spark, data_dir),
        [(*p, None, 0, None, 0) for p in curve_points],
    )
