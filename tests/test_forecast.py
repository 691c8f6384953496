from datetime import timedelta

import pytest

from keepset.operators.forecast import Forecaster, backtest, build_weekly_history
from keepset.operators.workload import filter_valid_lines
from keepset.plans.storage import checkpoint
from keepset.queries.popularity import forecast_row_popularity
from keepset.sources.catalog import Catalog
from tests.odd_tables import MONDAY
from tests.support import collect_by_id, make_df, make_feature_df

HISTORY_SCHEMA = "row_id bigint, pops array<bigint>"


def test_weekly_history_starts_monday_utc_and_zero_fills_gaps(spark):
    week = timedelta(weeks=1)
    microsecond = timedelta(microseconds=1)
    lines = [
        (1, "a=1", MONDAY),
        (1, "", MONDAY + week - microsecond),
        (2, "a=1", MONDAY + week - microsecond),
        (1, "a=2", MONDAY + week),
        (3, "a=1", MONDAY + 3 * week),
        (4, "a=1", None),
        (5, "a=x", MONDAY + 9 * week),
    ]
    log = make_df(spark, lines, "q_id bigint, conds string, issued_at timestamp")
    history = build_weekly_history(
        make_feature_df(spark, [(1, 1), (2, 2)], "a"), filter_valid_lines(log, ["a"])
    )
    assert collect_by_id(history, "pops") == {1: [1, 0, 0, 2], 2: [0, 0, 1, 1]}


def test_weekly_history_does_not_truncate_long_log(spark):
    lines = [
        (i, "a=1", MONDAY + timedelta(weeks=week))
        for week in range(41)
        for i in range(week)
    ]
    log = make_df(spark, lines, "q_id bigint, conds string, issued_at timestamp")
    history = build_weekly_history(
        make_feature_df(spark, [(1, 1)], "a"), filter_valid_lines(log, ["a"])
    )
    assert collect_by_id(history, "pops") == {1: list(range(40, 0, -1))}


def test_fit_includes_older_weeks(spark):
    full_history = [
        (i, [90 if week == 4 + i else 5 for week in range(13)]) for i in range(9)
    ]
    assert Forecaster.fit(make_df(spark, full_history, HISTORY_SCHEMA)).weights[0] == 0
    recent_history = [(i, pops[:4]) for i, pops in full_history]
    assert (
        Forecaster.fit(make_df(spark, recent_history, HISTORY_SCHEMA)).weights[0] == 1
    )


def test_low_volume_and_empty_weeks_do_not_lower_forecast(spark):
    history = make_df(
        spark, [(1, [60, 0, 40, 30, 20]), (2, [6, 0, 4, 3, 2])], HISTORY_SCHEMA
    )
    forecasts = Forecaster.fit(history).predict(history)
    assert collect_by_id(forecasts, "predicted_pop") == pytest.approx({1: 60, 2: 6})


def test_model_tracks_trends_and_ignores_spikes(spark):
    trend_rows = [(1, [60, 50, 40, 30, 20]), (2, [20, 30, 40, 50, 60])]
    spike_rows = [(i, [90 if week == i else 5 for week in range(7)]) for i in range(7)]
    assert Forecaster.fit(make_df(spark, trend_rows, HISTORY_SCHEMA)).weights == (
        1,
        0,
        0,
    )
    assert Forecaster.fit(make_df(spark, spike_rows, HISTORY_SCHEMA)).weights == (
        0,
        0,
        1,
    )


def test_forecast_is_zero_without_history(spark):
    assert collect_by_id(
        backtest(make_df(spark, [(1, [9, 0])], HISTORY_SCHEMA))[1], "predicted_pop"
    ) == {1: 0}


def test_holdout_week_does_not_leak_into_predictions(spark):
    def get_predictions(holdout_pop):
        history = make_df(
            spark,
            [(1, [holdout_pop, 4, 9, 2, 6]), (2, [holdout_pop, 0, 3, 3, 1])],
            HISTORY_SCHEMA,
        )
        return collect_by_id(backtest(history)[1], "predicted_pop")

    assert get_predictions(0) == get_predictions(1000)


@pytest.mark.parametrize("folder", ["data_dir", "larger_data_dir"])
def test_forecast_is_no_worse_than_naive_baseline(spark, request, folder, tmp_path):
    forecasts = forecast_row_popularity(
        spark, request.getfixturevalue(folder), str(tmp_path)
    )
    mae, naive_mae, min_prediction = forecasts.selectExpr(
        "avg(abs(predicted_pop - actual_pop))",
        "avg(abs(previous_pop - actual_pop))",
        "min(coalesce(predicted_pop, -1))",
    ).first()
    assert mae <= naive_mae and min_prediction >= 0
    assert (
        sum(
            spark.read.parquet(f"{tmp_path}/model.parquet").drop("week_factors").first()
        )
        == 1
    )


def test_forecast_is_no_worse_than_naive_baseline_across_holdout_weeks(
    spark, larger_data_dir
):
    catalog = Catalog(spark, larger_data_dir)
    history = checkpoint(build_weekly_history(catalog.table(), catalog.log_lines()))
    for start in range(2, 8):
        _, forecasts = backtest(
            history.selectExpr("row_id", f"slice(pops, {start}, 99) AS pops")
        )
        mae_reduction = (
            "avg(abs(previous_pop - actual_pop) - abs(predicted_pop - actual_pop))"
        )
        assert forecasts.selectExpr(mae_reduction).first()[0] >= 0
