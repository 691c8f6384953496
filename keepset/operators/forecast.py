"""Forecast each row's popularity for next week, so rows can be selected ahead of demand.

Total query volume drifts over time, while each row's share fluctuates from week to week. Every past
week is therefore rescaled to the volume of the latest one. A row's forecast is a weighted blend of
its last, mean and median rescaled popularity, with the weights that minimize the one-step-ahead
error on past weeks.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, expr, lit

from keepset.functions.text import double_literal
from keepset.functions.vectors import dot
from keepset.operators.pooling import has_null_or_duplicate_ids
from keepset.operators.popularity import SLOTS_PER_BAND, popularity_by_slot
from keepset.operators.segments import with_week

_SUMMARY_STATS = ("last", "mean", "median")

# Exponential decay of the training loss: each week's weight relative to the following week.
_DECAY_FACTOR = 0.75

# Search grid: all weights in steps of 0.25 that sum to 1, starting with the last-week-only blend.
_BLEND_WEIGHT_GRID = [
    w
    for w in product((1, 0.75, 0.5, 0.25, 0), repeat=len(_SUMMARY_STATS))
    if sum(w) == 1
]


def build_weekly_history(table: DataFrame, query_lines: DataFrame) -> DataFrame:
    """Return ``row_id, pops``: the popularity in every week that has queries, latest first.

    The calendar week before the latest one is always second, with 0 if it has no queries.
    """
    query_lines = with_week(query_lines).selectExpr("*", "unix_date(week_start) AS day")
    week_starts = {
        row.day for row in query_lines.select("day").distinct().collect()
    } or {0}
    week_starts = sorted({*week_starts, max(week_starts) - 7}, reverse=True)
    slotted_lines = query_lines.withColumn(
        "slot", array_position(lit(week_starts), col("day")) - 1
    )
    popularity = popularity_by_slot(table, slotted_lines, len(week_starts))
    if len(week_starts) <= SLOTS_PER_BAND and not has_null_or_duplicate_ids(table):
        return popularity.select("row_id", "pops")
    merged_bands = "flatten(sort_array(collect_list(struct(first_slot, pops))).pops)"
    return popularity.groupBy("row_id").agg(
        expr(f"slice({merged_bands}, 1, {len(week_starts)}) AS pops")
    )


@dataclass(frozen=True)
class Forecaster:
    """Forecast model: the blend weights, and a scale factor per week with hits, keyed by age."""

    week_factors: dict[int, float]
    weights: tuple[float, ...]

    @classmethod
    def fit(cls, history: DataFrame) -> "Forecaster":
        """Fit on ``pops``, latest week first. With a single week, the forecast repeats that week."""
        by_age = history.selectExpr("posexplode(pops) AS (age, pop)").groupBy("age")
        volumes = dict(
            sorted(by_age.agg(expr("avg(pop) AS mean")).filter("mean > 0").collect())
        )
        factors = {
            age: volumes[min(volumes)] / volume for age, volume in volumes.items()
        }
        if len(factors) < 2:
            return cls(factors, _BLEND_WEIGHT_GRID[0])

        training_df = (
            history.selectExpr(f"{_rescaled_weeks_sql(factors)} AS weeks")
            .selectExpr(
                "*", "posexplode(slice(weeks, 1, size(weeks) - 1)) AS (age, actual)"
            )
            .selectExpr(
                "age", "actual", "slice(weeks, age + 2, size(weeks)) AS earlier"
            )
            .selectExpr(
                f"pow({_DECAY_FACTOR}, age) AS share",
                "actual",
                *_summary_stats_sql("earlier"),
            )
        )
        loss_exprs = (
            f"avg(share * abs(actual - {dot(_SUMMARY_STATS, blend)}))"
            for blend in _BLEND_WEIGHT_GRID
        )
        losses = training_df.selectExpr(*loss_exprs).collect()[0]
        return cls(factors, _BLEND_WEIGHT_GRID[np.round(losses, 9).argmin()])

    def predict(self, history: DataFrame) -> DataFrame:
        """Add ``predicted_pop`` for the week after those in ``pops``."""
        return (
            history.selectExpr(
                "*", f"{_rescaled_weeks_sql(self.week_factors)} AS weeks"
            )
            .selectExpr("*", *_summary_stats_sql("weeks"))
            .selectExpr(
                *history.columns,
                f"{dot(_SUMMARY_STATS, self.weights)} AS predicted_pop",
            )
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the model parameters as a single-row DataFrame."""
        factors = ", ".join(
            f"{age}, {double_literal(f)}" for age, f in self.week_factors.items()
        )
        weights = zip(_SUMMARY_STATS, map(double_literal, self.weights))
        return spark.range(0, 1, 1, 1).selectExpr(
            f"CAST(map({factors}) AS MAP<INT, DOUBLE>) AS week_factors",
            *(f"{weight} AS {name}_weight" for name, weight in weights),
        )


def _rescaled_weeks_sql(factors: dict[int, float]) -> str:
    weeks = ", ".join(
        f"pops[{age}] * {double_literal(factor)}" for age, factor in factors.items()
    )
    return f"array({weeks or '0D'})"


def _summary_stats_sql(weeks: str) -> list[str]:
    """Return SQL expressions for the last, mean and median of a latest-first array of weeks."""
    sorted_weeks = f"sort_array({weeks})"
    count = f"size({weeks})"
    return [
        f"{weeks}[0] AS last",
        f"aggregate({weeks}, 0D, (summed, week) -> summed + week) / {count} AS mean",
        f"({sorted_weeks}[({count} - 1) DIV 2] + {sorted_weeks}[{count} DIV 2]) / 2 AS median",
    ]


def backtest(history: DataFrame) -> tuple[Forecaster, DataFrame]:
    """Fit on all but the latest week, then forecast the held-out week.

    Returns the model and ``row_id, previous_pop, actual_pop, predicted_pop``.
    """
    backtest_df = history.selectExpr(
        "row_id",
        "pops[1] AS previous_pop",
        "pops[0] AS actual_pop",
        "slice(pops, 2, size(pops)) AS pops",
    )
    model = Forecaster.fit(backtest_df.select("pops"))
    return model, model.predict(backtest_df).drop("pops")
