"""Greedy selection, where each pick changes the marginal gain of the remaining rows.

A naive implementation scans the table once per pick. Instead, a full plan (a sequence of picks) is
built on a shortlist of promising rows, and a single scan evaluates that plan against every row.
Rows that would beat the pick at any step are added to the shortlist, and the plan is rebuilt. Once
no row beats any pick, the plan is identical to the naive result. Large selections are computed in
batches, each continuing from the picks of the previous ones.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from keepset.functions.gains import (
    CentroidGain,
    CoverageGain,
    GainFunction,
    TopGainTracker,
    Rows,
    SetScoreGain,
    compute_swap_scores,
)
from keepset.functions.text import quoted
from keepset.functions.vectors import is_complete
from keepset.operators.answers import hits
from keepset.operators.popularity import bitmap_matcher, with_popularity
from keepset.operators.selection import select_popular
from keepset.plans.joins import adaptive_join
from keepset.plans.ranking import top_per_group
from keepset.plans.storage import cached, checkpoint, ensure_min_partitions
from keepset.schema import (
    SCORE_DECIMALS,
    validate_budget,
    validate_feature_names,
    validate_metric,
    feature_columns,
    query_columns,
)
from keepset.settings import MAX_COLLECT_ROWS

# Initial shortlist size, and the approximate maximum number of rows added per scan.
FIRST_LIST_ROWS = 1000
ADDED_LIST_ROWS = 16_384

# Given a batch of rows, yields for each plan step the rows' gains and a mask of those that beat it.
PlanEvaluator = Callable[[Rows], Iterator[tuple[np.ndarray, np.ndarray]]]


def select_by_centroid(
    scored: DataFrame, budget: int, metric: str = "euclidean"
) -> DataFrame:
    """Select rows with the greedy variant of Method 2, adding ``gain`` and ``rank``.

    The first pick is the most popular complete row. Each later pick maximizes popularity times
    distance to the centroid of the rows selected so far.
    """
    validate_metric(metric)
    validate_feature_names(scored, ["rank", "gain"])
    picks = _run_greedy_selection(
        _filter_complete_rows(scored), partial(CentroidGain, metric), budget
    )
    return picks.withColumn("gain", expr("if(rank = 1, NULL, gain)"))


def select_by_set_score(scored: DataFrame, budget: int) -> DataFrame:
    """Greedily maximize the evaluator's score, adding ``rank`` and the running ``imp_rprime``.

    The first pick is the most popular complete row. Each later pick maximizes the mean popularity
    times diversity of the resulting set.
    """
    validate_feature_names(scored, ["rank", "gain", "imp_rprime"])
    picks = _run_greedy_selection(_filter_complete_rows(scored), SetScoreGain, budget)
    return picks.withColumn("imp_rprime", expr("if(rank = 1, 0D, gain)")).drop("gain")


def select_by_coverage(
    table: DataFrame, query_lines: DataFrame, budget: int
) -> DataFrame:
    """Greedily maximize query coverage, returning ``rank, row_id, gain, n_covered``.

    Each pick matches the most uncovered queries. Selection stops once no row adds coverage.
    """
    validate_budget(budget)
    validate_feature_names(table, ["rank", "gain"])
    columns = query_columns(table)
    matcher = bitmap_matcher(query_lines, columns)
    if matcher is None:
        picks = _select_by_coverage_with_joins(table, query_lines, budget)
    else:
        scored = with_popularity(ensure_min_partitions(table), query_lines, columns)
        picks = _run_greedy_selection(
            scored, partial(CoverageGain, matcher, {}), budget
        )
    return picks.filter("gain > 0").selectExpr(
        "rank",
        "row_id",
        "bigint(gain) AS gain",
        "sum(bigint(gain)) OVER (ORDER BY rank) AS n_covered",
    )


def improve_by_swaps(
    scored: DataFrame, budget: int, tolerance: float = 0.0005
) -> DataFrame:
    """Improve Method 1 on the complete rows with single-swap local search, adding ``imp_rprime``.

    Stops when no swap raises that score by more than the relative ``tolerance``.
    """
    validate_budget(budget)
    validate_feature_names(scored, ["rank", "gain", "imp_rprime"])
    selected = None

    def build_plan(shortlist: pa.Table) -> tuple[pa.Table, PlanEvaluator]:
        nonlocal selected
        rows = Rows.of(shortlist)
        if selected is None:
            selected_indices = np.argsort(-rows.pops, kind="stable")[:budget]
        else:
            selected_indices = np.searchsorted(rows.ids, selected.ids)
        while True:
            score, swap_score, position, replacement = _find_best_swap(
                rows, selected_indices
            )
            if swap_score <= score * (1 + tolerance):
                break
            selected_indices[position] = replacement
        selected = rows.take(selected_indices)

        def evaluate_plan(batch: Rows) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for swap_scores in compute_swap_scores(selected, batch):
                yield swap_scores, swap_scores > score * (1 + tolerance)

        scores = pa.array(np.full(len(selected_indices), score))
        return (
            shortlist.take(selected_indices).append_column("gain", scores),
            evaluate_plan,
        )

    with cached(_select_candidate_columns(_filter_complete_rows(scored))) as candidates:
        picks = _plan_to_dataframe(
            candidates, _refine_plan(candidates, build_plan, budget)
        )
    return picks.withColumnRenamed("gain", "imp_rprime")


def _find_best_swap(
    rows: Rows, selected_indices: np.ndarray
) -> tuple[float, float, int, int]:
    """Return the current score, and the best swap's score, position and replacement row index."""
    best_swap = (0.0, 0, 0)
    for position, scores in enumerate(
        compute_swap_scores(rows.take(selected_indices), rows)
    ):
        if position == 0:
            current_score = scores[selected_indices[0]]
        scores[selected_indices] = 0
        if scores.max() > best_swap[0]:
            best_swap = (scores.max(), position, scores.argmax())
    return current_score, *best_swap


def _filter_complete_rows(scored: DataFrame) -> DataFrame:
    return ensure_min_partitions(scored.filter(is_complete(feature_columns(scored))))


def _run_greedy_selection(
    candidates: DataFrame, new_gain: Callable[[Rows], GainFunction], budget: int
) -> DataFrame:
    """Select the row with the highest gain at each step, breaking ties by lowest ``row_id``."""
    validate_budget(budget)
    spark = candidates.sparkSession
    batch_size = max(MAX_COLLECT_ROWS.get(spark), 1)
    with cached(_select_candidate_columns(candidates)) as candidates:
        plan = _select_next_batch(candidates, new_gain, min(budget, batch_size))
        for offset in range(batch_size, budget, batch_size):
            if len(plan) < offset:
                break
            selected_ids = spark.createDataFrame(plan.select(["row_id"]))
            remaining = adaptive_join(candidates, selected_ids, ["row_id"], "left_anti")
            gain_factory = partial(
                _build_gain_from_picks, Rows.of(plan.drop_columns("gain")), new_gain
            )
            next_batch = _select_next_batch(
                remaining, gain_factory, min(budget - offset, batch_size)
            )
            plan = pa.concat_tables([plan, next_batch.cast(plan.schema)])
        return _plan_to_dataframe(candidates, plan)


def _build_gain_from_picks(
    picks: Rows, new_gain: Callable[[Rows], GainFunction], rows: Rows
) -> GainFunction:
    gain_fn = new_gain(rows)
    for step in range(len(picks.ids)):
        gain_fn.add(picks.take([step]))
    return gain_fn


def _select_candidate_columns(scored: DataFrame) -> DataFrame:
    return scored.select("row_id", *map(quoted, feature_columns(scored)), "pop")


def _plan_to_dataframe(candidates: DataFrame, plan: pa.Table) -> DataFrame:
    ranks = pa.array(range(1, len(plan) + 1), pa.int32())
    return candidates.sparkSession.createDataFrame(plan.append_column("rank", ranks))


def _select_next_batch(
    candidates: DataFrame, new_gain: Callable[[Rows], GainFunction], budget: int
) -> pa.Table:
    """Return the next ``budget`` picks with their ``gain``."""

    def build_plan(shortlist: pa.Table) -> tuple[pa.Table, PlanEvaluator]:
        rows = Rows.of(shortlist)
        gain_fn = new_gain(rows)
        selected_indices, selected_gains = [], []
        for _ in range(min(budget, len(shortlist))):
            gains = gain_fn.values()
            rounded_gains = gains.round(SCORE_DECIMALS)
            rounded_gains[selected_indices] = -np.inf
            best_index = rounded_gains.argmax()
            selected_indices.append(best_index)
            selected_gains.append(gains[best_index])
            gain_fn.add(rows.take([best_index]))
        picks = rows.take(selected_indices)
        thresholds = np.round(selected_gains, SCORE_DECIMALS)

        def evaluate_plan(batch: Rows) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            batch_gain_fn = new_gain(batch)
            for step, threshold in enumerate(thresholds):
                gains = batch_gain_fn.values().round(SCORE_DECIMALS)
                yield gains, (gains > threshold) | (
                    (gains == threshold) & (batch.ids < picks.ids[step])
                )
                batch_gain_fn.add(picks.take([step]))

        return (
            shortlist.take(selected_indices).append_column(
                "gain", pa.array(selected_gains)
            ),
            evaluate_plan,
        )

    return _refine_plan(candidates, build_plan, budget)


def _refine_plan(
    candidates: DataFrame,
    build_plan: Callable[[pa.Table], tuple[pa.Table, PlanEvaluator]],
    budget: int,
) -> pa.Table:
    """Update the shortlist and rebuild the plan until no other candidate improves on it."""
    shortlist = select_popular(candidates, max(FIRST_LIST_ROWS, budget)).toArrow()
    if budget == 0 or len(shortlist) == 0:
        return shortlist[:0].append_column("gain", pa.array([], pa.float64()))
    max_per_step = min(ADDED_LIST_ROWS // budget + 1, FIRST_LIST_ROWS)
    while True:
        plan, evaluate_plan = build_plan(shortlist.sort_by("row_id"))
        better_candidates = _find_better_candidates(
            candidates, evaluate_plan, shortlist, max_per_step
        )
        if len(better_candidates) == 0:
            return plan
        # Retaining the picks guarantees progress, so other rows can be evicted from a full shortlist.
        is_selected = pc.field("row_id").isin(plan["row_id"])
        unselected = shortlist.filter(~is_selected)[
            : MAX_COLLECT_ROWS.get(candidates.sparkSession)
        ]
        parts = [
            better_candidates.cast(shortlist.schema),
            shortlist.filter(is_selected),
            unselected,
        ]
        shortlist = pa.concat_tables(parts)


def _find_better_candidates(
    candidates: DataFrame,
    evaluate_plan: PlanEvaluator,
    shortlist: pa.Table,
    max_per_step: int,
) -> pa.Table:
    """Return the top ``max_per_step`` rows outside the shortlist that beat each step's pick."""
    shortlist_ids = shortlist["row_id"].to_numpy()

    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trackers = defaultdict(partial(TopGainTracker, max_per_step))
        for batch in batches:
            rows = Rows.of(batch)
            not_in_shortlist = ~np.isin(rows.ids, shortlist_ids)
            indices, steps, gains = [], [], []
            for step, (step_gains, is_better) in enumerate(evaluate_plan(rows)):
                better_indices = np.flatnonzero(is_better & not_in_shortlist)
                top_indices = better_indices[
                    trackers[step].admit(
                        step_gains[better_indices], rows.ids[better_indices]
                    )
                ]
                indices.append(top_indices)
                steps.append(np.full(len(top_indices), step))
                gains.append(step_gains[top_indices])
            yield (
                batch.take(np.concatenate(indices))
                .append_column("_step", pa.array(np.concatenate(steps)))
                .append_column("_gain", pa.array(np.concatenate(gains)))
            )

    schema = candidates.selectExpr("*", "0L AS _step", "0D AS _gain").schema
    better_candidates = candidates.mapInArrow(evaluate_partition, schema)
    top_candidates = top_per_group(
        better_candidates, ["_step"], [desc("_gain"), "row_id"], max_per_step
    )
    return top_candidates.drop("_step", "_gain", "rank").distinct().toArrow()


def _select_by_coverage_with_joins(
    table: DataFrame, query_lines: DataFrame, budget: int
) -> DataFrame:
    """Select with one join per pick, using popularity among uncovered queries as the gain."""
    columns = query_columns(table)
    uncovered = checkpoint(query_lines.select("q_id", "conds"))
    picks = []
    for rank in range(1, budget + 1):
        best_row = select_popular(with_popularity(table, uncovered, columns), 1).first()
        if best_row is None or best_row["pop"] == 0:
            break
        picks.append((rank, best_row.row_id, best_row["pop"]))
        covered = hits(
            table.filter(col("row_id") == best_row.row_id), uncovered
        ).select("q_id")
        uncovered = checkpoint(adaptive_join(uncovered, covered, ["q_id"], "left_anti"))
    schema = table.selectExpr("0 AS rank", "row_id", "0L AS gain").schema
    return table.sparkSession.createDataFrame(picks, schema)
