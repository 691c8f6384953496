"""Process a queue of selection requests against a single table and workload.

The queue is never collected to the driver. It is joined to the requested rankings, of which there
are at most five, so the number of Spark jobs does not depend on the queue length.
"""

import logging
from collections.abc import Iterable
from copy import deepcopy
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from keepset.functions.text import quoted, string_literal
from keepset.jobs.selection import SelectionRequest, scored_input, select
from keepset.plans.concurrency import run_concurrently
from keepset.plans.joins import adaptive_join
from keepset.plans.ranking import ranked_top_rows
from keepset.plans.storage import checkpoint_with
from keepset.schema import METRICS
from keepset.sources.folders import validate_no_path_overlap
from keepset.sources.run_log import Stopwatch, append_lines, format_run_line
from keepset.sources.sinks import write_csv, write_csv_lines

logger = logging.getLogger(__name__)

_DISTANCE_SQL = "if(method_no = 2, coalesce(distance, 'euclidean'), 'euclidean')"
_RANKING_KEY_SQL = f"""struct(
    method_no AS method,
    {_DISTANCE_SQL} AS distance,
    method_no = 2 AND standardize IS TRUE AS standardize)"""
_REJECTION_REASON_SQL = f"""CASE
    WHEN method_no IS NULL OR method_no NOT IN (1, 2) THEN 'the method must be 1 or 2'
    WHEN threshold IS NULL OR threshold < 0 THEN 'the number of rows to keep must be 0 or more'
    WHEN {_DISTANCE_SQL} NOT IN {METRICS} THEN 'the distance must be euclidean or cosine'
END"""


def run_requests(
    queue_df: DataFrame, table_path: str, workload_path: str, output_path: str
) -> DataFrame:
    """Run all valid requests and write invalid ones, with reasons, to ``output_path/rejected``.

    The queue has ``request_id, method_no, threshold, distance, standardize``, with null for omitted
    arguments. The result has ``request_id, status, n_rows, sum_pop, row_ids``. Each selection is
    written as one CSV file in ``output_path/selections/folder=method<M>_request<ID>.csv``. A
    request's run log entry includes the full duration of every step shared with other requests.
    """
    base_request = SelectionRequest(
        2, table_path, workload_path, 0, f"{output_path}/selections"
    )
    validate_no_path_overlap(output_path, table_path, workload_path)
    validated_df = queue_df.selectExpr(
        "*", f"{_RANKING_KEY_SQL} AS ranking", f"{_REJECTION_REASON_SQL} AS reason"
    )
    validated_df, (n_rejected, sample_error) = checkpoint_with(
        validated_df, "count(reason)", "min(request_id || ' is rejected: ' || reason)"
    )
    write_csv(
        validated_df.filter("reason IS NOT NULL").drop("ranking"),
        f"{output_path}/rejected",
    )
    if n_rejected:
        logger.warning(
            "request %s; see %s/rejected for all %d",
            sample_error,
            output_path,
            n_rejected,
        )

    accepted_df = validated_df.filter("reason IS NULL").select(
        "request_id", "threshold", "ranking"
    )
    lines_by_request = _process_requests(accepted_df, base_request).groupBy(
        "request_id"
    )
    results_df = lines_by_request.agg(
        expr("count_if(rank > 0) AS n_rows"),
        expr("coalesce(sum(pop), 0) AS sum_pop"),
        expr(
            "sort_array(collect_list(if(rank > 0, (rank, row_id), NULL))).row_id AS row_ids"
        ),
    )
    return validated_df.join(results_df, "request_id", "left").selectExpr(
        "request_id",
        "if(reason IS NULL, 'done', 'rejected') AS status",
        *results_df.columns[1:],
    )


def _process_requests(
    accepted_df: DataFrame, base_request: SelectionRequest
) -> DataFrame:
    """Write and log all selections. Return each request's CSV lines, with the header at rank 0."""
    spark = accepted_df.sparkSession
    max_thresholds = accepted_df.groupBy("ranking").max("threshold").collect()
    ranking_requests = [
        replace(base_request, threshold=count, **ranking.asDict())
        for ranking, count in max_thresholds
    ]
    if not ranking_requests:
        lines_df = accepted_df.selectExpr(
            "*", "0 AS rank", "0L AS row_id", "0L AS pop", "'' AS line"
        )
        _write_selections(lines_df, base_request.output)
        return lines_df

    shared_watch = Stopwatch()
    with scored_input(spark, base_request, shared_watch) as scored:
        watches = {request: deepcopy(shared_watch) for request in ranking_requests}
        tasks = {
            key: partial(_build_ranking_lines, scored, key, watch)
            for key, watch in watches.items()
        }
        rankings = run_concurrently(spark, tasks)

    write_watch = Stopwatch()
    ranking_lines_df = reduce(DataFrame.unionByName, rankings.values())
    max_rank = ranking_lines_df.agg(F.max("rank")).first()[0]
    rank_expr = f"explode(sequence(0, least(threshold, {max_rank}))) AS rank"
    lines_df = adaptive_join(
        accepted_df.selectExpr("*", rank_expr), ranking_lines_df, ["ranking", "rank"]
    )
    _write_selections(lines_df, base_request.output)
    write_watch.lap("t_write")

    log_dfs = (
        accepted_df.filter(col("ranking") == _build_ranking_key(request)).select(
            format_run_line(
                f"method{request.method}",
                base_request.input,
                col("threshold"),
                watch,
                write_watch,
            )
        )
        for request, watch in watches.items()
    )
    append_lines(reduce(DataFrame.union, log_dfs), base_request.run_log_folder())
    return lines_df


def _build_ranking_key(request: SelectionRequest) -> Column:
    key_fields = ("method", "distance", "standardize")
    return struct(*(lit(getattr(request, name)).alias(name) for name in key_fields))


def _build_ranking_lines(
    scored: DataFrame, request: SelectionRequest, watch: Stopwatch
) -> DataFrame:
    """Format a ranking as CSV lines. Each selection with this ranking key is a prefix of them."""
    selection_df = select(scored, request).selection
    watch.lap("t_compute")

    def to_csv_line(values: Iterable[str]) -> str:
        return f"""to_csv(struct({", ".join(values)}), map('escape', '"')) AS line"""

    ranked_df = ranked_top_rows(
        selection_df, request.order(), request.threshold, "_rank"
    )
    body_df = ranked_df.selectExpr(
        "_rank AS rank", "row_id", "pop", to_csv_line(map(quoted, selection_df.columns))
    )
    header_expr = to_csv_line(map(string_literal, selection_df.columns))
    header_df = scored.sparkSession.range(0, 1, 1, 1).selectExpr(
        "0 AS rank", header_expr
    )
    lines_df = body_df.unionByName(header_df, allowMissingColumns=True)
    return lines_df.withColumn("ranking", _build_ranking_key(request))


def _write_selections(lines_df: DataFrame, path: str) -> None:
    folder_expr = (
        "concat('method', ranking.method, '_request', request_id, '.csv') AS folder"
    )
    write_csv_lines(lines_df.selectExpr(folder_expr, "rank AS line_no", "line"), path)
