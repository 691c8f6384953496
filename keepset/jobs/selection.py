"""The entry point: read a table and a workload, select rows, write them and log the run."""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc

from keepset.functions.text import quoted
from keepset.operators.features import standardize
from keepset.operators.greedy import select_by_centroid
from keepset.operators.pooling import has_null_or_duplicate_ids, score_pooled
from keepset.operators.popularity import score
from keepset.operators.sampling import DEFAULT_SEED, validate_sample_rate, exact_sample
from keepset.operators.selection import (
    importance_order,
    popularity_order,
    select_important,
    select_popular,
)
from keepset.operators.workload import find_invalid_lines, require_valid
from keepset.plans.joins import adaptive_join
from keepset.plans.ranking import top_rows
from keepset.plans.storage import cached, checkpoint
from keepset.schema import (
    validate_budget,
    validate_feature_names,
    validate_metric,
    feature_columns,
    query_columns,
)
from keepset.sources.folders import validate_no_path_overlap
from keepset.sources.run_log import Stopwatch, append_run
from keepset.sources.sinks import write_csv, write_ordered_csv
from keepset.sources.tables import is_parquet, read_table, read_workload


@dataclass(frozen=True)
class SelectionRequest:
    """The configuration of a selection run.

    Attributes:
        method: 1 selects the most popular rows, 2 the most important ones.
        input: Path to the table, as CSV with a header or Parquet.
        queries: Path to the workload, as CSV with a header or Parquet.
        threshold: The number of rows to select.
        output: The output directory. Existing output is overwritten.
        distance: For Method 2, ``euclidean`` or ``cosine``.
        standardize: For Method 2, compute distances on z-scores. The output then contains z-scores,
            unless ``keep_original`` is set.
        sample_rate: For Method 2, the fraction of rows sampled as candidates and for comparison.
        greedy: For Method 2, compute distances to the centroid of the rows selected so far instead
            of to the whole table.
        text_ids: Read the ids of a CSV table as strings instead of integers.
        repeated_ids: Whether there are duplicate ids; detected by scanning the ids by default. Rows
            with the same id pool their hits, and each can be selected. This requires a table sort.
        output_files: The number of CSV files to write. File name order follows the selection order.
        strict: Fail on an invalid workload line instead of quarantining it.
        quarantine: The directory for invalid workload lines; next to the output by default.
        run_log: The directory for run timings; next to the output by default.
    """

    method: int
    input: str
    queries: str
    threshold: int
    output: str
    distance: str = "euclidean"
    standardize: bool = False
    sample_rate: float = 1.0
    keep_original: bool = False
    greedy: bool = False
    seed: int = DEFAULT_SEED
    strict: bool = False
    text_ids: bool = False
    repeated_ids: bool | None = None
    output_files: int = 1
    encoding: str = "UTF-8"
    quarantine: str | None = None
    run_log: str | None = None

    def check(self) -> None:
        """Raise ValueError if the request is invalid. Method 1 ignores the options of Method 2."""
        if self.method not in (1, 2):
            raise ValueError(f"the method must be 1 or 2, not {self.method}")
        validate_budget(self.threshold)
        if self.output_files < 1:
            raise ValueError(
                f"a selection needs at least one file, not {self.output_files}"
            )
        if self.method == 2:
            validate_metric(self.distance)
            validate_sample_rate(self.sample_rate)
        for output_path in (self.output, self.quarantine_folder()):
            validate_no_path_overlap(output_path, self.input, self.queries)

    def quarantine_folder(self) -> str:
        return self.quarantine or f"{self.output.rstrip('/')}.quarantine"

    def run_log_folder(self) -> str:
        parent_dir = posixpath.dirname(self.output.rstrip("/"))
        return self.run_log or posixpath.join(parent_dir, "timings_summary.csv")

    def order(self) -> list[Column]:
        """Return the sort expressions that put the top-ranked row first."""
        if self.method == 1:
            return popularity_order()
        return [asc("rank")] if self.greedy else importance_order()


class SelectionRun(NamedTuple):
    """The selected rows and the scored candidates they were selected from."""

    selection: DataFrame
    candidates: DataFrame

    def marked_candidates(self) -> DataFrame:
        """Return ``row_id, pop, selected`` per candidate, plus any ``importance`` if selected."""
        score_cols = [name for name in self.selection.columns if name == "importance"]
        selected = self.selection.selectExpr("row_id", "true AS selected", *score_cols)
        flagged = adaptive_join(
            self.candidates.select("row_id", "pop"), selected, ["row_id"], "left"
        )
        return flagged.fillna({"selected": False})


def run_selection(spark: SparkSession, request: SelectionRequest) -> SelectionRun:
    """Run a selection end to end. The request is validated before any data is read.

    Spark fuses scanning, matching and ranking, so the log counts the table scan as compute time.
    """
    request.check()
    watch = Stopwatch()
    with scored_input(spark, request, watch) as scored:
        run = select(scored, request)
    watch.lap("t_compute")
    publish_selection(run.selection, request, watch)
    return run


@contextmanager
def scored_input(
    spark: SparkSession, request: SelectionRequest, watch: Stopwatch
) -> Iterator[DataFrame]:
    """Yield the input table with its ``pop`` score, quarantining invalid workload lines."""
    table = read_table(spark, request.input, request.encoding, request.text_ids)
    if request.method == 2 and request.greedy:
        validate_feature_names(table, ["rank", "gain"])
    workload = read_workload(spark, request.queries, request.encoding)
    if request.strict:
        require_valid(workload, query_columns(table))
    write_csv(
        find_invalid_lines(workload, query_columns(table)), request.quarantine_folder()
    )
    watch.lap("t_read")

    # Method 2 scans the table several times. Caching is cheaper than re-reading only for CSV.
    should_cache = request.method == 2 and not is_parquet(request.input)
    with cached(table) if should_cache else nullcontext():
        use_pooling = (
            has_null_or_duplicate_ids(table)
            if request.repeated_ids is None
            else request.repeated_ids
        )
        scored = (score_pooled if use_pooling else score)(table, workload)
        watch.lap("t_popularity")
        yield scored


def select(scored: DataFrame, request: SelectionRequest) -> SelectionRun:
    """Select rows from :func:`scored_input`, using a surrogate key if ids may not be unique."""
    if "_number" not in scored.columns:
        return _select_by_importance(scored, request)

    def restore_original_ids(df: DataFrame) -> DataFrame:
        numbered = df.withColumnRenamed("row_id", "_number")
        restored = numbered.join(scored.select("_number", "row_id"), "_number")
        return restored.select(*map(quoted, df.columns))

    run = _select_by_importance(
        scored.withColumn("row_id", col("_number")).drop("_number"), request
    )
    return SelectionRun(
        checkpoint(restore_original_ids(run.selection)),
        restore_original_ids(run.candidates),
    )


def _select_by_importance(scored: DataFrame, request: SelectionRequest) -> SelectionRun:
    """Apply the requested method. Popularity uses raw values; z-scoring precedes sampling."""
    if request.method == 1:
        return SelectionRun(
            checkpoint(select_popular(scored, request.threshold)), scored
        )
    candidates = standardize(scored) if request.standardize else scored
    candidates = exact_sample(candidates, request.sample_rate, request.seed)
    select_fn = select_by_centroid if request.greedy else select_important
    selection = select_fn(candidates, request.threshold, request.distance)
    if request.standardize and request.keep_original:
        scores = selection.drop(*feature_columns(scored), "pop")
        selection = checkpoint(adaptive_join(scored, scores, ["row_id"]))
    return SelectionRun(selection, candidates)


def publish_selection(
    selection: DataFrame, request: SelectionRequest, watch: Stopwatch
) -> None:
    """Write the selection in rank order and append the run to the run log."""
    write_ordered_csv(
        selection, request.output, request.order(), n_files=request.output_files
    )
    watch.lap("t_write")
    run_log = request.run_log_folder()
    method = f"method{request.method}"
    append_run(
        selection.sparkSession, run_log, method, request.input, request.threshold, watch
    )


def select_from_stacked_files(
    df: DataFrame, workload: DataFrame, request: SelectionRequest
) -> DataFrame:
    """Run Method 1 on a union of files and return ``file_name, row_id, pop, selected``.

    ``df`` has ``file_name``, ``row_id`` and cleaned features, and every row is returned. Ties are
    broken by lowest id, then by file name. The selected rows are written to the request's output.
    """
    request.check()
    watch = Stopwatch()
    scored = score_pooled(df, workload, labels=["file_name"])
    watch.lap("t_popularity")
    selected = checkpoint(top_rows(scored, [desc("pop"), "_number"], request.threshold))
    watch.lap("t_compute")
    publish_selection(selected.drop("file_name", "_number"), request, watch)
    flagged = adaptive_join(
        scored, selected.selectExpr("_number", "true AS _kept"), ["_number"], "left"
    )
    return flagged.selectExpr(
        "file_name", "row_id", "pop", "_kept IS NOT NULL AS selected"
    )
