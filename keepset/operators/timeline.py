"""Point-in-time counts of the events whose conditions a row matches, without expanding the matches.

Time is split into buckets of bounded size (the ``_step`` column). Each condition stores a running
total per bucket, which covers all buckets before the row's own. The remainder is counted within
that bucket by a single task. This avoids shuffling rows or events once per match.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit

from keepset.functions.kernels import as_matrix
from keepset.functions.text import as_double, quoted
from keepset.operators.matching import match
from keepset.settings import MAX_COLLECT_ROWS

# Time bucket size as a multiple of MAX_COLLECT_ROWS. It can be larger as the rows are only numbers.
_STEP_SIZE_FACTOR = 10


def count_prior_events(
    as_of_rows: DataFrame,
    events: DataFrame,
    n_timestamps: int,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return ``row_id, pop`` partial counts that sum to each row's count times its ``_weight``.

    ``as_of_rows`` are table rows with an as-of time ``_now``, where null means no cutoff. ``events``
    has ``condition, time, sign``. A row's count is the sum of the signs of the earlier events it
    matches. Both inputs are scanned several times. ``n_timestamps`` is the number of rows with a
    time across both inputs, and determines the number of buckets.

    Each row has at least one partial count with its ``carried`` columns; the others have nulls.
    """
    spark = as_of_rows.sparkSession
    rows_per_bucket = _STEP_SIZE_FACTOR * max(1, MAX_COLLECT_ROWS.get(spark))
    times = events.select("time").union(
        as_of_rows.select("_now").where("_now IS NOT NULL")
    )
    n_buckets = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_timestamps / rows_per_bucket)
    )
    quantiles = [i / n_buckets for i in range(1, n_buckets + 1)]
    bounds = np.unique(
        np.array(
            times.approxQuantile("time", quantiles, 0.1 / n_buckets), dtype=np.int64
        )
    )

    # Each boundary timestamp gets its own odd-numbered bucket. Its rows all share one time and need
    # no within-bucket count, so a hot timestamp is never collected into a single task.
    @arrow_udf("int")
    def assign_bucket(time: pa.Array) -> pa.Array:
        values = time.fill_null(0).to_numpy()
        buckets = bounds.searchsorted(values) + bounds.searchsorted(values, "right")
        return pa.array(
            buckets, pa.int32(), mask=time.is_null().to_numpy(zero_copy_only=False)
        )

    as_of_rows = as_of_rows.withColumn("_step", assign_bucket("_now"))
    events = events.withColumn("_step", assign_bucket("time"))
    within_counts = _count_within_step(
        as_of_rows.where("_now IS NOT NULL"), events, n_buckets
    )
    earlier_counts = _count_earlier_steps(
        as_of_rows, events, 2 * len(bounds) + 1, carried
    )
    return earlier_counts.unionByName(within_counts, allowMissingColumns=True)


def _count_earlier_steps(
    as_of_rows: DataFrame, events: DataFrame, n_buckets: int, carried: Sequence[str]
) -> DataFrame:
    # Add a match-all sentinel event with sign 0 so that rows without matches are retained.
    columns = events.schema["condition"].dataType.names
    wildcard_fields = ", ".join(f"double(NULL) AS {quoted(name)}" for name in columns)
    sentinel = events.sparkSession.range(0, 1, 1, 1).selectExpr(
        f"struct({wildcard_fields}) AS condition", "0 AS _step", "0L AS sign"
    )
    running_totals = (
        events.drop("time")
        .unionByName(sentinel)
        .groupBy("condition", "_step")
        .agg(expr("sum(sign) AS sign"))
        .selectExpr(
            "*", "sum(sign) OVER (PARTITION BY condition ORDER BY _step) AS _total"
        )
        .groupBy("condition")
        .agg(expr("sort_array(collect_list(struct(_step, _total))) AS steps"))
        .selectExpr("condition", "steps._step AS _order", "steps._total AS _total")
    )
    # Unroll the binary search so that it stays inside whole-stage code generation.
    matched = match(as_of_rows, running_totals).withColumn("_offset", lit(0))
    for stride in (1 << power for power in reversed(range(n_buckets.bit_length()))):
        next_offset = (
            f"_offset + if(_step > get(_order, _offset + {stride - 1}), {stride}, 0)"
        )
        matched = matched.withColumn("_offset", expr(next_offset))
    count_sql = "get(_total, if(_step IS NULL, size(_total), _offset) - 1)"
    return matched.selectExpr(
        "row_id", *carried, f"_weight * coalesce({count_sql}, 0) AS pop"
    )


def _count_within_step(
    as_of_rows: DataFrame, events: DataFrame, n_buckets: int
) -> DataFrame:
    columns = events.schema["condition"].dataType.names
    fields = ", ".join(f"{as_double(name)} AS {quoted(name)}" for name in columns)
    as_of_rows = as_of_rows.selectExpr(
        "_step", "row_id", "_now", "_weight", f"struct({fields}) AS cells"
    )

    def count_bucket(rows: pa.Table, bucket_events: pa.Table) -> pa.Table:
        bucket_events = bucket_events.sort_by("time")
        counts = _sum_matching_signs(
            as_matrix(rows["cells"].combine_chunks().flatten()),
            bucket_events["time"].to_numpy().searchsorted(rows["_now"].to_numpy()),
            as_matrix(bucket_events["condition"].combine_chunks().flatten()),
            bucket_events["sign"].to_numpy(),
        )
        return pa.table(
            {"row_id": rows["row_id"], "pop": counts * rows["_weight"].to_numpy()}
        )

    left, right = (
        df.where("_step % 2 = 0").repartition(2 * n_buckets, "_step").groupBy("_step")
        for df in (as_of_rows, events)
    )
    id_type = as_of_rows.schema["row_id"].dataType.simpleString()
    return left.cogroup(right).applyInArrow(
        count_bucket, f"row_id {id_type}, pop bigint"
    )


def _sum_matching_signs(
    row_values: np.ndarray,
    n_earlier: np.ndarray,
    conditions: np.ndarray,
    signs: np.ndarray,
) -> np.ndarray:
    """For each row, sum the signs of the matching events among the first ``n_earlier``."""
    sums = np.zeros(len(row_values), dtype=np.int64)
    n_events = len(conditions)
    if not len(row_values) or not n_events:
        return sums
    codes = [
        pd.factorize(np.concatenate(values))[0] + 1
        for values in zip(conditions.T, row_values.T)
    ]
    radix = n_events + len(row_values) + 1
    null_masks = pd.DataFrame(np.packbits(np.isnan(conditions), axis=1))
    for event_idx in null_masks.groupby(list(null_masks)).indices.values():
        row_idx = np.flatnonzero(n_earlier > event_idx[0])
        event_keys = np.zeros_like(event_idx)
        row_keys = np.zeros_like(row_idx)
        for col in np.flatnonzero(~np.isnan(conditions[event_idx[0]])):
            event_keys, unique_keys = pd.factorize(
                event_keys * radix + codes[col][event_idx]
            )
            key_idx = pd.Index(unique_keys).get_indexer(
                row_keys * radix + codes[col][n_events + row_idx]
            )
            row_idx = row_idx[key_idx >= 0]
            row_keys = key_idx[key_idx >= 0]
        sorted_keys = np.sort(event_keys * radix + event_idx)
        prefix_sums = np.concatenate([[0], signs[sorted_keys % radix].cumsum()])
        start_sums = prefix_sums[
            sorted_keys.searchsorted(np.arange(event_keys.max() + 1) * radix)
        ]
        end_sums = prefix_sums[
            sorted_keys.searchsorted(row_keys * radix + n_earlier[row_idx])
        ]
        sums[row_idx] += end_sums - start_sums[row_keys]
    return sums
