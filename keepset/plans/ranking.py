"""Top-k, global ranks, running totals and medians that never sort a whole table in one task."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, expr, row_number, spark_partition_id

from keepset.plans.joins import adaptive_join
from keepset.plans.storage import checkpoint, materialize
from keepset.settings import MAX_COLLECT_ROWS, get_shuffle_partitions

Order = Sequence[Column | str]

# A task can merge this multiple of MAX_COLLECT_ROWS, since it keeps only the top k rows in memory.
_MERGE_LIMIT_FACTOR = 100


def top_rows(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows under a total order.

    For small ``k``, the top rows of each task are merged in a tree with enough levels to bound the
    input of every task. Large ``k`` uses a distributed sort.
    """
    max_rows = MAX_COLLECT_ROWS.get(df.sparkSession)
    if k > max_rows:
        return with_rank(df, order, "_rank").filter(f"_rank <= {k}").drop("_rank")
    fan_in = max_rows * _MERGE_LIMIT_FACTOR // max(k, 1)
    n_buckets = _estimate_max_tasks(df)
    while k and n_buckets > fan_in:
        n_buckets = max(math.isqrt(n_buckets), math.ceil(n_buckets / fan_in))
        bucketed = df.withColumn("_pile", spark_partition_id() % n_buckets)
        df = top_per_group(bucketed, ["_pile"], order, k, "_rank").drop(
            "_pile", "_rank"
        )
    return df.orderBy(*order).limit(k)


def _estimate_max_tasks(df: DataFrame) -> int:
    """Estimate the task count as the larger of the total input splits and the shuffle partitions.

    This inspects the plan's leaf nodes, because asking for the partition count would run shuffles.
    """
    split_bytes = df.sparkSession._jconf.filesMaxPartitionBytes()
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    n_splits = 0
    for source in map(sources.apply, range(sources.size())):
        match source.nodeName():
            case "LogicalRDD":
                n_splits += source.rdd().getNumPartitions()
            case "Range" if source.numSlices().isDefined():
                n_splits += source.numSlices().get()
            case _:
                n_splits += math.ceil(
                    int(str(source.stats().sizeInBytes())) / split_bytes
                )
    return max(n_splits, get_shuffle_partitions(df.sparkSession))


def ranked_top_rows(
    df: DataFrame, order: Order, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first ``k`` rows under a total order, ranked from 1."""
    if k <= MAX_COLLECT_ROWS.get(df.sparkSession):
        rank = row_number().over(Window.orderBy(*order))
        return top_rows(df, order, k).withColumn(rank_col, rank)
    top_k = with_rank(df, order, rank_col).filter(f"{rank_col} <= {k}")
    return top_k.withColumn(rank_col, expr(f"int({rank_col})"))


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1.

    Skewed groups are truncated before they are shuffled to a single task. Spark does this
    automatically for small ``k``; larger values get an explicit top-k within each input partition.
    """

    def take_top_k(input_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return input_df.withColumn(rank_col, rank).filter(f"{rank_col} <= {k}")

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = df.withColumn("_part", spark_partition_id())
        df = take_top_k(with_partition_id, [*keys, "_part"]).drop("_part", rank_col)
    return take_top_k(df, keys)


def with_rank(df: DataFrame, order: Order, rank_col: str = "rank") -> DataFrame:
    """Add a global row number starting at 1 under a total order, using one range shuffle."""
    sorted_df = _range_partition_and_sort(df, order)
    sizes = sorted_df.groupBy("_part").agg(
        expr("count(*) AS _size"), expr("min(_serial) AS _first")
    )
    offsets = sizes.selectExpr(
        "_part", f"{_partition_offset_sql('_size')} - _first + 1 AS _shift"
    )
    # Checkpoint the offsets, or every consumer of the ranks would scan the rows a second time.
    ranked = _join_partition_stats(sorted_df, checkpoint(offsets)).withColumn(
        rank_col, expr("_serial + _shift")
    )
    return ranked.drop("_part", "_serial", "_shift")


def with_running_totals(
    df: DataFrame, order: Order, totals: Mapping[str, str]
) -> DataFrame:
    """Add an inclusive cumulative sum for each column name and SQL expression in ``totals``."""
    sorted_df = _range_partition_and_sort(df, order)
    sums = sorted_df.groupBy("_part").agg(
        *(expr(f"sum({value}) AS {name}") for name, value in totals.items())
    )
    offsets = sums.selectExpr(
        "_part", *(f"{_partition_offset_sql(name)} AS {name}" for name in totals)
    )
    running_totals = {
        name: expr(f"{name} + sum({value}) OVER (PARTITION BY _part ORDER BY _serial)")
        for name, value in totals.items()
    }
    return (
        _join_partition_stats(sorted_df, offsets)
        .withColumns(running_totals)
        .drop("_part", "_serial")
    )


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return ``keys, n, median`` per group. The keys and ``value_col`` must not contain nulls.

    The exact median is derived from a cumulative count over the distinct values, so no group is
    collected into a single task.
    """
    value_counts = checkpoint(df.groupBy(*keys, value_col).agg(expr("count(*) AS n")))
    cumulative = with_running_totals(value_counts, [*keys, value_col], {"through": "n"})
    midpoints = cumulative.groupBy(*keys).agg(
        expr("(min(through - n) + 1 + max(through)) / 2 AS middle")
    )
    at_midpoint = "through >= floor(middle) AND through - n < ceil(middle)"
    median = expr(f"avg(if({at_midpoint}, {value_col}, NULL)) AS median")
    return (
        adaptive_join(cumulative, midpoints, keys)
        .groupBy(*keys)
        .agg(expr("sum(n) AS n"), median)
    )


def _range_partition_and_sort(df: DataFrame, order: Order) -> DataFrame:
    """Range-sort and materialize the rows, since a recomputed sort could pick different bounds."""
    position_cols = [
        "spark_partition_id() AS _part",
        "monotonically_increasing_id() AS _serial",
    ]
    return materialize(df.orderBy(*order).selectExpr("*", *position_cols), "sorted")


def _partition_offset_sql(value: str) -> str:
    return f"(sum({value}) OVER (ORDER BY _part) - {value})"


def _join_partition_stats(
    sorted_df: DataFrame, partition_stats: DataFrame
) -> DataFrame:
    """Broadcast-join statistics that have one row per shuffle partition regardless of data size."""
    return sorted_df.join(broadcast(partition_stats), "_part")
