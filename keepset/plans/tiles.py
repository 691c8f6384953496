"""Split the all-pairs comparison of the vectors in a group into tiles of bounded size.

A mean over all pairs must evaluate every pair, but does not need to materialize pairs as rows.
Vectors are packed into blocks, a tile is a pair of blocks from one group, and a task reduces each
tile to sums. A small group is a single tile; a large one has many, distributed across the cluster.

Blocks are grouped into *stripes*, and a task pairs all the blocks of two stripes. A block is
therefore shuffled once per stripe on the other side rather than once per tile.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from keepset.plans.joins import adaptive_join
from keepset.plans.storage import checkpoint_with
from keepset.settings import BLOCK_ROWS, get_shuffle_partitions

_STRIPE_KEY = ["task", "group", "stripe_left", "stripe_right"]
_COLLECT_BLOCK_SQL = "collect_list(struct(vector, weight))"

# Maximum blocks per right stripe, which a task buffers in memory while streaming the left stripe.
_STRIPE_BLOCKS = 64


class Block(NamedTuple):
    vectors: np.ndarray
    weights: np.ndarray


def build_tiles(points: DataFrame, targets: str = "true") -> DataFrame:
    """Return one row per tile: ``group, left_no, right_no, left, right``.

    ``points`` must be materialized and have ``group``, ``vector`` and ``weight``. Vectors must be
    deduplicated within each group so that duplicates cannot skew block sizes. Left blocks hold the
    points that match the SQL predicate ``targets``, and right blocks hold all points.
    """
    spark = points.sparkSession
    block_rows = BLOCK_ROWS.get(spark)
    # Fix the task count: tiles are compute-heavy for their size, so AQE would over-coalesce them.
    n_tasks = min(
        get_shuffle_partitions(spark), 4 * spark.sparkContext.defaultParallelism
    )
    block_counts = points.groupBy("group").agg(
        expr(f"ceil(count_if({targets}) / {block_rows}) AS n_left"),
        expr(f"ceil(count(*) / {block_rows}) AS n_right"),
    )
    large_groups, (n_large,) = checkpoint_with(
        block_counts.filter("n_right > 1"), "count(*)"
    )
    if n_large == 0:
        return _build_single_block_tiles(points, targets, n_tasks)
    with_counts = adaptive_join(points, large_groups, ["group"], "left")
    small_group_tiles = _build_single_block_tiles(
        with_counts.filter("n_right IS NULL"), targets, n_tasks
    )
    return small_group_tiles.unionByName(
        _build_block_pair_tiles(with_counts.filter("n_left > 0"), targets, n_tasks)
    )


def _build_single_block_tiles(
    points: DataFrame, targets: str, n_tasks: int
) -> DataFrame:
    """Build one tile per group for groups that fit in one block, with one shuffle and no join."""
    return (
        points.repartition(n_tasks, "group")
        .groupBy("group")
        .agg(
            expr(f"{_COLLECT_BLOCK_SQL} FILTER (WHERE {targets}) AS `left`"),
            expr(f"{_COLLECT_BLOCK_SQL} AS `right`"),
        )
        .filter("size(`left`) > 0")
        .selectExpr("group", "0L AS left_no", "0L AS right_no", "`left`", "`right`")
    )


def _build_block_pair_tiles(points: DataFrame, targets: str, n_tasks: int) -> DataFrame:
    """Build the tiles of groups that are hash-partitioned into ``n_left`` and ``n_right`` blocks."""
    n_left_stripes = f"least(n_left, {math.isqrt(n_tasks)})"
    n_right_stripes = f"least(n_right, greatest({n_tasks} DIV {n_left_stripes}, ceil(n_right / {_STRIPE_BLOCKS})))"
    stripe_counts = {"left": n_left_stripes, "right": n_right_stripes}
    task_id = f"int(pmod(hash(group) + stripe_left * {n_right_stripes} + stripe_right, {n_tasks})) AS task"

    def build_blocks(df: DataFrame, side: str, other_side: str) -> DataFrame:
        block_no = expr(f"pmod(xxhash64(vector), n_{side}) AS {side}_no")
        other_stripes = f"explode(sequence(0, {stripe_counts[other_side]} - 1)) AS stripe_{other_side}"
        return (
            df.groupBy("group", "n_left", "n_right", block_no)
            .agg(expr(f"{_COLLECT_BLOCK_SQL} AS `{side}`"))
            .selectExpr(
                "*",
                f"{side}_no % {stripe_counts[side]} AS stripe_{side}",
                other_stripes,
            )
            .selectExpr(task_id, *_STRIPE_KEY[1:], f"{side}_no", f"`{side}`")
            .repartitionById(n_tasks, "task")
        )

    left_blocks = build_blocks(points.filter(targets), "left", "right")
    tiles = left_blocks.join(
        build_blocks(points, "right", "left").hint("merge"), _STRIPE_KEY
    )
    return tiles.select("group", "left_no", "right_no", "left", "right")


def unpack_tiles(batch: pa.RecordBatch) -> Iterator[tuple[Block, Block]]:
    """Yield the left and right block of each tile in an Arrow batch."""
    for left, right in zip(batch["left"], batch["right"]):
        yield _unpack_block(left.values), _unpack_block(right.values)


def _unpack_block(points: pa.StructArray) -> Block:
    values = points.field("vector").flatten().to_numpy()
    weights = points.field("weight").to_numpy().astype(np.float64)
    return Block(values.reshape(len(weights), len(values) // len(weights)), weights)
