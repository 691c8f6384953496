"""Pack document pieces into training sequences with minimal padding.

Pieces of equal length are interchangeable, so the packing is planned from the length histogram.
Each piece is then assigned to a slot by its rank among the pieces of the same length.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, expr, row_number, when

from keepset.llm.corpus import materialize_text_pass
from keepset.llm.packing_plan import Pattern, plan_sequences
from keepset.settings import get_shuffle_partitions

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "stop_rank",
    "each",
    "first_sequence",
    "first_offset",
)


def pack_pieces(pieces_df: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    The input needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length
    raises ``ValueError``. Gaps are filled exactly with one, two or three pieces where possible, and
    the remaining pieces are placed by best fit. Pieces of equal length are ordered by id hash.

    Every row is packed, including duplicates and rows with a null id. Empty input yields no rows.
    Existing ``sequence_id`` and ``offset`` columns are overwritten; others pass through.
    """
    spark = pieces_df.sparkSession
    pieces_df = materialize_text_pass(pieces_df.drop("sequence_id", "offset"), "pieces")
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(pieces_df.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces do not have a length from 1 to {capacity}"
        )

    slots_df = _build_slot_table(spark, plan_sequences(counts, capacity))
    joined_df = _rank_within_length(pieces_df).join(broadcast(slots_df), "length")
    return joined_df.filter("rank >= first_rank AND rank < stop_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV each AS sequence_id",
        "first_offset + (rank - first_rank) % each * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces' ``ids`` into one row per sequence, with ``doc_ids`` and ``lengths``."""
    sorted_pieces = expr(
        "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_pieces)
    return sequences_df.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
    )


def _rank_within_length(pieces_df: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each length, sharding the window to avoid skew on hot keys."""
    shard_expr = f"pmod(xxhash64(doc_id, piece), {get_shuffle_partitions(pieces_df.sparkSession)})"
    sharded_df = pieces_df.selectExpr(
        "struct(*) AS row", "length", f"{shard_expr} AS shard"
    )
    shard_sizes_df = pieces_df.groupBy(
        "length", expr(shard_expr).alias("shard")
    ).count()
    offset_expr = (
        "sum(count) OVER (PARTITION BY length ORDER BY shard) - count AS earlier"
    )
    with_offsets_df = sharded_df.join(
        shard_sizes_df.selectExpr("length", "shard", offset_expr), ["length", "shard"]
    )
    shard_window = Window.partitionBy("length", "shard").orderBy(
        "row.doc_id", "row.piece"
    )
    return with_offsets_df.withColumn(
        "rank", col("earlier") + row_number().over(shard_window) - 1
    )


def _build_slot_table(spark: SparkSession, patterns: Sequence[Pattern]) -> DataFrame:
    """Map each length's rank ranges to sequence positions. The table size scales with capacity."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for lengths, repeats in patterns:
        offset = 0
        for length, run in groupby(lengths):
            per_sequence = len(list(run))
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * repeats
            slots.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            offset += per_sequence * length
        sequence_id += repeats
    schema = pa.schema(dict.fromkeys(_SLOT_COLUMNS, pa.int64()))
    rows = [dict(zip(_SLOT_COLUMNS, slot)) for slot in slots]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))
