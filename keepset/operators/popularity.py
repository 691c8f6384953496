"""Compute popularity: the number of distinct queries that match a row.

Functions take the ``lines`` returned by :func:`keepset.operators.workload.filter_valid_lines`,
except :func:`score`, which takes the raw workload. Each row is scored independently; see
:mod:`keepset.operators.pooling` for rows that share their hits.
"""

from collections.abc import Collection, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr, struct

from keepset.functions.bitmaps import BitmapMatcher
from keepset.functions.kernels import as_matrix
from keepset.functions.text import as_double, quoted
from keepset.operators.alternatives import (
    Terms,
    match_long_queries,
    assign_long_query_bits,
    build_signed_terms,
)
from keepset.operators.matching import ConditionIndex
from keepset.operators.workload import filter_valid_lines, with_satisfiable_clauses
from keepset.plans.storage import checkpoint, ensure_min_partitions, materialize
from keepset.schema import query_columns
from keepset.settings import MAX_BITMAP_LINES, get_shuffle_partitions

# Number of sub-workloads that share one lookup, each with its own weight column.
SLOTS_PER_BAND = 32

# Up to _CARRIED_QUERIES long queries are looked up with the weights, each as one bit of a positive
# bigint.
_BITS_PER_WORD = 63
_CARRIED_QUERIES = 4 * _BITS_PER_WORD


def score(table: DataFrame, workload: DataFrame) -> DataFrame:
    """Add ``pop`` to the table for a raw workload, ignoring invalid lines.

    The result is cheap to scan repeatedly: it is checkpointed if computing it required a join.
    """
    columns = query_columns(table)
    lines = filter_valid_lines(workload, columns)
    if matcher := bitmap_matcher(lines, columns):
        return _count_in_scan(table, matcher, columns)
    return checkpoint(
        _count_by_join(table, build_signed_terms(lines, columns), columns)
    )


def with_popularity(
    table: DataFrame,
    lines: DataFrame,
    columns: Sequence[str],
    terms: Terms | None = None,
) -> DataFrame:
    """Add ``pop`` to every row, 0 where no query matches.

    A workload of a few thousand lines is applied during the scan, without a shuffle. A larger one
    is joined, which shuffles each row once. If precomputed signed ``terms`` are passed, they are
    joined and the lines are not read again.
    """
    if terms is None and (matcher := bitmap_matcher(lines, columns)):
        return _count_in_scan(table, matcher, columns)
    return _count_by_join(table, terms or build_signed_terms(lines, columns), columns)


def bitmap_matcher(lines: DataFrame, columns: Sequence[str]) -> BitmapMatcher | None:
    """Build a matcher for map-side evaluation, or return None if the workload is too large."""
    limit = MAX_BITMAP_LINES.get(lines.sparkSession)
    collected_lines = (
        with_satisfiable_clauses(lines).select("q_id", "clauses").take(limit + 1)
    )
    return (
        BitmapMatcher(collected_lines, columns)
        if len(collected_lines) <= limit
        else None
    )


def _count_in_scan(
    table: DataFrame, matcher: BitmapMatcher, columns: Sequence[str]
) -> DataFrame:
    @arrow_udf("bigint")
    def popularity(*arrays: pa.Array) -> pa.Array:
        return pa.array(matcher.popularity(as_matrix(arrays)))

    return table.withColumn(
        "pop", popularity(*(expr(as_double(name)) for name in columns))
    )


def _count_by_join(table: DataFrame, terms: Terms, columns: Sequence[str]) -> DataFrame:
    single_slot_terms = _aggregate_terms(terms).selectExpr("*", "0 AS slot")
    counted = _count_by_slot(
        table, table.columns, single_slot_terms, columns, n_slots=1
    )
    return counted.selectExpr(*map(quoted, table.columns), "pops[0] AS pop")


def compute_popularity_delta(
    table: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Return ``row_id, pop``, the popularity change from ``before`` to ``after``, in one scan."""
    columns = query_columns(table)
    if (after_matcher := bitmap_matcher(after, columns)) and (
        before_matcher := bitmap_matcher(before, columns)
    ):
        counted = _count_in_scan(table, before_matcher, columns).withColumnRenamed(
            "pop", "_before"
        )
        return _count_in_scan(counted, after_matcher, columns).selectExpr(
            "row_id", "pop - _before AS pop"
        )
    all_lines = before.selectExpr("*", "0 AS slot").unionByName(
        after.selectExpr("*", "1 AS slot")
    )
    return popularity_by_slot(table, all_lines, 2).selectExpr(
        "row_id", "pops[1] - pops[0] AS pop"
    )


def popularity_by_slot(
    table: DataFrame, lines: DataFrame | Terms, n_slots: int
) -> DataFrame:
    """Score the table for many sub-workloads in one pass, returning ``row_id, first_slot, pops``.

    Each line has a ``slot`` from 0 to ``n_slots - 1``, and ``pops[i]`` is the row's popularity
    for the lines of slot ``first_slot + i``. A row appears once per ``SLOTS_PER_BAND`` slots.
    Signed terms with a ``slot`` column can be passed instead of lines.
    """
    columns = query_columns(table)
    terms = (
        lines
        if isinstance(lines, Terms)
        else build_signed_terms(lines, columns, ["slot"])
    )
    return _count_by_slot(
        table, ["row_id"], _aggregate_terms(terms, ["slot"]), columns, n_slots
    )


def _count_by_slot(
    table: DataFrame,
    kept: Sequence[str],
    terms: DataFrame,
    columns: Sequence[str],
    n_slots: int,
) -> DataFrame:
    spark = table.sparkSession
    width = max(1, min(n_slots, SLOTS_PER_BAND))
    weights = [f"_weight_{offset}" for offset in range(width)]

    def pivot_weights(rows: DataFrame, keys: Sequence[str], weight: str) -> DataFrame:
        """Pivot each row's weight into the column for its slot."""
        band_exprs = [
            f"bigint(slot - slot % {width}) AS first_slot",
            f"int(slot % {width}) AS _offset",
        ]
        weight_exprs = (
            f"if(_offset = {i}, {weight}, 0L) AS {name}"
            for i, name in enumerate(weights)
        )
        return rows.selectExpr("*", *band_exprs).selectExpr(
            *keys, "first_slot", *weight_exprs
        )

    long_terms = terms.filter("sign IS NULL")
    long_ids = (
        long_terms.select("slot", "q_id")
        .distinct()
        .limit(_CARRIED_QUERIES + 1)
        .toArrow()
    )
    long_queries = None
    if len(long_ids) > _CARRIED_QUERIES:
        long_ids = long_ids[:0]
        long_queries = assign_long_query_bits(terms, ["slot"])
    masks = _build_slot_bitmasks(long_ids["slot"].to_pylist(), width)
    agg_exprs = [expr(f"sum({name}) AS {name}") for name in weights]
    agg_exprs += [expr(f"coalesce(bit_or({name}), 0) AS {name}") for name in masks]

    # An always-true condition with zero weight retains unmatched rows without a join back.
    wildcard_fields = ", ".join(f"double(NULL) AS {quoted(name)}" for name in columns)
    catch_all_terms = spark.range(0, n_slots, width, 1).selectExpr(
        "id AS slot", f"struct({wildcard_fields}) AS condition", "0L AS sign"
    )
    signed_terms = terms.filter("sign != 0").drop("q_id").unionByName(catch_all_terms)
    weighted = pivot_weights(signed_terms, ["condition"], "sign")
    if masks:
        bitmap_terms = pivot_weights(
            _with_query_bit(long_terms, long_ids, masks), ["condition", *masks], "0L"
        )
        weighted = weighted.unionByName(bitmap_terms, allowMissingColumns=True)

    index = ConditionIndex.build(
        weighted.groupBy("condition", "first_slot").agg(*agg_exprs), table
    )
    input_cols = [quoted(name) for name in dict.fromkeys([*kept, *columns])]
    row_key = [*map(quoted, kept), "_copies"]

    def aggregate_matches(parts: Sequence[DataFrame | None], *key: str) -> DataFrame:
        projected = (
            p.select(*key, "first_slot", *weights, *masks)
            for p in parts
            if p is not None
        )
        return (
            reduce(DataFrame.unionByName, projected)
            .groupBy(*key, "first_slot")
            .agg(*agg_exprs)
        )

    # Repartition by row first so that a row's lookups and aggregation run in one stage. Fix the
    # partition count, since adaptive coalescing goes by bytes and underestimates the lookup cost.
    n_partitions = get_shuffle_partitions(spark)
    if not index.grid and not index.large_sets and long_queries is None:
        grouped = table.repartition(n_partitions, *map(quoted, kept)).groupBy(
            *input_cols
        )
        rows = grouped.agg(expr("count(*) AS _copies"))
        totals = aggregate_matches([index.match_small_sets(rows)], *row_key)
    else:
        # Matches that need another shuffle are aggregated by a surrogate key, then joined back.
        surrogate_key = "monotonically_increasing_id() AS _serial"
        numbered = materialize(
            table.selectExpr(*input_cols, surrogate_key, "1L AS _copies"), "numbered"
        )
        join_keys = ["_pile", "_serial"] if index.grid else ["_serial"]
        probe_rows = (
            index.grid.place_rows(ensure_min_partitions(numbered))
            if index.grid
            else ensure_min_partitions(numbered)
        )
        shuffled_matches = (
            [index.match_large_sets(probe_rows)] if index.large_sets else []
        )
        if long_queries is not None:
            packed = probe_rows.withColumn("_serial", struct(*join_keys)).drop("_pile")
            long_matches = match_long_queries(
                packed, long_queries, ["_serial"], ["slot"]
            )
            long_matches = long_matches.select("_serial.*", "slot", "_bits")
            shuffled_matches.append(
                pivot_weights(long_matches, join_keys, "bit_count(_bits)")
            )
        if index.grid:
            totals = aggregate_matches(
                [index.match_small_sets(numbered)], *join_keys, *row_key
            )
            if shuffled_matches:
                partial_totals = index.grid.deal(
                    aggregate_matches(shuffled_matches, *join_keys)
                )
                totals = _merge_partial_totals(totals, partial_totals, weights, masks)
        else:
            rows = numbered.repartition(n_partitions, "_serial")
            joined_parts = (
                rows.join(aggregate_matches([part], "_serial"), "_serial")
                for part in shuffled_matches
            )
            totals = aggregate_matches(
                [index.match_small_sets(rows), *joined_parts], "_serial", *row_key
            )

    def build_pop_sql(offset: int) -> str:
        bit_counts = (
            f"bit_count({name} & {mask[offset]}L)" for name, mask in masks.items()
        )
        return " + ".join([weights[offset], *bit_counts])

    exploded = totals.withColumn("_copies", expr("explode(sequence(1, _copies))"))
    pops_sql = f"array({', '.join(map(build_pop_sql, range(width)))}) AS pops"
    return exploded.selectExpr(*map(quoted, kept), "first_slot", pops_sql)


def _build_slot_bitmasks(slots: Sequence[int], width: int) -> dict[str, list[int]]:
    """Map each bitmap column to one mask per band offset, selecting that offset's long queries."""
    masks = {}
    for query_index, slot in enumerate(slots):
        word, bit = divmod(query_index, _BITS_PER_WORD)
        masks.setdefault(f"_bits_{word}", [0] * width)[slot % width] |= 1 << bit
    return masks


def _with_query_bit(
    long_terms: DataFrame, long_ids: pa.Table, bitmap_cols: Collection[str]
) -> DataFrame:
    """Add the bitmap columns, setting only the bit of each condition's query."""
    bit_positions = [
        divmod(query_index, _BITS_PER_WORD) for query_index in range(len(long_ids))
    ]
    for word, name in enumerate(bitmap_cols):
        bits = pa.array(
            [
                1 << bit if query_word == word else 0
                for query_word, bit in bit_positions
            ],
            pa.int64(),
        )
        long_ids = long_ids.append_column(name, bits)
    query_bits = long_terms.sparkSession.createDataFrame(long_ids.combine_chunks())
    return long_terms.join(broadcast(query_bits), ["slot", "q_id"])


def _merge_partial_totals(
    totals: DataFrame,
    partial_totals: DataFrame,
    weights: Sequence[str],
    bitmap_cols: Collection[str],
) -> DataFrame:
    """Merge partial weights and bitmaps into each row's totals, within each ``_pile`` bucket."""
    join_keys = ["_pile", "_serial", "first_slot"]
    partial_totals = partial_totals.select(
        *join_keys, struct(*weights, *bitmap_cols).alias("_gain")
    ).hint("shuffle_hash")
    operators = dict.fromkeys(weights, "+") | dict.fromkeys(bitmap_cols, "|")
    merged = {
        n: expr(f"{n} {op} coalesce(_gain.{n}, 0)") for n, op in operators.items()
    }
    return totals.join(partial_totals, join_keys, "left").withColumns(merged)


def _aggregate_terms(terms: Terms, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``keys, condition, q_id, sign``, summing the signs of all but the long queries."""
    long_query_id = expr("if(sign IS NULL, q_id, NULL) AS q_id")
    multi_terms = terms.several.groupBy(*keys, "condition", long_query_id).agg(
        expr("sum(sign) AS sign")
    )
    return materialize(
        multi_terms.unionByName(terms.single, allowMissingColumns=True), "terms"
    )
