"""Match a table against any number of equality conditions with equi-joins.

A *condition* is a struct with one field per queryable column, holding the required value or null.
Each condition is indexed by a join key built from a subset of its clauses, each row probes the keys
that it could satisfy, and the remaining clauses are applied as a post-join filter. The number of
lookups per row depends on the number of columns, not on the size of the workload.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr

from keepset.functions.clauses import canonicalize_clauses
from keepset.functions.text import as_double, double_literal, quoted
from keepset.functions.vectors import extract_named_values
from keepset.operators.workload import (
    require_valid,
    filter_valid_lines,
    with_satisfiable_clauses,
)
from keepset.plans.grid import Grid, choose_shares, choose_bucket_count
from keepset.plans.joins import (
    prefilter_by_bitmap,
    adaptive_join,
    row_bytes_sql,
    salted_join,
)
from keepset.plans.storage import checkpoint
from keepset.schema import query_columns
from keepset.settings import BROADCAST_BYTES

ColumnSet = tuple[int, ...]

# A column set gets a dedicated lookup once that is cheaper than filtering after the join.
_CONDITIONS_PER_LOOKUP = 32
_MAX_LOOKUPS = 256

# Once this many conditions lack a dedicated lookup, it is worth indexing each by its most selective
# clauses. Selectivity is estimated from a small sample, which affects the plan but not the result.
_CONDITIONS_WORTH_RANKING = 2048
_CONDITIONS_PER_PAIR = 8
_SELECTIVITY_SAMPLE_ROWS = 1000
_SELECTIVITY_TOP_VALUES = 32

# Above this many bytes of conditions, sort rows for cache locality: adjacent rows probe the same keys.
_CPU_CACHE_BYTES = 4 * 1024 * 1024

# A grid partitions a column set into about _SHARES_PER_COLUMN buckets per constrained column. A set
# is eligible if _SETS_PER_CELL sets of its size would then fit within the broadcast limit per cell.
_SHARES_PER_COLUMN = 4
_SETS_PER_CELL = 64


def filter_by_query(table: DataFrame, q_id: int, conds: str) -> DataFrame:
    """Return ``row_id, q_id`` for the rows that match a single query, using a plain filter."""
    columns = query_columns(table)
    query = table.sparkSession.sql(
        "SELECT ? AS q_id, string(?) AS conds", [q_id, conds]
    )
    parsed_query = (
        filter_valid_lines(query, columns)
        .selectExpr(f"{canonicalize_clauses('conds')} AS clauses")
        .first()
    )
    if parsed_query is None:
        require_valid(query, columns)
    columns_by_lowercase = {name.lower(): name for name in columns}
    for attr, value in parsed_query.clauses:
        table = table.filter(col(quoted(columns_by_lowercase[attr])) == value)
    return table.selectExpr("row_id", f"bigint({q_id}) AS q_id")


def with_condition(query_lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a ``condition`` struct to each valid query line, and drop unsatisfiable lines."""
    fields = ", ".join(extract_named_values("clauses.attr", "clauses.value", columns))
    satisfiable = with_satisfiable_clauses(query_lines)
    return satisfiable.selectExpr("*", f"struct({fields}) AS condition").drop("clauses")


def assign_condition_ids(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace ``condition`` with the surrogate key ``_number``; return the rows and lookup table."""
    rows = checkpoint(rows)
    distinct_conditions = (
        rows.select("condition").distinct().sortWithinPartitions("condition")
    )
    conditions = checkpoint(
        distinct_conditions.selectExpr("*", "monotonically_increasing_id() AS _number")
    )
    return adaptive_join(rows, conditions, ["condition"]).drop("condition"), conditions


def constrained_columns_sql(condition: str, columns: Sequence[str]) -> str:
    """Return SQL for the space-separated positions of the columns that a condition constrains."""
    positions = ", ".join(
        f"if({condition}.{quoted(name)} IS NULL, NULL, '{position}')"
        for position, name in enumerate(columns)
    )
    return f"concat_ws(' ', {positions})"


def match(table: DataFrame, conditions: DataFrame) -> DataFrame:
    """Join each row to every ``condition`` it satisfies, keeping the other ``conditions`` columns."""
    index = ConditionIndex.build(conditions, table)
    parts = [index.match_small_sets(table), index.match_large_sets(table)]
    return reduce(
        DataFrame.unionByName,
        [part.drop("_pile") for part in parts if part is not None],
    )


@dataclass(frozen=True)
class ConditionIndex:
    """Checkpointed conditions, with a join strategy chosen by the size of each column set.

    As many as fit are broadcast to avoid shuffling the table. The largest sets beyond that limit
    use a salted shuffle join, keyed on only the columns that each set constrains.

    If that would replicate each row many times, ``grid`` partitioning replaces the broadcast: each
    row is shuffled once and joined with all the small sets in its grid cell (``_pile``).
    """

    columns: Sequence[str]
    small: DataFrame | None
    small_lookups: Sequence[ColumnSet]
    small_bytes: int
    large: DataFrame
    large_sets: Sequence[ColumnSet]
    grid: Grid | None

    @classmethod
    def build(cls, conditions: DataFrame, table: DataFrame) -> "ConditionIndex":
        columns = conditions.schema["condition"].dataType.names
        conditions = checkpoint(
            conditions.withColumnRenamed("condition", "_wanted").selectExpr(
                "*", f"{constrained_columns_sql('_wanted', columns)} AS _set"
            )
        )
        set_stats, (n_rare, small_bytes) = _get_largest_column_sets(conditions)
        large_names, grid = _plan_column_set_joins(
            set_stats, small_bytes, table, columns
        )
        frequent_names = []
        for name, (count, size) in set_stats.items():
            if name in large_names:
                n_rare = n_rare - count
                small_bytes = small_bytes - size
            elif count >= _CONDITIONS_PER_LOOKUP:
                frequent_names.append(name)
                n_rare -= count

        is_large = col("_set").isin(large_names)
        small_df = (
            None if large_names and not small_bytes else conditions.filter(~is_large)
        )
        if n_rare >= _CONDITIONS_WORTH_RANKING:
            small_df = checkpoint(
                small_df.withColumn("_best", _most_selective_clauses(table, columns))
            )
            rare_df = small_df.filter(~col("_set").isin(frequent_names))
            pair_stats, _ = _get_largest_column_sets(
                rare_df.selectExpr("array_join(sort_array(_best), ' ') AS _set")
            )
            frequent_names += [
                name for name, (n, _) in pair_stats.items() if n >= _CONDITIONS_PER_PAIR
            ]
        if grid and columns[0] == "row_id":
            # row_id is highly selective, so all sets that constrain it share the row_id lookup.
            frequent_names = [
                name for name in frequent_names if 0 not in _parse_column_set(name)
            ]
            small_df = small_df.withColumn(
                "_set", expr("if(_wanted.row_id IS NULL, _set, '0')")
            )
        single_column_sets = [(position,) for position in range(len(columns))]
        lookups = list(
            dict.fromkeys(
                [*map(_parse_column_set, frequent_names), *single_column_sets, ()]
            )
        )
        large_sets = [_parse_column_set(name) for name in large_names]
        large_df = conditions.filter(is_large)
        return cls(columns, small_df, lookups, small_bytes, large_df, large_sets, grid)

    def candidates(self, table: DataFrame) -> DataFrame:
        """Join rows to small-set conditions by key, without checking the remaining clauses."""
        if self.grid:
            table = self.grid.deal(self.grid.place_rows(table))
        if self.small_bytes > _CPU_CACHE_BYTES:
            table = table.sortWithinPartitions(
                *map(quoted, self.columns[1:] or self.columns)
            )
        probe_df, build_df = _with_join_keys(
            table, self.small, self.columns, self.small_lookups
        )
        if self.grid:
            # Keep only the key's upper bits so it packs into one long with _pile, for a faster join.
            short_key = expr(
                f"int(shiftright(_key, {17 + len(self.small_lookups).bit_length()}))"
            )
            probe_df = probe_df.withColumn("_key", short_key)
            build_df = build_df.withColumn("_key", short_key)
            replicated_df = self.grid.deal(self.grid.place_keys(build_df, "_wanted"))
            return probe_df.join(replicated_df.hint("shuffle_hash"), ["_pile", "_key"])
        if self.small_bytes <= BROADCAST_BYTES.get(table.sparkSession):
            return probe_df.join(broadcast(build_df), "_key")
        return salted_join(probe_df, build_df, ["_key"])

    def match_small_sets(self, table: DataFrame) -> DataFrame | None:
        if self.small is None:
            return None
        pairs = ((f"_wanted.{quoted(name)}", as_double(name)) for name in self.columns)
        predicate = " AND ".join(
            f"({expected} IS NULL OR {expected} = {actual})"
            for expected, actual in pairs
        )
        return self.candidates(table).filter(predicate).drop("_key", "_wanted")

    def match_large_sets(self, table: DataFrame) -> DataFrame | None:
        """Join large sets on the raw values, so only columns that the caller uses are shuffled."""
        if not self.large_sets:
            return None

        def join_keys_sql(values: Sequence[str]) -> str:
            indexed_sets = enumerate(self.large_sets)
            key_parts = (
                [f"{set_id}D", *(values[p] for p in positions)]
                for set_id, positions in indexed_sets
            )
            return ", ".join(f"array({', '.join(parts)})" for parts in key_parts)

        row_keys = join_keys_sql([as_double(name) for name in self.columns])
        condition_keys = join_keys_sql(
            [f"_wanted.{quoted(name)}" for name in self.columns]
        )
        set_names = ", ".join(
            f"'{_format_column_set(positions)}'" for positions in self.large_sets
        )
        join_key = f"element_at(array({condition_keys}), int(array_position(array({set_names}), _set)))"
        probe_df = table.selectExpr("*", f"explode(array({row_keys})) AS _key")
        build_df = self.large.selectExpr("*", f"{join_key} AS _key").drop(
            "_set", "_wanted"
        )
        return salted_join(
            prefilter_by_bitmap(probe_df, build_df, "_key"), build_df, ["_key"]
        ).drop("_key")


def _parse_column_set(column_set: str) -> ColumnSet:
    return tuple(map(int, column_set.split()))


def _format_column_set(positions: ColumnSet) -> str:
    return " ".join(map(str, positions))


def _get_largest_column_sets(
    conditions: DataFrame,
) -> tuple[dict[str, tuple[int, int]], tuple[int, int]]:
    """Return ``(count, bytes)`` for the largest column sets, largest first, and the grand total."""
    sizes = (
        conditions.selectExpr("_set", f"{row_bytes_sql(conditions)} AS bytes")
        .rollup("_set")
        .agg(expr("struct(count(*) AS n, sum(bytes) AS bytes) AS size"))
        .orderBy(desc("size.bytes"), "_set")
    )
    largest = dict(sizes.take(_MAX_LOOKUPS + 1))
    return largest, largest.pop(None, (0, 0))


def _plan_column_set_joins(
    set_stats: dict[str, tuple[int, int]],
    total_bytes: int,
    table: DataFrame,
    columns: Sequence[str],
) -> tuple[list[str], Grid | None]:
    """Return the sets to shuffle-join individually, and a grid for the rest if it shuffles less."""
    spark = table.sparkSession
    broadcast_limit = BROADCAST_BYTES.get(spark)
    large_names = []
    remaining_bytes = total_bytes
    for name, (_, size) in set_stats.items():
        if remaining_bytes > broadcast_limit:
            large_names.append(name)
            remaining_bytes -= size
    if len(large_names) < 2 or len(set_stats) == _MAX_LOOKUPS:
        return large_names, None

    grid_set_bytes = {
        _parse_column_set(name): size
        for name, (_, size) in set_stats.items()
        if not name
        or size * _SETS_PER_CELL
        <= broadcast_limit * _SHARES_PER_COLUMN ** len(name.split())
    }
    oversized_names = [
        name for name in set_stats if _parse_column_set(name) not in grid_set_bytes
    ]
    if len(oversized_names) + 1 >= len(large_names):
        return large_names, None
    if sum(grid_set_bytes.values()) <= broadcast_limit:
        return oversized_names, None

    n_rows = table.count()
    n_cells = choose_bucket_count(n_rows, spark.sparkContext.defaultParallelism)
    if shares := choose_shares(
        grid_set_bytes, len(columns), n_cells, broadcast_limit / 2
    ):
        counts_per_cell = (
            set_stats[_format_column_set(positions)][0]
            / math.prod(shares[p] for p in positions)
            for positions in grid_set_bytes
        )
        if math.prod(shares) * sum(counts_per_cell) < n_rows * (
            len(large_names) - len(oversized_names) - 1
        ):
            return oversized_names, Grid.over(table, dict(zip(columns, shares)))
    return large_names, None


def _most_selective_clauses(table: DataFrame, columns: Sequence[str]) -> Column:
    """Return the positions of a condition's two most selective clauses, most selective first."""
    sample = table.selectExpr(*map(as_double, columns)).take(_SELECTIVITY_SAMPLE_ROWS)
    clause_ranks = []
    for position, name in enumerate(columns):
        value_counts = Counter(
            row[position] for row in sample if row[position] is not None
        )
        top_values = value_counts.most_common(_SELECTIVITY_TOP_VALUES) or [(0.0, 0)]
        map_entries = ", ".join(
            f"{double_literal(value)}, {count}" for value, count in top_values
        )
        value = f"_wanted.{quoted(name)}"
        rank = f"coalesce(try_element_at(map({map_entries}), {value}), 0) * {len(columns)} + {position}"
        clause_ranks.append(f"if({value} IS NULL, NULL, {rank})")
    top_ranks = (
        f"slice(sort_array(array_compact(array({', '.join(clause_ranks)}))), 1, 2)"
    )
    return expr(f"transform({top_ranks}, rank -> rank % {len(columns)})")


def _with_join_keys(
    table: DataFrame,
    conditions: DataFrame,
    columns: Sequence[str],
    lookups: Sequence[ColumnSet],
) -> tuple[DataFrame, DataFrame]:
    """Add a hashed join ``_key`` to both sides: one per lookup for rows, one per condition."""
    row_values = [as_double(name) for name in columns]
    condition_values = [f"_wanted.{quoted(name)}" for name in columns]
    hash_cols = [f"_hash_{position}" for position in range(len(columns))]

    # The upper 16 bits of a key identify its lookup, so a row never joins the same condition twice.
    prefixes = {
        lookup: f"{lookup_id << 48}L" for lookup_id, lookup in enumerate(lookups)
    }
    keys = {
        lookup: " ^ ".join([prefixes[lookup], *(hash_cols[p] for p in lookup)])
        for lookup in lookups
    }

    def hash_sql(position: int, value: str) -> str:
        return f"shiftrightunsigned(xxhash64({position}, {value}), 16)"

    row_hashes = (
        f"{hash_sql(p, value)} AS {hash_cols[p]}" for p, value in enumerate(row_values)
    )
    probe_df = (
        table.selectExpr("*", *row_hashes)
        .selectExpr("*", f"explode(array({', '.join(keys.values())})) AS _key")
        .drop(*hash_cols)
    )

    # Key a condition on all its clauses if its column set has a lookup, otherwise on two or one.
    prefix_by_set = ", ".join(
        f"'{_format_column_set(lookup)}', {prefix}"
        for lookup, prefix in prefixes.items()
    )
    set_prefix = f"try_element_at(map({prefix_by_set}), _set)"
    full_key = " ^ ".join(
        [set_prefix, *(f"coalesce({name}, 0L)" for name in hash_cols)]
    )
    full_key = f"if(_set = '0', {keys[0,]}, {full_key})"
    single_keys = ", ".join(keys[position,] for position in range(len(columns)))
    if "_best" in conditions.columns:
        single_keys = f"get(array({single_keys}), get(_best, 0))"
    partial_keys = [
        *(keys[lookup] for lookup in lookups if len(lookup) == 2),
        single_keys,
    ]
    clause_hashes = (
        f"if({value} IS NULL, NULL, {hash_sql(p, value)}) AS {hash_cols[p]}"
        for p, value in enumerate(condition_values)
    )
    # The trailing 0 makes the key non-nullable, so Spark does not recompute it for a null check.
    build_df = (
        conditions.selectExpr("*", *clause_hashes)
        .selectExpr(
            "*", f"coalesce({', '.join([full_key, *partial_keys])}, 0L) AS _key"
        )
        .drop("_set", "_best", *hash_cols)
    )
    return probe_df, build_df
