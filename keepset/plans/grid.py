"""Hypercube partitioning that co-locates rows and partial keys with a single shuffle of the rows.

Each column is hashed into a few *shares*, which together form a grid (Afrati and Ullman, 2010). A
row maps to one cell. A key with wildcard (null) columns is replicated to every cell that could hold
a matching row. Each cell is one bucket (the ``_pile`` column) processed by one task, unless it is
oversized, in which case it is salted into several buckets.
"""

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from keepset.functions.text import as_double, quoted

_ROWS_PER_BUCKET = 400_000
_MAX_CELLS = 4096


def choose_bucket_count(n_rows: int, n_cores: int) -> int:
    """Return a bucket count that bounds the bucket size and uses every core."""
    return max(n_cores, math.ceil(n_rows / _ROWS_PER_BUCKET))


def choose_shares(
    key_bytes: Mapping[tuple[int, ...], int],
    n_columns: int,
    min_cells: int,
    max_cell_bytes: float,
) -> list[int] | None:
    """Choose shares targeting at least ``min_cells`` cells with ``max_cell_bytes`` of keys or less.

    ``key_bytes`` maps the positions of the constrained columns to the total size of those keys.
    Returns None if the size limit cannot be met.
    """

    def bytes_per_cell(shares: Sequence[int]) -> float:
        return sum(
            size / math.prod(shares[p] for p in positions)
            for positions, size in key_bytes.items()
        )

    shares = [1] * n_columns
    while math.prod(shares) < _MAX_CELLS:
        current_bytes = bytes_per_cell(shares)
        if math.prod(shares) >= min_cells and current_bytes <= max_cell_bytes:
            break
        candidates = (
            [*shares[:p], share + 1, *shares[p + 1 :]] for p, share in enumerate(shares)
        )
        gains = [
            (current_bytes - bytes_per_cell(candidate)) * share
            for candidate, share in zip(candidates, shares)
        ]
        shares[gains.index(max(gains))] += 1
    return shares if bytes_per_cell(shares) <= max_cell_bytes else None


@dataclass(frozen=True)
class Grid:
    """A partitioning grid with ``shares`` per column and a bucket count (``piles``) per cell."""

    shares: Mapping[str, int]
    piles: Sequence[int]

    @classmethod
    def over(cls, df: DataFrame, shares: Mapping[str, int]) -> "Grid":
        """Build a grid from the row count of each cell, splitting oversized cells."""
        cell_counts = dict(df.groupBy(expr(_cell_id_sql(shares))).count().collect())
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        max_rows = min(_ROWS_PER_BUCKET, sum(cell_counts.values()) // n_cores + 1)
        cells = range(math.prod(shares.values()))
        return cls(
            shares, [math.ceil(cell_counts.get(cell, 1) / max_rows) for cell in cells]
        )

    def place_rows(self, df: DataFrame) -> DataFrame:
        """Add each row's bucket id as ``_pile``, derived only from the grid columns."""
        row_hash = f"xxhash64({', '.join(map(quoted, self.shares))})"
        with_ranges = self._with_piles_of(df, _cell_id_sql(self.shares))
        bucketed = with_ranges.withColumn(
            "_pile", expr(f"_first + int(pmod({row_hash}, _salts))")
        )
        return bucketed.drop("_first", "_salts")

    def place_keys(self, keys: DataFrame, key_col: str) -> DataFrame:
        """Replicate each row to every bucket that matches the non-null fields of ``key_col``."""
        keys = keys.withColumn("_pile", lit(0))
        for name, share in self.shares.items():
            if share > 1:
                value = f"{key_col}.{quoted(name)}"
                hashed_coord = f"array({_hash_coordinate_sql(value, share)})"
                coords = f"explode(if({value} IS NULL, sequence(0, {share - 1}), {hashed_coord})) AS _salt"
                cell_id = expr(f"_pile * {share} + _salt")
                keys = (
                    keys.selectExpr("*", coords)
                    .withColumn("_pile", cell_id)
                    .drop("_salt")
                )
        bucket_ids = expr("explode(sequence(_first, _first + _salts - 1))")
        bucketed = self._with_piles_of(keys, "_pile").withColumn("_pile", bucket_ids)
        return bucketed.drop("_first", "_salts")

    def deal(self, bucketed: DataFrame) -> DataFrame:
        """Create one partition per bucket. Joins and groupings on ``_pile`` then need no shuffle."""
        return bucketed.repartitionById(sum(self.piles), "_pile")

    def _with_piles_of(self, df: DataFrame, cell_id: str) -> DataFrame:
        def lookup_sql(values: Sequence[int]) -> str:
            return f"coalesce(get(array({', '.join(map(str, values))}), {cell_id}), 1)"

        offsets = [0, *itertools.accumulate(self.piles)]
        return df.selectExpr(
            "*", f"{lookup_sql(offsets)} _first", f"{lookup_sql(self.piles)} _salts"
        )


def _hash_coordinate_sql(value: str, share: int) -> str:
    return f"int(pmod(xxhash64({value}), {share}))"


def _cell_id_sql(shares: Mapping[str, int]) -> str:
    cell_id = "0"
    for name, share in shares.items():
        if share > 1:
            cell_id = f"({cell_id}) * {share} + {_hash_coordinate_sql(as_double(name), share)}"
    return cell_id
