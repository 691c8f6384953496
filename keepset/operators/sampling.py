"""Seeded uniform sampling that depends only on row ids, not on partitioning or storage order.

Rows are ordered by a seeded hash of their ids. That order is never materialised: a histogram of
the hashes locates any position in it, so the table is scanned but not shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from keepset.plans.ranking import ranked_top_rows
from keepset.settings import MAX_COLLECT_ROWS

DEFAULT_SEED = 42

# Each histogram buckets the hashes by this many leading bits, so it has at most 16,384 rows.
_HISTOGRAM_BITS = 14


def validate_sample_rate(rate: float) -> None:
    if not rate >= 0:
        raise ValueError(f"the sample rate must be 0 or more, not {rate}")


def exact_sample(table: DataFrame, rate: float, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample exactly ``rate`` times the row count (rounded half to even), without replacement.

    A rate of 1 or more keeps all rows. For a given seed, smaller samples are subsets of larger ones.
    """
    validate_sample_rate(rate)
    if rate >= 1:
        return table
    hash_sql = f"xxhash64({seed}L, row_id)"
    hashes = table.selectExpr(f"{hash_sql} AS lot", "row_id")

    shift = 64 - _HISTOGRAM_BITS
    histogram = _count_by_bucket(hashes, shift).collect()
    n_remaining = round(rate * sum(size for _, size in histogram))
    if n_remaining == 0:
        return table.limit(0)

    # Narrow down to the bucket that holds the last sampled row, until it is small enough to sort.
    while True:
        for bucket, size in sorted(histogram):
            if n_remaining <= size:
                break
            n_remaining -= size
        hashes = hashes.filter(f"shiftright(lot, {shift}) = {bucket}")
        if n_remaining <= MAX_COLLECT_ROWS.get(table.sparkSession) or shift == 0:
            break
        shift = max(0, shift - _HISTOGRAM_BITS)
        histogram = _count_by_bucket(hashes, shift).collect()

    cutoff = hashes.orderBy("lot", "row_id").offset(n_remaining - 1).first()
    row_hash = expr(hash_sql)
    return table.filter(
        (row_hash < cutoff.lot)
        | ((row_hash == cutoff.lot) & (col("row_id") <= cutoff.row_id))
    )


def sample_with_replacement(
    table: DataFrame, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw ``count`` rows uniformly with replacement, numbered from 0 in the ``draw`` column.

    Row positions are drawn first, which determines which draws repeat. The distinct positions are
    then mapped to the rows with the smallest hashes, a uniform sample in random order, so at most
    ``count`` rows are sorted. An empty table yields no draws.
    """
    n_rows = table.count()
    position_sql = f"pmod(xxhash64({seed}L, 'draw', id), {max(n_rows, 1)}) AS position"
    draws = table.sparkSession.range(count).selectExpr("id AS draw", position_sql)
    positions = ranked_top_rows(
        draws.select("position").distinct(), ["position"], count, "_rank"
    )
    rows = ranked_top_rows(
        table, [expr(f"xxhash64({seed}L, row_id)"), "row_id"], count, "_rank"
    )
    return rows.join(draws.join(positions, "position").drop("position"), "_rank").drop(
        "_rank"
    )


def _count_by_bucket(hashes: DataFrame, shift: int) -> DataFrame:
    bucket = expr(f"shiftright(lot, {shift}) AS bucket")
    return hashes.groupBy(bucket).agg(expr("count(*) AS size"))
