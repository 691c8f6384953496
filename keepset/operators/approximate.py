"""Approximate operators for metrics too expensive to compute exactly on a large table or log."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, desc, expr

from keepset.functions.kernels import as_matrix
from keepset.functions.text import double_literal, quoted
from keepset.operators.landmarks import count_distinct_vectors, sample_landmarks
from keepset.operators.popularity import with_popularity
from keepset.operators.workload import filter_valid_lines
from keepset.plans.ranking import top_rows
from keepset.plans.storage import checkpoint, ensure_min_partitions, materialize
from keepset.schema import feature_columns, query_columns

# The error tolerance of a popularity estimate must cover this many standard errors, plus a margin
# of this many queries, since small counts are not normally distributed.
_STANDARD_ERRORS = 4
_SPARE_QUERIES = 2

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def with_estimated_dissimilarity(table: DataFrame) -> DataFrame:
    """Add ``dissimilarity``: each row's mean non-zero Euclidean distance, within about 1%.

    The estimate is null exactly where the true value is. The cost is linear in the number of rows.
    """
    features = feature_columns(table)
    landmarks = sample_landmarks(count_distinct_vectors(table, features), features)

    @arrow_udf("double")
    def dissimilarity(*feature_arrays: pa.Array) -> pa.Array:
        return pa.array(
            landmarks.dissimilarity(as_matrix(feature_arrays)), from_pandas=True
        )

    return ensure_min_partitions(table).withColumn(
        "dissimilarity", dissimilarity(*map(quoted, features))
    )


def select_top_percent_by_importance(scored: DataFrame, percent: int) -> DataFrame:
    """Run Method 2 on estimated importance, for budgets too large to score exactly.

    Keeps the top ``percent`` percent of the rows with a non-null importance, rounded up.
    """
    estimated = with_estimated_dissimilarity(scored)
    with_importance = estimated.withColumn("importance", expr("pop * dissimilarity"))
    candidates = materialize(with_importance.drop("dissimilarity"), "estimates").where(
        "importance IS NOT NULL"
    )
    # Pre-filter on a quantile safely below the cutoff so that most rows are never sorted.
    fraction = double_literal(min(1, percent / 100 + 0.001))
    n_rows, threshold = candidates.selectExpr(
        "count(*)",
        f"-percentile_approx(-importance, {fraction}, {_PERCENTILE_ACCURACY})",
    ).collect()[0]
    top_candidates = candidates.where(col("importance") >= threshold)
    return top_rows(
        top_candidates, [desc("importance"), "row_id"], (n_rows * percent + 99) // 100
    )


def estimate_diversity(table: DataFrame) -> DataFrame:
    """Estimate the mean pairwise Euclidean distance as one row of ``n_complete, diversity``."""
    features = feature_columns(table)
    points = count_distinct_vectors(table, features)
    landmarks = sample_landmarks(points, features)

    @arrow_udf("double")
    def distance_sum(*feature_arrays: pa.Array) -> pa.Array:
        return pa.array(landmarks.distance_totals(as_matrix(feature_arrays)))

    return (
        ensure_min_partitions(points)
        .withColumn("_total", distance_sum(*map(quoted, features)))
        .selectExpr("coalesce(sum(_copies), 0) AS n", "sum(_copies * _total) AS total")
        .selectExpr(
            "n AS n_complete", "if(n < 2, 0D, total / n / (n - 1)) AS diversity"
        )
    )


def compute_sampling_rate(
    n_queries: float, relative_error: float, absolute_error: float
) -> float:
    """Return the fraction of queries to sample to estimate every ``pop`` within tolerance.

    The worst case is the ``pop`` at which the relative and absolute tolerances are equal. As the
    log grows, the sample size approaches 16 divided by the product of the two errors.
    """
    if not (relative_error > 0 and absolute_error > 0):
        raise ValueError("both errors must be above 0")
    tolerance = max(absolute_error * n_queries, _SPARE_QUERIES)
    variance = ((tolerance - _SPARE_QUERIES) / _STANDARD_ERRORS) ** 2
    return 1 / (1 + variance * relative_error / tolerance)


def estimate_popularity(
    table: DataFrame,
    workload: DataFrame,
    relative_error: float = 0.05,
    absolute_error: float = 0.001,
    seed: int = 42,
) -> DataFrame:
    """Return ``row_id, pop_estimate`` from a hash-based sample of the query ids.

    The rate comes from :func:`compute_sampling_rate`. An estimate may be off by ``relative_error``
    times the true ``pop`` or ``absolute_error`` times the number of valid queries, whichever is
    larger. A sampled id keeps all its lines, so alternative conditions and redelivered lines still
    count once. Lines outside the sample are never parsed.
    """
    columns = query_columns(table)
    n_queries_estimate = workload.selectExpr(
        "hll_sketch_estimate(hll_sketch_agg(q_id))"
    ).collect()[0][0]
    while True:
        rate = compute_sampling_rate(n_queries_estimate, relative_error, absolute_error)
        uniform_hash = f"shiftrightunsigned(xxhash64({seed}L, q_id), 11) / {2**53}"
        sampled = workload.where(f"{uniform_hash} < {double_literal(rate)}")
        lines = checkpoint(filter_valid_lines(sampled, columns).select("q_id", "conds"))
        n_sampled = lines.select("q_id").distinct().count()
        # If many ids turn out to be invalid, the tolerance shrinks, so resample at a higher rate.
        if n_sampled >= 0.9 * rate * n_queries_estimate:
            break
        n_queries_estimate = n_sampled / rate

    # Subtract six standard errors so that no estimate exceeds the true number of queries.
    max_estimate = max(
        n_sampled, int((n_sampled - 6 * math.sqrt(n_sampled * (1 - rate))) / rate)
    )
    estimate_expr = f"least(bigint(rint(pop / {double_literal(rate)})), {max_estimate}) AS pop_estimate"
    return with_popularity(table, lines, columns).selectExpr("row_id", estimate_expr)


def find_heavy_hitter_queries(workload: DataFrame, share: float) -> DataFrame:
    """Return ``conds, n_lines`` for query texts on at least ``share`` of the non-null lines.

    A frequent-items sketch yields at most ``2 / share`` candidates with no false negatives.
    A second scan counts only those, so the long tail of query texts is never shuffled.
    """
    query_texts = workload.select("conds").dropna()
    hashes = query_texts.selectExpr("xxhash64(conds) AS hash")
    candidates = hashes.freqItems(["hash"], share / 2).collect()[0][0]
    is_candidate = f"xxhash64(conds) IN ({', '.join(map(str, candidates)) or 'NULL'})"
    return (
        query_texts.groupBy(expr(f"if({is_candidate}, conds, NULL) AS conds"))
        .agg(expr("count(*) AS n_lines"))
        .selectExpr("*", "sum(n_lines) OVER () AS all_lines")
        .where(f"conds IS NOT NULL AND n_lines >= {share} * all_lines")
        .drop("all_lines")
    )


def estimate_popularity_cutoffs(
    scored: DataFrame, keep_percents: Sequence[int]
) -> DataFrame:
    """Return ``keep_percent, n_rows, cutoff``: the minimum ``pop`` for each top percentage.

    A mergeable quantile sketch avoids a global sort; ranks are off by at most 0.01% of the rows.
    """
    percents = ", ".join(map(str, keep_percents))
    fractions = ", ".join(double_literal(percent / 100) for percent in keep_percents)
    quantiles = f"percentile_approx(-pop, array({fractions}), {_PERCENTILE_ACCURACY}) AS quantiles"
    return (
        scored.selectExpr("count(*) AS n_rows", quantiles)
        .selectExpr("*", f"posexplode(array({percents})) AS (position, keep_percent)")
        .selectExpr("keep_percent", "n_rows", "-quantiles[position] AS cutoff")
    )
