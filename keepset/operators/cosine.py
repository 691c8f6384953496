"""Mean cosine distances in linear time: a dot product with a sum replaces a sum over pairs."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from keepset.functions.text import double_literal, quoted
from keepset.functions.vectors import dot, l2_norm, total
from keepset.schema import COSINE_SMOOTHING

# Truncate the series once its remainder is no larger than the floating-point error of its sums.
_SERIES_TOLERANCE = 1e-14

# One band with this many terms is enough unless some row has an L2 norm below about 0.006.
_DEFAULT_SERIES_TERMS = 4


def with_dissimilarity(table: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``_dissimilarity``: the mean of ``1 - x.y / (|x||y| + 1e-8)`` over the complete rows y.

    With the unit vector u of y and ``e = 1e-8 / |y|``, the fraction is ``x.u / (|x| + e)``. Over a
    band of rows whose e lies near a centre c, a geometric series factors x out of the sums:

        sum(u / (|x| + e)) = sum over k of sum(u (c - e)^k) / (|x| + c)^(k + 1).

    Usually e is so small that all rows form one band around 0. Rows with a very small norm make
    that series diverge, so they are bucketed into one band per power of two.
    """
    with_norm = table.selectExpr("*", f"{l2_norm(features)} AS _length")
    scale = 1.0
    moments = _compute_band_moments(
        with_norm, features, "0D", scale, _DEFAULT_SERIES_TERMS
    )
    n_rows = sum(row.n for row in moments if row.power == 0)
    min_norm = min((row.shortest for row in moments if row.shortest), default=1.0)

    if (
        _required_series_terms(COSINE_SMOOTHING / min_norm / min_norm)
        > _DEFAULT_SERIES_TERMS
    ):
        scale = min_norm
        midpoint_expr = "1.5 * pow(2, floor(log2(_epsilon)))"
        centre_expr = (
            f"if(3 * _epsilon > {double_literal(min_norm)}, {midpoint_expr}, 0D)"
        )
        moments = _compute_band_moments(
            with_norm, features, centre_expr, scale, _required_series_terms(1 / 3)
        )

    terms_by_band = defaultdict(list)
    for row in sorted(moments, key=lambda row: (row.centre, row.power)):
        if row.shortest and row.power < _required_series_terms(
            row.reach / (min_norm + row.centre)
        ):
            divisor = f"(_length + {double_literal(row.centre)})"
            ratio = (
                f"pow({double_literal(scale + row.centre)} / {divisor}, {row.power})"
            )
            terms_by_band[row.centre].append(
                f"{dot(features, row.sums)} * {ratio} / {divisor}"
            )
    similarity = f"{total(map(total, terms_by_band.values()))} / {max(n_rows, 1)}"
    distance = f"""CASE
        WHEN _length = 0 THEN 1D
        WHEN _length > 0 THEN least(greatest(1 - {similarity}, 0D), 2D)
    END"""
    return with_norm.withColumn("_dissimilarity", expr(distance)).drop("_length")


def _required_series_terms(ratio: float) -> float:
    """Return the number of terms a geometric series with this ratio needs to reach tolerance."""
    if ratio >= 1:
        return math.inf
    return math.ceil(
        math.log(_SERIES_TOLERANCE) / math.log(max(ratio, _SERIES_TOLERANCE))
    )


def _compute_band_moments(
    with_norm: DataFrame,
    features: Sequence[str],
    centre_expr: str,
    scale: float,
    n_terms: int,
) -> list[Row]:
    """Collect one row of moments per band and power.

    Offsets are divided by ``scale`` plus the band centre to avoid overflow and underflow.
    """
    offset = f"(_centre - _epsilon) / ({double_literal(scale)} + _centre)"
    sum_exprs = ", ".join(f"sum({quoted(name)} * _factor)" for name in features)
    return (
        with_norm.filter("_length IS NOT NULL")
        .selectExpr(
            "*", f"try_divide({double_literal(COSINE_SMOOTHING)}, _length) AS _epsilon"
        )
        .selectExpr(
            "*",
            f"{centre_expr} AS _centre",
            f"explode(sequence(0, {n_terms - 1})) AS _power",
        )
        .selectExpr("*", f"try_divide(pow({offset}, _power), _length) AS _factor")
        .groupBy(expr("_centre AS centre"), expr("_power AS power"))
        .agg(
            expr("count(*) AS n"),
            expr("min(nullif(_length, 0D)) AS shortest"),
            expr("max(abs(_centre - _epsilon)) AS reach"),
            expr(f"array({sum_exprs}) AS sums"),
        )
        .collect()
    )


def direction_sum_exprs(features: Sequence[str]) -> list[str]:
    """Return the SQL aggregates used by :data:`DIVERSITY_SQL`. Requires a ``_length`` column."""
    sum_exprs = ", ".join(
        f"coalesce(sum(try_divide({quoted(name)}, _length)), 0D)" for name in features
    )
    return ["count_if(_length > 0) AS n_directed", f"array({sum_exprs}) AS direction"]


# The mean of 1 - cos over all pairs. The cosines of all ordered pairs, including self-pairs,
# add up to the squared norm of the summed unit vectors. A zero vector has cosine 0 with any row.
DIVERSITY_SQL = """CASE
    WHEN n_complete < 2 THEN 0D
    ELSE greatest(0D, 1 - (aggregate(direction, 0D, (sum, x) -> sum + x * x) - n_directed)
                          / n_complete / (n_complete - 1))
END"""
