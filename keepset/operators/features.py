"""Feature preprocessing: row IDs, type casting, summary statistics and standardization."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegralType

from keepset.functions.text import (
    double_literal,
    finite_or_null,
    quoted,
    string_literal,
)
from keepset.functions.vectors import valid_vector_or_null
from keepset.plans.joins import adaptive_join
from keepset.plans.storage import checkpoint
from keepset.schema import SCORE_COLUMNS, validate_feature_names, feature_columns

logger = logging.getLogger(__name__)


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add ``row_id`` if missing. Generated IDs are checkpointed to keep them stable across scans."""
    if "row_id" in map(str.lower, df.columns):
        return df
    return checkpoint(df.selectExpr("monotonically_increasing_id() AS row_id", "*"))


def normalize_table(df: DataFrame) -> DataFrame:
    """Convert a DataFrame to the schema that the operators expect.

    The result has ``row_id`` and every feature cast to double. NaN, infinite and non-numeric
    values become null. Score columns from a previous run are dropped with a warning, and reserved
    column names are rejected.
    """
    validate_feature_names(df)
    if score_cols := [name for name in df.columns if name.lower() in SCORE_COLUMNS]:
        logger.warning(
            "dropping the column %s: it is a score, not a feature",
            ", ".join(score_cols),
        )
    feature_cols = [quoted(name) for name in feature_columns(df)]
    integer_cols = {
        quoted(f.name) for f in df.schema.fields if isinstance(f.dataType, IntegralType)
    }
    return (
        with_row_ids(df)
        .selectExpr(
            "row_id", *(f"try_cast({c} AS DOUBLE) AS {c}" for c in feature_cols)
        )
        .selectExpr(
            "row_id",
            *(
                c if c in integer_cols else f"{finite_or_null(c)} AS {c}"
                for c in feature_cols
            ),
        )
    )


def with_vector(df: DataFrame, array_column: str, dimension: int) -> DataFrame:
    """Add ``vector``: the array as doubles, or null unless it has ``dimension`` finite elements."""
    return df.withColumn(
        "vector", expr(valid_vector_or_null(quoted(array_column), dimension))
    )


def _mean_and_stddev_sql(column: str) -> str:
    """Return SQL aggregates for ``mean`` and ``deviation``.

    An undefined mean defaults to 0, and an undefined or zero deviation defaults to 1. Constant
    columns are detected by comparing min and max, because merging partial aggregates can leave a
    small floating-point error.
    """
    is_non_constant = f"min({column}) < max({column})"
    return f"""
        if({is_non_constant}, avg({column}), coalesce(min({column}), 0D)) AS mean,
        if({is_non_constant} AND stddev_samp({column}) > 0, stddev_samp({column}), 1D) AS deviation"""


def feature_stats(table: DataFrame) -> DataFrame:
    """Compute ``feature, n_values, n_missing, mean, deviation`` per feature in a single scan."""
    stats_sql = ", ".join(f"""struct(
            {string_literal(name)} AS feature,
            count({quoted(name)}) AS n_values,
            count(*) - count({quoted(name)}) AS n_missing,
            {_mean_and_stddev_sql(quoted(name))})""" for name in feature_columns(table))
    return table.selectExpr(f"array({stats_sql}) AS stats").selectExpr("inline(stats)")


@dataclass(frozen=True)
class Scaler:
    """Standardizes features using their mean and sample standard deviation."""

    features: list[str]
    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, table: DataFrame) -> "Scaler":
        stats = feature_stats(table).select("feature", "mean", "deviation").collect()
        return cls(*map(list, zip(*stats)))

    def transform(self, table: DataFrame) -> DataFrame:
        z_scores = {
            name: f"({quoted(name)} - {double_literal(mean)}) / {double_literal(stddev)}"
            for name, mean, stddev in zip(self.features, self.means, self.deviations)
        }
        return table.selectExpr(
            *(
                f"{z_scores.get(name, quoted(name))} AS {quoted(name)}"
                for name in table.columns
            )
        )


def standardize(table: DataFrame) -> DataFrame:
    """Replace every feature with its z-score. Constant columns become 0."""
    return Scaler.fit(table).transform(table)


def standardize_by_group(df: DataFrame, group_key: str, array_column: str) -> DataFrame:
    """Replace ``array_column`` with z-scores computed per group and array position."""
    group_stats = (
        df.selectExpr(group_key, f"posexplode({array_column}) AS (position, cell)")
        .groupBy(group_key, "position")
        .agg(expr(f"struct(position, {_mean_and_stddev_sql('cell')}) AS scale"))
        .groupBy(group_key)
        .agg(expr("sort_array(collect_list(scale)) AS _scales"))
    )
    z_scores = f"zip_with({array_column}, _scales, (cell, scale) -> (cell - scale.mean) / scale.deviation)"
    joined = adaptive_join(df, group_stats, [group_key], "left")
    return joined.withColumn(
        array_column, expr(f"coalesce({z_scores}, {array_column})")
    ).drop("_scales")
