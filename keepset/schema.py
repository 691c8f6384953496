"""Column conventions shared by all operators.

A *table* has a unique, non-null ``row_id`` and double-typed features, with null for missing values.
A *scored table* adds ``pop`` and optionally ``importance``. Every other column is a feature, except
for the internal columns that operators add, whose names are reserved.
"""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame

SCORE_COLUMNS = ("pop", "importance")
METRICS = ("euclidean", "cosine")

# Added to the product of the two norms, so cosine distance is defined for zero vectors.
COSINE_SMOOTHING = 1e-8

# Scores are rounded to this many decimals for comparison, so summation order cannot affect ranking.
SCORE_DECIMALS = 6

# An internal column name is one of these with a leading underscore and optional numeric suffixes.
_INTERNAL_COLUMN_NAMES = """
    before best beyond bit bits bound centre change chosen copies dissimilarity epsilon factor first
    gain hash kept key key_hash latest length lines n_answers n_kept near nearest newest
    now number offset order part pile pooled power priority query rank salt salts scales serial set
    shift size span step total until vector wanted weight word
""".split()
_INTERNAL_COLUMN_PATTERN = re.compile(
    rf"_({'|'.join(_INTERNAL_COLUMN_NAMES)})(_\d*)*", re.IGNORECASE
)


def is_internal_column(name: str) -> bool:
    return _INTERNAL_COLUMN_PATTERN.fullmatch(name) is not None


def feature_columns(df: DataFrame) -> list[str]:
    """Return all column names except ``row_id``, score columns and internal columns."""
    return [
        name
        for name in df.columns
        if name.lower() not in ("row_id", *SCORE_COLUMNS)
        and not is_internal_column(name)
    ]


def query_columns(df: DataFrame) -> list[str]:
    """Return the columns that a query can filter on."""
    return ["row_id", *feature_columns(df)]


def generate_feature_names(count: int, first: int = 1) -> list[str]:
    return [f"col_{i}" for i in range(first, first + count)]


def validate_feature_names(df: DataFrame, output_columns: Iterable[str] = ()) -> None:
    """Raise ``ValueError`` if a name collides with an internal column or ``output_columns``."""
    conflicts = [
        name
        for name in df.columns
        if is_internal_column(name) or name.lower() in output_columns
    ]
    if conflicts:
        raise ValueError(
            f"rename the column {', '.join(conflicts)}: this job uses that name itself"
        )


def validate_metric(metric: str) -> None:
    if metric not in METRICS:
        raise ValueError(f"distance must be 'euclidean' or 'cosine', not {metric!r}")


def validate_budget(budget: int | None) -> None:
    if budget is None or budget < 0:
        raise ValueError(f"the number of rows to keep must be 0 or more, not {budget}")
