"""Parse and validate the lines of a query workload.

A workload has the columns ``q_id`` and ``conds``. Clauses within a line are combined with AND, and
lines that share an id are combined with OR.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from keepset.functions.clauses import (
    find_clause_errors,
    canonicalize_clauses,
    has_ignored_token,
    is_contradictory,
    is_valid_condition,
    parse_raw_clauses,
)
from keepset.functions.text import to_number


class InvalidWorkloadError(ValueError):
    """Raised when a workload line fails validation."""


def filter_valid_lines(workload: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the lines that are valid for ``columns``, with null ``conds`` as an empty string."""
    valid_lines = workload.filter(
        f"q_id IS NOT NULL AND {is_valid_condition('conds', columns)}"
    )
    return valid_lines.fillna({"conds": ""})


def with_satisfiable_clauses(lines: DataFrame) -> DataFrame:
    """Add each valid line's canonical ``clauses`` and drop contradictory lines."""
    # A generator parses each string once. A filter would be pushed down and duplicate the parsing.
    satisfiable = f"filter(array({canonicalize_clauses('conds')}), line -> NOT {is_contradictory('line')})"
    return lines.selectExpr("*", f"explode({satisfiable}) AS clauses")


def find_invalid_lines(workload: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the invalid lines with the ``reason`` and ``clause_no`` of their first error.

    The reasons are ``missing_id``, ``bad_value`` and ``unknown_attribute``.
    """
    first_error = f"""CASE
        WHEN q_id IS NULL THEN array(struct('missing_id' AS reason, int(NULL) AS clause_no))
        ELSE slice({find_clause_errors("conds", columns)}, 1, 1)
    END"""
    invalid_lines = workload.filter(
        f"q_id IS NULL OR NOT {is_valid_condition('conds', columns)}"
    )
    return invalid_lines.selectExpr("*", f"inline({first_error})")


def require_valid(workload: DataFrame, columns: Sequence[str]) -> None:
    """Raise an error naming the query if a line is invalid or has a token that would be ignored."""
    ignored_token_lines = workload.filter(has_ignored_token("conds"))
    error_row = (
        find_invalid_lines(workload, columns)
        .select("q_id", "conds", "reason")
        .union(
            ignored_token_lines.selectExpr("q_id", "conds", "'token_without_equals'")
        )
        .first()
    )
    if error_row is not None:
        raise InvalidWorkloadError(
            f"query {error_row.q_id} ({error_row.conds!r}): {error_row.reason}"
        )


def explode_clauses(workload: DataFrame) -> DataFrame:
    """Return one row per raw clause of each distinct line with an id, including invalid lines.

    A line without clauses produces one row with ``clause_no`` 0.
    """
    lines = workload.filter("q_id IS NOT NULL").selectExpr(
        "q_id", "coalesce(conds, '') AS conds"
    )
    return (
        lines.distinct()
        .selectExpr(
            "*", f"posexplode_outer({parse_raw_clauses('conds')}) AS (position, clause)"
        )
        .selectExpr(
            "q_id",
            "conds",
            "coalesce(position + 1, 0) AS clause_no",
            "clause.attr",
            "clause.value_text",
            f"{to_number('clause.value_text')} AS value",
        )
    )
