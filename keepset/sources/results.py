"""Read the selections written to a results directory by previous runs."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from keepset.functions.text import finite_or_null, quoted, string_literal
from keepset.functions.vectors import extract_named_values
from keepset.plans.storage import checkpoint
from keepset.sources.lines import read_csv_lines
from keepset.sources.tables import is_parquet
from keepset.sources.uploads import parse_file_headers, parse_data_lines

# Selection files are the top-level CSV files in the directory, excluding timing logs.
_IS_SELECTION_FILE = """endswith(file_name, '.csv')
    AND NOT contains(file_name, '/')
    AND NOT contains(lower(file_name), 'timing')"""

# Some tools quote their fields. A comma inside quotes must not be treated as a delimiter.
_UNQUOTED_LINE = """array_join(
    transform(split(line_text, '"'), (piece, i) -> if(i % 2 = 1, replace(piece, ',', ';'), piece)),
    '')"""


class SelectionResults(NamedTuple):
    """Parsed selections. ``rows`` has ``file_name, row_id``, the feature columns and ``pop``.

    ``files`` lists every ``file_name`` with its ``status`` if some files may have no rows, and is
    None otherwise. The status is ``graded``, ``skipped_name`` or ``missing_features``.
    """

    rows: DataFrame
    files: DataFrame | None


def filter_selection_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Keep rows from selection files and set non-finite features to null. Supports streaming."""
    feature_exprs = (
        f"{finite_or_null(quoted(name))} AS {quoted(name)}" for name in features
    )
    return df.filter(_IS_SELECTION_FILE).selectExpr(
        "file_name", "row_id", *feature_exprs, "pop"
    )


def read_results(
    spark: SparkSession,
    path: str,
    features: Sequence[str],
    encoding: str = "UTF-8",
    text_ids: bool = False,
) -> SelectionResults:
    """Read a results directory, or a Parquet table of its rows with a ``file_name`` column.

    Timing logs are skipped regardless of content. See :func:`parse_results` for the other files.
    """
    if is_parquet(path):
        return SelectionResults(
            filter_selection_rows(spark.read.parquet(path), features), None
        )

    lines_df = read_csv_lines(spark, path, encoding, wanted=_IS_SELECTION_FILE)
    lines_df = lines_df.selectExpr(
        "file_name", "line_no", f"{_UNQUOTED_LINE} AS line_text"
    )
    return parse_results(lines_df, features, text_ids)


def parse_results(
    lines_df: DataFrame, features: Sequence[str], text_ids: bool = False
) -> SelectionResults:
    """Parse selections from CSV files given as ``file_name, line_no, line_text``.

    Columns are matched by name, regardless of their order in each file. A selection must have all
    feature columns, which excludes summaries from earlier runs. ``row_id`` and ``pop`` are optional
    and default to null.
    """
    headers_df = checkpoint(parse_file_headers(lines_df.filter(_IS_SELECTION_FILE)))
    required_columns_sql = ", ".join(string_literal(name.lower()) for name in features)
    has_features = f"size(array_except(CAST(array({required_columns_sql}) AS ARRAY<STRING>), names)) = 0"
    status_expr = f"""CASE
        WHEN NOT ({_IS_SELECTION_FILE}) THEN 'skipped_name'
        WHEN {has_features} THEN 'graded'
        ELSE 'missing_features'
    END"""
    files_df = (
        lines_df.select("file_name").distinct().join(headers_df, "file_name", "left")
    )
    value_exprs = extract_named_values("names", "cells", [*features, "pop"])
    parsed_df = parse_data_lines(lines_df, headers_df.filter(has_features), text_ids)
    return SelectionResults(
        checkpoint(parsed_df.selectExpr("file_name", "row_id", *value_exprs)),
        files_df.selectExpr("file_name", f"{status_expr} AS status"),
    )
