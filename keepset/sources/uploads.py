"""Parse uploaded CSV tables that arrive as raw lines: ``file_name, line_no, line_text``.

A file's first non-blank line is its header, and the remaining non-blank lines are data. Fields are
split at every comma and trimmed. Header names are lowercased, and for duplicate names only the
first column is used.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from keepset.functions.text import (
    split_csv_fields,
    to_integer,
    to_number,
    trim_whitespace,
)
from keepset.plans.joins import adaptive_join
from keepset.plans.storage import checkpoint, ensure_min_partitions


class ParsedUploads(NamedTuple):
    """``rows`` has ``file_name, line_no, row_id, names, cells``; ``rejected`` has raw lines."""

    rows: DataFrame
    rejected: DataFrame


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Parse the header of each file.

    Returns ``file_name``, the header's line number ``header_no``, the feature ``names``, a
    per-column ``is_feature`` mask, and the 1-based ``id_position`` (null without ``row_id``).
    """
    return (
        _drop_blank_lines(lines)
        .groupBy("file_name")
        .agg(expr("min(struct(line_no, line_text)) AS header"))
        .selectExpr("*", f"{split_csv_fields('lower(header.line_text)')} AS columns")
        .selectExpr(
            "file_name",
            "header.line_no AS header_no",
            "array_remove(array_distinct(columns), 'row_id') AS names",
            """transform(
                columns, (name, i) -> name != 'row_id' AND array_position(columns, name) = i + 1
            ) AS is_feature""",
            "int(nullif(array_position(columns, 'row_id'), 0)) AS id_position",
        )
    )


def parse_data_lines(
    lines: DataFrame, headers: DataFrame, text_ids: bool = False
) -> DataFrame:
    """Parse each data line into ``row_id``, ``names``, ``cells`` and an ``accepted`` flag.

    Missing or non-numeric values become null, and extra fields are dropped. A line is rejected
    only if its header has ``row_id`` and that field is not a valid id: an integer, or any non-empty
    string with ``text_ids``.
    """
    id_text_expr = trim_whitespace("try_element_at(split(line_text, ','), id_position)")
    row_id_expr = "nullif(id_text, '')" if text_ids else to_integer("id_text")
    features_expr = (
        f"filter({split_csv_fields('line_text')}, (field, i) -> get(is_feature, i))"
    )
    return (
        _get_data_lines(lines, headers)
        .selectExpr("*", f"{id_text_expr} AS id_text")
        .selectExpr(
            *lines.columns,
            f"{row_id_expr} AS row_id",
            "names",
            f"zip_with(names, {features_expr}, (name, text) -> {to_number('text')}) AS cells",
            f"id_position IS NULL OR {row_id_expr} IS NOT NULL AS accepted",
        )
    )


def parse_uploads(lines: DataFrame) -> ParsedUploads:
    """Split raw lines into typed rows and rejected lines."""
    parsed_df = checkpoint(
        parse_data_lines(
            ensure_min_partitions(lines), parse_file_headers(lines)
        ).withColumn("line_text", expr("if(accepted, NULL, line_text)"))
    )
    return ParsedUploads(
        parsed_df.filter("accepted").select(
            "file_name", "line_no", "row_id", "names", "cells"
        ),
        parsed_df.filter("NOT accepted").select("file_name", "line_no", "line_text"),
    )


def assign_missing_row_ids(lines: DataFrame) -> DataFrame:
    """Return the data lines of files without ``row_id``, with new ids increasing by ``line_no``.

    The ids depend on how the sort was partitioned, so materialize the result before reusing it.
    """
    missing_ids_df = _get_data_lines(
        lines, parse_file_headers(lines).filter("id_position IS NULL")
    )
    sorted_df = missing_ids_df.select(*lines.columns).orderBy("file_name", "line_no")
    return sorted_df.withColumn("row_id", monotonically_increasing_id())


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(f"{trim_whitespace('line_text')} != ''")


def _get_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    return adaptive_join(_drop_blank_lines(lines), headers, ["file_name"]).filter(
        "line_no > header_no"
    )
