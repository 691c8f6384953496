"""Read a directory of CSV files as numbered lines, so each can be parsed with its own header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    decode,
    expr,
    monotonically_increasing_id,
    try_validate_utf8,
)

from keepset.plans.joins import adaptive_join
from keepset.plans.storage import checkpoint_with
from keepset.sources.folders import depth
from keepset.sources.tables import is_splittable

# Bytes that UTF-16 adds to ASCII text: a little- or big-endian byte order mark, and null bytes.
_UTF16_BOM_AND_PADDING = ("FFFE", "FEFF", "00")


def read_csv_lines(
    spark: SparkSession, path: str, encoding: str = "UTF-8", wanted: str = "true"
) -> DataFrame:
    """Return ``file_name, line_no, line_text`` for the top-level ``*.csv`` entries of a directory.

    An entry is either a file or a directory of Spark part files, which is read as a single file
    with one header. Large files are read in splits. UTF-16 files, such as those written by Windows
    shells, are accepted regardless of ``encoding`` but must contain only ASCII characters.

    ``wanted`` is a SQL predicate on ``file_name``. Non-matching entries are never decoded, so they
    may contain arbitrary bytes. When the encoding is UTF-8, a matching entry with invalid bytes
    raises a ``ValueError`` that names the file.
    """
    encoding = encoding if is_splittable(encoding) else "US-ASCII"
    text_expr = "value"
    for hex_bytes in _UTF16_BOM_AND_PADDING:
        text_expr = f"replace({text_expr}, string(X'{hex_bytes}'), '')"
    abs_path_expr = "regexp_replace(_metadata.file_path, '^[^/]*(//[^/]*)?/', '')"
    path_parts_expr = f"split(url_decode(replace({abs_path_expr}, '+', '%2B')), '/')"
    is_utf8 = encoding.upper() == "UTF-8"
    decoded_col = (
        try_validate_utf8("raw") if is_utf8 else decode(expr("binary(raw)"), encoding)
    )
    lines_df, (undecodable_file,) = checkpoint_with(
        spark.read.text(path, recursiveFileLookup=True, pathGlobFilter="*.csv")
        .selectExpr(
            f"slice({path_parts_expr}, {depth(spark, path) + 1}, 3) AS path",
            "_metadata.file_block_start AS start",
            f"{text_expr} AS raw",
        )
        .filter(
            "size(path) = 1 OR (size(path) = 2 AND startswith(get(path, 1), 'part-'))"
        )
        .withColumn("file_name", expr("regexp_replace(get(path, 0), '^folder=', '')"))
        .filter(f"endswith(file_name, '.csv') AND ({wanted})")
        .select(
            "file_name",
            expr("element_at(path, -1) AS part"),
            "start",
            monotonically_increasing_id().alias("serial"),
            decoded_col.alias("line_text"),
        ),
        "min(if(line_text IS NULL, file_name, NULL))",
    )
    if undecodable_file is not None:
        raise ValueError(f"{undecodable_file} is not in {encoding}; state its encoding")
    split_key = ["file_name", "part", "start"]
    line_offset_expr = (
        "sum(count(*)) OVER (PARTITION BY file_name ORDER BY part, start) - count(*)"
    )
    split_offsets_df = lines_df.groupBy(*split_key).agg(
        expr(f"{line_offset_expr} AS lines_before"), expr("min(serial) AS first_serial")
    )
    return (
        adaptive_join(lines_df, split_offsets_df, split_key)
        .filter("NOT (start = 0 AND serial = first_serial AND lines_before > 0)")
        .selectExpr(
            "file_name",
            "lines_before + serial - first_serial + 1 AS line_no",
            "line_text",
        )
    )
