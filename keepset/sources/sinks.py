"""CSV and Parquet writers for job results.

Every writer overwrites previous output, so an interrupted job can be rerun, and rejects a path
that contains anything else.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    pmod,
    regexp_replace,
    substring,
    xxhash64,
)

from keepset.plans.ranking import Order
from keepset.sources.folders import validate_safe_to_overwrite

_NUM_KEY_BUCKETS = 16


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files with headers, preserving text values exactly."""
    _overwrite_writer(df, path).csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_ordered_csv(
    df: DataFrame, path: str, order_by: Order, *, n_files: int = 1
) -> None:
    """Write a sorted CSV report with a header, by default as one part file regardless of size.

    Increase ``n_files`` to write a large report in parallel. File names follow the sort order.
    """
    write_csv(
        df.repartitionByRange(n_files, *order_by).sortWithinPartitions(*order_by), path
    )


def write_csv_lines(lines_df: DataFrame, path: str) -> None:
    """Write ``line`` values as CSV files, partitioned by ``folder`` and sorted by ``line_no``.

    The lines are preformatted text, so each file can have its own header.
    """
    sorted_df = lines_df.repartition("folder").sortWithinPartitions("folder", "line_no")
    writer = _overwrite_writer(sorted_df.select("folder", "line"), path).partitionBy(
        "folder"
    )
    writer.csv(
        path, sep="\N{START OF HEADING}", quote="", ignoreLeadingWhiteSpace=False
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    _overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_by_key(
    df: DataFrame, path: str, key: str, order_by: Sequence[str], many_keys: bool = False
) -> DataFrame:
    """Write a partitioned Parquet table for single-key lookups with :func:`read_by_key`.

    By default, each key gets its own partition. With ``many_keys``, keys are hashed into a fixed
    number of buckets and sorted within them, which avoids creating millions of small files.
    """
    partition_col = (_bucket_folder_name if many_keys else _key_folder_name)(col(key))
    sorted_df = (
        df.withColumn("folder", partition_col)
        .hint("rebalance", "folder")
        .sortWithinPartitions("folder", key, *order_by)
    )
    _overwrite_writer(sorted_df, path).parquet(path, partitionBy="folder")
    return df.sparkSession.read.schema(df.schema).parquet(path).drop("folder")


def read_by_key(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    """Read one key's rows from a table written by :func:`write_by_key`, using partition pruning."""
    partition_filter = col("folder").isin(
        _key_folder_name(lit(value)), _bucket_folder_name(lit(value))
    )
    return (
        spark.read.parquet(path)
        .filter(partition_filter & (col(key) == value))
        .drop("folder")
    )


def _overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    validate_safe_to_overwrite(df.sparkSession, path)
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def _key_folder_name(key: Column) -> Column:
    """Return a portable partition name that is unique even on case-insensitive file systems."""
    sanitized_prefix = substring(regexp_replace(key, "[^A-Za-z0-9]", "_"), 1, 40)
    return concat_ws("-", sanitized_prefix, F.hex(xxhash64(key)))


def _bucket_folder_name(key: Column) -> Column:
    return concat(lit("shared-"), pmod(F.hash(key), _NUM_KEY_BUCKETS))
