"""Directory utilities for any Hadoop-compatible file system."""

import posixpath
import re

from pyspark.sql import SparkSession

# Files and directories left by a completed or interrupted Spark write.
_SPARK_OUTPUT_GLOB = "{_SUCCESS,_temporary,.spark-staging-*,.*.crc,part-*,folder=*}"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``Path`` and its ``FileSystem``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())


def _glob(spark: SparkSession, pattern: str):
    hadoop_path, fs = _resolve_hadoop_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, including the scheme and host that Spark resolves."""
    hadoop_path, fs = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_folder_size(spark: SparkSession, path: str) -> int:
    hadoop_path, fs = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in a directory's absolute path."""
    statuses = _glob(spark, path)
    if not statuses:
        raise ValueError(f"the folder {path} does not exist")
    return statuses[0].getPath().depth()


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    statuses = _glob(spark, f"{_escape_glob(path)}/*")
    return [status.getPath().getName() for status in statuses if status.isDirectory()]


def list_completed_outputs(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the subdirectories that contain a ``_SUCCESS`` marker."""
    markers = _glob(spark, f"{path}/*/_SUCCESS")
    return [marker.getPath().getParent().getName() for marker in markers]


def validate_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Reject a path containing anything but previous output, to prevent accidental data loss."""
    escaped_path = _escape_glob(path)
    statuses = _glob(spark, escaped_path)
    if not statuses:
        return
    n_unexpected = len(_glob(spark, f"{escaped_path}/*")) - len(
        _glob(spark, f"{escaped_path}/{_SPARK_OUTPUT_GLOB}")
    )
    if statuses[0].isFile() or n_unexpected:
        raise ValueError(f"{path} exists and is not the output of an earlier run")


def validate_no_path_overlap(output: str, *inputs: str) -> None:
    """Reject an output path that equals or contains an input path. Compares path strings only."""
    for input_path in inputs:
        if f"{posixpath.abspath(input_path)}/".startswith(
            f"{posixpath.abspath(output)}/"
        ):
            raise ValueError(f"the output {output!r} would replace {input_path!r}")
