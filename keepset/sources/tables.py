"""Read tables and workloads from CSV with a header, or Parquet if the path ends in ``.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, regexp_count

from keepset.functions.text import quoted
from keepset.operators.features import normalize_table
from keepset.schema import validate_feature_names, feature_columns

# The two supported sets of workload column names.
WORKLOAD_HEADERS = (("q_id", "conds"), ("query_id", "conditions"))


def is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def is_splittable(encoding: str) -> bool:
    """Return whether the encoding has single-byte newlines, so files can be split across tasks."""
    return not encoding.upper().startswith(("UTF-16", "UTF-32"))


def _read_file(
    spark: SparkSession, path: str, encoding: str, multi_line: bool
) -> DataFrame:
    if is_parquet(path):
        return spark.read.parquet(path)
    multi_line = multi_line or not is_splittable(encoding)
    df = spark.read.csv(
        path,
        header=True,
        enforceSchema=False,
        escape='"',
        encoding=encoding,
        multiLine=multi_line,
    )
    return df.toDF(*(name.strip() for name in df.columns))


def read_table(
    spark: SparkSession, path: str, encoding: str = "UTF-8", text_ids: bool = False
) -> DataFrame:
    """Read a table, generating ``row_id`` if absent and casting every other column to double.

    Ids are cast to integers so that ties sort numerically; a non-integer id fails the first scan.
    With ``text_ids``, ids keep their stored type.
    """
    df = _read_file(spark, path, encoding, multi_line=False)
    df = df.toDF(
        *("row_id" if name.lower() == "row_id" else name for name in df.columns)
    )
    if not text_ids and dict(df.dtypes).get("row_id", "bigint") != "bigint":
        error_expr = "raise_error(concat('row_id is not an integer: ', coalesce(string(row_id), '')))"
        df = df.withColumn(
            "row_id", expr(f"coalesce(try_cast(row_id AS BIGINT), {error_expr})")
        )
    return normalize_table(df)


def read_feature_names(
    spark: SparkSession, path: str, encoding: str = "UTF-8"
) -> list[str]:
    """Return the feature names from a table's header without scanning its rows."""
    df = _read_file(spark, path, encoding, multi_line=False)
    validate_feature_names(df)
    return feature_columns(df)


def read_workload(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read a workload as ``q_id, conds``. Non-integer ids become null.

    A large CSV file is split across tasks unless it has line breaks inside quoted fields.
    """
    multi_line = not is_parquet(path) and _has_unbalanced_quotes(spark, path)
    return normalize_workload(_read_file(spark, path, encoding, multi_line))


def _has_unbalanced_quotes(spark: SparkSession, path: str) -> bool:
    return (
        not spark.read.text(path)
        .filter(regexp_count("value", lit('"')) % 2 == 1)
        .isEmpty()
    )


def normalize_workload(df: DataFrame) -> DataFrame:
    """Normalize either supported workload schema to ``q_id, conds``."""
    column_names = {name.lower() for name in df.columns}
    for id_col, conds_col in WORKLOAD_HEADERS:
        if {id_col, conds_col} <= column_names:
            return df.selectExpr(
                f"try_cast({quoted(id_col)} AS BIGINT) AS q_id",
                f"string({quoted(conds_col)}) AS conds",
            )
    expected = " or ".join(",".join(header) for header in WORKLOAD_HEADERS)
    raise ValueError(
        f"a workload needs the columns {expected}, not {','.join(df.columns)}"
    )
