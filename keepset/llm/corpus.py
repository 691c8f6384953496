"""Helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, transform

from keepset.plans.storage import ensure_min_partitions, materialize
from keepset.settings import overridden


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, to avoid name collisions with temporary columns."""
    return ensure_min_partitions(
        documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    )


def materialize_text_pass(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize the output of a Python UDF over the corpus text, using small Arrow batches.

    Each batch is copied several times in transit, outside of Spark-managed memory.
    """
    with overridden(
        df.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", "4m"
    ):
        return materialize(df, purpose)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with existing ones, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def let(value: Column, body) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often it is referenced."""
    return transform(array(value), lambda x: body(x))[0]
