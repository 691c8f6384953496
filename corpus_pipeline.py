"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its
result is written as Parquet under ``spark.checkpoint.dir`` and read back, so losing an executor
never recomputes an earlier stage. All stages but the last preserve their input columns, regardless
of column names, and every stage returns an empty result for empty input.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, struct, when

from keepset.llm.boilerplate import drop_boilerplate_lines
from keepset.llm.decontamination import drop_contaminated
from keepset.llm.near_duplicates import drop_near_duplicates
from keepset.llm.quality import evaluate_quality
from keepset.llm.queries import packing_layout, read_table
from keepset.plans.storage import (
    eager_shuffle_cleanup,
    ensure_min_partitions,
    materialize,
)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    evaluated_df = evaluate_quality(
        _with_row_struct(ensure_min_partitions(docs), "text")
    )
    # A filter would be pushed below the repartition, moving all the rule evaluation with it.
    return evaluated_df.select(inline(when(col("kept"), array("row"))))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated within a source and recompute ``n_chars``. No documents are dropped."""
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", length("text").cast("long"))
    stripped_df = drop_boilerplate_lines(
        _with_row_struct(docs, "doc_id", "text", "source")
    )
    return stripped_df.select(row.alias("row")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id per near-duplicate cluster.

    Documents are linked at a five-word shingle similarity threshold of 0.8. Documents with no id or
    no words are never linked.
    """
    return drop_near_duplicates(_with_row_struct(docs, "doc_id", "text")).select(
        "row.*"
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with any item in the ``benchmark`` table."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(
        _with_row_struct(docs, "doc_id", "text"), benchmark_df
    ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1,024-token sequences. Null text contributes only the end token."""
    return packing_layout(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    with eager_shuffle_cleanup(spark):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _with_row_struct(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select an operator's required columns, preserving the full input in a ``row`` struct."""
    return docs.select(struct("*").alias("row"), *required_cols)
