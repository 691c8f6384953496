"""Predefined queries that run the corpus operators on a directory of Parquet tables.

Where an operator returns texts or arrays, its query reports their digests, which are cheap to
store and to compare between runs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    crc32,
    ifnull,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from keepset.llm.boilerplate import drop_boilerplate_lines
from keepset.llm.decontamination import find_contamination
from keepset.llm.main_text import extract_main_text
from keepset.llm.minhash import MinHash
from keepset.llm.near_duplicates import group_near_duplicates
from keepset.llm.packing import pack_pieces
from keepset.llm.pii import redact_personal_data, train_detector
from keepset.llm.pii_examples import generate_synthetic_examples
from keepset.llm.quality import evaluate_quality
from keepset.llm.secret_scan import BASE_RULES, SecretLedger
from keepset.llm.substrings import remove_repeated_passages
from keepset.llm.tokens import tokenize_pieces
from keepset.plans.storage import new_scratch_path, ensure_min_partitions


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def site_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in more than 2% of the documents from the same source."""
    cleaned_df = drop_boilerplate_lines(read_table(spark, data_dir, "documents"))
    return cleaned_df.select("doc_id", "source", "text", "n_lines", "n_dropped_lines")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for credentials, using a new ledger."""
    ledger = SecretLedger(spark, new_scratch_path(spark, "secret-ledger"))
    findings_df = ledger.scan(read_table(spark, data_dir, "documents"))
    kinds = [rule.kind for rule in BASE_RULES]
    return _build_span_report(
        findings_df, F.filter("spans", lambda span: span["kind"].isin(kinds)), kinds
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text counts and the failed quality rules for each document."""
    return evaluate_quality(
        ensure_min_partitions(read_table(spark, data_dir, "documents"))
    ).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "arrays_overlap(failed_rules, array('too_short', 'repeated_phrases')) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 1,024-token sequences."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def packing_layout(documents: DataFrame) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with their checksum."""
    pieces_df = tokenize_pieces(documents)
    return pack_pieces(pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at an 85% similarity threshold on five-word shingles."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(threshold=0.85)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages that occur in earlier documents, and hash the remaining text."""
    deduplicated_df = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    normalized_text = trim(
        regexp_replace(ifnull("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduplicated_df.withColumn("kept_sha256", sha2(normalized_text, 256)).drop(
        "text"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 10-gram overlap with the benchmark items."""
    documents = read_table(spark, data_dir, "documents")
    contamination_df = find_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    )
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = extract_main_text(
        ensure_min_partitions(read_table(spark, data_dir, "pages"))
    )
    return extracted_df.select("page_id", "url", "text", "n_chars")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document, using a detector trained on synthetic examples."""
    documents = read_table(spark, data_dir, "documents")
    findings_df = redact_personal_data(
        ensure_min_partitions(documents),
        train_detector(generate_synthetic_examples(documents)),
    )
    strict_spans = F.filter("spans", lambda span: span["certain"])
    return _build_span_report(
        findings_df, strict_spans, ["email", "ip", "card", "phone"]
    )


def _build_span_report(
    findings_df: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    """Return per-kind counts and a digest of ``base_spans``, plus all spans as a string."""

    def serialize_spans(col_name: str) -> Column:
        parts = transform(
            col_name, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")

    return findings_df.select("doc_id", "spans", base_spans.alias("base")).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(serialize_spans("base"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )
