"""Command-line interface for the corpus operators: ``python -m keepset.llm COMMAND``.

Tables are read and written as Parquet, so one command's cleaned documents can be the next's input.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from keepset.llm.boilerplate import drop_boilerplate_lines
from keepset.llm.decontamination import drop_contaminated
from keepset.llm.fixity import audit_replicas, read_replicas
from keepset.llm.main_text import extract_main_text
from keepset.llm.minhash import MinHash
from keepset.llm.near_duplicates import drop_near_duplicates
from keepset.llm.packing import assemble_sequences, pack_pieces
from keepset.llm.pii import redact_personal_data, train_detector
from keepset.llm.pii_examples import generate_synthetic_examples
from keepset.llm.quality import DEFAULT_RULES, evaluate_quality, read_rules
from keepset.llm.secret_scan import SecretLedger
from keepset.llm.substrings import remove_repeated_passages
from keepset.llm.tokens import tokenize_pieces
from keepset.sources.folders import validate_no_path_overlap, validate_safe_to_overwrite
from keepset.sources.sinks import write_table


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"keepset.llm {args.command}")
    spark = builder.config("spark.ui.enabled", args.spark_ui).getOrCreate()
    try:
        validate_safe_to_overwrite(spark, args.output)
        write_table(args.run(spark, args), args.output)
    except ValueError as exc:
        parser.exit(2, f"{parser.prog} {args.command}: {exc}\n")


def _read_input(
    spark: SparkSession, args: argparse.Namespace, option: str = "input"
) -> DataFrame:
    validate_no_path_overlap(args.output, path := getattr(args, option))
    return spark.read.parquet(path)


def _extract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace the html of every page by the text of its article."""
    return extract_main_text(_read_input(spark, args)).drop("html")


def _filter_quality(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep the documents that break no quality rule."""
    documents = _read_input(spark, args).select(struct("*").alias("row"), "text")
    rules = read_rules(args.rules) if args.rules else DEFAULT_RULES
    return evaluate_quality(documents, rules).filter("kept").select("row.*")


def _dedup_lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Drop the lines that too many pages of one site have."""
    return drop_boilerplate_lines(
        _read_input(spark, args), args.host_column, args.max_ratio
    )


def _dedup_documents(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(_read_input(spark, args), MinHash(args.similarity))


def _dedup_passages(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Cut the passages that an earlier document has. Only ids and texts are carried over."""
    return remove_repeated_passages(_read_input(spark, args), args.window)


def _decontaminate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Drop the documents that repeat a passage of a benchmark."""
    return drop_contaminated(
        _read_input(spark, args), _read_input(spark, args, "benchmark")
    )


def _redact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace the personal data in every text by its kind."""
    documents = _read_input(spark, args).select(struct("*").alias("row"), "text")
    redacted_df = redact_personal_data(
        documents, train_detector(generate_synthetic_examples(documents))
    )
    return redacted_df.withColumn(
        "row", col("row").withField("text", redacted_df.redacted)
    ).select("row.*")


def _scan_secrets(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the texts that hold credentials, scanning only what the ledger has not seen."""
    validate_no_path_overlap(args.output, args.ledger)
    scan_results = SecretLedger(spark, args.ledger).scan(
        _read_input(spark, args), args.keys
    )
    return scan_results.filter("size(spans) > 0")


def _pack(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Tokenize documents and pack them into training sequences."""
    chunks = tokenize_pieces(
        _read_input(spark, args), args.capacity, args.end_id, args.tokenizer
    )
    return assemble_sequences(pack_pieces(chunks, args.capacity))


def _audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the damaged records in replicas of WARC archives, and where to repair them from."""
    validate_no_path_overlap(args.output, *args.replicas)
    archives = read_replicas(spark, {folder: folder for folder in args.replicas})
    return audit_replicas(archives, args.replicas)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="keepset.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name, handler, input_help="documents, with doc_id and text"):
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        if input_help:
            sub.add_argument("--input", required=True, help=input_help)
        sub.add_argument(
            "--output", required=True, help="folder to write; replaces earlier output"
        )
        sub.add_argument(
            "--spark-ui", action="store_true", help="serve Spark's web page"
        )
        return sub.add_argument

    add_command("extract", _extract, input_help="pages, with html")

    add_arg = add_command("filter-quality", _filter_quality)
    add_arg("--rules", help="a local CSV file of name,signal,at_least,at_most")

    add_arg = add_command("dedup-lines", _dedup_lines)
    add_arg("--host-column", default="source")
    add_arg(
        "--max-ratio",
        type=float,
        default=0.02,
        help="the share of a site's pages allowed a line",
    )

    add_arg = add_command("dedup-documents", _dedup_documents)
    add_arg(
        "--similarity",
        type=float,
        default=MinHash.threshold,
        help="of five-word shingles",
    )

    add_arg = add_command("dedup-passages", _dedup_passages)
    add_arg(
        "--window", type=int, default=13, help="the fewest words of a repeated passage"
    )

    add_arg = add_command("decontaminate", _decontaminate)
    add_arg("--benchmark", required=True, help="items, with item_id and text")

    add_command("redact", _redact)

    add_arg = add_command(
        "scan-secrets", _scan_secrets, input_help="all versions of all files, with text"
    )
    add_arg("--ledger", required=True, help="the folder that remembers earlier scans")
    add_arg(
        "--keys",
        nargs="+",
        default=["doc_id"],
        help="the columns that say where a text lies",
    )

    add_arg = add_command("pack", _pack)
    add_arg(
        "--tokenizer", required=True, help="a local file for the tokenizers library"
    )
    add_arg("--end-id", type=int, required=True, help="the token that ends a document")
    add_arg("--capacity", type=int, default=1024, help="tokens per sequence")

    add_arg = add_command("audit", _audit, input_help=None)
    add_arg(
        "--replicas",
        nargs="+",
        required=True,
        help="folders that should hold the same archives",
    )
    return parser
