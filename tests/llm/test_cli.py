import os
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from keepset.llm.cli import main
from keepset.llm.warc import write_archives
from tests.llm.corpora import random_words
from tests.support import make_df

# The email address and password are fake test data.
SENSITIVE_TEXT = "write to nobody@example.org with password=madeup123"
ESSAY = " ".join(random_words(1, 40))
QUESTION = " ".join(random_words(2, 12))


@pytest.fixture
def table(tmp_path):
    def write_table(name, **columns):
        pq.write_table(pa.table(columns), path := tmp_path / f"{name}.parquet")
        return path

    return write_table


@pytest.fixture
def run(spark, tmp_path):
    def run_command(name, *options):
        main([name, *map(str, options), "--output", str(output := tmp_path / name)])
        return output

    return run_command


def column(path, name):
    return sorted(pq.read_table(path)[name].to_pylist())


def test_commands_can_be_chained(table, run, tmp_path):
    texts = [
        f"Menu\n{ESSAY}",
        f"Menu\n{QUESTION}",
        f"Menu\n{SENSITIVE_TEXT} {ESSAY}",
        "too short",
    ]
    docs = table("documents", doc_id=[1, 2, 3, 4], text=texts, site=["a"] * 4)
    (rules := tmp_path / "rules.csv").write_text(
        "name,signal,at_least,at_most\ntiny,n_words,3,\n"
    )
    benchmark = table("benchmark", item_id=[1], text=[QUESTION])

    docs = run("filter-quality", "--input", docs, "--rules", rules)
    docs = run("dedup-lines", "--input", docs, "--host-column", "site")
    docs = run("decontaminate", "--input", docs, "--benchmark", benchmark)
    docs = run("dedup-passages", "--input", docs)
    docs = run("redact", "--input", docs)
    assert column(docs, "text") == [ESSAY, "write to [EMAIL] with password=madeup123 "]

    secrets = run("scan-secrets", "--input", docs, "--ledger", tmp_path / "ledger")
    assert column(secrets, "doc_id") == [3]
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    sequences = run(
        "pack", "--input", docs, "--tokenizer", tokenizer, "--end-id", 50256
    )
    assert [sorted(ids) for ids in column(sequences, "doc_ids")] == [[1, 3]]


def test_pages_with_same_article_are_deduplicated(table, run):
    pages = [
        f"<nav>{menu}</nav><article><p>{ESSAY}.</p></article>"
        for menu in ("Home", "Start")
    ]
    articles = run("extract", "--input", table("pages", doc_id=[7, 5], html=pages))
    deduped = run("dedup-documents", "--input", articles)
    assert (column(deduped, "doc_id"), column(deduped, "text")) == ([5], [f"{ESSAY}."])


def test_audit_reports_replica_to_repair_from(spark, run, tmp_path):
    pages = make_df(
        spark,
        [(1, "http://example.org", ESSAY)],
        "page_id int, url string, html string",
    )
    write_archives(
        pages, str(intact_dir := tmp_path / "whole"), datetime(2025, 1, 1, tzinfo=UTC)
    )
    (truncated_dir := tmp_path / "cut").mkdir()
    for archive in intact_dir.iterdir():
        (truncated_dir / archive.name).write_bytes(
            archive.read_bytes()[:-20]
        )  # Simulate corruption.
    report = run("audit", "--replicas", intact_dir, truncated_dir)
    assert (column(report, "replica"), column(report, "repair_from")) == (
        [str(truncated_dir)],
        [str(intact_dir)],
    )


def test_invalid_arguments_are_rejected_before_writing_output(
    table, run, tmp_path, capsys
):
    cleaned = run(
        "filter-quality", "--input", table("documents", text=[f"the {ESSAY}"])
    )
    (rules := tmp_path / "rules.csv").write_text("signal,limit\nn_words,3\n")
    files_before = sorted(cleaned.iterdir())
    for options in [(cleaned,), (tmp_path / "documents.parquet", "--rules", rules)]:
        with pytest.raises(SystemExit):
            run("filter-quality", "--input", *options)
    errors = capsys.readouterr().err
    assert "would replace" in errors and "four columns" in errors
    assert sorted(cleaned.iterdir()) == files_before
