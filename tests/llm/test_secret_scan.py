import hashlib
import re

import pytest

from keepset.llm.queries import secret_findings
from keepset.llm.secret_scan import BASE_RULES, SecretLedger, SecretRule
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    sort_rows,
    random_words,
    read_table_rows,
)
from tests.support import make_df, collect_sorted_tuples

# All credentials in this file are fake test data.
ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
TRICKY_TEXTS = [
    f"😀é PassWord : 'abc.def' {ACCESS_KEY}, AKIA123 {ACCESS_KEY[:-1]}",
    'token=token = abcdefgh; secret=abcde; API_KEY=abcdef, apikey"="a+b/c=d',
    f"token={'ab12' * 6} {'f' * 23} {'0' * 24}G{'0' * 24} toKen=abcdefg",
    "passwd=madeup " * 5000,
]


def brute_force_spans(text):
    key_names = "password|passwd|secret|token|api_?key"
    rules = [
        (
            "assign",
            f"""(?ai)({key_names})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture
def ledger(spark, tmp_path):
    return SecretLedger(spark, str(tmp_path / "ledger"))


def test_spans_match_brute_force_on_edge_case_and_duplicate_rows(spark, ledger):
    rows = [
        *enumerate(EDGE_CASE_TEXTS + TRICKY_TEXTS),
        *[(None, TRICKY_TEXTS[0]), (1, ACCESS_KEY)] * 2,
    ]
    documents = make_corpus_df(
        spark, [(*row, "x", "y") for row in rows], "blob string", "rules string"
    )
    findings = ledger.scan(documents, rules=BASE_RULES).collect()
    assert sort_rows(
        (row.doc_id, [*map(tuple, row.spans)]) for row in findings
    ) == sort_rows((doc_id, brute_force_spans(text)) for doc_id, text in rows)


def test_scans_only_new_blob_rule_pairs(spark, ledger):
    def scan(rows, rules):
        versions_df = make_df(spark, rows, "path string, commit int, text string")
        findings_df = ledger.scan(versions_df, ["path", "commit"], rules)
        n_pairs = ledger.entries().selectExpr("explode(rules)").count()
        return (
            collect_sorted_tuples(findings_df.select("path", "commit", "spans.kind")),
            n_pairs,
        )

    old_rule = SecretRule("pin", r"pin \d{4}")
    new_rule = SecretRule("pin", r"pin \d{6}")
    history = [("a", 1, f"{ACCESS_KEY} pin 1234"), ("a", 2, "clean")]
    assert scan(history, [*BASE_RULES, old_rule]) == (
        [("a", 1, ["access", "pin"]), ("a", 2, [])],
        8,
    )

    history += [("c", 3, history[0][2]), ("b", 3, "pin 123456")]
    findings, n_pairs = scan(history, [*BASE_RULES, old_rule])
    assert ("c", 3, ["access", "pin"]) in findings and n_pairs == 8 + 4

    findings, n_pairs = scan(history, [*BASE_RULES, new_rule])
    assert findings == [
        ("a", 1, ["access"]),
        ("a", 2, []),
        ("b", 3, ["pin"]),
        ("c", 3, ["access"]),
    ]
    assert n_pairs == 12 + 3


def test_incremental_scan_does_not_shuffle_already_scanned_texts(
    spark, ledger, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    history = [(i, " ".join(random_words(i, 3000))) for i in range(200)]
    jvm_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes():
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorList(True).head().totalShuffleWrite()

    def measure_shuffle_bytes(rows):
        bytes_before = get_total_shuffle_bytes()
        assert len(ledger.scan(make_corpus_df(spark, rows)).collect()) == len(rows)
        return get_total_shuffle_bytes() - bytes_before

    assert measure_shuffle_bytes(history) > 10 * measure_shuffle_bytes(
        [*history, (200, ACCESS_KEY)]
    )


def test_detects_additional_secret_formats_and_handles_empty_input(spark, ledger):
    texts_by_kind = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nMADEUP==\n-----END RSA PRIVATE KEY-----",
        "github_token": "ghp_" + "x" * 36,
        "slack_token": "xoxb-" + "x" * 20,
        "web_token": ".".join(["eyJ" + "x" * 16] * 3),
        "url_password": "postgres://user:madeup@db.example.org",
    }
    documents = make_corpus_df(spark, list(enumerate(texts_by_kind.values())))
    assert ledger.scan(documents.limit(0)).count() == 0
    findings_df = ledger.scan(documents).select("doc_id", "spans.kind")
    assert collect_sorted_tuples(findings_df) == [
        (doc_id, [kind]) for doc_id, kind in enumerate(texts_by_kind)
    ]


def test_secret_findings_query_matches_brute_force(spark, larger_data_dir):
    expected = []
    for doc_id, text in read_table_rows(larger_data_dir, "documents", "doc_id", "text"):
        spans = brute_force_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [[span[0] for span in spans].count(rule.kind) for rule in BASE_RULES]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert collect_sorted_tuples(secret_findings(spark, larger_data_dir)) == sort_rows(
        expected
    )
