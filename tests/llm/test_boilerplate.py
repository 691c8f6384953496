import string
from collections import Counter

from keepset.llm.boilerplate import drop_boilerplate_lines, extract_host
from keepset.llm.queries import site_line_dedup
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    sort_rows,
    read_table_rows,
)
from tests.support import collect_sorted_tuples


def brute_force_remove_boilerplate(rows, max_ratio, min_pages):
    def split_lines(text):
        return [] if text is None else text.split("\n")

    def trim(line):
        return line.strip(string.whitespace)

    pages_per_host = Counter(host for _, _, host in rows)
    distinct_lines = (
        (host, set(map(trim, split_lines(text)))) for _, text, host in rows
    )
    line_counts = Counter(
        (host, line) for host, lines in distinct_lines for line in lines
    )
    for doc_id, text, host in rows:
        lines, threshold = split_lines(text), max(
            min_pages - 1, max_ratio * pages_per_host[host]
        )
        retained_lines = [
            line
            for line in lines
            if not trim(line) or line_counts[host, trim(line)] <= threshold
        ]
        yield doc_id, text and "\n".join(retained_lines), host, len(lines), len(
            lines
        ) - len(retained_lines)


def test_boilerplate_is_detected_per_site(spark, both_plans):
    long_text = "\n".join(f"row {number}" for number in range(20_000))
    rows = [
        *(
            (i, f" menu\r\n\nbody {i}\nmenu" + "\ntie" * (i < 5), "big")
            for i in range(20)
        ),
        *(
            (20 + i, f"menu\nown {i}" if i < 2 else f"own {i}", "other")
            for i in range(4)
        ),
        *((30 + i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)),
        *[(None, "one\nagain", None)] * 5,
        *[
            (7, long_text, "long"),
            (7, long_text, "long"),
            (7, f"first\n{long_text}", "long"),
        ],
    ]
    cleaned_df = drop_boilerplate_lines(
        make_corpus_df(spark, rows, "source string"), max_ratio=0.25
    )
    actual = collect_sorted_tuples(cleaned_df)
    assert actual == sort_rows(brute_force_remove_boilerplate(rows, 0.25, 3))
    assert (0, "\nbody 0\ntie", "big", 5, 2) in actual
    assert (7, "first", "long", 20_001, 20_000) in actual


def test_handles_url_hosts_column_name_collisions_and_empty_input(spark):
    urls = [
        "https://WWW.Example.org/a",
        "http://example.org:80/b",
        "http://example.org",
        "no url",
    ]
    rows = [(i, f"top\n{i}", url, "p", "l", -1) for i, url in enumerate(urls)]
    pages_df = make_corpus_df(
        spark, rows, "url string", "page string", "lines string", "n_lines int"
    )
    cleaned_df = drop_boilerplate_lines(pages_df, extract_host("url"))
    expected_texts = ["0", "1", "2", "top\n3"]
    assert collect_sorted_tuples(
        cleaned_df.select("text", "page", "lines", "n_lines")
    ) == [(text, "p", "l", 2) for text in expected_texts]
    assert drop_boilerplate_lines(pages_df.limit(0), "url").count() == 0


def test_site_line_dedup_matches_brute_force(spark, data_dir):
    rows = read_table_rows(data_dir, "documents", "doc_id", "text", "source")
    actual_df = site_line_dedup(spark, data_dir)
    actual_df = actual_df.select(
        "doc_id", "text", "source", "n_lines", "n_dropped_lines"
    )
    assert collect_sorted_tuples(actual_df) == sort_rows(
        brute_force_remove_boilerplate(rows, 0.02, 3)
    )
