import re
from collections import Counter

import pytest

from keepset.llm.quality import QualityRule, evaluate_quality
from keepset.llm.queries import quality_verdicts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    sort_rows,
    random_words,
    read_table_rows,
    split_words,
)
from tests.support import collect_by_id, get_physical_plan, collect_sorted_tuples

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
HIGH_QUALITY_TEXT = " ".join(f"the {word}x" for word in random_words(0, 40)) + "."


def brute_force_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    n_dup_lines = len(lines) - len(set(lines))
    return len(words), sum(map(len, words)), len(symbols), n_dup_lines, len(repeated)


def test_counts_match_brute_force_on_edge_case_duplicate_and_long_rows(spark):
    long_text = " ".join(random_words(1, 100_000, vocabulary=60))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "a a a a <#>"),
        (20, long_text),
    ]
    counts_df = evaluate_quality(make_corpus_df(spark, rows)).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert collect_sorted_tuples(counts_df) == sort_rows(
        (doc_id, *brute_force_counts(text)) for doc_id, text in rows
    )


def test_each_rule_flags_only_its_target_text(spark):
    words = HIGH_QUALITY_TEXT.split()
    texts_by_rule = {
        "too_short": " ".join(words[:49]),
        "repeated_phrases": f"{HIGH_QUALITY_TEXT} {HIGH_QUALITY_TEXT}",
        "odd_word_length": HIGH_QUALITY_TEXT.replace("x", "x" * 30),
        "many_symbols": HIGH_QUALITY_TEXT.replace("x", "x#"),
        "shouting": HIGH_QUALITY_TEXT.upper(),
        "few_real_words": HIGH_QUALITY_TEXT.replace("w", "").replace("x", ""),
        "few_stop_words": HIGH_QUALITY_TEXT.replace("the", "thy"),
        "repeated_lines": HIGH_QUALITY_TEXT + "\nagain" * 4,
        "only_bullets": re.sub(r"the (\S+)", r"\n- the \1 and \1", HIGH_QUALITY_TEXT),
        "cut_off_lines": HIGH_QUALITY_TEXT.replace("x ", "x...\n"),
    }
    result_df = evaluate_quality(
        make_corpus_df(
            spark, [*enumerate(texts_by_rule.values()), (-1, " ".join(words[:50]))]
        )
    )
    expected = {-1: []} | {doc_id: [name] for doc_id, name in enumerate(texts_by_rule)}
    assert collect_by_id(result_df, "failed_rules", "doc_id") == expected


def test_custom_rules_and_column_name_collisions(spark):
    documents = make_corpus_df(
        spark, [(1, "och så", "mine", "old")], "quality string", "kept string"
    )
    result_df = evaluate_quality(
        documents,
        [QualityRule("plain", "stop_word_ratio", 0.5, 0.5)],
        stop_words=["och"],
    )
    assert collect_sorted_tuples(result_df.select("quality", "kept")) == [
        ("mine", True)
    ]
    assert evaluate_quality(documents.limit(0), rules=[]).count() == 0
    with pytest.raises(ValueError, match="typo"):
        evaluate_quality(documents, [QualityRule("typo", "n_wrods", 1)])


def test_plan_has_no_python_udf_or_shuffle(spark, data_dir):
    plan = get_physical_plan(
        evaluate_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )
    assert not re.search("Python|Arrow|Exchange|Generate", plan)


def test_quality_verdicts_query_matches_brute_force_and_labels(spark, larger_data_dir):
    rows_by_id = {
        row.doc_id: row for row in quality_verdicts(spark, larger_data_dir).collect()
    }
    for doc_id, text in read_table_rows(larger_data_dir, "documents", "doc_id", "text"):
        row = rows_by_id[doc_id]
        assert tuple(row[name] for name in COUNT_COLUMNS) == brute_force_counts(text)
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.kept and row.base_failed)
    labels = read_table_rows(larger_data_dir, "labels", "doc_id", "quality")
    label_matches = [
        rows_by_id[i].kept == quality
        for i, quality in labels
        if not rows_by_id[i].base_failed
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)
