import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keepset.llm.queries import read_table, repeated_passages
from keepset.llm.recompression import compute_window_anchors
from keepset.llm.substrings import remove_repeated_passages
from keepset.llm.words import Words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    sort_rows,
    random_words,
    read_table_rows,
    split_words,
)
from tests.support import collect_by_id, get_physical_plan, collect_sorted_tuples


def brute_force_dedup_substrings(rows, width):
    """Yield each row's ID, word count, removed word count and remaining words."""

    def sliding_windows(text):
        words = split_words(text)
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    min_id_by_window = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for window in sliding_windows(text):
            min_id_by_window.setdefault(window, doc_id)
    for doc_id, text in rows:
        doc_windows = sliding_windows(text) if doc_id is not None else []
        duplicate_starts = [
            start
            for start, window in enumerate(doc_windows)
            if min_id_by_window[window] < doc_id
        ]
        removed = {start + i for start in duplicate_starts for i in range(width)}
        words = split_words(text)
        yield doc_id, len(words), len(removed), [
            word for pos, word in enumerate(words) if pos not in removed
        ]


def compute_anchors(words, width):
    tokenized = Words.of(pa.array([" ".join(words)]))
    return compute_window_anchors(
        tokenized.hashes(), tokenized.window_starts(width), width
    ).tolist()


WORDS_STRATEGY = st.lists(st.sampled_from("aaabcdefg"), max_size=60)


@settings(deadline=None, max_examples=300)
@given(WORDS_STRATEGY, WORDS_STRATEGY.filter(len), WORDS_STRATEGY)
def test_window_anchor_is_independent_of_context(prefix, window, suffix):
    anchors = compute_anchors(prefix + window + suffix, len(window))
    assert [anchors[len(prefix)]] == compute_anchors(window, len(window))


def test_anchors_are_sparse_and_rarely_collide():
    anchors_a, anchors_b = (
        set(compute_anchors(random_words(seed, 20_000, vocabulary=50), 13))
        for seed in (0, 1)
    )
    assert (
        len(anchors_a) < 20_000 / 3
        and len(anchors_a & anchors_b) < len(anchors_a) / 100
    )


@pytest.mark.parametrize("width", [2, 13, 50])
def test_removed_words_match_brute_force(spark, configure, width):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    rng = random.Random(0)
    source = random_words(0, 30_000)

    def make_overlapping_text(seed):
        starts = [rng.randrange(300) for _ in range(3)]
        copied_words = [
            word
            for start in starts
            for word in source[start : start + width + rng.randint(-1, 3)]
        ]
        return " ".join(
            random_words(seed, 9) + copied_words + random_words(seed, 60, vocabulary=2)
        )

    rows = [
        (rng.randrange(-50, 150), make_overlapping_text(seed)) for seed in range(1, 120)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS * 2),
        *rows[:5],
        (None, rows[0][1]),
        (2**62, " ".join(source)),
    ]
    documents = make_corpus_df(spark, [(*row, 0) for row in rows], "variant int")
    result_rows = remove_repeated_passages(documents, width).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result_rows
    ]
    assert sort_rows(actual) == sort_rows(brute_force_dedup_substrings(rows, width))


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c"), (2, "é\na  b\tc\nd"), (3, None), (4, "a b c"), (5, "A b c")]
    documents = make_corpus_df(spark, rows)
    texts = collect_by_id(remove_repeated_passages(documents, 3), "text", "doc_id")
    assert texts == {1: "a b c", 2: "é\n\nd", 3: None, 4: "", 5: "A b c"}
    assert remove_repeated_passages(documents.limit(0)).count() == 0


def test_texts_are_shuffled_once(spark, data_dir, tmp_path, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    read_table(spark, data_dir, "documents").repartition(64).write.parquet(
        f"{tmp_path}/parts"
    )
    deduped_df = remove_repeated_passages(spark.read.parquet(f"{tmp_path}/parts"))
    deduped_df.collect()
    final_plan = get_physical_plan(deduped_df).split("Initial Plan")[0]
    assert final_plan.count("ReusedExchange") == 1


def test_repeated_passages_query_matches_brute_force(spark, larger_data_dir):
    rows = read_table_rows(larger_data_dir, "documents", "doc_id", "text")
    expected = [
        (*counts, hashlib.sha256(" ".join(words).encode()).hexdigest())
        for *counts, words in brute_force_dedup_substrings(rows, 13)
    ]
    assert collect_sorted_tuples(
        repeated_passages(spark, larger_data_dir)
    ) == sort_rows(expected)
