import hashlib
import re
from collections import defaultdict

import pytest

from keepset.llm.decontamination import drop_contaminated, find_contamination
from keepset.llm.queries import benchmark_overlap
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_corpus_df,
    sort_rows,
    random_words,
    read_table_rows,
)
from tests.support import make_df, collect_sorted_tuples


def brute_force_contamination(documents, items, window=10):
    """Yield each document's ID, word count, matched word positions and matched item IDs."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", ascii_lower(text)))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window, 0) + 1 if words else 0):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    for doc_id, text in documents:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for width in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - width + 1):
                if ids := item_ids_by_ngram.get(words[start : start + width]):
                    hit_positions.update(range(start, start + width))
                    matched_ids |= ids - {None}
        yield doc_id, len(words), sorted(hit_positions), sorted(matched_ids)


def make_benchmark_df(spark, items):
    return make_df(spark, items, "item_id bigint, text string")


def assert_matches_brute_force(spark, documents, items, **options):
    corpus_df = make_corpus_df(
        spark, [(*row, "x") for row in documents], "seeds string"
    )
    result_rows = find_contamination(
        corpus_df, make_benchmark_df(spark, items), **options
    ).collect()
    hits = [
        [pos for start, end in row.spans for pos in range(start, end)]
        for row in result_rows
    ]
    actual = [
        (row.doc_id, row.n_words, hit, row.item_ids)
        for row, hit in zip(result_rows, hits)
    ]
    assert sort_rows(actual) == sort_rows(
        brute_force_contamination(documents, items, options.get("window", 10))
    )
    assert [(row.n_hit, row.contaminated) for row in result_rows] == [
        (len(h), bool(h)) for h in hits
    ]


def test_matches_full_windows_and_ignores_shorter_overlaps(spark, both_plans):
    item_words = random_words(0, 30)
    items = [(1, " ".join(item_words)), (2, "One, two"), (2, "HO " * 12)]
    items += [(None, "漢字"), (3, None), (4, "?")]
    documents = [
        *(
            (i, "-".join(random_words(i + 1, i) + item_words[i : i + 10]).upper())
            for i in range(21)
        ),
        *(
            (30 + i, " ".join(item_words[i : i + 9] + ["gap"] + item_words[i + 9 :]))
            for i in range(21)
        ),
        *((None, text) for text in EDGE_CASE_TEXTS * 2),
        (1, " ".join(random_words(99, 100_000) + item_words)),
    ]
    assert_matches_brute_force(spark, documents, items)


@pytest.mark.parametrize("window, gram, filter_bits", [(10, 6, 6), (7, 2, 20)])
def test_repetitive_texts_with_many_ties(spark, window, gram, filter_bits):
    items = [
        (seed, " ".join(random_words(seed, 5 + 2 * seed, vocabulary=2)))
        for seed in range(8)
    ]
    documents = [
        (seed, " ".join(random_words(seed, seed % 50, vocabulary=2)))
        for seed in range(10, 150)
    ]
    assert_matches_brute_force(
        spark, documents, items, window=window, gram=gram, filter_bits=filter_bits
    )


def test_common_phrase_does_not_cause_join_explosion(spark):
    # Joining every occurrence of the phrase to every item would produce over a billion rows.
    phrase = "which of the following statements is true about the"
    items = [(i, f"{phrase} topic{i}") for i in range(30_000)]
    documents = [(i, f"{phrase} weather " * 40) for i in range(1000)]
    assert_matches_brute_force(
        spark, [*documents, (1000, f"So {phrase} topic7?")], items
    )


def test_handles_empty_inputs_and_drops_only_contaminated_rows(spark):
    assert_matches_brute_force(spark, [(1, "some words")], [])
    assert_matches_brute_force(spark, [], [(1, "some words")])
    rows = [
        (None, "a leak", "x"),
        (None, "fine", "y"),
        (1, "leak", "z"),
        (1, None, "w"),
    ]
    documents = make_corpus_df(spark, rows, "document string")
    clean_df = drop_contaminated(documents, make_benchmark_df(spark, [(1, "leak")]))
    assert collect_sorted_tuples(clean_df) == sort_rows(rows[1::2])


def test_benchmark_overlap_query_matches_brute_force(spark, larger_data_dir):
    documents = read_table_rows(larger_data_dir, "documents", "doc_id", "text")
    items = read_table_rows(larger_data_dir, "benchmark", "item_id", "text")
    expected = []
    for doc_id, n_words, hit_positions, ids in brute_force_contamination(
        documents, items
    ):
        digest = hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()
        expected.append(
            (doc_id, n_words, len(hit_positions), len(ids), digest, bool(hit_positions))
        )
    assert any(row[-1] for row in expected)
    assert collect_sorted_tuples(
        benchmark_overlap(spark, larger_data_dir)
    ) == sort_rows(expected)
