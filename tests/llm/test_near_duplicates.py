import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from keepset.llm import near_duplicates
from keepset.llm.components import connected_components
from keepset.llm.minhash import MinHash
from keepset.llm.near_duplicates import group_near_duplicates
from keepset.llm.queries import near_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_corpus_df,
    sort_rows,
    random_words,
    read_table_rows,
    split_words,
)
from tests.support import make_df, collect_sorted_tuples


def shingles_of(text):
    words = tuple(split_words(ascii_lower(text)))
    return {words[start : start + 5] for start in range(max(len(words) - 4, 1))} - {()}


def brute_force_near_duplicates(rows, threshold_pct):
    shingle_sets = [shingles_of(text) for _, text in rows]
    group_ids, inverted_index = {doc_id: doc_id for doc_id, _ in rows}, defaultdict(
        list
    )
    for row_idx, (doc_id, _) in enumerate(rows):
        shingles = shingle_sets[row_idx] if doc_id is not None else set()
        for other_idx, n_shared in Counter(
            n for shingle in shingles for n in inverted_index[shingle]
        ).items():
            if 100 * n_shared >= threshold_pct * len(
                shingles | shingle_sets[other_idx]
            ):
                low, high = sorted([group_ids[doc_id], group_ids[rows[other_idx][0]]])
                group_ids = {
                    key: low if value == high else value
                    for key, value in group_ids.items()
                }
        for shingle in shingles:
            inverted_index[shingle].append(row_idx)
    return sort_rows(
        (i, len(shingles), group_ids[i], group_ids[i] == i)
        for (i, _), shingles in zip(rows, shingle_sets)
    )


def mutate_words(words, seed, n_edits):
    rng, words = random.Random(seed), list(words)
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{seed}"
    return " ".join(words)


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    base = random_words(0, 104)
    long_text = random_words(1, 60_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (30, " ".join(base)),
        (31, " ".join(base[:89]).upper()),
        (32, " ".join(base[16:])),
        *(
            (90 - start, " ".join(long_text[start : start + 44]))
            for start in range(0, 40, 2)
        ),
        (100, " ".join(long_text)),
        (101, mutate_words(long_text, 0, 500)),
        *[(None, "one"), (110, "twice"), (110, "other text"), (111, "Other\ntext")] * 2,
    ]
    documents = make_corpus_df(spark, [(*row, 0) for row in rows], "component_id int")
    actual = collect_sorted_tuples(group_near_duplicates(documents, MinHash(0.85)))
    assert actual == brute_force_near_duplicates(rows, 85)
    assert {(31, 85, 30, False), (32, 84, 32, True), (90, 40, 52, False)} <= set(actual)


def test_oversized_lsh_buckets_do_not_lose_matches(spark, both_plans):
    base = random_words(0, 100)
    near_threshold = [mutate_words(base, seed, 1 + seed % 3) for seed in range(150)]
    templated = [
        " ".join(random_words(1, 60) + random_words(n // 2 + 2, 25) + [f"end{n}"])
        for n in range(80)
    ]
    texts = random.Random(0).sample(near_threshold + templated, 230)
    rows = list(enumerate(texts))
    assert collect_sorted_tuples(
        group_near_duplicates(make_corpus_df(spark, rows), block=8)
    ) == brute_force_near_duplicates(rows, 80)


def test_pages_sharing_a_template_skip_pairwise_comparison(spark, monkeypatch):
    def spy(blocked_df, *args):
        compared_ids.update(row.doc_id for row in blocked_df.collect())
        return original_compare(blocked_df, *args)

    compared_ids = set()
    original_compare = near_duplicates._close_across_components
    monkeypatch.setattr(near_duplicates, "_close_across_components", spy)
    rows = [
        (n, " ".join(random_words(0, 70) + random_words(n + 1, 30)))
        for n in range(1500)
    ]
    result_df = group_near_duplicates(make_corpus_df(spark, rows), block=1)
    assert (
        result_df.filter("kept").count() == len(rows)
        and len(compared_ids) < len(rows) / 20
    )


def test_handles_empty_input(spark):
    assert group_near_duplicates(make_corpus_df(spark, [])).count() == 0


@pytest.mark.parametrize("n_edits", [2, 8])
def test_odd_sketches_estimate_high_jaccard_similarity(n_edits):
    minhash, errors = MinHash(), []
    for seed in range(60):
        texts = [
            " ".join(random_words(seed, 400)),
            mutate_words(random_words(seed, 400), seed, n_edits),
        ]
        sketch_a, sketch_b = minhash.odd_sketches(
            minhash.signatures(*minhash.shingle_sets(pa.array(texts)))
        )
        shingles_a, shingles_b = map(shingles_of, texts)
        distance = int(np.bitwise_count(sketch_a ^ sketch_b).sum())
        errors.append(
            minhash.estimate(distance)
            - len(shingles_a & shingles_b) / len(shingles_a | shingles_b)
        )
        assert distance <= minhash.max_distance
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.035


def test_connected_components_on_long_random_path(spark):
    path = random.Random(0).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [(501, 500)] * 2
    components_df = connected_components(
        make_df(spark, edges, "doc_id bigint, parent bigint")
    )
    assert collect_sorted_tuples(components_df) == sort_rows(
        [*((node, 0) for node in range(1, 300)), (501, 500)]
    )


def test_near_duplicate_groups_query_matches_brute_force(spark, larger_data_dir):
    rows = read_table_rows(larger_data_dir, "documents", "doc_id", "text")
    assert collect_sorted_tuples(
        near_duplicate_groups(spark, larger_data_dir)
    ) == brute_force_near_duplicates(rows, 85)
