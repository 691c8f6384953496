import math
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keepset.llm.packing import assemble_sequences, pack_pieces
from keepset.llm.packing_plan import best_fit_decreasing, plan_sequences
from keepset.llm.queries import packed_pieces
from keepset.llm.tokens import DEFAULT_TOKENIZER, tokenize_pieces
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    sort_rows,
    read_table_rows,
)
from tests.support import make_df, collect_sorted_tuples


def tokenizer_path(name=DEFAULT_TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def brute_force_pieces(rows, capacity, tokenizer_name=DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = sorted(range(len(ids), 0, -capacity))
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece, start, end - start, ids[start:end].tobytes()


def collect_validated_sequences(packed_rows, capacity):
    """Return each sequence's pieces in offset order, asserting they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, total = accumulate((row.length for row in pieces), initial=0)
        assert [row.offset for row in pieces] == offsets and total <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


def count_sequences(patterns):
    return sum(pattern.repeats for pattern in patterns)


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(0, 5) | st.integers(0, 10**12)))
def test_plan_assigns_every_piece_exactly_once(counts):
    assigned_counts = Counter()
    for lengths, repeats in plan_sequences(counts, 40):
        assert 0 < sum(lengths) <= 40 and repeats > 0
        for length in lengths:
            assigned_counts[length] += repeats
    assert assigned_counts == Counter(counts)


@given(st.lists(st.integers(1, 20), max_size=60))
def test_histogram_best_fit_matches_per_piece_best_fit(lengths):
    gaps = []
    for length in sorted(lengths, reverse=True):
        gaps.append(20)
        gap = min(gap for gap in gaps if gap >= length)
        gaps[gaps.index(gap)] -= length
    plan = best_fit_decreasing(Counter(lengths), 20)
    planned_gaps = [
        20 - sum(pattern.lengths) for pattern in plan for _ in range(pattern.repeats)
    ]
    assert sorted(planned_gaps) == sorted(gap for gap in gaps if gap < 20)


@pytest.mark.parametrize(
    "counts", [{40: 60, 30: 120}, {34: 60, 22: 180}, {45: 9, 30: 9, 25: 9}]
)
def test_plan_reaches_lower_bound_when_pieces_fit_exactly(counts):
    lower_bound = math.ceil(
        sum(length * count for length, count in counts.items()) / 100
    )
    assert (
        count_sequences(plan_sequences(counts, 100))
        == lower_bound
        < count_sequences(best_fit_decreasing(counts, 100))
    )


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    rng = random.Random(0)
    fragments = [
        *"ab s'.,!1é😀\n\t\r\x1c\x85\xa0 ",
        " ",
        "  ",
        "'ll",
        "<|endoftext|>",
        " the",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)]
    rows = [*enumerate(EDGE_CASE_TEXTS + texts), (None, "long text. " * 20_000)]
    pieces = tokenize_pieces(
        make_corpus_df(spark, rows), 16, tokenizer_path=tokenizer_path(name)
    )
    assert collect_sorted_tuples(pieces) == sort_rows(
        brute_force_pieces(rows, 16, name)
    )


def test_packs_all_pieces_of_edge_case_and_duplicate_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(3, "one"), (None, "two words")] * 40]
    pieces = tokenize_pieces(
        make_corpus_df(spark, [(*row, 0) for row in rows], "length int"), 16
    )
    packed_df = pack_pieces(
        pieces.selectExpr("*", "'mine' AS rank", "'old' AS offset"), 16
    )
    packed_rows = packed_df.collect()
    assert sort_rows(row[:5] for row in packed_rows) == sort_rows(
        brute_force_pieces(rows, 16)
    )
    assert {row.rank for row in packed_rows} == {"mine"}
    expected = {
        n: b"".join(p.ids for p in parts)
        for n, parts in collect_validated_sequences(packed_rows, 16).items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == expected


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert pack_pieces(tokenize_pieces(make_corpus_df(spark, []))).count() == 0
    pieces = make_df(
        spark, [(1, 0, 17), (2, 0, None)], "doc_id bigint, piece int, length bigint"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(pieces, 16)


def test_packed_pieces_query_is_no_worse_than_best_fit(spark, larger_data_dir):
    rows = read_table_rows(larger_data_dir, "documents", "doc_id", "text")
    packed_rows = packed_pieces(spark, larger_data_dir).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in brute_force_pieces(rows, 1024)
    ]
    assert sort_rows(row[:5] for row in packed_rows) == sort_rows(expected)
    best_fit_count = count_sequences(
        best_fit_decreasing(Counter(row.length for row in packed_rows), 1024)
    )
    assert len(collect_validated_sequences(packed_rows, 1024)) <= best_fit_count
