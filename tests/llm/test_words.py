import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from keepset.llm.words import ALPHANUMERIC, Words, slice_batches_by_text_size
from tests.llm.corpora import EDGE_CASE_TEXTS, ascii_lower, split_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aB1 \n.é😀\x00", max_size=60), max_size=8
)


def to_word_lists(words):
    return words.lists(words.firsts[:-1], words.counts).to_pylist()


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_word_splitting_matches_reference_regexes(texts):
    array = pa.array(["left out", *texts], pa.string())[1:]
    assert to_word_lists(Words.of(array)) == [split_words(text) for text in texts]
    expected_alphanumeric = [
        re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", ascii_lower(text))
        for text in texts
    ]
    assert (
        to_word_lists(Words.of(array, ALPHANUMERIC, lower=True))
        == expected_alphanumeric
    )


def test_word_hashes_are_consistent_and_do_not_collide():
    similar_words = [
        "a" * length + suffix for length in range(1, 50) for suffix in ("", "b", "\x00")
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(similar_words),
        "\n".join(reversed(similar_words)),
    ]
    words = [word for text in texts for word in split_words(text)]
    hashes = Words.of(pa.array(texts)).hashes().tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_batch_slicing_preserves_rows_and_bounds_size():
    texts = [*EDGE_CASE_TEXTS * 20]
    slices = list(
        slice_batches_by_text_size([pa.record_batch({"text": texts})], size=8000)
    )
    assert [text for batch in slices for text in batch["text"].to_pylist()] == texts
    assert max(batch.nbytes for batch in slices) < 8000 + 5000
