"""Substring deduplication: remove passages that already appear in an earlier document.

1. Recompression assigns every window of words an *anchor*, a high-level symbol inside it. There
   are several times fewer anchors than windows, and only anchors are shuffled for the full corpus.
2. An anchor that occurs more than once marks candidate duplicates. Only those windows are
   verified, using 128-bit fingerprints of their words, which also finds the earliest document.
3. The verified duplicate windows are removed from the texts.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, octet_length

from keepset.llm.corpus import select_id_and_text
from keepset.llm.folding import reduce_by_key, make_records
from keepset.llm.recompression import compute_window_anchors
from keepset.llm.words import (
    Words,
    counts_to_offsets,
    slice_to_arrow_array,
    mark_run_starts,
    mix64,
    slice_batches_by_text_size,
    rolling_hashes,
)
from keepset.plans.storage import eager_shuffle_cleanup, materialize
from keepset.settings import get_shuffle_partitions

# ``count`` consecutive windows from word ``start``. ``variant`` distinguishes texts sharing an id.
_RANGE_DTYPE = np.dtype(
    [("doc_id", "i8"), ("variant", "i4"), ("start", "i4"), ("count", "i4")]
)
_ANCHOR_DTYPE = np.dtype([("key", "u8"), *_RANGE_DTYPE.descr])
_WINDOW_DTYPE = np.dtype([("key", "u8"), ("check", "u8"), *_RANGE_DTYPE.descr])

_TEXT_BYTES_PER_BUCKET = 4 << 20


def remove_repeated_passages(documents: DataFrame, window: int = 13) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs in a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected
    in the original input, not in the text left after removal. Returns ``doc_id``, the remaining
    ``text`` with its whitespace preserved, ``n_words`` and ``n_removed``.

    Every input row is returned. Null, empty and too-short texts are unchanged, and long texts are
    not truncated. Duplicates within a document, or between rows with the same id, are kept. Rows
    with a null id are excluded from the comparison. Other columns are ignored.
    """
    if window < 1:
        raise ValueError(f"a window must have at least one word, not {window}")
    spark = documents.sparkSession
    texts = select_id_and_text(documents)
    texts_with_id = texts.filter("doc_id IS NOT NULL")
    n_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = max(
        2 * get_shuffle_partitions(spark), math.ceil(n_bytes / _TEXT_BYTES_PER_BUCKET)
    )

    with eager_shuffle_cleanup(spark):
        candidate_ranges = _find_candidate_windows(texts_with_id, window, n_buckets)
        candidates = materialize(
            _collect_ranges_by_document(candidate_ranges, "doc_id"), "suspected-repeats"
        )

    # The texts are shuffled once, and both joins reuse that shuffle.
    variant_sql = "dense_rank() OVER (PARTITION BY doc_id ORDER BY text) AS variant"
    variants = texts_with_id.selectExpr("*", variant_sql)
    duplicates = _find_duplicate_windows(
        variants.join(candidates, "doc_id"), window, n_buckets
    )
    ranges_by_variant = expr(
        "map_from_entries(collect_list(struct(variant, stretches))) AS cuts"
    )
    removals = (
        _collect_ranges_by_document(duplicates, "doc_id", "variant")
        .groupBy("doc_id")
        .agg(ranges_by_variant)
    )
    annotated = variants.join(removals, "doc_id", "left")
    annotated = annotated.selectExpr(
        "doc_id", "text", "try_element_at(cuts, variant) AS stretches"
    )
    all_texts = texts.filter("doc_id IS NULL").unionByName(
        annotated, allowMissingColumns=True
    )

    def remove_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _remove_windows(batch, window)
            for batch in slice_batches_by_text_size(batches)
        )

    schema = "doc_id bigint, text string, n_words bigint, n_removed bigint"
    return all_texts.mapInArrow(remove_duplicates, schema)


def _find_candidate_windows(texts: DataFrame, width: int, n_buckets: int) -> DataFrame:
    def emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in slice_batches_by_text_size(batches):
            words = Words.of(batch["text"])
            windows = words.window_starts(width)
            keys = compute_window_anchors(words.hashes(), windows, width)
            row_indices = words.text_of(windows)
            run_starts = np.flatnonzero(mark_run_starts(keys, row_indices))
            yield make_records(
                _ANCHOR_DTYPE,
                key=keys[run_starts],
                doc_id=batch["doc_id"].to_numpy()[row_indices[run_starts]],
                start=windows[run_starts] - words.firsts[row_indices[run_starts]],
                count=np.diff(run_starts, append=len(windows)),
            )

    return reduce_by_key(
        texts, emit_anchors, _reduce_shared_anchors, _ANCHOR_DTYPE, n_buckets
    )


def _reduce_shared_anchors(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one record per key for further reduction, and the ranges of all duplicated keys.

    A forwarded record whose range was already emitted has its count set to zero.
    """
    order = np.argsort(anchors["key"])
    is_first = mark_run_starts(anchors["key"][order])
    is_representative, is_shared = np.zeros((2, len(anchors)), bool)
    is_representative[order] = is_first
    is_shared[order] = ~(is_first & np.roll(is_first, -1))
    representatives = anchors.compress(is_representative)
    representatives["count"][is_shared[is_representative]] = 0
    return representatives, _merge_adjacent_ranges(
        anchors.compress(is_shared & (anchors["count"] > 0))
    )


def _find_duplicate_windows(
    candidates: DataFrame, width: int, n_buckets: int
) -> DataFrame:
    def emit_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in slice_batches_by_text_size(batches):
            words = Words.of(batch["text"])
            hashes = words.hashes()
            windows = words.window_starts(width)
            windows = windows[
                _build_coverage_mask(words, batch["stretches"], reach=0)[windows]
            ]
            row_indices = words.text_of(windows)
            yield make_records(
                _WINDOW_DTYPE,
                key=rolling_hashes(hashes, width)[windows],
                check=rolling_hashes(mix64(hashes), width)[windows],
                doc_id=batch["doc_id"].to_numpy()[row_indices],
                variant=batch["variant"].to_numpy()[row_indices],
                start=windows - words.firsts[row_indices],
                count=1,
            )

    return reduce_by_key(
        candidates,
        emit_fingerprints,
        _reduce_duplicate_windows,
        _WINDOW_DTYPE,
        n_buckets,
    )


def _reduce_duplicate_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the earliest windows so far, and the ranges of those that a smaller id also has."""
    order = np.lexsort([windows["check"], windows["key"]])
    is_first = mark_run_starts(windows["key"][order], windows["check"][order])
    doc_ids = windows["doc_id"][order]
    min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_first))
    is_duplicate = np.zeros(len(windows), bool)
    is_duplicate[order] = doc_ids > min_doc_ids[np.cumsum(is_first) - 1]
    return windows.compress(~is_duplicate), _merge_adjacent_ranges(
        windows.compress(is_duplicate)
    )


def _merge_adjacent_ranges(records: np.ndarray) -> np.ndarray:
    """Return the window ranges of the records, merging consecutive ranges that are contiguous."""
    offsets = counts_to_offsets(records["count"])
    gaps = records["start"] - offsets[:-1]
    run_starts = np.flatnonzero(
        mark_run_starts(records["doc_id"], records["variant"], gaps)
    )
    fields = {
        name: records[name][run_starts] for name in ("doc_id", "variant", "start")
    }
    return make_records(
        _RANGE_DTYPE, **fields, count=np.diff(offsets[run_starts], append=offsets[-1])
    )


def _collect_ranges_by_document(ranges: DataFrame, *keys: str) -> DataFrame:
    """Collect each document's ranges into an array, packing start and count into one bigint.

    The array size is bounded by the length of the document's text.
    """
    packed_ranges = expr(
        "collect_list(shiftleft(bigint(start), 32) + count) AS stretches"
    )
    return ranges.groupBy(*keys).agg(packed_ranges)


def _build_coverage_mask(words: Words, ranges: pa.ListArray, reach: int) -> np.ndarray:
    """Return a mask of the words at, or up to ``reach`` words after, a listed window's start."""
    row_indices = pc.list_parent_indices(ranges).to_numpy()
    starts, counts = np.divmod(ranges.flatten().to_numpy(), 1 << 32)
    range_starts = words.firsts[row_indices] + starts
    text_ends = words.firsts[row_indices + 1]
    size = len(words.starts) + 1
    start_counts = np.bincount(np.minimum(range_starts, text_ends), minlength=size)
    end_counts = np.bincount(
        np.minimum(range_starts + counts + reach, text_ends), minlength=size
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def _remove_windows(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    words = Words.of(batch["text"])
    removed = np.flatnonzero(
        _build_coverage_mask(words, batch["stretches"], reach=width - 1)
    )
    is_run_start = mark_run_starts(
        removed - np.arange(len(removed)), words.text_of(removed)
    )
    starts = words.starts[removed[is_run_start]]
    ends = words.ends[removed[np.roll(is_run_start, -1)]]
    retained_spans = zip([0, *ends.tolist()], [*starts.tolist(), None])
    data = b"".join(words.data[start:end] for start, end in retained_spans)
    offsets = (
        words.text_bounds
        - counts_to_offsets(ends - starts)[starts.searchsorted(words.text_bounds)]
    )
    columns = {
        "doc_id": batch["doc_id"],
        "text": pc.if_else(
            batch["text"].is_valid(), slice_to_arrow_array(data, offsets), None
        ),
        "n_words": words.counts,
        "n_removed": np.diff(removed.searchsorted(words.firsts)),
    }
    return pa.record_batch(columns)
