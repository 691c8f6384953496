"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The *fingerprint* of a word window is its k-gram with the minimum hash. Identical windows select the
same k-gram, so a join on fingerprints finds every shared window even though most k-grams are
discarded. Each match is then expanded to the full windows around it, which are joined on their text
to make the result exact. A common phrase shared by many items therefore costs no more per document
than a rare one: documents are paired only with the items they actually overlap.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from keepset.llm.corpus import (
    select_id_and_text,
    materialize_text_pass,
    unique_column_name,
)
from keepset.llm.words import (
    ALPHANUMERIC,
    Words,
    mark_run_starts,
    slice_batches_by_text_size,
    rolling_hashes,
)
from keepset.plans.joins import adaptive_join
from keepset.plans.storage import materialize

_SEEDS_SCHEMA = "array<struct<fingerprint: bigint, width: int, position: int, context: array<string>>>"
_DOCUMENT_KEY_SQL = (
    "struct(bigint(doc_id) AS doc_id, xxhash64(string(text)) AS text_hash)"
)

_DEFAULT_WINDOW = 10
_DEFAULT_NGRAM_SIZE = 6
_DEFAULT_FILTER_BITS = 26
_MAX_FILTER_BITS = 30


@dataclass(frozen=True)
class _WinnowingScheme:
    """Selects a fingerprint of ``gram`` words from every window of ``width`` words."""

    width: int
    gram: int

    def select(
        self, hashes: np.ndarray, window_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of the windows' minimum k-grams, rightmost on ties."""
        gram_hashes = rolling_hashes(hashes, self.gram)
        n_windows = max(len(hashes) - self.width + 1, 0)
        min_hashes = gram_hashes[:n_windows].copy()
        offsets = np.zeros(n_windows, np.int32)
        for offset in range(1, self.width - self.gram + 1):
            shifted = gram_hashes[offset : offset + n_windows]
            np.maximum(offsets, (shifted <= min_hashes) * np.int32(offset), out=offsets)
            np.minimum(min_hashes, shifted, out=min_hashes)
        positions = window_starts + offsets[window_starts]
        positions = positions[mark_run_starts(positions)]
        return positions, gram_hashes[positions]

    def seeds(
        self, words: Words, positions: np.ndarray, fingerprints: np.ndarray
    ) -> pa.StructArray:
        """Pair each fingerprint with its context (all enclosing windows) and the context start."""
        text_indices = words.text_of(positions)
        starts = np.maximum(
            positions + self.gram - self.width, words.firsts[text_indices]
        )
        stops = np.minimum(positions + self.width, words.firsts[text_indices + 1])
        fields = {
            "fingerprint": pa.array(fingerprints.view(np.int64)),
            "width": pa.array(np.full(len(starts), self.width, np.int32)),
            "position": pa.array(
                (starts - words.firsts[text_indices]).astype(np.int32)
            ),
            "context": words.lists(starts, stops - starts),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = _DEFAULT_WINDOW,
    gram: int = _DEFAULT_NGRAM_SIZE,
    filter_bits: int = _DEFAULT_FILTER_BITS,
) -> DataFrame:
    """Find the spans of each document that match ``window`` consecutive words of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. A shorter item is treated as a single window. Words
    are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. The result
    has ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``, sorted ``item_ids``, ``contaminated``,
    and the disjoint ``spans`` of matched words as start and exclusive end.

    Documents are read once and never shuffled. A bitmap of ``2 ** filter_bits`` bits filters out
    most of their fingerprints before the join. Its size is fixed and affects only performance.

    Returns one row per input row, including those with a null or duplicate ``doc_id``. Null and
    empty texts have no words, and long texts are not truncated. Items with the same id count as
    one; an item with a null id is matched but not listed. Other columns are ignored.
    """
    scanned, hits, item_windows = _search_benchmark_windows(
        documents, benchmark, window, gram, filter_bits
    )
    hits = materialize(hits, "benchmark-hits")
    item_matches = adaptive_join(
        hits.select("document", "window").distinct(), item_windows, ["window"]
    )
    doc_items = item_matches.groupBy("document").agg(
        expr("sort_array(collect_set(item_id)) AS item_ids")
    )

    doc_hits = hits.groupBy("document").agg(
        expr("collect_set(struct(start, end)) AS ranges")
    )
    positions_sql = (
        "array_distinct(flatten(transform(ranges, r -> sequence(r.start, r.end - 1))))"
    )
    doc_hits = doc_hits.selectExpr("document", f"sort_array({positions_sql}) AS hit")
    next_positions_sql = "transform(hit, place -> place + 1)"
    spans_sql = (
        f"zip_with(array_except(hit, {next_positions_sql}), array_except({next_positions_sql}, hit),"
        " (first, stop) -> struct(first AS start, stop AS end))"
    )
    return scanned.join(
        doc_hits.join(doc_items, "document"), "document", "left"
    ).selectExpr(
        "document.doc_id",
        "document.text_hash",
        "n_words",
        "bigint(coalesce(array_size(hit), 0)) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        "hit IS NOT NULL AS contaminated",
        f"coalesce({spans_sql}, array()) AS spans",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag, preserving all columns.

    Item ids are not collected, so the cost does not depend on how many items share a passage.
    """
    key_col = unique_column_name(documents, "document")
    hits = _search_benchmark_windows(documents, benchmark, **options).hits
    contaminated_keys = hits.select(col("document").alias(key_col)).distinct()
    keyed = documents.withColumn(key_col, expr(_DOCUMENT_KEY_SQL))
    return adaptive_join(keyed, contaminated_keys, [key_col], "left_anti").drop(key_col)


class _SearchResult(NamedTuple):
    """One row per document, one row per window match, and the window-to-item mapping."""

    scanned: DataFrame
    hits: DataFrame
    items: DataFrame


def _search_benchmark_windows(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = _DEFAULT_WINDOW,
    gram: int = _DEFAULT_NGRAM_SIZE,
    filter_bits: int = _DEFAULT_FILTER_BITS,
) -> _SearchResult:
    if not 1 <= gram <= window or not 6 <= filter_bits <= _MAX_FILTER_BITS:
        raise ValueError(
            f"need 1 <= gram <= window and 6 <= filter_bits <= {_MAX_FILTER_BITS}"
        )
    item_seeds = materialize(
        _build_item_seeds(benchmark, window, gram), "benchmark-seeds"
    )
    widths = sorted(
        row.width for row in item_seeds.select("width").distinct().collect()
    )
    schemes = [_WinnowingScheme(width, min(gram, width)) for width in widths]
    scanned = _build_document_seeds(
        select_id_and_text(documents), schemes, item_seeds, filter_bits
    )
    scanned = materialize_text_pass(scanned, "document-seeds")

    doc_seeds = scanned.selectExpr("document", "inline(seeds)")
    join_keys = ["fingerprint", "width"]
    candidates = adaptive_join(
        doc_seeds, item_seeds.select(join_keys).distinct(), join_keys, "left_semi"
    )
    item_windows = _expand_seeds_to_windows(item_seeds, "item_id").select(
        "window", "item_id"
    )
    windows = item_windows.select("window").distinct()
    hits = adaptive_join(
        _expand_seeds_to_windows(candidates, "document"),
        windows,
        ["window"],
        "left_semi",
    )
    return _SearchResult(scanned, hits, item_windows.distinct())


def _build_item_seeds(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    def winnow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_text_size(batches):
            words = Words.of(batch["text"], ALPHANUMERIC, lower=True)
            hashes = words.hashes()
            widths = np.minimum(words.counts, window)
            for width in np.unique(widths[widths > 0]).tolist():
                scheme = _WinnowingScheme(width, min(gram, width))
                starts = words.window_starts(width)
                selected = scheme.select(
                    hashes, starts[widths[words.text_of(starts)] == width]
                )
                seeds = _group_seeds_by_text(
                    words, [selected[0]], [scheme.seeds(words, *selected)]
                )
                yield pa.record_batch({"item_id": batch["item_id"], "seeds": seeds})

    items = benchmark.selectExpr("item_id", "string(text) AS text")
    schema = f"item_id {items.schema[0].dataType.simpleString()}, seeds {_SEEDS_SCHEMA}"
    return items.mapInArrow(winnow, schema).selectExpr("item_id", "inline(seeds)")


def _build_document_seeds(
    documents: DataFrame,
    schemes: Sequence[_WinnowingScheme],
    item_seeds: DataFrame,
    filter_bits: int,
) -> DataFrame:
    """Return one row per document, with the fingerprints that pass the benchmark bitmap filter."""
    n_blocks = 2**filter_bits // 64
    blocks = item_seeds.groupBy(
        expr(f"shiftright(fingerprint, 6) & {n_blocks - 1}").alias("cell")
    )
    sparse_bitmap = blocks.agg(
        expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits")
    ).toArrow()
    bitmap_broadcast = documents.sparkSession.sparkContext.broadcast(
        [c.to_numpy() for c in sparse_bitmap.columns]
    )

    def winnow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_indices, bits = bitmap_broadcast.value
        bitmap = np.zeros(n_blocks, np.uint64)
        bitmap[block_indices] = bits.view(np.uint64)
        for batch in slice_batches_by_text_size(batches):
            words = Words.of(batch["text"], ALPHANUMERIC, lower=True)
            hashes = words.hashes()
            seed_positions = []
            seeds = []
            for scheme in schemes or [_WinnowingScheme(1, 1)]:
                positions, fingerprints = scheme.select(
                    hashes, words.window_starts(scheme.width)
                )
                in_filter = (
                    bitmap[(fingerprints >> 6) & (n_blocks - 1)] >> (fingerprints & 63)
                ) & 1 == 1
                seed_positions.append(positions[in_filter])
                seeds.append(
                    scheme.seeds(words, positions[in_filter], fingerprints[in_filter])
                )
            columns = [
                batch["document"],
                words.counts,
                _group_seeds_by_text(words, seed_positions, seeds),
            ]
            yield pa.record_batch(columns, ["document", "n_words", "seeds"])

    keyed = documents.selectExpr(f"{_DOCUMENT_KEY_SQL} AS document", "text")
    key_type = "struct<doc_id: bigint, text_hash: bigint>"
    return keyed.mapInArrow(
        winnow, f"document {key_type}, n_words bigint, seeds {_SEEDS_SCHEMA}"
    )


def _group_seeds_by_text(
    words: Words, positions: list[np.ndarray], seeds: list[pa.Array]
) -> pa.ListArray:
    all_positions = np.concatenate(positions)
    order = np.argsort(all_positions, kind="stable")
    offsets = np.searchsorted(all_positions[order], words.firsts)
    return pa.ListArray.from_arrays(offsets, pa.concat_arrays(seeds).take(order))


def _expand_seeds_to_windows(seeds: DataFrame, id_col: str) -> DataFrame:
    """Return each full ``window`` around a fingerprint, with ``start`` and exclusive ``end``."""
    exploded = seeds.selectExpr(
        "*", "explode(sequence(0, size(context) - width)) AS shift"
    )
    return exploded.selectExpr(
        id_col,
        "array_join(slice(context, shift + 1, width), ' ') AS window",
        "position + shift AS start",
        "position + shift + width AS end",
    )
