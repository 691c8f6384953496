"""Group near-duplicate documents using MinHash LSH, odd sketches and exact verification.

1. Documents with identical shingle sets are linked to the one with the lowest id, and only that
   one continues to the next step.
2. Documents that share a band fall into the same *bucket*. Each is compared with the bucket's
   leader (lowest id), which connects a near-duplicate cluster of any size in linear time.
3. In buckets that still span several components, documents outside the largest component are
   compared with all others, block by block, so no match is missed. These pairs are never
   materialized as rows. If a shared template makes a bucket oversized, an exact upper bound on
   similarity first prunes the documents that cannot match.

Each comparison checks odd sketches first. Texts are fetched only for pairs that pass that filter.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, expr

from keepset.llm.components import connected_components
from keepset.llm.corpus import select_id_and_text, materialize_text_pass
from keepset.llm.minhash import MinHash
from keepset.llm.words import slice_batches_by_text_size
from keepset.plans.joins import adaptive_join, salted_join
from keepset.plans.storage import checkpoint_with, eager_shuffle_cleanup, materialize

# Target documents per block. A long document counts once per _SHINGLES_PER_DOCUMENT shingles.
_DOCUMENTS_PER_BLOCK = 256
_SHINGLES_PER_DOCUMENT = 2048

# Up to this many blocks, comparing all block pairs is cheaper than prefiltering documents.
_SMALL_BUCKET_BLOCKS = 4


def group_near_duplicates(
    documents_df: DataFrame,
    minhash: MinHash = MinHash(),
    block: int = _DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each document.

    Text is split on ASCII whitespace, with A-Z lowercased. ``component_id`` is the minimum id in
    the connected component, and that document is the one kept. The similarity threshold is
    inclusive. ``block`` controls task size and does not affect the result.

    Every input row is returned, and long texts are not truncated. Rows with a null id, a null text
    or no words never match. Rows with the same id share a component, and any of their texts can
    produce a match. Other columns are ignored.
    """
    texts_df = select_id_and_text(documents_df)
    with eager_shuffle_cleanup(documents_df.sparkSession):
        sketches = materialize_text_pass(
            _compute_sketches(texts_df, minhash), "sketches"
        )
        exact_edges_df, distinct_df = _split_exact_duplicates(sketches)
        members_df = materialize(_get_bucket_members(distinct_df), "buckets")

        leader_pairs_df = _find_leader_candidates(members_df, distinct_df, minhash)
        components_df = connected_components(
            _verify_candidates(leader_pairs_df, texts_df, minhash)
        )
        blocked = _assign_blocks(members_df, components_df, texts_df, minhash, block)
        candidates_df = _close_across_components(blocked, distinct_df, minhash)
        edges_df = components_df.union(
            _verify_candidates(candidates_df, texts_df, minhash)
        ).union(exact_edges_df)
        sizes_df = sketches.select("doc_id", "n_shingles")
        labelled_df = salted_join(
            sizes_df, connected_components(edges_df), ["doc_id"], "left"
        )
    return labelled_df.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(parent, doc_id) AS component_id",
        "parent IS NULL AS kept",
    )


def drop_near_duplicates(
    documents_df: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the rows that :func:`group_near_duplicates` keeps, with all their columns.

    Rows with the same id and text are deduplicated.
    """
    groups_df = group_near_duplicates(documents_df, minhash)
    deduped_df = adaptive_join(
        documents_df,
        groups_df.filter("NOT kept").select("doc_id"),
        ["doc_id"],
        "left_anti",
    )
    ids_are_unique = (
        documents_df.groupBy("doc_id").count().filter("count > 1").isEmpty()
    )
    return (
        deduped_df if ids_are_unique else deduped_df.dropDuplicates(["doc_id", "text"])
    )


def _compute_sketches(texts_df: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_text_size(batches):
            shingles, offsets = minhash.shingle_sets(batch["text"])
            signatures = minhash.signatures(shingles, offsets)
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "content": [
                    xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets)
                ],
                "bands": _to_list_array(minhash.bands(signatures)),
                "sketch": _to_list_array(minhash.odd_sketches(signatures)),
            }
            yield pa.record_batch(columns)

    array_fields = "bands array<bigint>, sketch array<bigint>"
    return texts_df.mapInArrow(
        sketch_batches,
        f"doc_id bigint, n_shingles bigint, content binary, {array_fields}",
    )


def _split_exact_duplicates(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return edges to the minimum id with the same shingle set, and the remaining sketches."""
    valid_df = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    digests_df = valid_df.select("doc_id", "content")
    duplicates_df = salted_join(
        digests_df,
        _min_id_per_duplicate_key(digests_df, "content", "parent"),
        ["content"],
    )
    duplicates_df = materialize(duplicates_df.filter("doc_id > parent"), "copies")
    distinct_df = materialize(
        valid_df.join(duplicates_df, ["doc_id", "content"], "left_anti"),
        "distinct-sketches",
    )
    return duplicates_df.select("doc_id", "parent"), distinct_df


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return a row per document and shared bucket, with the bucket's minimum id as ``leader``."""
    weight_expr = f"ceil(n_shingles / {_SHINGLES_PER_DOCUMENT}) AS weight"
    bands_df = sketches.selectExpr(
        "doc_id", weight_expr, "posexplode(bands) AS (band, bucket)"
    )
    return salted_join(
        bands_df, _min_id_per_duplicate_key(bands_df, "bucket", "leader"), ["bucket"]
    )


def _min_id_per_duplicate_key(rows: DataFrame, key: str, output_col: str) -> DataFrame:
    """Return the minimum id for each key that has more than one distinct id."""
    id_range_df = rows.groupBy(key).agg(
        F.min("doc_id").alias(output_col), F.max("doc_id").alias("last")
    )
    return id_range_df.filter(f"{output_col} < last").drop("last")


def _find_leader_candidates(
    members_df: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return each document-leader pair that passes the sketch filter as a two-row group."""
    pairs_df = (
        members_df.filter("doc_id > leader").select("doc_id", "leader").distinct()
    )
    pairs_df = materialize(pairs_df, "candidates")
    leaders_df = sketches.selectExpr("doc_id AS leader", "sketch AS other")
    joined_df = salted_join(pairs_df, leaders_df, ["leader"]).join(sketches, "doc_id")
    hamming_expr = "aggregate(zip_with(sketch, other, (a, b) -> bit_count(a ^ b)), 0, (a, b) -> a + b)"
    candidates_df = joined_df.filter(f"{hamming_expr} <= {minhash.max_distance}")
    exploded_df = candidates_df.selectExpr(
        "xxhash64(doc_id, leader) AS group", "explode(array(doc_id, leader))"
    )
    return exploded_df.selectExpr("group", "col AS doc_id", "col AS component")


def _assign_blocks(
    members_df: DataFrame,
    components_df: DataFrame,
    texts_df: DataFrame,
    minhash: MinHash,
    block: int,
) -> DataFrame:
    """Hash-partition the members of multi-component buckets into blocks.

    Each block is to be compared with the first ``n_partners`` blocks of its bucket. The largest
    component's blocks come last, as they need not be compared with each other.
    """
    component_col = coalesce("parent", "doc_id").alias("component")
    members_df = members_df.join(components_df, "doc_id", "left").select(
        *members_df.columns, component_col
    )
    members_df = materialize(members_df.drop("leader"), "labelled-buckets")
    buckets_df, (n_oversized,) = checkpoint_with(
        _find_multi_component_buckets(members_df, block), "count_if(crowded)"
    )
    if n_oversized:
        oversized_df = salted_join(
            members_df, buckets_df.filter("crowded"), ["bucket"], "left_semi"
        )
        pruned_df = oversized_df.join(
            _prefilter_by_shingle_overlap(oversized_df, texts_df, minhash),
            "doc_id",
            "left_anti",
        )
        members_df = materialize(
            members_df.join(pruned_df, ["doc_id", "bucket"], "left_anti"),
            "thinned-buckets",
        )
        buckets_df = _find_multi_component_buckets(members_df, block)
    return salted_join(members_df, buckets_df, ["bucket"]).selectExpr(
        "doc_id",
        "component",
        "bucket",
        "band",
        """CASE WHEN component = largest THEN n_outside + pmod(xxhash64(doc_id), n_inside)
                ELSE pmod(xxhash64(doc_id), n_outside) END AS block""",
        "n_outside + if(component = largest, 0, n_inside) AS n_partners",
    )


def _find_multi_component_buckets(members_df: DataFrame, block: int) -> DataFrame:
    """Return each multi-component bucket's ``largest`` component and block counts in and outside it."""
    weights_df = members_df.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    buckets_df = weights_df.groupBy("bucket").agg(
        expr("max(struct(weight, component)).component AS largest"),
        expr(f"ceil(max(weight) / {block}) AS n_inside"),
        expr(f"ceil((sum(weight) - max(weight)) / {block}) AS n_outside"),
    )
    return buckets_df.filter("n_outside > 0").selectExpr(
        "*", f"n_outside > {_SMALL_BUCKET_BLOCKS} AS crowded"
    )


def _prefilter_by_shingle_overlap(
    members_df: DataFrame, texts_df: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the ids that share enough shingles with all other components combined to possibly match."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_text_size(batches):
            shingles, offsets = minhash.shingle_sets(batch["text"])
            shingle_sets = pa.ListArray.from_arrays(offsets, shingles.view(np.int64))
            yield batch.drop_columns("text").append_column("shingles", shingle_sets)

    documents_df = adaptive_join(
        texts_df, members_df.select("doc_id", "component").distinct(), ["doc_id"]
    )
    shingles_df = documents_df.mapInArrow(
        shingle_batches, "doc_id bigint, component bigint, shingles array<bigint>"
    )
    exploded_df = materialize_text_pass(shingles_df, "shingles").selectExpr(
        "doc_id", "component", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    shingle_flags_df = exploded_df.groupBy("shingle").agg(
        expr("min(component) < max(component) AS shared")
    )
    shared_df = salted_join(
        exploded_df, shingle_flags_df.filter("shared"), ["shingle"], "left_semi"
    )
    counts_df = shared_df.groupBy("doc_id", "size").count()
    return counts_df.filter(col("count") + 1 > minhash.threshold * col("size")).select(
        "doc_id"
    )


def _close_across_components(
    blocked: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    """For each block pair, return the documents with a sketch match in a different component."""
    replicated_df = blocked.join(sketches, "doc_id").selectExpr(
        "bucket",
        "block",
        "explode(array_remove(sequence(0, n_partners - 1), block)) AS partner",
        "struct(doc_id, component, slice(bands, 1, band) AS earlier_bands, sketch) AS member",
    )
    group_key = expr(
        "xxhash64(bucket, least(block, partner), greatest(block, partner)) AS group"
    )
    block_pairs_df = replicated_df.groupBy(group_key).agg(
        collect_list("member").alias("members")
    )
    max_distance = minhash.max_distance

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            member_lists = batch["members"]
            mask = np.concatenate(
                [
                    _has_close_partner(members.values, max_distance)
                    for members in member_lists
                ]
            )
            candidates = member_lists.flatten().filter(mask)
            group_ids = (
                batch["group"].take(member_lists.value_parent_indices()).filter(mask)
            )
            columns = [
                group_ids,
                candidates.field("doc_id"),
                candidates.field("component"),
            ]
            yield pa.record_batch(columns, ["group", "doc_id", "component"])

    return block_pairs_df.mapInArrow(
        filter_candidates, "group bigint, doc_id bigint, component bigint"
    )


def _has_close_partner(members: pa.StructArray, max_distance: int) -> np.ndarray:
    """Return a mask of members whose sketch is within ``max_distance`` of one in another component.

    A pair counts only in its first shared band, so it is verified in a single bucket.
    """
    components = members.field("component").to_numpy()
    sketches = _to_matrix(members, "sketch")
    left, right = np.nonzero(components[:, None] < components)
    is_close = (
        np.bitwise_count(sketches[left] ^ sketches[right]).sum(axis=1) <= max_distance
    )
    left = left[is_close]
    right = right[is_close]
    earlier_bands = _to_matrix(members, "earlier_bands")
    is_first_collision = (earlier_bands[left] != earlier_bands[right]).all(axis=1)
    has_match = np.zeros(len(members), bool)
    has_match[left[is_first_collision]] = has_match[right[is_first_collision]] = True
    return has_match


def _verify_candidates(
    candidates_df: DataFrame, texts_df: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return edges between components in a candidate group that match on exact Jaccard similarity."""
    candidates_df = materialize(candidates_df, "suspected-copies")
    candidate_texts_df = adaptive_join(
        texts_df, candidates_df.select("doc_id").distinct(), ["doc_id"], "left_semi"
    )
    members_df = salted_join(
        candidates_df, candidate_texts_df.filter(col("text").rlike(r"\S")), ["doc_id"]
    )
    grouped_df = members_df.groupBy("group").agg(
        expr("collect_set(struct(component, text)) AS all")
    )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (group.values.flatten() for group in batch["all"])
            merged_labels = [
                minhash.merge_similar(texts, labels.to_numpy())
                for labels, texts in columns
            ]
            components = batch["all"].flatten().field("component")
            yield pa.record_batch(
                {"doc_id": components, "parent": np.concatenate(merged_labels)}
            )

    return grouped_df.mapInArrow(build_edges, "doc_id bigint, parent bigint").filter(
        "doc_id > parent"
    )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = matrix.shape[1] * np.arange(len(matrix) + 1)
    return pa.ListArray.from_arrays(offsets, matrix.ravel().view(np.int64))


def _to_matrix(members: pa.StructArray, field: str) -> np.ndarray:
    return (
        members.field(field)
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(len(members), -1)
    )
