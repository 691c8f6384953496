"""Fixity audit of replicated WARC archives with Merkle trees.

The leaves of an archive's tree are the SHA-256 digests of its records' bytes. Each internal node
covers a fixed offset range and hashes its children in order, so a corrupt record changes only its
ancestors. Trees are built in the tasks that read the bytes, and an audit compares only the trees.
"""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, shiftright

from keepset.llm.warc import iter_extents, read_archives
from keepset.plans.joins import adaptive_join
from keepset.plans.storage import materialize

# Right shift, per level, from a node's id to its parent's. A leaf's id is its byte offset, so
# internal nodes cover 64 KiB, 2 MiB, 64 MiB and, at the root, the maximum archive size of 2 GiB.
_BRANCH_BITS = (16, 5, 5, 5)
ROOT_LEVEL = len(_BRANCH_BITS)


class _MerkleNode(NamedTuple):
    level: int
    node: int
    length: int
    digest: bytes
    readable: bool
    url: str | None = None


def read_replicas(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Read and union the archives in each folder, tagging rows with their ``replica`` name."""
    replica_dfs = (
        read_archives(spark, folder).withColumn("replica", lit(name))
        for name, folder in folders.items()
    )
    return reduce(DataFrame.unionByName, replica_dfs)


def merkle_trees(archives: DataFrame) -> DataFrame:
    """Return the tree nodes for each ``replica``, ``archive`` and ``content``; leaves are level 0.

    Store the trees of newly written archives under a separate replica name, so that a later audit
    can verify even a single copy against them. Null or empty content produces no tree.
    """
    field_types = [
        pa.int32(),
        pa.int64(),
        pa.int64(),
        pa.binary(),
        pa.bool_(),
        pa.string(),
    ]
    node_type = pa.struct(zip(_MerkleNode._fields, field_types))

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *keys, content in zip(*batch.columns):
                nodes = pa.array(
                    list(_build_merkle_tree(content.as_py() or b"")), node_type
                )
                columns = [
                    *(pa.repeat(key, len(nodes)) for key in keys),
                    *nodes.flatten(),
                ]
                yield pa.record_batch(
                    columns, ["replica", "archive", *_MerkleNode._fields]
                )

    return archives.select("replica", "archive", "content").mapInArrow(
        build_trees,
        "replica string, archive string, level int, node bigint, length bigint, digest binary,"
        " readable boolean, url string",
    )


def _build_merkle_tree(content: bytes) -> Iterator[_MerkleNode]:
    nodes = [
        _MerkleNode(
            0,
            offset,
            size,
            hashlib.sha256(content[offset : offset + size]).digest(),
            block is not None,
            url,
        )
        for offset, size, url, block in iter_extents(content)
    ]
    yield from nodes
    for level, bits in enumerate(_BRANCH_BITS, 1):
        by_parent = groupby(nodes, lambda child: child.node >> bits)
        nodes = [
            _build_parent_node(level, node_id, list(children))
            for node_id, children in by_parent
        ]
        yield from nodes


def _build_parent_node(
    level: int, node_id: int, children: Sequence[_MerkleNode]
) -> _MerkleNode:
    payload = b"".join(child.node.to_bytes(8) + child.digest for child in children)
    digest = hashlib.sha256(bytes([level]) + payload).digest()
    length = sum(child.length for child in children)
    return _MerkleNode(
        level, node_id, length, digest, all(child.readable for child in children)
    )


def audit_replicas(archives: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Build the archives' Merkle trees and run :func:`locate_damage` on them."""
    return locate_damage(
        materialize(merkle_trees(archives), "merkle-trees", "level"), replicas
    )


def locate_damage(trees: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Find corrupt records by comparing the replicas' roots and descending mismatched branches.

    Returns one row per corrupt byte range of a replica: ``archive``, ``offset``, ``length``,
    ``replica``, ``url``, ``repair_from`` (a replica with a trusted copy, if any) and ``problem``:

    - ``unreadable``: the bytes are not a valid record, even if they are identical in all replicas.
    - ``missing``: at least half of the replicas have a record at this offset, but not this one.
    - ``unconfirmed``: fewer than half have an entry at this offset, e.g. after inserted bytes.
    - ``altered``: the record is valid, but more replicas agree on a different one.
    - ``disputed``: valid records differ and the vote is tied.

    Identical intact replicas, or no replicas, produce no rows. A duplicated copy votes once. Rows
    with a null archive name or from unlisted replicas are excluded, and other columns are ignored.
    """
    replicas = sorted(set(replicas))
    trees = trees.filter(col("replica").isin(replicas) & col("archive").isNotNull())
    nodes = trees.filter(col("level") == ROOT_LEVEL)
    for level in reversed(range(ROOT_LEVEL)):
        parents = _find_mismatched_nodes(nodes, len(replicas)).withColumnRenamed(
            "node", "parent"
        )
        children = trees.filter(col("level") == level)
        children = children.withColumn(
            "parent", shiftright("node", _BRANCH_BITS[level])
        )
        nodes = adaptive_join(children, parents, ["archive", "parent"], "left_semi")
    return _find_damaged_ranges(nodes, replicas)


def _find_mismatched_nodes(nodes: DataFrame, n_replicas: int) -> DataFrame:
    intact_sql = (
        f"size(collect_set(replica)) = {n_replicas}"
        " AND min(digest) = max(digest) AND bool_and(readable) AS intact"
    )
    return (
        nodes.groupBy("archive", "node")
        .agg(expr(intact_sql))
        .filter("NOT intact")
        .drop("intact")
    )


def _find_damaged_ranges(leaves: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Classify damage at each offset by a vote across replicas. Only readable records vote."""
    copy_sql = "struct(replica, length, hex(digest) AS digest, readable, url)"
    copies = expr(f"sort_array(collect_set({copy_sql})) AS copies")
    by_offset = leaves.groupBy("archive", "node").agg(copies)
    votes_sql = "transform(copies, c -> size(filter(copies, o -> o.readable AND o.digest = c.digest)))"
    winners_sql = "filter(copies, (c, i) -> c.readable AND votes[i] = array_max(votes))"
    with_votes = by_offset.withColumn("votes", expr(votes_sql)).withColumn(
        "winners", expr(winners_sql)
    )
    replica_names = explode(lit(replicas).cast("array<string>"))
    per_replica = with_votes.withColumn("replica", replica_names).selectExpr(
        "*",
        "get(filter(copies, c -> c.replica = replica), 0) AS own",
        "get(winners, 0) AS best",
        "size(array_distinct(winners.digest)) > 1 AS tied",
        f"2 * size(copies) >= {len(replicas)} AS expected",
    )
    problem_sql = """CASE
        WHEN own IS NULL THEN if(expected AND best IS NOT NULL, 'missing', NULL)
        WHEN NOT own.readable THEN 'unreadable'
        WHEN NOT expected THEN 'unconfirmed'
        WHEN NOT array_contains(winners.digest, own.digest) THEN 'altered'
        WHEN tied THEN 'disputed'
    END"""
    return per_replica.selectExpr(
        "archive",
        "node AS offset",
        "coalesce(own.length, best.length) AS length",
        "replica",
        f"{problem_sql} AS problem",
        "coalesce(best.url, own.url) AS url",
        "if(expected AND NOT tied, best.replica, NULL) AS repair_from",
    ).filter("problem IS NOT NULL")
