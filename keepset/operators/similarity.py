"""Exact similarity joins over stored selections that avoid an all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from keepset.functions.text import double_literal, quoted
from keepset.functions.vectors import is_complete, squared_distance
from keepset.plans.joins import adaptive_join, salted_join
from keepset.plans.ranking import with_rank
from keepset.plans.storage import checkpoint, ensure_min_partitions
from keepset.schema import SCORE_DECIMALS
from keepset.settings import get_shuffle_partitions

# Maximum number of grid dimensions, and the cell width as a multiple of the radius. At this width,
# a row is replicated to 1.25 cells per feature on average.
_GRID_FEATURES = 6
_CELL_WIDTH_IN_RADII = 4


def find_close_pairs(
    selections: DataFrame, features: Sequence[str], radius: float
) -> DataFrame:
    """Return ``file_name, row_id_a, row_id_b, distance`` for same-file ids within ``radius``.

    Each row is replicated to every grid cell it can reach by adding up to the radius to its
    features. Two close rows always share the cell of their element-wise maximum, so only
    neighbouring rows are compared. If an id has several rows, the minimum distance is used.
    """
    feature_cols = [quoted(name) for name in features]
    padded_radius = double_literal(radius + 10**-SCORE_DECIMALS)
    points = ensure_min_partitions(
        checkpoint(
            selections.filter(f"row_id IS NOT NULL AND {is_complete(features)}")
            .select("file_name", "row_id", *feature_cols)
            .distinct()
        )
    )

    coord_cols, offset_bits = [], []
    for dim, col in enumerate(feature_cols[:_GRID_FEATURES]):
        # Shift by half a radius so that integer values do not fall on cell boundaries.
        first, last = (
            f"floor(({col} / {padded_radius} + {x}) / {_CELL_WIDTH_IN_RADII})"
            for x in (0.5, 1.5)
        )
        explode_sql = (
            f"posexplode(sequence({first}, {last})) AS (_beyond_{dim}, _step_{dim})"
        )
        points = points.selectExpr("*", explode_sql)
        coord_cols.append(f"_step_{dim}")
        offset_bits.append(f"shiftleft(_beyond_{dim}, {dim})")
    binned = points.selectExpr(
        f"xxhash64(file_name, {', '.join(coord_cols)}) AS cell",
        "file_name",
        "row_id",
        f"{' | '.join(offset_bits)} AS beyond",
        f"struct({', '.join(feature_cols)}) AS point",
    )

    left, right = (
        binned.toDF("cell", "file_name", f"row_id_{x}", f"beyond_{x}", x) for x in "ab"
    )
    distance = f"sqrt({squared_distance((f'a.{c}' for c in feature_cols), (f'b.{c}' for c in feature_cols))})"
    in_first_shared_cell = "beyond_a & beyond_b = 0"
    return (
        salted_join(left, right, ["cell", "file_name"], paired=True)
        .filter(
            f"row_id_a < row_id_b AND {in_first_shared_cell} AND {distance} <= {padded_radius}"
        )
        .groupBy("file_name", "row_id_a", "row_id_b")
        .agg(expr(f"min({distance}) AS distance"))
        .filter(f"round(distance, {SCORE_DECIMALS}) <= {double_literal(radius)}")
    )


def find_similar_file_pairs(selections: DataFrame, threshold: float) -> DataFrame:
    """Return the file pairs whose Jaccard similarity is at least ``threshold``.

    The output columns are ``file_a, file_b, n_shared, n_either, jaccard``. Reruns often produce
    identical selections, so files are deduplicated by a 128-bit fingerprint of their ids and only
    one representative is compared with the other files.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the overlap threshold must be above 0 and at most 1, not {threshold}"
        )
    members = checkpoint(selections.select("file_name", "row_id").dropna().distinct())
    fingerprint = "struct(bit_xor(xxhash64(1, row_id)), bit_xor(xxhash64(2, row_id)))"
    files = members.groupBy("file_name").agg(
        expr("count(*) AS size"), expr(f"{fingerprint} AS fingerprint")
    )
    unique_files = checkpoint(
        files.groupBy("fingerprint", "size")
        .agg(expr("min(file_name) AS file_name"))
        .withColumn("content", monotonically_increasing_id())
    )
    files = adaptive_join(
        files, unique_files.drop("file_name"), ["fingerprint", "size"]
    )

    distinct_sets = adaptive_join(
        members, unique_files.drop("fingerprint"), ["file_name"]
    ).drop("file_name")
    overlaps = _find_overlapping_sets(distinct_sets, threshold).unionByName(
        unique_files.selectExpr(
            "content", "content AS other", "size AS n_shared", "size AS n_either"
        )
    )

    # Repartition by file between the joins so that many identical files do not skew one task.
    file_overlaps = adaptive_join(
        files.select("content", "file_name"), overlaps, ["content"]
    )
    file_overlaps = file_overlaps.repartition(
        get_shuffle_partitions(selections.sparkSession), "file_name"
    )
    return (
        adaptive_join(
            file_overlaps,
            files.selectExpr("content AS other", "file_name AS partner"),
            ["other"],
        )
        .filter("content != other OR file_name < partner")
        .selectExpr(
            "least(file_name, partner) AS file_a",
            "greatest(file_name, partner) AS file_b",
            "n_shared",
            "n_either",
            "n_shared / n_either AS jaccard",
        )
    )


def _find_overlapping_sets(members: DataFrame, threshold: float) -> DataFrame:
    """Return ``content, other, n_shared, n_either`` for set pairs that meet the Jaccard threshold.

    Uses prefix filtering (Xiao, Wang, Lin and Yu, 2008): with each set's ids sorted by ascending
    frequency, two similar sets must share an id in their prefixes. Only those candidates are
    verified, so a frequent id does not generate a pair for all the sets that contain it.
    """
    shared_ids = checkpoint(_get_shared_ids(members))

    # Relax the threshold slightly so that floating-point error cannot drop a pair exactly at it.
    lower_bound = threshold * (1 - 1e-9)
    index_prefixes = shared_ids.filter(
        f"remaining >= size * {double_literal(2 * lower_bound / (1 + lower_bound))}"
    )
    probe_prefixes = shared_ids.filter(
        f"remaining >= size * {double_literal(lower_bound)}"
    )
    set_struct = "struct(size, content, remaining)"
    min_overlap = (
        f"(a.size + b.size) * {double_literal(lower_bound / (1 + lower_bound))}"
    )
    candidates = (
        adaptive_join(
            ensure_min_partitions(probe_prefixes).selectExpr(
                "row_id", f"{set_struct} AS b"
            ),
            index_prefixes.selectExpr("row_id", f"{set_struct} AS a"),
            ["row_id"],
        )
        .filter(f"a < b AND least(a.remaining, b.remaining) >= {min_overlap}")
        .selectExpr("a.content", "b.content AS other", "a.size + b.size AS sizes")
        .distinct()
    )

    ids = shared_ids.select("content", "row_id")
    return (
        adaptive_join(ids, candidates, ["content"])
        .join(ids.withColumnRenamed("content", "other"), ["other", "row_id"])
        .groupBy("content", "other", "sizes")
        .agg(expr("count(*) AS n_shared"))
        .selectExpr("content", "other", "n_shared", "sizes - n_shared AS n_either")
        .filter(f"n_shared / n_either >= {double_literal(threshold)}")
    )


def _get_shared_ids(members: DataFrame) -> DataFrame:
    """Return ``content, size, row_id, remaining`` for ids that appear in more than one set.

    ``remaining`` is the length of the set's suffix starting at this id, in ascending frequency
    order. Ranks come from one global range sort, so a very large set is ranked by many tasks.
    """
    id_counts = (
        members.groupBy("row_id").agg(expr("count(*) AS n_sets")).filter("n_sets > 1")
    )
    ranked = with_rank(
        adaptive_join(members, id_counts, ["row_id"]), ["content", "n_sets", "row_id"]
    )
    max_ranks = ranked.groupBy("content").agg(expr("max(rank) AS last"))
    return adaptive_join(ranked, max_ranks, ["content"]).selectExpr(
        "content", "size", "row_id", "last - rank + 1 AS remaining"
    )
