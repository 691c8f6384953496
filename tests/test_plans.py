"""Tests for query plan properties that matter at scale: shuffles, broadcasts and single-task bottlenecks."""

import itertools
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, spark_partition_id

from keepset import settings
from keepset.operators.euclidean import to_weighted_points
from keepset.operators.selection import select_popular
from keepset.plans.joins import adaptive_join, salted_join
from keepset.plans.ranking import (
    top_per_group,
    top_rows,
    with_rank,
    with_running_totals,
)
from keepset.plans.storage import (
    cached,
    checkpoint_with,
    new_scratch_path,
    get_checkpoint_dir,
)
from keepset.plans.tiles import build_tiles
from keepset.queries import features, popularity
from keepset.sources.catalog import Catalog
from tests.support import collect_by_id, get_physical_plan, collect_sorted_tuples


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 = 1 THEN NULL ELSE id % 1000 END AS key"
    return spark.range(120_000).selectExpr("id", key_expr)


def test_method_1_uses_single_scan_without_shuffle(spark, data_dir):
    plan = get_physical_plan(
        select_popular(Catalog(spark, data_dir).scored_table(), 500)
    )
    assert plan.count("FileScan") == 1
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_workload_hits_uses_single_scan_without_shuffle(spark, data_dir):
    plan = get_physical_plan(popularity.workload_hits(spark, data_dir))
    assert plan.count("FileScan") == 1 and "Exchange hashpartitioning" not in plan


def test_scoring_large_log_shuffles_table_once(spark, data_dir, configure):
    configure(settings.MAX_BITMAP_LINES.key, 0)
    plan = get_physical_plan(Catalog(spark, data_dir).log_scored_table())
    assert plan.count("FileScan") == plan.count("Exchange hashpartitioning") == 1


def test_shuffled_probes_exclude_payload_columns(spark, data_dir, configure):
    configure(settings.MAX_BITMAP_LINES.key, 0)
    configure(settings.BROADCAST_BYTES.key, 0)
    plan = get_physical_plan(Catalog(spark, data_dir).log_scored_table())
    (passthrough_columns,) = re.findall(
        r"Generate explode\(array\(array.*\), \[(.*)\], false, \[_key", plan
    )
    assert re.findall(r"(\w+)#", passthrough_columns) == ["_serial"]


def test_single_query_uses_predicate_pushdown_and_column_pruning(
    spark, data_dir, configure
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = get_physical_plan(popularity.answer_query(spark, data_dir))
    assert "EqualTo(col_1,10.0)" in plan and "EqualTo(col_3,11.0)" in plan
    assert "ReadSchema: struct<row_id:bigint,col_1:double,col_3:double>" in plan


@pytest.mark.parametrize(
    "query",
    [
        features.dissimilarity_cosine,
        features.exact_size_sample,
        features.standardize_features,
    ],
)
def test_row_wise_queries_avoid_shuffles_joins_and_python_udfs(spark, data_dir, query):
    plan = get_physical_plan(query(spark, data_dir))
    assert not any(operator in plan for operator in ("Exchange", "Join", "Python"))


def test_adaptive_join_broadcasts_only_below_size_threshold(spark, skewed, configure):
    configure(settings.BROADCAST_BYTES.key, 100_000)
    for length, expect_broadcast in [(10, True), (5000, False)]:
        right_df = spark.range(100).selectExpr(
            "id AS key", f"array(repeat('x', {length})) AS texts"
        )
        assert (
            "SortMergeJoin"
            not in get_physical_plan(adaptive_join(skewed, right_df, ["key"]))
        ) == expect_broadcast


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    right_df = spark.range(600).selectExpr("id % 500 AS key", "id AS payload")

    def checksum(df):
        return df.select(count("*"), F.sum(F.hash(*df.columns))).collect()

    assert checksum(salted_join(skewed, right_df, ["key"], how)) == checksum(
        skewed.join(right_df, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed, configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", 32)
    joined_df = salted_join(skewed, spark.range(1000).toDF("key"), ["key"], "left")
    partition_sizes = joined_df.groupBy(spark_partition_id()).count()
    assert partition_sizes.agg(F.max("count")).first()[0] < 120_000 / 8


def test_tiles_have_bounded_size_and_cover_every_pair_once(spark, configure):
    configure(settings.BLOCK_ROWS.key, 100)
    vector_with_duplicates = "array(double(greatest(id, 999))) AS vector"
    df = spark.range(3000).selectExpr("id < 2990 AS big", vector_with_duplicates)
    tile_sizes = build_tiles(to_weighted_points(df, "big")).selectExpr(
        "group", "size(left) a", "size(right) b"
    )
    pair_counts = tile_sizes.groupBy("group").agg(expr("sum(a * b) AS pairs"))
    assert collect_by_id(pair_counts, "pairs", "group") == {True: 1991**2, False: 10**2}
    assert tile_sizes.filter("a > 150 OR b > 150").isEmpty()


def test_small_groups_are_tiled_in_single_shuffle(spark):
    df = spark.range(60).selectExpr("id DIV 20 AS key", "array(double(id)) AS vector")
    tiles = build_tiles(to_weighted_points(df, "key"), targets="vector[0] < 25")
    plan = get_physical_plan(tiles)
    assert plan.count("Exchange") == 1 and "Join" not in plan
    tile_sizes = tiles.selectExpr("group", "size(left)", "size(right)")
    assert collect_sorted_tuples(tile_sizes) == [(0, 20, 20), (1, 5, 20)]


def test_ranks_and_running_totals_continue_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    df = spark.range(1000).selectExpr("id AS row_id", "id % 7 AS n")
    order = [desc("row_id")]
    assert collect_by_id(with_rank(df, order), "rank") == {
        i: 1000 - i for i in range(1000)
    }
    descending_ids = range(999, -1, -1)
    expected = dict(
        zip(descending_ids, itertools.accumulate(i % 7 for i in descending_ids))
    )
    assert (
        collect_by_id(with_running_totals(df, order, {"total": "n"}), "total")
        == expected
    )


def test_top_per_group_handles_large_k(spark):
    df = spark.range(30_000).selectExpr("id % 2 AS key", "id")
    expected = [(i % 2, i, i // 2 + 1) for i in range(3000)]
    assert collect_sorted_tuples(top_per_group(df, ["key"], ["id"], 1500)) == sorted(
        expected, key=repr
    )


def test_top_rows_uses_two_level_merge_for_many_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", 400)
    configure(settings.MAX_COLLECT_ROWS.key, 10)
    top_df = top_rows(spark.range(0, 1000, 1, 50), [desc("id")], 5)
    assert "WindowGroupLimit" in get_physical_plan(top_df)
    assert collect_sorted_tuples(top_df) == [(i,) for i in range(995, 1000)]


@pytest.mark.parametrize(
    ("splits", "levels"), [(20_000, 0), (800_000, 1), (2_000_000_000, 2)]
)
def test_top_rows_merge_depth_grows_with_input_splits(spark, splits, levels):
    plan = get_physical_plan(
        top_rows(spark.range(0, 10**12, 1, splits), [desc("id")], 500)
    )
    assert plan.count("Exchange hashpartitioning(_pile") == levels


def test_top_rows_merge_depth_accounts_for_file_splits(spark, data_dir, configure):
    configure("spark.sql.files.maxPartitionBytes", 1)
    configure(settings.MAX_COLLECT_ROWS.key, 1000)
    assert "_pile" in get_physical_plan(
        top_rows(Catalog(spark, data_dir).table(), ["row_id"], 500)
    )


def test_checkpoint_and_metrics_run_in_single_job(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "measuring")
    checkpointed_df, metrics = checkpoint_with(
        spark.range(100), "count(*)", "sum(id)", "max(id)"
    )
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert metrics == [100, 4950, 99] and checkpointed_df.count() == 100
    assert len(sc.statusTracker().getJobIdsForGroup("measuring")) == 1


def test_checkpoint_returns_metrics_for_empty_input(spark):
    for df in (
        spark.range(9).limit(0),
        spark.range(9).filter("id % 9 > 9").groupBy("id").count(),
    ):
        assert checkpoint_with(df, "count(*)", "min(id)")[1] == [0, None]


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/x-"
    )


def test_cluster_requires_configured_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=sc, conf={}))


def test_nested_cached_unpersists_only_on_outermost_exit(spark):
    with cached(spark.range(17)) as df:
        with cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory
