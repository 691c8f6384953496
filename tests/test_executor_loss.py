"""Check that results stay correct when shuffle output and cached blocks are lost mid-read."""

import pytest

from keepset import settings
from keepset.operators.features import with_row_ids
from keepset.operators.popularity import with_popularity
from keepset.operators.workload import filter_valid_lines
from keepset.plans.joins import salted_join
from keepset.plans.ranking import with_rank
from tests.support import (
    brute_force_popularity,
    random_rows,
    random_workload,
    make_feature_df,
    make_workload_df,
)


@pytest.fixture(autouse=True)
def many_shuffled_partitions(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure(settings.BROADCAST_BYTES.key, 0)
    configure(settings.MAX_BITMAP_LINES.key, 0)


def read_with_executor_loss(df):
    """Read half of the partitions, drop all shuffle output and cached blocks, then read the rest."""
    sc = df.sparkSession.sparkContext
    partitions = range(df.rdd.getNumPartitions())
    rows_before = sc.runJob(df.rdd, list, partitions[::2])

    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()
    map_output_tracker.removeOutputsOnExecutor(sc.getConf().get("spark.executor.id"))
    for cached_rdd in sc._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)

    rows_after = sc.runJob(df.rdd, list, partitions[1::2])
    assert rows_before and rows_after
    return sorted(tuple(row) for row in rows_before + rows_after)


def test_salted_join_does_not_drop_or_duplicate_rows(spark):
    skewed_df = (
        spark.range(30_000)
        .repartition(5)
        .selectExpr("id", "if(id % 3 = 0, 7, id % 100) AS key")
    )
    joined_df = salted_join(skewed_df, spark.range(100).toDF("key"), ["key"])
    assert read_with_executor_loss(joined_df.select("id")) == [
        (i,) for i in range(30_000)
    ]


def test_ranks_have_no_gaps(spark):
    ranked_df = with_rank(spark.range(1000).repartition(5), ["id"])
    assert read_with_executor_loss(ranked_df) == [(i, i + 1) for i in range(1000)]


def test_generated_row_ids_are_stable(spark):
    df_with_ids = with_row_ids(spark.range(1000).repartition(5))
    first_read = sorted(tuple(row) for row in df_with_ids.collect())
    assert read_with_executor_loss(df_with_ids) == first_read


def test_join_based_popularity_matches_brute_force(spark):
    rows = random_rows(0, 200, 2)
    lines = random_workload(0, 300, 150, "ab")
    df = make_feature_df(spark, rows)
    valid_lines_df = filter_valid_lines(make_workload_df(spark, lines), df.columns)
    scored_df = with_popularity(df, valid_lines_df, df.columns).select("row_id", "pop")
    assert read_with_executor_loss(scored_df) == sorted(
        brute_force_popularity(rows, lines, "ab").items()
    )
