from pathlib import Path

import pytest
from pyspark.sql import functions as F

from keepset.sources.keyed_table import KeyedTable
from tests.support import collect_by_id, make_df


def pairs(spark, **values):
    return make_df(spark, list(values.items()), "name string, n bigint")


def add_up(rows):
    return rows.groupBy("name").agg(F.sum("n").alias("n"))


@pytest.mark.parametrize(("merge", "expected"), [(None, 11), (add_up, 66)])
def test_upserts_merge_correctly_across_compactions(spark, tmp_path, merge, expected):
    table = KeyedTable(spark, str(tmp_path), ["name"], merge)
    assert table.read() is None
    table.upsert(pairs(spark, still=7), 0)
    for version in range(1, 12):
        table.upsert(pairs(spark, busy=version), version)
        table.upsert(pairs(spark, busy=version), version)
    assert collect_by_id(table.read(), "n", "name") == {"still": 7, "busy": expected}
    assert collect_by_id(table.read(before=2), "n", "name") == {"still": 7, "busy": 1}
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 8


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["name"])
    table.upsert(spark.range(50_000).selectExpr("string(id) AS name", "id AS n"), 0)
    original_files = set(table.read().inputFiles())
    for version in range(1, 18):
        table.upsert(pairs(spark, **{"7": -version}), version)
    assert original_files < set(table.read().inputFiles())
    assert collect_by_id(table.read().filter("name IN ('7', '8')"), "n", "name") == {
        "7": -17,
        "8": 8,
    }


def test_uncommitted_version_is_ignored_and_overwritten(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["name"], add_up)
    table.upsert(pairs(spark, a=1), 0)
    writer = pairs(spark, a=100).write
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    writer.parquet(f"{tmp_path}/{1:09d}-{1:09d}")
    assert collect_by_id(table.read(), "n", "name") == {"a": 1}
    table.upsert(pairs(spark, a=2), 1)
    assert collect_by_id(table.read(), "n", "name") == {"a": 3}


def test_replace_drops_all_existing_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["name"])
    table.replace(pairs(spark, a=1, b=2), 0)
    table.replace(pairs(spark, b=3), 1)
    assert collect_by_id(table.read(), "n", "name") == {"b": 3}
