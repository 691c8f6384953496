"""The streaming jobs end with the batch result, however their input is cut and interrupted."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from keepset.jobs.scored_table import ScoredTable
from keepset.queries import streams, streams_sql
from keepset.sources.catalog import SCHEMAS
from keepset.sources.keyed_table import KeyedTable
from keepset.streaming.selection import CdcSelectionJob, TopPopularJob
from tests.odd_tables import MONDAY, make_edge_case_tables, write_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    make_df,
    make_feature_df,
    collect_sorted_tuples,
    make_workload_df,
)

JOBS = {
    streams.stream_query_ingest: ("query_log", streams_sql.STORED_WORKLOAD),
    streams.stream_top_popular: ("query_log", streams_sql.MOST_POPULAR_IN_LOG),
    streams.stream_hit_rate: ("query_log", streams_sql.HOURLY_HIT_RATE),
    streams.stream_clause_demand: ("query_log", streams_sql.SLIDING_CLAUSE_DEMAND),
    streams.stream_selection_under_changes: (
        "row_changes",
        streams_sql.MOST_POPULAR_AFTER_CHANGES,
    ),
    streams.stream_evaluate_selections: (
        "selection_rows",
        streams_sql.STREAMING_EVALUATION,
    ),
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_a_job_resumes_after_a_stop_within_a_batch(spark, tmp_path, monkeypatch, job):
    source, sql = JOBS[job]
    tables = make_edge_case_tables()
    rows = tables.pop(source)
    random.Random(0).shuffle(rows)
    data_dir = write_tables(tables, tmp_path)
    output = f"{tmp_path}/output"
    arrivals = tmp_path / f"{source}.parquet"
    arrivals.mkdir()

    def deliver(name, part):
        pq.write_table(
            make_arrow_table(part, SCHEMAS[source]), arrivals / f"{name}.parquet"
        )

    write = KeyedTable._write

    def write_and_stop(*args):
        write(*args)
        raise RuntimeError("stopped on purpose")

    deliver("first", rows[3::2])
    job(spark, data_dir, output)

    deliver("second", rows[4::2])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(KeyedTable, "_write", write_and_stop)
        job(spark, data_dir, output)

    deliver("a_few_late_rows", rows[:3])
    job(spark, data_dir, output)

    deliver("nothing", [])
    assert_matches_sql(job(spark, data_dir, output), sql, data_dir)


def test_the_table_is_ranked_again_only_when_the_reserve_runs_out(
    spark, tmp_path, monkeypatch
):
    table = make_feature_df(spark, [(row_id, 0) for row_id in range(20)], "a")
    job = CdcSelectionJob(
        table, make_workload_df(spark, [(1, "a=1")]), str(tmp_path), budget=1
    )
    scans, rows = [], ScoredTable.rows
    monkeypatch.setattr(
        ScoredTable, "rows", lambda stored: scans.append(1) or rows(stored)
    )

    def pick_after(batch_id, *changes):
        dated = [(*change, MONDAY) for change in changes]
        schema = (
            "change_id bigint, row_id bigint, op string, a double, changed_at timestamp"
        )
        job.process(make_df(spark, dated, schema), batch_id)
        return job.result().first().row_id, len(scans)

    assert pick_after(0, (5, 15, "delete", None)) == (0, 1)
    assert pick_after(1, (6, 0, "delete", None), (4, 15, "upsert", 1)) == (1, 1)
    assert pick_after(2, (7, 17, "upsert", 1)) == (17, 1)
    assert pick_after(3, *((10 + i, i, "delete", None) for i in (1, 2, 3, 17))) == (
        4,
        2,
    )


def test_a_batch_of_redeliveries_is_not_scored(spark, tmp_path):
    job = TopPopularJob(
        make_feature_df(spark, [(1, 0), (2, 1)], "a"), str(tmp_path), budget=1
    )
    for batch_id in range(2):
        job.process(make_workload_df(spark, [(1, "a=1")]), batch_id)
    assert collect_sorted_tuples(job.result()) == [(1, 2, 1)]
    assert len(list(tmp_path.glob("popularity/*"))) == 1


def test_ingest_accounts_for_every_line(spark, tmp_path):
    log = make_edge_case_tables()["query_log"]
    data_dir = write_tables({"query_log": log}, tmp_path)
    output = f"{tmp_path}/output"
    streams.stream_query_ingest(spark, data_dir, output)
    stored = streams.stream_query_ingest(spark, data_dir, output)
    set_aside = (
        spark.read.parquet(f"{output}/quarantine").filter("reason IS NOT NULL").count()
    )
    assert set_aside > 0
    assert stored.selectExpr("sum(n_deliveries)").first()[0] + set_aside == len(log)
