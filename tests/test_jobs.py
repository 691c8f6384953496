"""End-to-end job tests from input files to output files, mostly through the CLI."""

import csv
import random
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pytest

from keepset.cli import main
from keepset.jobs.evaluation import evaluate_results
from keepset.jobs.experiments import select_and_evaluate
from keepset.jobs.request_queue import run_requests
from keepset.jobs.selection import SelectionRequest, run_selection
from keepset.operators.popularity import score
from keepset.operators.workload import InvalidWorkloadError
from keepset.queries import discover_queries
from keepset.queries.evaluation import BASELINE_FILE
from keepset.queries.evaluation_sql import EUCLIDEAN_EVALUATION
from keepset.queries.popularity import merge_row_changes
from keepset.queries.selection import select_per_app, split_keep_and_archive
from keepset.schema import SCORE_COLUMNS
from keepset.sources.catalog import FEATURES, SCHEMAS, Catalog
from keepset.sources.run_log import Stopwatch, append_run, parse_runs, read_run_log
from keepset.sources.sinks import read_by_key, write_csv, write_ordered_csv
from keepset.sources.tables import read_table, read_workload
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import (
    TINY_ROWS,
    TINY_WORKLOAD,
    assert_matches_sql,
    brute_force_dissimilarity,
    brute_force_popularity,
    brute_force_top_k,
    collect_by_id,
    read_csv_lines,
    make_df,
    make_feature_df,
    collect_sorted_tuples,
    make_workload_df,
)


def write_file(path, header, rows):
    with open(path, "w", newline="") as file:
        csv.writer(file).writerows([header.split(","), *rows])
    return str(path)


def records(output_dir):
    part_files = sorted(Path(output_dir).glob("part-*"))
    return [
        record
        for part in part_files
        for record in csv.DictReader(part.read_text().splitlines())
    ]


def read_selected_ids(output_dir):
    return [int(record["row_id"]) for record in records(output_dir)]


@pytest.fixture
def inputs(tmp_path):
    table = write_file(tmp_path / "R_2k.csv", "row_id,a,b", TINY_ROWS)
    lines = [*TINY_WORKLOAD, (9, "c=1"), ("x", "a=9")]
    return table, write_file(tmp_path / "queries.csv", "query_id,conditions", lines)


def select(inputs, output, options):
    table, queries = inputs
    path_args = ["--input", table, "--queries", queries, "--output", str(output)]
    main(["select", *path_args, *options.split()])


def test_select_writes_selection_quarantine_and_run_log(spark, inputs, tmp_path):
    output = tmp_path / "results" / "method1.csv"
    select(inputs, output, "--method 2 --threshold 6")
    select(inputs, output, "--method 1 --threshold 3")

    assert read_csv_lines(output) == [
        "row_id,a,b,pop",
        "1,3.0,4.0,4",
        "2,3.0,4.0,4",
        "4,3.0,0.0,3",
    ]
    reasons = {record["reason"] for record in records(f"{output}.quarantine")}
    assert reasons == {"unknown_attribute", "missing_id"}
    runs = parse_runs(read_run_log(spark, f"{tmp_path}/results/timings_summary.csv"))
    assert collect_sorted_tuples(
        runs.select("method", "dataset", "threshold", "rows")
    ) == [
        ("method1", inputs[0], 3, 2000),
        ("method2", inputs[0], 6, 2000),
    ]


def test_standardize_writes_z_scores_unless_keep_original_is_set(
    spark, inputs, tmp_path
):
    for option, expected_value in [("", -1 / 3.098387), ("--keep-original", 3)]:
        select(
            inputs, tmp_path / "out", f"--method 2 --threshold 4 --standardize {option}"
        )
        top_record = records(tmp_path / "out")[0]
        assert read_selected_ids(tmp_path / "out") == [1, 2, 4, 3]
        assert float(top_record["a"]) == pytest.approx(expected_value)
        assert float(top_record["importance"]) == pytest.approx(4 * 1.505828)


def test_greedy_writes_rows_in_selection_order(spark, inputs, tmp_path):
    select(inputs, tmp_path / "out", "--method 2 --threshold 4 --greedy")
    assert read_selected_ids(tmp_path / "out") == [1, 4, 3, 0]


def test_select_supports_text_ids(spark, inputs, tmp_path, both_plans):
    rows = [(f"item {row_id}", a, b) for row_id, a, b in TINY_ROWS]
    table = write_file(tmp_path / "named.csv", "row_id,a,b", rows)
    select((table, inputs[1]), tmp_path / "out", "--method 2 --threshold 3 --text-ids")
    assert [r["row_id"] for r in records(tmp_path / "out")] == [
        "item 1",
        "item 2",
        "item 4",
    ]


def test_hits_are_aggregated_across_duplicate_row_ids(spark, tmp_path, both_plans):
    rows = [*TINY_ROWS, (5, 3, 4), (3, 0, 0), (3, 0, 0), (0, None, 8)]
    lines = [*TINY_WORKLOAD, (9, "row_id=5")]
    table = write_file(tmp_path / "table.csv", "row_id,a,b", rows)
    queries = write_file(tmp_path / "queries.csv", "q_id,conds", lines)
    select((table, queries), tmp_path / "out", "--method 2 --threshold 7")

    pops = brute_force_popularity(rows, lines, "ab")
    distances = brute_force_dissimilarity(np.array(rows, dtype=float)[:, 1:])
    scores = {(row[0], i): pops[row[0]] * distances[i] for i, row in enumerate(rows)}
    top_keys = brute_force_top_k(scores, 7)
    assert read_selected_ids(tmp_path / "out") == [row_id for row_id, _ in top_keys]
    importances = [float(record["importance"]) for record in records(tmp_path / "out")]
    assert importances == pytest.approx([scores[key] for key in top_keys])


@pytest.mark.parametrize("encoding", ["UTF-16", "ISO-8859-1"])
def test_read_table_supports_non_utf8_encodings(spark, tmp_path, encoding):
    (tmp_path / "table.csv").write_bytes(
        "row_id,größe\r\n1,2\r\n3,4\r\n".encode(encoding)
    )
    table = read_table(spark, f"{tmp_path}/table.csv", encoding)
    assert collect_by_id(table, "größe") == {1: 2, 3: 4}


def test_select_supports_common_feature_names(spark, tmp_path, both_plans):
    feature_names = "condition,weight,size,count,group,vector,mean,value,rank,n,sign"
    rows = [(i, *[i] * 11) for i in range(4)]
    table = write_file(tmp_path / "houses.csv", f"row_id,{feature_names}", rows)
    queries = write_file(
        tmp_path / "q.csv", "q_id,conds", [(1, "condition=2"), (1, "size=3")]
    )
    select((table, queries), tmp_path / "out", "--method 2 --threshold 2 --standardize")
    assert (
        read_csv_lines(tmp_path / "out")[0] == f"row_id,{feature_names},pop,importance"
    )
    assert read_selected_ids(tmp_path / "out") == [3, 2]


def test_column_name_collisions_never_silently_drop_features(spark, tmp_path, capsys):
    header = "row_id,_x,rank,gain,line,ranking"
    table = write_file(
        tmp_path / "table.csv", header, [(i, *[5 + i] * 5) for i in range(3)]
    )
    inputs = table, write_file(tmp_path / "q.csv", "q_id,conds", [(1, "_x=6")])
    expected_line = "1,6.0,6.0,6.0,6.0,6.0,1"
    for method in (1, 2):
        select(inputs, tmp_path / "out", f"--method {method} --threshold 1")
        assert read_csv_lines(tmp_path / "out")[1].startswith(expected_line)

    queue = make_df(spark, [(1, 1, 1, None, None)], SCHEMAS["run_requests"])
    run_requests(queue, *inputs, f"{tmp_path}/queue")
    output_lines = read_csv_lines(
        tmp_path / "queue/selections/folder=method1_request1.csv"
    )
    assert output_lines == [f"{header},pop", expected_line]

    with pytest.raises(SystemExit):
        select(inputs, tmp_path / "out", "--method 2 --threshold 1 --greedy")
    assert "rename the column rank, gain" in capsys.readouterr().err


def test_write_ordered_csv_writes_requested_number_of_files(spark, tmp_path):
    df = spark.range(118_300).selectExpr("118299 - id AS row_id")
    for n_files in (1, 3):
        write_ordered_csv(df, str(tmp_path), ["row_id"], n_files=n_files)
        assert len(list(tmp_path.glob("part-*"))) == n_files
        assert read_selected_ids(tmp_path) == list(range(118_300))


def test_strict_mode_fails_before_writing(spark, inputs, tmp_path):
    with pytest.raises(InvalidWorkloadError, match="query 9"):
        run_selection(
            spark, SelectionRequest(1, *inputs, 3, f"{tmp_path}/out", strict=True)
        )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("options", "reason"),
    [
        ("--method 3 --threshold 1", "1 or 2"),
        ("--method 1 --threshold -1", "0 or more"),
        ("--method 2 --threshold 1 --distance Cosine", "'Cosine'"),
        ("--method 2 --threshold 1 --sample_rate -1", "sample rate"),
        ("--method 1 --threshold 1 --output absent/", "would replace"),
    ],
)
def test_arguments_are_validated_before_reading_input(options, reason, capsys):
    with pytest.raises(SystemExit):
        select(("absent/table.csv", "absent/queries.csv"), "unused", options)
    assert reason in capsys.readouterr().err


def test_write_csv_only_overwrites_previous_output(spark, inputs, tmp_path):
    for path in (str(tmp_path), inputs[0]):
        with pytest.raises(ValueError, match="not the output of an earlier run"):
            write_csv(spark.range(1), path)
    assert read_table(spark, inputs[0]).count() == len(TINY_ROWS)


@pytest.mark.parametrize("name", ["results", "results[1]", "{a,b}*"])
def test_write_csv_does_not_overwrite_output_containing_unrelated_files(
    spark, tmp_path, name
):
    output_dir = tmp_path / name
    for _ in range(2):
        write_csv(spark.range(1), str(output_dir))
    (output_dir / "notes.txt").write_text("keep")
    with pytest.raises(ValueError, match="not the output of an earlier run"):
        write_csv(spark.range(1), str(output_dir))
    assert (output_dir / "notes.txt").read_text() == "keep"


@pytest.mark.parametrize(
    "command",
    [
        "select --method 1 --threshold 1 --input x/../data/t --queries q --output ./data",
        "select --method 1 --threshold 1 --input t --queries q --output o --quarantine q",
        "evaluate --results-dir results --dataset t --output t",
        "generate-workload --input t --output t/",
        "runtime-series --run-log log --output log",
    ],
)
def test_commands_refuse_to_overwrite_their_input(spark, command, capsys):
    with pytest.raises(SystemExit):
        main(command.split())
    assert "would replace" in capsys.readouterr().err


def test_run_log_supports_concurrent_appends(spark, tmp_path):
    def log_run(budget):
        append_run(spark, str(tmp_path), "method1", "R_1k.csv", budget, Stopwatch())

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(log_run, range(16)))
    runs = parse_runs(read_run_log(spark, str(tmp_path)))
    assert sorted(run.threshold for run in runs.collect()) == list(range(16))


def test_read_table_generates_missing_ids_and_rejects_malformed_ids(spark, tmp_path):
    table = read_table(
        spark, write_file(tmp_path / "a.csv", " a ,b", [(" 1", "NA"), (1, "")])
    )
    assert table.columns == ["row_id", "a", "b"]
    assert table.select("row_id").distinct().count() == 2
    assert collect_sorted_tuples(table.select("a", "b")) == [(1.0, None)] * 2
    with pytest.raises(Exception, match="row_id is not an integer: x7"):
        read_table(
            spark, write_file(tmp_path / "b.csv", "Row_ID,a", [("x7", 1)])
        ).collect()


def test_workload_csv_round_trips_special_characters(spark, tmp_path):
    lines = [(1, ' say "a, b";a=1 '), (2, "a=1\n;b=2"), (None, "\\"), (4, None)]
    write_csv(make_workload_df(spark, lines), f"{tmp_path}/queries")
    assert collect_sorted_tuples(read_workload(spark, f"{tmp_path}/queries")) == sorted(
        lines, key=repr
    )
    with pytest.raises(ValueError, match="q_id,conds or query_id,conditions"):
        read_workload(spark, write_file(tmp_path / "other.csv", "id,text", []))


def test_large_workload_file_is_split_into_partitions(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    lines = [(i, f' say "a, b";a={i} ') for i in range(300)] + [(None, None)]
    workload = read_workload(
        spark, write_file(tmp_path / "queries.csv", "q_id,conds", lines)
    )
    assert workload.rdd.getNumPartitions() > 1
    assert collect_sorted_tuples(workload) == sorted(lines, key=repr)


def test_each_accepted_request_writes_output_dir_and_log_entry(
    spark, inputs, tmp_path, caplog
):
    queue = [
        (1, 2, 4, "cosine", None),
        (2, 2, 1, "cosine", False),
        (3, 1, 0, "x", True),
    ]
    queue = make_df(spark, [*queue, (4, 2, None, None, None)], SCHEMAS["run_requests"])
    assert collect_sorted_tuples(run_requests(queue, *inputs, f"{tmp_path}/out")) == [
        (1, "done", 4, 12, [4, 0, 1, 2]),
        (2, "done", 1, 3, [4]),
        (3, "done", 0, 0, []),
        (4, "rejected", None, None, None),
    ]
    assert read_selected_ids(
        tmp_path / "out/selections/folder=method2_request1.csv"
    ) == [4, 0, 1, 2]
    assert read_csv_lines(tmp_path / "out/selections/folder=method1_request3.csv") == [
        "row_id,a,b,pop"
    ]
    runs = parse_runs(read_run_log(spark, f"{tmp_path}/out/timings_summary.csv"))
    timings = collect_by_id(runs, "t_compute", "threshold")
    assert sorted(timings) == [0, 1, 4] and timings[1] == timings[4] > 0
    assert "request 4 is rejected" in caplog.text
    assert "0 or more" in records(tmp_path / "out/rejected")[0]["reason"]

    summary = evaluate_results(
        spark, f"{tmp_path}/out/selections", f"{tmp_path}/grades", ["a", "b"]
    )
    assert collect_by_id(summary, "method", "rows") == {
        0: "method1",
        1: "method2",
        4: "method2",
    }


def test_spark_job_count_does_not_scale_with_queue_length(spark, inputs, tmp_path):
    def count_jobs(n_requests):
        requests = [(i, 1, i + 1, None, None) for i in range(n_requests)]
        queue = make_df(spark, requests, SCHEMAS["run_requests"])
        spark.sparkContext.setLocalProperty(
            "spark.jobGroup.id", f"queue of {n_requests}"
        )
        assert (
            len(run_requests(queue, *inputs, f"{tmp_path}/out").collect()) == n_requests
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert len(list(tmp_path.glob("out/selections/folder=*/part-*"))) == n_requests
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(
                f"queue of {n_requests}"
            )
        )

    assert count_jobs(40) <= count_jobs(2) + 2
    assert count_jobs(0) > 0


def test_evaluate_handles_files_with_different_schemas(spark, inputs, tmp_path):
    results_dir = tmp_path / "results"
    (results_dir / "nested").mkdir(parents=True)
    write_file(
        results_dir / "method1_a.csv", "row_id,a,b,pop", [(1, 3, 4, 4), (0, 0, 0, 2)]
    )
    write_file(
        results_dir / "method2_b.csv",
        "b,importance,A,row_id",
        [(4, 9, 3, 1), (8, 9, 6, 3)],
    )
    write_file(results_dir / "gaps.csv", '"row_id","a","b"', [(1, 3, ""), ("", 1, 1)])
    write_file(results_dir / "empty.csv", "row_id,a,b,pop", [])
    for skipped_file in ("my_Timings.csv", "nested/c.csv", "d.csv.bak"):
        write_file(results_dir / skipped_file, "row_id,a,b", [(1, 1, 1)])

    summary_path = results_dir / "summary.csv"
    for baseline in ("method1_a.csv", str(results_dir / "method1_a.csv")):
        path_args = [
            "--results-dir",
            results_dir,
            "--dataset",
            inputs[0],
            "--output",
            summary_path,
        ]
        main(["evaluate", *map(str, path_args), "--baseline", baseline])
        assert read_csv_lines(summary_path) == [
            "method,file,rows,imp_mean,diversity,imp_rprime,jaccard",
            "empty.csv,empty.csv,0,1.0,0.0,0.0,0.0",
            "gaps.csv,gaps.csv,2,1.0,0.0,0.0,0.5",
            "method1,method1_a.csv,2,3.0,5.0,15.0,1.0",
            f"method2,method2_b.csv,2,1.0,5.0,5.0,{1 / 3}",
        ]
    assert [
        record["file_name"] for record in records(f"{summary_path}.incomplete")
    ] == ["gaps.csv"]


def test_evaluate_requires_features_but_not_ids_and_reports_unreadable_files(
    spark, tmp_path
):
    results_dir = tmp_path / "results"
    output = f"{tmp_path}/summary.csv"
    results_dir.mkdir()
    write_file(results_dir / "no_ids.csv", "a,b,pop", [(3, 4, 4), (0, 0, 2)])
    write_file(results_dir / "other.csv", "row_id,a", [(1, 1)])
    (results_dir / "timings.csv").write_bytes("größe".encode("latin-1"))
    summary = evaluate_results(spark, str(results_dir), output, ["a", "b"])
    assert collect_by_id(summary, "imp_rprime", "file") == {"no_ids.csv": 15}
    assert read_csv_lines(f"{output}.skipped") == [
        "file_name,status",
        "other.csv,missing_features",
    ]

    (results_dir / "latin.csv").write_bytes("a,b,größe".encode("latin-1"))
    with pytest.raises(ValueError, match="latin.csv is not in UTF-8"):
        evaluate_results(spark, str(results_dir), output, ["a", "b"])


def test_csv_evaluation_matches_sql_on_stored_selections(spark, data_dir, tmp_path):
    rows_by_file = defaultdict(list)
    for row in Catalog(spark, data_dir).read("selection_rows").collect():
        rows_by_file[row.file_name].append(row)
    results_dir = tmp_path / "results"
    rng = random.Random(0)
    for name, rows in rows_by_file.items():
        score_columns = [
            c for c in SCORE_COLUMNS if any(row[c] is not None for row in rows)
        ]
        header = ["row_id", *FEATURES, *score_columns]
        rng.shuffle(header)
        (results_dir / name).parent.mkdir(parents=True, exist_ok=True)
        write_file(
            results_dir / name,
            ",".join(header),
            ([row[c] for c in header] for row in rows),
        )

    output = f"{tmp_path}/summary.csv"
    summary = evaluate_results(
        spark, str(results_dir), output, FEATURES, baseline=BASELINE_FILE
    )
    assert_matches_sql(summary, EUCLIDEAN_EVALUATION, data_dir)


def test_evaluate_supports_text_ids(spark, tmp_path):
    baseline_path = write_file(
        tmp_path / "first.csv", "row_id,a", [("item 1", 0), ("item 2", 1)]
    )
    write_file(
        tmp_path / "second.csv", "row_id,a", [("item 2", 1), ("item 3", 2), ("", 3)]
    )
    for baseline in ("first.csv", baseline_path):
        summary = evaluate_results(
            spark,
            str(tmp_path),
            f"{tmp_path}/summary.csv",
            ["a"],
            baseline=baseline,
            text_ids=True,
        )
        assert collect_by_id(summary, "jaccard", "file") == {
            "first.csv": 1,
            "second.csv": 1 / 3,
        }


@pytest.mark.parametrize("stated", ["UTF-8", "UTF-16"])
def test_evaluate_reads_files_with_mixed_encodings(spark, tmp_path, stated):
    encodings = ["utf-8", "utf-16-le", "utf-16-be"]
    for encoding in encodings:
        text = "\ufeffrow_id,a,b,pop\r\n1,3,4,4\r\n0,0,0,2\r\n"
        (tmp_path / f"{encoding}.csv").write_bytes(text.encode(encoding))
    summary = evaluate_results(
        spark, str(tmp_path), f"{tmp_path}/out", ["a", "b"], encoding=stated
    )
    assert collect_sorted_tuples(summary.select("rows", "imp_rprime")) == [
        (2, 15)
    ] * len(encodings)


def test_evaluate_rejects_unsupported_metric(spark):
    with pytest.raises(ValueError, match="manhattan"):
        evaluate_results(spark, "absent", "unused", ["a"], metric="manhattan")


def test_experiment_rerun_overwrites_partial_output(spark, tmp_path):
    scored_df = score(
        make_feature_df(spark, TINY_ROWS), make_workload_df(spark, TINY_WORKLOAD)
    )
    first_run = collect_sorted_tuples(select_and_evaluate(scored_df, 4, str(tmp_path)))
    write_file(
        tmp_path / "method2_T4.csv" / "part-left-over.csv", "row_id,a,b", [(9, 9, 9)]
    )
    assert (
        collect_sorted_tuples(select_and_evaluate(scored_df, 4, str(tmp_path)))
        == first_run
    )
    assert [row[5] for row in first_run] == pytest.approx([14.378002] * 2)


def test_pipeline_from_generated_input_to_runtime_series(spark, tmp_path):
    table = f"{tmp_path}/R_1k_d3.csv"
    queries = f"{tmp_path}/queries.csv"
    main(f"generate-table --rows 1000 --cols 3 --output {table}".split())
    main(
        f"generate-workload --num-queries 40 --input {table} --output {queries}".split()
    )
    select((table, queries), tmp_path / "out", "--method 1 --threshold 40 --strict")
    assert all(int(record["pop"]) > 0 for record in records(tmp_path / "out"))

    log_dir = tmp_path / "timings_summary.csv"
    (log_dir / "older.txt").write_text(
        "method1,t.csv,5,1,1,1,1,4\nmethod1,R_9k,5,1,1,1,1,4\ncut,off\n"
    )
    main(f"runtime-series --run-log {log_dir} --output {tmp_path}/series".split())
    assert [record["rows"] for record in records(tmp_path / "series")] == [
        "1000.0",
        "9000.0",
        "",
    ]
    assert records(tmp_path / "series.quarantine") == [{"line_text": "cut,off"}]


def test_scale_sweep_reports_both_methods_at_each_size(spark, tmp_path):
    main(
        f"scale-sweep --base-rows 200 --scales 1,3 --threshold 20 --output {tmp_path}".split()
    )
    runs = {(r["method"], int(r["table_rows"])): r for r in records(tmp_path)}
    assert list(runs) == [
        ("method1", 200),
        ("method1", 600),
        ("method2", 200),
        ("method2", 600),
    ]
    for size in (200, 600):
        assert float(runs["method1", size]["imp_mean"]) >= float(
            runs["method2", size]["imp_mean"]
        )
        assert float(runs["method1", size]["diversity"]) < float(
            runs["method2", size]["diversity"]
        )
    assert all(
        float(run["seconds"]) > 0 and run["rows"] == "20" for run in runs.values()
    )


def test_run_command_lists_queries_and_writes_results(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert set(discover_queries()) <= set(capsys.readouterr().out.split())

    data_dir = write_tables(make_edge_case_tables(), tmp_path)
    output = tmp_path / "out"
    for name in ("feature_stats", "compact_workload", "compact_workload"):
        main(["run", name, "--data-dir", data_dir, "--output", str(output)])
        result_df = spark.read.parquet(f"{output}/{name}.result")
        assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
            discover_queries()[name](spark, data_dir)
        )
    assert (output / "compact_workload.parquet").is_dir()


def test_archive_split_rerun_writes_each_row_exactly_once(spark, data_dir, tmp_path):
    for _ in range(2):
        n_rows = split_keep_and_archive(spark, data_dir, str(tmp_path)).count()
    kept_df, archived_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("kept", "archived")
    )
    assert kept_df.count() == -(-n_rows // 10)
    assert kept_df.union(archived_df).select("row_id").distinct().count() == n_rows
    assert "col_6" in archived_df.columns


def test_merge_is_idempotent(spark, data_dir, tmp_path):
    merged_rows = collect_sorted_tuples(
        merge_row_changes(spark, data_dir, str(tmp_path))
    )
    assert (
        collect_sorted_tuples(merge_row_changes(spark, data_dir, str(tmp_path)))
        == merged_rows
    )


def test_select_per_app_writes_one_partition_per_app(spark, tmp_path):
    selected_df = select_per_app(
        spark, write_tables(make_edge_case_tables(), tmp_path), f"{tmp_path}/out"
    )
    path = tmp_path / "out" / "selections.parquet"
    apps = ["a", "A", "", "ü/="]
    assert len(
        {partition_dir.name.lower() for partition_dir in path.glob("folder=*")}
    ) == len(apps)
    for app in apps:
        app_rows = collect_sorted_tuples(read_by_key(spark, str(path), "app", app))
        assert len(app_rows) == 100 and app_rows == collect_sorted_tuples(
            selected_df.filter(selected_df.app == app)
        )
