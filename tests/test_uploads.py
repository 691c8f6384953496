import numpy as np
import pytest

from keepset.operators.per_file import select_important_per_file
from keepset.queries.uploads import assign_row_ids, select_per_file_by_popularity
from keepset.sources.lines import read_csv_lines
from keepset.sources.sinks import read_by_key
from keepset.sources.uploads import parse_uploads
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import (
    brute_force_dissimilarity,
    brute_force_top_k,
    make_df,
    collect_sorted_tuples,
)

LINES_SCHEMA = "file_name string, line_no bigint, line_text string"


def test_parses_each_file_with_its_own_header(spark):
    texts = [" ", "B, row_id ,a,b\r", "1,7,2,3,4", "NA,+8", "1,8.0,2", ""]
    lines = [("x", line_no, text) for line_no, text in enumerate(texts, 1)] + [
        ("y", 5, "1e1"),
        ("y", 2, "c"),
    ]
    uploads = parse_uploads(make_df(spark, lines, LINES_SCHEMA))
    assert collect_sorted_tuples(uploads.rows) == [
        ("x", 3, 7, ["b", "a"], [1.0, 2.0]),
        ("x", 4, 8, ["b", "a"], [None, None]),
        ("y", 5, None, ["c"], [10.0]),
    ]
    assert collect_sorted_tuples(uploads.rejected) == [("x", 5, "1,8.0,2")]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 200)
    texts = ["größe", *map(str, range(300))]
    (tmp_path / "a+b 1.csv").write_text("\n".join(texts), encoding="latin-1")
    (tmp_path / "notes.txt").write_text("skipped")
    lines = read_csv_lines(spark, str(tmp_path), "ISO-8859-1")
    assert sorted(lines.collect()) == [
        ("a+b 1.csv", line_no, text) for line_no, text in enumerate(texts, 1)
    ]


def test_reads_spark_output_directory_as_single_file(spark, tmp_path):
    spark.range(0, 40, 1, 4).toDF("row_id").write.csv(
        str(tmp_path / "out.csv"), header=True
    )
    uploads = parse_uploads(read_csv_lines(spark, str(tmp_path)))
    assert sorted(uploads.rows.select("file_name", "row_id").collect()) == [
        ("out.csv", i) for i in range(40)
    ]
    assert uploads.rejected.count() == 0


def test_assigned_ids_are_unique_persisted_and_increasing_per_file(spark, tmp_path):
    data_dir = write_tables(
        {"table_lines": make_edge_case_tables()["table_lines"]}, tmp_path
    )
    rows_with_ids = sorted(assign_row_ids(spark, data_dir, f"{tmp_path}/out").collect())
    assert [(row.file_name, row.line_no) for row in rows_with_ids] == [
        *(("equal_rows.csv", line_no) for line_no in range(4, 9, 2)),
        *(("no_ids.csv", line_no) for line_no in range(4, 15, 2)),
    ]
    ids = [row.row_id for row in rows_with_ids]
    assert ids == sorted(set(ids)) and ids[0] >= 0
    stored_df = spark.read.parquet(f"{tmp_path}/out/numbered_lines.parquet")
    assert sorted(stored_df.collect()) == rows_with_ids


def test_per_file_selection_is_readable_by_key(spark, tmp_path):
    data_dir = write_tables(make_edge_case_tables(), tmp_path)
    selected_df = select_per_file_by_popularity(spark, data_dir, f"{tmp_path}/out")
    name = "odd header/ü:*.csv"
    file_df = read_by_key(
        spark, f"{tmp_path}/out/selections.parquet", "file_name", name
    )
    assert file_df.count() == 4
    assert collect_sorted_tuples(
        file_df.select(*selected_df.columns)
    ) == collect_sorted_tuples(selected_df.filter(selected_df.file_name == name))
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == 5


def test_importance_per_file_matches_brute_force(spark, both_plans):
    rng = np.random.default_rng(0)
    files = {
        "large": (
            rng.integers(0, 7, size=(300, 3)).astype(float),
            rng.poisson(3, size=300),
        ),
        "flat": (rng.normal(size=(150, 2)), np.ones(150, dtype=int)),
        "untouched": (rng.normal(size=(100, 5)), (np.arange(100) > 97).astype(int)),
        "gappy": (np.array([[1, np.nan], [2, 3], [4, 3.5]]), np.array([9, 0, 1])),
    }
    rows, expected = [], {}
    for name, (vectors, pops) in files.items():
        for line_no, (vector, pop) in enumerate(zip(vectors.tolist(), pops.tolist())):
            rows.append(
                (name, line_no, [None if np.isnan(x) else x for x in vector], pop)
            )
        z_scores = (vectors - np.nanmean(vectors, axis=0)) / np.nanstd(
            vectors, axis=0, ddof=1
        )
        importance = pops * brute_force_dissimilarity(z_scores)
        for rank, line_no in enumerate(
            brute_force_top_k(dict(enumerate(importance)), 6), 1
        ):
            expected[name, rank, line_no] = (
                None if np.isnan(importance[line_no]) else importance[line_no]
            )

    scored = make_df(
        spark, rows, "file_name string, line_no bigint, cells array<double>, pop bigint"
    )
    selected_rows = select_important_per_file(scored, 6).collect()
    actual = {
        (row.file_name, row.rank, row.line_no): row.importance for row in selected_rows
    }
    assert actual == pytest.approx(expected)
