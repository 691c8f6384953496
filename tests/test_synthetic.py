import math
import re
from collections import Counter

import numpy as np
import pytest

from keepset.queries.synthetic import (
    generate_table,
    generate_workload,
    generate_workload_from_table,
)
from keepset.sources.catalog import FEATURES, Catalog
from keepset.sources.synthetic import (
    uniform_table,
    uniform_workload,
    workload_from_table,
)
from keepset.sources.tables import read_table, read_workload
from tests.support import brute_force_clauses, make_feature_df, collect_sorted_tuples


def assert_uniform(samples, values):
    counts = Counter(samples)
    probability = 1 / len(values)
    stddev = math.sqrt(counts.total() * probability * (1 - probability))
    assert set(counts) == set(values)
    assert all(
        abs(count - counts.total() * probability) < 5 * stddev
        for count in counts.values()
    )


def test_feature_values_are_uniform_and_independent(spark):
    matrix = uniform_table(spark, 50_000).toPandas().to_numpy()
    assert sorted(matrix[:, 0]) == list(range(50_000))
    for column in matrix.T[1:]:
        assert_uniform(column.tolist(), range(21))
    assert np.abs(np.corrcoef(matrix.T) - np.eye(7)).max() < 5 / math.sqrt(50_000)


@pytest.mark.parametrize("generate", [uniform_table, uniform_workload])
def test_generator_is_deterministic_for_given_seed(spark, generate, configure):
    rows = collect_sorted_tuples(generate(spark, 300, 4, seed=7))
    configure("spark.sql.leafNodeDefaultParallelism", 3)
    assert collect_sorted_tuples(generate(spark, 300, 4, seed=7)) == rows
    assert collect_sorted_tuples(generate(spark, 300, 4, seed=8)) != rows


def test_queries_have_uniform_lengths_columns_and_values(spark):
    texts = [row.conds for row in uniform_workload(spark, 20_000).collect()]
    assert all(re.fullmatch(r"col_\d=\d+(;col_\d=\d+)*", text) for text in texts)
    queries = [brute_force_clauses(text, FEATURES) for text in texts]
    assert all(len(dict(clauses)) == len(clauses) for clauses in queries)
    assert_uniform(map(len, queries), [1, 2, 3])
    assert_uniform((attr for clauses in queries for attr, _ in clauses), FEATURES)
    assert_uniform((value for clauses in queries for _, value in clauses), range(21))


def test_sampled_queries_match_their_source_rows(spark):
    rows = {1: (1e-7, 0.1 + 0.2, -3.0), 2: (1e22, 5.0, 1 / 3), 3: (None, 1.0, 1.0)}
    table = make_feature_df(
        spark, [(row_id, *values) for row_id, values in rows.items()], "abc"
    )
    queries = workload_from_table(table, 300, tightness=2).collect()
    assert sorted(query.q_id for query in queries) == list(range(300))
    assert_uniform((query.source_row_id for query in queries), [1, 2])
    for query in queries:
        clauses = dict(brute_force_clauses(query.conds, "abc"))
        assert len(clauses) == 2
        assert clauses.items() <= dict(zip("abc", rows[query.source_row_id])).items()
    with pytest.raises(ValueError, match="tightness"):
        workload_from_table(table, 1, tightness=4)


def test_generated_files_round_trip(spark, data_dir, tmp_path):
    catalog = Catalog(spark, data_dir)
    output = str(tmp_path)
    table = generate_table(spark, data_dir, output)
    assert table.count() == catalog.read("feature_rows").count()
    assert sorted(read_table(spark, f"{output}/table.csv").collect()) == sorted(
        table.collect()
    )

    n_lines = catalog.read("query_log").count()
    expected_sizes = {generate_workload: n_lines, generate_workload_from_table: 500}
    for generate, size in expected_sizes.items():
        workload = collect_sorted_tuples(
            generate(spark, data_dir, output).select("q_id", "conds")
        )
        assert len(workload) == size
        assert (
            collect_sorted_tuples(read_workload(spark, f"{output}/workload.csv"))
            == workload
        )
