"""Test data, helpers and brute-force reference implementations of the operators."""

import datetime
import itertools
import math
import random
import re
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keepset.sources.catalog import SCHEMAS

# Covers a zero vector, a duplicate, parallel vectors, and a row that matches no query.
TINY_ROWS = [(0, 0, 0), (1, 3, 4), (2, 3, 4), (3, 6, 8), (4, 3, 0), (5, 9, 12)]
TINY_WORKLOAD = [
    (0, "a=3"),
    (1, "a=3"),
    (2, "a=3;b=4"),
    (3, " b = 8 ; "),
    (4, "a=0"),
    (4, "b=0"),
    (5, "a=3;a=6"),
    (6, "a=6;a=6.0"),
    (7, "junk;b=4"),
    (8, "a=99"),
]
TINY_POPS = {0: 1, 1: 4, 2: 4, 3: 2, 4: 3, 5: 0}


def make_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_feature_df(spark, rows, features="ab"):
    return make_df(
        spark, rows, ", ".join(["row_id bigint", *(f"{n} double" for n in features)])
    )


def make_scored_df(spark, vectors, pops):
    """Create a scored DataFrame with row IDs starting at 0. NaN values become null."""
    feature_arrays = {
        f"f{i}": pa.array(column, from_pandas=True)
        for i, column in enumerate(vectors.T)
    }
    columns = {
        "row_id": np.arange(len(vectors)),
        **feature_arrays,
        "pop": np.asarray(pops, dtype=np.int64),
    }
    return spark.createDataFrame(pa.table(columns))


def make_workload_df(spark, lines):
    return make_df(spark, lines, "q_id bigint, conds string")


def collect_by_id(df, column, key="row_id"):
    pairs = df.select(key, column).collect()
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def collect_column(df, column, order_by="row_id"):
    """Collect a column as a NumPy array, converting nulls to NaN."""
    return np.array(
        [value for _, value in sorted(collect_by_id(df, column, order_by).items())],
        dtype=float,
    )


def collect_sorted_tuples(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def read_csv_lines(output_dir):
    """Read the lines of a CSV output directory, which must contain exactly one part file."""
    (part_file,) = Path(output_dir).glob("part-*")
    return part_file.read_text().splitlines()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df):
    """Execute the DataFrame's own plan and return the number of shuffle records written."""
    return _sum_plan_metric(df, "Exchange", "shuffleRecordsWritten")


def count_scanned_rows(df):
    """Execute the DataFrame's own plan and return the number of rows scanned from Parquet."""
    return _sum_plan_metric(df, "Scan parquet", "numOutputRows")


def _sum_plan_metric(df, node_name, metric):
    def sum_subtree(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        children = node.children()
        child_total = sum(
            sum_subtree(children.apply(i)) for i in range(children.size())
        )
        if node.nodeName().strip() != node_name:
            return child_total
        return child_total + node.metrics().apply(metric).value()

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator counting the rows any job reads from it."""
    n_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), n_read


def record_calls(monkeypatch, module, name):
    """Spy on a module's function and return a list that records each call's positional arguments."""
    calls, original = [], getattr(module, name)

    def spy(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(module, name, spy)
    return calls


def random_rows(seed, count, width, values=(0, 1, 2, 2.5, None)):
    rng = random.Random(seed)
    return [(3 * i, *rng.choices(values, k=width)) for i in range(count)]


def random_workload(seed, count, n_ids, features):
    """Generate lines with mixed formatting, duplicate IDs, row_id clauses and invalid clauses."""
    rng = random.Random(seed)
    attrs = [*features * 6, *features.upper(), "row_id", "unknown"]
    values = [*["0", "1", "2", "2.5"] * 6, "-0", "+1", " 2.00\t", "25e-1", "3", "x"]

    def random_conds():
        n_clauses = rng.choices(range(5), weights=[1, 30, 40, 20, 5])[0]
        return ";".join(
            f"{rng.choice(attrs)}={rng.choice(values)}" for _ in range(n_clauses)
        )

    return [(rng.randrange(n_ids), random_conds()) for _ in range(count)]


def brute_force_clauses(conds, columns):
    """Parse a workload line into (attribute, value) pairs, or return None if it is invalid."""
    tokens = [token.split("=", 1) for token in (conds or "").split(";") if "=" in token]
    clauses = []
    for attr, text in ((attr.strip().lower(), text.strip()) for attr, text in tokens):
        is_number = re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
        )
        if attr not in columns or not is_number or not math.isfinite(float(text)):
            return None
        clauses.append((attr, float(text)))
    return clauses


def brute_force_matches(rows, lines, features):
    """Return a (row_id, q_id) pair for every match between a row and a valid workload line."""
    columns = ["row_id", *features]
    parsed = [
        (q_id, brute_force_clauses(conds, columns))
        for q_id, conds in lines
        if q_id is not None
    ]
    return [
        (row[0], q_id)
        for q_id, clauses in parsed
        if clauses is not None
        for row in rows
        if all(row[columns.index(attr)] == value for attr, value in clauses)
    ]


def brute_force_popularity(rows, lines, features):
    pops = dict.fromkeys((row[0] for row in rows), 0)
    for row_id, _ in set(brute_force_matches(rows, lines, features)):
        pops[row_id] += 1
    return pops


def brute_force_top_k(scores, budget):
    """Return the top IDs by score rounded to six decimals. NaN sorts last; lower IDs win ties."""

    def sort_key(row_id):
        score = scores[row_id]
        return math.inf if math.isnan(score) else -round(score, 6), row_id

    return sorted(scores, key=sort_key)[:budget]


def brute_force_dissimilarity(vectors, metric="euclidean"):
    complete = vectors[~np.isnan(vectors).any(axis=1)]
    norms = np.linalg.norm(complete, axis=1)
    means = []
    for x in vectors:
        if metric == "cosine":
            distances = 1 - complete @ x / (norms * np.linalg.norm(x) + 1e-8)
        else:
            distances = np.linalg.norm(complete - x, axis=1)
            distances = distances[distances != 0]
        means.append(distances.mean() if len(distances) else np.nan)
    return np.array(means)


def brute_force_diversity(vectors, metric="euclidean"):
    def cosine_distance(x, y):
        norm_product = np.linalg.norm(x) * np.linalg.norm(y)
        return 1 - (x @ y / norm_product if norm_product else 0)

    distance = cosine_distance if metric == "cosine" else math.dist
    complete = vectors[~np.isnan(vectors).any(axis=1)]
    return np.mean(
        [distance(x, y) for x, y in itertools.combinations(complete, 2)] or [0]
    )


def assert_matches_sql(df, sql, data_dir):
    """Assert that the DataFrame has the same columns and rows as the DuckDB result, in any row order."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(name)
        expected = conn.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        _normalize_rows(actual), _normalize_rows(expected)
    ):
        assert actual_row[0] == expected_row[0]
        assert actual_row[1] == pytest.approx(expected_row[1], rel=1e-9, abs=1e-9)


def _normalize_rows(table):
    """Return sorted rows, each split into exact comparison keys and floating-point values."""

    def to_exact_key(value):
        if isinstance(value, datetime.datetime):
            return repr(value.utctimetuple()), value.microsecond
        return "double" if isinstance(value, float) else repr(value), 0

    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        (list(map(to_exact_key, r)), [v for v in r if isinstance(v, float)])
        for r in rows
    )
