import ast
import math
import re
from pathlib import Path

import numpy as np
import pytest

import keepset
from keepset.operators.features import (
    normalize_table,
    feature_stats,
    standardize,
    standardize_by_group,
)
from keepset.schema import is_internal_column
from tests.support import (
    TINY_ROWS,
    collect_by_id,
    collect_column,
    make_df,
    make_feature_df,
    collect_sorted_tuples,
)


def test_normalize_casts_features_to_double_and_invalid_values_to_null(spark):
    rows = [(1, "12", math.inf, 5), (2, "NA", math.nan, 5), (3, "-Infinity", 1.5, 5)]
    df = normalize_table(
        make_df(spark, rows, "row_id bigint, a string, b double, pop int")
    )
    assert collect_sorted_tuples(df) == [
        (1, 12.0, None),
        (2, None, None),
        (3, None, 1.5),
    ]


def test_normalize_drops_only_score_columns_and_rejects_reserved_names(spark, caplog):
    df = normalize_table(
        make_df(spark, [], "row_id bigint, _x int, rank int, Importance int")
    )
    assert df.columns == ["row_id", "_x", "rank"] and "column Importance" in caplog.text
    with pytest.raises(ValueError, match="rename the column _weight_3"):
        normalize_table(make_df(spark, [], "row_id bigint, _weight_3 int"))


def test_all_internal_column_names_are_reserved():
    package_dir = Path(keepset.__file__).parent
    source_files = [
        *package_dir.glob("operators/*.py"),
        *package_dir.glob("plans/*.py"),
    ]
    nodes = (
        node for path in source_files for node in ast.walk(ast.parse(path.read_text()))
    )
    literals = " ".join(
        str(node.value) for node in nodes if isinstance(node, ast.Constant)
    )
    names = set(re.findall(r"\b_[a-z]{3}\w*", literals))
    assert "_bound" in names and not {
        name for name in names if not is_internal_column(name)
    }


def test_generated_row_ids_are_unique_and_stable(spark):
    df = normalize_table(spark.range(500).toDF("a").repartition(5))
    values_by_id = collect_by_id(df, "a")
    assert len(values_by_id) == 500
    assert collect_by_id(df.filter("a >= 250"), "a").items() <= values_by_id.items()


def test_feature_stats_on_worked_example(spark):
    a_stats, b_stats = feature_stats(
        make_feature_df(spark, [*TINY_ROWS, (6, None, None)])
    ).collect()
    assert tuple(a_stats) == ("a", 6, 1, 4.0, pytest.approx(3.098387))
    assert tuple(b_stats) == (
        "b",
        6,
        1,
        pytest.approx(4.666667),
        pytest.approx(4.676181),
    )


def test_constant_column_standardizes_to_exactly_zero_across_partitions(spark):
    df = make_feature_df(spark, [(i, 0.1, None) for i in range(997)]).repartition(7)
    assert collect_sorted_tuples(standardize(df).select("a", "b").distinct()) == [
        (0.0, None)
    ]


def test_z_scores_are_shift_and_scale_invariant(spark):
    z_scores_df = standardize(
        make_feature_df(spark, [(i, a, 1e6 + 40 * a) for i, a, _ in TINY_ROWS])
    )
    assert collect_column(z_scores_df, "a") == pytest.approx(
        collect_column(z_scores_df, "b"), abs=1e-9
    )
    assert np.std(collect_column(z_scores_df, "a"), ddof=1) == pytest.approx(1)


def test_standardize_by_group_handles_different_vector_dimensions(spark):
    rows = [("x", [1, 5]), ("x", [2, None]), ("x", [3, 5]), ("y", [7]), ("z", [])]
    z_scores_df = standardize_by_group(
        make_df(spark, rows, "g string, v array<double>"), "g", "v"
    )
    assert collect_sorted_tuples(z_scores_df) == [
        ("x", [-1.0, 0.0]),
        ("x", [0.0, None]),
        ("x", [1.0, 0.0]),
        ("y", [0.0]),
        ("z", []),
    ]
