import math
from collections import Counter

import pytest

from keepset import settings
from keepset.operators.sampling import sample_with_replacement, exact_sample
from keepset.queries.features import exact_size_sample
from keepset.sources.catalog import Catalog
from tests.support import collect_by_id, collect_sorted_tuples


def numbered(spark, count):
    return spark.range(count).toDF("row_id")


def ids(df):
    return sorted(row.row_id for row in df.collect())


@pytest.mark.parametrize(
    ("count", "rate", "size"),
    [
        (10, 0.25, 2),
        (14, 0.25, 4),
        (5, 0.5, 2),
        (7, 0.5, 4),
        (1, 0.5, 0),
        (0, 0.5, 0),
        (3, 1.5, 3),
    ],
)
def test_sample_size_is_exact_and_rounds_half_to_even(spark, count, rate, size):
    assert exact_sample(numbered(spark, count), rate).count() == size


def test_sample_is_deterministic_for_given_seed(spark):
    table = numbered(spark, 2000)
    sample = ids(exact_sample(table, 0.3))
    assert ids(exact_sample(table.orderBy(-table.row_id).repartition(3), 0.3)) == sample
    assert ids(exact_sample(table, 0.3, seed=1)) != sample
    assert set(ids(exact_sample(table, 0.1))) < set(sample)


def test_histogram_refinement_returns_same_sample(spark, configure):
    table = numbered(spark, 200_000)
    expected = exact_sample(table, 0.37).selectExpr("count(*)", "sum(row_id)").collect()
    configure(settings.MAX_COLLECT_ROWS.key, 0)
    assert (
        exact_sample(table, 0.37).selectExpr("count(*)", "sum(row_id)").collect()
        == expected
    )
    assert expected[0][0] == 74_000


def test_sample_is_uniform_across_id_ranges(spark):
    decile_counts = Counter(
        i // 4000 for i in ids(exact_sample(numbered(spark, 40_000), 0.25))
    )
    assert all(
        abs(decile_counts[i] - 1000) < 5 * math.sqrt(4000 * 0.25 * 0.75)
        for i in range(10)
    )


@pytest.mark.parametrize("rate", [-0.1, math.nan])
def test_rejects_invalid_sample_rate(spark, rate):
    with pytest.raises(ValueError, match="sample rate"):
        exact_sample(numbered(spark, 5), rate)


def test_sample_preserves_row_values(spark, data_dir):
    table = collect_sorted_tuples(Catalog(spark, data_dir).table())
    sample = collect_sorted_tuples(exact_size_sample(spark, data_dir))
    assert len(set(sample)) == len(sample) == round(len(table) / 4)
    assert set(sample) <= set(table)


def test_sample_with_replacement_is_uniform(spark):
    row_id_by_draw = collect_by_id(
        sample_with_replacement(numbered(spark, 10), 5000), "row_id", "draw"
    )
    assert sorted(row_id_by_draw) == list(range(5000))
    counts = Counter(row_id_by_draw.values())
    assert all(
        abs(counts[i] - 500) < 5 * math.sqrt(5000 * 0.1 * 0.9) for i in range(10)
    )


def test_sample_with_replacement_is_independent_of_partitioning(spark):
    table = numbered(spark, 100_000)
    row_id_by_draw = collect_by_id(
        sample_with_replacement(table, 300), "row_id", "draw"
    )
    assert len(row_id_by_draw) == 300
    assert (
        collect_by_id(
            sample_with_replacement(table.repartition(3), 300), "row_id", "draw"
        )
        == row_id_by_draw
    )


def test_sample_with_replacement_handles_empty_table(spark):
    assert sample_with_replacement(numbered(spark, 0), 5).count() == 0
