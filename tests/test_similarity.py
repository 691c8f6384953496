import itertools
import math
import random

import pytest

from keepset.operators.similarity import find_close_pairs, find_similar_file_pairs
from tests.support import make_df, collect_sorted_tuples


@pytest.mark.parametrize("threshold", [0.2, 0.5, 1.0])
def test_similar_file_pairs_match_brute_force(spark, threshold):
    rng = random.Random(0)
    files = {
        f"f{i:02d}": {-1, *rng.sample(range(14), rng.randrange(9))} for i in range(70)
    }
    files |= {
        "huge": set(range(400)),
        "half": set(range(200)),
        "under_half": set(range(199)),
    }
    rows = [(name, i) for name, ids in files.items() for i in [*ids, *ids, None]] + [
        ("none", None)
    ]
    expected = [
        (a, b, len(x & y), len(x | y), len(x & y) / len(x | y))
        for (a, x), (b, y) in itertools.combinations(sorted(files.items()), 2)
        if len(x & y) / len(x | y) >= threshold
    ]
    actual = find_similar_file_pairs(
        make_df(spark, rows, "file_name string, row_id bigint"), threshold
    )
    assert collect_sorted_tuples(actual) == sorted(expected, key=repr)


@pytest.mark.parametrize(("width", "radius"), [(2, 1.0), (3, 0.0), (8, 7.0)])
def test_close_pairs_match_brute_force(spark, width, radius):
    rng = random.Random(1)
    values = [-4.5, -3.5, -0.5, 0, 1e-7, 0.5, 1, 3, 3.5, 4, 4.5]
    rows = [
        (rng.choice("xy"), rng.randrange(150), *rng.choices(values, k=width))
        for _ in range(200)
    ]
    rows += [("x", 1000 + i, *[0.5] * width) for i in range(100)]
    expected = {}
    for a, b in itertools.permutations(rows, 2):
        distance = math.dist(a[2:], b[2:])
        if a[0] == b[0] and a[1] < b[1] and round(distance, 6) <= radius:
            expected[a[0], a[1], b[1]] = min(
                distance, expected.get((a[0], a[1], b[1]), math.inf)
            )

    features = [f"f{i}" for i in range(width)]
    schema = ", ".join(
        ["file_name string, row_id bigint", *(f"{f} double" for f in features)]
    )
    rows_with_nulls = [("x", None, *[0.5] * width), ("x", 5000, *[None] * width)]
    actual = find_close_pairs(
        make_df(spark, rows + rows_with_nulls, schema), features, radius
    ).collect()
    assert {tuple(row)[:3]: row.distance for row in actual} == pytest.approx(expected)
