"""Test that query results stay complete if all shuffle output is lost while they are being read."""

import pytest

from keepset.llm import queries
from tests.test_executor_loss import read_with_executor_loss

QUERIES = [
    queries.packed_pieces,
    queries.near_duplicate_groups,
    queries.repeated_passages,
]


@pytest.mark.parametrize("run", QUERIES, ids=lambda query: query.__name__)
def test_result_is_unchanged_after_executor_loss(spark, data_dir, configure, run):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result = run(spark, data_dir)
    assert read_with_executor_loss(result) == sorted(
        tuple(row) for row in result.collect()
    )
