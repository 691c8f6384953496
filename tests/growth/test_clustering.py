import numpy as np

from keepset.operators import clustering
from tests.support import get_physical_plan, record_calls, make_scored_df


def test_centroid_sampling_plan_does_not_grow_with_centroid_count(spark, monkeypatch):
    top_rows_calls = record_calls(monkeypatch, clustering, "top_rows")
    scored_df = make_scored_df(
        spark, np.random.default_rng(0).normal(size=(15, 6)), np.ones(15)
    )
    assert len(clustering.fit_kmeans(scored_df, 16).centres) == 15
    plan_lengths = [len(get_physical_plan(df)) for df, *_ in top_rows_calls]
    assert plan_lengths[-1] < 1.5 * plan_lengths[1]
