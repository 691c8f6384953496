from keepset.operators import selection
from keepset.operators.popularity import score
from keepset.sources.synthetic import uniform_table
from tests.support import get_physical_plan, record_calls, make_workload_df


def test_synthetic_table_partition_count_scales_with_size(spark):
    assert uniform_table(spark, 500_000_000).rdd.getNumPartitions() >= 500


def test_candidate_search_evaluates_features_and_scores_once(spark, monkeypatch):
    checkpoint_calls = record_calls(monkeypatch, selection, "checkpoint_with")
    unit_circle_df = spark.range(300).selectExpr(
        "id AS row_id", "sin(id) AS a", "cos(id) AS b"
    )
    assert (
        selection.select_important(
            score(unit_circle_df, make_workload_df(spark, [(1, "")])), 5
        ).count()
        == 5
    )
    (plan,) = (
        get_physical_plan(df)
        for df, agg_expr, *_ in checkpoint_calls
        if agg_expr == "count(*)"
    )
    assert plan.count("ArrowEvalPython") == plan.count("SIN(") == 1
