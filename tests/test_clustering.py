import numpy as np
import pytest

from keepset.operators.clustering import fit_kmeans, mark_representatives
from keepset.operators.representation import summarize_nearest_picks
from keepset.queries.diversified import cluster_representatives
from keepset.sources.catalog import FEATURES, Catalog
from tests.support import collect_by_id, read_csv_lines, make_scored_df


def squared_error(points, labels):
    return ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()


def test_kmeans_converges_and_outperforms_sign_baseline(
    spark, larger_data_dir, tmp_path
):
    features_pdf = (
        Catalog(spark, larger_data_dir).table().toPandas().set_index("row_id")
    )
    points = ((features_pdf - features_pdf.mean()) / features_pdf.std()).dropna()
    result = cluster_representatives(spark, larger_data_dir, str(tmp_path)).toPandas()
    assert sorted(result.row_id) == sorted(points.index)
    result = result.set_index("row_id").loc[points.index]

    centroids = points.groupby(result.cluster).mean()
    nearest = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    assert set(centroids.index) <= set(range(16))
    assert (centroids.index[nearest] == result.cluster).mean() >= 0.98

    sign_labels = (points[FEATURES[:4]] > 0) @ [1, 2, 4, 8]
    assert squared_error(points, result.cluster) <= 0.9 * squared_error(
        points, sign_labels
    )

    most_popular = (
        result.sort_values(["pop", "row_id"], ascending=[False, True])
        .groupby("cluster")
        .head(1)
    )
    assert set(result.index[result.representative]) == set(most_popular.index)
    assert len(read_csv_lines(tmp_path / "clusters_T16.csv")) == 1 + len(most_popular)
    assert spark.read.parquet(str(tmp_path / "model.parquet")).count() == 16 * len(
        FEATURES
    )


def test_clusters_do_not_depend_on_partitioning(spark):
    df = make_scored_df(
        spark, np.random.default_rng(0).normal(size=(6000, 2)), np.ones(6000)
    )
    model, repartitioned_model = (
        fit_kmeans(input_df, 3) for input_df in (df, df.repartition(5))
    )
    assert collect_by_id(model.assign(df), "cluster") == collect_by_id(
        repartitioned_model.assign(df), "cluster"
    )


def test_centroids_are_computed_from_all_rows(spark):
    vectors = (
        np.random.default_rng(0).normal(size=(40_000, 2)) + [[0, 0], [50, 50]] * 20_000
    )
    model = fit_kmeans(make_scored_df(spark, vectors, np.ones(40_000)), 2)
    centroids = np.sort(
        model.centres * model.scaler.deviations + model.scaler.means, axis=0
    )
    assert centroids == pytest.approx(vectors.reshape(-1, 2, 2).mean(axis=0), abs=1e-9)


def test_fewer_vectors_than_clusters(spark):
    df = make_scored_df(
        spark, np.array([[1, 1], [1, 1], [2, 1], [np.nan, 1]]), [1, 2, 0, 9]
    )
    marked_df = mark_representatives(df, fit_kmeans(df, 16))
    assert collect_by_id(marked_df, "representative") == {0: False, 1: True, 2: True}


def test_rows_are_assigned_to_nearest_selected_row(spark, both_plans):
    vectors = np.random.default_rng(1).integers(0, 7, size=(300, 2)).astype(float)
    vectors[3] = np.nan
    selected_ids = [i for i in range(45) if i != 3]
    distances = np.linalg.norm(
        np.delete(vectors, 3, axis=0)[:, None] - vectors[selected_ids], axis=2
    )
    nearest = distances.round(6).argmin(axis=1)

    df = make_scored_df(spark, vectors, np.ones(300))
    summaries = sorted(summarize_nearest_picks(df, df.where("row_id < 45")).collect())
    assert [row.row_id for row in summaries] == selected_ids
    for index, row in enumerate(summaries):
        assigned = distances[nearest == index, index]
        expected = (
            (len(assigned), assigned.mean(), assigned.max())
            if len(assigned)
            else (0, None, None)
        )
        assert tuple(row)[1:] == pytest.approx(expected)
