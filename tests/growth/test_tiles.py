from keepset import settings
from keepset.operators.euclidean import to_weighted_points
from keepset.plans.tiles import build_tiles
from tests.support import count_shuffled_rows


def test_blocks_are_not_shuffled_once_per_tile(spark, configure):
    configure(settings.BLOCK_ROWS.key, 20)

    def measure_shuffled_rows(n_vectors):
        vectors_df = spark.range(n_vectors).selectExpr("array(double(id)) AS vector")
        tile_sizes_df = build_tiles(to_weighted_points(vectors_df, "0")).selectExpr(
            "size(left) * size(right) AS pairs"
        )
        n_shuffled = count_shuffled_rows(tile_sizes_df)
        assert sum(row.pairs for row in tile_sizes_df.collect()) == n_vectors**2
        return n_shuffled

    assert measure_shuffled_rows(1600) < 5 * measure_shuffled_rows(400)
