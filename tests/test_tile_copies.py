"""Tests that replicated vector data in a dense search grows at most linearly with input size."""

import numpy as np

from reelrank.operators import tiles


def test_replication_factor_is_unchanged_for_10x_input(spark):
    def count_replicas(n_queries, n_items):
        grid = tiles._TileGrid(spark, np.array([n_queries]), np.array([n_items]), 50)
        vector_df = spark.range(1).selectExpr("id", "0 AS cell")
        return (
            grid.across_bands(vector_df).count(),
            grid.across_panels(vector_df).count(),
        )

    assert count_replicas(300_000, 200_000) == count_replicas(30_000, 20_000)


def test_tile_element_count_does_not_grow_with_vector_dimension():
    assert (
        sum(tiles.compute_tile_shape(256)) * 256
        <= sum(tiles.compute_tile_shape(64)) * 64
    )
