"""Tests that a task keeps only one copy of a tile's vectors in memory."""

import tracemalloc

import numpy as np
import pyarrow as pa

from reelrank.functions.vectors import from_matrix
from reelrank.operators import tiles
from reelrank.operators.tiles import SelectionCriteria


def test_query_heavy_tile_peak_memory_stays_close_to_input_size():
    matrix = np.random.default_rng(0).standard_normal((40_000, 50))
    ids = np.arange(len(matrix))[::-1]
    roles = np.where(ids < 100, tiles._ITEM, tiles._QUERY)
    tile = pa.table({"id": ids, "features": from_matrix(matrix), "role": roles})
    tracemalloc.start()
    try:
        result_batches = list(
            tiles._score_tile(
                tile.to_batches(1_000), SelectionCriteria(0.5, cosine=True), False
            )
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert result_batches and peak_bytes < 1.5 * matrix.nbytes
