"""Exact search over dense vectors by dot product or cosine similarity.

Items that fit in one panel form a single cell. Larger sets are clustered into cells, and a query
probes only the cells whose score upper bound is high enough. The savings depend on how tightly
the directions cluster and how widely the norms vary; pruning never changes the result.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lit

from reelrank.execution import NARROW_ROW_BYTES, run_in_parallel, materialize
from reelrank.functions.vectors import normalize_rows
from reelrank.operators import cells, lists, tiles
from reelrank.operators.joins import lookup_join
from reelrank.operators.tiles import PartitionedVectors, SelectionCriteria

# Safety margin, well above the floating-point error in an angle or score.
_MARGIN = 1e-6
# Below this ratio of query count to panel size, clustering the items costs more than it saves.
_FEW_QUERIES = 1 / 16
# Approximate task memory used by one sparse vector term, measured in dense values.
_VALUES_PER_TERM = 8


def search(
    queries: DataFrame,
    items: DataFrame,
    selection: SelectionCriteria,
    excluded: DataFrame | None = None,
    cluster: bool = True,
) -> DataFrame:
    """Return a ranked list of matching items for each query ``id`` with at least one match.

    Both inputs have columns ``id, features`` and are read more than once. ``excluded`` holds
    ``id, mid`` pairs that must not match. If ``cluster`` is false, all tiles are scored and the
    vectors may be sparse.
    """
    if queries is items:
        stats = [_vector_stats(items)] * 2
    else:
        spark = items.sparkSession
        stats = run_in_parallel(
            spark, lambda: _vector_stats(queries), lambda: _vector_stats(items)
        )
    (n_queries, n_items), widths = zip(*stats)
    width = max(widths) * (1 if cluster else _VALUES_PER_TERM)
    _, panel_size = tiles.compute_tile_shape(width)
    if cluster and n_items > panel_size and n_queries > panel_size * _FEW_QUERIES:
        matches = _search_cells(queries, items, n_items, width, selection, excluded)
    else:
        partitioned = _assign_single_cell(items, n_items)
        cell_exclusions = _with_item_cell(excluded, partitioned)
        matches = tiles.score_tiles(
            _assign_single_cell(queries, n_queries),
            partitioned,
            selection,
            width,
            cell_exclusions,
        )
    return tiles.merge_lists(matches, selection) if n_items > panel_size else matches


def _vector_stats(vectors: DataFrame) -> tuple[int, float]:
    """Return the vector count and the mean number of features per vector."""
    return vectors.selectExpr("count(*)", "nvl(avg(size(features)), 0)").first()


def _assign_single_cell(vectors: DataFrame, n_vectors: int) -> PartitionedVectors:
    return PartitionedVectors(
        vectors.selectExpr("*", "0 AS cell"), np.array([n_vectors])
    )


def _with_item_cell(
    excluded: DataFrame | None, items: PartitionedVectors
) -> DataFrame | None:
    if excluded is None:
        return None
    item_cells = items.rows.selectExpr("id AS mid", "cell")
    n_bytes = items.sizes.sum() * NARROW_ROW_BYTES
    return lookup_join(excluded, item_cells, "mid", n_bytes, origin=excluded)


def _search_cells(
    queries: DataFrame,
    items: DataFrame,
    n_items: int,
    width: float,
    selection: SelectionCriteria,
    excluded: DataFrame | None,
) -> DataFrame:
    n_cells = math.ceil(2 * n_items / tiles.compute_tile_shape(width)[1])
    sample = cells.sample_vectors(
        items, n_items, cells.CELLS_PER_FIT * cells.SAMPLE_PER_CELL
    )
    centroids = cells.fit_centroids(items, n_items, sample, n_cells, selection.cosine)
    partitioned = cells.place(items, centroids, selection.cosine)
    cell_exclusions = _with_item_cell(excluded, partitioned)
    is_symmetric = queries is items and selection.limit is None and excluded is None
    cell_bounds = _CellBounds(
        centroids, partitioned.rows, selection.cosine, only_later=is_symmetric
    )

    def probe_candidate_cells(queries_with_floor: DataFrame) -> DataFrame:
        routed = cells.route_queries(
            queries_with_floor,
            len(centroids),
            cell_bounds.reachable,
            "floor",
            "visited",
        )
        return tiles.score_tiles(routed, partitioned, selection, width, cell_exclusions)

    floor = lit(float(selection.floor))
    if is_symmetric:
        # Score each cross-cell pair once, from the lower-numbered cell, then emit both directions.
        item_queries = partitioned.rows.select(
            "id", "features", floor.alias("floor"), expr("cell visited")
        )
        cross_cell_pairs = lists.explode_ranked_lists(
            probe_candidate_cells(item_queries)
        )
        symmetric_pairs = cross_cell_pairs.selectExpr(
            "stack(2, id, mid, mid, id) AS (id, mid)", "score"
        )
        same_cell_matches = tiles.score_tiles(
            partitioned, partitioned, selection, width
        )
        return same_cell_matches.union(
            symmetric_pairs.selectExpr("id", "array(struct(mid, score))")
        )
    if selection.limit is None:
        return probe_candidate_cells(
            queries.withColumns({"floor": floor, "visited": lit(-1)})
        )

    can_fill_list = partitioned.sizes > selection.limit

    def select_best_cell(matrix: np.ndarray) -> np.ndarray:
        best_cell = np.where(can_fill_list, cell_bounds.bounds(matrix), -np.inf).argmax(
            axis=1
        )
        return np.arange(len(can_fill_list)) == best_cell[:, None]

    # A full top-k list from each query's best cell sets the score threshold for pruning the rest.
    if selection.cosine:
        initial_probes = cells.place(queries, centroids, cosine=True)
    else:
        initial_probes = cells.route_queries(queries, len(centroids), select_best_cell)
    initial_matches = materialize(
        tiles.score_tiles(
            initial_probes, partitioned, selection, width, cell_exclusions
        )
    )
    full_lists = initial_matches.filter(f"size(recs) = {selection.limit}")
    kth_scores = full_lists.groupBy("id").agg(
        expr("max(element_at(recs, -1).score) AS reached")
    )
    queries_with_floor = initial_probes.rows.join(kth_scores, "id", "left").select(
        "id",
        "features",
        greatest(floor, "reached").alias("floor"),
        expr("cell AS visited"),
    )
    return initial_matches.unionByName(probe_candidate_cells(queries_with_floor))


class _CellBounds:
    """Score upper bounds from each cell's maximum item-to-centroid angle and maximum item norm."""

    def __init__(
        self, centroids: np.ndarray, items: DataFrame, cosine: bool, only_later: bool
    ):
        self._axes = normalize_rows(centroids if cosine else centroids[:, :-1])
        self._cosine = cosine
        self._is_left_to_visit = np.greater if only_later else np.not_equal
        self._spread, self._length = np.zeros((2, len(centroids)))
        cell_stats = items.groupBy("cell").agg(F.max("angle"), F.max("length"))
        for cell, max_angle, max_norm in cell_stats.collect():
            self._spread[cell], self._length[cell] = max_angle, max_norm

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the item scores for each query and cell."""
        centroid_angles = np.arccos(
            (normalize_rows(queries) @ self._axes.T).clip(-1, 1)
        )
        min_item_angles = (centroid_angles - self._spread - _MARGIN).clip(0, np.pi / 2)
        bound = np.cos(min_item_angles) * self._length * (1 + _MARGIN)
        if not self._cosine:
            bound *= np.linalg.norm(queries, axis=1, keepdims=True)
        return bound + _MARGIN

    def reachable(
        self, queries: np.ndarray, floor: np.ndarray, visited: np.ndarray
    ) -> np.ndarray:
        """Return a query-by-cell mask of unvisited cells that could score at least ``floor``."""
        unvisited = self._is_left_to_visit(np.arange(len(self._axes)), visited[:, None])
        return unvisited & ~(self.bounds(queries) < floor[:, None])
