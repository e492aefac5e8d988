"""Approximate nearest-neighbour search for catalogues too large to score every pair.

Inputs are non-zero vectors with columns ``id, features``. Both searches calibrate their depth
against exact results for a sample, so harder data is searched more deeply. All sampling is based
on id hashes, which makes the results deterministic.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from reelrank.execution import (
    core_count,
    run_in_parallel,
    materialize,
    shuffle_partition_count,
)
from reelrank.functions.scores import DECIMALS
from reelrank.functions.vectors import from_matrix, to_matrix, normalize_rows
from reelrank.operators import cells, dense_search, lists, tiles
from reelrank.operators.cells import centroid_scores, split_into_chunks
from reelrank.operators.tiles import SelectionCriteria

# Number of vectors whose exact results are used to calibrate the search depth.
_CALIBRATION_SIZE = 1_024
# Divides the allowed miss rate for pairs whose cosine is at least halfway from the threshold to 1.
_CLOSE_PAIR_SAFETY_FACTOR = 10
_INITIAL_SHORTLIST_FACTOR = 16
_SHORTLIST_GROWTH = 8
_ESTIMATION_GROUP_SIZE = 1_024


def similar_lists(vectors: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Return ranked neighbours per ``id`` with cosine above ``threshold``, targeting ``recall``.

    The vectors are clustered into about sqrt(n) cells, and each vector probes only its nearest
    cells. Every pair found has its exact cosine similarity and appears in the lists of both ids.
    """
    selection = SelectionCriteria(threshold, cosine=True, skip_self=True)
    n_vectors = vectors.count()
    if n_vectors == 0:
        return dense_search.search(vectors, vectors, selection)
    centroids, holdout = _fit_centroids_with_holdout(vectors, n_vectors)
    probe_depth = _calibrate_probe_depth(vectors, centroids, holdout, threshold, recall)

    def select_nearest_cells(queries: np.ndarray) -> np.ndarray:
        return _rank_cells(normalize_rows(queries), centroids) < probe_depth

    partitioned, routed = run_in_parallel(
        vectors.sparkSession,
        lambda: cells.place(vectors, centroids, cosine=True),
        lambda: cells.route_queries(vectors, len(centroids), select_nearest_cells),
    )
    matches = lists.explode_ranked_lists(
        tiles.score_tiles(routed, partitioned, selection, centroids.shape[1])
    )
    symmetric_pairs = matches.selectExpr(
        "stack(2, id, mid, mid, id) AS (id, mid)", "score"
    )
    pairs = symmetric_pairs.groupBy("id", "mid").agg(expr("max(score) AS score"))
    return lists.whole_lists(pairs, "id")


def top_product_lists(
    users: DataFrame, items: DataFrame, limit: int, recall: float
) -> DataFrame:
    """Return the top items by positive dot product for each user ``id``, targeting ``recall``.

    Similar users are clustered into a cell and share a shortlist of the items that score highest
    against its centroid. Each user is scored only against that shortlist, falling back to all
    items if it yields no match.
    """
    selection = SelectionCriteria(limit=limit)
    n_users, n_items = run_in_parallel(users.sparkSession, users.count, items.count)
    if n_users == 0 or n_items == 0:
        return dense_search.search(users, items, selection)
    centroids, holdout = _fit_centroids_with_holdout(users, n_users)
    partitioned_users, shortlists = run_in_parallel(
        users.sparkSession,
        lambda: cells.place(users, centroids, cosine=True),
        lambda: _build_shortlists(
            items, n_items, centroids, holdout, selection, recall
        ),
    )
    matches = tiles.score_tiles(
        partitioned_users, shortlists, selection, centroids.shape[1]
    )
    if shortlists.sizes.max() > tiles.compute_tile_shape(centroids.shape[1])[1]:
        matches = tiles.merge_lists(matches, selection)
    matches = materialize(matches)
    unmatched_users = materialize(users.join(matches, "id", "anti"))
    if unmatched_users.isEmpty():
        return matches
    return matches.unionByName(dense_search.search(unmatched_users, items, selection))


def estimate_pair_counts(
    vectors: DataFrame, threshold_pcts: Sequence[int]
) -> DataFrame:
    """Estimate the number of ordered pairs above each cosine threshold.

    Returns ``threshold_pct, n_movies, n_pairs``. Vectors are hash-partitioned into g groups of
    about 1,024, and pairs are counted only within each group. This samples each pair with
    probability 1/g in linear time. For any data, the standard error for a true count of t is
    below sqrt(2 g t).
    """
    spark = vectors.sparkSession
    n_vectors = vectors.count()
    n_groups = max(1, math.ceil(n_vectors / _ESTIMATION_GROUP_SIZE))

    def count_pairs(group: pa.Table) -> pa.Table:
        matrix = normalize_rows(to_matrix(group["features"]))
        cosines = (matrix @ matrix.T)[np.triu_indices(len(matrix), 1)].round(DECIMALS)
        counts = [
            2 * n_groups * int((cosines > pct / 100).sum()) for pct in threshold_pcts
        ]
        return pa.table(
            {"threshold_pct": pa.array(threshold_pcts, pa.int32()), "n_pairs": counts}
        )

    bucketed = vectors.selectExpr(
        "features", f"int(pmod(xxhash64(id), {n_groups})) AS hand"
    )
    group_counts = (
        bucketed.repartitionById(min(n_groups, shuffle_partition_count(spark)), "hand")
        .groupBy("hand")
        .applyInArrow(count_pairs, "threshold_pct int, n_pairs bigint")
    )
    zero_counts = spark.tvf.explode(lit(list(threshold_pcts))).selectExpr("col", "0L")
    return (
        group_counts.union(zero_counts)
        .groupBy("threshold_pct")
        .agg(expr(f"{n_vectors}L AS n_movies"), expr("sum(n_pairs) AS n_pairs"))
    )


def _fit_centroids_with_holdout(
    vectors: DataFrame, n_vectors: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return centroids of the normalized vectors and a normalized sample for calibration."""
    n_cells = math.ceil(math.sqrt(n_vectors))
    n_train = min(n_cells, cells.CELLS_PER_FIT) * cells.SAMPLE_PER_CELL
    sample = cells.sample_vectors(vectors, n_vectors, n_train + _CALIBRATION_SIZE)
    centroids = cells.fit_centroids(
        vectors, n_vectors, sample[:n_train], n_cells, cosine=True
    )
    return centroids, normalize_rows(sample[-_CALIBRATION_SIZE:])


def _rank_cells(matrix: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Rank the cells by centroid distance for each vector, with 0 for the nearest."""
    return (
        (-centroid_scores(matrix, centroids))
        .argsort(axis=1, kind="stable")
        .argsort(axis=1)
    )


def _calibrate_probe_depth(
    vectors: DataFrame,
    centroids: np.ndarray,
    holdout: np.ndarray,
    threshold: float,
    recall: float,
) -> int:
    """Return the number of cells to probe, based on the exact neighbours of the holdout vectors."""
    n_cells = len(centroids)

    def count_pairs_by_depth(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        holdout_ranks = np.concatenate(
            [
                _rank_cells(chunk, centroids).astype(np.int32)
                for chunk in split_into_chunks(holdout, n_cells)
            ]
        )
        holdout_cells = holdout_ranks.argmin(axis=1)
        n_pairs, n_close = np.zeros((2, n_cells), dtype=np.int64)
        for batch in batches:
            for matrix in split_into_chunks(
                normalize_rows(to_matrix(batch["features"])), n_cells
            ):
                ranks = _rank_cells(matrix, centroids)
                cosines = matrix @ holdout.T
                # Skip identical directions: they share a cell and are found at any probe depth.
                row_idx, holdout_idx = np.nonzero(
                    (cosines > threshold) & (cosines.round(DECIMALS) < 1)
                )
                depth = np.minimum(
                    ranks[row_idx, holdout_cells[holdout_idx]],
                    holdout_ranks[holdout_idx, ranks.argmin(axis=1)[row_idx]],
                )
                is_close = cosines[row_idx, holdout_idx] > (1 + threshold) / 2
                n_pairs += np.bincount(depth, minlength=n_cells)
                n_close += np.bincount(depth[is_close], minlength=n_cells)
        yield pa.record_batch(
            {"depth": np.arange(n_cells), "pairs": n_pairs, "close": n_close}
        )

    partial_counts = vectors.mapInArrow(
        count_pairs_by_depth, "depth bigint, pairs bigint, close bigint"
    )
    counts_by_depth = partial_counts.groupBy("depth").sum("pairs", "close").collect()
    _, cumulative_pairs, cumulative_close = np.cumsum(sorted(counts_by_depth), axis=0).T
    # Add a pseudocount of one miss so that a small sample cannot justify too shallow a search.
    meets_recall = (cumulative_pairs >= recall * (cumulative_pairs[-1] + 1)) & (
        cumulative_close
        >= (1 - (1 - recall) / _CLOSE_PAIR_SAFETY_FACTOR) * cumulative_close[-1]
    )
    return int(meets_recall.argmax()) + 1 if meets_recall.any() else n_cells


def _build_shortlists(
    items: DataFrame,
    n_items: int,
    centroids: np.ndarray,
    holdout: np.ndarray,
    selection: SelectionCriteria,
    recall: float,
) -> tiles.PartitionedVectors:
    """Select enough top items per centroid to reach ``recall`` on the holdout's exact lists."""
    spark = items.sparkSession

    def rank_items(matrix: np.ndarray, criteria: SelectionCriteria) -> DataFrame:
        table = pa.table(
            {"id": np.arange(len(matrix)), "features": from_matrix(matrix)}
        )
        queries = spark.createDataFrame(table).coalesce(core_count(spark))
        return lists.explode_ranked_lists(
            materialize(dense_search.search(queries, items, criteria))
        )

    def get_centroid_candidates(n_candidates: int) -> DataFrame:
        top_items = rank_items(
            centroids, SelectionCriteria(floor=-math.inf, limit=n_candidates)
        )
        return top_items.selectExpr("int(id) AS cell", "rank", "mid")

    n_candidates = min(n_items, _INITIAL_SHORTLIST_FACTOR * selection.limit)
    exact_matches, candidates = run_in_parallel(
        spark,
        lambda: rank_items(holdout, selection),
        lambda: get_centroid_candidates(n_candidates),
    )
    holdout_cells = ", ".join(map(str, cells.nearest_centroid(holdout, centroids)))
    ground_truth = exact_matches.selectExpr(
        f"array({holdout_cells})[int(id)] AS cell", "mid"
    )
    while True:
        candidate_ranks = ground_truth.join(candidates, ["cell", "mid"], "left")
        required_size = candidate_ranks.selectExpr(
            f"percentile_disc({recall}) WITHIN GROUP (ORDER BY nvl(rank, {n_items}))"
        ).first()[0]
        required_size = int(required_size or n_candidates)
        if required_size <= n_candidates:
            break
        n_candidates = min(n_items, n_candidates * _SHORTLIST_GROWTH)
        candidates = get_centroid_candidates(n_candidates)
    required_size = min(n_candidates, max(required_size, selection.limit))
    shortlists = candidates.filter(f"rank <= {required_size}").selectExpr(
        "cell", "mid AS id"
    )
    return tiles.PartitionedVectors(
        shortlists.join(items, "id"), np.full(len(centroids), required_size)
    )
