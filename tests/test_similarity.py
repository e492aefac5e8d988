"""Tests for exact and approximate search, content similarity and connected components."""

import numpy as np
import pytest

from reelrank import schemas
from reelrank.operators import (
    approximate,
    cells,
    components,
    dense_search,
    factors,
    lists,
    tiles,
)
from reelrank.operators.tiles import SelectionCriteria
from reelrank.plans.publishing import publish_neighbours
from tests.support import create_df, collect_sorted, write_table

MOVIES = [(1, [1, 0]), (2, [3, 4]), (3, [4, 3]), (4, [-1, 0]), (5, [0, 0]), (6, [2, 0])]


def vectors(spark, matrix):
    return create_df(
        spark, list(enumerate(matrix.tolist())), "id bigint, features array<double>"
    )


def generate_clustered_vectors(count, spread, seed=0, width=12):
    rng = np.random.default_rng(seed)
    centroids = np.random.default_rng(99).standard_normal((10, width))
    return centroids[rng.integers(10, size=count)] + spread * rng.standard_normal(
        (count, width)
    )


def pairwise_cosines(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))


def reference_ranking(scores, threshold, limit=None):
    rounded = scores.round(9)
    top_mids = np.argsort(-rounded, axis=1, kind="stable")[:, :limit]
    entries = (
        (row, rank, top_mids[row, rank]) for row, rank in np.ndindex(top_mids.shape)
    )
    return [
        (row, rank + 1, column)
        for row, rank, column in entries
        if rounded[row, column] > threshold
    ]


def collect_ranking(recs_df):
    return collect_sorted(
        lists.explode_ranked_lists(recs_df).select("id", "rank", "mid")
    )


def pairs(entries):
    return {(query_id, mid) for query_id, _, mid in entries}


@pytest.fixture
def pairs_scored(monkeypatch):
    pair_counts = []
    original_score_tiles = tiles.score_tiles

    def score_tiles_spy(queries, items, *args):
        pair_counts.append(int(queries.sizes @ items.sizes))
        return original_score_tiles(queries, items, *args)

    monkeypatch.setattr(tiles, "score_tiles", score_tiles_spy)
    return pair_counts


@pytest.mark.parametrize("scale", [1.0, 1e200, 1e-200])
def test_cosine_threshold_is_exclusive(spark, scale):
    scaled_movies = [
        (mid, [scale * value for value in features]) for mid, features in MOVIES
    ]
    neighbours_df = factors.similar_movies(
        create_df(spark, scaled_movies, schemas.MOVIE_FACTORS)
    )
    assert collect_sorted(lists.explode_neighbours(neighbours_df)) == [
        (1, 1, 6, 1.0),
        (1, 2, 3, 0.8),
        (2, 1, 3, 0.96),
        (3, 1, 2, 0.96),
        (3, 2, 1, 0.8),
        (3, 3, 6, 0.8),
        (6, 1, 1, 1.0),
        (6, 2, 3, 0.8),
    ]


def test_cosine_similarity_is_exactly_symmetric(spark):
    movies_df = vectors(spark, generate_clustered_vectors(1_303, 0.6, width=50)).toDF(
        "mid", "features"
    )
    rows = (
        lists.explode_neighbours(factors.similar_movies(movies_df))
        .drop("rank")
        .toArrow()
    )
    similarities = {(a, b): sim for a, b, sim in zip(*rows.to_pydict().values())}
    assert similarities and all(
        similarities[b, a] == sim for (a, b), sim in similarities.items()
    )


def test_user_lists_include_only_positive_predictions(spark):
    users_df = create_df(spark, [(1, [1, 0]), (2, [0, -1])], schemas.USER_FACTORS)
    model = factors.FactorModel(
        users_df, create_df(spark, MOVIES, schemas.MOVIE_FACTORS), 2
    )
    recs = collect_sorted(lists.explode_ranked_lists(factors.user_lists(model)))
    assert recs == [(1, 1, 3, 4.0), (1, 2, 2, 3.0), (1, 3, 6, 2.0), (1, 4, 1, 1.0)]


def test_tie_breaking_and_exclusions_apply_across_tile_blocks(spark):
    users = generate_clustered_vectors(300, 1.0, 1).round()
    movies = generate_clustered_vectors(5_000, 1.0, 2).round()
    movies[::3] = movies[0]
    scores = users @ movies.T
    seen = [
        (row, int(mid))
        for row, rank, mid in reference_ranking(scores, 0, 30)
        if rank % 2
    ]
    scores[tuple(zip(*seen))] = -1
    excluded_df = create_df(spark, seen, "id bigint, mid bigint")
    recs_df = dense_search.search(
        vectors(spark, users),
        vectors(spark, movies),
        SelectionCriteria(limit=20),
        excluded_df,
    )
    assert collect_ranking(recs_df) == reference_ranking(scores, 0, 20)


@pytest.mark.parametrize(
    "selection", [SelectionCriteria(0.6, None, True, True), SelectionCriteria(limit=5)]
)
def test_exact_search_prunes_distant_cells(spark, monkeypatch, pairs_scored, selection):
    monkeypatch.setattr(tiles, "PANEL_SIZE", 30)
    matrix = generate_clustered_vectors(600, 0.15)
    recs_df = dense_search.search(
        vectors(spark, matrix), vectors(spark, matrix), selection
    )
    scores = pairwise_cosines(matrix) if selection.cosine else matrix @ matrix.T
    assert collect_ranking(recs_df) == reference_ranking(
        scores, selection.floor, selection.limit
    )
    assert sum(pairs_scored) < 0.4 * scores.size


def test_exact_search_prunes_low_norm_vectors_in_any_direction(
    spark, monkeypatch, pairs_scored
):
    monkeypatch.setattr(tiles, "PANEL_SIZE", 200)
    rng = np.random.default_rng(0)
    users = rng.standard_normal((200, 50))
    movies = rng.standard_normal((2_000, 50)) * rng.lognormal(0, 1.5, (2_000, 1))
    movies[0] = 0
    recs_df = dense_search.search(
        vectors(spark, users), vectors(spark, movies), SelectionCriteria(limit=5)
    )
    assert collect_ranking(recs_df) == reference_ranking(users @ movies.T, 0, 5)
    assert sum(pairs_scored) < 0.4 * len(users) * len(movies)


def test_fit_centroids_scales_beyond_per_fit_limit(spark, monkeypatch):
    monkeypatch.setattr(cells, "CELLS_PER_FIT", 4)
    matrix = generate_clustered_vectors(1_500, 0.4)
    matrix[::3] = matrix[0]
    vectors_df = vectors(spark, matrix)
    centroids, repartitioned_centroids = (
        cells.fit_centroids(df, len(matrix), matrix[:64], 60, cosine=True)
        for df in (vectors_df, vectors_df.repartition(5))
    )
    assert 35 <= len(centroids) <= 70
    np.testing.assert_array_equal(centroids, repartitioned_centroids)


def test_cells_from_multiple_fits_preserve_recall_and_pruning(
    spark, monkeypatch, pairs_scored
):
    monkeypatch.setattr(cells, "CELLS_PER_FIT", 3)
    monkeypatch.setattr(cells, "SAMPLE_PER_CELL", 64)
    matrix = generate_clustered_vectors(1_500, 0.4)
    approx_pairs = pairs(
        collect_ranking(approximate.similar_lists(vectors(spark, matrix), 0.6, 0.96))
    )
    exact_pairs = pairs(reference_ranking(pairwise_cosines(matrix), 0.6))
    assert approx_pairs <= exact_pairs and len(approx_pairs) >= 0.94 * len(exact_pairs)
    assert sum(pairs_scored) < 0.25 * len(matrix) ** 2


def test_self_join_scores_each_pair_about_once(
    spark, monkeypatch, pairs_scored, output
):
    monkeypatch.setattr(tiles, "PANEL_SIZE", 60)
    matrix = generate_clustered_vectors(600, 50.0)
    matrix[:100] = matrix[0]
    neighbours_df = factors.similar_movies(
        vectors(spark, matrix).toDF("mid", "features")
    )
    published_df = publish_neighbours(neighbours_df, output.table("neighbours"))
    assert collect_sorted(published_df.drop("sim")) == reference_ranking(
        pairwise_cosines(matrix), 0.6
    )
    assert sum(pairs_scored) < 0.56 * len(matrix) ** 2

    written_df = spark.read.parquet(output.table("neighbours").current(spark)[1].path)
    assert written_df.dtypes == [
        ("mid", "bigint"),
        ("recs", "array<struct<mid:bigint,score:double>>"),
    ]
    assert written_df.count() == written_df.select("mid").distinct().count()


@pytest.mark.parametrize(("spread", "most_work"), [(0.4, 0.25), (50.0, 0.6)])
def test_approximate_neighbour_search_adapts_to_recall_target(
    spark, pairs_scored, spread, most_work
):
    matrix = generate_clustered_vectors(1_500, spread)
    approx_pairs = pairs(
        collect_ranking(approximate.similar_lists(vectors(spark, matrix), 0.6, 0.96))
    )
    exact_pairs = pairs(reference_ranking(pairwise_cosines(matrix), 0.6))
    assert approx_pairs <= exact_pairs and len(approx_pairs) >= 0.94 * len(exact_pairs)
    assert sum(pairs_scored) < most_work * len(matrix) ** 2


@pytest.mark.parametrize(("spread", "most_work"), [(0.2, 0.1), (50.0, 0.6)])
def test_candidate_list_size_adapts_to_recall_target(
    spark, pairs_scored, spread, most_work
):
    users = generate_clustered_vectors(3_000, spread, 1)
    movies = generate_clustered_vectors(2_000, 3.0, 2)
    recs_df = approximate.top_product_lists(
        vectors(spark, users), vectors(spark, movies), 5, 0.95
    )
    exact_pairs = pairs(reference_ranking(users @ movies.T, 0, 5))
    assert len(pairs(collect_ranking(recs_df)) & exact_pairs) >= 0.92 * len(exact_pairs)
    assert pairs_scored[-1] < most_work * len(users) * len(movies)


def test_pair_count_estimate_is_accurate_for_small_duplicate_cluster(spark):
    matrix = np.random.default_rng(0).standard_normal((6_000, 50))
    matrix[:300] = matrix[0]
    [(_, n_movies, n_pairs)] = collect_sorted(
        approximate.estimate_pair_counts(vectors(spark, matrix), [90])
    )
    assert n_movies == 6_000
    assert n_pairs == pytest.approx(300 * 299, rel=0.05)


def make_skewed_term_matrix():
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 4, (600, 400)) * (rng.random((600, 400)) < 0.008)
    matrix[::2, 0] = rng.integers(1, 12, 300)
    return matrix[matrix.any(axis=1)]


def make_near_duplicate_vectors():
    return np.hstack([np.full((300, 1), 5), np.eye(300)])


def test_connected_components_resolves_chain_and_star_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 400)
    chain = np.random.default_rng(0).permutation(2_000).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((9_999, leaf) for leaf in range(5_000, 6_000)),
        (-1, -1),
    ]
    components_df = components.connected_components(
        create_df(spark, edges, "a bigint, b bigint").repartition(7)
    )
    expected_chain = [(node, 0) for node in range(1, 2_000)]
    assert collect_sorted(components_df) == expected_chain + [
        (node, 5_000) for node in [*range(5_001, 6_000), 9_999]
    ]
