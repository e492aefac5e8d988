"""Tests that screening prunes most items in a tile without changing the results."""

import numpy as np
import pyarrow as pa
import pytest

from reelrank.functions.vectors import from_matrix, normalize_rows
from reelrank.operators import dense_search, tiles
from reelrank.operators.tiles import SelectionCriteria


@pytest.fixture
def model():
    rng = np.random.default_rng(0)
    users = (
        rng.standard_normal((300, 30)) * np.r_[[1.5] * 4, [0.1] * 26]
        + 5 * np.eye(30)[0]
    )
    movies = rng.standard_normal((12_000, 30)).round(1)
    movies[1::2] = movies[::2]
    return users, movies


def collect_recs(users, movies, criteria, seen=()):
    def build_role_table(role, column, values):
        return pa.table(
            {"id": np.arange(len(values)), column: values, "role": [role] * len(values)}
        )

    role_tables = [
        build_role_table(tiles._ITEM, "features", from_matrix(movies)),
        build_role_table(tiles._QUERY, "features", from_matrix(users)),
        build_role_table(
            tiles._EXCLUSION, "mids", pa.array(seen, pa.list_(pa.int64()))
        ),
    ]
    batches = pa.concat_tables(role_tables, promote_options="default").to_batches(5_000)
    rows = (
        row
        for batch in tiles._score_tile(batches, criteria, False)
        for row in batch.to_pylist()
    )
    return {row["id"]: [entry["mid"] for entry in row["recs"]] for row in rows}


def reference_recs(scores, criteria):
    rounded = scores.round(9)
    top_mids = np.argsort(-rounded, axis=1, kind="stable")[:, : criteria.limit]
    recs = {
        row: mids[rounded[row, mids] > criteria.floor].tolist()
        for row, mids in enumerate(top_mids)
    }
    return {row: mids for row, mids in recs.items() if mids}


def test_screening_with_exclusions_is_exact_and_prunes_most_pairs(model, monkeypatch):
    (users, movies), criteria = model, SelectionCriteria(limit=5)
    pair_counts = []
    original_contenders = tiles._contenders

    def contenders_spy(queries, items, *args):
        pair_counts.append(len(queries) * len(items))
        return original_contenders(queries, items, *args)

    monkeypatch.setattr(tiles, "_contenders", contenders_spy)
    scores = users @ movies.T
    seen = np.argsort(-scores, axis=1)[:, :30:3]
    np.put_along_axis(scores, seen, -1, axis=1)
    assert collect_recs(users, movies, criteria, seen.tolist()) == reference_recs(
        scores, criteria
    )
    assert sum(pair_counts) < 0.1 * scores.size


def test_returns_full_list_when_top_candidates_are_excluded(model):
    (users, movies), criteria = model, SelectionCriteria(limit=5)
    scores = users @ movies.T
    seen = np.argsort(-scores[0])[:4_000]
    scores[0, seen] = -1
    assert collect_recs(users, movies, criteria, [seen]) == reference_recs(
        scores, criteria
    )


@pytest.mark.parametrize("scale", [1e-200, 1e-9, 1e40, 1e120])
def test_screening_is_exact_for_extreme_vector_norms(model, scale):
    (users, movies), criteria = model, SelectionCriteria(limit=5)
    users[7] *= -min(scale, 1)
    movies[9] *= scale
    assert collect_recs(users, movies, criteria) == reference_recs(
        users @ movies.T, criteria
    )


@pytest.mark.parametrize("floor", [-np.inf, 0.6, 0.99])
def test_cosine_nearest_neighbours_are_exact(model, floor):
    (users, movies), criteria = model, SelectionCriteria(
        floor, 5, cosine=True, skip_self=True
    )
    movies[: len(users)] = users
    scores = normalize_rows(users) @ normalize_rows(movies).T
    np.fill_diagonal(scores, -np.inf)
    assert collect_recs(users, movies, criteria) == reference_recs(scores, criteria)


def test_long_lists_are_built_in_bounded_batches(model, monkeypatch):
    (users, _), criteria = model, SelectionCriteria(0.6, cosine=True, skip_self=True)
    batch_sizes = []
    original_as_lists = tiles._as_lists

    def as_lists_spy(query_ids, *args):
        batch_sizes.append(len(query_ids))
        return original_as_lists(query_ids, *args)

    monkeypatch.setattr(tiles, "_as_lists", as_lists_spy)
    monkeypatch.setattr(tiles, "ENTRIES_AT_ONCE", 1_000)
    scores = normalize_rows(users) @ normalize_rows(users).T
    np.fill_diagonal(scores, -np.inf)
    assert collect_recs(users, users, criteria) == reference_recs(scores, criteria)
    assert max(batch_sizes) <= 1_000


@pytest.mark.parametrize("n_vectors", [3, 400, 8_500])
def test_movie_vectors_are_deduplicated_before_scoring(monkeypatch, n_vectors):
    rng = np.random.default_rng(0)
    criteria = SelectionCriteria(limit=5)
    # Integer components produce many tied scores between distinct vectors.
    users = rng.integers(-1, 3, (150, 12)).astype(float)
    vectors = rng.integers(-1, 3, (n_vectors, 12)).astype(float)
    movies = rng.permutation(np.repeat(vectors, rng.integers(2, 9, n_vectors), axis=0))
    duplicate_counts = []
    original_contenders = tiles._contenders

    def contenders_spy(queries, items, *args):
        duplicate_counts.append(len(items) - len(np.unique(items, axis=0)))
        return original_contenders(queries, items, *args)

    monkeypatch.setattr(tiles, "_contenders", contenders_spy)
    scores = users @ movies.T
    ranked_mids = np.argsort(-scores, axis=1, kind="stable")
    seen = [mids[:row][:: 1 + row % 2] for row, mids in enumerate(ranked_mids)]
    for row, mids in enumerate(seen):
        scores[row, mids] = -1
    assert collect_recs(users, movies, criteria, seen) == reference_recs(
        scores, criteria
    )
    assert duplicate_counts and not any(duplicate_counts)


def test_outlier_users_do_not_force_full_scan_for_other_users(model, monkeypatch):
    (users, movies), criteria, pair_counts = model, SelectionCriteria(limit=5), []

    class CountingArray(np.ndarray):
        def __rmatmul__(self, queries):
            pair_counts.append(len(queries) * self.shape[1])
            return queries @ np.asarray(self)

    class CountingScreen(tiles.Screen):
        def __init__(self, queries, items):
            super().__init__(queries, items)
            self._items = self._items.view(CountingArray)

    monkeypatch.setattr(tiles, "Screen", CountingScreen)
    rng = np.random.default_rng(1)
    users[::50] = rng.standard_normal(users[::50].shape)
    movies = rng.standard_normal(movies.shape)
    assert collect_recs(users, movies, criteria) == reference_recs(
        users @ movies.T, criteria
    )
    assert 0 < sum(pair_counts) < 0.5 * len(users) * len(movies)


@pytest.mark.parametrize("width", [1, 2, 30])
@pytest.mark.parametrize("spread", [1e-15, 1e-7, 1.0])
def test_screening_is_exact_for_near_duplicate_or_low_rank_vectors(
    model, width, spread
):
    (users, movies), criteria = model, SelectionCriteria(limit=5)
    users = users[:, :width].round(2)
    movies = 1 + spread * movies[:, :width]
    movies[:, 0] += spread * np.arange(len(movies))
    movies[:, 3:] = 1
    assert collect_recs(users, movies, criteria) == reference_recs(
        users @ movies.T, criteria
    )


def test_additional_cells_emit_only_top_k_candidates(spark, monkeypatch):
    rng = np.random.default_rng(0)
    criteria = SelectionCriteria(limit=5)
    # Integer components produce tied scores between movies in different cells.
    users, movies = (rng.integers(-2, 3, (n, 20)).astype(float) for n in (100, 1_000))
    entry_counts = []
    original_merge_lists = tiles.merge_lists

    def merge_lists_spy(partial_lists_df, *args):
        entry_counts.append(partial_lists_df.selectExpr("sum(size(recs))").first()[0])
        return original_merge_lists(partial_lists_df, *args)

    def create_vectors_df(matrix):
        ids = np.arange(len(matrix))
        return spark.createDataFrame(
            pa.table({"id": ids, "features": from_matrix(matrix)})
        )

    monkeypatch.setattr(tiles, "PANEL_SIZE", 200)
    monkeypatch.setattr(tiles, "merge_lists", merge_lists_spy)
    recs_df = dense_search.search(
        create_vectors_df(users), create_vectors_df(movies), criteria
    ).select("id", "recs.mid")
    assert dict(recs_df.collect()) == reference_recs(users @ movies.T, criteria)
    assert entry_counts[0] < 6 * criteria.limit * len(users)
