"""Brute-force NumPy checks for queries whose expected results cannot be expressed in SQL.

Each check is named after its query and takes the query result and the data directory.
"""

import numpy as np
import pandas as pd

from reelrank.queries import factors_sql, shared_sql, statistics_sql
from tests.support import run_sql

FINITE_RATINGS_SQL = "SELECT * FROM ratings WHERE isfinite(score)"


def table(sql: str, data_dir: str) -> pd.DataFrame:
    return run_sql(sql, data_dir).to_pandas()


def solve_ridge_vectors(
    ratings: pd.DataFrame, key: str, fixed_factors: dict, reg_param: float = 0.1
) -> dict:
    """Solve a ridge regression for each ``key``, with one design matrix row per rating."""
    other_key = "mid" if key == "uid" else "uid"
    factors = {}
    for entity_id, rows in ratings.groupby(key):
        design = np.stack([fixed_factors[other_id] for other_id in rows[other_key]])
        penalty = np.sqrt(reg_param * len(rows)) * np.eye(design.shape[1])
        q, r = np.linalg.qr(np.vstack([design, penalty]))
        factors[entity_id] = np.linalg.solve(r, rows.score.to_numpy() @ q[: len(rows)])
    return factors


def assert_close_vectors(actual: dict, expected: dict, tolerance: float) -> None:
    assert actual.keys() == expected.keys()
    for key, vector in expected.items():
        np.testing.assert_allclose(actual[key], vector, rtol=0, atol=tolerance)


def assert_ranked(
    df: pd.DataFrame, group_cols: list[str], item_col: str, score_col: str
) -> None:
    sorted_df = df.assign(key=-df[score_col].round(9)).sort_values(
        [*group_cols, "key", item_col]
    )
    assert (sorted_df["rank"] == sorted_df.groupby(group_cols).cumcount() + 1).all()
    assert not df.duplicated([*group_cols, item_col]).any()


def _read_stored_movie_vectors(data_dir: str) -> dict:
    vectors = table(f"FROM {shared_sql.MOVIE_VECTORS}", data_dir)
    return dict(zip(vectors.mid, vectors.of_movie))


def _assemble_vectors(df: pd.DataFrame, key: str) -> dict:
    return {
        entity_id: group.value.to_numpy()
        for entity_id, group in df.sort_values("dim").groupby(key)
    }


def als_factors(result: pd.DataFrame, data_dir: str) -> None:
    ratings = table(FINITE_RATINGS_SQL, data_dir)
    user_factors, movie_factors = (
        dict(zip(rows.id, rows.features))
        for rows in (result[result.side == "user"], result[result.side == "movie"])
    )
    assert user_factors.keys() == set(ratings.uid)
    assert_close_vectors(
        movie_factors, solve_ridge_vectors(ratings, "mid", user_factors), 1e-9
    )


def model_release_job(result: pd.DataFrame, data_dir: str) -> None:
    expected = table(
        f"""WITH scored AS ({FINITE_RATINGS_SQL})
            SELECT seq, uid, mid, score, list_dot_product(of_user, of_movie) AS stored_prediction
            FROM {shared_sql.EVENTS} JOIN {shared_sql.USER_VECTORS} USING (uid)
            JOIN {shared_sql.MOVIE_VECTORS} USING (mid)
            WHERE uid IN (SELECT uid FROM scored) AND mid IN (SELECT mid FROM scored)
            ORDER BY seq""",
        data_dir,
    )
    actual = result.sort_values("seq", ignore_index=True)
    pd.testing.assert_frame_equal(actual[expected.columns], expected)
    assert (actual.groupby(["uid", "mid"]).new_prediction.nunique() == 1).all()
    errors = actual[["new_prediction", "stored_prediction"]].sub(actual.score, axis=0)
    new_sse, stored_sse = (errors**2).sum()
    assert (actual.released == (new_sse < stored_sse)).all()


def als_warm_start(result: pd.DataFrame, data_dir: str) -> None:
    movie_factors = _read_stored_movie_vectors(data_dir)
    ratings = table(
        f"{FINITE_RATINGS_SQL} AND mid IN (SELECT mid FROM {shared_sql.MOVIE_VECTORS})",
        data_dir,
    )
    for _ in range(10):
        user_factors = solve_ridge_vectors(ratings, "uid", movie_factors)
        movie_factors = solve_ridge_vectors(ratings, "mid", user_factors)
    assert_close_vectors(
        _assemble_vectors(result[result.side == "user"], "id"), user_factors, 1e-9
    )
    assert_close_vectors(
        _assemble_vectors(result[result.side == "movie"], "id"), movie_factors, 1e-9
    )


def als_fold_in_users(result: pd.DataFrame, data_dir: str) -> None:
    ratings = table(
        f"""{FINITE_RATINGS_SQL} AND mid IN (SELECT mid FROM {shared_sql.MOVIE_VECTORS})
            AND uid NOT IN (SELECT uid FROM {shared_sql.USER_VECTORS})""",
        data_dir,
    )
    expected = solve_ridge_vectors(ratings, "uid", _read_stored_movie_vectors(data_dir))
    assert_close_vectors(_assemble_vectors(result, "uid"), expected, 1e-10)
    assert dict(zip(result.uid, result.n)) == ratings.uid.value_counts().to_dict()


def als_future_predictions(result: pd.DataFrame, data_dir: str) -> None:
    expected = table(
        f"""WITH past AS ({FINITE_RATINGS_SQL} AND timestamp < 1704067200)
            {FINITE_RATINGS_SQL} AND timestamp >= 1704067200
            AND uid IN (SELECT uid FROM past) AND mid IN (SELECT mid FROM past)""",
        data_dir,
    )
    assert sorted(result[expected.columns].itertuples(False)) == sorted(
        expected.itertuples(False)
    )
    assert np.isfinite(result.prediction).all()
    assert (result.groupby(["uid", "mid"]).prediction.nunique() == 1).all()


def holdout_split(result: pd.DataFrame, data_dir: str) -> None:
    assert len(result) == len(table("FROM ratings", data_dir))
    pairs = result[["uid", "mid", "split"]].drop_duplicates()
    assert not pairs.duplicated(["uid", "mid"]).any()
    is_held_out = pairs.split == "test"
    assert abs(is_held_out.sum() - 0.2 * len(pairs)) <= 2 * len(pairs) ** 0.5
    for key in ("uid", "mid"):
        counts = (
            is_held_out.groupby(pairs[key]).agg(["sum", "size"]).query("size >= 100")
        )
        assert (
            (counts["sum"] - 0.2 * counts["size"]).abs() <= 2.5 * counts["size"] ** 0.5
        ).all()


def approx_movie_audience(result: pd.DataFrame, data_dir: str) -> None:
    exact = table(statistics_sql.EXACT_MOVIE_AUDIENCE, data_dir)
    joined = exact.merge(
        result, on=["mid", "year", "n_ratings"], suffixes=("", "_found")
    )
    assert len(joined) == len(exact) == len(result)
    assert (
        (joined.n_users_found - joined.n_users).abs()
        <= np.maximum(2, 0.05 * joined.n_users)
    ).all()


def approx_error_quantiles(result: pd.DataFrame, data_dir: str) -> None:
    errors = table(
        f"""SELECT {shared_sql.YEARMONTH} // 100 AS year, abs(error) AS gap
            FROM {factors_sql.RATING_ERRORS} WHERE year IS NOT NULL AND error IS NOT NULL""",
        data_dir,
    )
    assert len(result) == 3 * errors.year.nunique()
    for row in result.itertuples():
        abs_errors = errors.gap[errors.year == row.year]
        quantile = row.percentile / 100
        assert row.n == len(abs_errors)
        assert (abs_errors < row.abs_error - 1e-9).sum() <= (
            quantile + 0.002
        ) * row.n + 1
        assert (abs_errors <= row.abs_error + 1e-9).sum() >= (
            quantile - 0.002
        ) * row.n - 1


def approx_similar_movies(result: pd.DataFrame, data_dir: str) -> None:
    exact = table(factors_sql.FACTOR_SIMILAR_MOVIES, data_dir)
    expected = dict(zip(zip(exact.mid, exact.other_mid), exact.sim))
    actual = dict(zip(zip(result.mid, result.other_mid), result.sim))
    assert len(actual) == len(result) >= 0.9 * len(expected)
    assert all(
        abs(sim - expected[a, b]) < 1e-9 and sim == actual[b, a]
        for (a, b), sim in actual.items()
    )
    assert (result.sim > 0.8).sum() >= 0.98 * (exact.sim > 0.8).sum()


def approx_user_recs(result: pd.DataFrame, data_dir: str) -> None:
    exact = table(factors_sql.FACTOR_USER_RECS, data_dir)
    assert set(result.uid) == set(exact.uid)
    assert len(result.merge(exact, on=["uid", "mid"])) >= 0.9 * len(exact)
    assert_ranked(result, ["uid"], "mid", "score")
    assert (result["rank"] <= 20).all() and (result.score > 0).all()
    user_factors = table(f"FROM {shared_sql.USER_VECTORS}", data_dir)
    movie_factors = _read_stored_movie_vectors(data_dir)
    joined = result.merge(user_factors, on="uid")
    dot_products = [
        user_vector @ movie_factors[mid]
        for user_vector, mid in zip(joined.of_user, joined.mid)
    ]
    np.testing.assert_allclose(joined.score, dot_products, atol=1e-9)


def approx_neighbour_volume(result: pd.DataFrame, data_dir: str) -> None:
    cosines = table(f"FROM {factors_sql.VECTOR_COSINES}", data_dir)
    assert sorted(result.threshold_pct) == [50, 60, 70, 80, 90]
    for row in result.itertuples():
        exact_count = (cosines.sim.round(9) > row.threshold_pct / 100).sum()
        assert row.n_movies == cosines.mid.nunique()
        assert abs(row.n_pairs - exact_count) <= max(0.15 * exact_count, row.n_movies)
