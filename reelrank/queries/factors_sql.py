"""DuckDB reference SQL for the factor model queries, using brute-force scoring of all pairs."""

from reelrank.queries.shared_sql import (
    EDGES,
    EVENTS,
    MOVIE_GENRE_LABELS,
    MOVIE_VECTORS,
    USER_VECTORS,
    ranked_neighbours_sql,
    top_per_user_sql,
)

_NONZERO_MOVIE_VECTORS = (
    f"(FROM {MOVIE_VECTORS} WHERE list_max(of_movie) > 0 OR list_min(of_movie) < 0)"
)
VECTOR_COSINES = f"""(
    SELECT a.mid, b.mid AS other_mid, list_cosine_similarity(a.of_movie, b.of_movie) AS sim
    FROM {_NONZERO_MOVIE_VECTORS} a JOIN {_NONZERO_MOVIE_VECTORS} b ON a.mid <> b.mid)"""

_POSITIVE_DOT_PRODUCTS = f"""(
    SELECT uid, mid, list_dot_product(of_user, of_movie) AS score
    FROM {USER_VECTORS} JOIN {MOVIE_VECTORS} ON list_dot_product(of_user, of_movie) > 0)"""
_USER_RECS = top_per_user_sql(_POSITIVE_DOT_PRODUCTS)

RATING_ERRORS = f"""(
    SELECT r.*, if(isfinite(score), list_dot_product(of_user, of_movie), NULL) AS prediction,
           prediction - score AS error
    FROM ratings r LEFT JOIN {USER_VECTORS} USING (uid) LEFT JOIN {MOVIE_VECTORS} USING (mid))"""
_ERROR_SUMMARY = """
    count(error) AS n, count(*) - count(error) AS n_skipped, sqrt(avg(error * error)) AS rmse"""

FACTOR_SIMILAR_MOVIES = f"SELECT * FROM {ranked_neighbours_sql(VECTOR_COSINES)}"
FACTOR_USER_RECS = f"SELECT * FROM {_USER_RECS}"
FACTOR_UNSEEN_RECS = f"""
    SELECT * FROM {top_per_user_sql(f"{_POSITIVE_DOT_PRODUCTS} ANTI JOIN ratings USING (uid, mid)")}"""

RECS_WITH_FALLBACK = f"""
    WITH personal AS {_USER_RECS},
    popular AS (
        SELECT row_number() OVER (ORDER BY count(*) DESC, mid)::INT AS rank, mid,
               count(*)::DOUBLE AS score
        FROM ratings GROUP BY mid QUALIFY rank <= 20),
    users AS (
        SELECT uid FROM ratings UNION SELECT uid FROM user_factors UNION SELECT uid FROM {EVENTS})
    SELECT *, 'model' AS source FROM personal
    UNION ALL
    SELECT uid, unnest((SELECT list(popular) FROM popular), recursive := true), 'popular'
    FROM users ANTI JOIN personal USING (uid)"""

NEIGHBOUR_REFRESH = f"""
    SELECT mid, count(a.sim + b.sim) AS n_kept, count(*) - count(a.sim) AS n_added,
           count(*) - count(b.sim) AS n_removed
    FROM {EDGES} a FULL JOIN ({FACTOR_SIMILAR_MOVIES}) b USING (mid, other_mid) GROUP BY mid"""

FACTOR_PREDICTIONS = f"""
    SELECT uid, mid, score, prediction FROM {RATING_ERRORS} WHERE prediction IS NOT NULL"""

PREDICTION_RMSE = f"SELECT {_ERROR_SUMMARY} FROM {RATING_ERRORS}"

RMSE_BY_GENRE = f"""
    SELECT genre, {_ERROR_SUMMARY} FROM {RATING_ERRORS} JOIN {MOVIE_GENRE_LABELS} USING (mid) GROUP BY ALL"""

RECS_RANKING_QUALITY = f"""
    SELECT uid, n_liked, n_hits, n_hits / 20 AS precision, n_hits / n_liked AS recall,
           gain / list_sum([1 / log2(place + 2) FOR place IN range(least(n_liked, 20))]) AS ndcg
    FROM (SELECT uid, count(*) AS n_liked, count(rank) AS n_hits,
                 coalesce(sum(1 / log2(rank + 1)), 0) AS gain
          FROM (SELECT DISTINCT uid, mid FROM {EVENTS} WHERE score > 3)
          JOIN {USER_VECTORS} USING (uid) LEFT JOIN {_USER_RECS} USING (uid, mid) GROUP BY uid)"""

RECS_EXPOSURE = f"""
    SELECT m.mid, count(rank) AS n_lists, count(*) FILTER (rank = 1) AS n_first,
           avg(rank) AS mean_rank, (SELECT count(*) FROM ratings r WHERE r.mid = m.mid) AS n_ratings
    FROM {MOVIE_VECTORS} m LEFT JOIN {_USER_RECS} USING (mid) GROUP BY m.mid"""
