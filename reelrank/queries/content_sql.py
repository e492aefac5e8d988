"""DuckDB reference SQL for the content-based queries, using pairwise movie comparison."""

from reelrank.queries.shared_sql import (
    EDGES,
    LAST_DELIVERED_MOVIES,
    ranked_neighbours_sql,
    top_per_user_sql,
    trim_sql,
)


def _genre_terms_sql(movies: str) -> str:
    return rf"""(
        SELECT mid, unnest(string_split_regex(body, '[|\t-\r ]')) AS term
        FROM (SELECT mid, coalesce(max(lower(genres)), '') AS text,
                     regexp_replace(text, '[|\t-\r ]+$', '') AS body
              FROM {movies} GROUP BY mid)
        WHERE body <> '' OR text = '')"""


def _tfidf_sql(terms: str, corpus: str = "movies") -> str:
    return f"""(
        SELECT *, count(*) OVER (PARTITION BY term) AS df,
               ln((n + 1) / (df + 1)) AS idf, tf * idf AS weight
        FROM (SELECT mid, term, count(*)::INT AS tf, (SELECT count(DISTINCT mid) FROM {corpus}) AS n
              FROM {terms} GROUP BY mid, term))"""


def _cosine_similarity_sql(left: str, right: str) -> str:
    normalize_sql = """(SELECT mid, term, weight / sqrt(sum(weight * weight) OVER (PARTITION BY mid)) AS unit
               FROM {} WHERE weight > 0)"""
    return f"""(
        SELECT a.mid, b.mid AS other_mid, sum(a.unit * b.unit) AS sim
        FROM {normalize_sql.format(left)} a JOIN {normalize_sql.format(right)} b USING (term) GROUP BY ALL)"""


_GENRE_WEIGHTS = _tfidf_sql(_genre_terms_sql("movies"))
GENRE_COSINES = _cosine_similarity_sql(_GENRE_WEIGHTS, _GENRE_WEIGHTS)

GENRE_TFIDF = f"SELECT mid, term, tf, df, idf, weight FROM {_GENRE_WEIGHTS}"
CONTENT_SIMILAR_MOVIES = f"SELECT * FROM {ranked_neighbours_sql(GENRE_COSINES)}"
CONTENT_TOP_NEIGHBOURS = f"{CONTENT_SIMILAR_MOVIES} WHERE rank <= 20"

GENRE_MIX_SIMILARITY = f"""
    WITH mixes AS (
        SELECT mid, string_agg(term, '|' ORDER BY term) AS mix
        FROM {_genre_terms_sql("movies")} GROUP BY mid)
    SELECT a.mix, b.mix AS other_mix, max(sim) AS sim, count(DISTINCT a.mid) AS n_movies,
           count(*) FILTER (a.mid <> b.mid) AS n_pairs
    FROM {GENRE_COSINES} c JOIN mixes a ON a.mid = c.mid JOIN mixes b ON b.mid = c.other_mid
    WHERE round(sim, 9) > 0.6 GROUP BY ALL"""

_NEW_MOVIES = f"(FROM {LAST_DELIVERED_MOVIES} ANTI JOIN movies USING (mid))"
_NEW_MOVIE_WEIGHTS = f"""(
    SELECT mid, term, sum(idf) AS weight
    FROM {_genre_terms_sql(_NEW_MOVIES)}
    JOIN (SELECT DISTINCT term, idf FROM {_GENRE_WEIGHTS}) USING (term) GROUP BY ALL)"""
NEW_MOVIE_NEIGHBOURS = f"""
    SELECT * FROM {ranked_neighbours_sql(_cosine_similarity_sql(_NEW_MOVIE_WEIGHTS, _GENRE_WEIGHTS))} WHERE rank <= 20"""

_TAG_TERMS = (
    f"(SELECT mid, lower({trim_sql('tag')}) AS term FROM movie_tags WHERE term <> '')"
)
TAG_SIMILAR_MOVIES = f"""
    WITH weights AS {_tfidf_sql(_TAG_TERMS, _TAG_TERMS)}
    SELECT * FROM {ranked_neighbours_sql(_cosine_similarity_sql("weights", "weights"))} WHERE rank <= 20"""

_PLOT_TERMS = r"""(
    FROM (SELECT mid, unnest(string_split_regex(max(lower(descri)), '[\t-\r ]')) AS term
          FROM movies GROUP BY mid)
    WHERE term <> '')"""
PLOT_SIMILAR_MOVIES = f"""
    WITH weights AS {_tfidf_sql(_PLOT_TERMS)}
    SELECT * FROM {ranked_neighbours_sql(_cosine_similarity_sql("weights", "weights"))}"""

_USER_PROFILES = f"""(
    SELECT uid AS mid, term, sum(weight) AS weight
    FROM (SELECT DISTINCT uid, mid FROM ratings WHERE isfinite(score) AND score > 3)
    JOIN {_GENRE_WEIGHTS} USING (mid) GROUP BY uid, term)"""
_UNRATED_MATCHES = f"""(
    FROM {_cosine_similarity_sql(_USER_PROFILES, _GENRE_WEIGHTS)} matches(uid, mid, score)
    ANTI JOIN ratings USING (uid, mid))"""
CONTENT_USER_RECS = f"SELECT * FROM {top_per_user_sql(_UNRATED_MATCHES)}"

HYBRID_NEIGHBOURS = f"""
    SELECT mid, row_number() OVER (PARTITION BY mid ORDER BY sim DESC, other_mid)::INT AS rank,
           other_mid, sim, 'model' AS source
    FROM {EDGES} SEMI JOIN movies USING (mid) QUALIFY rank <= 20
    UNION ALL SELECT *, 'content' FROM ({CONTENT_TOP_NEIGHBOURS}) ANTI JOIN {EDGES} USING (mid)"""
