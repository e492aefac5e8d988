"""DuckDB reference SQL for the statistics queries."""

from reelrank.queries.shared_sql import (
    DELIVERED_MOVIES,
    DELIVERED_RATINGS,
    FINITE_MEAN,
    MOVIE_GENRE_LABELS,
    YEARMONTH,
    genre_charts,
    tag_rollup_sql,
)

_MONTHLY_COUNTS = f"""(
    SELECT mid, count(*) AS count, {YEARMONTH} AS yearmonth
    FROM ratings WHERE timestamp IS NOT NULL GROUP BY ALL)"""

RATING_COUNTS = "SELECT mid, count(*) AS count FROM ratings GROUP BY mid"

MONTHLY_RATING_COUNTS = f"""
    SELECT *, row_number() OVER (ORDER BY yearmonth DESC, count DESC, mid) AS position
    FROM {_MONTHLY_COUNTS}"""

AVERAGE_SCORES = """
    SELECT *, row_number() OVER (ORDER BY round(avg, 9), mid) AS position
    FROM (SELECT mid, avg(score) AS avg FROM ratings WHERE isfinite(score) GROUP BY mid)"""

GENRE_TOP_MOVIES = f"SELECT genre, rank, mid, score FROM {genre_charts('ratings')}"

FILES_TO_STATISTICS = f"""
    WITH movies AS {DELIVERED_MOVIES} SELECT * FROM {genre_charts(DELIVERED_RATINGS)}"""

STATISTICS_JOB = f"""
    SELECT 'count' AS stat, '' AS bucket, mid, 0 AS rank, count::DOUBLE AS value
    FROM ({RATING_COUNTS})
    UNION ALL SELECT 'monthly', yearmonth::VARCHAR, mid, 0, count FROM {_MONTHLY_COUNTS}
    UNION ALL SELECT 'average', '', mid, 0, avg FROM ({AVERAGE_SCORES})
    UNION ALL SELECT 'genre_top', genre, mid, rank, score FROM ({GENRE_TOP_MOVIES})"""

RATING_SUMMARY = """
    SELECT count(*) AS n_ratings, count(DISTINCT uid) AS n_users, count(DISTINCT mid) AS n_movies,
           count(DISTINCT (uid, mid)) AS n_pairs, n_pairs / nullif(n_users * n_movies, 0) AS density
    FROM ratings"""

MONTHLY_TOP_MOVIES = f"""
    WITH ranked AS (
        SELECT *, row_number() OVER (PARTITION BY yearmonth ORDER BY count DESC, mid)::INT AS rank,
               yearmonth // 100 * 12 + yearmonth % 100 AS serial
        FROM {_MONTHLY_COUNTS})
    SELECT a.yearmonth, a.rank, a.mid, a.count, b.rank AS previous_rank,
           coalesce(b.count, 0) AS previous_count
    FROM ranked a LEFT JOIN ranked b ON b.mid = a.mid AND b.serial = a.serial - 1
    WHERE a.rank <= 10"""

GENRE_MONTHLY_TRENDS = f"""
    SELECT genre, {YEARMONTH} AS yearmonth, count(*) AS n_ratings, count(DISTINCT uid) AS n_users,
           {FINITE_MEAN} AS avg
    FROM ratings JOIN {MOVIE_GENRE_LABELS} USING (mid) WHERE timestamp IS NOT NULL GROUP BY ALL"""

INCREMENTAL_STATISTICS = f"""
    SELECT mid, {YEARMONTH} AS yearmonth, count(*) AS count, count(line_no) AS n_added,
           {FINITE_MEAN} AS avg
    FROM (FROM ratings UNION ALL BY NAME FROM {DELIVERED_RATINGS})
    WHERE timestamp IS NOT NULL GROUP BY ALL"""

MOVIE_CARDS = f"""
    WITH figures AS (
        SELECT mid, count(*) AS n_ratings, {FINITE_MEAN} AS avg,
               count(*) FILTER ({YEARMONTH} = (SELECT max({YEARMONTH}) FROM ratings)) AS n_recent
        FROM ratings GROUP BY mid)
    SELECT mid, name, coalesce(n_ratings, 0) AS n_ratings, coalesce(n_recent, 0) AS n_recent,
           avg, tags
    FROM (SELECT mid, max(name) AS name FROM movies GROUP BY mid)
    LEFT JOIN figures USING (mid) LEFT JOIN {tag_rollup_sql("movie_tags")} USING (mid)"""

EXACT_MOVIE_AUDIENCE = f"""
    SELECT mid, {YEARMONTH} // 100 AS year, count(*) AS n_ratings, count(DISTINCT uid) AS n_users
    FROM ratings WHERE timestamp IS NOT NULL GROUP BY ALL
    UNION ALL SELECT mid, 0, count(*), count(DISTINCT uid) FROM ratings GROUP BY mid"""
