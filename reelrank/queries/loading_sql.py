"""DuckDB reference SQL for the loading queries."""

from reelrank.queries.shared_sql import (
    DELIVERED_MOVIES,
    DELIVERED_RATINGS,
    DELIVERED_TAGS,
    EVENTS,
    LAST_DELIVERED_MOVIES,
    MOVIE_TEXT_SELECT_LIST,
    PARSED_MOVIE_LINES,
    PARSED_RATING_LINES,
    PARSED_TAG_LINES,
    tag_rollup_sql,
)
from reelrank.schemas import MOVIE_TEXT_COLUMNS

_MOVIE_DEDUP_ORDER = ", ".join(
    f"{column} DESC NULLS LAST" for column in MOVIE_TEXT_COLUMNS
)
_DEDUPLICATED_MOVIES = f"""(
    FROM movies QUALIFY row_number() OVER (PARTITION BY mid ORDER BY {_MOVIE_DEDUP_ORDER}) = 1)"""

LOAD_MOVIES = f"SELECT * EXCLUDE (line_no) FROM {DELIVERED_MOVIES}"
LOAD_RATINGS = f"SELECT * EXCLUDE (line_no) FROM {DELIVERED_RATINGS}"
LOAD_TAGS = f"SELECT * EXCLUDE (line_no) FROM {DELIVERED_TAGS}"

LOAD_JOB = f"""
    SELECT m.*, tags, (SELECT count(*) FROM {DELIVERED_RATINGS} r WHERE r.mid = m.mid) AS n_ratings
    FROM {LAST_DELIVERED_MOVIES} m LEFT JOIN {tag_rollup_sql(DELIVERED_TAGS)} USING (mid)"""

LOAD_REJECTS = f"""
    SELECT * FROM (
        SELECT 'movie_lines' AS source, line_no, value, reason FROM {PARSED_MOVIE_LINES}
        UNION ALL SELECT 'rating_lines', line_no, value, reason FROM {PARSED_RATING_LINES}
        UNION ALL SELECT 'tag_lines', line_no, value, reason FROM {PARSED_TAG_LINES})
    WHERE reason IS NOT NULL"""

MOVIE_TAG_ROLLUP = f"SELECT * FROM {tag_rollup_sql('movie_tags')}"

MOVIE_SEARCH_DOCS = f"""
    SELECT m.*, tags
    FROM {_DEDUPLICATED_MOVIES} m LEFT JOIN {tag_rollup_sql("movie_tags")} USING (mid)"""

USER_HISTORY = f"SELECT * FROM ratings WHERE uid IN (SELECT uid FROM {EVENTS})"

CATALOGUE_UPSERT = f"""
    WITH stored AS {_DEDUPLICATED_MOVIES}, delivered AS {LAST_DELIVERED_MOVIES}
    SELECT mid, {MOVIE_TEXT_SELECT_LIST}, 'kept' AS change FROM stored ANTI JOIN delivered USING (mid)
    UNION ALL SELECT *, 'inserted' FROM delivered ANTI JOIN stored USING (mid)
    UNION ALL SELECT *, 'unchanged' FROM (FROM delivered INTERSECT FROM stored)
    UNION ALL SELECT *, 'updated'
              FROM (FROM delivered EXCEPT FROM stored) SEMI JOIN stored USING (mid)"""

RATINGS_UPSERT = f"""
    SELECT * FROM (
        SELECT *, 'stored' AS source FROM ratings WHERE isfinite(score)
        UNION ALL SELECT uid, mid, score, timestamp, 'file' FROM {DELIVERED_RATINGS})
    QUALIFY row_number() OVER (
        PARTITION BY uid, mid ORDER BY timestamp DESC NULLS LAST, source, score DESC) = 1"""


def _audit_check_sql(table: str, check_name: str, failure_count_expr: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{check_name}' AS check_name, count(*) AS n_rows,
                      {failure_count_expr} AS n_failed FROM {table}"""


_UNKNOWN_MOVIE_COUNT = "count(*) FILTER (mid NOT IN (SELECT mid FROM movies))"
_AUDIT_CHECKS = (
    ("movies", "repeated_mid", "count(*) - count(DISTINCT mid)"),
    ("movies", "no_genres", "count(*) FILTER (coalesce(genres, '') = '')"),
    (
        "ratings",
        "repeated_row",
        "count(*) - count(DISTINCT (uid, mid, score, timestamp))",
    ),
    ("ratings", "repeated_pair", "count(*) - count(DISTINCT (uid, mid))"),
    ("ratings", "unknown_movie", _UNKNOWN_MOVIE_COUNT),
    ("ratings", "bad_score", "count(*) - count(*) FILTER (score BETWEEN 0.5 AND 5)"),
    ("ratings", "no_timestamp", "count(*) - count(timestamp)"),
    (
        "movie_tags",
        "repeated_row",
        "count(*) - count(DISTINCT (uid, mid, tag, timestamp))",
    ),
    ("movie_tags", "unknown_movie", _UNKNOWN_MOVIE_COUNT),
    ("movie_tags", "no_tag", "count(*) FILTER (coalesce(tag, '') = '')"),
)
STORE_AUDIT = " UNION ALL ".join(_audit_check_sql(*check) for check in _AUDIT_CHECKS)
