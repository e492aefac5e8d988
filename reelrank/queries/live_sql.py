"""DuckDB reference SQL that computes the streaming queries' final tables in batch."""

from reelrank.queries.shared_sql import (
    ARRIVAL_DAY,
    DELIVERED_TAGS,
    EVENTS,
    FINITE_MEAN,
    LOG_EVENTS,
    MOVIE_VECTORS,
    LOG_PAYLOADS,
    RECENT_ENTRIES,
    USER_VECTORS,
    YEARMONTH,
    candidates,
    genre_charts,
    live_scores_sql,
    tag_rollup_sql,
)

_STORED_AND_LIVE_RATINGS = f"""(
    SELECT uid, mid, score, timestamp, seq FROM {EVENTS} UNION ALL BY NAME FROM ratings)"""

STREAM_LOG_EXTRACT = f"SELECT seq, key, value AS payload FROM {LOG_PAYLOADS}"
STREAM_LOG_REKEY = (
    f"SELECT seq, 'logProcessor' AS key, value, arrived_at FROM {LOG_PAYLOADS}"
)
STREAM_RATING_EVENTS = f"SELECT seq, uid, mid, score, timestamp FROM {EVENTS}"
STREAM_DISTINCT_EVENTS = f"SELECT DISTINCT uid, mid, score, timestamp FROM {EVENTS}"

STREAM_RATINGS_UPSERT = f"""
    SELECT * FROM {_STORED_AND_LIVE_RATINGS} WHERE isfinite(score)
    QUALIFY row_number() OVER (
        PARTITION BY uid, mid
        ORDER BY timestamp DESC NULLS LAST, seq DESC NULLS LAST, score DESC) = 1"""

STREAM_RECENT_LISTS = f"""
    SELECT uid,
           row_number() OVER (PARTITION BY uid ORDER BY seq DESC NULLS LAST, place)::INT AS rank,
           mid, score
    FROM (FROM {EVENTS}
          UNION ALL BY NAME SELECT uid, rank AS place, mid, score FROM {RECENT_ENTRIES})
    QUALIFY rank <= 20"""


def _current_recs_sql(
    events: str, order_by: str, recent_ratings: str, seen: str
) -> str:
    return f"""
        WITH triggers AS (
            SELECT uid AS id, uid, mid FROM {events}
            QUALIFY row_number() OVER (PARTITION BY uid ORDER BY {order_by}) = 1),
        recent AS (SELECT uid AS id, mid, score FROM {recent_ratings})
        SELECT t.uid, coalesce(rank, 0) AS rank, scored.mid, score
        FROM triggers t
        LEFT JOIN {live_scores_sql(candidates("triggers", seen), "recent")} scored USING (id)"""


STREAM_RECS = _current_recs_sql(EVENTS, "seq DESC", RECENT_ENTRIES, "ratings")
STREAM_LOGS_TO_RECS = _current_recs_sql(
    LOG_EVENTS, "seq DESC", RECENT_ENTRIES, "ratings"
)

_NEWEST_FIRST = "timestamp DESC NULLS LAST, seq DESC NULLS LAST, mid, score"
_RECENT_HISTORY = f"""(
    FROM {_STORED_AND_LIVE_RATINGS} WHERE isfinite(score)
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY {_NEWEST_FIRST}) <= 20)"""
STREAM_RECS_LIVE_HISTORY = _current_recs_sql(
    EVENTS, _NEWEST_FIRST, _RECENT_HISTORY, _STORED_AND_LIVE_RATINGS
)

STREAM_LIVE_SERVICE = _current_recs_sql(
    EVENTS, "seq DESC", f"({STREAM_RECENT_LISTS})", f"({STREAM_RATINGS_UPSERT})"
)

STREAM_MOVIE_STATS = f"""
    SELECT mid, count(*) AS count, count(seq) AS n_live, {FINITE_MEAN} AS avg
    FROM {_STORED_AND_LIVE_RATINGS} GROUP BY mid"""

STREAM_MONTHLY_COUNTS = f"""
    SELECT mid, count(*) AS count, {YEARMONTH} AS yearmonth FROM {EVENTS} GROUP BY ALL"""

STREAM_GENRE_TOP_MOVIES = (
    f"SELECT genre, rank, mid, score FROM {genre_charts(_STORED_AND_LIVE_RATINGS)}"
)

STREAM_TRENDING_MOVIES = f"""
    SELECT window_start,
           row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, mid)::INT AS rank,
           mid, count(*) AS count
    FROM (SELECT mid, (floor(timestamp / 21600)::BIGINT - unnest(range(4))) * 21600 AS window_start
          FROM {EVENTS} WHERE abs(timestamp - floor(epoch(arrived_at))) <= 86400)
    GROUP BY window_start, mid QUALIFY rank <= 10"""

STREAM_MODEL_ERROR = f"""
    SELECT {ARRIVAL_DAY} AS day, count(*) AS n_events, count(*) - count(of_user) AS n_new_user,
           count(*) - count(of_movie) AS n_new_movie, count(error) AS n_scored,
           sqrt(avg(error * error)) AS rmse
    FROM (SELECT *, list_dot_product(of_user, of_movie) - score AS error FROM {EVENTS}
          LEFT JOIN {USER_VECTORS} USING (uid) LEFT JOIN {MOVIE_VECTORS} USING (mid))
    GROUP BY day"""

_ALL_TAGS = f"(FROM movie_tags UNION ALL BY NAME FROM {DELIVERED_TAGS})"
STREAM_SEARCH_TAGS = f"""
    SELECT mid, later.tags, coalesce(later.n_tags, 0) - coalesce(earlier.n_tags, 0) AS n_added
    FROM (SELECT DISTINCT mid FROM movies)
    LEFT JOIN {tag_rollup_sql(_ALL_TAGS)} later USING (mid)
    LEFT JOIN {tag_rollup_sql("movie_tags")} earlier USING (mid)"""
