"""DuckDB SQL fragments shared by the ``*_sql`` modules. They favour readability over speed."""

from reelrank.functions.terms import GENRE_LABELS
from reelrank.schemas import MOVIE_TEXT_COLUMNS

MOVIE_TEXT_SELECT_LIST = ", ".join(MOVIE_TEXT_COLUMNS)
YEARMONTH = "strftime(make_timestamp(timestamp * 1000000), '%Y%m')::INT"
ARRIVAL_DAY = "make_timestamp(epoch_us(arrived_at))::DATE"
FINITE_MEAN = "avg(score) FILTER (isfinite(score))"


def trim_sql(text: str) -> str:
    """Build SQL that strips leading and trailing characters up to U+0020 from ``text``."""
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _parse_integer_sql(text: str) -> str:
    return f"if(regexp_full_match({text}, '[+-]?[0-9]+'), try_cast({text} AS BIGINT), NULL)"


def _parse_epoch_seconds_sql(text: str) -> str:
    return f"if({_parse_integer_sql(text)} BETWEEN -9999999999 AND 9999999999, {_parse_integer_sql(text)}, NULL)"


def _parse_decimal_sql(text: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"try_cast({text} AS DOUBLE)"
    return f"if(regexp_full_match({text}, '{pattern}') AND isfinite({value}), {value}, NULL)"


def _parse_records_sql(source: str, separator: str, field_parsers: dict) -> str:
    typed_columns = ", ".join(
        f'{parser(trim_sql(f"parts[{index}]"))} AS "{name}"'
        for index, (name, parser) in enumerate(field_parsers.items(), 1)
    )
    has_null_field = " OR ".join(f'"{name}" IS NULL' for name in field_parsers)
    return f"""(
        SELECT *, CASE WHEN coalesce(len(parts), 0) < {len(field_parsers)} THEN 'short'
                       WHEN {has_null_field} THEN 'number' END AS reason
        FROM (SELECT *, {typed_columns}
              FROM (SELECT *, string_split(value, '{separator}') AS parts FROM {source})))"""


def _valid_records_sql(parsed: str) -> str:
    return (
        f"(SELECT * EXCLUDE (value, parts, reason) FROM {parsed} WHERE reason IS NULL)"
    )


_RATING_FIELD_PARSERS = {
    "uid": _parse_integer_sql,
    "mid": _parse_integer_sql,
    "score": _parse_decimal_sql,
    "timestamp": _parse_epoch_seconds_sql,
}
_TAG_FIELD_PARSERS = {
    "uid": _parse_integer_sql,
    "mid": _parse_integer_sql,
    "tag": str,
    "timestamp": _parse_epoch_seconds_sql,
}
_MOVIE_FIELD_PARSERS = {
    "mid": _parse_integer_sql,
    **dict.fromkeys(MOVIE_TEXT_COLUMNS, str),
}

PARSED_MOVIE_LINES = _parse_records_sql("movie_lines", "^", _MOVIE_FIELD_PARSERS)
PARSED_RATING_LINES = _parse_records_sql("rating_lines", ",", _RATING_FIELD_PARSERS)
PARSED_TAG_LINES = _parse_records_sql("tag_lines", ",", _TAG_FIELD_PARSERS)
DELIVERED_MOVIES = _valid_records_sql(PARSED_MOVIE_LINES)
DELIVERED_RATINGS = _valid_records_sql(PARSED_RATING_LINES)
DELIVERED_TAGS = _valid_records_sql(PARSED_TAG_LINES)

LOG_PAYLOADS = f"""(
    SELECT seq, key, {trim_sql("split_part(value, 'MOVIE_RATING_PREFIX:', 2)")} AS value, arrived_at
    FROM app_logs WHERE contains(value, 'MOVIE_RATING_PREFIX:'))"""
LOG_EVENTS = _valid_records_sql(
    _parse_records_sql(LOG_PAYLOADS, "|", _RATING_FIELD_PARSERS)
)

_DECODED_MESSAGES = (
    "(SELECT seq, decode(value, 'replace') AS value, arrived_at FROM rating_messages)"
)
EVENTS = _valid_records_sql(
    _parse_records_sql(_DECODED_MESSAGES, "|", _RATING_FIELD_PARSERS)
)

_FIRST_ENTRIES = """(
    SELECT try_cast(key[5:] AS BIGINT) AS uid, generate_subscripts(entries[:20], 1)::INT AS rank,
           unnest(entries[:20]) AS value
    FROM recent_lists WHERE key = 'uid:' || try_cast(key[5:] AS BIGINT))"""
RECENT_ENTRIES = _valid_records_sql(
    _parse_records_sql(
        _FIRST_ENTRIES, ":", {"mid": _parse_integer_sql, "score": _parse_decimal_sql}
    )
)

LAST_DELIVERED_MOVIES = f"""(
    SELECT mid, {MOVIE_TEXT_SELECT_LIST} FROM {DELIVERED_MOVIES}
    QUALIFY row_number() OVER (PARTITION BY mid ORDER BY line_no DESC) = 1)"""

MOVIE_GENRE_LABELS = f"""(
    SELECT DISTINCT mid, genre
    FROM (SELECT mid, genres, unnest({list(GENRE_LABELS)}) AS genre FROM movies)
    WHERE contains(lower(genres), lower(genre)))"""

EDGES = """(
    SELECT mid, entry.mid AS other_mid, entry.score AS sim
    FROM (SELECT mid, unnest(recs) AS entry FROM movie_neighbours))"""

_IS_VALID_VECTOR = (
    "len(features) = 50 AND len(list_filter(features, lambda x: isfinite(x))) = 50"
)
# DuckDB's vector functions reject nulls even in filtered-out rows, so replace them with 0.
_NULL_FILLED_FEATURES = "list_transform(features, lambda x: coalesce(x, 0))"
USER_VECTORS = f"(SELECT uid, {_NULL_FILLED_FEATURES} AS of_user FROM user_factors WHERE {_IS_VALID_VECTOR})"
MOVIE_VECTORS = f"(SELECT mid, {_NULL_FILLED_FEATURES} AS of_movie FROM movie_factors WHERE {_IS_VALID_VECTOR})"


def tag_rollup_sql(source: str) -> str:
    """Build SQL that aggregates distinct ``mid, tag`` rows into ``mid, tags, n_tags``."""
    return f"""(
        SELECT mid, coalesce(string_agg(tag, '|' ORDER BY tag), '') AS tags, count(tag) AS n_tags
        FROM (SELECT DISTINCT mid, tag FROM {source}) GROUP BY mid)"""


def genre_charts(ratings: str) -> str:
    """Build SQL for the top 10 movies per genre as ``genre, rank, mid, score, n_ratings``."""
    return f"""(
        SELECT genre,
               row_number() OVER (PARTITION BY genre ORDER BY round(score, 9) DESC, mid)::INT
                   AS rank,
               mid, score, n_ratings
        FROM {MOVIE_GENRE_LABELS} JOIN (SELECT mid, avg(score) AS score, count(*) AS n_ratings
                              FROM {ratings} WHERE isfinite(score) GROUP BY mid) USING (mid)
        QUALIFY rank <= 10)"""


def ranked_neighbours_sql(pairs: str) -> str:
    """Build SQL that ranks each movie's neighbours with ``sim`` above 0.6.

    Self-pairs are excluded. The output columns are ``mid, rank, other_mid, sim``.
    """
    return f"""(
        SELECT mid,
               row_number() OVER (PARTITION BY mid ORDER BY round(sim, 9) DESC, other_mid)::INT
                   AS rank,
               other_mid, sim
        FROM {pairs} WHERE mid <> other_mid AND round(sim, 9) > 0.6)"""


def top_per_user_sql(scores: str) -> str:
    """Build SQL for each user's top 20 positive scores as ``uid, rank, mid, score``."""
    return f"""(
        SELECT uid,
               row_number() OVER (PARTITION BY uid ORDER BY round(score, 9) DESC, mid)::INT AS rank,
               mid, score
        FROM {scores} WHERE round(score, 9) > 0 QUALIFY rank <= 20)"""


def candidates(
    triggers: str,
    seen: str = "ratings",
    seen_condition: str = "true",
    edges: str = EDGES,
) -> str:
    """Build SQL for the top 20 unseen neighbours of each ``id, uid, mid`` trigger.

    The output columns are ``id, uid, rank, mid, sim``.
    """
    return f"""(
        SELECT t.id, t.uid,
               row_number() OVER (PARTITION BY t.id ORDER BY round(sim, 9) DESC, other_mid)::INT
                   AS rank,
               other_mid AS mid, sim
        FROM {triggers} t JOIN {edges} e USING (mid)
        WHERE NOT EXISTS (FROM {seen} s WHERE s.uid = t.uid AND s.mid = e.other_mid AND {seen_condition})
        QUALIFY rank <= 20)"""


def live_scores_sql(
    candidate_movies: str, recent_ratings: str, edges: str = EDGES
) -> str:
    """Build SQL that scores and ranks candidates using recent ``id, mid, score`` ratings."""
    return f"""(
        SELECT id, uid,
               row_number() OVER (PARTITION BY id ORDER BY round(total, 9) DESC, mid)::INT AS rank,
               mid, total AS score, base, liked, disliked
        FROM (SELECT c.id, c.uid, c.mid, avg(e.sim * r.score) AS base,
                     count_if(r.score > 3)::INT AS liked, count_if(r.score <= 3)::INT AS disliked,
                     base + log10(greatest(1, liked)) - log10(greatest(1, disliked)) AS total
              FROM {candidate_movies} c JOIN {recent_ratings} r USING (id)
              JOIN {edges} e ON e.mid = c.mid AND e.other_mid = r.mid
              WHERE round(e.sim, 9) > 0.7 GROUP BY c.id, c.uid, c.mid))"""
