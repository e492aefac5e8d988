"""DuckDB reference SQL for the batch serving queries."""

from reelrank.queries.content_sql import CONTENT_SIMILAR_MOVIES
from reelrank.queries.shared_sql import (
    ARRIVAL_DAY,
    EDGES,
    EVENTS,
    RECENT_ENTRIES,
    candidates,
    live_scores_sql,
)

_RANKED_EDGE_COLUMNS = """
    e.mid, row_number() OVER (PARTITION BY e.mid ORDER BY e.sim DESC, e.other_mid)::INT AS rank,
    e.other_mid, e.sim"""

NEIGHBOUR_EDGES = f"""
    SELECT {_RANKED_EDGE_COLUMNS}, coalesce(back.sim, 0) AS reverse_sim
    FROM {EDGES} e LEFT JOIN {EDGES} back ON back.mid = e.other_mid AND back.other_mid = e.mid"""

NEIGHBOUR_LISTS_PRUNE = f"""
    SELECT {_RANKED_EDGE_COLUMNS} FROM {EDGES} e
    WHERE e.mid IN (SELECT mid FROM movies) AND e.other_mid IN (SELECT mid FROM movies)"""

NEIGHBOUR_GROUPS = f"""
    WITH RECURSIVE links AS (
        SELECT mid, other_mid FROM {EDGES} WHERE sim > 0.9
        UNION SELECT other_mid, mid FROM {EDGES} WHERE sim > 0.9),
    reach(mid, reached) AS (
        SELECT mid, mid FROM (SELECT mid FROM movie_neighbours UNION SELECT other_mid FROM {EDGES})
        UNION SELECT reach.mid, other_mid FROM reach JOIN links ON links.mid = reached)
    SELECT mid, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY mid"""

RECENT_LIST_IMPORT = f"SELECT * FROM {RECENT_ENTRIES}"

RECENT_RATINGS = """
    SELECT uid,
           row_number() OVER (PARTITION BY uid ORDER BY timestamp DESC NULLS LAST, mid, score)::INT
               AS rank,
           mid, score, timestamp
    FROM ratings WHERE isfinite(score) QUALIFY rank <= 20"""

_EVENTS_WITH_ID = f"(SELECT *, seq AS id FROM {EVENTS})"
UNSEEN_CANDIDATES = (
    f"SELECT id AS seq, uid, rank, mid, sim FROM {candidates(_EVENTS_WITH_ID)}"
)


def _candidate_scores_sql(edges: str) -> str:
    candidates_sql = candidates(
        "(SELECT id, uid, mid FROM recent WHERE rank = 1)", edges="edges"
    )
    return f"""
        WITH edges AS {edges}, recent AS (SELECT *, uid AS id FROM ({RECENT_RATINGS}))
        SELECT * EXCLUDE (id) FROM {live_scores_sql(candidates_sql, "recent", "edges")}"""


CANDIDATE_SCORES = _candidate_scores_sql(EDGES)
CONTENT_CANDIDATE_SCORES = _candidate_scores_sql(
    f"(SELECT mid, other_mid, sim FROM ({CONTENT_SIMILAR_MOVIES}))"
)

_REPLAY_CTES = f"""
    WITH timeline AS (
        SELECT *, row_number() OVER by_user AS turn, lead(mid) OVER by_user AS next_mid
        FROM {_EVENTS_WITH_ID} WINDOW by_user AS (PARTITION BY uid ORDER BY seq)),
    recent AS (
        SELECT a.id, b.mid, b.score
        FROM timeline a JOIN timeline b ON b.uid = a.uid AND b.turn BETWEEN a.turn - 19 AND a.turn),
    seen AS (SELECT uid, mid, seq FROM timeline UNION ALL SELECT uid, mid, NULL FROM ratings),
    chosen AS {candidates("timeline", "seen", "(s.seq IS NULL OR s.seq <= t.seq)")},
    lists AS {live_scores_sql("chosen", "recent")}"""

REPLAY_RECS = f"{_REPLAY_CTES} SELECT id AS seq, uid, rank, mid, score FROM lists"

REPLAY_HIT_RATE = f"""{_REPLAY_CTES}
    SELECT {ARRIVAL_DAY} AS day, count(*) AS n_trials,
           count(*) FILTER (t.id NOT IN (SELECT id FROM lists)) AS n_empty,
           count(hit.mid) AS n_hits, count(hit.mid) / count(*) AS hit_rate
    FROM timeline t LEFT JOIN lists hit ON hit.id = t.id AND hit.mid = next_mid
    WHERE next_mid IS NOT NULL GROUP BY day"""
