"""Maintain one recommendation list per user, rescored as their ratings arrive.

Each list replaces the previous one, so a batch scores only one trigger event per user. Stored
tables are filtered to the batch's users and movies before any shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit

from reelrank import schemas
from reelrank.execution import run_in_parallel, materialize
from reelrank.operators import lists, recent, rescoring
from reelrank.operators.candidates import Histories, unseen_candidates
from reelrank.operators.joins import union_by_name
from reelrank.operators.neighbour_index import NeighbourIndex
from reelrank.operators.ranking import top_k
from reelrank.operators.rescoring import Scoring
from reelrank.sources import buckets
from reelrank.sources.tables import Store, Table
from reelrank.sources.topics import read_new_records
from reelrank.sources.upserts import UpsertTable
from reelrank.streaming import user_state
from reelrank.streaming.events import (
    add_ratings,
    push_recent,
    read_events,
    seed_ratings,
    seed_recent_lists,
    split_messages,
)
from reelrank.streaming.intake import TopicStream, open_topic
from reelrank.streaming.logs import forward_payloads
from reelrank.streaming.runner import MicroBatch, LiveJob, StreamRunConfig
from reelrank.streaming.tables import open_for_writing


@dataclass(frozen=True)
class ServingTables:
    """Lookup tables for live scoring. Ratings and recent lists are reloaded for each batch.

    Attributes:
        movie_neighbours: Each movie's similar movies.
        ratings: User ratings: a stored table, or the live table current_ratings.
        recent_lists: Users' recent ratings: exported lists, or the live table live_recent_lists.
    """

    movie_neighbours: Table
    ratings: Table
    recent_lists: Table


def serve(
    spark: SparkSession,
    messages: Table,
    serving: ServingTables,
    output: Store,
    run: StreamRunConfig,
    scoring: Scoring = Scoring(),
    new_only: bool = False,
) -> LiveJob:
    """Maintain ``live_recs`` from each user's latest event, even if it yields an empty list.

    A newly published version of the neighbour table takes effect with the next batch, and each
    list records the ``neighbours_version`` used to score it. With ``new_only``, messages that
    arrived before the job first started are skipped.
    """
    name = "live_recs"
    table = open_for_writing(spark, name, output, run)
    scorer = _BatchScorer(spark, serving.movie_neighbours, scoring, run)
    read_rated = user_state.rated_movies(spark, serving.ratings)
    read_recent = user_state.recent_entries(spark, serving.recent_lists, scoring.recent)

    def rescore(batch: MicroBatch) -> None:
        table.upsert(
            scorer.lists(
                batch.rows, read_recent(batch), materialize(read_rated(batch))
            ),
            batch.id,
        )

    if new_only:
        stream = TopicStream(
            read_new_records(spark, messages, schemas.MESSAGES, run.state("start")), []
        )
    else:
        stream = open_topic(spark, messages, schemas.MESSAGES, name, run)
    events, side_queries = split_messages(stream, name, output, run)
    return LiveJob.start(
        run.handling(name, events, rescore, _get_latest_events),
        *side_queries,
        read=lambda: table.read(spark),
    )


def serve_from_log(
    spark: SparkSession,
    log: Table,
    payloads: Table,
    serving: ServingTables,
    output: Store,
    run: StreamRunConfig,
    scoring: Scoring = Scoring(),
) -> LiveJob:
    """Run the end-to-end pipeline from the log through the ``payloads`` topic to ``live_recs``."""
    extraction_job = forward_payloads(spark, log, payloads, run)
    if run.trigger_seconds is None:
        extraction_job.wait()
    try:
        scoring_job = serve(spark, payloads, serving, output, run, scoring)
    except BaseException:
        extraction_job.stop()
        raise
    return LiveJob(extraction_job.queries + scoring_job.queries, scoring_job.read)


def serve_own_state(
    spark: SparkSession,
    messages: Table,
    serving: ServingTables,
    output: Store,
    run: StreamRunConfig,
    scoring: Scoring = Scoring(),
) -> LiveJob:
    """Maintain ``live_recs`` along with the ratings and recent lists it is computed from.

    The stored ratings and the exported lists are only used to seed ``current_ratings`` and
    ``live_recent_lists``. Each batch updates both tables, then rescores its users from them.
    """
    name = "live_service"
    table, ratings, recent_lists = (
        open_for_writing(spark, table_name, output, run, name)
        for table_name in ("live_recs", "current_ratings", "live_recent_lists")
    )
    scorer = _BatchScorer(spark, serving.movie_neighbours, scoring, run)
    run_in_parallel(
        spark,
        lambda: seed_ratings(spark, ratings, serving.ratings),
        lambda: seed_recent_lists(
            spark, recent_lists, serving.recent_lists, scoring.recent
        ),
    )

    def rescore(batch: MicroBatch) -> None:
        run_in_parallel(
            spark,
            lambda: add_ratings(ratings, batch),
            lambda: push_recent(recent_lists, batch, scoring.recent),
        )
        updated_lists = recent_lists.changes(spark, batch.id)
        user_ratings = ratings.read_users(
            batch.rows, batch.having("uid"), before=batch.id + 1
        )
        triggers = updated_lists.selectExpr(
            "uid", "recs[0].mid AS mid", "recs[0].seq AS seq"
        )
        seen_movies = materialize(user_ratings.select("uid", "mid"))
        table.upsert(
            scorer.lists(
                triggers, lists.explode_ranked_lists(updated_lists), seen_movies
            ),
            batch.id,
        )

    events, side_queries = read_events(spark, messages, name, output, run)
    writer = run.handling(name, events, rescore)
    return LiveJob.start(writer, *side_queries, read=lambda: table.read(spark))


def serve_with_live_history(
    spark: SparkSession,
    messages: Table,
    movie_neighbours: Table,
    ratings: Table,
    output: Store,
    run: StreamRunConfig,
    scoring: Scoring = Scoring(),
) -> LiveJob:
    """Maintain ``history_recs``, adding incoming events to each user's rating history.

    History is ordered by timestamp, so a late event is inserted in order without becoming the
    trigger event. State holds each user's latest events as one bounded record; their rated movies
    are unbounded and are stored as separate rows.
    """
    name = "history_recs"
    table = open_for_writing(spark, name, output, run)
    scorer = _BatchScorer(spark, movie_neighbours, scoring, run)
    event_fields = ("mid", "score", "timestamp", "seq")
    events_type = (
        "array<struct<mid: bigint, score: double, timestamp: bigint, seq: bigint>>"
    )
    recent_state = UpsertTable(
        run.state("newest_events"), f"uid bigint, recs {events_type}", ("uid",)
    )
    rated_state = UpsertTable(
        run.state("rated_movies"), "uid bigint, mid bigint", ("uid", "mid")
    )

    def rescore(batch: MicroBatch) -> None:
        user_filter = batch.having("uid")
        previous_lists = recent_state.read_users(
            batch.rows, user_filter, before=batch.id
        )
        events = previous_lists.selectExpr("uid", "inline(recs)").union(
            batch.rows.select("uid", *event_fields)
        )
        recent_lists = lists.collect_ranked_lists(
            recent.newest_ratings(events, scoring.recent), ["uid"], event_fields
        )
        bucket_ratings = buckets.read_user_buckets(
            spark, ratings, schemas.RATINGS, batch.rows
        )
        stored_ratings, *_ = run_in_parallel(
            spark,
            lambda: materialize(user_filter(bucket_ratings)),
            lambda: recent_state.upsert(recent_lists, batch.id),
            lambda: rated_state.upsert(
                batch.rows.select("uid", "mid").distinct(), batch.id
            ),
        )
        updated_lists = recent_state.changes(spark, batch.id)
        history = union_by_name(
            [stored_ratings, updated_lists.selectExpr("uid", "inline(recs)")]
        )
        recent_ratings = recent.newest_ratings(history, scoring.recent)
        seen_movies = stored_ratings.select("uid", "mid").union(
            rated_state.read_users(batch.rows, user_filter, before=batch.id + 1)
        )
        triggers = updated_lists.selectExpr("uid", "recs[0].mid AS mid")
        table.upsert(scorer.lists(triggers, recent_ratings, seen_movies), batch.id)

    stream, side_queries = read_events(spark, messages, name, output, run)
    return LiveJob.start(
        run.handling(name, stream, rescore),
        *side_queries,
        read=lambda: table.read(spark),
    )


def explode_user_lists(user_lists: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode lists into ``uid, rank, mid, score``. An empty list gives rank 0 and nulls."""
    entries = user_lists.selectExpr(
        "uid", *extra_columns, "posexplode_outer(recs) AS (place, entry)"
    )
    return entries.selectExpr(
        "uid", "nvl(place + 1, 0) AS rank", "entry.*", *extra_columns
    )


def _get_latest_events(events: DataFrame) -> DataFrame:
    latest_first = [desc("seq"), desc("timestamp"), "mid"]
    return top_k(events, ["uid"], latest_first, 1).select("uid", "mid", "seq")


class _BatchScorer:
    """Scores batches against the latest neighbour table, indexing each version only once."""

    def __init__(
        self,
        spark: SparkSession,
        movie_neighbours: Table,
        scoring: Scoring,
        run: StreamRunConfig,
    ):
        if run.trigger_seconds is not None and not movie_neighbours.is_files:
            raise ValueError(
                "A job that keeps running needs the neighbour table as files, because a "
                f"{movie_neighbours.format!r} table has no versions to switch between."
            )
        self._spark = spark
        self._table = movie_neighbours
        self._scoring = scoring
        self._prepared: dict[int, NeighbourIndex] = {}

    def lists(
        self, triggers: DataFrame, recent_ratings: DataFrame, seen_movies: DataFrame
    ) -> DataFrame:
        """Return ``triggers`` with ``mid`` replaced by ``recs`` and ``neighbours_version``."""
        (version, index), recents, histories = run_in_parallel(
            self._spark,
            self._current_index,
            lambda: materialize(recent.as_recent(recent_ratings)),
            lambda: Histories.of(seen_movies),
        )
        candidates = unseen_candidates(
            triggers, "uid", index, histories, self._scoring.candidates
        )
        enriched = candidates.join(recents, "uid")
        scored = rescoring.score_candidates(enriched, ["uid"], index, self._scoring)
        user_lists = triggers.drop("mid").join(
            lists.collect_ranked_lists(scored, ["uid"]), "uid", "left"
        )
        return user_lists.withColumns(
            {"recs": expr("nvl(recs, array())"), "neighbours_version": lit(version)}
        )

    def _current_index(self) -> tuple[int, NeighbourIndex]:
        version, table = self._table.current(self._spark)
        if version not in self._prepared:
            neighbours = table.read(self._spark, schemas.NEIGHBOUR_LISTS)
            self._prepared = {version: NeighbourIndex.of(neighbours)}
        return version, self._prepared[version]
