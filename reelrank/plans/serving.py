"""Batch jobs that maintain the serving tables read and written by the streaming recommender."""

from pyspark.sql import DataFrame, SparkSession

from reelrank import schemas
from reelrank.execution import (
    repartition_small_scan,
    run_in_parallel,
    materialize_with_size,
)
from reelrank.operators import lists, neighbours, recent, rescoring
from reelrank.operators.neighbours import SIMILARITY_THRESHOLD
from reelrank.operators.recent import RECENT_LENGTH
from reelrank.operators.records import RECENT_ENTRY
from reelrank.operators.rescoring import SCORE_PARTS, Scoring
from reelrank.plans.content import genre_model
from reelrank.plans.publishing import publish_lists, publish_neighbours
from reelrank.sources import buckets
from reelrank.sources.tables import Store, Table


def prune_neighbours(
    spark: SparkSession, movie_neighbours: Table, movies: Table, output: Store
) -> DataFrame:
    """Republish ``movie_neighbours``, dropping movies that are no longer in the catalogue."""
    neighbours_df = movie_neighbours.snapshot(spark, schemas.NEIGHBOUR_LISTS)
    pruned_df = neighbours.drop_unknown_movies(
        neighbours_df, movies.read(spark, schemas.MOVIES)
    )
    return publish_neighbours(pruned_df, output.table("movie_neighbours"))


def import_recent_lists(
    spark: SparkSession, recent_lists: Table, output: Store, length: int = RECENT_LENGTH
) -> DataFrame:
    """Parse each exported list's first entries into ``recent_ratings``; quarantine invalid ones."""
    exported_df = recent.exported_by_user(
        repartition_small_scan(recent_lists.read(spark, schemas.RECENT_LISTS))
    )
    entries_df = recent.first_entries(exported_df, length)
    return run_in_parallel(
        spark,
        lambda: output.table("recent_ratings").replace(
            RECENT_ENTRY.well_formed(entries_df)
        ),
        lambda: output.table("rejected_recent_entries").replace(
            RECENT_ENTRY.malformed(entries_df)
        ),
    )[0]


def export_recent_lists(
    spark: SparkSession, ratings: Table, output: Store, length: int = RECENT_LENGTH
) -> DataFrame:
    """Rebuild ``recent_lists`` from the stored rating history and return the exported ratings."""
    ratings_df = ratings.read(spark, schemas.RATINGS)
    recent_df, size = materialize_with_size(recent.newest_ratings(ratings_df, length))
    table = output.table("recent_lists")
    exported_df = recent.to_exported(recent_df)
    Table.replace(
        *buckets.by_user(table, exported_df, size, "key", uid=recent.UID_OF_KEY)
    )
    return recent_df.select("uid", "rank", "mid", "score", "timestamp")


def score_all_users(
    spark: SparkSession,
    ratings: Table,
    movie_neighbours: Table,
    output: Store,
    scoring: Scoring = Scoring(),
) -> DataFrame:
    """Overwrite ``candidate_scores`` with every user's recommendations and score components."""
    scored_df = rescoring.score_history(
        ratings.read(spark, schemas.RATINGS),
        movie_neighbours.read(spark, schemas.NEIGHBOUR_LISTS),
        scoring,
    )
    return publish_lists(
        lists.collect_ranked_lists(scored_df, ["uid"], SCORE_PARTS),
        output.table("candidate_scores"),
    )


def score_all_users_by_genre(
    spark: SparkSession,
    ratings: Table,
    movies: Table,
    output: Store,
    threshold: float = SIMILARITY_THRESHOLD,
    scoring: Scoring = Scoring(),
) -> DataFrame:
    """Overwrite ``genre_candidate_scores`` using genre similarity, covering cold-start movies."""
    ratings_df = ratings.read(spark, schemas.RATINGS)
    model = genre_model(spark, movies)
    scored_df = rescoring.score_history_by_content(
        ratings_df, model, threshold, scoring
    )
    recs_df = lists.collect_ranked_lists(scored_df, ["uid"], SCORE_PARTS)
    return publish_lists(recs_df, output.table("genre_candidate_scores"))
