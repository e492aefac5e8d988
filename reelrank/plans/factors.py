"""Publish recommendations and movie neighbours from a stored model, without retraining."""

from pyspark.sql import DataFrame, SparkSession

from reelrank import schemas
from reelrank.operators import factors, neighbours
from reelrank.operators.lists import LIST_LENGTH
from reelrank.operators.neighbours import SIMILARITY_THRESHOLD
from reelrank.operators.records import RATING_EVENT
from reelrank.plans.publishing import publish_lists, publish_neighbours
from reelrank.sources.models import ModelTables, read_movie_vectors
from reelrank.sources.tables import Store, Table


def publish_user_lists(
    spark: SparkSession,
    model: ModelTables,
    output: Store,
    limit: int = LIST_LENGTH,
    seen: Table | None = None,
) -> DataFrame:
    """Overwrite ``user_recs`` with each user's top movies, excluding those rated in ``seen``."""
    seen_df = seen.read(spark, schemas.RATINGS) if seen else None
    recs_df = factors.user_lists(model.read(spark), limit, seen_df)
    return publish_lists(recs_df, output.table("user_recs"))


def publish_lists_with_fallback(
    spark: SparkSession,
    model: ModelTables,
    ratings: Table,
    messages: Table,
    output: Store,
    limit: int = LIST_LENGTH,
) -> DataFrame:
    """Overwrite ``user_recs`` for all known users, falling back to the most-rated movies."""
    ratings_df = ratings.read(spark, schemas.RATINGS)
    events_df = RATING_EVENT.well_formed(messages.read(spark, schemas.MESSAGES))
    user_factors_df = model.user_factors.read(spark, schemas.USER_FACTORS)
    users_df = (
        ratings_df.select("uid")
        .union(events_df.select("uid"))
        .union(user_factors_df.select("uid"))
    )
    personalised_df = factors.user_lists(model.read(spark), limit)
    recs_df = factors.with_popular_fallback(
        personalised_df, users_df, ratings_df, limit
    )
    published_df = publish_lists(recs_df, output.table("user_recs"))
    return published_df.select("uid", "rank", "mid", "score", "source")


def publish_approximate_user_lists(
    spark: SparkSession,
    model: ModelTables,
    output: Store,
    limit: int = LIST_LENGTH,
    recall: float = 0.95,
) -> DataFrame:
    """Overwrite ``user_recs`` with approximate recommendations at the target ``recall``."""
    recs_df = factors.approximate_user_lists(model.read(spark), limit, recall)
    return publish_lists(recs_df, output.table("user_recs"))


def publish_similar_movies(
    spark: SparkSession,
    movie_factors: Table,
    rank: int,
    output: Store,
    threshold: float = SIMILARITY_THRESHOLD,
    limit: int | None = None,
) -> DataFrame:
    """Publish ``movie_neighbours`` based on the similarity of the movie factor vectors."""
    vectors_df = read_movie_vectors(spark, movie_factors, rank)
    neighbours_df = factors.similar_movies(vectors_df, threshold, limit)
    return publish_neighbours(neighbours_df, output.table("movie_neighbours"))


def publish_approximate_similar_movies(
    spark: SparkSession,
    movie_factors: Table,
    rank: int,
    output: Store,
    threshold: float = SIMILARITY_THRESHOLD,
    recall: float = 0.96,
) -> DataFrame:
    """Publish ``movie_neighbours`` using approximate similarity search at the target ``recall``."""
    vectors_df = read_movie_vectors(spark, movie_factors, rank)
    neighbours_df = factors.approximate_similar_movies(vectors_df, threshold, recall)
    return publish_neighbours(neighbours_df, output.table("movie_neighbours"))


def refresh_neighbours(
    spark: SparkSession,
    movie_factors: Table,
    rank: int,
    movie_neighbours: Table,
    output: Store,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Recompute and publish the neighbours, writing the diff to ``neighbour_changes``."""
    old_edges_df = neighbours.edges(
        movie_neighbours.snapshot(spark, schemas.NEIGHBOUR_LISTS)
    )
    new_edges_df = publish_similar_movies(spark, movie_factors, rank, output, threshold)
    return output.table("neighbour_changes").replace(
        neighbours.changes(old_edges_df, new_edges_df)
    )
