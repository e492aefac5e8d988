"""Batch queries for neighbour lists, recent ratings and online scoring."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.execution import repartition_small_scan
from reelrank.operators import neighbours, rescoring
from reelrank.plans import serving
from reelrank.queries.data_folder import DataFolder


def neighbour_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the neighbour lists into edges with forward and reverse similarity."""
    return neighbours.edges_with_reverse_similarity(
        repartition_small_scan(DataFolder(spark, data_dir).read_neighbours())
    )


def neighbour_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of movies linked by very high similarity."""
    return neighbours.group_similar_movies(
        DataFolder(spark, data_dir).read_neighbours()
    )


def neighbour_lists_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the neighbour lists, dropping movies that are not in the catalogue."""
    data = DataFolder(spark, data_dir)
    return serving.prune_neighbours(spark, data.neighbours, data.movies, data.output)


def recent_list_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the first 20 entries of each user's exported list into typed rows."""
    data = DataFolder(spark, data_dir)
    return serving.import_recent_lists(spark, data.recent_lists, data.output)


def recent_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's 20 most recent stored ratings."""
    data = DataFolder(spark, data_dir)
    return serving.export_recent_lists(spark, data.ratings, data.output)


def unseen_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rating event, return the 20 most similar movies that the user has not rated."""
    data = DataFolder(spark, data_dir)
    events_df = data.read_events()
    return rescoring.event_candidates(
        events_df, data.read_neighbours(), data.read_ratings()
    )


def candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every user's recommendations and score components, using only the stored history."""
    data = DataFolder(spark, data_dir)
    return serving.score_all_users(spark, data.ratings, data.neighbours, data.output)


def content_candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``candidate_scores`` from genre similarity, so unrated movies can be recommended."""
    data = DataFolder(spark, data_dir)
    return serving.score_all_users_by_genre(
        spark, data.ratings, data.movies, data.output
    )


def replay_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the events and return the recommendations the user would have seen after each one."""
    data = DataFolder(spark, data_dir)
    scored_df = rescoring.replay(
        data.read_events(), data.read_neighbours(), data.read_ratings()
    )
    return scored_df.select("seq", "uid", "rank", "mid", "score")


def replay_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily hit rate: how often a user's next rated movie had just been recommended."""
    data = DataFolder(spark, data_dir)
    events_df = data.read_events()
    return rescoring.replay_hit_rate(
        events_df, data.read_neighbours(), data.read_ratings()
    )
