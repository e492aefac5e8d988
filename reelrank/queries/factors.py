"""Queries that apply and evaluate the stored factor model."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.execution import repartition_small_scan
from reelrank.operators import approximate, evaluation, factors, statistics
from reelrank.plans import factors as publishing
from reelrank.queries.data_folder import STORED_MODEL_RANK, DataFolder


def factor_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of movies with similar factor vectors."""
    data = DataFolder(spark, data_dir)
    movie_factors = data.model.movie_factors
    return publishing.publish_similar_movies(
        spark, movie_factors, STORED_MODEL_RANK, data.output
    )


def factor_user_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 20 movies by predicted score."""
    data = DataFolder(spark, data_dir)
    return publishing.publish_user_lists(spark, data.model, data.output)


def factor_unseen_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 20 movies by predicted score, excluding those they have rated."""
    data = DataFolder(spark, data_dir)
    return publishing.publish_user_lists(
        spark, data.model, data.output, seen=data.ratings
    )


def recs_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend movies to all known users, with a popularity fallback for cold-start users."""
    data = DataFolder(spark, data_dir)
    return publishing.publish_lists_with_fallback(
        spark, data.model, data.ratings, data.messages, data.output
    )


def neighbour_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the neighbour table from the factor vectors and return the changes per movie."""
    data = DataFolder(spark, data_dir)
    return publishing.refresh_neighbours(
        spark, data.model.movie_factors, STORED_MODEL_RANK, data.neighbours, data.output
    )


def factor_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rating that the model can score, with its prediction."""
    data = DataFolder(spark, data_dir)
    return data.model.read(spark).predict(
        repartition_small_scan(data.read_ratings().drop("timestamp"))
    )


def prediction_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's RMSE and the counts of scored and skipped ratings."""
    data = DataFolder(spark, data_dir)
    return evaluation.error_summary(
        data.model.read(spark), repartition_small_scan(data.read_ratings())
    )


def rmse_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's RMSE and the counts of scored and skipped ratings per genre."""
    data = DataFolder(spark, data_dir)
    ratings_df = repartition_small_scan(data.read_ratings())
    genres_df = statistics.match_genre_labels(data.read_movies())
    return evaluation.error_by_genre(data.model.read(spark), ratings_df, genres_df)


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of absolute error per year, which RMSE hides."""
    data = DataFolder(spark, data_dir)
    return evaluation.error_quantiles(
        data.model.read(spark), repartition_small_scan(data.read_ratings())
    )


def recs_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall and NDCG per user, using later positive ratings as ground truth."""
    data = DataFolder(spark, data_dir)
    return evaluation.ranking_quality(data.model.read(spark), data.read_events())


def recs_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how often each movie is recommended with how often it is rated."""
    data = DataFolder(spark, data_dir)
    model = data.model.read(spark)
    return factors.compute_exposure(
        factors.user_lists(model), model.movies, data.read_ratings()
    )


def approx_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar movie pairs by approximate search, avoiding an all-pairs comparison."""
    data = DataFolder(spark, data_dir)
    movie_factors = data.model.movie_factors
    pairs_df = publishing.publish_approximate_similar_movies(
        spark, movie_factors, STORED_MODEL_RANK, data.output
    )
    return pairs_df.drop("rank")


def approx_user_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's approximate top 20 movies without scoring every user-movie pair."""
    data = DataFolder(spark, data_dir)
    return publishing.publish_approximate_user_lists(spark, data.model, data.output)


def approx_neighbour_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of neighbour table entries at five similarity thresholds."""
    vectors_df = DataFolder(spark, data_dir).model.read(spark).movies
    return approximate.estimate_pair_counts(
        factors.select_nonzero_vectors(vectors_df, "mid"), (50, 60, 70, 80, 90)
    )
