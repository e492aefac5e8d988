"""Queries for movie popularity and average scores."""

import functools

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import catalogue, statistics
from reelrank.plans import chains
from reelrank.plans import statistics as publishing
from reelrank.queries.data_folder import DataFolder


def statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four rankings and return their union as ``stat, bucket, mid, rank, value``."""
    data = DataFolder(spark, data_dir)
    tables = publishing.publish_all(spark, data.ratings, data.movies, data.output)
    ranking_dfs = (
        tables.counts.selectExpr("'count'", "''", "mid", "0", "double(count)"),
        tables.monthly_counts.selectExpr(
            "'monthly'", "string(yearmonth)", "mid", "0", "count"
        ),
        tables.averages.selectExpr("'average'", "''", "mid", "0", "avg"),
        tables.genre_charts.selectExpr("'genre_top'", "genre", "mid", "rank", "score"),
    )
    return functools.reduce(DataFrame.union, ranking_dfs).toDF(
        "stat", "bucket", "mid", "rank", "value"
    )


def files_to_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the restartable pipeline from input files to rankings and return the genre charts."""
    data = DataFolder(spark, data_dir)
    rankings = chains.files_to_statistics(
        spark, data.movie_lines, data.rating_lines, data.output, data.progress
    )
    return rankings.genre_charts


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the all-time rating count per movie."""
    data = DataFolder(spark, data_dir)
    return publishing.publish_counts(
        statistics.count_ratings_per_movie(data.read_ratings()), data.output
    )


def monthly_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return rating counts per movie and UTC month.

    Rows are ordered by month and then by count, both descending.
    """
    data = DataFolder(spark, data_dir)
    counts = statistics.monthly_counts(data.read_ratings())
    return publishing.publish_monthly_counts(counts, data.output)


def average_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the mean score per movie, in ascending order."""
    data = DataFolder(spark, data_dir)
    return publishing.publish_averages(
        statistics.aggregate_totals(data.read_ratings(), "mid"), data.output
    )


def genre_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the 10 highest-rated movies per genre."""
    data = DataFolder(spark, data_dir)
    totals = statistics.aggregate_totals(data.read_ratings(), "mid")
    charts = publishing.publish_genre_charts(totals, data.read_movies(), data.output)
    return charts.drop("n_ratings")


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and density of the rating matrix."""
    return statistics.summarize_rating_matrix(
        DataFolder(spark, data_dir).read_ratings()
    )


def monthly_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most-rated movies per month, with their previous month's rank and count."""
    ratings = DataFolder(spark, data_dir).read_ratings()
    return statistics.rank_monthly_top_movies(statistics.monthly_counts(ratings))


def genre_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, distinct user count and mean score per genre and month."""
    data = DataFolder(spark, data_dir)
    return statistics.compute_genre_trends(
        data.read_ratings(), statistics.match_genre_labels(data.read_movies())
    )


def incremental_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the input rating file into the published monthly counts and averages."""
    data = DataFolder(spark, data_dir)
    return publishing.add_delivery(
        spark, data.ratings, data.rating_lines, "first", data.output
    )


def movie_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display fields for recommended movies: title, popularity, mean score and tags."""
    data = DataFolder(spark, data_dir)
    return catalogue.movie_cards(
        data.read_movies(), data.read_ratings(), data.read_tags()
    )


def approx_movie_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per movie and year. Repeat ratings do not inflate the estimate."""
    return statistics.estimate_distinct_users(
        DataFolder(spark, data_dir).read_ratings()
    )
