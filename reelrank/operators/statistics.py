"""Popularity, averages and top-N charts. Ratings are aggregated before they are joined or ranked."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    count,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    lit,
    year,
)

from reelrank.execution import materialize
from reelrank.functions.scores import round_score, finite_or_null
from reelrank.functions.terms import GENRE_LABELS
from reelrank.functions.times import UTC, day_of, month_before, year_month
from reelrank.operators.joins import lookup_narrow, union_by_name
from reelrank.operators.ranking import score_desc_order, number_rows, top_k

TOP_N = 10

# Additive aggregates that, unlike a mean, can be merged across loads and batches.
TOTALS_SCHEMA = "count bigint, n_scores bigint, score_sum double"

# 2^13 HyperLogLog registers give a standard error of about 1.1%.
_SKETCH_BITS = 13


def aggregate_totals(ratings: DataFrame, *by: str) -> DataFrame:
    """Compute each group's row ``count`` and the count and sum of its finite scores."""
    score = finite_or_null("score")
    return ratings.groupBy(*by).agg(
        expr("count(*) AS count"),
        count(score).alias("n_scores"),
        F.sum(score).alias("score_sum"),
    )


def merge_totals(partial_totals: Sequence[DataFrame], *by: str) -> DataFrame:
    """Sum the non-key columns of ``partial_totals`` per group, treating missing values as zero."""
    combined_df = union_by_name(partial_totals)
    sums = [
        expr(f"nvl(sum({name}), 0) AS {name}")
        for name in combined_df.columns
        if name not in by
    ]
    return combined_df.groupBy(*by).agg(*sums)


def mean_score() -> Column:
    """Return the mean score of an ``aggregate_totals`` row, or null if it has no finite scores."""
    return expr("try_divide(score_sum, n_scores)")


def with_year_month(ratings: DataFrame, time_zone: str = UTC) -> DataFrame:
    """Add a ``yearmonth`` column, dropping ratings with a null timestamp."""
    dated_ratings = ratings.filter("timestamp IS NOT NULL")
    return dated_ratings.withColumn("yearmonth", year_month("timestamp", time_zone))


def count_ratings_per_movie(ratings: DataFrame) -> DataFrame:
    """Count rating rows per movie, including duplicates, as ``mid, count``."""
    return ratings.groupBy("mid").count()


def monthly_counts(ratings: DataFrame, time_zone: str = UTC) -> DataFrame:
    """Count rating rows per movie and month, as ``mid, count, yearmonth``."""
    counts = with_year_month(ratings, time_zone).groupBy("yearmonth", "mid").count()
    return counts.select("mid", "count", "yearmonth")


def sort_monthly_counts(counts: DataFrame) -> DataFrame:
    """Sort monthly counts by month, then count, both descending, and add a ``position`` column."""
    return number_rows(counts, [desc("yearmonth"), desc("count"), "mid"], "position")


def averages(movie_totals: DataFrame) -> DataFrame:
    """Return ``mid, avg, position`` for movies that have a mean score, in ascending score order."""
    means = movie_totals.filter("n_scores > 0").select("mid", mean_score().alias("avg"))
    return number_rows(means, [round_score("avg"), "mid"], "position")


def match_genre_labels(
    movies: DataFrame, labels: Sequence[str] = GENRE_LABELS
) -> DataFrame:
    """Return distinct ``mid, genre`` pairs by case-insensitive substring match on ``genres``."""
    lowercase_genres = movies.selectExpr("mid", "lower(genres) AS text")
    candidates = lowercase_genres.select("*", explode(lit(list(labels))).alias("genre"))
    return (
        candidates.filter("contains(text, lower(genre))")
        .select("mid", "genre")
        .distinct()
    )


def genre_charts(
    movie_totals: DataFrame, movie_genres: DataFrame, limit: int = TOP_N
) -> DataFrame:
    """Return each genre's top movies by mean score, as ``genre, rank, mid, score, n_ratings``."""
    means = movie_totals.filter("n_scores > 0").select(
        "mid", mean_score().alias("score"), expr("n_scores AS n_ratings")
    )
    top_movies = top_k(
        movie_genres.join(means, "mid"), ["genre"], score_desc_order(), limit
    )
    return top_movies.select("genre", "rank", "mid", "score", "n_ratings")


def rank_most_rated(
    counts: DataFrame, period_column: str, limit: int = TOP_N
) -> DataFrame:
    """Return the top movies by ``count`` in each period, with their ``rank``."""
    top_movies = top_k(counts, [period_column], [desc("count"), "mid"], limit)
    return top_movies.select(period_column, "rank", "mid", "count")


def rank_monthly_top_movies(counts: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return each month's most-rated movies, with their rank and count in the previous month.

    The previous rank may be far outside the top ``limit``. It is computed by counting the movies
    that ranked higher, which avoids a full sort of any month.
    """
    counts = materialize(counts)
    top_movies = rank_most_rated(counts, "yearmonth", limit).withColumn(
        "previous_month", month_before("yearmonth")
    )
    previous_counts = counts.selectExpr(
        "yearmonth AS previous_month", "mid", "count AS previous_count"
    )
    top_movies = materialize(
        top_movies.join(previous_counts, ["previous_month", "mid"], "left")
    )
    comparison_counts = counts.selectExpr(
        "yearmonth AS previous_month", "mid AS rival", "count AS n"
    )
    # Safe to broadcast: there are at most `limit` rows per month, regardless of input size.
    previous_ranks = (
        comparison_counts.join(broadcast(top_movies), "previous_month")
        .filter("n > previous_count OR (n = previous_count AND rival <= mid)")
        .groupBy("yearmonth", "mid")
        .agg(expr("int(count(*)) AS previous_rank"))
    )
    return top_movies.join(
        broadcast(previous_ranks), ["yearmonth", "mid"], "left"
    ).selectExpr(
        "yearmonth",
        "rank",
        "mid",
        "count",
        "previous_rank",
        "nvl(previous_count, 0) AS previous_count",
    )


def compute_genre_trends(
    ratings: DataFrame, movie_genres: DataFrame, time_zone: str = UTC
) -> DataFrame:
    """Compute the rating count, distinct user count and mean score per genre and month."""
    genre_ratings = lookup_narrow(
        with_year_month(ratings, time_zone), movie_genres, "mid"
    )
    return genre_ratings.groupBy("genre", "yearmonth").agg(
        expr("count(*) AS n_ratings"),
        expr("count(DISTINCT uid) AS n_users"),
        avg(finite_or_null("score")).alias("avg"),
    )


def summarize_rating_matrix(ratings: DataFrame) -> DataFrame:
    """Return one row with the counts of ratings, users, movies and distinct pairs, and the density."""
    counts = (
        ratings.groupBy("uid", "mid")
        .count()
        .selectExpr(
            "nvl(sum(count), 0) AS n_ratings",
            "count(DISTINCT uid) AS n_users",
            "count(DISTINCT mid) AS n_movies",
            "count(*) AS n_pairs",
        )
    )
    return counts.selectExpr(
        "*", "try_divide(n_pairs, double(n_users) * n_movies) AS density"
    )


def estimate_distinct_users(ratings: DataFrame) -> DataFrame:
    """Compute the exact rating count and approximate distinct user count per movie and UTC year.

    Year 0 is the all-time rollup. It merges the yearly sketches, so the ratings are read once.
    """
    yearly_sketches = ratings.groupBy(
        "mid", year(day_of("timestamp")).alias("year")
    ).agg(
        expr("count(*) AS n_ratings"),
        hll_sketch_agg("uid", _SKETCH_BITS).alias("users"),
    )
    period_sketches = yearly_sketches.withColumn(
        "year", expr("explode(array(year, 0))")
    ).filter("year IS NOT NULL")
    return period_sketches.groupBy("mid", "year").agg(
        expr("sum(n_ratings) AS n_ratings"),
        expr("hll_sketch_estimate(hll_union_agg(users)) AS n_users"),
    )
