"""Queries that run a streaming job over all available records and return its final table."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.lists import explode_ranked_lists
from reelrank.plans import chains
from reelrank.queries.data_folder import DataFolder
from reelrank.streaming import events, logs, recommendations, search, statistics
from reelrank.streaming.recommendations import explode_user_lists

# Message key that consumers of the re-keyed topic expect on every payload.
FORWARDING_KEY = "logProcessor"


def stream_log_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rating payloads from the application log."""
    data = DataFolder(spark, data_dir)
    payloads_df = logs.forward_payloads(
        spark, data.log, data.payloads, data.run
    ).result()
    return payloads_df.selectExpr(
        "seq", "string(key) AS key", "string(value) AS payload"
    )


def stream_log_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward rating payloads under a constant key, preserving each record's arrival time."""
    data = DataFolder(spark, data_dir)
    job = logs.forward_payloads(
        spark, data.log, data.payloads, data.run, constant_key=FORWARDING_KEY
    )
    return job.result().selectExpr(
        "seq", "string(key) AS key", "string(value) AS value", "arrived_at"
    )


def stream_rating_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stream of rating messages into typed events."""
    data = DataFolder(spark, data_dir)
    return events.append_events(spark, data.messages, data.output, data.run).result()


def stream_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate rating events, which producers may resend on retry."""
    data = DataFolder(spark, data_dir)
    return events.append_distinct_events(
        spark, data.messages, data.output, data.run
    ).result()


def stream_ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert events into the stored ratings, keeping the latest score per user and movie."""
    data = DataFolder(spark, data_dir)
    return events.upsert_ratings(
        spark, data.messages, data.ratings, data.output, data.run
    ).result()


def stream_recent_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's 20 most recent ratings after prepending events to the exported list."""
    data = DataFolder(spark, data_dir)
    job = events.keep_recent_lists(
        spark, data.messages, data.recent_lists, data.output, data.run
    )
    return explode_ranked_lists(job.result()).drop("seq")


def stream_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend movies to each active user from their latest event and the serving tables."""
    data = DataFolder(spark, data_dir)
    job = recommendations.serve(
        spark, data.messages, data.serving, data.output, data.run
    )
    return explode_user_lists(job.result())


def stream_logs_to_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend movies to each active user, starting from the raw application log."""
    data = DataFolder(spark, data_dir)
    job = recommendations.serve_from_log(
        spark, data.log, data.payloads, data.serving, data.output, data.run
    )
    return explode_user_lists(job.result())


def stream_recs_live_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend movies to each active user, including streamed events in their rating history."""
    data = DataFolder(spark, data_dir)
    job = recommendations.serve_with_live_history(
        spark, data.messages, data.neighbours, data.ratings, data.output, data.run
    )
    return explode_user_lists(job.result())


def stream_live_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend movies to each active user from ratings and recent lists updated by the stream."""
    data = DataFolder(spark, data_dir)
    job = recommendations.serve_own_state(
        spark, data.messages, data.serving, data.output, data.run
    )
    return explode_user_lists(job.result())


def files_to_live_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from the input files and return each active user's recommendations."""
    data = DataFolder(spark, data_dir)
    job = chains.files_to_live_lists(
        spark,
        data.movie_lines,
        data.rating_lines,
        data.tag_lines,
        data.log,
        data.recent_lists,
        data.output,
        data.search_export,
        data.payloads,
        data.progress,
        data.run,
    )
    return explode_user_lists(job.result())


def stream_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's rating count and mean score over stored and streamed ratings."""
    data = DataFolder(spark, data_dir)
    job = statistics.keep_movie_stats(
        spark, data.messages, data.ratings, data.output, data.run
    )
    return job.result().select("mid", "count", "n_live", "avg")


def stream_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed ratings by movie and event-time month."""
    data = DataFolder(spark, data_dir)
    return statistics.keep_monthly_counts(
        spark, data.messages, data.output, data.run
    ).result()


def stream_genre_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated movies per genre over stored and streamed ratings."""
    data = DataFolder(spark, data_dir)
    job = statistics.keep_genre_charts(
        spark, data.messages, data.ratings, data.movies, data.output, data.run
    )
    return explode_ranked_lists(job.result())


def stream_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most-rated movies per 24-hour window, sliding every six hours."""
    data = DataFolder(spark, data_dir)
    job = statistics.keep_trending_charts(spark, data.messages, data.output, data.run)
    return explode_ranked_lists(job.result())


def stream_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model's daily RMSE and cold-start counts on streamed ratings."""
    data = DataFolder(spark, data_dir)
    job = statistics.watch_model_error(
        spark, data.messages, data.model, data.output, data.run
    )
    return job.result().drop("squared_error")


def stream_search_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply new tag lines and return each search document's tags and the number added."""
    data = DataFolder(spark, data_dir)
    job = search.keep_search_tags(
        spark, data.tag_lines, data.movies, data.tags, data.output, data.run
    )
    return job.result().select("mid", "tags", "n_added")
