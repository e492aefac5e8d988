"""Streaming aggregations over ratings: counts, averages, charts and model error.

Late events are never dropped, so none of these jobs sets a watermark.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, timestamp_seconds

from reelrank import schemas
from reelrank.functions.terms import GENRE_LABELS
from reelrank.functions.times import DAY_SECONDS, UTC, day_of
from reelrank.operators import lists, statistics
from reelrank.operators.factors import FactorModel
from reelrank.operators.records import RATING_EVENT
from reelrank.operators.statistics import TOP_N
from reelrank.sources.models import ModelTables
from reelrank.sources.tables import Store, Table
from reelrank.sources.upserts import UpsertTable
from reelrank.streaming.events import read_events
from reelrank.streaming.intake import open_topic
from reelrank.streaming.runner import MicroBatch, LiveJob, StreamRunConfig
from reelrank.streaming.tables import MOVIE_TOTALS, open_for_writing


def keep_movie_stats(
    spark: SparkSession,
    messages: Table,
    ratings: Table,
    output: Store,
    run: StreamRunConfig,
) -> LiveJob:
    """Maintain ``movie_stats``: each movie's count and mean score over stored and live ratings."""
    name = "movie_stats"
    table = open_for_writing(spark, name, output, run)
    update_totals = _initialize_totals(spark, ratings, table)
    events, side_queries = read_events(spark, messages, name, output, run)
    writer = run.handling(
        name, statistics.aggregate_totals(events, "mid"), update_totals
    )
    return LiveJob.start(writer, *side_queries, read=lambda: table.read(spark))


def keep_genre_charts(
    spark: SparkSession,
    messages: Table,
    ratings: Table,
    movies: Table,
    output: Store,
    run: StreamRunConfig,
    labels: tuple[str, ...] = GENRE_LABELS,
    chart_length: int = TOP_N,
) -> LiveJob:
    """Maintain the top-rated movies of each genre in ``live_genre_charts``.

    A mean score can decrease, letting any other movie move up. Charts are therefore ranked from
    the totals of all movies, never from the previous chart.
    """
    name = "live_genre_charts"
    table = open_for_writing(spark, name, output, run)
    totals_state = UpsertTable(run.state("movie_totals"), MOVIE_TOTALS, ("mid",))
    update_totals = _initialize_totals(spark, ratings, totals_state)

    def build_charts(before: int) -> DataFrame:
        labelled_movies = statistics.match_genre_labels(
            movies.read(spark, schemas.MOVIES), labels
        )
        top_movies = statistics.genre_charts(
            totals_state.read(spark, before), labelled_movies, chart_length
        )
        return lists.collect_ranked_lists(top_movies, ["genre"])

    def update_charts(batch: MicroBatch) -> None:
        update_totals(batch)
        table.upsert(build_charts(before=batch.id + 1), batch.id)

    table.seed(build_charts(before=0))
    events, side_queries = read_events(spark, messages, name, output, run)
    writer = run.handling(
        name, statistics.aggregate_totals(events, "mid"), update_charts
    )
    return LiveJob.start(writer, *side_queries, read=lambda: table.read(spark))


def keep_monthly_counts(
    spark: SparkSession,
    messages: Table,
    output: Store,
    run: StreamRunConfig,
    time_zone: str = UTC,
) -> LiveJob:
    """Maintain ``live_monthly_counts``. A late event updates the month of its event time."""
    name = "live_monthly_counts"
    table = open_for_writing(spark, name, output, run)
    events, side_queries = read_events(spark, messages, name, output, run)
    counts = statistics.monthly_counts(events, time_zone)
    writer = run.handling(
        name, counts, lambda batch: table.upsert(batch.rows, batch.id)
    )
    return LiveJob.start(writer, *side_queries, read=lambda: table.read(spark))


def keep_trending_charts(
    spark: SparkSession,
    messages: Table,
    output: Store,
    run: StreamRunConfig,
    window_hours: int = 24,
    slide_hours: int = 6,
    tolerance_seconds: int = DAY_SECONDS,
    chart_length: int = TOP_N,
) -> LiveJob:
    """Maintain the most-rated movies of each sliding window in ``trending_charts``.

    An event whose timestamp is more than ``tolerance_seconds`` from its arrival time goes to the
    rejects table as 'late' or 'early'. Counts are stored in a table rather than the state store,
    so past windows use no memory and need no watermark to expire.
    """
    name = "trending_charts"
    key_columns = ("window_start", "mid")
    table = open_for_writing(spark, name, output, run)
    counts_schema = "window_start bigint, mid bigint, count bigint"
    counts_state = UpsertTable(run.state("window_counts"), counts_schema, key_columns)

    def update_charts(batch: MicroBatch) -> None:
        previous_counts = counts_state.read(
            spark, before=batch.id, only=batch.having(*key_columns)
        )
        counts_state.upsert(
            statistics.merge_totals([previous_counts, batch.rows], *key_columns),
            batch.id,
        )
        # Counts never decrease, so only movies in the previous chart or this batch can qualify.
        previous_charts = table.read(
            spark, before=batch.id, only=batch.having("window_start")
        )
        candidates = (
            counts_state.changes(spark, batch.id)
            .unionByName(lists.explode_ranked_lists(previous_charts).drop("rank"))
            .groupBy(*key_columns)
            .agg(expr("max(count) AS count"))
        )
        top_movies = statistics.rank_most_rated(
            candidates, "window_start", chart_length
        )
        table.upsert(
            lists.collect_ranked_lists(top_movies, ["window_start"], ("mid", "count")),
            batch.id,
        )

    stream, ingest_queries = open_topic(spark, messages, schemas.MESSAGES, name, run)
    delay = "floor(unix_micros(arrived_at) / 1000000BD) - timestamp"
    reason = f"""coalesce(reason, CASE WHEN {delay} > {tolerance_seconds} THEN 'late'
                                       WHEN {delay} < -{tolerance_seconds} THEN 'early' END)"""
    parsed = RATING_EVENT.parse(stream).withColumn("reason", expr(reason))
    rejects = parsed.filter("reason IS NOT NULL").select(*stream.columns, "reason")
    rated_at = timestamp_seconds("timestamp")
    window = F.window(rated_at, f"{window_hours} hours", f"{slide_hours} hours")
    windowed = parsed.filter("reason IS NULL").select("mid", window)
    events = windowed.selectExpr("unix_seconds(window.start) AS window_start", "mid")
    return LiveJob.start(
        run.handling(
            name, events, update_charts, lambda df: df.groupBy(*key_columns).count()
        ),
        run.appending(f"{name}_rejects", rejects, output.table(f"{name}_rejects")),
        *ingest_queries,
        read=lambda: table.read(spark),
    )


def watch_model_error(
    spark: SparkSession,
    messages: Table,
    model: ModelTables,
    output: Store,
    run: StreamRunConfig,
) -> LiveJob:
    """Maintain ``model_error``: the model's RMSE and cold-start event counts per UTC day."""
    name = "model_error"
    table = open_for_writing(spark, name, output, run)

    def update_metrics(batch: MicroBatch) -> None:
        full_model = model.read(spark)
        user_factors = batch.having("uid")(full_model.users)
        movie_factors = batch.having("mid")(full_model.movies)
        batch_totals = (
            FactorModel(user_factors, movie_factors, model.rank)
            .errors(batch.rows)
            .groupBy("day")
            .agg(
                expr("count(*) AS n_events"),
                expr("count_if(new_user) AS n_new_user"),
                expr("count_if(new_movie) AS n_new_movie"),
                expr("count(error) AS n_scored"),
                expr("sum(error * error) AS squared_error"),
            )
        )
        previous_totals = table.read(
            spark, before=batch.id, only=batch.having("day")
        ).drop("rmse")
        daily_totals = statistics.merge_totals([previous_totals, batch_totals], "day")
        rmse = expr("sqrt(try_divide(squared_error, n_scored))")
        table.upsert(daily_totals.withColumn("rmse", rmse), batch.id)

    events, side_queries = read_events(spark, messages, name, output, run)
    events_with_day = events.withColumn("day", day_of("unix_seconds(arrived_at)"))
    return LiveJob.start(
        run.handling(name, events_with_day, update_metrics),
        *side_queries,
        read=lambda: table.read(spark),
    )


def _initialize_totals(
    spark: SparkSession, ratings: Table, table: UpsertTable
) -> Callable[[MicroBatch], None]:
    """Seed ``table`` with stored totals and return a batch handler adding live running totals."""
    stored_totals = statistics.aggregate_totals(
        ratings.read(spark, schemas.RATINGS), "mid"
    )
    table.seed(
        stored_totals.selectExpr("*", "0L AS n_live").withColumn(
            "avg", statistics.mean_score()
        )
    )

    def update_totals(batch: MicroBatch) -> None:
        initial_totals = table.read(spark, before=0, only=batch.having("mid")).drop(
            "avg"
        )
        live_totals = batch.rows.selectExpr("*", "count AS n_live")
        merged_totals = statistics.merge_totals([initial_totals, live_totals], "mid")
        table.upsert(merged_totals.withColumn("avg", statistics.mean_score()), batch.id)

    return update_totals
