"""Command-line interface. Run ``python -m reelrank <job> --help`` to list a job's flags."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelrank import arguments
from reelrank.plans import (
    chains,
    content,
    factors,
    loading,
    release,
    serving,
    statistics,
    training,
)
from reelrank.queries import content as content_queries
from reelrank.queries import factors as factor_queries
from reelrank.queries import live as live_queries
from reelrank.queries import loading as loading_queries
from reelrank.queries import serving as serving_queries
from reelrank.queries import statistics as statistics_queries
from reelrank.queries import training as training_queries
from reelrank.session import build_session
from reelrank.sources.tables import Table
from reelrank.streaming import events, logs, recommendations, search, tables
from reelrank.streaming import statistics as live_statistics
from reelrank.streaming.runner import LiveJob

_QUERY_MODULES = (
    loading_queries,
    statistics_queries,
    content_queries,
    factor_queries,
    training_queries,
    serving_queries,
    live_queries,
)


def query_functions() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in queries, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(
    spark: SparkSession, name: str, data_dir: str, result: Table | None = None
) -> None:
    """Run a built-in query on a data directory, and write the result or show its first rows."""
    queries = query_functions()
    if name not in queries:
        raise SystemExit(
            f"Unknown query {name!r}. Choose from: {', '.join(sorted(queries))}"
        )
    df = queries[name](spark, data_dir)
    if result:
        result.replace(df)
    else:
        df.show()


JOBS: dict[str, Callable] = {
    "load": loading.load_all,
    "load-movies": loading.load_movies,
    "load-ratings": loading.load_ratings,
    "load-tags": loading.load_tags,
    "validate-delivery": loading.validate_delivery,
    "merge-catalogue": loading.merge_catalogue,
    "merge-ratings": loading.merge_ratings,
    "index-by-user": loading.index_by_user,
    "export-search": loading.export_search_documents,
    "statistics": statistics.publish_all,
    "add-to-statistics": statistics.add_delivery,
    "genre-vocabulary": content.fit_genre_features,
    "content-neighbours": content.publish_similar_movies,
    "tag-neighbours": content.publish_tag_neighbours,
    "new-movie-neighbours": content.place_new_movies,
    "hybrid-neighbours": content.publish_hybrid_neighbours,
    "content-user-lists": content.publish_user_lists,
    "offline": training.publish_offline_lists,
    "train": training.train_model,
    "train-user-lists": training.publish_user_lists,
    "train-neighbours": training.publish_similar_movies,
    "continue-training": training.continue_training,
    "fold-in-users": training.fold_in_users,
    "split": training.split_ratings,
    "tune": training.search_grid,
    "tune-user-lists": training.publish_tuned_lists,
    "release-model": release.release_model,
    "predict-future": training.predict_future,
    "user-lists": factors.publish_user_lists,
    "user-lists-with-fallback": factors.publish_lists_with_fallback,
    "approximate-user-lists": factors.publish_approximate_user_lists,
    "neighbours": factors.publish_similar_movies,
    "approximate-neighbours": factors.publish_approximate_similar_movies,
    "refresh-neighbours": factors.refresh_neighbours,
    "prune-neighbours": serving.prune_neighbours,
    "import-recent": serving.import_recent_lists,
    "export-recent": serving.export_recent_lists,
    "score-users": serving.score_all_users,
    "score-users-by-genre": serving.score_all_users_by_genre,
    "forward-payloads": logs.forward_payloads,
    "serve": recommendations.serve,
    "serve-from-log": recommendations.serve_from_log,
    "live-service": recommendations.serve_own_state,
    "serve-with-history": recommendations.serve_with_live_history,
    "live-events": events.append_events,
    "live-distinct-events": events.append_distinct_events,
    "live-ratings": events.upsert_ratings,
    "live-recent-lists": events.keep_recent_lists,
    "live-movie-stats": live_statistics.keep_movie_stats,
    "live-monthly-counts": live_statistics.keep_monthly_counts,
    "live-genre-charts": live_statistics.keep_genre_charts,
    "live-trending": live_statistics.keep_trending_charts,
    "live-model-error": live_statistics.watch_model_error,
    "live-search-tags": search.keep_search_tags,
    "export-live-table": tables.export_live_table,
    "files-to-statistics": chains.files_to_statistics,
    "files-to-live-lists": chains.files_to_live_lists,
    "query": run_query,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "reelrank", description="Movie recommendation jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            allow_abbrev=False,
        )
        arguments.add_arguments(subparser, job)
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            type=arguments.key_value,
            metavar="KEY=VALUE",
            help="A Spark setting.",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job to completion."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("reelrank").setLevel(logging.INFO)
    job = JOBS[args.job]
    kwargs = arguments.bind_arguments(job, args)
    result = job(build_session(f"reelrank {args.job}", dict(args.conf)), **kwargs)
    if isinstance(result, LiveJob):
        result.wait()
