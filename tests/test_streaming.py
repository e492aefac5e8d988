"""Tests for streaming jobs across micro-batches, restarts and replays. All messages are synthetic."""

import dataclasses
import datetime
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reelrank import schemas
from reelrank.cli import query_functions
from reelrank.queries import live, shared_sql
from reelrank.queries.data_folder import DataFolder
from reelrank.sources.tables import Store, Table
from reelrank.streaming import recommendations, statistics
from reelrank.streaming.recommendations import ServingTables, explode_user_lists
from tests.support import (
    assert_same_rows,
    create_df,
    run_checks_concurrently,
    run_sql,
    get_reference_sql,
    collect_sorted,
    write_lines,
    write_table,
)

STREAM_QUERIES = {
    name: query
    for name, query in query_functions().items()
    if name.startswith("stream_")
}
TOPICS = ("app_logs", "rating_messages", "tag_lines")

EDGES = {
    (10, 11): 0.99,
    (10, 20): 0.80,
    (10, 21): 0.65,
    (10, 22): 0.70,
    (10, 23): 0.61,
    (11, 20): 0.90,
    (11, 22): 0.72,
    (12, 20): 0.75,
    (12, 21): 0.80,
    (13, 21): 0.90,
}
# Movie 11 is already rated, 23 has no supporting ratings, and the 3.0 rating used to score 21 counts as a dislike.
EXPECTED_RECS_AFTER_RATING_10 = [
    (7, 1, 20, 3.617697),
    (7, 2, 22, 3.6),
    (7, 3, 21, 1.34897),
]


def delete_last_commits(checkpoint_root: Path):
    """Delete each checkpoint's latest commit to simulate a crash before the last batch commits."""
    for commits_dir in checkpoint_root.glob("*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def count_malformed(query_name: str, data_dir: str) -> list[int]:
    """Return the expected reject count in a list, or an empty list if the query does no validation."""
    if query_name in ("stream_log_extract", "stream_log_rekey"):
        return []
    raw_source, valid_source = {
        "stream_logs_to_recs": (shared_sql.LOG_PAYLOADS, shared_sql.LOG_EVENTS),
        "stream_search_tags": ("tag_lines", shared_sql.DELIVERED_TAGS),
    }.get(query_name, ("rating_messages", shared_sql.EVENTS))
    row_counts = [
        run_sql(f"SELECT 1 FROM {source}", data_dir).num_rows
        for source in (raw_source, valid_source)
    ]
    return [row_counts[0] - row_counts[1]]


class TestBatchingRestartsAndReplays:
    @pytest.fixture(scope="class")
    @staticmethod
    def outcomes(request, spark, odd_dir, tmp_path_factory):
        base_dir = tmp_path_factory.mktemp("streams")

        def check_query(name):
            data_dir = base_dir / name
            query = STREAM_QUERIES[name]
            data_dir.mkdir()
            for path in Path(odd_dir).iterdir():
                if path.stem in TOPICS:
                    (data_dir / path.name).mkdir()
                else:
                    (data_dir / path.name).symlink_to(path)
            for batch_index in range(2):
                # The edge-case topics are shuffled, so records also arrive out of order across batches.
                for topic in TOPICS:
                    records = pq.read_table(f"{odd_dir}/{topic}.parquet")[
                        batch_index::2
                    ]
                    pq.write_table(
                        records,
                        data_dir / f"{topic}.parquet" / f"{batch_index}.parquet",
                    )
                delete_last_commits(data_dir / "run" / "checkpoints")
                result_df = query(spark, str(data_dir))
            assert_same_rows(
                result_df.toArrow(), run_sql(get_reference_sql(query), odd_dir)
            )
            quarantine_paths = (data_dir / "run" / "tables").glob("*_rejects")
            rejected_dfs = (spark.read.parquet(str(path)) for path in quarantine_paths)
            reject_counts = [
                df.filter("reason IN ('short', 'number')").count()
                for df in rejected_dfs
            ]
            assert reject_counts == count_malformed(name, odd_dir)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(
                live,
                "DataFolder",
                lambda _, path: DataFolder(spark, path, f"{path}/run"),
            )
            yield from run_checks_concurrently(request, check_query)

    @pytest.mark.parametrize("name", STREAM_QUERIES)
    def test_final_table_matches_reference_sql(self, outcomes, name):
        outcomes[name].result()


@pytest.fixture
def serving(spark, tmp_path):
    symmetric_edges = {**EDGES, **{(b, a): sim for (a, b), sim in EDGES.items()}}
    neighbours = [
        (mid, [(b, sim) for (a, b), sim in symmetric_edges.items() if a == mid])
        for mid in {a for a, _ in symmetric_edges}
    ]
    rating_history = {10: 4.0, 11: 5.0, 12: 3.0, 13: 1.0}
    ratings = [(7, mid, score, 0) for mid, score in rating_history.items()]
    recent_lists = [
        ("uid:7", [f"{mid}:{score}" for mid, score in rating_history.items()])
    ]
    neighbours_table = Table(str(tmp_path / "neighbours"))
    neighbours_table.publish(create_df(spark, neighbours, schemas.NEIGHBOUR_LISTS))
    return ServingTables(
        neighbours_table,
        write_table(tmp_path / "ratings", ratings, schemas.RATINGS),
        write_table(tmp_path / "recent", recent_lists, schemas.RECENT_LISTS),
    )


@pytest.fixture
def send(spark, tmp_path):
    def send_message(seq, payload):
        record = seq, payload.encode(), datetime.datetime.now(datetime.timezone.utc)
        write_table(tmp_path / "topic" / f"{seq}.parquet", [record], schemas.MESSAGES)
        return Table(str(tmp_path / "topic"))

    return send_message


def test_empty_recommendation_list_overwrites_previous_list(
    spark, send, serving, output, run
):
    send(1, "7|x|4.0|1")
    job = recommendations.serve(spark, send(2, "7|10|4.0|1"), serving, output, run)
    assert (
        collect_sorted(explode_user_lists(job.result()))
        == EXPECTED_RECS_AFTER_RATING_10
    )
    job = recommendations.serve(spark, send(3, "7|500|4.0|1"), serving, output, run)
    assert collect_sorted(explode_user_lists(job.result())) == [(7, 0, None, None)]
    rejected_df = output.table("live_recs_rejects").read(
        spark, "seq bigint, reason string"
    )
    assert collect_sorted(rejected_df) == [(1, "number")]


def test_new_only_skips_backlog_on_first_start_but_not_on_restart(
    spark, send, serving, output, run
):
    for seq, payload, expected in (
        (1, "8|10|4.0|1", []),
        (2, "7|10|4.0|1", EXPECTED_RECS_AFTER_RATING_10),
    ):
        job = recommendations.serve(
            spark, send(seq, payload), serving, output, run, new_only=True
        )
        assert collect_sorted(explode_user_lists(job.result())) == expected


def test_running_job_switches_only_to_committed_neighbour_versions(
    spark, send, serving, output, run
):
    continuous_run = dataclasses.replace(run, trigger_seconds=0.1)
    retrained_neighbours = [(10, [(30, 0.9)]), (30, [(10, 0.9)])]
    uncommitted_path = (
        Path(serving.movie_neighbours.path) / "v00000002" / "part.parquet"
    )
    write_table(uncommitted_path, retrained_neighbours[:1], schemas.NEIGHBOUR_LISTS)
    job = recommendations.serve(
        spark, send(1, "7|10|4.0|1"), serving, output, continuous_run
    )
    try:
        job.catch_up()
        assert (
            collect_sorted(explode_user_lists(job.read()))
            == EXPECTED_RECS_AFTER_RATING_10
        )
        serving.movie_neighbours.publish(
            create_df(spark, retrained_neighbours, schemas.NEIGHBOUR_LISTS)
        )
        send(2, "7|10|4.0|2")
        job.catch_up()
    finally:
        job.stop()
    assert collect_sorted(explode_user_lists(job.read(), "neighbours_version")) == [
        (7, 1, 30, 3.6, 2)
    ]


def test_serves_recommendations_continuously_from_text_log(
    spark, tmp_path, serving, output, run
):
    write_lines(tmp_path / "log" / "1.log", ["INFO hello"])
    log_table = Table(str(tmp_path / "log"), "text")
    payloads_table = output.table("payloads")
    continuous_run = dataclasses.replace(run, trigger_seconds=0.1)
    job = recommendations.serve_from_log(
        spark, log_table, payloads_table, serving, output, continuous_run
    )
    try:
        job.catch_up()
        write_lines(tmp_path / "2.log", ["INFO MOVIE_RATING_PREFIX: 7|10|4.0|1"])
        (tmp_path / "2.log").rename(tmp_path / "log" / "2.log")
        job.catch_up()
    finally:
        job.stop()
    assert (
        collect_sorted(explode_user_lists(job.read())) == EXPECTED_RECS_AFTER_RATING_10
    )


@pytest.mark.parametrize(
    "job", [recommendations.serve, recommendations.serve_own_state]
)
@pytest.mark.parametrize("field", ["ratings", "recent_lists"])
def test_rejects_serving_table_with_mismatched_schema(
    spark, send, serving, output, run, job, field
):
    invalid_tables = dataclasses.replace(serving, **{field: serving.movie_neighbours})
    with pytest.raises(ValueError, match="has the columns"):
        job(spark, send(1, "7|10|4.0|1"), invalid_tables, output, run)


def test_continuous_job_rejects_unversioned_neighbour_table(
    spark, send, serving, output, run
):
    unversioned_tables = dataclasses.replace(
        serving, movie_neighbours=Table("", "mongodb")
    )
    continuous_run = dataclasses.replace(run, trigger_seconds=0.1)
    with pytest.raises(ValueError, match="no versions"):
        recommendations.serve(
            spark, send(1, "7|10|4.0|1"), unversioned_tables, output, continuous_run
        )


def test_connector_sink_accepts_recommendations_but_rejects_running_totals(
    spark, send, serving, run
):
    topic = send(1, "7|10|4.0|1")
    connector_store = Store("", "noop")
    recommendations.serve(spark, topic, serving, connector_store, run).wait()
    with pytest.raises(ValueError, match="as files"):
        statistics.keep_movie_stats(spark, topic, serving.ratings, connector_store, run)


def test_query_failure_stops_all_queries_in_job(
    spark, tmp_path, send, serving, output, run
):
    invalid_tables = dataclasses.replace(
        serving, movie_neighbours=Table(str(tmp_path / "gone"))
    )
    continuous_run = dataclasses.replace(run, trigger_seconds=0.1)
    job = recommendations.serve(
        spark, send(1, "7|10|4.0|1"), invalid_tables, output, continuous_run
    )
    with pytest.raises(StreamingQueryException):
        job.wait()
    assert not any(query.isActive for query in job.queries)
