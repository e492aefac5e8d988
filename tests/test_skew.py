"""Tests for hot-key skew handling, column pruning and predicate pushdown."""

import pytest

from reelrank import execution, schemas
from reelrank.operators import components, joins, lists, neighbours, statistics
from reelrank.operators.factors import FactorModel
from reelrank.sources.tables import cluster_by_keys
from reelrank.streaming.runner import build_key_filter
from tests.support import create_df, get_physical_plan, collect_sorted, write_table

NUM_ROWS = 20_000


@pytest.fixture
def skewed(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 16)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    columns = "id AS seq", "if(id % 4 = 0, id, 7) AS uid", "1L AS mid", "3D AS score"
    return session.range(0, NUM_ROWS, 1, 16).selectExpr(*columns)


def max_partition_fraction(df):
    partition_sizes = (
        df.selectExpr("spark_partition_id() AS part").toArrow()["part"].value_counts()
    )
    assert sum(partition_sizes.field("counts").to_pylist()) == NUM_ROWS
    return max(partition_sizes.field("counts").to_pylist()) / NUM_ROWS


def test_lookup_join_on_large_table_salts_hot_key(skewed, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 200)
    lookup_df = skewed.sparkSession.range(NUM_ROWS).selectExpr(
        "id AS uid", "-id AS value"
    )
    joined_df = joins.lookup_join(
        skewed, lookup_df, "uid", execution.BROADCAST_BYTES + 1, origin=skewed
    )
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert max_partition_fraction(joined_df.filter("value = -uid")) < 0.2


@pytest.fixture
def without_broadcasts(skewed, monkeypatch):
    skewed.sparkSession.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(execution, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 200)
    return skewed


def test_predict_spreads_hot_user_movie_pair_across_partitions(without_broadcasts):
    ids_df = without_broadcasts.sparkSession.range(NUM_ROWS)
    users_df = ids_df.selectExpr("id AS uid", "array(double(id), 1D) AS features")
    movies_df = ids_df.selectExpr("id AS mid", "array(2D, double(id)) AS features")
    predictions_df = FactorModel(users_df, movies_df, 2).predict(without_broadcasts)
    assert "features" not in get_physical_plan(predictions_df)
    assert (
        max_partition_fraction(predictions_df.filter("prediction = 2 * uid + mid"))
        < 0.2
    )


@pytest.mark.parametrize("broadcast_bytes", [-1, 150, 1_000])
def test_prediction_errors_are_independent_of_broadcast_threshold(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(execution, "BROADCAST_BYTES", broadcast_bytes)
    users_df = create_df(spark, [(1, [1, 2]), (2, [0, 1])], schemas.USER_FACTORS)
    movies_df = create_df(
        spark, [(1, [3, 4]), (2, [1, 0]), (3, [5, 5])], schemas.MOVIE_FACTORS
    )
    expected = [
        (None, None, 1.0, True, True, None),
        (None, 1, 1.0, True, False, None),
        (1, 1, 4.0, False, False, 7.0),
        (1, 1, 4.0, False, False, 7.0),
        (1, 9, 1.0, False, True, None),
        (2, 1, None, False, False, None),
        (2, 2, 3.0, False, False, -3.0),
        (9, 9, 1.0, True, True, None),
    ]
    ratings_df = create_df(
        spark, [row[:3] for row in expected], "uid bigint, mid bigint, score double"
    )
    assert (
        collect_sorted(FactorModel(users_df, movies_df, 2).errors(ratings_df))
        == expected
    )


def test_large_component_edge_joins_are_spread_across_partitions(
    without_broadcasts, monkeypatch
):
    joined_dfs = []

    def lookup_narrow_spy(*args):
        joined_dfs.append(joins.lookup_narrow(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(components, "LINKS_PER_TASK", 1_000)
    monkeypatch.setattr(components, "lookup_narrow", lookup_narrow_spy)
    edges_df = without_broadcasts.selectExpr("seq", "if(seq = 0, -1, 0L)")
    assert (
        components.connected_components(edges_df).filter("root = -1").count()
        == NUM_ROWS
    )
    assert joined_dfs and all(max_partition_fraction(df) < 0.2 for df in joined_dfs)


def test_hot_movie_lookup_is_spread_across_partitions(without_broadcasts, monkeypatch):
    monkeypatch.setattr(lists, "whole_lists", lambda entries, key: entries.drop("mid"))
    lists_df = without_broadcasts.selectExpr(
        "seq AS mid", "array(struct(uid AS mid, score)) AS recs"
    )
    assert (
        max_partition_fraction(
            neighbours.drop_unknown_movies(lists_df, lists_df.select("mid"))
        )
        < 0.2
    )


def test_cluster_by_keys_spreads_duplicate_rows_across_partitions(skewed):
    assert (
        max_partition_fraction(cluster_by_keys(skewed.drop("seq"), "uid", "mid")) < 0.2
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, tmp_path):
    ratings_df = write_table(tmp_path / "ratings", [], schemas.RATINGS).read(
        spark, schemas.RATINGS
    )
    assert "ReadSchema: struct<mid:bigint>" in get_physical_plan(
        statistics.count_ratings_per_movie(ratings_df)
    )
    filter_by_users = build_key_filter(spark.range(2).toDF("uid"), 2)
    assert "In(uid, [0,1])" in get_physical_plan(filter_by_users(ratings_df))
