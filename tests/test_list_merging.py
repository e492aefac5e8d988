"""Tests for merging a user's partial recommendation lists across catalogue partitions."""

from reelrank import schemas
from reelrank.operators import lists, tiles
from tests.support import create_df, measured


def test_merge_shuffles_partial_lists_without_exploding(spark):
    entry_expr = "struct(id * 20 + n AS mid, pmod(hash(id, n), 30) / 7 AS score)"
    recs_expr = f"transform(sequence(0, 19), n -> {entry_expr}) AS recs"
    partial_lists_df = spark.range(600).selectExpr("id % 200 AS id", recs_expr)
    with measured(spark) as metrics:
        merged = tiles.merge_lists(
            partial_lists_df, tiles.SelectionCriteria(limit=20)
        ).collect()
    expected = lists.top_k_lists(
        lists.explode_ranked_lists(partial_lists_df).drop("rank"), "id", 20
    ).collect()
    assert sorted(merged) == sorted(expected)
    assert metrics["shuffled"] <= 600


def test_merge_breaks_ties_at_nine_decimals_by_lowest_id(spark):
    partial_lists = [(1, [(9, 2.0), (7, 1.0 + 1e-12)]), (1, [(3, 1.0), (1, 0.5)])]
    df = create_df(spark, partial_lists, f"id bigint, recs {schemas.RECS}")
    assert tiles.merge_lists(df, tiles.SelectionCriteria(limit=2)).first().recs == [
        (9, 2.0),
        (3, 1.0),
    ]
