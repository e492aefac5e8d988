"""Tests for published rankings, their stored sort order, and restarts."""

import random

import pyarrow.parquet as pq
import pytest
from reelrank.operators.ranking import number_rows, top_k
from reelrank.sources.tables import Table
from tests.support import create_df, get_physical_plan, collect_sorted, write_table


def test_row_numbers_are_consecutive_when_group_spans_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        (group, value)
        for group, size in enumerate([3, 900, 1, 40])
        for value in range(size)
    ]
    shuffled_df = create_df(
        session, random.Random(0).sample(rows, len(rows)), "key int, value int"
    )
    numbered_df = number_rows(shuffled_df, ["value"], "number", by=["key"])
    assert collect_sorted(numbered_df) == [
        (group, value, value + 1) for group, value in rows
    ]


def test_top_k_applies_group_limit_before_shuffle(spark):
    df = spark.range(900).selectExpr("id % 2 AS key", "id")
    plan = get_physical_plan(top_k(df, ["key"], ["id"], 20))
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]
