"""Tests for loading and merging input text files. Malformed lines are synthetic."""

import json

import pyarrow.parquet as pq
import pytest

from reelrank import schemas
from reelrank.plans import serving
from reelrank.sources.tables import Table
from tests.examples import RATING_LINES
from tests.support import collect_sorted, write_table

MALFORMED_RATING_LINES = ["uid,mid,score,timestamp", *RATING_LINES, "1,2,4.0"]


@pytest.fixture
def export(tmp_path):
    return Table(str(tmp_path / "export"), "json")


def test_exports_recent_lists_and_quarantines_malformed_entries_on_import(
    spark, tmp_path, output
):
    ratings_table = write_table(
        tmp_path / "stored", [(1, 1, 2.0, 5), (1, 2, 4.5, 6)], schemas.RATINGS
    )
    serving.export_recent_lists(spark, ratings_table, output)
    exported_df = output.table("recent_lists").read(spark, schemas.RECENT_LISTS)
    assert collect_sorted(exported_df) == [("uid:1", ["2:4.5", "1:2.0"])]

    lists_table = write_table(
        tmp_path / "lists", [("uid:1", ["2:4", "x:1", "3"])], schemas.RECENT_LISTS
    )
    serving.import_recent_lists(spark, lists_table, output)
    rejected_df = output.table("rejected_recent_entries").read(
        spark, "rank int, reason string"
    )
    assert collect_sorted(rejected_df) == [(2, "number"), (3, "short")]
