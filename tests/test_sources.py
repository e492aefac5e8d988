"""Tests for tables, input files, topics and the upsert sink."""

import datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from reelrank import schemas
from reelrank.execution import materialize
from reelrank.session import CHECKPOINT_DIR_KEY, get_work_dir
from reelrank.sources.tables import Store, Table
from reelrank.sources.topics import with_arrival_order
from tests.support import create_df, collect_sorted


@pytest.mark.parametrize("file_format", ["parquet", "json", "orc"])
def test_replace_overwrites_all_existing_rows(spark, tmp_path, file_format):
    table = Table(str(tmp_path / "table"), file_format)
    table.replace(spark.range(5))
    assert collect_sorted(table.replace(spark.range(2))) == [(0,), (1,)]


def test_failed_publish_leaves_previous_version_readable(spark, output):
    table = output.table("table")
    table.replace(spark.range(2))
    table.publish(table.snapshot(spark, "id bigint").selectExpr("id + 10 AS id"))
    with pytest.raises(PySparkException):
        table.publish(
            spark.range(4).selectExpr("if(id = 3, raise_error('stop'), id) AS id")
        )
    assert collect_sorted(table.read(spark, "id bigint")) == [(10,), (11,)]
    table.replace(spark.range(1))
    assert collect_sorted(table.read(spark, "id bigint")) == [(0,)]
    assert table.current(spark)[0] == 2


def test_store_substitutes_table_name_in_path_and_options():
    store = Store("", "mongodb", {"collection": "{table}"})
    assert store.table("ratings") == Table(
        "ratings", "mongodb", {"collection": "ratings"}
    )


def test_broker_records_are_ordered_by_timestamp_then_offset(spark):
    noon = datetime.datetime(2025, 1, 1, 12, tzinfo=datetime.timezone.utc)
    later = noon + datetime.timedelta(milliseconds=1)
    rows = [(None, b"c", 3, later), (b"k", b"b", 900, noon), (None, b"a", 899, noon)]
    records_df = create_df(
        spark, rows, "key binary, value binary, offset bigint, timestamp timestamp"
    )
    sequenced_df = with_arrival_order(records_df, schemas.LOG_RECORDS)
    assert [row[1:3] for row in collect_sorted(sequenced_df)] == [
        (None, "a"),
        ("k", "b"),
        (None, "c"),
    ]


def test_materialize_uses_configured_checkpoint_dir(spark):
    materialize(spark.range(1))
    assert spark.conf.get(CHECKPOINT_DIR_KEY) in spark.sparkContext.getCheckpointDir()


def test_explicit_config_overrides_session_defaults(spark):
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_work_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
