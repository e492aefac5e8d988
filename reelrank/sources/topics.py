"""Streaming readers for topics backed by Kafka or a landing directory."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from reelrank.sources import folders
from reelrank.sources.tables import Table

# Low bits of ``seq`` used to order Kafka records by offset within the same millisecond.
_OFFSET_BITS = 20


def read_topic(spark: SparkSession, topic: Table, schema: str) -> DataFrame:
    """Read all records from ``topic`` as a stream with the given ``schema``.

    File sources must already match the schema. For Kafka, arrival order is derived from the
    record timestamp.
    """
    reader = spark.readStream.format(topic.format)
    if topic.format == "kafka":
        options = {
            "subscribe": topic.path,
            "startingOffsets": "earliest",
            **topic.options,
        }
        return with_arrival_order(reader.options(**options).load(), schema)
    return (
        reader.options(**topic.options)
        .schema(schema)
        .load(_get_source_glob(spark, topic))
    )


def read_text(spark: SparkSession, topic: Table) -> DataFrame:
    """Stream lines from text files as ``key, value, timestamp, file, split``."""
    lines = spark.readStream.options(**topic.options).text(
        _get_source_glob(spark, topic)
    )
    return lines.selectExpr(
        "string(NULL) AS key",
        "value",
        "_metadata.file_modification_time AS timestamp",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
    )


def read_new_records(
    spark: SparkSession, topic: Table, schema: str, offset_table: Table
) -> DataFrame:
    """Like ``read_topic``, but skip records that existed before the query first started.

    For Kafka, the starting offset is stored in the query's checkpoint. For files, the backlog's
    maximum ``seq`` is stored in ``offset_table``, so a restart does not skip records that arrived
    while the query was stopped.
    """
    if topic.format == "kafka":
        topic_from_latest = Table(
            topic.path, topic.format, {**topic.options, "startingOffsets": "latest"}
        )
        return read_topic(spark, topic_from_latest, schema)
    if topic.format == "text":
        raise ValueError(
            "Starting with new records needs a topic whose records have a seq."
        )
    if not folders.is_complete(spark, offset_table.path):
        offset_table.replace(topic.read(spark, schema).agg(F.max("seq").alias("seq")))
    last_skipped_seq = offset_table.read(spark, "seq bigint").first().seq
    records = read_topic(spark, topic, schema)
    return (
        records
        if last_skipped_seq is None
        else records.filter(col("seq") > last_skipped_seq)
    )


def with_arrival_order(records: DataFrame, schema: str) -> DataFrame:
    """Conform ``key, value, offset, timestamp`` records to ``schema``, adding the arrival order.

    Offsets are not comparable across partitions, so ``seq`` orders by timestamp first.
    """
    seq_expr = f"shiftleft(unix_millis(timestamp), {_OFFSET_BITS}) + offset % {1 << _OFFSET_BITS}"
    return conform_to_schema(records, schema, seq_expr)


def conform_to_schema(records: DataFrame, schema: str, seq_expr: str) -> DataFrame:
    """Cast ``key, value, timestamp`` records to ``schema``, numbering them with ``seq_expr``."""
    column_exprs = {"seq": seq_expr, "line_no": seq_expr, "arrived_at": "timestamp"}
    return records.select(
        *(
            expr(column_exprs.get(field.name, field.name))
            .cast(field.dataType)
            .alias(field.name)
            for field in StructType.fromDDL(schema)
        )
    )


def _get_source_glob(spark: SparkSession, topic: Table) -> str:
    # Spark's file source requires a directory or a glob, so convert a single file path to a glob.
    if not folders.is_file(spark, topic.path):
        return topic.path
    parent_dir, filename = posixpath.split(topic.path)
    return posixpath.join(parent_dir, "{" + filename + "}")
