"""Topic ingestion for streaming jobs, with a unique arrival order even for plain text files.

Streaming DataFrames do not support row numbering. A separate query therefore numbers the lines of
each micro-batch by file modification time, file name and position, and writes the records to a
staging directory next to the job's checkpoints for the job to read.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelrank.operators.ranking import number_rows
from reelrank.sources import folders, topics
from reelrank.sources.tables import Table
from reelrank.streaming.runner import MicroBatch, StreamRunConfig

# Low bits of ``seq`` reserved for the line number within a micro-batch.
_LINE_BITS = 36


class TopicStream(NamedTuple):
    """A topic's record stream and the already-started upstream queries that populate it."""

    records: DataFrame
    feeders: list[StreamingQuery]


def open_topic(
    spark: SparkSession,
    topic: Table,
    schema: str,
    job_name: str,
    run_config: StreamRunConfig,
) -> TopicStream:
    """Stream all records from ``topic`` with the given ``schema`` for the job ``job_name``."""
    if topic.format != "text":
        return TopicStream(topics.read_topic(spark, topic, schema), [])
    query_name = f"{job_name}_lines"
    staging_table = run_config.state(query_name)

    def write_batch(batch: MicroBatch) -> None:
        staged = staging_table.child(f"staged-{batch.id}")
        committed = staging_table.child(f"batch-{batch.id}")
        if batch.size >> _LINE_BITS:
            raise ValueError(
                f"{batch.size} lines are too many at once; set maxFilesPerTrigger."
            )
        if not folders.is_complete(spark, committed.path):
            lines = number_rows(
                batch.rows, ["timestamp", "file", "split", "line"], "number"
            )
            seq_expr = f"{batch.id << _LINE_BITS}L + number"
            staged.replace(topics.conform_to_schema(lines, schema, seq_expr))
            folders.rename(spark, staged.path, committed.path)

    def add_read_order(lines: DataFrame) -> DataFrame:
        return lines.selectExpr("*", "monotonically_increasing_id() AS line")

    staging_query = run_config.handling(
        query_name, topics.read_text(spark, topic), write_batch, add_read_order
    ).start()
    if run_config.trigger_seconds is None:
        staging_query.awaitTermination()
    return TopicStream(
        topics.read_topic(spark, staging_table.child("batch-*"), schema),
        [staging_query],
    )
