"""Start, checkpoint and await the streaming queries of a live job."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelrank.execution import NARROW_ROW_BYTES, fits_broadcast, materialize_with_size
from reelrank.sources import folders
from reelrank.sources.tables import Table

JobPart = DataStreamWriter | StreamingQuery

# Maximum number of ids to push down to the data source as a predicate.
MAX_PUSHDOWN_IDS = 1_000

_POLL_SECONDS = 1
# Formats an id as a SQL literal, keyed by column type.
_SQL_LITERAL_FORMATTERS = {
    ("bigint",): lambda number: f"{number}L",
    ("string",): lambda text: f"string(X'{text.encode().hex()}')",
}


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's materialized ``rows``, row count and batch id."""

    rows: DataFrame
    size: int
    id: int

    def having(self, *key_columns: str) -> Callable[[DataFrame], DataFrame]:
        """Return a filter that keeps rows matching this batch on ``key_columns``."""
        return build_key_filter(self.rows.select(*key_columns), self.size)


def build_key_filter(
    keys_df: DataFrame, max_keys: int
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that keeps rows matching ``keys_df``, which has at most ``max_keys`` rows.

    Small id sets are pushed down into the scan, skipping most of a table that is sorted or indexed
    by the key. Larger sets use a semi join, broadcast when they fit to avoid shuffling the table.
    """
    format_literal = _SQL_LITERAL_FORMATTERS.get(
        tuple(dtype for _, dtype in keys_df.dtypes)
    )
    if max_keys <= MAX_PUSHDOWN_IDS and format_literal:
        ids = (
            ", ".join(sorted({format_literal(row[0]) for row in keys_df.collect()}))
            or "NULL"
        )
        return lambda df: df.filter(f"{keys_df.columns[0]} IN ({ids})")
    lookup_df = (
        broadcast(keys_df)
        if fits_broadcast(max_keys * NARROW_ROW_BYTES)
        else keys_df.distinct()
    )
    return lambda df: df.join(lookup_df, keys_df.columns, "semi")


@dataclass(frozen=True)
class StreamRunConfig:
    """Checkpoint and trigger settings for a live job.

    Attributes:
        checkpoints: A directory on shared storage, dedicated to this job. Reuse it to resume.
        trigger_seconds: The trigger interval. If None, the job processes available data and stops.
    """

    checkpoints: str
    trigger_seconds: float | None = None

    def has_started(self, spark: SparkSession, name: str) -> bool:
        """Return whether the query ``name`` has ever run with this checkpoint directory."""
        return folders.is_file(spark, f"{self.checkpoints}/{name}/metadata")

    def state(self, name: str) -> Table:
        """Return an internal state table stored under the checkpoint directory."""
        return Table(f"{self.checkpoints}/tables/{name}")

    def appending(self, name: str, stream: DataFrame, table: Table) -> DataStreamWriter:
        """Return a writer that appends a stream to a directory or a Kafka topic."""
        location_key = "topic" if table.format == "kafka" else "path"
        options = {location_key: table.path, **table.options}
        return self._writer(name, stream).format(table.format).options(**options)

    def handling(
        self,
        name: str,
        stream: DataFrame,
        handler: Callable[[MicroBatch], None],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataStreamWriter:
        """Return an update-mode writer that passes each batch through ``transform`` to ``handler``.

        The batch is always fully materialized, even on a replay whose output is already written,
        because a stateful stream only commits its state when the batch is computed.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            handler(MicroBatch(*materialize_with_size(transform(batch_df)), batch_id))

        return (
            self._writer(name, stream).outputMode("update").foreachBatch(process_batch)
        )

    def _writer(self, name: str, stream: DataFrame) -> DataStreamWriter:
        writer = stream.writeStream.option(
            "checkpointLocation", f"{self.checkpoints}/{name}"
        )
        if self.trigger_seconds is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=f"{self.trigger_seconds} seconds")


@dataclass(frozen=True)
class LiveJob:
    """A group of running streaming queries and a function to ``read`` their output table."""

    queries: list[StreamingQuery]
    read: Callable[[], DataFrame]

    @classmethod
    def start(cls, *parts: JobPart, read: Callable[[], DataFrame]) -> "LiveJob":
        """Start all ``parts`` that are not yet running. If one fails to start, stop them all."""
        job = cls([part for part in parts if isinstance(part, StreamingQuery)], read)
        writers = (part for part in parts if isinstance(part, DataStreamWriter))
        try:
            job.queries.extend(writer.start() for writer in writers)
        except BaseException:
            job.stop()
            raise
        return job

    def catch_up(self) -> None:
        """Block until all available records have been processed."""
        for query in self.queries:
            query.processAllAvailable()

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            while not all(
                [query.awaitTermination(_POLL_SECONDS) for query in self.queries]
            ):
                pass
        finally:
            self.stop()

    def result(self) -> DataFrame:
        """Wait for all queries to terminate, then return the output table."""
        self.wait()
        return self.read()

    def stop(self) -> None:
        """Stop all queries. The job can be resumed from its checkpoints."""
        for query in self.queries:
            query.stop()
