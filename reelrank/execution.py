"""Helpers that control how Spark executes a job without changing its results."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr

from reelrank.session import get_work_dir

# Size limit for explicit broadcasts, and the estimated size of a row with a few numeric columns.
BROADCAST_BYTES = 64 << 20
NARROW_ROW_BYTES = 48


class SizedDataFrame(NamedTuple):
    """A DataFrame that is cheap to re-read, along with its size."""

    rows: DataFrame
    size: int


def materialize(rows: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, so that they survive executor loss.

    ``free_shuffles`` deletes their shuffle files now instead of at the next garbage collection.
    """
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_work_dir(spark))
    checkpointed_df = rows.checkpoint()
    if free_shuffles:
        rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed_df


def materialize_with_size(
    rows: DataFrame, row_size_expr: str = "1", free_shuffles: bool = False
) -> SizedDataFrame:
    """Materialize ``rows`` and, in the same pass, count them or sum their sizes."""
    observation = Observation()
    observed_df = rows.observe(
        observation, expr(f"nvl(sum({row_size_expr}), 0) AS size")
    )
    return SizedDataFrame(
        materialize(observed_df, free_shuffles), observation.get["size"]
    )


class Scratch:
    """Tracks temporary checkpoints that are needed only until the next step has been computed.

    Spark removes a checkpoint no earlier than the driver's next garbage collection, so a loop would
    otherwise leave every iteration's checkpoint on disk.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: list[str] = []

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` to a new tracked checkpoint and delete their shuffle files."""
        return self._noted(materialize(rows, free_shuffles=True))

    def keep_counted(self, rows: DataFrame) -> SizedDataFrame:
        """Like ``keep``, but also count the rows in the same pass."""
        checkpointed_df, size = materialize_with_size(rows, free_shuffles=True)
        return SizedDataFrame(self._noted(checkpointed_df), size)

    def take_over(self, other: "Scratch") -> None:
        """Take ownership of the checkpoints tracked by ``other``."""
        self._made += other._made
        other._made = []

    def release(self) -> None:
        """Delete the tracked checkpoints. Their DataFrames cannot be read afterwards."""
        while self._made:
            path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(
                self._made.pop()
            )
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                path, True
            )

    def _noted(self, df: DataFrame) -> DataFrame:
        self._made.append(
            df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
        return df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def fits_broadcast(n_bytes: int) -> bool:
    """Return whether a table of this size is small enough to broadcast."""
    return n_bytes <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame, size: int) -> DataFrame:
    """Add a broadcast hint if a narrow DataFrame of at most ``size`` rows is small enough.

    Otherwise hint a sort-merge join, because Spark can underestimate the size of derived data.
    """
    return (
        broadcast(rows)
        if fits_broadcast(size * NARROW_ROW_BYTES)
        else rows.hint("merge")
    )


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the partition count for compute-heavy steps whose small input must not be coalesced."""
    return max(
        core_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan only if it would leave most cores idle."""
    n_cores = core_count(df.sparkSession)
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores / 2 else df


def run_in_parallel(
    spark: SparkSession, *steps: Callable[[], Any], at_once: int | None = None
) -> tuple[Any, ...]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(at_once or max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return tuple(future.result() for future in futures)
