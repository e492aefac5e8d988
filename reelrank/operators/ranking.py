"""Ranking within groups that may be heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number

from reelrank.execution import materialize
from reelrank.functions.scores import round_score

Order = Sequence[Column | str]

# monotonically_increasing_id() uses this many low bits for the row, and the rest for the partition.
_ROW_BITS = 33


def score_desc_order(score_column: str = "score", tie_breaker: str = "mid") -> Order:
    """Return the sort order of every published list: rounded score descending, then id ascending."""
    return [round_score(score_column).desc(), tie_breaker]


def top_k(df: DataFrame, by: Sequence[str], order: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    Spark limits each group to ``k`` rows per input partition before the shuffle, so no task
    receives all the rows of a skewed group.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("rank", rank).filter(f"rank <= {k}")


def number_rows(
    df: DataFrame, order: Order, output_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number as ``output_column``, globally or within each ``by`` group.

    A window would sort each group in a single task. Range partitioning distributes the sort, and
    the offsets need only one count per group and partition. Without groups, the result also stays
    physically sorted.
    """
    sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    indexed_df = materialize(
        sorted_df.selectExpr("*", "monotonically_increasing_id() AS row_id")
    )
    indexed_df = indexed_df.selectExpr("*", f"shiftright(row_id, {_ROW_BITS}) AS part")
    partition_stats = indexed_df.groupBy(*by, "part").agg(
        expr("count(*) AS n_rows"), expr("max(row_id) AS last_row_id")
    )
    offset_df = (
        _add_group_offsets(indexed_df, partition_stats, by)
        if by
        else _add_global_offsets(indexed_df, partition_stats)
    )
    return offset_df.selectExpr(*df.columns, f"row_id + shift AS {output_column}")


def _add_group_offsets(
    indexed_df: DataFrame, partition_stats: DataFrame, by: Sequence[str]
) -> DataFrame:
    running_count = F.sum("n_rows").over(Window.partitionBy(*by).orderBy("part"))
    offsets = partition_stats.select(
        *by, "part", (running_count - col("last_row_id")).alias("shift")
    )
    return indexed_df.join(offsets, [*by, "part"])


def _add_global_offsets(indexed_df: DataFrame, partition_stats: DataFrame) -> DataFrame:
    """Add offsets from an array literal, which stays small as there is only one per partition."""
    offsets, running_count = {0: 0}, 0
    for partition_id, n_rows, last_row_id in sorted(partition_stats.collect()):
        running_count += n_rows
        offsets[partition_id] = running_count - last_row_id
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L" for partition_id in range(max(offsets) + 1)
    )
    return indexed_df.selectExpr("*", f"array({offsets_sql})[int(part)] AS shift")
