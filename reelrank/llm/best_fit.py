"""Bulk-synchronous best-fit bin packing of pieces into fixed-capacity sequences.

Each pass range-sorts the pending pieces together with the gaps (free space) of open sequences, in
descending size order. In that order, a gap is pushed onto a stack and a piece pops the smallest
free gap that fits it; pieces competing for the same gap are assigned by rank. The stack is never
built in any task: its depth is a prefix sum, and a piece matches the preceding gap at the same
depth. Gap sizes are then updated, and unmatched pieces carry over to the next pass.

The number of passes is logarithmic in the capacity. Only counts per length and partition are
collected to the driver.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lag, lit, struct, when

from reelrank.execution import materialize
from reelrank.llm.frames import create_lookup_table
from reelrank.operators.joins import union_by_name


class Histogram(NamedTuple):
    """Distinct sizes in ascending order, with their counts."""

    sizes: np.ndarray
    counts: np.ndarray


def place(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack the pieces whose ``length`` fits ``capacity`` into sequences.

    Returns ``doc_id, piece, sequence_id, offset``, one row per key. Pieces are contiguous from
    offset 0. Ties are broken by id, so the result does not depend on partitioning.
    """
    valid = pieces.filter(f"length BETWEEN 1 AND {capacity}").dropna(
        subset=["doc_id", "piece"]
    )
    deduplicated = valid.groupBy("doc_id", "piece").agg(
        expr("bigint(max(length)) AS size")
    )
    # Each row is a pending piece, a placed piece or, if piece is null, a sequence's gap.
    state = materialize(
        deduplicated.selectExpr(
            "*", "bigint(NULL) AS sequence_id", "bigint(NULL) AS offset"
        )
    )
    placed, n_sequences = [state.filter("false")], 0
    while True:
        pending = state.filter("sequence_id IS NULL")
        gaps = state.filter("piece IS NULL")
        piece_hist, gap_hist = _histograms(state)
        if not len(piece_hist.sizes):
            return union_by_name(placed).select(
                "doc_id", "piece", "sequence_id", "offset"
            )
        n_new = min_new_sequences(piece_hist, gap_hist, capacity)
        new_sequences = state.sparkSession.range(n_sequences, n_sequences + n_new)
        n_sequences += n_new
        gaps = gaps.select("sequence_id", "size").union(
            new_sequences.select("id", lit(capacity))
        )
        slots = _gaps_to_slots(
            gaps, np.append(gap_hist.sizes, capacity), piece_hist.sizes
        )
        state = materialize(
            _fill_gaps(_match_pieces_to_slots(pending, slots), capacity),
            free_shuffles=True,
        )
        placed.append(state.dropna(subset=["piece", "sequence_id"]))


def _histograms(state: DataFrame) -> tuple[Histogram, Histogram]:
    """Collect size histograms of pending pieces and gaps, at most ``capacity`` rows each."""
    unplaced = state.filter("sequence_id IS NULL OR piece IS NULL")
    counts = unplaced.groupBy(col("piece").isNull(), "size").count().collect()
    rows = np.array(sorted(counts), np.int64).reshape(-1, 3)
    return tuple(Histogram(*rows[rows[:, 0] == is_gap, 1:].T) for is_gap in (0, 1))


def min_new_sequences(lengths: Histogram, gaps: Histogram, capacity: int) -> int:
    """Return a lower bound on the number of new sequences the longest pending pieces need.

    Pieces of about half that length or less are deferred, as they may fit in the leftover space.
    """
    n_required = volume = count = 0
    for length, n_pieces in zip(lengths.sizes[::-1], lengths.counts[::-1]):
        per_sequence = capacity // length
        if per_sequence >= 2 * (capacity // lengths.sizes[-1]):
            break
        volume = volume + length * n_pieces
        count = count + n_pieces
        extra_volume = volume - (gaps.sizes * gaps.counts)[gaps.sizes >= length].sum()
        extra_count = count - (gaps.sizes // length * gaps.counts).sum()
        n_required = max(
            n_required, -(-extra_volume // capacity), -(-extra_count // per_sequence)
        )
    return int(n_required)


def _gaps_to_slots(
    gaps: DataFrame, sizes: np.ndarray, lengths: np.ndarray
) -> DataFrame:
    """Explode each gap into ``size // length`` slots, using the longest pending piece that fits.

    Gaps too small for any pending piece are dropped.
    """
    sizes = np.unique(sizes[sizes >= lengths[0]])
    n_slots = sizes // lengths[np.searchsorted(lengths, sizes, "right") - 1]
    lookup = create_lookup_table(
        gaps.sparkSession, zip(sizes, n_slots), "size bigint, n_slots int"
    )
    return gaps.join(lookup, "size").selectExpr(
        "size", "sequence_id", "explode(sequence(1, n_slots)) AS slot"
    )


def _match_pieces_to_slots(pending: DataFrame, slots: DataFrame) -> DataFrame:
    """Return one row per piece with its matched ``gap``, if any, plus one row per gap."""
    pushes = slots.selectExpr(
        "size", "1 AS step", "sequence_id AS id", "slot AS number"
    )
    pops = pending.selectExpr("size", "-1 AS step", "doc_id AS id", "piece AS number")
    sort_keys = [desc("size"), desc("step"), "id", "number"]
    events = (
        pushes.union(pops)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    events = materialize(
        events.selectExpr(
            "*", "spark_partition_id() AS part", "monotonically_increasing_id() AS rank"
        )
    )

    run_key = ["part", "size", "step"]
    runs = (
        events.groupBy(*run_key)
        .agg(F.min("rank").alias("first_rank"), F.count("*"))
        .collect()
    )
    run_depths, depth = [], 0
    for partition_id, size, step, first_rank, count in sorted(
        runs, key=lambda run: run.first_rank
    ):
        run_depths.append((partition_id, size, step, first_rank, depth + (step > 0)))
        depth += step * count
    schema = "part int, size bigint, step int, first_rank bigint, first_depth bigint"
    events = events.join(
        create_lookup_table(events.sparkSession, run_depths, schema), run_key
    )

    # Each depth has at most one push and one pop per size, so window partitions stay small.
    by_depth = Window.partitionBy(expr("first_depth + step * (rank - first_rank)"))
    gap = struct(col("id").alias("sequence_id"), "size")
    assigned = when(col("step") > 0, gap).otherwise(
        lag(gap).over(by_depth.orderBy("rank"))
    )
    matched = events.withColumn("gap", assigned).filter("step < 0 OR number = 1")
    return matched.selectExpr(
        "if(step < 0, id, NULL) AS doc_id",
        "if(step < 0, number, NULL) AS piece",
        "if(step < 0, size, 0) AS length",
        "gap",
    )


def _fill_gaps(matched: DataFrame, capacity: int) -> DataFrame:
    """Assign contiguous offsets to each gap's pieces, shrink the gap, and drop it once full."""
    unmatched_salt = expr("if(gap IS NULL, xxhash64(doc_id, piece), NULL)")
    by_gap = Window.partitionBy("gap.sequence_id", unmatched_salt)
    cumulative_length = F.sum("length").over(
        by_gap.orderBy(desc("length"), "doc_id", "piece")
    )
    filled = matched.withColumn("room", col("gap.size") - cumulative_length).selectExpr(
        "doc_id",
        "piece",
        "if(piece IS NULL, room, length) AS size",
        "gap.sequence_id",
        f"{capacity} - room - length AS offset",
    )
    return filled.filter("size > 0")
