"""Size-balanced sharding that co-locates linked documents using balanced label propagation.

Linked documents start evenly distributed. Each pass uses joins to find the shard with most of a
document's neighbours, and moves the document there if capacity allows. Unlinked documents do not
affect the edge cut, so they are assigned last to balance the shards. See Ugander and Backstrom,
"Balanced label propagation for partitioning massive graphs", WSDM 2013.
"""

import heapq
import itertools
import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, get, lit, when

from reelrank.execution import NARROW_ROW_BYTES, materialize, materialize_with_size
from reelrank.llm.frames import deduplicate_by_key, create_lookup_table, prepare_texts
from reelrank.operators.joins import lookup_join, lookup_narrow
from reelrank.operators.ranking import number_rows

# Moves are approved from aggregates per shard pair, which limits the number of shards.
MAX_SHARDS = 1024

# Approximate number of move batches per gain level.
_N_BATCHES = 16_384
_BATCH_KEY = ["shard", "target", "gain", "batch"]
# Stop early after this many consecutive passes without an approved move.
_MAX_IDLE_PASSES = 2


@dataclass(frozen=True)
class ShardSettings:
    """Configuration for document sharding.

    n_shards: Number of shards.
    tolerance: Fraction by which moves may push a shard above the mean size.
    passes: Maximum number of label propagation passes.
    """

    n_shards: int = 16
    tolerance: float = 0.01
    passes: int = 12

    def __post_init__(self) -> None:
        if not 1 <= self.n_shards <= MAX_SHARDS or self.tolerance < 0:
            raise ValueError(
                f"Expected 1 to {MAX_SHARDS} shards and no negative tolerance."
            )


def shard_documents(
    documents: DataFrame, settings: ShardSettings = ShardSettings()
) -> DataFrame:
    """Return ``doc_id, size, shard, slot`` for ``doc_id, text``, co-locating duplicate texts.

    ``size`` is the UTF-8 byte length plus 1, with null text treated as empty. Balance takes
    priority, so duplicate groups that fit in no shard are split. Rows with a null id are dropped,
    rows are deduplicated by id keeping the maximum text, and other columns are ignored.
    """
    nodes = materialize(
        prepare_texts(documents).selectExpr(
            "doc_id",
            "octet_length(text) + 1L AS size",
            "unhex(sha2(text, 256)) AS digest",
        )
    )
    digest_counts = nodes.groupBy("digest").agg(
        expr("min(doc_id) AS original"), expr("count(*) AS n")
    )
    links = lookup_narrow(nodes, digest_counts.filter("n > 1"), "digest").select(
        "doc_id", "original"
    )
    return balanced_shards(nodes, links, settings, groups=links)


def balanced_shards(
    nodes: DataFrame,
    links: DataFrame,
    settings: ShardSettings = ShardSettings(),
    groups: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id, size, shard, slot`` for ``doc_id, size``, with few cross-shard ``links``.

    ``links`` is a two-column undirected edge list; duplicates, self-loops and unknown ids are
    ignored. ``slot`` is a document's zero-based index within its shard, ordered by id. A null or
    negative size is treated as 0. The result does not depend on input partitioning.

    ``groups`` has one row per group member: its id and the id of the group's hub, which is also a
    member. A group still split after propagation moves to a shard with capacity for all of it.
    """
    nodes = nodes.selectExpr(
        "bigint(doc_id) AS doc_id", "greatest(bigint(size), 0) AS size"
    )
    symmetric_links = links.toDF("a", "b").filter("a != b")
    symmetric_links = symmetric_links.selectExpr(
        "stack(2, a, b, b, a) AS (doc_id, neighbour)"
    )
    edges = materialize(symmetric_links.distinct())
    endpoints = edges.selectExpr("doc_id", "true AS linked").distinct().hint("merge")
    nodes = deduplicate_by_key(nodes, value="size").join(endpoints, "doc_id", "left")
    nodes, total_size = materialize_with_size(nodes, "size")
    capacity = math.ceil(total_size / settings.n_shards * (1 + settings.tolerance))

    linked, loads = _assign_balanced(nodes.filter("linked"), [0] * settings.n_shards)
    linked, loads = _propagate_labels(linked, edges, loads, capacity, settings.passes)
    if groups is not None:
        linked, loads = _colocate_groups(
            linked, groups.toDF("doc_id", "hub"), loads, capacity
        )
    unlinked, _ = _assign_balanced(nodes.filter("linked IS NULL"), loads)
    numbered = number_rows(linked.union(unlinked), ["doc_id"], "number", by=["shard"])
    return numbered.selectExpr("doc_id", "size", "shard", "number - 1 AS slot")


def write_shards(documents: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write ``documents`` as Parquet to a new ``path``, partitioned by shard and sorted by slot."""
    slots = assignments.select("doc_id", "shard", "slot").hint("merge")
    sharded = deduplicate_by_key(documents).drop("shard", "slot").join(slots, "doc_id")
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _assign_balanced(nodes: DataFrame, loads: list[int]) -> tuple[DataFrame, list[int]]:
    """Assign ``nodes`` to shards with existing ``loads`` so that the final loads are balanced.

    Nodes are hashed into buckets of geometrically decreasing size, down to single nodes, so the
    bucket count is logarithmic in the data size. Buckets go to the least-loaded shard, largest first.
    """
    bucketed = nodes.withColumn("cell", _geometric_bucket("doc_id", len(loads)))
    buckets = bucketed.groupBy("cell").sum("size").collect()
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    bucket_shards = []
    for bucket, size in sorted(buckets, key=lambda row: (-row[1], row[0])):
        load, shard = load_heap[0]
        heapq.heapreplace(load_heap, (load + size, shard))
        bucket_shards.append((bucket, shard))
    assignments = bucketed.join(
        create_lookup_table(nodes.sparkSession, bucket_shards, "cell int, shard int"),
        "cell",
    )
    new_loads = [load for load, _ in sorted(load_heap, key=lambda entry: entry[1])]
    return assignments.select("doc_id", "size", "shard"), new_loads


def _geometric_bucket(key: str, n_shards: int) -> Column:
    uniform = f"(pmod(xxhash64({key}), {2**48}) + 1) / {2**48}"
    return expr(f"int(-log2({uniform}) * {16 * n_shards})")


def _colocate_groups(
    assignments: DataFrame, groups: DataFrame, loads: list[int], capacity: int
) -> tuple[DataFrame, list[int]]:
    """Move each split group into a single shard where capacity allows.

    Remote members, those outside their hub's ``home`` shard, already have a cut edge. They are
    unassigned to free capacity for whole groups, and those whose own group fits nowhere are
    reassigned afterwards to balance the shards.
    """
    members = materialize(assignments.join(groups.hint("merge"), "doc_id", "left"))
    group_parts = members.filter("hub IS NOT NULL").groupBy("hub", "shard")
    group_parts = group_parts.agg(
        expr("sum(size) AS size"), expr("max(doc_id = hub) AS is_home")
    )
    group_stats = group_parts.groupBy("hub").agg(
        expr("count(*) AS n_parts"),
        expr("sum(size) AS total"),
        expr("max_by(shard, is_home) AS home"),
        expr("max_by(size, is_home) AS at_home"),
    )
    split_groups, n_eligible = materialize_with_size(
        group_stats.filter("n_parts > 1"), f"int(total <= {capacity})"
    )
    if not n_eligible:
        return assignments, loads

    remote_members = lookup_narrow(members, split_groups, "hub").filter("shard != home")
    remote_loads = dict(remote_members.groupBy("shard").sum("size").collect())
    base_loads = [load - remote_loads.get(shard, 0) for shard, load in enumerate(loads)]
    split_groups, base_loads = _assign_target_shards(split_groups, base_loads, capacity)
    members = lookup_narrow(members, split_groups, "hub", "left")
    is_remote = expr("target IS NULL AND shard != nvl(home, shard)")
    remote_members, new_loads = _assign_balanced(
        members.filter(is_remote).select("doc_id", "size"), base_loads
    )
    # A very large remote member may not fit in any shard, and balance takes priority.
    if max(new_loads) > max(capacity, *loads):
        return assignments, loads
    other_members = members.filter(~is_remote).selectExpr(
        "doc_id", "size", "nvl(target, shard) AS shard"
    )
    return other_members.union(remote_members), new_loads


def _assign_target_shards(
    split_groups: DataFrame, loads: list[int], capacity: int
) -> tuple[DataFrame, list[int]]:
    """Assign each split group a ``target``: its home shard if it fits, else the least-loaded one.

    ``loads`` excludes remote members. Groups are assigned by bucket, largest first. Groups in a
    rejected bucket are rehashed until no unassigned group would fit on its own.
    """
    split_groups, loads = split_groups.withColumn(
        "target", lit(None).cast("int")
    ), list(loads)
    for iteration in itertools.count():
        headroom = get(lit([capacity - load for load in loads]), "home")
        fits = (expr("total - at_home") <= headroom) | (
            col("total") <= capacity - min(loads)
        )
        is_pending = col("target").isNull() & fits
        bucketed = split_groups.withColumn(
            "cell", when(is_pending, _geometric_bucket(f"hub, {iteration}", 1))
        )
        buckets = (
            bucketed.filter(is_pending)
            .groupBy("home", "cell")
            .sum("total", "at_home")
            .collect()
        )
        if not buckets:
            return split_groups, loads
        approved = []
        for home, bucket, total_size, home_size in sorted(
            buckets, key=lambda row: (-row[2], row)
        ):
            target = (
                home
                if loads[home] - home_size + total_size <= capacity
                else loads.index(min(loads))
            )
            if loads[target] + total_size - home_size * (target == home) <= capacity:
                loads[home] -= home_size
                loads[target] += total_size
                approved.append((home, bucket, target))
        moves = create_lookup_table(
            split_groups.sparkSession, approved, "home int, cell int, granted int"
        )
        moved = bucketed.join(moves, ["home", "cell"], "left")
        moved = moved.withColumn("target", coalesce("target", "granted"))
        split_groups = materialize(moved.drop("cell", "granted"))


def _propagate_labels(
    assignments: DataFrame,
    edges: DataFrame,
    loads: list[int],
    capacity: int,
    max_passes: int,
) -> tuple[DataFrame, list[int]]:
    assignments, n_nodes = materialize_with_size(assignments)
    idle_passes = 0
    for iteration in range(max_passes):
        proposals, n_proposals = materialize_with_size(
            _propose_moves(assignments, n_nodes, edges, iteration, len(loads))
        )
        if not n_proposals:
            break
        candidates = proposals.filter("follows")
        batches = (
            candidates.groupBy(*_BATCH_KEY).agg(F.sum("size").alias("size")).collect()
        )
        approved, loads = _approve_moves(batches, loads, capacity)
        idle_passes = 0 if approved else idle_passes + 1
        if idle_passes == _MAX_IDLE_PASSES:
            break
        schema = ", ".join(f"{name} int" for name in _BATCH_KEY)
        moves = candidates.join(
            create_lookup_table(assignments.sparkSession, approved, schema), _BATCH_KEY
        )
        moved = assignments.join(
            moves.select("doc_id", "target").hint("merge"), "doc_id", "left"
        )
        assignments = materialize(
            moved.selectExpr("doc_id", "size", "nvl(target, shard) AS shard")
        )
    return assignments, loads


def _propose_moves(
    assignments: DataFrame,
    n_nodes: int,
    edges: DataFrame,
    iteration: int,
    n_shards: int,
) -> DataFrame:
    """Return the documents that have more neighbours in a ``target`` shard than in their own.

    Neighbours that move simultaneously would just swap shards. To prevent this, ``follows`` is true
    only if a neighbour in the target shard precedes the document: by id in the first pass, and in
    a new random order in each later pass.
    """
    precedence = f"xxhash64(doc_id, {iteration})" if iteration else "doc_id"
    labels = assignments.selectExpr(
        "doc_id AS neighbour", "shard AS target", f"{precedence} AS leader"
    )
    votes = lookup_join(
        edges, labels, "neighbour", n_nodes * NARROW_ROW_BYTES, origin=edges
    )
    votes = votes.groupBy("doc_id", "target").agg(
        expr("count(*) AS votes"), expr("min(leader) AS leader")
    )
    votes_by_doc = votes.join(assignments.hint("merge"), "doc_id").groupBy(
        "doc_id", "size", "shard"
    )
    best_targets = votes_by_doc.agg(
        expr("min(struct(-votes, leader, target)) AS best"),
        expr("max(votes) - sum(if(target = shard, votes, 0)) AS saved"),
    )
    return best_targets.filter("saved > 0").selectExpr(
        "doc_id",
        "size",
        "shard",
        "best.target",
        "int(log2(saved)) AS gain",
        f"pmod(hash(doc_id, {iteration}), {math.ceil(_N_BATCHES / n_shards**2)}) AS batch",
        f"best.leader < {precedence} AS follows",
    )


def _approve_moves(
    batches: list[Row], loads: list[int], capacity: int
) -> tuple[list[Row], list[int]]:
    """Return the approved move batches and resulting loads. No shard grows beyond ``capacity``.

    All batches are approved initially so that full shards can swap documents. Each overloaded
    shard then rolls back its lowest-gain incoming batches.
    """
    limits = [max(capacity, load) for load in loads]
    loads, incoming = list(loads), defaultdict(list)
    for batch in sorted(batches, key=lambda batch: (-batch.gain, batch.size, batch)):
        incoming[batch.target].append(batch)
        loads[batch.target] += batch.size
        loads[batch.shard] -= batch.size
    while overloaded := [
        shard for shard, load in enumerate(loads) if load > limits[shard]
    ]:
        for shard in overloaded:
            batch = incoming[shard].pop()
            loads[shard] -= batch.size
            loads[batch.shard] += batch.size
    return [batch for approved in incoming.values() for batch in approved], loads
