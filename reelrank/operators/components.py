"""Connected components using alternating large-star and small-star operations.

The iteration count grows with the logarithm of a component's size rather than with its diameter.
Each iteration uses only min aggregations and salted joins, so the edges of a high-degree node are
never collected in one task. See Kiveris et al., "Connected components in MapReduce and beyond",
SoCC 2014.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from reelrank.execution import materialize, materialize_with_size
from reelrank.operators.joins import lookup_narrow

# Target number of edges contracted per task, and the maximum Arrow batches a task holds in memory.
LINKS_PER_TASK = 500_000
_BATCHES_AT_ONCE = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root``, mapping each non-root node to the smallest node in its component.

    ``edges`` has two ``bigint`` columns and is treated as undirected.
    """
    parents = _contract_local_components(edges.toDF("node", "root"))
    while not _has_converged(parents):
        parents = _contract_local_components(
            _small_star(materialize(_large_star(parents)))
        )
    return parents


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    joined = lookup_narrow(edges, min_neighbours, "root", "left")
    return joined.selectExpr("node", "nvl(lowest, root) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(expr("min(root) AS lowest"))
    joined = lookup_narrow(edges, min_neighbours, "node")
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has a single root and no root has a parent of its own."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    node_status = endpoints.groupBy("id").agg(
        expr("bool_or(points) AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()


def _contract_local_components(edges: DataFrame) -> DataFrame:
    """Coalesce the edges and contract the components within each bounded chunk by union-find."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(itertools.islice(batches, _BATCHES_AT_ONCE)):
            endpoints = np.stack(
                [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
            )
            ids, endpoints = np.unique(endpoints, return_inverse=True)
            root = _local_roots(len(ids), endpoints.reshape(2, -1))
            has_parent = root != np.arange(len(ids))
            yield pa.record_batch(
                {"node": ids[has_parent], "root": ids[root[has_parent]]}
            )

    edges, n_edges = materialize_with_size(edges)
    coalesced = edges.coalesce(1 + n_edges // LINKS_PER_TASK)
    return materialize(
        coalesced.mapInArrow(contract_partition, "node bigint, root bigint")
    )


def _local_roots(n_nodes: int, endpoints: np.ndarray) -> np.ndarray:
    root = np.arange(n_nodes)
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    return root
