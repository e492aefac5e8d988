"""Approximate Euclidean nearest neighbours using beam search over a robust-pruned graph per shard.

Vectors are hash-partitioned by id, so shards are balanced regardless of the data distribution.
Build time is linear in the number of vectors; each query searches every shard.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from reelrank.llm.batches import enumerate_groups
from reelrank.llm.pruned_graph import beam_search, build_graph, entry_nodes
from reelrank.llm.vector_shards import Hits, build_shards, finite_vectors, search_shards

# Coordinates are clipped to this bound so that squared distances do not overflow float32.
_MAX_DISTANCE = 1e15


@dataclass(frozen=True)
class GraphSettings:
    """Settings for building the graph index.

    shard_size: Vectors per shard.
    degree: Maximum out-degree of a node.
    beam: Beam width used to find a node's candidate neighbours.
    alpha: Pruning relaxation factor; 1 keeps the fewest edges.
    """

    shard_size: int = 8192
    degree: int = 32
    beam: int = 48
    alpha: float = 1.2


class _Nodes:
    """The graph nodes of a shard: its deduplicated vectors, shuffled with a fixed seed."""

    def __init__(self, vectors: np.ndarray):
        distinct, inverse = np.unique(vectors, axis=0, return_inverse=True)
        order = np.random.RandomState(0).permutation(len(distinct))
        self.vectors = distinct[order]
        self._of_position = np.argsort(order)[inverse.ravel()]
        self._centre = np.median(distinct, axis=0)
        self._scale = np.median(np.abs(distinct - self._centre).max(axis=1)) or 1.0
        self.points = self.locate(self.vectors)

    def locate(self, vectors: np.ndarray) -> np.ndarray:
        """Centre and scale ``vectors`` so that float32 is precise enough for graph traversal."""
        scaled = (vectors - self._centre) / self._scale
        return scaled.clip(-_MAX_DISTANCE, _MAX_DISTANCE).astype(np.float32)

    def positions(self, limit: int) -> np.ndarray:
        """Return the shard positions of each node's first ``limit`` vectors, padded with -1.

        An extra last row serves as the sentinel for a missing node.
        """
        nodes, ranks = enumerate_groups(np.bincount(self._of_position))
        table = np.full((len(self.vectors) + 1, min(limit, ranks.max() + 1)), -1)
        mask = ranks < limit
        table[nodes[mask], ranks[mask]] = np.argsort(self._of_position, kind="stable")[
            mask
        ]
        return table


def build_index(
    embeddings: DataFrame, settings: GraphSettings = GraphSettings()
) -> DataFrame:
    """Build a graph index over ``vec_id, embedding`` rows. The result can be stored as a table.

    Rows are dropped if the id is null, or if the vector is null, zero or has a null or non-finite
    component. Rows are deduplicated by id, and other columns are ignored.
    """

    def build_shard_graph(vectors: np.ndarray) -> np.ndarray:
        return build_graph(
            _Nodes(vectors).points, settings.degree, settings.beam, settings.alpha
        )

    return build_shards(
        _filter_valid_embeddings(embeddings), settings.shard_size, build_shard_graph
    )


def search(
    index: DataFrame, queries: DataFrame, k: int = 10, beam_width: int = 100
) -> DataFrame:
    """Return each query's ``k`` approximate nearest neighbours as ``query_id, rank, vec_id, score``.

    ``queries`` are filtered as in ``build_index``, and only match vectors with the same dimension
    and a different id. ``score`` is the Euclidean distance between the original vectors in double
    precision, and ties go to the smaller id. A larger ``beam_width`` increases recall and cost.
    """
    n_results = k + 1  # One result may be the query itself.

    def load_shard(
        vectors: np.ndarray, flat_edges: np.ndarray
    ) -> Callable[[np.ndarray], Hits]:
        nodes = _Nodes(vectors)
        edges = flat_edges.reshape(len(nodes.points), -1)
        entry_points = entry_nodes(edges)
        node_positions = nodes.positions(n_results)

        def find_nearest(query_vectors: np.ndarray) -> Hits:
            width = max(beam_width, 2 * n_results)
            candidates = beam_search(
                nodes.points, edges, entry_points, nodes.locate(query_vectors), width
            )
            candidates = candidates[:, :width]
            diffs = (
                nodes.vectors[row] - query
                for row, query in zip(candidates, query_vectors)
            )
            distances = np.sqrt([(diff**2).sum(axis=1) for diff in diffs])
            distances = distances.repeat(node_positions.shape[1], axis=1)
            positions = node_positions[candidates].reshape(distances.shape)
            top_indices = np.lexsort((positions, distances, positions < 0))[
                :, :n_results
            ]
            return Hits(
                *(
                    np.take_along_axis(values, top_indices, 1)
                    for values in (positions, distances)
                )
            )

        return find_nearest

    return search_shards(
        index,
        _filter_valid_embeddings(queries),
        load_shard,
        "double",
        ["score", "vec_id"],
        k,
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    return finite_vectors(embeddings).filter("exists(embedding, x -> x != 0)")
