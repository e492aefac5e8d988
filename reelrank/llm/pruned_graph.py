"""Vectorized construction and search of a single shard's robust-pruned directed graph.

See Subramanya et al., "DiskANN: Fast accurate billion-point nearest neighbor search on a single
node", NeurIPS 2019. Points are inserted in growing batches, as in Manohar et al., PPoPP 2024.
"""

import numpy as np

from reelrank.llm.batches import enumerate_groups

# Sentinel used to pad rows in every array of node ids.
NO_NODE = -1

# Use the first few nodes as entry points so that a search cannot get stuck in one dense cluster.
_N_ENTRIES = 32
_MAX_BATCH_SIZE = 256
# A beam entry bit-packs a distance, a node id and an 'expanded' flag, so one sort orders the beam.
_EMPTY_ENTRY = np.iinfo(np.int64).max


def build_graph(
    points: np.ndarray, degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build an adjacency array with up to ``degree`` out-neighbours per point.

    ``points`` must be deduplicated and shuffled.
    """
    # Extra columns buffer reverse edges so that nodes are pruned less often.
    edges = np.full((len(points), degree + degree // 2), NO_NODE, np.int32)
    n_inserted = 1
    while n_inserted < len(points):
        new_nodes = np.arange(
            n_inserted,
            min(n_inserted + min(1 + n_inserted // 4, _MAX_BATCH_SIZE), len(points)),
        )
        visited = beam_search(
            points,
            edges,
            np.arange(min(n_inserted, _N_ENTRIES)),
            points[new_nodes],
            beam_width,
        )
        edges[new_nodes, :degree] = robust_prune(
            points, new_nodes, visited, degree, alpha
        )
        _add_reverse_edges(points, edges, new_nodes, degree, alpha)
        n_inserted += len(new_nodes)
    overflow_nodes = np.flatnonzero((edges[:, degree:] != NO_NODE).any(axis=1))
    edges[overflow_nodes, :degree] = robust_prune(
        points, overflow_nodes, edges[overflow_nodes], degree, alpha
    )
    return edges[:, :degree]


def entry_nodes(edges: np.ndarray) -> np.ndarray:
    """Return entry points that cover the graph: the first nodes plus any unreachable from them."""
    reached = np.arange(len(edges)) < _N_ENTRIES
    frontier = seed_nodes = np.flatnonzero(reached)
    while len(frontier):
        neighbours = np.unique(edges[frontier])
        frontier = neighbours[(neighbours != NO_NODE) & ~reached[neighbours]]
        reached[frontier] = True
    return np.concatenate([seed_nodes, np.flatnonzero(~reached)])


def beam_search(
    points: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Run a greedy search for each query and return a row of its expanded nodes, nearest first.

    A search keeps the ``beam_width`` nearest nodes seen, and ends when it has expanded them all.
    """
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, NO_NODE] = True
    beams = np.full((len(queries), beam_width), _EMPTY_ENTRY)
    active = np.arange(len(queries))

    def merge_into_beams(nodes: np.ndarray) -> np.ndarray:
        rows, columns = np.nonzero(~seen[active[:, None], nodes])
        query_indices = active[rows]
        unseen_nodes = nodes[rows, columns]
        seen[query_indices, unseen_nodes] = True
        diffs = points.take(unseen_nodes, axis=0)
        diffs -= queries.take(query_indices, axis=0)
        distance_bits = (
            np.einsum("ij,ij->i", diffs, diffs).view(np.int32).astype(np.int64)
        )
        new_entries = np.full(nodes.shape, _EMPTY_ENTRY)
        new_entries[rows, columns] = distance_bits << 32 | unseen_nodes << 1
        return np.sort(np.hstack([beams, new_entries]), axis=1)[:, :beam_width]

    for start in range(0, len(entry_points), _N_ENTRIES):
        beams = merge_into_beams(
            np.tile(entry_points[start : start + _N_ENTRIES], (len(queries), 1))
        )
    expanded = []
    while len(active):
        nearest = np.arange(len(active)), (beams & 1).argmin(axis=1)
        expanded.append(np.full(len(queries), _EMPTY_ENTRY))
        expanded[-1][active] = beams[nearest]
        beams[nearest] |= 1
        beams = merge_into_beams(edges[_decode_node_ids(beams[nearest])])
        unfinished = ~(beams & 1).all(axis=1)
        active, beams = active[unfinished], beams[unfinished]
    return _decode_node_ids(np.sort(np.column_stack(expanded), axis=1))


def _decode_node_ids(beam_entries: np.ndarray) -> np.ndarray:
    """Extract the node ids from packed beam entries. Empty entries decode to ``NO_NODE``."""
    return beam_entries.astype(np.int32) >> 1


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours in diverse directions from each node's candidates.

    Candidates are selected nearest first. A candidate is skipped if a selected neighbour is closer
    to it than the node is. It may still fill a free slot unless that neighbour is ``alpha`` times
    closer.
    """
    neighbours = np.full((len(nodes), degree), NO_NODE, np.int32)
    for start in range(0, len(nodes), _MAX_BATCH_SIZE):
        batch = slice(start, start + _MAX_BATCH_SIZE)
        batch_candidates = candidates[batch]
        rows = np.arange(len(batch_candidates))
        diffs = points[batch_candidates] - points[nodes[batch], None]
        dot_products = diffs @ diffs.transpose(0, 2, 1)
        dist_to_node = dot_products.diagonal(axis1=1, axis2=2).copy()
        dist_to_selected = np.where(
            batch_candidates == NO_NODE, -np.inf, np.inf
        ).astype(np.float32)
        for slot in range(degree):
            strict = dist_to_selected > dist_to_node
            relaxed = alpha**2 * dist_to_selected > dist_to_node
            eligible = np.where(strict.any(axis=1, keepdims=True), strict, relaxed)
            nearest = rows, np.where(eligible, dist_to_node, np.inf).argmin(axis=1)
            neighbours[batch, slot] = np.where(
                eligible[nearest], batch_candidates[nearest], NO_NODE
            )
            dist_to_nearest = (
                dist_to_node
                + dist_to_node[nearest][:, None]
                - 2 * dot_products[nearest]
            )
            np.minimum(dist_to_selected, dist_to_nearest, out=dist_to_selected)
            dist_to_selected[nearest] = -np.inf
    return neighbours


def _add_reverse_edges(
    points: np.ndarray,
    edges: np.ndarray,
    new_nodes: np.ndarray,
    degree: int,
    alpha: float,
) -> None:
    """Add the reverse of each edge from ``new_nodes``, and prune the nodes that overflow."""
    rows, columns = np.nonzero(edges[new_nodes] != NO_NODE)
    neighbours = edges[new_nodes[rows], columns]
    nodes, counts = np.unique(neighbours, return_counts=True)
    node_indices, ranks = enumerate_groups(counts)
    capacity = edges.shape[1]
    n_edges = (edges[nodes] != NO_NODE).sum(axis=1)
    merged = np.full(
        (len(nodes), max(capacity, (n_edges + counts).max())), NO_NODE, np.int32
    )
    merged[:, :capacity] = edges[nodes]
    merged[node_indices, n_edges[node_indices] + ranks] = new_nodes[
        rows[np.argsort(neighbours, kind="stable")]
    ]
    overflows = n_edges + counts > capacity
    merged[overflows, :degree] = robust_prune(
        points, nodes[overflows], merged[overflows], degree, alpha
    )
    merged[overflows, degree:] = NO_NODE
    edges[nodes] = merged[:, :capacity]
