"""Exact top-k inner product search over quantised vectors, using block-max pruning.

Each component is treated as a term. A shard's vectors are reordered so that similar ones are
adjacent, then split into contiguous blocks. A query sums each block's maximum term contributions
into an upper bound, and scores blocks in descending bound order until the next bound cannot exceed
its k-th score. See Mallia et al., "Faster learned sparse retrieval with block-max pruning",
SIGIR 2024.
"""

import functools
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from reelrank.llm.vector_shards import Hits, build_shards, finite_vectors, search_shards

# Each component x is quantised to floor(SCALE * x).
SCALE = 256
BLOCK_SIZE = 16

# Number of blocks scored per query between checks of the top-k threshold.
_BLOCKS_PER_STEP = 2
_LONG = np.iinfo(np.int64)


class BlockIndex:
    """Forward index and per-block term maxima and minima for one shard.

    ``vectors`` holds integers stored as doubles. ``order`` lists their positions in block order.
    """

    def __init__(self, vectors: np.ndarray, order: np.ndarray):
        padding = -len(order) % BLOCK_SIZE
        self._positions = np.pad(order, (0, padding), "edge").reshape(-1, BLOCK_SIZE)
        self._real = np.arange(self._positions.size).reshape(-1, BLOCK_SIZE) < len(
            order
        )
        self._forward = vectors[self._positions]
        self._extremes = np.hstack(
            [self._forward.max(axis=1), self._forward.min(axis=1)]
        )
        self._size = len(order)
        self.blocks_scored = 0

    def best(self, queries: np.ndarray, k: int) -> Hits:
        """Return the top ``k`` inner products per query, breaking ties by lowest position."""
        magnitudes = (
            int(np.abs(values).max()) + 1 for values in (queries, self._extremes)
        )
        max_score = next(magnitudes) * next(magnitudes) * queries.shape[1]
        cast_exact, key_dtype = _select_exact_dtypes(max_score, self._size)
        queries, forward = cast_exact(queries), cast_exact(self._forward)

        def encode_sort_keys(scores: np.ndarray, positions: np.ndarray) -> np.ndarray:
            """Pack each hit into one integer that sorts by score, then by position."""
            return scores.astype(key_dtype) * self._size + (
                self._size - 1 - positions
            ).astype(key_dtype)

        sign_split = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        bounds = encode_sort_keys(
            sign_split @ cast_exact(self._extremes).T, self._positions.min(axis=1)
        )
        block_order = np.argsort(-bounds, axis=1)
        sentinel = -max_score * self._size
        top_k = np.full((len(queries), min(k, self._size)), sentinel, key_dtype)
        active = np.arange(len(queries))
        for step in range(0, block_order.shape[1], _BLOCKS_PER_STEP):
            active = active[
                bounds[active, block_order[active, step]] > top_k[active, 0]
            ]
            if not len(active):
                break
            blocks = block_order[active, step : step + _BLOCKS_PER_STEP]
            scores = (forward[blocks] @ queries[active, None, :, None])[..., 0]
            sort_keys = encode_sort_keys(scores, self._positions[blocks])
            sort_keys[~self._real[blocks]] = sentinel
            candidates = np.hstack([top_k[active], sort_keys.reshape(len(active), -1)])
            top_k[active] = np.sort(candidates, axis=1)[:, -top_k.shape[1] :]
            self.blocks_scored += blocks.size
        top_k = top_k[:, ::-1]
        positions = (self._size - 1 - top_k % self._size).astype(np.int64)
        return Hits(
            positions, (top_k // self._size).clip(_LONG.min, _LONG.max).astype(np.int64)
        )


def _select_exact_dtypes(max_score: int, n_vectors: int) -> tuple[Callable, type]:
    """Select the fastest dtypes that exactly hold scores up to ``max_score`` and their sort keys."""
    if max_score < 2**53 and max_score * n_vectors < 2**62:
        return (np.float32 if max_score < 2**24 else np.float64), np.int64
    return np.frompyfunc(int, 1, 1), object


def similar_together(vectors: np.ndarray) -> np.ndarray:
    """Return a permutation that groups similar ``vectors`` into blocks.

    Recursively bisects the vectors along the dimension with the highest variance.
    """
    blocks, stack = [], [np.arange(len(vectors))]
    while stack:
        indices = stack.pop()
        if len(indices) <= BLOCK_SIZE:
            blocks.append(indices)
            continue
        values = vectors[indices]
        indices = indices[
            np.argsort(values[:, values.var(axis=0).argmax()], kind="stable")
        ]
        mid = BLOCK_SIZE * max(len(indices) // (2 * BLOCK_SIZE), 1)
        stack += [indices[mid:], indices[:mid]]
    return np.concatenate(blocks)


def build_index(
    embeddings: DataFrame, scale: int = SCALE, shard_size: int = 16384
) -> DataFrame:
    """Build an index from ``vec_id, embedding`` rows. The result can be stored as a table.

    Rows are dropped if the id is null, or if the vector is null, empty or contains a null or
    non-finite component. Rows are deduplicated by id, and other columns are ignored.
    """
    return build_shards(
        _quantize_embeddings(embeddings, scale), shard_size, similar_together
    )


def search(
    index: DataFrame, queries: DataFrame, k: int = 5, scale: int = SCALE
) -> DataFrame:
    """Return the exact top ``k`` integer inner products as ``query_id, rank, vec_id, score``.

    ``queries`` are preprocessed like the input to ``build_index``. Each is compared with vectors of
    the same dimension, excluding its own id. Ties are broken by lowest id. Components and scores
    are clamped to the 64-bit range.
    """

    def open_shard(
        vectors: np.ndarray, order: np.ndarray
    ) -> Callable[[np.ndarray], Hits]:
        # Fetch k + 1 hits, because one of them may be the query itself.
        return functools.partial(BlockIndex(vectors, order).best, k=k + 1)

    sort_keys = [desc("score"), "vec_id"]
    return search_shards(
        index, _quantize_embeddings(queries, scale), open_shard, "bigint", sort_keys, k
    )


def _quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    return finite_vectors(embeddings).selectExpr(
        "vec_id", f"transform(embedding, x -> double(floor({scale} * x))) AS embedding"
    )
