"""Vectors in bounded shards, and the waves in which blocks of queries meet every shard.

A search never shuffles the index. Each wave broadcasts as many blocks as fit the broadcast limit,
scans the shards where they are stored, and keeps only each query's best hits.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from reelrank.execution import BROADCAST_BYTES, materialize
from reelrank.llm.frames import deduplicate_by_key
from reelrank.operators.joins import union_by_name
from reelrank.operators.ranking import Order, top_k

# The most bytes of queries in a wave, and the fewest blocks that they are cut into.
QUERY_BATCH_BYTES = BROADCAST_BYTES
_BLOCKS_PER_BATCH = 8
# Queries that travel to a shard together, and how many of them are searched in step.
QUERIES_PER_BLOCK = 8192
_QUERY_CHUNK_SIZE = 256

_SHARD_SCHEMA = "dimension int, shard int, ids binary, vectors binary, structure binary"


class Vectors(NamedTuple):
    """Ascending ids, and a row of doubles for each."""

    ids: np.ndarray
    values: np.ndarray


class Hits(NamedTuple):
    """For each query a row of positions in a shard, best first or -1, and their scores."""

    positions: np.ndarray
    scores: np.ndarray


# Makes a shard's search structure, which is a table of 32-bit integers, from its vectors.
IndexBuilder = Callable[[np.ndarray], np.ndarray]
# From a shard's vectors and flat structure, makes the function that searches them.
SearcherFactory = Callable[[np.ndarray, np.ndarray], Callable[[np.ndarray], Hits]]


def finite_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, embedding`` as doubles, for vectors of one or more components that are all finite.

    Rows without an id take no part, rows that share one count once, with the greatest such vector,
    and other columns are ignored.
    """
    vectors = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS embedding"
    )
    finite = vectors.filter(
        "size(embedding) > 0 AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    return deduplicate_by_key(finite, "vec_id", "embedding")


def build_shards(vectors: DataFrame, shard_size: int, build: IndexBuilder) -> DataFrame:
    """An index: one row for about every ``shard_size`` vectors of one length. It can be stored."""

    def pack(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        values = pc.list_flatten(rows["embedding"]).to_numpy().reshape(len(rows), -1)
        return pa.table(
            {
                "dimension": pa.array([key[0]]),
                "shard": pa.array([key[1]]),
                "ids": [rows["vec_id"].to_numpy().tobytes()],
                "vectors": [values.tobytes()],
                "structure": [build(values).astype(np.int32).tobytes()],
            }
        )

    n_shards = max(math.ceil(vectors.count() / shard_size), 1)
    keyed = vectors.selectExpr(
        "*",
        "size(embedding) AS dimension",
        f"int(pmod(xxhash64(vec_id), {n_shards})) AS shard",
    )
    groups = keyed.repartitionById(n_shards, "shard").groupBy("dimension", "shard")
    return materialize(groups.applyInArrow(pack, _SHARD_SCHEMA))


def search_shards(
    index: DataFrame,
    queries: DataFrame,
    opener: SearcherFactory,
    score: str,
    order: Order,
    k: int,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's first ``k`` hits by ``order``.

    A query meets the vectors of its length, but not itself. ``score`` names the scores' type.
    """

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield from _search_tile(batch[row : row + 1].to_pylist()[0], opener)

    def best_hits(wave: DataFrame) -> DataFrame:
        tiles = index.join(broadcast(wave), "dimension")
        hits = tiles.mapInArrow(
            search_tiles, f"query_id bigint, vec_id bigint, score {score}"
        )
        return materialize(top_k(hits, ["query_id"], order, k), free_shuffles=True)

    return union_by_name(map(best_hits, iter_query_batches(queries))).select(
        "query_id", "rank", "vec_id", "score"
    )


def iter_query_batches(queries: DataFrame) -> Iterator[DataFrame]:
    """All queries as ``dimension, query_ids, query_vectors``, in tables of ``WAVE_BYTES`` at most.

    Only vectors that are themselves nearly that large can make a wave exceed it.
    """
    longest = queries.selectExpr("nvl(max(size(embedding)), 0)").first()[0]
    query_bytes = np.dtype(np.float64).itemsize * (longest + 1)
    block_size = min(
        QUERIES_PER_BLOCK,
        math.ceil(QUERY_BATCH_BYTES / _BLOCKS_PER_BATCH / query_bytes),
    )
    blocks = build_shards(queries, block_size, lambda values: np.empty(0))
    sizes = blocks.groupBy("shard").agg(
        expr("sum(length(ids) + length(vectors)) AS n_bytes")
    )
    last, largest = sizes.selectExpr(
        "nvl(max(shard), 0)", "nvl(max(n_bytes), 1)"
    ).first()
    at_once = max(QUERY_BATCH_BYTES // largest, 1)
    for first in range(0, last + 1, at_once):
        wave = blocks.filter(col("shard").between(first, first + at_once - 1))
        yield wave.selectExpr(
            "dimension", "ids AS query_ids", "vectors AS query_vectors"
        )


def _search_tile(tile: dict, opener: SearcherFactory) -> Iterator[pa.RecordBatch]:
    shard = _unpack_vectors(tile["ids"], tile["vectors"])
    queries = _unpack_vectors(tile["query_ids"], tile["query_vectors"])
    search = opener(shard.values, np.frombuffer(tile["structure"], np.int32))
    for start in range(0, len(queries.ids), _QUERY_CHUNK_SIZE):
        chunk = slice(start, start + _QUERY_CHUNK_SIZE)
        hits = search(queries.values[chunk])
        found = shard.ids[hits.positions]
        asked = np.broadcast_to(queries.ids[chunk, None], found.shape)
        real = (hits.positions >= 0) & (found != asked)
        yield pa.record_batch(
            {"query_id": asked[real], "vec_id": found[real], "score": hits.scores[real]}
        )


def _unpack_vectors(ids: bytes, values: bytes) -> Vectors:
    unpacked = np.frombuffer(ids, np.int64)
    return Vectors(unpacked, np.frombuffer(values).reshape(len(unpacked), -1))
