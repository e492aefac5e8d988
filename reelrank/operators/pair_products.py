"""Dot products for rated user-movie pairs when neither side's vectors can be broadcast.

Two joins would send a user's vector through the second shuffle once per rating. Instead, users and
movies are hashed into groups, and a block holds the ratings for one pair of groups. Each rating is
shuffled once, and each vector is sent once to every block that needs it. Both are shuffled as
compressed batches (see ``pack_rows``).

A task keeps its block's user vectors in memory and streams the movie vectors in slices, each
followed by its ratings. User vectors are therefore replicated only to increase parallelism,
regardless of the number of movies.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, pmod, struct
from pyspark.sql.types import StructType

from reelrank.execution import (
    SizedDataFrame,
    core_count,
    run_in_parallel,
    materialize,
    shuffle_partition_count,
)
from reelrank.functions.vectors import VectorBuffer, paired_dots
from reelrank.operators import joins
from reelrank.operators.parcels import pack_rows, unpack_rows

# Approximate maximum number of vector values that a task holds in memory per block.
BLOCK_VALUES = 32_000_000

# Fraction of BLOCK_VALUES reserved for one slice of movie vectors. The rest is for user vectors.
_SLICE_FRACTION = 1 / 8
# A block with more than this multiple of the mean rating count is split across several tasks.
_SKEW_FACTOR = 2
# Above this many ratings per vector copy, replicate each vector to all blocks of its group, because
# pruning the few blocks that do not need it would cost three more shuffles.
_RATINGS_PER_COPY = 2
_KEYS = ("uid", "mid")
_SORT_COLUMNS = ("block", "slice", "role")
_USERS, _MOVIES, _RATINGS = range(3)
_PREDICTION_SCHEMA = "new_user boolean, new_movie boolean, prediction double"


def predict_ratings(
    ratings: DataFrame, users: SizedDataFrame, movies: SizedDataFrame, rank: int
) -> DataFrame:
    """Add ``new_user, new_movie, prediction`` to ``ratings``, which is read more than once.

    Vectors have ``rank`` dimensions. A user or movie without a vector is flagged as new and gets a
    null prediction.
    """
    spark = ratings.sparkSession
    n_user_groups, n_movie_groups = _group_counts(
        users.size, movies.size, rank, core_count(spark)
    )
    n_groups = {"uid": n_user_groups, "mid": n_movie_groups}
    group_ids = {
        key: pmod(F.hash(col(key).cast("bigint")), n_groups[key]) for key in _KEYS
    }
    block_id = group_ids["uid"] * n_movie_groups + group_ids["mid"]
    block_ratings = ratings.select(block_id.alias("block"), struct("*").alias("rating"))
    block_sizes = dict(block_ratings.groupBy("block").count().collect())
    block_ratings, source_blocks = _split_skewed_blocks(
        block_ratings, block_sizes, n_user_groups * n_movie_groups
    )
    n_slices = 1 + int(
        movies.size * rank / (n_movie_groups * _SLICE_FRACTION * BLOCK_VALUES)
    )

    def build_slice_sql(mid_column: str) -> str:
        return f"int(pmod(xxhash64(bigint({mid_column})), {n_slices})) AS slice"

    def replicate_vectors(
        factors: SizedDataFrame, key: str, slice_sql: str, role: int
    ) -> DataFrame:
        def pack_vectors(block_vectors: DataFrame) -> DataFrame:
            columns = ("block", slice_sql, f"{role} AS role", f"{key} AS id", "vector")
            return pack_rows(
                block_vectors.selectExpr(*columns), _SORT_COLUMNS, by_dictionary=True
            )

        vectors = factors.rows.selectExpr(key, "features AS vector").dropna()
        blocks_by_group = [[] for _ in range(n_groups[key])]
        for target_block, source_block in source_blocks.items():
            blocks_by_group[
                divmod(source_block, n_movie_groups)[_KEYS.index(key)]
            ].append(target_block)
        if factors.size * max(map(len, blocks_by_group)) * _RATINGS_PER_COPY < sum(
            block_sizes.values()
        ):
            block_arrays = (
                lit(block_ids).cast("array<int>") for block_ids in blocks_by_group
            )
            packed_by_group = pack_vectors(vectors.withColumn("block", group_ids[key]))
            return packed_by_group.withColumn(
                "block", explode(array(*block_arrays)[col("block")])
            )
        required_blocks = block_ratings.select(f"rating.{key}", "block").distinct()
        blocks_by_key = required_blocks.groupBy(key).agg(
            expr("collect_list(block) AS readers")
        )
        routed_vectors = materialize(
            blocks_by_key.join(vectors.hint("merge"), key), free_shuffles=True
        )
        return pack_vectors(
            routed_vectors.selectExpr("explode(readers) AS block", key, "vector")
        )

    packed_vectors = run_in_parallel(
        spark,
        lambda: replicate_vectors(users, "uid", "0 AS slice", _USERS),
        lambda: replicate_vectors(movies, "mid", build_slice_sql("mid"), _MOVIES),
    )
    sliced_ratings = block_ratings.selectExpr(
        "block", build_slice_sql("rating.mid"), f"{_RATINGS} AS role", "rating"
    )
    packed_df = joins.union_by_name(
        [pack_rows(sliced_ratings, _SORT_COLUMNS), *packed_vectors]
    )
    blocks = packed_df.repartitionById(max(source_blocks, default=0) + 1, "block")
    schema = StructType(
        [sliced_ratings.schema["rating"], *StructType.fromDDL(_PREDICTION_SCHEMA)]
    )
    scored_df = blocks.sortWithinPartitions("slice", "role").mapInArrow(
        _score_block, schema
    )
    return scored_df.select("rating.*", *schema.names[1:])


def _group_counts(
    n_users: int, n_movies: int, rank: int, n_cores: int
) -> tuple[int, int]:
    """Return the smallest user and movie group counts that fit in memory and use every core."""
    n_user_groups = 1 + int(n_users * rank / ((1 - _SLICE_FRACTION) * BLOCK_VALUES))
    n_movie_groups = 1
    while n_user_groups * n_movie_groups < n_cores:
        if n_users / n_user_groups >= n_movies / n_movie_groups:
            n_user_groups += 1
        else:
            n_movie_groups += 1
    return n_user_groups, n_movie_groups


def _split_skewed_blocks(
    block_ratings: DataFrame, block_sizes: dict[int, int], n_blocks: int
) -> tuple[DataFrame, dict[int, int]]:
    """Split skewed blocks by salting. Return the ratings and a map of each block to its source."""
    n_ratings = sum(block_sizes.values())
    target_size = max(
        joins.ROWS_PER_SALT,
        n_ratings / max(n_blocks, shuffle_partition_count(block_ratings.sparkSession)),
    )
    max_size = max(target_size, _SKEW_FACTOR * n_ratings / n_blocks)
    when_clauses = []
    source_blocks = {
        block: block for block in sorted(block_sizes) if block_sizes[block] <= max_size
    }
    for block in sorted(block_sizes.keys() - source_blocks.keys()):
        n_salts = math.ceil(block_sizes[block] / target_size)
        when_clauses.append(f"WHEN {block} THEN {n_blocks} + pmod(salt, {n_salts})")
        source_blocks |= dict.fromkeys(range(n_blocks, n_blocks + n_salts), block)
        n_blocks += n_salts
    if not when_clauses:
        return block_ratings, source_blocks
    salted_df = block_ratings.selectExpr(
        "*", "hash(monotonically_increasing_id()) AS salt"
    )
    reassigned_df = salted_df.selectExpr(
        f"CASE block {' '.join(when_clauses)} ELSE block END AS block", "rating"
    )
    # Materialize so that a rating's non-deterministic salt is the same on every read.
    return materialize(reassigned_df), source_blocks


def _score_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer a block's user vectors, then load each slice's movie vectors and score its ratings."""
    buffers, lookups, current_slice = {_USERS: VectorBuffer()}, {}, None
    for batch in batches:
        slice_roles = zip(batch["slice"].to_pylist(), batch["role"].to_pylist())
        for (slice_id, role), payload in zip(slice_roles, batch["parcel"]):
            if slice_id != current_slice:
                current_slice, buffers[_MOVIES], lookups[_MOVIES] = (
                    slice_id,
                    VectorBuffer(),
                    None,
                )
            for rows in unpack_rows(payload):
                if role != _RATINGS:
                    buffers[role].add(rows["id"], rows["vector"])
                    continue
                lookups = {
                    side: lookups.get(side) or buffer.by_id()
                    for side, buffer in buffers.items()
                }
                yield _score_ratings(
                    rows["rating"], *lookups[_USERS], *lookups[_MOVIES]
                )


def _score_ratings(
    ratings: pa.StructArray,
    uids: np.ndarray,
    user_vectors: np.ndarray,
    mids: np.ndarray,
    movie_vectors: np.ndarray,
) -> pa.RecordBatch:
    user_idx = _find_indices(ratings.field("uid"), uids)
    movie_idx = _find_indices(ratings.field("mid"), mids)
    is_known = (user_idx >= 0) & (movie_idx >= 0)
    predictions = np.zeros(len(ratings))
    if is_known.any():
        predictions[is_known] = paired_dots(
            user_vectors, user_idx[is_known], movie_vectors, movie_idx[is_known]
        )
    return pa.record_batch(
        {
            "rating": ratings,
            "new_user": user_idx < 0,
            "new_movie": movie_idx < 0,
            "prediction": pa.array(predictions, mask=~is_known),
        }
    )


def _find_indices(lookup_ids: pa.Array, sorted_ids: np.ndarray) -> np.ndarray:
    """Return the index of each lookup id in ``sorted_ids``, or -1 if it is missing."""
    if not len(sorted_ids):
        return np.full(len(lookup_ids), -1)
    indices = np.searchsorted(sorted_ids, lookup_ids.fill_null(0).to_numpy()).clip(
        max=len(sorted_ids) - 1
    )
    return (
        pc.if_else(pc.equal(lookup_ids, sorted_ids[indices]), indices, -1)
        .fill_null(-1)
        .to_numpy()
    )
