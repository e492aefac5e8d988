"""K-means partitioning of vectors into cells, so that a search can prune most of them."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod

from reelrank.execution import BROADCAST_BYTES, materialize, shuffle_partition_count
from reelrank.functions.vectors import from_matrix, to_matrix, normalize_rows
from reelrank.operators.tiles import PartitionedVectors

# Together these cap the sample size of one k-means fit. More cells require multiple parallel fits.
CELLS_PER_FIT = 2_048
SAMPLE_PER_CELL = 16

_FITTING_PASSES = 8
_ROWS_AT_ONCE = 2_048
_SCORES_AT_ONCE = 1 << 22


def sample_vectors(vectors: DataFrame, n_vectors: int, size: int) -> np.ndarray:
    """Sample up to ``size`` of the ``n_vectors`` vectors, selected and ordered by id hash."""
    sampled = _sample_by_hash(vectors, (size + 6 * math.sqrt(size) + 20) / n_vectors)
    return to_matrix(sampled.orderBy("draw", "id").limit(size).toArrow()["features"])


def _sample_by_hash(vectors: DataFrame, fraction: float) -> DataFrame:
    hashed = vectors.selectExpr(
        "features", "id", "abs(xxhash64(id) / pow(2, 63)) AS draw"
    )
    return hashed.filter(f"draw <= {fraction}D")


def clustering_features(matrix: np.ndarray, cosine: bool) -> np.ndarray:
    """Return unit vectors for clustering, with the log norm appended for dot-product search.

    The log norm puts vectors of very different magnitudes in different cells, whatever their
    directions.
    """
    if cosine:
        return normalize_rows(matrix)
    norms = np.linalg.norm(matrix, axis=1).clip(
        np.finfo(float).tiny, np.finfo(float).max
    )
    return np.column_stack([normalize_rows(matrix), np.log(norms)])


def fit_centroids(
    vectors: DataFrame, n_vectors: int, sample: np.ndarray, n_cells: int, cosine: bool
) -> np.ndarray:
    """Fit about ``n_cells`` centroids to ``clustering_features``, capped by the broadcast limit.

    Up to ``CELLS_PER_FIT`` centroids are fitted directly to ``sample``. Beyond that, ``sample``
    only defines coarse clusters, and tasks fit each cluster's share of the centroids to a second
    sample that grows with ``n_cells``.
    """
    points = clustering_features(sample, cosine)
    n_cells = min(n_cells, BROADCAST_BYTES // points[0].nbytes)
    if n_cells <= CELLS_PER_FIT:
        return _k_means(points, n_cells)
    coarse_centroids = _k_means(points, math.ceil(math.sqrt(n_cells)))
    sampled = place(
        _sample_by_hash(vectors, n_cells * SAMPLE_PER_CELL / n_vectors),
        coarse_centroids,
        cosine,
    )
    cells_per_vector = n_cells / sampled.sizes.sum()

    def fit_group_centroids(group: pa.Table) -> pa.Table:
        shuffled = group.sort_by([("draw", "ascending"), ("id", "ascending")])
        group_points = clustering_features(to_matrix(shuffled["features"]), cosine)
        centroids = _k_means(
            group_points, math.ceil(len(group_points) * cells_per_vector)
        )
        return pa.table({"centre": from_matrix(centroids)})

    # Salt oversized coarse clusters so that each fit stays small enough for one task.
    n_salts = lit((1 + sampled.sizes // (CELLS_PER_FIT * SAMPLE_PER_CELL)).tolist())
    salted = sampled.rows.withColumn("piece", pmod(F.hash("id"), n_salts[col("cell")]))
    salted = salted.repartition(
        shuffle_partition_count(vectors.sparkSession), "cell", "piece"
    )
    fitted = salted.groupBy("cell", "piece").applyInArrow(
        fit_group_centroids, "centre array<double>"
    )
    return np.unique(to_matrix(fitted.toArrow()["centre"]), axis=0)


def _k_means(sample: np.ndarray, n_cells: int) -> np.ndarray:
    centroids = np.unique(sample[:n_cells], axis=0)
    for _ in range(_FITTING_PASSES):
        cell_ids = nearest_centroid(sample, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, cell_ids, sample)
        sizes = np.bincount(cell_ids, minlength=len(centroids))
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def centroid_scores(matrix: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Score each vector against each centroid; higher means closer in Euclidean distance."""
    return matrix @ centroids.T - 0.5 * np.square(centroids).sum(axis=1)


def nearest_centroid(matrix: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each vector."""
    chunks = split_into_chunks(matrix, len(centroids))
    return np.concatenate(
        [centroid_scores(chunk, centroids).argmax(axis=1) for chunk in chunks]
    )


def split_into_chunks(values: np.ndarray, n_cells: int) -> list[np.ndarray]:
    """Split rows into contiguous chunks small enough to score against all centroids at once."""
    chunk_size = min(_ROWS_AT_ONCE, math.ceil(_SCORES_AT_ONCE / n_cells))
    return np.array_split(values, math.ceil(len(values) / chunk_size))


def locate(centroids: np.ndarray, cosine: bool) -> Column:
    """Return a struct of the ``cell``, ``angle`` to its centroid and ``length`` of ``features``."""

    @arrow_udf("cell int, angle double, length double")
    def assign_cell(features: pa.Array) -> pa.Array:
        matrix = to_matrix(features)
        cell_ids = nearest_centroid(clustering_features(matrix, cosine), centroids)
        cosines = (
            normalize_rows(matrix)
            * normalize_rows(centroids[cell_ids, : matrix.shape[1]])
        ).sum(axis=1)
        columns = {
            "cell": cell_ids.astype(np.int32),
            "angle": np.arccos(cosines.clip(-1, 1)),
            "length": (
                np.ones(len(matrix)) if cosine else np.linalg.norm(matrix, axis=1)
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    return assign_cell("features")


def place(
    vectors: DataFrame, centroids: np.ndarray, cosine: bool
) -> PartitionedVectors:
    """Assign each vector to the cell of its nearest centroid, adding the fields of ``locate``."""
    assigned = vectors.withColumn("at", locate(centroids, cosine)).select(
        *vectors.columns, "at.*"
    )
    return with_cell_sizes(materialize(assigned), len(centroids))


def route_queries(
    queries: DataFrame,
    n_cells: int,
    select_cells: Callable[..., np.ndarray],
    *columns: str,
) -> PartitionedVectors:
    """Replicate each query to the cells it needs to probe.

    ``select_cells`` takes a query matrix and the values of the extra ``columns``, and returns a
    boolean mask with one row per query and one column per cell.
    """

    @arrow_udf("array<int>")
    def get_probe_cells(*inputs: pa.Array) -> pa.Array:
        arrays = [to_matrix(inputs[0]), *(column.to_numpy() for column in inputs[1:])]
        chunks = zip(*(split_into_chunks(values, n_cells) for values in arrays))
        return pa.concat_arrays(
            [_mask_to_index_lists(select_cells(*chunk)) for chunk in chunks]
        )

    routed = materialize(
        queries.withColumn("cells", get_probe_cells("features", *columns))
    )
    return with_cell_sizes(
        routed.selectExpr(*queries.columns, "explode(cells) AS cell"), n_cells
    )


def _mask_to_index_lists(mask: np.ndarray) -> pa.ListArray:
    offsets = np.r_[0, np.cumsum(mask.sum(axis=1))].astype(np.int32)
    return pa.ListArray.from_arrays(offsets, mask.nonzero()[1].astype(np.int32))


def with_cell_sizes(df: DataFrame, n_cells: int) -> PartitionedVectors:
    """Attach per-cell row counts to a DataFrame that already has a ``cell`` column."""
    sizes = np.zeros(n_cells, dtype=np.int64)
    for cell, size in df.groupBy("cell").count().collect():
        sizes[cell] = size
    return PartitionedVectors(df, sizes)
