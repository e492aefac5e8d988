"""Dense vector helpers for Spark columns and for NumPy matrices inside Arrow tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

ArrowColumn = pa.Array | pa.ChunkedArray

_MAX_UNROLLED_DIM = 128
_RUN_LENGTH = 10
_PAIR_BATCH_SIZE = 1_024
_COLUMN_BATCH_SIZE = 8


def is_valid_vector(col_name: str, dim: int) -> Column:
    """Check that a vector has exactly ``dim`` finite elements. A null element yields null."""
    finite_checks = (
        f"NOT array_contains({col_name}, double('{value}'))"
        for value in ("NaN", "Inf", "-Inf")
    )
    return F.expr(" AND ".join([f"size({col_name}) = {dim}", *finite_checks]))


def is_nonzero_vector(col_name: str) -> Column:
    """Check that a vector has at least one nonzero element."""
    return F.expr(f"array_max({col_name}) > 0 OR array_min({col_name}) < 0")


def dot(left: str, right: str, dim: int) -> Column:
    """Compute the dot product of two vector columns of dimension ``dim``."""
    if dim > _MAX_UNROLLED_DIM:
        return F.expr(
            f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (s, x) -> s + x)"
        )
    products = [f"{left}[{index}] * {right}[{index}]" for index in range(dim)]
    partial_sums = (
        " + ".join(products[i : i + _RUN_LENGTH]) for i in range(0, dim, _RUN_LENGTH)
    )
    # One long sum generates a method too large for the JVM to compile. Repeating each partial sum
    # makes subexpression elimination give it its own method, several times faster than `aggregate`.
    return F.expr(" + ".join(f"greatest({expr}, {expr})" for expr in partial_sums))


def to_matrix(column: ArrowColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)


class VectorBuffer:
    """Accumulates batches of ids and vectors without making a second full copy."""

    def __init__(self) -> None:
        self._ids, self._values = bytearray(), bytearray()

    def __len__(self) -> int:
        return len(self._ids) // np.dtype(np.int64).itemsize

    def add(self, ids: pa.Array, features: pa.Array) -> None:
        """Append vectors, given as lists or as packed doubles."""
        self._ids += ids.cast(pa.int64()).to_numpy().data
        if pa.types.is_nested(features.type):
            self._values += features.flatten().cast(pa.float64()).to_numpy(False).data
        else:
            self._values += b"".join(features.to_numpy(zero_copy_only=False))

    def arrays(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids in insertion order and a matrix with one row per id."""
        matrix = np.frombuffer(self._values).reshape(len(self), -1 if len(self) else 0)
        return np.frombuffer(self._ids, np.int64), matrix

    def by_id(self) -> tuple[np.ndarray, np.ndarray]:
        """Sort the buffer in place by id, and return the ids and the matrix."""
        ids, matrix = self.arrays()
        order = ids.argsort(kind="stable")
        ids[:] = ids[order]
        for start in range(0, matrix.shape[1], _COLUMN_BATCH_SIZE):
            columns = slice(start, start + _COLUMN_BATCH_SIZE)
            matrix[:, columns] = matrix[order, columns]
        return ids, matrix


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def paired_dots(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute dot products of the given row pairs. Unlike matmul, this is bitwise symmetric."""
    batches = (
        slice(i, i + _PAIR_BATCH_SIZE)
        for i in range(0, len(left_rows), _PAIR_BATCH_SIZE)
    )
    return np.concatenate(
        [
            (left[left_rows[batch]] * right[right_rows[batch]]).sum(1)
            for batch in batches
        ]
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, avoiding overflow and underflow. Zero rows stay zero."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1.0)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1.0)
