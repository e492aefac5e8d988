"""Prune most of a tile's items for each query, with no false negatives.

Items are centred and whitened, and queries get the matching transform, which preserves each
query's item ranking. Both are sketched as their projection onto the queries' top principal axes
plus the residual norm. The dot product of two sketches is an upper bound on that of the vectors.

Queries in a block have similar sketches. Items are sorted once per block by how far a query must
deviate from the block centroid for them to qualify, so each query scans only a short prefix.
"""

import math
from collections.abc import Iterable

import numpy as np

from reelrank.functions.vectors import normalize_rows

_MAX_AXES = 15
# Sketches keep an axis if its query energy is at least this fraction of the mean across axes.
_MAIN_ENERGY_RATIO = 0.25
# Whitening floors the item energy on each axis at this fraction of the maximum.
_MIN_ENERGY_RATIO = 1e-4
_ROW_BATCH_SIZE = 1_024
# Tolerances well above the float32 and float64 rounding error of a dot product of unit vectors.
_MARGIN, _FINE_MARGIN = 1e-4, 1e-12
# Cosines are quantized to bytes for sorting, with this many steps from zero to one.
_QUANTIZATION_SCALE = 126
# Outside this range, norms and their products may be inaccurate.
_SHORTEST, _LONGEST = 1e-100, 1e100


class Screen:
    """Pruning index over a tile's items: whitened, scaled to at most unit norm, and sketched."""

    def __init__(self, queries: np.ndarray, items: np.ndarray):
        self._scale = _row_norms(items).max()
        self._middle = items.mean(axis=0)
        energy, axes = _principal_axes(map(self._centred, _split_batches(items)))
        stddevs = np.sqrt(
            energy.clip(_MIN_ENERGY_RATIO * energy.max()) / len(items)
        ).clip(_FINE_MARGIN)
        query_transform = axes * stddevs
        item_transform = axes / stddevs
        energy, axes = _principal_axes(
            _transform_and_normalize(batch, query_transform)
            for batch in _split_batches(queries)
        )
        self._n_main = min(
            np.count_nonzero(energy >= _MAIN_ENERGY_RATIO * energy.mean()), _MAX_AXES
        )
        self._items = np.empty(items.shape, np.float32)
        item_transform = item_transform @ axes
        for whitened, batch in zip(_split_batches(self._items), _split_batches(items)):
            whitened[:] = self._centred(batch) @ item_transform
        self._spread = 1 / max(float(_row_norms(self._items).max()), 1.0)
        self._items *= self._spread
        self._for_queries = query_transform @ axes / self._spread
        sketches = self._sketch(self._items)
        self._main = np.ascontiguousarray(sketches[:, :-1].T)
        self._mean_rest = float(sketches[:, -1].mean())
        sketches[:, -1] -= self._mean_rest
        # Append a constant dimension so that the dot product can include a query's threshold.
        augmented = np.column_stack(
            [sketches, np.full(len(items), self._spread, np.float32)]
        )
        self._lifted = np.ascontiguousarray(augmented.T / _row_norms(augmented))

    @staticmethod
    def suits(queries: np.ndarray, items: np.ndarray) -> bool:
        """Return whether the vector norms are in the range where the bounds hold."""
        norms = np.append(_row_norms(queries), _row_norms(items).max())
        return bool(((_SHORTEST < norms) & (norms < _LONGEST)).all())

    def order(self, queries: np.ndarray, block_size: int) -> np.ndarray:
        """Return query indices ordered so that the queries in each block have similar directions."""
        directions = (
            _transform_and_normalize(batch, self._for_queries)
            for batch in _split_batches(queries)
        )
        sketches = np.vstack(
            [self._with_cuts(batch, 0).astype(np.float32) for batch in directions]
        )
        pending, blocks = [np.arange(len(queries))], []
        while pending:
            rows = pending.pop()
            if len(rows) <= block_size:
                blocks.append(rows)
                continue
            centred = sketches[rows] - sketches[rows].mean(axis=0)
            rows = rows[
                (centred @ _principal_axes([centred])[1][:, -1]).argsort(kind="stable")
            ]
            midpoint = math.ceil(len(rows) / block_size) // 2 * block_size
            pending += [rows[midpoint:], rows[:midpoint]]
        return np.concatenate(blocks)

    def promising(self, block: np.ndarray, count: int) -> np.ndarray:
        """Return sorted indices of the block's top ``count`` items, scored on the sketch axes."""
        centroid = self._sketch(
            _transform_and_normalize(block, self._for_queries)
        ).mean(axis=0)
        scores = centroid[:-1].astype(np.float32) @ self._main
        sample = scores[:: math.isqrt(len(scores) // count)]
        candidates = np.flatnonzero(scores >= np.partition(sample, -count)[-count])
        return np.sort(candidates[scores[candidates].argpartition(-count)[-count:]])

    def passing(self, block: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return sorted indices of items that may meet the threshold of any query in the block."""
        transformed = normalize_rows(block) @ self._for_queries
        gaps = (thresholds - block @ self._middle) / _row_norms(
            block
        ) / self._scale - _FINE_MARGIN
        directions = normalize_rows(transformed)
        thresholds = (gaps / _row_norms(transformed)).clip(-2, 2) - _MARGIN
        candidates, scan_depths = self._within_bound(directions, thresholds)
        rows = np.argsort(-scan_depths)
        matches = [candidates[:0]]
        directions = directions[rows].astype(np.float32)
        thresholds = thresholds[rows].astype(np.float32)
        for batch_idx, batch in enumerate(_split_batches(candidates)):
            n_active = np.count_nonzero(scan_depths > batch_idx * _ROW_BATCH_SIZE)
            scores = directions[:n_active] @ self._items.take(batch, axis=0).T
            hit_rows = np.flatnonzero(scores.max(axis=1) >= thresholds[:n_active])
            matches.append(
                batch[(scores[hit_rows] >= thresholds[hit_rows, None]).any(axis=0)]
            )
        return np.sort(np.concatenate(matches))

    def _within_bound(
        self, directions: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate items and, per query, the prefix length that may meet its threshold.

        A qualifying item lies within 90 degrees of the query, so its angle to the block centroid is
        at most 90 degrees plus the angle between the query and the centroid.
        """
        augmented = normalize_rows(self._with_cuts(directions, thresholds))
        centroid = normalize_rows(augmented.mean(axis=0, keepdims=True))[0]
        min_cosines = -np.sqrt(1 - (augmented @ centroid).clip(0, 1) ** 2) - _MARGIN
        cosines = centroid.astype(np.float32) @ self._lifted
        candidates = np.flatnonzero(cosines >= float(min_cosines.min()))
        quantized = _quantize_cosines(cosines[candidates])
        order = quantized.argsort(kind="stable")
        return candidates[order], np.searchsorted(
            quantized[order], _quantize_cosines(min_cosines), side="right"
        )

    def _with_cuts(
        self, directions: np.ndarray, thresholds: np.ndarray | float
    ) -> np.ndarray:
        """Build sketches whose dot product with an augmented item is the bound minus the threshold."""
        sketches = self._sketch(directions)
        bias = sketches[:, -1] * self._mean_rest - thresholds
        return np.column_stack([sketches, bias / self._spread])

    def _sketch(self, matrix: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [matrix[:, -self._n_main :], _row_norms(matrix[:, : -self._n_main])]
        )

    def _centred(self, items: np.ndarray) -> np.ndarray:
        return (items - self._middle) / self._scale


def _transform_and_normalize(queries: np.ndarray, transform: np.ndarray) -> np.ndarray:
    transformed = queries @ transform
    return transformed / _row_norms(transformed)[:, None]


def _principal_axes(batches: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the Gram matrix's ascending eigenvalues (energy per axis) and their eigenvectors."""
    return np.linalg.eigh(sum(batch.T @ batch for batch in batches))


def _quantize_cosines(cosines: np.ndarray) -> np.ndarray:
    return (_QUANTIZATION_SCALE + 1 - _QUANTIZATION_SCALE * cosines).astype(np.uint8)


def _row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", matrix, matrix))


def _split_batches(values: np.ndarray) -> list[np.ndarray]:
    return [
        values[start : start + _ROW_BATCH_SIZE]
        for start in range(0, len(values), _ROW_BATCH_SIZE)
    ]
