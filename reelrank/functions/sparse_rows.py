"""A minimal sparse matrix for scoring tiles inside Arrow tasks."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Number of shared terms per dense matrix multiplication.
_TERM_BATCH_SIZE = 512


@dataclass(frozen=True)
class SparseRows:
    """``n_rows`` vectors in COO format: parallel row, term and weight arrays, sorted by row."""

    n_rows: int
    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, column: pa.ChunkedArray) -> "SparseRows":
        """Build a matrix with one row per list of ``term, weight`` structs."""
        lists = column.combine_chunks()
        rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        return cls(
            len(lists), rows, *(field.to_numpy() for field in lists.flatten().flatten())
        )

    def __len__(self) -> int:
        return self.n_rows

    def __getitem__(self, row_slice: slice) -> "SparseRows":
        start, stop, _ = row_slice.indices(self.n_rows)
        entries = slice(*np.searchsorted(self.rows, [start, stop]))
        return SparseRows(
            stop - start,
            self.rows[entries] - start,
            self.terms[entries],
            self.weights[entries],
        )

    def products(self, other: "SparseRows") -> np.ndarray:
        """Compute the dot product of each row with each row of ``other``."""
        shared_terms = np.intersect1d(self.terms, other.terms)
        scores = np.zeros((len(self), len(other)))
        for start in range(0, len(shared_terms), _TERM_BATCH_SIZE):
            terms = shared_terms[start : start + _TERM_BATCH_SIZE]
            scores += self._dense(terms) @ other._dense(terms).T
        return scores

    def _dense(self, terms: np.ndarray) -> np.ndarray:
        columns = np.searchsorted(terms, self.terms).clip(max=len(terms) - 1)
        is_present = terms[columns] == self.terms
        matrix = np.zeros((self.n_rows, len(terms)))
        matrix[self.rows[is_present], columns[is_present]] = self.weights[is_present]
        return matrix
