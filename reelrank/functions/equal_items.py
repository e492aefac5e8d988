"""Deduplicate the item vectors in a tile, so that each distinct vector is scored only once.

Excluded pairs are a 2 x N array, with query indices in the first row and item indices in the second.
"""

import numpy as np

from reelrank.functions.scores import DECIMALS

# Below this many items per distinct vector, deduplication costs more than it saves.
_MIN_DEDUP_RATIO = 2
_ROW_BATCH_SIZE = 4_096


class EqualItems:
    """Groups of items with identical vectors.

    Attributes:
        firsts: The index of the first item in each group.
    """

    def __init__(self, members: np.ndarray, is_group_start: np.ndarray):
        self._members = members
        self._starts = np.flatnonzero(is_group_start)
        self._sizes = np.diff(self._starts, append=len(members))
        self._group_of = np.empty_like(members)
        self._group_of[members] = np.cumsum(is_group_start) - 1
        self.firsts = members[self._starts]

    @classmethod
    def among(cls, items: np.ndarray) -> "EqualItems | None":
        """Group identical rows of ``items``, or return None if there are too few duplicates."""
        fingerprints = np.einsum(
            "ij,j->i", items, np.random.default_rng(0).random(items.shape[1])
        )
        members = fingerprints.argsort(kind="stable")
        is_group_start = np.ones(len(items), bool)
        for start in range(0, len(items), _ROW_BATCH_SIZE):
            batch = items[members[start : start + _ROW_BATCH_SIZE + 1]]
            is_group_start[start + 1 : start + len(batch)] = (
                batch[1:] != batch[:-1]
            ).any(axis=1)
        should_deduplicate = is_group_start.sum() * _MIN_DEDUP_RATIO <= len(items)
        return cls(members, is_group_start) if should_deduplicate else None

    def wholly_barred(self, excluded: np.ndarray) -> np.ndarray:
        """Return the (query, group) pairs for which every item in the group is ``excluded``."""
        row, item = np.divmod(np.unique(self._keys(*excluded)), len(self._members))
        pair_keys, counts = np.unique(
            self._keys(row, self._group_of[item]), return_counts=True
        )
        row, group = np.divmod(pair_keys, len(self._members))
        return np.stack([row, group])[:, counts == self._sizes[group]]

    def opened(
        self,
        row: np.ndarray,
        group: np.ndarray,
        score: np.ndarray,
        excluded: np.ndarray,
        limit: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expand scored groups into each row's top-k candidate items, sorted by row and item."""
        rounded = score.round(DECIMALS)
        order = np.lexsort((-rounded, row))
        row = row[order]
        group = group[order]
        score = score[order]
        rounded = rounded[order]
        n_needed = (
            limit + np.bincount(excluded[0], minlength=row.max(initial=0) + 1)[row]
        )
        sizes = self._sizes[group]
        offsets = np.cumsum(sizes) - sizes
        # Expand tied groups together, because ties go to the lowest item index across groups.
        is_tie_start = np.ones(len(row), bool)
        is_tie_start[1:] = (row[1:] != row[:-1]) | (rounded[1:] != rounded[:-1])
        n_higher = (
            np.maximum.accumulate(offsets * is_tie_start)
            - offsets[np.searchsorted(row, row)]
        )
        n_selected = (n_needed - n_higher).clip(0, sizes)
        source_idx = np.repeat(np.arange(len(row)), n_selected)
        position = (
            np.arange(len(source_idx))
            - (np.cumsum(n_selected) - n_selected)[source_idx]
        )
        item = self._members[self._starts[group[source_idx]] + position]
        pair_keys = self._keys(row[source_idx], item)
        allowed = np.flatnonzero(~np.isin(pair_keys, self._keys(*excluded)))
        allowed = allowed[pair_keys[allowed].argsort()]
        return row[source_idx[allowed]], item[allowed], score[source_idx[allowed]]

    def _keys(self, row: np.ndarray, column: np.ndarray) -> np.ndarray:
        return row.astype(np.int64) * len(self._members) + column
