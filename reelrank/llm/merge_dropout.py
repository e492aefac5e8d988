"""SentencePiece BPE merging with deterministic dropout based on a keyed hash.

Each word has a priority queue of the adjacent pairs that form a piece, ordered by best score and
then leftmost position. The top pair is popped and merged, unless its hash selects it for dropout.
See Provilkov et al., "BPE-Dropout: Simple and effective subword regularization", ACL 2020.
"""

import heapq
from typing import NamedTuple

import numpy as np
import pandas as pd

from reelrank.llm.batches import GOLDEN_GAMMA, splitmix64_mix

# Sentinel for a position that has been merged into the preceding symbol.
ABSORBED = -1

# Words longer than this use a heap. The rest use a linear scan, vectorized across the batch.
_LONGEST_SCANNED = 128
_NO_CANDIDATE = np.iinfo(np.int64).max
_POSITION_MASK = 0xFFFFFFFF


class Merges(NamedTuple):
    """Lookup from packed piece id pairs, ``left << 32 | right``, to the merged piece and rank."""

    pairs: pd.Index
    pieces: np.ndarray
    ranks: np.ndarray


def merge_words(
    symbols: np.ndarray,
    starts_word: np.ndarray,
    keys: np.ndarray,
    merges: Merges,
    dropout: float,
) -> np.ndarray:
    """Apply BPE merges within each word.

    Each piece is stored at its first position, and its other positions are set to ``ABSORBED``.
    ``keys`` holds one hash key per position. A candidate merge is skipped with probability
    ``dropout``, based on a hash of the key at the pair's boundary and the merged piece id.
    """
    state = _WordMergeState(symbols, starts_word, keys, merges, dropout)
    starts = np.flatnonzero(state.starts_word)
    spans = np.column_stack([starts[:-1], starts[1:]])
    lengths = np.diff(starts)
    state.propose(np.arange(len(symbols)))
    _merge_by_scan(state, spans[(lengths > 1) & (lengths <= _LONGEST_SCANNED)])
    _merge_by_heap(state, spans[lengths > _LONGEST_SCANNED])
    return state.symbols


class _WordMergeState:
    """Linked lists of symbols. Position ``p`` holds the candidate merge with its predecessor."""

    def __init__(
        self,
        symbols: np.ndarray,
        starts_word: np.ndarray,
        keys: np.ndarray,
        merges: Merges,
        dropout: float,
    ):
        self.symbols = symbols.astype(np.int64)
        self.starts_word = np.append(starts_word, True)
        self.agenda = np.full(len(symbols) + 1, _NO_CANDIDATE)
        self._before = np.arange(-1, len(symbols))
        self._after = np.arange(1, len(symbols) + 2)
        self._formed = np.zeros(len(symbols), np.int64)
        self._keys, self._merges = keys, merges
        self._skip_below = round(dropout * 2**32)

    def propose(self, positions: np.ndarray) -> np.ndarray:
        """Recompute the candidate merges at ``positions`` and return their queue entries."""
        pos = positions[~self.starts_word[positions]]
        pairs = self.symbols[self._before[pos]] << 32 | self.symbols[pos]
        merge_idx = self._merges.pairs.get_indexer(pairs)
        entries = np.where(
            merge_idx < 0, _NO_CANDIDATE, self._merges.ranks[merge_idx] << 32 | pos
        )
        self._formed[pos], self.agenda[pos] = self._merges.pieces[merge_idx], entries
        return entries

    def process(self, entries: np.ndarray) -> np.ndarray:
        """Dequeue ``entries`` (at most one per word), merge with dropout, and return new entries."""
        pos = entries & _POSITION_MASK
        self.agenda[pos] = _NO_CANDIDATE
        hashes = (
            splitmix64_mix(
                self._keys[pos] + self._formed[pos].view(np.uint64) * GOLDEN_GAMMA
            )
            >> 32
        )
        pos = pos[hashes >= self._skip_below]
        left, right = self._before[pos], self._after[pos]
        self.symbols[left], self.symbols[pos] = self._formed[pos], ABSORBED
        self._after[left], self._before[right] = right, left
        return self.propose(np.concatenate([left, right]))


def _merge_by_scan(state: _WordMergeState, spans: np.ndarray) -> None:
    while len(spans):
        top_entries = np.minimum.reduceat(
            state.agenda[: spans[-1, 1] + 1], spans.ravel()
        )[::2]
        has_candidate = top_entries != _NO_CANDIDATE
        spans = spans[has_candidate]
        state.process(top_entries[has_candidate])


def _merge_by_heap(state: _WordMergeState, spans: np.ndarray) -> None:
    def pop_valid_entry(heap: list[int]) -> int:
        while heap:
            entry = heapq.heappop(heap)
            if entry == _NO_CANDIDATE or state.agenda[entry & _POSITION_MASK] == entry:
                return entry
        return _NO_CANDIDATE

    starts = spans[:, 0].copy()
    active = heaps = [
        np.sort(state.agenda[start:stop]).tolist() for start, stop in spans
    ]
    while active:
        top_entries = np.array([pop_valid_entry(heap) for heap in active])
        has_candidate = top_entries != _NO_CANDIDATE
        active = [
            heap for heap, is_active in zip(active, has_candidate.tolist()) if is_active
        ]
        new_entries = state.process(top_entries[has_candidate])
        new_entries = new_entries[new_entries != _NO_CANDIDATE]
        word_indices = starts.searchsorted(new_entries & _POSITION_MASK, "right") - 1
        for word_idx, entry in zip(word_indices.tolist(), new_entries.tolist()):
            heapq.heappush(heaps[word_idx], entry)
