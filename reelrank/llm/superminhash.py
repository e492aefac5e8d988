"""Word shingling, SuperMinHash signatures and LSH banding.

See Ertl, "SuperMinHash - A New Minwise Hashing Algorithm for Jaccard Similarity Estimation", 2017.
"""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

from reelrank.llm.batches import GOLDEN_GAMMA, splitmix64_mix

# Maximum false negative probability for a pair at the similarity threshold, used to size bands.
MISS_CHANCE = 1e-6

# Maximum number of elements whose permutations are held in memory at once.
_ELEMENTS_AT_ONCE = 1 << 16
_EMPTY_SLOT = np.iinfo(np.uint64).max


def shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct ``width``-word shingles. Shorter text has one, and empty text has none."""
    words = text.lower().split()
    return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the text's ``shingles``."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    if not len(word_hashes):
        return word_hashes
    hashes = word_hashes
    for shift in range(1, min(width, len(word_hashes))):
        hashes = hashes[:-1] * GOLDEN_GAMMA + word_hashes[shift:]
    hashes = np.sort(hashes)
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def compute_signatures(hash_sets: Sequence[np.ndarray], size: int) -> np.ndarray:
    """Compute one signature row of ``size`` slots for each set of hashes.

    Each element draws its own permutation of the slots. Its candidate value for the slot at rank
    ``j`` is ``j`` plus a random fraction. Each slot stores its minimum in 32.32 fixed point. An
    element has only one low value, so slots are anti-correlated, which reduces estimator variance.
    """
    signatures = np.full((len(hash_sets), size), _EMPTY_SLOT)
    set_indices = np.repeat(
        np.arange(len(hash_sets)), [len(elements) for elements in hash_sets]
    )
    seeds = np.concatenate(hash_sets)
    for start in range(0, len(seeds), _ELEMENTS_AT_ONCE):
        chunk = slice(start, start + _ELEMENTS_AT_ONCE)
        _update_signature_slots(signatures, set_indices[chunk], seeds[chunk])
    return signatures


def _update_signature_slots(
    signatures: np.ndarray, set_indices: np.ndarray, seeds: np.ndarray
) -> None:
    """Update slots in place with a Fisher-Yates shuffle, stopping per set once none can decrease."""
    size = signatures.shape[1]
    permutations = np.tile(np.arange(size, dtype=np.min_scalar_type(size)), len(seeds))
    offsets = np.arange(len(seeds)) * size
    for rank in range(size):
        seeds = seeds + GOLDEN_GAMMA
        random_bits = splitmix64_mix(seeds)
        swap_indices = (
            offsets
            + rank
            + ((random_bits >> 32) * (size - rank) >> 32).astype(np.int64)
        )
        candidates = np.uint64(rank << 32) | random_bits & 0xFFFFFFFF
        np.minimum.at(
            signatures.ravel(),
            set_indices * size + permutations[swap_indices],
            candidates,
        )
        permutations[swap_indices] = permutations[offsets + rank]

        max_ranks = signatures[set_indices[0] : set_indices[-1] + 1].max(axis=1) >> 32
        is_active = max_ranks[set_indices - set_indices[0]] > rank
        if not is_active.any():
            return
        set_indices = set_indices[is_active]
        seeds = seeds[is_active]
        offsets = offsets[is_active]


def rows_per_band(size: int, similarity: float) -> int:
    """Return the largest band size that meets ``MISS_CHANCE`` at ``similarity``, or 1 if none does."""
    valid_sizes = (
        r
        for r in range(1, size + 1)
        if (1 - similarity**r) ** (size // r) <= MISS_CHANCE
    )
    return max(valid_sizes, default=1)


def band_keys(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Hash every ``band_size`` slots of each signature into a signed 64-bit key."""
    n_bands = signatures.shape[1] // band_size
    keys = splitmix64_mix(np.arange(1, n_bands + 1, dtype=np.uint64))
    for row in range(band_size):
        keys = splitmix64_mix(
            keys + signatures[:, row : n_bands * band_size : band_size]
        )
    return keys.view(np.int64)
