"""Front coding and longest common prefix (LCP) aware merging for sorted runs of suffixes.

See Bingmann, Sanders and Schimek, "Communication-efficient string sorting", IPDPS 2020.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import zstandard

# A suffix's document id and byte offset within that document.
Location = tuple[int, int]
# A key, the byte length of its LCP with the previous key, and its location.
Entry = tuple[bytes, int, Location]

# Marks an exhausted run. Its LCP is lower than any key's, so it loses every comparison.
_END_SENTINEL = (b"", -1, None)


def pack_numbers(columns: np.ndarray) -> bytes:
    """Byte-shuffle and compress an integer matrix, since the high bytes rarely vary."""
    planes = np.ascontiguousarray(columns, "<i8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(planes.tobytes(), 1)


def unpack_numbers(packed: bytes, n_columns: int) -> np.ndarray:
    """Decompress an integer matrix written by ``pack_numbers``."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return planes.T.copy().view("<i8").reshape(n_columns, -1)


def front_code(
    keys: Sequence[bytes], locations: Sequence[Location]
) -> tuple[bytes, bytes]:
    """Encode sorted ``keys`` as metadata and tails: each key minus its LCP with the previous key."""
    lengths = np.fromiter(map(len, keys), np.int64, len(keys))
    matrix = (
        np.array(keys, f"S{lengths.max() + 1}").view(np.uint8).reshape(len(keys), -1)
    )
    mismatches = matrix[1:] != matrix[:-1]
    mismatches[np.arange(len(mismatches)), np.minimum(lengths[1:], lengths[:-1])] = True
    lcps = np.append(0, mismatches.argmax(axis=1))
    tails = b"".join([key[lcp:] for key, lcp in zip(keys, lcps.tolist())])
    metadata = np.array([lcps, lengths - lcps, *zip(*locations)])
    return pack_numbers(metadata), zstandard.compress(tails, 1)


def read_run(metadata: bytes, tails: bytes) -> Iterator[Entry]:
    """Yield the entries of a run encoded by ``front_code``."""
    tails = zstandard.decompress(tails)
    key = b""
    start = 0
    for lcp, length, doc_id, offset in zip(
        *map(memoryview, unpack_numbers(metadata, 4))
    ):
        key = key[:lcp] + tails[start : start + length]
        start += length
        yield key, lcp, (doc_id, offset)


def merge_runs(runs: Sequence[Iterator[Entry]]) -> Iterator[Entry]:
    """Merge one or more sorted runs of non-empty keys with a loser tree.

    Each node stores the losing run and its key's LCP with the winner. Along the previous winner's
    path, all LCPs are relative to the same key, so the longer LCP wins without a key comparison.
    Bytes are compared only on ties, starting after the common prefix.
    """
    n_runs = len(runs)
    # Every run starts with an empty placeholder key, so any initial tournament is valid.
    keys, locations = [b""] * n_runs, [None] * n_runs
    winners = [0] * n_runs + list(range(n_runs))
    losers = [0] * n_runs
    loser_lcps = [0] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = winners[2 * node], winners[2 * node + 1]
    run = winners[1]

    while True:
        keys[run], lcp, locations[run] = next(runs[run], _END_SENTINEL)
        node = (run + n_runs) >> 1
        while node:
            if loser_lcps[node] > lcp:
                run, losers[node], lcp, loser_lcps[node] = (
                    losers[node],
                    run,
                    loser_lcps[node],
                    lcp,
                )
            elif loser_lcps[node] == lcp >= 0:
                key = keys[run]
                other_key = keys[losers[node]]
                offset = lcp
                try:
                    while key[offset] == other_key[offset]:
                        offset += 1
                    should_swap = other_key[offset] < key[offset]
                except IndexError:
                    should_swap = len(other_key) < len(key)
                loser_lcps[node] = offset
                if should_swap:
                    run, losers[node] = losers[node], run
            node >>= 1
        if lcp < 0:
            return
        if keys[run]:
            yield keys[run], lcp, locations[run]
