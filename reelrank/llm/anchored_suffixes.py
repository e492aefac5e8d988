"""Use minimizers to sample a small set of suffixes that still finds every repeated window.

Each window has a content-defined *anchor*: the position whose next bytes have the lowest hash, among
those with at least ``depth`` bytes left in the window. Identical windows therefore have the same
anchor. Adjacent windows usually share an anchor, and together they form a *segment*. Its sort key is
the suffix from the anchor to the segment's end, then the bytes before the anchor and their count.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from reelrank.llm.batches import counts_to_offsets
from reelrank.llm.suffix_runs import Location

# Width of a key's trailing length field, which holds the number of bytes before the anchor.
COUNT_BYTES = 2

# Bytes of text per anchor computation; longer texts are split into overlapping parts.
_CHUNK_BYTES = 1 << 16
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_LOW_HALF = np.uint64(0xFFFFFFFF)


def anchored_keys(
    batches: Iterable[pa.RecordBatch], window: int, depth: int
) -> Iterator[tuple[list[bytes], list[Location]]]:
    """Yield chunks of segment keys and locations for ``doc_id, start, text`` rows, in input order."""
    parts, n_bytes = [], 0
    for batch in batches:
        locations = zip(batch["doc_id"].to_pylist(), batch["start"].to_pylist())
        for (doc_id, start), value in zip(locations, batch["text"]):
            text = value.as_py()
            for offset in range(0, len(text) - window + 1, _CHUNK_BYTES):
                part = text[offset : offset + _CHUNK_BYTES + window - 1]
                parts.append((doc_id, start + offset, part))
                n_bytes += len(part)
                if n_bytes >= _CHUNK_BYTES:
                    yield _chunk_keys(parts, window, depth)
                    parts, n_bytes = [], 0
    if parts:
        yield _chunk_keys(parts, window, depth)


def decode_key(key: bytes) -> bytes:
    """Reconstruct a segment's text from its sort key."""
    split = len(key) - COUNT_BYTES - int.from_bytes(key[-COUNT_BYTES:], "big")
    return key[split:-COUNT_BYTES] + key[:split]


def _chunk_keys(
    parts: list[tuple[int, int, bytes]], window: int, depth: int
) -> tuple[list[bytes], list[Location]]:
    doc_ids, starts, texts = zip(*parts)
    data = b"".join(texts)
    lengths = np.fromiter(map(len, texts), np.int64)
    offsets = counts_to_offsets(lengths)
    windows = np.flatnonzero(
        np.repeat(offsets[1:], lengths) - np.arange(len(data)) >= window
    )
    anchors = _anchors(data, window, depth)[windows]

    first_idx = np.flatnonzero(np.diff(anchors, prepend=-1))
    begins = windows[first_idx]
    ends = np.append(windows[first_idx[1:] - 1], windows[-1]) + window
    keys = [
        data[anchor:end]
        + data[begin:anchor]
        + (anchor - begin).to_bytes(COUNT_BYTES, "big")
        for begin, anchor, end in zip(
            begins.tolist(), anchors[first_idx].tolist(), ends.tolist()
        )
    ]
    part_idx = np.searchsorted(offsets, begins, "right") - 1
    doc_offsets = np.array(starts)[part_idx] + begins - offsets[part_idx]
    return keys, list(zip(np.array(doc_ids, object)[part_idx], doc_offsets.tolist()))


def _anchors(data: bytes, window: int, depth: int) -> np.ndarray:
    """Compute each window's anchor as a sliding minimum over (hash, position)."""
    next_bytes = np.ndarray(len(data), "<u8", data + bytes(7), strides=1)
    hashes = (next_bytes << np.uint64(8 * max(8 - depth, 0))) * _HASH_MULTIPLIER
    minima = hashes & ~_LOW_HALF | np.arange(len(data), dtype=np.uint64)
    n_covered, n_candidates = 1, window - depth + 1
    while n_covered < n_candidates:
        shift = min(n_covered, n_candidates - n_covered)
        minima = np.minimum(minima[:-shift], minima[shift:])
        n_covered += shift
    return (minima & _LOW_HALF).view(np.int64)
