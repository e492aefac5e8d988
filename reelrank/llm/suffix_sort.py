"""Duplicate substring detection using a single distributed merge sort of anchored suffixes.

Tasks sort bounded runs, partition them at sampled splitters, and shuffle the front-coded pieces. A
loser tree then merges each key range into its part of the suffix array, with longest common prefix
(LCP) lengths:

- A span whose key equals that of an earlier span is a *duplicate*.
- A span whose LCP with each neighbour is below ``depth`` bytes shares no window with any other
  span, and is dropped.
- Any other span is *unresolved*.

These rules only compare neighbours, so a splitter may fall anywhere, even among the suffixes of a
passage found in most documents. Equal keys are deduplicated at the first stage that sees both.
"""

import bisect
import functools
import itertools
import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelrank.execution import shuffle_partition_count
from reelrank.llm.anchored_suffixes import COUNT_BYTES, anchored_keys, decode_key
from reelrank.llm.suffix_runs import (
    Entry,
    Location,
    front_code,
    merge_runs,
    pack_numbers,
    read_run,
    unpack_numbers,
)

Batches = Iterator[pa.RecordBatch]

# Caps the number of splitters, which are sent to every task. Beyond it, ranges grow instead.
MAX_RANGES = 1 << 18

_SAMPLES_PER_RANGE = 32
_PIECE_SCHEMA = "task int, numbers binary, tails binary"
_PIECE_TYPES = {"task": pa.int32(), "numbers": pa.binary(), "tails": pa.binary()}
_SPAN_SCHEMA = "doc_id bigint, start bigint, length bigint, text binary"


@dataclass(frozen=True)
class SortSettings:
    """Partitioning settings for the sort. They do not affect the result.

    keys_per_task: Number of keys per sorted run, and approximate number per merged range.
    fan_out: Maximum number of pieces per run. More ranges require additional merge levels.
    """

    keys_per_task: int = 250_000
    fan_out: int = 4096


def sort_substrings(
    fragments: DataFrame,
    n_windows: int,
    window: int,
    depth: int,
    settings: SortSettings,
) -> DataFrame:
    """Return ``doc_id, start, length, text`` for duplicate spans (null text) and unresolved spans.

    ``fragments`` has columns ``doc_id, start, text`` and contains ``n_windows`` windows in total.
    When ``depth`` equals ``window``, each span is a single window and none is unresolved.
    """
    n_keys = n_windows * 2 / (window - depth + 2)
    n_ranges = max(
        shuffle_partition_count(fragments.sparkSession), n_keys / settings.keys_per_task
    )
    n_ranges = min(math.ceil(n_ranges), MAX_RANGES)
    splitters = _sample_splitters(fragments, n_windows, n_ranges, window, depth)
    n_tasks = len(splitters) + 1
    strides = [1]
    while strides[0] * settings.fan_out < n_tasks:
        strides.insert(0, strides[0] * settings.fan_out)

    def sort_runs(batches: Batches) -> Batches:
        chunks = anchored_keys(batches, window, depth)
        while any(run := _next_run(chunks, settings.keys_per_task)):
            yield _partition_run(*run, splitters, strides[0])
            del run

    def merge_level(stride: int, batches: Batches) -> Batches:
        runs, duplicates = _read_pieces(batches)
        entries = list(_deduplicate_keys(runs, duplicates))
        keys = [entry[0] for entry in entries]
        locations = [entry[2] for entry in entries]
        yield _partition_run(keys, locations, duplicates, splitters, stride)

    def merge_range(batches: Batches) -> Batches:
        runs, duplicates = _read_pieces(batches)
        unresolved = _find_unresolved_entries(
            _deduplicate_keys(runs, duplicates), splitters, depth
        )
        while chunk := list(itertools.islice(unresolved, 10_000)):
            if depth < window:
                spans = [
                    (*location, len(key) - COUNT_BYTES) for key, _, location in chunk
                ]
                yield _spans_to_batch(spans, [decode_key(key) for key, _, _ in chunk])
        yield _spans_to_batch(duplicates, [None] * len(duplicates))

    # Sorting makes the runs deterministic across task retries and puts earlier occurrences first.
    pieces = fragments.sortWithinPartitions("doc_id", "start").mapInArrow(
        sort_runs, _PIECE_SCHEMA
    )
    for stride in strides[1:]:
        merge_fn = functools.partial(merge_level, stride)
        pieces = pieces.repartitionById(n_tasks, "task").mapInArrow(
            merge_fn, _PIECE_SCHEMA
        )
    return pieces.repartitionById(n_tasks, "task").mapInArrow(merge_range, _SPAN_SCHEMA)


def _sample_splitters(
    fragments: DataFrame, n_windows: int, n_ranges: int, window: int, depth: int
) -> list[bytes]:
    """Return up to ``n_ranges - 1`` splitters that partition the keys evenly.

    Samples the keys whose span starts within one of a set of short, evenly spaced intervals.
    """
    interval = (window - depth + 2) // 2
    spacing = max(math.ceil(n_windows / (n_ranges * _SAMPLES_PER_RANGE)), interval)

    def sample_keys(batches: Batches) -> Batches:
        for keys, locations in anchored_keys(batches, window, depth):
            interval_keys = {
                key for key, (_, start) in zip(keys, locations) if 0 <= start < interval
            }
            yield pa.record_batch({"key": pa.array(interval_keys, pa.binary())})

    sample_bounds = fragments.selectExpr(
        "doc_id",
        "text",
        f"pmod(xxhash64(doc_id, start), {spacing}) - {interval - 1} AS first",
        f"length(text) - {window} AS last",
    ).filter("first <= last")
    intervals = sample_bounds.selectExpr(
        "*", f"explode(sequence(first, last, {spacing})) AS begin"
    )
    # Include enough context on both sides for the sampled spans to match those in the full text.
    excerpts = intervals.selectExpr(
        "doc_id",
        "greatest(-1, -begin) AS start",
        f"substring(text, int(greatest(begin, 1)), {interval + 2 * window}) AS text",
    )
    sample = (
        excerpts.mapInArrow(sample_keys, "key binary").toArrow()["key"].unique().sort()
    )
    split_indices = np.unique(np.arange(1, n_ranges) * len(sample) // n_ranges)
    return sample.take(split_indices[split_indices > 0]).to_pylist()


def _next_run(
    chunks: Iterator[tuple[list[bytes], list[Location]]], size: int
) -> tuple[list[bytes], list[Location], list[tuple]]:
    """Read about ``size`` spans and return sorted distinct keys, first locations and duplicates."""
    first_locations, duplicates = {}, []
    for keys, locations in chunks:
        for key, location in zip(keys, locations):
            if first_locations.setdefault(key, location) is not location:
                _add_span(duplicates, *location, len(key) - COUNT_BYTES)
        if len(first_locations) + len(duplicates) >= size:
            break
    keys = sorted(first_locations)
    return keys, [first_locations[key] for key in keys], duplicates


def _add_span(spans: list[tuple], doc_id: int, start: int, length: int) -> None:
    """Append a span that starts and ends after the last one, merging them if they touch or overlap."""
    if spans:
        last_id, last_start, last_length = spans[-1]
        if last_id == doc_id and start <= last_start + last_length:
            spans[-1] = doc_id, last_start, start + length - last_start
            return
    spans.append((doc_id, start, length))


def _partition_run(
    keys: Sequence[bytes],
    locations: Sequence[Location],
    duplicates: list[tuple],
    splitters: list[bytes],
    stride: int,
) -> pa.RecordBatch:
    """Partition a sorted run into one piece per ``stride`` ranges, and assign each to a task.

    Each group of ranges is spread over an equal number of tasks, so every level uses all tasks.
    Known duplicate spans are passed through in a separate piece with null tails.
    """
    n_tasks, rows, start = len(splitters) + 1, [], 0
    while start < len(keys):
        range_start = bisect.bisect_right(splitters, keys[start]) // stride * stride
        range_stop = min(range_start + stride, n_tasks)
        stop = (
            len(keys)
            if range_stop == n_tasks
            else bisect.bisect_left(keys, splitters[range_stop - 1])
        )
        metadata, tails = front_code(keys[start:stop], locations[start:stop])
        rows.append(
            (
                range_start + zlib.crc32(metadata) % (range_stop - range_start),
                metadata,
                tails,
            )
        )
        start = stop
    if duplicates:
        metadata = pack_numbers(np.array(duplicates).T)
        rows.append((zlib.crc32(metadata) % n_tasks, metadata, None))
    records = [dict(zip(_PIECE_TYPES, row)) for row in rows]
    return pa.RecordBatch.from_pylist(records, pa.schema(_PIECE_TYPES))


def _read_pieces(batches: Batches) -> tuple[list[Iterator[Entry]], list[tuple]]:
    """Decode a task's pieces into runs and duplicate spans, independent of shuffle order."""
    runs, duplicates = [], []
    pieces = (piece for batch in batches for piece in batch.to_pylist())
    for piece in sorted(pieces, key=lambda piece: piece["numbers"]):
        if piece["tails"] is None:
            duplicates += zip(*unpack_numbers(piece["numbers"], 3).tolist())
        else:
            runs.append(read_run(piece["numbers"], piece["tails"]))
    return runs, duplicates


def _deduplicate_keys(
    runs: list[Iterator[Entry]], duplicates: list[tuple]
) -> Iterator[Entry]:
    """Yield the first occurrence of each key in ``runs``, appending the rest to ``duplicates``."""
    if not runs:
        return
    entries = merge_runs(runs)
    prev_key, prev_lcp, first_location = next(entries)
    for key, lcp, location in entries:
        if lcp == len(key):
            duplicates.append((*max(location, first_location), len(key) - COUNT_BYTES))
            first_location = min(location, first_location)
        else:
            yield prev_key, prev_lcp, first_location
            prev_key = key
            prev_lcp = lcp
            first_location = location
    yield prev_key, prev_lcp, first_location


def _find_unresolved_entries(
    entries: Iterator[Entry], splitters: list[bytes], depth: int
) -> Iterator[Entry]:
    """Yield the entries of a range whose LCP with a neighbour is at least ``depth`` bytes.

    At range boundaries the splitter substitutes for the neighbour, as its LCP is at least as long.
    """
    prev_entry = next(entries, None)
    if prev_entry is None:
        return
    index = bisect.bisect_right(splitters, prev_entry[0])
    matches_previous = (
        index > 0 and splitters[index - 1][:depth] == prev_entry[0][:depth]
    )
    for entry in entries:
        matches_next = entry[1] >= depth
        if matches_previous or matches_next:
            yield prev_entry
        prev_entry, matches_previous = entry, matches_next
    if (
        matches_previous
        or index < len(splitters)
        and splitters[index][:depth] == prev_entry[0][:depth]
    ):
        yield prev_entry


def _spans_to_batch(spans: list[tuple], texts: list[bytes | None]) -> pa.RecordBatch:
    doc_id, start, length = np.array(spans, np.int64).reshape(-1, 3).T
    text = pa.array(texts, pa.binary())
    return pa.record_batch(
        {"doc_id": doc_id, "start": start, "length": length, "text": text}
    )
