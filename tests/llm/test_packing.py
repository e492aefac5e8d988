"""Test that packing keeps each token once, leaves no gaps and is close to best-fit decreasing."""

import bisect
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from reelrank.llm import packing, queries
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    read_sample_rows,
    texts_by_id,
)
from tests.support import create_df, get_sample_data_dir, collect_sorted

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    remaining = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(remaining, length)
        bisect.insort(
            remaining,
            (remaining.pop(index) if index < len(remaining) else capacity) - length,
        )
    return len(remaining)


def count_sequences(rows: list, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the count."""
    used = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == used[row.sequence_id]
        used[row.sequence_id] += row.length
    assert max(used.values()) <= capacity
    return len(used)


def reference_pieces(
    texts: dict[int, str], capacity: int, library_encode
) -> list[tuple]:
    pieces = []
    for doc_id, text in texts.items():
        ids = np.array([*library_encode(text).ids, 2], "<u4")
        stops = range(len(ids), 0, -capacity)[::-1]
        for piece, (start, stop) in enumerate(zip([0, *stops], stops)):
            pieces.append(
                (doc_id, piece, start, stop - start, ids[start:stop].tobytes())
            )
    return pieces


def test_edge_case_documents_round_trip_through_packing(
    spark, tokenizer, library_encode
):
    rows = [*EDGE_CASE_DOCUMENTS, *((20 + n, " a" * (62 + n)) for n in range(3))]
    packed = packing.pack_pieces(
        packing.tokenize_into_pieces(documents(spark, rows), tokenizer, 64), 64
    )
    actual = sorted(packed.collect())
    assert [row[:5] for row in actual] == reference_pieces(
        texts_by_id(rows), 64, library_encode
    )

    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed).collect()
    }
    assert len(sequences) == count_sequences(actual, 64)
    for row in actual:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset : 4 * (row.offset + row.length)] == row.ids
        assert (row.doc_id, row.offset) in zip(sequence.doc_ids, sequence.offsets)


def test_assigns_piece_to_best_fit_sequence(spark):
    rows = [(length, 0, length) for length in (90, 70, 60, 55, 38, 29)]
    sequences = packing.pack_pieces(create_df(spark, rows, PIECES_SCHEMA), 100).groupBy(
        "sequence_id"
    )
    members = sequences.agg({"doc_id": "collect_list"}).collect()
    assert sorted(sorted(ids) for _, ids in members) == [[29, 70], [38, 60], [55], [90]]


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    rng = random.Random(0)
    lengths = [1] * 2000 + [rng.randint(1, 32) for _ in range(1000)]
    pieces = create_df(
        spark, [(n, 0, length) for n, length in enumerate(lengths)], PIECES_SCHEMA
    )
    actual = sorted(packing.pack_pieces(pieces, 32).collect())
    assert count_sequences(actual, 32) <= 1.005 * best_fit_decreasing(lengths, 32)
    assert sorted(packing.pack_pieces(pieces.repartition(5), 32).collect()) == actual


def test_invalid_pieces_get_null_placement(spark):
    rows = [
        (None, 0, 3),
        (1, None, 3),
        (2, 0, None),
        (3, 0, 0),
        (4, 0, 9),
        (5, 0, 8),
        (5, 0, 8),
    ]
    pieces = create_df(spark, rows, PIECES_SCHEMA).selectExpr(
        "*", "7 AS offset", "'extra' AS size"
    )
    placements = [(None, None)] * 5 + [(0, 0)] * 2
    expected = [(*row, "extra", *placement) for row, placement in zip(rows, placements)]
    assert collect_sorted(packing.pack_pieces(pieces, 8)) == expected


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        packing.pack_pieces(
            packing.tokenize_into_pieces(documents(spark, []), tokenizer)
        ).collect()
        == []
    )


def test_query_matches_reference_on_sample_data(spark, library_encode):
    actual = sorted(
        queries.packed_sequences(spark, get_sample_data_dir("sf0.01")).collect()
    )
    texts = texts_by_id(read_sample_rows("documents", "doc_id", "text"))
    pieces = reference_pieces(texts, 1024, library_encode)
    assert [row[:5] for row in actual] == [
        (*piece[:4], zlib.crc32(piece[4])) for piece in pieces
    ]
    baseline_count = best_fit_decreasing([row.length for row in actual], 1024)
    assert count_sequences(actual, 1024) == pytest.approx(baseline_count, rel=0.002)
