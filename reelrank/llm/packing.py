"""Sequence packing: split tokenized documents into pieces, bin-pack by best fit and concatenate."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, make_valid_utf8, sort_array, struct

from reelrank.execution import materialize
from reelrank.llm.batches import unflatten_bytes, enumerate_groups, counts_to_offsets
from reelrank.llm.best_fit import place
from reelrank.llm.byte_pairs import BytePairTokenizer
from reelrank.llm.frames import prepare_texts

SEQUENCE_TOKENS = 1024
END_ID = 2


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer: BytePairTokenizer,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = END_ID,
) -> DataFrame:
    """Tokenize ``doc_id, text`` rows and split them into ``doc_id, piece, start, length, ids``.

    ``eos_id`` is appended to each document's token ids. Documents longer than ``capacity`` tokens
    are split into full pieces, with the remainder in the first piece. ``start`` is the piece's token
    offset in the document, and ``ids`` holds its token ids as little-endian uint32 values.

    A null or empty text yields only ``eos_id``. Rows with a null id are dropped, duplicate ids are
    deduplicated by keeping the greatest text, and other columns are ignored. Invalid UTF-8 is
    replaced with U+FFFD.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, token_ids, offsets in tokenizer.encode(batches):
            doc_lengths = np.diff(offsets) + 1
            doc_indices, piece_indices = enumerate_groups(
                (doc_lengths + capacity - 1) // capacity
            )
            stops = (
                (doc_lengths[doc_indices] - 1) % capacity + 1 + piece_indices * capacity
            )
            lengths = np.minimum(stops, capacity)
            ids_with_eos = np.insert(token_ids, offsets[1:], eos_id).astype("<u4")
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": stops - lengths,
                    "length": lengths,
                    "ids": unflatten_bytes(
                        ids_with_eos, ids_with_eos.itemsize * counts_to_offsets(lengths)
                    ),
                }
            )

    texts = prepare_texts(documents).withColumn("text", make_valid_utf8("text"))
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset`` using best-fit bin packing.

    Requires ``doc_id, piece, length``. Other columns pass through, but any existing placement is
    replaced. A piece with a null key, or whose length is null or not in 1..``capacity``, gets
    nulls. Rows with the same key share one placement, sized for the longest.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    return pieces.join(
        place(pieces, capacity).hint("merge"), ["doc_id", "piece"], "left"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``pack_pieces`` output into ``sequence_id, doc_ids, offsets, ids`` per sequence."""
    members = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "members"
    )
    sequences = (
        packed.filter("sequence_id IS NOT NULL").groupBy("sequence_id").agg(members)
    )
    return sequences.selectExpr(
        "sequence_id",
        "members.doc_id AS doc_ids",
        "members.offset AS offsets",
        "aggregate(members.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
    )
