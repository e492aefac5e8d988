"""SentencePiece BPE encoding with seeded BPE-dropout, and lossless decoding.

Dropout depends only on the seed, the document id and the position in the text. Task retries are
therefore deterministic, duplicate texts are sampled independently, and each epoch can use a new seed.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, make_valid_utf8, xxhash64
from sentencepiece import SentencePieceProcessor

from reelrank.llm.batches import (
    unflatten_bytes,
    enumerate_groups,
    flatten_bytes,
    counts_to_offsets,
    split_by_size,
    is_utf8_char_start,
    rebatch_by_text_size,
)
from reelrank.llm.frames import deduplicate_by_key, prepare_texts
from reelrank.llm.merge_dropout import ABSORBED, Merges, merge_words

DROPOUT = 0.1

# SentencePiece's whitespace marker.
_SPACE_MARK = "▁"
# Probe text that detects any normalisation or non-standard whitespace handling.
_NORMALIZATION_PROBE = " Ａ é  B\t"
_SLICE_BYTES = 1 << 18


class PieceModel:
    """Lookup tables for a BPE model with byte fallback, serialised with each task.

    A literal U+2581 is encoded with byte fallback, because as a piece it would decode to a space.
    """

    def __init__(self, path: str | Path):
        model = SentencePieceProcessor(model_file=str(path))
        if model.normalize(_NORMALIZATION_PROBE) != f" {_NORMALIZATION_PROBE}".replace(
            " ", _SPACE_MARK
        ):
            raise ValueError(
                "The model normalises text, so decoding would not restore it."
            )
        self._unknown = model.unk_id()
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        vocab = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in range(len(model))
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        if self._unknown in self._byte_ids or any(
            " " in text.lstrip(" ") for text in vocab
        ):
            raise ValueError(
                "Expected a model with byte fallback whose pieces stay within words."
            )

        id_to_bytes = {piece_id: text.encode() for text, piece_id in vocab.items()}
        id_to_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self._byte_ids)
        }
        self._spellings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in range(len(model))]
        )
        char_to_id = {
            ord(text): piece_id for text, piece_id in vocab.items() if len(text) == 1
        }
        self._character_ids = np.full(max(char_to_id) + 2, self._unknown, np.int32)
        self._character_ids[list(char_to_id)] = list(char_to_id.values())
        pair_to_id = {
            vocab[text[:split_at]] << 32 | vocab[text[split_at:]]: piece_id
            for text, piece_id in vocab.items()
            for split_at in range(1, len(text))
            if text[:split_at] in vocab and text[split_at:] in vocab
        }
        merged_ids = list(pair_to_id.values())
        ranks = np.unique(
            [-model.get_score(piece_id) for piece_id in merged_ids], return_inverse=True
        )[1]
        self._merges = Merges(pd.Index(list(pair_to_id)), np.array(merged_ids), ranks)

    def encode(
        self, texts: list[str], keys: np.ndarray, dropout: float
    ) -> pa.ListArray:
        """Encode each text to token ids, seeding dropout with its 64-bit hash key."""
        texts = [f" {text}" if text else "" for text in texts]
        joined = "".join(texts)
        lengths = np.array([len(text) for text in texts])
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        symbols = self._character_ids.take(code_points, mode="clip")
        text_indices, positions = enumerate_groups(lengths)
        is_space = code_points == ord(" ")
        is_unknown = symbols == self._unknown
        is_word_start = (positions == 0) | is_unknown | is_space & ~np.roll(is_space, 1)
        position_keys = (keys[text_indices] + positions).view(np.uint64)
        symbols = merge_words(
            symbols, is_word_start, position_keys, self._merges, dropout
        )

        data = np.frombuffer(joined.encode(), np.uint8)
        char_starts = np.append(np.flatnonzero(is_utf8_char_start(data)), len(data))
        n_ids = np.where(is_unknown, np.diff(char_starts), symbols != ABSORBED)
        ids = symbols.repeat(n_ids).astype(np.int32)
        ids[ids == self._unknown] = self._byte_ids[
            data[is_unknown.repeat(np.diff(char_starts))]
        ]
        return pa.ListArray.from_arrays(
            counts_to_offsets(n_ids)[counts_to_offsets(lengths)], ids
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self._spellings)), ids, self._unknown
        )
        data, offsets = flatten_bytes(self._spellings.take(valid_ids))
        texts = unflatten_bytes(
            data,
            offsets[
                counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )
        return [
            text.decode(errors="replace").removeprefix(" ")
            for text in texts.to_pylist()
        ]


def encode(
    documents: DataFrame, model: PieceModel, dropout: float = DROPOUT, seed: int = 0
) -> DataFrame:
    """Encode ``doc_id, text`` to ``doc_id, ids, lossless``, skipping merges at rate ``dropout``.

    Without dropout the ids match SentencePiece's. ``lossless`` indicates whether they decode back
    to the text. A null or empty text has no token ids. Rows with a null ``doc_id`` are dropped,
    rows are deduplicated by ``doc_id`` keeping the maximum text, and other columns are ignored.
    Invalid UTF-8 is replaced with U+FFFD.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            texts = batch["text"].to_pylist()
            ids = model.encode(texts, batch["key"].to_numpy(), dropout)
            lossless = [
                text == decoded for text, decoded in zip(texts, model.decode(ids))
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "lossless": lossless}
            )

    keyed_texts = prepare_texts(documents).select(
        "doc_id",
        make_valid_utf8("text").alias("text"),
        xxhash64(lit(seed).cast("bigint"), "doc_id").alias("key"),
    )
    return keyed_texts.mapInArrow(
        encode_batches, "doc_id bigint, ids array<int>, lossless boolean"
    )


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``doc_id, ids`` to ``doc_id, text``.

    A null list decodes to an empty string. Null, control and unknown ids are skipped, and invalid
    UTF-8 is replaced with U+FFFD. Document ids and other columns are handled as in ``encode``.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            for start, stop in split_by_size(sizes, _SLICE_BYTES):
                rows = batch[start:stop]
                yield pa.record_batch(
                    {"doc_id": rows["doc_id"], "text": model.decode(rows["ids"])}
                )

    id_lists = deduplicate_by_key(
        encoded.selectExpr("bigint(doc_id) AS doc_id", "ids"), value="ids"
    )
    return id_lists.mapInArrow(decode_batches, "doc_id bigint, text string")
