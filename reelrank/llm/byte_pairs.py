"""Batch encoding with a byte-level BPE vocabulary in the ``tokenizers`` JSON format.

Produces the same ids as running ``tokenizers`` on whole texts, at about a tenth of the cost: texts
are split at guaranteed pre-tokenizer boundaries, and each distinct word is encoded once per batch.
"""

import functools
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from reelrank.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    split_by_size,
    rebatch_by_text_size,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# The split pattern of the ByteLevel pre-tokenizer.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to their own code point in the vocabulary. The rest map to code points from 256 up.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Bytes of text per dictionary of distinct words, and per output batch.
_TABLE_BYTES = 12 << 20
_SLICE_BYTES = 1 << 20
_WORD_BATCH_SIZE = 20_000
# ``tiktoken`` is faster than ``tokenizers`` on single words, but cannot split very long runs.
_MAX_SHORT_WORD_LENGTH = 256


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of vocabulary file ``name`` in ``directory`` (default ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise RuntimeError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}."
        )
    return Path(directory, name)


class EncodedBatch(NamedTuple):
    """Input rows, their flattened token ids, and the offsets that delimit each row's ids."""

    rows: pa.RecordBatch
    ids: np.ndarray
    offsets: np.ndarray


class BytePairTokenizer:
    """BPE tokenizer that is loaded once and serialized with tasks, so executors need no file.

    No special tokens are added, but any that appear literally in a text encode to a single id.
    """

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_text(encoding="utf-8")
        definition = json.loads(self._definition)
        self._ranks = _parse_merge_ranks(definition)
        self._added = _parse_added_tokens(definition)
        lengths = {rank: len(token) for token, rank in self._ranks.items()}
        lengths |= {rank: len(token.encode()) for token, rank in self._added.items()}
        self.token_bytes = np.zeros(max(lengths) + 1, np.int32)
        self.token_bytes[list(lengths)] = list(lengths.values())

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        """Encode the ``text`` column of one task's batches. It must be non-null, valid UTF-8."""
        encode_word = self._word_encoder()
        for batch in rebatch_by_text_size(batches, _TABLE_BYTES):
            data, offsets = flatten_bytes(batch["text"])
            boundaries = _find_word_boundaries(data, offsets)
            words = unflatten_bytes(data, boundaries).dictionary_encode()
            ids_by_word = _encode_words(words.dictionary.cast(pa.string()), encode_word)
            word_offsets = np.searchsorted(boundaries, offsets)
            for start, stop in split_by_size(np.diff(offsets), _SLICE_BYTES):
                row_offsets = word_offsets[start : stop + 1]
                ids = ids_by_word.take(words.indices[row_offsets[0] : row_offsets[-1]])
                id_offsets = ids.offsets.to_numpy()[
                    row_offsets - row_offsets[0]
                ].astype(np.int64)
                yield EncodedBatch(batch[start:stop], ids.values.to_numpy(), id_offsets)

    def _word_encoder(self) -> Callable[[str], list[int]]:
        fast_encode = tiktoken.Encoding(
            "byte pairs",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        ).encode_ordinary

        @functools.cache
        def get_fallback_tokenizer() -> Tokenizer:
            return Tokenizer.from_str(self._definition)

        find_added_token = re.compile(
            "|".join(map(re.escape, self._added)) or "(?!)"
        ).search

        def encode_word(word: str) -> list[int]:
            if len(word) <= _MAX_SHORT_WORD_LENGTH and not find_added_token(word):
                return fast_encode(word)
            return get_fallback_tokenizer().encode(word, add_special_tokens=False).ids

        return encode_word


def _parse_merge_ranks(definition: dict) -> dict[bytes, int]:
    """Map each token's bytes to its id, validating that ids follow merge order."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    merged = ["".join(merge).replace(" ", "") for merge in model.get("merges", ())]
    merged_ids = [model["vocab"].get(token, -1) for token in merged]
    if not (
        model["type"] == "BPE"
        and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and not any(
            definition[step] for step in ("normalizer", "truncation", "padding")
        )
        and all(token["special"] for token in definition["added_tokens"])
        and merged_ids == sorted(merged_ids)
    ):
        raise ValueError(
            "Expected plain byte-level BPE whose ids follow the order of its merges."
        )
    non_printable = (byte for byte in range(256) if byte not in _VISIBLE_BYTES)
    char_to_byte = {chr(byte): byte for byte in _VISIBLE_BYTES}
    char_to_byte |= {chr(256 + index): byte for index, byte in enumerate(non_printable)}
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in (*char_to_byte, *merged)
    }


def _parse_added_tokens(definition: dict) -> dict[str, int]:
    """Map each added token to its id, validating that none spans words or strips whitespace."""
    tokens = definition["added_tokens"]
    if any(
        tok["lstrip"] or tok["rstrip"] or re.search("[ \n]", tok["content"])
        for tok in tokens
    ):
        raise ValueError(
            "Expected added tokens that neither hold nor strip white space."
        )
    return {token["content"]: token["id"] for token in tokens}


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces or newlines after visible ASCII.

    The split pattern never joins a visible character to the whitespace after it and has no
    lookbehind, so no token crosses these boundaries.
    """
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (
        data[:-1].view(np.int8) > 0x20
    )
    mask[offsets] = True
    return np.flatnonzero(mask)


def _encode_words(
    words: pa.Array, encode_word: Callable[[str], list[int]]
) -> pa.ListArray:
    starts = range(0, len(words) + 1, _WORD_BATCH_SIZE)
    chunks = (
        words[start : start + _WORD_BATCH_SIZE].to_numpy(False) for start in starts
    )
    return pa.concat_arrays(
        [
            pa.array(list(map(encode_word, chunk)), pa.list_(pa.uint32()))
            for chunk in chunks
        ]
    )
