"""Shared tokenizer fixtures."""

import pytest
from tokenizers import Tokenizer

from reelrank.llm.byte_pairs import resolve_tokenizer_path
from reelrank.llm.queries import load_byte_pair_tokenizer


@pytest.fixture(scope="session")
def tokenizer():
    return load_byte_pair_tokenizer()


@pytest.fixture(scope="session")
def library_encode():
    reference_tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path("byte_bpe_50k.json"))
    )
    return lambda text: reference_tokenizer.encode(text, add_special_tokens=False)
