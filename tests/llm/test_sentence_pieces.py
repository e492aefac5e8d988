"""Test that encoding matches SentencePiece without dropout, varies with it, and round-trips."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from reelrank.llm import merge_dropout, queries, sentence_pieces
from reelrank.llm.byte_pairs import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_sample_rows,
    texts_by_id,
)
from tests.support import create_df, get_sample_data_dir, collect_sorted

EDGE_CASE_TEXT = st.text(
    st.sampled_from("  \r\nathe=▁é日🙂") | st.characters(codec="utf8")
)


@pytest.fixture(scope="module")
def model():
    return sentence_pieces.PieceModel(resolve_tokenizer_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path("piece_bpe_32k.model"))
    )


def encode_texts(model, texts: list[str], dropout: float) -> list[list[int]]:
    return model.encode(texts, np.arange(len(texts)) << 32, dropout).to_pylist()


def test_token_ids_match_sentencepiece_without_dropout(model, library):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *read_sample_rows("documents", "doc_id", "text", scale="sf0.001"),
    ]
    texts = [(text or "").replace("▁", "_") for _, text in rows]
    assert encode_texts(model, texts, 0) == library.encode(texts)


@settings(deadline=None)
@given(texts=st.lists(EDGE_CASE_TEXT, min_size=1), dropout=st.floats(0, 1))
def test_arbitrary_text_round_trips(model, library, texts, dropout):
    ids = model.encode(texts, np.arange(len(texts)), dropout)
    assert model.decode(ids) == texts
    assert [library.decode(row) for row in ids.to_pylist()] == texts


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1.0])
def test_dropout_token_count_matches_sentencepiece_sampling(model, library, dropout):
    text = generate_text(30_000, 0)
    sampled_ids = library.encode(text, enable_sampling=True, alpha=dropout)
    assert len(encode_texts(model, [text], dropout)[0]) == pytest.approx(
        len(sampled_ids), rel=0.01
    )


def test_heap_and_linear_scan_merges_are_equivalent(model, monkeypatch):
    texts = [generate_text(300, 1), "a" * 100, " " * 90]
    linear_scan_ids = encode_texts(model, texts, 0.3)
    monkeypatch.setattr(merge_dropout, "_LONGEST_SCANNED", 1)
    assert encode_texts(model, texts, 0.3) == linear_scan_ids


def test_edge_case_encoding_is_lossless_and_deterministic_per_seed(spark, model):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    encoded_df = sentence_pieces.encode(docs, model, seed=1)
    actual = collect_sorted(encoded_df)
    assert all(lossless for *_, lossless in actual)
    assert dict(sentence_pieces.decode(encoded_df, model).collect()) == texts_by_id(
        EDGE_CASE_DOCUMENTS
    )
    assert actual[0][1] != actual[-1][1], "copies of a text are segmented differently"
    assert (
        collect_sorted(sentence_pieces.encode(docs.repartition(5), model, seed=1))
        == actual
    )
    assert collect_sorted(sentence_pieces.encode(docs, model, seed=2)) != actual


def test_decode_tolerates_null_and_invalid_ids(spark, model, library):
    ids = [
        1,
        None,
        -5,
        99_999,
        *library.encode("fine"),
        library.piece_to_id("<0xFF>"),
        2,
    ]
    encoded_df = create_df(
        spark, [(1, None), (2, []), (3, ids)], "doc_id bigint, ids array<int>"
    )
    assert collect_sorted(sentence_pieces.decode(encoded_df, model)) == [
        (1, ""),
        (2, ""),
        (3, "fine�"),
    ]


def test_empty_input_returns_no_rows(spark, model):
    encoded_df = sentence_pieces.encode(documents(spark, []), model)
    assert sentence_pieces.decode(encoded_df, model).collect() == []


def test_sentencepiece_decodes_query_output(spark, library):
    actual = queries.dropout_segmentations(
        spark, get_sample_data_dir("sf0.01")
    ).collect()
    assert all(row.lossless and row.n_tokens == len(row.ids) for row in actual)
    texts = dict(read_sample_rows("documents", "doc_id", "text"))
    assert {row.doc_id: library.decode(row.ids) for row in actual} == texts
