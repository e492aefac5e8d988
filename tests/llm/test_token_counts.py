"""Test token IDs and their attribution against the tokenizer library's IDs and offsets."""

import itertools
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm import queries, token_counts
from reelrank.llm.byte_pairs import BytePairTokenizer, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    read_sample_rows,
    texts_by_id,
    with_conflicting_columns,
)
from tests.support import create_df, get_sample_data_dir, collect_sorted

EDGE_CASE_TEXT = st.text(
    st.sampled_from(" \n\t \x85\x1c'stléΩ1.日") | st.characters(codec="utf8")
)


def reference_counts_from_offsets(
    parts: list[str], rule: str, library_encode
) -> list[tuple]:
    char_to_part = [index for index, part in enumerate(parts) for _ in part]
    counts = [[0, 0, 0.0] for _ in parts]
    for start, stop in library_encode("".join(parts)).offsets:
        part_ids = char_to_part[start:stop]
        assigned_part = {
            "first": part_ids[0],
            "last": part_ids[-1],
            "majority": max(part_ids, key=part_ids.count),
        }[rule]
        counts[assigned_part][0] += 1
        for index in set(part_ids):
            counts[index][1] += part_ids[0] != part_ids[-1]
            counts[index][2] += part_ids.count(index) / len(part_ids)
    spans = itertools.pairwise(itertools.accumulate(map(len, parts), initial=0))
    return [
        (*span, n_tokens, n_crossing, round(fractional_count, 6))
        for span, (n_tokens, n_crossing, fractional_count) in zip(spans, counts)
    ]


@settings(max_examples=15, deadline=None)
@given(texts=st.lists(EDGE_CASE_TEXT, min_size=40))
def test_token_ids_match_library(tokenizer, library_encode, texts):
    ((_, ids, offsets),) = tokenizer.encode([pa.record_batch({"text": texts})])
    actual = [ids[start:stop].tolist() for start, stop in itertools.pairwise(offsets)]
    assert actual == [library_encode(text).ids for text in texts]


def test_special_token_encodes_to_single_id(tokenizer, library_encode):
    eos = "<|endoftext|>"
    texts = [
        eos,
        f"a{eos}b",
        f"a  {eos}{eos}\n\n b",
        f"<{eos}'s",
        "x" * 300 + eos,
        eos[:-1],
        ">",
    ]
    ((_, ids, offsets),) = tokenizer.encode([pa.record_batch({"text": texts})])
    actual = [ids[start:stop].tolist() for start, stop in itertools.pairwise(offsets)]
    assert actual[0] == [50256]
    assert actual == [library_encode(text).ids for text in texts]
    assert tokenizer.token_bytes[ids].sum() == len("".join(texts))


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer(resolve_tokenizer_path("word_bpe_49k.json"))


@pytest.mark.parametrize("rule", ["first", "last", "majority"])
def test_sentence_counts_match_reference_on_edge_case_documents(
    spark, tokenizer, library_encode, rule
):
    rows = [*EDGE_CASE_DOCUMENTS, (20, "One. A tie? The end!\n\n\n\nMore. ")]
    expected = []
    for doc_id, text in texts_by_id(rows).items():
        parts = re.findall(r"(?s).*?(?:[.!?] |\n)|.+", text) or [""]
        counts = reference_counts_from_offsets(parts, rule, library_encode)
        expected += [(doc_id, section, *row) for section, row in enumerate(counts)]
    actual = token_counts.count_by_section(documents(spark, rows), tokenizer, rule=rule)
    assert collect_sorted(actual) == expected


def test_counts_tokens_crossing_field_boundaries(spark, tokenizer, library_encode):
    rows = [(1, "infor", None, "mation"), (2, None, None, None), (3, "t", "h", "e")]
    field_names = ["title", "lead", "text"]
    schema = "doc_id int, title string, lead string, text string"
    records = with_conflicting_columns(
        create_df(spark, [*rows, rows[0], (None, "a", "b", "c")], schema)
    )
    expected = []
    for doc_id, *parts in rows:
        counts = reference_counts_from_offsets(
            [part or "" for part in parts], "majority", library_encode
        )
        expected += [(doc_id, name, *row) for name, row in zip(field_names, counts)]
    actual = token_counts.count_by_field(records, tokenizer, field_names, separator="")
    assert collect_sorted(actual) == sorted(expected)


def test_invalid_utf8_bytes_count_as_replacement_characters(
    spark, tokenizer, library_encode
):
    # Synthetic test data, deliberately corrupted.
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    (expected,) = reference_counts_from_offsets(["a�b"], "majority", library_encode)
    assert collect_sorted(token_counts.count_by_section(docs, tokenizer)) == [
        (1, 0, *expected)
    ]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        token_counts.count_by_section(documents(spark, []), tokenizer).collect() == []
    )


def test_sentence_counts_sum_to_document_token_count(spark, library_encode):
    counts = queries.sentence_token_counts(spark, get_sample_data_dir("sf0.001"))
    rows = read_sample_rows("documents", "doc_id", "text", scale="sf0.001")
    expected = [(doc_id, len(library_encode(text))) for doc_id, text in sorted(rows)]
    assert collect_sorted(counts.groupBy("doc_id").sum("n_tokens")) == expected
