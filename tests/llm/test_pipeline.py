"""Test that each corpus pipeline stage processes the output of the previous stage."""

import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text, texts_by_id
from tests.llm.test_near_duplicates import (
    brute_force_duplicate_groups,
    apply_random_edits,
)
from tests.llm.test_packing import count_sequences, reference_pieces
from tests.support import write_table

PASSAGE = generate_text(60, 999)
CLEAN_DOCUMENTS = [(100 + n, generate_text(20 + 5 * n, 100 + n)) for n in range(40)]
# Synthetic test data, deliberately corrupted.
LOW_QUALITY_DOCUMENTS = [
    (200 + n, generate_text(30 + 5 * n, 200 + n).replace(" ", "### "))
    for n in range(20)
]
INJECTED_DOCUMENTS = [
    (300, CLEAN_DOCUMENTS[30][1]),
    (301, apply_random_edits(CLEAN_DOCUMENTS[35][1], 1, 0)),
    (302, f"{generate_text(80, 302)} {PASSAGE}"),
    (303, f"{generate_text(80, 303)}\n{PASSAGE}"),
    (304, PASSAGE),
]


def write_data_dir(path, rows) -> str:
    labels = [
        (doc_id, int(doc_id < 200))
        for doc_id, _ in CLEAN_DOCUMENTS + LOW_QUALITY_DOCUMENTS
    ]
    write_table(path / "labels.parquet", labels, "doc_id bigint, quality int")
    write_table(path / "documents.parquet", rows, "doc_id bigint, text string")
    return str(path)


def test_removes_duplicate_and_low_quality_text_and_packs_clean_documents(
    spark, tmp_path, library_encode
):
    actual = corpus_pipeline.run(
        spark,
        write_data_dir(
            tmp_path, CLEAN_DOCUMENTS + LOW_QUALITY_DOCUMENTS + INJECTED_DOCUMENTS
        ),
    ).collect()
    expected_texts = dict(
        [*CLEAN_DOCUMENTS, INJECTED_DOCUMENTS[2], (303, f"{generate_text(80, 303)}\n")]
    )
    assert sorted(row[:5] for row in actual) == reference_pieces(
        expected_texts, 1024, library_encode
    )
    assert count_sequences(actual, 1024) <= sum(row.length for row in actual) / 1024 + 2


def test_stages_preserve_schema_on_edge_case_documents(spark, tmp_path):
    rows = EDGE_CASE_DOCUMENTS + CLEAN_DOCUMENTS + LOW_QUALITY_DOCUMENTS
    docs = documents(spark, rows).selectExpr(
        "map(1, 2) AS `a.b`", "*", "bigint(length(text)) AS n_chars"
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, write_data_dir(tmp_path, []))
        assert result.dtypes == docs.dtypes
        results[name] = result.orderBy("doc_id").collect()
        assert all((row.n_chars or 0) == len(row.text or "") for row in results[name])

    ids_by_stage = {
        name: [row.doc_id for row in result] for name, result in results.items()
    }
    assert (
        set(dict(CLEAN_DOCUMENTS))
        <= set(ids_by_stage["quality"])
        <= set(texts_by_id(EDGE_CASE_DOCUMENTS + CLEAN_DOCUMENTS))
    )
    assert ids_by_stage["near_duplicates"] == [
        row[0] for row in brute_force_duplicate_groups(rows, 5) if row[3]
    ]
    deduped = {row.doc_id: row.text for row in results["repeated_spans"]}
    assert (deduped[1], deduped[2], deduped[9], deduped[12]) == (None, "", "a", "ha ")
    assert set(texts_by_id(rows)) - set(deduped) == {2**63 - 1}


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_empty_or_all_null_input_returns_no_rows(spark, tmp_path, rows):
    assert corpus_pipeline.run(spark, write_data_dir(tmp_path, rows)).collect() == []
