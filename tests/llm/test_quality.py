"""Test the classifier against reference regularised discriminant analysis and held-out labels."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from reelrank import execution
from reelrank.llm import quality, queries
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_sample_rows,
    texts_by_id,
    with_conflicting_columns,
)
from tests.support import (
    create_df,
    get_physical_plan,
    get_sample_data_dir,
    collect_sorted,
    write_table,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
# Synthetic test data: clean text, and text deliberately corrupted with symbols.
HIGH_QUALITY_DOCUMENTS = [(100 + n, generate_text(5 + 3 * n, n)) for n in range(30)]
LOW_QUALITY_DOCUMENTS = [
    (200 + n, generate_text(5 + 3 * n, n).replace(" ", "$ ", 1 + n)) for n in range(12)
]
QUALITY_LABELS = [
    (doc_id, int(doc_id < 200))
    for doc_id, _ in HIGH_QUALITY_DOCUMENTS + LOW_QUALITY_DOCUMENTS
]


def points(texts) -> np.ndarray:
    return quality.statistics(pa.array([text.encode() for text in texts]))


def reference_scores(texts: list[str], pooling: float, shrinkage: float) -> np.ndarray:
    class_features = [
        points(text for _, text in rows)
        for rows in (LOW_QUALITY_DOCUMENTS, HIGH_QUALITY_DOCUMENTS)
    ]
    covariances = [np.cov(features.T, bias=True) for features in class_features]
    pooled_cov = np.average(
        covariances,
        axis=0,
        weights=[len(LOW_QUALITY_DOCUMENTS), len(HIGH_QUALITY_DOCUMENTS)],
    )
    diagonal_cov = np.diag(np.vstack(class_features).var(axis=0).clip(1e-6))
    log_densities = []
    for features, class_cov in zip(class_features, covariances):
        shrunk_cov = (1 - shrinkage) * (
            (1 - pooling) * class_cov + pooling * pooled_cov
        ) + shrinkage * diagonal_cov
        deviations = points(texts) - features.mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", deviations, np.linalg.inv(shrunk_cov), deviations
        )
        log_det = np.linalg.slogdet(shrunk_cov)[1]
        log_densities.append(np.log(len(features) + 1) - (distances + log_det) / 2)
    return np.exp(log_densities[1] - np.logaddexp(*log_densities))


@pytest.fixture(
    params=[execution.BROADCAST_BYTES, -1], ids=["few labels", "many labels"]
)
def any_number_of_labels(request, monkeypatch):
    monkeypatch.setattr(execution, "BROADCAST_BYTES", request.param)


def test_label_join_does_not_shuffle_text(spark, any_number_of_labels):
    examples = quality.build_training_examples(
        documents(spark, HIGH_QUALITY_DOCUMENTS + LOW_QUALITY_DOCUMENTS),
        create_df(spark, QUALITY_LABELS, LABELS_SCHEMA),
    )
    udf_input_plan = (
        get_physical_plan(examples)
        .partition("Scan")[0]
        .rpartition("ArrowEvalPython")[2]
    )
    assert udf_input_plan and "Exchange" not in udf_input_plan
    assert examples.count() == len(QUALITY_LABELS)


def test_scores_match_reference_with_edge_case_documents_and_labels(
    spark, any_number_of_labels
):
    rows = EDGE_CASE_DOCUMENTS + HIGH_QUALITY_DOCUMENTS + LOW_QUALITY_DOCUMENTS
    invalid_labels = [(None, 1), (4, None), (5, 7), (6, 0), (6, 1), (999, 0)]
    labels = with_conflicting_columns(
        create_df(
            spark, QUALITY_LABELS + QUALITY_LABELS[:3] + invalid_labels, LABELS_SCHEMA
        )
    )
    classifier = quality.fit(documents(spark, rows), labels, pooling=0.3, shrinkage=0.4)
    actual = collect_sorted(
        quality.score_documents(documents(spark, rows), classifier), digits=12
    )

    texts = texts_by_id(rows)
    expected = reference_scores(list(texts.values()), 0.3, 0.4)
    assert [row[0] for row in actual] == list(texts)
    assert [row[1] for row in actual] == pytest.approx(expected, abs=1e-7)
    assert [row[2] for row in actual] == list(expected >= 0.3)


@pytest.mark.parametrize("marks, score", [([], 0.5), ([(4, 1), (5, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, marks, score):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    classifier = quality.fit(docs, create_df(spark, marks, LABELS_SCHEMA))
    assert {
        row[1] for row in collect_sorted(quality.score_documents(docs, classifier))
    } == {score}


def test_identical_single_example_classes_score_equally(spark):
    docs = documents(spark, [(1, None), (2, "")])
    classifier = quality.fit(docs, create_df(spark, [(1, 0), (2, 1)], LABELS_SCHEMA))
    assert collect_sorted(quality.score_documents(docs, classifier)) == [
        (1, 0.5, 1),
        (2, 0.5, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    classifier = quality.fit(docs, create_df(spark, QUALITY_LABELS, LABELS_SCHEMA))
    assert quality.score_documents(docs, classifier).collect() == []


def test_holdout_predictions_are_accurate_without_label_leakage(spark, tmp_path):
    labels = dict(read_sample_rows("labels", "doc_id", "quality"))
    actual = collect_sorted(
        queries.quality_scores(spark, get_sample_data_dir("sf0.01"))
    )
    held_out = {
        doc_id: predicted for doc_id, is_held_out, _, predicted in actual if is_held_out
    }
    assert set(held_out) == {
        doc_id for doc_id, *_ in actual if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert (
        np.mean(
            [
                held_out[doc_id] == labels[doc_id]
                for doc_id in held_out.keys() & labels.keys()
            ]
        )
        > 0.97
    )

    flipped_labels = [
        (doc_id, 1 - label if doc_id in held_out else label)
        for doc_id, label in labels.items()
    ]
    write_table(tmp_path / "labels.parquet", flipped_labels, LABELS_SCHEMA)
    texts = read_sample_rows("documents", "doc_id", "text")
    write_table(tmp_path / "documents.parquet", texts, "doc_id bigint, text string")
    assert collect_sorted(queries.quality_scores(spark, str(tmp_path))) == actual
