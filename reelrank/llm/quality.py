"""Document quality classifier using regularised quadratic discriminant analysis on text features.

Each class is a Gaussian with its own covariance, shrunk towards the pooled covariance and towards
a diagonal one. See Friedman, "Regularized discriminant analysis", JASA 1989.
"""

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col

from reelrank.execution import NARROW_ROW_BYTES, fits_broadcast, materialize_with_size
from reelrank.functions.vectors import from_matrix, to_matrix
from reelrank.llm.frames import prepare_text_bytes

# Documents that score below this are rejected.
QUALITY_THRESHOLD = 0.3

# Byte classes used for ratio features: uppercase, digits, prose punctuation, symbols and newlines.
_PROSE_PUNCTUATION = ".,;:?'\"()-"
_SYMBOLS = "".join(
    char for char in string.punctuation if char not in _PROSE_PUNCTUATION
)
_BYTE_CLASS_MASKS = np.array(
    [
        np.isin(np.arange(256), list(byte_class.encode()))
        for byte_class in (
            string.ascii_uppercase,
            string.digits,
            _PROSE_PUNCTUATION,
            _SYMBOLS,
            "\n",
        )
    ],
    dtype=np.int64,
)
# Smoothing terms added to the denominators so that short texts do not produce extreme ratios.
_PRIOR_BYTES, _PRIOR_WORDS = 20, 4
N_FEATURES = len(_BYTE_CLASS_MASKS) + 4
_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian. ``whitening`` is its covariance's inverse Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log-density of each row, up to a constant shared by all classes."""
        whitened = (features - self.mean) @ self.whitening.T
        return np.log(np.diag(self.whitening)).sum() - 0.5 * (whitened**2).sum(axis=1)


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model. Only ``prior_log_odds`` is set if either class had no training examples."""

    prior_log_odds: float
    poor: Gaussian | None = None
    good: Gaussian | None = None

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each feature row produced by ``statistics``."""
        log_odds = np.full(len(features), self.prior_log_odds)
        if self.good and self.poor:
            log_odds += self.good.log_density(features) - self.poor.log_density(
                features
            )
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, text: Column) -> Column:
        """Return the probability that ``text`` is high quality. Null is scored as empty text."""

        @arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(statistics(texts)))

        return predict_quality(text.cast("binary"))


def statistics(texts: pa.Array) -> np.ndarray:
    """Return a feature row per binary text: log length, then arcsine-transformed ratios."""
    features = np.array(
        [_extract_features(text.as_py() or b"") for text in texts]
    ).reshape(-1, N_FEATURES)
    return np.column_stack(
        [np.log1p(features[:, 0]), np.arcsin(np.sqrt(features[:, 1:]))]
    )


def _extract_features(text: bytes) -> list[float]:
    """Return the length, byte class ratios, words per byte and two word repetition ratios."""
    byte_class_counts = _BYTE_CLASS_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    words = text.split()
    word_counts = Counter(words)
    repeat_counts = (
        len(words) - len(word_counts),
        max(word_counts.values(), default=1) - 1,
    )
    return [
        len(text),
        *(
            count / (len(text) + _PRIOR_BYTES)
            for count in (*byte_class_counts.tolist(), len(words))
        ),
        *(count / (len(words) + _PRIOR_WORDS) for count in repeat_counts),
    ]


def fit(
    documents: DataFrame,
    labels: DataFrame,
    pooling: float = 0.2,
    shrinkage: float = 0.05,
) -> QualityClassifier:
    """Fit on all ``documents`` (``doc_id, text``) that have ``labels`` (``doc_id, quality``).

    ``pooling`` blends each class covariance with the pooled one, and ``shrinkage`` blends that with
    the overall variances, so the covariance is non-singular even for a class with one example.
    Labels other than 0 and 1 are ignored, as are ids with both. If a class has no examples, every
    text scores the smoothed fraction of positive labels, or 0.5 if there are no labels.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1]")
    moments = _class_moments(documents, labels)
    counts = moments[:, 0, 0]
    sums = moments[:, 0, 1:]
    products = moments[:, 1:, 1:]
    prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    if not counts.all():
        return QualityClassifier(prior_log_odds)

    means = sums / counts[:, None]
    scatter_matrices = products - sums[:, :, None] * means[:, None, :]
    pooled_cov = scatter_matrices.sum(axis=0) / counts.sum()
    overall_moments = moments.sum(axis=0) / counts.sum()
    variances = np.maximum(
        np.diag(overall_moments)[1:] - overall_moments[0, 1:] ** 2, _MIN_VARIANCE
    )

    def fit_gaussian(label: int) -> Gaussian:
        blended_cov = (1 - pooling) * scatter_matrices[label] / counts[
            label
        ] + pooling * pooled_cov
        covariance = (1 - shrinkage) * blended_cov + shrinkage * np.diag(variances)
        return Gaussian(means[label], np.linalg.inv(np.linalg.cholesky(covariance)))

    return QualityClassifier(prior_log_odds, fit_gaussian(0), fit_gaussian(1))


def build_training_examples(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``label`` and ``text`` or features (``point``) per unambiguously labelled document.

    Text is never shuffled: a small label table is broadcast, and a large one is joined with the
    extracted features. The broadcast path leaves feature extraction to the caller, because a second
    Python step in the same task would need a second worker.
    """

    @arrow_udf("array<double>")
    def compute_features(texts: pa.Array) -> pa.Array:
        return from_matrix(statistics(texts))

    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy(
        "doc_id"
    )
    valid_labels = valid_labels.agg(avg("quality").alias("label")).filter(
        "label IN (0, 1)"
    )
    valid_labels, n_labels = materialize_with_size(valid_labels)
    texts = prepare_text_bytes(documents)
    if fits_broadcast(n_labels * NARROW_ROW_BYTES):
        return texts.join(broadcast(valid_labels), "doc_id").select("label", "text")
    features = texts.select("doc_id", compute_features("text").alias("point"))
    return features.join(valid_labels.hint("merge"), "doc_id").select("label", "point")


def _class_moments(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Sum the outer products ``x x'`` per class, where ``x`` is a feature row prefixed with 1."""
    shape = (2, N_FEATURES + 1, N_FEATURES + 1)

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            has_texts = "text" in batch.column_names
            features = (
                statistics(batch["text"]) if has_texts else to_matrix(batch["point"])
            )
            design_matrix = np.column_stack([np.ones(len(batch)), features])
            for label in (0, 1):
                class_rows = design_matrix[batch["label"].to_numpy() == label]
                sums[label] += class_rows.T @ class_rows
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    partial_sums = build_training_examples(documents, labels).mapInArrow(
        accumulate_moments, "cell bigint, value double"
    )
    moments = np.zeros(shape)
    for flat_index, value in partial_sums.groupBy("cell").sum("value").collect():
        moments.flat[flat_index] = value
    return moments


def score_documents(
    documents: DataFrame,
    classifier: QualityClassifier,
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id, score, predicted``, where ``predicted`` is 1 if ``score >= threshold``.

    Null is scored as empty text. Rows with a null id are dropped, duplicate ids are deduplicated by
    keeping the greatest text, and other columns are ignored.
    """
    scored = prepare_text_bytes(documents).select(
        "doc_id", classifier.score(col("text")).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
