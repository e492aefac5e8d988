"""Near-duplicate detection using SuperMinHash LSH, exact verification and connected components.

Buckets are never expanded into all pairs. Each member is verified against the bucket's pivot, which
resolves a duplicate cluster of any size. If a bucket's other members still span several components,
the bucket is *unresolved*, and ``prefix_filter`` finds all remaining edges among those documents.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr
from xxhash import xxh3_128_digest

from reelrank.execution import materialize, materialize_with_size
from reelrank.llm import prefix_filter
from reelrank.llm.batches import counts_to_offsets, rebatch_by_text_size
from reelrank.llm.frames import prepare_text_bytes, salted_join
from reelrank.llm.superminhash import (
    band_keys,
    rows_per_band,
    shingle_hashes,
    shingles,
    compute_signatures,
)
from reelrank.operators.components import connected_components
from reelrank.operators.joins import lookup_narrow

_SLICE_BYTES = 2 << 20
# Pivots per shingle in the first pass over unresolved buckets, and the growth factor per pass.
_INITIAL_PIVOTS = 4
_PIVOT_GROWTH = 8


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings that determine when two documents are near duplicates.

    shingle_words: Words per shingle. Words are split on ASCII whitespace; A-Z is lowercased.
    percent: Minimum Jaccard similarity of the shingle sets, in percent.
    signature_size: Number of hash values per signature.
    """

    shingle_words: int = 5
    percent: int = 80
    signature_size: int = 128

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.signature_size) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                f"Sizes must be positive and percent within 1..100: {self}"
            )


def near_duplicate_groups(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Cluster ``doc_id, text`` rows and return ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id in the connected component, and ``kept`` flags that document.
    Null or blank texts have no shingles and never match. Rows with a null id are dropped, duplicate
    ids are deduplicated by keeping the greatest text, and other columns are ignored.
    """
    texts = prepare_text_bytes(documents)
    sketches = materialize(_compute_sketches(texts, settings))
    duplicate_fingerprints = (
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(expr("min(doc_id) AS original"), expr("count(*) AS n_copies"))
        .filter("n_copies > 1")
    )
    sketches = lookup_narrow(sketches, duplicate_fingerprints, "fingerprint", "left")
    sketches = sketches.withColumn("original", coalesce("original", "doc_id"))
    unique_sketches = sketches.filter("n_shingles > 0 AND doc_id = original")
    roots = _find_duplicate_components(unique_sketches, texts, settings)
    members = sketches.select("doc_id", "n_shingles", "original")
    return _with_components(members, roots, "original").selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id = component AS kept",
    )


def _compute_sketches(texts: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Compute each document's shingle count, shingle set fingerprint and LSH buckets."""
    shingle_words = settings.shingle_words
    signature_size = settings.signature_size
    band_size = rows_per_band(signature_size, settings.percent / 100)

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            shingle_sets = [
                shingle_hashes(text, shingle_words)
                for text in batch["text"].to_pylist()
            ]
            bucket_keys = band_keys(
                compute_signatures(shingle_sets, signature_size), band_size
            )
            offsets = counts_to_offsets(
                np.full(len(shingle_sets), bucket_keys.shape[1])
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(hashes) for hashes in shingle_sets],
                    "fingerprint": [
                        xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets
                    ],
                    "buckets": pa.ListArray.from_arrays(offsets, bucket_keys.ravel()),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id bigint, n_shingles bigint, fingerprint binary, buckets array<bigint>",
    )


def _find_duplicate_components(
    sketches: DataFrame, texts: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return ``node, root`` for each document that is connected to one with a smaller id."""
    entries = sketches.selectExpr("doc_id", "explode(buckets) AS bucket")
    bucket_stats = entries.groupBy("bucket").agg(
        expr("min(doc_id) AS pivot"), expr("count(*) AS n")
    )
    members = materialize(
        lookup_narrow(entries, bucket_stats.filter("n > 1").drop("n"), "bucket")
    )
    texts = materialize(_filter_texts_by_id(texts, members), free_shuffles=True)
    candidates = members.filter("doc_id != pivot")
    roots = connected_components(_verify_candidates(candidates, texts, settings))

    unresolved_texts = _filter_texts_by_id(
        texts, _filter_unresolved_buckets(candidates, roots)
    )
    unresolved_texts, n_bytes = materialize_with_size(unresolved_texts, "length(text)")
    return (
        _merge_linked_components(unresolved_texts, n_bytes, roots, settings)
        if n_bytes
        else roots
    )


def _filter_unresolved_buckets(candidates: DataFrame, roots: DataFrame) -> DataFrame:
    buckets = _with_components(candidates, roots).groupBy("bucket")
    unresolved = buckets.agg(expr("min(component) < max(component) AS mixed")).filter(
        "mixed"
    )
    return lookup_narrow(candidates, unresolved, "bucket", "semi")


def _merge_linked_components(
    texts: DataFrame, n_bytes: int, roots: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Merge the components of all similar ``texts``. Each pass builds on the previous merges."""
    entries = prefix_filter.entries(
        texts, n_bytes, settings.shingle_words, settings.percent
    )
    entries = materialize(entries, free_shuffles=True)
    n_pivots = _INITIAL_PIVOTS
    while True:
        entries = prefix_filter.filter_cross_component_entries(
            _with_components(entries, roots)
        )
        entries, n_entries = materialize_with_size(entries)
        if not n_entries:
            return roots
        pairs, entries = prefix_filter.generate_pivot_pairs(entries, n_pivots)
        edges, n_edges = materialize_with_size(
            _verify_candidates(pairs, texts, settings)
        )
        if n_edges:
            roots = connected_components(roots.union(edges))
        n_pivots *= _PIVOT_GROWTH


def _filter_texts_by_id(texts: DataFrame, doc_ids: DataFrame) -> DataFrame:
    return texts.join(
        doc_ids.select("doc_id").distinct().hint("merge"), "doc_id", "semi"
    )


def _with_components(
    df: DataFrame, roots: DataFrame, join_key: str = "doc_id"
) -> DataFrame:
    joined = lookup_narrow(df, roots.toDF(join_key, "component"), join_key, "left")
    return joined.withColumn("component", coalesce("component", join_key))


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return distinct ``doc_id, pivot`` pairs whose exact Jaccard similarity meets the threshold."""
    shingle_words = settings.shingle_words
    percent = settings.percent

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_shingles = functools.lru_cache(1)(shingles)

        def are_similar(text: bytes, pivot_text: bytes) -> bool:
            doc_set = shingles(text, shingle_words)
            pivot_set = cached_shingles(pivot_text, shingle_words)
            overlap = len(doc_set & pivot_set)
            return 100 * overlap >= percent * (len(doc_set) + len(pivot_set) - overlap)

        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            is_similar = map(
                are_similar, batch["text"].to_pylist(), batch["pivot_text"].to_pylist()
            )
            yield batch.select(["doc_id", "pivot"]).filter(list(is_similar))

    pairs = (
        candidates.select("doc_id", "pivot")
        .distinct()
        .join(texts.hint("merge"), "doc_id")
    )
    pairs = salted_join(pairs, texts.toDF("pivot", "pivot_text"), "pivot", "doc_id")
    return pairs.mapInArrow(verify_batches, "doc_id bigint, pivot bigint")
