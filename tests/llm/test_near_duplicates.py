"""Test near-duplicate groups against brute force, and signatures against the SuperMinHash paper."""

import itertools
import random
import re

import numpy as np
import pytest

from reelrank.llm import prefix_filter, queries, queries_sql, superminhash
from reelrank.llm.batches import GOLDEN_GAMMA, splitmix64_mix
from reelrank.llm.frames import prepare_text_bytes
from reelrank.llm.near_duplicates import SimilaritySettings, near_duplicate_groups
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text, texts_by_id
from tests.support import assert_same_rows, run_sql, get_sample_data_dir, collect_sorted


def brute_force_duplicate_groups(
    rows: list[tuple], shingle_words: int, threshold_pct: int = 80
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts_by_id(rows).items():
        words = re.findall(
            r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
        )
        starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
        shingles[doc_id] = {
            " ".join(words[start : start + shingle_words]) for start in starts
        }
    roots = {doc_id: doc_id for doc_id in shingles}
    for a, b in itertools.combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted((roots[a], roots[b]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def reference_signature(elements: np.ndarray, size: int) -> list[int]:
    signature = [2**64 - 1] * size
    for element in elements:
        draws = splitmix64_mix(
            element + GOLDEN_GAMMA * np.arange(1, size + 1, dtype=np.uint64)
        ).tolist()
        permutation = list(range(size))
        for rank, draw in enumerate(draws):
            swap_index = rank + ((draw >> 32) * (size - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 32 | draw & 0xFFFFFFFF
            )
    return signature


def test_early_stopping_and_chunking_do_not_change_signatures(monkeypatch):
    monkeypatch.setattr(superminhash, "_ELEMENTS_AT_ONCE", 50)
    rng = np.random.default_rng(0)
    sets = [rng.integers(0, 2**64, n, np.uint64) for n in (1, 0, 7, 300, 2, 40)]
    expected = [reference_signature(elements, 16) for elements in sets]
    assert superminhash.compute_signatures(sets, 16).tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(1).integers(0, 2**64, (2000, 40), np.uint64)
    left, right = (
        superminhash.compute_signatures(subsets, 128)
        for subsets in (unions[:, :30], unions[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / 128


def test_matches_brute_force_on_edge_cases_chains_and_large_buckets(spark):
    chain_words = generate_text(400, 10).split()
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((1000 + n, " ".join(chain_words[9 * n : 9 * n + 100])) for n in range(30)),
        *(
            (2000 + n, apply_random_edits(generate_text(120, 11), 3 - n % 3, n))
            for n in range(90)
        ),
        *(
            (
                3000 + n,
                f"{generate_text(100, 12)} {generate_text(30 - n // 3, 100 + n)}",
            )
            for n in range(80)
        ),
        *((4000 + n, generate_text(50, 13)) for n in range(150)),
    ]
    expected = brute_force_duplicate_groups(rows, 5)
    assert 10 < sum(is_canonical for *_, is_canonical in expected) < 200
    assert collect_sorted(near_duplicate_groups(documents(spark, rows))) == expected


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d"),
        (2, "a b c d e"),
        (3, "f g h"),
        (4, "f g h i"),
        (5, "É"),
        (6, "é"),
    ]
    groups = near_duplicate_groups(
        documents(spark, rows), SimilaritySettings(shingle_words=1)
    )
    assert [row[2] for row in collect_sorted(groups)] == [1, 1, 3, 4, 5, 6]


def test_finds_duplicate_pairs_not_involving_bucket_pivot(spark, monkeypatch):
    def assign_single_bucket(slots, rows):
        return np.zeros((len(slots), 1), np.int64)

    monkeypatch.setattr("reelrank.llm.near_duplicates.band_keys", assign_single_bucket)
    rng = random.Random(2)
    rows = [(n, " ".join(rng.sample("abcdefghijklmnop", 9))) for n in range(90)]
    expected = brute_force_duplicate_groups(rows, 1)
    assert sum(not is_canonical for *_, is_canonical in expected) > 10
    assert (
        collect_sorted(
            near_duplicate_groups(documents(spark, rows), SimilaritySettings(1))
        )
        == expected
    )


def test_documents_sharing_only_boilerplate_produce_no_candidates(spark):
    rows = [
        (n, f"{generate_text(100, 0)} {generate_text(18, n)}") for n in range(1, 200)
    ]
    entries = prefix_filter.entries(
        prepare_text_bytes(documents(spark, rows)), 1, 5, 80
    )
    assert prefix_filter.filter_cross_component_entries(
        entries.selectExpr("*", "doc_id AS component")
    ).isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark):
    data_dir = get_sample_data_dir("sf0.01")
    actual = queries.near_duplicate_groups(spark, data_dir).toArrow()
    assert_same_rows(actual, run_sql(queries_sql.NEAR_DUPLICATE_GROUPS, data_dir))
