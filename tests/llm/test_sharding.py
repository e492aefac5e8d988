"""Test that shards are balanced, co-locate linked documents and do not depend on partitioning."""

import random
import zlib
from collections import Counter, defaultdict

from pyspark.sql import Row

from reelrank.llm import queries, sharding
from reelrank.llm.sharding import ShardSettings
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_sample_rows,
    texts_by_id,
)
from tests.support import create_df, get_sample_data_dir


def get_shard_sizes(rows: list[Row]) -> list[int]:
    """Assert that slots are contiguous within each shard, and return the shard sizes in bytes."""
    shards = defaultdict(list)
    for row in sorted(rows):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row.size)
    return [sum(sizes) for sizes in shards.values()]


def test_query_colocates_duplicates_in_balanced_shards(spark):
    texts = texts_by_id(read_sample_rows("documents", "doc_id", "text"))
    actual = sorted(
        queries.document_shards(spark, get_sample_data_dir("sf0.01")).collect()
    )
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert [row[:3] for row in actual] == expected
    assert {(row.law, row.shard, row.grown_shard) for row in actual} == {
        ("bytes", shard, None) for shard in range(16)
    }
    assert max(get_shard_sizes(actual)) < 1.01 * min(get_shard_sizes(actual))
    assert len({(texts[row.doc_id], row.shard) for row in actual}) == len(
        set(texts.values())
    )


def test_splits_oversized_duplicate_group_and_colocates_small_groups(spark):
    rows = [
        (n, generate_text(20, 0 if n % 3 == 0 else n // 3 if n < 150 else n))
        for n in range(1500)
    ]
    actual = sharding.shard_documents(
        documents(spark, rows), ShardSettings(8)
    ).collect()
    shard_sizes = get_shard_sizes(actual)
    assert max(shard_sizes) <= 1.011 * sum(shard_sizes) / 8
    max_duplicates_per_shard = Counter(
        row.shard for row in actual if row.doc_id % 3 == 0
    ).most_common(1)[0][1]
    assert (
        max_duplicates_per_shard * len(generate_text(20, 0).encode())
        > 0.85 * sum(shard_sizes) / 8
    )
    shard_by_id = {row.doc_id: row.shard for row in actual}
    assert sum(shard_by_id[n] != shard_by_id[n + 1] for n in range(4, 150, 3)) <= 2


def test_reassigns_small_groups_when_large_group_fills_shard(spark):
    texts = ["copy"] * 1000
    texts += [f"group {n % 80:02}" for n in range(800)]
    texts += [f"{n:04}" for n in range(1200)]
    docs = documents(spark, list(enumerate(texts)))
    actual = sharding.shard_documents(docs, ShardSettings(8)).collect()
    assert sorted(row.doc_id for row in actual) == list(range(len(texts)))
    shard_sizes = get_shard_sizes(actual)
    assert max(shard_sizes) <= 1.011 * sum(shard_sizes) / 8
    shards_per_text = Counter(
        text for text, _ in {(texts[row.doc_id], row.shard) for row in actual}
    )
    assert [text for text, n in shards_per_text.items() if n > 1] == ["copy"]


def test_community_detection_is_independent_of_partitioning(spark):
    rng = random.Random(0)
    pairs = [
        (n, n // 15 * 15 + rng.randrange(15)) for n in range(600) for _ in range(5)
    ]
    edges = create_df(
        spark, [*pairs, (None, 1), (1, 9999)], "source bigint, size bigint"
    )
    nodes = create_df(spark, [(n, 10) for n in range(600)], "doc_id bigint, size int")
    settings = ShardSettings(n_shards=4, tolerance=0.1, passes=5)
    actual = sorted(sharding.balanced_shards(nodes, edges, settings).collect())
    assert max(get_shard_sizes(actual)) <= 1.101 * 6000 / 4
    assert sum(
        actual[src].shard != actual[dst].shard for src, dst in pairs
    ) < 0.1 * len(pairs)
    repartitioned_result = sharding.balanced_shards(
        nodes.repartition(5), edges.repartition(2), settings
    )
    assert sorted(repartitioned_result.collect()) == actual


def test_writes_edge_case_documents_to_assigned_shards(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    assignments = sharding.shard_documents(docs)
    actual = sorted(assignments.collect())
    doc_sizes = [
        (doc_id, len(text.encode()) + 1)
        for doc_id, text in texts_by_id(EDGE_CASE_DOCUMENTS).items()
    ]
    assert [row[:2] for row in actual] == doc_sizes
    assert max(get_shard_sizes(actual)) < 1.05 * max(size for _, size in doc_sizes)

    sharding.write_shards(docs, assignments, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(
        "doc_id", "shard", "slot"
    )
    assert sorted(written_df.collect()) == [
        (row.doc_id, row.shard, row.slot) for row in actual
    ]


def test_empty_input_returns_no_rows(spark):
    assert sharding.shard_documents(documents(spark, [])).collect() == []
