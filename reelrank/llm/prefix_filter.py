"""Prefix filtering for documents that share an LSH bucket but are not duplicates of its pivot.

With shingles sorted by ascending frequency, two similar sets must share a shingle in their prefixes.
Documents that only share boilerplate have disjoint prefixes and never become a candidate pair.
See Xiao et al., "Efficient similarity joins for near duplicate detection", WWW 2008.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from reelrank.execution import (
    NARROW_ROW_BYTES,
    materialize,
    materialize_with_size,
    shuffle_partition_count,
)
from reelrank.llm.batches import enumerate_groups
from reelrank.llm.superminhash import shingle_hashes
from reelrank.operators.joins import lookup_join, lookup_narrow
from reelrank.operators.ranking import top_k

# Target bytes of text per block. Each block's shingles are ranked in a single task.
_BLOCK_BYTES = 8 << 20
_ENTRY_COLUMNS = ("shingle", "doc_id", "size", "reach")


def entries(
    texts: DataFrame, n_bytes: int, shingle_words: int, percent: int
) -> DataFrame:
    """Build an inverted index of ``shingle, doc_id, size, reach`` over shared prefix shingles.

    ``size`` is the document's shingle count. ``reach`` is the size of the largest set that can
    still meet the similarity threshold if this is the rarest shingle the two have in common.
    """

    def hash_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [
                shingle_hashes(text.as_py(), shingle_words).view(np.int64)
                for text in batch["text"]
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "shingles": pa.array(hashes)}
            )

    def select_prefixes(block: pa.Table, shared_shingles: pa.Table) -> pa.Table:
        shingles = pc.list_flatten(block["shingles"])
        doc_freqs = shared_shingles["total"].take(
            pc.index_in(shingles, shared_shingles["shingle"].combine_chunks())
        )
        shingles = shingles.to_numpy()
        doc_freqs = doc_freqs.fill_null(1).to_numpy()
        set_sizes = pc.list_value_length(block["shingles"]).to_numpy().astype(np.int64)
        doc_indices, ranks = enumerate_groups(set_sizes)
        order = np.lexsort((shingles, doc_freqs, doc_indices))
        size = set_sizes[doc_indices]
        max_match_size = (size - ranks) * (100 + percent) // percent - size
        keep_mask = (doc_freqs[order] > 1) & (100 * max_match_size >= percent * size)
        columns = (
            shingles[order],
            block["doc_id"].to_numpy()[doc_indices],
            size,
            max_match_size,
        )
        return pa.table([column[keep_mask] for column in columns], _ENTRY_COLUMNS)

    n_blocks = max(shuffle_partition_count(texts.sparkSession), n_bytes // _BLOCK_BYTES)
    shingle_sets = texts.repartition(n_blocks, "doc_id").mapInArrow(
        hash_shingles, "doc_id bigint, shingles array<bigint>"
    )
    shingle_sets = materialize(shingle_sets.withColumn("block", spark_partition_id()))
    # Pre-aggregate so that a shingle has one row per block, however many documents contain it.
    counts = shingle_sets.selectExpr("block AS holder", "explode(shingles) AS shingle")
    counts = counts.groupBy("shingle", "holder").count()
    doc_freq = F.sum("count").over(Window.partitionBy("shingle"))
    shared_shingles = counts.select(
        "holder", "shingle", doc_freq.alias("total")
    ).filter("total > 1")
    blocks = shingle_sets.groupBy("block").cogroup(shared_shingles.groupBy("holder"))
    return blocks.applyInArrow(
        select_prefixes, ", ".join(f"{name} bigint" for name in _ENTRY_COLUMNS)
    )


def filter_cross_component_entries(labelled_entries: DataFrame) -> DataFrame:
    """Keep the entries that could match a document in a different ``component``.

    Adds ``main``, the component with the most entries for the shingle.
    """
    component_stats = labelled_entries.groupBy("shingle", "component").agg(
        expr("count(*) AS n"), expr("min(size) AS size"), expr("max(reach) AS reach")
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        expr("count(*) AS n_components"),
        expr("max(struct(n, component)).component AS main"),
        expr("min(size) AS least_size"),
        expr("max(reach) AS most_reach"),
    )
    joined = lookup_narrow(
        labelled_entries, shingle_stats.filter("n_components > 1"), "shingle"
    )
    return joined.filter("least_size <= reach AND size <= most_reach").select(
        *_ENTRY_COLUMNS, "component", "main"
    )


def generate_pivot_pairs(
    unresolved: DataFrame, n_pivots: int
) -> tuple[DataFrame, DataFrame]:
    """Select up to ``n_pivots`` pivots per shingle and pair them with all possible matches.

    Takes the output of ``filter_cross_component_entries``. Returns the ``doc_id, pivot`` pairs and
    the entries not yet used as pivots. Pivots are selected from outside the main component, whose
    members do not need to be compared with each other.
    """
    pivot_candidates = unresolved.filter("component != main")
    selected = top_k(
        pivot_candidates, ["shingle"], [expr("size - reach"), "doc_id"], n_pivots
    )
    pivots, n_selected = materialize_with_size(
        selected.select(*_ENTRY_COLUMNS, "component").toDF(
            "shingle", "pivot", "pivot_size", "pivot_reach", "pivot_component"
        )
    )
    joined = lookup_join(
        unresolved, pivots, "shingle", n_selected * NARROW_ROW_BYTES, origin=unresolved
    )
    pairs = joined.filter(
        "component != pivot_component AND size <= pivot_reach AND pivot_size <= reach"
    )
    used_pivots = pivots.selectExpr("shingle", "pivot AS doc_id").hint("merge")
    return pairs, unresolved.join(used_pivots, ["shingle", "doc_id"], "anti").select(
        *_ENTRY_COLUMNS
    )
