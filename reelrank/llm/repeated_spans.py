"""Exact substring deduplication using suffix sorting.

A sparse suffix array, sampling about one suffix in forty, resolves nearly all text. Unresolved
fragments are sorted again with denser anchors, and finally with every suffix. Comparisons always
use raw bytes rather than fingerprints, so the result matches that of a full suffix array.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count_if,
    expr,
    sort_array,
    struct,
)

from reelrank.execution import materialize_with_size
from reelrank.llm.anchored_suffixes import COUNT_BYTES
from reelrank.llm.batches import is_utf8_char_start
from reelrank.llm.frames import prepare_text_bytes, deduplicate_by_key
from reelrank.llm.suffix_sort import SortSettings, sort_substrings
from reelrank.operators.joins import union_by_name

WINDOW_BYTES = 100

# Fraction of the window that follows its anchor, for each sort pass.
_DEPTHS = (0.3, 0.8, 1)


def remove_repeated_spans(
    documents: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    settings: SortSettings = SortSettings(),
) -> DataFrame:
    """Remove repeated spans from ``doc_id, text`` rows and return ``doc_id, n_bytes, spans, kept``.

    A byte is removed if it is part of a substring of length ``window_bytes`` that also occurs
    earlier: in a document with a smaller id, or at a lower offset in the same one. ``spans`` lists
    the maximal removed ranges as ``start, stop`` byte offsets, and ``kept`` holds the other bytes.

    Null text is treated as empty. Rows with a null id are dropped, duplicate ids are deduplicated
    by keeping the greatest text, and other columns are ignored.
    """
    texts = prepare_text_bytes(documents)
    spans = _merge_overlapping_spans(
        _find_repeated_spans(texts, window_bytes, settings)
    )
    return texts.join(spans.hint("merge"), "doc_id", "left").select(
        "doc_id",
        expr("bigint(length(text)) AS n_bytes"),
        expr("nvl(spans, array()) AS spans"),
        _remove_spans(col("text"), col("spans"), whole_characters=False).alias("kept"),
    )


def strip_repeated_text(
    documents: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    settings: SortSettings = SortSettings(),
) -> DataFrame:
    """Strip repeated spans from the ``text`` column of ``documents``, preserving other columns.

    Spans and ids are handled as in ``remove_repeated_spans``, but partially covered characters are
    kept so that the text stays valid UTF-8. Documents whose entire text is removed are dropped;
    those that were already empty are kept.
    """
    spans = _merge_overlapping_spans(
        _find_repeated_spans(prepare_text_bytes(documents), window_bytes, settings)
    )
    rows = deduplicate_by_key(documents).select("doc_id", struct("*").alias("row"))
    rows = rows.join(spans.hint("merge"), "doc_id", "left")
    rows = rows.filter(
        "spans IS NULL OR spans[0].stop - spans[0].start < octet_length(row.text)"
    )
    stripped_text = _remove_spans(
        col("row.text").cast("binary"), col("spans"), whole_characters=True
    )
    updated_row = col("row").withField("text", stripped_text.cast("string"))
    return rows.select(updated_row.alias("row")).select("row.*")


def _find_repeated_spans(
    texts: DataFrame, window_bytes: int, settings: SortSettings
) -> DataFrame:
    """Return overlapping ``doc_id, start, length`` spans that exactly cover the repeated windows."""
    if not 0 < window_bytes < 256**COUNT_BYTES:
        raise ValueError(f"window must be between 1 and {256**COUNT_BYTES - 1}")
    window_count_expr = f"greatest(length(text) - {window_bytes - 1}, 0)"
    fragments = texts.selectExpr("doc_id", "0L AS start", "text")
    n_windows = fragments.agg(expr(f"sum({window_count_expr})")).first()[0]
    span_dfs = [fragments.selectExpr("doc_id", "start", "0L AS length").filter("false")]
    for depth in sorted({math.ceil(fraction * window_bytes) for fraction in _DEPTHS}):
        if not n_windows:
            break
        spans = sort_substrings(fragments, n_windows, window_bytes, depth, settings)
        spans, n_windows = materialize_with_size(
            spans, window_count_expr, free_shuffles=True
        )
        span_dfs.append(spans.filter("text IS NULL").drop("text"))
        fragments = spans.filter("text IS NOT NULL").drop("length")
    return union_by_name(span_dfs)


def _merge_overlapping_spans(raw_spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and return ``doc_id, spans``, with each list sorted."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = raw_spans.withColumn("stop", expr("start + length"))
    spans = spans.withColumn("opens_run", col("start") > prev_max_stop)
    spans = spans.withColumn("run", count_if("opens_run").over(doc_window))
    merged_spans = spans.groupBy("doc_id", "run").agg(
        expr("struct(min(start) AS start, max(stop) AS stop) AS span")
    )
    return merged_spans.groupBy("doc_id").agg(
        sort_array(collect_list("span")).alias("spans")
    )


def _remove_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    """Remove the byte ranges in ``spans`` from the binary ``text`` column."""

    def remove_byte_ranges(
        data: bytes | None, doc_spans: list[dict] | None
    ) -> bytes | None:
        if not doc_spans:
            return data
        parts, offset = [], 0
        for span in doc_spans:
            start, stop = span["start"], span["stop"]
            if whole_characters:
                while start < stop and not is_utf8_char_start(data[start]):
                    start += 1
                while start < stop < len(data) and not is_utf8_char_start(data[stop]):
                    stop -= 1
            parts.append(data[offset:start])
            offset = stop
        return b"".join([*parts, data[offset:]])

    @arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_byte_ranges, texts.to_pylist(), span_lists.to_pylist()),
            pa.binary(),
        )

    return remove_spans_udf(text, spans)
