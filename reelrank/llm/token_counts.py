"""Token counts per section or field, computed by tokenizing each full document once.

Tokenizing sections separately would produce different tokens from those a model sees. Instead, token
character spans are joined with section spans, so the counts sum to the document total.
"""

import typing
from collections.abc import Iterator, Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    get,
    lit,
    make_valid_utf8,
    split,
    transform,
)

from reelrank.llm.batches import (
    enumerate_groups,
    flatten_bytes,
    counts_to_offsets,
    is_utf8_char_start,
)
from reelrank.llm.byte_pairs import BytePairTokenizer, EncodedBatch
from reelrank.llm.frames import deduplicate_by_key, prepare_texts

# How to attribute a token that crosses a boundary: to the section containing its first character,
# its last character, or most of its characters, with ties going to the earlier section.
AttributionRule = Literal["first", "last", "majority"]

# Zero-width patterns that match at the end of a section.
LINE_BOUNDARY = r"(?<=\n)"
SENTENCE_BOUNDARY = r"(?<=[.!?] |\n)"

_COUNTS_SCHEMA = (
    "doc_id bigint, section bigint, start bigint, stop bigint, "
    "n_tokens bigint, n_crossing bigint, token_share double"
)


def count_by_section(
    documents: DataFrame,
    tokenizer: BytePairTokenizer,
    boundary: str = SENTENCE_BOUNDARY,
    rule: AttributionRule = "majority",
) -> DataFrame:
    """Count tokens per section of each ``doc_id, text`` row.

    Returns ``doc_id, section, start, stop, n_tokens, n_crossing, token_share``. Texts are split on
    the zero-width Java regex ``boundary``. Sections are zero-indexed, and ``start`` and ``stop``
    are character offsets. ``n_tokens`` counts the tokens that ``rule`` attributes to the section,
    ``n_crossing`` counts those only partly inside it, and ``token_share`` prorates each token by
    character overlap.

    A null or empty text has one empty section. Rows with a null id are dropped, rows are
    deduplicated by id keeping the maximum text, and other columns are ignored. Invalid UTF-8 is
    replaced with U+FFFD.
    """
    texts = prepare_texts(documents).withColumn("text", make_valid_utf8("text"))
    lengths = transform(split("text", boundary), lambda section: F.length(section))
    lengths = F.filter(lengths, lambda length, index: (length > 0) | (index == 0))
    return _attribute_tokens(texts.withColumn("lengths", lengths), tokenizer, rule)


def count_by_field(
    records: DataFrame,
    tokenizer: BytePairTokenizer,
    fields: Sequence[str],
    separator: str = "\n",
    rule: AttributionRule = "majority",
) -> DataFrame:
    """Count tokens per field, as in ``count_by_section`` but with ``field`` replacing ``section``.

    Each record's ``fields`` are concatenated with ``separator``, which counts towards the preceding
    field. Null fields are treated as empty. Ids and other columns are handled as in
    ``count_by_section``.
    """
    suffixes = [separator] * (len(fields) - 1) + [""]
    parts = [
        make_valid_utf8(concat_ws("", col(field).cast("string"), lit(suffix)))
        for field, suffix in zip(fields, suffixes, strict=True)
    ]
    rows = records.select(col("doc_id").cast("bigint"), array(*parts).alias("parts"))
    texts = deduplicate_by_key(rows, value="parts").selectExpr(
        "doc_id",
        "array_join(parts, '') AS text",
        "transform(parts, p -> length(p)) AS lengths",
    )
    field_name = get(lit(list(fields)), col("section").cast("int"))
    counts = _attribute_tokens(texts, tokenizer, rule)
    return counts.withColumn("section", field_name).withColumnRenamed(
        "section", "field"
    )


def _attribute_tokens(
    texts: DataFrame, tokenizer: BytePairTokenizer, rule: AttributionRule
) -> DataFrame:
    """Count tokens per section of ``doc_id, text, lengths`` within each task, avoiding a shuffle."""
    if rule not in typing.get_args(AttributionRule):
        raise ValueError(f"rule must be one of {typing.get_args(AttributionRule)}")

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for encoded in tokenizer.encode(batches):
            yield _section_counts(encoded, tokenizer.token_bytes, rule)

    return texts.mapInArrow(count_tokens, _COUNTS_SCHEMA)


def _section_counts(
    encoded: EncodedBatch, token_bytes: np.ndarray, rule: AttributionRule
) -> pa.RecordBatch:
    """Count tokens per section, using batch-wide offsets so one interval join covers all texts."""
    data, _ = flatten_bytes(encoded.rows["text"])
    char_offsets = counts_to_offsets(is_utf8_char_start(data))
    byte_offsets = counts_to_offsets(token_bytes[encoded.ids])
    starts = char_offsets[byte_offsets[:-1] + 1] - 1
    stops = char_offsets[byte_offsets[1:]]

    lengths = encoded.rows["lengths"]
    bounds = counts_to_offsets(lengths.flatten().to_numpy())
    if bounds[-1] != char_offsets[-1]:
        raise ValueError(
            "Sections must cover the text; use a boundary that consumes nothing."
        )
    first_section = np.searchsorted(bounds, starts, "right") - 1
    is_crossing = stops > bounds[first_section + 1]
    n_contained = np.bincount(first_section[~is_crossing], minlength=len(bounds) - 1)

    first_section = first_section[is_crossing]
    starts = starts[is_crossing]
    stops = stops[is_crossing]
    last_section = np.searchsorted(bounds, stops, "left") - 1
    token_idx, section_offsets = enumerate_groups(last_section - first_section + 1)
    section_idx = first_section[token_idx] + section_offsets
    overlaps = np.minimum(stops[token_idx], bounds[section_idx + 1]) - np.maximum(
        starts[token_idx], bounds[section_idx]
    )
    majority_section = section_idx[np.lexsort((-overlaps, token_idx))][
        section_offsets == 0
    ]
    assigned_section = {
        "first": first_section,
        "last": last_section,
        "majority": majority_section,
    }[rule]
    shares = overlaps / (stops - starts)[token_idx]

    row_idx, sections = enumerate_groups(lengths.value_lengths().to_numpy())
    text_starts = bounds[np.arange(len(sections)) - sections]
    return pa.record_batch(
        {
            "doc_id": encoded.rows["doc_id"].take(row_idx),
            "section": sections,
            "start": bounds[:-1] - text_starts,
            "stop": bounds[1:] - text_starts,
            "n_tokens": n_contained
            + np.bincount(assigned_section, minlength=len(n_contained)),
            "n_crossing": np.bincount(
                section_idx[overlaps > 0], minlength=len(n_contained)
            ),
            "token_share": n_contained.astype(float)
            + np.bincount(section_idx, shares, len(n_contained)),
        }
    )
