"""Tests for parsing delimited records into typed columns. All malformed input is synthetic."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.operators.records import RATING_LINE, TAG_LINE, extract_payloads
from tests.support import create_df, collect_sorted

PADDING_CHARS = "".join(map(chr, range(0x21)))

field = st.one_of(
    st.text("0123456789+-.eEdN \t\x00\x7f\xa0 ", max_size=4),
    st.integers(-(2**63) - 2, 2**63 + 2).map(str),
    st.integers(-99, 99).map(lambda number: f"\x1f{number:+04d} "),
    st.floats().map(str),
)


def reference_parse_rating(line):
    parts = [part.strip(PADDING_CHARS) for part in line.split(",")]
    if len(parts) < 4:
        return "short"
    uid, mid, score, timestamp = parts[:4]
    if not all(re.fullmatch("[+-]?[0-9]+", text) for text in (uid, mid, timestamp)):
        return "number"
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", score):
        return "number"
    ids_in_range = all(-(2**63) <= int(text) < 2**63 for text in (uid, mid))
    if not (
        ids_in_range and abs(int(timestamp)) < 10**10 and math.isfinite(float(score))
    ):
        return "number"
    return int(uid), int(mid), float(score), int(timestamp)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(field, min_size=3, max_size=5).map(",".join), min_size=40, max_size=60
    )
)
def test_rating_parser_matches_reference_implementation(spark, lines):
    parsed_df = RATING_LINE.parse(
        create_df(spark, [(line,) for line in lines], "value string")
    )
    for row in parsed_df.collect():
        parsed_values = row.uid, row.mid, row.score, row.timestamp
        assert (row.reason or parsed_values) == reference_parse_rating(row.value)


def test_tag_parser_treats_quotes_as_literals_and_accepts_empty_tags(spark):
    lines_df = create_df(
        spark, [('1,2,"a,b",5',), ("1,2,,5",), ('1,2, "A\xa0 ,5,x',)], "value string"
    )
    assert collect_sorted(TAG_LINE.well_formed(lines_df)) == [
        (1, 2, "", 5),
        (1, 2, '"A\xa0', 5),
    ]
    assert collect_sorted(TAG_LINE.malformed(lines_df)) == [('1,2,"a,b",5', "number")]


def test_extracts_payload_from_first_marker_to_next_marker_or_line_end(spark):
    lines = [
        "INFO MOVIE_RATING_PREFIX: 7|10|4.0|1700",
        "INFO login ok",
        None,
        "movie_rating_prefix:7|10|4.0|1",
        "MOVIE_RATING_PREFIX:1|2|3.0|4 MOVIE_RATING_PREFIX:5|6|1|8",
        "INFO MOVIE_RATING_PREFIX:",
    ]
    log_df = create_df(spark, list(enumerate(lines)), "seq bigint, value string")
    assert collect_sorted(extract_payloads(log_df)) == [
        (0, "7|10|4.0|1700"),
        (4, "1|2|3.0|4"),
        (5, ""),
    ]
