"""Tests for licence matching by cosine similarity and inheritance from the nearest licence file."""

import math
import textwrap

import pytest

from reelrank.llm import license_templates as known
from reelrank.llm.licenses import UNRECOGNISED, scan_licenses
from tests.llm.support import generate_text, read_sample_rows, with_conflicting_columns
from tests.support import create_df, collect_sorted

LICENSE_NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "All rights reserved.": known.ALL_RIGHTS_RESERVED,
}


def create_files_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, path string, text string")
    )


def comment_out(text: str) -> str:
    return "".join(f"# {line}\n" for line in text.splitlines())


def test_headers_are_recognised_at_any_position(spark):
    # The copyright holder is fictional.
    copyright_line = "Copyright 2020 Example Works. All rights reserved.\n"
    cases = {
        **{
            f"{generate_text(3000, 0)}\n{notice}": name
            for notice, name in LICENSE_NOTICES.items()
        },
        **{
            comment_out(copyright_line + text) + "x = 1\n": name
            for name, text in known.TEMPLATES
        },
        "Shared under the mit licence": "MIT",
        "Licensed under the Example License.": None,
        "She renewed her driving license near MIT.": None,
        generate_text(100, 1): None,
    }
    rows = [(n, f"{n}.txt", text) for n, text in enumerate(cases)]
    actual = collect_sorted(scan_licenses(create_files_df(spark, rows)))
    assert dict(zip(cases, (row[2] for row in actual))) == cases


def test_header_is_recognised_despite_legal_keywords_in_long_body(spark):
    headers = {
        "MIT": known.MIT_TEXT,
        "ISC": known.ISC_TEXT,
        "BSD-2-Clause": known.BSD_TEXT.format(third_clause=""),
        "BSD-3-Clause": known.BSD_TEXT.format(third_clause=known.BSD_THIRD_CLAUSE),
        "GPL-2.0": known.GNU_HEADER.format(kind="General", version="2"),
        "GPL-3.0": known.GNU_HEADER.format(kind="General", version="3"),
    }
    # The source code is synthetic.
    lines = [f"total_{n} = add({n}, {n + 1000})\n" for n in range(800)]
    keyword_line = "raise PermissionError\n"
    sparse_body = "".join(lines) + keyword_line
    dense_body = keyword_line.join(lines)
    cases = [
        (text, name)
        for name, header in headers.items()
        for text in (
            comment_out(header) + sparse_body,
            f"{sparse_body}{sparse_body[::-1]}\n{header}\n{sparse_body}",
            (comment_out(header) + dense_body).replace("\n", "\r\n"),
            f"/*\n{header}\n*/\n{dense_body}",
        )
    ]
    rows = [
        (n, f"{n}.py", text) for n, (text, _) in enumerate([*cases, (dense_body, None)])
    ]
    *actual, headerless_row = collect_sorted(
        scan_licenses(create_files_df(spark, rows))
    )
    assert [row[2] for row in actual] == [name for _, name in cases]
    assert min(row[4] for row in actual) > 0.85
    assert headerless_row[2] is None


def test_files_inherit_from_nearest_license_file(spark):
    cases = [
        ((1, "a/LICENSE", known.MIT_TEXT), ("MIT", "own", 1)),
        ((2, "a/b/c/deep.py", None), ("MIT", "inherited", 1)),
        ((3, "a/vendor/COPYING.txt", known.APACHE_HEADER), ("Apache-2.0", "own", 3)),
        ((4, "/a//vendor/./x\\y.c", ""), ("Apache-2.0", "inherited", 3)),
        ((5, "a/vendor/own.c", known.MOZILLA_HEADER), ("MPL-2.0", "own", 5)),
        ((6, "ab/beside.py", generate_text(20_000, 0)), (None, "none", None)),
        ((7, "a/odd/LICENSE.md", None), (UNRECOGNISED, "own", 7)),
        ((8, "a/odd/hidden.py", "x"), (UNRECOGNISED, "inherited", 7)),
        ((9, "a/license.py", "x"), ("MIT", "inherited", 1)),
        ((10, "a/LICENSE-MIT", known.MIT_TEXT), ("MIT", "own", 10)),
        ((11, None, "x"), (None, "none", None)),
        ((12, None, known.ISC_TEXT), ("ISC", "own", 12)),
        ((13, "", None), (None, "none", None)),
    ]
    rows = [row for row, _ in cases] + [cases[1][0], (None, "LICENSE", known.ISC_TEXT)]
    actual = scan_licenses(create_files_df(spark, rows)).drop("path", "score")
    assert collect_sorted(actual) == [(row[0], *expected) for row, expected in cases]


def test_full_license_texts_are_recognised_and_inherited(spark):
    # The copyright holder is fictional.
    copyright_line = "Copyright 2020 Example Works. All rights reserved.\n\n"
    rows, expected = [], []
    for n, (name, text) in enumerate(known.FULL_TEXTS.items()):
        terms = text.split("END OF TERMS AND CONDITIONS")[0]
        rows += [
            (3 * n, f"{name}/COPYING", text),
            (3 * n + 1, f"{name}/src/main.c", ""),
            (
                3 * n + 2,
                f"{name}/vendor/LICENSE",
                copyright_line + textwrap.fill(terms, 60),
            ),
        ]
        expected += [(name, "own"), (name, "inherited"), (name, "own")]
    actual = collect_sorted(scan_licenses(create_files_df(spark, rows)))
    assert [row[2:4] for row in actual] == expected
    assert min(row[4] for row in actual) > 0.9


def test_incidental_mention_in_long_license_file_is_ignored(spark):
    # These licence terms are synthetic.
    terms = "".join(f"The licensee shall {generate_text(30, n)}\n\n" for n in range(20))
    mention = "Some tools are licensed under the GNU Affero General Public License, version 3.\n"
    cases = {
        terms + mention: UNRECOGNISED,
        terms + mention.replace("General ", "General\n"): UNRECOGNISED,
        "Licensed under the MIT License.\n" + terms + mention: "MIT",
        f"{terms}{known.ISC_TEXT}\n\n{mention}": "ISC",
        f"{generate_text(3000, 0)}\nReleased under the MIT License.": "MIT",
    }
    rows = [(n, f"{n}/LICENSE", text) for n, text in enumerate(cases)]
    assert [
        row[2] for row in collect_sorted(scan_licenses(create_files_df(spark, rows)))
    ] == list(cases.values())


def test_score_is_tf_idf_cosine_and_root_license_is_inherited(spark):
    rows = [(1, "LICENSE", "share now"), (2, "x/y", ""), (3, None, "")]
    templates = [("A", "share alike"), ("B", "share never")]
    actual = collect_sorted(
        scan_licenses(create_files_df(spark, rows), templates, least_cosine=0.1)
    )
    cosine = pytest.approx(
        1 / math.sqrt(3 * (1 + 2 * (1 + math.log(3 / 2)) ** 2)), abs=1e-6
    )
    assert [row[2:5] for row in actual] == [
        ("A", "own", cosine),
        ("A", "inherited", cosine),
        (None, "none", None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_files_df(spark, [])).collect() == []


def test_notices_in_sample_data_are_recognised(spark):
    rows = [
        (n, f"{n}.txt", text)
        for n, text in read_sample_rows("documents", "doc_id", "text")
    ]
    expected = [
        (n, name)
        for n, _, text in rows
        for notice, name in LICENSE_NOTICES.items()
        if notice in text
    ]
    actual = (
        scan_licenses(create_files_df(spark, rows))
        .filter("origin = 'own'")
        .select("doc_id", "license")
    )
    assert collect_sorted(actual) == sorted(expected)
