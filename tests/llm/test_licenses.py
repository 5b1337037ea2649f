"""Tests for license scanning. The copyright holders and the custom license are fictional."""

import textwrap

from tests.llm.texts import EDGE_CASE_ROWS, make_text, sample_rows
from tests.plans import assert_distributed
from tests.tables import rows_of
from traitmill.llm.jobs import document_licenses
from traitmill.llm.license_texts import ALL_RIGHTS_RESERVED, LICENSE_TEXTS, known_texts
from traitmill.llm.licenses import built_in_licenses, scan_licenses
from traitmill.sources.tables import create_small_dataframe

SAMPLE_NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
    "Released under the MIT License.": "MIT",
}


def test_sample_licenses_match_substring_search(spark, sample):
    expected = [
        (
            doc_id,
            ",".join(
                SAMPLE_NOTICES[notice] for notice in SAMPLE_NOTICES if notice in text
            ),
        )
        for doc_id, text in sample_rows(sample("sf0.01"), "documents", "doc_id", "text")
    ]
    result_df = document_licenses(spark, sample("sf0.01"))
    assert rows_of(result_df, "doc_id", "licenses") == sorted(expected)
    assert_distributed(result_df)


def test_matching_ignores_formatting_but_not_wording(spark, documents):
    mit = LICENSE_TEXTS["MIT"]
    bsd = LICENSE_TEXTS["BSD-3-Clause"]
    mit_variant = mit.replace("sublicense", "sub-licence").replace(
        "HOLDERS", "\nOWNERS"
    )
    mit_comment = textwrap.indent(textwrap.fill(" ".join(mit.split()), 40), " * ")
    cases = [
        (f"MIT License\r\n\r\nCopyright (c) 2024 Ana Berg\r\n{mit}", "MIT", "text"),
        (
            f"© 1999 Berg & Co\n{mit_variant.upper().replace(' AND ', ' & ')}",
            "MIT",
            "text",
        ),
        (mit.replace('"', "”").replace(",", " ;"), "MIT", "text"),
        (f"/*\n * Copyright 2020 Berg\n{mit_comment}\n */\nint x;", "MIT", "paragraph"),
        (f"Copyright 2001 Berg\nAll rights reserved.\n{bsd}", "BSD-3-Clause", "text"),
        (
            bsd.replace("1.", "*").replace("2.", "(b)").replace("3.", "-"),
            "BSD-3-Clause",
            "text",
        ),
        (
            f"{make_text(1)}\n# SPDX-License-Identifier: 0BSD\nAll rights reserved",
            "0BSD",
            "line",
        ),
        (mit.replace("free of charge", "for a fee"), None, None),
        (f"{mit} Not for commercial use.", None, None),
        ("This is not released under the MIT License.", None, None),
        ("Copyright 2024 Ana Berg", None, None),
    ]
    docs = documents((doc_id, text) for doc_id, (text, *_) in enumerate(cases))
    actual = rows_of(
        scan_licenses(docs, built_in_licenses(spark)), "doc_id", "license", "scope"
    )
    assert actual == [
        (doc_id, *expected) for doc_id, (_, *expected) in enumerate(cases)
    ]


def test_each_built_in_text_matches_exactly_one_license(spark, documents):
    names, texts = zip(*known_texts())
    result_df = scan_licenses(documents(enumerate(texts)), built_in_licenses(spark))
    assert rows_of(result_df, "doc_id", "licenses") == [
        (n, [name]) for n, name in enumerate(names)
    ]


def test_handles_edge_case_documents_with_custom_catalog(spark, documents, as_if_large):
    custom_license = EDGE_CASE_ROWS[4][1]
    rows = [
        *zip("BAA", [custom_license] * 3),
        ("Blank", "?!"),
        ("Null", None),
        (None, "one"),
    ]
    catalog_df = create_small_dataframe(spark, rows, "license string, text string")
    result_df = scan_licenses(documents(EDGE_CASE_ROWS), catalog_df)
    assert result_df.count() == len(dict(EDGE_CASE_ROWS))
    assert rows_of(result_df.filter("has_license")) == [
        (5, True, "A", "text", ["A", "B"])
    ]
    assert (
        scan_licenses(documents(EDGE_CASE_ROWS), catalog_df.limit(0))
        .filter("has_license")
        .count()
        == 0
    )
    assert scan_licenses(documents([]), catalog_df).count() == 0
