"""Test that license detection matches equivalent forms only. All copyright holders are fictional."""

import textwrap

from ordercast.llm.license_catalog import (
    MIT,
    LICENSE_TEXTS,
    built_in_catalog,
    read_catalog,
)
from ordercast.llm.licenses import canonical_digest, scan_licenses
from tests.helpers import collect_sorted_rows
from tests.llm.made_up_corpus import documents, create_df

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
NO_LICENSE_MATCH = ([], None, None)
MIT_FULL_TEXT_MATCH = (["MIT"], "permissive", "text")
CASES = [
    (MIT, MIT_FULL_TEXT_MATCH),
    (
        f"The MIT Licence (MIT)\n\nCopyright © 1999-2031 Nobody & Sons\n{MIT.upper()}",
        MIT_FULL_TEXT_MATCH,
    ),
    (
        textwrap.indent(textwrap.fill(MIT, 23), " * ").replace("\n", "\r\n"),
        MIT_FULL_TEXT_MATCH,
    ),
    (
        MIT.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace('"', "“"),
        MIT_FULL_TEXT_MATCH,
    ),
    (
        MIT.replace("HOLDERS", "OWNERS").replace(" copyright", "\ncopyright"),
        MIT_FULL_TEXT_MATCH,
    ),
    (MIT.replace("is hereby granted", "is not granted"), NO_LICENSE_MATCH),
    (
        f"# Copyright (c) 2030, Nobody. All rights reserved.\n{LICENSE_TEXTS['BSD-3-Clause']}",
        (["BSD-3-Clause"], "permissive", "text"),
    ),
    (LICENSE_TEXTS["BSD-2-Clause"], (["BSD-2-Clause"], "permissive", "text")),
    (
        textwrap.indent(LICENSE_TEXTS["Apache-2.0"], "// ") + "//\nint main() {}",
        (["Apache-2.0"], "permissive", "paragraph"),
    ),
    (
        "x = 1\n# SPDX-License-Identifier: LGPL-2.1\ny = 2",
        (["LGPL-2.1"], "copyleft", "line"),
    ),
    (
        "Words.\nThis work is licenced under the GNU General Public Licence, version 3.",
        (["GPL-3.0"], "copyleft", "line"),
    ),
    (
        "Licensed under CC BY-NC 4.0.\nReleased under the MIT License.\nLicense: MIT",
        (["CC-BY-NC-4.0", "MIT"], "non_commercial", "line"),
    ),
    (
        "Some words.\n© 2030 Nobody. All rights reserved.",
        ([ALL_RIGHTS_RESERVED], "reserved", "line"),
    ),
    (
        "word " * 400_000 + "\nAll rights reserved.",
        ([ALL_RIGHTS_RESERVED], "reserved", "line"),
    ),
    ("This is not released under the MIT License.", NO_LICENSE_MATCH),
    *[
        (text, NO_LICENSE_MATCH)
        for text in (None, "", "\n\n--\n", "Copyright 2030 Nobody")
    ],
]


def test_matches_equivalent_forms_and_rejects_modified_text(spark):
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(CASES)]
    matches_df = scan_licenses(
        documents(spark, [*rows, rows[0], (1, None), (None, MIT)])
    )
    assert collect_sorted_rows(matches_df) == [
        (doc_id, *expected) for doc_id, (_, expected) in enumerate(CASES)
    ]


def test_built_in_licenses_have_unique_digests(spark):
    digests_df = built_in_catalog(spark).select(
        canonical_digest("text").alias("digest"), "license"
    )
    assert digests_df.distinct().groupBy("digest").count().filter("count > 1").isEmpty()


def test_reads_catalog_from_directory(spark, tmp_path, no_broadcast):
    # Both license texts are synthetic.
    (tmp_path / "Own-1.0.txt").write_text("You may analyse\nthis programme.")
    (tmp_path / "GPL-3.0-only").write_text("Stands in for a long text.")
    rows = [
        (1, "You may analyze this program!"),
        (2, "STANDS IN FOR A LONG TEXT"),
        (3, MIT),
    ]
    assert collect_sorted_rows(
        scan_licenses(documents(spark, rows), read_catalog(spark, str(tmp_path)))
    ) == [
        (1, ["Own-1.0"], "unclassified", "text"),
        (2, ["GPL-3.0-only"], "copyleft", "text"),
        (3, *NO_LICENSE_MATCH),
    ]


def test_handles_nulls_duplicates_and_empty_tables(spark):
    entries = [
        ("B", None, "x"),
        ("A", "copyleft", "X."),
        (None, "reserved", "x"),
        ("C", "", None),
    ]
    catalog_df = create_df(
        spark, entries * 2, "license string, terms string, text string"
    )
    docs_df = documents(spark, [(1, "x"), (2, None)])
    matches_df = scan_licenses(docs_df, catalog_df)
    assert collect_sorted_rows(matches_df) == [
        (1, ["A", "B"], "unclassified", "text"),
        (2, *NO_LICENSE_MATCH),
    ]
    assert collect_sorted_rows(scan_licenses(docs_df, catalog_df.limit(0))) == [
        (1, *NO_LICENSE_MATCH),
        (2, *NO_LICENSE_MATCH),
    ]
    assert scan_licenses(documents(spark, []), catalog_df).isEmpty()
