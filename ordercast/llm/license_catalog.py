"""Catalogs of known license texts, with columns ``license``, ``terms`` and ``text``."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    create_map,
    explode,
    lit,
    regexp_replace,
)

from ordercast.sources.literals import create_literal_df

# Ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "non_commercial",
    "unclassified",
    "reserved",
)

# A one-line notice is a subject and verb, followed by a license name or SPDX identifier.
NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This file is",
    "This project is",
    "This software is",
    "Text is",
)
NOTICE_VERBS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)

LICENSE_NAMES = {
    "CC0-1.0": ("public_domain", "CC0", "CC0 1.0 Universal"),
    "Unlicense": ("public_domain",),
    "MIT": ("permissive",),
    "ISC": ("permissive",),
    "BSD-2-Clause": ("permissive", "2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("permissive", "3-Clause BSD", "New BSD"),
}
VERSIONED_LICENSE_NAMES = {
    "Apache": ("permissive", "Apache License", ("2.0",)),
    "MPL": ("copyleft", "Mozilla Public License", ("2.0",)),
    "GPL": ("copyleft", "GNU General Public License", ("2.0", "3.0")),
    "LGPL": ("copyleft", "GNU Lesser General Public License", ("2.1", "3.0")),
    "AGPL": ("copyleft", "GNU Affero General Public License", ("3.0",)),
    "CC-BY": ("permissive", "Creative Commons Attribution", ("3.0", "4.0")),
    "CC-BY-SA": ("copyleft", "Creative Commons Attribution-ShareAlike", ("3.0", "4.0")),
    "CC-BY-NC": (
        "non_commercial",
        "Creative Commons Attribution-NonCommercial",
        ("3.0", "4.0"),
    ),
}

# Published text of the short licenses and of the standard Apache license header.
MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""
BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
BSD_THIRD_CONDITION = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
APACHE_GRANT = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
"""
LICENSE_TEXTS = {
    "MIT": MIT,
    "ISC": ISC,
    "BSD-2-Clause": BSD_CONDITIONS + BSD_DISCLAIMER,
    "BSD-3-Clause": BSD_CONDITIONS + BSD_THIRD_CONDITION + BSD_DISCLAIMER,
    "Apache-2.0": APACHE_GRANT,
}


def _iter_named_licenses() -> Iterator[tuple[str, str, list[str]]]:
    """Yield each license's identifier, category and the aliases used in notices."""
    for license_id, (category, *aliases) in LICENSE_NAMES.items():
        yield license_id, category, [license_id, *aliases]
    for family, (category, title, versions) in VERSIONED_LICENSE_NAMES.items():
        for version in versions:
            version_variants = dict.fromkeys([version, version.removesuffix(".0")])
            alias_parts = product(
                [family, title], ["", "v", "version"], version_variants
            )
            yield f"{family}-{version}", category, [
                " ".join(parts) for parts in alias_parts
            ]


def built_in_catalog(spark: SparkSession) -> DataFrame:
    """Build a catalog of short license texts, titled and untitled, and common one-line notices."""
    prefixes = [
        " ".join(words) for words in product(NOTICE_SUBJECTS, NOTICE_VERBS, ["", "the"])
    ]
    prefixes += ["License:", "SPDX-License-Identifier:"]
    notices = (
        create_literal_df(
            spark,
            _iter_named_licenses(),
            {"license": "string", "terms": "string", "names": "array<string>"},
        )
        .withColumn("name", explode("names"))
        .withColumn("opening", explode(lit(prefixes)))
        .withColumn("ending", explode(lit(["", "License"])))
        .select(
            "license",
            "terms",
            concat_ws(" ", "opening", "name", "ending").alias("text"),
        )
    )
    text_rows = [
        (license_id, category, title + LICENSE_TEXTS[license_id])
        for license_id, category, _ in _iter_named_licenses()
        if license_id in LICENSE_TEXTS
        for title in (
            "",
            f"{license_id} License",
            f"The {license_id} License ({license_id})",
        )
    ]
    text_rows.append(
        ("LicenseRef-All-Rights-Reserved", "reserved", "All rights reserved.")
    )
    return notices.union(
        create_literal_df(spark, text_rows, dict.fromkeys(notices.columns, "string"))
    )


def read_catalog(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalog from a directory with one file per license, named ``ID`` or ``ID.txt``.

    Unrecognized licenses have ``terms`` set to ``unclassified``.
    """
    category_map = create_map(
        *(lit(value) for entry in _iter_named_licenses() for value in entry[:2])
    )
    license_id = regexp_replace("_metadata.file_name", r"\.txt$", "")
    category = category_map[regexp_replace(license_id, "-(only|or-later)$", "")]
    return spark.read.text(directory, wholetext=True).select(
        license_id.alias("license"),
        coalesce(category, lit("unclassified")).alias("terms"),
        col("value").alias("text"),
    )
