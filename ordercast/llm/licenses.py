"""License detection by hashing canonicalized text, using only the DataFrame API.

Texts that differ only in case, punctuation, layout, copyright lines or regional spelling have the
same canonical form. Its SHA-256 is hash-joined to the catalog's digests. A match always covers an
entire text, paragraph or line, so a modified or negated license is never mistaken for the original.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    collect_set,
    element_at,
    explode,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    unhex,
    when,
)

from ordercast.llm.joins import join_side_table
from ordercast.llm.license_catalog import LICENSE_CATEGORIES, built_in_catalog
from ordercast.llm.tables import document_texts, typed
from ordercast.llm.text import or_empty
from ordercast.sources.folders import materialize

# Substring replacements that normalize spelling variants. The catalog is normalized the same way,
# so side effects such as "shall" becoming "shal" are harmless.
SPELLING_REPLACEMENTS = {
    "&": "and",
    "artefact": "artifact",
    "dgement": "dgment",
    "https": "http",
    "isa": "iza",
    "ise": "ize",
    "licenc": "licens",
    "ll": "l",
    "offence": "offense",
    "ogue": "og",
    "our": "or",
    "owner": "holder",
    "programme": "program",
    "tre": "ter",
    "whilst": "while",
    "yse": "yze",
}
# Matches a copyright line, up to any trailing "all rights reserved". A symbol, year or placeholder
# is required because a wrapped line of license text can also start with the word "copyright".
COPYRIGHT_LINE = (
    r"(?:copyright[ \t:]*(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)[ \t]*\d{4})"
    r".{0,200}?(?=all rights reserved|$)"
)
RIGHTS_RESERVED = "alrightsreserved"
SCOPES = ("text", "paragraph", "line")


def _canonicalize_lines(text_col: str) -> Column:
    """Strip copyright lines, normalize case and spelling, and keep letters, digits and newlines."""
    lines = regexp_replace(
        lower(or_empty(text_col)),
        rf"(?m)^[^\p{{L}}\p{{N}}\n]{{0,80}}{COPYRIGHT_LINE}",
        "",
    )
    for variant, replacement in SPELLING_REPLACEMENTS.items():
        lines = replace(lines, lit(variant), lit(replacement))
    return regexp_replace(lines, r"[^\p{L}\p{N}\n]+", "")


def _digest(lines: Column) -> Column:
    """The digest of canonical lines. "All rights reserved" counts only where it stands alone."""
    joined = replace(lines, lit("\n"), lit(""))
    stripped = replace(joined, lit(RIGHTS_RESERVED), lit(""))
    return when(lines.rlike("[^\n]"), unhex(sha2(stripped, 256)))


def canonical_digest(text_col: str) -> Column:
    """Return the SHA-256 of the canonicalized text, or null if no content remains."""
    return _digest(_canonicalize_lines(text_col))


def _digests_by_scope(texts: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``scope`` (``SCOPES`` index) and ``digest`` per text, paragraph and line."""
    full_text = array("lines")
    paragraphs = split("lines", "\n{2,}")
    segments = array(
        full_text, array_except(paragraphs, full_text), split("lines", "\n")
    )
    return (
        texts.select("doc_id", _canonicalize_lines("text").alias("lines"))
        .select("doc_id", posexplode(segments).alias("scope", "units"))
        .select("doc_id", "scope", explode("units").alias("unit"))
        .select("doc_id", "scope", _digest(col("unit")).alias("digest"))
    )


def scan_licenses(documents: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Match each document's full text, paragraphs and lines against a license catalog.

    Returns one row per document: ``doc_id``, the sorted ``licenses`` detected, their most
    restrictive ``terms``, and the widest ``scope`` that matched. If the full text matches,
    paragraph and line matches are not reported. If nothing matches, ``licenses`` is empty and
    ``terms`` and ``scope`` are null.

    Null or empty text matches nothing, and text is never truncated. Catalog rows with the same
    canonical text all match, rows without a name or text are ignored, and unknown terms are treated
    as unclassified. Documents with a null id are dropped, and duplicate ids keep the
    lexicographically greatest text. Other columns are ignored. Empty input yields an empty result.
    """
    if catalog is None:
        catalog = built_in_catalog(documents.sparkSession)
    category = when(col("terms").isin(*LICENSE_CATEGORIES), col("terms")).otherwise(
        "unclassified"
    )
    catalog_digests = materialize(
        typed(catalog, license="string", terms="string", text="string")
        .select(
            canonical_digest("text").alias("digest"),
            "license",
            array_position(lit(list(LICENSE_CATEGORIES)), category)
            .cast("int")
            .alias("strictness"),
        )
        .dropna()
        .distinct()
    )
    texts = document_texts(documents)
    match_summary = struct(
        sort_array(collect_set("license")).alias("licenses"),
        element_at(lit(list(LICENSE_CATEGORIES)), F.max("strictness")).alias("terms"),
        lit(list(SCOPES))[F.min("scope")].alias("scope"),
    )
    matches = (
        join_side_table(_digests_by_scope(texts), catalog_digests, "digest")
        .groupBy("doc_id", (col("scope") > 0).alias("is_part"))
        .agg(match_summary.alias("finding"))
        .groupBy("doc_id")
        .agg(min_by("finding", "is_part").alias("finding"))
    )
    return texts.join(matches, "doc_id", "left").select(
        "doc_id",
        coalesce("finding.licenses", array()).alias("licenses"),
        "finding.terms",
        "finding.scope",
    )
