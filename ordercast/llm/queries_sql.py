"""Brute-force DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_SPACED_WORD = r"'[^\x20\x09-\x0D]+'"
_PLAIN_WORD = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"
_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"


def _word_windows_sql(table: str, key: str, width: int) -> str:
    """Build SQL that explodes ``w`` into words, with position ``p`` and the n-gram ``run`` at p."""
    return f"""
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY {key} ORDER BY p ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING) AS run
    FROM (SELECT * EXCLUDE (w), len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS p
          FROM {table})"""


NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE
words AS (SELECT doc_id, regexp_extract_all({_LOWERED}, {_SPACED_WORD}) AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, run FROM ({_word_windows_sql("words", "doc_id", 5)}) WHERE p = 1 OR p + 4 <= n),
sizes AS (
    SELECT doc_id, count(run) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
          FROM shingles a JOIN shingles b ON a.run = b.run AND a.doc_id <> b.doc_id GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.n + b.n - common)),
reached AS (
    SELECT doc_id, doc_id AS node FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON node = one)
SELECT doc_id, n AS n_shingles, component_id,
       (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN (SELECT doc_id, min(node) AS component_id FROM reached GROUP BY ALL) USING (doc_id)
"""

REPEATED_PASSAGE_REMOVAL = f"""
WITH words AS (SELECT doc_id, regexp_extract_all(text, {_SPACED_WORD}) AS w FROM documents),
windows AS (
    SELECT *, p + 12 <= n AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeats
    FROM ({_word_windows_sql("words", "doc_id", 13)})),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY p ROWS 12 PRECEDING) AS removed
    FROM windows)
SELECT doc_id, count(p) AS n_words, count(p) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY p) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

BENCHMARK_CONTAMINATION = f"""
WITH words AS (SELECT doc_id, regexp_extract_all({_LOWERED}, {_PLAIN_WORD}) AS w FROM documents),
items AS (
    SELECT row_number() OVER () AS item_no, item_id::VARCHAR AS item_id,
           regexp_extract_all({_LOWERED}, {_PLAIN_WORD}) AS w
    FROM benchmark),
runs AS ({_word_windows_sql("words", "doc_id", 13)}),
windows AS ({_word_windows_sql("items", "item_no", 13)}),
occurrences AS (
    SELECT doc_id, d.p, 13 AS length, item_id
    FROM runs d JOIN windows i USING (run) WHERE i.p + 12 <= i.n
    UNION ALL
    SELECT doc_id, d.p, i.n, item_id
    FROM runs d JOIN windows i USING (word)
    WHERE i.p = 1 AND i.n < 13 AND starts_with(d.run || ' ', i.run || ' ')),
hits AS (SELECT doc_id, item_id, unnest(range(p, p + length)) AS p FROM occurrences)
SELECT doc_id, n_words, count(DISTINCT p) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(w) AS n_words FROM words) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
