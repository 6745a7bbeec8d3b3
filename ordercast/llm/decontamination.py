"""Detect benchmark contamination with a prefix-filtered set join, using only the DataFrame API.

Each window of a benchmark item is a set of *tokens*: short word shingles paired with their offsets.
A document span that contains k of a window's n tokens must contain at least one of any n - k + 1 of
them. Only the window's least frequent tokens in the corpus, its *prefix*, are therefore joined to
the documents. Each match gives a candidate position for the window, and candidates that fit within
the document are verified token by token.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    asc_nulls_first,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ordercast.llm.joins import fits_broadcast, join_side_table
from ordercast.llm.scratch import stored
from ordercast.llm.tables import document_texts, typed
from ordercast.llm.text import ascii_lower, or_empty
from ordercast.operators.skew import join_with_salt
from ordercast.sources.folders import materialize

WINDOW_WORDS = 13
SHINGLE_WORDS = 4
CONTAMINATED_PERCENT = 5
# Matches digits, lowercase letters and all non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BLOOM_FILTER_SIZE = 1 << 21


def _extract_words(text_col: str) -> Column:
    return regexp_extract_all(ascii_lower(or_empty(text_col)), lit(WORD_PATTERN), 0)


def _word_ngrams(words_col: str, width: int) -> Column:
    """Return all n-grams of ``width`` words, or a single shorter one if there are too few words."""
    starts = sequence(lit(1), greatest(size(words_col) - width + 1, lit(1)))
    return transform(starts, lambda start: F.slice(words_col, start, width))


def _assign_unique_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Assign a unique ID to each distinct row, materializing the result to keep the IDs stable."""
    return materialize(df.distinct().withColumn(id_col, monotonically_increasing_id()))


def _document_shingles(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return one row per word position and width, with its shingle or null if too few words remain.

    Every document has a row at ``position`` 0, even if it has no words.
    """
    shifted = [
        F.slice("words", k + 1, size("words")).alias(f"w{k}")
        for k in range(max(widths))
    ]
    ngrams = texts.select("doc_id", _extract_words("text").alias("words")).select(
        "doc_id", size("words").alias("n_words"), arrays_zip(*shifted).alias("runs")
    )
    words = [col(f"run.w{k}") for k in range(max(widths))]
    shingles = [
        when(words[k - 1].isNotNull(), concat_ws(" ", *words[:k])) for k in widths
    ]
    return ngrams.select(
        "doc_id", "n_words", posexplode_outer("runs").alias("at", "run")
    ).select(
        "doc_id",
        "n_words",
        coalesce("at", lit(0)).alias("position"),
        explode(array(*shingles)).alias("shingle"),
    )


def _apply_bloom_filter(shingles: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Drop most out-of-vocabulary shingles using a fixed-size Bloom filter."""
    shingle_hash = xxhash64("shingle")
    block_index = pmod(shiftright(shingle_hash, 12), lit(BLOOM_FILTER_SIZE)).alias(
        "cell"
    )
    first_mask, second_mask = (
        call_function(
            "shiftleft", lit(1).cast("bigint"), pmod(bit, lit(64)).cast("int")
        )
        for bit in (shingle_hash, shiftright(shingle_hash, 6))
    )
    bitmask = first_mask.bitwiseOR(second_mask)
    bloom_filter = vocabulary.groupBy(block_index).agg(bit_or(bitmask).alias("bits"))
    return (
        shingles.select("*", block_index)
        .join(broadcast(bloom_filter), "cell", "left")
        .filter((col("bits").bitwiseAND(bitmask) == bitmask) | (col("position") == 0))
        .select(shingles.columns)
    )


def _build_postings(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Build positional postings for the benchmark tokens in a single pass over the corpus.

    Rows at position 0 are kept even if ``token`` is null, to preserve every document's length.
    """
    widths = vocabulary.agg(collect_set(size(split("shingle", " ")))).first()[0]
    shingles = _document_shingles(texts, sorted(widths) or [1])
    if fits_broadcast(vocabulary):
        joined_df = shingles.join(broadcast(vocabulary), "shingle", "left")
    else:
        joined_df = join_with_salt(
            materialize(_apply_bloom_filter(shingles, vocabulary)),
            vocabulary,
            "shingle",
            "left",
        )
    return materialize(
        joined_df.filter("token IS NOT NULL OR position = 0").drop("shingle")
    )


def _find_occurrences(postings: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``start``, ``window_id`` and ``length`` for each window match."""
    token_counts = postings.groupBy("token").count()
    by_frequency = Window.partitionBy("window_id").orderBy(
        asc_nulls_first("count"), "offset"
    )
    prefixes = materialize(
        tokens.join(token_counts, "token", "left")
        .withColumn("rank", row_number().over(by_frequency))
        .filter("rank <= n_tokens - needed + 1 AND count > 0")
        .select("token", "window_id", "offset", "length")
    )
    candidates = (
        join_side_table(postings, prefixes, "token")
        .filter("n_words >= length")
        .withColumn("start", expr("position - offset"))
        .filter("start >= 0 AND start + length <= n_words")
        .select("doc_id", "start", "window_id")
        .distinct()
    )
    return (
        join_side_table(candidates, tokens, "window_id")
        .withColumn("position", expr("start + offset"))
        .join(postings, ["doc_id", "position", "token"], "left_semi")
        .groupBy("doc_id", "start", "window_id", "length", "needed")
        .count()
        .filter("count >= needed")
        .drop("count", "needed")
    )


def _merge_hit_spans(occurrences: DataFrame) -> DataFrame:
    """Merge each document's matches into ``spans`` and count the covered words as ``n_hit``."""
    by_position = Window.partitionBy("doc_id").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        by_position.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        occurrences.selectExpr("doc_id", "start", "start + length AS stop")
        .withColumn("after_gap", col("start") > prev_max_stop)
        .withColumn("span", count_if("after_gap").over(by_position))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy("doc_id")
        .agg(
            F.sum(expr("stop - start")).alias("n_hit"),
            sort_array(collect_list(struct("start", "stop"))).alias("spans"),
        )
    )


@stored
def benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    containment_percent: int = 100,
    contaminated_percent: int = CONTAMINATED_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Compute each document's word-level overlap with the benchmark items.

    ASCII letters are lowercased, and non-alphanumeric ASCII characters delimit words. A window is
    ``window_words`` consecutive words of an item, or the entire item if it is shorter. It matches a
    document span of the same length that contains at least ``containment_percent`` of its shingles
    at the same offsets; 100 requires an exact match.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_hit``, the matched ``spans`` of word
    positions (zero-based, ``stop`` exclusive), the matching ``item_ids`` as sorted strings, and
    ``contaminated``, which is true if ``n_hit`` is positive and at least ``contaminated_percent``
    of ``n_words``.

    Null text is treated as empty in both documents and items, and long texts are never truncated.
    Documents with a null ID are dropped; for duplicate IDs, the maximum text value is used. All
    rows with the same item ID are searched for, and the ID is reported once. Items with a null ID
    count toward the overlap but are not listed in ``item_ids``. Other columns are ignored. Texts
    with no words produce no matches, and neither does an empty benchmark.
    """
    if min(window_words, shingle_words) < 1 or not 0 < containment_percent <= 100:
        raise ValueError(
            "windows and shingles need a word, and containment must be 1 to 100"
        )
    item_windows = (
        typed(benchmark, item_id="string", text="string")
        .select("item_id", _extract_words("text").alias("words"))
        .filter(size("words") > 0)
        .select("item_id", explode(_word_ngrams("words", window_words)).alias("words"))
    )
    windows = _assign_unique_ids(item_windows.select("words"), "window_id")
    shingles = (
        windows.withColumn("runs", _word_ngrams("words", shingle_words))
        .selectExpr(
            "window_id", "size(words) AS length", "size(runs) AS n_tokens", "runs"
        )
        .withColumn(
            "needed", expr(f"(n_tokens * {containment_percent:d} + 99) DIV 100")
        )
        .select("*", posexplode("runs").alias("offset", "run"))
        .withColumn("shingle", array_join("run", " "))
        .drop("runs", "run")
    )
    vocabulary = _assign_unique_ids(shingles.select("shingle"), "token")
    tokens = materialize(shingles.join(vocabulary, "shingle").drop("shingle"))

    postings = _build_postings(document_texts(documents), vocabulary)
    occurrences = materialize(
        _find_occurrences(postings.filter("token IS NOT NULL"), tokens)
    )
    item_map = materialize(item_windows.join(windows, "words").drop("words").distinct())
    matched_items = (
        join_side_table(
            occurrences.select("doc_id", "window_id").distinct(), item_map, "window_id"
        )
        .groupBy("doc_id")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    n_hit = coalesce("n_hit", lit(0))
    n_words = col("n_words")
    return (
        postings.filter("position = 0")
        .groupBy("doc_id")
        .agg(F.max("n_words").cast("bigint").alias("n_words"))
        .join(_merge_hit_spans(occurrences), "doc_id", "left")
        .join(matched_items, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            coalesce("spans", array()).alias("spans"),
            coalesce("item_ids", array()).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= contaminated_percent * n_words)).alias(
                "contaminated"
            ),
        )
    )
