"""Two variable-order character Markov models, trained and applied using only the DataFrame API.

Each model predicts a character by interpolating its preceding contexts, shortest first, with
Witten-Bell smoothing: a context seen n times with t distinct successors gives
``(count + t * lower_order_prob) / (n + t)``. Rare contexts are pruned, so the effective order
depends on the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    log,
    map_from_entries,
    map_values,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    substring,
    try_divide,
    when,
)

from ordercast.llm.joins import join_side_table
from ordercast.llm.text import ascii_lower, or_empty
from ordercast.sources.folders import materialize

START, END, OTHER = "\x02", "\x03", "\x1a"
# Printable ASCII, minus uppercase letters and the digits 1 to 9, plus END and OTHER.
ALPHABET_SIZE = 95 - 26 - 9 + 2
# Log ratios are summed as fixed-point integers so that scores do not depend on row order.
STEPS_PER_NAT = 1_000_000


def symbols(text_col: str) -> Column:
    """Lowercase the text, then map digits to 0 and anything but printable ASCII to ``OTHER``."""
    normalized = regexp_replace(ascii_lower(or_empty(text_col)), "[1-9]", "0")
    return regexp_replace(normalized, r"[^\x20-\x7E]", OTHER)


def _explode_ngrams(max_order: int) -> Column:
    """Explode ``symbols`` into one n-gram per character and ``END``, with its longest context."""
    padded = concat(lit(START * max_order), "symbols", lit(END))
    return explode(regexp_extract_all(padded, lit(f"(?=(.{{{max_order + 1}}}))"), 1))


def _with_contexts(ngrams: DataFrame, max_order: int) -> DataFrame:
    """Expand each ``gram`` to one row per ``order``, with its ``context`` and ``next`` character."""
    contexts = [
        substring("gram", max_order - order + 1, order)
        for order in range(max_order + 1)
    ]
    return ngrams.select(
        "*",
        substring("gram", -1, 1).alias("next"),
        posexplode(array(*contexts)).alias("order", "context"),
    )


def fit_models(
    examples: DataFrame, max_order: int, min_context_count: int
) -> DataFrame:
    """Count successors per ``context`` and class, given ``symbols`` and ``is_rejected`` columns."""
    ngram_counts = (
        examples.select("is_rejected", _explode_ngrams(max_order).alias("gram"))
        .groupBy("gram", "is_rejected")
        .count()
    )
    successor = struct("next", "count")
    is_rejected = col("is_rejected")
    return materialize(
        _with_contexts(ngram_counts, max_order)
        .groupBy("context", "next", "is_rejected")
        .agg(F.sum("count").alias("count"))
        .groupBy("context")
        .agg(
            map_from_entries(collect_list(when(~is_rejected, successor))).alias(
                "accepted"
            ),
            map_from_entries(collect_list(when(is_rejected, successor))).alias(
                "rejected"
            ),
            F.sum("count").alias("count"),
        )
        .filter(col("count") >= min_context_count)
        .drop("count")
    )


def _interpolation_terms(model_col: str) -> Column:
    """Return a context's discounted probability (``own``) and backoff weight (``escape``)."""
    n_successors = size(model_col)
    total = aggregate(
        map_values(model_col), n_successors.cast("bigint"), lambda acc, x: acc + x
    )
    discounted_prob = try_divide(col(model_col)[col("next")], total)
    return struct(
        coalesce(discounted_prob, lit(0.0)).alias("own"),
        coalesce(try_divide(n_successors, total), lit(1.0)).alias("escape"),
    ).alias(model_col)


def _log_probability(terms: Column) -> Column:
    uniform = lit(1 / ALPHABET_SIZE)
    return log(
        aggregate(terms, uniform, lambda p, term: term["own"] + term["escape"] * p)
    )


def compute_log_ratios(
    sequences: DataFrame, models: DataFrame, max_order: int
) -> DataFrame:
    """Return each ``symbols_id``'s ``log_ratio``: rejected minus accepted, in nats per character."""
    ngrams = sequences.select("symbols_id", _explode_ngrams(max_order).alias("gram"))
    term = struct(
        "order", _interpolation_terms("accepted"), _interpolation_terms("rejected")
    )
    terms = col("steps")
    log_ratio = _log_probability(terms["rejected"]) - _log_probability(
        terms["accepted"]
    )
    ngram_ratios = materialize(
        join_side_table(
            _with_contexts(ngrams.select("gram").distinct(), max_order),
            models,
            "context",
            "left",
        )
        .groupBy("gram")
        .agg(sort_array(collect_list(term)).alias("steps"))
        .select("gram", F.round(log_ratio * STEPS_PER_NAT).cast("bigint").alias("gap"))
    )
    return (
        join_side_table(ngrams, ngram_ratios, "gram")
        .groupBy("symbols_id")
        .agg((F.sum("gap") / count("*") / STEPS_PER_NAT).alias("log_ratio"))
    )
