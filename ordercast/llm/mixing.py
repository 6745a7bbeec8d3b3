"""Mix sources to target weights on a low-discrepancy schedule, using only the DataFrame API.

1. Each source is assigned a target word count, which determines its number of fixed-size blocks.
2. Slot i of the mix maps to the i-th van der Corput point and is assigned to the source whose
   cumulative weight interval contains that point. Any range of slots then closely matches the
   target proportions: the error grows with the logarithm of its length, not the square root.
3. Each source's documents are reshuffled per epoch, concatenated and split into blocks. The
   source's r-th slot is joined to its r-th block.

Only ids and sizes are shuffled; the texts are read once, to count their words.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    when,
    xxhash64,
)

from ordercast.llm.joins import join_side_table
from ordercast.llm.tables import deduplicate_by_id, typed
from ordercast.llm.text import word_count
from ordercast.operators.ranking import add_row_numbers_by_order, running_total
from ordercast.sources.folders import materialize
from ordercast.sources.literals import create_literal_df

BLOCK_WORDS = 2048

Weights = Mapping[str | None, float] | Sequence[float]


class Mix(NamedTuple):
    """The result of mixing sources.

    ``pieces``     the mix itself, to be read in order of ``slot``, then ``offset`` within the slot:
                   ``n_words`` words of ``doc_id`` from ``first_word`` (0-based), in an ``epoch``
    ``documents``  per ``doc_id``: its ``source`` and ``size``, the ``source_size``, the source's
                   ``target``, and the number of words ``taken`` from it, including repeats
    """

    pieces: DataFrame
    documents: DataFrame


def _source_key() -> Column:
    """Build a non-null join key for the source that sorts by code point, nulls last."""
    return coalesce(concat(lit("0"), "source"), lit("1")).alias("source_key")


def _with_source_weights(doc_sizes: DataFrame, weights: Weights) -> DataFrame:
    source_sizes = doc_sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size")
    )
    sources = add_row_numbers_by_order(source_sizes, [], ["source_key"]).selectExpr(
        "source_key", "row_no AS source_no", "source_size"
    )
    if isinstance(weights, Mapping):
        schema = {"source": "string", "weight": "double"}
        lookup = create_literal_df(doc_sizes.sparkSession, weights.items(), schema)
        return sources.join(
            lookup.select(_source_key(), "weight"), "source_key", "left"
        ).fillna(0)
    weight_index = pmod(col("source_no") - 1, lit(len(weights))).cast("int")
    return sources.withColumn("weight", lit(list(map(float, weights)))[weight_index])


def _allocate_budget(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's cap."""
    cap = col("source_size").cast("double") * max_epochs
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining_budget, uncapped_weight = sources.agg(
            F.sum("source_size") * budget_share
            - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= words_per_weight
        ):
            return sources.withColumn("target", least(cap, weight * words_per_weight))
        words_per_weight = remaining_budget / uncapped_weight


def schedule_blocks(sources: DataFrame) -> DataFrame:
    """Assign ``n_blocks`` slots to each ``source_no``: one ``slot`` per 0-based ``block``.

    The first 2 ** m van der Corput points are the bit-reversed integers below 2 ** m, so an
    interval of length n contains exactly n points. Slots whose point lies beyond the last interval
    stay empty.
    """
    intervals = materialize(
        running_total(
            sources.filter("n_blocks > 0"), [], ["source_no"], "n_blocks"
        ).selectExpr(
            "source_no", "running_total - n_blocks AS low", "running_total - 1 AS high"
        )
    )
    max_point, n_sources = intervals.agg(F.max("high"), count("*")).first()
    bits = (max_point or 0).bit_length()
    reversed_bits = (
        shiftleft(shiftright("slot", bit).bitwiseAND(1), bits - 1 - bit)
        for bit in range(bits)
    )
    points = sources.sparkSession.range(1 << bits).toDF("slot")
    points = points.withColumn(
        "point", reduce(operator.add, reversed_bits, lit(0).cast("bigint"))
    )

    # Range-join points to intervals through bins, with several bins per source.
    shift = max(bits - n_sources.bit_length() - 4, 0)
    bins = explode(sequence(shiftright("low", shift), shiftright("high", shift)))
    binned_points = points.withColumn("bin", shiftright("point", shift))
    slots = (
        join_side_table(binned_points, intervals.withColumn("bin", bins), "bin")
        .filter("point BETWEEN low AND high")
        .select("source_no", "slot")
    )
    ranked = add_row_numbers_by_order(slots, ["source_no"], ["slot"])
    return ranked.selectExpr("source_no", "row_no - 1 AS block", "slot")


def _split_into_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Concatenate each source's shuffled epochs up to its quota and split them into blocks."""
    epochs = explode(expr("sequence(1, int((quota - 1) DIV source_size) + 1)"))
    doc_epochs = (
        documents.filter("size > 0 AND quota > 0")
        .select("source_no", "doc_id", "size", "quota", epochs.alias("epoch"))
        .withColumn("lot", xxhash64(lit(seed), "epoch", "doc_id"))
    )
    blocks = expr(
        f"sequence(begins DIV {block_words:d}, (ends - 1) DIV {block_words:d})"
    )
    block_start = col("block") * block_words
    piece_start = greatest("begins", block_start)
    return (
        running_total(doc_epochs, ["source_no"], ["epoch", "lot", "doc_id"], "size")
        .withColumn("begins", expr("running_total - size"))
        .withColumn("ends", least("running_total", "quota"))
        .filter("begins < ends")
        .withColumn("block", explode(blocks))
        .select(
            "source_no",
            "block",
            (piece_start - block_start).alias("offset"),
            "doc_id",
            "epoch",
            (piece_start - col("begins")).alias("first_word"),
            (least("ends", block_start + block_words) - piece_start).alias("n_words"),
        )
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> Mix:
    """Build a weighted mix of the sources with ``budget_share`` times the corpus word count.

    ``weights`` is either a mapping from source to weight, defaulting to 0, or a sequence assigned
    cyclically to the sources in code point order. Each source is capped at ``max_epochs`` times its
    word count; the excess is redistributed to the others by weight, up to their caps. Each source
    contributes its target rounded to a whole word, so its last block may be partial and may end
    mid-document. The result is deterministic for a given seed, regardless of input partitioning.

    Words are split on ASCII whitespace. Null or blank texts have size 0 and are never sampled; long
    texts span multiple blocks. A null source is its own source and sorts last. Rows with a null id
    are dropped, and duplicate ids keep the greatest text. Other columns are ignored, and empty
    input produces empty output.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(*values, budget_share) < 0 or min(max_epochs, block_words) < 1:
        raise ValueError(
            "a mix needs weights and a budget of 0 or more, an epoch and a block size"
        )
    typed_docs = typed(documents, doc_id="bigint", text="string", source="string")
    doc_sizes = materialize(
        deduplicate_by_id(typed_docs, "doc_id", "text").select(
            "doc_id", "source", _source_key(), word_count("text").alias("size")
        )
    )
    sources = (
        _allocate_budget(
            materialize(_with_source_weights(doc_sizes, weights)),
            budget_share,
            max_epochs,
        )
        .withColumn("quota", F.round("target").cast("bigint"))
        .withColumn(
            "n_blocks", expr(f"(quota + {block_words - 1:d}) DIV {block_words:d}")
        )
    )
    docs_with_quota = join_side_table(doc_sizes, sources, "source_key")
    pieces = materialize(
        _split_into_blocks(docs_with_quota, block_words, seed)
        .join(
            schedule_blocks(sources.select("source_no", "n_blocks")),
            ["source_no", "block"],
        )
        .select("slot", "offset", "doc_id", "epoch", "first_word", "n_words")
    )
    sampled_counts = pieces.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    doc_stats = docs_with_quota.join(sampled_counts, "doc_id", "left").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "source",
    )
    return Mix(pieces, doc_stats)
