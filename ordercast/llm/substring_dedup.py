"""Substring deduplication across documents using a compacted De Bruijn graph.

1. Each k-word window is an edge, and each document is a walk over the edges (``repeat_walks``).
2. The graph branches wherever a walk enters or exits a run of repeated edges. Consecutive junctions
   delimit a nonbranching *path*, which a walk traverses either fully or not at all. Joining walks
   to paths expresses each document in terms of the compacted graph.
3. All occurrences of a path, including the source occurrence, are verified by content digest. An
   occurrence is removed only if a document with a smaller id contains exactly the same words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    explode,
    expr,
    inline,
    lead,
    lit,
    sequence,
    shiftright,
    sort_array,
    struct,
)

from ordercast.llm import arrays
from ordercast.llm.repeat_walks import repeat_walks
from ordercast.llm.scratch import stored
from ordercast.llm.tables import document_texts
from ordercast.operators.skew import join_with_salt
from ordercast.sources.folders import materialize

WINDOW_WORDS = 13
FINGERPRINT_BITS = 32
# Join walks to paths on buckets of 2 ** 7 source positions, so a long source is not a hot key.
STRETCH_BITS = 7

_PATH_KEYS = ["source_id", "source_start", "n_edges"]
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))


def nonbranching_paths(walks: DataFrame) -> DataFrame:
    """Return the source coordinates, ``n_edges`` and ``n_walks`` of each compacted repeated path."""
    entry_event = struct(F.col("source_start"), lit(1).alias("change"))
    exit_event = struct(
        expr("source_start + n_edges AS source_start"), lit(-1).alias("change")
    )
    source_window = Window.partitionBy("source_id").orderBy("source_start")
    junctions = (
        walks.select("source_id", inline(array(entry_event, exit_event)))
        .groupBy("source_id", "source_start")
        .agg(F.sum("change").alias("change"))
    )
    return junctions.select(
        "source_id",
        "source_start",
        (lead("source_start").over(source_window) - F.col("source_start")).alias(
            "n_edges"
        ),
        F.sum("change").over(source_window).alias("n_walks"),
    ).filter("n_walks > 0")


def _find_occurrences(walks: DataFrame, paths: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``start`` of every path occurrence, in its source and in walks."""
    first_bucket = shiftright("source_start", STRETCH_BITS)
    last_bucket = shiftright(expr("source_start + n_edges - 1"), STRETCH_BITS)
    bucketed_walks = walks.select(
        "doc_id",
        "start",
        "source_id",
        F.col("source_start").alias("enters"),
        expr("source_start + n_edges").alias("leaves"),
        explode(sequence(first_bucket, last_bucket)).alias("stretch"),
    )
    bucketed_paths = paths.withColumn("stretch", first_bucket)
    return (
        join_with_salt(
            bucketed_walks, bucketed_paths, ["source_id", "stretch"], "inner"
        )
        .filter("enters <= source_start AND source_start < leaves")
        .selectExpr("doc_id", "start + source_start - enters AS start", *_PATH_KEYS)
        .union(paths.select("source_id", "source_start", *_PATH_KEYS))
    )


def _with_digests(occurrences: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Add a ``digest`` column: the SHA-256 of each occurrence's words, truncated to 128 bits."""

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_text_batches(batches):
            occurrence_batch = pa.RecordBatch.from_struct_array(
                batch["places"].flatten()
            )
            words = [text.split() for text in arrays.text_bytes(batch["text"])]
            rows = batch["places"].value_parent_indices()
            spans = (
                col.to_pylist()
                for col in (
                    rows,
                    occurrence_batch["start"],
                    occurrence_batch["n_edges"],
                )
            )
            digests = [
                hashlib.sha256(
                    b" ".join(words[row][start : start + n + width - 1])
                ).digest()[:16]
                for row, start, n in zip(*spans, strict=True)
            ]
            yield occurrence_batch.append_column(
                "digest", pa.array(digests, pa.binary())
            )

    occurrences_by_doc = occurrences.groupBy("doc_id").agg(
        collect_list(struct("*")).alias("places")
    )
    schema = f"{occurrences.schema.toDDL()}, digest binary"
    return materialize(
        texts.join(occurrences_by_doc, "doc_id").mapInArrow(compute_digests, schema)
    )


def _distinct_path_variants(hashed: DataFrame) -> DataFrame:
    """Return one row per path and digest, with the smallest document id as ``first_id``."""
    return materialize(
        hashed.groupBy(*_PATH_KEYS, "digest").agg(F.min("doc_id").alias("first_id"))
    )


def _find_repeats(occurrences: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Return the occurrences whose words also appear in a document with a smaller id."""
    hashed = _with_digests(occurrences, texts, width)
    variants = _distinct_path_variants(hashed)
    # Fingerprint collisions can give a path partially matching variants, so compare those per edge.
    colliding_paths = (
        variants.filter("n_edges > 1").groupBy(_PATH_KEYS).count().filter("count > 1")
    )
    if not colliding_paths.isEmpty():
        edges = (
            join_with_salt(hashed, colliding_paths, _PATH_KEYS, "inner")
            .withColumn("step", explode(expr("sequence(0, n_edges - 1)")))
            .selectExpr(
                "doc_id", "start + step", "source_id", "source_start + step", "1"
            )
            .toDF(*occurrences.columns)
        )
        hashed = hashed.union(_with_digests(edges, texts, width))
        variants = _distinct_path_variants(hashed)
    return join_with_salt(hashed, variants, [*_PATH_KEYS, "digest"], "inner").filter(
        "doc_id > first_id"
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_text_batches(batches):
        cleaned_texts = []
        n_words = []
        n_removed = []
        removed_spans = []
        texts = arrays.text_bytes(batch["text"])
        for text, spans in zip(texts, batch["spans"].to_pylist(), strict=True):
            words, merged = text.split(), []
            for span in spans or ():
                if merged and span["start"] <= merged[-1]["stop"]:
                    merged[-1]["stop"] = max(merged[-1]["stop"], span["stop"])
                else:
                    merged.append(span)
            keep_mask = bytearray([1]) * len(words)
            for span in merged:
                keep_mask[span["start"] : span["stop"]] = bytes(
                    span["stop"] - span["start"]
                )
            cleaned_texts.append(b" ".join(compress(words, keep_mask)))
            n_words.append(len(words))
            n_removed.append(keep_mask.count(0))
            removed_spans.append(merged)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": n_words,
                "n_removed": n_removed,
                "removed": pa.array(removed_spans, _SPANS_TYPE),
                "text": pa.array(cleaned_texts, pa.binary()).view(pa.string()),
            }
        )


@stored
def _find_repeated_spans(
    texts: DataFrame, width: int, fingerprint_bits: int
) -> DataFrame:
    """Return the sorted word ``spans`` to remove per ``doc_id``. Spans may overlap."""
    walks = materialize(repeat_walks(texts, width, fingerprint_bits))
    paths = materialize(nonbranching_paths(walks))
    span = struct("start", expr(f"start + n_edges + {width - 1}").alias("stop"))
    return (
        _find_repeats(_find_occurrences(walks, paths), texts, width)
        .groupBy("doc_id")
        .agg(sort_array(collect_list(span)).alias("spans"))
    )


def remove_repeats(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    fingerprint_bits: int = FINGERPRINT_BITS,
) -> DataFrame:
    """Remove every run of ``window_words`` words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. All windows are matched
    against the original input, and repeats within a single document are kept. Lowering
    ``fingerprint_bits`` (at most 32) increases verification work but never changes the result.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (zero-based
    word spans with an exclusive ``stop``) and ``text`` (the remaining words joined by spaces).

    Null or blank text yields zero words and an empty string. Texts shorter than a window keep all
    their words, and long texts are never truncated. Among duplicates, the smallest id keeps its
    words. Rows with a null id are dropped, and duplicate ids resolve to the greatest text. Other
    columns are ignored, and empty input produces empty output.
    """
    if window_words < 1 or not 0 <= fingerprint_bits <= 32:
        raise ValueError(
            "a window needs at least one word, and a fingerprint has 0 to 32 bits"
        )
    texts = document_texts(documents)
    spans = _find_repeated_spans(texts, window_words, fingerprint_bits)
    return texts.join(spans, "doc_id", "left").mapInArrow(
        _remove_spans,
        "doc_id bigint, n_words bigint, n_removed bigint,"
        " removed array<struct<start: int, stop: int>>, text string",
    )
