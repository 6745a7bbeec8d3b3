"""Compact shingle sets for computing document similarity.

A shingle unique to one document counts towards its set size but never towards an intersection. Most
shingles are unique, so each set is stored as its size and its *shared* shingles, called tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordercast.llm import arrays
from ordercast.llm.buckets import Buckets
from ordercast.llm.shingles import mix64, shingles
from ordercast.llm.worker_memory import map_batches
from ordercast.sources.folders import materialize

_POSTINGS_SCHEMA = "doc_id array<bigint>, token array<bigint>"


def _distinct_shingle_hashes(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each distinct shingle in each lowercased text."""
    lowercased = [text.lower() for text in arrays.text_bytes(texts)]
    rows, _, hashes = shingles(lowercased, width, keep_short=True)
    packed_keys = np.sort(rows << 32 | arrays.first_occurrence_indices(hashes))
    packed_keys = packed_keys[arrays.run_starts(packed_keys)]
    return packed_keys >> 32, hashes[packed_keys & 0xFFFFFFFF]


def count_distinct_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id`` and the distinct shingle count ``n_shingles`` for every document."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_text_batches(batches):
            rows, _ = _distinct_shingle_hashes(batch["text"], width)
            counts = np.bincount(rows, minlength=batch.num_rows)
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_shingles": counts})

    return map_batches(texts, count_shingles, "doc_id bigint, n_shingles bigint")


def _document_buckets(doc_ids: np.ndarray, n_buckets: int) -> np.ndarray:
    return mix64(doc_ids).view(np.int64) % n_buckets


def _partition_by_token(
    batch: pa.RecordBatch, width: int, buckets: Buckets
) -> pa.RecordBatch:
    """Route the first posting of each token in a slice to the token's hash bucket.

    The remaining postings are already known to be shared and are partitioned by document. This
    limits skew: even a frequent token adds one entry per slice to its bucket.
    """
    rows, tokens = _distinct_shingle_hashes(batch["text"], width)
    doc_ids = batch["doc_id"].to_numpy()
    first_idx = arrays.first_occurrence_indices(tokens)
    bucket_ids = np.where(
        first_idx == np.arange(len(first_idx)),
        tokens % buckets.n_buckets,
        _document_buckets(doc_ids, buckets.n_buckets)[rows],
    )
    is_shared = np.bincount(first_idx)[first_idx] > 1
    return buckets.pack(
        bucket_ids, doc_id=doc_ids[rows], token=tokens, shared=is_shared
    )


def _group_by_document(rows: pa.Table) -> pa.Table:
    doc_ids, tokens = arrays.unpack(rows, "doc_id", "token")
    order = np.lexsort((tokens, doc_ids))
    starts = arrays.run_starts(doc_ids[order])
    return pa.table(
        {
            "doc_id": doc_ids[order[starts]],
            "tokens": arrays.to_list_array(starts, tokens[order]),
        }
    )


def find_shared_tokens(texts: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id`` and sorted shared shingles as ``tokens``, for documents that have any."""
    buckets = Buckets.of_texts(texts)

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _partition_by_token(batch, width, buckets)
            for batch in arrays.slice_text_batches(batches)
        )

    def filter_shared(rows: pa.Table) -> pa.Table:
        doc_ids, tokens, is_shared_in_slice = arrays.unpack(
            rows, "doc_id", "token", "shared"
        )
        first_idx = arrays.first_occurrence_indices(tokens)
        is_shared = is_shared_in_slice | (np.bincount(first_idx)[first_idx] > 1)
        bucket_ids = _document_buckets(doc_ids[is_shared], buckets.n_buckets)
        return pa.table(
            buckets.pack(bucket_ids, doc_id=doc_ids[is_shared], token=tokens[is_shared])
        )

    # Sort so that a retried task produces the same slices and bucket assignments.
    sorted_texts = texts.sortWithinPartitions("doc_id")
    postings = map_batches(
        sorted_texts,
        partition_batches,
        buckets.schema(f"{_POSTINGS_SCHEMA}, shared array<boolean>"),
    )
    shared = materialize(
        buckets.apply(postings, filter_shared, buckets.schema(_POSTINGS_SCHEMA))
    )
    return buckets.apply(
        shared, _group_by_document, "doc_id bigint, tokens array<bigint>"
    )
