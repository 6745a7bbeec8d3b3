"""Find each document's walks along repeated edges of the corpus's De Bruijn graph.

Every k-word window is an edge from the node of its first k - 1 words to that of its last k - 1. An
edge is identified by its *source coordinates*: the document and position of its first occurrence.
Edges with consecutive coordinates share a node, so a walk along them can be stored as a range.

Edges are compared by short fingerprints to keep the shuffle of all windows small. Identical windows
always map to the same edge. Collisions are rare but possible, so the caller verifies the words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ordercast.llm import arrays
from ordercast.llm.buckets import Buckets
from ordercast.llm.shingles import shingles

# Home bucket ids are kept dense so that they fill bundles. A task with more slices than this shares
# home buckets with subsequent tasks, which does not affect the result.
HOMES_PER_TASK = 128

_COORDINATES = ("doc_id", "position", "source_id", "source_position")
_LINKS_SCHEMA = "doc_id array<bigint>, position array<int>, source_id array<bigint>, source_position array<int>"
_EDGES_SCHEMA = f"{_LINKS_SCHEMA}, fingerprint array<int>, home array<bigint>"
_WALKS_SCHEMA = (
    "doc_id bigint, start int, source_id bigint, source_start int, n_edges int"
)


def _partition_edges(
    batches: Iterator[pa.RecordBatch],
    width: int,
    buckets: Buckets,
    fingerprint_bits: int,
) -> Iterator[pa.RecordBatch]:
    """Route the first occurrence of each edge in a slice to the edge's hash bucket.

    Later occurrences are linked to the first and routed to the slice's own *home* bucket, which has
    a negative id. This limits skew: even a frequent edge adds one entry per slice to its bucket.
    """
    first_home_id = TaskContext.get().partitionId() * HOMES_PER_TASK + 1
    for home_id, batch in enumerate(arrays.slice_text_batches(batches), first_home_id):
        rows, positions, hashes = shingles(arrays.text_bytes(batch["text"]), width)
        doc_ids = batch["doc_id"].to_numpy()[rows]
        positions = positions.astype(np.int32)
        home_ids = np.full(len(rows), -home_id)
        bucket_ids = (hashes >> 32) % buckets.n_buckets
        fingerprints = hashes & ((1 << fingerprint_bits) - 1)
        first_idx = arrays.first_occurrence_indices(bucket_ids << 32 | fingerprints)
        is_first = first_idx == np.arange(len(first_idx))
        yield buckets.pack(
            bucket_ids[is_first],
            doc_id=doc_ids[is_first],
            position=positions[is_first],
            source_id=pa.int64(),
            source_position=pa.int32(),
            fingerprint=fingerprints[is_first].astype(np.int32),
            home=home_ids[is_first],
        )
        yield buckets.pack(
            home_ids[~is_first],
            doc_id=doc_ids[~is_first],
            position=positions[~is_first],
            source_id=doc_ids[first_idx[~is_first]],
            source_position=positions[first_idx[~is_first]],
            fingerprint=pa.int32(),
            home=pa.int64(),
        )


def _link_to_sources(rows: pa.Table, buckets: Buckets) -> pa.Table:
    """Link duplicate edges to their earliest occurrence and route the links to home buckets."""
    if (bucket_id := rows["bucket"][0].as_py()) < 0:
        local_links = dict(
            zip(_COORDINATES, arrays.unpack(rows, *_COORDINATES), strict=True)
        )
        return pa.table(
            buckets.pack(np.full(len(local_links["doc_id"]), bucket_id), **local_links)
        )
    doc_ids, positions, fingerprints, home_ids = arrays.unpack(
        rows, "doc_id", "position", "fingerprint", "home"
    )
    order = np.argsort(doc_ids, kind="stable")
    first_idx = order[arrays.first_occurrence_indices(fingerprints[order])]
    duplicate_idx = order[first_idx != order]
    source_idx = first_idx[first_idx != order]
    links = buckets.pack(
        home_ids[duplicate_idx],
        doc_id=doc_ids[duplicate_idx],
        position=positions[duplicate_idx],
        source_id=doc_ids[source_idx],
        source_position=positions[source_idx],
    )
    return pa.table(links)


def _merge_into_walks(rows: pa.Table) -> pa.Table:
    """Resolve a home bucket's links to their sources and merge consecutive links into walks."""
    links = arrays.unpack(rows, *_COORDINATES)
    order = np.lexsort((links[1], links[0]))
    doc_ids, positions, source_ids, source_positions = (
        column[order] for column in links
    )

    # A link within a slice may point to a window that has an earlier source in another slice.
    keys = np.searchsorted(doc_ids, doc_ids) << 32 | positions
    source_keys = np.searchsorted(doc_ids, source_ids) << 32 | source_positions
    link_idx = np.minimum(np.searchsorted(keys, source_keys), len(keys) - 1)
    is_chained = (doc_ids[link_idx] == source_ids) & (
        positions[link_idx] == source_positions
    )
    link_idx = np.where(is_chained, link_idx, np.arange(len(link_idx)))
    source_ids = source_ids[link_idx]
    source_positions = source_positions[link_idx]

    row_idx = np.arange(len(positions))
    starts = arrays.run_starts(
        doc_ids, positions - row_idx, source_ids, source_positions - row_idx
    )
    return pa.table(
        {
            "doc_id": doc_ids[starts],
            "start": positions[starts],
            "source_id": source_ids[starts],
            "source_start": source_positions[starts],
            "n_edges": np.diff(starts, append=len(row_idx)).astype(np.int32),
        }
    )


def repeat_walks(texts: DataFrame, width: int, fingerprint_bits: int) -> DataFrame:
    """Return one row per maximal run of repeated windows whose first occurrences are consecutive.

    ``doc_id`` and ``start`` locate the walk, ``source_id`` and ``source_start`` identify its first
    edge, and ``n_edges`` is its length. Edges are keyed by bucket id plus a fingerprint of
    ``fingerprint_bits`` bits, so the collision rate does not grow with the corpus.
    """
    buckets = Buckets.of_texts(texts)
    partition_fn = partial(
        _partition_edges,
        width=width,
        buckets=buckets,
        fingerprint_bits=fingerprint_bits,
    )
    # Sort by id so that the first occurrence in a slice is its earliest, even on a task retry.
    edges = texts.sortWithinPartitions("doc_id").mapInArrow(
        partition_fn, buckets.schema(_EDGES_SCHEMA)
    )
    links = buckets.apply(
        edges,
        lambda rows: _link_to_sources(rows, buckets),
        buckets.schema(_LINKS_SCHEMA),
    )
    return buckets.apply(links, _merge_into_walks, _WALKS_SCHEMA)
