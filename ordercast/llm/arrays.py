"""Helpers for tasks that work on Arrow batches of text with numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A task holds the arrays of about this much text at once, as a slice of its input or as a bucket.
TEXT_BYTES_AT_ONCE = 4 << 20


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], most_bytes: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that each holds a bounded amount of ``text``."""
    most_bytes = min(most_bytes or TEXT_BYTES_AT_ONCE, TEXT_BYTES_AT_ONCE)
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy())
        cuts = np.flatnonzero(np.diff(ends // most_bytes, prepend=-1))
        for start, stop in pairwise([*cuts, batch.num_rows]):
            yield batch.slice(start, stop - start)


def text_bytes(texts: pa.Array) -> list[bytes]:
    """The texts in UTF-8, where ``split`` and ``lower`` know ASCII alone. Null is empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of many ranges, one range after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The places where any column differs from its previous entry, the first place included."""
    changes = np.ones(len(columns[0]), bool)
    changes[1:] = np.any([values[1:] != values[:-1] for values in columns], axis=0)
    return np.flatnonzero(changes)


def first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """For each value, the place where it first occurs."""
    order = np.argsort(values)
    starts = run_starts(values[order])
    first = np.empty_like(order)
    first[order] = np.repeat(
        np.minimum.reduceat(order, starts), np.diff(starts, append=len(order))
    )
    return first


def to_list_array(starts: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """The values cut into lists that begin at the given places."""
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )


def pack(buckets: np.ndarray, **columns: np.ndarray | pa.DataType) -> pa.RecordBatch:
    """One row per ``bucket``, with its entries in their order. A bare type makes a null column."""
    order = pc.sort_indices(pa.array(buckets)).to_numpy().view(np.int64)
    ordered = buckets[order]
    starts = run_starts(ordered)
    packed = {
        name: (
            to_list_array(starts, values[order])
            if isinstance(values, np.ndarray)
            else pa.nulls(len(starts), pa.list_(values))
        )
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": ordered[starts].astype(np.int64), **packed})


def unpack(rows: pa.Table, *names: str) -> list[np.ndarray]:
    """The entries of packed rows, as one array per column."""
    return [pc.list_flatten(rows[name]).to_numpy() for name in names]
