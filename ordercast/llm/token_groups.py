"""One row of the token-group matrix: a bounded group of similar sets and their token union."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

GROUP_TYPE = pa.struct(
    dict.fromkeys(
        ["set_ids", "sizes", "copies", "n_tokens", "union"], pa.list_(pa.int64())
    )
    | {"holders": pa.binary()}
)
TOKEN_BATCH_SIZE = 8192


class TokenGroup(NamedTuple):
    """A group of token sets, with each member's id, size, document count and shared-token count.

    ``union`` contains the members' distinct tokens in ascending order. ``holders`` has one bitmap
    per token, marking the members that contain it.
    """

    set_ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    n_tokens: np.ndarray
    union: np.ndarray
    holders: np.ndarray

    @classmethod
    def of_members(cls, members: pa.StructArray) -> TokenGroup:
        """Build a group from structs of ``set_id``, ``size``, ``copies`` and ``tokens``."""
        set_ids, sizes, copies, tokens = members.flatten()
        n_tokens = tokens.value_lengths().to_numpy().astype(np.int64)
        union, token_indices = np.unique(
            tokens.flatten().to_numpy(), return_inverse=True
        )
        bitmaps = np.zeros((len(union), (len(members) + 7) // 8), np.uint8)
        for member, token_rows in enumerate(
            np.split(token_indices, np.cumsum(n_tokens)[:-1])
        ):
            bitmaps[token_rows, member // 8] |= 0x80 >> member % 8
        return cls(
            *(c.to_numpy() for c in (set_ids, sizes, copies)), n_tokens, union, bitmaps
        )

    @classmethod
    def of_stored(cls, record: pa.StructScalar) -> TokenGroup:
        *columns, union = (record[name].values.to_numpy() for name in cls._fields[:-1])
        bitmaps = np.frombuffer(record["holders"].as_buffer(), np.uint8)
        return cls(*columns, union, bitmaps.reshape(len(union), -1))

    def to_stored(self) -> dict:
        return self._asdict() | {"holders": self.holders.tobytes()}

    def _bits(self, token_indices: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the binary token-by-member matrix for the given tokens in bounded batches."""
        for start in range(0, len(token_indices), TOKEN_BATCH_SIZE):
            packed = self.holders[token_indices[start : start + TOKEN_BATCH_SIZE]]
            yield np.unpackbits(packed, axis=1, count=len(self.set_ids))

    def search(self, queries: TokenGroup, min_percent: int) -> np.ndarray:
        """Return a query-by-member mask of pairs whose Jaccard similarity reaches ``min_percent``.

        A query's overlap with the group's union is an upper bound on its overlap with any member.
        Exact overlaps are computed only for queries whose bound can meet the threshold.
        """
        _, query_indices, group_indices = np.intersect1d(
            queries.union, self.union, assume_unique=True, return_indices=True
        )
        max_overlap = sum(
            bits.sum(axis=0, dtype=np.int64) for bits in queries._bits(query_indices)
        )
        max_overlap = np.minimum(max_overlap, self.n_tokens.max())
        min_union_sizes = queries.sizes + np.maximum(self.sizes.min() - max_overlap, 0)
        candidates = np.flatnonzero(100 * max_overlap >= min_percent * min_union_sizes)

        matches = np.zeros((len(queries.set_ids), len(self.set_ids)), bool)
        if len(candidates):
            overlap = sum(
                (query_bits[:, candidates].T.astype(np.float32) @ member_bits).astype(
                    np.int64
                )
                for query_bits, member_bits in zip(
                    queries._bits(query_indices), self._bits(group_indices), strict=True
                )
            )
            union_sizes = queries.sizes[candidates, None] + self.sizes - overlap
            matches[candidates] = 100 * overlap >= min_percent * union_sizes
        return matches
