"""Binary quantization of vectors and multi-index hashing for Hamming radius search."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from ordercast.llm.arrays import ranges

ROTATION_STEPS = 30
SUBSTRING_TYPES = (np.uint8, np.uint16)


def hamming_distances(codes: np.ndarray, query_code: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from each code to ``query_code``."""
    return np.bitwise_count(codes.view(np.uint64) ^ query_code.view(np.uint64)).sum(
        axis=1
    )


class BinaryQuantizer(NamedTuple):
    """Encodes mean-centred vectors as the signs of their projections onto learned directions."""

    centre: np.ndarray
    directions: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_bits: int, seed: int) -> BinaryQuantizer:
        """Fit by iterative quantization (ITQ), rotating PCA axes to minimize quantization error.

        Each rotation yields one bit per axis. Longer codes concatenate several randomly
        initialized rotations.
        """
        centre = sample.mean(axis=0)
        centred = (sample - centre) / np.abs(sample).max()
        axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, ::-1][:, :n_bits]
        projected = centred @ axes
        n_components = axes.shape[1]
        rng, directions = np.random.default_rng(seed), []
        for _ in range(-(-n_bits // n_components)):
            rotation = np.linalg.qr(rng.standard_normal((n_components, n_components))).Q
            for _ in range(ROTATION_STEPS):
                u, _, vh = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
                rotation = u @ vh
            directions.append(axes @ rotation)
        return cls(centre, np.hstack(directions)[:, :n_bits])

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of bit-packed bytes."""
        return np.packbits((vectors - self.centre) @ self.directions > 0, axis=1)


def _build_probes(
    n_tables: int, n_keys: int, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the table index and XOR mask for every bucket that a search must probe.

    With radius = a * n_tables + b, a code within the radius differs in at most a bits in one of the
    first b + 1 substrings, or in at most a - 1 bits in one of the others.
    """
    base_radius, remainder = divmod(radius, n_tables)
    table_radii = base_radius - (np.arange(n_tables) > remainder)
    return np.nonzero(np.bitwise_count(np.arange(n_keys)) <= table_radii[:, None])


class MultiIndex:
    """Multi-index hashing over a bounded set of codes, with one hash table per substring.

    Longer substrings mean fewer codes per bucket but more buckets to probe. The substring length
    is chosen to minimize the expected search cost for the given radius.
    """

    def __init__(self, codes: np.ndarray, radius: int) -> None:
        def estimate_cost(dtype: type) -> float:
            n_keys = np.iinfo(dtype).max + 1
            tables, _ = _build_probes(codes.view(dtype).shape[1], n_keys, radius)
            return len(tables) * (1 + len(codes) / n_keys)

        self._codes = codes
        self._kind = min(SUBSTRING_TYPES, key=estimate_cost)
        substrings = codes.view(self._kind)
        self._n_tables, self._n_keys = substrings.shape[1], np.iinfo(self._kind).max + 1
        buckets = (np.arange(self._n_tables) * self._n_keys + substrings).ravel()
        self._members = np.argsort(buckets, kind="stable") // self._n_tables
        self._sizes = np.bincount(buckets, minlength=self._n_tables * self._n_keys)
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._probes_by_radius: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def within(self, query_code: np.ndarray, radius: int) -> np.ndarray:
        """Return the indices of exactly the codes within Hamming ``radius`` of ``query_code``."""
        if radius not in self._probes_by_radius:
            self._probes_by_radius[radius] = _build_probes(
                self._n_tables, self._n_keys, radius
            )
        tables, xor_masks = self._probes_by_radius[radius]
        buckets = tables * self._n_keys + (
            query_code.view(self._kind)[tables] ^ xor_masks
        )
        is_candidate = np.zeros(len(self._codes), bool)
        is_candidate[
            self._members[ranges(self._starts[buckets], self._sizes[buckets])]
        ] = True
        candidates = np.flatnonzero(is_candidate)
        return candidates[
            hamming_distances(self._codes[candidates], query_code) <= radius
        ]
