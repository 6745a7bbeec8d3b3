"""Compute 64-bit fingerprints of the shingles (word n-grams) in a batch of texts."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_digest

from ordercast.llm.arrays import ranges


class Shingles(NamedTuple):
    """Parallel arrays of each shingle's row index in the batch, starting word position and hash."""

    rows: np.ndarray
    positions: np.ndarray
    hashes: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to 64-bit integers, using the SplitMix64 constants."""
    values = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(texts: Sequence[bytes], width: int, keep_short: bool = False) -> Shingles:
    """Return all shingles of ``width`` words in input order, splitting on ASCII whitespace.

    With ``keep_short``, a text with between 1 and ``width - 1`` words produces a single shingle.
    """
    word_hashes = [b"".join(map(xxh3_64_digest, text.split())) for text in texts]
    n_words = np.fromiter(map(len, word_hashes), np.int64, len(word_hashes)) // 8
    # Zero-pad each text so that a short text's shingle does not extend into the next text.
    hashes = np.frombuffer(bytes(8 * width).join([*word_hashes, b""]), np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(mix64(hashes[:-step]) + hashes[step:])
        current_width += step

    counts = np.maximum(n_words - width + 1, np.minimum(n_words, int(keep_short)))
    rows = np.repeat(np.arange(len(texts)), counts)
    positions = ranges(0, counts)
    text_starts = np.cumsum(n_words + width) - (n_words + width)
    return Shingles(
        rows, positions, hashes[text_starts[rows] + positions].view(np.int64)
    )
