"""Bit-plane and byte-plane compression for blocks of token ids.

Plane p contains bit or byte p of every id. High-order planes vary far less than low-order ones, so
they compress better separately than interleaved. Planes above the block's largest id are omitted.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import zstandard

PLANE_WIDTHS = (1, 8)


def compress_planes(ids: np.ndarray, plane_bits: int, level: int) -> list[bytes]:
    """Compress a block of uint32 ids into one zstandard frame per plane, lowest plane first."""
    compressor = zstandard.ZstdCompressor(level=level)
    frames = []
    for shift in range(0, int(ids.max()).bit_length(), plane_bits):
        plane = (ids >> shift).astype(np.uint8)
        frames.append(
            compressor.compress(plane if plane_bits == 8 else np.packbits(plane & 1))
        )
    return frames


def decompress_planes(
    frames: Sequence[bytes], plane_bits: int, n_ids: int
) -> np.ndarray:
    """Decompress the output of ``compress_planes`` into little-endian uint32 ids."""
    ids = np.zeros(n_ids, "<u4")
    for plane_index, frame in enumerate(frames):
        plane = np.frombuffer(zstandard.decompress(frame), np.uint8)
        if plane_bits == 1:
            plane = np.unpackbits(plane, count=n_ids)
        ids |= plane.astype("<u4") << plane_index * plane_bits
    return ids
