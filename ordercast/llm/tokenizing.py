"""Batch tokenization with the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Sequence
from itertools import chain, pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ordercast.llm.arrays import ranges

MAX_CACHED_PIECES = 600_000
MAX_CACHED_PIECE_BYTES = 32
PIECES_PER_BLOCK = 30_000
PIECE_BATCH_SIZE = 10_000
PIECES_PER_RUN = 100
# UTF-8 lead bytes of the non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
WORD_START_BYTES = bytes(
    byte for byte in range(0x21, 256) if byte not in UNICODE_SPACE_LEAD_BYTES
)
LETTERS = string.ascii_letters.encode()

_BLOCK_SCHEMA = pa.schema(
    {"piece": pa.large_binary(), "ids": pa.large_list(pa.uint32())}
)


def _is_standard_byte_level(config: dict) -> bool:
    """Return whether the tokenizer uses standard byte-level pre-tokenization with no normalizer.

    It must also be lossless: its tokens must cover every input byte and add none.
    """
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        and all(
            token["content"].split() == [token["content"]] for token in added_tokens
        )
    )


def _boundary_punctuation(config: dict) -> bytes:
    """Return the ASCII punctuation that does not appear in any special token."""
    special_chars = "".join(token["content"] for token in config["added_tokens"])
    return bytes(ord(char) for char in string.punctuation if char not in special_chars)


def _byte_mask(data: bytes, target_bytes: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(byte in target_bytes for byte in range(256))), bool
    )


def _token_byte_lengths(config: dict) -> np.ndarray:
    """Return the byte length of each token of a byte-level tokenizer, indexed by token id."""
    length_by_id = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    length_by_id |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    lengths = np.zeros(max(length_by_id) + 1, np.int64)
    lengths[list(length_by_id)] = list(length_by_id.values())
    return lengths


class Encoder:
    """Caching encoder whose output matches tokenizing full texts without adding special tokens.

    A byte-level tokenizer never merges across the boundary at the space or line feed before a word,
    or at the punctuation after one. Texts are split at these boundaries, and each distinct piece is
    encoded once. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str) -> None:
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        config = json.loads(tokenizer.to_str())
        self._cuts_texts = _is_standard_byte_level(config)
        self._marks = _boundary_punctuation(config)
        # Each worker process loads a broadcast once, so its tasks also share the piece cache.
        self._per_worker = spark.sparkContext.broadcast(
            SimpleNamespace(
                tokenizer=tokenizer,
                token_sizes=_token_byte_lengths(config) if self._cuts_texts else None,
                blocks=[],
            )
        )

    def _ids(self, texts: Sequence[bytes]) -> np.ndarray:
        """Tokenize the texts and return their concatenated token ids."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = self._per_worker.value.tokenizer.encode_batch_fast(
            [text.decode() for text in texts], add_special_tokens=False
        )
        return np.fromiter(chain.from_iterable(e.ids for e in encodings), np.uint32)

    def _starts_afresh(self, text: bytes) -> np.ndarray:
        """Return a mask of the byte offsets, including the end, where the text is safe to split."""
        is_boundary = np.zeros(len(text) + 1, bool)
        is_boundary[:-2] = (
            _byte_mask(text, b" \n")[:-1] & _byte_mask(text, WORD_START_BYTES)[1:]
        )
        is_boundary[1:-1] |= (
            _byte_mask(text, LETTERS)[:-1] & _byte_mask(text, self._marks)[1:]
        )
        is_boundary[0] = is_boundary[-1] = True
        return is_boundary

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece. ``pieces`` must be a fresh array, as from ``take``.

        The tokenizer's per-text overhead exceeds the cost of encoding one word, so pieces are
        concatenated into runs at safe boundaries and split apart again by token byte length.
        """
        _, offsets_buffer, data_buffer = pieces.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64, len(pieces) + 1)
        joined = data_buffer.to_pybytes()
        is_run_end = ~self._starts_afresh(joined)[offsets]
        is_run_end[::PIECES_PER_RUN] = is_run_end[-1] = True
        ids = self._ids(
            [
                joined[start:stop]
                for start, stop in pairwise(offsets[is_run_end].tolist())
            ]
        )
        token_ends = np.cumsum(self._per_worker.value.token_sizes[ids])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_ends, offsets, "right"), ids
        )

    def _remember(self, pieces: pa.Array, ids: pa.Array) -> None:
        """Cache short pieces until the cache is full. Only the last block is ever copied."""
        blocks = self._per_worker.value.blocks
        cacheable = np.flatnonzero(
            pc.binary_length(pieces).to_numpy() <= MAX_CACHED_PIECE_BYTES
        )
        if len(to_cache := cacheable[: MAX_CACHED_PIECES - sum(map(len, blocks))]):
            block = pa.record_batch({"piece": pieces, "ids": ids}).take(to_cache)
            if blocks and len(blocks[-1]) < PIECES_PER_BLOCK:
                [block] = (
                    pa.Table.from_batches([blocks.pop(), block])
                    .combine_chunks()
                    .to_batches()
                )
            blocks.append(block)

    def _piece_ids(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each distinct piece, encoding only cache misses."""
        cache = pa.Table.from_batches(self._per_worker.value.blocks, _BLOCK_SCHEMA)
        piece_indices = pc.index_in(cache["piece"], pieces)
        hits = piece_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(pieces)), hits)
        id_chunks = cache["ids"].filter(piece_indices.is_valid()).chunks
        for start in range(0, len(misses), PIECE_BATCH_SIZE):
            uncached_pieces = pieces.take(misses[start : start + PIECE_BATCH_SIZE])
            id_chunks.append(self._encode_pieces(uncached_pieces))
            self._remember(uncached_pieces, id_chunks[-1])
        ids = pa.chunked_array(id_chunks, cache["ids"].type).combine_chunks()
        return ids.take(np.argsort(np.append(hits, misses)))

    def _cut(self, texts: Sequence[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into a flat array of pieces, returned with each text's end offset in it."""
        joined = b"".join(texts)
        text_ends = np.cumsum([len(text) for text in texts])
        is_boundary = self._starts_afresh(joined)
        is_boundary[text_ends] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(joined)]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
        return pieces.dictionary_encode(), np.searchsorted(boundaries, text_ends)

    def encode(
        self, texts: Sequence[bytes], end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text counts, appending ``end_id`` to each text."""
        texts = [
            t if t.isascii() else t.decode(errors="replace").encode() for t in texts
        ]
        if not self._cuts_texts:
            sequences = [
                np.append(self._ids([text]), np.uint32(end_id)) for text in texts
            ]
            return np.concatenate(sequences), np.fromiter(map(len, sequences), np.int64)
        pieces, piece_ends = self._cut(texts)
        codes = pieces.indices.to_numpy()
        ids_by_piece = self._piece_ids(pieces.dictionary)
        starts = ids_by_piece.offsets.to_numpy()
        lengths = np.diff(starts)[codes]
        ids = ids_by_piece.values.to_numpy()[ranges(starts[codes], lengths)]

        id_ends = np.append(0, np.cumsum(lengths))[piece_ends]
        return np.insert(ids, id_ends, end_id), np.diff(id_ends, prepend=0) + 1
