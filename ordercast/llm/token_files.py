"""Read and write a corpus as one stream of token ids, stored in plane-shuffled, compressed chunks.

The stream is written in *shards*, each covering a range of documents processed by one task. Shards
are split into chunks with a fixed number of ids; only a shard's last chunk may be shorter. Spark
writes all files, so any file system it supports works and task retries leave no orphaned files.

``chunks``     per chunk, the zstandard frames of its planes and the documents that overlap it
``index``      per chunk, its ``start`` in the stream, ``n_ids``, compressed ``n_bytes``, ``crc32``
``documents``  per document, its ``start`` in the stream and ``n_tokens``
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    explode,
    lit,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ordercast.llm import arrays
from ordercast.llm.planes import PLANE_WIDTHS, compress_planes, decompress_planes
from ordercast.llm.scratch import LOW_FOOTPRINT_SETTINGS
from ordercast.llm.tables import typed
from ordercast.llm.tokenizing import Encoder
from ordercast.llm.worker_memory import map_batches
from ordercast.operators.skew import join_lookup
from ordercast.session import settings
from ordercast.sources import folders

CHUNK_IDS = 1 << 16
# Encoding needs about 20 times the text size in memory, so each batch is encoded in two halves.
SLICE_BYTES = 1_700_000

# Offsets are measured in tokens, relative to the start of the shard.
_DOCUMENT_TYPE = pa.struct(dict.fromkeys(["doc_id", "offset", "n_tokens"], pa.int64()))
_CHUNK_SCHEMA = pa.schema(
    dict.fromkeys(
        ["shard", "offset", "n_ids", "n_bytes", "crc32", "plane_bits"], pa.int64()
    )
    | {"planes": pa.list_(pa.binary()), "documents": pa.list_(_DOCUMENT_TYPE)}
)
_PART_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "start", "n_tokens", "part_start"], pa.int64())
    | {"ids": pa.binary()}
)


def _split_into_blocks(
    encoded: Iterable[tuple[list[int], np.ndarray, np.ndarray]], chunk_ids: int
) -> Iterator[tuple[int, np.ndarray, list[tuple]]]:
    """Split a shard's token ids into blocks, yielding (offset, ids, overlapping documents)."""
    buffer, documents, offset, end = np.empty(0, "<u4"), deque(), 0, 0

    def pop_block(n_ids: int) -> tuple[int, np.ndarray, list[tuple]]:
        nonlocal buffer, offset
        start, offset, overlapping = offset, offset + n_ids, []
        while documents and documents[0][1] < offset:
            overlapping.append(documents.popleft())
        _, last_offset, last_count = overlapping[-1]
        if last_offset + last_count > offset:
            documents.appendleft(overlapping[-1])
        block, buffer = buffer[:n_ids], buffer[n_ids:]
        return start, block, overlapping

    for doc_ids, ids, counts in encoded:
        buffer = np.concatenate([buffer, ids], dtype="<u4")
        for doc_id, count in zip(doc_ids, counts.tolist(), strict=True):
            documents.append((doc_id, end, count))
            end += count
        while len(buffer) >= chunk_ids:
            yield pop_block(chunk_ids)
    if len(buffer):
        yield pop_block(len(buffer))


def _read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    if not folders.is_complete(spark, folder):
        raise FileNotFoundError(f"{folder} holds no finished token files")
    return spark.read.parquet(f"{folder}/{name}")


def _write_indexes(spark: SparkSession, folder: str) -> None:
    """Compute global shard offsets and write the chunk and document indexes.

    Only the per-shard totals are moved to a single partition, and the planes are never read.
    """
    chunks = spark.read.parquet(f"{folder}/chunks").drop("planes")
    shard_offsets = folders.materialize(
        chunks.groupBy("shard")
        .agg(F.sum("n_ids").alias("size"))
        .select("shard", F.sum("size").over(Window.orderBy("shard")) - col("size"))
        .toDF("shard", "shard_start")
    )
    chunks_with_offsets = join_lookup(chunks, shard_offsets, "shard", "inner")
    index = chunks_with_offsets.selectExpr(
        "shard", "offset", "shard_start + offset AS start", "n_ids", "n_bytes", "crc32"
    )
    documents = (
        chunks_with_offsets.select(
            "shard_start", "offset", explode("documents").alias("held")
        )
        .where("held.offset >= offset")
        .selectExpr(
            "held.doc_id", "shard_start + held.offset AS start", "held.n_tokens"
        )
    )
    index.write.parquet(f"{folder}/index")
    documents.write.parquet(f"{folder}/documents")


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    chunk_ids: int = CHUNK_IDS,
    plane_bits: int = 8,
    level: int = 3,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the token ids in ``doc_id`` order.

    ``tokenizer_file`` is a ``tokenizers`` JSON file on the driver. ``plane_bits`` is 8 for byte
    planes or 1 for bit planes, and ``level`` is the zstandard compression level. ``folder`` must
    not exist; existing output is never overwritten.

    Null or empty text produces only ``end_id``, and long texts span as many chunks as needed. Rows
    are not deduplicated, because a data mix repeats documents intentionally: rows with the same id
    are written consecutively, ordered by text hash, and null ids sort last. Other columns are
    ignored, and empty input produces files with no chunks.
    """
    spark = documents.sparkSession
    if plane_bits not in PLANE_WIDTHS or chunk_ids < 1:
        raise ValueError(
            "planes are 1 or 8 bits wide, and a chunk holds at least one id"
        )
    if folders.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    encoder = Encoder(spark, tokenizer_file)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        encoded = (
            (
                batch["doc_id"].to_pylist(),
                *encoder.encode(arrays.text_bytes(batch["text"]), end_id),
            )
            for batch in arrays.slice_text_batches(batches, SLICE_BYTES)
        )
        for offset, ids, overlapping in _split_into_blocks(encoded, chunk_ids):
            planes = compress_planes(ids, plane_bits, level)
            header = (
                shard,
                offset,
                len(ids),
                sum(map(len, planes)),
                zlib.crc32(ids),
                plane_bits,
            )
            yield pa.record_batch(
                [[v] for v in (*header, planes, overlapping)], schema=_CHUNK_SCHEMA
            )

    texts = typed(documents, doc_id="bigint", text="string")
    sorted_texts = texts.orderBy(asc_nulls_last("doc_id"), xxhash64("text"))
    chunks = map_batches(sorted_texts, encode_shard, from_arrow_schema(_CHUNK_SCHEMA))
    with settings(spark, LOW_FOOTPRINT_SETTINGS):
        chunks.write.parquet(f"{folder}/chunks", compression="none")
        _write_indexes(spark, folder)
    folders.mark_complete(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the chunk index, which holds each chunk's stream offset, size and checksum."""
    return _read_table(spark, folder, "index")


def _read_chunks_with_offsets(spark: SparkSession, folder: str) -> DataFrame:
    shard_offsets = (
        read_index(spark, folder)
        .where("offset = 0")
        .selectExpr("shard", "start AS base")
    )
    return join_lookup(
        _read_table(spark, folder, "chunks"), shard_offsets, "shard", "inner"
    )


def _decode_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, np.ndarray]]:
    for batch in batches:
        for row in range(batch.num_rows):
            (chunk,) = batch.slice(row, 1).to_pylist()
            ids = decompress_planes(
                chunk["planes"], chunk["plane_bits"], chunk["n_ids"]
            )
            if zlib.crc32(ids) != chunk["crc32"]:
                raise ValueError(
                    f"the chunk at {chunk['base'] + chunk['offset']} is damaged"
                )
            yield chunk, ids


def _document_parts(chunks: DataFrame, whole: bool) -> DataFrame:
    """Return single-chunk documents if ``whole``, otherwise the parts of multi-chunk documents."""

    def extract_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, ids in _decode_chunks(batches):
            records = []
            for document in chunk["documents"]:
                relative_start = document["offset"] - chunk["offset"]
                part = ids[
                    max(relative_start, 0) : relative_start + document["n_tokens"]
                ]
                if (len(part) == document["n_tokens"]) == whole:
                    offsets = {
                        "start": chunk["base"] + document["offset"],
                        "part_start": -relative_start,
                    }
                    records.append(document | offsets | {"ids": part.tobytes()})
            yield pa.RecordBatch.from_pylist(records, _PART_SCHEMA)

    return map_batches(chunks, extract_parts, from_arrow_schema(_PART_SCHEMA))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read all documents as ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, including the end id. Each chunk's
    checksum is verified. Only documents that cross a chunk boundary are shuffled.
    """
    chunks = _read_chunks_with_offsets(spark, folder)
    document_keys = ["doc_id", "start", "n_tokens"]
    sorted_parts = sort_array(collect_list(struct("part_start", "ids")))["ids"]
    reassembled = (
        _document_parts(chunks, whole=False)
        .groupBy(document_keys)
        .agg(
            aggregate(
                sorted_parts, lit(b""), lambda acc, part: concat(acc, part)
            ).alias("ids")
        )
    )
    return (
        _document_parts(chunks, whole=True)
        .select(*document_keys, "ids")
        .union(reassembled)
    )


def read_range(spark: SparkSession, folder: str, start: int, stop: int) -> DataFrame:
    """Read the token ids at stream offsets ``[start, stop)``, as ``start`` and ``ids`` per chunk.

    The index is used to prune shards, and only chunks that overlap the range are decompressed.
    """
    index_entries = read_index(spark, folder).where(
        f"start < {stop:d} AND start + n_ids > {start:d}"
    )
    min_shard, max_shard = index_entries.agg(F.min("shard"), F.max("shard")).first()
    chunks = _read_chunks_with_offsets(spark, folder).where(
        col("shard").between(min_shard, max_shard)
    )

    def slice_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, ids in _decode_chunks(batches):
            chunk_start = chunk["base"] + chunk["offset"]
            ids_in_range = ids[max(start - chunk_start, 0) : stop - chunk_start]
            yield pa.record_batch(
                {"start": [max(start, chunk_start)], "ids": [ids_in_range.tobytes()]}
            )

    overlap_filter = f"base + offset < {stop:d} AND base + offset + n_ids > {start:d}"
    return map_batches(
        chunks.where(overlap_filter), slice_chunks, "start bigint, ids binary"
    )
