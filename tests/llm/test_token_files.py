"""Tests that token files round-trip the exact IDs produced by tokenizing each full text."""

from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ordercast.llm import token_files
from ordercast.llm.planes import compress_planes, decompress_planes
from ordercast.llm.tokenizing import Encoder
from tests.helpers import collect_sorted_rows
from tests.llm.made_up_corpus import generate_edge_case_documents, documents

EDGE_CASE_CHARS = [*" \n\t\r\x1c\x85\u00a0\u1680\u2003\u3000«–éaZ0.'日😀"]
EDGE_CASE_CHARS += ["  ", "'s", "<|endoftext|>", "the"]
deterministic_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=300
)


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir):
    return f"{tokenizer_dir}/byte_bpe_50k.json"


def encode_full_text(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_encoding_matches_full_text_encoding(spark, tokenizer_dir, name):
    path = f"{tokenizer_dir}/{name}"
    tokenizer = Tokenizer.from_file(path)
    encoder = Encoder(spark, path)

    @deterministic_settings
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_CHARS), max_size=25).map("".join),
            min_size=1,
        )
    )
    def check(texts):
        ids, counts = encoder.encode([text.encode() for text in texts], end_id=0)
        expected = [encode_full_text(tokenizer, text) for text in texts]
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected

    check()


def test_uncached_words_are_batched_and_encoded_once(spark, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    recorded_texts = []
    encoder = Encoder(spark, tokenizer_file)

    def encode_and_record(texts, **options):
        recorded_texts.extend(texts)
        return tokenizer.encode_batch_fast(texts, **options)

    encoder._per_worker.value.tokenizer = SimpleNamespace(
        encode_batch_fast=encode_and_record
    )
    text = " ".join(f"wörd{n}" for n in range(25_000))
    for _ in range(2):
        assert encoder.encode([text.encode()], 0)[0].tolist() == encode_full_text(
            tokenizer, text
        )
    assert "".join(recorded_texts) == text and len(recorded_texts) <= 250


def test_invalid_utf8_is_encoded_as_replacement_characters(spark, tokenizer_file):
    # Synthetic inputs containing invalid UTF-8 sequences.
    texts = [b"one \xff two\xe2\x82, three \xc3", b"\xa9 four"]
    tokenizer = Tokenizer.from_file(tokenizer_file)
    first, second = (
        encode_full_text(tokenizer, text.decode(errors="replace")) for text in texts
    )
    assert Encoder(spark, tokenizer_file).encode(texts, 0)[0].tolist() == first + second


@deterministic_settings
@given(st.lists(st.integers(0, 2**32 - 1), min_size=1), st.sampled_from([1, 8]))
def test_plane_compression_round_trips(block, plane_bits):
    frames = compress_planes(np.array(block, np.uint32), plane_bits, level=3)
    assert decompress_planes(frames, plane_bits, len(block)).tolist() == block


@pytest.mark.parametrize("plane_bits, chunk_ids", [(8, 1_000), (1, 333)])
def test_documents_and_ranges_are_read_back_in_order(
    spark, tokenizer_file, out, tiny_slices, many_tasks, plane_bits, chunk_ids
):
    rows = generate_edge_case_documents()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    docs = documents(spark, rows)
    token_files.write_token_files(docs, out, tokenizer_file, 0, chunk_ids, plane_bits)

    stored_docs = token_files.read_documents(spark, out).orderBy("start").collect()
    stream, actual = [], []
    for row in stored_docs:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.start, row.n_tokens) == (len(stream), len(ids))
        stream += ids
        actual.append((row.doc_id, ids))
    expected = [(doc_id, encode_full_text(tokenizer, text)) for doc_id, text in rows]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert [row[0] for row in actual] == [
        *sorted(r[0] for r in rows if r[0] is not None),
        None,
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{out}/documents")) == [
        row[:3] for row in stored_docs
    ]

    index = token_files.read_index(spark, out).orderBy("start").collect()
    assert [chunk.start for chunk in index[1:]] == [
        c.start + c.n_ids for c in index[:-1]
    ]
    n_shards = len({chunk.shard for chunk in index})
    assert 1 < n_shards >= sum(chunk.n_ids != chunk_ids for chunk in index)
    for start, stop in ((5, 6), (700, len(stream) - 3), (len(stream), len(stream) + 9)):
        parts = collect_sorted_rows(token_files.read_range(spark, out, start, stop))
        assert (
            b"".join(ids for _, ids in parts)
            == np.array(stream[start:stop], "<u4").tobytes()
        )


def test_rejects_overwrite_and_detects_corruption(spark, tokenizer_file, out):
    docs = documents(spark, [(1, "one text")])
    with pytest.raises(FileNotFoundError, match="no finished token files"):
        token_files.read_documents(spark, out)
    token_files.write_token_files(docs, out, tokenizer_file)
    with pytest.raises(FileExistsError):
        token_files.write_token_files(docs, out, tokenizer_file)

    # Simulate corruption by reversing the order of the chunk's planes.
    [path] = Path(out, "chunks").glob("*.parquet")
    chunks = pq.read_table(path)
    corrupted = [
        chunk | {"planes": chunk["planes"][::-1]} for chunk in chunks.to_pylist()
    ]
    pq.write_table(pa.Table.from_pylist(corrupted, chunks.schema), path)
    path.with_name(f".{path.name}.crc").unlink()
    with pytest.raises(Exception, match="the chunk at 0 is damaged"):
        token_files.read_documents(spark, out).collect()


def test_empty_input_writes_no_chunks(spark, tokenizer_file, out):
    token_files.write_token_files(documents(spark, []), out, tokenizer_file)
    assert token_files.read_index(spark, out).isEmpty()
    assert token_files.read_documents(spark, out).isEmpty()
