"""Tests that Python worker memory usage stays close to its baseline after a task."""

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ordercast.llm.buckets import Buckets
from ordercast.llm.tokenizing import Encoder
from ordercast.llm.worker_memory import releasing_memory


def get_anonymous_rss_mb():
    with open("/proc/self/status") as status:
        return (
            next(int(line.split()[1]) for line in status if line.startswith("RssAnon"))
            >> 10
        )


def test_freed_memory_is_released_to_os_after_exception():
    backend = pa.default_memory_pool().backend_name
    with pytest.raises(ValueError, match="stopped"), releasing_memory():
        arrays = [pa.repeat(1, 8_000) for _ in range(2_000)]
        # Keep a few arrays alive so the allocator cannot trim the heap automatically.
        arrays = arrays[99::100]
        rss_before_mb = get_anonymous_rss_mb()
        raise ValueError("stopped")
    assert get_anonymous_rss_mb() < rss_before_mb - 80
    assert pa.default_memory_pool().backend_name == backend


@pytest.mark.parametrize("bundle_bits", [0, 1])
def test_bucket_processing_uses_system_memory_pool(spark, bundle_bits):
    def get_backend(rows):
        return pa.table({"backend": [pa.default_memory_pool().backend_name]})

    packed = spark.range(1).selectExpr(
        "id AS bucket", "array(id) AS entry", "array(0S) AS place"
    )
    actual = Buckets(2, bundle_bits).apply(packed, get_backend, "backend string")
    assert [row.backend for row in actual.collect()] == ["system"]


def test_encoding_new_word_does_not_copy_entire_cache(spark, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    encoder = Encoder(spark, path)
    baseline_bytes = pa.total_allocated_bytes()
    encoder.encode([" ".join(f"w{n}" for n in range(200_000)).encode()], 0)
    cached_blocks = list(encoder._per_worker.value.blocks)
    warm_cache_bytes = pa.total_allocated_bytes()

    text = "w0 w100000 unheard w199999"
    ids, _ = encoder.encode([text.encode()], 0)
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert ids.tolist() == [*expected, 0]
    assert sum(map(len, cached_blocks)) == 200_000
    assert (
        pa.total_allocated_bytes() - warm_cache_bytes
        < (warm_cache_bytes - baseline_bytes) / 4
    )
