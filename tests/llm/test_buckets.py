"""Test that each bucket is processed in a single call and rows stay densely packed at any corpus size."""

import numpy as np
import pyarrow as pa
import pytest

from ordercast.llm import arrays
from ordercast.llm.buckets import Buckets
from ordercast.session import settings
from tests.helpers import collect_sorted_rows

GB = 10**9


def compute_bucket_totals(spark, buckets, n_entries):
    """Compute the count and sum of the numbers in each of 50 buckets, some with negative IDs."""

    def pack_batches(batches):
        for batch in batches:
            numbers = batch["id"].to_numpy()
            yield buckets.pack(numbers % 50 - 9, number=numbers, unused=pa.int32())

    def aggregate_bucket(rows):
        (numbers,) = arrays.unpack(rows, "number")
        return pa.table(
            {"bucket": rows["bucket"][:1], "n": [len(numbers)], "sum": [numbers.sum()]}
        )

    schema = buckets.schema("number array<bigint>, unused array<int>")
    packed_df = spark.range(n_entries).mapInArrow(pack_batches, schema)
    return buckets.apply(
        packed_df, aggregate_bucket, "bucket bigint, n bigint, sum bigint"
    )


@pytest.mark.parametrize("bundle_bits", [0, 2, 15])
def test_bucket_spanning_batches_is_processed_in_one_call(spark, bundle_bits):
    expected = [
        (remainder - 9, 20, sum(range(remainder, 1_000, 50))) for remainder in range(50)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert (
            collect_sorted_rows(
                compute_bucket_totals(spark, Buckets(41, bundle_bits), 1_000)
            )
            == expected
        )


def test_bundled_buckets_use_single_shuffle(spark, capsys):
    compute_bucket_totals(spark, Buckets(41, 2), 1_000).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_empty_input_returns_no_rows(spark):
    assert compute_bucket_totals(spark, Buckets(41, 2), 0).isEmpty()


@pytest.mark.parametrize("n_bytes", [0, 30 * GB, 1_000 * GB, 100_000 * GB])
def test_rows_stay_densely_packed_at_any_corpus_size(n_bytes):
    buckets = Buckets.of_bytes(n_bytes, n_partitions=20_000)
    bucket_ids = np.random.default_rng(1).integers(buckets.n_buckets, size=600_000)
    assert buckets.n_buckets * arrays.TEXT_BYTES_AT_ONCE > n_bytes
    assert buckets.pack(bucket_ids, target=bucket_ids).num_rows <= len(bucket_ids) / 30
