"""Approximate nearest neighbour search using multi-index hashing.

Each vector is encoded as a learned binary code and sharded by the hash of its id, so duplicate
vectors cannot skew a shard. Query blocks are replicated to every shard, where pigeonhole probing
finds all codes within a Hamming radius. Only those candidates are re-ranked by exact distance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from ordercast.llm.binary_codes import BinaryQuantizer, MultiIndex, hamming_distances
from ordercast.llm.tables import deduplicate_by_id, typed
from ordercast.sources.folders import materialize

NEIGHBOURS = 10
CODE_BITS = 128
SAMPLE_ROWS = 5_000
CALIBRATION_QUERIES = 300
TARGET_RECALL = 0.97
# Approximate row and value limits for a shard or a query block. A task loads one of each.
SHARD_ROWS = 16_384
SHARD_VALUES = 1 << 22

# Takes a shard's codes and a block's query vectors, and yields the candidate indices per query.
CandidateGenerator = Callable[[np.ndarray, np.ndarray], Iterator[np.ndarray]]


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate by id and return ``vec_id`` and ``embedding`` of the finite, non-zero vectors."""
    typed_vectors = typed(vectors, vec_id="bigint", embedding="array<double>")
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    return deduplicate_by_id(typed_vectors, "vec_id", "embedding").filter(
        is_finite & exists("embedding", lambda x: x != 0)
    )


def _matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(batch["embedding"]).to_numpy().reshape(batch.num_rows, -1)


def _euclidean_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors - query).sum(axis=1))


def _hash_partition_id(n_partitions: int, seed: int = 0) -> Column:
    return pmod(xxhash64(lit(seed), "vec_id"), lit(n_partitions)).cast("int")


def _partition_count(n_rows: int, dim: int, max_rows: int) -> int:
    return max(n_rows // max_rows, n_rows * dim // SHARD_VALUES) + 1


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))


def _calibrate_radius(
    sample: np.ndarray, quantizer: BinaryQuantizer, k: int, recall: float
) -> int:
    """Return the Hamming radius that achieves the given recall on the sample.

    The estimate is conservative, since neighbours in the full dataset are closer than in a sample.
    """
    codes = quantizer.encode(sample)
    distances = [
        hamming_distances(
            codes[np.argsort(_euclidean_distances(sample, sample[row]))[1 : k + 1]],
            codes[row],
        )
        for row in range(min(len(sample), CALIBRATION_QUERIES))
    ]
    return int(np.quantile(np.concatenate([[0], *distances]), recall, method="higher"))


@dataclass(frozen=True)
class HammingIndex:
    """A quantizer, a search radius and materialized ``vec_id, shard, code, embedding`` entries."""

    coder: BinaryQuantizer
    radius: int
    k: int
    n_shards: int
    entries: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        k: int = NEIGHBOURS,
        target_recall: float = TARGET_RECALL,
        code_bits: int = CODE_BITS,
        sample_rows: int = SAMPLE_ROWS,
        shard_rows: int = SHARD_ROWS,
        seed: int = 0,
    ) -> HammingIndex:
        """Build an index on ``embedding`` for ``k``-nearest-neighbour search.

        The rotation and radius are fitted on at most ``sample_rows`` distinct vectors, sampled by
        hash. Vectors are excluded if they are null or zero, contain a null or non-finite component,
        or differ from the most common dimension. Rows with a null id are dropped, and duplicate ids
        keep the greatest vector. Other columns are ignored; empty input produces an empty index.
        """
        if code_bits < 64 or code_bits % 64:
            raise ValueError("a code has a multiple of 64 bits")
        valid_vectors = filter_valid_vectors(vectors)
        dim_counts = valid_vectors.groupBy(size("embedding").alias("length")).count()
        dim, n_rows = dim_counts.orderBy(desc("count"), "length").first() or (1, 0)
        valid_vectors = valid_vectors.filter(size("embedding") == dim)

        sample_table = (
            valid_vectors.filter(
                _hash_partition_id(max(n_rows // (2 * sample_rows), 1), seed + 1) == 0
            )
            .select("embedding")
            .distinct()
            .orderBy(xxhash64("embedding"))
            .limit(sample_rows)
            .toArrow()
        )
        sample = _matrix(sample_table) if sample_table.num_rows else np.ones((1, dim))
        quantizer = BinaryQuantizer.fit(sample, code_bits, seed)

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                codes = map(bytes, quantizer.encode(_matrix(batch)))
                yield batch.append_column("code", pa.array(codes, pa.binary()))

        n_shards = _partition_count(n_rows, dim, shard_rows)
        sharded = valid_vectors.withColumn("shard", _hash_partition_id(n_shards))
        entries = materialize(
            sharded.mapInArrow(encode, f"{sharded.schema.toDDL()}, code binary")
        )
        return cls(
            quantizer,
            _calibrate_radius(sample, quantizer, k, target_recall),
            k,
            n_shards,
            entries,
        )

    def _nearest(
        self,
        queries: DataFrame,
        generate_candidates: CandidateGenerator,
        block_rows: int,
    ) -> DataFrame:
        k = self.k

        def rank_candidates(shard: pa.Table, block: pa.Table) -> pa.Table:
            results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
            if shard.num_rows and block.num_rows:
                ids = shard["vec_id"].to_numpy()
                vectors = _matrix(shard)
                query_vectors = _matrix(block)
                codes = np.frombuffer(b"".join(shard["code"].to_pylist()), np.uint8)
                candidates = generate_candidates(
                    codes.reshape(len(ids), -1), query_vectors
                )
                query_ids = block["vec_id"].to_numpy()
                for query_id, query, indices in zip(
                    query_ids, query_vectors, candidates, strict=True
                ):
                    indices = indices[ids[indices] != query_id]
                    scores = _euclidean_distances(vectors[indices], query)
                    top_k = np.lexsort((ids[indices], scores))[:k]
                    results.append(
                        (
                            np.full(len(top_k), query_id),
                            ids[indices[top_k]],
                            scores[top_k],
                        )
                    )
            columns = [np.concatenate(parts) for parts in zip(*results, strict=True)]
            return pa.table(columns, names=["query_id", "vec_id", "score"])

        dim = len(self.coder.centre)
        valid_queries = filter_valid_vectors(queries).filter(size("embedding") == dim)
        n_blocks = _partition_count(valid_queries.count(), dim, block_rows)
        shards = self.entries.withColumn("block", _explode_partition_ids(n_blocks))
        blocks = valid_queries.withColumns(
            {
                "block": _hash_partition_id(n_blocks),
                "shard": _explode_partition_ids(self.n_shards),
            }
        )
        rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
        return (
            shards.groupBy("shard", "block")
            .cogroup(blocks.groupBy("shard", "block"))
            .applyInArrow(
                rank_candidates, "query_id bigint, vec_id bigint, score double"
            )
            .select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(col("rank") <= k)
        )

    def search(self, queries: DataFrame, block_rows: int = SHARD_ROWS) -> DataFrame:
        """Return the approximate top ``k`` as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Ranks start at 1 for each query. The score is the double-precision Euclidean distance of the
        original vectors, with ties broken by the smaller id. The query's own id is excluded. If the
        radius contains too few codes it is expanded, so each query returns ``k`` rows, or all
        candidates if there are fewer. Queries are validated like indexed rows, and invalid queries
        return no rows.
        """
        quantizer = self.coder
        radius = self.radius
        k = self.k

        def probe_candidates(
            codes: np.ndarray, vectors: np.ndarray
        ) -> Iterator[np.ndarray]:
            index = MultiIndex(codes, radius)
            for code in quantizer.encode(vectors):
                search_radius = radius
                while len(indices := index.within(code, search_radius)) < min(
                    k + 1, len(codes)
                ):
                    search_radius += search_radius // 8 + 1
                yield indices

        return self._nearest(queries, probe_candidates, block_rows)

    def recall(self, queries: DataFrame) -> float:
        """Compute the recall of ``search`` against brute-force ground truth."""

        def get_all_candidates(
            codes: np.ndarray, vectors: np.ndarray
        ) -> Iterator[np.ndarray]:
            return (np.arange(len(codes)) for _ in vectors)

        retrieved = self.search(queries).select(
            "query_id", "vec_id", lit(1).alias("is_found")
        )
        ground_truth = self._nearest(queries, get_all_candidates, SHARD_ROWS)
        joined = ground_truth.join(retrieved, ["query_id", "vec_id"], "left")
        n_found, n_expected = joined.agg(count("is_found"), count("*")).first()
        return n_found / n_expected if n_expected else 1.0
