"""Tests for Hamming search: exact radius lookups and approximate nearest-neighbour recall."""

import numpy as np
import pytest

from ordercast.llm import binary_codes
from ordercast.llm.binary_codes import BinaryQuantizer, MultiIndex
from ordercast.llm.neighbours import HammingIndex
from tests.helpers import collect_sorted_rows
from tests.llm.made_up_corpus import create_df, add_conflicting_columns

NAN, INF = float("nan"), float("inf")


def create_vectors_df(spark, rows):
    return add_conflicting_columns(
        create_df(spark, rows, "vec_id bigint, embedding array<float>")
    )


@pytest.mark.parametrize("kind", binary_codes.SUBSTRING_TYPES)
def test_multi_index_returns_exactly_the_codes_within_radius(monkeypatch, kind):
    monkeypatch.setattr(binary_codes, "SUBSTRING_TYPES", (kind,))
    rng = np.random.default_rng(1)
    bit_flips = rng.random((3_000, 128)) < rng.random((3_000, 1)) ** 2
    query_bits = rng.random(128) < 0.5
    index = MultiIndex(np.packbits(bit_flips ^ query_bits, axis=1), radius=20)
    for radius in (0, 1, 7, 8, 15, 16, 17, 40, 128):
        matches = index.within(np.packbits(query_bits), radius)
        assert (
            matches.tolist() == np.flatnonzero(bit_flips.sum(axis=1) <= radius).tolist()
        )


def test_learned_rotation_has_lower_quantization_error_than_random(monkeypatch):
    sample = np.random.default_rng(2).standard_normal((500, 64)) * np.geomspace(
        5, 0.1, 64
    )
    learned = BinaryQuantizer.fit(sample, 64, seed=0)
    monkeypatch.setattr(binary_codes, "ROTATION_STEPS", 0)
    baseline = BinaryQuantizer.fit(sample, 64, seed=0)
    assert learned.directions.T @ learned.directions == pytest.approx(
        np.eye(64), abs=1e-9
    )
    learned_l1, baseline_l1 = (
        np.abs(sample @ quantizer.directions).sum() for quantizer in (learned, baseline)
    )
    assert learned_l1 > 1.05 * baseline_l1


@pytest.mark.parametrize("n_clusters", [1, 25])
def test_recall_against_brute_force(spark, n_clusters):
    rng = np.random.default_rng(3)
    centres = 7 + 2 * rng.standard_normal((n_clusters, 48))
    points = (rng.choice(centres, 4_000) + rng.standard_normal((4_000, 48))).astype(
        np.float32
    )
    vectors = create_vectors_df(spark, enumerate(points.tolist()))
    index = HammingIndex.build(vectors, sample_rows=1_000, shard_rows=1_500)
    queries = vectors.filter("vec_id % 20 = 0")

    results = np.array(
        collect_sorted_rows(index.search(queries, block_rows=80))
    ).reshape(200, 10, 4)

    n_hits = 0
    for query_id, neighbours in zip(range(0, 4_000, 20), results, strict=True):
        distances = np.linalg.norm(points.astype(float) - points[query_id], axis=1)
        assert neighbours[:, 3] == pytest.approx(
            np.sort(distances[neighbours[:, 2].astype(int)]), rel=1e-12
        )
        assert neighbours[:, :2].tolist() == [[query_id, rank] for rank in range(1, 11)]
        n_hits += np.isin(neighbours[:, 2], np.argsort(distances)[1:11]).sum()
    assert index.entries.count() == 4_000 and index.radius < 64
    assert 0.9 <= n_hits / 2_000 == pytest.approx(index.recall(queries))


def test_ties_between_identical_vectors_are_broken_by_lowest_id(spark):
    vectors = create_vectors_df(
        spark, [(n, [1.0, 2.0] if n % 3 == 0 else [n, -n]) for n in range(600)]
    )
    results = HammingIndex.build(vectors, k=3, shard_rows=100).search(
        vectors.filter("vec_id = 3")
    )
    assert collect_sorted_rows(results) == [(3, 1, 0, 0), (3, 2, 6, 0), (3, 3, 9, 0)]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [NAN, 1.0],
        [1.0, -INF],
        [1.0, 2.0, 3.0],
    ]
    valid_rows = [(1, [3.0, 0.0]), (2, [0.0, 4.0]), (3, [-3.0, 0.0])]
    edge_cases = [
        valid_rows[0],
        (2, [-1.0, 9.0]),
        (None, [3.0, 0.1]),
        *enumerate(invalid_vectors, start=10),
    ]
    vectors = create_vectors_df(spark, valid_rows + edge_cases)
    assert collect_sorted_rows(HammingIndex.build(vectors).search(vectors)) == [
        *[(1, 1, 2, 5), (1, 2, 3, 6)],
        *[(2, 1, 1, 5), (2, 2, 3, 5)],
        *[(3, 1, 2, 5), (3, 2, 1, 6)],
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    assert (
        HammingIndex.build(create_vectors_df(spark, rows))
        .search(create_vectors_df(spark, rows))
        .isEmpty()
    )
