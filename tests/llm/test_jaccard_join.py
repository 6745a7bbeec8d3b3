"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from ordercast.llm import jaccard_join
from ordercast.llm.components import connected_components
from ordercast.llm.jaccard_join import similarity_classes
from ordercast.llm.token_groups import TokenGroup
from tests.helpers import assert_rows_equal, collect_sorted_rows
from tests.llm.made_up_corpus import (
    generate_edge_case_documents,
    deduplicate_by_id,
    documents,
    apply_random_edits,
    create_df,
    generate_words,
)


def brute_force_jaccard_clusters(rows, width=5, percent=75):
    shingles = {}
    for doc_id, text in deduplicate_by_id(rows).items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}

    def is_similar(left, right):
        n_common = len(shingles[left] & shingles[right])
        return n_common and 100 * n_common >= percent * (
            len(shingles[left]) + len(shingles[right]) - n_common
        )

    neighbors = {
        left: {right for right in shingles if right != left and is_similar(left, right)}
        for left in shingles
    }
    for doc_id in shingles:
        component = {doc_id}
        while (
            frontier := set().union(*(neighbors[node] for node in component))
            - component
        ):
            component |= frontier
        yield doc_id, len(shingles[doc_id]), min(component), len(neighbors[doc_id])


@pytest.mark.parametrize(
    "width, percent, group_sets", [(5, 75, 8), (2, 40, 256), (1, 100, 3)]
)
def test_clusters_and_link_counts_match_brute_force(
    spark, tiny_slices, width, percent, group_sets
):
    rows = generate_edge_case_documents(seed=width)
    clusters_df = similarity_classes(
        documents(spark, rows), width, percent, group_sets=group_sets
    )
    assert_rows_equal(clusters_df, brute_force_jaccard_clusters(rows, width, percent))


def test_clusters_match_brute_force_with_bundled_buckets(spark, bundled):
    rows = generate_edge_case_documents(seed=4)
    assert_rows_equal(
        similarity_classes(documents(spark, rows)), brute_force_jaccard_clusters(rows)
    )


def test_clusters_match_brute_force_without_link_counts(spark):
    rows = generate_edge_case_documents(seed=9)
    clusters_df = similarity_classes(
        documents(spark, rows), count_links=False, group_sets=4
    )
    assert_rows_equal(
        clusters_df, [row[:3] for row in brute_force_jaccard_clusters(rows)]
    )


@pytest.fixture
def compared(monkeypatch):
    """Record the number of groups and candidate group pairs in each comparison step."""
    original_links, counts = jaccard_join._links, []

    def count_and_link(matrix, candidates, min_percent):
        counts.append((matrix.count(), candidates.count()))
        return original_links(matrix, candidates, min_percent)

    monkeypatch.setattr(jaccard_join, "_links", count_and_link)
    return counts


def test_cluster_of_exact_and_near_duplicates_needs_linear_comparisons(spark, compared):
    rng = random.Random(2)
    original = generate_words(rng, 200)
    texts = [" ".join(apply_random_edits(rng, original, 2)) for _ in range(1_200)]

    docs_df = documents(spark, enumerate(texts * 2))
    clusters_df = similarity_classes(docs_df, count_links=False, group_sets=8)

    assert collect_sorted_rows(clusters_df.select("component_id").distinct()) == [(0,)]
    assert all(
        n_groups > 80 and n_pairs < 12 * n_groups for n_groups, n_pairs in compared
    )


def test_templated_pages_below_threshold_produce_no_candidate_pairs(spark, compared):
    rng = random.Random(3)
    template = generate_words(rng, 84)
    texts = [
        " ".join(template + [f"p{page}_{n}" for n in range(20)]) for page in range(400)
    ]

    clusters_df = similarity_classes(
        documents(spark, enumerate(texts * 2)), group_sets=8
    )

    assert collect_sorted_rows(clusters_df) == [
        (doc_id, 100, doc_id % 400, 1) for doc_id in range(800)
    ]
    assert [n_pairs for _, n_pairs in compared] == [0]


def test_similarity_threshold_is_inclusive(spark):
    rows = [(1, "a b c d e f g h"), (2, "a b c d e f g"), (3, "b c d e f g h i")]
    assert collect_sorted_rows(similarity_classes(documents(spark, rows))) == [
        (1, 4, 1, 1),
        (2, 3, 1, 1),
        (3, 4, 3, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert similarity_classes(documents(spark, [])).isEmpty()


def test_prunes_group_when_union_overlap_is_below_threshold():
    def make_group(*token_sets):
        names = ["set_id", "size", "copies", "tokens"]
        columns = [
            range(len(token_sets)),
            list(map(len, token_sets)),
            [1] * len(token_sets),
            token_sets,
        ]
        return TokenGroup.of_members(
            pa.StructArray.from_arrays(map(pa.array, columns), names)
        )

    indexed_group = make_group([1, 2, 3, 4], [1, 2, 3, 5])
    assert indexed_group.search(make_group([1, 2, 3], [2, 4, 5]), 75).tolist() == [
        [True, True],
        [False, False],
    ]
    union_only_group = indexed_group._replace(holders=np.empty((0, 0), np.uint8))
    assert not union_only_group.search(make_group([1, 2, 8, 9]), 75).any()


def test_connected_components_of_long_chain_and_star_graphs(spark):
    edges = [
        *pairwise(range(150)),
        *((1_000, leaf) for leaf in range(200, 900)),
        (-1, -1),
    ]
    components_df = connected_components(create_df(spark, edges, "a bigint, b bigint"))
    expected = dict.fromkeys(range(150), 0) | dict.fromkeys(
        [*range(200, 900), 1_000], 200
    )
    assert_rows_equal(components_df, expected.items())
