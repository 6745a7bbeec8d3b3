"""Tests for source mixing: target sizes, fixed-size block packing and even interleaving."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest

from ordercast.llm.mixing import mix_sources, schedule_blocks
from tests.helpers import collect_sorted_rows
from tests.llm.made_up_corpus import create_df, add_conflicting_columns

BLOCK_SIZE = 64


def corpus(spark, rows):
    return add_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, text string, source string")
    )


def generate_rows():
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["", "B", "a", "é", "～", "😀", None]
    rows = [
        (n, "w\u00a0x\t" * rng.randrange(90), rng.choice(sources)) for n in range(300)
    ]
    return [
        *rows,
        (300, None, "void"),
        (301, " ", "a"),
        (302, "w " * 50_000, "a"),
        (303, "w", "z"),
    ]


def compute_expected_targets(sizes, weights, budget_ratio, max_epochs):
    targets, remaining, active = (
        {},
        budget_ratio * sum(sizes.values()),
        {s for s in sizes if weights[s]},
    )
    while active:
        scale = remaining / sum(weights[source] for source in active)
        capped = {
            source
            for source in active
            if weights[source] * scale > max_epochs * sizes[source]
        }
        targets |= {s: min(weights[s] * scale, max_epochs * sizes[s]) for s in active}
        remaining, active = (
            remaining - sum(targets[source] for source in capped),
            capped and active - capped,
        )
    return {source: float(targets.get(source, 0)) for source in sizes}


@pytest.fixture(scope="module")
def mix(spark):
    rows = generate_rows()
    docs = corpus(
        spark, [*rows, rows[0], (302, "a lesser text", "B"), (None, "no id", "hot")]
    )
    return mix_sources(docs, (5, 2, 1), 1.5, 2, BLOCK_SIZE)


def test_sampled_word_counts_match_source_targets(mix):
    rows = generate_rows()
    doc_stats = mix.documents.collect()
    sizes, sampled = Counter(), Counter()
    for row in doc_stats:
        assert row.size == len((rows[row.doc_id][1] or "").encode().split())
        assert 0 <= row.taken <= 2 * row.size
        sizes[row.source] += row.size
        sampled[row.source] += row.taken
    sorted_sources = [*sorted(set(sizes) - {None}), None]
    weights = dict(zip(sorted_sources, cycle((5, 2, 1))))
    targets = compute_expected_targets(sizes, weights, Fraction(3, 2), 2)

    assert len(doc_stats) == len(rows)
    assert {row.source: row.target for row in doc_stats} == pytest.approx(targets)
    assert {row.source: row.source_size for row in doc_stats} == dict(sizes)
    assert dict(sampled) == pytest.approx(targets, abs=0.5)


def test_pieces_fill_fixed_size_blocks_without_reusing_words_in_an_epoch(mix):
    sources = [row[2] for row in generate_rows()]
    blocks = defaultdict(list)
    words_used = Counter()
    for slot, offset, doc_id, epoch, first_word, n_words in collect_sorted_rows(
        mix.pieces
    ):
        assert offset == len(blocks[slot]) and first_word == words_used[doc_id, epoch]
        blocks[slot] += [sources[doc_id]] * n_words
        words_used[doc_id, epoch] += n_words
    last_slots = {block[0]: slot for slot, block in blocks.items()}
    for slot, block in blocks.items():
        assert len(set(block)) == 1 and (
            len(block) == BLOCK_SIZE or slot == last_slots[block[0]]
        )


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(
    spark, mix, no_broadcast
):
    docs = corpus(spark, generate_rows()[::-1]).repartition(5)
    assert collect_sorted_rows(
        mix_sources(docs, (5, 2, 1), 1.5, 2, BLOCK_SIZE).pieces
    ) == collect_sorted_rows(mix.pieces)
    assert collect_sorted_rows(
        mix_sources(docs, (5, 2, 1), 1.5, 2, BLOCK_SIZE, 1).pieces
    ) != collect_sorted_rows(mix.pieces)


def test_every_schedule_prefix_preserves_source_proportions(spark):
    block_counts = {1: 3_001, 2: 1_200, 3: 0, 4: 611, 5: 3}
    slots = schedule_blocks(
        create_df(spark, block_counts.items(), "source_no bigint, n_blocks bigint")
    )
    order = np.array([row.source_no for row in slots.orderBy("slot").collect()])
    assert Counter(order) == +Counter(block_counts)
    for source, n_blocks in block_counts.items():
        ideal_counts = np.arange(1, len(order) + 1) * n_blocks / len(order)
        assert np.abs(np.cumsum(order == source) - ideal_counts).max() < 4


def test_named_weights_with_excess_budget_are_capped_at_max_epochs(spark):
    docs = corpus(spark, [(1, "a b c", "x"), (2, "a b", None), (3, "a", "unnamed")])
    doc_stats = mix_sources(docs, {"x": 1, None: 9, "absent": 4}, 100, 3).documents
    actual = doc_stats.select("doc_id", "target", "taken")
    assert collect_sorted_rows(actual) == [(1, 9, 9), (2, 6, 6), (3, 0, 0)]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    pieces, doc_stats = mix_sources(corpus(spark, rows), (5, 2, 1), 1.5, 2)
    assert pieces.isEmpty() and collect_sorted_rows(doc_stats) == [
        (1, 0, 0, 0, 0, None)
    ] * len(rows)
