"""Test benchmark overlap against a brute-force search of every window at every offset."""

import re

import pytest

from ordercast.llm.decontamination import benchmark_overlap
from tests.helpers import collect_sorted_rows
from tests.llm.made_up_corpus import (
    generate_edge_case_documents,
    deduplicate_by_id,
    documents,
    create_df,
    add_conflicting_columns,
)


def tokenize_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def runs(words, width):
    return [
        words[start : start + width]
        for start in range(max(len(words) - width + 1, bool(words)))
    ]


def benchmark(spark, items):
    return add_conflicting_columns(
        create_df(spark, items, "item_id bigint, text string")
    )


def brute_force_contamination(rows, items, percent):
    windows = [
        (item_id, len(w), runs(w, 4))
        for item_id, text in items
        for w in runs(tokenize_words(text), 13)
    ]
    for doc_id, text in sorted(deduplicate_by_id(rows).items()):
        words, hit_positions, matched_items = tokenize_words(text), set(), set()
        for item_id, length, shingles in windows:
            for start in range(len(words) - length + 1):
                n_matches = sum(
                    words[start + n : start + n + len(s)] == s
                    for n, s in enumerate(shingles)
                )
                if 100 * n_matches >= percent * len(shingles):
                    hit_positions.update(range(start, start + length))
                    matched_items.add(item_id)
        item_ids = sorted(map(str, matched_items - {None}))
        yield doc_id, len(words), len(hit_positions), hit_positions, item_ids, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def assert_matches_brute_force(spark, percent):
    rows = generate_edge_case_documents(long_words=1_500)
    word_lists = [
        text.split() for _, text in rows if text and 40 < len(text.split()) < 200
    ]
    items = [
        (10, ", ".join(word_lists[0][:15]).upper()),
        (9, " ".join(word_lists[0][1:14])),
        (9, " ".join(word_lists[50][-13:])),
        (None, " ".join(word_lists[3][5:19])),
        (11, " ".join([*word_lists[1][:12], "changed"])),
        *[(20 + n, " ".join(word_lists[60][-n:])) for n in (1, 2, 3, 4, 7)],
        *[(30, None), (31, " ... "), (32, "la " * 14), (33, "éa-B"), (33, "éa-B")],
    ]
    overlap_df = benchmark_overlap(
        documents(spark, rows), benchmark(spark, items), containment_percent=percent
    )
    actual = [
        (
            *row[:3],
            {pos for span in row[3] for pos in range(span["start"], span["stop"])},
            *row[4:],
        )
        for row in collect_sorted_rows(overlap_df)
    ]
    assert actual == [*brute_force_contamination(rows, items, percent)]
    assert sum(row[-1] for row in actual) > 20


@pytest.mark.parametrize("percent", [100, 60])
def test_overlap_matches_brute_force(spark, percent):
    assert_matches_brute_force(spark, percent)


def test_overlap_matches_brute_force_without_broadcast(spark, no_broadcast):
    assert_matches_brute_force(spark, 100)


def test_flags_five_percent_overlap_and_scans_to_end_of_long_text(spark):
    rows = [(n, "filler " * n + "The Answer!") for n in (38, 39, 300_000)]
    overlap_df = benchmark_overlap(
        documents(spark, rows), benchmark(spark, [(1, "the answer")])
    )
    assert collect_sorted_rows(
        overlap_df.select("n_words", "n_hit", "contaminated")
    ) == [
        (40, 2, True),
        (41, 2, False),
        (300_002, 2, False),
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    assert benchmark_overlap(
        documents(spark, []), benchmark(spark, [(1, "a b")])
    ).isEmpty()
    overlap_df = benchmark_overlap(
        documents(spark, [(1, "a b"), (2, None)]), benchmark(spark, [])
    )
    assert collect_sorted_rows(overlap_df) == [
        (1, 2, 0, [], [], False),
        (2, 0, 0, [], [], False),
    ]
