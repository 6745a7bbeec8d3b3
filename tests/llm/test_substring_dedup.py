"""Tests for substring deduplication against a brute-force sliding-window reference."""

from itertools import groupby

import pytest

from ordercast.llm.repeat_walks import repeat_walks
from ordercast.llm.substring_dedup import nonbranching_paths, remove_repeats
from ordercast.llm.tables import document_texts
from tests.helpers import collect_sorted_rows
from tests.llm.made_up_corpus import (
    generate_edge_case_documents,
    deduplicate_by_id,
    documents,
)


def brute_force_substring_dedup(rows, width):
    seen = set()
    for doc_id, text in sorted(deduplicate_by_id(rows).items()):
        words = (text or "").encode().split()
        windows = [
            tuple(words[pos : pos + width]) for pos in range(len(words) - width + 1)
        ]
        removed = {
            pos + n
            for pos, window in enumerate(windows)
            if window in seen
            for n in range(width)
        }
        seen.update(windows)
        groups = groupby(range(len(words)), removed.__contains__)
        runs = [list(run) for is_removed, run in groups if is_removed]
        spans = [{"start": run[0], "stop": run[-1] + 1} for run in runs]
        deduped_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed
        ).decode()
        yield doc_id, len(words), len(removed), spans, deduped_text


@pytest.mark.parametrize("width", [13, 1])
def test_spans_and_deduplicated_text_match_brute_force(spark, tiny_slices, width):
    rows = generate_edge_case_documents(seed=width)
    assert collect_sorted_rows(remove_repeats(documents(spark, rows), width)) == [
        *brute_force_substring_dedup(rows, width)
    ]


def test_bucket_bundling_does_not_affect_results(spark, bundled):
    rows = generate_edge_case_documents(seed=4)
    assert collect_sorted_rows(remove_repeats(documents(spark, rows))) == [
        *brute_force_substring_dedup(rows, 13)
    ]


@pytest.mark.parametrize("bits", [0, 7])
def test_fingerprint_collisions_do_not_affect_results(spark, tiny_slices, bits):
    rows = generate_edge_case_documents(seed=bits, long_words=500)
    result = remove_repeats(documents(spark, rows), 4, fingerprint_bits=bits)
    assert collect_sorted_rows(result) == [*brute_force_substring_dedup(rows, 4)]


def test_paths_end_where_the_graph_branches(spark, tiny_slices):
    rows = [
        (1, "a b c d e f g h"),
        (2, "x b c d e f g y"),
        (3, "z d e f w"),
        (4, "b c d e f g"),
    ]
    walks = repeat_walks(
        document_texts(documents(spark, rows)), width=2, fingerprint_bits=32
    )
    assert collect_sorted_rows(nonbranching_paths(walks)) == [
        (1, 1, 2, 2),
        (1, 3, 2, 3),
        (1, 5, 1, 2),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short"), (3, "too short")]])
def test_removes_nothing_when_no_document_fills_a_window(spark, rows):
    assert collect_sorted_rows(remove_repeats(documents(spark, rows))) == [
        *brute_force_substring_dedup(rows, 13)
    ]
