"""Tests that each pipeline stage removes only the documents it targets. All texts are synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from ordercast.sources.folders import materialize
from tests.helpers import get_file_mtimes, simulate_partial_write, collect_sorted_rows
from tests.llm.made_up_corpus import (
    apply_random_edits,
    create_df,
    generate_words,
    add_conflicting_columns,
)

DOCUMENT_SCHEMA = "lang string, doc_id bigint, text string, source string"
CLEAN = range(200)
TOXIC = range(200, 260)
COPIES = range(260, 280)
LEAKS = range(280, 285)
WORDLESS, LONG = (300, 301), 302


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    rng = random.Random(1)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = {doc_id: generate_words(rng, 100) for doc_id in (*CLEAN, *TOXIC, *LEAKS)}
    texts |= {
        doc_id: [*texts[doc_id], "grolm", "zavrik", "grolm", "zavrik"]
        for doc_id in TOXIC
    }
    texts |= {
        doc_id: apply_random_edits(rng, texts[doc_id % 7], doc_id % 2)
        for doc_id in COPIES
    }
    texts |= {WORDLESS[0]: [], LONG: generate_words(rng, 40_000)}
    rows = [
        (None, n, " ".join(words), ["a", "b", None][n % 3])
        for n, words in texts.items()
    ]
    rows += [("xx", WORDLESS[1], None, "a"), rows[9], ("xx", None, "no id", "a")]
    labels = [(doc_id, 1, int(doc_id in TOXIC)) for doc_id in range(0, 260, 2)]
    benchmark_items = [
        (doc_id, " ".join(texts[doc_id][30:50])) for doc_id in (*LEAKS, LONG)
    ]
    tables = {
        "documents": add_conflicting_columns(create_df(spark, rows, DOCUMENT_SCHEMA)),
        "labels": create_df(spark, labels, "doc_id bigint, quality int, toxic int"),
        "benchmark": create_df(spark, benchmark_items, "item_id bigint, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def iter_stage_results(spark, docs, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        yield docs


@pytest.fixture(scope="module")
def results(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return [docs, *iter_stage_results(spark, docs, data_dir)]


def test_each_filter_drops_only_its_target_documents(results):
    id_counts = [
        Counter(row.doc_id for row in docs.select("doc_id").collect())
        for docs in results
    ]
    assert id_counts[0] - id_counts[1] == Counter(TOXIC)
    assert id_counts[1] - id_counts[2] == Counter([*COPIES, 9, None])
    assert id_counts[2] - id_counts[3] == Counter(LEAKS)
    assert id_counts[3] == Counter([*CLEAN, *WORDLESS, LONG])
    assert set(id_counts[4]) <= {*CLEAN, LONG} and set(id_counts[4].values()) == {1, 2}
    assert id_counts[5] == id_counts[4]


def test_rows_pass_through_unchanged(results):
    for docs in results[1:-1]:
        assert docs.dtypes == results[0].dtypes
        assert set(collect_sorted_rows(docs)) <= set(collect_sorted_rows(results[0]))


def test_run_matches_stage_results_and_resumes_after_partial_write(
    spark, data_dir, results, out
):
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir, out)
    ) == collect_sorted_rows(results[-1])
    simulate_partial_write(f"{out}/token_output")
    completed_mtimes = get_file_mtimes(f"{out}/near_duplicates") | get_file_mtimes(
        f"{out}/tokens/run=1"
    )

    assert collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir, out)
    ) == collect_sorted_rows(results[-1])
    assert completed_mtimes and completed_mtimes.items() < get_file_mtimes(out).items()


def test_every_stage_handles_empty_input(spark, data_dir, results):
    assert all(
        docs.isEmpty()
        for docs in iter_stage_results(spark, results[0].limit(0), data_dir)
    )
