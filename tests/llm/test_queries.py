"""Tests for the corpus jobs on the sample corpus, checked against SQL or Python references."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from ordercast import cli
from ordercast.llm import queries, queries_sql
from tests.helpers import assert_tables_equal, collect_sorted_rows, run_sql

JOBS_WITH_SQL = (
    "near_duplicate_classes",
    "repeated_passage_removal",
    "benchmark_contamination",
)


@pytest.fixture(scope="module")
def texts(medium_dir):
    table = pq.read_table(f"{medium_dir}/documents.parquet")
    return dict(collect_sorted_rows(table.select(["doc_id", "text"])))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql(spark, medium_dir, name):
    expected = run_sql(
        getattr(queries_sql, name.upper()), medium_dir, ["documents", "benchmark"]
    )
    assert_tables_equal(getattr(queries, name)(spark, medium_dir), expected)


def test_token_export_checksums_match_tokenizer_output(
    spark, medium_dir, texts, tokenizer_dir
):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{queries.TOKENIZER}")
    start = 0
    expected = []
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_sorted_rows(queries.token_export(spark, medium_dir)) == expected


def test_license_scan_detects_all_license_notices(spark, medium_dir, texts):
    keywords = ("License", "rights reserved")
    expected = [
        (doc_id,)
        for doc_id, text in texts.items()
        if any(kw in (text or "") for kw in keywords)
    ]
    actual = queries.license_scan(spark, medium_dir).filter("licenses IS NOT NULL")
    assert expected and collect_sorted_rows(actual.select("doc_id")) == expected


def test_nearest_neighbour_recall_is_at_least_90_percent(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    points = np.array(table["embedding"].to_pylist())
    expected = {
        (query_id, vec_id)
        for query_id, point in zip(ids, points, strict=True)
        if query_id % 20 == 0
        for vec_id in ids[np.argsort(np.linalg.norm(points - point, axis=1))[1:11]]
    }
    actual = queries.nearest_neighbours(spark, medium_dir, query_every=20)
    assert len(
        expected & set(collect_sorted_rows(actual.select("query_id", "vec_id")))
    ) >= 0.9 * len(expected)


@pytest.mark.parametrize(
    "job, table",
    [
        (queries.toxicity_scores, "documents"),
        (queries.source_mix, "documents"),
        (queries.url_verdicts, "pages"),
    ],
)
def test_job_returns_one_row_per_input_row(spark, small_dir, job, table):
    ids = pq.read_table(f"{small_dir}/{table}.parquet").column(0).to_pylist()
    assert [row[0] for row in collect_sorted_rows(job(spark, small_dir))] == sorted(ids)


def test_cli_formats_conversations_without_tools(spark, small_dir, out):
    cli.main(["chat_transcripts", small_dir, "--result-dir", out], modules=[queries])
    transcripts = pq.read_table(out)
    n_messages = pq.read_metadata(f"{small_dir}/conversations.parquet").num_rows
    assert sum(transcripts["n_messages"].to_pylist()) == n_messages and all(
        transcripts["is_valid"].to_pylist()
    )
