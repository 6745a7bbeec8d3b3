"""Corpus jobs, each applying one operator to the full tables in a data directory."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, nullif, sha2, size

from ordercast.llm import token_files
from ordercast.llm.decontamination import benchmark_overlap
from ordercast.llm.jaccard_join import similarity_classes
from ordercast.llm.license_catalog import built_in_catalog, read_catalog
from ordercast.llm.licenses import scan_licenses
from ordercast.llm.mixing import Mix, mix_sources
from ordercast.llm.neighbours import HammingIndex
from ordercast.llm.substring_dedup import remove_repeats
from ordercast.llm.tables import read_table
from ordercast.llm.tool_calls import build_transcripts
from ordercast.llm.toxicity import ClassifierChain, fit_chain, score_documents
from ordercast.llm.url_filter import ALLOW, BLOCK, judge_urls
from ordercast.sources import folders
from ordercast.sources.literals import create_empty_df, create_literal_df

# Keywords that indicate the abuse category of a text labelled toxic.
CUE_WORDS = {
    "insult": ("dumb", "fool", "idiot", "imbecile", "loser", "moron", "stupid"),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
}
# Low-quality text is classified first, then the abuse categories. Their predictions feed the final
# model, which is the only one that can reject a document.
CHAIN_CATEGORIES = ("low_quality", *CUE_WORDS, "toxic")
HARMFUL_CATEGORIES = ("toxic",)
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)
TOKENIZER = "byte_bpe_50k.json"

log = logging.getLogger(__name__)


def fit_toxicity_chain(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """Fit the classifier chain on the ``documents`` and ``labels`` tables in ``data_dir``."""
    derived_cols = {"low_quality": 1 - col("quality")} | dict.fromkeys(
        CUE_WORDS, col("toxic")
    )
    labels = read_table(spark, data_dir, "labels").withColumns(derived_cols)
    return fit_chain(
        read_table(spark, data_dir, "documents"), labels, CHAIN_CATEGORIES, CUE_WORDS
    )


def build_training_mix(documents: DataFrame) -> Mix:
    """Build a mix of 1.5 times the corpus word count, with at most two epochs per source."""
    return mix_sources(documents, SOURCE_WEIGHTS, budget_share=1.5, max_epochs=2)


def export_tokens(
    documents: DataFrame,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write token files to the next ``tokens/run=N`` and read back a per-document summary."""
    spark = documents.sparkSession
    base_dir = f"{folders.resolve_output_folder(spark, output_dir)}/tokens"
    run_dir = f"{base_dir}/run={max(folders.list_partition_numbers(spark, base_dir, 'run'), default=0) + 1}"
    if tokenizer_file is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise FileNotFoundError("name a tokenizer file, or set TOKENIZER_DIR")
        tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    log.info("writing token files to %s", run_dir)
    token_files.write_token_files(documents, run_dir, tokenizer_file)
    return token_files.read_documents(spark, run_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75.

    Returns each document's shingle count, the smallest id in its cluster, and its link count.
    """
    return similarity_classes(read_table(spark, data_dir, "documents"))


def license_scan(
    spark: SparkSession, data_dir: str, license_dir: str | None = None
) -> DataFrame:
    """Detect the licences declared in each document and report their most restrictive terms.

    ``license_dir`` adds a directory of full licence texts to the built-in catalogue.
    """
    catalog = built_in_catalog(spark)
    if license_dir:
        catalog = catalog.union(read_catalog(spark, license_dir))
    return scan_licenses(read_table(spark, data_dir, "documents"), catalog).withColumn(
        "licenses", nullif(array_join("licenses", ","), lit(""))
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams that also occur in a document with a smaller id.

    Returns each document's word count, removed word count, and the SHA-256 of the remaining text.
    """
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a classifier chain on the labelled documents and use it to score every document."""
    documents = read_table(spark, data_dir, "documents")
    return score_documents(
        documents, fit_toxicity_chain(spark, data_dir), HARMFUL_CATEGORIES
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with cyclic weights 5, 2, 1 and report each document's contribution."""
    return build_training_mix(read_table(spark, data_dir, "documents")).documents


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by longest matching rule, or else by similarity to rule URLs."""
    rules = create_literal_df(
        spark, URL_RULES, dict.fromkeys(["host", "path", "verdict"], "string")
    )
    return judge_urls(read_table(spark, data_dir, "pages"), rules)


def chat_transcripts(
    spark: SparkSession, data_dir: str, tools_dir: str | None = None
) -> DataFrame:
    """Convert each conversation to canonical JSON, with tool calls linked, ordered and validated.

    ``tools_dir`` is a Parquet table with each tool's ``name`` and ``parameters`` (a JSON Schema).
    """
    tools = create_empty_df(spark, "name string, parameters string")
    if tools_dir:
        tools = spark.read.parquet(tools_dir)
    return build_transcripts(read_table(spark, data_dir, "conversations"), tools)


def token_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents as compressed token ids to a new ``tokens/run=N``, and read them back.

    Returns each document's start offset, token count and token id CRC-32, as read from the files.
    ``tokenizer_file`` defaults to byte_bpe_50k.json in TOKENIZER_DIR.
    """
    return export_tokens(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer_file
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 100
) -> DataFrame:
    """Find the 10 nearest neighbours of each vector whose id is a multiple of ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return HammingIndex.build(vectors).search(
        vectors.filter(col("vec_id") % query_every == 0)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 13-gram from a benchmark item.

    Also returns the number of matching items, the SHA-256 of their ids, and whether at least 5% of
    the document is covered.
    """
    overlap = benchmark_overlap(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
