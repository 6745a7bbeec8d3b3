"""Corpus pipeline: filter, deduplicate, decontaminate, mix and tokenize raw documents.

Each stage takes a Spark session, the previous stage's output, and the data directory containing
labels and benchmarks. Every stage except the last returns rows from its input with all columns
unchanged, regardless of column name. Null, empty and very long texts are dropped only if they fail
a filter's own criteria, and empty input produces empty output.
"""

from __future__ import annotations

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, explode

from ordercast.llm import queries
from ordercast.llm.decontamination import benchmark_overlap
from ordercast.llm.jaccard_join import similarity_classes
from ordercast.llm.tables import column, deduplicate_by_id, read_table
from ordercast.llm.toxicity import drop_toxic
from ordercast.operators.skew import join_lookup
from ordercast.session import start_session
from ordercast.sources.folders import read_or_build_table, resolve_output_folder


def _exclude_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Drop rejected documents, deduplicating to the same rows that the operators evaluated.

    No text is shuffled as long as the rejected IDs fit in a broadcast.
    """
    deduped_df = deduplicate_by_id(docs, "doc_id", "text")
    filtered_df = join_lookup(
        deduped_df, rejected_df.select("doc_id"), "doc_id", "left_anti"
    )
    return filtered_df.select(*map(column, docs.columns))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged by the classifier chain, which scores each row's text independently."""
    return drop_toxic(
        docs, queries.fit_toxicity_chain(spark, sf_dir), queries.HARMFUL_CATEGORIES
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near duplicates.

    Rows with a null ID are dropped. For duplicate IDs, the row with the maximum text value is used.
    """
    clusters = similarity_classes(docs, count_links=False)
    return _exclude_rejected(docs, clusters.filter("doc_id != component_id"))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap benchmark passages.

    Rows with a null ID are dropped. For duplicate IDs, the row with the maximum text value is used.
    """
    overlap = benchmark_overlap(docs, read_table(spark, sf_dir, "benchmark"))
    return _exclude_rejected(docs, overlap.filter("contaminated"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the training mix, returning each zero, one or two times.

    Texts are never truncated: the document that crosses a source's quota is included if at least
    half of it is sampled. Documents with no words or a null ID are dropped, and the input is
    deduplicated by ID.
    """
    deduped_df = deduplicate_by_id(docs, "doc_id", "text")
    sampled_df = queries.build_training_mix(deduped_df).documents.filter("taken > 0")
    copies = array_repeat("doc_id", F.round(col("taken") / col("size")).cast("int"))
    mixed_df = deduped_df.join(
        sampled_df.select(explode(copies).alias("doc_id")), "doc_id"
    )
    return mixed_df.select(*map(column, docs.columns))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, as token IDs to a new directory under ``tokens``.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` per row, read back from the files.
    """
    return queries.export_tokens(docs, output_dir)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mixing", mix_to_weights),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing to Parquet between stages.

    Each stage writes to a subdirectory of ``output_dir`` named after the stage. ``output_dir``
    defaults to a new directory under ``spark.checkpoint.dir``; reuse it to resume an interrupted
    run.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dir = resolve_output_folder(spark, output_dir)
    for name, stage in STAGES:
        options = {"output_dir": output_dir} if stage is write_tokens else {}
        build = partial(stage, spark, docs, sf_dir, **options)
        docs = read_or_build_table(spark, f"{output_dir}/{name}", build)
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        raise SystemExit("usage: corpus_pipeline.py DATA_DIR OUTPUT_DIR")
    run(start_session("corpus pipeline"), *sys.argv[1:]).show()
