"""Predict toxicity categories with a classifier chain.

Each category has a linear model whose features are the text and the probabilities of the preceding
categories. Training uses out-of-fold predictions for those probabilities, so downstream models
weight them according to their accuracy on unseen text.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    col,
    lit,
    pmod,
    when,
)

from ordercast.llm import arrays
from ordercast.llm.tables import document_texts, typed
from ordercast.llm.term_models import TermCounts, TermModel
from ordercast.llm.worker_memory import map_batches, releasing_memory
from ordercast.sources.folders import materialize

MAX_EXAMPLES = 10_000
MAX_EXAMPLE_BYTES = 32 << 20
FOLDS = 5
THRESHOLD = 0.5
# Term counting needs roughly 30 times the text size in memory.
SLICE_BYTES = 1 << 20

log = logging.getLogger(__name__)


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Sample distinct labelled texts by text hash, up to ``max_examples`` and ``max_bytes``.

    If the sample exceeds the byte limit, the longest texts are dropped first.
    """
    categories = [f"category_{i}" for i in range(len(labels.columns) - 1)]
    labelled = materialize(
        texts.selectExpr(
            "doc_id", "xxhash64(text) AS lot", "octet_length(text) AS size"
        )
        .filter(col("size").between(1, max_bytes))
        .join(
            labels.toDF("doc_id", *categories).dropna(how="all", subset=categories),
            "doc_id",
        )
        .groupBy("lot", "size")
        .agg(
            F.min("doc_id").alias("doc_id"),
            array(*map(F.max, categories)).alias("labels"),
        )
    )
    # Downsample to about twice the sample size to keep the sort small at any partition count.
    downsample_factor = max(labelled.count() // (2 * max_examples), 1)
    sampled = (
        labelled.filter(pmod("lot", lit(downsample_factor)) == 0)
        .orderBy("lot", "doc_id")
        .limit(max_examples)
        .withColumn("bytes_so_far", F.sum("size").over(Window.orderBy("size", "lot")))
        .filter(col("bytes_so_far") <= max_bytes)
    )
    return texts.join(broadcast(sampled), "doc_id").select("lot", "labels", "text")


def _mask_label_by_cues(label: Column, cues: Sequence[str] | None) -> Column:
    """Set a positive label to 0 if cues are given and no word in the text starts with one."""
    if cues is None:
        return label
    has_cue = col("text").rlike(rf"(?iU)\b(?:{'|'.join(map(re.escape, cues))})")
    return when((label == 1) & ~has_cue, 0.0).otherwise(label)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_text_batches(batches, SLICE_BYTES):
        term_counts = TermCounts.of_texts(batch["text"])
        offsets = np.searchsorted(term_counts.rows, np.arange(batch.num_rows))
        yield pa.record_batch(
            {
                "lot": batch["lot"],
                "labels": batch["labels"],
                "n_words": term_counts.n_words,
                "terms": arrays.to_list_array(
                    offsets, term_counts.terms.astype(np.int32)
                ),
                "counts": arrays.to_list_array(
                    offsets, term_counts.counts.astype(np.int32)
                ),
            }
        )


def _collect_terms(examples: DataFrame) -> tuple[TermCounts, np.ndarray]:
    """Collect the bounded sample's term counts and flattened labels in a deterministic order."""
    schema = "lot bigint, labels array<double>, n_words int, terms array<int>, counts array<int>"
    table = (
        materialize(map_batches(examples, _count_terms, schema))
        .orderBy("lot")
        .toArrow()
    )
    terms, counts, labels = arrays.unpack(table, "terms", "counts", "labels")
    n_terms = pc.list_value_length(table["terms"]).to_numpy()
    row_indices = np.repeat(np.arange(table.num_rows, dtype=np.int32), n_terms)
    return TermCounts(row_indices, terms, counts, table["n_words"].to_numpy()), labels


def predict_out_of_fold(
    term_counts: TermCounts, upstream_probs: np.ndarray, labels: np.ndarray, folds: int
) -> np.ndarray:
    """Return out-of-fold probabilities, refitting term selection and weights for each fold."""
    probabilities = np.zeros(len(labels))
    for fold in range(folds):
        held_out = np.arange(len(labels)) % folds == fold
        model = TermModel.fit(
            term_counts, upstream_probs, np.where(held_out, np.nan, labels)
        )
        probabilities[held_out] = model.probabilities(term_counts, upstream_probs)[
            held_out
        ]
    return probabilities


@dataclass(frozen=True)
class ClassifierChain:
    """One linear model per category, in prediction order."""

    categories: tuple[str, ...]
    links: tuple[TermModel, ...]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return a row of probabilities per text, feeding each model the preceding outputs."""
        term_counts = TermCounts.of_texts(texts)
        probabilities = np.empty((len(texts), 0))
        for model in self.links:
            category_probs = model.probabilities(term_counts, probabilities)
            probabilities = np.column_stack([probabilities, category_probs])
        return probabilities

    def probabilities(self, text_col: str) -> Column:
        """Return a struct of per-category probabilities for a text column."""

        @arrow_udf(", ".join(f"`{category}` double" for category in self.categories))
        def predict(texts: pa.Array) -> pa.Array:
            slices = arrays.slice_text_batches(
                [pa.record_batch({"text": texts})], SLICE_BYTES
            )
            with releasing_memory():
                probs = np.vstack([self.predict(batch["text"]) for batch in slices])
            return pa.StructArray.from_arrays(list(probs.T), self.categories)

        return predict(col(text_col).cast("string"))


def fit_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    cue_words: Mapping[str, Sequence[str]] | None = None,
    max_examples: int = MAX_EXAMPLES,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
    folds: int = FOLDS,
) -> ClassifierChain:
    """Fit a chain to the binary ``categories`` columns of ``labels``, joined on ``doc_id``.

    When labels only mark a text as toxic, ``cue_words`` distinguish the categories: a category with
    cue words keeps a positive label only for texts that contain one of them.

    Training uses a sample of at most ``max_examples`` untruncated texts and ``max_example_bytes``
    in total, which is deterministic across clusters. Duplicate texts and duplicate label rows are
    merged into one example that is positive if any duplicate is. A null label excludes the text
    from that category only; null ids, null texts and empty texts are ignored. A category with no
    positive examples, as with empty input, is never predicted.
    """
    typed_labels = typed(labels, doc_id="bigint", **dict.fromkeys(categories, "double"))
    examples = _sample_examples(
        document_texts(documents), typed_labels, max_examples, max_example_bytes
    )
    cues = map((cue_words or {}).get, categories)
    masked_labels = [
        _mask_label_by_cues(col("labels")[i], words) for i, words in enumerate(cues)
    ]
    term_counts, flat_labels = _collect_terms(
        examples.withColumn("labels", array(*masked_labels))
    )
    models = []
    upstream_probs = np.empty((len(term_counts.n_words), 0))
    for category, targets in zip(
        categories, flat_labels.reshape(-1, len(categories)).T, strict=True
    ):
        if not (targets == 1).any():
            log.warning(
                "no example is labelled %s, so it will never be predicted", category
            )
        models.append(TermModel.fit(term_counts, upstream_probs, targets))
        if len(models) < len(categories):
            upstream_probs = np.column_stack(
                [
                    upstream_probs,
                    predict_out_of_fold(term_counts, upstream_probs, targets, folds),
                ]
            )
    return ClassifierChain(tuple(categories), tuple(models))


def score_documents(
    documents: DataFrame,
    chain: ClassifierChain,
    toxic_categories: Sequence[str],
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, one ``p_<category>`` column per category, and ``toxic`` for every row.

    A row is toxic if any of ``toxic_categories`` scores at or above the threshold. Texts are scored
    in full, without a shuffle. Null texts and texts without words score 0 in every category.
    Duplicate rows and rows with a null id are scored normally, extra columns are ignored, and empty
    input gives empty output.
    """
    scored = typed(documents, doc_id="bigint", text="string").select(
        "doc_id", chain.probabilities("text").alias("p")
    )
    probs = col("p")
    return scored.select(
        "doc_id",
        *(probs[category].alias(f"p_{category}") for category in chain.categories),
        _is_toxic(probs, toxic_categories, threshold).alias("toxic"),
    )


def drop_toxic(
    documents: DataFrame,
    chain: ClassifierChain,
    toxic_categories: Sequence[str],
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Filter out the rows that ``score_documents`` would flag as toxic, without a shuffle."""
    return documents.filter(
        ~_is_toxic(chain.probabilities("text"), toxic_categories, threshold)
    )


def _is_toxic(
    probs: Column, toxic_categories: Sequence[str], threshold: float
) -> Column:
    return (
        array_max(array(*(probs[category] for category in toxic_categories)))
        >= threshold
    )
