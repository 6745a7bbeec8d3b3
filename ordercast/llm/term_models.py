"""A linear text classifier over hashed words and prefixes, used as a stage in a classifier chain."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh32_intdigest

from ordercast.llm import arrays
from ordercast.llm.logistic import SparseMatrix, fit_logistic, sigmoid

TERM_BITS = 21
# Prefix features match inflected forms that do not appear in the training data.
PREFIX_LENGTHS = (4, 5)
MAX_TERMS = 4096
# Minimum G statistic for a term to be selected as discriminative (p is about 0.005).
MIN_EVIDENCE = 8.0
# A term must also be this much more frequent in positive texts, which filters out words that are
# merely common in their language.
MIN_LOG_RATIO = 1.0
REGULARIZATION_STRENGTH = 0.003
# Added to each text's word count so that a single word cannot dominate a very short text.
SMOOTHING_WORDS = 20

# A run of three or more symbols, as in junk text or a masked word, counts as a word.
_WORD_PATTERN = re.compile(r"\w+|[^\w\s]{3,}")


class TermCounts(NamedTuple):
    """Sparse document-term counts sorted by text index (``rows``), plus ``n_words`` per text."""

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    n_words: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> TermCounts:
        lowered = (
            text.decode(errors="replace").lower() for text in arrays.text_bytes(texts)
        )
        words = pa.array(
            map(_WORD_PATTERN.findall, lowered),
            pa.list_(pa.large_string()),
            size=len(texts),
        )
        encoded = words.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        vocabulary = encoded.dictionary.to_pylist()
        row_keys = words.value_parent_indices().to_numpy() << TERM_BITS
        lengths = np.fromiter(map(len, vocabulary), np.int64)[codes]

        def pack_keys(terms: list[str]) -> np.ndarray:
            hashes = np.fromiter(map(xxh32_intdigest, map(str.encode, terms)), np.int64)
            return row_keys | (hashes >> 32 - TERM_BITS)[codes]

        key_arrays = [pack_keys([f"{word} " for word in vocabulary])]
        key_arrays += [
            pack_keys([word[:n] for word in vocabulary])[lengths >= n]
            for n in PREFIX_LENGTHS
        ]
        keys, counts = np.unique(np.concatenate(key_arrays), return_counts=True)
        n_words = words.value_lengths().to_numpy()
        return cls(keys >> TERM_BITS, keys % (1 << TERM_BITS), counts, n_words)


def _select_discriminative_terms(
    term_counts: TermCounts, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms significantly overrepresented in positive texts, and their feature scales.

    The scale increases with the log ratio and the G statistic, so the strongest terms are
    regularized the least.
    """
    positive, negative = np.zeros((2, 1 << TERM_BITS), np.int32)
    for counts, label in ((positive, 1), (negative, 0)):
        np.add.at(
            counts,
            term_counts.terms,
            (labels == label).astype(np.int32)[term_counts.rows],
        )
    prior = (positive.sum() + 1) / (positive.sum() + negative.sum() + 2)
    terms = np.flatnonzero(positive > 1)
    observed = np.stack([positive[terms], negative[terms]])
    priors = np.array([[prior], [1 - prior]])
    g_stat = 2 * (
        observed * np.log(np.maximum(observed, 1) / (observed.sum(axis=0) * priors))
    ).sum(axis=0)
    log_ratio = np.subtract(*np.log1p(observed / priors))

    selected = np.flatnonzero((g_stat >= MIN_EVIDENCE) & (log_ratio >= MIN_LOG_RATIO))
    selected = selected[np.argsort(-g_stat[selected], kind="stable")[:MAX_TERMS]]
    scales = log_ratio[selected] * np.sqrt(g_stat[selected])
    return terms[selected], scales / scales.max(initial=1)


def _build_feature_matrix(
    term_counts: TermCounts,
    terms: np.ndarray,
    scales: np.ndarray,
    chain_features: np.ndarray,
) -> SparseMatrix:
    """Build a feature matrix of scaled term counts, normalized by the square root of text length.

    Appends dense columns for the pooled term score, the length norm, an intercept of 10 and
    ``chain_features``.

    Square-root normalization keeps a threshold on discriminative terms per 100 words linear. The
    pooled score lets a term contribute on its own even if it only co-occurs with other
    discriminative terms in the training data.
    """
    term_to_column = np.full(1 << TERM_BITS, -1, np.int16)
    term_to_column[terms] = np.arange(len(terms))
    selected = np.flatnonzero(term_to_column[term_counts.terms] >= 0)
    rows = term_counts.rows[selected]
    columns = term_to_column[term_counts.terms[selected]].astype(np.int64)
    length_norm = np.sqrt((term_counts.n_words + SMOOTHING_WORDS) / 100)
    values = term_counts.counts[selected] * scales[columns] / length_norm[rows]
    pooled_scores = np.bincount(rows, values * scales[columns], len(length_norm))
    # A large constant leaves the intercept almost unregularized.
    dense = np.column_stack(
        [pooled_scores, length_norm, np.full(len(length_norm), 10.0), chain_features]
    )
    return SparseMatrix(rows, columns, values, (len(length_norm), len(terms))).beside(
        dense
    )


class TermModel(NamedTuple):
    """Logistic regression over selected terms and features from earlier stages of the chain.

    The trailing ``weights`` correspond to the ``chain_features`` columns. If ``weights`` is None,
    the model always predicts 0.
    """

    terms: np.ndarray
    scales: np.ndarray
    weights: np.ndarray | None

    @classmethod
    def fit(
        cls, term_counts: TermCounts, chain_features: np.ndarray, labels: np.ndarray
    ) -> TermModel:
        """Fit the model on texts labelled 0 or 1, ignoring NaN labels."""
        terms, scales = _select_discriminative_terms(term_counts, labels)
        if not (labels == 1).any():
            return cls(terms, scales, None)
        features = _build_feature_matrix(term_counts, terms, scales, chain_features)
        return cls(
            terms, scales, fit_logistic(features, labels, REGULARIZATION_STRENGTH)
        )

    def probabilities(
        self, term_counts: TermCounts, chain_features: np.ndarray
    ) -> np.ndarray:
        """Return the positive-class probability of each text, or 0 for a text with no words."""
        if self.weights is None:
            return np.zeros(len(term_counts.n_words))
        margins = _build_feature_matrix(
            term_counts, self.terms, self.scales, chain_features
        ).times(self.weights)
        return sigmoid(margins) * (term_counts.n_words > 0)
