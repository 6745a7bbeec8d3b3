"""Tests for the toxicity classifier chain on held-out texts. The toxic terms are invented words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ordercast.llm import toxicity
from ordercast.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from ordercast.llm.tables import read_table
from ordercast.llm.term_models import TermCounts, TermModel
from ordercast.llm.toxicity import (
    drop_toxic,
    fit_chain,
    predict_out_of_fold,
    score_documents,
)
from tests.brute_force import roc_area
from tests.helpers import collect_sorted_rows
from tests.llm.made_up_corpus import (
    documents,
    create_df,
    generate_words,
    add_conflicting_columns,
)

CATEGORIES = ("insult", "threat", "severe")
LABEL_SCHEMA = "doc_id bigint, insult int, threat int, severe int"


def generate_labelled_texts(n_texts, seed):
    """Yield synthetic labelled texts, marking those with both an insult and a threat as severe."""
    rng = random.Random(seed)
    for doc_id in range(n_texts):
        insult = rng.random() < 0.3
        threat = rng.random() < 0.3
        words = generate_words(rng, rng.randrange(20, 120), vocabulary=800)
        for stem, has_label in (("grolm", insult), ("zavrik", threat)):
            words += [
                f"{stem}{rng.randrange(99)}"
                for _ in range(has_label * (2 + len(words) // 40))
            ]
        yield doc_id, " ".join(words), int(insult), int(threat), int(insult and threat)


def fit(spark, rows, **options):
    labels = add_conflicting_columns(
        create_df(spark, [(row[0], *row[2:]) for row in rows], LABEL_SCHEMA)
    )
    return fit_chain(
        documents(spark, [row[:2] for row in rows]), labels, CATEGORIES, **options
    )


@pytest.fixture(scope="module")
def chain(spark):
    rows = list(generate_labelled_texts(500, seed=1))
    edge_cases = [(None, "w1", 1, 1, 1), (900, None, 1, 1, 1), (901, "", 1, 1, 1)]
    edge_cases += [(902, "w2", None, None, None), (903, "w3 grolm1 grolm2", None, 0, 0)]
    return fit(spark, [*rows, *rows[:9], *edge_cases])


def test_chain_learns_all_categories_and_last_model_uses_earlier_predictions(
    spark, chain
):
    rows = list(generate_labelled_texts(400, seed=2))
    scores = collect_sorted_rows(
        score_documents(documents(spark, [r[:2] for r in rows]), chain, ["severe"])
    )
    y_pred = np.array([row[1:4] for row in scores]) >= 0.5
    y_true = np.array([r[2:] for r in rows])
    assert (y_pred == y_true).mean(axis=0).min() >= 0.98
    assert [row[4] for row in scores] == list(y_pred[:, 2])
    assert chain.links[2].weights[-2:].min() > 1


def test_cue_words_split_overall_label_into_categories(spark):
    def collapse_labels(rows):
        return [(*row[:2], *[max(row[2:])] * 3) for row in rows]

    cue_words = {"insult": ["Grolm"], "threat": ["zavrik"]}
    model = fit(
        spark,
        collapse_labels(generate_labelled_texts(500, seed=1)),
        cue_words=cue_words,
    )
    rows = list(generate_labelled_texts(300, seed=2))
    y_pred = model.predict(pa.array([row[1] for row in rows])) >= 0.5
    y_true = [(*row[2:4], max(row[2:])) for row in rows]
    assert (y_pred == y_true).mean(axis=0).min() >= 0.98


def test_out_of_fold_predictions_do_not_leak_labels():
    rng = random.Random(3)
    random_labels = np.array([float(rng.random() < 0.2) for _ in range(300)])
    term_counts = TermCounts.of_texts(
        pa.array([" ".join(generate_words(rng, 200, 20_000)) for _ in random_labels])
    )
    extra_features = np.empty((len(random_labels), 0))
    assert (
        roc_area(
            TermModel.fit(term_counts, extra_features, random_labels).probabilities(
                term_counts, extra_features
            ),
            random_labels,
        )
        > 0.9
    )
    assert (
        roc_area(
            predict_out_of_fold(term_counts, extra_features, random_labels, folds=5),
            random_labels,
        )
        < 0.62
    )


def test_edge_case_rows_are_scored_independently(spark, chain):
    toxic_text = "GROLM7, zavrik7! "
    rows = [(1, None), (2, ""), (3, "?!"), (4, "w1 w2 " * 50_000 + toxic_text * 9_000)]
    docs = documents(
        spark, [*rows, (5, "w1 w2 w3"), (5, "w1 w2 w3"), (None, toxic_text * 3)]
    )
    scores = collect_sorted_rows(score_documents(docs, chain, CATEGORIES))
    assert scores[:3] == [(doc_id, 0, 0, 0, False) for doc_id in (1, 2, 3)]
    assert [row[-1] for row in scores[3:]] == [True, False, False, True]
    clean_docs = drop_toxic(docs, chain, CATEGORIES)
    assert clean_docs.columns == docs.columns and [
        row[0] for row in collect_sorted_rows(clean_docs)
    ] == [1, 2, 3, 5, 5]
    assert drop_toxic(docs, chain, CATEGORIES, threshold=0).isEmpty()


def test_empty_training_set_or_input_rejects_nothing(spark, chain):
    scores = score_documents(
        documents(spark, [(1, "grolm1")]), fit(spark, []), CATEGORIES
    )
    assert collect_sorted_rows(scores) == [(1, 0, 0, 0, False)]
    assert score_documents(documents(spark, []), chain, CATEGORIES).isEmpty()


def test_sampling_respects_row_and_size_limits_and_ignores_row_order(spark):
    rows = list(generate_labelled_texts(300, seed=4))
    labels = create_df(
        spark, [row[::2][:2] for row in rows], "doc_id bigint, insult double"
    )

    def sample_texts(input_rows, *limits):
        docs = create_df(
            spark, [row[:2] for row in input_rows], "doc_id bigint, text string"
        )
        return sorted(
            row.text
            for row in toxicity._sample_examples(docs, labels, *limits).collect()
        )

    assert len(
        sampled := sample_texts(rows, 40, 10**6)
    ) == 40 and sampled == sample_texts(rows[::-1], 40, 10**6)
    assert 2_000 < sum(map(len, sample_texts(rows, 40, 3_000))) <= 3_000


def test_false_positive_rate_and_recall_on_held_out_sample_documents(spark, medium_dir):
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    model = fit_chain(docs, labels.filter("doc_id % 3 > 0"), ["quality", "toxic"])
    scores = score_documents(docs, model, ["toxic"]).withColumnRenamed(
        "toxic", "called"
    )
    held_out = scores.join(labels.filter("doc_id % 3 = 0"), "doc_id").toArrow()
    y_pred = held_out["called"].to_numpy()
    y_true = held_out["toxic"].to_numpy() == 1
    assert y_pred[~y_true].mean() <= 0.02 and y_pred[y_true].mean() >= 0.5


def test_logistic_regression_converges():
    rng = np.random.default_rng(5)
    features = rng.standard_normal((200, 4))
    labels = (rng.random(200) < sigmoid(features @ [2, -1, 0, 0.5])).astype(float)
    empty = np.empty(0, int)
    weights = fit_logistic(
        SparseMatrix(empty, empty, empty, (200, 0)).beside(features), labels, penalty=1
    )
    assert (
        np.abs(features.T @ (sigmoid(features @ weights) - labels) + weights).max()
        < 0.1
    )
