"""Test toxicity scoring by held-out accuracy. All insults and group names here are fictional."""

import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.brute_force import roc_auc, sigmoid
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_words,
    read_column_by_id,
)
from tierwise.llm.factorization import FactorizationMachine, TrainingConfig
from tierwise.llm.queries import toxicity_scores
from tierwise.llm.toxicity import fit_toxicity_model, score_toxicity
from tierwise.operators.frames import literal_table


def make_labels_df(spark, rows):
    return literal_table(spark, rows, "doc_id long, toxic int")


def test_held_out_accuracy_on_sample_corpus(spark, sample_corpus, sample_texts):
    predictions = collect_by_id(toxicity_scores(spark, sample_corpus))
    labels_by_id = read_column_by_id(spark, sample_corpus, "toxic", "labels")
    assert predictions.keys() == sample_texts.keys()
    for doc_id, (held_out, score, predicted) in predictions.items():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    labels, scores = np.array(
        [
            (labels_by_id[doc_id], predictions[doc_id][1])
            for doc_id in labels_by_id
            if predictions[doc_id][0]
        ]
    ).T
    assert roc_auc(labels, scores) > 0.9 and ((scores >= 0.5) == labels).mean() > 0.95


def test_factorization_machine_sums_all_pairwise_interactions():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(-1.0, rng.normal(size=6), rng.normal(size=(6, 3)))
    interaction_sum = sum(
        model.factors[a] @ model.factors[b] for a, b in combinations((0, 2, 5), 2)
    )
    expected = sigmoid(
        np.array([-1, -1 + model.weights[[0, 2, 5]].sum() + interaction_sum])
    )
    actual = model.probabilities(np.array([1, 1, 1]), np.array([0, 2, 5]), 2)
    assert actual == pytest.approx(expected)


def test_learns_term_interactions_that_linear_model_cannot(spark):
    # Each insult is toxic for only one group, so no single term predicts the label.
    rng, texts, labels = random.Random(1), [], []
    for doc_id in range(1500):
        insult, group = rng.randrange(2), rng.randrange(2)
        words = [
            *generate_words(15, doc_id),
            ("grox", "zurb")[insult],
            ("blues", "greens")[group],
        ]
        texts.append(" ".join(rng.sample(words, len(words))))
        labels.append(int(insult == group))
    docs = documents(spark, enumerate(texts))
    train_labels_df = make_labels_df(spark, enumerate(labels[:1000]))

    def evaluate_accuracy(factors):
        model = fit_toxicity_model(
            docs, train_labels_df, how=TrainingConfig(factors=factors)
        )
        return np.mean((model.scores(pa.array(texts[1000:])) >= 0.5) == labels[1000:])

    assert evaluate_accuracy(factors=8) > 0.95 and evaluate_accuracy(factors=0) < 0.65


def test_handles_edge_case_rows_and_scores_long_text_without_truncation(spark):
    rows = [
        (doc_id, " ".join(generate_words(10, doc_id) + ["grox"] * (doc_id % 4 == 0)))
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    rows += [(None, "grox"), rows[0], (400, None), (401, "unlabelled")]
    labels += [(None, 0), labels[0], (400, 0), (401, None), (999, 1)]
    model = fit_toxicity_model(
        documents(spark, rows), make_labels_df(spark, labels), max_examples=300
    )

    texts = [
        (1, None),
        (1, ""),
        (2, "calm " * 1_000_000),
        (None, "calm " * 1_000_000 + "“GROX!”"),
    ]
    scored_df = score_toxicity(documents(spark, texts), model).orderBy("doc_id")
    toxic_score, *clean_scores = (
        score for (score,) in scored_df.select("score").collect()
    )
    assert toxic_score > 0.9 and len(set(clean_scores)) == 1 and clean_scores[0] < 0.1


def test_handles_empty_input(spark):
    empty_model = fit_toxicity_model(documents(spark, []), make_labels_df(spark, []))
    assert score_toxicity(documents(spark, []), empty_model).isEmpty()
    assert (
        score_toxicity(documents(spark, {1: "words"}), empty_model).first().score < 0.5
    )
