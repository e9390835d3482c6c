"""Tests for toxicity scoring. All abusive texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, random_text
from tests.support import create_df, collect_sorted
from tillhouse.llm.label_model import fit_label_model
from tillhouse.llm.queries import toxicity_scores
from tillhouse.llm.toxicity import score_toxicity, train_toxicity
from tillhouse.sources.inputs import read_input

LABEL_SCHEMA = "doc_id long, toxic int"


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(50_000) < 0.2
    vote_probs = np.where(
        true_labels[:, None], [0.8, 0.7, 0.6, 0.7, 0.5], [0.02, 0.05, 0.01, 0.03, 0.3]
    )
    votes = rng.random(vote_probs.shape) < vote_probs
    votes = np.column_stack([votes, votes[:, 4], votes[:, 4]]).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracy == pytest.approx(
        true_labels @ votes / votes.sum(axis=0), abs=0.05
    )
    assert model.correlation[4, 5] > 0.99 and abs(model.correlation[0, 1]) < 0.1
    cases = np.array([[0, 0, 0, 0, 1, 1, 1], [1, 0, 1, 0, 0, 0, 0]])
    correlated_posterior, independent_posterior = model.posterior(cases)
    assert correlated_posterior < 0.1 and independent_posterior > 0.9


def test_unlabelled_rows_do_not_bias_labelled_abuse_category_towards_clean():
    rng = np.random.default_rng(0)
    category = rng.choice(4, 100_000, p=[0.88, 0.08, 0.02, 0.02])
    vote_probs = np.array(
        [7 * [0], [0.7, 0.7, 0.7, 0, 0, 1, 0.9], [0, 0, 0, 1, 0, 1, 0.9], 7 * [0.5]]
    )
    votes = (rng.random((len(category), 7)) < vote_probs[category]).astype(int)
    labels = np.where(np.arange(len(category)) < 3000, category > 0, -1)
    patterns, counts = np.unique(
        np.column_stack([votes, labels]), axis=0, return_counts=True
    )
    model = fit_label_model(
        patterns[:, :-1], counts, np.where(patterns[:, -1] < 0, np.nan, patterns[:, -1])
    )
    assert model.posterior(votes[category == 2]).min() > 0.9


def test_held_out_precision_and_recall(spark, samples):
    sample_dir = str(samples / "sf0.1")
    scored_df = toxicity_scores(spark, sample_dir).join(
        read_input(spark, sample_dir, "labels"), "doc_id"
    )
    predicted, toxic = np.array(
        collect_sorted(scored_df.filter("held_out"), "predicted", "toxic")
    ).T
    assert toxic[predicted == 1].mean() > 0.95 and predicted[toxic == 1].mean() > 0.9


def test_weak_supervision_learns_terms_unknown_to_labelling_functions(spark):
    rng = random.Random(0)

    def make_text(doc_id: int) -> str:
        abusive_words = [
            *rng.sample(["idiot", "loser", "scum", "moron", "pathetic"], 3),
            "zzyzx",
        ]
        return " ".join([random_text(60, doc_id), *abusive_words * (doc_id % 8 == 0)])

    invalid_labels_df = create_df(
        spark, LABEL_SCHEMA, [(1, 1), (1, 0), (2, None), (None, 1)]
    )
    model = train_toxicity(
        documents(spark, ((n, make_text(n)) for n in range(400))), invalid_labels_df
    )
    assert "zzyzx" in model.terms

    long_text = random_text(200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, f"{long_text} idiot"),
        (4, f"{long_text} {5000 * 'idiot '}"),
    ]
    rows += 2 * [(None, "ZZYZX, “zzyzx” zzyzx!")]
    scored_df = score_toxicity(documents(spark, rows), model)
    actual = collect_sorted(scored_df, "doc_id", scored_df.score >= 0.7)
    assert actual == [
        *2 * [(None, True)],
        (1, False),
        (2, False),
        (3, False),
        (4, True),
    ]


def test_learns_every_word_of_large_abusive_vocabulary(spark):
    # Synthetic words that share no stem with each other or with the surrounding text.
    abusive_words = [
        f"{n:03x}insult".translate(str.maketrans("abde", "qrst")) for n in range(2500)
    ]
    toxic_docs = [
        [f"{w} {random_text(1, (n, w))}" for w in abusive_words[n % 250 :: 250]]
        for n in range(1000)
    ]
    texts = [*map(" ".join, toxic_docs), *(random_text(20, n) for n in range(3000))]
    labels_df = create_df(
        spark, LABEL_SCHEMA, [(n, int(n < len(toxic_docs))) for n in range(len(texts))]
    )
    model = train_toxicity(documents(spark, enumerate(texts)), labels_df)
    assert (
        model.scores(pa.array([10 * f"{word} " for word in abusive_words])).min() >= 0.7
    )
    assert model.scores(pa.array([random_text(10, "clean")]))[0] < 0.1


def test_handles_empty_input(spark):
    model = train_toxicity(documents(spark, []), create_df(spark, LABEL_SCHEMA, []))
    assert score_toxicity(documents(spark, []), model).isEmpty()
    assert model.scores(pa.array(["anything"]))[0] < 0.01
