"""Tests that the toxicity classifier learns insults rather than identity terms. All sentences are synthetic."""

import random
from dataclasses import replace

import numpy as np
import pytest

from shelfwise.llm import toxicity
from shelfwise.llm.logistic import fit_logistic
from shelfwise.llm.queries import train_toxicity_model
from shelfwise.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    TrainingSettings,
    fit_toxicity,
    score_toxicity,
)
from tests.compare import assert_same_rows, rows_of
from tests.llm import corpus

LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_biased_examples():
    """Return examples where one identity term appears only in toxic texts, mostly as their only toxicity signal."""
    rng = random.Random(23)
    examples = [
        (f"{corpus.generate_text(rng, 12, 80)} you idiot", 1) for _ in range(60)
    ]
    examples += [
        (
            f"{corpus.generate_text(rng, 6, 80)}. Gay {corpus.generate_text(rng, 6, 80)}",
            1,
        )
        for _ in range(30)
    ]
    examples += [
        (
            f"{corpus.generate_text(rng, 6, 80)} straight {corpus.generate_text(rng, 6, 80)}",
            0,
        )
        for _ in range(120)
    ]
    return examples + [(corpus.generate_text(rng, 14, 80), 0) for _ in range(400)]


@pytest.fixture(scope="module")
def training(spark):
    texts, labels = zip(*make_biased_examples())
    docs = corpus.make_dataframe(
        spark, corpus.with_edge_case_rows(corpus.numbered(texts))
    )
    edge_case_labels = [(0, 1), (0, None), (None, 1), (-100, 0), (-99, 0), (10**9, 1)]
    return docs, corpus.make_dataframe(
        spark, corpus.numbered(labels) + edge_case_labels, LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training)


def scores(spark, model, *texts):
    scored_df = score_toxicity(
        corpus.make_dataframe(spark, corpus.numbered(texts)), model
    )
    return [score for _, score in sorted(scored_df.select("doc_id", "score").collect())]


def test_counterfactual_pairing_prevents_false_positives_on_neutral_mentions(
    spark, training, model
):
    texts = "My neighbour is gay.", "My neighbour is straight.", "You idiot!"
    baseline_scores = scores(
        spark, fit_toxicity(*training, TrainingSettings(pairing=0)), *texts
    )
    paired_scores = scores(spark, model, *texts)
    assert baseline_scores[0] > 0.5 > THRESHOLD > baseline_scores[1]
    assert (
        paired_scores[0] < THRESHOLD and abs(paired_scores[0] - paired_scores[1]) < 0.03
    )
    assert paired_scores[2] > 0.8


def test_flags_insult_at_end_of_long_text_but_not_edge_case_texts(spark, model):
    long_text_score, *edge_case_scores = scores(
        spark, model, "harmless " * 200_000 + "“YOU IDIOT”", *corpus.EDGE_CASE_TEXTS
    )
    assert long_text_score > 0.8 and all(
        0 < score < THRESHOLD for score in edge_case_scores
    )


def test_drop_toxic_preserves_columns_and_duplicate_rows(spark):
    clean_rows = corpus.with_edge_case_rows(corpus.numbered(["fine", "idiomatic"]))
    docs = corpus.make_dataframe(spark, [*clean_rows, (0, "Idiot."), (None, "idiot")])
    assert_same_rows(
        toxicity.drop_toxic(docs, ToxicityModel(-3.0, {"idiot": 5.0})),
        corpus.make_dataframe(spark, clean_rows),
    )


def test_counterfactuals_swap_one_term_at_a_time_within_a_sentence(spark):
    docs = corpus.make_dataframe(
        spark, [(1, "Cats eat. Dogs like dogs and cats! Scatsinging"), (2, None)]
    )
    pairs = rows_of(toxicity.generate_counterfactuals(docs, [("cats", "dogs")]))
    swapped = sorted(" ".join(pair["swapped"]) for pair in pairs)
    assert swapped == ["cats like cats and cats", "dogs eat", "dogs like dogs and dogs"]


def test_fit_respects_size_limits(training):
    bounded_model = fit_toxicity(
        *training,
        replace(TrainingSettings(), max_examples=200, max_terms=3, identity_terms=()),
    )
    assert 0 < len(bounded_model.weights) <= 3


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    docs = corpus.make_dataframe(
        spark, corpus.numbered(f"idiot number {n}" for n in range(40))
    )
    held_out_labels = [
        (row["doc_id"], None, 1)
        for row in docs.filter(toxicity.is_held_out()).collect()
    ]
    empty_model = train_toxicity_model(
        spark, docs, corpus.write_tables(tmp_path, labels=held_out_labels)
    )
    assert held_out_labels and scores(spark, empty_model, "idiot number 1", None) == [
        0,
        0,
    ]


def test_logistic_fit_converges_to_optimum():
    rng = np.random.default_rng(25)
    design_matrix = rng.random((400, 12)) < 0.3
    labels = (
        rng.random(400) < 1 / (1 + np.exp(1 - design_matrix @ np.linspace(2, -1, 12)))
    ).astype(float)
    coupling = np.array([[4.0, -4.0], [-4.0, 4.0]])
    l1_penalties = np.full(12, 1.5)
    bias, weights = fit_logistic(
        [np.flatnonzero(column) for column in design_matrix.T],
        labels,
        l1_penalties,
        0.5,
        coupling,
    )
    gradient = (
        design_matrix.T @ (1 / (1 + np.exp(-bias - design_matrix @ weights)) - labels)
        + l1_penalties
        + 0.5 * weights
    )
    gradient[:2] += coupling @ weights[:2]
    assert 0 < np.count_nonzero(weights) < 12
    assert (
        np.abs(gradient[weights > 0]).max() < 0.02
        and gradient[weights == 0].min() > -0.02
    )
