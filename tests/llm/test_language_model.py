"""Test that the log-bilinear model is a valid distribution and beats the unigram baseline."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import create_documents_df
from tillworks.llm.language_model import (
    END_UNIT_ID,
    UnitEncoder,
    fit_language_model,
    score_documents,
)
from tillworks.llm.log_bilinear import LogBilinear
from tillworks.llm.model_files import load_language_model, save_language_model
from tillworks.llm.queries import document_likelihoods
from tillworks.llm.words import split_words


def make_random_network(rng):
    network = LogBilinear.untrained(np.arange(7), context_units=2, dimensions=3)
    network.parameters = rng.normal(0, 0.5, len(network.parameters))
    return network


def contrastive_log_likelihood(parameters, contexts, units, noise):
    embeddings, context_weights, output_weights = np.split(parameters, [21, 39])
    predicted = embeddings.reshape(7, 3)[contexts].reshape(
        -1, 6
    ) @ context_weights.reshape(6, 3)
    output_weights = output_weights.reshape(7, 4)
    odds = (
        np.exp(predicted @ output_weights[:, :3].T + output_weights[:, 3])
        / noise.shape[1]
    )
    target_odds = odds[np.arange(len(units)), units]
    noise_odds = np.take_along_axis(
        odds, np.repeat(noise, len(units) // len(noise), axis=0), axis=1
    )
    return np.log(target_odds / (1 + target_odds)).sum() - np.log1p(noise_odds).sum()


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = make_random_network(rng)
    batch = [rng.integers(7, size=shape) for shape in [(8, 2), 8, (2, 5)]]
    differences = [
        contrastive_log_likelihood(network.parameters + step, *batch)
        - contrastive_log_likelihood(network.parameters - step, *batch)
        for step in 1e-6 * np.eye(len(network.parameters))
    ]
    assert network.gradient(*batch) == pytest.approx(
        np.array(differences) / 2e-6, abs=1e-5
    )


@pytest.mark.parametrize("scale", [1, 30])
def test_unit_probabilities_sum_to_one(scale):
    network = make_random_network(np.random.default_rng(1))
    network.parameters *= scale
    contexts = np.repeat([[3, 5], [5, 3], [3, 4]], 7, axis=0)
    log_probs = network.log10_probabilities(contexts, np.tile(np.arange(7), 3)).reshape(
        3, 7
    )
    assert (10**log_probs).sum(axis=1) == pytest.approx(1) and len(
        np.unique(log_probs, axis=0)
    ) == 3


def test_context_does_not_cross_document_boundaries():
    words = split_words(pa.array(["a b", "", "b"]))
    contexts, target_ids = UnitEncoder(pa.array(["a", "b"]), n_classes=4).in_context(
        words, 2
    )
    assert target_ids.tolist() == [1, 2, END_UNIT_ID, END_UNIT_ID, 2, END_UNIT_ID]
    assert contexts.tolist() == [[0, 0], [1, 0], [2, 1], [0, 0], [0, 0], [2, 0]]


def test_learns_word_order_and_splits_class_probability_by_word_count(spark):
    rng = Random(0)
    words = "red cats chase small mice daily".split()
    texts = [" ".join(words * rng.randint(20, 60)) for _ in range(300)]
    texts += ["walking " * 5 + "talking"]
    model = fit_language_model(
        create_documents_df(spark, enumerate(texts)), shortlist_words=6
    )
    eval_texts = [
        " ".join(words * 5),
        " ".join(words[::-1] * 5),
        "walking",
        "talking",
        "unseen-thing",
    ]
    scored = (
        score_documents(create_documents_df(spark, enumerate(eval_texts)), model)
        .orderBy("key")
        .collect()
    )
    forward, backward, seen_five_times, seen_once, unseen = scored
    assert forward.base_score == pytest.approx(backward.base_score)
    assert backward.score < forward.base_score < 3 * forward.score < 0
    assert 10 ** (seen_five_times.score - unseen.score) == pytest.approx(6, rel=1e-4)
    assert 10 ** (seen_once.score - unseen.score) == pytest.approx(2, rel=1e-4)


def test_words_with_same_suffix_predict_different_next_words(spark, target):
    rng = Random(1)
    phrases = ["walking home", "talking shop"]
    texts = [
        " ".join(rng.choices(phrases, k=800)) + " home shop" * 200 for _ in range(300)
    ]
    model = fit_language_model(
        create_documents_df(spark, enumerate(texts)), shortlist_words=2
    )
    assert model.units.shortlist.to_pylist() == ["home", "shop"]
    eval_docs = create_documents_df(
        spark, enumerate(["walking home talking shop", "talking home walking shop"])
    )
    original, swapped = score_documents(eval_docs, model).orderBy("key").collect()
    assert original.score > swapped.score + 1

    save_language_model(model, target)
    rescored = (
        score_documents(eval_docs, load_language_model(spark, target))
        .orderBy("key")
        .collect()
    )
    assert rescored == [original, swapped]


def test_beats_unigram_baseline_on_held_out_documents(spark, medium_dir):
    held_out = document_likelihoods(spark, medium_dir).filter("held_out")
    score, base_score = held_out.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 0
