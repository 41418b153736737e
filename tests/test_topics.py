"""Test topic model training against a per-document reference implementation of variational Bayes."""

import math
import random

import numpy as np
import pytest

from funnelhouse.operators.topics import fit_topics, with_topic_distributions
from tests.sample_tables import create_dataframe


@np.vectorize
def digamma(x):
    return (math.lgamma(x * (1 + 1e-5)) - math.lgamma(x * (1 - 1e-5))) / (2e-5 * x)


def infer_word_topic_probabilities(word_ids, counts):
    word_weights = np.exp(digamma(counts[word_ids]) - digamma(counts.sum(axis=0)))
    gamma = np.ones(3)
    while True:
        probabilities = word_weights * np.exp(digamma(gamma))
        probabilities /= probabilities.sum(axis=1, keepdims=True)
        previous_gamma = gamma
        gamma = 0.6 + probabilities.sum(axis=0)
        if np.abs(gamma - previous_gamma).mean() <= 1e-3:
            return probabilities


def test_each_document_including_duplicates_is_counted_once_per_pass(spark):
    rng = random.Random(13)
    corpus = [
        rng.choices(range(8 * (n % 3), 8 * (n % 3) + 10), k=rng.randint(1, 30))
        for n in range(90)
    ]
    corpus += [corpus[0]] * 30
    docs_df = create_dataframe(spark, id=range(120), words=corpus).coalesce(2)
    expected, counts = (
        fit_topics(docs_df, 32, 3, n_passes, mix_prior=0.6, word_prior=0.01)
        for n_passes in (0, 4)
    )
    for _ in range(4):
        previous_counts = expected
        expected = np.full((32, 3), 0.01)
        for word_ids in corpus:
            np.add.at(
                expected,
                word_ids,
                infer_word_topic_probabilities(word_ids, previous_counts),
            )
    assert counts.sum(axis=1) == pytest.approx(
        np.bincount(np.concatenate(corpus), minlength=32) + 0.03
    )
    assert counts == pytest.approx(expected, abs=0.02)

    gammas = np.array(
        [
            0.6 + infer_word_topic_probabilities(word_ids, counts).sum(axis=0)
            for word_ids in corpus
        ]
    )
    distributions = np.array(
        [
            row.weights
            for row in sorted(with_topic_distributions(docs_df, counts, 0.6).collect())
        ]
    )
    assert distributions == pytest.approx(
        gammas / gammas.sum(axis=1, keepdims=True), abs=1e-3
    )
