from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from cohortscore.llm.weak_labels import LabelModel, LinearScorer


def test_em_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.6, 0.6, 0.55])
    labels = rng.random(40_000) < 0.7
    votes = np.where(
        rng.random((len(labels), 5)) < accuracies, labels[:, None], ~labels[:, None]
    )
    patterns = [
        "".join(row)
        for row in np.where(
            rng.random(votes.shape) < 0.2, ".", np.where(votes, "+", "-")
        )
    ]
    model = LabelModel.fit(Counter(patterns), 5)
    assert model.positive_share == pytest.approx(0.7, abs=0.02)
    np.testing.assert_allclose(
        [model.accuracy_on_positives, model.accuracy_on_negatives],
        [accuracies] * 2,
        atol=0.03,
    )
    majority_vote = np.array(
        [pattern.count("+") >= pattern.count("-") for pattern in patterns]
    )
    assert (
        np.mean((model.posterior(patterns) > 0.5) == labels)
        > np.mean(majority_vote == labels) + 0.04
    )


def test_linear_scorer_reproduces_soft_targets():
    examples = [
        (np.array([feature_index]), np.array([1.0])) for feature_index in range(3)
    ]
    scorer = LinearScorer.fit(
        examples * 100, np.array([0.1, 0.5, 0.95] * 100), slots=4, penalty=1e-3
    )
    assert list(map(scorer.probability, examples)) == pytest.approx(
        [0.1, 0.5, 0.95], abs=0.01
    )
