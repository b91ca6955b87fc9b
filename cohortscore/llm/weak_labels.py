"""Weak supervision from conflicting heuristics: a label model fitted by EM, and a hashed linear scorer.

A labeller votes ``+`` or ``-``, or abstains with ``.``. The votes on one item form its *pattern*.
EM needs only the number of items with each pattern, so Spark counts patterns over the whole corpus
and the iterations run on at most 3^num_labellers rows.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

# One item's hashed features as a sparse vector: (indices, values).
Features = tuple[np.ndarray, np.ndarray]

_VOTE_SYMBOLS = {True: "+", False: "-", None: "."}
_PRIOR_VOTES = 10.0


def encode_votes(votes: Iterable[bool | None]) -> str:
    return "".join(_VOTE_SYMBOLS[vote] for vote in votes)


@dataclass(frozen=True)
class LabelModel:
    """The positive class prior and each labeller's per-class accuracy, excluding abstentions."""

    positive_share: float
    accuracy_on_positives: np.ndarray
    accuracy_on_negatives: np.ndarray

    def posterior(self, patterns: Sequence[str]) -> np.ndarray:
        """Return the posterior probability of the positive class for each vote pattern."""
        return self._posterior(
            *_build_vote_matrices(patterns, len(self.accuracy_on_positives))
        )

    def _posterior(self, pos_votes: np.ndarray, neg_votes: np.ndarray) -> np.ndarray:
        pos_weights = np.log(
            self.accuracy_on_positives / (1 - self.accuracy_on_negatives)
        )
        neg_weights = np.log(
            self.accuracy_on_negatives / (1 - self.accuracy_on_positives)
        )
        prior_log_odds = np.log(self.positive_share / (1 - self.positive_share))
        # Clip weights at zero so that a worse-than-chance labeller is ignored rather than inverted.
        return _sigmoid(
            prior_log_odds
            + pos_votes @ pos_weights.clip(0)
            - neg_votes @ neg_weights.clip(0)
        )

    @classmethod
    def fit(
        cls,
        counts: Mapping[str, int],
        num_labellers: int,
        expected: tuple[float, float] = (0.8, 0.8),
    ) -> LabelModel:
        """Fit the model to per-pattern item counts by expectation-maximisation (Dawid and Skene, 1979).

        ``expected`` holds the initial accuracies on positives and negatives. They also act as a
        weak prior, so they are unchanged if a labeller always abstains or the corpus is empty.
        """
        patterns = sorted(counts)
        pos_votes, neg_votes = _build_vote_matrices(patterns, num_labellers)
        item_counts = np.array([counts[pattern] for pattern in patterns], float)
        model = cls(0.5, *(np.full(num_labellers, accuracy) for accuracy in expected))
        posterior = model._posterior(pos_votes, neg_votes)
        for _ in range(500):
            n_pos = item_counts * posterior
            n_neg = item_counts * (1 - posterior)
            model = cls(
                float(np.clip((n_pos.sum() + 1) / (item_counts.sum() + 2), 0.1, 0.9)),
                (n_pos @ pos_votes + _PRIOR_VOTES * expected[0])
                / (n_pos @ (pos_votes + neg_votes) + _PRIOR_VOTES),
                (n_neg @ neg_votes + _PRIOR_VOTES * expected[1])
                / (n_neg @ (pos_votes + neg_votes) + _PRIOR_VOTES),
            )
            previous_posterior = posterior
            posterior = model._posterior(pos_votes, neg_votes)
            if np.allclose(previous_posterior, posterior, atol=1e-8):
                break
        return model


@dataclass(frozen=True)
class LinearScorer:
    """Logistic regression over hashed features."""

    weights: np.ndarray
    bias: float

    def probability(self, features: Features) -> float:
        indices, values = features
        return float(_sigmoid(self.weights[indices] @ values + self.bias))

    @classmethod
    def fit(
        cls,
        examples: Sequence[Features],
        targets: np.ndarray,
        slots: int,
        penalty: float = 0.1,
    ) -> LinearScorer:
        """Minimise L2-regularised cross-entropy on soft ``targets``. With no examples, every score is 0.5."""
        if not examples:
            return cls(np.zeros(slots), 0.0)
        columns, values = map(np.concatenate, zip(*examples))
        rows = np.repeat(
            np.arange(len(examples)), [len(example[0]) for example in examples]
        )

        def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights = params[:-1]
            margins = (
                np.bincount(rows, weights[columns] * values, len(examples)) + params[-1]
            )
            errors = _sigmoid(margins) - targets
            loss = (
                np.sum(np.logaddexp(0, margins) - targets * margins)
                + penalty * (weights @ weights) / 2
            )
            return loss, np.append(
                np.bincount(columns, errors[rows] * values, slots) + penalty * weights,
                errors.sum(),
            )

        solution = _minimise_lbfgs(compute_loss_and_gradient, np.zeros(slots + 1))
        return cls(solution[:-1], float(solution[-1]))


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


def _build_vote_matrices(
    patterns: Sequence[str], num_labellers: int
) -> tuple[np.ndarray, np.ndarray]:
    votes = np.array([list(pattern) for pattern in patterns], "U1").reshape(
        len(patterns), num_labellers
    )
    return (votes == "+").astype(float), (votes == "-").astype(float)


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a smooth convex objective using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history = deque(maxlen=8)
    for _ in range(60):
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            step, grad_delta = history[-1]
            direction *= (step @ grad_delta) / (grad_delta @ grad_delta)
        else:
            direction /= 1 + np.linalg.norm(gradient)
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction = (
                direction
                + (alpha - grad_delta @ direction / (step @ grad_delta)) * step
            )
        while (trial := objective(params + direction))[0] > loss + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        if loss - trial[0] < 1e-5 * loss:
            break
        history.append((direction, trial[1] - gradient))
        params, (loss, gradient) = params + direction, trial
    return params
