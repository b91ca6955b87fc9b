"""Brute-force reference implementations of the statistics, written directly from their definitions."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd

from cohortscore.schema import SCORE, STANDARD_FEATURES, TARGET


def pairwise_concordance(scores: Sequence[float], targets: Sequence[int]) -> np.ndarray:
    """Score each positive-negative pair: 1 if the positive scores higher, 0.5 on a tie, else 0."""
    scores = np.asarray(scores, dtype=float)
    targets = np.asarray(targets)
    is_finite = np.isfinite(scores)
    positives = scores[is_finite & (targets == 1)][:, None]
    negatives = scores[is_finite & (targets == 0)]
    return (positives > negatives) + (positives == negatives) / 2


def auc(df: pd.DataFrame, score_col: str = SCORE) -> float:
    return pairwise_concordance(df[score_col], df[TARGET]).mean()


def best_single_feature_auc(df: pd.DataFrame) -> float:
    return max(auc(df, feature) for feature in STANDARD_FEATURES.numeric)


def isotonic_calibration(df: pd.DataFrame) -> pd.DataFrame:
    """Return the user count, positive count and isotonic rate per distinct score, using the max-min formula."""
    score_counts = df.groupby(SCORE)[TARGET].agg(["size", "sum"])
    cum_users, cum_positives = (
        np.concatenate([[0], score_counts[name].cumsum()]) for name in ("size", "sum")
    )

    def isotonic_rate(index: int) -> float:
        """Return the max over starts of the min over ends of the positive rate, for intervals containing ``index``."""
        starts = np.arange(index + 1)[:, None]
        ends = np.arange(index + 1, len(cum_users))
        return (
            (
                (cum_positives[ends] - cum_positives[starts])
                / (cum_users[ends] - cum_users[starts])
            )
            .min(axis=1)
            .max()
        )

    return score_counts.assign(
        rate=[isotonic_rate(index) for index in range(len(score_counts))]
    )


def expected_deciles(row_count: int) -> list[int]:
    return [
        max(1, math.ceil(10 * index / max(row_count - 1, 1)))
        for index in range(row_count)
    ]


def assert_deciles_follow_scores(df: pd.DataFrame) -> None:
    sort_cols = [SCORE, "user_id", "cohort_recharge_date", "score_decile"]
    ranked_df = df.sort_values(sort_cols, ascending=[False, True, True, True])
    assert ranked_df["score_decile"].tolist() == expected_deciles(len(df))


def standardised_design_matrix(
    df: pd.DataFrame, reference_df: pd.DataFrame
) -> np.ndarray:
    """Impute and standardise the numeric features using ``reference_df`` statistics, then append an intercept."""
    features, reference = (
        frame[STANDARD_FEATURES.numeric]
        .astype(float)
        .replace([np.inf, -np.inf], np.nan)
        for frame in (df, reference_df)
    )
    features = features.fillna(reference.median())
    reference = reference.fillna(reference.median())
    scaled = (features - reference.mean()) / reference.std().where(
        reference.nunique() > 1
    )
    return scaled.fillna(0).assign(intercept=1.0).to_numpy()


def logistic_coefficients(
    train_df: pd.DataFrame, l2_penalty: float = 0.005
) -> np.ndarray:
    """Fit class-balanced, L2-regularised logistic regression by Newton's method. The intercept comes last."""
    inputs = standardised_design_matrix(train_df, train_df)
    targets = train_df[TARGET].to_numpy(dtype=float)
    weights = np.where(targets == 1, 0.5 / targets.sum(), 0.5 / (1 - targets).sum())
    ridge = np.diag([2 * l2_penalty] * (inputs.shape[1] - 1) + [0.0])
    coefficients = np.zeros(inputs.shape[1])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-inputs @ coefficients))
        gradient = inputs.T @ (weights * (probs - targets)) + ridge @ coefficients
        coefficients -= np.linalg.solve(
            inputs.T * (weights * probs * (1 - probs)) @ inputs + ridge, gradient
        )
    return coefficients


def rank_correlation(x: Sequence[float], y: Sequence[float]) -> float:
    return np.corrcoef(pd.Series(list(x)).rank(), pd.Series(list(y)).rank())[0, 1]
