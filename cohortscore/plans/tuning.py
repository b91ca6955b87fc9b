"""Model selection jobs that evaluate candidates on the test set from ``stratified_split``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame

from cohortscore.model.learners import QUICK_TREES, BoostedTrees, Learner
from cohortscore.model.validation import LearnerComparison
from cohortscore.plans.settings import DEFAULT_TOP_PERCENT
from cohortscore.schema import DEFAULT_ROLES, ColumnRoles
from cohortscore.sources.tables import small_table

DEPTHS = (3, 5, 7)
LEARNING_RATE_PERCENTS = (5, 10)

_RESULT_SCHEMA = "train_rows bigint, test_rows bigint, auc_roc double"


def tune_trees(
    split_df: DataFrame,
    model_path: str,
    depths: Sequence[int] = DEPTHS,
    learning_rate_percents: Sequence[int] = LEARNING_RATE_PERCENTS,
    base: BoostedTrees = QUICK_TREES,
    roles: ColumnRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Grid search over depth and learning rate, save the best model with its settings, and return all AUCs.

    Ties are broken by lower depth, then by lower learning rate.
    """
    param_grid = sorted(product(depths, learning_rate_percents))
    learners = [
        replace(base, max_depth=depth, learning_rate=percent / 100)
        for depth, percent in param_grid
    ]
    comparison = LearnerComparison.run(split_df, learners, roles)
    comparison.winner.save(split_df.sparkSession, model_path)
    rows = [
        (
            *params,
            base.trees,
            comparison.train_rows,
            comparison.test_rows,
            auc,
            model is comparison.winner,
        )
        for params, model, auc in zip(param_grid, comparison.models, comparison.aucs)
    ]
    schema = f"max_depth int, learning_rate_pct int, trees int, {_RESULT_SCHEMA}, is_best boolean"
    return small_table(split_df.sparkSession, rows, schema)


def compare_learners(
    split_df: DataFrame, learners: Sequence[Learner], roles: ColumnRoles = DEFAULT_ROLES
) -> DataFrame:
    """Return each learner's test AUC and the repeat rate among its top-scoring 10% of rows."""
    comparison = LearnerComparison.run(split_df, learners, roles)
    rows = [
        (learner.name, comparison.train_rows, comparison.test_rows, auc, top_rate)
        for learner, auc, top_rate in zip(
            learners, comparison.aucs, comparison.top_rates(DEFAULT_TOP_PERCENT)
        )
    ]
    schema = (
        f"learner string, {_RESULT_SCHEMA}, top_{DEFAULT_TOP_PERCENT}pct_rate double"
    )
    return small_table(split_df.sparkSession, rows, schema)
