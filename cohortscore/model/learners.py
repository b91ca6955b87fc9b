"""Hyperparameter configurations for the supported classifiers, saved with each model."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml import classification

from cohortscore.operators.splitting import DEFAULT_SEED


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted tree hyperparameters. The defaults match the production model.

    MLlib grows trees level by level and has no leaf limit or leaf penalty. A depth of 5 allows
    32 leaves, and the minimum leaf size provides regularisation.
    """

    name: ClassVar[str] = "boosted_trees"
    fitted_type: ClassVar[type] = classification.GBTClassificationModel

    trees: int = 150
    learning_rate: float = 0.05
    max_depth: int = 5
    feature_fraction: float = 0.85
    min_leaf_rows: int = 20
    max_bins: int = 64
    seed: int = DEFAULT_SEED

    def estimator(self) -> classification.GBTClassifier:
        return classification.GBTClassifier(
            maxIter=self.trees,
            stepSize=self.learning_rate,
            maxDepth=self.max_depth,
            featureSubsetStrategy=str(float(self.feature_fraction)),
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=self.max_bins,
            seed=self.seed,
        )


@dataclass(frozen=True)
class RandomForest:
    name: ClassVar[str] = "random_forest"
    fitted_type: ClassVar[type] = classification.RandomForestClassificationModel

    trees: int = 40
    max_depth: int = 7
    min_leaf_rows: int = 20
    seed: int = DEFAULT_SEED

    def estimator(self) -> classification.RandomForestClassifier:
        return classification.RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            seed=self.seed,
        )


@dataclass(frozen=True)
class LogisticRegression:
    name: ClassVar[str] = "logistic_regression"
    fitted_type: ClassVar[type] = classification.LogisticRegressionModel

    l2_penalty: float = 0.01
    tolerance: float = 1e-5

    def estimator(self) -> classification.LogisticRegression:
        return classification.LogisticRegression(
            regParam=self.l2_penalty, tol=self.tolerance
        )


Learner = BoostedTrees | RandomForest | LogisticRegression
LEARNERS = {
    learner.name: learner
    for learner in (BoostedTrees, RandomForest, LogisticRegression)
}

PRODUCTION_TREES = BoostedTrees()

# Each tree level takes one pass over the training data. This model needs 60 passes instead of 750 and
# ranks nearly as well, which suits jobs that fit many models.
QUICK_TREES = BoostedTrees(trees=20, learning_rate=0.3, max_depth=3)
