"""Per-user score explanations using exact Shapley values of a boosted-tree model.

Implements path-dependent Tree SHAP (Lundberg et al., 2020), treating the one-hot indicators of
a categorical feature as a single feature. Values are computed per leaf. Whether a row reaches
a leaf depends only on the few features on its decision path, so the leaf's Shapley values form
a small lookup table, indexed by which features' split conditions the row satisfies. Each task builds
one table at a time, with at most one entry per row in the batch, to bound memory for any model size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cohortscore.functions.values import column
from cohortscore.model.encoding import FEATURES_COL
from cohortscore.model.importance import read_tree_nodes
from cohortscore.model.learners import BoostedTrees
from cohortscore.model.propensity import PropensityModel
from cohortscore.schema import DEFAULT_ROLES, ColumnRoles

# One split on a decision path: the slot tested, the interval (low, high] that follows the path, and the
# fraction of training rows that took this branch (its cover fraction).
PathStep = tuple[int, float, float, float]


def explain_scores(
    spark: SparkSession,
    model_path: str,
    cohort: DataFrame,
    roles: ColumnRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Score a cohort with a saved model and attribute each score to the raw features.

    ``base_log_odds`` and the ``<feature>_contribution`` columns sum to the log-odds of the score.
    ``raised_most_by`` and ``lowered_most_by`` name the features with the largest positive and
    negative contributions, or are null if no contribution has that sign.
    """
    model = PropensityModel.load(spark, model_path)
    if not isinstance(model.learner, BoostedTrees):
        raise ValueError(
            f"only boosted trees can be explained, not {model.learner.name}"
        )
    leaves = list(iter_leaf_paths(spark, model_path, model))
    base_log_odds = sum(
        leaf_value * math.prod(fraction for *_, fraction in path)
        for leaf_value, path in leaves
    )

    feature_names = model.features.names
    used_slots = sorted({slot for _, path in leaves for slot, *_ in path}) or [0]
    slot_to_feature = [
        feature_names.index(slot.source_column) for slot in model.encoding.slots
    ]
    contribution_udf = _build_contribution_udf(
        spark, leaves, used_slots, slot_to_feature, len(feature_names)
    )

    scored_df = model.score_encoded(model.encoding.transform(cohort), roles.score)
    sliced_df = VectorSlicer(
        inputCol=FEATURES_COL, outputCol="_used", indices=used_slots
    ).transform(scored_df)
    contributions = F.col("_parts")

    def get_feature_name(contribution: Column) -> Column:
        return F.element_at(
            F.lit(feature_names),
            F.array_position(contributions, contribution).cast("int"),
        )

    return sliced_df.withColumn(
        "_parts", contribution_udf(vector_to_array(F.col("_used")))
    ).select(
        *map(column, [*roles.keys_in(cohort), roles.score]),
        F.when(
            F.array_max(contributions) > 0, get_feature_name(F.array_max(contributions))
        ).alias("raised_most_by"),
        F.when(
            F.array_min(contributions) < 0, get_feature_name(F.array_min(contributions))
        ).alias("lowered_most_by"),
        F.lit(base_log_odds).alias("base_log_odds"),
        *(
            contributions[i].alias(f"{name}_contribution")
            for i, name in enumerate(feature_names)
        ),
    )


def iter_leaf_paths(
    spark: SparkSession, model_path: str, model: PropensityModel
) -> Iterator[tuple[float, list[PathStep]]]:
    """Yield the log-odds contribution and decision path of each leaf in the ensemble."""
    nodes = {
        (node.tree, node.node): node
        for node in read_tree_nodes(spark, model_path).collect()
    }

    def traverse(
        node: Row, path: list[PathStep]
    ) -> Iterator[tuple[float, list[PathStep]]]:
        if node.left < 0:
            yield node.prediction, path
            return
        lower = nodes[node.tree, node.left]
        upper = nodes[node.tree, node.right]
        threshold = 0.5 if node.is_indicator else node.test[0]
        if node.is_indicator and node.test == [1.0]:
            lower, upper = upper, lower
        row_count = lower.training_rows + upper.training_rows
        yield from traverse(
            lower,
            [*path, (node.slot, -math.inf, threshold, lower.training_rows / row_count)],
        )
        yield from traverse(
            upper,
            [*path, (node.slot, threshold, math.inf, upper.training_rows / row_count)],
        )

    # MLlib's log-odds are twice the weighted sum of the tree predictions.
    for tree_id, weight in enumerate(model.classifier.treeWeights):
        for prediction, path in traverse(nodes[tree_id, 0], []):
            yield 2 * weight * prediction, path


def _build_contribution_udf(
    spark: SparkSession,
    leaves: list[tuple[float, list[PathStep]]],
    used_slots: list[int],
    slot_to_feature: list[int],
    num_features: int,
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that maps a row's ``used_slots`` values to one contribution per raw feature."""
    slot_positions = {slot: i for i, slot in enumerate(used_slots)}
    leaf_specs = []
    for leaf_value, path in leaves:
        features = sorted({slot_to_feature[slot] for slot, *_ in path})
        if features:
            cover_fractions = [
                math.prod(
                    step[3] for step in path if slot_to_feature[step[0]] == feature
                )
                for feature in features
            ]
            conditions = [
                (slot_positions[slot], low, high, features.index(slot_to_feature[slot]))
                for slot, low, high, _ in path
            ]
            leaf_specs.append(
                (features, conditions, leaf_value, np.array(cover_fractions))
            )
    broadcast_leaf_specs = spark.sparkContext.broadcast(leaf_specs)
    quadratures = {
        count: np.polynomial.legendre.leggauss(count)
        for count in {len(leaf[0]) for leaf in leaf_specs}
    }

    def compute_shapley_table(
        leaf_value: float, cover_fractions: np.ndarray, failure_masks: np.ndarray
    ) -> np.ndarray:
        """Compute a leaf's Shapley values, with a row per feature and a column per bitmask of failed features.

        Conditioning on a feature replaces its cover fraction with 1 or 0. Its marginal contribution
        averaged over all feature permutations is the integral of a polynomial, which Gauss-Legendre
        quadrature evaluates exactly.
        """
        delta = (
            ~failure_masks[:, None] >> np.arange(len(cover_fractions)) & 1
        ) - cover_fractions
        points, weights = quadratures[len(cover_fractions)]
        interpolated = cover_fractions + (points[:, None, None] + 1) / 2 * delta
        leave_one_out_products = interpolated.prod(axis=2, keepdims=True) / interpolated
        return (
            leaf_value
            * delta
            * np.tensordot(weights / 2, leave_one_out_products, axes=1)
        ).T

    @F.arrow_udf("array<double>")
    def compute_contributions(batch: pa.Array) -> pa.Array:
        slot_values = np.ascontiguousarray(
            batch.flatten().to_numpy().reshape(len(batch), len(slot_positions)).T
        )
        contributions = np.zeros((num_features, len(batch)))
        for (
            features,
            conditions,
            leaf_value,
            cover_fractions,
        ) in broadcast_leaf_specs.value:
            pattern_ids = np.zeros(len(batch), dtype=np.int64)
            for slot, low, high, bit in conditions:
                pattern_ids |= (
                    (slot_values[slot] <= low) | (slot_values[slot] > high)
                ) << bit
            if 2 ** len(features) <= len(batch):
                failure_masks = np.arange(2 ** len(features))
            else:
                failure_masks, pattern_ids = np.unique(pattern_ids, return_inverse=True)
            contributions[features] += compute_shapley_table(
                leaf_value, cover_fractions, failure_masks
            )[:, pattern_ids]
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1, dtype=np.int32) * num_features,
            contributions.T.ravel(),
        )

    return compute_contributions
