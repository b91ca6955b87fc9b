"""An interpretable logistic regression baseline."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscore.functions.values import column
from cohortscore.model.encoding import FEATURES_COL, impute_numeric_features
from cohortscore.model.propensity import LABEL
from cohortscore.operators.distributions import compute_column_medians
from cohortscore.operators.selection import labelled_rows
from cohortscore.operators.splitting import CLASS_WEIGHT, balanced_weight, count_classes
from cohortscore.schema import DEFAULT_ROLES, ColumnRoles
from cohortscore.sources.tables import small_table

_SCHEMA = "term string, odds_ratio double"
_INPUTS_COL = "_inputs"


def compute_odds_ratios(
    cohort: DataFrame,
    features: Sequence[str],
    penalty: float = 0.005,
    roles: ColumnRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Compute the repeat-payment odds ratio for a one standard deviation increase in each numeric feature.

    Features are median-imputed and standardised. The fit minimises the class-balanced mean logistic
    loss plus ``penalty`` times the sum of squared coefficients; the ``intercept`` is not regularised.
    A constant feature has an odds ratio of 1. The result is empty unless both classes are present.
    """
    labelled_df = labelled_rows(cohort, roles)
    class_counts = count_classes(labelled_df, roles)
    if len(class_counts) < 2:
        return small_table(cohort.sparkSession, [], _SCHEMA)

    imputed_df = impute_numeric_features(
        labelled_df, features, compute_column_medians(labelled_df, features)
    )
    moments = [
        F.when(F.min(col) < F.max(col), F.array(F.avg(col), F.stddev_samp(col)))
        for col in map(column, features)
    ]
    col_stats = {
        name: stats
        for name, stats in zip(features, imputed_df.agg(F.array(*moments)).first()[0])
        if stats
    }

    # If every feature is constant, the coefficients are 0, and so is the intercept as the classes are balanced.
    coefficients = {}
    if col_stats:
        standardised = [
            (column(name) - mean) / stddev for name, (mean, stddev) in col_stats.items()
        ]
        train_df = imputed_df.select(
            F.array(*standardised).alias(_INPUTS_COL),
            column(roles.target).cast("double").alias(LABEL),
            (balanced_weight(class_counts, roles) / sum(class_counts.values())).alias(
                CLASS_WEIGHT
            ),
        )
        coefficients = dict(
            zip(
                [*col_stats, "intercept"],
                _apply_newton_step(
                    _fit_coefficients(train_df, penalty), train_df, penalty
                ),
            )
        )
    odds_ratios = [
        (term, math.exp(coefficients.get(term, 0.0)))
        for term in (*features, "intercept")
    ]
    return small_table(cohort.sparkSession, odds_ratios, _SCHEMA)


def _fit_coefficients(train_df: DataFrame, penalty: float) -> np.ndarray:
    """Return the fitted coefficients followed by the intercept. ``penalty`` is doubled because MLlib halves it."""
    estimator = LogisticRegression(
        regParam=2 * penalty, standardization=False, maxIter=1000
    )
    estimator.setParams(
        featuresCol=FEATURES_COL, labelCol=LABEL, weightCol=CLASS_WEIGHT
    )
    model = estimator.fit(
        train_df.withColumn(FEATURES_COL, array_to_vector(F.col(_INPUTS_COL)))
    )
    return np.append(model.coefficients.toArray(), model.intercept)


def _apply_newton_step(
    coefficients: np.ndarray, train_df: DataFrame, penalty: float
) -> np.ndarray:
    """Refine the coefficients with one Newton step.

    MLlib stops when the loss no longer decreases, which leaves the coefficients accurate to about
    five digits. This extra pass doubles the number of accurate digits.
    """

    def compute_derivatives(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield the partition's gradient contribution stacked on top of its Hessian contribution."""
        total = np.zeros((1 + len(coefficients), len(coefficients)))
        for batch in batches:
            features = (
                batch[_INPUTS_COL]
                .flatten()
                .to_numpy()
                .reshape(len(batch), len(coefficients) - 1)
            )
            inputs = np.column_stack([features, np.ones(len(batch))])
            probs = (1 + np.tanh(inputs @ coefficients / 2)) / 2
            factors = np.vstack(
                [probs - batch[LABEL].to_numpy(), inputs.T * probs * (1 - probs)]
            )
            total += factors * batch[CLASS_WEIGHT].to_numpy() @ inputs
        yield pa.record_batch({"cell": np.arange(total.size), "share": total.ravel()})

    cells = (
        train_df.mapInArrow(compute_derivatives, "cell long, share double")
        .groupBy("cell")
        .sum("share")
        .collect()
    )
    derivatives = np.array([total for _, total in sorted(cells)]).reshape(
        -1, len(coefficients)
    )
    ridge = np.diag([2 * penalty] * (len(coefficients) - 1) + [0.0])
    return coefficients - np.linalg.solve(
        derivatives[1:] + ridge, derivatives[0] + ridge @ coefficients
    )
