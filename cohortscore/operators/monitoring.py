"""Model quality broken down by day and by segment, and an audit of the hold-out split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscore.functions.scores import DECISION_THRESHOLD, is_probability
from cohortscore.functions.values import (
    category_or_unknown,
    column,
    flag,
    is_binary,
    zero_if_null,
)
from cohortscore.operators.cohorts import DEFAULT_HORIZON
from cohortscore.operators.distributions import FEATURE, VALUE, unpivot_features
from cohortscore.operators.metrics import (
    AUC,
    NEGATIVES,
    POSITIVES,
    compute_auc_with_totals,
    confusion_flags,
    confusion_rates,
    threshold_metric_name,
)
from cohortscore.operators.selection import filter_evaluable_rows, filter_by_dataset
from cohortscore.schema import DATASET, DEFAULT_ROLES, TEST, TRAIN, ColumnRoles


def monitor_scores(
    scored: DataFrame, by: Sequence[str], roles: ColumnRoles = DEFAULT_ROLES
) -> DataFrame:
    """Compute row count, invalid score count, mean score, observed rate, Brier score and AUC per group.

    A score that is not a valid probability is counted in ``bad_scores`` and excluded from the
    other metrics, apart from ``row_count``.
    """
    score = column(roles.score)
    cleaned = scored.withColumn(roles.score, F.when(is_probability(roles.score), score))
    totals = {
        "row_count": F.lit(1),
        "bad_scores": flag(score.isNull()),
        "_score_sum": score,
        "_squared_error": F.when(
            is_binary(roles.target), (score - column(roles.target)) ** 2
        ),
    }
    labelled_count = F.col(POSITIVES) + F.col(NEGATIVES)
    return compute_auc_with_totals(cleaned, by, totals, roles).select(
        *map(column, by),
        "row_count",
        "bad_scores",
        F.try_divide("_score_sum", F.col("row_count") - F.col("bad_scores")).alias(
            "avg_score"
        ),
        labelled_count.alias("labelled_rows"),
        F.try_divide(POSITIVES, labelled_count).alias("recharge_rate"),
        F.try_divide("_squared_error", labelled_count).alias("brier_score"),
        AUC,
    )


def segment_performance(
    scored: DataFrame,
    features: Sequence[str],
    threshold: float = DECISION_THRESHOLD,
    roles: ColumnRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Compute user count, precision, recall and AUC for each value of each categorical feature."""
    rows = unpivot_features(
        filter_evaluable_rows(scored, roles),
        features,
        category_or_unknown,
        [roles.target, roles.score],
    )
    rates = confusion_rates()
    return compute_auc_with_totals(
        rows, [FEATURE, VALUE], confusion_flags(threshold, roles), roles
    ).select(
        FEATURE,
        VALUE,
        (F.col(POSITIVES) + F.col(NEGATIVES)).alias("users"),
        POSITIVES,
        *(
            rates[name].alias(threshold_metric_name(name, threshold))
            for name in ("precision", "recall")
        ),
        AUC,
    )


def audit_split_leakage(
    rows: DataFrame, horizon: int = DEFAULT_HORIZON, roles: ColumnRoles = DEFAULT_ROLES
) -> DataFrame:
    """Count, per cohort day, the test rows whose user also appears in the training set.

    A training row within the next ``horizon`` days is the most severe leakage: it records the same
    repeat payment that determines the test row's target.
    """
    user_id = column(roles.user_id)
    cohort_date = column(roles.cohort_date)
    user_days = (
        filter_by_dataset(rows, TRAIN, TEST)
        .groupBy(user_id, cohort_date)
        .agg(
            F.count_if(F.col(DATASET) == TEST).alias("_tests"),
            F.bool_or(F.col(DATASET) == TRAIN).alias("_trained"),
        )
        .withColumn("_day_number", F.unix_date(cohort_date))
    )
    user_window = Window.partitionBy(user_id).orderBy("_day_number")
    unbounded_window = user_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    leakage_flags = {
        "same_user_rows": F.bool_or("_trained").over(unbounded_window),
        "same_key_rows": F.col("_trained"),
        "window_rows": F.bool_or("_trained").over(user_window.rangeBetween(1, horizon)),
    }
    leakage_counts = [
        zero_if_null(F.sum(F.when(F.col(name), F.col("_tests")))).alias(name)
        for name in leakage_flags
    ]
    test_user_days = user_days.withColumns(leakage_flags).filter(F.col("_tests") > 0)
    return test_user_days.groupBy(cohort_date).agg(
        F.sum("_tests").alias("test_rows"), *leakage_counts
    )
