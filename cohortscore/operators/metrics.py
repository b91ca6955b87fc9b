"""Binary classification metrics for repeat-payment scores.

Every operator accepts any scored table and uses the rows with a finite score and a 0/1 target.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscore.functions.frames import (
    preceding_rows_frame,
    remaining_rows_frame,
    so_far,
    throughout,
)
from cohortscore.functions.scores import DECISION_THRESHOLD, predicted_class
from cohortscore.functions.values import (
    ceil_div,
    clamp,
    column,
    finite,
    flag,
    zero_if_null,
    divide_or_zero,
)
from cohortscore.operators.distributions import (
    FEATURE,
    VALUE,
    unpivot_features_by_index,
    with_feature_names,
)
from cohortscore.operators.ordering import (
    SLICE,
    with_range_slices,
    slice_group_columns,
    group_slices_window,
    with_running_totals,
)
from cohortscore.operators.rank_totals import aggregate_by_rank_bucket
from cohortscore.operators.selection import filter_evaluable_rows, labelled_rows
from cohortscore.operators.summaries import fill_missing_keys
from cohortscore.schema import (
    DEFAULT_ROLES,
    RECHARGE_RATE,
    REPEATERS,
    USERS,
    ColumnRoles,
)

POSITIVES = "positives"
NEGATIVES = "negatives"
AUC = "auc_roc"

# Maps each confusion matrix cell to its (predicted, actual) classes.
CONFUSION_CELLS = {
    "true_positives": (1, 1),
    "false_positives": (1, 0),
    "true_negatives": (0, 0),
    "false_negatives": (0, 1),
}

MIN_CLASS_ROWS_FOR_INTERVAL = 20


def confusion_flags(
    threshold: float = DECISION_THRESHOLD, roles: ColumnRoles = DEFAULT_ROLES
) -> dict[str, Column]:
    """Return a 0/1 indicator column for each confusion matrix cell."""
    predicted = predicted_class(roles.score, threshold)
    actual = column(roles.target)
    return {
        name: flag((predicted == pred) & (actual == label))
        for name, (pred, label) in CONFUSION_CELLS.items()
    }


def confusion_rates() -> dict[str, Column]:
    """Derive accuracy, precision, recall and F1 from the confusion counts; a zero denominator gives 0."""
    tp, fp, tn, fn = map(F.col, CONFUSION_CELLS)
    return {
        "accuracy": divide_or_zero(tp + tn, tp + fp + tn + fn),
        "precision": divide_or_zero(tp, tp + fp),
        "recall": divide_or_zero(tp, tp + fn),
        "f1": divide_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def threshold_metric_name(metric: str, threshold: float = DECISION_THRESHOLD) -> str:
    """Return the report column name for a metric at a threshold, such as ``recall_at_0_50``."""
    return f"{metric}_at_{threshold:.2f}".replace(".", "_")


def confusion_counts(
    scored: DataFrame,
    by: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
    roles: ColumnRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Count true and false positives and negatives per group."""
    counts = [
        zero_if_null(F.sum(in_cell)).alias(name)
        for name, in_cell in confusion_flags(threshold, roles).items()
    ]
    return filter_evaluable_rows(scored, roles).groupBy(*map(column, by)).agg(*counts)


def classification_metrics(
    scored: DataFrame,
    by: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
    roles: ColumnRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Compute unweighted accuracy and positive-class precision, recall and F1 per group."""
    rates = [
        rate.alias(threshold_metric_name(name, threshold))
        for name, rate in confusion_rates().items()
    ]
    return confusion_counts(scored, by, threshold, roles).select(
        *map(column, by), *rates
    )


def count_classes_per_score(
    scored: DataFrame, roles: ColumnRoles = DEFAULT_ROLES
) -> DataFrame:
    """Count the ``positives`` and ``negatives`` for each distinct score."""
    target = column(roles.target)
    return (
        filter_evaluable_rows(scored, roles)
        .groupBy(column(roles.score))
        .agg(
            F.count_if(target == 1).alias(POSITIVES),
            F.count_if(target == 0).alias(NEGATIVES),
        )
    )


def roc_auc(
    scored: DataFrame, by: Sequence[str] = (), roles: ColumnRoles = DEFAULT_ROLES
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``auc_roc`` for each group with evaluable rows."""
    return compute_auc_with_totals(filter_evaluable_rows(scored, roles), by, {}, roles)


def compute_auc_with_totals(
    scored: DataFrame,
    by: Sequence[str],
    totals: Mapping[str, Column],
    roles: ColumnRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Compute each group's exact AUC and sum ``totals`` over all its rows in a single scan.

    The AUC is the fraction of concordant positive-negative pairs (the positive scores higher), with
    ties counting half; it is null unless both classes are present. Pairs are never materialized.
    Rows are aggregated by distinct score, concordant pairs are counted within each slice of the
    score range, and cross-slice pairs are derived from the per-slice class counts.
    """
    target = F.when(finite(roles.score).isNotNull(), column(roles.target))
    row_exprs = {POSITIVES: flag(target == 1), NEGATIVES: flag(target == 0), **totals}
    sums = [zero_if_null(F.sum(name)).alias(name) for name in row_exprs]
    positives = F.col(POSITIVES).cast("double")
    negatives = F.col(NEGATIVES)
    negatives_below = (
        F.sum(NEGATIVES).over(so_far(Window.partitionBy(SLICE).orderBy("_score")))
        - negatives / 2
    )
    lower_slice_negatives = zero_if_null(
        F.sum(NEGATIVES).over(preceding_rows_frame(group_slices_window()))
    )

    score_totals = scored.groupBy(
        *map(column, by), F.when(target.isin(0, 1), column(roles.score)).alias("_score")
    ).agg(*(F.sum(value).alias(name) for name, value in row_exprs.items()))
    slice_totals = (
        with_range_slices(score_totals, "_score", by)
        .withColumn("_won", positives * negatives_below)
        .groupBy(SLICE)
        .agg(F.sum("_won").alias("_won"), *sums)
    )
    group_totals = (
        slice_totals.withColumn(
            "_won", F.col("_won") + positives * lower_slice_negatives
        )
        .groupBy(*slice_group_columns(by))
        .agg(F.sum("_won").alias("_won"), *sums)
    )
    return group_totals.withColumn(
        AUC, F.try_divide("_won", positives * negatives)
    ).drop("_won")


def auc_confidence_interval(
    scored: DataFrame, level: float = 0.95, roles: ColumnRoles = DEFAULT_ROLES
) -> DataFrame:
    """Compute the exact AUC and its confidence interval (DeLong, DeLong and Clarke-Pearson, 1988).

    A row's placement value is the fraction of the other class that scores below it, with ties counting
    half. The AUC variance is derived from the variances of the placement values, so no resampling is
    needed. The bounds are null if either class is too small for the normal approximation.
    """
    score_counts = with_running_totals(
        count_classes_per_score(scored, roles), [POSITIVES, NEGATIVES], roles.score
    )
    moments = []
    for label, other_label in ((POSITIVES, NEGATIVES), (NEGATIVES, POSITIVES)):
        placement = F.try_divide(
            F.col(f"{other_label}_below") + F.col(other_label) / 2,
            F.col(f"{other_label}_total"),
        )
        moments += [
            zero_if_null(F.sum(label)).alias(label),
            F.try_divide(F.sum(F.col(label) * placement), F.sum(label)).alias(
                f"{label}_mean"
            ),
            F.try_divide(
                F.sum(F.col(label) * placement * placement), F.sum(label)
            ).alias(f"{label}_mean_square"),
        ]

    def variance_of_mean(label: str) -> Column:
        variance = F.greatest(
            F.col(f"{label}_mean_square") - F.col(f"{label}_mean") ** 2, F.lit(0.0)
        )
        return F.try_divide(variance, F.col(label) - 1)

    auc = F.col(f"{POSITIVES}_mean")
    margin = NormalDist().inv_cdf((1 + level) / 2) * F.sqrt(
        variance_of_mean(POSITIVES) + variance_of_mean(NEGATIVES)
    )
    has_enough_rows = F.least(POSITIVES, NEGATIVES) >= MIN_CLASS_ROWS_FOR_INTERVAL
    return score_counts.agg(*moments).select(
        POSITIVES,
        NEGATIVES,
        auc.alias(AUC),
        F.when(has_enough_rows, clamp(auc - margin, 0.0, 1.0)).alias("ci_low"),
        F.when(has_enough_rows, clamp(auc + margin, 0.0, 1.0)).alias("ci_high"),
    )


def threshold_sweep(scored: DataFrame, roles: ColumnRoles = DEFAULT_ROLES) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 at thresholds from 0 to 1 in steps of 0.01.

    Each row is counted once, under the highest threshold it meets (-1 for none), so the windows
    run over only 102 aggregated rows.
    """
    score = column(roles.score)
    target = column(roles.target)
    nearest_pct = F.rint(clamp(score, 0.0, 1.0) * 100).cast("int")
    threshold_pct = F.when(score >= nearest_pct / 100, nearest_pct).otherwise(
        nearest_pct - 1
    )
    counts = (
        filter_evaluable_rows(scored, roles)
        .groupBy(threshold_pct.alias("threshold_pct"))
        .agg(
            F.count_if(target == 1).alias(POSITIVES),
            F.count_if(target == 0).alias(NEGATIVES),
        )
    )
    dense_counts = fill_missing_keys(counts, "threshold_pct", range(-1, 101))

    threshold_window = Window.orderBy("threshold_pct")
    prediction_windows = {
        0: preceding_rows_frame(threshold_window),
        1: remaining_rows_frame(threshold_window),
    }
    confusion_columns = [
        zero_if_null(
            F.sum(POSITIVES if actual else NEGATIVES).over(
                prediction_windows[predicted]
            )
        ).alias(name)
        for name, (predicted, actual) in CONFUSION_CELLS.items()
    ]
    rates = confusion_rates()
    return (
        dense_counts.select("threshold_pct", *confusion_columns)
        .filter(F.col("threshold_pct") >= 0)
        .withColumns(
            {
                "precision_rate": rates["precision"],
                "recall_rate": rates["recall"],
                "f1": rates["f1"],
            }
        )
        .withColumn(
            "is_best",
            F.row_number().over(Window.orderBy(F.desc("f1"), "threshold_pct")) == 1,
        )
        .orderBy("threshold_pct")
    )


def lift_by_audience_size(
    scored: DataFrame, roles: ColumnRoles = DEFAULT_ROLES
) -> DataFrame:
    """Compute recharge rate, capture rate and lift for the top 1%, 2%, ... 100% of the rows.

    Each row is counted once, under the smallest audience that includes it, so the windows run
    over only 100 aggregated rows.
    """

    def rank_to_top_pct(rank: Column, group_size: Column) -> Column:
        return (
            F.when(rank == 1, 1).otherwise(ceil_div(rank * 100, group_size)).cast("int")
        )

    bucket_totals = aggregate_by_rank_bucket(
        labelled_rows(scored, roles), "top_pct", rank_to_top_pct, roles=roles
    )
    audience_window = Window.orderBy("top_pct")
    cum_users, cum_positives = (
        F.sum(name).over(so_far(audience_window)) for name in (USERS, REPEATERS)
    )
    total_users, total_positives = (
        F.sum(name).over(throughout(audience_window)) for name in (USERS, REPEATERS)
    )
    return (
        fill_missing_keys(bucket_totals, "top_pct", range(1, 101))
        .select(
            "top_pct",
            cum_users.alias(USERS),
            F.min("min_score").over(so_far(audience_window)).alias("cutoff_score"),
            cum_positives.alias(REPEATERS),
            (cum_positives / cum_users).alias(RECHARGE_RATE),
            (cum_positives / F.greatest(total_positives, F.lit(1))).alias(
                "capture_rate"
            ),
            F.try_divide(
                cum_positives / cum_users, total_positives / total_users
            ).alias("lift"),
        )
        .filter(F.col(USERS).isNotNull())
    )


def feature_signal_ranking(
    cohort: DataFrame, features: Sequence[str], roles: ColumnRoles = DEFAULT_ROLES
) -> DataFrame:
    """Rank numeric features by how far their univariate AUC is from 0.5, strongest first.

    This is a baseline for the model to beat. An AUC near 0 or 1 suggests target leakage.
    """
    feature_values = unpivot_features_by_index(
        labelled_rows(cohort, roles), features, finite, [roles.target]
    )
    feature_aucs = with_feature_names(
        roc_auc(feature_values, [FEATURE], replace(roles, score=VALUE)), features
    )
    rank_window = Window.orderBy(F.abs(F.col(AUC) - 0.5).desc_nulls_last(), FEATURE)
    return (
        fill_missing_keys(feature_aucs, FEATURE, features)
        .fillna(0, [POSITIVES, NEGATIVES])
        .withColumn("signal_rank", F.row_number().over(rank_window))
    )
