"""Summary tables for a scored cohort: model metrics, deciles and probability bands.

The functions return unrounded values; ``summaries.round_doubles`` is applied last, when a table is published.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscore.functions.frames import so_far, throughout
from cohortscore.functions.scores import (
    DECISION_THRESHOLD,
    DEFAULT_BANDS,
    ScoreBands,
    decile_of_rank,
)
from cohortscore.functions.values import column, flag, zero_if_null
from cohortscore.operators.metrics import (
    AUC,
    CONFUSION_CELLS,
    compute_auc_with_totals,
    confusion_flags,
    confusion_rates,
    threshold_metric_name,
)
from cohortscore.operators.rank_totals import aggregate_by_rank_bucket
from cohortscore.operators.selection import (
    labelled_rows,
    filter_reportable_rows,
    filter_scored_rows,
)
from cohortscore.operators.summaries import (
    sort_into_single_partition,
    fill_missing_keys,
)
from cohortscore.schema import (
    BUCKET,
    DATASET,
    DECILE,
    DEFAULT_ROLES,
    PREDICT,
    RECHARGE_RATE,
    REPEATERS,
    TEST,
    TRAIN,
    USERS,
    ColumnRoles,
)


def model_metrics(
    scored: DataFrame,
    model: str,
    threshold: float = DECISION_THRESHOLD,
    roles: ColumnRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Return one row with each dataset's row count and the test set's AUC, rates and confusion counts."""
    dataset_flags = {
        name: flag(F.col(DATASET) == dataset)
        for name, dataset in (
            ("train_rows", TRAIN),
            ("test_rows", TEST),
            ("prediction_rows", PREDICT),
        )
    }
    test_target = F.when(F.col(DATASET) == TEST, column(roles.target))
    rows = filter_reportable_rows(scored, roles).withColumn(roles.target, test_target)
    summary = compute_auc_with_totals(
        rows, [], {**dataset_flags, **confusion_flags(threshold, roles)}, roles
    )
    rates = [
        rate.alias(threshold_metric_name(name, threshold))
        for name, rate in confusion_rates().items()
    ]
    return summary.select(
        F.lit(model).alias("model"), *dataset_flags, AUC, *rates, *CONFUSION_CELLS
    )


def decile_distribution(
    scored: DataFrame, by: Sequence[str] = (), roles: ColumnRoles = DEFAULT_ROLES
) -> DataFrame:
    """Compute the user count and score statistics for each non-empty decile of each group.

    If the table has a target column, the repeater count and recharge rate are added.
    """
    return _with_recharge_rate(
        aggregate_by_rank_bucket(scored, DECILE, decile_of_rank, by, roles)
    )


def with_capture_rates(deciles: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each decile's share of its group's repeaters, and the cumulative share from the top decile."""
    decile_window = Window.partitionBy(*map(column, by)).orderBy(DECILE)
    total_repeaters = F.sum(REPEATERS).over(throughout(decile_window))
    capture_rates = deciles.withColumn(
        "capture_rate", F.col(REPEATERS) / F.greatest(total_repeaters, F.lit(1))
    )
    return capture_rates.withColumn(
        "cumulative_capture_rate", F.sum("capture_rate").over(so_far(decile_window))
    )


def percentile_distribution(
    scored: DataFrame, roles: ColumnRoles = DEFAULT_ROLES
) -> DataFrame:
    """Build the gains table for the train, test and prediction sets, ranking them all in one pass.

    The outcome columns are null for the prediction set.
    """
    deciles = decile_distribution(
        filter_reportable_rows(scored, roles), [DATASET], roles
    )
    dataset_order = F.array_position(F.lit([TRAIN, TEST, PREDICT]), F.col(DATASET))
    return sort_into_single_partition(
        with_capture_rates(deciles, [DATASET]), dataset_order, F.col(DECILE)
    )


def bucket_summary(
    scored: DataFrame,
    bands: ScoreBands = DEFAULT_BANDS,
    roles: ColumnRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Compute the user count and score statistics per probability band, highest first, including empty bands."""
    return _build_band_table(scored.select(column(roles.score)), bands, roles)


def bucket_response(
    scored: DataFrame,
    bands: ScoreBands = DEFAULT_BANDS,
    roles: ColumnRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Compute ``bucket_summary`` for the labelled rows, adding the repeater count and recharge rate."""
    return _build_band_table(labelled_rows(scored, roles), bands, roles)


def _build_band_table(
    scored: DataFrame, bands: ScoreBands, roles: ColumnRoles
) -> DataFrame:
    grouped = filter_scored_rows(scored, roles).groupBy(
        bands.label(roles.score).alias(BUCKET)
    )
    band_stats = fill_missing_keys(
        grouped.agg(*_score_aggregates(scored, roles)), BUCKET, bands.labels
    )
    counts = {
        name: zero_if_null(name)
        for name in (USERS, REPEATERS)
        if name in band_stats.columns
    }
    return sort_into_single_partition(
        _with_recharge_rate(band_stats.withColumns(counts)), F.desc(BUCKET)
    )


def _score_aggregates(scored: DataFrame, roles: ColumnRoles) -> list[Column]:
    score = column(roles.score)
    aggs = [
        F.count("*").alias(USERS),
        F.min(score).alias("min_score"),
        F.max(score).alias("max_score"),
        F.avg(score).alias("avg_score"),
    ]
    if roles.target in scored.columns:
        aggs.append(F.sum(column(roles.target)).alias(REPEATERS))
    return aggs


def _with_recharge_rate(stats: DataFrame) -> DataFrame:
    return (
        stats.withColumn(RECHARGE_RATE, F.try_divide(REPEATERS, USERS))
        if REPEATERS in stats.columns
        else stats
    )
