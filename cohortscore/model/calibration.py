"""Calibrate class-weighted scores to observed repeat-payment rates.

Isotonic regression fits the best non-decreasing function of the score, so user ranking is preserved.
Rows are first aggregated by distinct score. MLlib finishes the fit in a single process, so its input
size is capped: while it exceeds the limit, tasks pool progressively wider score ranges into constant-rate
runs. This does not affect the result, as adjacent runs with non-increasing rates share a rate in the final fit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscore.functions.frames import so_far
from cohortscore.functions.values import column
from cohortscore.operators.metrics import NEGATIVES, POSITIVES, count_classes_per_score
from cohortscore.operators.ranking import rank_scores
from cohortscore.operators.selection import select_score_columns
from cohortscore.schema import DECILE, DEFAULT_ROLES, REPEATERS, USERS, ColumnRoles
from cohortscore.session import ConfigurableLimit
from cohortscore.sources.storage import checkpoint

CALIBRATED_RATE = "calibrated_rate"

# Maximum number of score runs passed to the final, single-process stage of the fit.
MAX_CALIBRATION_RUNS = ConfigurableLimit(
    "spark.cohortscore.maxCalibrationRuns", 500_000
)

_POOLING_FAN_IN = 16


def build_calibration_table(
    holdout_df: DataFrame, roles: ColumnRoles = DEFAULT_ROLES
) -> DataFrame:
    """Return the user count, repeater count and ``calibrated_rate`` for each distinct holdout score."""
    outcomes_df = _count_outcomes_by_score(holdout_df, roles)
    return _add_calibrated_rate(outcomes_df, outcomes_df, roles)


def forecast_repeaters(
    holdout_df: DataFrame, cohort: DataFrame, roles: ColumnRoles = DEFAULT_ROLES
) -> DataFrame:
    """Forecast the number of repeat payers in a scored cohort, by cohort date and decile.

    Rates are fitted on ``holdout_df``, which must be scored by the same model. They are null if it is empty.
    """
    cohort_date = column(roles.cohort_date)
    ranked_df = rank_scores(
        select_score_columns(cohort, roles), [roles.cohort_date], roles
    )
    deciles_df = (
        _add_calibrated_rate(
            ranked_df, _count_outcomes_by_score(holdout_df, roles), roles
        )
        .groupBy(cohort_date, DECILE)
        .agg(
            F.count("*").alias(USERS),
            F.avg(CALIBRATED_RATE).alias("expected_rate"),
            F.sum(CALIBRATED_RATE).alias("expected_rechargers"),
        )
    )
    cumulative_window = so_far(Window.partitionBy(cohort_date).orderBy(DECILE))
    return deciles_df.withColumn(
        "cumulative_expected_rechargers",
        F.sum("expected_rechargers").over(cumulative_window),
    )


def _count_outcomes_by_score(holdout_df: DataFrame, roles: ColumnRoles) -> DataFrame:
    user_count = (F.col(POSITIVES) + F.col(NEGATIVES)).alias(USERS)
    counts_df = count_classes_per_score(holdout_df, roles)
    return checkpoint(
        counts_df.select(
            column(roles.score), user_count, F.col(POSITIVES).alias(REPEATERS)
        )
    )


def _add_calibrated_rate(
    df: DataFrame, outcomes_df: DataFrame, roles: ColumnRoles
) -> DataFrame:
    """Add each finite score's calibrated rate, interpolated between known scores and clamped outside their range."""
    if outcomes_df.isEmpty():
        return df.withColumn(CALIBRATED_RATE, F.lit(None).cast("double"))
    endpoints_df = _pool_adjacent_violators(outcomes_df, roles).select(
        F.explode(F.array("lowest", "highest")).alias(roles.score),
        (F.col(REPEATERS) / F.col(USERS)).alias("_rate"),
        USERS,
    )
    estimator = IsotonicRegression(
        featuresCol=roles.score,
        labelCol="_rate",
        weightCol=USERS,
        predictionCol=CALIBRATED_RATE,
    )
    return estimator.fit(endpoints_df).transform(df)


def _pool_adjacent_violators(outcomes_df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Pool scores into at most ``MAX_CALIBRATION_RUNS`` runs.

    Each run has a ``lowest`` and ``highest`` score, a user count and a repeater count.
    """
    spark = outcomes_df.sparkSession
    score = column(roles.score)
    runs_df = outcomes_df.select(
        score.alias("lowest"), score.alias("highest"), USERS, REPEATERS
    )
    max_runs = MAX_CALIBRATION_RUNS.of(spark)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    while (num_runs := runs_df.count()) > max_runs:
        if not num_partitions:
            raise ValueError(
                f"the calibration has {num_runs} distinct rates; raise {MAX_CALIBRATION_RUNS.setting}"
            )
        sorted_df = runs_df.repartitionByRange(
            num_partitions, "lowest"
        ).sortWithinPartitions("lowest")
        runs_df = checkpoint(sorted_df.mapInPandas(_pool_range, runs_df.schema))
        num_partitions = (
            -(-num_partitions // _POOLING_FAN_IN) if num_partitions > 1 else 0
        )
    return runs_df


def _pool_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge adjacent runs until their rates are strictly increasing. The input must be sorted by score."""
    runs = None
    for batch in batches:
        runs = pd.concat([runs, batch])
        while not (
            is_increasing := np.diff(runs[REPEATERS] / runs[USERS], prepend=-1) > 0
        ).all():
            runs = runs.groupby(is_increasing.cumsum()).agg(
                {"lowest": "min", "highest": "max", USERS: "sum", REPEATERS: "sum"}
            )
    if runs is not None:
        yield runs
