"""Test that each estimate is within its documented error bound of the exact result."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortscore.operators import sketches
from cohortscore.operators.metrics import roc_auc
from cohortscore.operators.selection import filter_evaluable_rows, filter_scored_rows
from cohortscore.queries import estimates
from cohortscore.queries.common import load_stored_scores
from cohortscore.schema import COHORT_KEY, SCORE, STANDARD_FEATURES, TARGET
from cohortscore.sources.tables import load_table
from tests.brute_force import auc
from tests.comparison import assert_same_rows


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_decile_cutoffs(spark, folder):
    datasets = dict(
        list(
            filter_scored_rows(load_stored_scores(spark, folder))
            .toPandas()
            .groupby("dataset")[SCORE]
        )
    )
    cutoffs = estimates.approx_decile_cutoffs(spark, folder).collect()
    assert sorted(row[:2] for row in cutoffs) == [
        (name, k) for name in sorted(datasets) for k in range(1, 10)
    ]
    for name, decile, size, cutoff in cutoffs:
        scores = datasets[name]
        assert size == len(scores) and cutoff in set(scores)
        assert (scores > cutoff).sum() <= (decile / 10 + 0.001) * size + 1
        assert (scores >= cutoff).sum() >= (decile / 10 - 0.001) * size - 1


def test_approx_top_percent(spark, folder):
    rows = (
        filter_scored_rows(load_stored_scores(spark, folder, "predict"))
        .select(*COHORT_KEY, SCORE)
        .collect()
    )
    top_rows = estimates.approx_top_percent(spark, folder).collect()
    cutoff = min((row[SCORE] for row in top_rows), default=np.inf)
    assert_same_rows(top_rows, [row for row in rows if row[SCORE] >= cutoff])
    assert sum(row[SCORE] > cutoff for row in top_rows) <= 0.101 * len(rows) + 1
    assert len(top_rows) >= 0.099 * len(rows) - 1


def test_approx_fill_medians(spark, folder):
    cohort_pdf = load_table(spark, folder, "train_cohort").toPandas()
    median_rows = estimates.approx_fill_medians(spark, folder).collect()
    assert [row.feature for row in median_rows] == STANDARD_FEATURES.numeric
    for name, observed, missing, median in median_rows:
        values = cohort_pdf[name].astype(float)
        values = values[np.isfinite(values)]
        assert (observed, missing) == (len(values), len(cohort_pdf) - len(values))
        if values.empty:
            assert median is None
        else:
            assert (
                median in set(values)
                and max((values < median).sum(), (values > median).sum())
                <= 0.501 * observed + 1
            )


def test_auc_bounds_contain_exact_auc(spread_out, folder):
    datasets = dict(
        list(
            filter_evaluable_rows(load_stored_scores(spread_out, folder))
            .toPandas()
            .groupby("dataset")
        )
    )
    bounds = estimates.approx_roc_auc(spread_out, folder).collect()
    assert sorted(row.dataset for row in bounds) == sorted(datasets)
    for name, positives, negatives, estimate, low, high in bounds:
        assert (positives, positives + negatives) == (
            datasets[name][TARGET].sum(),
            len(datasets[name]),
        )
        assert low - 1e-12 <= auc(datasets[name]) <= high + 1e-12
        assert low <= estimate <= high <= low + 0.0025


def test_auc_bounds_are_tight_for_clustered_scores_and_null_for_single_class(spark):
    noise = F.pmod(F.xxhash64("id"), F.lit(100_000))
    df = spark.range(100_000, numPartitions=4).select(
        F.when(F.col("id") % 3 == 0, 0.5)
        .otherwise(0.5 + (F.col("id") - 50_000) * 1e-12)
        .alias(SCORE),
        (noise < F.col("id")).cast("int").alias(TARGET),
    )
    bounds = sketches.estimate_auc_bounds(df).first()
    assert (
        bounds.auc_low
        < roc_auc(df).first().auc_roc
        < bounds.auc_high
        < bounds.auc_low + 0.0025
    )
    class_bounds_df = sketches.estimate_auc_bounds(
        df.withColumn("side", F.col(TARGET)), ["side"]
    )
    assert [row[-3:] for row in class_bounds_df.collect()] == [(None, None, None)] * 2


def test_approx_cohort_reach(spark, folder):
    def collect_user_days(log_df, timestamp_col: str) -> list:
        return (
            log_df.select("user_id", F.col(timestamp_col).cast("date"))
            .dropna()
            .distinct()
            .collect()
        )

    payment_days = collect_user_days(
        load_table(spark, folder, "recharges").where("status = 'success'"), "paid_at"
    )
    active_days = collect_user_days(load_table(spark, folder, "app_events"), "event_at")
    reach_rows = estimates.approx_cohort_reach(spark, folder).collect()
    assert sorted(row[0] for row in reach_rows) == sorted(
        {day for _, day in payment_days}
    )
    for window_end, *estimated_counts in reach_rows:
        for estimate, (user_days, window_days) in zip(
            estimated_counts, [(payment_days, 1), (payment_days, 30), (active_days, 7)]
        ):
            exact_count = len(
                {
                    user
                    for user, day in user_days
                    if window_end - timedelta(window_days) < day <= window_end
                }
            )
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)
