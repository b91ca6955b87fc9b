from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from cohortscore.model.calibration import MAX_CALIBRATION_RUNS
from cohortscore.operators import metrics, ordering, reports
from cohortscore.operators.profiles import feature_bucket_report
from cohortscore.operators.selection import filter_evaluable_rows, filter_scored_rows
from cohortscore.operators.summaries import round_doubles
from cohortscore.queries import diagnostics
from cohortscore.queries.common import load_stored_scores
from cohortscore.schema import COHORT_DATE, SCORE, TARGET, FeatureSet
from cohortscore.sources.tables import small_table
from tests.brute_force import (
    auc,
    isotonic_calibration,
    expected_deciles,
    pairwise_concordance,
)
from tests.comparison import assert_same_rows

SCORES = [0.9, 0.8, 0.7, 0.6, 0.5, 0.5, 0.4, 0.2, 0.1, 0.0]
TARGETS = [1, 1, 0, 1, 1, 0, 0, 1, 0, 0]


def held_out(session, scores=SCORES, targets=TARGETS):
    rows = [
        ("test", user_id, *score_and_target)
        for user_id, score_and_target in enumerate(zip(scores, targets), 1)
    ]
    return small_table(
        session, rows, f"dataset string, user_id long, {SCORE} double, {TARGET} int"
    )


def test_model_metrics_match_known_values(spread_out):
    summary = round_doubles(reports.model_metrics(held_out(spread_out), "mine"))
    assert_same_rows(
        summary, [("mine", 0, 10, 0, 0.78, 0.7, 0.6667, 0.8, 0.7273, 4, 2, 3, 1)]
    )


def test_gains_and_score_buckets_match_known_values(spark):
    gains = round_doubles(reports.percentile_distribution(held_out(spark))).collect()
    assert [row.cumulative_capture_rate for row in gains] == [
        0.2,
        0.4,
        0.4,
        0.6,
        0.8,
        0.8,
        0.8,
        1,
        1,
        1,
    ]
    buckets = reports.bucket_response(held_out(spark)).collect()
    assert [(row.users, row.future_rechargers) for row in buckets] == [
        (1, 1),
        (2, 1),
        (3, 2),
        (1, 0),
        (3, 1),
    ]


def test_no_positives_yields_zero_rates_and_null_auc(spark):
    df = held_out(spark, [0.1, 0.2], [0, 0])
    assert_same_rows(
        reports.model_metrics(df, "m"),
        [("m", 0, 2, 0, None, 1.0, 0.0, 0.0, 0.0, 0, 0, 2, 0)],
    )
    assert {
        row.capture_rate for row in reports.percentile_distribution(df).collect()
    } == {0.0}
    assert {row.lift for row in metrics.lift_by_audience_size(df).collect()} == {None}
    assert_same_rows(metrics.auc_confidence_interval(df), [(0, 2, None, None, None)])


def test_keeps_empty_buckets_and_rounds_half_to_even(spark):
    buckets = round_doubles(
        reports.bucket_response(held_out(spark, [0.9] * 32, [1] + [0] * 31))
    ).collect()
    assert tuple(buckets[0]) == ("0.80-1.00", 32, 0.9, 0.9, 0.9, 1, 0.0312)
    assert [tuple(row)[1:] for row in buckets[1:]] == [
        (0, None, None, None, 0, None)
    ] * 4


def test_empty_bucket_has_numeric_but_no_categorical_profile_rows(spark):
    features = {"n": F.col("user_id"), "c": F.col("user_id").cast("string")}
    df = held_out(spark, [0.1, 0.9], [0, 1]).withColumns(features)
    report = feature_bucket_report(
        df, FeatureSet.of_scored(df.schema), keep=1
    ).collect()
    assert [row.metric for row in report[:5]] == [1.0, None, None, None, 2.0]
    assert [tuple(row)[2:] for row in report[5:]] == [
        ("0.00-0.20", "1", 1.0),
        ("0.00-0.20", "Other", 0.0),
        ("0.80-1.00", "1", 0.0),
        ("0.80-1.00", "Other", 1.0),
    ]


@pytest.mark.parametrize("slice_rows", [7, ordering.SLICE_ROWS])
def test_auc_matches_pair_counting_and_unbinned_evaluator(
    spread_out, awkward_dir, monkeypatch, slice_rows
):
    monkeypatch.setattr(ordering, "SLICE_ROWS", slice_rows)
    df = filter_evaluable_rows(load_stored_scores(spread_out, awkward_dir))
    exact_auc = metrics.roc_auc(df).first().auc_roc
    assert exact_auc == pytest.approx(auc(df.toPandas()), abs=1e-12)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=SCORE, labelCol=TARGET, numBins=0
    )
    assert exact_auc == pytest.approx(evaluator.evaluate(df), abs=1e-12)
    assert metrics.roc_auc(df.withColumn(SCORE, F.lit(0.3))).first().auc_roc == 0.5


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_auc_confidence_interval_matches_delong_reference(spread_out, request, tables):
    input_dir = request.getfixturevalue(tables)
    pdf = filter_evaluable_rows(
        load_stored_scores(spread_out, input_dir, "test")
    ).toPandas()
    concordance = pairwise_concordance(pdf[SCORE], pdf[TARGET])
    margin = 1.959963985 * math.sqrt(
        sum(
            concordance.mean(axis).var(ddof=1) / concordance.shape[1 - axis]
            for axis in (0, 1)
        )
    )
    expected = (
        *concordance.shape,
        concordance.mean(),
        concordance.mean() - margin,
        concordance.mean() + margin,
    )
    assert_same_rows(
        diagnostics.auc_confidence_interval(spread_out, input_dir),
        [expected],
        tolerance=1e-9,
    )


def test_auc_confidence_interval_is_null_for_small_classes(spark, empty_dir):
    assert_same_rows(
        metrics.auc_confidence_interval(held_out(spark)), [(5, 5, 0.78, None, None)]
    )
    assert_same_rows(
        diagnostics.auc_confidence_interval(spark, empty_dir),
        [(0, 0, None, None, None)],
    )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "empty_dir"])
def test_calibration_matches_isotonic_max_min_formula(spread_out, request, tables):
    input_dir = request.getfixturevalue(tables)
    pdf = filter_evaluable_rows(
        load_stored_scores(spread_out, input_dir, "test")
    ).toPandas()
    assert_same_rows(
        diagnostics.calibrate_scores(spread_out, input_dir),
        isotonic_calibration(pdf).itertuples(),
    )


def test_calibration_is_exact_at_run_limit_and_raises_when_exceeded(spark, data_dir):
    session = spark.newSession()
    expected = isotonic_calibration(
        filter_evaluable_rows(load_stored_scores(session, data_dir, "test")).toPandas()
    )
    distinct_rate_count = expected["rate"].round(12).nunique()
    session.conf.set(MAX_CALIBRATION_RUNS.setting, distinct_rate_count)
    assert distinct_rate_count < len(expected)
    assert_same_rows(
        diagnostics.calibrate_scores(session, data_dir), expected.itertuples()
    )

    session.conf.set(MAX_CALIBRATION_RUNS.setting, distinct_rate_count - 1)
    with pytest.raises(ValueError, match=MAX_CALIBRATION_RUNS.setting):
        diagnostics.calibrate_scores(session, data_dir)


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "empty_dir"])
def test_forecast_sums_calibrated_rates(spread_out, request, tables):
    input_dir = request.getfixturevalue(tables)
    calibration = isotonic_calibration(
        filter_evaluable_rows(
            load_stored_scores(spread_out, input_dir, "test")
        ).toPandas()
    )
    cohort = filter_scored_rows(
        load_stored_scores(spread_out, input_dir, "predict")
    ).toPandas()
    expected = []
    for day, scores in cohort.groupby(COHORT_DATE)[SCORE]:
        rates = pd.Series(
            np.interp(
                sorted(scores, reverse=True), calibration.index, calibration["rate"]
            )
        )
        decile_stats = rates.groupby(np.array(expected_deciles(len(rates)))).agg(
            ["size", "mean", "sum"]
        )
        expected += [
            (day, *row)
            for row in decile_stats.assign(
                so_far=decile_stats["sum"].cumsum()
            ).itertuples()
        ]
    assert_same_rows(diagnostics.repeater_forecast(spread_out, input_dir), expected)
