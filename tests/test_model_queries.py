"""Test holdout performance and invariants of the model queries at full size."""

from __future__ import annotations

import math
from datetime import date, timedelta
from functools import partial

import numpy as np
import pandas as pd
import pytest

from cohortscore.model.propensity import PropensityModel
from cohortscore.operators.splitting import stratified_split
from cohortscore.plans.tuning import tune_trees
from cohortscore.queries import cohorts, models
from cohortscore.schema import (
    COHORT_DATE,
    COHORT_KEY,
    SCORE,
    STANDARD_FEATURES,
    TARGET,
    USER_ID,
)
from cohortscore.sources.tables import load_table
from tests import brute_force
from tests.background import started
from tests.brute_force import (
    assert_deciles_follow_scores,
    auc,
    best_single_feature_auc,
    rank_correlation,
)
from tests.comparison import assert_same_rows

KEY = list(COHORT_KEY)

QUERIES_SLOWEST_FIRST = (
    models.train_and_report,
    models.train_gbt,
    models.feature_importance,
    models.boosting_curve,
    models.tune_hyperparameters,
    models.cross_validate_model,
    models.learner_benchmark,
    models.out_of_time_backtest,
    models.permutation_importance,
    models.score_propensity,
    models.model_save_load,
    models.score_new_cohort,
    models.daily_scoring_backfill,
    models.score_explanations,
    models.audience_from_logs,
    models.multi_horizon_propensity,
)


@pytest.fixture(scope="module")
def result(spark, data_dir):
    def run_query(query) -> pd.DataFrame:
        return query(spark, data_dir).toPandas()

    with started(
        {query: partial(run_query, query) for query in QUERIES_SLOWEST_FIRST}
    ) as get_result:
        yield get_result


def labelled_rows(input_dir: str) -> pd.DataFrame:
    cohort_pdf = pd.read_parquet(f"{input_dir}/train_cohort.parquet")
    return cohort_pdf[cohort_pdf[TARGET].isin([0, 1])]


@pytest.fixture(scope="module")
def labelled(data_dir) -> pd.DataFrame:
    return labelled_rows(data_dir)


@pytest.fixture(scope="module")
def bar(labelled) -> float:
    return best_single_feature_auc(labelled)


def assert_same_keys(actual_pdf: pd.DataFrame, expected_pdf: pd.DataFrame) -> None:
    assert_same_rows(
        actual_pdf[KEY].itertuples(index=False),
        expected_pdf[KEY].itertuples(index=False),
    )


def test_training_summary(result, labelled, bar, data_dir):
    (summary,) = result(models.train_and_report).itertuples()
    tp, fp, tn, fn = summary[-4:]
    assert (
        summary.test_rows
        == tp + fp + tn + fn
        == math.ceil(len(labelled) / 5)
        == len(labelled) - summary.train_rows
    )
    assert summary.prediction_rows == len(
        pd.read_parquet(f"{data_dir}/predict_cohort.parquet")
    )
    expected_metrics = [
        (tp + tn) / summary.test_rows,
        tp / (tp + fp),
        tp / (tp + fn),
        2 * tp / (2 * tp + fp + fn),
    ]
    assert list(summary[-8:-4]) == pytest.approx(expected_metrics, abs=0.000051)
    assert summary.auc_roc > bar


def test_production_model_outperforms_single_feature_baseline(result, labelled, bar):
    scored_pdf = result(models.train_gbt)
    holdout_pdf = scored_pdf[scored_pdf["dataset"] == "test"]
    assert_same_keys(scored_pdf, labelled)
    assert scored_pdf[SCORE].between(0, 1).all() and len(holdout_pdf) == math.ceil(
        len(scored_pdf) / 5
    )
    assert auc(holdout_pdf) > max(
        bar, best_single_feature_auc(labelled.merge(holdout_pdf[KEY].drop_duplicates()))
    )


def test_feature_importance_lists_every_input(result, labelled):
    importance_pdf = result(models.feature_importance)
    indicators = {
        f"{name}_{value}"
        for name in STANDARD_FEATURES.categorical
        for value in labelled[name].dropna()
    }
    assert sorted(importance_pdf["feature"]) == sorted(
        {*STANDARD_FEATURES.numeric, *indicators}
    )
    assert 150 <= importance_pdf["importance"].sum() <= 150 * 31
    shares = importance_pdf["importance"] / importance_pdf["importance"].sum()
    np.testing.assert_allclose(
        importance_pdf["importance_pct"], 100 * shares, atol=5.1e-5
    )


def test_boosting_curve(result, labelled):
    curve_pdf = result(models.boosting_curve).set_index("trees")
    assert list(curve_pdf.index) == list(range(1, 151)) and set(
        curve_pdf["test_rows"]
    ) == {math.ceil(len(labelled) / 5)}
    assert curve_pdf["train_loss"][150] < curve_pdf["train_loss"][1]
    assert list(curve_pdf.index[curve_pdf["is_best"]]) == [
        curve_pdf["test_loss"].idxmin()
    ]
    assert 0 < curve_pdf["test_loss"].min() < math.log(2)


def test_cross_validation_assigns_each_user_to_one_fold(result, labelled, bar):
    scored_pdf = result(models.cross_validate_model)
    assert_same_keys(scored_pdf, labelled)
    user_folds_pdf = scored_pdf[[USER_ID, "fold"]].drop_duplicates()
    assert user_folds_pdf[USER_ID].is_unique and set(user_folds_pdf["fold"]) == {
        1,
        2,
        3,
        4,
        5,
    }
    assert user_folds_pdf["fold"].value_counts(normalize=True).between(0.15, 0.25).all()
    assert auc(scored_pdf) > bar


def test_every_learner_outperforms_baseline(result, labelled, bar):
    benchmark_pdf = result(models.learner_benchmark)
    assert list(benchmark_pdf["learner"]) == [
        "boosted_trees",
        "random_forest",
        "logistic_regression",
    ]
    assert set(benchmark_pdf["train_rows"] + benchmark_pdf["test_rows"]) == {
        len(labelled)
    }
    assert (benchmark_pdf["auc_roc"] > bar).all() and (
        benchmark_pdf["top_10pct_rate"] > labelled[TARGET].mean()
    ).all()


def test_backtest_trains_only_on_complete_label_windows(result, labelled):
    scores_by_week = dict(
        list(result(models.out_of_time_backtest).groupby("week_start"))
    )
    cohort_dates = labelled[COHORT_DATE]
    week_starts = cohort_dates.map(lambda day: day - timedelta(day.weekday()))
    assert set(scores_by_week) == {
        start for start in week_starts if cohort_dates.min() + timedelta(7) < start
    }
    for week_start, week_pdf in scores_by_week.items():
        assert set(week_pdf["train_rows"]) == {
            (cohort_dates < week_start - timedelta(7)).sum()
        }
        assert_same_keys(week_pdf, labelled[week_starts == week_start])
        assert auc(week_pdf) > 0.65


def test_permutation_importance_finds_informative_feature(result, bar):
    importance_pdf = result(models.permutation_importance)
    assert list(importance_pdf["feature"]) == STANDARD_FEATURES.names
    assert (
        importance_pdf["base_auc"].nunique() == 1
        and importance_pdf["base_auc"][0] > bar
        and importance_pdf["auc_drop"].max() > 0.005
    )


def test_scores_correlate_with_linear_model(result, labelled, data_dir):
    cohort_pdf = pd.read_parquet(f"{data_dir}/predict_cohort.parquet")
    cohort_pdf["linear"] = brute_force.standardised_design_matrix(
        cohort_pdf, labelled
    ) @ brute_force.logistic_coefficients(labelled)
    scored_pdf = result(models.score_propensity)
    assert_same_keys(scored_pdf, cohort_pdf)
    joined_pdf = scored_pdf.merge(cohort_pdf.drop_duplicates(KEY, keep=False), on=KEY)
    assert rank_correlation(joined_pdf[SCORE], joined_pdf["linear"]) > 0.6


@pytest.mark.parametrize(
    "query, score",
    [
        (models.model_save_load, "original_score"),
        (models.model_save_load, "restored_score"),
        (models.score_new_cohort, SCORE),
        (models.daily_scoring_backfill, SCORE),
        (models.score_explanations, SCORE),
    ],
)
def test_scoring_queries_return_same_scores(result, query, score):
    expected = result(models.score_propensity).itertuples(index=False)
    assert_same_rows(
        result(query)[[*KEY, score]].itertuples(index=False), expected, tolerance=1e-12
    )


def test_deciles_are_computed_per_batch_or_per_day(result):
    assert_deciles_follow_scores(result(models.score_new_cohort))
    for _, day_pdf in result(models.daily_scoring_backfill).groupby(COHORT_DATE):
        assert_deciles_follow_scores(day_pdf)


def test_audience_from_logs_has_higher_recharge_rate_than_cohort(
    spark, result, data_dir
):
    cohort_pdf = (
        cohorts.label_future_event(spark, data_dir)
        .where(f"{COHORT_DATE} = '2026-02-15'")
        .toPandas()
    )
    audience_pdf = result(models.audience_from_logs)
    outcomes_pdf = audience_pdf.merge(cohort_pdf, on=KEY, validate="1:1")
    assert len(outcomes_pdf) == len(audience_pdf) == len(cohort_pdf) // 10 and set(
        audience_pdf["score_decile"]
    ) == {1}
    assert outcomes_pdf["recharged_7d"].mean() > cohort_pdf["recharged_7d"].mean()


def test_longer_horizons_score_higher(spark, result, data_dir):
    features_pdf = cohorts.recharge_features(spark, data_dir).toPandas()
    scored_pdf = result(models.multi_horizon_propensity)
    score_cols = ["score_7d", "score_14d", "score_30d"]
    assert_same_keys(
        scored_pdf, features_pdf[features_pdf[COHORT_DATE] > date(2026, 2, 26)]
    )
    assert (np.diff(scored_pdf[score_cols], prepend=0, append=1) >= 0).all() and (
        np.diff(scored_pdf[score_cols].mean()) > 0
    ).all()
    joined_pdf = scored_pdf.merge(features_pdf, on=KEY)
    assert all(
        rank_correlation(
            joined_pdf[name], joined_pdf["lifetime_recharge_count_before_day"]
        )
        > 0
        for name in score_cols
    )


def test_tuning_saves_model_with_best_hyperparameters(
    spark, data_dir, bar, tmp_path, result
):
    tuning_pdf = tune_trees(
        stratified_split(load_table(spark, data_dir, "train_cohort")), str(tmp_path)
    ).toPandas()
    pd.testing.assert_frame_equal(tuning_pdf, result(models.tune_hyperparameters))
    (best,) = tuning_pdf[tuning_pdf["is_best"]].itertuples()
    assert (
        len(tuning_pdf) == 6
        and best.Index == tuning_pdf["auc_roc"].idxmax()
        and best.auc_roc > bar
    )
    saved_learner = PropensityModel.load(spark, str(tmp_path)).learner
    assert (saved_learner.max_depth, saved_learner.trees) == (
        best.max_depth,
        best.trees,
    )
    assert saved_learner.learning_rate == best.learning_rate_pct / 100


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_logistic_baseline_converges_to_reference_solution(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    odds_ratios = np.exp(
        brute_force.logistic_coefficients(labelled_rows(input_dir))
    ).tolist()
    terms = [*STANDARD_FEATURES.numeric, "intercept"]
    assert_same_rows(
        models.logistic_baseline(spark, input_dir), zip(terms, odds_ratios), 1e-9
    )


def test_logistic_baseline_returns_no_rows_for_empty_input(spark, empty_dir):
    assert models.logistic_baseline(spark, empty_dir).collect() == []
