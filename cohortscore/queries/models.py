"""Model training, scoring, explanation and selection."""

from __future__ import annotations

import json
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortscore.model import importance, validation
from cohortscore.model.baseline import compute_odds_ratios
from cohortscore.model.explanations import explain_scores
from cohortscore.model.learners import (
    PRODUCTION_TREES,
    QUICK_TREES,
    LogisticRegression,
    RandomForest,
)
from cohortscore.model.propensity import PropensityModel, train_model
from cohortscore.operators.selection import filter_by_dataset, select_score_columns
from cohortscore.operators.splitting import FOLD, stratified_split
from cohortscore.operators.summaries import round_doubles
from cohortscore.plans import from_deliveries
from cohortscore.plans.from_logs import build_audience, score_horizons
from cohortscore.plans.promotion import ModelStore
from cohortscore.plans.publishing import AUDIENCE_SCHEMA, DAY_FOLDER, top_export_name
from cohortscore.plans.scoring import score_cohort, score_pending_days
from cohortscore.plans.settings import DEFAULT_TOP_PERCENT
from cohortscore.plans.training import run_training
from cohortscore.plans.tuning import compare_learners, tune_trees
from cohortscore.queries.common import SCORING_DAY, TRAINING_DAY, save_quick_model
from cohortscore.schema import COHORT_KEY, DATASET, SCORE, TARGET, TEST, FeatureSet
from cohortscore.sources.cohort_files import read_written_csv
from cohortscore.sources.storage import qualify_path, new_work_dir, write_text
from cohortscore.sources.tables import RawLogs, load_table, small_table, table_path


def _load_training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return stratified_split(load_table(spark, data_dir, "train_cohort"))


def train_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full training job from a settings file, and return its one-row model summary."""
    settings_path = f"{new_work_dir(spark, 'training')}/settings.json"
    paths = {
        "train_file": qualify_path(spark, table_path(data_dir, "train_cohort")),
        "predict_file": qualify_path(spark, table_path(data_dir, "predict_cohort")),
        "output_dir": "outputs",
        "model_dir": "models",
    }
    write_text(spark, settings_path, json.dumps({"paths": paths}))
    return run_training(spark, settings_path)


def train_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the production model on 80% of the labelled rows, and score both the training and test sets."""
    split_df = _load_training_split(spark, data_dir)
    return (
        validation.train_on_split(split_df, PRODUCTION_TREES)
        .score(split_df)
        .select(DATASET, *COHORT_KEY, TARGET, SCORE)
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the production model on all labelled rows, and return each encoded feature's split-count importance."""
    model_path = new_work_dir(spark, "model")
    train_model(load_table(spark, data_dir, "train_cohort"), PRODUCTION_TREES).save(
        spark, model_path
    )
    return round_doubles(importance.split_importance(spark, model_path))


def boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's training and held-out loss per boosting round, to choose the number of trees."""
    return validation.compute_boosting_loss_curve(
        _load_training_split(spark, data_dir), PRODUCTION_TREES
    )


def score_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a new model and predict the repeat payment probability for each row of the prediction cohort."""
    model = train_model(load_table(spark, data_dir, "train_cohort"), QUICK_TREES)
    return select_score_columns(
        model.score(load_table(spark, data_dir, "predict_cohort"))
    )


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the prediction cohort with a model before and after a save/load round trip."""
    model_path = new_work_dir(spark, "model")
    original_model = save_quick_model(spark, data_dir, model_path)
    scored_df = original_model.score(
        load_table(spark, data_dir, "predict_cohort"), "original_score"
    )
    scored_df = PropensityModel.load(spark, model_path).score(
        scored_df, "restored_score"
    )
    return scored_df.select(*COHORT_KEY, "original_score", "restored_score")


def score_new_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job on the prediction cohort with a saved model, and read its output back."""
    work_dir = new_work_dir(spark, "scoring")
    save_quick_model(spark, data_dir, f"{work_dir}/model")
    score_cohort(
        spark,
        f"{work_dir}/model",
        table_path(data_dir, "predict_cohort"),
        f"{work_dir}/scored",
    )
    return read_written_csv(spark, f"{work_dir}/scored", AUDIENCE_SCHEMA)


def daily_scoring_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily scores for the prediction cohort with a partial run, then a second run that resumes it."""
    work_dir = new_work_dir(spark, "backfill")
    paths = (
        f"{work_dir}/model",
        table_path(data_dir, "predict_cohort"),
        f"{work_dir}/scored",
    )
    save_quick_model(spark, data_dir, f"{work_dir}/model")
    scored_days = score_pending_days(spark, *paths, max_days=3) + score_pending_days(
        spark, *paths
    )
    if not scored_days:
        return small_table(spark, [], AUDIENCE_SCHEMA)
    return read_written_csv(spark, f"{work_dir}/scored", AUDIENCE_SCHEMA).drop(
        DAY_FOLDER
    )


def score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each prediction row's score into additive contributions from the raw features."""
    model_path = new_work_dir(spark, "model")
    save_quick_model(spark, data_dir, model_path)
    return explain_scores(
        spark, model_path, load_table(spark, data_dir, "predict_cohort")
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in held-out AUC when each raw feature is permuted."""
    split_df = _load_training_split(spark, data_dir)
    return importance.permutation_importance(
        validation.train_on_split(split_df, QUICK_TREES),
        filter_by_dataset(split_df, TEST),
    )


def audience_from_logs(
    spark: SparkSession,
    data_dir: str,
    training_day: date = TRAINING_DAY,
    scoring_day: date = SCORING_DAY,
) -> DataFrame:
    """Build the scoring day's top 10% audience from the raw logs, and read the export back."""
    logs = RawLogs.load(spark, data_dir)
    work_dir = new_work_dir(spark, "audience")
    export_paths = build_audience(
        logs, training_day, scoring_day, work_dir, learner=QUICK_TREES
    )
    return read_written_csv(
        spark, export_paths[top_export_name(DEFAULT_TOP_PERCENT)], AUDIENCE_SCHEMA
    )


def audiences_from_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the delivered training files, and rank the valid rows of each delivered prediction file."""
    lines_df = load_table(spark, data_dir, "cohort_csv_lines")
    work_dir = new_work_dir(spark, "delivered-audiences")
    return from_deliveries.audiences_from_deliveries(
        lines_df, work_dir, learner=QUICK_TREES
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain weekly, promote a new model only if it outperforms the serving model, and return the run history."""
    store = ModelStore(spark, new_work_dir(spark, "model-store"))
    store.retrain(load_table(spark, data_dir, "train_cohort"), QUICK_TREES)
    return store.history()


def multi_horizon_propensity(
    spark: SparkSession, data_dir: str, training_day: date = TRAINING_DAY
) -> DataFrame:
    """Train on the raw logs and predict 7-, 14- and 30-day repeat payment probabilities for the latest cohorts."""
    return score_horizons(
        RawLogs.load(spark, data_dir), training_day, learner=QUICK_TREES
    )


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's odds ratio for repeat payment, using logistic regression."""
    train_df = load_table(spark, data_dir, "train_cohort")
    return compute_odds_ratios(train_df, FeatureSet.of(train_df.schema).numeric)


def cross_validate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an out-of-fold score for every labelled row, with folds grouped by user to prevent leakage."""
    scored_df = validation.score_out_of_fold(
        load_table(spark, data_dir, "train_cohort"), QUICK_TREES
    )
    return scored_df.select(*COHORT_KEY, TARGET, FOLD, SCORE)


def out_of_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each week's labelled rows with a model trained only on outcome windows closed by that week's Monday."""
    scored_df = validation.run_weekly_backtest(
        load_table(spark, data_dir, "train_cohort"), QUICK_TREES
    )
    return scored_df.select("week_start", "train_rows", *COHORT_KEY, TARGET, SCORE)


def tune_hyperparameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate held-out AUC for each tree depth and learning rate, and save the best model with its settings."""
    return tune_trees(
        _load_training_split(spark, data_dir), new_work_dir(spark, "tuned-model")
    )


def learner_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark boosted trees, random forest and logistic regression on the same split and feature encoding."""
    return compare_learners(
        _load_training_split(spark, data_dir),
        [QUICK_TREES, RandomForest(), LogisticRegression()],
    )
