"""Diagnostics for stored scores: operating points, segment performance, calibration, drift and data leakage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortscore.model.calibration import build_calibration_table, forecast_repeaters
from cohortscore.operators import drift, metrics, monitoring, profiles
from cohortscore.operators.selection import filter_by_dataset
from cohortscore.queries.common import (
    CATEGORIES,
    NUMBERS,
    PREDICTION_ROWS_SQL,
    SCORED_SQL,
    TEST_ROWS_SQL,
    auc_sql,
    categories_long_sql,
    feature_names_sql,
    numbers_long_sql,
    ranked_sql,
    load_stored_scores,
)
from cohortscore.schema import COHORT_DATE, DATASET, PREDICT, TEST, FeatureSet
from cohortscore.sources.tables import load_table

_PSI_SQL = "sum((greatest(q, 1e-4) - greatest(p, 1e-4)) * ln(greatest(q, 1e-4) / greatest(p, 1e-4)))"


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test set's confusion matrix, precision, recall and F1 at each threshold from 0 to 1."""
    return metrics.threshold_sweep(load_stored_scores(spark, data_dir, TEST))


THRESHOLD_SWEEP_SQL = f"""
WITH rates AS (
    SELECT pct::INT AS threshold_pct,
           count(*) FILTER (propensity_score >= pct / 100 AND future_recharged = 1) AS true_positives,
           count(*) FILTER (propensity_score >= pct / 100 AND future_recharged = 0) AS false_positives,
           count(*) FILTER (propensity_score < pct / 100 AND future_recharged = 0) AS true_negatives,
           count(*) FILTER (propensity_score < pct / 100 AND future_recharged = 1) AS false_negatives,
           true_positives / greatest(true_positives + false_positives, 1) AS precision_rate,
           true_positives / greatest(true_positives + false_negatives, 1) AS recall_rate,
           2 * true_positives / greatest(2 * true_positives + false_positives + false_negatives, 1) AS f1
    FROM range(101) thresholds(pct) LEFT JOIN {TEST_ROWS_SQL} ON true
    GROUP BY pct)
SELECT *, row_number() OVER (ORDER BY f1 DESC, threshold_pct) = 1 AS is_best FROM rates
"""


def audience_size_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recharge rate, capture rate and lift for the test set's top 1% to 100%, to choose the export size."""
    return metrics.lift_by_audience_size(load_stored_scores(spark, data_dir, TEST))


AUDIENCE_SIZE_LIFT_SQL = f"""
WITH ranked AS (
    SELECT *, sum(future_recharged) OVER () AS positives
    FROM {ranked_sql(TEST_ROWS_SQL, ties="user_id, cohort_recharge_date, future_recharged")})
SELECT pct::INT AS top_pct, count(*) AS users, min(propensity_score) AS cutoff_score,
       sum(future_recharged)::BIGINT AS future_rechargers, future_rechargers / users AS recharge_rate,
       future_rechargers / greatest(positives, 1) AS capture_rate, recharge_rate / nullif(positives / n, 0) AS lift
FROM range(1, 101) sizes(pct) JOIN ranked ON score_rank <= greatest(1, n * pct // 100)
GROUP BY pct, positives, n
"""


def high_low_score_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare numeric features between the prediction set's highest and lowest score bands."""
    prediction_df = load_stored_scores(spark, data_dir, PREDICT)
    return profiles.high_low_contrast(
        prediction_df, FeatureSet.of_scored(prediction_df.schema).numeric
    )


HIGH_LOW_SCORE_CONTRAST_SQL = f"""
SELECT feature, count(high) AS high_count, count(low) AS low_count, avg(high) AS high_mean, avg(low) AS low_mean,
       median(high) AS high_median, median(low) AS low_median,
       (high_mean - low_mean) / nullif(sqrt((var_samp(high) + var_samp(low)) / 2), 0) AS standardized_gap
FROM {feature_names_sql(NUMBERS)}
LEFT JOIN (SELECT feature, CASE WHEN propensity_score > 0.8e0 AND propensity_score <= 1.00001e0 THEN value END AS high,
                  CASE WHEN propensity_score BETWEEN 0 AND 0.2e0 THEN value END AS low
           FROM {numbers_long_sql(PREDICTION_ROWS_SQL)}) USING (feature)
GROUP BY feature
"""


def auc_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test AUC with a 95% confidence interval, to distinguish real performance changes from noise."""
    return metrics.auc_confidence_interval(load_stored_scores(spark, data_dir, TEST))


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each test score to a calibrated recharge rate, preserving score order."""
    return build_calibration_table(load_stored_scores(spark, data_dir, TEST))


def repeater_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast repeaters per prediction day and decile, using the rates observed in the test set."""
    scored_df = load_stored_scores(spark, data_dir)
    return forecast_repeaters(
        filter_by_dataset(scored_df, TEST), filter_by_dataset(scored_df, PREDICT)
    )


def daily_model_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row count, invalid scores, mean score vs. actual rate, Brier score and AUC per dataset and day."""
    return monitoring.monitor_scores(
        load_stored_scores(spark, data_dir), [DATASET, COHORT_DATE]
    )


DAILY_MODEL_MONITORING_SQL = f"""
WITH marked AS (
    SELECT *, coalesce(propensity_score BETWEEN 0 AND 1, false) AS sound,
           sound AND future_recharged IN (0, 1) AS labelled
    FROM scored_cohort)
SELECT dataset, cohort_recharge_date, count(*) AS row_count, count(*) FILTER (NOT sound) AS bad_scores,
       avg(propensity_score) FILTER (sound) AS avg_score, count(*) FILTER (labelled) AS labelled_rows,
       avg(future_recharged) FILTER (labelled) AS recharge_rate,
       avg((propensity_score - future_recharged) ** 2) FILTER (labelled) AS brier_score, any_value(auc_roc) AS auc_roc
FROM marked
LEFT JOIN {auc_sql("(FROM marked WHERE labelled)", "dataset, cohort_recharge_date")}
    USING (dataset, cohort_recharge_date)
GROUP BY dataset, cohort_recharge_date
"""


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate test set performance by country, device, source, campaign group and city tier."""
    test_df = load_stored_scores(spark, data_dir, TEST)
    return monitoring.segment_performance(
        test_df, FeatureSet.of_scored(test_df.schema).categorical
    )


SEGMENT_PERFORMANCE_SQL = f"""
WITH segments AS (FROM {categories_long_sql(TEST_ROWS_SQL, "'unknown'")})
SELECT feature, value, count(*) AS users, positives,
       coalesce(avg(future_recharged) FILTER (propensity_score >= 0.5), 0) AS precision_at_0_50,
       coalesce(avg((propensity_score >= 0.5)::INT) FILTER (future_recharged = 1), 0) AS recall_at_0_50, auc_roc
FROM segments JOIN {auc_sql("segments", "feature, value")} USING (feature, value)
GROUP BY feature, value, positives, auc_roc
"""


def feature_signal_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numeric features by the distance of their univariate AUC from 0.5."""
    train_df = load_table(spark, data_dir, "train_cohort")
    return metrics.feature_signal_ranking(
        train_df, FeatureSet.of(train_df.schema).numeric
    )


FEATURE_SIGNAL_RANKING_SQL = f"""
WITH usable AS (FROM {numbers_long_sql("train_cohort")} WHERE future_recharged IN (0, 1) AND value IS NOT NULL)
SELECT feature, coalesce(positives, 0) AS positives, coalesce(negatives, 0) AS negatives, auc_roc,
       row_number() OVER (ORDER BY abs(auc_roc - 0.5) DESC NULLS LAST, feature)::INT AS signal_rank
FROM {feature_names_sql(NUMBERS)} LEFT JOIN {auc_sql("usable", "feature", "value")} USING (feature)
"""


def split_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit train/test leakage by counting, per day, the test rows whose user is also in the training set."""
    return monitoring.audit_split_leakage(load_stored_scores(spark, data_dir))


SPLIT_LEAKAGE_AUDIT_SQL = """
WITH tested AS (SELECT *, row_number() OVER () AS row_id FROM scored_cohort WHERE dataset = 'test'),
trained AS (SELECT DISTINCT user_id, cohort_recharge_date AS train_day FROM scored_cohort WHERE dataset = 'train')
SELECT cohort_recharge_date, count(DISTINCT row_id) AS test_rows,
       count(DISTINCT row_id) FILTER (train_day IS NOT NULL) AS same_user_rows,
       count(DISTINCT row_id) FILTER (train_day = cohort_recharge_date) AS same_key_rows,
       count(DISTINCT row_id) FILTER (train_day - cohort_recharge_date BETWEEN 1 AND 7) AS window_rows
FROM tested LEFT JOIN trained USING (user_id)
GROUP BY cohort_recharge_date
"""


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each prediction day's score drift (PSI and KS distance) against the test set."""
    scored_df = load_stored_scores(spark, data_dir)
    return drift.score_drift(
        filter_by_dataset(scored_df, TEST),
        filter_by_dataset(scored_df, PREDICT),
        [COHORT_DATE],
    )


SCORE_DRIFT_SQL = f"""
WITH baseline AS (
    SELECT propensity_score AS score, row_number() OVER (ORDER BY propensity_score) AS place, count(*) OVER () AS n
    FROM {SCORED_SQL} WHERE dataset = 'test'),
cuts AS (SELECT score AS cut FROM baseline JOIN range(1, 10) deciles(k) ON place = ceil(k * n / 10)),
days AS (SELECT cohort_recharge_date, count(*) AS row_count FROM {PREDICTION_ROWS_SQL} GROUP BY ALL),
masses AS (
    SELECT cohort_recharge_date, score, 1 / n AS p, 0 AS q FROM days JOIN baseline ON true
    UNION ALL
    SELECT cohort_recharge_date, propensity_score, 0, 1 / row_count
    FROM {PREDICTION_ROWS_SQL} JOIN days USING (cohort_recharge_date) WHERE EXISTS (FROM baseline)),
bins AS (
    SELECT cohort_recharge_date, sum(p) AS p, sum(q) AS q, max(gap) AS gap
    FROM (SELECT *, (SELECT count(*) FROM cuts WHERE cut < score) AS bin,
                 abs(sum(p - q) OVER (PARTITION BY cohort_recharge_date ORDER BY score)) AS gap
          FROM masses)
    GROUP BY cohort_recharge_date, bin)
SELECT * FROM days
LEFT JOIN (SELECT cohort_recharge_date, {_PSI_SQL} AS psi, max(gap) AS ks_distance FROM bins GROUP BY ALL)
    USING (cohort_recharge_date)
"""


def cohort_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift (PSI) between the training and prediction cohorts."""
    train_df, prediction_df = (
        load_table(spark, data_dir, name) for name in ("train_cohort", "predict_cohort")
    )
    return drift.feature_drift(train_df, prediction_df, FeatureSet.of(train_df.schema))


COHORT_FEATURE_DRIFT_SQL = f"""
WITH masses AS (
    SELECT *, 1 / count(*) OVER () AS p, 0 AS q FROM train_cohort
    UNION ALL BY NAME SELECT *, 0 AS p, 1 / count(*) OVER () AS q FROM predict_cohort),
cuts AS (
    SELECT feature, list(value) AS cut_list
    FROM (SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) AS place,
                 count(*) OVER (PARTITION BY feature) AS n
          FROM {numbers_long_sql("train_cohort")} WHERE value IS NOT NULL)
    JOIN range(1, 10) deciles(k) ON place = ceil(k * n / 10)
    GROUP BY feature),
bins AS (
    SELECT feature, sum(p) AS p, sum(q) AS q FROM {numbers_long_sql("masses")} LEFT JOIN cuts USING (feature)
    GROUP BY feature, value IS NULL, len([cut FOR cut IN cut_list IF cut < value])
    UNION ALL SELECT feature, sum(p), sum(q) FROM {categories_long_sql("masses")} GROUP BY feature, value)
SELECT feature, CASE WHEN feature IN {CATEGORIES} THEN 'categorical' ELSE 'numeric' END AS feature_type,
       CASE WHEN sum(p) > 0 AND sum(q) > 0 THEN {_PSI_SQL} END AS psi
FROM {feature_names_sql(NUMBERS + CATEGORIES)} LEFT JOIN bins USING (feature)
GROUP BY feature
"""
