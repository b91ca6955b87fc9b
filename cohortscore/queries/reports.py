"""Queries that compute metrics, build report tables and publish the analysis report for stored scores."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortscore.operators import metrics, profiles, reports
from cohortscore.operators.selection import labelled_rows
from cohortscore.operators.summaries import round_doubles
from cohortscore.plans.publishing import publish_report, get_report_builders
from cohortscore.queries.common import (
    BAND_OF_SCORE_SQL,
    BANDS_SQL,
    EVALUABLE_SQL,
    NUMBERS,
    PREDICTION_ROWS_SQL,
    TEST_ROWS_SQL,
    auc_sql,
    common_categories_sql,
    numbers_long_sql,
    ranked_sql,
    rounded_sql,
    load_stored_scores,
)
from cohortscore.schema import DATASET, PREDICT, TARGET, TEST, FeatureSet
from cohortscore.session import run_concurrently
from cohortscore.sources.storage import new_work_dir
from cohortscore.sources.tables import small_table

STORED_MODEL_NAME = "stored"

_SCORE_SUMMARY_SQL = f"""
    count(propensity_score) AS users, {rounded_sql("min(propensity_score)")} AS min_score,
    {rounded_sql("max(propensity_score)")} AS max_score, {rounded_sql("avg(propensity_score)")} AS avg_score"""
_BANDED_TEST_ROWS_SQL = f"(SELECT *, {BAND_OF_SCORE_SQL} AS score_bucket FROM scored_cohort WHERE dataset = 'test')"


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve for each labelled dataset."""
    return metrics.roc_auc(load_stored_scores(spark, data_dir), [DATASET])


ROC_AUC_SQL = f"SELECT * FROM {auc_sql(EVALUABLE_SQL, 'dataset')}"


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts for the test set at the 0.5 threshold."""
    return metrics.confusion_counts(load_stored_scores(spark, data_dir, TEST))


CONFUSION_COUNTS_SQL = f"""
SELECT count(*) FILTER (propensity_score >= 0.5 AND future_recharged = 1) AS true_positives,
       count(*) FILTER (propensity_score >= 0.5 AND future_recharged = 0) AS false_positives,
       count(*) FILTER (propensity_score < 0.5 AND future_recharged = 0) AS true_negatives,
       count(*) FILTER (propensity_score < 0.5 AND future_recharged = 1) AS false_negatives
FROM {TEST_ROWS_SQL}
"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 for the test set at the 0.5 threshold."""
    return round_doubles(
        metrics.classification_metrics(load_stored_scores(spark, data_dir, TEST))
    )


CLASSIFICATION_METRICS_SQL = f"""
SELECT {rounded_sql("(tp + tn) / greatest(tp + fp + tn + fn, 1)")} AS accuracy_at_0_50,
       {rounded_sql("tp / greatest(tp + fp, 1)")} AS precision_at_0_50,
       {rounded_sql("tp / greatest(tp + fn, 1)")} AS recall_at_0_50,
       {rounded_sql("2 * tp / greatest(2 * tp + fp + fn, 1)")} AS f1_at_0_50
FROM ({CONFUSION_COUNTS_SQL}) counts(tp, fp, tn, fn)
"""


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of dataset sizes and test set AUC, classification metrics and confusion counts."""
    return round_doubles(
        reports.model_metrics(load_stored_scores(spark, data_dir), STORED_MODEL_NAME)
    )


MODEL_METRICS_SQL = f"""
SELECT '{STORED_MODEL_NAME}' AS model,
       (SELECT count(*) FROM {EVALUABLE_SQL} WHERE dataset = 'train') AS train_rows,
       (SELECT count(*) FROM {TEST_ROWS_SQL}) AS test_rows,
       (SELECT count(*) FROM {PREDICTION_ROWS_SQL}) AS prediction_rows,
       (SELECT {rounded_sql("auc_roc")} FROM {auc_sql(TEST_ROWS_SQL, "dataset")}) AS auc_roc,
       *
FROM ({CLASSIFICATION_METRICS_SQL}) POSITIONAL JOIN ({CONFUSION_COUNTS_SQL})
"""


def percentile_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the decile table for the train, test and prediction sets, with recharge and capture rates."""
    return round_doubles(
        reports.percentile_distribution(load_stored_scores(spark, data_dir))
    )


_REPORTABLE_SQL = f"""(
    SELECT * FROM {EVALUABLE_SQL} WHERE dataset IN ('train', 'test')
    UNION ALL SELECT * REPLACE (NULL AS future_recharged) FROM {PREDICTION_ROWS_SQL})"""

PERCENTILE_DISTRIBUTION_SQL = f"""
WITH deciles AS (
    SELECT dataset, score_decile, {_SCORE_SUMMARY_SQL}, sum(future_recharged)::BIGINT AS future_rechargers
    FROM {ranked_sql(_REPORTABLE_SQL, "dataset", "user_id, cohort_recharge_date, future_recharged")}
    GROUP BY dataset, score_decile),
captured AS (
    SELECT *, future_rechargers / greatest(sum(future_rechargers) OVER (PARTITION BY dataset), 1) AS share FROM deciles)
SELECT * EXCLUDE (share), {rounded_sql("future_rechargers / users")} AS recharge_rate,
       {rounded_sql("share")} AS capture_rate,
       {rounded_sql("sum(share) OVER (PARTITION BY dataset ORDER BY score_decile)")} AS cumulative_capture_rate
FROM captured
"""


def decile_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user count and score range per decile for the unlabelled prediction set."""
    return round_doubles(
        reports.decile_distribution(
            load_stored_scores(spark, data_dir, PREDICT).drop(TARGET), [DATASET]
        )
    )


DECILE_DISTRIBUTION_SQL = f"""
SELECT dataset, score_decile, users, min_score, max_score, avg_score
FROM ({PERCENTILE_DISTRIBUTION_SQL}) WHERE dataset = 'predict'
"""


def _test_decile_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.decile_distribution(
        labelled_rows(load_stored_scores(spark, data_dir, TEST)), [DATASET]
    )


def decile_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repeat recharger count and recharge rate per decile for the test set."""
    return round_doubles(_test_decile_distribution(spark, data_dir))


DECILE_RESPONSE_SQL = f"""
SELECT * EXCLUDE (capture_rate, cumulative_capture_rate) FROM ({PERCENTILE_DISTRIBUTION_SQL}) WHERE dataset = 'test'
"""


def decile_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the test set gains table, with the share of repeat rechargers captured by each decile."""
    return round_doubles(
        reports.with_capture_rates(
            _test_decile_distribution(spark, data_dir), [DATASET]
        )
    )


DECILE_CAPTURE_SQL = (
    f"SELECT * FROM ({PERCENTILE_DISTRIBUTION_SQL}) WHERE dataset = 'test'"
)


def bucket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the prediction set in five score buckets for campaign volume planning."""
    return round_doubles(
        reports.bucket_summary(load_stored_scores(spark, data_dir, PREDICT))
    )


BUCKET_SUMMARY_SQL = f"""
SELECT score_bucket, {_SCORE_SUMMARY_SQL}
FROM {BANDS_SQL} LEFT JOIN {PREDICTION_ROWS_SQL} ON score_bucket = {BAND_OF_SCORE_SQL}
GROUP BY score_bucket
"""


def bucket_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the test set in five score buckets, with the observed recharge rate for each."""
    return round_doubles(
        reports.bucket_response(load_stored_scores(spark, data_dir, TEST))
    )


BUCKET_RESPONSE_SQL = f"""
SELECT score_bucket, {_SCORE_SUMMARY_SQL}, count(*) FILTER (future_recharged = 1) AS future_rechargers,
       {rounded_sql("sum(future_recharged) / count(*)")} AS recharge_rate
FROM {BANDS_SQL} LEFT JOIN {TEST_ROWS_SQL} ON score_bucket = {BAND_OF_SCORE_SQL}
GROUP BY score_bucket
"""


def numeric_bucket_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each numeric feature per score bucket in the test set."""
    test_df = load_stored_scores(spark, data_dir, TEST)
    return round_doubles(
        profiles.numeric_bucket_profile(
            test_df, FeatureSet.of_scored(test_df.schema).numeric
        )
    )


NUMERIC_BUCKET_PROFILE_SQL = f"""
SELECT feature, 'numeric' AS feature_type, score_bucket, 'mean' AS value, {rounded_sql("avg(numbers.value)")} AS metric
FROM (SELECT score_bucket, unnest({NUMBERS}) AS feature FROM {BANDS_SQL})
LEFT JOIN {numbers_long_sql(_BANDED_TEST_ROWS_SQL)} numbers USING (feature, score_bucket)
GROUP BY feature, score_bucket
"""


def categorical_bucket_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each categorical feature per non-empty score bucket in the test set."""
    test_df = load_stored_scores(spark, data_dir, TEST)
    return round_doubles(
        profiles.categorical_bucket_profile(
            test_df, FeatureSet.of_scored(test_df.schema).categorical
        )
    )


CATEGORICAL_BUCKET_PROFILE_SQL = f"""
WITH counts AS (
    SELECT feature, score_bucket, value, count(*) AS n
    FROM {common_categories_sql(_BANDED_TEST_ROWS_SQL)} WHERE score_bucket IS NOT NULL GROUP BY ALL)
SELECT feature, 'categorical' AS feature_type, score_bucket, value,
       {rounded_sql("coalesce(n, 0) / band_rows")} AS metric
FROM (SELECT feature, score_bucket, sum(n) AS band_rows FROM counts GROUP BY ALL)
JOIN (SELECT DISTINCT feature, value FROM counts) USING (feature)
LEFT JOIN counts USING (feature, score_bucket, value)
"""


def feature_bucket_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw test set features by score bucket, with numeric means and category distributions."""
    test_df = load_stored_scores(spark, data_dir, TEST)
    return round_doubles(
        profiles.feature_bucket_report(test_df, FeatureSet.of_scored(test_df.schema))
    )


FEATURE_BUCKET_REPORT_SQL = (
    f"({NUMERIC_BUCKET_PROFILE_SQL}) UNION ALL ({CATEGORICAL_BUCKET_PROFILE_SQL})"
)


def write_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report from stored scores without retraining and return each written table's row and column counts."""
    report_dir = new_work_dir(spark, "report")
    builders = get_report_builders(
        load_stored_scores(spark, data_dir), STORED_MODEL_NAME
    )
    publish_report(spark, builders, report_dir)

    def get_table_stats(name: str) -> tuple[str, int, int]:
        table_df = spark.read.parquet(f"{report_dir}/{name}")
        return name, table_df.count(), len(table_df.columns)

    table_stats = run_concurrently(
        spark, [partial(get_table_stats, name) for name in builders]
    )
    return small_table(
        spark, table_stats, "table_name string, row_count bigint, column_count int"
    )
