"""Queries that run each streaming job by replaying a stored table in several batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortscore.queries.common import (
    BAND_OF_SCORE_SQL,
    CURRENT_SCORES_SQL,
    END_SQL,
    MEMBERS_SQL,
    OBSERVED_THROUGH,
    PAYMENTS_SQL,
    save_quick_model,
)
from cohortscore.schema import COHORT_DATE
from cohortscore.sources.storage import new_work_dir
from cohortscore.sources.tables import load_table
from cohortscore.streaming.features import CurrentProfileStream, EngagementStream
from cohortscore.streaming.payments import DailyCohortStream, RepeatLabelStream
from cohortscore.streaming.scores import BucketVolumeStream, ScoringStream


def stream_daily_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily cohorts and their same-day recharge totals as payments arrive."""
    job = DailyCohortStream(spark, new_work_dir(spark, "daily-cohort"))
    return job.replay(load_table(spark, data_dir, "recharges"), "received_at")


STREAM_DAILY_COHORT_SQL = f"""
SELECT user_id, cohort_recharge_date, count(*) AS recharge_count_on_day,
       coalesce(sum(amount), 0)::DOUBLE AS recharge_amount_on_day
FROM {PAYMENTS_SQL} GROUP BY ALL
"""


def stream_repeat_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and update seven-day training labels as payments arrive."""
    job = RepeatLabelStream(
        spark, new_work_dir(spark, "repeat-labels"), OBSERVED_THROUGH
    )
    return job.replay(load_table(spark, data_dir, "recharges"), "received_at")


STREAM_REPEAT_LABELS_SQL = f"""
SELECT m.user_id, m.cohort_recharge_date, (count(later.user_id) > 0)::INT AS future_recharged,
       min(later.cohort_recharge_date) AS next_recharge_date
FROM {MEMBERS_SQL} m
LEFT JOIN {MEMBERS_SQL} later ON later.user_id = m.user_id
    AND later.cohort_recharge_date > m.cohort_recharge_date AND later.cohort_recharge_date <= m.cohort_recharge_date + 7
WHERE m.cohort_recharge_date + 7 <= {END_SQL}
GROUP BY ALL
"""


def stream_engagement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the event stream into daily engagement counts per user, dropping events past the allowed lateness."""
    job = EngagementStream(spark, new_work_dir(spark, "engagement"))
    return job.replay(load_table(spark, data_dir, "app_events"), "received_at")


STREAM_ENGAGEMENT_COUNTS_SQL = """
SELECT user_id, event_at::DATE AS activity_date,
       count(DISTINCT event_id) FILTER (event_type = 'session_start') AS sessions,
       count(DISTINCT event_id) FILTER (event_type = 'app_launch') AS app_launches,
       count(DISTINCT event_id) FILTER (event_type = 'notification_click') AS notifications_clicked
FROM app_events
WHERE user_id IS NOT NULL AND event_type IN ('session_start', 'app_launch', 'notification_click')
    AND received_at <= event_at + INTERVAL 72 HOURS
GROUP BY ALL
"""


def stream_current_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each user's latest device and acquisition features as profile updates arrive."""
    job = CurrentProfileStream(
        spark, new_work_dir(spark, "profiles"), load_table(spark, data_dir, "campaigns")
    )
    return job.replay(load_table(spark, data_dir, "user_profiles"), "updated_at")


STREAM_CURRENT_PROFILES_SQL = """
SELECT user_id, updated_at, signup_date, has_push_enabled::INT AS has_push_enabled, country, device_type,
       acquisition_source, coalesce(campaign_group, 'Unmapped') AS campaign_group, city_tier
FROM user_profiles LEFT JOIN campaigns USING (campaign_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) = 1
"""


def stream_bucket_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update campaign volumes per model, cohort date and score bucket as new and revised scores arrive."""
    job = BucketVolumeStream(spark, new_work_dir(spark, "bucket-volumes"))
    return job.replay(load_table(spark, data_dir, "score_feed"), "scored_at")


STREAM_BUCKET_VOLUMES_SQL = f"""
SELECT model_name, cohort_recharge_date, {BAND_OF_SCORE_SQL} AS score_bucket, count(*) AS users,
       avg(propensity_score) AS avg_score
FROM {CURRENT_SCORES_SQL} GROUP BY ALL
"""


def stream_score_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the prediction cohort with a saved model as input files arrive."""
    work_dir = new_work_dir(spark, "stream-scoring")
    save_quick_model(spark, data_dir, f"{work_dir}/model")
    job = ScoringStream(spark, work_dir, f"{work_dir}/model")
    return job.replay(load_table(spark, data_dir, "predict_cohort"), COHORT_DATE)
