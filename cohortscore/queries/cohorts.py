"""Queries that build cohorts, labels and features from the raw logs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortscore.functions.days import is_in_date_range
from cohortscore.operators import cohorts, log_features
from cohortscore.operators.serving_skew import compute_serving_skew
from cohortscore.plans.from_logs import write_prediction_file, write_training_file
from cohortscore.plans.merges import LabelStore
from cohortscore.queries.common import (
    END_SQL,
    MEMBERS_SQL,
    OBSERVED_THROUGH,
    PAYMENTS_SQL,
    SCORING_DAY,
    TRAINING_DAY,
    has_repeat_within_sql,
)
from cohortscore.schema import STANDARD_FEATURES
from cohortscore.session import run_concurrently
from cohortscore.sources.storage import new_work_dir
from cohortscore.sources.tables import RawLogs, load_table

FIRST_REFRESH_DAY = date(2026, 1, 31)


def select_cohort(
    spark: SparkSession, data_dir: str, training_day: date = TRAINING_DAY
) -> DataFrame:
    """Return the users who paid on the training day."""
    return cohorts.select_cohort(load_table(spark, data_dir, "recharges"), training_day)


SELECT_COHORT_SQL = (
    f"SELECT * FROM {MEMBERS_SQL} WHERE cohort_recharge_date = DATE '{TRAINING_DAY}'"
)


def label_future_event(
    spark: SparkSession, data_dir: str, observed_through: date = OBSERVED_THROUGH
) -> DataFrame:
    """Label each cohort row for repeat payments within 7, 14 and 30 days; null if the window is incomplete."""
    return cohorts.label_cohorts(
        load_table(spark, data_dir, "recharges"), observed_through
    )


LABEL_FUTURE_EVENT_SQL = f"""
SELECT user_id, cohort_recharge_date,
       CASE WHEN cohort_recharge_date + 7 <= {END_SQL} THEN {has_repeat_within_sql(7)} END::INT AS recharged_7d,
       CASE WHEN cohort_recharge_date + 14 <= {END_SQL} THEN {has_repeat_within_sql(14)} END::INT AS recharged_14d,
       CASE WHEN cohort_recharge_date + 30 <= {END_SQL} THEN {has_repeat_within_sql(30)} END::INT AS recharged_30d
FROM {MEMBERS_SQL} m
"""


def repeat_rate_by_day(
    spark: SparkSession, data_dir: str, observed_through: date = OBSERVED_THROUGH
) -> DataFrame:
    """Compute daily cohort sizes and repeat rates for first-time and returning payers."""
    return cohorts.repeat_rate_by_day(
        load_table(spark, data_dir, "recharges"), observed_through
    )


REPEAT_RATE_BY_DAY_SQL = f"""
SELECT cohort_recharge_date, CASE WHEN cohort_recharge_date = first_day THEN 'first' ELSE 'returning' END AS payer_type,
       count(*) AS users, avg(recharged_7d) AS repeat_rate_7d, avg(recharged_14d) AS repeat_rate_14d,
       avg(recharged_30d) AS repeat_rate_30d
FROM (SELECT *, min(cohort_recharge_date) OVER (PARTITION BY user_id) AS first_day FROM ({LABEL_FUTURE_EVENT_SQL}))
GROUP BY ALL
"""


def repeat_time_curve(
    spark: SparkSession, data_dir: str, observed_through: date = OBSERVED_THROUGH
) -> DataFrame:
    """Compute the cumulative repeat rate for days 1 to 30, to help choose a target window."""
    return cohorts.repeat_time_curve(
        load_table(spark, data_dir, "recharges"), observed_through
    )


REPEAT_TIME_CURVE_SQL = f"""
WITH gaps AS (
    SELECT *, lead(cohort_recharge_date) OVER (PARTITION BY user_id ORDER BY cohort_recharge_date)
              - cohort_recharge_date AS gap
    FROM {MEMBERS_SQL}),
daily AS (
    SELECT k::INT AS days_after, count(user_id) AS at_risk, count(*) FILTER (gap = k) AS repeaters,
           coalesce(repeaters / nullif(at_risk, 0), 0) AS daily_rate
    FROM range(1, 31) days(k) LEFT JOIN gaps ON {END_SQL} - cohort_recharge_date >= k AND coalesce(gap, 30) >= k
    GROUP BY k)
SELECT *, 1 - product(1 - daily_rate) OVER (ORDER BY days_after) AS cumulative_rate FROM daily
"""


def recharge_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute same-day, lifetime and offer features for each cohort row."""
    return log_features.recharge_features(load_table(spark, data_dir, "recharges"))


RECHARGE_FEATURES_SQL = f"""
SELECT user_id, cohort_recharge_date,
       coalesce(sum(amount) FILTER (age = 0), 0)::DOUBLE AS recharge_amount_on_day,
       count(*) FILTER (age = 0) AS recharge_count_on_day,
       (last(wallet_balance_after ORDER BY paid_at, recharge_id)
           FILTER (age = 0 AND wallet_balance_after IS NOT NULL))::DOUBLE AS wallet_balance_after_recharge,
       count(*) FILTER (age > 0) AS lifetime_recharge_count_before_day,
       coalesce(sum(amount) FILTER (age > 0), 0)::DOUBLE AS lifetime_recharge_amount_before_day,
       (count(*) FILTER (age = 0 AND coupon_code <> '') > 0)::INT AS has_used_coupon_on_day,
       (count(*) FILTER (age >= 0 AND is_promo) > 0)::INT AS has_done_promo_recharge
FROM (SELECT m.*, p.* EXCLUDE (user_id, cohort_recharge_date), m.cohort_recharge_date - p.cohort_recharge_date AS age
      FROM {MEMBERS_SQL} m JOIN {PAYMENTS_SQL} p ON p.user_id = m.user_id)
GROUP BY user_id, cohort_recharge_date
"""


def engagement_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each cohort row's sessions, app launches and notification clicks in the prior 7 days."""
    recharges_df, app_events_df = (
        load_table(spark, data_dir, name) for name in ("recharges", "app_events")
    )
    return log_features.engagement_features(recharges_df, app_events_df)


ENGAGEMENT_FEATURES_SQL = f"""
SELECT m.user_id, cohort_recharge_date,
       count(DISTINCT event_id) FILTER (event_type = 'session_start') AS sessions_last_7d,
       count(DISTINCT event_id) FILTER (event_type = 'app_launch') AS app_launches_last_7d,
       count(DISTINCT event_id) FILTER (event_type = 'notification_click') AS notifications_clicked_last_7d
FROM {MEMBERS_SQL} m
LEFT JOIN app_events e ON e.user_id = m.user_id
    AND event_at::DATE >= cohort_recharge_date - 7 AND event_at::DATE < cohort_recharge_date
GROUP BY ALL
"""


def consultation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort row's recent consultations and paid minutes, mean prior rating and free-consultation flag."""
    recharges_df, consultations_df = (
        load_table(spark, data_dir, name) for name in ("recharges", "consultations")
    )
    return log_features.consultation_features(recharges_df, consultations_df)


CONSULTATION_FEATURES_SQL = f"""
SELECT m.user_id, cohort_recharge_date,
       count(*) FILTER (started_at::DATE >= cohort_recharge_date - 7) AS consultations_last_7d,
       coalesce(sum(duration_seconds) FILTER (started_at::DATE >= cohort_recharge_date - 7 AND NOT is_free), 0) / 60
           AS paid_consult_minutes_last_7d,
       avg(rating) AS avg_consult_rating,
       (count(*) FILTER (is_free) > 0)::INT AS is_free_consultation_taken
FROM {MEMBERS_SQL} m
LEFT JOIN (SELECT DISTINCT * FROM consultations) c ON c.user_id = m.user_id AND started_at::DATE < cohort_recharge_date
GROUP BY m.user_id, cohort_recharge_date
"""


def profile_features_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort row's tenure, device, location and acquisition features as of its cohort date."""
    tables = (
        load_table(spark, data_dir, name)
        for name in ("recharges", "user_profiles", "campaigns")
    )
    return log_features.profile_features(*tables)


PROFILE_FEATURES_ASOF_SQL = f"""
SELECT m.user_id, cohort_recharge_date, cohort_recharge_date - signup_date AS days_since_signup,
       has_push_enabled::INT AS has_push_enabled, country, device_type, acquisition_source,
       coalesce(campaign_group, 'Unmapped') AS campaign_group, city_tier
FROM {MEMBERS_SQL} m
LEFT JOIN user_profiles p ON p.user_id = m.user_id AND updated_at::DATE <= cohort_recharge_date
LEFT JOIN campaigns USING (campaign_id)
QUALIFY row_number() OVER (PARTITION BY m.user_id, cohort_recharge_date ORDER BY updated_at DESC) = 1
"""


def cohort_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 21 features for every user and cohort date in the logs."""
    return log_features.build_cohort(RawLogs.load(spark, data_dir))


COHORT_FEATURES_SQL = f"""
SELECT user_id, cohort_recharge_date, {", ".join(STANDARD_FEATURES.names)}
FROM ({RECHARGE_FEATURES_SQL})
JOIN ({ENGAGEMENT_FEATURES_SQL}) USING (user_id, cohort_recharge_date)
JOIN ({CONSULTATION_FEATURES_SQL}) USING (user_id, cohort_recharge_date)
JOIN ({PROFILE_FEATURES_ASOF_SQL}) USING (user_id, cohort_recharge_date)
"""


def build_training_cohort(
    spark: SparkSession,
    data_dir: str,
    training_day: date = TRAINING_DAY,
    scoring_day: date = SCORING_DAY,
    observed_through: date = OBSERVED_THROUGH,
) -> DataFrame:
    """Write the training and prediction cohort files, and return the training cohort."""
    logs = RawLogs.load(spark, data_dir)
    output_dir = new_work_dir(spark, "cohort-files")
    train_df, _ = run_concurrently(
        spark,
        [
            lambda: write_training_file(
                logs, training_day, observed_through, f"{output_dir}/train"
            ),
            lambda: write_prediction_file(logs, scoring_day, f"{output_dir}/predict"),
        ],
    )
    return train_df


BUILD_TRAINING_COHORT_SQL = f"""
SELECT m.*, ({has_repeat_within_sql(7)})::INT AS future_recharged
FROM ({COHORT_FEATURES_SQL}) m WHERE cohort_recharge_date = DATE '{TRAINING_DAY}'
"""


def label_refresh_merge(
    spark: SparkSession, data_dir: str, observed_through: date = OBSERVED_THROUGH
) -> DataFrame:
    """Store labels as of the end of January, merge payments received later, and return the change audit."""
    recharges_df = load_table(spark, data_dir, "recharges")
    is_initial_batch = is_in_date_range("received_at", last_day=FIRST_REFRESH_DAY)
    store = LabelStore(spark, new_work_dir(spark, "labels"))
    store.refresh(recharges_df.filter(is_initial_batch), FIRST_REFRESH_DAY)
    return store.audit(
        store.refresh(recharges_df.filter(~is_initial_batch), observed_through)
    )


LABEL_REFRESH_MERGE_SQL = f"""
WITH early AS (
    SELECT DISTINCT user_id, cohort_recharge_date FROM {PAYMENTS_SQL} WHERE received_at::DATE <= '{FIRST_REFRESH_DAY}'),
first_run AS (
    SELECT *, true AS was_stored,
           CASE WHEN cohort_recharge_date + 7 <= '{FIRST_REFRESH_DAY}' THEN {has_repeat_within_sql(7, "early")} END::INT
               AS previous_label
    FROM early m)
SELECT user_id, cohort_recharge_date, previous_label, recharged_7d AS future_recharged,
       CASE WHEN was_stored IS NULL THEN 'inserted'
            WHEN previous_label IS DISTINCT FROM recharged_7d THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM ({LABEL_FUTURE_EVENT_SQL}) LEFT JOIN first_run USING (user_id, cohort_recharge_date)
"""


def serving_skew_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late-arriving data skewed nightly scoring: missed users and features that later changed."""
    return compute_serving_skew(
        *(load_table(spark, data_dir, name) for name in ("recharges", "app_events"))
    )


def _activity_sql(predicate: str) -> str:
    """Build SQL for long-format payment and engagement features, using only log rows that match ``predicate``."""
    recharge_sql = RECHARGE_FEATURES_SQL.replace(
        "ON p.user_id = m.user_id", f"ON p.user_id = m.user_id AND {predicate}"
    )
    engagement_sql = ENGAGEMENT_FEATURES_SQL.replace(
        "ON e.user_id = m.user_id", f"ON e.user_id = m.user_id AND {predicate}"
    )
    return f"""(
        FROM (FROM ({recharge_sql}) JOIN ({engagement_sql}) USING (user_id, cohort_recharge_date) WHERE recharge_count_on_day > 0)
        UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (user_id, cohort_recharge_date)))))"""


SERVING_SKEW_AUDIT_SQL = f"""
SELECT cohort_recharge_date, feature, count(served.user_id) AS served_users,
       count(*) - count(served.user_id) AS missed_users,
       count(served.user_id) FILTER (served.value IS DISTINCT FROM final.value) AS changed_users,
       avg(abs(served.value::DECIMAL(30, 2) - final.value::DECIMAL(30, 2))) AS mean_abs_gap
FROM {_activity_sql("true")} final
LEFT JOIN {_activity_sql("received_at < m.cohort_recharge_date + INTERVAL 26 HOURS")} served
    USING (user_id, cohort_recharge_date, feature)
GROUP BY ALL
"""
