"""Queries for campaign planning and measurement."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortscore.plans.experiments import Experiment
from cohortscore.plans.offers import choose_offers, report_uplift
from cohortscore.queries.common import (
    END_SQL,
    OBSERVED_THROUGH,
    PAYMENTS_SQL,
    SCORING_DAY,
)
from cohortscore.sources.storage import new_work_dir
from cohortscore.sources.tables import RawLogs, load_table
from cohortscore.streaming.attribution import SOURCE_SCHEMAS, ContactAttributionStream

EXPERIMENT_MODEL = "amber"


def plan_campaign_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each day's top 10% of users not in an active experiment, holding out a random 20% as controls."""
    experiment = Experiment(spark, new_work_dir(spark, "experiment"), EXPERIMENT_MODEL)
    experiment.plan(load_table(spark, data_dir, "score_feed"))
    return experiment.assignments.read()


def campaign_uplift(
    spark: SparkSession, data_dir: str, observed_through: date = OBSERVED_THROUGH
) -> DataFrame:
    """Compute campaign uplift in repeat rate and spend, overall and by channel, offer and decile."""
    contacts_df, recharges_df = (
        load_table(spark, data_dir, name) for name in ("campaign_contacts", "recharges")
    )
    return report_uplift(
        contacts_df, recharges_df, new_work_dir(spark, "uplift"), observed_through
    )


CAMPAIGN_UPLIFT_SQL = f"""
WITH members AS (
    SELECT * FROM campaign_contacts
    QUALIFY row_number() OVER (PARTITION BY user_id, cohort_recharge_date ORDER BY contacted_at, contact_id) = 1),
outcomes AS (
    SELECT contact_id, is_control, coalesce(channel, 'unknown') AS channel, coalesce(offer, 'unknown') AS offer,
           coalesce(score_decile::VARCHAR, 'unknown') AS score_decile,
           (count(recharge_id) > 0)::INT AS repeats, coalesce(sum(amount), 0) AS spend
    FROM members m LEFT JOIN {PAYMENTS_SQL} p
        ON p.user_id = m.user_id AND p.cohort_recharge_date - m.cohort_recharge_date BETWEEN 1 AND 7
    WHERE is_control IS NOT NULL AND m.cohort_recharge_date + 7 <= {END_SQL}
    GROUP BY ALL)
SELECT CASE grouping(channel, offer, score_decile)
           WHEN 3 THEN 'channel' WHEN 5 THEN 'offer' WHEN 6 THEN 'score_decile' ELSE 'all' END AS dimension,
       coalesce(channel, offer, score_decile, 'all') AS value,
       count(*) FILTER (NOT is_control) AS treated_users, count(*) FILTER (is_control) AS control_users,
       avg(repeats) FILTER (NOT is_control) AS treated_rate, avg(repeats) FILTER (is_control) AS control_rate,
       treated_rate - control_rate AS uplift,
       sqrt(treated_rate * (1 - treated_rate) / treated_users + control_rate * (1 - control_rate) / control_users)
           AS standard_error,
       treated_users * (avg(spend) FILTER (NOT is_control) - avg(spend) FILTER (is_control)) AS incremental_spend
FROM outcomes GROUP BY GROUPING SETS ((), channel, offer, score_decile)
"""


def best_offer_per_user(
    spark: SparkSession, data_dir: str, scoring_day: date = SCORING_DAY
) -> DataFrame:
    """Estimate each offer's uplift for each user who paid on the scoring day, and identify their best offer."""
    logs = RawLogs.load(spark, data_dir)
    contacts_df = load_table(spark, data_dir, "campaign_contacts")
    return choose_offers(logs, contacts_df, scoring_day, new_work_dir(spark, "offers"))


def stream_contact_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream payments and campaign contacts, attributing each payment to the last contact in the prior 7 days."""
    job = ContactAttributionStream(spark, new_work_dir(spark, "attribution"))
    return job.replay_both(
        *(load_table(spark, data_dir, name) for name in SOURCE_SCHEMAS)
    )


STREAM_CONTACT_ATTRIBUTION_SQL = f"""
SELECT recharge_id, p.user_id, paid_at, amount::DOUBLE AS amount, contact_id, channel, offer
FROM {PAYMENTS_SQL} p LEFT JOIN campaign_contacts c
    ON c.user_id = p.user_id AND NOT is_control AND contacted_at BETWEEN paid_at - INTERVAL 168 HOURS AND paid_at
QUALIFY row_number() OVER (PARTITION BY recharge_id ORDER BY contacted_at DESC, contact_id DESC) = 1
"""
