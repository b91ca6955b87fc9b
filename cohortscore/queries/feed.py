"""Queries that store, join and evaluate scores from external models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortscore.operators import score_feed
from cohortscore.operators.batches import split_by_arrival
from cohortscore.operators.campaigns import select_retention_nudges
from cohortscore.operators.selection import labelled_rows
from cohortscore.plans.merges import CurrentScores
from cohortscore.queries.common import (
    CURRENT_SCORES_SQL,
    END_SQL,
    MEMBERS_SQL,
    OBSERVED_THROUGH,
    TEST_ROWS_SQL,
    auc_sql,
    has_repeat_within_sql,
    ranked_sql,
    load_stored_scores,
)
from cohortscore.schema import DATASET, MODEL_NAME, SCORE, TEST
from cohortscore.sources.storage import new_work_dir
from cohortscore.sources.tables import load_table

NUDGE_MODEL = "amber"


def upsert_current_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the score feed into the current scores table batch by batch, and return the table."""
    store = CurrentScores(spark, new_work_dir(spark, "current-scores"))
    for batch_id, batch_df in enumerate(
        split_by_arrival(load_table(spark, data_dir, "score_feed"), "scored_at")
    ):
        store.apply(batch_df, str(batch_id))
    return store.table.read()


UPSERT_CURRENT_SCORES_SQL = f"""
SELECT model_name, user_id, cohort_recharge_date, score_id, propensity_score, scored_at FROM {CURRENT_SCORES_SQL}
"""


def labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each external model's current score to the features and target of every labelled row."""
    labelled_df = labelled_rows(load_stored_scores(spark, data_dir)).drop(SCORE)
    joined_df = score_feed.with_current_scores(
        labelled_df, load_table(spark, data_dir, "score_feed")
    )
    return joined_df.select(
        MODEL_NAME, DATASET, *labelled_df.drop(DATASET).columns, SCORE
    )


LABELLED_SCORES_SQL = f"""
SELECT model_name, dataset, own.* EXCLUDE (dataset, propensity_score), delivered.propensity_score
FROM scored_cohort own JOIN {CURRENT_SCORES_SQL} delivered USING (user_id, cohort_recharge_date)
WHERE future_recharged IN (0, 1)
"""


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each external model's scores with the stored scores on the same test rows."""
    return score_feed.compare_models(
        load_stored_scores(spark, data_dir, TEST),
        load_table(spark, data_dir, "score_feed"),
    )


MODEL_COMPARISON_SQL = f"""
WITH paired AS (
    SELECT model_name, future_recharged, own.propensity_score AS own_score, delivered.propensity_score
    FROM {TEST_ROWS_SQL} own JOIN {CURRENT_SCORES_SQL} delivered USING (user_id, cohort_recharge_date))
SELECT model_name, count(*) AS row_count, challenger.auc_roc AS challenger_auc, incumbent.auc_roc AS stored_auc,
       count(*) FILTER ((own_score >= 0.5) <> (propensity_score >= 0.5)) AS class_changes
FROM paired
JOIN {auc_sql("paired", "model_name")} challenger USING (model_name)
JOIN {auc_sql("paired", "model_name", "own_score")} incumbent USING (model_name)
GROUP BY ALL
"""


def realised_decile_gains(
    spark: SparkSession, data_dir: str, observed_through: date = OBSERVED_THROUGH
) -> DataFrame:
    """Compute gains for each model's daily score deciles from observed repeat payments."""
    feed_df, recharges_df = (
        load_table(spark, data_dir, name) for name in ("score_feed", "recharges")
    )
    return score_feed.realised_decile_gains(feed_df, recharges_df, observed_through)


REALISED_DECILE_GAINS_SQL = f"""
WITH judged AS (
    SELECT model_name, user_id, cohort_recharge_date, propensity_score, {has_repeat_within_sql(7)} AS repeated
    FROM {MEMBERS_SQL} m JOIN {CURRENT_SCORES_SQL} USING (user_id, cohort_recharge_date)
    WHERE cohort_recharge_date + 7 <= {END_SQL}),
deciles AS (
    SELECT model_name, score_decile, count(*) AS users, count(*) FILTER (repeated) AS future_rechargers
    FROM {ranked_sql("judged", "model_name, cohort_recharge_date")} GROUP BY ALL)
SELECT *, future_rechargers / users AS recharge_rate,
       sum(future_rechargers) OVER (PARTITION BY model_name ORDER BY score_decile)
           / greatest(sum(future_rechargers) OVER (PARTITION BY model_name), 1) AS cumulative_capture_rate
FROM deciles
"""


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between the top 10% audiences of each pair of models, per cohort day."""
    return score_feed.audience_overlap(load_table(spark, data_dir, "score_feed"))


AUDIENCE_OVERLAP_SQL = f"""
WITH shared AS (
    SELECT cohort_recharge_date, a.model_name AS model_a, b.model_name AS model_b, count(*) OVER couple AS common_users,
           row_number() OVER (couple ORDER BY a.propensity_score DESC, user_id) AS rank_a,
           row_number() OVER (couple ORDER BY b.propensity_score DESC, user_id) AS rank_b
    FROM {CURRENT_SCORES_SQL} a JOIN {CURRENT_SCORES_SQL} b USING (user_id, cohort_recharge_date)
    WHERE a.model_name < b.model_name
    WINDOW couple AS (PARTITION BY cohort_recharge_date, a.model_name, b.model_name))
SELECT cohort_recharge_date, model_a, model_b, common_users, audience_size,
       count(*) FILTER (greatest(rank_a, rank_b) <= audience_size) AS shared_users,
       shared_users / audience_size AS overlap_rate
FROM (SELECT *, greatest(1, common_users // 10) AS audience_size FROM shared)
GROUP BY cohort_recharge_date, model_a, model_b, common_users, audience_size
"""


def retention_nudge_list(
    spark: SparkSession, data_dir: str, observed_through: date = OBSERVED_THROUGH
) -> DataFrame:
    """Select high-propensity users with no repeat payment within three days, for a nudge on day four."""
    feed_df, recharges_df, events_df = (
        load_table(spark, data_dir, name)
        for name in ("score_feed", "recharges", "app_events")
    )
    return select_retention_nudges(
        feed_df, recharges_df, events_df, NUDGE_MODEL, observed_through
    )


RETENTION_NUDGE_LIST_SQL = f"""
SELECT user_id, cohort_recharge_date, propensity_score, cohort_recharge_date + 4 AS nudge_date,
       (SELECT max(event_at::DATE) FROM app_events e
        WHERE e.user_id = m.user_id AND event_at::DATE <= m.cohort_recharge_date + 3) AS last_active_date
FROM {MEMBERS_SQL} m JOIN {CURRENT_SCORES_SQL} USING (user_id, cohort_recharge_date)
WHERE model_name = '{NUDGE_MODEL}' AND propensity_score > 0.6e0
    AND cohort_recharge_date + 3 <= {END_SQL} AND NOT {has_repeat_within_sql(3)}
"""
