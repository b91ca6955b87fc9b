"""Queries that rank stored scores and build campaign audiences."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscore.functions.scores import predicted_class
from cohortscore.operators import campaigns, ranking, selection
from cohortscore.operators.ordering import sort_with_balanced_partitions
from cohortscore.plans.publishing import (
    AUDIENCE_SCHEMA,
    export_audiences,
    export_campaign_waves,
)
from cohortscore.plans.settings import DEFAULT_TOP_PERCENT
from cohortscore.queries.common import (
    BAND_OF_SCORE_SQL,
    BANDS_SQL,
    PREDICTION_ROWS_SQL,
    SCORED_SQL,
    finite_sql,
    ranked_sql,
    load_stored_scores,
)
from cohortscore.schema import COHORT_KEY, DATASET, DECILE, PREDICT, RANK, SCORE
from cohortscore.session import run_concurrently
from cohortscore.sources.cohort_files import read_csv_with_row_numbers
from cohortscore.sources.storage import new_work_dir


def scored_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the user ID, cohort date and score columns from the prediction set."""
    return selection.select_score_columns(load_stored_scores(spark, data_dir, PREDICT))


SCORED_PROJECTION_SQL = """
SELECT user_id, cohort_recharge_date, propensity_score FROM scored_cohort WHERE dataset = 'predict'
"""


def ranked_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all scored prediction rows, sorted by descending score."""
    scored_df = selection.filter_scored_rows(scored_projection(spark, data_dir))
    return sort_with_balanced_partitions(scored_df, ranking.ranking_order(scored_df))


RANKED_SCORES_SQL = f"""
SELECT user_id, cohort_recharge_date, propensity_score FROM {PREDICTION_ROWS_SQL}
ORDER BY propensity_score DESC, user_id, cohort_recharge_date
"""


def score_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each scored prediction row a unique rank, where 1 is the highest score."""
    return ranking.rank_scores(scored_projection(spark, data_dir)).select(
        RANK, *COHORT_KEY, SCORE
    )


SCORE_RANK_SQL = f"""
SELECT score_rank, user_id, cohort_recharge_date, propensity_score FROM {ranked_sql(PREDICTION_ROWS_SQL)}
"""


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scored row's exact rank and decile within its dataset."""
    scored_df = load_stored_scores(spark, data_dir).select(DATASET, *COHORT_KEY, SCORE)
    return ranking.rank_scores(scored_df, [DATASET]).select(
        DATASET, RANK, *COHORT_KEY, SCORE, DECILE
    )


SCORE_DECILES_SQL = f"""
SELECT dataset, score_rank, user_id, cohort_recharge_date, propensity_score, score_decile
FROM {ranked_sql(SCORED_SQL, "dataset")}
"""


def top_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 10% of the prediction set by score."""
    return ranking.top_percent(scored_projection(spark, data_dir), DEFAULT_TOP_PERCENT)


TOP_PERCENT_SQL = f"""
SELECT user_id, cohort_recharge_date, propensity_score
FROM {ranked_sql(PREDICTION_ROWS_SQL)} WHERE score_rank <= greatest(1, n // 10)
"""


def score_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row with its probability band and predicted class at the 0.5 threshold."""
    return ranking.with_band_and_class(
        load_stored_scores(spark, data_dir).select(DATASET, *COHORT_KEY, SCORE)
    )


SCORE_BUCKETS_SQL = f"""
SELECT *, {BAND_OF_SCORE_SQL} AS score_bucket, (propensity_score >= 0.5)::INT AS predicted_class
FROM (SELECT dataset, user_id, cohort_recharge_date, {finite_sql("propensity_score")} AS propensity_score
      FROM scored_cohort)
"""


def threshold_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each scored prediction row as 1 if its score is at least 0.5, otherwise 0."""
    scored_df = selection.filter_scored_rows(scored_projection(spark, data_dir))
    return scored_df.withColumn("predicted_class", predicted_class(SCORE))


THRESHOLD_PREDICT_SQL = f"""
SELECT user_id, cohort_recharge_date, propensity_score, (propensity_score >= 0.5)::INT AS predicted_class
FROM {PREDICTION_ROWS_SQL}
"""


def export_ranked_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full ranking and its top 10% as CSV, and read both back with row numbers."""
    output_dir = new_work_dir(spark, "audiences")
    paths = export_audiences(
        load_stored_scores(spark, data_dir, PREDICT), output_dir, DEFAULT_TOP_PERCENT
    )

    def read_export(name: str) -> DataFrame:
        export_df = read_csv_with_row_numbers(spark, paths[name], AUDIENCE_SCHEMA)
        return export_df.select(
            F.lit(name).alias("export_name"), "record_no", *COHORT_KEY, SCORE, DECILE
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, [partial(read_export, name) for name in paths]),
    )


EXPORT_RANKED_AUDIENCE_SQL = f"""
SELECT unnest(CASE WHEN score_rank <= greatest(1, n // 10) THEN ['all_predicted_users', 'top_10pct_users']
                   ELSE ['all_predicted_users'] END) AS export_name,
       score_rank AS record_no, user_id, cohort_recharge_date, propensity_score, score_decile
FROM {ranked_sql(PREDICTION_ROWS_SQL)}
"""


def daily_campaign_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each day's top 10% of users as campaign wave 1 and the next 10% as wave 2."""
    return export_campaign_waves(
        load_stored_scores(spark, data_dir, PREDICT), new_work_dir(spark, "waves")
    )


_BEST_PER_USER_SQL = f"""(
    SELECT cohort_recharge_date, user_id, max(propensity_score) AS propensity_score
    FROM {PREDICTION_ROWS_SQL} GROUP BY ALL)"""

DAILY_CAMPAIGN_AUDIENCES_SQL = f"""
SELECT cohort_recharge_date, user_id, propensity_score, score_rank,
       CASE WHEN score_rank <= greatest(1, n // 10) THEN 1 ELSE 2 END AS wave
FROM {ranked_sql(_BEST_PER_USER_SQL, "cohort_recharge_date")} WHERE score_rank <= greatest(1, n // 5)
"""


def campaign_volume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the prediction set's volume and spend by acquisition source and score band."""
    return campaigns.build_volume_plan(load_stored_scores(spark, data_dir, PREDICT))


CAMPAIGN_VOLUME_PLAN_SQL = f"""
WITH banded AS (
    SELECT coalesce(acquisition_source, 'unknown') AS acquisition_source, {BAND_OF_SCORE_SQL} AS score_bucket,
           user_id, {finite_sql("recharge_amount_on_day")} AS amount
    FROM {PREDICTION_ROWS_SQL} WHERE score_bucket IS NOT NULL),
cells AS (
    SELECT *, unnest((SELECT list(score_bucket) FROM {BANDS_SQL})) AS score_bucket
    FROM (SELECT acquisition_source, count(*) AS source_rows FROM banded GROUP BY ALL))
SELECT acquisition_source, score_bucket, count(user_id) AS row_count, count(DISTINCT user_id) AS distinct_users,
       count(user_id) / any_value(source_rows) AS source_share, avg(amount) AS avg_amount
FROM cells LEFT JOIN banded USING (acquisition_source, score_bucket)
GROUP BY acquisition_source, score_bucket
"""
