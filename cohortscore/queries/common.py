"""Dates, inputs and SQL fragments shared by the built-in queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortscore.model.learners import QUICK_TREES
from cohortscore.model.propensity import PropensityModel, train_model
from cohortscore.operators.selection import filter_by_dataset
from cohortscore.schema import STANDARD_FEATURES
from cohortscore.sources.tables import load_table

TRAINING_DAY = date(2026, 1, 27)
SCORING_DAY = date(2026, 2, 15)
OBSERVED_THROUGH = date(2026, 2, 28)

NUMBERS = STANDARD_FEATURES.numeric
CATEGORIES = STANDARD_FEATURES.categorical


def load_stored_scores(spark: SparkSession, data_dir: str, *datasets: str) -> DataFrame:
    """Load the stored scores, optionally filtered to the given datasets."""
    scored_df = load_table(spark, data_dir, "scored_cohort")
    return filter_by_dataset(scored_df, *datasets) if datasets else scored_df


def save_quick_model(spark: SparkSession, data_dir: str, path: str) -> PropensityModel:
    """Fit the small boosted-tree model on the whole training cohort and save it."""
    model = train_model(load_table(spark, data_dir, "train_cohort"), QUICK_TREES)
    model.save(spark, path)
    return model


END_SQL = f"DATE '{OBSERVED_THROUGH}'"
PAYMENTS_SQL = "(SELECT DISTINCT *, paid_at::DATE AS cohort_recharge_date FROM recharges WHERE status = 'success')"
MEMBERS_SQL = f"(SELECT DISTINCT user_id, cohort_recharge_date FROM {PAYMENTS_SQL})"

SCORED_SQL = "(SELECT * FROM scored_cohort WHERE isfinite(propensity_score))"
EVALUABLE_SQL = f"(SELECT * FROM {SCORED_SQL} WHERE future_recharged IN (0, 1))"
TEST_ROWS_SQL = f"(SELECT * FROM {EVALUABLE_SQL} WHERE dataset = 'test')"
PREDICTION_ROWS_SQL = f"(SELECT * FROM {SCORED_SQL} WHERE dataset = 'predict')"

CURRENT_SCORES_SQL = """(
    SELECT * FROM score_feed WHERE propensity_score BETWEEN 0 AND 1
    QUALIFY row_number() OVER (
        PARTITION BY model_name, user_id, cohort_recharge_date ORDER BY scored_at DESC, score_id DESC) = 1)"""

BANDS_SQL = "(SELECT unnest(['0.00-0.20', '0.20-0.40', '0.40-0.60', '0.60-0.80', '0.80-1.00']) AS score_bucket)"
BAND_OF_SCORE_SQL = """CASE
    WHEN propensity_score < 0 THEN NULL
    WHEN propensity_score <= 0.2e0 THEN '0.00-0.20'
    WHEN propensity_score <= 0.4e0 THEN '0.20-0.40'
    WHEN propensity_score <= 0.6e0 THEN '0.40-0.60'
    WHEN propensity_score <= 0.8e0 THEN '0.60-0.80'
    WHEN propensity_score <= 1.00001e0 THEN '0.80-1.00' END"""


def has_repeat_within_sql(days: int, members_sql: str = MEMBERS_SQL) -> str:
    """Build a SQL predicate for whether the cohort row aliased ``m`` has a repeat payment within ``days`` days."""
    return f"""EXISTS (
        SELECT 1 FROM {members_sql} later WHERE later.user_id = m.user_id
        AND later.cohort_recharge_date - m.cohort_recharge_date BETWEEN 1 AND {days})"""


def ranked_sql(
    rows: str, partition_by: str = "", ties: str = "user_id, cohort_recharge_date"
) -> str:
    """Build SQL that adds ``score_rank``, the partition row count ``n`` and ``score_decile`` to ``rows``."""
    partition_clause = f"PARTITION BY {partition_by}" if partition_by else ""
    return f"""(
        SELECT *, CASE WHEN n = 1 THEN 1 ELSE greatest(1, ceil(10 * (score_rank - 1) / (n - 1))) END::INT
                      AS score_decile
        FROM (SELECT *, row_number() OVER ({partition_clause} ORDER BY propensity_score DESC, {ties}) AS score_rank,
                     count(*) OVER ({partition_clause}) AS n
              FROM {rows}))"""


def auc_sql(rows: str, group_by: str, score_col: str = "propensity_score") -> str:
    """Build SQL for class counts and AUC per group, using the Mann-Whitney sum of mid-ranks."""
    return f"""(
        SELECT {group_by},
               count(*) FILTER (future_recharged = 1) AS positives,
               count(*) FILTER (future_recharged = 0) AS negatives,
               (sum(mid_rank * future_recharged) - positives * (positives + 1) / 2)
                   / nullif(positives * negatives, 0) AS auc_roc
        FROM (SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY {score_col})
                        + (count(*) OVER (PARTITION BY {group_by}, {score_col}) - 1) / 2 AS mid_rank
              FROM {rows})
        GROUP BY {group_by})"""


def finite_sql(name: str) -> str:
    return f"CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END"


def rounded_sql(expr: str) -> str:
    return f"round_even(({expr}) * 10000, 0) / 10000"


def feature_names_sql(names: Sequence[str]) -> str:
    return f"(SELECT unnest({list(names)}) AS feature, generate_subscripts({list(names)}, 1) AS feature_no)"


def numbers_long_sql(rows: str) -> str:
    """Build SQL that unpivots numeric features into ``feature`` and ``value``; non-finite values become null."""
    values = ", ".join(map(finite_sql, NUMBERS))
    return f"(SELECT *, unnest({NUMBERS}) AS feature, unnest([{values}]) AS value FROM {rows})"


def categories_long_sql(rows: str, missing: str = "NULL") -> str:
    """Build SQL that unpivots categorical features into ``feature`` and ``value``."""
    values = ", ".join(f"coalesce({name}, {missing})" for name in CATEGORIES)
    return f"(SELECT *, unnest({CATEGORIES}) AS feature, unnest([{values}]) AS value FROM {rows})"


def common_categories_sql(rows: str) -> str:
    """Wrap ``categories_long_sql``, mapping null to 'unknown' and all but the 8 most frequent values to 'Other'."""
    return f"""(
        SELECT * REPLACE (CASE WHEN place <= 8 THEN value ELSE 'Other' END AS value)
        FROM (SELECT *, dense_rank() OVER (PARTITION BY feature ORDER BY frequency DESC, value) AS place
              FROM (SELECT *, count(*) OVER (PARTITION BY feature, value) AS frequency
                    FROM {categories_long_sql(rows, "'unknown'")})))"""
