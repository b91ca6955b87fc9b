"""Low-cost approximations with known error bounds, for cohorts too large to sort for every check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortscore.operators import sketches
from cohortscore.operators.selection import select_score_columns
from cohortscore.plans.settings import DEFAULT_TOP_PERCENT
from cohortscore.queries.common import load_stored_scores
from cohortscore.schema import DATASET, PREDICT, FeatureSet
from cohortscore.sources.tables import load_table


def approx_decile_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each dataset's nine decile cutoff scores, with a rank error of at most 0.025% of its rows."""
    return sketches.estimate_decile_cutoffs(
        load_stored_scores(spark, data_dir), [DATASET]
    )


def approx_top_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select approximately the top 10% of the prediction set using a single score cutoff."""
    return sketches.filter_approx_top_percent(
        select_score_columns(load_stored_scores(spark, data_dir, PREDICT)),
        DEFAULT_TOP_PERCENT,
    )


def approx_fill_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric feature's median for imputation, in a single scan of the training cohort."""
    train_df = load_table(spark, data_dir, "train_cohort")
    return sketches.estimate_medians(train_df, FeatureSet.of(train_df.schema).numeric)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each labelled dataset's AUC from a small histogram, with guaranteed lower and upper bounds."""
    return sketches.estimate_auc_bounds(load_stored_scores(spark, data_dir), [DATASET])


def approx_cohort_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct daily payers, 30-day payers and 7-day active users for each cohort day."""
    return sketches.estimate_cohort_reach(
        load_table(spark, data_dir, "recharges"),
        load_table(spark, data_dir, "app_events"),
    )
