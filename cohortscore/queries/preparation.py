"""Preprocessing steps that turn a raw cohort into classifier input, each exposed as a separate query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortscore.functions.values import category
from cohortscore.model import encoding
from cohortscore.model.vocabulary import Vocabulary, get_nonzero_slots, get_slot_names
from cohortscore.operators import profiles, selection, splitting
from cohortscore.operators.distributions import (
    compute_column_medians,
    compute_column_modes,
    value_counts,
)
from cohortscore.queries.common import (
    CATEGORIES,
    NUMBERS,
    categories_long_sql,
    common_categories_sql,
    feature_names_sql,
    finite_sql,
    numbers_long_sql,
)
from cohortscore.schema import (
    COHORT_KEY,
    DATASET,
    STANDARD_FEATURES,
    TARGET,
    FeatureSet,
)
from cohortscore.sources.tables import load_table


def _load_cohorts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, FeatureSet]:
    train_df = load_table(spark, data_dir, "train_cohort")
    return (
        train_df,
        load_table(spark, data_dir, "predict_cohort"),
        FeatureSet.of(train_df.schema),
    )


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the key columns and the training feature columns from the prediction cohort."""
    _, prediction_df, features = _load_cohorts(spark, data_dir)
    return selection.select_features(prediction_df, features)


SELECT_FEATURES_SQL = f"SELECT user_id, cohort_recharge_date, {', '.join(STANDARD_FEATURES.names)} FROM predict_cohort"


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training job's stratified 80/20 train/test split of the labelled rows."""
    return splitting.stratified_split(
        load_table(spark, data_dir, "train_cohort")
    ).select(*COHORT_KEY, TARGET, DATASET)


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row weights that give both classes the same total weight."""
    return splitting.with_class_weights(
        load_table(spark, data_dir, "train_cohort").select(*COHORT_KEY, TARGET)
    )


BALANCED_CLASS_WEIGHTS_SQL = """
SELECT user_id, cohort_recharge_date, future_recharged,
       count(*) OVER () / (count(DISTINCT future_recharged) OVER () * count(*) OVER (PARTITION BY future_recharged))
           AS class_weight
FROM train_cohort WHERE future_recharged IN (0, 1)
"""


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values in the prediction cohort with the exact training medians."""
    train_df, prediction_df, features = _load_cohorts(spark, data_dir)
    medians = compute_column_medians(train_df, features.numeric)
    return encoding.impute_numeric_features(
        prediction_df.select(*COHORT_KEY, *features.numeric), features.numeric, medians
    )


def _impute_numeric_sql(name: str) -> str:
    median_sql = f"(SELECT median({finite_sql(name)}) FROM train_cohort)"
    return f"CASE WHEN {median_sql} IS NOT NULL THEN coalesce({finite_sql(name)}, {median_sql}) END AS {name}"


IMPUTE_MEDIAN_SQL = f"""
SELECT user_id, cohort_recharge_date, {", ".join(map(_impute_numeric_sql, NUMBERS))} FROM predict_cohort
"""


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categorical values in the prediction cohort with the training modes."""
    train_df, prediction_df, features = _load_cohorts(spark, data_dir)
    modes = compute_column_modes(
        value_counts(train_df, features.categorical, category), features.categorical
    )
    return encoding.impute_categorical_features(
        prediction_df.select(*COHORT_KEY, *features.categorical),
        features.categorical,
        modes,
    )


def _impute_categorical_sql(name: str) -> str:
    mode_sql = f"(SELECT {name} FROM train_cohort WHERE {name} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"
    return f"CASE WHEN {mode_sql} IS NOT NULL THEN coalesce({name}, {mode_sql}) END AS {name}"


IMPUTE_MODE_SQL = f"""
SELECT user_id, cohort_recharge_date, {", ".join(map(_impute_categorical_sql, CATEGORIES))} FROM predict_cohort
"""


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the prediction cohort with one bit per training category; unseen values are all zeros."""
    train_df, prediction_df, features = _load_cohorts(spark, data_dir)
    return Vocabulary.learn(train_df, features.categorical).indicator_digits(
        prediction_df, COHORT_KEY
    )


def _one_hot_bits_sql(name: str) -> str:
    categories_sql = f"(SELECT DISTINCT {name} AS category FROM train_cohort WHERE {name} IS NOT NULL)"
    bits_sql = f"string_agg((category = {name})::INT::VARCHAR, '' ORDER BY category)"
    return f"coalesce((SELECT {bits_sql} FROM {categories_sql}), '') AS {name}_bits"


ONE_HOT_ENCODE_SQL = f"""
SELECT user_id, cohort_recharge_date, {", ".join(map(_one_hot_bits_sql, CATEGORIES))} FROM ({IMPUTE_MODE_SQL})
"""


def encoded_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and source column of each slot in the model's feature vector."""
    train_df = load_table(spark, data_dir, "train_cohort")
    return get_slot_names(train_df, FeatureSet.of(train_df.schema))


_SLOTS_SQL = f"""(
    SELECT (row_number() OVER (ORDER BY feature_no, value) - 1)::INT AS slot, feature, value
    FROM (SELECT feature, NULL::VARCHAR AS value FROM {numbers_long_sql("train_cohort")} n WHERE n.value IS NOT NULL
          UNION SELECT feature, value FROM {categories_long_sql("train_cohort")} WHERE value IS NOT NULL)
    JOIN {feature_names_sql(NUMBERS + CATEGORIES)} USING (feature))"""

ENCODED_FEATURE_NAMES_SQL = f"""
SELECT slot, concat_ws('_', s.feature, value) AS feature, s.feature AS source_column FROM {_SLOTS_SQL} s
"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero entries of the prediction cohort's feature vectors."""
    train_df, prediction_df, features = _load_cohorts(spark, data_dir)
    return get_nonzero_slots(train_df, prediction_df, features, COHORT_KEY)


ASSEMBLE_FEATURES_SQL = f"""
SELECT user_id, cohort_recharge_date, slot, filled.value AS slot_value
FROM {numbers_long_sql(f"({IMPUTE_MEDIAN_SQL})")} filled JOIN {_SLOTS_SQL} USING (feature)
WHERE filled.value <> 0
UNION ALL
SELECT user_id, cohort_recharge_date, slot, 1
FROM {categories_long_sql(f"({IMPUTE_MODE_SQL})")} JOIN {_SLOTS_SQL} USING (feature, value)
"""


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each categorical feature's eight most frequent training values, grouping the rest as Other."""
    train_df = load_table(spark, data_dir, "train_cohort")
    return profiles.count_top_categories(
        train_df, FeatureSet.of(train_df.schema).categorical
    )


TOP_CATEGORIES_SQL = f"""
SELECT feature, value, count(*) AS row_count FROM {common_categories_sql("train_cohort")} GROUP BY ALL
"""
