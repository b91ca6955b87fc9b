"""Ingestion and validation of cohort files and tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscore.operators import quality
from cohortscore.plans.intake import clean_cohort, load_deliveries
from cohortscore.queries.common import (
    CATEGORIES,
    NUMBERS,
    categories_long_sql,
    feature_names_sql,
    finite_sql,
    numbers_long_sql,
)
from cohortscore.schema import COHORT_SCHEMA, FeatureSet
from cohortscore.session import run_concurrently
from cohortscore.sources import deliveries
from cohortscore.sources.cohort_files import read_typed_csv, write_csv
from cohortscore.sources.storage import new_work_dir
from cohortscore.sources.tables import load_table

COHORT_TABLES = ("train_cohort", "predict_cohort")


def _check_both_cohorts(
    spark: SparkSession, data_dir: str, check: Callable[[str, DataFrame], DataFrame]
) -> DataFrame:
    def run_check(name: str) -> DataFrame:
        return check(name, load_table(spark, data_dir, name)).select(
            F.lit(name).alias("source_table"), "*"
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, [partial(run_check, name) for name in COHORT_TABLES]),
    )


def read_cohort_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV lines into one typed table, quarantine invalid lines, and return the table."""
    work_dir = new_work_dir(spark, "deliveries")
    load_deliveries(
        load_table(spark, data_dir, "cohort_csv_lines"),
        f"{work_dir}/cohort",
        f"{work_dir}/quarantine",
    )
    return spark.read.parquet(f"{work_dir}/cohort")


def check_cohort_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each delivered file has the columns required for training or scoring."""
    return deliveries.check_headers(load_table(spark, data_dir, "cohort_csv_lines"))


def infer_feature_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's feature types (numeric or categorical) from the column values."""
    return deliveries.infer_feature_types(
        load_table(spark, data_dir, "cohort_csv_lines")
    )


def write_cohort_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training cohort as CSV with a header and read it back. Non-finite numbers become null."""
    cohort_df = load_table(spark, data_dir, "train_cohort")
    path = new_work_dir(spark, "cohort-csv")
    write_csv(cohort_df, path)
    return read_typed_csv(spark, path, cohort_df.schema, multiline=True)


WRITE_COHORT_CSV_SQL = f"""
SELECT * REPLACE (
    {", ".join(f"{finite_sql(name)}::{COHORT_SCHEMA[name].dataType.simpleString()} AS {name}" for name in NUMBERS)})
FROM train_cohort
"""


def validate_cohort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each cohort's clean and quarantined rows, and return violation counts per day."""
    work_dir = new_work_dir(spark, "validated")
    return _check_both_cohorts(
        spark,
        data_dir,
        lambda name, df: clean_cohort(
            df, f"{work_dir}/{name}/clean", f"{work_dir}/{name}/quarantine"
        ),
    )


VALIDATE_COHORT_ROWS_SQL = " UNION ALL ".join(
    f"""
SELECT '{table}' AS source_table, cohort_recharge_date, sum(n)::BIGINT AS row_count, count(*) AS users,
       sum(n - variants)::BIGINT AS repeated_rows, count(*) FILTER (variants > 1) AS conflicting_users,
       sum(bad)::BIGINT AS bad_target_rows, count(*) FILTER (variants = 1 AND bad = 0) AS clean_rows
FROM (SELECT user_id, cohort_recharge_date, count(*) AS n, count(*) FILTER ({invalid_target_sql}) AS bad
      FROM {table} GROUP BY ALL)
JOIN (SELECT user_id, cohort_recharge_date, count(*) AS variants FROM (SELECT DISTINCT * FROM {table}) GROUP BY ALL)
    USING (user_id, cohort_recharge_date)
GROUP BY cohort_recharge_date
"""
    for table, invalid_target_sql in zip(
        COHORT_TABLES, ("coalesce(future_recharged NOT IN (0, 1), true)", "false")
    )
)


def cohort_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, cardinality and range for every feature in the training and prediction cohorts."""
    features = FeatureSet.of(load_table(spark, data_dir, "train_cohort").schema)
    return _check_both_cohorts(
        spark, data_dir, lambda _, df: quality.profile_columns(df, features)
    )


COHORT_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
SELECT '{table}' AS source_table, feature, '{feature_type}' AS feature_type, count(user_id) AS row_count,
       count(user_id) - count(value) AS missing_values, count(DISTINCT value) AS distinct_values,
       min({value_sql}) AS min_value, max({value_sql}) AS max_value, avg({value_sql}) AS mean_value
FROM {feature_names_sql(feature_names)} LEFT JOIN {unpivot_sql(table)} USING (feature)
GROUP BY feature
"""
    for table in COHORT_TABLES
    for feature_type, feature_names, unpivot_sql, value_sql in (
        ("numeric", NUMBERS, numbers_long_sql, "value"),
        ("categorical", CATEGORIES, categories_long_sql, "NULL::DOUBLE"),
    )
)


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report categorical values in the prediction cohort that are absent from the training cohort."""
    train_df, prediction_df = (
        load_table(spark, data_dir, name) for name in COHORT_TABLES
    )
    return quality.find_unseen_categories(
        train_df, prediction_df, FeatureSet.of(train_df.schema)
    )


UNSEEN_CATEGORY_REPORT_SQL = f"""
SELECT feature, value, count(*) AS row_count, count(DISTINCT user_id) AS users,
       count(*) / (SELECT count(*) FROM predict_cohort) AS row_share, min(cohort_recharge_date) AS first_seen
FROM {categories_long_sql("predict_cohort")} ANTI JOIN {categories_long_sql("train_cohort")} USING (feature, value)
WHERE value IS NOT NULL
GROUP BY feature, value
"""
