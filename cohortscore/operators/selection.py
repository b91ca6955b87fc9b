"""Row filters and projections shared by reports and jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscore.functions.values import column, is_binary, is_finite
from cohortscore.schema import (
    DATASET,
    DEFAULT_ROLES,
    PREDICT,
    TEST,
    TRAIN,
    ColumnRoles,
    FeatureSet,
    require_columns,
)


def labelled_rows(df: DataFrame, roles: ColumnRoles = DEFAULT_ROLES) -> DataFrame:
    """Return rows whose target is exactly 0 or 1."""
    return df.filter(is_binary(roles.target))


def filter_scored_rows(df: DataFrame, roles: ColumnRoles = DEFAULT_ROLES) -> DataFrame:
    """Return rows with a finite score, as only these can be ranked."""
    return df.filter(is_finite(roles.score))


def filter_evaluable_rows(
    df: DataFrame, roles: ColumnRoles = DEFAULT_ROLES
) -> DataFrame:
    """Return rows with both a finite score and a binary target."""
    return labelled_rows(filter_scored_rows(df, roles), roles)


def filter_by_dataset(df: DataFrame, *datasets: str) -> DataFrame:
    return df.filter(F.col(DATASET).isin(*datasets))


def filter_reportable_rows(
    df: DataFrame, roles: ColumnRoles = DEFAULT_ROLES
) -> DataFrame:
    """Return evaluable train and test rows, plus scored prediction rows with their target set to null."""
    is_labelled = F.col(DATASET).isin(TRAIN, TEST) & is_binary(roles.target)
    reportable_df = filter_scored_rows(df, roles).filter(
        is_labelled | (F.col(DATASET) == PREDICT)
    )
    return reportable_df.withColumn(
        roles.target, F.when(is_labelled, column(roles.target))
    )


def select_features(
    cohort: DataFrame, features: FeatureSet, roles: ColumnRoles = DEFAULT_ROLES
) -> DataFrame:
    """Select the cohort's key columns and ``features`` by name, dropping all other columns."""
    require_columns(cohort, features.names, "the cohort")
    return cohort.select(*map(column, [*roles.keys_in(cohort), *features.names]))


def select_score_columns(
    scored_df: DataFrame, roles: ColumnRoles = DEFAULT_ROLES
) -> DataFrame:
    """Select the columns a campaign needs: the ID and date where present, followed by the score."""
    return scored_df.select(*map(column, [*roles.keys_in(scored_df), roles.score]))
