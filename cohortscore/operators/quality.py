"""Data quality checks for cohort tables before training or scoring."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscore.functions.values import category, column, finite, group_key, is_binary
from cohortscore.operators.distributions import (
    FEATURE,
    ROW_COUNT,
    VALUE,
    unpivot_features,
    value_counts,
)
from cohortscore.operators.joins import join_lookup
from cohortscore.operators.summaries import fill_missing_feature_rows
from cohortscore.schema import DEFAULT_ROLES, ColumnRoles, FeatureSet
from cohortscore.sources.storage import checkpoint

REASON, COPIES = "reason", "copies"


@dataclass(frozen=True)
class RowValidationResult:
    """The result of ``validate_rows``.

    ``clean`` has one row per user and day. ``quarantined`` has the rejected rows with their
    ``reason``; exact duplicates appear once, with their count in ``copies``. ``summary`` counts
    the violations per cohort day.
    """

    clean: DataFrame
    quarantined: DataFrame
    summary: DataFrame


def validate_rows(
    cohort: DataFrame, roles: ColumnRoles = DEFAULT_ROLES
) -> RowValidationResult:
    """Enforce one row per user and day, and a 0/1 target if the cohort has a target column.

    Exact duplicates are deduplicated. Conflicting rows for the same user and day are all quarantined,
    since the correct one cannot be determined. Only keys and targets are shuffled to find keys with
    violations, and only the rows for those keys are compared in full.
    """
    columns = [column(name) for name in cohort.columns]
    day = F.col("_key")[roles.cohort_date].alias(roles.cohort_date)
    has_target = roles.target in cohort.columns
    is_invalid_target = (
        ~F.coalesce(is_binary(roles.target), F.lit(False))
        if has_target
        else F.lit(False)
    )
    keyed = cohort.withColumn("_key", group_key(roles.keys))
    count_aggs = F.count("*").alias("_rows"), F.count_if(is_invalid_target).alias(
        "_bad_rows"
    )
    key_counts = checkpoint(keyed.groupBy("_key").agg(*count_aggs))
    flagged = join_lookup(
        keyed,
        key_counts.filter("_rows > 1 or _bad_rows > 0").drop("_bad_rows"),
        ["_key"],
        "left",
    )
    violations = checkpoint(
        flagged.filter(F.isnotnull("_rows"))
        .groupBy("_key", *columns)
        .agg(F.count("*").alias(COPIES))
    )
    distinct_counts = violations.groupBy("_key").agg(F.count("*").alias("_variants"))

    has_conflict = F.col("_variants") > 1
    summary = (
        key_counts.join(distinct_counts, "_key", "left")
        .fillna(1, "_variants")
        .groupBy(day)
        .agg(
            F.sum("_rows").alias(ROW_COUNT),
            F.count("*").alias("users"),
            F.sum(F.col("_rows") - F.col("_variants")).alias("repeated_rows"),
            F.count_if(has_conflict).alias("conflicting_users"),
            F.sum("_bad_rows").alias("bad_target_rows"),
            F.count_if(~has_conflict & (F.col("_bad_rows") == 0)).alias("clean_rows"),
        )
    )

    checked = join_lookup(
        violations, distinct_counts.filter(has_conflict), ["_key"], "left"
    )
    reason = F.when(has_conflict, "conflicting_rows").when(
        is_invalid_target, "bad_target"
    )
    quarantined = checked.select(
        *columns,
        F.coalesce(reason, F.lit("repeated_row")).alias(REASON),
        F.when(reason.isNull(), F.col(COPIES) - 1)
        .otherwise(F.col(COPIES))
        .alias(COPIES),
    )
    clean = (
        flagged.filter(F.isnull("_rows"))
        .select(*columns)
        .union(checked.filter(reason.isNull()).select(*columns))
    )
    return RowValidationResult(clean, quarantined.filter(F.col(COPIES) > 0), summary)


def profile_columns(cohort: DataFrame, features: FeatureSet) -> DataFrame:
    """Compute missing and exact distinct counts per feature, plus min, max and mean for numeric features."""
    row_count = F.col(ROW_COUNT)
    numeric_value = F.col("_number")
    numeric_counts = value_counts(cohort, features.numeric, finite).select(
        FEATURE,
        ROW_COUNT,
        F.col(VALUE).isNull().alias("_missing"),
        F.col(VALUE).alias("_number"),
    )
    category_counts = value_counts(cohort, features.categorical, category).select(
        FEATURE, ROW_COUNT, F.col(VALUE).isNull().alias("_missing")
    )
    profile = (
        numeric_counts.unionByName(category_counts, allowMissingColumns=True)
        .groupBy(FEATURE)
        .agg(
            F.sum(row_count).alias(ROW_COUNT),
            F.sum(F.when(F.col("_missing"), row_count)).alias("missing_values"),
            F.count_if(~F.col("_missing")).alias("distinct_values"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
            (
                F.sum(numeric_value * row_count)
                / F.sum(F.when(numeric_value.isNotNull(), row_count))
            ).alias("mean_value"),
        )
    )
    return fill_missing_feature_rows(profile, features).fillna(
        0, [ROW_COUNT, "missing_values", "distinct_values"]
    )


def find_unseen_categories(
    training: DataFrame,
    cohort: DataFrame,
    features: FeatureSet,
    roles: ColumnRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Find categories in ``cohort`` that are absent from ``training``, which a model would ignore."""
    known_categories = unpivot_features(
        training, features.categorical, category
    ).distinct()
    cohort_values = unpivot_features(
        cohort, features.categorical, category, roles.keys
    ).filter(F.col(VALUE).isNotNull())
    return (
        join_lookup(cohort_values, known_categories, [FEATURE, VALUE], "left_anti")
        .groupBy(FEATURE, VALUE)
        .agg(
            F.count("*").alias(ROW_COUNT),
            F.count_distinct(column(roles.user_id)).alias("users"),
            (F.count("*") / cohort.count()).alias("row_share"),
            F.min(column(roles.cohort_date)).alias("first_seen"),
        )
    )
