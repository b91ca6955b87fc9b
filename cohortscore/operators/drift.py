"""Score and feature drift between recent cohorts and a model's training baseline.

Numeric values are binned at the exact deciles of the baseline, and the population stability index (PSI)
compares the share of baseline and recent rows in each bin.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscore.functions.scores import DECILES
from cohortscore.functions.values import (
    category,
    column,
    finite,
    floor_div,
    zero_if_null,
)
from cohortscore.operators.distributions import (
    FEATURE,
    VALUE,
    ColumnReader,
    unpivot_features_by_index,
    with_feature_names,
)
from cohortscore.operators.ordering import with_running_totals
from cohortscore.operators.selection import filter_scored_rows
from cohortscore.operators.summaries import fill_missing_feature_rows
from cohortscore.schema import DEFAULT_ROLES, ColumnRoles, FeatureSet
from cohortscore.sources.storage import checkpoint
from cohortscore.sources.tables import small_table

# Lower bound on a bin's share, which keeps the logarithm finite for empty bins.
MIN_SHARE = 0.0001


def score_drift(
    baseline_df: DataFrame,
    recent_df: DataFrame,
    by: Sequence[str],
    roles: ColumnRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Compute PSI and the exact Kolmogorov-Smirnov distance for each group of ``recent_df`` against ``baseline_df``.

    The largest difference between the two CDFs occurs at, or just below, one of the group's scores.
    Each distinct score in a group is therefore joined to the cumulative baseline counts, which
    avoids replicating the baseline per group.
    """
    score = column(roles.score).alias(VALUE)
    group_cols = [column(name) for name in by]
    recent_counts_df = checkpoint(
        filter_scored_rows(recent_df, roles)
        .groupBy(*group_cols, score)
        .agg(F.count("*").alias("recent"))
    )
    baseline_counts_df = (
        filter_scored_rows(baseline_df, roles)
        .select(score, F.lit(1).alias("baseline"))
        .unionByName(recent_counts_df.select(VALUE, F.lit(0).alias("baseline")))
        .groupBy(VALUE)
        .agg(F.sum("baseline").alias("baseline"))
    )
    baseline_cumulative_df = checkpoint(
        with_running_totals(baseline_counts_df, ["baseline"], VALUE).withColumn(
            "_bin", _decile_bin()
        )
    )
    baseline_bin_counts = dict(
        baseline_cumulative_df.groupBy("_bin").sum("baseline").collect()
    )
    baseline_total = F.lit(sum(baseline_bin_counts.values()))

    def cdf_distance(recent_cumulative: Column, baseline_cumulative: Column) -> Column:
        return F.abs(
            recent_cumulative / F.col("recent_total")
            - F.try_divide(baseline_cumulative, baseline_total)
        )

    max_cdf_distance = F.greatest(
        cdf_distance(F.col("recent_below"), F.col("baseline_below")),
        cdf_distance(
            F.col("recent_below") + F.col("recent"),
            F.col("baseline_below") + F.col("baseline"),
        ),
    )
    psi = sum(
        _psi_term(
            F.try_divide(F.lit(baseline_bin_counts.get(bin_index, 0)), baseline_total),
            F.sum(F.when(F.col("_bin") == bin_index, F.col("recent")))
            / F.sum("recent"),
        )
        for bin_index in range(DECILES)
    )
    # Each score has one row per group regardless of its frequency, so the join key is not skewed.
    joined_df = with_running_totals(recent_counts_df, ["recent"], VALUE, by).join(
        baseline_cumulative_df, VALUE
    )
    return joined_df.groupBy(*group_cols).agg(
        F.sum("recent").alias("row_count"),
        F.when(baseline_total > 0, psi).alias("psi"),
        F.max(max_cdf_distance).alias("ks_distance"),
    )


def feature_drift(
    baseline_df: DataFrame, recent_df: DataFrame, features: FeatureSet
) -> DataFrame:
    """Compute the PSI of each feature, with a separate bin for each category and for missing values."""
    baseline_total = baseline_df.count()
    recent_total = recent_df.count()
    if baseline_total == 0 or recent_total == 0:
        return fill_missing_feature_rows(
            small_table(baseline_df.sparkSession, [], "feature string, psi double"),
            features,
        )

    count_aggs = [F.sum("baseline").alias("baseline"), F.sum("recent").alias("recent")]

    def count_values(names: Sequence[str], reader: ColumnReader) -> DataFrame:
        baseline_values_df = unpivot_features_by_index(
            baseline_df, names, reader
        ).withColumns({"baseline": F.lit(1), "recent": F.lit(0)})
        recent_values_df = unpivot_features_by_index(
            recent_df, names, reader
        ).withColumns({"baseline": F.lit(0), "recent": F.lit(1)})
        return with_feature_names(
            baseline_values_df.unionByName(recent_values_df)
            .groupBy(FEATURE, VALUE)
            .agg(*count_aggs),
            names,
        )

    numeric_counts_df = count_values(features.numeric, finite).withColumn(
        "_missing", F.col(VALUE).isNull()
    )
    numeric_bins_df = (
        with_running_totals(
            numeric_counts_df, ["baseline"], VALUE, [FEATURE, "_missing"]
        )
        .groupBy(FEATURE, "_missing", _decile_bin().alias("_bin"))
        .agg(*count_aggs)
        .drop("_missing", "_bin")
    )
    bins_df = numeric_bins_df.unionByName(
        count_values(features.categorical, category).drop(VALUE)
    )
    psi = F.sum(
        _psi_term(F.col("baseline") / baseline_total, F.col("recent") / recent_total)
    )
    return fill_missing_feature_rows(
        bins_df.groupBy(FEATURE).agg(psi.alias("psi")), features
    )


def _decile_bin() -> Column:
    """Return a value's bin index (0 to 9): the number of baseline decile boundaries strictly below it.

    Boundary k is the ceil(k * n / 10)-th smallest baseline value, so it is below a value exactly when
    at least k * n / 10 baseline rows are. This avoids computing the boundaries themselves.
    """
    total = F.greatest(F.col("baseline_total"), F.lit(1))
    return F.least(
        floor_div(F.col("baseline_below") * DECILES, total), F.lit(DECILES - 1)
    )


def _psi_term(baseline_share: Column, recent_share: Column) -> Column:
    expected, actual = (
        F.greatest(zero_if_null(share), F.lit(MIN_SHARE))
        for share in (baseline_share, recent_share)
    )
    return (actual - expected) * F.log(actual / expected)
