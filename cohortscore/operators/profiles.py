"""Raw feature profiles by score band, for comparing high-scoring and low-scoring users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscore.functions.scores import DEFAULT_BANDS, ScoreBands
from cohortscore.functions.values import (
    OTHER,
    category_or_unknown,
    constant_array,
    finite,
    zero_if_null,
)
from cohortscore.operators.distributions import (
    FEATURE,
    ROW_COUNT,
    VALUE,
    compute_exact_medians,
    unpivot_features,
    value_counts,
)
from cohortscore.operators.summaries import (
    sort_into_single_partition,
    fill_missing_keys,
)
from cohortscore.schema import (
    BUCKET,
    CATEGORICAL,
    DEFAULT_ROLES,
    NUMERIC,
    ColumnRoles,
    FeatureSet,
)
from cohortscore.sources.storage import checkpoint
from cohortscore.sources.tables import small_table

MAX_CATEGORIES = 8

_PROFILE_SCHEMA = f"{FEATURE} string, feature_type string, {BUCKET} string, {VALUE} string, metric double"


def count_top_categories(
    cohort: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    keep: int = MAX_CATEGORIES,
) -> DataFrame:
    """Count rows per group, feature and value, mapping all but the ``keep`` most frequent values to Other.

    Nulls are counted as ``unknown``. The most frequent values are selected across all groups,
    with ties broken by ascending value.
    """
    counts = checkpoint(value_counts(cohort, features, category_or_unknown, by))
    frequency_window = Window.partitionBy(FEATURE).orderBy(F.desc("_rows"), VALUE)
    top_categories = (
        counts.groupBy(FEATURE, VALUE)
        .agg(F.sum(ROW_COUNT).alias("_rows"))
        .withColumn("_place", F.row_number().over(frequency_window))
        .filter(F.col("_place") <= keep)
    )
    # Spark applies the limit before the window's shuffle too, and at most `keep` rows per feature are broadcast.
    ranked_counts = counts.join(F.broadcast(top_categories), [FEATURE, VALUE], "left")
    value_or_other = F.when(F.col("_place").isNotNull(), F.col(VALUE)).otherwise(OTHER)
    return ranked_counts.groupBy(*by, FEATURE, value_or_other.alias(VALUE)).agg(
        F.sum(ROW_COUNT).alias(ROW_COUNT)
    )


def numeric_bucket_profile(
    scored: DataFrame,
    features: Sequence[str],
    bands: ScoreBands = DEFAULT_BANDS,
    roles: ColumnRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Compute the mean of each feature's finite values per band, or null if the band has none."""
    if not features:
        return small_table(scored.sparkSession, [], _PROFILE_SCHEMA)
    means = F.map_from_arrays(
        constant_array(features), F.array(*(F.avg(finite(name)) for name in features))
    )
    band_means = scored.groupBy(bands.label(roles.score).alias(BUCKET)).agg(
        means.alias("_means")
    )
    return (
        fill_missing_keys(band_means, BUCKET, bands.labels)
        .withColumn(FEATURE, F.explode(constant_array(features)))
        .select(
            FEATURE,
            F.lit(NUMERIC).alias("feature_type"),
            BUCKET,
            F.lit("mean").alias(VALUE),
            F.col("_means")[F.col(FEATURE)].alias("metric"),
        )
    )


def categorical_bucket_profile(
    scored: DataFrame,
    features: Sequence[str],
    bands: ScoreBands = DEFAULT_BANDS,
    keep: int = MAX_CATEGORIES,
    roles: ColumnRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Compute each top category's share of every non-empty band, or 0 if it is absent from the band."""
    banded = scored.withColumn("_band", bands.label(roles.score))
    counts = count_top_categories(banded, features, ["_band"], keep).filter(
        F.col("_band").isNotNull()
    )
    # From here on, each feature has at most one row per band and retained category.
    category_counts = counts.groupBy(FEATURE, VALUE).agg(
        F.map_from_entries(F.collect_list(F.struct("_band", ROW_COUNT))).alias(
            "_per_band"
        )
    )
    exploded = category_counts.withColumn(BUCKET, F.explode(F.lit(bands.labels)))
    row_count = zero_if_null(F.col("_per_band")[F.col(BUCKET)])
    share = F.try_divide(
        row_count, F.sum(row_count).over(Window.partitionBy(FEATURE, BUCKET))
    )
    shares = exploded.select(
        FEATURE,
        F.lit(CATEGORICAL).alias("feature_type"),
        BUCKET,
        VALUE,
        share.alias("metric"),
    )
    return shares.filter(F.col("metric").isNotNull())


def feature_bucket_report(
    scored: DataFrame,
    features: FeatureSet,
    bands: ScoreBands = DEFAULT_BANDS,
    keep: int = MAX_CATEGORIES,
    roles: ColumnRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Union the numeric and categorical profiles into a long-format table sorted by feature, band and value."""
    numeric = numeric_bucket_profile(scored, features.numeric, bands, roles)
    categorical = categorical_bucket_profile(
        scored, features.categorical, bands, keep, roles
    )
    feature_order = F.array_position(constant_array(features.names), F.col(FEATURE))
    return sort_into_single_partition(
        numeric.unionByName(categorical), feature_order, F.col(BUCKET), F.col(VALUE)
    )


def high_low_contrast(
    scored: DataFrame,
    features: Sequence[str],
    bands: ScoreBands = DEFAULT_BANDS,
    roles: ColumnRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Compute the count, mean and exact median of each numeric feature in the highest and lowest bands.

    ``standardized_gap`` is the standardized mean difference, using the unweighted average of the
    two bands' variances, so that features on different scales can be compared.
    """
    band = bands.label(roles.score)
    high_low_label = F.when(band == bands.labels[-1], "high").when(
        band == bands.labels[0], "low"
    )
    high_low_rows = scored.withColumn("_side", high_low_label).filter(
        F.col("_side").isNotNull()
    )

    # Force a constant feature's variance to exactly 0, since var_samp can accumulate floating-point error.
    variance = F.when(F.min(VALUE) < F.max(VALUE), F.var_samp(VALUE)).when(
        F.count(VALUE) > 1, 0.0
    )
    moments = (
        unpivot_features(high_low_rows, features, finite, ["_side"])
        .groupBy("_side", FEATURE)
        .agg(
            F.count(VALUE).alias("count"),
            F.avg(VALUE).alias("mean"),
            variance.alias("variance"),
        )
    )
    medians = compute_exact_medians(
        value_counts(high_low_rows, features, finite, ["_side"]), ["_side"]
    )
    pivot_aggs = [
        F.max(F.when(F.col("_side") == name, F.col(statistic))).alias(
            f"{name}_{statistic}"
        )
        for statistic in ("count", "mean", "median", "variance")
        for name in ("high", "low")
    ]
    contrast = (
        moments.join(medians, ["_side", FEATURE], "left")
        .groupBy(FEATURE)
        .agg(*pivot_aggs)
    )
    pooled_stddev = F.sqrt((F.col("high_variance") + F.col("low_variance")) / 2)
    return (
        fill_missing_keys(contrast, FEATURE, features)
        .fillna(0, ["high_count", "low_count"])
        .withColumn(
            "standardized_gap",
            F.try_divide(F.col("high_mean") - F.col("low_mean"), pooled_stddev),
        )
        .drop("high_variance", "low_variance")
    )
