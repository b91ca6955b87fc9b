"""Value counts and exact order statistics for multiple columns in a single scan."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscore.functions.values import column, constant_array, finite, floor_div
from cohortscore.operators.ordering import with_running_totals
from cohortscore.session import SMALL_TABLE_MAX_ROWS

FEATURE = "feature"
VALUE = "value"
ROW_COUNT = "row_count"

# Accuracy for percentile_approx: the relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 4000

# At this sample size, the true median lies between these sample quantiles with very high probability.
PILOT_ROWS = 50_000
PILOT_QUANTILES = (0.485, 0.515)

# Maps a column name to a value expression, casting all features to a common type.
ColumnReader = Callable[[str], Column]


def unpivot_features(
    rows: DataFrame,
    features: Sequence[str],
    reader: ColumnReader,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per input row and feature, with the ``keep`` columns, ``feature`` and ``value``."""
    return with_feature_names(
        unpivot_features_by_index(rows, features, reader, keep), features
    )


def unpivot_features_by_index(
    rows: DataFrame,
    features: Sequence[str],
    reader: ColumnReader,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot like ``unpivot_features``, but identify features by index, which is cheaper to group by."""
    id_cols = [column(name) for name in keep]
    if not features:
        empty_df = rows.limit(0).withColumn(VALUE, F.lit(None))
        return empty_df.select(
            *id_cols, F.lit(0).alias(FEATURE), reader(VALUE).alias(VALUE)
        )
    return rows.select(
        *id_cols, F.posexplode(F.array(*map(reader, features))).alias(FEATURE, VALUE)
    )


def with_feature_names(indexed_df: DataFrame, features: Sequence[str]) -> DataFrame:
    return indexed_df.withColumn(
        FEATURE, F.get(constant_array(features), F.col(FEATURE))
    )


def value_counts(
    rows: DataFrame,
    features: Sequence[str],
    reader: ColumnReader,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count rows per group, feature and value, including nulls.

    Partial aggregation runs before the shuffle, so a skewed value shuffles only one row per partition.
    """
    return _count_feature_values(
        unpivot_features_by_index(rows, features, reader, by), features, by
    )


def _count_feature_values(
    values_df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    return with_feature_names(
        values_df.groupBy(*by, FEATURE, VALUE).agg(F.count("*").alias(ROW_COUNT)),
        features,
    )


def coalesce_for_sketching(rows: DataFrame) -> DataFrame:
    """Coalesce input partitions to a limit based on cluster parallelism, without a shuffle.

    Each partition produces one sketch per group, and a single task merges them. Capping the
    partition count keeps the number of sketches from growing with the data.
    """
    spark = rows.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        2 * spark.sparkContext.defaultParallelism,
    )
    return rows.coalesce(num_partitions)


def compute_exact_medians(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ``median`` per group and feature from numeric ``value_counts``, omitting all-null ones.

    For an even count, the two middle values are averaged. Uses running totals because Spark's
    built-in ``median`` would collect all distinct values of a feature in one task.
    """
    group_cols = [*by, FEATURE]
    running_totals_df = with_running_totals(
        counts_df.filter(F.col(VALUE).isNotNull()), [ROW_COUNT], VALUE, group_cols
    )
    count_below = F.col(f"{ROW_COUNT}_below")
    total = F.col(f"{ROW_COUNT}_total")
    lower_rank = floor_div(total + 1, 2)
    upper_rank = floor_div(total, 2) + 1
    middle_values_df = running_totals_df.filter(
        (count_below < upper_rank) & (count_below + F.col(ROW_COUNT) >= lower_rank)
    )
    return middle_values_df.groupBy(*group_cols).agg(
        (F.min(VALUE) / 2 + F.max(VALUE) / 2).alias("median")
    )


def compute_column_medians(
    rows: DataFrame, features: Sequence[str], size: int | None = None
) -> dict[str, float]:
    """Return the exact median of each numeric feature that has a finite value.

    For large tables, a pilot sample estimates bounds for each median. Values outside the bounds are
    replaced with -inf or +inf, leaving few distinct values to shuffle. If a median falls outside its
    bounds, it is recomputed from the full value counts. ``size`` is the row count, if known.
    """
    values_df = unpivot_features_by_index(rows, features, finite)
    size = (size or rows.count()) if features else 0
    if size > SMALL_TABLE_MAX_ROWS.of(rows.sparkSession):
        values_df = _mask_outside_median_bounds(
            values_df, rows.sample(min(1.0, PILOT_ROWS / size), seed=0), features
        )
    medians = dict(
        compute_exact_medians(_count_feature_values(values_df, features)).collect()
    )
    out_of_bounds_features = [
        name for name, median in medians.items() if not math.isfinite(median)
    ]
    if out_of_bounds_features:
        medians |= dict(
            compute_exact_medians(
                value_counts(rows, out_of_bounds_features, finite)
            ).collect()
        )
    return {name: medians[name] for name in features if name in medians}


def _mask_outside_median_bounds(
    values_df: DataFrame, sample_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Replace indexed feature values outside the median bounds estimated from ``sample_df`` with -inf or +inf."""
    quantiles = F.percentile_approx(VALUE, PILOT_QUANTILES, SKETCH_ACCURACY)
    bounds_by_index = dict(
        unpivot_features_by_index(coalesce_for_sketching(sample_df), features, finite)
        .groupBy(FEATURE)
        .agg(quantiles)
        .collect()
    )
    bounds = constant_array(
        map(bounds_by_index.get, range(len(features))), "array<double>"
    )[F.col(FEATURE)]
    value = F.col(VALUE)
    return values_df.withColumn(
        VALUE,
        F.when(value < bounds[0], -math.inf)
        .when(value > bounds[1], math.inf)
        .otherwise(value),
    )


def compute_column_modes(
    counts_df: DataFrame, features: Sequence[str]
) -> dict[str, str]:
    """Return each feature's most frequent non-null value from ``value_counts``, breaking ties by lowest value."""
    mode_expr = F.min_by(
        VALUE, F.struct((-F.col(ROW_COUNT)).alias("rarity"), F.col(VALUE))
    )
    modes = dict(
        counts_df.filter(F.col(VALUE).isNotNull())
        .groupBy(FEATURE)
        .agg(mode_expr)
        .collect()
    )
    return {name: modes[name] for name in features if name in modes}
