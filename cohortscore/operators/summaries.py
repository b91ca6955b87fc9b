"""Post-processing for summary tables, whose size is independent of the input row count."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame

from cohortscore.functions.values import round_for_report
from cohortscore.schema import FeatureSet
from cohortscore.sources.tables import small_table


def fill_missing_keys(summary: DataFrame, key: str, values: Iterable) -> DataFrame:
    """Return exactly one row per key in ``values``, with nulls for keys missing from the summary."""
    keys_df = small_table(
        summary.sparkSession,
        zip(values),
        f"{key} {summary.schema[key].dataType.simpleString()}",
    )
    return keys_df.join(summary, key, "left")


def fill_missing_feature_rows(summary: DataFrame, features: FeatureSet) -> DataFrame:
    """Return exactly one row per feature, with its ``feature_type``."""
    feature_types_df = small_table(
        summary.sparkSession,
        features.kinds.items(),
        "feature string, feature_type string",
    )
    return feature_types_df.join(summary, "feature", "left")


def sort_into_single_partition(summary: DataFrame, *sort_cols: Column) -> DataFrame:
    """Sort the summary into one partition, so that it is written as one ordered file."""
    return summary.repartition(1).sortWithinPartitions(*sort_cols)


def round_doubles(summary: DataFrame) -> DataFrame:
    """Round all double columns to report precision."""
    return summary.withColumns(
        {
            name: round_for_report(name)
            for name, dtype in summary.dtypes
            if dtype == "double"
        }
    )
