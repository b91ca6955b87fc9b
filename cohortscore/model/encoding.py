"""Feature encoding: impute missing values, one-hot encode categories and assemble the feature vector."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from zlib import crc32

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscore.functions.values import category, column, constant_array, zero_if_null
from cohortscore.operators.distributions import (
    FEATURE,
    VALUE,
    compute_column_medians,
    compute_column_modes,
    value_counts,
)
from cohortscore.schema import FeatureSet, require_columns
from cohortscore.session import ConfigurableLimit, run_concurrently
from cohortscore.sources.storage import checkpoint

FEATURES_COL = "_features"

# Categories are stored in the model. Exceeding these limits usually means a feature holds IDs or free text.
MAX_CATEGORIES = ConfigurableLimit("spark.cohortscore.maxCategories", 100_000)
MAX_CATEGORY_BYTES = ConfigurableLimit(
    "spark.cohortscore.maxCategoryBytes", 64 * 1024 * 1024
)

# Up to this many indicators, building a dense vector is cheaper than searching a sparse one at every tree node.
_MAX_DENSE_INDICATORS = 256


class FeatureSlot(NamedTuple):
    """One position in the feature vector."""

    name: str
    source_column: str


@dataclass(frozen=True)
class FeatureEncoding:
    """Imputation values and categories learned from the training data.

    The feature vector holds the numeric features in schema order, then one indicator per category.
    A feature with no observed training values is omitted from all mappings and gets no slot.
    """

    features: FeatureSet
    medians: dict[str, float]
    modes: dict[str, str]
    categories: dict[str, list[str]]

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: FeatureSet, row_count: int | None = None
    ) -> FeatureEncoding:
        """Fit the encoding on all rows of ``train_df``. Pass ``row_count`` if it is already known."""
        medians, (modes, categories) = run_concurrently(
            train_df.sparkSession,
            [
                lambda: compute_column_medians(train_df, features.numeric, row_count),
                lambda: _learn_modes_and_categories(train_df, features.categorical),
            ],
        )
        return cls(features, medians, modes, categories)

    @property
    def slots(self) -> list[FeatureSlot]:
        indicators = [
            FeatureSlot(f"{name}_{value}", name)
            for name, values in self.categories.items()
            for value in values
        ]
        return [FeatureSlot(name, name) for name in self.medians] + indicators

    def category_index(self, name: str) -> Column:
        """Return the category index of the imputed value. Unseen values map to one past the last index.

        The lookup uses a constant hash table, so the cost per row does not grow with cardinality.
        """
        categories = self.categories[name]
        value = _impute_category(name, self.modes[name])
        buckets: list[list[int]] = [[] for _ in categories]
        for index, category_value in enumerate(categories):
            buckets[crc32(category_value.encode()) % len(categories)].append(index)
        bucket_values = constant_array(
            ([categories[index] for index in indexes] for indexes in buckets),
            "array<string>",
        )
        bucket_indexes = constant_array(
            ([len(categories), *indexes] for indexes in buckets), "array<int>"
        )
        bucket = F.crc32(value) % len(categories)
        return bucket_indexes[bucket][F.array_position(bucket_values[bucket], value)]

    def transform(self, cohort: DataFrame) -> DataFrame:
        """Add the feature vector as ``_features``. Resolves features by name and supports streaming DataFrames."""
        require_columns(cohort, self.features.names, "the cohort")
        df, input_cols = cohort, []
        if self.medians:
            df = df.withColumn("_numbers", array_to_vector(self._filled_numbers()))
            df = df.withMetadata(
                "_numbers", {"ml_attr": {"num_attrs": len(self.medians)}}
            )
            input_cols.append("_numbers")
        if self.categories:
            index_cols = [f"_index_{i}" for i in range(len(self.categories))]
            indicator_cols = [f"{index_col}_indicators" for index_col in index_cols]
            for index_col, (name, categories) in zip(
                index_cols, self.categories.items()
            ):
                df = df.select(
                    "*",
                    self.category_index(name).alias(
                        index_col, metadata=nominal(len(categories) + 1)
                    ),
                )
            # OneHotEncoder drops each feature's last index, which is reserved for unseen values.
            df = (
                OneHotEncoder(inputCols=index_cols, outputCols=indicator_cols)
                .fit(df)
                .transform(df)
            )
            input_cols += indicator_cols
        assembled_df = VectorAssembler(
            inputCols=input_cols, outputCol=FEATURES_COL
        ).transform(df)
        return assembled_df.select(*map(column, cohort.columns), FEATURES_COL)

    def transform_for_scoring(self, cohort: DataFrame) -> DataFrame:
        """Like ``transform``, but build short vectors as dense in one step, without the metadata needed for fitting."""
        if sum(map(len, self.categories.values())) > _MAX_DENSE_INDICATORS:
            return self.transform(cohort)
        require_columns(cohort, self.features.names, "the cohort")
        feature_array = F.concat(
            self._filled_numbers(), *map(self._indicators, self.categories)
        )
        return cohort.withColumn(FEATURES_COL, array_to_vector(feature_array))

    def compact(self, cohort: DataFrame) -> DataFrame:
        """Add ``_features`` as a struct of imputed numeric values (``numbers``) and category indexes (``places``)."""
        indexes = F.array(*map(self.category_index, self.categories)).cast("array<int>")
        return cohort.withColumn(
            FEATURES_COL,
            F.struct(self._filled_numbers().alias("numbers"), indexes.alias("places")),
        )

    def _filled_numbers(self) -> Column:
        """Return the imputed numeric features as one array, which keeps generated code small for wide cohorts."""
        numeric_values = F.array(
            *(column(name).cast("double") for name in self.medians)
        ).cast("array<double>")
        return F.zip_with(
            numeric_values,
            constant_array(self.medians.values(), "double"),
            _impute_number,
        )

    def _indicators(self, name: str) -> Column:
        """One-hot encode a feature by slicing a zero-padded array with a single 1. Unseen values yield all zeros."""
        num_categories = len(self.categories[name])
        one_hot_template = constant_array(
            [0] * num_categories + [1] + [0] * num_categories, "double"
        )
        return F.slice(
            one_hot_template,
            num_categories + 1 - self.category_index(name),
            num_categories,
        )


def nominal(num_values: int) -> dict:
    """Build nominal column metadata declaring the cardinality, so MLlib does not scan the data to infer it."""
    return {"ml_attr": {"type": "nominal", "num_vals": num_values}}


def impute_numeric_features(
    cohort: DataFrame, features: Sequence[str], medians: Mapping[str, float]
) -> DataFrame:
    """Cast features to double and impute null, NaN and infinite values. Features without a median become null."""
    null_cols = dict.fromkeys(features, F.lit(None).cast("double"))
    imputed_cols = {
        name: _impute_number(column(name).cast("double"), F.lit(median))
        for name, median in medians.items()
    }
    return cohort.withColumns(null_cols | imputed_cols)


def impute_categorical_features(
    cohort: DataFrame, features: Sequence[str], modes: Mapping[str, str]
) -> DataFrame:
    """Cast features to string and impute nulls. Features without a mode become null."""
    null_cols = dict.fromkeys(features, F.lit(None).cast("string"))
    return cohort.withColumns(
        null_cols | {name: _impute_category(name, mode) for name, mode in modes.items()}
    )


def _impute_number(value: Column, median: Column) -> Column:
    return F.when(F.abs(value) < math.inf, value).otherwise(median)


def _impute_category(name: str, mode: str) -> Column:
    return F.coalesce(category(name), F.lit(mode))


def _learn_modes_and_categories(
    train_df: DataFrame, features: Sequence[str]
) -> tuple[dict[str, str], dict[str, list[str]]]:
    counts_df = checkpoint(
        value_counts(train_df, features, category).filter(F.col(VALUE).isNotNull())
    )
    num_categories, total_bytes = counts_df.agg(
        F.count("*"), zero_if_null(F.sum(F.octet_length(VALUE)))
    ).first()
    if num_categories > MAX_CATEGORIES.of(
        train_df.sparkSession
    ) or total_bytes > MAX_CATEGORY_BYTES.of(train_df.sparkSession):
        cardinalities = dict(counts_df.groupBy(FEATURE).count().collect())
        settings = f"{MAX_CATEGORIES.setting} and {MAX_CATEGORY_BYTES.setting}"
        raise ValueError(
            f"too many categories for a model: coarsen the largest of {cardinalities}, or raise {settings}"
        )
    modes = compute_column_modes(counts_df, features)
    categories: dict[str, list[str]] = {name: [] for name in modes}
    for name, value in sorted(counts_df.select(FEATURE, VALUE).collect()):
        categories[name].append(value)
    return modes, categories
