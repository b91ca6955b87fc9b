"""Join-based feature encoding for categorical features of any cardinality.

A model stores its categories, which limits their number. This module produces the same slots and
indicators, but keeps the categories in a lookup DataFrame, so that limit does not apply.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscore.functions.values import category, column, constant_array, finite
from cohortscore.model.encoding import (
    impute_categorical_features,
    impute_numeric_features,
)
from cohortscore.operators.distributions import (
    FEATURE,
    VALUE,
    compute_column_medians,
    compute_column_modes,
    unpivot_features_by_index,
    unpivot_features,
    value_counts,
)
from cohortscore.operators.joins import join_lookup
from cohortscore.operators.ordering import with_rank
from cohortscore.schema import FeatureSet
from cohortscore.session import run_concurrently
from cohortscore.sources.tables import small_table


@dataclass(frozen=True)
class Vocabulary:
    """A zero-based index (``_place``) for each training ``feature`` and ``value`` pair, plus each feature's mode."""

    features: Sequence[str]
    places: DataFrame
    modes: dict[str, str]

    @classmethod
    def learn(cls, train_df: DataFrame, features: Sequence[str]) -> Vocabulary:
        counts_df = value_counts(train_df, features, category).filter(
            F.col(VALUE).isNotNull()
        )
        ranked_df = with_rank(
            counts_df,
            [F.array_position(constant_array(features), F.col(FEATURE)), F.col(VALUE)],
            "_rank",
        )
        index_df = ranked_df.select(
            FEATURE, VALUE, (F.col("_rank") - 1).alias("_place")
        )
        return cls(features, index_df, compute_column_modes(ranked_df, features))

    def indicator_digits(
        self, cohort: DataFrame, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        """Return ``passthrough_cols`` and a one-hot ``<feature>_bits`` string per feature. Unseen values yield all zeros."""
        index_ranges = (
            self.places.groupBy(FEATURE)
            .agg(F.struct(F.min("_place"), F.count("*")))
            .collect()
        )
        df = impute_categorical_features(cohort, self.features, self.modes)
        bit_strings = dict.fromkeys(self.features, F.lit(""))
        for i, (name, (start_index, num_categories)) in enumerate(index_ranges):
            categories_df = self.places.filter(F.col(FEATURE) == name)
            lookup_df = categories_df.select(
                F.col(VALUE).alias(name),
                (F.col("_place") - start_index).cast("int").alias(f"_{i}"),
            )
            df = join_lookup(df, lookup_df, [name], "left")
            prefix = F.concat(F.repeat(F.lit("0"), F.col(f"_{i}")), F.lit("1"))
            bit_strings[name] = F.rpad(
                F.coalesce(prefix, F.lit("")), num_categories, "0"
            )
        return df.select(
            *map(column, passthrough_cols),
            *(bits.alias(f"{name}_bits") for name, bits in bit_strings.items()),
        )


def get_slot_names(train_df: DataFrame, features: FeatureSet) -> DataFrame:
    """Return the ``slot``, ``feature`` name and ``source_column`` for each position in the feature vector."""
    spark = train_df.sparkSession
    finite_counts_df = train_df.agg(
        F.array(*(F.count(finite(name)) for name in features.numeric))
    )
    (finite_counts,), vocabulary = run_concurrently(
        spark,
        [
            finite_counts_df.first,
            lambda: Vocabulary.learn(train_df, features.categorical),
        ],
    )
    numeric_features = [
        name for name, count in zip(features.numeric, finite_counts) if count
    ]
    numeric_slots = [(slot, name, name) for slot, name in enumerate(numeric_features)]
    slot = (F.col("_place") + len(numeric_features)).cast("int")
    indicators_df = vocabulary.places.select(
        slot, F.concat_ws("_", FEATURE, VALUE), FEATURE
    )
    return small_table(
        spark, numeric_slots, "slot int, feature string, source_column string"
    ).union(indicators_df)


def get_nonzero_slots(
    train_df: DataFrame,
    cohort: DataFrame,
    features: FeatureSet,
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Return the cohort's nonzero feature values in long format: ``passthrough_cols``, ``slot`` and ``slot_value``."""
    medians, vocabulary = run_concurrently(
        train_df.sparkSession,
        [
            lambda: compute_column_medians(train_df, features.numeric),
            lambda: Vocabulary.learn(train_df, features.categorical),
        ],
    )
    numeric_df = unpivot_features_by_index(
        impute_numeric_features(cohort, features.numeric, medians),
        list(medians),
        finite,
        passthrough_cols,
    )
    imputed_df = impute_categorical_features(
        cohort, features.categorical, vocabulary.modes
    )
    matched_df = join_lookup(
        unpivot_features(imputed_df, features.categorical, category, passthrough_cols),
        vocabulary.places,
        [FEATURE, VALUE],
    )
    indicators_df = matched_df.select(
        *map(column, passthrough_cols),
        (F.col("_place") + len(medians)).cast("int"),
        F.lit(1.0),
    )
    return (
        numeric_df.filter(F.col(VALUE) != 0)
        .union(indicators_df)
        .toDF(*passthrough_cols, "slot", "slot_value")
    )
