"""Seeded holdout splits, folds and class weights."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscore.functions.values import column, constant_array
from cohortscore.operators.ordering import with_rank
from cohortscore.operators.selection import labelled_rows
from cohortscore.schema import DATASET, DEFAULT_ROLES, TEST, TRAIN, ColumnRoles
from cohortscore.sources.storage import checkpoint

CLASS_WEIGHT = "class_weight"
FOLD = "fold"
DEFAULT_SEED = 42
DEFAULT_TEST_SIZE = 0.2

_HASH_BUCKETS = 1024

# In a small cohort, a hash bucket can exceed its expected size by this many rows by chance alone.
_SKEW_TOLERANCE_ROWS = 20


class Split(NamedTuple):
    """Rows tagged as train or test, with per-class row counts for the full dataset and the training set."""

    rows: DataFrame
    class_sizes: Counter[int]
    train_sizes: Counter[int]


def stratified_split(
    cohort: DataFrame,
    test_size: float = DEFAULT_TEST_SIZE,
    seed: int = DEFAULT_SEED,
    roles: ColumnRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Return the labelled rows with ``dataset`` set to train or test, with exact split sizes per class."""
    return split_with_counts(cohort, test_size, seed, roles).rows


def split_with_counts(
    cohort: DataFrame, test_size: float | Fraction, seed: int, roles: ColumnRoles
) -> Split:
    """Return the ``stratified_split`` result with its class counts, so later steps need not recompute them.

    A seeded hash of the key assigns each class's rows to 1,024 buckets, so the split does not depend
    on row order or partitioning. Whole buckets go to train or test without a shuffle. Only buckets split
    between the two are sorted: the one where a class's quota is reached, and any skewed by a hot key.
    """
    columns = [column(name) for name in cohort.columns]
    hash_bucket = F.pmod(
        F.xxhash64(F.lit(seed), *map(column, roles.keys_in(cohort))),
        F.lit(_HASH_BUCKETS),
    )
    bucketed_df = labelled_rows(cohort, roles).withColumn(
        "_lot", (column(roles.target) * _HASH_BUCKETS + hash_bucket).cast("int")
    )

    bucket_sizes = dict(bucketed_df.groupBy("_lot").count().collect())
    quotas = _allocate_bucket_quotas(bucket_sizes, test_size)
    in_test_bucket = _in_hash_buckets(
        bucket for bucket, quota in quotas.items() if quota == bucket_sizes[bucket]
    )
    partial_quotas = {
        bucket: quota
        for bucket, quota in quotas.items()
        if 0 < quota < bucket_sizes[bucket]
    }

    def assign_dataset(df: DataFrame, is_test: Column) -> DataFrame:
        return df.select(
            *columns, F.when(is_test, TEST).otherwise(TRAIN).alias(DATASET)
        )

    whole_buckets_df = assign_dataset(
        bucketed_df.filter(~_in_hash_buckets(partial_quotas)), in_test_bucket
    )
    counts = _sum_by_class(bucket_sizes), _sum_by_class(bucket_sizes) - _sum_by_class(
        quotas
    )
    if not partial_quotas:
        return Split(whole_buckets_df, *counts)
    sort_cols = [column(name) for name in sorted(cohort.columns)]
    partial_buckets_df = checkpoint(
        bucketed_df.filter(_in_hash_buckets(partial_quotas))
    )
    ranked_df = with_rank(
        partial_buckets_df,
        [F.xxhash64(F.lit(seed), *sort_cols), *sort_cols],
        "_turn",
        ["_lot"],
    )
    quota = F.map_from_arrays(
        constant_array(partial_quotas, "int"),
        constant_array(partial_quotas.values(), "long"),
    )[F.col("_lot")]
    return Split(
        whole_buckets_df.unionByName(
            assign_dataset(ranked_df, F.col("_turn") <= quota)
        ),
        *counts,
    )


def _sum_by_class(bucket_counts: Mapping[int, int]) -> Counter[int]:
    totals: Counter[int] = Counter()
    for bucket, row_count in bucket_counts.items():
        totals[bucket // _HASH_BUCKETS] += row_count
    return totals


def _in_hash_buckets(buckets: Iterable[int]) -> Column:
    in_list = ", ".join(map(str, buckets))
    return F.expr(f"_lot in ({in_list})" if in_list else "false")


def _allocate_bucket_quotas(
    bucket_sizes: Mapping[int, int], test_size: float
) -> dict[int, int]:
    """Allocate holdout rows per bucket: give skewed buckets a proportional share, then fill whole buckets in order."""
    class_sizes, quotas = _sum_by_class(bucket_sizes), {}
    for label, class_quota in allocate_holdout_quotas(class_sizes, test_size).items():
        buckets = sorted(
            bucket for bucket in bucket_sizes if bucket // _HASH_BUCKETS == label
        )
        skewed = {
            bucket
            for bucket in buckets
            if bucket_sizes[bucket]
            > _SKEW_TOLERANCE_ROWS + 4 * class_sizes[label] / _HASH_BUCKETS
        }
        quotas |= {
            bucket: (
                class_quota * bucket_sizes[bucket] // class_sizes[label]
                if bucket in skewed
                else 0
            )
            for bucket in buckets
        }
        remaining = class_quota - sum(quotas[bucket] for bucket in skewed)
        for bucket in sorted(buckets, key=skewed.__contains__):
            allocated = min(remaining, bucket_sizes[bucket] - quotas[bucket])
            quotas[bucket] += allocated
            remaining -= allocated
    return quotas


def allocate_holdout_quotas(
    class_sizes: Mapping[int, int], test_size: float
) -> dict[int, int]:
    """Allocate ceil(test_size * n) holdout rows across classes by largest remainder; ties favour the lower label."""
    if not 0 < test_size < 1:
        raise ValueError(f"the test size must lie between 0 and 1, not {test_size}")
    total = sum(class_sizes.values())
    test_fraction = (
        test_size
        if isinstance(test_size, Fraction)
        else Fraction(test_size).limit_denominator(1_000_000)
    )
    holdout_size = math.ceil(test_fraction * total)
    quotas = {
        label: holdout_size * size // total for label, size in class_sizes.items()
    }
    labels_by_remainder = sorted(
        class_sizes,
        key=lambda label: (-(holdout_size * class_sizes[label] % total), label),
    )
    for label in labels_by_remainder[: holdout_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def with_user_folds(
    cohort: DataFrame,
    num_folds: int,
    seed: int = DEFAULT_SEED,
    roles: ColumnRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Add a ``fold`` column from 1 to ``num_folds``, assigning all of a user's rows to the same fold."""
    user_hash = F.xxhash64(F.lit(seed), column(roles.user_id))
    return cohort.withColumn(
        FOLD, (F.pmod(user_hash, F.lit(num_folds)) + 1).cast("int")
    )


def count_classes(
    cohort: DataFrame, roles: ColumnRoles = DEFAULT_ROLES
) -> dict[int, int]:
    """Count the rows in class 0 and class 1, omitting absent classes."""
    return dict(
        labelled_rows(cohort, roles).groupBy(column(roles.target)).count().collect()
    )


def balanced_weight(
    class_sizes: Mapping[int, int], roles: ColumnRoles = DEFAULT_ROLES
) -> Column:
    """Return row weights that give each class the same total weight and sum to the row count."""
    nonzero_sizes = {label: size for label, size in class_sizes.items() if size}
    weights = {
        label: sum(nonzero_sizes.values()) / (len(nonzero_sizes) * size)
        for label, size in nonzero_sizes.items()
    }
    return _value_by_class(weights, roles).cast("double")


def with_class_weights(
    cohort: DataFrame, roles: ColumnRoles = DEFAULT_ROLES
) -> DataFrame:
    """Return the labelled rows with a balanced ``class_weight`` column."""
    return labelled_rows(cohort, roles).withColumn(
        CLASS_WEIGHT, balanced_weight(count_classes(cohort, roles), roles)
    )


def _value_by_class(values: Mapping[int, float], roles: ColumnRoles) -> Column:
    return F.when(column(roles.target) == 1, values.get(1, 0)).otherwise(
        values.get(0, 0)
    )
