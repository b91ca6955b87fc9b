from __future__ import annotations

import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortscore.operators.splitting import (
    allocate_holdout_quotas,
    stratified_split,
    with_class_weights,
)
from cohortscore.queries import preparation
from cohortscore.schema import COHORT_KEY, TARGET
from cohortscore.sources.tables import load_table, small_table
from tests.brute_force import rank_correlation
from tests.comparison import assert_same_rows


def count_held_out_classes(split_df) -> Counter:
    return Counter(row[TARGET] for row in split_df.collect() if row.dataset == "test")


def test_holdout_quotas_use_largest_remainder_method():
    assert allocate_holdout_quotas({1: 70, 0: 31}, 0.2) == {1: 15, 0: 6}
    assert allocate_holdout_quotas({0: 2, 1: 2}, 0.2) == {0: 1, 1: 0}
    assert allocate_holdout_quotas({0: 100}, 0.07) == {0: 7}
    with pytest.raises(ValueError, match="test size"):
        allocate_holdout_quotas({0: 1}, 1.0)


@settings(database=None)
@given(st.integers(1, 10**15), st.integers(1, 10**15))
def test_quotas_sum_to_holdout_size_and_preserve_class_proportions(
    negatives, positives
):
    quotas = allocate_holdout_quotas({0: negatives, 1: positives}, 0.2)
    total = negatives + positives
    assert sum(quotas.values()) == -(-total // 5)
    assert abs(quotas[1] * total - sum(quotas.values()) * positives) < total


def test_split_preserves_labelled_rows_meets_quotas_and_is_random(spark, data_dir):
    split_df = preparation.stratified_split(spark, data_dir)
    cohort_df = load_table(spark, data_dir, "train_cohort").select(*COHORT_KEY, TARGET)
    labelled_rows = [row for row in cohort_df.collect() if row[TARGET] in (0, 1)]
    assert_same_rows(split_df.drop("dataset"), labelled_rows)
    assert count_held_out_classes(split_df) == allocate_holdout_quotas(
        Counter(row[TARGET] for row in labelled_rows), 0.2
    )
    split_pdf = split_df.toPandas()
    for key_col in COHORT_KEY:
        assert abs(
            rank_correlation(split_pdf[key_col], split_pdf["dataset"] == "test")
        ) < 4 / math.sqrt(len(split_pdf))


def test_split_depends_on_seed_but_not_partitioning_or_column_order(
    spark, spread_out, awkward_dir
):
    cohort_df = load_table(spark, awkward_dir, "train_cohort")
    split_df = stratified_split(cohort_df)
    repartitioned_df = (
        load_table(spread_out, awkward_dir, "train_cohort")
        .repartition(7)
        .select(cohort_df.columns[::-1])
    )
    assert_same_rows(
        stratified_split(repartitioned_df).select(split_df.columns), split_df.collect()
    )

    reseeded_df = stratified_split(cohort_df, seed=7)
    assert count_held_out_classes(reseeded_df) == count_held_out_classes(split_df)
    assert not reseeded_df.exceptAll(split_df).isEmpty()


def test_hot_key_is_split_proportionally_between_train_and_test(spread_out):
    rows = [(1, 0)] * 1000 + [(user, user % 2) for user in range(2, 2002)]
    split_df = stratified_split(
        small_table(spread_out, rows, f"user_id long, {TARGET} int")
    )
    assert count_held_out_classes(split_df) == {0: 400, 1: 200}
    assert 190 <= split_df.where("user_id = 1 and dataset = 'test'").count() <= 210


def test_split_returns_no_rows_for_empty_input(spark, empty_dir):
    assert preparation.stratified_split(spark, empty_dir).collect() == []


def test_class_weights_balance_classes(spark):
    cohort_df = small_table(spark, zip([1, 1, 1, 0, 2, None]), f"{TARGET} int")
    assert_same_rows(with_class_weights(cohort_df), [(1, 2 / 3)] * 3 + [(0, 2.0)])
    assert_same_rows(
        with_class_weights(cohort_df.where(F.col(TARGET) == 1)), [(1, 1.0)] * 3
    )
