from __future__ import annotations

import random
import statistics
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortscore.functions.values import finite
from cohortscore.operators import distributions, ordering
from cohortscore.operators.batches import split_by_arrival
from cohortscore.operators.distributions import (
    compute_column_medians,
    compute_exact_medians,
    value_counts,
)
from cohortscore.operators.ordering import (
    get_latest_per_key,
    with_rank,
    with_running_totals,
)
from cohortscore.sources.tables import load_table, small_table
from tests.comparison import assert_same_rows


def partition_sizes(df) -> list[int]:
    return [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "a", "b", None]), st.integers(0, 9)),
        max_size=60,
    )
)
def test_ranks_follow_sort_order_within_each_group(spread_out, rows):
    ranked_df = with_rank(
        small_table(spread_out, rows, "g string, x int"), [F.desc("x")], "rank", ["g"]
    )
    expected = [
        (group, value, rank, size)
        for group, size in Counter(group for group, _ in rows).items()
        for rank, value in enumerate(
            sorted((x for g, x in rows if g == group), reverse=True), 1
        )
    ]
    assert_same_rows(ranked_df, expected)


def test_global_ranks_are_ordered_across_partitions(spread_out):
    df = spread_out.range(3000, numPartitions=7).select(F.xxhash64("id").alias("x"))
    ranked_df = with_rank(df, [F.col("x")], "rank")
    ranked_rows = ranked_df.collect()
    assert len(partition_sizes(ranked_df)) == 5
    assert [row.rank for row in ranked_rows] == list(range(1, 3001))
    assert [row.x for row in ranked_rows] == sorted(row.x for row in ranked_rows)


def test_ranking_duplicate_rows_avoids_partition_skew(spread_out):
    duplicates_df = spread_out.range(6000, numPartitions=20).select(
        F.least("id", F.lit(0)).alias("x")
    )
    ranked_df = with_rank(duplicates_df, [F.col("x")], "rank")
    assert max(partition_sizes(ranked_df)) <= 1800
    assert sorted(row.rank for row in ranked_df.collect()) == list(range(1, 6001))


@pytest.mark.parametrize("slice_rows", [7, ordering.SLICE_ROWS])
def test_running_totals_continue_across_slices(spread_out, monkeypatch, slice_rows):
    monkeypatch.setattr(ordering, "SLICE_ROWS", slice_rows)
    weights = {
        (group, value): (value * 7) % 5 for group in ("a", None) for value in range(200)
    }
    df = small_table(
        spread_out,
        [(*key, weight) for key, weight in weights.items()],
        "g string, x int, w long",
    )
    expected = [
        (
            group,
            value,
            weight,
            sum(weights[group, lower] for lower in range(value)),
            400,
        )
        for (group, value), weight in weights.items()
    ]
    assert_same_rows(with_running_totals(df, ["w"], "x", ["g"]), expected)


def test_medians_are_exact_for_every_group_size(spread_out):
    rng = random.Random(3)
    groups = {
        size: [float(rng.randint(0, 12)) for _ in range(size)] for size in range(1, 30)
    }
    df = small_table(
        spread_out,
        [(size, x) for size, values in groups.items() for x in values],
        "g int, x double",
    )
    medians_df = compute_exact_medians(value_counts(df, ["x"], finite, ["g"]), ["g"])
    assert_same_rows(
        medians_df,
        [(size, "x", statistics.median(values)) for size, values in groups.items()],
    )


@pytest.mark.parametrize(
    "quantiles",
    [(0.4, 0.6), (0.1, 0.2), (0.8, 0.9)],
    ids=["hit", "too low", "too high"],
)
def test_medians_are_exact_regardless_of_pilot_sample_bounds(
    spread_out, monkeypatch, quantiles
):
    monkeypatch.setattr(distributions, "PILOT_ROWS", 500)
    monkeypatch.setattr(distributions, "PILOT_QUANTILES", quantiles)
    df = spread_out.range(6000, numPartitions=3).selectExpr(
        "id as even",
        "nullif(id, 0) as odd",
        "int(id >= 3000) as flag",
        "if(id = 7, 1.5D, null) as rare",
        "null as no",
    )
    assert compute_column_medians(df, df.columns) == {
        "even": 2999.5,
        "odd": 3000,
        "flag": 0.5,
        "rare": 1.5,
    }


def test_latest_per_key_applies_group_limit_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).select(
        F.least("id", F.lit(1)).alias("key"), "id"
    )
    latest_df = get_latest_per_key(df, ["key"], ["id"])
    plan = latest_df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan.split("Exchange")[-1]
    assert_same_rows(latest_df, [(0, 0), (1, 99)])


def test_arrival_batches_contain_each_row_exactly_once(spread_out, awkward_dir):
    events_df = load_table(spread_out, awkward_dir, "app_events")
    batches = [
        batch_df.collect()
        for batch_df in split_by_arrival(events_df, "event_at", batches=4)
    ]
    assert len(batches) == 4 and all(batches)
    assert_same_rows(events_df, [row for batch in batches for row in batch])
