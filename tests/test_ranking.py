from __future__ import annotations

from collections import Counter
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from cohortscore.functions.scores import ScoreBands, audience_size, decile_of_rank
from cohortscore.operators.rank_totals import aggregate_by_rank_bucket
from cohortscore.operators.ranking import rank_scores, top_percent, with_band_and_class
from cohortscore.queries import audiences
from cohortscore.sources.tables import small_table
from tests.brute_force import expected_deciles
from tests.comparison import assert_same_rows


def scored(spark, scores):
    return small_table(
        spark, enumerate(scores, 1), "user_id long, propensity_score double"
    )


def test_deciles_divide_rank_range_evenly(spark):
    ranks_df = spark.range(1, 130).select(
        "id", F.explode(F.sequence(F.lit(1), "id")).alias("rank")
    )
    deciles_pdf = ranks_df.withColumn(
        "decile", decile_of_rank(F.col("rank"), F.col("id"))
    ).toPandas()
    deciles_by_size = (
        deciles_pdf.sort_values("rank").groupby("id")["decile"].apply(list)
    )
    assert all(
        deciles_by_size[size] == expected_deciles(size)
        for size in deciles_by_size.index
    )
    assert list(Counter(deciles_by_size[15]).values()) == [2, 1, 2, 1, 2, 1, 1, 2, 1, 2]
    assert [deciles_by_size[size] for size in (5, 3, 2, 1)] == [
        [1, 3, 5, 8, 10],
        [1, 5, 10],
        [1, 10],
        [1],
    ]
    assert deciles_by_size[91][63] == 7


def test_rank_arithmetic_is_exact_for_huge_cohorts(spark):
    size = F.lit(10**17 + 1)
    exprs = [
        decile_of_rank(F.lit(10**16 + 1), size),
        decile_of_rank(F.lit(10**16 + 2), size),
        audience_size(size, 10),
    ]
    assert tuple(spark.range(1).select(*exprs).first()) == (1, 2, 10**16)


def test_tied_scores_are_assigned_deciles_in_key_order(spread_out):
    ranked_df = rank_scores(scored(spread_out, [0.5] * 20 + [None, nan, inf, -inf]))
    assert [(row.user_id, row.score_decile) for row in ranked_df.collect()] == [
        (n + 1, n // 2 + 1) for n in range(20)
    ]


@pytest.mark.parametrize(
    "size, percent, expected",
    [
        (1500, 10, 150),
        (15, 10, 1),
        (5, 10, 1),
        (0, 10, 0),
        (100, 29, 29),
        (1000, 0.3, 3),
        (7, 100, 7),
    ],
)
def test_top_percent_rounds_down_and_excludes_ties_past_cutoff(
    spread_out, size, percent, expected
):
    top_df = top_percent(
        scored(spread_out, [1 - (i // 4) / 1000 for i in range(size)]), percent
    )
    assert sorted(row.user_id for row in top_df.collect()) == list(
        range(1, expected + 1)
    )


def test_top_percent_is_exact_despite_quantile_sketch_error(spread_out):
    permuted_score = (F.col("id") * 7919 % 120_000).cast("double")
    df = spread_out.range(120_000, numPartitions=6).select(
        permuted_score.alias("propensity_score")
    )
    assert tuple(
        top_percent(df, 10).agg(F.count("*"), F.min("propensity_score")).first()
    ) == (12_000, 108_000)


@pytest.mark.parametrize(
    "spread", [1.0, 0.01, 1e-9], ids=["spread out", "narrow", "within one step"]
)
def test_decile_aggregates_match_full_ranking(spread_out, spread):
    df = spread_out.range(20_003, numPartitions=4).select(
        F.col("id").alias("user_id"),
        F.when(F.col("id") > 5000, "a").alias("group"),
        (0.3 + spread * F.pmod(F.xxhash64("id"), F.lit(3000)) / 3000).alias(
            "propensity_score"
        ),
        (F.hash("id") > 0).cast("int").alias("future_recharged"),
    )
    agg_exprs = [
        F.count("*"),
        *(agg("propensity_score") for agg in (F.min, F.max, F.avg)),
        F.sum("future_recharged"),
    ]
    expected = (
        rank_scores(df, ["group"])
        .groupBy("group", "score_decile")
        .agg(*agg_exprs)
        .collect()
    )
    assert_same_rows(
        aggregate_by_rank_bucket(df, "score_decile", decile_of_rank, ["group"]),
        expected,
    )


def test_ranked_scores_are_sorted_descending(spread_out, awkward_dir):
    rows = audiences.ranked_scores(spread_out, awkward_dir).collect()
    assert rows == sorted(
        rows,
        key=lambda row: (-row.propensity_score, row.user_id, row.cohort_recharge_date),
    )


def test_score_bands_include_upper_bound(spark):
    expected = {
        0.0: ("0.00-0.20", 0),
        0.2: ("0.00-0.20", 0),
        0.2000001: ("0.20-0.40", 0),
        0.5: ("0.40-0.60", 1),
        0.8: ("0.60-0.80", 1),
        1.00001: ("0.80-1.00", 1),
        1.1: (None, 1),
        -0.1: (None, 0),
        nan: (None, None),
        inf: (None, None),
        None: (None, None),
    }
    banded_rows = with_band_and_class(scored(spark, expected)).collect()
    assert [(row.score_bucket, row.predicted_class) for row in banded_rows] == list(
        expected.values()
    )


def test_rejects_invalid_band_edges_and_percentages():
    assert ScoreBands((0, 0.5, 1)).labels == ["0.00-0.50", "0.50-1.00"]
    for edges in [(0.5,), (0, 0.6, 0.4, 1), (0, 0.001, 0.002, 1)]:
        with pytest.raises(ValueError, match="band edges"):
            ScoreBands(edges)
    for percent in (0, 101):
        with pytest.raises(ValueError, match="percentage"):
            audience_size(None, percent)
