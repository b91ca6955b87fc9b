"""Approximate aggregations with known error bounds, for when an exact result is not worth a shuffle.

Each uses fixed-size sketches that merge across partitions, so input rows are scanned but not shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscore.functions.frames import preceding_rows_frame
from cohortscore.functions.scores import DECILES, percent_to_fraction
from cohortscore.functions.values import (
    column,
    constant_array,
    finite,
    group_key,
    zero_if_null,
)
from cohortscore.operators.cohorts import payments
from cohortscore.operators.distributions import (
    FEATURE,
    ROW_COUNT,
    SKETCH_ACCURACY,
    VALUE,
    coalesce_for_sketching,
    unpivot_features_by_index,
    with_feature_names,
)
from cohortscore.operators.joins import join_lookup
from cohortscore.operators.metrics import NEGATIVES, POSITIVES
from cohortscore.operators.selection import filter_evaluable_rows, filter_scored_rows
from cohortscore.operators.summaries import fill_missing_keys
from cohortscore.schema import COHORT_DATE, DECILE, DEFAULT_ROLES, USER_ID, ColumnRoles
from cohortscore.sources.storage import checkpoint

# With 2 ** 9 - 1 cut points, at most 1/510 of the positives, plus sketch error, fall between adjacent cut points.
_SEARCH_STEPS = 9

# 2 ** 14 registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14


def estimate_decile_cutoffs(
    scored_df: DataFrame, by: Sequence[str] = (), roles: ColumnRoles = DEFAULT_ROLES
) -> DataFrame:
    """Estimate the minimum score of deciles 1 to 9 per group. Each cutoff is a score present in the data."""
    quantiles = [(DECILES - decile) / DECILES for decile in range(1, DECILES)]
    cutoffs = F.percentile_approx(column(roles.score), quantiles, SKETCH_ACCURACY)
    group_cols = [column(name) for name in by]
    return (
        coalesce_for_sketching(filter_scored_rows(scored_df, roles))
        .groupBy(*group_cols)
        .agg(F.count("*").alias(ROW_COUNT), cutoffs.alias("_cutoffs"))
        .select(
            *group_cols,
            ROW_COUNT,
            F.posexplode("_cutoffs").alias("_index", "cutoff_score"),
        )
        .select(
            *group_cols, (F.col("_index") + 1).alias(DECILE), ROW_COUNT, "cutoff_score"
        )
    )


def filter_approx_top_percent(
    scored_df: DataFrame, percent: float, roles: ColumnRoles = DEFAULT_ROLES
) -> DataFrame:
    """Return rows at or above the estimated cutoff score. Tied scores are all included or all excluded."""
    valid_df = filter_scored_rows(scored_df, roles)
    score = column(roles.score)
    cutoff = F.percentile_approx(
        score, float(1 - percent_to_fraction(percent)), SKETCH_ACCURACY
    )
    return valid_df.filter(
        score >= F.lit(coalesce_for_sketching(valid_df).agg(cutoff).first()[0])
    )


def estimate_medians(cohort: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each numeric feature's observed and missing counts, with its approximate median as ``fill_value``."""
    by_feature = unpivot_features_by_index(
        coalesce_for_sketching(cohort), features, finite
    ).groupBy(FEATURE)
    summary = by_feature.agg(
        F.count(VALUE).alias("observed_values"),
        F.count_if(F.isnull(VALUE)).alias("missing_values"),
        F.percentile_approx(VALUE, 0.5, SKETCH_ACCURACY).alias("fill_value"),
    )
    full_summary = fill_missing_keys(
        with_feature_names(summary, features), FEATURE, features
    )
    return full_summary.fillna(0, ["observed_values", "missing_values"])


def estimate_auc_bounds(
    scored_df: DataFrame, by: Sequence[str] = (), roles: ColumnRoles = DEFAULT_ROLES
) -> DataFrame:
    """Estimate AUC per group, with guaranteed bounds less than 0.0025 apart.

    Scores are binned at quantiles of the positives, and each cut point gets its own bin, so heavy
    ties do not reduce accuracy. Only pairs within a bin between two cut points have unknown order:
    the lower bound counts them all as discordant, and the upper bound as concordant.
    """
    score = column(roles.score)
    target = column(roles.target)
    evaluable_df = filter_evaluable_rows(scored_df, roles).select(
        group_key(by).alias("_group"), score, target
    )

    last_cut_index = 2**_SEARCH_STEPS - 2
    quantiles = constant_array(
        (i / last_cut_index for i in range(last_cut_index + 1)), "double"
    )
    sketch = F.percentile_approx(score, quantiles, SKETCH_ACCURACY)
    cut_points = (
        coalesce_for_sketching(evaluable_df.filter(target == 1))
        .groupBy("_group")
        .agg(sketch.alias("_cuts"))
    )
    binned_df = _with_cuts_below(
        join_lookup(evaluable_df, cut_points, ["_group"], "left"), score
    )
    is_cut_point = F.coalesce(
        F.get("_cuts", F.col("_cuts_below")) == score, F.lit(False)
    )
    bin_counts = binned_df.groupBy(
        "_group", "_cuts_below", is_cut_point.alias("_on_cut")
    ).agg(
        F.count_if(target == 1).alias(POSITIVES),
        F.count_if(target == 0).alias(NEGATIVES),
    )

    # A group has at most 1,023 bins.
    bin_window = Window.partitionBy("_group").orderBy("_cuts_below", "_on_cut")
    negatives_below = zero_if_null(
        F.sum(NEGATIVES).over(preceding_rows_frame(bin_window))
    )
    positives = F.col(POSITIVES).cast("double")
    pair_count = positives * F.col(NEGATIVES)
    group_totals = (
        bin_counts.withColumn(
            "_won",
            positives * negatives_below
            + F.when(F.col("_on_cut"), pair_count / 2).otherwise(0),
        )
        .groupBy("_group")
        .agg(
            F.sum("_won").alias("_won"),
            F.sum(F.when(F.col("_on_cut"), 0).otherwise(pair_count)).alias(
                "_undecided"
            ),
            F.sum(POSITIVES).alias(POSITIVES),
            F.sum(NEGATIVES).alias(NEGATIVES),
        )
    )
    estimates = [
        F.try_divide(F.col("_won") + weight * F.col("_undecided"), pair_count).alias(
            name
        )
        for name, weight in (("auc_estimate", 0.5), ("auc_low", 0.0), ("auc_high", 1.0))
    ]
    return group_totals.select(
        *(F.col("_group")[name].alias(name) for name in by),
        POSITIVES,
        NEGATIVES,
        *estimates,
    )


def _with_cuts_below(df: DataFrame, score: Column) -> DataFrame:
    """Add ``_cuts_below``, the number of entries in the sorted ``_cuts`` array below the score, using binary search."""
    cuts_below = F.col("_cuts_below")
    df = df.withColumn("_cuts_below", F.lit(0))
    for stride in (2**step for step in reversed(range(_SEARCH_STEPS))):
        is_below_score = F.get("_cuts", cuts_below + (stride - 1)) < score
        df = df.withColumn(
            "_cuts_below",
            F.when(is_below_score, cuts_below + stride).otherwise(cuts_below),
        )
    return df


def estimate_cohort_reach(
    recharges: DataFrame,
    app_events: DataFrame,
    payer_days: int = 30,
    active_days: int = 7,
) -> DataFrame:
    """Estimate distinct same-day payers, recent payers and recently active app users for each cohort date.

    Each log is aggregated into one HyperLogLog sketch per day. The trailing windows merge these
    sketches, so no log row is read more than once.
    """
    payer_sketches = checkpoint(_build_daily_sketches(payments(recharges), "paid_at"))
    active_user_sketches = _build_daily_sketches(app_events, "event_at")
    windows = {
        "cohort_users": (payer_sketches, 1),
        f"payers_{payer_days}d": (payer_sketches, payer_days),
        f"active_users_{active_days}d": (active_user_sketches, active_days),
    }
    reach = None
    for name, (sketches, days) in windows.items():
        cohort_date = F.explode(F.sequence("_day", F.date_add("_day", days - 1))).alias(
            COHORT_DATE
        )
        estimate = F.hll_sketch_estimate(F.hll_union_agg("_users")).alias(name)
        counts = (
            sketches.select(cohort_date, "_users").groupBy(COHORT_DATE).agg(estimate)
        )
        reach = counts if reach is None else reach.join(counts, COHORT_DATE, "left")
    return reach.fillna(0)


def _build_daily_sketches(log_df: DataFrame, timestamp_col: str) -> DataFrame:
    valid_df = log_df.filter(
        F.col(USER_ID).isNotNull() & F.col(timestamp_col).isNotNull()
    )
    day = F.col(timestamp_col).cast("date").alias("_day")
    return (
        coalesce_for_sketching(valid_df)
        .groupBy(day)
        .agg(F.hll_sketch_agg(USER_ID, _HLL_BITS).alias("_users"))
    )
