"""Select the latest scores delivered by external models and evaluate their performance."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscore.functions.days import is_in_days
from cohortscore.functions.frames import so_far, throughout
from cohortscore.functions.scores import audience_size, is_probability, predicted_class
from cohortscore.functions.values import flag
from cohortscore.operators.cohorts import (
    DEFAULT_HORIZON,
    get_cohort_members,
    repeat_label,
    with_next_payment,
)
from cohortscore.operators.joins import join_lookup
from cohortscore.operators.metrics import (
    AUC,
    NEGATIVES,
    POSITIVES,
    compute_auc_with_totals,
)
from cohortscore.operators.ordering import GROUP_SIZE, get_latest_per_key
from cohortscore.operators.ranking import in_top_percent, rank_scores
from cohortscore.operators.selection import filter_evaluable_rows, labelled_rows
from cohortscore.schema import (
    COHORT_DATE,
    COHORT_KEY,
    DECILE,
    MODEL_NAME,
    RECHARGE_RATE,
    REPEATERS,
    SCORE,
    TARGET,
    USER_ID,
    USERS,
)

SCORE_KEY = (MODEL_NAME, *COHORT_KEY)
SCORE_VERSION = ("scored_at", "score_id")


def is_valid_delivery() -> Column:
    """Return true for scores in [0, 1] and false otherwise, including for null and NaN."""
    # Check NaN explicitly: Parquet statistics ignore it, so predicate pushdown could skip rows that should be rejected.
    return F.col(SCORE).isNotNull() & ~F.isnan(SCORE) & is_probability(SCORE)


def get_latest_deliveries(feed: DataFrame) -> DataFrame:
    """Return the latest valid delivery per model, user and cohort date. Invalid scores never supersede valid ones."""
    return get_latest_per_key(
        feed.filter(is_valid_delivery()), SCORE_KEY, SCORE_VERSION
    )


def current_scores(feed: DataFrame) -> DataFrame:
    return get_latest_deliveries(feed).select(*SCORE_KEY, SCORE)


def with_current_scores(cohort: DataFrame, feed: DataFrame) -> DataFrame:
    """Join model names and current scores to the cohort, returning one row per cohort row and model that scored it."""
    rows_per_day = dict(cohort.groupBy(COHORT_DATE).count().collect())
    cohort_feed = feed.filter(is_in_days(COHORT_DATE, rows_per_day.keys() - {None}))
    valid_deliveries = cohort_feed.filter(is_valid_delivery()).select(*SCORE_KEY, SCORE)
    scores = current_scores(cohort_feed)
    cohort_size = sum(rows_per_day.values())
    return join_lookup(
        cohort, scores, COHORT_KEY, size=cohort_size, superset=valid_deliveries
    )


def compare_models(scored_df: DataFrame, feed: DataFrame) -> DataFrame:
    """Compare each external model with the stored scores, using only the rows scored by both."""
    stored_scores = filter_evaluable_rows(scored_df).select(
        *COHORT_KEY, TARGET, F.col(SCORE).alias("stored")
    )
    paired_scores = with_current_scores(stored_scores, feed).withColumnRenamed(
        SCORE, "challenger"
    )
    flagged_df = paired_scores.withColumn(
        "_changed", flag(predicted_class("stored") != predicted_class("challenger"))
    )
    unpivoted_df = flagged_df.unpivot(
        [MODEL_NAME, TARGET, "_changed"], ["challenger", "stored"], "_side", SCORE
    )
    auc_df = compute_auc_with_totals(
        unpivoted_df, [MODEL_NAME, "_side"], {"class_changes": F.col("_changed")}
    )
    return auc_df.groupBy(MODEL_NAME).agg(
        F.max(F.col(POSITIVES) + F.col(NEGATIVES)).alias("row_count"),
        *(
            F.max(F.when(F.col("_side") == side, F.col(AUC))).alias(f"{side}_auc")
            for side in ("challenger", "stored")
        ),
        F.max("class_changes").alias("class_changes"),
    )


def realised_decile_gains(
    feed: DataFrame,
    recharges: DataFrame,
    observed_through: date,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Compute observed gains for each model's daily deciles, pooled over all days with a closed label window."""
    outcomes = with_next_payment(get_cohort_members(recharges)).withColumn(
        TARGET, repeat_label(horizon, observed_through)
    )
    labelled_scores = current_scores(feed).join(
        labelled_rows(outcomes).select(*COHORT_KEY, TARGET), list(COHORT_KEY)
    )
    deciles = (
        rank_scores(labelled_scores, [MODEL_NAME, COHORT_DATE])
        .groupBy(MODEL_NAME, DECILE)
        .agg(F.count("*").alias(USERS), F.sum(TARGET).alias(REPEATERS))
    )
    decile_window = Window.partitionBy(MODEL_NAME).orderBy(DECILE)
    cumulative_repeaters, total_repeaters = (
        F.sum(REPEATERS).over(frame(decile_window)) for frame in (so_far, throughout)
    )
    return deciles.withColumns(
        {
            RECHARGE_RATE: F.col(REPEATERS) / F.col(USERS),
            "cumulative_capture_rate": cumulative_repeaters
            / F.greatest(total_repeaters, F.lit(1)),
        }
    )


def audience_overlap(feed: DataFrame, percent: float = 10) -> DataFrame:
    """For each day and model pair, count the users both rank in the top ``percent`` of their common users.

    The common users differ between model pairs, so each score is ranked once for every other
    model that scored the same user. Users are never cross-joined.
    """
    model_names = F.collect_set(MODEL_NAME).over(Window.partitionBy(*COHORT_KEY))
    pairwise_scores = (
        current_scores(feed)
        .withColumn("_scorers", model_names)
        .select(
            *SCORE_KEY,
            SCORE,
            F.explode(F.array_remove("_scorers", F.col(MODEL_NAME))).alias("_rival"),
        )
    )
    top_scores = rank_scores(
        pairwise_scores, [COHORT_DATE, MODEL_NAME, "_rival"]
    ).filter(in_top_percent(percent))
    model_pair = [
        F.least(MODEL_NAME, "_rival").alias("model_a"),
        F.greatest(MODEL_NAME, "_rival").alias("model_b"),
    ]
    overlaps = (
        top_scores.groupBy(COHORT_DATE, *model_pair, USER_ID)
        .agg(F.count("*").alias("_picks"), F.max(GROUP_SIZE).alias(GROUP_SIZE))
        .groupBy(COHORT_DATE, "model_a", "model_b")
        .agg(
            F.max(GROUP_SIZE).alias("common_users"),
            F.count_if(F.col("_picks") == 2).alias("shared_users"),
        )
    )
    size = audience_size(F.col("common_users"), percent)
    return overlaps.select(
        COHORT_DATE,
        "model_a",
        "model_b",
        "common_users",
        size.alias("audience_size"),
        "shared_users",
        (F.col("shared_users") / size).alias("overlap_rate"),
    )
