"""Campaign targeting from model scores: contact waves, volume planning and retention nudges."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscore.functions.days import is_in_date_range
from cohortscore.functions.scores import DEFAULT_BANDS, ScoreBands
from cohortscore.functions.values import (
    category_or_unknown,
    column,
    finite,
    zero_if_null,
)
from cohortscore.operators.cohorts import (
    get_cohort_members,
    has_repeat_within,
    is_window_closed,
    with_next_payment,
)
from cohortscore.operators.joins import prefilter_by_keys
from cohortscore.operators.ranking import in_top_percent, rank_scores
from cohortscore.operators.score_feed import current_scores
from cohortscore.operators.selection import filter_scored_rows
from cohortscore.schema import (
    BUCKET,
    COHORT_DATE,
    COHORT_KEY,
    DEFAULT_ROLES,
    MODEL_NAME,
    RANK,
    SCORE,
    USER_ID,
    ColumnRoles,
)
from cohortscore.sources.storage import checkpoint

WAVE = "wave"

# Cumulative cutoff for each wave, as the top percentage of a day's users by score.
WAVE_PERCENTS = (10, 20)


def assign_campaign_waves(
    scored_df: DataFrame,
    wave_percents: Sequence[float] = WAVE_PERCENTS,
    roles: ColumnRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Return each day's top-scoring users with their rank and ``wave``.

    A user is contacted once per day, so rows are deduplicated by user and day, keeping the highest score.
    """
    max_score = F.max(column(roles.score)).alias(roles.score)
    users_df = (
        filter_scored_rows(scored_df, roles)
        .groupBy(column(roles.cohort_date), column(roles.user_id))
        .agg(max_score)
    )
    wave = F.coalesce(
        *(
            F.when(in_top_percent(percent), n)
            for n, percent in enumerate(sorted(wave_percents), 1)
        )
    )
    ranked_df = rank_scores(users_df, [roles.cohort_date], roles)
    return ranked_df.select(
        *map(column, users_df.columns), RANK, wave.alias(WAVE)
    ).filter(F.col(WAVE).isNotNull())


def build_volume_plan(
    scored_df: DataFrame,
    segment_col: str = "acquisition_source",
    amount_col: str = "recharge_amount_on_day",
    bands: ScoreBands = DEFAULT_BANDS,
    roles: ColumnRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Compute row count, distinct users, row share and mean amount per segment and band, including empty bands."""
    band_stats_df = (
        filter_scored_rows(scored_df, roles)
        .withColumn(BUCKET, bands.label(roles.score))
        .filter(F.col(BUCKET).isNotNull())
        .groupBy(category_or_unknown(segment_col).alias(segment_col), BUCKET)
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct(column(roles.user_id)).alias("users"),
            F.avg(finite(amount_col)).alias("amount"),
        )
    )
    # collect_list is bounded: each segment has at most one entry per band.
    segments_df = band_stats_df.groupBy(column(segment_col)).agg(
        F.sum("rows").alias("_segment_rows"),
        F.map_from_entries(
            F.collect_list(F.struct(BUCKET, F.struct("rows", "users", "amount")))
        ).alias("_cells"),
    )
    band_stats = F.col("_cells")[F.col(BUCKET)]
    return segments_df.withColumn(BUCKET, F.explode(F.lit(bands.labels))).select(
        column(segment_col),
        BUCKET,
        zero_if_null(band_stats["rows"]).alias("row_count"),
        zero_if_null(band_stats["users"]).alias("distinct_users"),
        (zero_if_null(band_stats["rows"]) / F.col("_segment_rows")).alias(
            "source_share"
        ),
        band_stats["amount"].alias("avg_amount"),
    )


def select_retention_nudges(
    score_feed: DataFrame,
    recharges: DataFrame,
    app_events: DataFrame,
    model_name: str,
    observed_through: date,
    score_threshold: float = 0.6,
    days_without_payment: int = 3,
) -> DataFrame:
    """Return high-scoring users with no repeat payment within ``days_without_payment``, and their last active date."""
    high_score_df = current_scores(
        score_feed.filter(F.col(MODEL_NAME) == model_name)
    ).filter(F.col(SCORE) > score_threshold)
    members_df = with_next_payment(
        get_cohort_members(recharges, last_day=observed_through)
    )
    no_repeat_df = members_df.filter(
        is_window_closed(days_without_payment, observed_through)
        & ~has_repeat_within(days_without_payment)
    )
    window_end = F.date_add(COHORT_DATE, days_without_payment).alias("_day")
    candidates_df = checkpoint(
        high_score_df.join(no_repeat_df, list(COHORT_KEY)).select(
            *COHORT_KEY, SCORE, window_end
        )
    )
    (events_df,) = prefilter_by_keys([app_events], candidates_df.select(USER_ID))

    # Deduplicate events by user and day, then use a window for an as-of lookup of each candidate's last active day.
    active_days_df = (
        events_df.filter(
            F.col(USER_ID).isNotNull()
            & is_in_date_range("event_at", last_day=observed_through)
        )
        .select(USER_ID, F.col("event_at").cast("date").alias("_day"))
        .distinct()
        .withColumn("_active_day", F.col("_day"))
    )
    cumulative_window = (
        Window.partitionBy(USER_ID)
        .orderBy("_day")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        candidates_df.unionByName(active_days_df, allowMissingColumns=True)
        .withColumn("last_active_date", F.max("_active_day").over(cumulative_window))
        .filter(F.col(SCORE).isNotNull())
        .select(
            *COHORT_KEY,
            SCORE,
            F.date_add("_day", 1).alias("nudge_date"),
            "last_active_date",
        )
    )
