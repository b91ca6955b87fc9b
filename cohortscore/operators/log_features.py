"""Point-in-time features of cohort members, built from the raw logs.

Each log is aggregated per user and day. The aggregates are unioned into one timeline, and window
functions partitioned by user compute all features together. No log is joined to the cohort, and each
user has at most one timeline row per log and calendar day, regardless of event volume.

Features never use data dated after their cohort day, which prevents leakage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cohortscore.functions.days import is_in_date_range, shift_day
from cohortscore.functions.values import flag, zero_if_null
from cohortscore.operators.cohorts import payments
from cohortscore.operators.joins import join_lookup, prefilter_by_keys
from cohortscore.schema import (
    COHORT_DATE,
    COHORT_KEY,
    STANDARD_FEATURES,
    TARGET,
    USER_ID,
)
from cohortscore.sources.tables import RawLogs

LOOKBACK_DAYS = 7
UNMAPPED_GROUP = "Unmapped"

# Engagement event types, keyed by the name of their count column.
ENGAGEMENT_EVENTS = {
    "sessions": "session_start",
    "app_launches": "app_launch",
    "notifications_clicked": "notification_click",
}


@dataclass(frozen=True)
class CohortDateRange:
    """Inclusive range of cohort dates to build. A bound of None leaves that side unbounded."""

    first: date | None = None
    last: date | None = None

    @property
    def lookback_start(self) -> date | None:
        return shift_day(self.first, -LOOKBACK_DAYS)

    def day_of(self, timestamp_col: str) -> Column:
        """Return a log row's date on the timeline.

        Rows before the first lookback window are needed only in aggregate, so their dates are clamped
        to a single day. Partial aggregation then reduces them to one row per user per partition.
        """
        day = F.col(timestamp_col).cast("date")
        if self.first is not None:
            day = F.greatest(day, F.lit(shift_day(self.lookback_start, -1)))
        return day.alias(COHORT_DATE)

    def contain(self, day: Column) -> Column:
        is_on_or_after_start = (
            F.lit(True) if self.first is None else day >= F.lit(self.first)
        )
        return (
            is_on_or_after_start
            if self.last is None
            else is_on_or_after_start & (day <= F.lit(self.last))
        )


ALL_DAYS = CohortDateRange()


@dataclass(frozen=True)
class FeatureGroup:
    """One log's daily aggregates per user, and the feature expressions to evaluate over the timeline."""

    daily: DataFrame
    features: dict[str, Column]


def recharge_features(
    recharges: DataFrame, date_range: CohortDateRange = ALL_DAYS
) -> DataFrame:
    """Compute same-day, lifetime and offer features for each cohort row."""
    return _evaluate_feature_groups(
        [_build_payment_group(recharges, date_range)], date_range
    )


def engagement_features(
    recharges: DataFrame, app_events: DataFrame, date_range: CohortDateRange = ALL_DAYS
) -> DataFrame:
    """Count sessions, launches and notification clicks in the seven days before each cohort row's date."""
    return _evaluate_feature_groups(
        [
            _build_membership_group(recharges, date_range),
            _build_engagement_group(app_events, date_range),
        ],
        date_range,
    )


def activity_features(
    recharges: DataFrame, app_events: DataFrame, date_range: CohortDateRange = ALL_DAYS
) -> DataFrame:
    """Compute ``recharge_features`` and ``engagement_features`` together."""
    return _evaluate_feature_groups(
        [
            _build_payment_group(recharges, date_range),
            _build_engagement_group(app_events, date_range),
        ],
        date_range,
    )


def consultation_features(
    recharges: DataFrame,
    consultations: DataFrame,
    date_range: CohortDateRange = ALL_DAYS,
) -> DataFrame:
    """Compute recent calls and paid minutes, mean prior rating and the free-call flag for each cohort row."""
    return _evaluate_feature_groups(
        [
            _build_membership_group(recharges, date_range),
            _build_consultation_group(consultations, date_range),
        ],
        date_range,
    )


def profile_features(
    recharges: DataFrame,
    user_profiles: DataFrame,
    campaigns: DataFrame,
    date_range: CohortDateRange = ALL_DAYS,
) -> DataFrame:
    """Compute tenure, device, location and acquisition features as of each cohort row's date."""
    features_df = _evaluate_feature_groups(
        [
            _build_membership_group(recharges, date_range),
            _build_profile_group(user_profiles, date_range),
        ],
        date_range,
    )
    return _reorder_cohort_columns(_unpack_profile(features_df, campaigns))


def build_cohort(
    logs: RawLogs,
    date_range: CohortDateRange = ALL_DAYS,
    targets: dict[str, int] | None = None,
) -> DataFrame:
    """Build the standard cohort table: keys, all features, then one 0/1 column per target.

    ``targets`` maps column names to horizons in days. A target is valid only if the logs cover
    its full window, which the caller must ensure.
    """
    groups = [
        _build_payment_group(logs.recharges, date_range, targets or {}),
        _build_engagement_group(logs.app_events, date_range),
        _build_consultation_group(logs.consultations, date_range),
        _build_profile_group(logs.user_profiles, date_range),
    ]
    return _reorder_cohort_columns(
        _unpack_profile(_evaluate_feature_groups(groups, date_range), logs.campaigns)
    )


def build_day_cohort(logs: RawLogs, day: date, horizon: int | None = None) -> DataFrame:
    """Build one day's cohort: a training table if ``horizon`` is given, otherwise a prediction table."""
    targets = None if horizon is None else {TARGET: horizon}
    user_logs = [
        logs.recharges,
        logs.app_events,
        logs.consultations,
        logs.user_profiles,
    ]
    prefiltered_logs = prefilter_by_keys(
        user_logs, payments(logs.recharges, day, day).select(USER_ID)
    )
    return build_cohort(
        RawLogs(*prefiltered_logs, logs.campaigns), CohortDateRange(day, day), targets
    )


def with_campaign(df: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Replace ``campaign_id`` with the campaign's ``acquisition_source`` and ``campaign_group``."""
    lookup_df = campaigns.select("campaign_id", "acquisition_source", "campaign_group")
    joined_df = join_lookup(df, lookup_df, ["campaign_id"], "left")
    return joined_df.withColumn(
        "campaign_group", F.coalesce("campaign_group", F.lit(UNMAPPED_GROUP))
    ).drop("campaign_id")


def is_engagement_event() -> Column:
    """Return whether an app event has an engagement type and a non-null user ID and timestamp."""
    has_required_fields = F.col(USER_ID).isNotNull() & F.col("event_at").isNotNull()
    return has_required_fields & F.col("event_type").isin(*ENGAGEMENT_EVENTS.values())


def engagement_counts() -> list[Column]:
    """Return one count aggregate per engagement type, to apply to deduplicated app events."""
    return [
        F.count_if(F.col("event_type") == event_type).alias(name)
        for name, event_type in ENGAGEMENT_EVENTS.items()
    ]


def _evaluate_feature_groups(
    groups: Sequence[FeatureGroup], date_range: CohortDateRange
) -> DataFrame:
    """Evaluate features over the union of the groups' daily aggregates, keeping payment days in ``date_range``."""
    timeline_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        (group.daily for group in groups),
    )
    feature_cols = [
        feature.alias(name)
        for group in groups
        for name, feature in group.features.items()
    ]
    features_df = timeline_df.withColumn(
        "_day_number", F.unix_date(COHORT_DATE)
    ).select(*COHORT_KEY, "_payments", *feature_cols)
    return features_df.filter(
        F.col("_payments").isNotNull() & date_range.contain(F.col(COHORT_DATE))
    ).drop("_payments")


def _reorder_cohort_columns(df: DataFrame) -> DataFrame:
    standard_cols = [
        name for name in (*COHORT_KEY, *STANDARD_FEATURES.names) if name in df.columns
    ]
    return df.select(
        *standard_cols, *(name for name in df.columns if name not in standard_cols)
    )


def _day_range_window(start: int, end: int) -> WindowSpec:
    """Return a per-user range window from ``start`` to ``end`` days relative to the current row's date."""
    return Window.partitionBy(USER_ID).orderBy("_day_number").rangeBetween(start, end)


def _sum_before(col_name: str, days_back: int = 1) -> Column:
    return zero_if_null(
        F.sum(col_name).over(_day_range_window(Window.unboundedPreceding, -days_back))
    )


def _lookback_sum(col_name: str) -> Column:
    """Sum over the lookback window by subtracting two running sums, which is cheaper than a sliding frame."""
    return _sum_before(col_name) - _sum_before(col_name, LOOKBACK_DAYS + 1)


def _build_membership_group(
    recharges: DataFrame, date_range: CohortDateRange
) -> FeatureGroup:
    payments_df = payments(recharges, date_range.first, date_range.last)
    return FeatureGroup(
        payments_df.groupBy(*COHORT_KEY).agg(F.count("*").alias("_payments")), {}
    )


def _build_payment_group(
    recharges: DataFrame,
    date_range: CohortDateRange,
    targets: dict[str, int] | None = None,
) -> FeatureGroup:
    targets = targets or {}
    deduplicated_df = (
        payments(
            recharges,
            last_day=shift_day(date_range.last, max(targets.values(), default=0)),
        )
        .withColumn("_coupon", F.col("coupon_code") != "")
        .select(
            "recharge_id",
            USER_ID,
            "paid_at",
            "amount",
            "wallet_balance_after",
            "_coupon",
            "is_promo",
        )
        .distinct()
    )
    balance = F.col("wallet_balance_after")
    daily_df = deduplicated_df.groupBy(USER_ID, date_range.day_of("paid_at")).agg(
        F.count("*").alias("_payments"),
        F.sum("amount").alias("_amount"),
        F.max_by(
            balance, F.when(balance.isNotNull(), F.struct("paid_at", "recharge_id"))
        ).alias("_balance"),
        F.bool_or("_coupon").alias("_coupon"),
        F.bool_or("is_promo").alias("_promo"),
    )
    features = {
        "recharge_amount_on_day": zero_if_null("_amount").cast("double"),
        "recharge_count_on_day": F.col("_payments"),
        "wallet_balance_after_recharge": F.col("_balance").cast("double"),
        "lifetime_recharge_count_before_day": _sum_before("_payments"),
        "lifetime_recharge_amount_before_day": _sum_before("_amount").cast("double"),
        "has_used_coupon_on_day": flag(F.col("_coupon")),
        "has_done_promo_recharge": flag(
            F.bool_or("_promo").over(_day_range_window(Window.unboundedPreceding, 0))
        ),
    }
    labels = {
        name: flag(F.count("_payments").over(_day_range_window(1, horizon)) > 0)
        for name, horizon in targets.items()
    }
    return FeatureGroup(daily_df, {**features, **labels})


def _build_engagement_group(
    app_events: DataFrame, date_range: CohortDateRange
) -> FeatureGroup:
    daily_df = (
        app_events.filter(
            is_engagement_event()
            & is_in_date_range(
                "event_at", date_range.lookback_start, shift_day(date_range.last, -1)
            )
        )
        .select("event_id", USER_ID, date_range.day_of("event_at"), "event_type")
        .distinct()
        .groupBy(*COHORT_KEY)
        .agg(*engagement_counts())
    )
    return FeatureGroup(
        daily_df, {f"{name}_last_7d": _lookback_sum(name) for name in ENGAGEMENT_EVENTS}
    )


def _build_consultation_group(
    consultations: DataFrame, date_range: CohortDateRange
) -> FeatureGroup:
    daily_df = (
        consultations.filter(
            is_in_date_range("started_at", last_day=shift_day(date_range.last, -1))
        )
        .select(
            "consultation_id",
            USER_ID,
            date_range.day_of("started_at"),
            "duration_seconds",
            "is_free",
            "rating",
        )
        .distinct()
        .groupBy(*COHORT_KEY)
        .agg(
            F.count("*").alias("_calls"),
            F.sum(F.when(~F.col("is_free"), F.col("duration_seconds"))).alias(
                "_paid_seconds"
            ),
            F.sum("rating").alias("_stars"),
            F.count("rating").alias("_ratings"),
            F.bool_or("is_free").alias("_free_call"),
        )
    )
    prior_days_window = _day_range_window(Window.unboundedPreceding, -1)
    features = {
        "consultations_last_7d": _lookback_sum("_calls"),
        "paid_consult_minutes_last_7d": _lookback_sum("_paid_seconds") / 60,
        "avg_consult_rating": F.try_divide(
            F.sum("_stars").over(prior_days_window),
            F.sum("_ratings").over(prior_days_window),
        ),
        "is_free_consultation_taken": flag(
            F.bool_or("_free_call").over(prior_days_window)
        ),
    }
    return FeatureGroup(daily_df, features)


def _build_profile_group(
    user_profiles: DataFrame, date_range: CohortDateRange
) -> FeatureGroup:
    # Pack each profile version into a struct so its null fields are not forward-filled from an older version.
    profile_struct = F.struct(
        "signup_date",
        "has_push_enabled",
        "country",
        "device_type",
        "city_tier",
        "campaign_id",
    )
    daily_df = (
        user_profiles.filter(is_in_date_range("updated_at", last_day=date_range.last))
        .groupBy(USER_ID, date_range.day_of("updated_at"))
        .agg(F.max_by(profile_struct, "updated_at").alias("_profile"))
    )
    latest_profile = F.last("_profile", ignorenulls=True).over(
        _day_range_window(Window.unboundedPreceding, 0)
    )
    return FeatureGroup(daily_df, {"_profile": latest_profile})


def _unpack_profile(df: DataFrame, campaigns: DataFrame) -> DataFrame:
    numeric_features = {
        "days_since_signup": F.datediff(COHORT_DATE, "signup_date").cast("long"),
        "has_push_enabled": F.col("has_push_enabled").cast("int"),
    }
    flattened_df = (
        df.select("*", "_profile.*")
        .withColumns(numeric_features)
        .drop("_profile", "signup_date")
    )
    return with_campaign(flattened_df, campaigns)
