"""Measure training-serving skew between nightly scoring features and those rebuilt from complete logs.

Features are computed once, from the complete logs. Served values are derived by removing the
contribution of late-arriving rows, which avoids shuffling a second timeline of the full logs.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscore.functions.frames import so_far
from cohortscore.functions.values import flag, zero_if_null
from cohortscore.operators import log_features
from cohortscore.operators.cohorts import payments
from cohortscore.schema import COHORT_DATE, COHORT_KEY, USER_ID

# Delay between the end of a day and its scoring run.
SCORING_DELAY = timedelta(hours=2)

_DECIMAL_TYPE = "decimal(30,2)"

# Features that depend only on payments made on the cohort date.
_ON_DAY_FEATURES = (
    "recharge_amount_on_day",
    "recharge_count_on_day",
    "wallet_balance_after_recharge",
    "has_used_coupon_on_day",
)


def compute_serving_skew(
    recharges: DataFrame, app_events: DataFrame, delay: timedelta = SCORING_DELAY
) -> DataFrame:
    """Return served, missed and changed user counts and the mean absolute difference per cohort date and feature."""
    final_features = log_features.activity_features(recharges, app_events)
    feature_names = [name for name in final_features.columns if name not in COHORT_KEY]

    def build_feature_array(prefix: str) -> Column:
        return F.array(
            *(F.col(prefix + name).cast(_DECIMAL_TYPE) for name in feature_names)
        )

    served_array = F.when(F.col("_was_served"), build_feature_array("_served_")).alias(
        "_served"
    )
    paired_df = _served(final_features, recharges, app_events, delay).select(
        COHORT_DATE, build_feature_array("").alias("_final"), served_array
    )
    exploded_df = paired_df.select(
        COHORT_DATE, "_served", F.posexplode("_final").alias("_number", "_value")
    )
    was_served = F.isnotnull("_served")
    served_value = F.col("_served")[F.col("_number")]
    return exploded_df.groupBy(
        COHORT_DATE, F.lit(feature_names)[F.col("_number")].alias("feature")
    ).agg(
        F.count_if(was_served).alias("served_users"),
        F.count_if(~was_served).alias("missed_users"),
        F.count_if(was_served & ~served_value.eqNullSafe(F.col("_value"))).alias(
            "changed_users"
        ),
        F.avg(F.abs(served_value - F.col("_value")).cast("double")).alias(
            "mean_abs_gap"
        ),
    )


def _served(
    final_features: DataFrame,
    recharges: DataFrame,
    app_events: DataFrame,
    delay: timedelta,
) -> DataFrame:
    """Add ``_was_served`` and a ``_served_<name>`` column with each feature's value as of scoring time."""
    # The final features are already partitioned by user; partitioning the corrections to match avoids reshuffling them.
    corrections = _compute_corrections(recharges, app_events, delay).repartition(
        USER_ID
    )
    timeline = final_features.withColumn("_is_member", F.lit(True)).unionByName(
        corrections, allowMissingColumns=True
    )
    history_window = so_far(
        Window.partitionBy(USER_ID).orderBy(
            COHORT_DATE, F.asc_nulls_first("_is_member")
        )
    )
    day = F.col(COHORT_DATE)
    pending_col_by_feature = {
        "lifetime_recharge_count_before_day": "_paid",
        "lifetime_recharge_amount_before_day": "_amount",
        **{f"{name}_last_7d": name for name in log_features.ENGAGEMENT_EVENTS},
    }
    running_aggs = {
        **{
            name: zero_if_null(F.sum(name).over(history_window))
            for name in (*pending_col_by_feature.values(), "_promos")
        },
        "_last_late_day": F.max(F.when(F.col("_late") > 0, day)).over(history_window),
        "_on_day": F.last("_on_day", ignorenulls=True).over(history_window),
    }
    members = timeline.withColumns(running_aggs).filter("_is_member")

    all_on_time = ~F.col("_last_late_day").eqNullSafe(day)
    recomputed = F.col("_on_day")
    served_cols = {
        **{
            name: F.when(all_on_time, F.col(name)).otherwise(recomputed[name])
            for name in _ON_DAY_FEATURES
        },
        **{
            name: F.col(name).cast(_DECIMAL_TYPE) - F.col(pending_col)
            for name, pending_col in pending_col_by_feature.items()
        },
        "has_done_promo_recharge": flag(F.col("_promos") > 0),
    }
    was_served = F.isnotnull(USER_ID) & (
        all_on_time | recomputed[COHORT_DATE].eqNullSafe(day)
    )
    return members.withColumns(
        {
            "_was_served": was_served,
            **{f"_served_{name}": served_cols[name] for name in served_cols},
        }
    )


def _compute_corrections(
    recharges: DataFrame, app_events: DataFrame, delay: timedelta
) -> DataFrame:
    """Compute the corrections that convert final features to served values, in at most three rows per user and day.

    ``_known_from`` is the first cohort date scored after a log row arrives.
    """
    known_from = (F.col("received_at") - F.lit(delay)).cast("date")
    is_late = ~F.coalesce(known_from <= F.col(COHORT_DATE), F.lit(False))
    payments_df = (
        payments(recharges)
        .filter(F.isnotnull(USER_ID))
        .withColumns({"_known_from": known_from, "_late": is_late})
    )
    payment_deltas = _payment_deltas(payments_df)
    event_deltas = _event_deltas(app_events.withColumn("_known_from", known_from))

    # Balances and coupon flags are not additive, so days with a late payment are recomputed from on-time payments.
    # Don't derive these days from the daily sums: Spark would then not apply skew join handling to a hot user-day key.
    late_days = payment_deltas.filter(F.col("_late") > 0).distinct()
    on_time_features = log_features.recharge_features(
        payments_df.filter(~is_late).join(late_days, list(COHORT_KEY), "left_semi")
    )
    return (
        on_time_features.select(
            *COHORT_KEY, F.struct(COHORT_DATE, *_ON_DAY_FEATURES).alias("_on_day")
        )
        .unionByName(_sum_daily_deltas(payment_deltas), allowMissingColumns=True)
        .unionByName(_sum_daily_deltas(event_deltas), allowMissingColumns=True)
    )


def _payment_deltas(payments_df: DataFrame) -> DataFrame:
    """Return a ``_late`` marker for each payment that missed its day's scoring run, and deltas for three running totals.

    ``_paid`` and ``_amount`` sum to the count and amount of earlier days' payments that have not
    arrived yet. ``_promos`` sums to the count of promotional payments that have arrived.
    """
    day, known_from, is_late, is_promo = map(
        F.col, (COHORT_DATE, "_known_from", "_late", "is_promo")
    )
    missed_next_run = known_from > day + 1
    return _explode_deltas(
        payments_df.filter(is_late | is_promo).select(
            "recharge_id", *COHORT_KEY, "amount", is_promo, known_from, is_late
        ),
        {COHORT_DATE: F.when(is_late, day), "_late": F.lit(1)},
        {
            COHORT_DATE: F.when(missed_next_run, day + 1),
            "_paid": F.lit(1),
            "_amount": F.col("amount"),
        },
        {
            COHORT_DATE: F.when(missed_next_run, known_from),
            "_paid": F.lit(-1),
            "_amount": -F.col("amount"),
        },
        {
            COHORT_DATE: F.when(is_promo, F.greatest(day, known_from)),
            "_promos": F.lit(1),
        },
    )


def _event_deltas(app_events: DataFrame) -> DataFrame:
    """Return deltas for the running counts of events that fall in the lookback window but have not arrived yet."""
    day = F.col(COHORT_DATE)
    known_from = F.col("_known_from")
    events = app_events.filter(log_features.is_engagement_event()).withColumn(
        COHORT_DATE, F.col("event_at").cast("date")
    )
    event_flags = {
        name: flag(F.col("event_type") == event_type)
        for name, event_type in log_features.ENGAGEMENT_EVENTS.items()
    }
    known_or_expired = F.least(known_from, day + (log_features.LOOKBACK_DAYS + 1))
    return _explode_deltas(
        events.filter(known_from > day + 1).select(
            "event_id", *COHORT_KEY, "event_type", known_from
        ),
        {COHORT_DATE: day + 1, **event_flags},
        {
            COHORT_DATE: known_or_expired,
            **{name: -event_flag for name, event_flag in event_flags.items()},
        },
    )


def _explode_deltas(log_df: DataFrame, *deltas: dict[str, Column]) -> DataFrame:
    """Deduplicate the log and explode each row into its ``deltas`` with a non-null date. Omitted fields default to 0."""
    field_names = dict.fromkeys(name for delta in deltas for name in delta)
    delta_structs = (
        F.struct(*(delta.get(name, F.lit(0)).alias(name) for name in field_names))
        for delta in deltas
    )
    return (
        log_df.distinct()
        .select(USER_ID, F.inline(F.array(*delta_structs)))
        .filter(F.isnotnull(COHORT_DATE))
    )


def _sum_daily_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy(*COHORT_KEY).agg(
        *(F.sum(name).alias(name) for name in deltas.drop(*COHORT_KEY).columns)
    )
