"""Cohort membership and repeat-payment outcomes derived from the payment log.

Payments are deduplicated to (user, day) pairs before any window is applied. This limits skew,
because each user contributes at most one row per calendar day to a task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cohortscore.functions.days import is_in_date_range
from cohortscore.functions.frames import remaining_rows_frame, so_far
from cohortscore.functions.values import flag, zero_if_null, divide_or_zero
from cohortscore.operators.summaries import fill_missing_keys
from cohortscore.schema import COHORT_DATE, COHORT_KEY, USER_ID

# The supported target windows, in days.
HORIZONS = (7, 14, 30)
DEFAULT_HORIZON = 7

NEXT_PAYMENT = "next_recharge_date"


def payments(
    recharges: DataFrame, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    """The successful attempts of the given days, with their ``cohort_recharge_date``; copies remain."""
    is_paid_in_range = (F.col("status") == "success") & is_in_date_range(
        "paid_at", first_day, last_day
    )
    return recharges.filter(is_paid_in_range).withColumn(
        COHORT_DATE, F.col("paid_at").cast("date")
    )


def get_cohort_members(
    recharges: DataFrame, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    """Return one row per user and day with a payment."""
    return payments(recharges, first_day, last_day).select(*COHORT_KEY).distinct()


def select_cohort(recharges: DataFrame, day: date) -> DataFrame:
    """Return one row per user who paid on ``day``."""
    return get_cohort_members(recharges, day, day)


def require_horizon(horizon: int) -> None:
    if horizon not in HORIZONS:
        raise ValueError(f"the horizon must be one of {HORIZONS} days, not {horizon}")


def require_closed_window(
    recharges: DataFrame, day: date, horizon: int, observed_through: date
) -> None:
    """Raise ``ValueError`` if the target window ends after ``observed_through``, the log's last complete day.

    To detect a truncated log, also require a payment after the window ends and no later than
    ``observed_through``, or on ``observed_through`` itself if the window ends that day.
    """
    window_end = day + timedelta(days=horizon)
    check_start = min(window_end + timedelta(days=1), observed_through)
    if (
        window_end > observed_through
        or payments(recharges, check_start, observed_through).isEmpty()
    ):
        raise ValueError(
            f"the target window of {day} runs to {window_end}, past the end of the payment log"
        )


def with_next_payment(members_df: DataFrame) -> DataFrame:
    """Add each member's next payment date, or null if none is known."""
    return members_df.withColumn(
        NEXT_PAYMENT, F.lead(COHORT_DATE).over(_user_date_window())
    )


def has_repeat_within(days: int) -> Column:
    """Return true if the next payment is 1 to ``days`` days later, else false. Requires ``with_next_payment``."""
    return F.coalesce(F.datediff(NEXT_PAYMENT, COHORT_DATE) <= days, F.lit(False))


def is_window_closed(days: int, observed_through: date) -> Column:
    return F.date_add(COHORT_DATE, days) <= F.lit(observed_through)


def repeat_label(horizon: int, observed_through: date) -> Column:
    """Return the 0/1 target, or null while its window is still open. Requires ``with_next_payment``.

    The label is null for an open window even if a repeat payment has been observed. Otherwise
    the most recent cohorts would have only positive labels.
    """
    return F.when(
        is_window_closed(horizon, observed_through), flag(has_repeat_within(horizon))
    )


def label_column_name(horizon: int) -> str:
    return f"recharged_{horizon}d"


def label_cohorts(
    recharges: DataFrame, observed_through: date, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Return every cohort row with one ``recharged_<H>d`` target per horizon."""
    labels = [
        repeat_label(horizon, observed_through).alias(label_column_name(horizon))
        for horizon in horizons
    ]
    return with_next_payment(get_cohort_members(recharges)).select(*COHORT_KEY, *labels)


def repeat_rate_by_day(
    recharges: DataFrame, observed_through: date, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute daily cohort sizes and repeat rates, split by first-time and returning payers."""
    is_first_payment = F.lag(COHORT_DATE).over(_user_date_window()).isNull()
    rates = [
        F.avg(repeat_label(horizon, observed_through)).alias(f"repeat_rate_{horizon}d")
        for horizon in horizons
    ]
    return (
        with_next_payment(get_cohort_members(recharges))
        .withColumn(
            "payer_type", F.when(is_first_payment, "first").otherwise("returning")
        )
        .groupBy(COHORT_DATE, "payer_type")
        .agg(F.count("*").alias("users"), *rates)
    )


def repeat_time_curve(
    recharges: DataFrame, observed_through: date, max_days: int = max(HORIZONS)
) -> DataFrame:
    """Compute the Kaplan-Meier curve of time to next payment for days 1 to ``max_days``.

    Rows with no repeat payment are right-censored at the end of observation, so open windows
    still count for the days observed. The unpartitioned windows process only one row per day of the curve.
    """
    days_to_repeat = F.datediff(NEXT_PAYMENT, COHORT_DATE)
    follow_up_days = F.least(
        days_to_repeat,
        F.datediff(F.lit(observed_through), COHORT_DATE),
        F.lit(max_days),
    )
    exit_counts_df = (
        with_next_payment(get_cohort_members(recharges))
        .withColumn("days_after", follow_up_days)
        .groupBy("days_after")
        .agg(
            F.count("*").alias("_leaving"),
            F.count_if(days_to_repeat == F.col("days_after")).alias("repeaters"),
        )
    )
    day_window = Window.orderBy("days_after")
    at_risk = zero_if_null(F.sum("_leaving").over(remaining_rows_frame(day_window)))
    survival_probability = F.product(1 - F.col("daily_rate")).over(so_far(day_window))
    return (
        fill_missing_keys(exit_counts_df, "days_after", range(1, max_days + 1))
        .select(
            "days_after",
            at_risk.alias("at_risk"),
            zero_if_null("repeaters").alias("repeaters"),
        )
        .withColumn("daily_rate", divide_or_zero(F.col("repeaters"), F.col("at_risk")))
        .withColumn("cumulative_rate", 1 - survival_probability)
    )


def _user_date_window() -> WindowSpec:
    return Window.partitionBy(USER_ID).orderBy(COHORT_DATE)
