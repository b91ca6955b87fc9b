"""Campaign measurement: uplift against a control group and last-touch attribution of payments."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscore.functions.frames import preceding_rows_frame, so_far
from cohortscore.functions.values import category_or_unknown, flag, zero_if_null
from cohortscore.operators.cohorts import (
    DEFAULT_HORIZON,
    payments,
    require_horizon,
    is_window_closed,
)
from cohortscore.schema import COHORT_DATE, COHORT_KEY, DECILE, TARGET, USER_ID
from cohortscore.sources.tables import small_table

OFFER, IS_CONTROL = "offer", "is_control"
DIMENSIONS = ("channel", OFFER, DECILE)
TOTAL = "all"
ATTRIBUTION_WINDOW = timedelta(hours=168)


def compute_member_outcomes(
    contacts: DataFrame,
    recharges: DataFrame,
    observed_through: date,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Compute whether each audience member paid again within ``horizon`` days, and their ``spend``.

    A member is a user and cohort date. Attributes come from the first message, since later ones are
    not randomly assigned. Members with an unknown group or an open outcome window are excluded.
    """
    require_horizon(horizon)
    first_message = F.min(
        F.struct("contacted_at", "contact_id", IS_CONTROL, *DIMENSIONS)
    ).alias("_first")
    members = (
        contacts.filter(is_window_closed(horizon, observed_through))
        .groupBy(*COHORT_KEY)
        .agg(first_message)
    )
    payments_df = (
        payments(recharges, last_day=observed_through)
        .select("recharge_id", *COHORT_KEY, "amount")
        .distinct()
    )
    daily_spend = payments_df.groupBy(*COHORT_KEY).agg(
        zero_if_null(F.sum("amount")).alias("_spent")
    )

    outcome_window = (
        Window.partitionBy(USER_ID)
        .orderBy(F.unix_date(COHORT_DATE))
        .rangeBetween(1, horizon)
    )
    outcomes = {
        TARGET: flag(F.count("_spent").over(outcome_window) > 0),
        "spend": zero_if_null(F.sum("_spent").over(outcome_window)),
    }
    timeline = members.unionByName(daily_spend, allowMissingColumns=True).withColumns(
        outcomes
    )
    flattened_df = timeline.select(
        *COHORT_KEY,
        *(f"_first.{name}" for name in (IS_CONTROL, *DIMENSIONS)),
        *outcomes,
    )
    return flattened_df.filter(F.col(IS_CONTROL).isNotNull())


def build_uplift_report(members: DataFrame) -> DataFrame:
    """Compare treatment and control outcomes, overall and by channel, offer and score decile.

    ``members`` is the output of ``compute_member_outcomes``. Metrics that depend on an empty group are null.
    """

    def build_segment(dimension: str, value: Column) -> Column:
        return F.struct(F.lit(dimension).alias("dimension"), value.alias("value"))

    def build_group_aggs(group: str, in_group: Column) -> list[Column]:
        user_count = F.count_if(in_group)
        mean_spend = F.try_divide(
            F.sum(F.when(in_group, F.col("spend"))).cast("double"), user_count
        )
        rate = F.avg(F.when(in_group, F.col(TARGET)))
        return [
            user_count.alias(f"{group}_users"),
            rate.alias(f"{group}_rate"),
            mean_spend.alias(f"{group}_spend"),
        ]

    def estimate_variance(group: str) -> Column:
        return F.try_divide(
            F.col(f"{group}_rate") * (1 - F.col(f"{group}_rate")), f"{group}_users"
        )

    segments = F.array(
        build_segment(TOTAL, F.lit(TOTAL)),
        *(build_segment(name, category_or_unknown(name)) for name in DIMENSIONS),
    )
    total_placeholder = small_table(
        members.sparkSession, [(TOTAL, TOTAL)], "dimension string, value string"
    )
    exploded_df = members.select(
        F.inline(segments), IS_CONTROL, TARGET, "spend"
    ).unionByName(total_placeholder, allowMissingColumns=True)
    group_aggs = [
        *build_group_aggs("treated", ~F.col(IS_CONTROL)),
        *build_group_aggs("control", F.col(IS_CONTROL)),
    ]
    segment_stats = exploded_df.groupBy("dimension", "value").agg(*group_aggs)
    return segment_stats.select(
        "dimension",
        "value",
        "treated_users",
        "control_users",
        "treated_rate",
        "control_rate",
        (F.col("treated_rate") - F.col("control_rate")).alias("uplift"),
        F.sqrt(estimate_variance("treated") + estimate_variance("control")).alias(
            "standard_error"
        ),
        (
            F.col("treated_users") * (F.col("treated_spend") - F.col("control_spend"))
        ).alias("incremental_spend"),
    )


def with_last_touch_attribution(
    payments_df: DataFrame, messages: DataFrame, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Add ``contact_id``, ``channel`` and ``offer`` of the user's latest message within ``window`` up to ``paid_at``.

    Ties go to the highest ``contact_id``. Each user's timeline is partitioned by hour, with the latest
    earlier message carried forward into each hour, so a hot user key is spread across many tasks.
    """
    message = F.struct("contacted_at", "contact_id", "channel", OFFER).alias("_message")
    message_events = messages.select(
        USER_ID, F.col("contacted_at").alias("_at"), message
    )
    hour_bucket = F.timestamp_diff(
        "hour", F.lit("0001-01-01").cast("timestamp_ntz"), F.col("_at")
    )
    timeline = (
        payments_df.withColumn("_at", F.col("paid_at"))
        .unionByName(message_events, True)
        .withColumn("_hour", hour_bucket)
    )

    latest_per_hour = timeline.groupBy(USER_ID, "_hour").agg(
        F.max("_message").alias("_message")
    )
    prior_messages = latest_per_hour.withColumn(
        "_message",
        F.max("_message").over(
            preceding_rows_frame(Window.partitionBy(USER_ID).orderBy("_hour"))
        ),
    )
    hour_window = Window.partitionBy(USER_ID, "_hour").orderBy(
        F.asc_nulls_first("_at"), F.isnull("_message")
    )
    forward_filled_df = timeline.unionByName(prior_messages, True).withColumn(
        "_latest", F.max("_message").over(so_far(hour_window))
    )
    last_touch = F.when(
        F.col("_latest.contacted_at") >= F.col("paid_at") - F.lit(window),
        F.col("_latest"),
    )
    attribution_cols = (
        last_touch[name].alias(name) for name in ("contact_id", "channel", OFFER)
    )
    return forward_filled_df.filter(F.isnotnull("paid_at")).select(
        *payments_df.columns, *attribution_cols
    )
