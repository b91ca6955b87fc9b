"""Test the training-serving skew audit of late-arriving log rows. All payments and events are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from cohortscore.operators.log_features import ENGAGEMENT_EVENTS, activity_features
from cohortscore.operators.serving_skew import compute_serving_skew
from cohortscore.queries.cohorts import SERVING_SKEW_AUDIT_SQL
from cohortscore.sources.tables import LOG_SCHEMAS, load_table, small_table, table_path
from tests.comparison import assert_matches_sql
from tests.event_log import run_with_event_log, task_metrics

FIRST_NOON = datetime(2026, 1, 1, 12)


def event_and_arrival_times(day: int, delay_hours: int | None) -> tuple:
    event_time = FIRST_NOON + timedelta(days=day - 1)
    return event_time, (
        None if delay_hours is None else event_time + timedelta(hours=delay_hours)
    )


def make_payment(
    payment_id,
    user_id,
    day,
    delay_hours=0,
    amount=Decimal(10),
    balance=None,
    coupon=None,
    promo=False,
) -> tuple:
    paid_at, received_at = event_and_arrival_times(day, delay_hours)
    return (
        payment_id,
        user_id,
        paid_at,
        "success",
        amount,
        balance,
        coupon,
        promo,
        received_at,
    )


def make_event(event_id, user_id, day, delay_hours=0, event_type="app_launch") -> tuple:
    event_at, received_at = event_and_arrival_times(day, delay_hours)
    return event_id, user_id, event_at, event_type, None, received_at


def write_and_load_logs(spark, output_dir, **logs) -> list:
    for name, rows in logs.items():
        small_table(spark, rows, LOG_SCHEMAS[name]).write.parquet(
            table_path(str(output_dir), name)
        )
    return [load_table(spark, str(output_dir), name) for name in logs]


def test_audit_matches_reference_sql_for_varied_arrival_delays(spread_out, tmp_path):
    choose = random.Random(1).choice
    # Delays straddle the scoring time (14 hours after noon) and the end of the lookback window seven days later.
    delays = [-30, 0, 0, 0, 13, 14, 37, 38, 62, 181, 182, 206, 900]
    amounts = [None, Decimal("0.01"), Decimal("-7.35"), Decimal("9999999999.99")]
    field_values = [
        range(12),
        range(1, 25),
        delays,
        amounts,
        amounts,
        [None, "", "SAVE"],
        [None, True, *[False] * 12],
    ]
    payments = [make_payment(i, *map(choose, field_values)) for i in range(400)]
    events = [
        make_event(
            i, *map(choose, field_values[:3]), choose([*ENGAGEMENT_EVENTS.values()])
        )
        for i in range(900)
    ]
    logs = write_and_load_logs(
        spread_out,
        tmp_path,
        recharges=payments + payments[::3],
        app_events=events + events[::3],
    )
    assert_matches_sql(
        compute_serving_skew(*logs), SERVING_SKEW_AUDIT_SQL, str(tmp_path)
    )


def test_audit_handles_null_users_null_arrival_times_and_duplicate_ids(spark, tmp_path):
    payments = [
        make_payment(1, None, 1),
        make_payment(2, 7, 2, None),
        make_payment(3, 7, 3),
        make_payment(3, 7, 3, 20, Decimal(4)),
    ]
    events = [
        make_event(1, 7, 1, None),
        make_event(2, None, 1, 99),
        make_event(None, 7, 1, 99),
        make_event(None, 7, 2, 99),
    ]
    audit_rows = compute_serving_skew(
        *write_and_load_logs(spark, tmp_path, recharges=payments, app_events=events)
    ).collect()
    user_counts = {
        (row.cohort_recharge_date.day, row.served_users, row.missed_users)
        for row in audit_rows
    }
    assert user_counts == {(1, 0, 1), (2, 0, 1), (3, 1, 0)}
    gaps_by_feature = {
        row.feature: row.mean_abs_gap for row in audit_rows if row.changed_users
    }
    assert gaps_by_feature == {
        "recharge_amount_on_day": 4,
        "recharge_count_on_day": 1,
        "app_launches_last_7d": 2,
    }


def test_audit_adds_little_shuffle_overhead_to_feature_computation(
    spread_out, tmp_path_factory
):
    def count_shuffle_records(df) -> int:
        event_log_dir = tmp_path_factory.mktemp("shuffles")
        tasks = task_metrics(
            run_with_event_log(spread_out, event_log_dir, df.collect)[1],
            event_log_dir.name,
        )
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
        )

    rows = [(i, i % 499, i % 10, 0 if i % 53 else 70) for i in range(6000)]
    payments = [make_payment(*row) for row in rows[:2000]]
    events = [make_event(*row) for row in rows]
    logs = write_and_load_logs(
        spread_out,
        tmp_path_factory.mktemp("logs"),
        recharges=payments,
        app_events=events,
    )
    assert count_shuffle_records(
        compute_serving_skew(*logs)
    ) < 1.3 * count_shuffle_records(activity_features(*logs))


def test_hot_user_day_key_is_distributed_across_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "8")
    payments = [make_payment(i, 1, 1, 0 if i % 20 else 70) for i in range(8000)]
    audit_df = compute_serving_skew(
        *write_and_load_logs(session, tmp_path, recharges=payments, app_events=[])
    )
    tasks = task_metrics(
        run_with_event_log(session, tmp_path, audit_df.collect)[1], tmp_path.name
    )
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < len(payments) / 3
    )
