"""Check queries against hand-calculated results on small synthetic tables."""

from __future__ import annotations

from datetime import date, datetime
from math import log

import pytest

from cohortscore import schema
from cohortscore.queries import cohorts, diagnostics, feed
from cohortscore.sources.tables import LOG_SCHEMAS, small_table, table_path
from tests.comparison import assert_same_rows


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, default_schema: str = "", **tables):
        for table_name, rows in tables.items():
            small_table(
                spark, rows, LOG_SCHEMAS.get(table_name, default_schema)
            ).write.parquet(table_path(str(tmp_path), table_name))
        return query(spark, str(tmp_path))

    return run_query


def make_february_payments(days_by_user: dict[int, list[int]]) -> list[tuple]:
    payments = [
        (user_id, datetime(2026, 2, day, 12))
        for user_id, days in days_by_user.items()
        for day in days
    ]
    return [
        (row_id, user_id, paid_at, "success", None, None, None, None, paid_at)
        for row_id, (user_id, paid_at) in enumerate(payments)
    ]


def make_february_first_scores(**scores_by_model: list[float]) -> list[tuple]:
    score_rows = [
        (user_id, model, score)
        for model, scores in scores_by_model.items()
        for user_id, score in enumerate(scores, 1)
    ]
    return [
        (row_id, user_id, date(2026, 2, 1), model, score, datetime(2026, 2, 2))
        for row_id, (user_id, model, score) in enumerate(score_rows)
    ]


def test_threshold_sweep(run):
    rows = [
        ("test", 0.9, 1),
        ("test", 0.5, 0),
        ("test", 0.29, 1),
        ("test", 0.1, 0),
        ("train", 0.7, 1),
    ]
    sweep_df = run(
        diagnostics.threshold_sweep,
        f"dataset string, {schema.SCORE} double, {schema.TARGET} int",
        scored_cohort=rows,
    )
    assert_same_rows(
        sweep_df.filter("threshold_pct in (10, 11, 29, 30, 91)"),
        [
            (10, 2, 2, 0, 0, 1 / 2, 1.0, 2 / 3, False),
            (11, 2, 1, 1, 0, 2 / 3, 1.0, 4 / 5, True),
            (29, 2, 1, 1, 0, 2 / 3, 1.0, 4 / 5, False),
            (30, 1, 1, 1, 1, 1 / 2, 1 / 2, 1 / 2, False),
            (91, 0, 0, 2, 2, 0.0, 0.0, 0.0, False),
        ],
    )


def test_repeat_time_curve(run):
    curve_df = run(
        cohorts.repeat_time_curve,
        recharges=make_february_payments({1: [25, 26], 2: [25, 28], 3: [27]}),
    )
    expected = [
        (1, 4, 1, 0.25, 0.25),
        (2, 2, 0, 0.0, 0.25),
        (3, 1, 1, 1.0, 1.0),
        (4, 0, 0, 0.0, 1.0),
    ]
    assert_same_rows(curve_df.filter("days_after <= 4"), expected)


def test_audience_overlap(run):
    # Of the 20 users scored by both models, amber selects users 1 and 2, and birch selects users 3 and 2.
    scores = make_february_first_scores(
        amber=[0.5] * 20 + [0.9], birch=[0.1, 0.8, 0.9] + [0.2] * 17
    )
    assert_same_rows(
        run(feed.audience_overlap, score_feed=scores),
        [(date(2026, 2, 1), "amber", "birch", 20, 2, 1, 0.5)],
    )


def test_realised_decile_gains(run):
    payments = make_february_payments({1: [1, 8], 2: [1, 9], 3: [1, 2], 4: [2]})
    gains_df = run(
        feed.realised_decile_gains,
        score_feed=make_february_first_scores(amber=[0.9, 0.5, 0.1, 1.0]),
        recharges=payments,
    )
    assert_same_rows(
        gains_df,
        [
            ("amber", 1, 1, 1, 1.0, 0.5),
            ("amber", 5, 1, 0, 0.0, 0.5),
            ("amber", 10, 1, 1, 1.0, 1.0),
        ],
    )


def test_retention_nudge_list(run):
    events = [
        (day, 1, datetime(2026, 2, day), "screen_view", None, datetime(2026, 2, day))
        for day in (2, 4, 5)
    ]
    nudges_df = run(
        feed.retention_nudge_list,
        score_feed=make_february_first_scores(amber=[0.9, 0.9, 0.6, 0.7]),
        recharges=make_february_payments({1: [1, 5], 2: [1, 4], 3: [1], 4: [1]}),
        app_events=events,
    )
    cohort_date = date(2026, 2, 1)
    nudge_date = date(2026, 2, 5)
    assert_same_rows(
        nudges_df,
        [
            (1, cohort_date, 0.9, nudge_date, date(2026, 2, 4)),
            (4, cohort_date, 0.7, nudge_date, None),
        ],
    )


def test_cohort_feature_drift(run):
    drift_df = run(
        diagnostics.cohort_feature_drift,
        "amount double, tier string",
        train_cohort=[(1.0, "a"), (2.0, "a")],
        predict_cohort=[(0.5, "a"), (2.0, "a"), (2.0, "b"), (1.5, "b")],
    )
    amount_psi = -0.25 * log(0.25 / 0.5) + 0.25 * log(0.75 / 0.5)
    tier_psi = -0.5 * log(0.5) + 0.4999 * log(0.5 / 0.0001)
    assert_same_rows(
        drift_df, [("amount", "numeric", amount_psi), ("tier", "categorical", tier_psi)]
    )
