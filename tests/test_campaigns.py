"""Tests for experiments, offers, model promotion and audiences from deliveries. Inputs built here are synthetic."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortscore.cli import main
from cohortscore.model.learners import BoostedTrees
from cohortscore.model.propensity import PropensityModel
from cohortscore.operators.score_feed import current_scores
from cohortscore.plans import experiments
from cohortscore.plans.from_deliveries import audiences_from_deliveries
from cohortscore.plans.offers import choose_offers
from cohortscore.plans.promotion import ModelStore
from cohortscore.schema import (
    CAMPAIGN_CONTACTS_SCHEMA,
    COHORT_DATE,
    COHORT_SCHEMA,
    RECHARGES_SCHEMA,
    SCORE,
)
from cohortscore.sources.deliveries import read_delivery_lines
from cohortscore.sources.tables import RawLogs, load_table, small_table, table_path
from tests.brute_force import auc
from tests.comparison import assert_same_rows, read_csv_parts


def test_incremental_experiment_planning_matches_daily_reference(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(experiments, "_RANK_BLOCKS", 3)
    feed_df = load_table(spark, awkward_dir, "score_feed")
    experiment = experiments.Experiment(
        spark, str(tmp_path), "amber", top_percent=50, control_share=0.34
    )
    experiment.plan(feed_df.where(F.col(COHORT_DATE) <= date(2026, 1, 27)))
    initial_assignments = set(experiment.assignments.read().collect())
    options = [
        "--store",
        str(tmp_path),
        "--model-name",
        "amber",
        "--top-percent",
        "50",
        "--control-share",
        "0.34",
    ]
    main(["experiment", "--input", table_path(awkward_dir, "score_feed"), *options])

    expected, last_assigned_dates = [], {}
    for day, scores in (
        current_scores(feed_df)
        .where("model_name = 'amber'")
        .toPandas()
        .groupby(COHORT_DATE)
    ):
        ranked = scores.sort_values([SCORE, "user_id"], ascending=[False, True])[
            ["user_id", SCORE]
        ].itertuples(False)
        eligible = [
            row
            for row in ranked
            if (day - last_assigned_dates.get(row.user_id, date.min)).days > 7
        ]
        for rank, (user_id, score) in enumerate(
            eligible[: max(1, len(scores) // 2)], 1
        ):
            expected.append((day, user_id, score, rank))
            last_assigned_dates[user_id] = day
    stored_df = experiment.assignments.read()
    assert_same_rows(stored_df.drop("is_control"), expected)
    assert initial_assignments < set(stored_df.collect())

    assignments = stored_df.toPandas().sort_values([COHORT_DATE, "audience_rank"])
    control_flags = assignments.groupby(COHORT_DATE)["is_control"]
    assert (
        control_flags.sum().equals(control_flags.count() * 34 // 100)
        and control_flags.sum().max() > 1
    )
    treatment_group = assignments[~assignments["is_control"]]
    assert (
        read_csv_parts(tmp_path / "send_lists")["user_id"].tolist()
        == treatment_group["user_id"].tolist()
    )


def test_selects_highest_uplift_offer_per_payer_segment(spark, empty_dir, tmp_path):
    campaign_day, scoring_day, payments, contacts = (
        datetime(2026, 1, 10),
        datetime(2026, 2, 1),
        [],
        [],
    )
    for user_id in range(1240):
        is_returning = user_id % 2
        offer = ["welcome/10%", "loyalty"][user_id // 2 % 2]
        is_control = user_id // 4 % 3 == 0
        day = campaign_day if user_id < 1200 else scoring_day
        payments += [(user_id, day)] + [
            (user_id, day - timedelta(days=30))
        ] * is_returning
        if day == campaign_day:
            contacts.append(
                (
                    user_id,
                    user_id,
                    campaign_day.date(),
                    1,
                    campaign_day,
                    "push",
                    offer,
                    is_control,
                    campaign_day,
                )
            )
            payments += [(user_id, campaign_day + timedelta(days=2))] * (
                not is_control and is_returning == (offer == "loyalty")
            )
    recharges = [
        (n, user_id, paid_at, "success", Decimal(5), None, None, False, paid_at)
        for n, (user_id, paid_at) in enumerate(payments)
    ]
    logs = replace(
        RawLogs.load(spark, empty_dir),
        recharges=small_table(spark, recharges, RECHARGES_SCHEMA),
    )
    contacts_df = small_table(spark, contacts, CAMPAIGN_CONTACTS_SCHEMA)

    def read_user_ids_by_offer() -> dict[str, list[int]]:
        return {
            partition_dir.name: read_csv_parts(partition_dir)["user_id"].tolist()
            for partition_dir in tmp_path.glob("offer=*")
        }

    learner = BoostedTrees(trees=2, max_depth=2, feature_fraction=1)
    choices = choose_offers(
        logs, contacts_df, scoring_day.date(), str(tmp_path), learner=learner
    ).toPandas()
    assert len(choices) == 80 and choices["is_best"].equals(choices["uplift"] > 0.5)
    assert choices["uplift"].equals(choices["offer_score"] - choices["baseline_score"])
    assert read_user_ids_by_offer() == {
        "offer=welcome%2F10%25": [*range(1200, 1240, 2)],
        "offer=loyalty": [*range(1201, 1240, 2)],
    }

    assert choose_offers(
        logs, contacts_df.where("not is_control"), scoring_day.date(), str(tmp_path)
    ).isEmpty()
    assert not any(read_user_ids_by_offer().values())


def test_retraining_resumes_and_serves_the_better_model(
    spark, awkward_dir, tiny_trees, tmp_path
):
    cohort_df = load_table(spark, awkward_dir, "train_cohort")
    store = ModelStore(spark, str(tmp_path))
    store.retrain(cohort_df.where(F.col(COHORT_DATE) < date(2025, 10, 27)), tiny_trees)
    first_model_json = Path(store.version_path(1), "model.json").read_text()
    (tmp_path / "runs/2.json").write_text('{"model_version": 2, "serv')
    assert store.serving_path() == store.version_path(1)

    main(
        [
            "retrain",
            "--input",
            table_path(awkward_dir, "train_cohort"),
            "--store",
            str(tmp_path),
            "--trees",
            "2",
        ]
    )
    assert Path(store.version_path(1), "model.json").read_text() == first_model_json
    first_run, second_run = store.history().collect()
    assert first_run.week_start == date(2025, 10, 20)
    assert (first_run.champion_version, first_run.champion_auc, first_run.promoted) == (
        None,
        None,
        True,
    )
    holdout_df = cohort_df.where(F.col(COHORT_DATE) >= second_run.week_start)
    champion_auc, challenger_auc = (
        auc(
            PropensityModel.load(spark, store.version_path(n))
            .score(holdout_df)
            .toPandas()
        )
        for n in (1, 2)
    )
    assert (second_run.champion_auc, second_run.challenger_auc) == pytest.approx(
        (champion_auc, challenger_auc)
    )
    assert (
        second_run.train_rows
        == cohort_df.where(
            f"{COHORT_DATE} < '2025-10-20' and future_recharged in (0, 1)"
        ).count()
    )
    assert second_run.promoted == (challenger_auc > champion_auc)
    assert store.serving_path() == store.version_path(1 + second_run.promoted)


@pytest.fixture
def delivery(tmp_path) -> Path:
    """Write CSVs where large amounts predict repeat payment, with custom ID/target names and spreadsheet literals."""
    rng = random.Random(0)
    columns = ["customer", *COHORT_SCHEMA.names[1:-1]]

    def make_csv_line(customer_id: int, amount: object, tier: str = 'a 5" town') -> str:
        return ",".join(
            [
                str(customer_id),
                "2026-01-27",
                str(amount),
                *["#N/A"] * 11,
                *["TRUE"] * 4,
                *["None"] * 4,
                tier,
            ]
        )

    amounts = [rng.randint(0, 99) for _ in range(100)]
    files = {
        "train_1.csv": [
            ",".join([*columns, "again"]),
            *(f"{make_csv_line(1, n)},{n > 50}" for n in amounts),
            f"{make_csv_line(1, 5)},2",
        ],
        "train_2.csv": [",".join(columns), make_csv_line(1, 5)],
        "predict_1.csv": [
            ",".join(columns),
            make_csv_line(1, 5),
            make_csv_line(2, 5, '"open'),
            "",
            make_csv_line(9, " 90 "),
            make_csv_line(4, 90),
            make_csv_line(5, "1e999"),
        ],
        "predict_2.csv": [",".join(columns), make_csv_line(6, 5)],
    }
    (tmp_path / "in").mkdir()
    for name, lines in files.items():
        (tmp_path / "in" / name).write_text("\n".join(lines))
    return tmp_path / "in"


def test_delivery_exports_audiences_and_reconciles_line_counts(
    spark, delivery, tmp_path
):
    options = [
        "--id-column",
        "customer",
        "--target-column",
        "again",
        "--top-percent",
        "70",
        "--trees",
        "2",
    ]
    main(["deliveries", "--input", str(delivery), "--output", str(tmp_path), *options])
    assert read_csv_parts(tmp_path / "all_predicted_users")["customer"].tolist() == [
        9,
        4,
        1,
        6,
    ]
    assert read_csv_parts(tmp_path / "top_70pct_users/file_name=predict_1.csv")[
        "customer"
    ].tolist() == [9, 4]
    assert sorted(
        pd.read_parquet(tmp_path / "quarantine")[
            ["file_name", "line_no", "reason"]
        ].values.tolist()
    ) == [
        ["predict_1.csv", 3, "broken_quoting"],
        ["predict_1.csv", 7, "bad_value:recharge_amount_on_day"],
        ["train_1.csv", 102, "no_target"],
        ["train_2.csv", 2, "refused_file"],
    ]
    assert sorted(pd.read_parquet(tmp_path / "file_report").values.tolist()) == [
        ["predict_1.csv", "predict", None, 5, 3, 2],
        ["predict_2.csv", "predict", None, 1, 1, 0],
        ["train_1.csv", "train", None, 101, 100, 1],
        ["train_2.csv", "train", "lacks again", 1, 0, 1],
    ]


def test_delivery_without_training_rows_raises_and_exports_nothing(
    spark, delivery, tmp_path
):
    with pytest.raises(ValueError, match="each class needs"):
        audiences_from_deliveries(
            read_delivery_lines(spark, str(delivery)), str(tmp_path)
        )
    assert not (tmp_path / "all_predicted_users").exists()
