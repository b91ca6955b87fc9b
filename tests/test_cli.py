"""Tests for the smaller CLI commands. The job tests cover the training, scoring and cohort-building commands."""

from __future__ import annotations

import json
import shutil

import pandas as pd
import pytest

from cohortscore.cli import main
from cohortscore.queries import catalog
from cohortscore.schema import COHORT_KEY, TARGET
from cohortscore.sources.cohort_files import write_csv
from cohortscore.sources.tables import load_table, table_path
from tests.comparison import read_csv_parts

pytestmark = pytest.mark.usefixtures("spark")


def test_exported_csv_loads_without_quarantined_rows(spark, awkward_dir, tmp_path):
    output_args = ["--output", f"{tmp_path}/all", "--quarantine", f"{tmp_path}/bad"]
    expected_count = 0
    for name in ("train_cohort", "predict_cohort"):
        write_csv(
            cohort_df := load_table(spark, awkward_dir, name), f"{tmp_path}/{name}"
        )
        main(["load", "--input", f"{tmp_path}/{name}", *output_args])
        expected_count += cohort_df.count()
    assert len(pd.read_parquet(tmp_path / "all")) == expected_count
    assert pd.read_parquet(tmp_path / "bad").empty


def test_model_inference_commands(awkward_dir, awkward_model_path, tmp_path, capsys):
    cohort_path = table_path(awkward_dir, "predict_cohort")
    input_args = ["--model", awkward_model_path, "--input", cohort_path]
    main(["explain", *input_args, "--output", f"{tmp_path}/explained"])
    assert len(pd.read_parquet(tmp_path / "explained")) == len(
        pd.read_parquet(cohort_path)
    )
    main(["backfill", *input_args, "--output", f"{tmp_path}/days", "--max-days", "2"])
    assert "Scored 2 days" in capsys.readouterr().out
    with pytest.raises(ValueError, match="by its own scores"):
        main(["score", *input_args, "--output", cohort_path])


def test_commands_accept_custom_target_column(spark, awkward_dir, tmp_path):
    for name in ("scored_cohort", "train_cohort"):
        load_table(spark, awkward_dir, name).withColumnRenamed(
            TARGET, "again"
        ).write.parquet(f"{tmp_path}/{name}")
    scored_args, train_args = (
        ["--input", f"{tmp_path}/{name}_cohort", "--target-column", "again"]
        for name in ("scored", "train")
    )
    main(["report", *scored_args, "--output", str(tmp_path), "--model-name", "m"])
    assert pd.read_parquet(tmp_path / "Model_Metrics")["model"].tolist() == ["m"]
    main(
        [
            "clean",
            *train_args,
            "--output",
            f"{tmp_path}/clean",
            "--quarantine",
            f"{tmp_path}/bad",
        ]
    )
    assert set(pd.read_parquet(tmp_path / "clean")["again"]) == {0, 1}
    main(["tune", *train_args, "--model", f"{tmp_path}/model", "--trees", "1"])
    assert (
        json.loads((tmp_path / "model/model.json").read_text())["settings"]["trees"]
        == 1
    )


def test_date_options_are_applied_and_validated(awkward_dir, tmp_path):
    query_args = [
        "query",
        "select_cohort",
        "--data",
        awkward_dir,
        "--output",
        str(tmp_path),
    ]
    main([*query_args, "--training-day", "2026-02-21"])
    assert set(pd.read_parquet(tmp_path)["cohort_recharge_date"].astype(str)) == {
        "2026-02-21"
    }
    with pytest.raises(SystemExit, match="takes no --scoring-day"):
        main([*query_args, "--scoring-day", "2026-02-21"])
    with pytest.raises(SystemExit, match="needs --observed-through"):
        main(
            [
                "cohort",
                "--logs",
                awkward_dir,
                "--day",
                "2026-01-27",
                "--horizon",
                "7",
                "--output",
                str(tmp_path),
            ]
        )


def test_uplift_accepts_custom_horizon(awkward_dir, tmp_path):
    window_args = ["--observed-through", "2026-01-30", "--horizon", "30"]
    main(["uplift", "--logs", awkward_dir, *window_args, "--output", str(tmp_path)])
    assert pd.read_parquet(tmp_path).iloc[:, :4].values.tolist() == [
        ["all", "all", 0, 0]
    ]


def test_builds_campaign_waves_from_logs(data_dir, tmp_path):
    date_args = ["--training-day", "2026-01-27", "--scoring-day", "2026-02-15"]
    main(
        [
            "audience",
            "--logs",
            data_dir,
            *date_args,
            "--quick",
            "--output",
            str(tmp_path),
        ]
    )
    main(
        [
            "waves",
            "--input",
            f"{tmp_path}/all_predicted_users",
            "--output",
            f"{tmp_path}/waves",
        ]
    )
    top_users, first_wave = (
        read_csv_parts(tmp_path / name)
        for name in ("top_10pct_users", "waves/day=2026-02-15/wave=1")
    )
    assert top_users["user_id"].tolist() == first_wave["user_id"].tolist()
    assert (tmp_path / "propensity_model/model.json").exists()


def test_table_maintenance_commands(awkward_dir, tmp_path, capsys):
    def make_input_args(table_name: str) -> list[str]:
        return ["--input", table_path(awkward_dir, table_name)]

    main(
        [
            "clean",
            *make_input_args("predict_cohort"),
            "--output",
            f"{tmp_path}/clean",
            "--quarantine",
            f"{tmp_path}/bad",
        ]
    )
    assert not pd.read_parquet(tmp_path / "clean").duplicated(list(COHORT_KEY)).any()
    main(
        [
            "merge-scores",
            *make_input_args("score_feed"),
            "--store",
            str(tmp_path),
            "--batch-name",
            "monday",
        ]
    )
    assert pd.read_parquet(tmp_path / "scores")["propensity_score"].between(0, 1).all()
    main(
        [
            "refresh-labels",
            *make_input_args("recharges"),
            "--store",
            f"{tmp_path}/labels",
            "--observed-through",
            "2026-02-28",
        ]
    )
    assert (
        f"Changed {len(pd.read_parquet(tmp_path / 'labels'))} labels"
        in capsys.readouterr().out
    )


def test_follow_ingests_landing_directory(awkward_dir, tmp_path):
    (tmp_path / "landing").mkdir()
    profiles_path = shutil.copy(
        table_path(awkward_dir, "user_profiles"), tmp_path / "landing"
    )
    follow_args = [
        "follow",
        "profiles",
        "--landing",
        f"{tmp_path}/landing",
        "--store",
        str(tmp_path),
    ]
    with pytest.raises(SystemExit, match="needs --campaigns"):
        main(follow_args)
    main([*follow_args, "--campaigns", table_path(awkward_dir, "campaigns")])
    assert (
        len(pd.read_parquet(tmp_path / "profiles"))
        == pd.read_parquet(profiles_path)["user_id"].nunique()
    )


def test_queries_are_listed_and_run(awkward_dir, capsys):
    main(["query", "bucket_summary", "--data", awkward_dir])
    assert "0.80-1.00" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__ in help_text
        for name, query in catalog().items()
    )
