"""End-to-end tests for the batch jobs, from inputs to output files."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cohortscore import cli
from cohortscore.model.importance import read_tree_nodes
from cohortscore.operators.log_features import build_cohort, build_day_cohort
from cohortscore.plans import from_logs, publishing
from cohortscore.plans.intake import clean_cohort
from cohortscore.plans.scoring import score_cohort, score_pending_days
from cohortscore.plans.settings import TrainingSettings
from cohortscore.plans.training import train_and_report
from cohortscore.queries import reports
from cohortscore.queries.common import (
    OBSERVED_THROUGH,
    SCORING_DAY,
    TRAINING_DAY,
    load_stored_scores,
)
from cohortscore.schema import (
    COHORT_DATE,
    COHORT_SCHEMA,
    SCORE,
    UNLABELLED_COHORT_SCHEMA,
)
from cohortscore.sources.cohort_files import read_typed_csv
from cohortscore.sources.tables import RawLogs, load_table, small_table, table_path
from tests.brute_force import expected_deciles
from tests.comparison import assert_same_rows, read_csv_parts

CONFIG_YAML = """
paths: {train_file: train.csv, predict_file: predict.csv, output_dir: out/new, model_dir: models}
columns: {user_id: customer, cohort_date: paid on, target: again}
model:
  test_size: 0.25
  random_state: 7
  top_percent_export: 25
  score_buckets: [[0.5, 1.0], [0.0, 0.5]]
learner: {trees: 3, max_depth: 2, min_leaf_rows: 2}
report: {format: csv}
"""


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


@pytest.fixture
def project(tmp_path) -> Path:
    """Create a settings file and two synthetic cohorts in which large amounts predict a repeat recharge."""
    users = pd.DataFrame({"customer": range(1, 83), "paid on": "2026-01-27"})
    users["amount.eur"] = users["customer"].where(users["customer"] != 5)
    users["tier"] = ["1", "2", "gold", "1"] * 20 + ["1", "2"]
    users.assign(again=[0] * 50 + [1] * 30 + [None, 2]).to_csv(
        tmp_path / "train.csv", index=False, na_rep="NA"
    )
    predict_pdf = users.assign(
        note="ignored", customer="u" + users["customer"].astype(str)
    )[users["tier"] != "gold"]
    predict_pdf.iloc[:, ::-1].to_csv(tmp_path / "predict.csv", index=False)
    (tmp_path / "settings.yaml").write_text(CONFIG_YAML)
    return tmp_path


def test_cli_train_then_score(spark, project):
    output_dir = project / "out/new"
    (output_dir / "all_predicted_users").mkdir(parents=True)
    (output_dir / "all_predicted_users/part-stale.csv").write_text("customer\nstale\n")
    cli.main(["train", "--config", str(project / "settings.yaml")])

    ranking = read_csv_parts(output_dir / "all_predicted_users")
    assert list(ranking) == ["customer", "paid on", SCORE, "score_decile"]
    assert ranking[SCORE].is_monotonic_decreasing and ranking[
        "score_decile"
    ].tolist() == expected_deciles(62)
    assert read_csv_parts(output_dir / "top_25pct_users").equals(ranking.head(15))
    assert all(int(customer[1:]) > 50 for customer in ranking["customer"].head(15))
    assert sorted(pd.read_parquet(output_dir / "rows_without_target")["customer"]) == [
        81,
        82,
    ]

    report = {
        table.name: read_csv_parts(table)
        for table in (output_dir / "model_analysis_report").iterdir()
    }
    assert {name: table.shape for name, table in report.items()} == {
        "Model_Metrics": (1, 13),
        "Feature_Importance": (4, 3),
        "Percentile_Distribution": (30, 10),
        "Test_Score_Buckets": (2, 7),
        "Predict_Score_Buckets": (2, 5),
        "Feature_Level_Buckets": (8, 5),
    }
    assert report["Model_Metrics"].iloc[0, :4].tolist() == ["boosted_trees", 60, 20, 62]
    assert report["Feature_Importance"]["feature"][0] == "amount.eur"

    args = [
        "--model",
        f"{project}/models/propensity_model",
        "--input",
        f"{project}/predict.csv",
    ]
    cli.main(
        [
            "score",
            *args,
            "--output",
            f"{project}/scored",
            "--id-column",
            "customer",
            "--date-column",
            "paid on",
        ]
    )
    assert read_csv_parts(project / "scored").equals(ranking)
    cli.main(["score", *args, "--output", f"{project}/scored"])
    assert read_csv_parts(project / "scored").equals(ranking[[SCORE, "score_decile"]])


@pytest.mark.parametrize(
    "file, change, complaint",
    [
        (
            "predict.csv",
            lambda pdf: pdf.drop(columns=["tier", "paid on"]),
            "lacks the columns: paid on, tier",
        ),
        (
            "predict.csv",
            lambda pdf: pdf.assign(**{"amount.eur": "lots"}),
            "not a valid double",
        ),
        (
            "train.csv",
            lambda pdf: pdf.drop(columns="again"),
            "lacks the columns: again",
        ),
        ("train.csv", lambda pdf: pdf.head(51), "each class needs at least 2 rows"),
        (
            "train.csv",
            lambda pdf: pdf.assign(dataset="x"),
            "cannot be features: dataset",
        ),
    ],
)
def test_training_fails_on_invalid_input_before_writing(
    spark, project, file, change, complaint
):
    change(pd.read_csv(project / file)).to_csv(project / file, index=False)
    mtimes_before = get_file_mtimes(project)
    with pytest.raises((ValueError, PySparkException), match=complaint):
        train_and_report(
            spark, TrainingSettings.load(spark, str(project / "settings.yaml"))
        )
    assert get_file_mtimes(project) == mtimes_before


def test_training_and_scoring_fail_on_unclosed_quote_before_writing(
    spark, project, awkward_model_path
):
    cohort_path = project / "predict.csv"
    cohort_path.write_text(cohort_path.read_text().replace(",u10\n", ',"u10\n'))
    (project / "standard.csv").write_text(
        f'{",".join(UNLABELLED_COHORT_SCHEMA.names)}\n{"," * 22}"open\n'
    )
    mtimes_before = get_file_mtimes(project)
    with pytest.raises(PySparkException, match="broken quoting"):
        cli.main(["train", "--config", str(project / "settings.yaml")])
    with pytest.raises(PySparkException, match="broken quoting"):
        score_cohort(
            spark, awkward_model_path, f"{project}/standard.csv", f"{project}/scored"
        )
    assert get_file_mtimes(project) == mtimes_before


def test_max_training_rows_does_not_affect_report_counts(spark, project):
    (project / "settings.yaml").write_text(
        CONFIG_YAML.replace("model:\n", "model:\n  max_training_rows: 25\n")
    )
    settings = TrainingSettings.load(spark, str(project / "settings.yaml"))
    assert train_and_report(spark, settings).first()[1:4] == (60, 20, 62)
    assert {
        root.training_rows
        for root in read_tree_nodes(spark, settings.model_path)
        .where("node = 0")
        .collect()
    } == {25}


def test_changing_top_percent_clears_previous_audience(spark, tmp_path):
    scored = small_table(
        spark,
        [(user_id, user_id / 100) for user_id in range(20)],
        f"user_id long, {SCORE} double",
    )
    for percent in (10, 20):
        publishing.export_audiences(scored, str(tmp_path), percent)
    row_counts = {
        export.name: len(read_csv_parts(export)) for export in tmp_path.glob("top_*")
    }
    assert row_counts == {"top_10pct_users": 0, "top_20pct_users": 4}


def test_example_settings_match_defaults(spark):
    examples_dir = Path(__file__).parents[1] / "examples"
    paths = (
        f"{examples_dir}/{name}"
        for name in ("data/train", "data/predict", "outputs", "models")
    )
    assert TrainingSettings.load(
        spark, str(examples_dir / "settings.yaml")
    ) == TrainingSettings(*paths)


@pytest.mark.parametrize(
    "wrong, complaint",
    [
        (("test_size", "test_share"), "unknown settings under model: test_share"),
        ((", model_dir: models", ""), "lacks the paths: model_dir"),
        (("[0.0, 0.5]", "[0.0, 0.4]"), "without gaps"),
        (("format: csv", "format: xlsx"), "report format"),
        (("export: 25", "export: 250"), "percentage"),
    ],
)
def test_invalid_settings_raise_descriptive_errors(spark, tmp_path, wrong, complaint):
    (tmp_path / "settings.yaml").write_text(CONFIG_YAML.replace(*wrong))
    with pytest.raises(ValueError, match=complaint):
        TrainingSettings.load(spark, str(tmp_path / "settings.yaml"))


def test_backfill_resumes_and_overwrites_incomplete_partition(
    spark, awkward_dir, awkward_model_path, tmp_path
):
    def run_backfill(output_name: str, **options) -> list[date]:
        source_path = table_path(awkward_dir, "predict_cohort")
        return score_pending_days(
            spark,
            awkward_model_path,
            source_path,
            str(tmp_path / output_name),
            **options,
        )

    days = run_backfill("straight")
    assert run_backfill("resumed", max_days=2) == days[:2]
    first_day_mtimes = get_file_mtimes(tmp_path / f"resumed/day={days[0]}")
    incomplete_partition = tmp_path / f"resumed/day={days[2]}"
    incomplete_partition.mkdir()
    (incomplete_partition / "part-torn.csv").write_text("user_id\n123")

    assert run_backfill("resumed") == days[2:]
    assert get_file_mtimes(tmp_path / f"resumed/day={days[0]}") == first_day_mtimes
    assert read_csv_parts(tmp_path / "resumed").equals(
        read_csv_parts(tmp_path / "straight")
    )

    all_mtimes = get_file_mtimes(tmp_path / "resumed")
    assert (
        run_backfill("resumed") == []
        and get_file_mtimes(tmp_path / "resumed") == all_mtimes
    )


def test_reexporting_a_day_overwrites_only_its_partition(spark, tmp_path):
    def export_waves(cohort_sizes: dict[date, int]) -> None:
        rows = [
            (user_id, day, user_id / 100)
            for day, size in cohort_sizes.items()
            for user_id in range(size)
        ]
        scored = small_table(
            spark, rows, f"user_id long, {COHORT_DATE} date, {SCORE} double"
        )
        publishing.export_campaign_waves(scored, str(tmp_path))

    def read_wave_user_ids(day: date) -> list[list[int]]:
        return [
            read_csv_parts(tmp_path / f"day={day}/wave={wave}")["user_id"].tolist()
            for wave in (1, 2)
        ]

    export_waves({TRAINING_DAY: 20, SCORING_DAY: 20})
    export_waves({SCORING_DAY: 4})
    assert read_wave_user_ids(TRAINING_DAY) == [[19, 18], [17, 16]]
    assert read_wave_user_ids(SCORING_DAY) == [[3], []]


def test_published_tables_match_queries_and_overwrite_stale_data(
    spark, awkward_dir, tmp_path
):
    for name in ("Model_Metrics", "Feature_Importance"):
        spark.range(3).write.parquet(str(tmp_path / name))
    builders = publishing.get_report_builders(
        load_stored_scores(spark, awkward_dir), "stored"
    )
    publishing.publish_report(spark, builders, str(tmp_path))

    queries = {
        "Model_Metrics": reports.model_metrics,
        "Percentile_Distribution": reports.percentile_distribution,
        "Test_Score_Buckets": reports.bucket_response,
        "Predict_Score_Buckets": reports.bucket_summary,
        "Feature_Level_Buckets": reports.feature_bucket_report,
    }
    expected_tables = {
        name: query(spark, awkward_dir).collect() for name, query in queries.items()
    }
    for name, rows in expected_tables.items():
        assert_same_rows(spark.read.parquet(str(tmp_path / name)), rows)
    assert spark.read.parquet(str(tmp_path / "Feature_Importance")).isEmpty()
    expected_shapes = [
        (name, len(rows), len(rows[0])) for name, rows in expected_tables.items()
    ]
    assert_same_rows(reports.write_report_tables(spark, awkward_dir), expected_shapes)


def test_every_row_is_either_clean_or_quarantined(spread_out, awkward_dir, tmp_path):
    cohort = load_table(spread_out, awkward_dir, "train_cohort")
    summary = clean_cohort(
        cohort, f"{tmp_path}/clean", f"{tmp_path}/quarantine"
    ).toPandas()
    clean, quarantined = (
        spread_out.read.parquet(f"{tmp_path}/{name}").collect()
        for name in ("clean", "quarantine")
    )
    assert len(clean) == len({row[:2] for row in clean}) == summary["clean_rows"].sum()
    assert {row.future_recharged for row in clean} == {0, 1}
    assert {row.reason for row in quarantined} == {
        "conflicting_rows",
        "bad_target",
        "repeated_row",
    }
    assert_same_rows(
        cohort, clean + [row[:-2] for row in quarantined for _ in range(row.copies)]
    )


def test_cohort_files_match_standard_schema(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "cohort",
            "--logs",
            awkward_dir,
            "--day",
            str(SCORING_DAY),
            "--output",
            f"{tmp_path}/predict",
        ]
    )
    assert list(read_csv_parts(tmp_path / "predict")) == UNLABELLED_COHORT_SCHEMA.names

    logs = RawLogs.load(spark, awkward_dir)
    written_df = from_logs.write_training_file(
        logs, TRAINING_DAY, OBSERVED_THROUGH, f"{tmp_path}/train", 14
    )
    reloaded_df = read_typed_csv(spark, f"{tmp_path}/train", COHORT_SCHEMA)
    assert reloaded_df.columns == COHORT_SCHEMA.names
    assert_same_rows(reloaded_df, written_df.collect())


def test_day_cohort_features_are_point_in_time_correct(spark, awkward_dir):
    logs = RawLogs.load(spark, awkward_dir)
    as_of_logs = replace(
        logs,
        recharges=logs.recharges.where(F.to_date("paid_at") <= TRAINING_DAY),
        app_events=logs.app_events.where(F.to_date("event_at") <= TRAINING_DAY),
        consultations=logs.consultations.where(F.to_date("started_at") <= TRAINING_DAY),
        user_profiles=logs.user_profiles.where(F.to_date("updated_at") <= TRAINING_DAY),
    )
    expected = (
        build_cohort(as_of_logs).where(F.col(COHORT_DATE) == TRAINING_DAY).collect()
    )
    assert_same_rows(build_day_cohort(logs, TRAINING_DAY), expected)


def test_rejects_incomplete_label_windows_and_unsupported_horizons(
    spark, data_dir, tmp_path
):
    logs = RawLogs.load(spark, data_dir)
    with pytest.raises(ValueError, match="past the end of the payment log"):
        from_logs.build_training_cohort(logs, SCORING_DAY, OBSERVED_THROUGH, 14)
    with pytest.raises(ValueError, match="horizon must be one of"):
        from_logs.build_training_cohort(logs, TRAINING_DAY, OBSERVED_THROUGH, 10)
    with pytest.raises(ValueError, match="not yet known"):
        from_logs.build_audience(
            logs, TRAINING_DAY, SCORING_DAY, str(tmp_path), horizon=30
        )


@pytest.mark.parametrize("observed_through", [date(2026, 2, 2), OBSERVED_THROUGH])
@pytest.mark.parametrize(
    "kept",
    ["paid_at < '2026-02-03 02:00'", "paid_at < '2026-01-29' or status = 'failed'"],
)
def test_rejects_truncated_payment_log(spark, data_dir, kept, observed_through):
    logs = RawLogs.load(spark, data_dir)
    with pytest.raises(ValueError, match="past the end of the payment log"):
        from_logs.build_training_cohort(
            replace(logs, recharges=logs.recharges.where(kept)),
            TRAINING_DAY,
            observed_through,
        )
