"""Test physical plan properties that matter at scale, such as predicate pushdown, column pruning and shuffles."""

from __future__ import annotations

import re
from datetime import timedelta

import pytest

from cohortscore.functions.days import collect_distinct_days, is_in_days
from cohortscore.operators.log_features import build_day_cohort
from cohortscore.queries import audiences, cohorts, preparation, reports
from cohortscore.queries.common import TRAINING_DAY
from cohortscore.schema import COHORT_DATE
from cohortscore.sources.tables import RawLogs, load_table


def explain_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def extract_plan_details(df, heading: str) -> str:
    return "\n".join(re.findall(rf"^{heading}: (.*)$", explain_plan(df), re.MULTILINE))


def shuffles(df) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", explain_plan(df), re.MULTILINE))


def test_cohort_selection_pushes_filters_down_to_scan(spark, data_dir):
    cohort_df = cohorts.select_cohort(spark, data_dir)
    assert "EqualTo(status,success)" in extract_plan_details(cohort_df, "PushedFilters")
    for predicate in (
        "GreaterThanOrEqual(paid_at,2026-01-27",
        "LessThan(paid_at,2026-01-28",
    ):
        assert predicate in extract_plan_details(cohort_df, "PushedFilters")
    assert (
        extract_plan_details(cohort_df, "ReadSchema")
        == "struct<user_id:bigint,paid_at:timestamp_ntz,status:string>"
    )


def test_day_cohort_scans_one_week_of_events_and_prunes_free_text_columns(
    spark, data_dir
):
    cohort_df = build_day_cohort(RawLogs.load(spark, data_dir), TRAINING_DAY, 7)
    for predicate in (
        "GreaterThanOrEqual(event_at,2026-01-20",
        "LessThan(event_at,2026-01-27",
        "In(event_type",
    ):
        assert predicate in extract_plan_details(cohort_df, "PushedFilters")
    assert len(extract_plan_details(cohort_df, "ReadSchema").splitlines()) == 4
    assert not re.search("detail|review", extract_plan_details(cohort_df, "ReadSchema"))


def test_arbitrary_date_set_filter_is_pushed_down_to_scan(spark, data_dir):
    days = {TRAINING_DAY - timedelta(days=2 * i) for i in range(3000)}
    feed_df = load_table(spark, data_dir, "score_feed")
    filtered_df = feed_df.filter(is_in_days(COHORT_DATE, days))
    assert f"In({COHORT_DATE}" in extract_plan_details(filtered_df, "PushedFilters")
    assert collect_distinct_days(
        filtered_df, COHORT_DATE
    ) == days & collect_distinct_days(feed_df, COHORT_DATE)


def test_model_metrics_reads_three_columns_in_one_scan(spark, data_dir):
    metrics_df = reports.model_metrics(spark, data_dir)
    assert (
        extract_plan_details(metrics_df, "ReadSchema")
        == "struct<future_recharged:int,dataset:string,propensity_score:double>"
    )


@pytest.mark.parametrize(
    "query",
    [
        audiences.score_buckets,
        audiences.score_deciles,
        preparation.assemble_features,
        preparation.balanced_class_weights,
        preparation.stratified_split,
    ],
)
def test_applying_fitted_transforms_requires_no_shuffle(spark, awkward_dir, query):
    assert shuffles(query(spark, awkward_dir)) == 0


def test_scoring_uses_no_shuffles_or_python_udfs(spark, awkward_dir, awkward_model):
    scored_df = awkward_model.score(load_table(spark, awkward_dir, "predict_cohort"))
    assert shuffles(scored_df) == 0 and "Python" not in explain_plan(scored_df)
