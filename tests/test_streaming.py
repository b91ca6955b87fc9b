"""Check that streaming jobs match batch results with out-of-order input and after a failed micro-batch."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cohortscore.functions.scores import DEFAULT_BANDS
from cohortscore.queries import streams
from cohortscore.queries.campaigns import STREAM_CONTACT_ATTRIBUTION_SQL
from cohortscore.queries.common import OBSERVED_THROUGH
from cohortscore.queries.models import score_propensity
from cohortscore.schema import APP_EVENTS_SCHEMA, COHORT_KEY, SCORE
from cohortscore.sources.tables import load_table, small_table, table_path
from cohortscore.streaming.attribution import ContactAttributionStream
from cohortscore.streaming.features import CurrentProfileStream, EngagementStream
from cohortscore.streaming.ledger import RunningTotalsTable
from cohortscore.streaming.payments import DailyCohortStream, RepeatLabelStream
from cohortscore.streaming.scores import BucketVolumeStream, ScoringStream
from tests.background import started
from tests.comparison import assert_matches_sql, assert_same_rows

JOBS = {
    DailyCohortStream: ("recharges", streams.STREAM_DAILY_COHORT_SQL),
    RepeatLabelStream: ("recharges", streams.STREAM_REPEAT_LABELS_SQL),
    EngagementStream: ("app_events", streams.STREAM_ENGAGEMENT_COUNTS_SQL),
    CurrentProfileStream: ("user_profiles", streams.STREAM_CURRENT_PROFILES_SQL),
    BucketVolumeStream: ("score_feed", streams.STREAM_BUCKET_VOLUMES_SQL),
}


def write_two_batches(source_dir: str, table_name: str, landing_dir: Path) -> str:
    """Split the table's shuffled rows into two files so duplicates and record versions span micro-batches."""
    table = pq.read_table(table_path(source_dir, table_name))
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(table.slice(0, len(table) // 2), landing_dir / "first.parquet")
    pq.write_table(table.slice(len(table) // 2), landing_dir / "second.parquet")
    return str(landing_dir)


@pytest.fixture(scope="module")
def interrupted_and_resumed(spark, awkward_dir, tmp_path_factory):
    campaigns_df = load_table(spark, awkward_dir, "campaigns")
    extra_args = {
        RepeatLabelStream: [OBSERVED_THROUGH],
        CurrentProfileStream: [campaigns_df],
    }

    def fail_and_restart(job_type, job_dir: Path):
        class FailBeforeCommitStream(job_type):
            def apply(self, batch_df, batch_id):
                super().apply(batch_df, batch_id)
                if batch_id == 1:
                    raise InterruptedError("stopped for the test")

        landing_dir = write_two_batches(
            awkward_dir, JOBS[job_type][0], job_dir / "landing"
        )
        job_args = spark, str(job_dir), *extra_args.get(job_type, [])
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            FailBeforeCommitStream(*job_args).start(
                landing_dir, max_files=1
            ).awaitTermination()
        job = job_type(*job_args)
        job.catch_up(landing_dir)
        return job

    with started(
        {
            job_type: partial(
                fail_and_restart, job_type, tmp_path_factory.mktemp("stream")
            )
            for job_type in JOBS
        }
    ) as get_result:
        yield get_result


@pytest.mark.parametrize("job_type", JOBS)
def test_result_matches_sql_after_out_of_order_input_and_batch_replay(
    interrupted_and_resumed, awkward_dir, job_type
):
    assert_matches_sql(
        interrupted_and_resumed(job_type).result(), JOBS[job_type][1], awkward_dir
    )


def test_late_events_are_quarantined_exactly_once(
    spark, interrupted_and_resumed, awkward_dir
):
    sql = """
        SELECT * FROM app_events WHERE user_id IS NOT NULL AND received_at > event_at + INTERVAL 72 HOURS
        AND event_type IN ('session_start', 'app_launch', 'notification_click')
    """
    late_events_df = spark.read.parquet(
        interrupted_and_resumed(EngagementStream).too_late_path
    )
    assert_matches_sql(late_events_df.drop("batch"), sql, awkward_dir)


def test_event_batch_is_read_once_and_unpersisted(
    spark, awkward_dir, tmp_path, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    persisted_dfs = []

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    events_df = load_table(spark, awkward_dir, "app_events")
    job = EngagementStream(spark, str(tmp_path))
    original_persist = type(events_df).persist
    monkeypatch.setattr(
        type(events_df),
        "persist",
        lambda df, *args: persisted_dfs.append(df) or original_persist(df, *args),
    )
    for batch_id in range(2):
        job.apply(events_df.mapInArrow(count_rows, events_df.schema), batch_id)
    assert rows_read.value == 2 * events_df.count()
    assert not any(df.storageLevel.useDisk for df in persisted_dfs)
    assert_matches_sql(job.result(), streams.STREAM_ENGAGEMENT_COUNTS_SQL, awkward_dir)


@pytest.mark.parametrize("session", ["spark", "spread_out"])
def test_engagement_stream_handles_nulls_duplicate_ids_and_empty_batch(
    request, session, tmp_path
):
    # Synthetic test events.
    spark = request.getfixturevalue(session)
    noon = datetime(2026, 1, 5, 12)
    launch = (1, 7, noon, "app_launch", None, noon)
    null_id = (None, 7, noon, "session_start", None, noon)
    late = (2, 7, noon, "app_launch", "kept whole", noon + timedelta(hours=73))
    null_received_at = (3, 7, noon, "notification_click", "", None)
    duplicate_id = (1, 8, noon, "app_launch", None, noon)
    invalid_events = [
        (4, None, *launch[2:]),
        (5, 7, None, *launch[3:]),
        (6, 7, noon, None, None, noon),
    ]
    batches = [
        [
            launch,
            launch,
            null_id,
            null_id,
            late,
            late,
            null_received_at,
            *invalid_events,
        ],
        [],
        [late],
        [launch, null_id, duplicate_id],
    ]
    job = EngagementStream(spark, str(tmp_path))
    for batch_id, rows in enumerate(batches):
        job.apply(small_table(spark, rows, APP_EVENTS_SCHEMA), batch_id)
    assert_same_rows(job.result(), [(7, noon.date(), 2, 1, 1)])
    assert_same_rows(
        spark.read.parquet(job.too_late_path), [(*late, 0), (*late, 0), (*late, 2)]
    )


def test_single_row_batch_upserts_stored_profile(spark, awkward_dir, tmp_path):
    landing_dir = write_two_batches(awkward_dir, "user_profiles", tmp_path / "landing")
    job = CurrentProfileStream(
        spark,
        str(tmp_path),
        load_table(spark, awkward_dir, "campaigns"),
        bucket_rows=40,
    )
    job.start(landing_dir, max_files=1).awaitTermination()
    assert_matches_sql(job.result(), streams.STREAM_CURRENT_PROFILES_SQL, awkward_dir)

    profile_df = (
        load_table(spark, awkward_dir, "user_profiles").where("user_id = 1").limit(1)
    )
    updated_df = profile_df.withColumns(
        {"updated_at": F.expr("timestamp_ntz '2030-01-01'"), "country": F.lit("moved")}
    )
    updated_df.write.parquet(landing_dir, mode="append")
    job.catch_up(landing_dir)
    stored_pdf = pd.read_parquet(tmp_path / "profiles").set_index(
        "user_id", verify_integrity=True
    )
    assert (
        stored_pdf.loc[1, "country"] == "moved"
        and stored_pdf["user_bucket"].nunique() == 4
    )


def test_twenty_batches_aggregate_each_payment_once_and_compact_the_ledger(
    spark, awkward_dir, tmp_path, monkeypatch
):
    payment_counts = []
    original_add = RunningTotalsTable.add

    def counting_add(totals_table, changes_df, days, batch_id):
        if totals_table is job.cohorts:
            payment_counts.append(
                changes_df.agg(F.sum("recharge_count_on_day")).first()[0] or 0
            )
        original_add(totals_table, changes_df, days, batch_id)

    job = DailyCohortStream(spark, str(tmp_path))
    landing_dir = tmp_path / "recharges.parquet"
    monkeypatch.setattr(RunningTotalsTable, "add", counting_add)
    recharges = (
        load_table(spark, awkward_dir, "recharges")
        .where("weekofyear(paid_at) = 5")
        .toArrow()
    )
    landing_dir.mkdir()
    for file_index in range(20):
        pq.write_table(recharges[file_index::20], landing_dir / f"{file_index}.parquet")
        if file_index in (9, 19):
            job.start(str(landing_dir), max_files=1).awaitTermination()

    assert_matches_sql(job.result(), streams.STREAM_DAILY_COHORT_SQL, str(tmp_path))
    assert (
        len(payment_counts) == 20
        and sum(payment_counts)
        == job.result().agg(F.sum("recharge_count_on_day")).first()[0]
    )
    assert len(pd.read_parquet(tmp_path / "ledger")) == sum(payment_counts)
    assert len(list(tmp_path.glob("ledger/week=*/*.parquet"))) <= 5


def test_late_contacts_update_attribution_despite_batch_replay(
    spark, awkward_dir, tmp_path
):
    class FailBeforeCommitStream(ContactAttributionStream):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            raise InterruptedError("stopped for the test")

    job = ContactAttributionStream(spark, f"{tmp_path}/store")
    write_two_batches(awkward_dir, "recharges", tmp_path / "recharges")
    job.catch_up(str(tmp_path))
    assert pd.read_parquet(tmp_path / "store/credits")["contact_id"].isna().all()

    write_two_batches(awkward_dir, "campaign_contacts", tmp_path / "campaign_contacts")
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        FailBeforeCommitStream(spark, job.folder).start(
            str(tmp_path), max_files=1
        ).awaitTermination()
    job.catch_up(str(tmp_path))
    assert_matches_sql(job.result(), STREAM_CONTACT_ATTRIBUTION_SQL, awkward_dir)


def test_windows_close_without_new_payments(spark, awkward_dir, tmp_path):
    landing_dir = write_two_batches(awkward_dir, "recharges", tmp_path / "landing")
    RepeatLabelStream(spark, str(tmp_path), date(2026, 2, 5)).catch_up(landing_dir)
    restarted_job = RepeatLabelStream(spark, str(tmp_path), OBSERVED_THROUGH)
    restarted_job.catch_up(landing_dir)
    assert_matches_sql(
        restarted_job.result(), streams.STREAM_REPEAT_LABELS_SQL, awkward_dir
    )


def test_restarted_stream_matches_batch_scores(
    spark, awkward_dir, awkward_model, awkward_model_path, tmp_path
):
    landing_dir = write_two_batches(awkward_dir, "predict_cohort", tmp_path / "landing")
    job = ScoringStream(spark, str(tmp_path), awkward_model_path)
    job.start(landing_dir, max_files=1).awaitTermination()
    job.catch_up(landing_dir)
    batch_scores_df = awkward_model.score(
        load_table(spark, awkward_dir, "predict_cohort")
    )
    assert_same_rows(
        job.result(),
        batch_scores_df.select(
            *COHORT_KEY, SCORE, DEFAULT_BANDS.label(SCORE)
        ).collect(),
        1e-12,
    )


def test_replaying_the_prediction_cohort_scores_every_row(spark, awkward_dir):
    stream_scores_df = streams.stream_score_cohort(spark, awkward_dir).drop(
        "score_bucket"
    )
    assert_same_rows(
        stream_scores_df, score_propensity(spark, awkward_dir).collect(), 1e-12
    )
