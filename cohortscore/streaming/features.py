"""Streaming jobs that maintain engagement counts and current user profiles for scoring."""

from __future__ import annotations

from datetime import timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscore.operators.log_features import (
    ENGAGEMENT_EVENTS,
    engagement_counts,
    is_engagement_event,
    with_campaign,
)
from cohortscore.operators.ordering import get_latest_per_key
from cohortscore.schema import APP_EVENTS_SCHEMA, USER_ID, USER_PROFILES_SCHEMA
from cohortscore.sources.partitioned import PartitionedTable
from cohortscore.sources.storage import ProgressTracker, checkpoint, write_parquet
from cohortscore.streaming.base import MicroBatchJob
from cohortscore.streaming.ledger import Ledger, RunningTotalsTable

ACTIVITY_DATE = "activity_date"
MAX_EVENT_DELAY = timedelta(hours=72)

USER_BUCKET = "user_bucket"

_PROFILE_SCHEMA = f"""
    user_id bigint, updated_at timestamp_ntz, signup_date date, has_push_enabled int, country string,
    device_type string, acquisition_source string, campaign_group string, city_tier string, {USER_BUCKET} int
"""


class EngagementStream(MicroBatchJob):
    """Maintains daily counts of sessions, app launches and notification clicks per user.

    Events received more than ``max_delay`` after their event time are quarantined. Unlike a watermark,
    this rule uses only the event's own timestamps, so it does not depend on batch boundaries.
    """

    source_schema = APP_EVENTS_SCHEMA

    def __init__(
        self, spark: SparkSession, folder: str, max_delay: timedelta = MAX_EVENT_DELAY
    ) -> None:
        super().__init__(spark, folder)
        self.max_delay = max_delay
        self.too_late_path = f"{folder}/too_late"
        key_schema = f"{USER_ID} bigint, {ACTIVITY_DATE} date"
        ledger_schema = f"{key_schema}, event_id bigint, event_type string"
        sum_schema = ", ".join(f"{name} bigint" for name in ENGAGEMENT_EVENTS)
        self.ledger = Ledger(
            spark, f"{folder}/ledger", ledger_schema, ACTIVITY_DATE, ["event_id"]
        )
        self.counts = RunningTotalsTable(
            spark, f"{folder}/counts", key_schema, sum_schema, ACTIVITY_DATE
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_late = F.coalesce(
            F.col("received_at") > F.col("event_at") + F.lit(self.max_delay),
            F.lit(False),
        )
        activity_date = F.col("event_at").cast("date").alias(ACTIVITY_DATE)
        late_record = F.when(is_late, F.struct(*batch.columns)).alias("_late")

        # Every action on a micro-batch rereads all columns of its files, so persist the projection to local disk.
        events = batch.filter(is_engagement_event()).select(
            USER_ID, activity_date, "event_id", "event_type", late_record
        )
        events.persist(StorageLevel.DISK_ONLY)
        try:
            late_events = events.filter(F.isnotnull("_late")).select("_late.*")
            write_parquet(late_events, f"{self.too_late_path}/batch={batch_id}")
            new_events, days = self.ledger.admit(
                events.filter(F.isnull("_late")), batch_id, cached=True
            )
        finally:
            events.unpersist()
        self.counts.add(
            new_events.groupBy(USER_ID, ACTIVITY_DATE).agg(*engagement_counts()),
            days,
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class CurrentProfileStream(MicroBatchJob):
    """Maintains the latest profile for each user, enriched with its campaign's source and group.

    Each batch is upserted, which rewrites the hash buckets containing its users. The bucket count
    doubles as the table grows, limiting each bucket to roughly ``bucket_rows`` users.
    """

    source_schema = USER_PROFILES_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        campaigns: DataFrame,
        bucket_rows: int = 250_000,
    ) -> None:
        super().__init__(spark, folder)
        self.campaigns = campaigns
        self.bucket_rows = bucket_rows
        self.profiles = PartitionedTable(
            spark, f"{folder}/profiles", _PROFILE_SCHEMA, USER_BUCKET
        )
        self._buckets = ProgressTracker(spark, f"{folder}/buckets")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        latest_profiles = with_campaign(
            get_latest_per_key(batch, [USER_ID], ["updated_at"]), self.campaigns
        )
        updates = checkpoint(
            latest_profiles.withColumn(
                "has_push_enabled", F.col("has_push_enabled").cast("int")
            )
        )
        self.profiles.upsert(
            _with_user_bucket(updates, self._make_room(updates.count())),
            [USER_ID],
            ["updated_at"],
        )

    def result(self) -> DataFrame:
        return self.profiles.read().drop(USER_BUCKET)

    def _make_room(self, incoming_count: int) -> int:
        """Rebucket if the buckets would overflow and return the bucket count. Table size is estimated from bucket 0."""
        self.profiles.recover()
        recorded_buckets = self._buckets.latest(default=1)
        # Interrupted rebucketing can leave more buckets in storage than the recorded count.
        current_buckets = max(
            [
                recorded_buckets,
                *(
                    1 << int(bucket_id).bit_length()
                    for bucket_id in self.profiles.partitions()
                ),
            ]
        )
        estimated_users = (
            self.profiles.read([0]).count() * current_buckets + incoming_count
        )
        required_buckets = max(
            current_buckets, 1 << (estimated_users // self.bucket_rows).bit_length()
        )
        if required_buckets > current_buckets:
            self.profiles.rewrite(
                _with_user_bucket(self.profiles.read(), required_buckets)
            )
        self._buckets.reach(required_buckets)
        return required_buckets


def _with_user_bucket(profiles: DataFrame, num_buckets: int) -> DataFrame:
    return profiles.withColumn(
        USER_BUCKET, F.pmod(F.xxhash64(USER_ID), F.lit(num_buckets)).cast("int")
    )
