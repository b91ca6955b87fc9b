"""Streaming jobs that build cohorts and training labels from payments."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortscore.functions.days import expand_days, is_in_days
from cohortscore.functions.values import flag, zero_if_null
from cohortscore.operators.cohorts import (
    DEFAULT_HORIZON,
    NEXT_PAYMENT,
    payments,
    has_repeat_within,
    with_next_payment,
)
from cohortscore.schema import (
    COHORT_DATE,
    COHORT_KEY,
    RECHARGES_SCHEMA,
    TARGET,
    USER_ID,
)
from cohortscore.sources.partitioned import PartitionedTable
from cohortscore.sources.storage import ProgressTracker, checkpoint
from cohortscore.streaming.base import MicroBatchJob
from cohortscore.streaming.ledger import Ledger, RunningTotalsTable

_MEMBER_SCHEMA = "user_id bigint, cohort_recharge_date date"


class DailyCohortStream(MicroBatchJob):
    """Maintains daily cohorts with each member's payment count and total amount for the day.

    A ledger deduplicates payments by ID, so only a batch's new payments are added to the totals.
    """

    source_schema = RECHARGES_SCHEMA

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        ledger_schema = f"{_MEMBER_SCHEMA}, recharge_id bigint, amount decimal(12,2)"
        sum_schema = "recharge_count_on_day bigint, exact_amount decimal(28,2)"
        derived_columns = {
            "recharge_amount_on_day": F.col("exact_amount").cast("double")
        }
        self.ledger = Ledger(
            spark, f"{folder}/ledger", ledger_schema, COHORT_DATE, ["recharge_id"]
        )
        self.cohorts = RunningTotalsTable(
            spark,
            f"{folder}/cohorts",
            _MEMBER_SCHEMA,
            sum_schema,
            COHORT_DATE,
            derived_columns,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_payments, days = self.ledger.admit(payments(batch), batch_id)
        agg_exprs = F.count("*").alias("recharge_count_on_day"), zero_if_null(
            F.sum("amount")
        ).alias("exact_amount")
        self.cohorts.add(
            new_payments.groupBy(*COHORT_KEY).agg(*agg_exprs), days, batch_id
        )

    def result(self) -> DataFrame:
        return self.cohorts.read().drop("exact_amount")


class RepeatLabelStream(MicroBatchJob):
    """Maintains the label and next payment date for each cohort row whose target window has closed.

    A user's first payment of a day affects only that user's labels, going back at most ``horizon`` days.
    Windows close as of ``observed_through``, which defaults to yesterday at the time each batch runs.
    """

    source_schema = RECHARGES_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        observed_through: date | None = None,
        horizon: int = DEFAULT_HORIZON,
    ) -> None:
        super().__init__(spark, folder)
        self.observed_through = observed_through
        self.horizon = horizon
        label_schema = f"{_MEMBER_SCHEMA}, {TARGET} int, {NEXT_PAYMENT} date"
        self.ledger = Ledger(
            spark, f"{folder}/ledger", _MEMBER_SCHEMA, COHORT_DATE, COHORT_KEY
        )
        self.labels = PartitionedTable(
            spark, f"{folder}/labels", label_schema, COHORT_DATE
        )
        self._labelled = ProgressTracker(spark, f"{folder}/labelled_through")

    def start(
        self,
        landing_dir: str,
        trigger_interval: str | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        # Windows may have closed while the job was stopped, even if no new files have landed.
        self._close_windows()
        return super().start(landing_dir, trigger_interval, max_files)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_members, days = self.ledger.admit(payments(batch), batch_id)
        last_closed_day = self._close_windows()
        if affected_days := {
            day
            for day in expand_days(days, before=self.horizon)
            if day <= last_closed_day
        }:
            self.labels.upsert(
                checkpoint(self._labels(affected_days, new_members.select(USER_ID))),
                COHORT_KEY,
            )

    def result(self) -> DataFrame:
        return self.labels.read()

    def _close_windows(self) -> date:
        """Label cohort days whose windows have closed since the previous call, and return the last closed day."""
        observed_through = self.observed_through or date.today() - timedelta(days=1)
        last_closed_day = observed_through - timedelta(days=self.horizon)
        days_behind = last_closed_day.toordinal() - self._labelled.latest(
            default=last_closed_day.toordinal()
        )
        if days_behind > 0:
            self.labels.recover()
            self.labels.replace(
                self._labels(expand_days([last_closed_day], before=days_behind - 1))
            )
        self._labelled.reach(last_closed_day.toordinal())
        return last_closed_day

    def _labels(
        self, days: Collection[date], users: DataFrame | None = None
    ) -> DataFrame:
        payment_history = self.ledger.read(expand_days(days, after=self.horizon), users)
        members = with_next_payment(payment_history.select(*COHORT_KEY).distinct())
        has_repeat = has_repeat_within(self.horizon)
        labels = members.withColumns(
            {
                TARGET: flag(has_repeat),
                NEXT_PAYMENT: F.when(has_repeat, F.col(NEXT_PAYMENT)),
            }
        )
        return labels.filter(is_in_days(COHORT_DATE, days))
