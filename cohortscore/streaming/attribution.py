"""Streaming last-touch attribution of payments to campaign contacts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscore.functions.days import expand_days
from cohortscore.operators.batches import split_by_arrival
from cohortscore.operators.cohorts import payments
from cohortscore.operators.uplift import ATTRIBUTION_WINDOW, with_last_touch_attribution
from cohortscore.schema import CAMPAIGN_CONTACTS_SCHEMA, RECHARGES_SCHEMA, USER_ID
from cohortscore.session import run_concurrently
from cohortscore.sources.partitioned import PartitionedTable
from cohortscore.sources.storage import checkpoint, make_dir
from cohortscore.streaming.base import MicroBatchJob, read_file_stream
from cohortscore.streaming.ledger import Ledger

SOURCE_SCHEMAS = {
    "campaign_contacts": CAMPAIGN_CONTACTS_SCHEMA,
    "recharges": RECHARGES_SCHEMA,
}

_DAY = "day"
_CONTACT_SCHEMA = "contact_id bigint, channel string, offer string"
_PAYMENT_SCHEMA = (
    "recharge_id bigint, user_id bigint, paid_at timestamp_ntz, amount double"
)


class ContactAttributionStream(MicroBatchJob):
    """Attributes each payment to the user's latest campaign contact within the preceding ``window``.

    The landing directory has one subdirectory per source in ``SOURCE_SCHEMAS``. Each batch attributes its
    own payments and re-attributes its users' payments on the days covered by its contacts' attribution
    windows, so late-arriving contacts are credited correctly.
    """

    def __init__(
        self, spark: SparkSession, folder: str, window: timedelta = ATTRIBUTION_WINDOW
    ) -> None:
        super().__init__(spark, folder)
        self.window = window
        message_schema = f"{_CONTACT_SCHEMA}, user_id bigint, contacted_at timestamp_ntz, {_DAY} date"
        self.messages = Ledger(
            spark, f"{folder}/messages", message_schema, _DAY, ["contact_id"]
        )
        self.payments = Ledger(
            spark,
            f"{folder}/payments",
            f"{_PAYMENT_SCHEMA}, {_DAY} date",
            _DAY,
            ["recharge_id"],
        )
        self.credits = PartitionedTable(
            spark,
            f"{folder}/credits",
            f"{_PAYMENT_SCHEMA}, {_CONTACT_SCHEMA}, {_DAY} date",
            _DAY,
        )

    def source(self, landing_dir: str, max_files: int | None) -> DataFrame:
        for name in SOURCE_SCHEMAS:
            make_dir(self.spark, f"{landing_dir}/{name}")
        contacts, recharges = (
            read_file_stream(self.spark, f"{landing_dir}/{name}", schema, max_files)
            for name, schema in SOURCE_SCHEMAS.items()
        )
        return contacts.unionByName(recharges, allowMissingColumns=True)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch_contacts = batch.filter(~F.col("is_control")).withColumn(
            _DAY, F.col("contacted_at").cast("date")
        )
        batch_payments = payments(batch).withColumns(
            {_DAY: F.col("paid_at").cast("date"), "amount": F.expr("double(amount)")}
        )
        (new_contacts, contact_days), (new_payments, payment_days) = run_concurrently(
            self.spark,
            [
                lambda: self.messages.admit(batch_contacts, batch_id),
                lambda: self.payments.admit(batch_payments, batch_id),
            ],
        )
        window_days = self.window.days + 1
        users = new_contacts.select(USER_ID).union(new_payments.select(USER_ID))
        days = payment_days | expand_days(contact_days, after=window_days)
        inputs = self.payments.read(days, users), self.messages.read(
            expand_days(days, before=window_days), users
        )
        self.credits.upsert(
            checkpoint(with_last_touch_attribution(*inputs, self.window)),
            ["recharge_id"],
        )

    def result(self) -> DataFrame:
        return self.credits.read().drop(_DAY)

    def replay_both(
        self, campaign_contacts: DataFrame, recharges: DataFrame
    ) -> DataFrame:
        """Like ``replay``, but for both logs, delivering one batch from each per run."""
        landing_dir = f"{self.folder}/landing"
        batches_by_source = [
            split_by_arrival(log, "received_at")
            for log in (campaign_contacts, recharges)
        ]
        for index in range(max(map(len, batches_by_source))):
            for name, batches in zip(SOURCE_SCHEMAS, batches_by_source):
                if index < len(batches):
                    batches[index].write.parquet(f"{landing_dir}/{name}", mode="append")
            self.catch_up(landing_dir)
        return self.result()
