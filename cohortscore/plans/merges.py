"""Tables maintained by incremental batch upserts: the latest scores and the labels."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscore.functions.days import expand_days, is_in_days
from cohortscore.functions.values import flag
from cohortscore.operators.cohorts import (
    DEFAULT_HORIZON,
    get_cohort_members,
    has_repeat_within,
    repeat_label,
    with_next_payment,
)
from cohortscore.operators.score_feed import SCORE_KEY, SCORE_VERSION, is_valid_delivery
from cohortscore.schema import COHORT_DATE, COHORT_KEY, TARGET
from cohortscore.session import run_concurrently
from cohortscore.sources.partitioned import PartitionedTable
from cohortscore.sources.storage import checkpoint, write_parquet

PREVIOUS_LABEL = "previous_label"
CHANGE_TYPE = "change_type"


class CurrentScores:
    """Each model's current score per user and cohort day."""

    SCHEMA = """
        model_name string, user_id bigint, cohort_recharge_date date, score_id bigint,
        propensity_score double, scored_at timestamp_ntz
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.table = PartitionedTable(
            spark, f"{base_dir}/scores", self.SCHEMA, COHORT_DATE
        )
        self.quarantine_path = f"{base_dir}/quarantine"

    def apply(self, deliveries: DataFrame, batch_name: str) -> None:
        """Upsert one batch of deliveries, and quarantine those whose score is not a valid probability.

        The latest delivery per key is kept regardless of its batch, so the merge is idempotent
        and batches may be applied in any order.
        """
        accepted = deliveries.filter(is_valid_delivery())
        rejected = deliveries.filter(~is_valid_delivery())
        run_concurrently(
            self.table.spark,
            [
                lambda: self.table.upsert(accepted, SCORE_KEY, SCORE_VERSION),
                lambda: write_parquet(
                    rejected, f"{self.quarantine_path}/batch={batch_name}"
                ),
            ],
        )


class LabelStore:
    """One label per user and payment day, which is null until its target window has closed.

    The table also serves as the payment history, so a refresh needs only the new payments.
    """

    SCHEMA = "user_id bigint, cohort_recharge_date date, future_recharged int"

    def __init__(
        self, spark: SparkSession, path: str, horizon: int = DEFAULT_HORIZON
    ) -> None:
        self.table = PartitionedTable(spark, path, self.SCHEMA, COHORT_DATE)
        self.horizon = horizon

    def refresh(self, new_recharges: DataFrame, observed_through: date) -> DataFrame:
        """Upsert new payments and label the rows whose target windows have closed; return the changed rows.

        Only affected partitions are relabelled: days up to ``horizon`` days before a new payment,
        and days with open target windows. Each changed row includes its ``previous_label``
        and a ``change_type`` of inserted or updated. The refresh is idempotent.
        """
        self.table.recover()
        new_members = checkpoint(get_cohort_members(new_recharges))
        open_days = self.table.partitions_of(
            self.table.read().filter(F.col(TARGET).isNull())
        )
        affected_days = open_days | expand_days(
            self.table.partitions_of(new_members), before=self.horizon
        )

        stored = self.table.read(expand_days(affected_days, after=self.horizon))
        previous_labels = stored.select(
            *COHORT_KEY,
            F.col(TARGET).alias(PREVIOUS_LABEL),
            F.lit(True).alias("_stored"),
        )
        # A closed window stays closed, even if an earlier run is replayed after a later one.
        label = F.coalesce(
            repeat_label(self.horizon, observed_through),
            F.when(
                F.col(PREVIOUS_LABEL).isNotNull(), flag(has_repeat_within(self.horizon))
            ),
        )
        change_type = F.when(F.col("_stored").isNull(), "inserted").when(
            ~label.eqNullSafe(F.col(PREVIOUS_LABEL)), "updated"
        )
        changes = checkpoint(
            with_next_payment(
                previous_labels.join(new_members, list(COHORT_KEY), "full")
            )
            .select(
                *COHORT_KEY,
                PREVIOUS_LABEL,
                label.alias(TARGET),
                change_type.alias(CHANGE_TYPE),
            )
            .filter(
                is_in_days(COHORT_DATE, affected_days) & F.col(CHANGE_TYPE).isNotNull()
            )
        )
        self.table.upsert(changes, COHORT_KEY)
        return changes

    def audit(self, changes: DataFrame) -> DataFrame:
        """Return the full table with each row's previous label and change type, given a refresh's ``changes``."""
        is_unchanged = F.col(CHANGE_TYPE).isNull()
        return (
            self.table.read()
            .join(changes.drop(TARGET), list(COHORT_KEY), "left")
            .select(
                *COHORT_KEY,
                F.when(is_unchanged, F.col(TARGET))
                .otherwise(F.col(PREVIOUS_LABEL))
                .alias(PREVIOUS_LABEL),
                TARGET,
                F.coalesce(CHANGE_TYPE, F.lit("unchanged")).alias(CHANGE_TYPE),
            )
        )
