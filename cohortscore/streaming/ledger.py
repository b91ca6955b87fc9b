"""Persistent state for streaming jobs: a deduplication ledger and running totals."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortscore.functions.days import collect_distinct_days, is_in_days, get_week_start
from cohortscore.operators.joins import prefilter_by_keys
from cohortscore.sources.partitioned import PartitionedTable
from cohortscore.sources.storage import checkpoint

BATCH_ID = "batch_id"
COMPACTION_INTERVAL = 16

_WEEK = "week"


class Ledger:
    """An append-only table of deduplicated, dated rows, each tagged with its batch ID.

    Rows with the same ``key`` are duplicates. The table is partitioned by week and sorted by day within
    each file to enable data skipping. Small files are compacted periodically, and rows never expire.
    A retried batch is appended again, so readers must handle duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        day_column: str,
        key: Sequence[str],
    ) -> None:
        self._table = PartitionedTable(
            spark,
            path,
            f"{schema}, {BATCH_ID} bigint, {_WEEK} date",
            _WEEK,
            [day_column],
        )
        self._columns = StructType.fromDDL(schema).names
        self._day = day_column
        self._key = list(key)

    def admit(
        self, batch: DataFrame, batch_id: int, cached: bool = False
    ) -> tuple[DataFrame, set[date]]:
        """Append rows not seen in earlier batches and return them along with the batch's distinct days.

        ``batch`` is scanned several times, but the result is checkpointed. If it is ``cached``, its keys need no checkpoint.
        """
        if batch_id and batch_id % COMPACTION_INTERVAL == 0:
            self._table.compact()
        days = collect_distinct_days(batch, self._day)
        new_rows = batch.select(*self._columns).distinct()
        if self._table.partitions(among={get_week_start(day) for day in days}):
            (existing,) = prefilter_by_keys(
                [self.read(days)], batch.select(*self._key), cached
            )
            new_rows = new_rows.join(
                existing.filter(F.col(BATCH_ID) < batch_id), self._key, "left_anti"
            )
        new_rows = checkpoint(
            new_rows.withColumn(BATCH_ID, F.lit(batch_id).cast("long"))
        )
        self._table.append(new_rows.withColumn(_WEEK, F.trunc(self._day, "week")))
        return new_rows, days

    def read(
        self, days: Collection[date], filter_keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the rows for ``days``. If ``filter_keys`` is small, prefilter the scan to matching rows."""
        df = (
            self._table.read({get_week_start(day) for day in days})
            .filter(is_in_days(self._day, days))
            .drop(_WEEK)
        )
        return df if filter_keys is None else prefilter_by_keys([df], filter_keys)[0]


class RunningTotalsTable:
    """A table of running totals per key, partitioned by day, to which each batch is applied once.

    Each partition stores the ID of the last batch that updated it, which makes retries idempotent. Keys
    whose sums are all zero are removed. ``derived_columns`` are recomputed from the sums.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key_schema: str,
        sum_schema: str,
        day_column: str,
        derived_columns: Mapping[str, Column] | None = None,
    ) -> None:
        self._derived = dict(derived_columns or {})
        schema = ", ".join(
            [
                key_schema,
                sum_schema,
                *(f"{name} double" for name in self._derived),
                f"{BATCH_ID} bigint",
            ]
        )
        self._table = PartitionedTable(spark, path, schema, day_column)
        self._keys = StructType.fromDDL(key_schema).names
        self._sums = StructType.fromDDL(sum_schema).names

    def add(self, deltas: DataFrame, days: Collection[date], batch_id: int) -> None:
        """Add ``deltas`` to the totals. They must have the key and sum columns and fall within ``days``."""
        self._table.recover()
        existing = self._table.read(days)
        if not days or not existing.filter(F.col(BATCH_ID) >= batch_id).isEmpty():
            return
        combined = existing.drop(BATCH_ID, *self._derived).unionByName(deltas)
        totals = combined.groupBy(*self._keys).agg(
            *(F.sum(c).alias(c) for c in self._sums), F.lit(batch_id).alias(BATCH_ID)
        )
        self._table.rewrite(
            totals.filter(
                " or ".join(f"{name} != 0" for name in self._sums)
            ).withColumns(self._derived)
        )

    def read(self) -> DataFrame:
        return self._table.read().drop(BATCH_ID)
