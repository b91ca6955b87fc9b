"""A plain partitioned Parquet table with incremental, partition-level updates."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortscore.operators.ordering import get_latest_per_key
from cohortscore.sources.storage import (
    exists,
    list_file_sizes,
    list_dir,
    read_text,
    staging_folder,
    write_text,
)
from cohortscore.sources.tables import small_table

_SMALL_FILE_BYTES = 4 * 1024 * 1024
_COMPACTION_MIN_FILES = 4


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by a date or a small integer. Concurrent writers are not supported.

    Updates read and rewrite only the affected partitions. Rows within each file are sorted by ``order``.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_column: str
    order: Sequence[str] = ()

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the given partitions, or all by default. Return an empty DataFrame if none exist."""
        partition_dirs = self._folders(partitions)
        if not partition_dirs:
            return small_table(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return self._conform(reader.parquet(*partition_dirs.values()))

    def partitions(self, among: Collection | None = None) -> list[str]:
        """List existing partition values as strings, optionally restricted to ``among``."""
        return list(self._folders(among))

    def partitions_of(self, rows: DataFrame) -> set:
        """Return the distinct partition values in ``rows``, raising ``ValueError`` if any is null."""
        partition_values = {
            value
            for (value,) in rows.select(self.partition_column).distinct().collect()
        }
        if None in partition_values:
            raise ValueError(
                f"every row of {self.path} needs a {self.partition_column}"
            )
        return partition_values

    def append(self, rows: DataFrame) -> None:
        self._writer(self._conform(rows)).parquet(self.path, mode="append")

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, leaving other partitions unchanged."""
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        writer = self._writer(
            self._conform(rows).hint("rebalance", self.partition_column)
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )

    def upsert(
        self,
        updates_df: DataFrame,
        key_cols: Sequence[str],
        version_cols: Sequence[str] = (),
    ) -> None:
        """Insert new keys and update existing ones. This operation is idempotent.

        For each key, keep the latest row by ``version_cols``, preferring the incoming row on a tie.
        A key must always map to the same partition. ``updates_df`` is evaluated twice, so it should
        be materialised or cheap to recompute.
        """
        self.recover()
        affected_partitions = self.partitions_of(updates_df)
        if not affected_partitions:
            return
        existing_df = self.read(affected_partitions).withColumn(
            "_incoming", F.lit(False)
        )
        combined_df = existing_df.unionByName(
            self._conform(updates_df).withColumn("_incoming", F.lit(True))
        )
        self.rewrite(
            get_latest_per_key(combined_df, key_cols, [*version_cols, "_incoming"])
        )

    def compact(self) -> None:
        """Compact partitions that consist mostly of small files, dropping exact duplicate rows."""
        self.recover()
        fragmented_partitions = []
        for value, partition_dir in self._folders().items():
            small_file_flags = [
                size < _SMALL_FILE_BYTES
                for size in list_file_sizes(self.spark, partition_dir)
            ]
            if sum(small_file_flags) >= max(
                _COMPACTION_MIN_FILES, len(small_file_flags) / 2
            ):
                fragmented_partitions.append(value)
        if fragmented_partitions:
            self.rewrite(self.read(fragmented_partitions).distinct())

    def rewrite(self, rows: DataFrame) -> None:
        """Overwrite partitions like ``replace`` when ``rows`` is derived from this table.

        Partition overwrite is not atomic, and the partitions hold the only copy of the existing rows.
        Staging the new data and writing a pending marker first lets ``recover`` finish after a failure.
        """
        with staging_folder(self.spark, f"{self.path}/_staging") as staging_dir:
            self._conform(rows).write.parquet(staging_dir, mode="append")
            write_text(self.spark, self._pending_note, staging_dir)
            self.recover()

    def recover(self) -> None:
        """Commit the staged partitions of a pending ``rewrite``, if there is one."""
        staging_dir = (
            read_text(self.spark, self._pending_note)
            if exists(self.spark, self._pending_note)
            else ""
        )
        if staging_dir:
            self.replace(self.spark.read.schema(self.schema).parquet(staging_dir))
            write_text(self.spark, self._pending_note, "")

    @property
    def _pending_note(self) -> str:
        return f"{self.path}/_pending"

    def _folders(self, partitions: Collection | None = None) -> dict[str, str]:
        """Map existing partition values (as strings) to their directories, optionally restricted to ``partitions``."""
        prefix = f"{self.partition_column}="
        existing_values = {
            name.removeprefix(prefix)
            for name in list_dir(self.spark, self.path)
            if name.startswith(prefix)
        }
        selected_values = (
            existing_values
            if partitions is None
            else existing_values & set(map(str, partitions))
        )
        return {
            value: f"{self.path}/{prefix}{value}" for value in sorted(selected_values)
        }

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.sortWithinPartitions(
            self.partition_column, *self.order
        ).write.partitionBy(self.partition_column)

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.to(StructType.fromDDL(self.schema))
