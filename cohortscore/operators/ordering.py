"""Exact ranks and running totals over groups of any size.

A standard window sorts each group in a single task. This module range-partitions the rows instead,
splitting a large group into ordered *slices* that are processed in parallel. Only one summary row
per slice goes through a group-wide window, to compute the slice's offset within its group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cohortscore.functions.frames import preceding_rows_frame, throughout
from cohortscore.functions.values import column, floor_div, group_key, zero_if_null
from cohortscore.operators.joins import join_lookup
from cohortscore.sources.storage import checkpoint
from cohortscore.sources.tables import small_table

GROUP_SIZE = "group_size"
SLICE = "_slice"
SLICE_ROWS = 2**17


def with_rank(
    rows: DataFrame, order: Sequence[Column], name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the rank 1..n of each row within its group as ``name``, and n as ``group_size``.

    Rows that tie on ``order`` get consecutive ranks. Without ``by``, the result is also sorted by
    rank within and across partitions, so it can be written out without another sort.
    """
    return with_presorted_row_numbers(
        sort_with_balanced_partitions(rows, [*map(column, by), *order]),
        F.spark_partition_id(),
        name,
        by,
    )


def sort_with_balanced_partitions(
    rows: DataFrame, order: Sequence[Column]
) -> DataFrame:
    """Sort the rows globally, spreading tied rows across partitions to avoid skew.

    The tie-breaker is the source partition ID, which is stable across task retries.
    """
    sort_keys = [*order, F.col("_origin")]
    tagged = rows.withColumn("_origin", F.spark_partition_id())
    return (
        tagged.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("_origin")
    )


def with_presorted_row_numbers(
    rows: DataFrame, slice_key: Column, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Number presorted rows from 1 within each group, without sorting them again.

    A group's rows that share ``slice_key`` must be contiguous in one partition, and that key
    must define the order of the slices. Adds ``name`` and ``group_size``.
    """
    # Range boundaries are resampled on each evaluation, so checkpoint to give both reads the same partitioning.
    indexed = checkpoint(
        rows.withColumns(
            {"_order": slice_key, "_place": F.monotonically_increasing_id()}
        )
    )
    slice_aggs = F.count("*").alias("_rows"), F.min("_place").alias("_first")
    slice_stats = indexed.groupBy(*map(column, by), "_order").agg(*slice_aggs)
    with_offsets = (
        _with_grouped_row_offsets(indexed, slice_stats, by)
        if by
        else _with_row_offsets(indexed, slice_stats)
    )
    return with_offsets.select(
        *map(column, rows.columns),
        (F.col("_place") + F.col("_shift")).alias(name),
        GROUP_SIZE,
    )


def _with_row_offsets(indexed: DataFrame, slice_stats: DataFrame) -> DataFrame:
    """Add ``group_size`` and the offset that converts each row's monotonic ID to its row number.

    A single group has only one slice per partition or file block, so the slice stats are safe to collect.
    """
    offsets, total_rows = [], 0
    for slice_key, row_count, first_id in sorted(slice_stats.collect()):
        offsets.append((slice_key, total_rows + 1 - first_id))
        total_rows += row_count
    schema = (
        f"_order {slice_stats.schema['_order'].dataType.simpleString()}, _shift bigint"
    )
    with_offsets = indexed.join(
        F.broadcast(small_table(indexed.sparkSession, offsets, schema)), "_order"
    )
    return with_offsets.withColumn(GROUP_SIZE, F.lit(total_rows).cast("long"))


def _with_grouped_row_offsets(
    indexed: DataFrame, slice_stats: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add the same columns as ``_with_row_offsets``, computed per group.

    The number of groups is unbounded, so the slice stats are not collected to the driver.
    """
    slice_id = _slice_id(by, F.col("_order")).alias(SLICE)
    offsets = _with_weight_offsets(
        slice_stats.select(slice_id, "_rows", "_first"), ["_rows"]
    ).select(
        SLICE,
        (F.col("_rows_before") + 1 - F.col("_first")).alias("_shift"),
        F.col("_rows_total").alias(GROUP_SIZE),
    )
    return join_lookup(indexed.select("*", slice_id), offsets, [SLICE])


def with_range_slices(rows: DataFrame, order: str, by: Sequence[str] = ()) -> DataFrame:
    """Split each group into consecutive ranges of ``order``, identified by a sortable ``_slice``.

    The input must have one row per group and value, so aggregate first.
    """
    sort_keys = [*map(column, by), column(order)]
    sorted_rows = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    # A window hash-partitions the slices, so the load is balanced only if there are several slices per task.
    return sorted_rows.withColumn(
        SLICE, _slice_id(by, floor_div(F.monotonically_increasing_id(), SLICE_ROWS))
    )


def group_slices_window() -> WindowSpec:
    """Return an ordered window over each group's slices, for a table with one row per slice."""
    return Window.partitionBy(f"{SLICE}.group").orderBy(f"{SLICE}.order")


def slice_group_columns(by: Sequence[str]) -> list[Column]:
    """Extract the grouping columns from the ``_slice`` struct."""
    return [F.col(f"{SLICE}.group")[name].alias(name) for name in by]


def with_running_totals(
    rows: DataFrame, weights: Sequence[str], order: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``<weight>_below`` and ``<weight>_total`` for each column in ``weights``.

    These are the running total over the group's lower ``order`` values and the total for the whole
    group. The input must have one row per group and ``order`` value.
    """
    sliced = checkpoint(with_range_slices(rows, order, by))
    offsets = _with_weight_offsets(
        sliced.groupBy(SLICE).agg(*(F.sum(name).alias(name) for name in weights)),
        weights,
    )
    preceding_window = preceding_rows_frame(
        Window.partitionBy(SLICE).orderBy(column(order))
    )
    slice_cumsums = {
        f"{name}_below": zero_if_null(F.sum(name).over(preceding_window))
        for name in weights
    }
    group_cumsums = {
        f"{name}_below": F.col(f"{name}_before") + F.col(f"{name}_below")
        for name in weights
    }
    running_totals = (
        sliced.withColumns(slice_cumsums)
        .join(offsets, SLICE)
        .withColumns(group_cumsums)
    )
    return running_totals.drop(SLICE, *(f"{name}_before" for name in weights))


def get_latest_per_key(
    rows: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``version`` for each key.

    Spark applies the limit of one row per key both before and after the shuffle, so a hot key
    shuffles at most one row from each partition.
    """
    version_window = Window.partitionBy(*key).orderBy(*map(F.desc, version))
    return (
        rows.withColumn("_age", F.row_number().over(version_window))
        .filter(F.col("_age") == 1)
        .drop("_age")
    )


def _slice_id(by: Sequence[str], slice_key: Column) -> Column:
    return F.struct(group_key(by).alias("group"), slice_key.alias("order"))


def _with_weight_offsets(slice_stats: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Replace each weight column with its sums over the group's preceding slices and over the whole group."""
    window = group_slices_window()
    offsets = {
        f"{name}_before": zero_if_null(F.sum(name).over(preceding_rows_frame(window)))
        for name in weights
    }
    totals = {f"{name}_total": F.sum(name).over(throughout(window)) for name in weights}
    return slice_stats.withColumns(offsets | totals).drop(*weights)
