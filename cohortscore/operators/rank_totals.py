"""Exact aggregates over rank buckets, such as deciles, without sorting a large table.

Rows are first pre-aggregated into narrow score bins. The bin counts determine which ranks each bin
covers, and nearly every bin falls within a single bucket. Only rows in the few bins that span a bucket
boundary are ranked individually. If the scores are concentrated in those bins, this degrades to a full
sort, though still with balanced partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscore.functions.frames import preceding_rows_frame, throughout
from cohortscore.functions.values import clamp, column, group_key, zero_if_null
from cohortscore.operators.joins import join_lookup
from cohortscore.operators.ordering import GROUP_SIZE, with_rank
from cohortscore.operators.ranking import ranking_order
from cohortscore.operators.selection import filter_scored_rows
from cohortscore.schema import DEFAULT_ROLES, RANK, REPEATERS, USERS, ColumnRoles
from cohortscore.session import SMALL_TABLE_MAX_ROWS
from cohortscore.sources.storage import checkpoint

SCORE_BINS = 4096

# Maps (rank, group size) to a bucket. Must be monotonically non-decreasing in rank.
RankBucketFn = Callable[[Column, Column], Column]

# The aggregate function that merges each column's partial totals.
_MERGE_AGGREGATES = {
    USERS: F.sum,
    "min_score": F.min,
    "max_score": F.max,
    "_score_sum": F.sum,
    REPEATERS: F.sum,
}


def aggregate_by_rank_bucket(
    scored: DataFrame,
    name: str,
    bucket_fn: RankBucketFn,
    by: Sequence[str] = (),
    roles: ColumnRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Compute ``users`` and the min, max and mean score per group and rank bucket.

    The bucket number is stored in ``name``. If the table has a target column, ``future_rechargers`` is its sum.
    """
    required_columns = [
        col
        for col in scored.columns
        if col in (*by, *roles.keys, roles.target, roles.score)
    ]
    rows = filter_scored_rows(scored, roles).select(*map(column, required_columns))
    if rows.count() <= SMALL_TABLE_MAX_ROWS.of(rows.sparkSession):
        partials = _with_initial_totals(
            with_rank(rows, ranking_order(rows, roles), RANK, by), roles
        )
    else:
        partials = _compute_partial_totals(rows, bucket_fn, by, roles)
    bucket_totals = _merge_totals(
        partials.withColumn(name, bucket_fn(F.col(RANK), F.col(GROUP_SIZE))),
        [*by, name],
    )
    avg_score = F.col("_score_sum") / F.col(USERS)
    return bucket_totals.withColumn("_score_sum", avg_score).withColumnRenamed(
        "_score_sum", "avg_score"
    )


def _compute_partial_totals(
    rows: DataFrame, bucket_fn: RankBucketFn, by: Sequence[str], roles: ColumnRoles
) -> DataFrame:
    """Return partial totals with their first rank: one per bin, or one per row for bins that span buckets."""
    binned = rows.withColumn(
        "_step", F.floor(clamp(column(roles.score), 0.0, 1.0) * SCORE_BINS)
    )
    bin_key = [*by, "_step"]
    bin_window = Window.partitionBy(*map(column, by)).orderBy(F.desc("_step"))
    bin_totals = checkpoint(
        _merge_totals(_with_initial_totals(binned, roles), bin_key)
        .withColumn(
            "_ahead", zero_if_null(F.sum(USERS).over(preceding_rows_frame(bin_window)))
        )
        .withColumn("_size", F.sum(USERS).over(throughout(bin_window)))
    )

    offset = F.col("_ahead")
    size = F.col("_size")
    bin_id = group_key(bin_key).alias("_step_id")
    in_single_bucket = bucket_fn(offset + 1, size) == bucket_fn(
        offset + F.col(USERS), size
    )
    boundary_bins = bin_totals.filter(~in_single_bucket).select(bin_id, offset, size)
    boundary_rows = checkpoint(
        join_lookup(binned.select("*", bin_id), boundary_bins, ["_step_id"]).drop(
            "_step_id"
        )
    )
    ranked = with_rank(boundary_rows, ranking_order(rows, roles), "_turn", bin_key)

    bin_partials = bin_totals.filter(in_single_bucket).withColumns(
        {RANK: offset + 1, GROUP_SIZE: size}
    )
    row_partials = _with_initial_totals(ranked, roles).withColumns(
        {RANK: offset + F.col("_turn"), GROUP_SIZE: size}
    )
    return bin_partials.unionByName(row_partials, allowMissingColumns=True)


def _with_initial_totals(rows: DataFrame, roles: ColumnRoles) -> DataFrame:
    totals = {
        USERS: F.lit(1),
        **dict.fromkeys(["min_score", "max_score", "_score_sum"], column(roles.score)),
    }
    if roles.target in rows.columns:
        totals[REPEATERS] = column(roles.target)
    return rows.withColumns(totals)


def _merge_totals(partials: DataFrame, key: Sequence[str]) -> DataFrame:
    totals = [
        agg_fn(name).alias(name)
        for name, agg_fn in _MERGE_AGGREGATES.items()
        if name in partials.columns
    ]
    return partials.groupBy(*map(column, key)).agg(*totals)
