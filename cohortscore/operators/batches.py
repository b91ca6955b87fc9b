"""Split a stored log into batches to simulate incremental ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscore.operators.distributions import coalesce_for_sketching

DEFAULT_BATCHES = 3


def split_by_arrival(
    log_df: DataFrame, arrival_col: str, batches: int = DEFAULT_BATCHES
) -> list[DataFrame]:
    """Split the log by arrival date or time into consecutive batches of similar size. Each row is in exactly one."""
    arrival_time = F.col(arrival_col)
    quantiles = [i / batches for i in range(1, batches + 1)]
    # Collect the boundaries as strings to avoid time zone conversion. Low-accuracy percentiles are sufficient.
    boundaries = F.percentile_approx(arrival_time, quantiles, 100).cast("array<string>")
    batch_dfs, remaining_df = [], log_df
    for boundary_str in (
        coalesce_for_sketching(log_df).agg(boundaries).first()[0] or []
    )[:-1]:
        boundary = F.lit(boundary_str).cast(log_df.schema[arrival_col].dataType)
        batch_dfs.append(remaining_df.filter(arrival_time <= boundary))
        remaining_df = log_df.filter((arrival_time > boundary) | arrival_time.isNull())
    return [*batch_dfs, remaining_df]
