"""Helpers for date sets and ranges, with filters that support Parquet predicate pushdown."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscore.functions.values import column, quoted


def is_in_date_range(
    timestamp_col: str, first_day: date | None = None, last_day: date | None = None
) -> Column:
    """Check whether a ``timestamp_ntz`` column is in an inclusive date range; either bound is optional.

    The raw column is compared with midnight boundaries so the filter is pushed down to the Parquet scan.
    """
    timestamp = F.col(timestamp_col)
    predicate = timestamp.isNotNull()
    if first_day is not None:
        predicate &= timestamp >= _start_of_day(first_day)
    if last_day is not None:
        predicate &= timestamp < _start_of_day(last_day + timedelta(days=1))
    return predicate


def is_in_days(date_col: str, days: Iterable[date]) -> Column:
    date_literals = ", ".join(f"date '{day}'" for day in sorted(days))
    return F.expr(
        f"{quoted(date_col)} in ({date_literals})" if date_literals else "false"
    )


def collect_distinct_days(df: DataFrame, date_col: str) -> set[date]:
    """Collect the distinct non-null dates. The result size is bounded by the date range, regardless of row count."""
    return {
        value
        for (value,) in df.select(column(date_col)).distinct().collect()
        if value is not None
    }


def get_week_start(day: date) -> date:
    return day - timedelta(days=day.weekday())


def shift_day(day: date | None, offset_days: int) -> date | None:
    """Shift a date range bound by ``offset_days``, preserving None (unbounded)."""
    return None if day is None else day + timedelta(days=offset_days)


def expand_days(days: Iterable[date], before: int = 0, after: int = 0) -> set[date]:
    """Return the given dates plus all dates up to ``before`` days earlier and ``after`` days later."""
    return {
        day + timedelta(days=offset)
        for day in days
        for offset in range(-before, after + 1)
    }


def _start_of_day(day: date) -> Column:
    return F.lit(day.isoformat()).cast("timestamp_ntz")
